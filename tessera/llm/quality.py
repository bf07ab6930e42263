"""Quality rules whose limits follow from the corpus itself.

Each document gets a few measures of its text. Mergeable quantile sketches
hold their distribution per language and source; a document is dropped when a
measure lies far outside its own group's usual range.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Shares of a text whose upper limit adapts, and what a text may always exceed its group's usual range by.
SHARES = {"symbol_share": 0.02, "dup_line_share": 0.2, "repeat_share": 0.05, "capital_share": 0.02, "long_word_share": 0.02}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, size: int = 5) -> Column:
    """How many words lie in runs of ``size`` words that occur twice or more."""

    def covered(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
        twice = let(placed, lambda p: F.filter(p, lambda x, i: F.coalesce(F.get(p, i - 1)["run"] == x["run"], F.lit(False)) | F.coalesce(F.get(p, i + 1)["run"] == x["run"], F.lit(False))))
        at = F.array_sort(F.transform(twice, lambda x: x["at"]))
        steps = let(at, lambda a: F.transform(a, lambda x, i: F.least(F.lit(size), F.coalesce(F.get(a, i + 1) - x, F.lit(size)))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    runs = let(words, lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(size)))))
    return F.when(F.size(words) <= size, 0).otherwise(let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r))))


def measure_texts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without its text but with measures of it; a null text counts as empty.

    Adds n_chars, n_words, word_chars, n_symbols, n_lines, n_dup_lines (lines
    equal to an earlier one), n_repeat_words, n_capitals and n_long_words (over 30
    characters); columns of these names in ``docs`` are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def measures(words: Column) -> Column:
        return F.struct(
            F.length(text).cast("long").alias("n_chars"),
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
            F.size(F.filter(words, lambda x: F.length(x) > 30)).cast("long").alias("n_long_words"),
        )

    found = let(F.array_remove(F.split(text, SPACES), ""), measures)
    names = ["n_chars", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_long_words"]
    kept = [F.col(c) for c in docs.columns if c not in {*names, text_column}]
    return docs.select(*kept, found.alias("measures")).select(*kept, *(F.col("measures")[n].alias(n) for n in names))


def adaptive_limits(measured: DataFrame, groups: list[str], quantile: float = 0.9, spread: float = 2.0, prior_rows: int = 200) -> DataFrame:
    """Upper limits of each share per group: a high quantile plus ``spread`` times its distance from the median.

    Up to a tenth of a group may be junk without moving its limits. All rows that share a
    group's first column count as ``prior_rows`` rows of it, so the limits of a
    small group lie near theirs, and those of a large one follow its own rows.
    """
    sketches = measured.groupBy(*groups).agg(F.count("*").alias("rows"), *(F.kll_sketch_agg_double(F.col(s)).alias(s) for s in SHARES))
    wide = sketches.groupBy(groups[0]).agg(*(F.kll_merge_agg_double(s).alias(f"{s}_wide") for s in SHARES))

    def limit(sketch: str) -> Column:
        middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, quantile))
        return high + spread * (high - middle)

    def mixed(share: str, slack: float) -> Column:
        own, prior = F.col("rows") * limit(share), prior_rows * limit(f"{share}_wide")
        return ((own + prior) / (F.col("rows") + prior_rows) + slack).alias(f"{share}_limit")

    return sketches.join(wide, groups[0]).select(*groups, *(mixed(*x) for x in SHARES.items()))


def judge_quality(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Every row of ``docs`` without its text, with its measures and ``usual``: whether no share passes its limit.

    Null languages and sources form groups of their own. A text without words is not usual.
    """
    part = lambda x, y: F.when(F.col(y) > 0, F.col(x) / F.col(y)).otherwise(0.0)
    measured = measure_texts(docs, text_column).withColumns({
        "group_lang": F.coalesce(F.col(lang_column).cast("string"), F.lit("")),
        "group_source": F.coalesce(F.col(source_column).cast("string"), F.lit("")),
        "symbol_share": part("n_symbols", "n_chars"),
        "dup_line_share": part("n_dup_lines", "n_lines"),
        "repeat_share": part("n_repeat_words", "n_words"),
        "capital_share": part("n_capitals", "n_chars"),
        "long_word_share": part("n_long_words", "n_words"),
    })
    measured = stored(measured, "text-measures")
    limits = adaptive_limits(measured, ["group_lang", "group_source"])
    usual = F.col("n_words") > 0
    for share in SHARES:
        usual &= F.col(share) <= F.col(f"{share}_limit")
    return measured.join(limits, ["group_lang", "group_source"]).withColumn("usual", usual).drop("group_lang", "group_source")

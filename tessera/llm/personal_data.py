"""Find personal data by letting several weak labelers vote on candidate spans.

Patterns propose spans. Three labelers judge each one: a stricter form check, a
gazetteer of usual beginnings or endings, and cue words just before the span.
Expectation-maximisation over the counts of their joint votes estimates how
reliable each labeler is for each kind, without any labelled span. The
resulting chances train a classifier over votes and length, which decides
about the spans whose pattern alone isn't proof.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.quality import let
from tessera.llm.storage import stored


@dataclass(frozen=True)
class PersonalKind:
    """What one kind of personal data looks like.

    ``valid`` takes a match and its digits; matches that fail are no
    candidates. ``form``, ``listed`` and ``cues`` are patterns of the three
    labelers, the last one for the text before a span. Spans of a ``certain``
    kind are always kept.
    """

    kind: str
    pattern: str
    valid: Callable[[Column, Column], Column]
    form: str
    listed: str
    cues: str
    certain: bool = True


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: from the right, every second digit counts double, less 9 if over 9."""
    value = lambda c, i: c.cast("int") * (1 + i % 2)
    summed = F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda c, i: value(c, i) - F.when(value(c, i) > 9, 9).otherwise(0)), F.lit(0), lambda a, x: a + x)
    return summed % 10 == 0


def _octets(address: Column, digits: Column) -> Column:
    return F.forall(F.split(address, "[.]"), lambda part: F.coalesce(part.try_cast("decimal(38,0)") <= 255, F.lit(False)))


_ANY = lambda x, digits: F.lit(True)
_MAIL = "A-Za-z0-9._%+-"
KINDS = (
    PersonalKind(
        "email", rf"(?:(?<![{_MAIL}])|\G)[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _ANY,
        r"^[A-Za-z0-9][^@]*@[^@]+\.[A-Za-z]{2,}$", r"\.(com|org|net|edu|gov|io|de|fr|es|uk|example|test)$", r"(?i)(mail|contact|write)",
    ),
    PersonalKind(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _octets,
        r"^[1-9][0-9]{0,2}(\.(0|[1-9][0-9]{0,2})){3}$", r"^(10|127|172|192)\.", r"(?i)(ip|host|server|address|from)",
    ),
    PersonalKind(
        "card", r"[0-9](?:[\x20-]?[0-9])++", lambda x, digits: F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False),
        r"^([0-9]{13,19}|[0-9]{4}([ -][0-9]{4}){3})$", r"^(4|5[1-5]|2[2-7]|3[47]|6)", r"(?i)(card|visa|pay|credit)",
    ),
    PersonalKind(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x, digits: F.length(digits).between(9, 15),
        r"^\+[1-9][0-9 ()-]+$", r"^\+(1|33|34|44|49)", r"(?i)(phone|tel|call|mobile|fax)",
    ),
    PersonalKind(
        "national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _ANY,
        r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)", r"^[0-7]", r"(?i)(ssn|social|security|id)", False,
    ),
    PersonalKind(
        "iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?![A-Za-z0-9])", lambda x, digits: F.length(digits) >= 10,
        r"^[A-Z]{2}[0-9]{2}[ 0-9]+$", r"^(DE|FR|ES|GB|IT|NL|BE|AT|CH)", r"(?i)(iban|account|konto|bank)", False,
    ),
)
_SPANS = "array<struct<kind:string,start:bigint,end:bigint,votes:string,size:int>>"


def candidate_spans(text: Column, kind: PersonalKind) -> Column:
    """Valid spans of one kind in code points, leftmost first, with the labelers' votes and a length class.

    Splitting at the same pattern gives the text between the matches, so
    running sums over both give the places.
    """

    def places(gaps: Column, found: Column) -> Column:
        begin = F.struct(F.lit(0).cast("bigint").alias("end"), F.array().cast("array<bigint>").alias("starts"))
        after = lambda a, x: let(
            a["end"] + F.length(F.get(gaps, F.size(a["starts"]))),
            lambda start: F.struct((start + F.length(x)).cast("bigint").alias("end"), F.concat(a["starts"], F.array(start)).alias("starts")),
        )
        return F.aggregate(found, begin, after, lambda a: a["starts"])

    def span(x: Column, start: Column, before: Column) -> Column:
        vote = lambda value, pattern: F.when(value.rlike(pattern), "1").otherwise("0")
        return F.struct(
            F.lit(kind.kind).alias("kind"), start.alias("start"), (start + F.length(x)).alias("end"),
            F.concat(vote(x, kind.form), vote(x, kind.listed), vote(F.right(before, F.lit(24)), kind.cues)).alias("votes"),
            F.least(F.length(x) / 4, F.lit(8)).cast("int").alias("size"),
        )

    def judged(gaps: Column, found: Column) -> Column:
        valid = lambda x: kind.valid(x, F.regexp_replace(x, "[^0-9]", ""))
        spans = let(places(gaps, found), lambda starts: F.transform(found, lambda x, i: F.when(valid(x), span(x, F.get(starts, i), F.get(gaps, i)))))
        return F.array_compact(spans)

    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return let(found, lambda found: F.when(F.size(found) == 0, F.array().cast(_SPANS)).otherwise(
        let(F.split(text, kind.pattern, -1), lambda gaps: judged(gaps, found)).cast(_SPANS)
    ))


def estimate_reliability(counts: dict[str, float], rounds: int = 50) -> dict[str, float]:
    """Chance that a span is personal data for each pattern of votes, by expectation-maximisation.

    ``counts`` has how often each pattern such as "101" occurred. Labelers are
    taken as independent given the truth and, at first, as right four times in five.
    """
    labelers = range(len(next(iter(counts), "")))
    right, wrong, prior = [0.8 for _ in labelers], [0.2 for _ in labelers], 0.5
    chance: dict[str, float] = {}
    for _ in range(rounds):
        for votes in counts:
            yes = prior * math.prod(right[j] if votes[j] == "1" else 1 - right[j] for j in labelers)
            no = (1 - prior) * math.prod(wrong[j] if votes[j] == "1" else 1 - wrong[j] for j in labelers)
            chance[votes] = yes / (yes + no)
        total = sum(counts.values())
        true = sum(n * chance[v] for v, n in counts.items())
        right = [(sum(n * chance[v] for v, n in counts.items() if v[j] == "1") + 0.8) / (true + 1) for j in labelers]
        wrong = [(sum(n * (1 - chance[v]) for v, n in counts.items() if v[j] == "1") + 0.2) / (total - true + 1) for j in labelers]
        prior = (true + 1) / (total + 2)
    return chance


def train_span_classifier(cells: list[tuple[str, str, int, int]]) -> dict[str, float]:
    """Chance for every ``kind/votes/size`` cell, from (kind, votes, size, count).

    The labelers' chances serve as soft labels from which the classifier learns
    how much the length of a span says for its kind.
    """
    by_kind: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for kind, votes, _, n in cells:
        by_kind[kind][votes] += n
    chance = {kind: estimate_reliability(counts) for kind, counts in by_kind.items()}
    soft: dict[tuple[str, int], list[float]] = defaultdict(lambda: [0.5, 0.5])
    total: dict[str, list[float]] = defaultdict(lambda: [0.5, 0.5])
    for kind, votes, size, n in cells:
        for i, p in enumerate((1 - chance[kind][votes], chance[kind][votes])):
            soft[kind, size][i] += n * p
            total[kind][i] += n * p
    out = {}
    for kind, votes, size, _ in cells:
        p = min(max(chance[kind][votes], 1e-9), 1 - 1e-9)
        odds = p / (1 - p) * (soft[kind, size][1] / total[kind][1]) / (soft[kind, size][0] / total[kind][0])
        out[f"{kind}/{votes}/{size}"] = odds / (1 + odds)
    return out


def find_personal_data(docs: DataFrame, kinds: tuple[PersonalKind, ...] = KINDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``spans`` (kind, start, end, chance) of every row, by start and then in the order of the kinds.

    A null text counts as empty and has no spans. Repeated rows are returned
    each time; other columns are left out. Only counts per cell of votes and
    length reach the driver, a few hundred at most.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = docs.select(F.col(id_column).alias("id"), F.concat(*(candidate_spans(text, kind) for kind in kinds)).alias("spans"))
    found = stored(found, "personal-data-candidates")
    cells = found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes", "s.size").count().collect()
    chance = train_span_classifier([tuple(row) for row in cells])
    table = F.create_map(*(F.lit(x) for pair in (chance or {"": 0.0}).items() for x in pair))
    order = F.create_map(*(F.lit(x) for i, kind in enumerate(kinds) for x in (kind.kind, i)))
    certain = [kind.kind for kind in kinds if kind.certain]
    scored = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), order[s["kind"]].alias("order"), s["end"].alias("end"), s["kind"].alias("kind"),
        table[F.concat_ws("/", s["kind"], s["votes"], s["size"])].alias("chance"),
    ))
    kept = F.filter(F.array_sort(scored), lambda s: s["kind"].isin(certain) | (s["chance"] >= 0.5))
    return found.select(
        F.col("id").alias(id_column),
        F.transform(kept, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["chance"].alias("chance"))).alias("spans"),
    )

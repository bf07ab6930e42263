"""Find credentials in the versions of many files, scanning every distinct content once.

Contents are addressed by their hash. A ledger, a Parquet folder that only
grows, records which rules in which version have read which content and what
they found. A run scans the pairs of content and rule version that the ledger
lacks, and joins all findings back to every path with that content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import path_exists, work_folder


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more; change ``version`` with the pattern."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    SecretRule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", 1, r"AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", 1, r"[0-9a-f]{32,}"),
    SecretRule("jwt", 2, r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SecretRule("forge", 1, r"(?:gh[pousr]|glpat)[_-][A-Za-z0-9_-]{20,}"),
    SecretRule("chat", 1, r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("pem", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?"),
)
FINDINGS = "array<struct<kind:string,start:bigint,end:bigint>>"


def find_secrets(text: str, rules: tuple[SecretRule, ...] = RULES) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all findings in code points, by start and then in the order of the rules."""
    found = []
    for order, rule in enumerate(rules):
        for match in re.finditer(rule.pattern, text, re.ASCII):
            a, b = match.span(rule.group)
            if b - a >= rule.least:
                found.append((match.start(), order, match.end()))
    return [(rules[order].kind, start, end) for start, order, end in sorted(found)]


def scan_versions(
    docs: DataFrame,
    ledger: str,
    rules: tuple[SecretRule, ...] = RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Findings for every row of ``docs``: ``id_column``, blob and findings, sorted by start.

    ``ledger`` is a folder in shared storage, made on first use; a run appends
    what it scanned. A null text counts as empty. Rows that repeat are
    returned each time but scanned once; other columns are left out.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = rows.withColumn("blob", F.unhex(F.sha2("text", 256)))
    current = [f"{rule.kind}/{rule.version}" for rule in rules]
    known = "blob binary, rule string, findings " + FINDINGS
    read = lambda: spark.read.schema(known).parquet(ledger) if path_exists(spark, ledger) else spark.createDataFrame([], known)

    done = read().where(F.col("rule").isin(current)).groupBy("blob").agg(F.collect_set("rule").alias("done"))
    ever = F.array(*map(F.lit, current))
    todo = (
        rows.groupBy("blob").agg(F.min("id").alias("id"))
        .join(done, "blob", "left")
        .select("blob", "id", F.array_except(ever, F.coalesce("done", F.array().cast("array<string>"))).alias("rules"))
        .where(F.size("rules") > 0)
    )
    new = rows.alias("r").join(todo.alias("t"), F.expr("r.id <=> t.id AND r.blob = t.blob")).select("r.blob", "text", "rules")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [
                (blob, name, [dict(zip(("kind", "start", "end"), x)) for x in find_secrets(text, (rule,))])
                for blob, text, names in zip(batch["blob"], batch["text"], batch["rules"])
                for rule, name in zip(rules, current)
                if name in set(names)
            ]
            yield pd.DataFrame(out, columns=["blob", "rule", "findings"])

    new.mapInPandas(scan, known).write.mode("append").parquet(ledger)

    order = F.create_map(*(x for i, rule in enumerate(rules) for x in (F.lit(rule.kind), F.lit(i))))
    found = (
        read().where(F.col("rule").isin(current) & (F.size("findings") > 0))
        .dropDuplicates(["blob", "rule"])
        .groupBy("blob").agg(F.flatten(F.collect_list("findings")).alias("found"))
        .select("blob", F.array_sort(F.transform("found", lambda x: F.struct(x["start"].alias("start"), order[x["kind"]].alias("order"), x["end"].alias("end"), x["kind"].alias("kind")))).alias("found"))
    )
    return rows.select("id", "blob").join(found, "blob", "left").select(
        F.col("id").alias(id_column),
        "blob",
        F.coalesce(F.transform("found", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))), F.array().cast(FINDINGS)).alias("findings"),
    )


def new_ledger(spark) -> str:
    """A folder for a ledger that starts empty."""
    return work_folder(spark, "secret-ledger")


def redact(text: str | None, findings: list | None, mark: str = "[secret]") -> str | None:
    """The text with every found span, overlapping ones taken together, replaced by ``mark``."""
    if not text or not findings:
        return text
    out, end = [], 0
    for finding in sorted(findings, key=lambda x: (x["start"], x["end"])):
        if finding["start"] >= end:
            out += [text[end : finding["start"]], mark]
        end = max(end, finding["end"])
    return "".join([*out, text[end:]])

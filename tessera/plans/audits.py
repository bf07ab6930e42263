"""Audits of the exports: references between the tables, and corrected checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.temporal import period_start
from tessera.operators.changes import row_changes
from tessera.operators.integrity import audit_reference
from tessera.plans.common import table, venue_from_code
from tessera.sources.schemas import schema_of

#: Which column refers to which.
REFERENCES = {
    "bills.venue_id": "venues.venue_id",
    "readings.venue_id": "venues.venue_id",
    "staffing.venue_id": "venues.venue_id",
    "deliveries.venue_code": "venues.venue_id",
    "bill_lines.bill_id": "bills.bill_id",
    "feedback.bill_id": "bills.bill_id",
    "bill_lines.dish_id": "dishes.dish_id",
}


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reference between the tables: missing keys, keys that lead nowhere, parents nobody names."""
    audits = []
    for child, parent in REFERENCES.items():
        (child_table, key), (parent_table, parent_key) = child.split("."), parent.split(".")
        named = venue_from_code(key) if key == "venue_code" else key
        audit = audit_reference(table(spark, data_dir, child_table), named, table(spark, data_dir, parent_table), parent_key)
        audits.append(audit.select(F.lit(child).alias("child"), F.lit(parent).alias("parent"), "*"))
    return reduce(DataFrame.union, audits)


def _audit_sql(child: str, parent: str) -> str:
    (child_table, key), (parent_table, parent_key) = child.split("."), parent.split(".")
    if key == "venue_code":
        digits = f"regexp_replace(regexp_replace({key}, '^\\s+|\\s+$', '', 'g'), '^V', '')"
        key = f"CASE WHEN regexp_full_match({digits}, '[0-9]+') THEN TRY_CAST({digits} AS BIGINT) END"
    known = f"(SELECT {parent_key} FROM {parent_table} WHERE {parent_key} IS NOT NULL)"
    return f"""
SELECT '{child}' AS child, '{parent}' AS parent, count(*) AS n_rows, count(*) FILTER (WHERE k IS NULL) AS n_missing,
       count(*) FILTER (WHERE k NOT IN {known}) AS n_orphans, count(DISTINCT k) FILTER (WHERE k NOT IN {known}) AS n_orphan_keys,
       (SELECT count(DISTINCT {parent_key}) FROM {parent_table}
        WHERE {parent_key} NOT IN (SELECT q FROM (SELECT {key} AS q FROM {child_table}) WHERE q IS NOT NULL)) AS n_unused
FROM (SELECT {key} AS k FROM {child_table})"""


KEY_INTEGRITY_AUDIT_SQL = "\nUNION ALL".join(_audit_sql(child, parent) for child, parent in REFERENCES.items())


def bill_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each later export of a check changed against the one before."""
    bills = table(spark, data_dir, "bills").repartition("bill_id").dropDuplicates(["bill_id", "exported_at"])
    log = row_changes(bills, ["bill_id"], ["exported_at"])
    before = {"exported_at": "previous_exported_at", "total_bill": "total_before", "tip": "tip_before"}
    old = {new: F.col("previous")[c].alias(new) for c, new in before.items()}
    return log.select(
        "bill_id", "exported_at", old["previous_exported_at"], "changed",
        old["total_before"], F.col("total_bill").alias("total_after"), old["tip_before"], F.col("tip").alias("tip_after"),
    )


_COMPARED = [c for c in schema_of("bills").names if c not in ("bill_id", "exported_at")]
BILL_CORRECTION_LOG_SQL = f"""
WITH b AS (SELECT DISTINCT ON (bill_id, exported_at) * FROM bills),
p AS (SELECT *, {", ".join(f"lag({c}) OVER w AS old_{c}" for c in [*_COMPARED, "exported_at"])} FROM b
      WINDOW w AS (PARTITION BY bill_id ORDER BY exported_at))
SELECT bill_id, exported_at, old_exported_at AS previous_exported_at,
       list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM old_{c} THEN '{c}' END" for c in _COMPARED)}], lambda x: x IS NOT NULL) AS changed,
       old_total_bill AS total_before, total_bill AS total_after, old_tip AS tip_before, tip AS tip_after
FROM p WHERE old_exported_at IS NOT NULL
"""


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue as it was known at the end of that month and of every later one.

    An export adds its amounts to the month its check was opened in, and takes
    them back when a later month's export replaces it. These changes are summed per
    pair of months first, so the running totals are made over a small table.
    """
    bills = table(spark, data_dir, "bills")
    latest = period_start(F.lit(bills.agg(F.max("exported_at")).first()[0]), "month")
    exports = bills.repartition("bill_id").dropDuplicates(["bill_id", "exported_at"])
    month, exported = period_start("opened_at", "month"), period_start("exported_at", "month")
    replaced = F.lead(exported).over(Window.partitionBy("bill_id").orderBy("exported_at"))
    money = [F.coalesce(F.nanvl(c, F.lit(None)), F.lit(0.0)).alias(c) for c in ("total_bill", "tip")]
    states = exports.select(month.alias("month"), exported.alias("from"), replaced.alias("until"), *money)
    turn = F.explode(F.array(F.struct(F.col("from").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign"))))
    changes = (
        states.select("month", "total_bill", "tip", turn.alias("turn")).where("turn.at IS NOT NULL")
        .groupBy("month", F.greatest("month", "turn.at").alias("known_by"))
        .agg(F.sum("turn.sign").alias("bills"), *(F.sum(F.col(c) * F.col("turn.sign")).alias(c) for c in ("total_bill", "tip")))
    )
    months = changes.select("month").distinct().where(F.col("month") <= latest)
    grid = months.select("month", F.explode(F.sequence("month", latest, F.expr("INTERVAL 1 MONTH"))).alias("known_by"))
    so_far = Window.partitionBy("month").orderBy("known_by")

    def total(column: str) -> Column:
        return F.round(F.coalesce(F.sum(column).over(so_far), F.lit(0.0)), 2) + F.lit(0.0)

    known = grid.join(changes, ["month", "known_by"], "left").select(
        "month", "known_by", F.coalesce(F.sum("bills").over(so_far), F.lit(0)).alias("n_bills"), total("total_bill").alias("revenue"), total("tip").alias("tips")
    )
    since = [F.round(F.col(c) - F.lag(c).over(so_far), 2).alias(f"{c}_change") for c in ("revenue", "tips")]
    return known.select("*", *since)


_KNOWN = "round(coalesce(sum({0}) FILTER (WHERE NOT isnan({0})), 0), 2)"
REVENUE_RESTATEMENT_SQL = f"""
WITH m AS (SELECT DISTINCT CAST(date_trunc('month', opened_at) AS DATE) AS month FROM bills),
g AS (SELECT month, CAST(unnest(generate_series(month, (SELECT date_trunc('month', max(exported_at)) FROM bills), INTERVAL 1 MONTH)) AS DATE) AS known_by FROM m),
k AS (SELECT DISTINCT known_by FROM g),
s AS (SELECT DISTINCT ON (known_by, bill_id) known_by, opened_at, total_bill, tip
      FROM k JOIN bills ON exported_at < known_by + INTERVAL 1 MONTH ORDER BY known_by, bill_id, exported_at DESC),
t AS (SELECT month, g.known_by, count(opened_at) AS n_bills, {_KNOWN.format('total_bill')} AS revenue, {_KNOWN.format('tip')} AS tips
      FROM g LEFT JOIN s ON s.known_by = g.known_by AND date_trunc('month', opened_at) = month GROUP BY ALL)
SELECT *, round(revenue - lag(revenue) OVER w, 2) AS revenue_change, round(tips - lag(tips) OVER w, 2) AS tips_change
FROM t WINDOW w AS (PARTITION BY month ORDER BY known_by)
"""

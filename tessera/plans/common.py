"""Building blocks shared by the jobs: current rows and de-duplicated inputs.

The exports are dirty: bills are re-sent and corrected, lines, readings,
deliveries and answers repeat exactly. These functions turn them into the
clean views most reports start from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import safe_divide, strip_blank
from tessera.operators.latest import latest_per_key
from tessera.sources.tables import load_table

# The survey questions, in report order.
QUESTIONS = ["food", "service", "value", "ambience", "wait"]

# Order lines that one task compares to find repeats.
LINES_PER_TASK = 500_000

# Weekday columns of a staffing plan, Monday first, with their day offset.
WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One export table with its declared schema."""
    return load_table(spark, data_dir, name)


def current_checks(bills: DataFrame) -> DataFrame:
    """One row per check: the export with the greatest ``exported_at``.

    Rows equal in (bill_id, exported_at) are copies, so ties are harmless.
    """
    return latest_per_key(bills, ["bill_id"], [F.col("exported_at").desc()])


def distinct_lines(lines: DataFrame, task_rows: int = LINES_PER_TASK) -> DataFrame:
    """Order lines with exact repeats removed, hash-partitioned by ``bill_id``.

    A line is identified by (bill_id, line_no). Partitioning on bill_id
    alone before dropping repeats lets joins and aggregates by check reuse
    this shuffle instead of adding one. A task holds its lines in memory to
    find repeats, so there are as many partitions as leave it about
    ``task_rows`` of them, if the session's number of partitions is too low.
    """
    parts = -(-lines.count() // task_rows)
    few = parts <= int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = lines.repartition("bill_id") if few else lines.repartition(parts, "bill_id")
    return spread.dropDuplicates(["bill_id", "line_no"])


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Sensor readings with exact repeats removed; (sensor_id, read_at) is the key."""
    return readings.dropDuplicates(["sensor_id", "read_at"])


def distinct_deliveries(deliveries: DataFrame) -> DataFrame:
    """Delivery rows with re-delivered files counted once; key (source_file, line_no)."""
    return deliveries.dropDuplicates(["source_file", "line_no"])


def distinct_feedback(feedback: DataFrame) -> DataFrame:
    """Survey answers with exact repeats removed; key (response_id, question, answered_at)."""
    return feedback.dropDuplicates(["response_id", "question", "answered_at"])


def current_plans(staffing: DataFrame) -> DataFrame:
    """One plan per venue and week: highest version, then latest, then greatest id."""
    return latest_per_key(
        staffing,
        ["venue_id", "week_start"],
        [F.col("plan_version").desc(), F.col("created_at").desc(), F.col("plan_id").desc()],
    )


def venue_from_code(code: Column | str) -> Column:
    """A venue code such as '1017', ' 1017 ' or 'V1017' as a BIGINT; else NULL."""
    t = strip_blank(code)
    digits = F.regexp_replace(t, r"^V", "")
    return F.when(digits.rlike(r"^[0-9]+$"), digits.try_cast("bigint"))


def normalized_question(question: Column | str) -> Column:
    """Question text trimmed and lower-cased ('SERVICE ' -> 'service')."""
    return F.lower(strip_blank(question))


def tip_rate(tip: str = "tip", total: str = "total_bill") -> Column:
    """tip / total_bill; NULL when either is missing or the total is 0."""
    return safe_divide(tip, total)


# DuckDB building blocks for the SQL that states the jobs' results.
CURRENT_CHECKS_CTE = (
    "current_checks AS (SELECT * FROM bills "
    "QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY exported_at DESC) = 1)"
)


def total_sql(expr: str, filter_sql: str = "", over: str = "") -> str:
    """SQL for a sum as DOUBLE without NaN values, 0 when nothing is present."""
    agg = f"sum(CASE WHEN isnan(CAST({expr} AS DOUBLE)) THEN NULL ELSE {expr} END)"
    if filter_sql:
        agg += f" FILTER (WHERE {filter_sql})"
    if over:
        agg += f" OVER {over}"
    return f"CAST(coalesce({agg}, 0) AS DOUBLE)"


def nan_null_sql(col: str) -> str:
    """SQL showing NaN as NULL."""
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


def tip_rate_sql(tip: str = "tip", total: str = "total_bill") -> str:
    """SQL for tip / total_bill with NULL for missing values and a zero total."""
    return (
        f"CASE WHEN {tip} IS NULL OR {total} IS NULL OR isnan({tip}) OR isnan({total}) "
        f"OR {total} = 0 THEN NULL ELSE {tip} / {total} END"
    )

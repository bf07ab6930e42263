"""Weekly staffing plans: the current plan per venue and week, wide to long,
and guests served per planned staff hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import safe_divide
from tessera.operators.reshape import melt, stack
from tessera.plans.common import CURRENT_CHECKS_CTE, WEEKDAYS, current_checks, current_plans, table


def staffing_current_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One plan per venue and week: highest version, then latest creation, then id."""
    return current_plans(table(spark, data_dir, "staffing"))


_CURRENT_PLANS_SQL = """current_plans AS (SELECT * FROM staffing QUALIFY row_number() OVER (
  PARTITION BY venue_id, week_start ORDER BY plan_version DESC, created_at DESC, plan_id DESC) = 1)"""

STAFFING_CURRENT_PLAN_SQL = f"WITH {_CURRENT_PLANS_SQL} SELECT * FROM current_plans"


def _with_work_date(long: DataFrame) -> DataFrame:
    offset = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("weekday")) - 1
    return long.withColumn("work_date", F.date_add(F.col("week_start"), offset.cast("int")))


def staffing_hours_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide weekly plan melted to one row per plan and weekday, with its date."""
    staffing = table(spark, data_dir, "staffing")
    long = melt(staffing, ["plan_id", "venue_id", "week_start"], WEEKDAYS, "weekday", "hours")
    return _with_work_date(long).select("plan_id", "venue_id", "week_start", "weekday", "work_date", "hours")


STAFFING_HOURS_LONG_SQL = "\nUNION ALL\n".join(
    f"SELECT plan_id, venue_id, week_start, '{d}' AS weekday, CAST(week_start + INTERVAL {i} DAY AS DATE) AS work_date, "
    f"{d} AS hours FROM staffing"
    for i, d in enumerate(WEEKDAYS)
)


def staffing_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday columns stacked into rows; missing cells dropped, zero kept."""
    staffing = table(spark, data_dir, "staffing")
    return stack(staffing, ["plan_id"], WEEKDAYS, "weekday", "hours")


STAFFING_STACK_SQL = "\nUNION ALL\n".join(
    f"SELECT plan_id, '{d}' AS weekday, {d} AS hours FROM staffing WHERE {d} IS NOT NULL" for d in WEEKDAYS
)


def covers_per_staff_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests per planned staff hour, per venue and plan day.

    Current plans are melted to days; current checks are summed per venue
    and day (combined per partition) before they meet the plan days.
    """
    plans = current_plans(table(spark, data_dir, "staffing"))
    days = _with_work_date(melt(plans, ["venue_id", "week_start"], WEEKDAYS, "weekday", "hours"))
    checks = current_checks(table(spark, data_dir, "bills"))
    covers = checks.groupBy("venue_id", F.to_date("opened_at").alias("work_date")).agg(
        F.sum("party_size").cast("bigint").alias("covers")
    )
    joined = days.join(covers, ["venue_id", "work_date"], "left").withColumn(
        "covers", F.coalesce(F.col("covers"), F.lit(0).cast("bigint"))
    )
    return joined.select(
        "venue_id", "work_date", "hours", "covers", safe_divide("covers", "hours").alias("covers_per_hour")
    )


COVERS_PER_STAFF_HOUR_SQL = f"""
WITH {_CURRENT_PLANS_SQL}, {CURRENT_CHECKS_CTE},
days AS ({' UNION ALL '.join(
    f"SELECT venue_id, CAST(week_start + INTERVAL {i} DAY AS DATE) AS work_date, {d} AS hours FROM current_plans"
    for i, d in enumerate(WEEKDAYS))}),
c AS (SELECT venue_id, CAST(opened_at AS DATE) AS work_date, CAST(sum(party_size) AS BIGINT) AS covers
      FROM current_checks GROUP BY 1, 2)
SELECT days.venue_id, days.work_date, days.hours, coalesce(c.covers, 0) AS covers,
       CASE WHEN days.hours IS NULL OR days.hours = 0 OR isnan(days.hours) THEN NULL
            ELSE coalesce(c.covers, 0) / days.hours END AS covers_per_hour
FROM days LEFT JOIN c ON days.venue_id = c.venue_id AND days.work_date = c.work_date
"""

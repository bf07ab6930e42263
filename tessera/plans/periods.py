"""Reports by calendar period: revenue by week, month and quarter, unusual
days, payout dates in local time, and staffing plans week by week."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.temporal import period_start, timestamp_from_number, duration_from_number
from tessera.functions.numeric import strip_blank
from tessera.operators.aggregate import groupby_aggregate, groupby_transform, total
from tessera.operators.joins import merge
from tessera.operators.labels import set_axis
from tessera.operators.latest import latest_per_key
from tessera.operators.timeseries import asfreq, date_range, grid, resample, rolling_rows, shift_rows
from tessera.plans.common import CURRENT_CHECKS_CTE, WEEKDAYS, current_checks, nan_null_sql, table, total_sql
from tessera.sources.schemas import schema_of

#: How many periods lie between one and the same a year later.
A_YEAR = {"week": 52, "month": 12, "quarter": 4}

#: The zone of the tills' clocks, and the days between two card payouts.
TILL_ZONE, PAYOUT_DAYS = "Europe/Berlin", 14


def _venue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks and revenue per venue and day: small, as a day's checks are summed first."""
    bills = table(spark, data_dir, "bills").select("bill_id", "venue_id", "opened_at", "total_bill", "exported_at")
    checks = current_checks(bills).withColumn("day", F.to_date("opened_at"))
    return groupby_aggregate(checks, ["venue_id", "day"], {"n_bills": ("size", None), "revenue": ("sum", "total_bill")})


def region_period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per region by calendar week, month and quarter, beside the period before and a year earlier.

    Every period between a region's first and last has a row, so the one
    before is the row before, and the one a year earlier stands a fixed
    number of rows up.
    """
    regions = table(spark, data_dir, "venues").select("venue_id", "region")
    days = merge(_venue_days(spark, data_dir), regions, "inner", on=["venue_id"])
    sums = {"n_bills": ("sum", "n_bills"), "revenue": ("sum", "revenue")}
    reports = []
    for step, a_year in A_YEAR.items():
        periods = resample(days, "day", step, sums, by=["region"])
        for name, back in (("previous", 1), ("year_ago", a_year)):
            periods = shift_rows(periods, ["revenue"], back, ["period_start"], ["region"], prefix=f"{name}_")
        reports.append(periods.withColumn("step", F.lit(step)))
    return reduce(DataFrame.unionByName, reports).select(
        "region", "step", "period_start", "n_bills", "revenue", "previous_revenue", "year_ago_revenue"
    )


REGION_PERIOD_REPORT_SQL = f"""
WITH {CURRENT_CHECKS_CTE},
steps AS (SELECT * FROM (VALUES ('week', INTERVAL 7 DAY, INTERVAL 364 DAY), ('month', INTERVAL 1 MONTH, INTERVAL 1 YEAR),
                                ('quarter', INTERVAL 3 MONTH, INTERVAL 1 YEAR)) AS t(step, one, a_year)),
c AS (SELECT v.region, s.step, CAST(date_trunc(s.step, b.opened_at) AS DATE) AS period_start, {nan_null_sql('b.total_bill')} AS t
      FROM current_checks b JOIN venues v USING (venue_id) CROSS JOIN steps s),
sums AS (SELECT region, step, period_start, count(*) AS n, {total_sql('t')} AS revenue FROM c GROUP BY ALL),
bounds AS (SELECT region, step, min(period_start) AS lo, max(period_start) AS hi FROM sums GROUP BY ALL),
grid AS (SELECT region, step, CAST(unnest(generate_series(lo, hi, one)) AS DATE) AS period_start, one, a_year FROM bounds JOIN steps USING (step)),
full_report AS (SELECT g.*, coalesce(n, 0) AS n_bills, coalesce(revenue, 0) AS revenue FROM grid g LEFT JOIN sums USING (region, step, period_start))
SELECT f.region, f.step, f.period_start, f.n_bills, f.revenue, p.revenue AS previous_revenue, y.revenue AS year_ago_revenue
FROM full_report f
LEFT JOIN full_report p ON p.region = f.region AND p.step = f.step AND p.period_start = f.period_start - f.one
LEFT JOIN full_report y ON y.region = f.region AND y.step = f.step AND y.period_start = f.period_start - f.a_year
"""


def venue_unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each venue's daily revenue beside what its centred weekly trend and weekday pattern expect.

    A day is unusual if it is off by more than three times the venue's usual
    difference (root mean square).
    """
    daily = _venue_days(spark, data_dir).select("venue_id", "day", "revenue")
    bounds = daily.groupBy("venue_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = grid(bounds, "lo", "hi", "day", by=["venue_id"]).join(daily, ["venue_id", "day"], "left")
    days = days.withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    trended = rolling_rows(days, "revenue", 7, ["mean"], ["day"], ["venue_id"], prefix="", center=True).withColumnRenamed("mean_7", "trend")
    shares = trended.withColumns({"weekday": F.weekday("day"), "share": F.when(F.col("trend") >= 0.01, F.col("revenue") / F.col("trend"))})
    expected = groupby_transform(shares, ["venue_id", "weekday"], {"weekday_factor": ("mean", "share")}).withColumn(
        "expected", F.col("trend") * F.col("weekday_factor")
    )
    off = expected.withColumn("off", F.col("revenue") - F.col("expected")).withColumn("squared", F.col("off") * F.col("off"))
    judged = groupby_transform(off, ["venue_id"], {"usual": ("mean", "squared")})
    unusual = F.coalesce(F.abs("off") > 3 * F.sqrt("usual"), F.lit(False))
    return judged.select("venue_id", "day", "revenue", "trend", "weekday_factor", "expected", unusual.alias("is_unusual"))


VENUE_UNUSUAL_DAYS_SQL = f"""
WITH {CURRENT_CHECKS_CTE},
c AS (SELECT venue_id, CAST(opened_at AS DATE) AS day, {nan_null_sql('total_bill')} AS t FROM current_checks),
daily AS (SELECT venue_id, day, {total_sql('t')} AS revenue FROM c GROUP BY 1, 2),
b AS (SELECT venue_id, min(day) AS lo, max(day) AS hi FROM daily GROUP BY 1),
g AS (SELECT venue_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
f AS (SELECT venue_id, day, coalesce(revenue, 0) AS revenue FROM g LEFT JOIN daily USING (venue_id, day)),
t AS (SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(revenue) OVER w END AS trend FROM f
      WINDOW w AS (PARTITION BY venue_id ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
e AS (SELECT *, avg(CASE WHEN trend >= 0.01 THEN revenue / trend END) OVER (PARTITION BY venue_id, isodow(day)) AS weekday_factor FROM t),
x AS (SELECT *, trend * weekday_factor AS expected FROM e)
SELECT venue_id, day, revenue, trend, weekday_factor, expected,
  coalesce(abs(revenue - expected) > 3 * sqrt(avg((revenue - expected) * (revenue - expected)) OVER (PARTITION BY venue_id)), false) AS is_unusual
FROM x
"""


def card_payout_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fortnightly card payouts up to the latest card check: window, instant in UTC and amount.

    Cut-offs are midnights on the tills' clocks, so a window across a clock
    change is an hour longer or shorter. One aggregate job finds the span.
    """
    checks = current_checks(table(spark, data_dir, "bills")).where(F.lower(strip_blank("payment")) == "card")
    first, last = checks.agg(F.min(F.to_date("opened_at")), F.date_add(F.max(F.to_date("opened_at")), 1)).first()
    windows = 0 if first is None else -(-(last - first).days // PAYOUT_DAYS)
    ends = date_range(spark, end=last or "1970-01-01", periods=windows, freq=f"{PAYOUT_DAYS}d", name="paid_at", tz=TILL_ZONE)
    schedule = ends.select(F.date_sub(F.to_date("paid_at"), PAYOUT_DAYS).alias("window_start"), "paid_at_utc")
    back = F.ceil(F.datediff(F.lit(last), F.to_date("opened_at")) / PAYOUT_DAYS).cast("int")
    sums = checks.groupBy(F.date_sub(F.lit(last), back * PAYOUT_DAYS).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), (total(F.col("total_bill")) + total(F.col("tip"))).alias("sum")
    )
    return schedule.join(sums, "window_start", "left").select(
        "window_start", "paid_at_utc", F.coalesce("n", F.lit(0)).alias("n_bills"), F.coalesce("sum", F.lit(0.0)).alias("amount")
    )


CARD_PAYOUT_SCHEDULE_SQL = f"""
WITH {CURRENT_CHECKS_CTE},
c AS (SELECT CAST(opened_at AS DATE) AS day, {nan_null_sql('total_bill')} AS t, {nan_null_sql('tip')} AS tip FROM current_checks
      WHERE lower(regexp_replace(payment, '^\\s+|\\s+$', '', 'g')) = 'card'),
b AS (SELECT min(day) AS lo, CAST(max(day) + INTERVAL 1 DAY AS DATE) AS hi FROM c),
w AS (SELECT CAST(hi - to_days(CAST(14 * k AS INTEGER)) AS DATE) AS window_start, CAST(hi - to_days(CAST(14 * (k - 1) AS INTEGER)) AS TIMESTAMP) AS paid_at
      FROM b, unnest(range(1, CAST(ceil((hi - lo) / 14.0) AS BIGINT) + 1)) AS r(k))
SELECT window_start, CAST(timezone('UTC', timezone('Europe/Berlin', paid_at)) AS TIMESTAMP) AS paid_at_utc,
       count(day) AS n_bills, {total_sql('t')} + {total_sql('tip')} AS amount
FROM w LEFT JOIN c ON day >= window_start AND day < paid_at
GROUP BY ALL
"""


def staffing_week_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each venue's weekly staffing calendar, weeks without a plan taking over the whole last plan."""
    plans = table(spark, data_dir, "staffing").withColumn("week", period_start("week_start", "week"))
    newest = [F.col(c).desc() for c in ("plan_version", "created_at", "plan_id")]
    current = latest_per_key(plans, ["venue_id", "week"], newest).withColumn("own_week", F.col("week"))
    rolled = asfreq(current, "week", "week", ["plan_id", *WEEKDAYS, "own_week"], ["venue_id"], method="ffill", whole_rows=True)
    carried = (F.datediff("week", "own_week") / 7).cast("int").alias("weeks_carried")
    return rolled.select("venue_id", "week", "plan_id", *WEEKDAYS, carried)


STAFFING_WEEK_ROLL_SQL = f"""
WITH p AS (SELECT *, CAST(date_trunc('week', week_start) AS DATE) AS week FROM staffing
           QUALIFY row_number() OVER (PARTITION BY venue_id, date_trunc('week', week_start) ORDER BY plan_version DESC, created_at DESC, plan_id DESC) = 1),
b AS (SELECT venue_id, min(week) AS lo, max(week) AS hi FROM p GROUP BY 1),
g AS (SELECT venue_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM b)
SELECT g.venue_id, g.week, p.plan_id, {', '.join(f'p.{d}' for d in WEEKDAYS)}, CAST((g.week - p.week) // 7 AS INTEGER) AS weeks_carried
FROM g ASOF JOIN p ON g.venue_id = p.venue_id AND g.week >= p.week
"""


def import_staffing_sheet(sheet: DataFrame) -> DataFrame:
    """Staffing plans from a spreadsheet: columns by position, dates as day numbers, hours as durations in microseconds.

    Spreadsheets count days from 1899-12-30, the time of day as a fraction;
    times are rounded to the nearest second. A sheet with another number of
    columns fails.
    """
    named = set_axis(sheet, schema_of("staffing").names, axis=1)
    moments = {c: timestamp_from_number(c, "d", "1899-12-30", round_to="s") for c in ("week_start", "created_at")}
    return named.withColumns({
        "week_start": F.to_date(moments["week_start"]),
        "created_at": moments["created_at"],
        **{day: duration_from_number(day, "h") for day in WEEKDAYS},
    })

"""Per-venue trends over current checks: daily series, moving windows, lags,
group statistics and approximate summaries.

Venues are skewed (one venue holds about a tenth of all checks), so nothing
here gathers a venue's checks in one task: daily series are aggregated
before any window, the 24-hour window is split into day buckets, and group
statistics are aggregated and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import safe_divide
from tessera.operators.aggregate import groupby_aggregate, groupby_transform
from tessera.operators.binning import bar_scale
from tessera.operators.joins import reindex
from tessera.operators.timeseries import FIXED_FREQ_MICROS, grid, rolling_time, shift_rows
from tessera.plans.common import (
    CURRENT_CHECKS_CTE,
    current_checks,
    total_sql,
    nan_null_sql,
    table,
    tip_rate,
    tip_rate_sql,
)

FLAGSHIP_VENUE = 1017


def _checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_checks(table(spark, data_dir, "bills"))


def venue_day_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship venue's daily check counts on the full calendar, 0 where absent.

    The calendar runs from the earliest to the latest opening date over all
    current checks.
    """
    checks = _checks(spark, data_dir).withColumn("day", F.to_date("opened_at"))
    bounds = checks.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    labels = grid(bounds, "lo", "hi", "day")
    counts = (
        checks.where(F.col("venue_id") == FLAGSHIP_VENUE)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_bills"))
    )
    return reindex(counts, ["day"], labels, fill_value={"n_bills": 0})


VENUE_DAY_REINDEX_SQL = f"""
WITH {CURRENT_CHECKS_CTE},
b AS (SELECT min(CAST(opened_at AS DATE)) AS lo, max(CAST(opened_at AS DATE)) AS hi FROM current_checks),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
c AS (SELECT CAST(opened_at AS DATE) AS day, count(*) AS n FROM current_checks
      WHERE venue_id = {FLAGSHIP_VENUE} GROUP BY 1)
SELECT d.day, coalesce(c.n, 0) AS n_bills FROM d LEFT JOIN c ON d.day = c.day
"""


def venue_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per venue, every day present, with a 7-day mean and the prior day.

    Checks are first reduced to one row per venue and day, so the windows
    run over at most one row per calendar day of a venue.
    """
    checks = _checks(spark, data_dir).withColumn("day", F.to_date("opened_at"))
    daily = groupby_aggregate(
        checks, ["venue_id", "day"], {"n_bills": ("size", None), "revenue": ("sum", "total_bill")}
    )
    bounds = daily.groupBy("venue_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = grid(bounds, "lo", "hi", "day", by=["venue_id"])
    full = days.join(daily, ["venue_id", "day"], "left").withColumns(
        {
            "n_bills": F.coalesce(F.col("n_bills"), F.lit(0).cast("bigint")),
            "revenue": F.coalesce(F.col("revenue"), F.lit(0.0)),
        }
    )
    w = Window.partitionBy("venue_id").orderBy("day")
    week = w.rowsBetween(-6, 0)
    return full.select(
        "venue_id",
        "day",
        "n_bills",
        "revenue",
        F.when(F.count(F.lit(1)).over(week) == 7, F.avg("revenue").over(week)).alias("revenue_7d_mean"),
        F.lag("revenue", 1).over(w).alias("prev_day_revenue"),
    )


VENUE_DAILY_TREND_SQL = f"""
WITH {CURRENT_CHECKS_CTE},
c AS (SELECT venue_id, CAST(opened_at AS DATE) AS day, {nan_null_sql('total_bill')} AS t FROM current_checks),
daily AS (SELECT venue_id, day, count(*) AS n_bills, {total_sql('t')} AS revenue FROM c GROUP BY 1, 2),
b AS (SELECT venue_id, min(day) AS lo, max(day) AS hi FROM daily GROUP BY 1),
d AS (SELECT venue_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
f AS (SELECT d.venue_id, d.day, coalesce(daily.n_bills, 0) AS n_bills, coalesce(daily.revenue, 0) AS revenue
      FROM d LEFT JOIN daily ON d.venue_id = daily.venue_id AND d.day = daily.day)
SELECT venue_id, day, n_bills, revenue,
  CASE WHEN count(*) OVER w7 = 7 THEN avg(revenue) OVER w7 END AS revenue_7d_mean,
  lag(revenue) OVER w AS prev_day_revenue
FROM f
WINDOW w AS (PARTITION BY venue_id ORDER BY day),
       w7 AS (PARTITION BY venue_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def venue_rolling_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current check, its venue's check count and revenue over (t - 24h, t]."""
    checks = _checks(spark, data_dir).select("bill_id", "venue_id", "opened_at", "total_bill")
    rolled = rolling_time(
        checks,
        "opened_at",
        FIXED_FREQ_MICROS["d"],
        {"bills_24h": ("size", None), "revenue_24h": ("sum", "total_bill")},
        by=["venue_id"],
    )
    return rolled.select("bill_id", "venue_id", "opened_at", "bills_24h", "revenue_24h")


VENUE_ROLLING_24H_SQL = f"""
WITH {CURRENT_CHECKS_CTE},
c AS (SELECT bill_id, venue_id, opened_at, {nan_null_sql('total_bill')} AS t FROM current_checks)
SELECT bill_id, venue_id, opened_at, count(*) OVER w AS bills_24h, {total_sql('t', over='w')} AS revenue_24h
FROM c
WINDOW w AS (PARTITION BY venue_id ORDER BY opened_at
             RANGE BETWEEN to_microseconds(86399999999) PRECEDING AND CURRENT ROW)
"""


def shift_server_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current check with a server, that server's previous check and its opening time.

    Lags run per server and day; a day's first check takes the server's last
    check of its previous working day, so a busy server is not one task.
    """
    checks = _checks(spark, data_dir).where(F.col("server_id").isNotNull())
    shifted = shift_rows(
        checks.select("bill_id", "server_id", "opened_at"),
        ["bill_id", "opened_at"],
        1,
        ["opened_at", "bill_id"],
        by=["server_id"],
        bucket=F.to_date("opened_at"),
    )
    return shifted.select("bill_id", "server_id", "opened_at", "prev_bill_id", "prev_opened_at")


SHIFT_SERVER_GAP_SQL = f"""
WITH {CURRENT_CHECKS_CTE}
SELECT bill_id, server_id, opened_at, lag(bill_id) OVER w AS prev_bill_id, lag(opened_at) OVER w AS prev_opened_at
FROM current_checks WHERE server_id IS NOT NULL
WINDOW w AS (PARTITION BY server_id ORDER BY opened_at, bill_id)
"""


def bill_tip_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current check's tip-rate z-score within its venue.

    The venue mean and spread are aggregated per venue and joined back, so
    a hot venue is combined per partition instead of windowed in one task.
    """
    checks = _checks(spark, data_dir).select("bill_id", "venue_id", tip_rate().alias("tip_rate"))
    with_stats = groupby_transform(
        checks, ["venue_id"], {"venue_mean": ("mean", "tip_rate"), "venue_std": ("std", "tip_rate")}
    )
    z = safe_divide(F.col("tip_rate") - F.col("venue_mean"), F.col("venue_std"))
    return with_stats.select("bill_id", "venue_id", "tip_rate", "venue_mean", "venue_std", z.alias("z"))


BILL_TIP_ZSCORE_SQL = f"""
WITH {CURRENT_CHECKS_CTE},
c AS (SELECT bill_id, venue_id, {tip_rate_sql()} AS tip_rate FROM current_checks),
s AS (SELECT venue_id, avg(tip_rate) AS venue_mean, stddev_samp(tip_rate) AS venue_std FROM c GROUP BY 1)
SELECT c.bill_id, c.venue_id, c.tip_rate, s.venue_mean, s.venue_std,
  CASE WHEN s.venue_std = 0 THEN NULL ELSE (c.tip_rate - s.venue_mean) / s.venue_std END AS z
FROM c LEFT JOIN s ON c.venue_id = s.venue_id
"""


def venue_revenue_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each venue's revenue scaled to 0..100 between the least and greatest venue."""
    checks = _checks(spark, data_dir)
    revenue = groupby_aggregate(checks, ["venue_id"], {"revenue": ("sum", "total_bill")})
    return bar_scale(revenue, "revenue", name="bar", width=100.0)


VENUE_REVENUE_BARS_SQL = f"""
WITH {CURRENT_CHECKS_CTE},
r AS (SELECT venue_id, {total_sql(nan_null_sql('total_bill'))} AS revenue FROM current_checks GROUP BY 1),
m AS (SELECT min(revenue) AS lo, max(revenue) AS hi FROM r)
SELECT venue_id, revenue, CASE WHEN hi = lo THEN NULL ELSE 100 * (revenue - lo) / (hi - lo) END AS bar
FROM r CROSS JOIN m
"""

# Percentiles of the tip-rate report, and the rank accuracy of the sketch.
TIP_RATE_QUANTILES = [0.1, 0.5, 0.9]
QUANTILE_ACCURACY = 10_000


def venue_tip_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th tip-rate percentiles per venue.

    A mergeable quantile sketch per venue (relative rank error 1/10000), so
    a hot venue is summarised per partition and only sketches move.
    """
    checks = _checks(spark, data_dir)
    rate = F.when(F.col("total_bill") > 0, tip_rate())
    rated = checks.select("venue_id", rate.alias("tip_rate")).where(F.col("tip_rate").isNotNull())
    q = F.percentile_approx("tip_rate", TIP_RATE_QUANTILES, QUANTILE_ACCURACY)
    return rated.groupBy("venue_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "venue_id", "n", *[F.col("q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(TIP_RATE_QUANTILES)]
    )


def venue_servers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct servers per venue over all exports (HyperLogLog++, 1% error)."""
    bills = table(spark, data_dir, "bills")
    return bills.groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("server_id", rsd=0.01).alias("approx_servers"),
    )


# A pause longer than this between a server's checks starts a new shift.
SHIFT_BREAK_HOURS = 4


def server_shift_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current checks grouped into server shifts: a new shift starts after a pause
    of more than four hours between a server's checks.

    shift_no counts a server's shifts from 1. The lag and the running count
    both run per server and day with per-day carries, so a busy server is
    never one task.
    """
    from tessera.functions.temporal import epoch_micros
    from tessera.operators.timeseries import expanding_sum

    checks = _checks(spark, data_dir).where(F.col("server_id").isNotNull()).select(
        "bill_id", "server_id", "opened_at"
    )
    day = F.to_date("opened_at")
    lagged = shift_rows(checks, ["opened_at"], 1, ["opened_at", "bill_id"], by=["server_id"], bucket=day)
    pause = epoch_micros(F.col("opened_at")) - epoch_micros(F.col("prev_opened_at"))
    starts = lagged.withColumn(
        "new_shift",
        F.when(F.col("prev_opened_at").isNull() | (pause > F.lit(SHIFT_BREAK_HOURS * 3_600_000_000)), 1).otherwise(0),
    )
    numbered = expanding_sum(
        starts, "new_shift", ["opened_at", "bill_id"], by=["server_id"], name="shift_no", bucket=day
    )
    return numbered.select("bill_id", "server_id", "opened_at", F.col("shift_no").cast("bigint").alias("shift_no"))


SERVER_SHIFT_SESSIONS_SQL = f"""
WITH {CURRENT_CHECKS_CTE},
c AS (SELECT bill_id, server_id, opened_at,
             lag(opened_at) OVER (PARTITION BY server_id ORDER BY opened_at, bill_id) AS prev FROM current_checks
      WHERE server_id IS NOT NULL)
SELECT bill_id, server_id, opened_at,
       CAST(sum(CASE WHEN prev IS NULL OR epoch_us(opened_at) - epoch_us(prev) > {SHIFT_BREAK_HOURS * 3_600_000_000}
                     THEN 1 ELSE 0 END)
            OVER (PARTITION BY server_id ORDER BY opened_at, bill_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS shift_no
FROM c
"""


def venue_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current checks per venue, weekday and clock hour of opening, with the
    mean party size: the weekly demand curve used to plan staff.

    Checks are counted per (venue, weekday, hour), combined per partition.
    """
    checks = _checks(spark, data_dir)
    return checks.groupBy(
        "venue_id",
        F.date_format("opened_at", "EEE").alias("weekday"),
        F.hour("opened_at").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n_bills"), F.avg("party_size").alias("mean_party_size"))


VENUE_HOURLY_LOAD_SQL = f"""
WITH {CURRENT_CHECKS_CTE}
SELECT venue_id, strftime(opened_at, '%a') AS weekday, CAST(hour(opened_at) AS INTEGER) AS hour,
       count(*) AS n_bills, avg(party_size) AS mean_party_size
FROM current_checks GROUP BY 1, 2, 3
"""


def venue_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each venue's current checks per payment method (trimmed,
    lower-cased; a missing method is its own group).

    Checks are counted per (venue, method) first; the venue totals come from
    that small table, so the share needs no window over checks.
    """
    from tessera.functions.numeric import strip_blank

    checks = _checks(spark, data_dir)
    counts = checks.groupBy("venue_id", F.lower(strip_blank("payment")).alias("payment")).agg(
        F.count(F.lit(1)).alias("n_bills")
    )
    totals = counts.groupBy("venue_id").agg(F.sum("n_bills").alias("_venue_bills"))
    return counts.join(totals, "venue_id").select(
        "venue_id", "payment", "n_bills", (F.col("n_bills") / F.col("_venue_bills")).alias("share")
    )


VENUE_PAYMENT_MIX_SQL = f"""
WITH {CURRENT_CHECKS_CTE},
c AS (SELECT venue_id, lower(regexp_replace(payment, '^\\s+|\\s+$', '', 'g')) AS payment, count(*) AS n_bills
      FROM current_checks GROUP BY 1, 2)
SELECT venue_id, payment, n_bills, n_bills / sum(n_bills) OVER (PARTITION BY venue_id) AS share FROM c
"""


def late_export_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue and opening month: hours from a check's opening to its first
    export, to measure till export delays.

    Each check's first export is found by a per-check minimum (combined per
    partition); lags are then averaged per venue and month.
    """
    from tessera.functions.temporal import epoch_micros

    bills = table(spark, data_dir, "bills")
    first = bills.groupBy("bill_id").agg(
        F.min("exported_at").alias("first_export"),
        F.min_by("opened_at", "exported_at").alias("opened_at"),
        F.min_by("venue_id", "exported_at").alias("venue_id"),
    )
    lag = (epoch_micros(F.col("first_export")) - epoch_micros(F.col("opened_at"))) / F.lit(3_600_000_000.0)
    return first.groupBy("venue_id", F.date_format("opened_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_bills"),
        F.avg(lag).alias("mean_lag_hours"),
        F.max(lag).alias("max_lag_hours"),
    )


LATE_EXPORT_LAG_SQL = """
WITH f AS (SELECT bill_id, min(exported_at) AS first_export, arg_min(opened_at, exported_at) AS opened_at,
                  arg_min(venue_id, exported_at) AS venue_id FROM bills GROUP BY bill_id)
SELECT venue_id, strftime(opened_at, '%Y-%m') AS month, count(*) AS n_bills,
       avg((epoch_us(first_export) - epoch_us(opened_at)) / 3600000000.0) AS mean_lag_hours,
       max((epoch_us(first_export) - epoch_us(opened_at)) / 3600000000.0) AS max_lag_hours
FROM f GROUP BY 1, 2
"""


def tip_rate_by_party_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median tip rate per venue and party-size band over current checks.

    Bands are those of the party-size report (solo, pair, small, medium,
    large; others NULL); checks without a tip rate are left out.
    """
    from tessera.operators.binning import cut_edges
    from tessera.plans.checks import PARTY_EDGES, PARTY_LABELS

    checks = _checks(spark, data_dir).select("venue_id", "party_size", tip_rate().alias("tip_rate"))
    banded = cut_edges(checks, "party_size", PARTY_EDGES, labels=PARTY_LABELS, name="band")
    rated = banded.where(F.col("tip_rate").isNotNull())
    return rated.groupBy("venue_id", F.col("band_label").alias("band")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("tip_rate").alias("mean_tip_rate"),
        F.median("tip_rate").alias("median_tip_rate"),
    )


TIP_RATE_BY_PARTY_BAND_SQL = f"""
WITH {CURRENT_CHECKS_CTE},
c AS (SELECT venue_id, {tip_rate_sql()} AS r,
             CASE WHEN party_size > 0 AND party_size <= 1 THEN 'solo'
                  WHEN party_size > 1 AND party_size <= 2 THEN 'pair'
                  WHEN party_size > 2 AND party_size <= 4 THEN 'small'
                  WHEN party_size > 4 AND party_size <= 6 THEN 'medium'
                  WHEN party_size > 6 AND party_size <= 20 THEN 'large' END AS band
      FROM current_checks)
SELECT venue_id, band, count(*) AS n, avg(r) AS mean_tip_rate, median(r) AS median_tip_rate
FROM c WHERE r IS NOT NULL GROUP BY 1, 2
"""

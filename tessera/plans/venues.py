"""Reports labelled by venue: lookups, relabelling, joins to the venue list,
hierarchical subtotals and side-by-side summaries.

The venue list is a small dimension table; it is broadcast only after its
row count has been checked (:func:`tessera.operators.joins.sized_broadcast`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.missing import nan_to_null
from tessera.operators.aggregate import groupby_aggregate, level_aggregate
from tessera.operators.joins import concat_columns, merge, sized_broadcast
from tessera.operators.labels import cross_section, get_by_label, row_position, set_axis, take_labels
from tessera.operators.reshape import transpose
from tessera.plans.common import CURRENT_CHECKS_CTE, WEEKDAYS, current_checks, total_sql, nan_null_sql, table

# New site codes for the venue list: 'S' and the 1-based position in four digits.
SITE_CODES = [f"S{i:04d}" for i in range(1, 241)]

# Venue labels looked up by the seat report, and the default for absent ones.
SEAT_LOOKUP = [1017, 1100, 99999]
SEAT_DEFAULT = -1

# Venue labels fetched by the take report, in request order.
VENUE_REQUEST = [1017, 1003, 1017, 1240, 1001]

# Regions shown as columns of the transposed summary, in report order.
REGIONS = ["Northmark", "Coastline", "Midlands", "Eastvale", "Southreach"]


def venue_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venues in venue_id order relabelled by position with new site codes."""
    venues = table(spark, data_dir, "venues").select("venue_id", "venue_name")
    return set_axis(venues, SITE_CODES, ["venue_id"], name="site_code")


VENUE_RELABEL_SQL = """
SELECT 'S' || lpad(CAST(row_number() OVER (ORDER BY venue_id) AS VARCHAR), 4, '0') AS site_code,
       venue_id, venue_name
FROM venues
"""


def region_cross_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venues of region 'Coastline' with the region level dropped."""
    venues = table(spark, data_dir, "venues").select("region", "city", "venue_id", "venue_name", "seats")
    return cross_section(venues, "region", "Coastline")


REGION_CROSS_SECTION_SQL = """
SELECT city, venue_id, venue_name, seats FROM venues WHERE region = 'Coastline'
"""


def venue_get_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seat counts for requested venue labels, with a default for absent labels."""
    venues = table(spark, data_dir, "venues")
    return get_by_label(venues, "venue_id", SEAT_LOOKUP, "seats", default=SEAT_DEFAULT)


VENUE_GET_SEATS_SQL = f"""
WITH req(venue_id) AS (VALUES {', '.join(f'({v})' for v in SEAT_LOOKUP)})
SELECT CAST(r.venue_id AS BIGINT) AS venue_id,
       CASE WHEN v.venue_id IS NULL THEN {SEAT_DEFAULT} ELSE v.seats END AS seats,
       v.venue_id IS NOT NULL AS found
FROM req r LEFT JOIN venues v ON r.venue_id = v.venue_id
"""


def venue_take_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venues for a requested label list, in request order with repeats."""
    venues = table(spark, data_dir, "venues").select(
        "venue_id", "venue_name", "city", "region", "seats"
    )
    return take_labels(venues, "venue_id", VENUE_REQUEST, pos_name="request_pos")


VENUE_TAKE_LIST_SQL = f"""
WITH req(request_pos, venue_id) AS (VALUES {', '.join(f'({i}, {v})' for i, v in enumerate(VENUE_REQUEST))})
SELECT CAST(r.request_pos AS INTEGER) AS request_pos, v.venue_id, v.venue_name, v.city, v.region, v.seats
FROM req r JOIN venues v ON r.venue_id = v.venue_id
"""


def region_summary_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """A per-region venue summary with metrics as rows and regions as columns."""
    venues = table(spark, data_dir, "venues")
    summary = groupby_aggregate(
        venues,
        ["region"],
        {
            "n_venues": ("size", None),
            "total_seats": ("sum", "seats"),
            "mean_seats": ("mean", "seats"),
        },
    )
    return transpose(summary, "region", REGIONS, name="metric")


REGION_SUMMARY_TRANSPOSE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{metric}' AS metric, "
    + ", ".join(
        f"CAST(max(CASE WHEN region = '{r}' THEN v END) AS DOUBLE) AS {r}" for r in REGIONS
    )
    + f" FROM (SELECT region, {expr} AS v FROM venues GROUP BY region)"
    for metric, expr in [
        ("n_venues", "count(*)"),
        ("total_seats", "coalesce(sum(seats), 0)"),
        ("mean_seats", "avg(seats)"),
    ]
)


def bills_venues_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current checks joined to venues, numbered in venue_id order (missing last)."""
    checks = current_checks(table(spark, data_dir, "bills")).select("bill_id", "venue_id")
    venues = table(spark, data_dir, "venues").select("venue_id", "venue_name")
    joined = merge(checks, venues, "inner", on=["venue_id"], match_nulls=False, broadcast="right")
    ordered = row_position(joined, [F.col("venue_id").asc_nulls_last(), F.col("bill_id")])
    return ordered.select("pos", "venue_id", "bill_id", "venue_name")


BILLS_VENUES_SORTED_SQL = f"""
WITH {CURRENT_CHECKS_CTE}
SELECT row_number() OVER (ORDER BY c.venue_id NULLS LAST, c.bill_id) - 1 AS pos, c.venue_id, c.bill_id, v.venue_name
FROM current_checks c JOIN venues v ON c.venue_id = v.venue_id
"""


def bills_venues_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current check with its venue's name, city and region (NULL if unknown)."""
    checks = current_checks(table(spark, data_dir, "bills")).select(
        "bill_id", "venue_id", "opened_at", "total_bill"
    )
    venues = table(spark, data_dir, "venues").select("venue_id", "venue_name", "city", "region")
    return nan_to_null(merge(checks, venues, "left", on=["venue_id"], match_nulls=False, broadcast="right"))


BILLS_VENUES_LEFT_SQL = f"""
WITH {CURRENT_CHECKS_CTE}
SELECT c.bill_id, c.venue_id, c.opened_at, {nan_null_sql('c.total_bill')} AS total_bill,
       v.venue_name, v.city, v.region
FROM current_checks c LEFT JOIN venues v ON c.venue_id = v.venue_id
"""


def region_city_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks, revenue and tips per venue with city, region and overall subtotals.

    Checks are summed per venue first (combined per partition); the
    subtotals then roll up that small per-venue table.
    """
    checks = current_checks(table(spark, data_dir, "bills"))
    per_venue = groupby_aggregate(
        checks,
        ["venue_id"],
        {"n_bills": ("size", None), "revenue": ("sum", "total_bill"), "tips": ("sum", "tip")},
    )
    venues = table(spark, data_dir, "venues").select("venue_id", "city", "region")
    labelled = per_venue.join(sized_broadcast(venues), "venue_id", "inner")
    rolled = level_aggregate(
        labelled,
        ["region", "city", "venue_id"],
        {"n_bills": ("sum", "n_bills"), "revenue": ("sum", "revenue"), "tips": ("sum", "tips")},
        subtotals=True,
    )
    return rolled.select(
        F.col("level").cast("int").alias("level"), "region", "city", "venue_id", "n_bills", "revenue", "tips"
    )


REGION_CITY_SUBTOTALS_SQL = f"""
WITH {CURRENT_CHECKS_CTE},
c AS (SELECT v.region, v.city, c.venue_id, {nan_null_sql('c.total_bill')} AS t, {nan_null_sql('c.tip')} AS p
      FROM current_checks c JOIN venues v ON c.venue_id = v.venue_id)
SELECT CAST(CASE grouping(region, city, venue_id) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       region, city, venue_id, count(*) AS n_bills, {total_sql('t')} AS revenue, {total_sql('p')} AS tips
FROM c GROUP BY ROLLUP (region, city, venue_id)
"""


def staffing_on_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venues joined on their label to planned staff hours summed per venue."""
    staffing = table(spark, data_dir, "staffing")
    hours = sum((F.coalesce(F.col(d), F.lit(0.0)) for d in WEEKDAYS), F.lit(0.0))
    per_venue = staffing.groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("n_plans"), F.sum(hours).alias("planned_hours")
    )
    venues = table(spark, data_dir, "venues").select("venue_id", "venue_name")
    return merge(venues, per_venue, "inner", on=["venue_id"], match_nulls=False).select(
        "venue_id", "venue_name", "n_plans", "planned_hours"
    )


STAFFING_ON_INDEX_SQL = f"""
SELECT v.venue_id, v.venue_name, s.n_plans, s.planned_hours
FROM venues v JOIN (
  SELECT venue_id, count(*) AS n_plans,
         sum({' + '.join(f'coalesce({d}, 0)' for d in WEEKDAYS)}) AS planned_hours
  FROM staffing GROUP BY venue_id) s ON v.venue_id = s.venue_id
"""


def venue_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks, sensors and staffing plans per venue, side by side by venue label."""
    bills = table(spark, data_dir, "bills")
    readings = table(spark, data_dir, "readings")
    staffing = table(spark, data_dir, "staffing")
    frames = {
        "bills": bills.groupBy("venue_id").agg(F.count_distinct("bill_id").alias("n_bills")),
        "readings": readings.groupBy("venue_id").agg(F.count_distinct("sensor_id").alias("n_sensors")),
        "staffing": staffing.groupBy("venue_id").agg(F.count(F.lit(1)).alias("n_plans")),
    }
    return concat_columns(frames, ["venue_id"], join="outer")


VENUE_SIDE_BY_SIDE_SQL = """
WITH b AS (SELECT venue_id, count(DISTINCT bill_id) AS n_bills FROM bills GROUP BY 1),
r AS (SELECT venue_id, count(DISTINCT sensor_id) AS n_sensors FROM readings GROUP BY 1),
s AS (SELECT venue_id, count(*) AS n_plans FROM staffing GROUP BY 1),
k AS (SELECT venue_id FROM b UNION SELECT venue_id FROM r UNION SELECT venue_id FROM s)
SELECT k.venue_id, b.n_bills, r.n_sensors, s.n_plans
FROM k LEFT JOIN b ON k.venue_id IS NOT DISTINCT FROM b.venue_id
       LEFT JOIN r ON k.venue_id IS NOT DISTINCT FROM r.venue_id
       LEFT JOIN s ON k.venue_id IS NOT DISTINCT FROM s.venue_id
"""


def venue_seat_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests per seat per venue and day, from current checks and the venue list.

    Party sizes are summed per venue and day (combined per partition) before
    the venue list is attached; covers_per_seat is NULL where seats is
    missing or 0.
    """
    from tessera.functions.numeric import safe_divide

    checks = current_checks(table(spark, data_dir, "bills"))
    daily = checks.groupBy("venue_id", F.to_date("opened_at").alias("day")).agg(
        F.coalesce(F.sum("party_size"), F.lit(0)).cast("bigint").alias("covers"),
        F.count(F.lit(1)).alias("n_bills"),
    )
    seats = table(spark, data_dir, "venues").select("venue_id", "seats")
    joined = merge(daily, seats, "inner", on=["venue_id"], match_nulls=False, broadcast="right")
    return joined.select(
        "venue_id", "day", "n_bills", "covers", "seats", safe_divide("covers", "seats").alias("covers_per_seat")
    )


VENUE_SEAT_UTILISATION_SQL = f"""
WITH {CURRENT_CHECKS_CTE},
d AS (SELECT venue_id, CAST(opened_at AS DATE) AS day, CAST(coalesce(sum(party_size), 0) AS BIGINT) AS covers,
             count(*) AS n_bills FROM current_checks GROUP BY 1, 2)
SELECT d.venue_id, d.day, d.n_bills, d.covers, v.seats,
       CASE WHEN v.seats IS NULL OR v.seats = 0 THEN NULL ELSE d.covers / v.seats END AS covers_per_seat
FROM d JOIN venues v ON d.venue_id = v.venue_id
"""

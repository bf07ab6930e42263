"""Supplier deliveries: text columns converted to numbers, timestamps and
durations, venue codes joined to venues, costs against revenue, a lossless
delimited round trip and the typed ingest of raw delivery files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.numeric import DECIMAL_TEXT, parse_decimal, safe_divide, strip_blank
from tessera.functions.temporal import from_epoch_seconds, parse_duration_micros, parse_timestamp, period_start
from tessera.operators.concat import concat_rows
from tessera.operators.convert import to_numeric
from tessera.operators.joins import aligned_arithmetic, merge
from tessera.operators.aggregate import groupby_aggregate, total
from tessera.operators.timeseries import expanding_sum
from tessera.plans.common import (
    distinct_lines,
    CURRENT_CHECKS_CTE,
    current_checks,
    distinct_deliveries,
    total_sql,
    nan_null_sql,
    table,
    venue_from_code,
)
from tessera.sources.delimited import read_delimited, write_delimited
from tessera.sources.schemas import schema_of, text_schema
from tessera.sources.tables import work_folder
from tessera.sources.deltas import read_merged, upsert

# Date patterns of delivery files, tried in this order.
DELIVERY_DATE_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm", "yyyyMMdd", "dd/MM/yyyy"]

# The same patterns for DuckDB's strptime, in the same order.
_DATE_FORMATS_SQL = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M", "%Y%m%d", "%d/%m/%Y"]

_KEY = ["source_file", "line_no"]


def _strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def _decimal_sql(col: str) -> str:
    t = _strip_sql(col)
    return f"CASE WHEN regexp_full_match({t}, '{DECIMAL_TEXT[1:-1]}') THEN TRY_CAST({t} AS DOUBLE) END"


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_deliveries(table(spark, data_dir, "deliveries"))


_DISTINCT_SQL = "(SELECT DISTINCT ON (source_file, line_no) * FROM deliveries)"


def delivery_cost_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-cost text converted to numbers; anything unconvertible is NULL."""
    d = _deliveries(spark, data_dir).select(*_KEY, "unit_cost_text")
    converted, _ = to_numeric(d, "unit_cost_text", errors="coerce", name="unit_cost")
    return converted


DELIVERY_COST_NUMERIC_SQL = f"""
SELECT source_file, line_no, unit_cost_text, {_decimal_sql('unit_cost_text')} AS unit_cost FROM {_DISTINCT_SQL}
"""


def delivery_qty_numeric_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity text converted only if every value converts; otherwise left as text.

    Whether the whole column converts is decided by one aggregate job.
    """
    d = _deliveries(spark, data_dir).select(*_KEY, "qty_text")
    converted, ok = to_numeric(d, "qty_text", errors="ignore", name="qty")
    if not ok:
        converted = converted.withColumn("qty", F.lit(None).cast("double"))
    return converted.withColumn("all_converted", F.lit(ok))


DELIVERY_QTY_NUMERIC_IGNORE_SQL = f"""
WITH d AS {_DISTINCT_SQL},
f AS (SELECT count_if(qty_text IS NOT NULL AND ({_decimal_sql('qty_text')}) IS NULL) = 0 AS ok FROM d)
SELECT source_file, line_no, qty_text, CASE WHEN f.ok THEN {_decimal_sql('qty_text')} END AS qty,
       f.ok AS all_converted
FROM d CROSS JOIN f
"""


def delivery_dates_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery date text in several formats parsed to timestamps; the rest NULL."""
    d = _deliveries(spark, data_dir).select(*_KEY, "delivered_text")
    return d.withColumn("delivered_at", parse_timestamp(F.col("delivered_text"), DELIVERY_DATE_FORMATS))


def delivery_dates_sql(col: str) -> str:
    t = _strip_sql(col)
    return "coalesce(" + ", ".join(f"try_strptime({t}, '{f}')" for f in _DATE_FORMATS_SQL) + ")"


DELIVERY_DATES_PARSE_SQL = f"""
SELECT source_file, line_no, delivered_text, CAST({delivery_dates_sql('delivered_text')} AS TIMESTAMP) AS delivered_at
FROM {_DISTINCT_SQL}
"""


def delivery_epoch_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier clock readings in seconds since 1970 as timestamps."""
    d = _deliveries(spark, data_dir).select(*_KEY, "logged_epoch_s")
    return d.withColumn("logged_at", from_epoch_seconds(F.col("logged_epoch_s")))


DELIVERY_EPOCH_TIMES_SQL = f"""
SELECT source_file, line_no, logged_epoch_s, make_timestamp(logged_epoch_s * 1000000) AS logged_at
FROM {_DISTINCT_SQL}
"""


def delivery_shelf_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shelf-life text ('3 days', '72 hours', '270 min') as microseconds; the rest NULL."""
    d = _deliveries(spark, data_dir).select(*_KEY, "shelf_life_text")
    return d.withColumn("shelf_life_us", parse_duration_micros(F.col("shelf_life_text")))


_SHELF = _strip_sql("shelf_life_text")
DELIVERY_SHELF_LIFE_SQL = f"""
WITH d AS (SELECT source_file, line_no, shelf_life_text, {_SHELF} AS t FROM {_DISTINCT_SQL}),
p AS (SELECT *, regexp_extract(t, '^([+-]?[0-9]+)\\s*([A-Za-z]+)$', 1) AS amount,
             lower(regexp_extract(t, '^([+-]?[0-9]+)\\s*([A-Za-z]+)$', 2)) AS unit FROM d)
SELECT source_file, line_no, shelf_life_text,
  CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN CAST(t AS BIGINT) // 1000
       WHEN unit IN ('day', 'days') THEN CAST(amount AS BIGINT) * 86400000000
       WHEN unit IN ('hour', 'hours') THEN CAST(amount AS BIGINT) * 3600000000
       WHEN unit = 'min' THEN CAST(amount AS BIGINT) * 60000000 END AS shelf_life_us
FROM p
"""


def delivery_venue_sql(col: str) -> str:
    t = f"regexp_replace({_strip_sql(col)}, '^V', '')"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


def deliveries_venue_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery rows joined to venues on the parsed venue code, both keys kept."""
    d = table(spark, data_dir, "deliveries").select(
        *_KEY, "venue_code", venue_from_code("venue_code").alias("venue_key")
    )
    venues = table(spark, data_dir, "venues").select("venue_id", "venue_name")
    joined = merge(d, venues, "inner", left_on=["venue_key"], right_on=["venue_id"], match_nulls=False, broadcast="right")
    return joined.select(*_KEY, "venue_code", "venue_id", "venue_name")


DELIVERIES_VENUE_NAMED_SQL = f"""
SELECT d.source_file, d.line_no, d.venue_code, v.venue_id, v.venue_name
FROM deliveries d JOIN venues v ON ({delivery_venue_sql('d.venue_code')}) = v.venue_id
"""


def revenue_minus_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check revenue minus delivery cost per venue, aligned by venue, 0 for a missing side."""
    checks = current_checks(table(spark, data_dir, "bills"))
    revenue = groupby_aggregate(checks, ["venue_id"], {"revenue": ("sum", "total_bill")})
    d = _deliveries(spark, data_dir).select(
        venue_from_code("venue_code").alias("venue_id"),
        (parse_decimal("qty_text") * parse_decimal("unit_cost_text")).alias("line_cost"),
    )
    cost = d.where(F.col("venue_id").isNotNull() & F.col("line_cost").isNotNull()).groupBy("venue_id").agg(
        total(F.col("line_cost")).alias("cost")
    )
    return aligned_arithmetic(revenue, cost, ["venue_id"], "revenue", "cost", "-", "margin", fill_value=0.0)


REVENUE_MINUS_COST_SQL = f"""
WITH {CURRENT_CHECKS_CTE},
r AS (SELECT venue_id, {total_sql(nan_null_sql('total_bill'))} AS revenue FROM current_checks GROUP BY 1),
d AS (SELECT {delivery_venue_sql('venue_code')} AS venue_id,
             ({_decimal_sql('qty_text')}) * ({_decimal_sql('unit_cost_text')}) AS line_cost FROM {_DISTINCT_SQL}),
c AS (SELECT venue_id, {total_sql('line_cost')} AS cost FROM d
      WHERE venue_id IS NOT NULL AND line_cost IS NOT NULL GROUP BY 1)
SELECT coalesce(r.venue_id, c.venue_id) AS venue_id, r.revenue, c.cost,
       coalesce(r.revenue, 0) - coalesce(c.cost, 0) AS margin
FROM r FULL JOIN c ON r.venue_id = c.venue_id
"""


def deliveries_delimited_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivery rows written as CSV with a header and read back losslessly.

    The files go to a new folder under the shared folder; the result reads
    them back with the declared deliveries schema.
    """
    deliveries = table(spark, data_dir, "deliveries")
    folder = work_folder(spark, "deliveries-csv")
    write_delimited(deliveries, folder)
    return read_delimited(spark, folder, schema_of("deliveries"))


DELIVERIES_DELIMITED_ROUNDTRIP_SQL = "SELECT * FROM deliveries"

# Why a raw delivery row is quarantined, in the order the rules are checked.
QUARANTINE_REASONS = {
    "venue": "unknown or unreadable venue",
    "qty": "quantity not a positive integer",
    "cost": "unit cost not a non-negative number",
    "date": "delivery date unreadable",
}

_QTY_TEXT = r"^[+-]?[0-9]+(\.0)?$"
_QUARANTINE_SCHEMA = (
    "source_file STRING, line_no BIGINT, delivery_ref STRING, venue_code STRING, supplier STRING, "
    "qty_text STRING, unit_cost_text STRING, delivered_text STRING, shelf_life_text STRING, "
    "logged_epoch_s STRING, reason STRING"
)
_TYPED_SCHEMA = (
    "source_file STRING, line_no BIGINT, delivery_ref STRING, venue_id BIGINT, supplier STRING, "
    "qty BIGINT, unit_cost DOUBLE, delivered_at TIMESTAMP_NTZ, delivery_month DATE"
)


def parse_deliveries(raw: DataFrame, venues: DataFrame) -> DataFrame:
    """Typed columns and a quarantine ``reason`` (NULL for valid rows) for raw text rows.

    Exact repeats (re-delivered files) are dropped first; (source_file,
    line_no) identifies a row.
    """
    distinct = raw.withColumn("line_no", strip_blank("line_no").try_cast("bigint")).dropDuplicates(_KEY)
    qty_text = strip_blank("qty_text")
    typed = distinct.select(
        "*",
        venue_from_code("venue_code").alias("venue_key"),
        F.when(qty_text.rlike(_QTY_TEXT), F.regexp_replace(qty_text, r"\.0$", "").try_cast("bigint")).alias("qty"),
        parse_decimal("unit_cost_text").alias("unit_cost"),
        parse_timestamp(F.col("delivered_text"), DELIVERY_DATE_FORMATS).alias("delivered_at"),
    )
    known = venues.select(F.col("venue_id").alias("venue_key"), F.lit(True).alias("_known"))
    checked = typed.join(F.broadcast(known), "venue_key", "left")
    reason = (
        F.when(F.col("_known").isNull(), QUARANTINE_REASONS["venue"])
        .when(F.col("qty").isNull() | (F.col("qty") <= 0), QUARANTINE_REASONS["qty"])
        .when(F.col("unit_cost").isNull() | (F.col("unit_cost") < 0), QUARANTINE_REASONS["cost"])
        .when(F.col("delivered_at").isNull(), QUARANTINE_REASONS["date"])
    )
    return checked.withColumn("reason", reason).withColumns(
        {
            "venue_id": F.col("venue_key"),
            "supplier_clean": F.lower(strip_blank("supplier")),
            "delivery_ref_clean": strip_blank("delivery_ref"),
            "delivery_month": F.trunc(F.to_date("delivered_at"), "month"),
        }
    )


def ingest_delivery_files(
    spark: SparkSession, raw_path: str, venues: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Load raw delivery files into a typed table, quarantining bad rows.

    Raw files are read with an all-text declared schema. Valid rows are
    upserted into the table at ``table_path`` (partitioned by
    ``delivery_month``), bad rows with their raw text and a reason into
    ``quarantine_path``; both are keyed by (source_file, line_no), so
    running again over the same files adds no rows. Each run appends only
    its own rows (see :mod:`tessera.sources.deltas`). Returns the typed table.
    """
    raw = read_delimited(spark, raw_path, text_schema("deliveries"))
    parsed = parse_deliveries(raw, venues)
    valid = parsed.where(F.col("reason").isNull()).select(
        "source_file",
        "line_no",
        F.col("delivery_ref_clean").alias("delivery_ref"),
        "venue_id",
        F.col("supplier_clean").alias("supplier"),
        "qty",
        "unit_cost",
        "delivered_at",
        "delivery_month",
    )
    raw_cols = [f.name for f in text_schema("deliveries").fields if f.name != "line_no"]
    bad = parsed.where(F.col("reason").isNotNull()).select("source_file", "line_no", *raw_cols[1:], "reason")
    newest = [F.col("source_file")]
    upsert(spark, table_path, valid, _KEY, newest, _typed_schema(), partition_by=["delivery_month"])
    upsert(spark, quarantine_path, bad, _KEY, newest, StructType.fromDDL(_QUARANTINE_SCHEMA))
    return typed_deliveries(spark, table_path)


def typed_deliveries(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed deliveries table at ``table_path``, one row per (source_file, line_no)."""
    return read_merged(spark, table_path, _KEY, [F.col("source_file")], _typed_schema()).select(
        *[f.name for f in _typed_schema().fields]
    )


def quarantined_deliveries(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantined raw rows at ``quarantine_path`` with their reason."""
    return read_merged(
        spark, quarantine_path, _KEY, [F.col("source_file")], StructType.fromDDL(_QUARANTINE_SCHEMA)
    )


def _typed_schema() -> StructType:
    return StructType.fromDDL(_TYPED_SCHEMA)


INGEST_DELIVERIES_SQL = f"""
WITH d AS {_DISTINCT_SQL},
p AS (SELECT source_file, line_no, {_strip_sql('delivery_ref')} AS delivery_ref,
             {delivery_venue_sql('venue_code')} AS venue_id, lower({_strip_sql('supplier')}) AS supplier,
             CASE WHEN regexp_full_match({_strip_sql('qty_text')}, '[+-]?[0-9]+(\\.0)?')
                  THEN TRY_CAST(regexp_replace({_strip_sql('qty_text')}, '\\.0$', '') AS BIGINT) END AS qty,
             {_decimal_sql('unit_cost_text')} AS unit_cost,
             CAST({delivery_dates_sql('delivered_text')} AS TIMESTAMP) AS delivered_at FROM d)
SELECT p.source_file, p.line_no, p.delivery_ref, p.venue_id, p.supplier, p.qty, p.unit_cost, p.delivered_at,
       CAST(date_trunc('month', p.delivered_at) AS DATE) AS delivery_month
FROM p JOIN venues v ON p.venue_id = v.venue_id
WHERE p.qty > 0 AND p.unit_cost >= 0 AND p.delivered_at IS NOT NULL
"""


def supplier_quarantine_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier (trimmed, lower-cased): delivery rows, rows the ingest rules
    would quarantine, and their share.

    Uses the ingest's own parsing rules on the rows read as text; re-delivered
    files count once.
    """
    deliveries = table(spark, data_dir, "deliveries")
    as_text = deliveries.select(*[F.col(c).cast("string").alias(c) for c in deliveries.columns])
    parsed = parse_deliveries(as_text, table(spark, data_dir, "venues"))
    return parsed.groupBy(F.col("supplier_clean").alias("supplier")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("reason").alias("n_quarantined"),
        (F.count("reason") / F.count(F.lit(1))).alias("quarantined_share"),
    )


SUPPLIER_QUARANTINE_SHARE_SQL = f"""
WITH d AS {_DISTINCT_SQL},
p AS (SELECT lower({_strip_sql('supplier')}) AS supplier, {delivery_venue_sql('venue_code')} AS venue_id,
             CASE WHEN regexp_full_match({_strip_sql('qty_text')}, '[+-]?[0-9]+(\\.0)?')
                  THEN TRY_CAST(regexp_replace({_strip_sql('qty_text')}, '\\.0$', '') AS BIGINT) END AS qty,
             {_decimal_sql('unit_cost_text')} AS unit_cost,
             {delivery_dates_sql('delivered_text')} AS delivered_at FROM d),
f AS (SELECT p.supplier, v.venue_id IS NOT NULL AND p.qty > 0 AND p.unit_cost >= 0
                        AND p.delivered_at IS NOT NULL AS ok
      FROM p LEFT JOIN venues v ON p.venue_id = v.venue_id)
SELECT supplier, count(*) AS n_rows, count(*) FILTER (WHERE NOT coalesce(ok, false)) AS n_quarantined,
       count(*) FILTER (WHERE NOT coalesce(ok, false)) / count(*) AS quarantined_share
FROM f GROUP BY supplier
"""


def delivery_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier: hours between the supplier's logged clock time and the
    parsed delivery time, over rows where both exist.

    Suppliers are trimmed and lower-cased; re-delivered files count once.
    """
    from tessera.functions.temporal import epoch_micros

    d = _deliveries(spark, data_dir)
    logged = from_epoch_seconds(F.col("logged_epoch_s"))
    delivered = parse_timestamp(F.col("delivered_text"), DELIVERY_DATE_FORMATS)
    hours = (epoch_micros(delivered) - epoch_micros(logged)) / F.lit(3_600_000_000.0)
    timed = d.select(F.lower(strip_blank("supplier")).alias("supplier"), hours.alias("lead_hours"))
    return timed.where(F.col("lead_hours").isNotNull()).groupBy("supplier").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("lead_hours").alias("mean_lead_hours"),
        F.min("lead_hours").alias("min_lead_hours"),
        F.max("lead_hours").alias("max_lead_hours"),
    )


DELIVERY_LEAD_TIMES_SQL = f"""
WITH d AS (SELECT lower({_strip_sql('supplier')}) AS supplier,
                  (epoch_us(CAST({delivery_dates_sql('delivered_text')} AS TIMESTAMP))
                   - logged_epoch_s * 1000000) / 3600000000.0 AS lead_hours
           FROM {_DISTINCT_SQL})
SELECT supplier, count(*) AS n_rows, avg(lead_hours) AS mean_lead_hours, min(lead_hours) AS min_lead_hours,
       max(lead_hours) AS max_lead_hours
FROM d WHERE lead_hours IS NOT NULL GROUP BY supplier
"""


def supplier_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier (trimmed, lower-cased) and delivery month: rows with a
    readable unit cost and delivery date, and the median and mean unit cost.

    Re-delivered files count once; the month is that of the parsed delivery
    date.
    """
    d = _deliveries(spark, data_dir)
    priced = d.select(
        F.lower(strip_blank("supplier")).alias("supplier"),
        F.trunc(F.to_date(parse_timestamp(F.col("delivered_text"), DELIVERY_DATE_FORMATS)), "month").alias("month"),
        parse_decimal("unit_cost_text").alias("unit_cost"),
    ).where(F.col("month").isNotNull() & F.col("unit_cost").isNotNull())
    return priced.groupBy("supplier", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.median("unit_cost").alias("median_unit_cost"),
        F.avg("unit_cost").alias("mean_unit_cost"),
    )


SUPPLIER_PRICE_TREND_SQL = f"""
WITH d AS (SELECT lower({_strip_sql('supplier')}) AS supplier,
                  CAST(date_trunc('month', CAST({delivery_dates_sql('delivered_text')} AS TIMESTAMP)) AS DATE) AS month,
                  {_decimal_sql('unit_cost_text')} AS unit_cost
           FROM {_DISTINCT_SQL})
SELECT supplier, month, count(*) AS n_rows, median(unit_cost) AS median_unit_cost, avg(unit_cost) AS mean_unit_cost
FROM d WHERE month IS NOT NULL AND unit_cost IS NOT NULL GROUP BY 1, 2
"""


def venue_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check income and delivery costs in one ledger per venue, with a running balance in cents.

    An entry label that occurs twice fails the job. Balances run within a day
    and add the venue's earlier days from a table of day totals, so a busy
    venue's ledger is spread over many tasks.
    """
    checks = current_checks(table(spark, data_dir, "bills")).where("total_bill IS NOT NULL AND NOT isnan(total_bill)")
    income = checks.select(
        "venue_id", "server_id", F.col("opened_at").alias("at"), F.col("total_bill").alias("amount"),
        F.concat(F.lit("B"), F.col("bill_id").cast("string")).alias("entry"),
    )
    costs = _deliveries(spark, data_dir).select(
        venue_from_code("venue_code").alias("venue_id"),
        F.lower(strip_blank("supplier")).alias("supplier"),
        parse_timestamp(F.col("delivered_text"), DELIVERY_DATE_FORMATS).alias("at"),
        (-parse_decimal("qty_text") * parse_decimal("unit_cost_text")).alias("amount"),
        F.concat(F.lit("D"), "source_file", F.lit(":"), F.col("line_no").cast("string")).alias("entry"),
    ).where("venue_id IS NOT NULL AND at IS NOT NULL AND amount IS NOT NULL")
    ledger = concat_rows([income, costs], sort=True, verify=["entry"])
    running = expanding_sum(ledger, "amount", ["at", "entry"], ["venue_id"], "balance", bucket=F.to_date("at"))
    columns = sorted([*ledger.columns, "balance"])
    return running.withColumn("balance", F.round("balance", 2)).select(*columns)


VENUE_LEDGER_SQL = f"""
WITH {CURRENT_CHECKS_CTE},
costs AS (SELECT {delivery_venue_sql('venue_code')} AS venue_id, lower({_strip_sql('supplier')}) AS supplier,
                 CAST({delivery_dates_sql('delivered_text')} AS TIMESTAMP) AS "at",
                 -({_decimal_sql('qty_text')}) * ({_decimal_sql('unit_cost_text')}) AS amount,
                 'D' || source_file || ':' || line_no AS entry FROM {_DISTINCT_SQL}),
ledger AS (
  SELECT total_bill AS amount, opened_at AS "at", 'B' || bill_id AS entry, server_id, NULL AS supplier, venue_id
  FROM current_checks WHERE total_bill IS NOT NULL AND NOT isnan(total_bill)
  UNION ALL
  SELECT amount, "at", entry, NULL, supplier, venue_id FROM costs
  WHERE amount IS NOT NULL AND "at" IS NOT NULL AND venue_id IS NOT NULL)
SELECT amount, "at", round(sum(amount) OVER (PARTITION BY venue_id ORDER BY "at", entry ROWS UNBOUNDED PRECEDING), 2) AS balance,
       entry, server_id, supplier, venue_id
FROM ledger
"""


def venue_stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered quantity against dishes ordered, per venue and week, to flag venues running short.

    Lines are summed per check before they meet the checks, and both sides
    per venue and week before they meet each other.
    """
    qty = strip_blank("qty_text")
    delivered = (
        _deliveries(spark, data_dir)
        .select(
            venue_from_code("venue_code").alias("venue_id"),
            period_start(parse_timestamp(F.col("delivered_text"), DELIVERY_DATE_FORMATS), "week").alias("week_start"),
            F.when(qty.rlike(r"^[0-9]+(\.0)?$"), F.regexp_replace(qty, r"\.0$", "").try_cast("bigint")).alias("qty"),
        )
        .where("venue_id IS NOT NULL AND week_start IS NOT NULL AND qty IS NOT NULL")
        .groupBy("venue_id", "week_start").agg(F.sum("qty").alias("delivered"))
    )
    lines = distinct_lines(table(spark, data_dir, "bill_lines").select("bill_id", "line_no", "qty"))
    per_check = lines.where("qty IS NOT NULL").groupBy("bill_id").agg(F.sum("qty").alias("qty"))
    checks = current_checks(table(spark, data_dir, "bills").select("bill_id", "venue_id", "opened_at", "exported_at"))
    ordered = (
        merge(checks, per_check, "inner", on=["bill_id"])
        .groupBy("venue_id", period_start("opened_at", "week").alias("week_start")).agg(F.sum("qty").alias("ordered"))
    )
    both = merge(delivered, ordered, "outer", on=["venue_id", "week_start"])
    sides = both.select("venue_id", "week_start", *[F.coalesce(c, F.lit(0)).alias(f"{c}_qty") for c in ("delivered", "ordered")])
    return sides.withColumns({
        "cover": F.when(F.col("ordered_qty") > 0, safe_divide("delivered_qty", "ordered_qty")),
        "is_short": F.col("delivered_qty") < F.col("ordered_qty"),
    })


_QTY = _strip_sql("qty_text")
VENUE_STOCK_COVER_SQL = f"""
WITH {CURRENT_CHECKS_CTE},
parsed AS (SELECT {delivery_venue_sql('venue_code')} AS venue_id, CAST(date_trunc('week', {delivery_dates_sql('delivered_text')}) AS DATE) AS week_start,
             CASE WHEN regexp_full_match({_QTY}, '[0-9]+([.]0)?') THEN CAST(TRY_CAST({_QTY} AS DOUBLE) AS BIGINT) END AS qty FROM {_DISTINCT_SQL}),
delivered AS (SELECT venue_id, week_start, sum(qty) AS qty FROM parsed
              WHERE venue_id IS NOT NULL AND week_start IS NOT NULL AND qty IS NOT NULL GROUP BY 1, 2),
lines AS (SELECT DISTINCT ON (bill_id, line_no) * FROM bill_lines),
ordered AS (SELECT venue_id, CAST(date_trunc('week', opened_at) AS DATE) AS week_start, sum(qty) AS qty
            FROM lines JOIN current_checks USING (bill_id) WHERE qty IS NOT NULL GROUP BY 1, 2),
sides AS (SELECT coalesce(d.venue_id, o.venue_id) AS venue_id, coalesce(d.week_start, o.week_start) AS week_start,
                 CAST(coalesce(d.qty, 0) AS BIGINT) AS delivered_qty, CAST(coalesce(o.qty, 0) AS BIGINT) AS ordered_qty
          FROM delivered d FULL JOIN ordered o ON d.venue_id = o.venue_id AND d.week_start = o.week_start)
SELECT *, CASE WHEN ordered_qty > 0 THEN delivered_qty / ordered_qty END AS cover, delivered_qty < ordered_qty AS is_short FROM sides
"""

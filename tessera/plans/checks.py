"""Reports over the checks (``bills``): heads, masks, profiles, flags, codes.

Most start from the raw exports; those about checks as they stand now start
from :func:`tessera.plans.common.current_checks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.missing import nan_to_null
from tessera.functions.temporal import ntz
from tessera.operators.aggregate import duplicated, groupby_aggregate, is_unique, unique
from tessera.operators.binning import cut_edges, cut_equal_width
from tessera.operators.convert import astype
from tessera.operators.labels import row_position, slice_labels, take_positions
from tessera.operators.missing import dropna, fillna, isna, notna
from tessera.operators.profile import column_bytes, missing_counts, table_info
from tessera.operators.select import (
    boolean_mask,
    drop_columns,
    eval_assign,
    filter_equals,
    head,
    insert_column,
    select_columns,
    select_dtypes,
)
from tessera.operators.timeseries import shift_dates
from tessera.plans.common import (
    CURRENT_CHECKS_CTE,
    current_checks,
    total_sql,
    nan_null_sql,
    table,
    tip_rate,
    tip_rate_sql,
)
from tessera.sources.schemas import schema_of

BILL_ORDER = ["bill_id", "exported_at"]


def dinner_tip_rate_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dinner checks with their tip rate, first five by (bill_id, exported_at).

    The WHERE, computed column and LIMIT of a tutorial query together: the
    filter reaches the Parquet scan and the limit becomes a per-partition
    top-5.
    """
    bills = table(spark, data_dir, "bills")
    dinner = filter_equals(bills, "time", "Dinner")
    rated = select_columns(
        dinner, ["bill_id", "exported_at", "total_bill", "tip", "smoker", "time"]
    ).withColumn("tip_rate", tip_rate())
    return nan_to_null(head(rated, 5, BILL_ORDER))


DINNER_TIP_RATE_HEAD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bill_id, exported_at) - 1 AS INTEGER) AS pos,
       bill_id, exported_at, {nan_null_sql('total_bill')} AS total_bill, {nan_null_sql('tip')} AS tip,
       smoker, time, {tip_rate_sql()} AS tip_rate
FROM bills WHERE time = 'Dinner' ORDER BY bill_id, exported_at LIMIT 5
"""


def bill_columns_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four columns of bills, first five rows by (bill_id, exported_at)."""
    bills = table(spark, data_dir, "bills")
    cols = select_columns(bills, ["bill_id", "exported_at", "total_bill", "tip", "smoker", "time"])
    return nan_to_null(head(cols, 5, BILL_ORDER))


BILL_COLUMNS_HEAD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bill_id, exported_at) - 1 AS INTEGER) AS pos,
       bill_id, exported_at, {nan_null_sql('total_bill')} AS total_bill, {nan_null_sql('tip')} AS tip,
       smoker, time
FROM bills ORDER BY bill_id, exported_at LIMIT 5
"""


def bill_tip_rate_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bill row with tip_rate = tip / total_bill; first five by (bill_id, exported_at)."""
    bills = table(spark, data_dir, "bills")
    rated = select_columns(bills, ["bill_id", "exported_at", "total_bill", "tip"]).withColumn(
        "tip_rate", tip_rate()
    )
    return nan_to_null(head(rated, 5, BILL_ORDER))


BILL_TIP_RATE_HEAD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bill_id, exported_at) - 1 AS INTEGER) AS pos,
       bill_id, exported_at, {nan_null_sql('total_bill')} AS total_bill, {nan_null_sql('tip')} AS tip,
       {tip_rate_sql()} AS tip_rate
FROM bills ORDER BY bill_id, exported_at LIMIT 5
"""


def dinner_bills_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills whose time is exactly 'Dinner', first five, all columns."""
    bills = table(spark, data_dir, "bills")
    return nan_to_null(head(filter_equals(bills, "time", "Dinner"), 5, BILL_ORDER))


_BILL_COLUMNS = [f.name for f in schema_of("bills").fields]


def _bills_select_sql(nan_as_null: bool = True) -> str:
    cols = []
    for f in schema_of("bills").fields:
        if nan_as_null and f.dataType.typeName() == "double":
            cols.append(f"{nan_null_sql(f.name)} AS {f.name}")
        else:
            cols.append(f.name)
    return ", ".join(cols)


DINNER_BILLS_HEAD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bill_id, exported_at) - 1 AS INTEGER) AS pos, {_bills_select_sql()}
FROM bills WHERE time = 'Dinner' ORDER BY bill_id, exported_at LIMIT 5
"""


def dinner_mask_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bill rows the reusable mask time = 'Dinner' marks true and false."""
    bills = table(spark, data_dir, "bills")
    mask = boolean_mask(F.col("time") == "Dinner")
    return bills.select(mask.alias("is_dinner")).groupBy("is_dinner").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


DINNER_MASK_COUNTS_SQL = """
SELECT coalesce(time = 'Dinner', false) AS is_dinner, count(*) AS n_rows FROM bills GROUP BY 1
"""


def bills_table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """An info report of bills: position, name, type and present count per column."""
    return table_info(table(spark, data_dir, "bills"))


def _profile_sql(select_per_column) -> str:
    parts = []
    for i, f in enumerate(schema_of("bills").fields):
        parts.append(select_per_column(i, f))
    return "\nUNION ALL\n".join(parts)


def _missing_sql(f) -> str:
    if f.dataType.typeName() == "double":
        return f"({f.name} IS NULL OR isnan({f.name}))"
    return f"({f.name} IS NULL)"


BILLS_TABLE_INFO_SQL = _profile_sql(
    lambda i, f: (
        f"SELECT CAST({i} AS INTEGER) AS position, '{f.name}' AS column_name, "
        f"'{f.dataType.simpleString()}' AS data_type, "
        f"CAST(count_if(NOT {_missing_sql(f)}) AS BIGINT) AS non_missing, count(*) AS n_rows FROM bills"
    )
)


def bills_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bills column, whether it has missing values and how many."""
    return missing_counts(table(spark, data_dir, "bills")).select(
        "column_name", "has_missing", "n_missing"
    )


BILLS_MISSING_COUNTS_SQL = _profile_sql(
    lambda i, f: (
        f"SELECT '{f.name}' AS column_name, count_if({_missing_sql(f)}) > 0 AS has_missing, "
        f"CAST(count_if({_missing_sql(f)}) AS BIGINT) AS n_missing FROM bills"
    )
)


def bills_column_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logical bytes of each bills column, in total and per row."""
    return column_bytes(table(spark, data_dir, "bills"))


def _bytes_sql(i, f) -> str:
    widths = {"bigint": 8, "double": 8, "timestamp_ntz": 8, "int": 4}
    t = f.dataType.simpleString()
    total = f"count(*) * {widths[t]}" if t in widths else f"coalesce(sum(strlen({f.name})), 0)"
    return (
        f"SELECT '{f.name}' AS column_name, CAST({total} AS BIGINT) AS total_bytes, "
        f"CAST({total} AS DOUBLE) / count(*) AS bytes_per_row FROM bills"
    )


BILLS_COLUMN_BYTES_SQL = _profile_sql(_bytes_sql)


def bill_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the numeric columns of bills (booleans excluded), in table order."""
    return select_dtypes(table(spark, data_dir, "bills"), include=["number"], exclude=["bool"])


BILL_NUMERIC_COLUMNS_SQL = "SELECT bill_id, venue_id, server_id, total_bill, tip, party_size FROM bills"


def bills_time_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill rows opened in March 2024, both ends of the label range included."""
    bills = table(spark, data_dir, "bills")
    return slice_labels(
        bills, "opened_at", ntz("2024-03-01 00:00:00"), ntz("2024-03-31 23:59:59.999999")
    )


BILLS_TIME_SLICE_SQL = """
SELECT * FROM bills
WHERE opened_at BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-31 23:59:59.999999'
"""


def bill_missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing flags for the money and closing time, a present flag for smoker."""
    bills = table(spark, data_dir, "bills")
    flagged = notna(isna(bills, ["total_bill", "tip", "closed_at"]), ["smoker"])
    return flagged.select(
        "bill_id", "exported_at", "total_bill_na", "tip_na", "closed_at_na", "smoker_present"
    )


BILL_MISSING_FLAGS_SQL = """
SELECT bill_id, exported_at, (total_bill IS NULL OR isnan(total_bill)) AS total_bill_na,
       (tip IS NULL OR isnan(tip)) AS tip_na, closed_at IS NULL AS closed_at_na,
       smoker IS NOT NULL AS smoker_present
FROM bills
"""


def bills_dropna_thresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill rows with at least 13 of their 14 values present."""
    return dropna(table(spark, data_dir, "bills"), thresh=13)


BILLS_DROPNA_THRESH_SQL = (
    "SELECT * FROM bills WHERE "
    + " + ".join(f"CASE WHEN {_missing_sql(f)} THEN 0 ELSE 1 END" for f in schema_of("bills").fields)
    + " >= 13"
)


def bills_fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing bill values filled with a constant per column."""
    bills = table(spark, data_dir, "bills")
    filled = fillna(
        bills,
        {"total_bill": 0.0, "tip": 0.0, "smoker": "Unknown", "time": "Unknown", "party_size": 1},
    )
    return filled.select("bill_id", "exported_at", "total_bill", "tip", "smoker", "time", "party_size")


BILLS_FILL_DEFAULTS_SQL = """
SELECT bill_id, exported_at,
       CASE WHEN total_bill IS NULL OR isnan(total_bill) THEN 0.0 ELSE total_bill END AS total_bill,
       CASE WHEN tip IS NULL OR isnan(tip) THEN 0.0 ELSE tip END AS tip,
       coalesce(smoker, 'Unknown') AS smoker, coalesce(time, 'Unknown') AS time,
       coalesce(party_size, 1) AS party_size
FROM bills
"""


def bills_row_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense positions 0..n-1 of all bill rows by (bill_id, exported_at)."""
    bills = table(spark, data_dir, "bills").select(*BILL_ORDER)
    return row_position(bills, BILL_ORDER).select("pos", *BILL_ORDER)


BILLS_ROW_POSITION_SQL = """
SELECT row_number() OVER (ORDER BY bill_id, exported_at) - 1 AS pos, bill_id, exported_at FROM bills
"""


def bills_every_nth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every thousandth bill row by position in (bill_id, exported_at) order."""
    bills = table(spark, data_dir, "bills").select(*BILL_ORDER, "venue_id", "total_bill")
    taken = take_positions(bills, BILL_ORDER, start=0, step=1000)
    return taken.select("pos", "bill_id", "exported_at", "venue_id", "total_bill")


BILLS_EVERY_NTH_SQL = """
SELECT pos, bill_id, exported_at, venue_id, total_bill FROM (
  SELECT row_number() OVER (ORDER BY bill_id, exported_at) - 1 AS pos, * FROM bills)
WHERE pos % 1000 = 0
"""


def bills_duplicated_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each bill row that repeats an earlier identical row (all 14 columns)."""
    bills = table(spark, data_dir, "bills")
    return duplicated(bills, order_by=BILL_ORDER).select("bill_id", "exported_at", "is_duplicated")


BILLS_DUPLICATED_FLAGS_SQL = f"""
SELECT bill_id, exported_at,
       row_number() OVER (PARTITION BY {', '.join(_BILL_COLUMNS)} ORDER BY bill_id, exported_at) > 1
         AS is_duplicated
FROM bills
"""


def bill_id_is_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether bill_id repeats, in the raw exports and among current checks."""
    bills = table(spark, data_dir, "bills")
    raw = is_unique(bills, ["bill_id"]).select(F.lit("raw").alias("subject"), "*")
    cur = is_unique(current_checks(bills), ["bill_id"]).select(F.lit("current").alias("subject"), "*")
    return raw.unionByName(cur)


BILL_ID_IS_UNIQUE_SQL = f"""
WITH {CURRENT_CHECKS_CTE}
SELECT 'raw' AS subject, count(*) AS n_rows, count(DISTINCT bill_id) AS n_distinct,
       count(*) = count(DISTINCT bill_id) AS is_unique FROM bills
UNION ALL
SELECT 'current', count(*), count(DISTINCT bill_id), count(*) = count(DISTINCT bill_id) FROM current_checks
"""


def venue_bill_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue of current checks: size, count, sum, mean, spread, median, servers,
    first and last total."""
    checks = current_checks(table(spark, data_dir, "bills"))
    stats = groupby_aggregate(
        checks,
        ["venue_id"],
        {
            "size": ("size", None),
            "n": ("count", "total_bill"),
            "sum_total": ("sum", "total_bill"),
            "mean_total": ("mean", "total_bill"),
            "min_total": ("min", "total_bill"),
            "max_total": ("max", "total_bill"),
            "std_total": ("std", "total_bill"),
            "var_total": ("var", "total_bill"),
            "median_total": ("median", "total_bill"),
            "n_servers": ("nunique", "server_id"),
            "first_total": ("first", "total_bill"),
            "last_total": ("last", "total_bill"),
        },
        order_by=["opened_at", "bill_id"],
    )
    return nan_to_null(stats)


VENUE_BILL_STATS_SQL = f"""
WITH {CURRENT_CHECKS_CTE},
c AS (SELECT *, {nan_null_sql('total_bill')} AS t FROM current_checks),
ends AS (
  SELECT DISTINCT venue_id,
    first_value(t) OVER (PARTITION BY venue_id ORDER BY opened_at, bill_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_total,
    last_value(t) OVER (PARTITION BY venue_id ORDER BY opened_at, bill_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_total
  FROM c)
SELECT c.venue_id, count(*) AS size, count(t) AS n, {total_sql('t')} AS sum_total,
       avg(t) AS mean_total, min(t) AS min_total, max(t) AS max_total,
       stddev_samp(t) AS std_total, var_samp(t) AS var_total, median(t) AS median_total,
       count(DISTINCT server_id) AS n_servers, any_value(ends.first_total) AS first_total,
       any_value(ends.last_total) AS last_total
FROM c JOIN ends ON c.venue_id = ends.venue_id
GROUP BY c.venue_id
"""


def bill_total_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current check totals in five equal-width bins over their range.

    Bins are closed on the right and the least total falls in the first.
    Finding the range is one small aggregate job; the edges then enter the
    plan as literals.
    """
    checks = current_checks(table(spark, data_dir, "bills")).select("bill_id", "total_bill")
    binned, _ = cut_equal_width(checks, "total_bill", 5, name="bin")
    return nan_to_null(binned.select("bill_id", "total_bill", "bin", "bin_left", "bin_right"))


def _edge_sql(k: int) -> str:
    return "hi" if k == 5 else f"(lo + {k} * (hi - lo) / 5)"


BILL_TOTAL_BINS_SQL = f"""
WITH {CURRENT_CHECKS_CTE},
c AS (SELECT bill_id, {nan_null_sql('total_bill')} AS t FROM current_checks),
r AS (SELECT min(t) AS lo0, max(t) AS hi0 FROM c),
e AS (SELECT
  CASE WHEN hi0 = lo0 THEN lo0 - CASE WHEN lo0 = 0 THEN 0.001 ELSE abs(lo0) * 0.001 END ELSE lo0 END AS lo,
  CASE WHEN hi0 = lo0 THEN hi0 + CASE WHEN hi0 = 0 THEN 0.001 ELSE abs(hi0) * 0.001 END ELSE hi0 END AS hi
  FROM r),
b AS (SELECT c.bill_id, c.t, e.lo, e.hi,
  CASE {' '.join(f"WHEN c.t > {_edge_sql(k)} AND c.t <= {_edge_sql(k + 1)} THEN {k}" for k in range(5))}
       WHEN c.t = lo THEN 0 END AS bin
  FROM c CROSS JOIN e)
SELECT bill_id, t AS total_bill, CAST(bin AS INTEGER) AS bin,
  CASE {' '.join(f"WHEN bin = {k} THEN {_edge_sql(k)}" for k in range(5))} END AS bin_left,
  CASE {' '.join(f"WHEN bin = {k} THEN {_edge_sql(k + 1)}" for k in range(5))} END AS bin_right
FROM b
"""

# Party-size bands: right-closed edges and their labels.
PARTY_EDGES = [0, 1, 2, 4, 6, 20]
PARTY_LABELS = ["solo", "pair", "small", "medium", "large"]


def party_size_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current checks counted per party-size band (edges 0,1,2,4,6,20, right-closed)."""
    checks = current_checks(table(spark, data_dir, "bills")).select("party_size")
    banded = cut_edges(checks, "party_size", PARTY_EDGES, labels=PARTY_LABELS, name="band")
    return banded.groupBy(F.col("band_label").alias("band")).agg(F.count(F.lit(1)).alias("n_bills"))


PARTY_SIZE_BINS_SQL = f"""
WITH {CURRENT_CHECKS_CTE}
SELECT CASE WHEN party_size > 0 AND party_size <= 1 THEN 'solo'
            WHEN party_size > 1 AND party_size <= 2 THEN 'pair'
            WHEN party_size > 2 AND party_size <= 4 THEN 'small'
            WHEN party_size > 4 AND party_size <= 6 THEN 'medium'
            WHEN party_size > 6 AND party_size <= 20 THEN 'large' END AS band,
       count(*) AS n_bills
FROM current_checks GROUP BY 1
"""


def party_size_astype_int8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party size cast to TINYINT with errors ignored: all values convert or none.

    Whether every value converts is decided by one aggregate job first.
    """
    bills = table(spark, data_dir, "bills").select("bill_id", "exported_at", "party_size")
    cast, converted = astype(bills, "party_size", "tinyint", errors="ignore", name="party_size_i8")
    if not converted:
        cast = cast.withColumn("party_size_i8", F.lit(None).cast("tinyint"))
    return cast.withColumn("all_converted", F.lit(converted))


PARTY_SIZE_ASTYPE_INT8_SQL = """
WITH flag AS (SELECT count_if(party_size IS NULL OR party_size < -128 OR party_size > 127) = 0 AS ok
              FROM bills)
SELECT bill_id, exported_at, party_size,
       CASE WHEN flag.ok THEN CAST(party_size AS TINYINT) END AS party_size_i8, flag.ok AS all_converted
FROM bills CROSS JOIN flag
"""


def bill_eval_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns added from 'name = expression' strings, evaluated in order."""
    bills = table(spark, data_dir, "bills")
    evaluated = eval_assign(
        bills,
        ["double_party = party_size * 2", "spend_per_seat = total_bill / double_party"],
    )
    return nan_to_null(
        evaluated.select(
            "bill_id", "exported_at", "party_size", "total_bill", "double_party", "spend_per_seat"
        )
    )


BILL_EVAL_COLUMNS_SQL = f"""
SELECT bill_id, exported_at, party_size, {nan_null_sql('total_bill')} AS total_bill,
       party_size * 2 AS double_party,
       CASE WHEN total_bill IS NULL OR isnan(total_bill) OR party_size IS NULL OR party_size = 0
            THEN NULL ELSE total_bill / (party_size * 2) END AS spend_per_seat
FROM bills
"""


def bill_column_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills with tip_rate inserted at position 7, right after tip."""
    bills = table(spark, data_dir, "bills")
    return insert_column(bills, 7, "tip_rate", tip_rate())


BILL_COLUMN_INSERT_SQL = f"""
SELECT bill_id, venue_id, server_id, opened_at, closed_at, total_bill, tip, {tip_rate_sql()} AS tip_rate, smoker, time, day, party_size,
       payment, exported_at, note
FROM bills
"""


def bill_column_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills without note and closed_at; an unknown column name fails the job."""
    return drop_columns(table(spark, data_dir, "bills"), ["note", "closed_at"])


BILL_COLUMN_DROP_SQL = """
SELECT bill_id, venue_id, server_id, opened_at, total_bill, tip, smoker, time, day, party_size,
       payment, exported_at
FROM bills
"""


def bills_shift_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bill's opening time moved forward one calendar month."""
    bills = table(spark, data_dir, "bills").select("bill_id", "exported_at", "opened_at")
    return shift_dates(bills, "opened_at", 1, "MONTH", "opened_next_month")


BILLS_SHIFT_MONTH_SQL = """
SELECT bill_id, exported_at, opened_at, opened_at + INTERVAL 1 MONTH AS opened_next_month FROM bills
"""


def smoker_unique_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct smoker values in order of first appearance (exact text, NULL once)."""
    bills = table(spark, data_dir, "bills")
    return unique(bills, "smoker", ["opened_at", "bill_id", "exported_at"])


SMOKER_UNIQUE_FIRST_SEEN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY opened_at, bill_id, exported_at) - 1 AS INTEGER) AS first_pos, smoker
FROM (SELECT smoker, opened_at, bill_id, exported_at FROM bills
      QUALIFY row_number() OVER (PARTITION BY smoker ORDER BY opened_at, bill_id, exported_at) = 1)
"""


def day_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill rows per day label, joined to a weekday lookup built from literal columns.

    Rows are counted per day first (combined per partition), so only the
    handful of distinct labels meet the seven-row lookup.
    """
    from tessera.sources.frames import from_columns

    lookup = from_columns(
        spark,
        {"day": ["Mon", "Tue", "Wed", "Thur", "Fri", "Sat", "Sun"], "day_no": list(range(7))},
        schema="day STRING, day_no INT",
    )
    counts = table(spark, data_dir, "bills").groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(F.broadcast(lookup), "day", "left").select("day", "day_no", "n_rows")


DAY_LOOKUP_JOIN_SQL = """
WITH lookup(day, day_no) AS (VALUES ('Mon', 0), ('Tue', 1), ('Wed', 2), ('Thur', 3), ('Fri', 4),
                                    ('Sat', 5), ('Sun', 6))
SELECT b.day, CAST(l.day_no AS INTEGER) AS day_no, count(*) AS n_rows
FROM bills b LEFT JOIN lookup l ON b.day = l.day GROUP BY b.day, l.day_no
"""


def bill_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day from the earliest to the latest bill opening, month ends marked.

    The bounds come from one aggregate; the calendar expands from that single
    row, so its size is the number of days, not the number of bills.
    """
    from tessera.operators.timeseries import grid

    bills = table(spark, data_dir, "bills")
    bounds = bills.agg(
        F.to_date(F.min("opened_at")).alias("lo"), F.to_date(F.max("opened_at")).alias("hi")
    )
    days = grid(bounds, "lo", "hi", "day")
    return days.select(
        F.col("day").cast("timestamp_ntz").alias("ts"),
        F.date_format(F.col("day"), "EEE").alias("weekday"),
        (F.last_day(F.col("day")) == F.col("day")).alias("is_month_end"),
    )


BILL_CALENDAR_SQL = """
WITH b AS (SELECT CAST(min(opened_at) AS DATE) AS lo, CAST(max(opened_at) AS DATE) AS hi FROM bills),
d AS (SELECT unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS ts FROM b)
SELECT ts, strftime(ts, '%a') AS weekday, last_day(CAST(ts AS DATE)) = CAST(ts AS DATE) AS is_month_end FROM d
"""


def server_code_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Server ids of current checks as dense codes by first appearance; NULL is -1.

    Returns ``(codes, dictionary)``: one row per check with its code, and
    one row per code with its server id.
    """
    from tessera.operators.aggregate import factorize

    checks = current_checks(table(spark, data_dir, "bills")).select(
        "bill_id", "server_id", "opened_at"
    )
    coded, dictionary = factorize(checks, "server_id", order_by=["opened_at", "bill_id"])
    return coded.select("bill_id", "server_id", "code"), dictionary


def server_codes_factorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server codes per current check; the code dictionary is saved alongside.

    The dictionary (code, server_id) is written as a table under the shared
    folder, and the codes are returned.
    """
    from tessera.sources.tables import save_table, work_folder

    codes, dictionary = server_code_tables(spark, data_dir)
    save_table(dictionary, work_folder(spark, "server-code-dictionary"))
    return codes


SERVER_CODES_FACTORIZE_SQL = f"""
WITH {CURRENT_CHECKS_CTE},
firsts AS (SELECT server_id, opened_at, bill_id FROM current_checks WHERE server_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY server_id ORDER BY opened_at, bill_id) = 1),
dict AS (SELECT server_id, row_number() OVER (ORDER BY opened_at, bill_id) - 1 AS code FROM firsts)
SELECT c.bill_id, c.server_id, coalesce(d.code, -1) AS code
FROM current_checks c LEFT JOIN dict d ON c.server_id = d.server_id
"""

# Note topics worth a follow-up, with the lower-case word stem that marks each.
NOTE_TOPICS = {"refund": "refund", "allergy": "allerg", "complaint": "complain"}


def bill_note_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current checks whose note mentions a refund, an allergy or a complaint.

    The whole note is searched, case-insensitively, for each topic's word
    stem; one row per check with at least one topic, with a flag per topic.
    """
    checks = current_checks(table(spark, data_dir, "bills")).where(F.col("note").isNotNull())
    text = F.lower(F.col("note"))
    flags = {f"mentions_{topic}": text.contains(stem) for topic, stem in NOTE_TOPICS.items()}
    flagged = checks.select("bill_id", "venue_id", *[v.alias(k) for k, v in flags.items()])
    any_topic = F.lit(False)
    for name in flags:
        any_topic = any_topic | F.col(name)
    return flagged.where(any_topic)


BILL_NOTE_FLAGS_SQL = f"""
WITH {CURRENT_CHECKS_CTE},
f AS (SELECT bill_id, venue_id,
             {', '.join(f"contains(lower(note), '{stem}') AS mentions_{topic}" for topic, stem in NOTE_TOPICS.items())}
      FROM current_checks WHERE note IS NOT NULL)
SELECT * FROM f WHERE {' OR '.join(f'mentions_{t}' for t in NOTE_TOPICS)}
"""

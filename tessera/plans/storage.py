"""Saving and loading tables: a partitioned store with month pruning, the
current-check table kept by upserts, and table shapes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.functions.temporal import ntz
from tessera.operators.profile import table_shape
from tessera.plans.common import table
from tessera.sources.schemas import schema_of
from tessera.sources.tables import path_exists, save_table, work_folder
from tessera.sources.deltas import read_merged, upsert

# The eight exports of the data set, in report order.
EXPORT_TABLES = ["venues", "dishes", "bills", "bill_lines", "readings", "deliveries", "staffing", "feedback"]

def save_bill_store(bills: DataFrame, path: str, mode: str = "error") -> None:
    """Save bills partitioned by opening month (``opened_month``, 'yyyy-MM') and venue.

    Month is the outer folder level, so loading a month lists only that
    month's folders. Refuses to replace an existing store unless
    ``mode='overwrite'``.
    """
    with_month = bills.withColumn("opened_month", F.date_format("opened_at", "yyyy-MM"))
    save_table(with_month, path, partition_by=["opened_month", "venue_id"], mode=mode)


def load_bill_store(spark: SparkSession, path: str, month: str | None = None) -> DataFrame:
    """Load the bill store, or one 'yyyy-MM' month of it.

    A month is read from its own folder (with the store as base path, so
    the partition columns keep their values): other months are neither
    listed nor read, and a month without bills gives no rows. Columns and types are those of bills.
    """
    schema = StructType([*schema_of("bills").fields, StructField("opened_month", StringType())])
    reader = spark.read.schema(schema)
    if month is None:
        store = reader.parquet(path)
    else:
        folder = f"{path}/opened_month={month}"
        store = reader.option("basePath", path).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)
    return store.select(*[f.name for f in schema_of("bills").fields])


def bills_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save bills partitioned by venue and month, then load back March 2024."""
    bills = table(spark, data_dir, "bills")
    path = work_folder(spark, "bill-store")
    save_bill_store(bills, path)
    march = load_bill_store(spark, path, month="2024-03")
    return march.where(
        (F.col("opened_at") >= ntz("2024-03-01 00:00:00")) & (F.col("opened_at") < ntz("2024-04-01 00:00:00"))
    )


BILLS_STORE_ROUNDTRIP_SQL = """
SELECT * FROM bills
WHERE opened_at >= TIMESTAMP '2024-03-01 00:00:00' AND opened_at < TIMESTAMP '2024-04-01 00:00:00'
"""

def _newest_export():
    return [F.col("exported_at").desc()]


def upsert_checks(spark: SparkSession, path: str, exports: DataFrame) -> int:
    """Upsert bill exports into the current-check table at ``path``; latest export wins."""
    return upsert(spark, path, exports, ["bill_id"], _newest_export(), schema_of("bills"))


def current_check_table(spark: SparkSession, path: str) -> DataFrame:
    """The current-check table at ``path``: one row per bill_id, its latest export."""
    return read_merged(spark, path, ["bill_id"], _newest_export(), schema_of("bills"))


def bills_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per check, kept by upserting the exports into a keyed table."""
    bills = table(spark, data_dir, "bills")
    path = work_folder(spark, "current-checks")
    upsert_checks(spark, path, bills)
    return current_check_table(spark, path)


BILLS_CURRENT_UPSERT_SQL = """
SELECT * FROM bills QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY exported_at DESC) = 1
"""


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, cells and emptiness of each export table."""
    shapes = [table_shape(table(spark, data_dir, t), name=t) for t in EXPORT_TABLES]
    return reduce(DataFrame.unionByName, shapes)


TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, CAST({len(schema_of(t).fields)} AS INTEGER) AS n_columns, "
    f"count(*) * {len(schema_of(t).fields)} AS n_cells, count(*) = 0 AS is_empty FROM {t}"
    for t in EXPORT_TABLES
)

"""Fridge readings as a stream, kept so that hourly statistics can be read at any time.

Each trigger appends its distinct readings once, under the batch id, to a
table keyed by sensor and reading time (:mod:`tessera.sources.deltas`). Hours
are aggregated when they are read, so a late reading counts in its own hour
however late it is. The stream keeps no state: a replayed batch adds nothing,
and a restart needs only the saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.missing import is_missing
from tessera.functions.temporal import hour_start
from tessera.operators.latest import latest_per_key
from tessera.sources.schemas import schema_of
from tessera.sources.deltas import append_batch, compact, pending_batches, read_merged

# Batches appended before they are folded into a new base.
COMPACT_EVERY = 20

def hourly_statistics(readings: DataFrame) -> DataFrame:
    """Hourly statistics per sensor over distinct readings."""
    valid = ~is_missing(F.col("temp_c"), readings.schema["temp_c"].dataType)
    t = F.when(valid, F.col("temp_c"))
    return (
        readings.dropDuplicates(["sensor_id", "read_at"])
        .groupBy("sensor_id", hour_start("read_at").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count(t).alias("n_valid"),
            F.sum(t).alias("sum_temp_c"),
            F.min(t).alias("min_temp_c"),
            F.max(t).alias("max_temp_c"),
        )
        .withColumn("mean_temp_c", F.try_divide(F.col("sum_temp_c"), F.col("n_valid").cast("double")))
        .drop("sum_temp_c")
    )


def start_hourly_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
):
    """Start the hourly-statistics stream over reading files; returns the query.

    ``files_per_batch`` bounds a micro-batch; the table is compacted once
    ``compact_every`` batches are pending.
    """
    reader = spark.readStream.schema(schema_of("readings")).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)

    def fold(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        append_batch(session, table_path, latest_per_key(batch, _KEY, _newest()), batch_id)
        if pending_batches(session, table_path) >= compact_every:
            compact(session, table_path, _KEY, _newest(), schema_of("readings"))

    writer = stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


_KEY = ["sensor_id", "read_at"]


def _newest():
    return [F.col("received_at").desc()]


def hourly_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Hourly statistics over all readings that the stream has stored."""
    return hourly_statistics(read_merged(spark, table_path, _KEY, _newest(), schema_of("readings"))).select(
        "sensor_id", "hour_start", "n_readings", "n_valid", "mean_temp_c", "min_temp_c", "max_temp_c"
    )

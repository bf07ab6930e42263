"""Bill exports as a stream, upserted into the current-check table.

Each micro-batch is reduced to its latest export per check and upserted
into a table keyed by bill_id where the latest export wins. The table is
stored merge-on-read (:mod:`tessera.sources.deltas`): the batch is written
once under its batch id, reads keep the latest export per bill_id over the
base and the later batches, and batches are compacted into a new base every
few triggers. An older export arriving after a newer one never wins.
Progress is checkpointed and a replayed batch id is not written twice, so a
stop and restart loses and doubles nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.latest import latest_per_key
from tessera.sources.deltas import append_batch, compact, pending_batches, read_merged
from tessera.sources.schemas import schema_of

# Batches appended before they are folded into a new base.
COMPACT_EVERY = 20


def _newest():
    return [F.col("exported_at").desc()]


def start_bill_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
):
    """Start the stream of bill export files under ``source_dir``; returns the query.

    Files are read with the declared bills schema. With ``available_now``
    the query processes what has arrived and stops; otherwise it keeps
    running. ``files_per_batch`` bounds a micro-batch; the table is
    compacted once ``compact_every`` batches are pending.
    """
    reader = spark.readStream.schema(schema_of("bills")).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)

    def fold(batch: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch: its newest export per check joins the table."""
        session = batch.sparkSession
        append_batch(session, table_path, latest_per_key(batch, ["bill_id"], _newest()), batch_id)
        if pending_batches(session, table_path) >= compact_every:
            compact(session, table_path, ["bill_id"], _newest(), schema_of("bills"))

    writer = stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_checks_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current-check table as the stream has left it."""
    return read_merged(spark, table_path, ["bill_id"], _newest(), schema_of("bills"))

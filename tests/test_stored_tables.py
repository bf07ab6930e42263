"""Stored and streamed tables under the conditions that real exports bring; all rows are made up for the tests."""

import datetime
import os

from pyspark.sql import functions as F

from tessera.functions.temporal import parse_duration_micros
from tessera.operators.aggregate import groupby_aggregate
from tessera.operators.binning import cut_edges
from tessera.operators.timeseries import date_range
from tessera.plans.common import table
from tessera.plans.storage import load_bill_store, save_bill_store
from tessera.plans.streams import bills_stream_ingest, readings_stream_hourly
from tessera.sources.deltas import compact, read_merged, upsert
from tessera.sources.schemas import schema_of
from tessera.sources.tables import work_folder

SCHEMA = "k long, v long"


def newest():
    return [F.col("v").desc()]


def test_sum_keeps_very_large_amounts(spark):
    rows = spark.createDataFrame([(1, 1e29), (1, 5.0), (1, float("nan")), (2, None)], "k long, x double")
    got = {r.k: r.total for r in groupby_aggregate(rows, ["k"], {"total": ("sum", "x")}).collect()}
    assert got == {1: 1e29 + 5.0, 2: 0.0}


def test_streams_read_exports_in_several_files(spark, data_root):
    folder = work_folder(spark, "folder-exports")
    whole = os.path.join(data_root, "sf0.001")
    for name in ("bills", "readings"):
        table(spark, whole, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    assert bills_stream_ingest(spark, folder).count() == table(spark, whole, "bills").select("bill_id").distinct().count()
    hours = readings_stream_hourly(spark, folder).agg(F.sum("n_readings")).first()[0]
    assert hours == table(spark, whole, "readings").select("sensor_id", "read_at").distinct().count()


def _load(spark, path, *rows):
    batch = spark.createDataFrame(rows, SCHEMA)
    return upsert(spark, path, batch, ["k"], newest(), batch.schema)


def _state(spark, path):
    return {tuple(r) for r in read_merged(spark, path, ["k"], newest(), spark.createDataFrame([], SCHEMA).schema).collect()}


def test_new_loads_count_after_the_last_base(spark):
    source, path = work_folder(spark, "keyed"), work_folder(spark, "keyed")
    assert [_load(spark, source, (1, 1)), _load(spark, source, (2, 1))] == [0, 1]
    schema = spark.createDataFrame([], SCHEMA).schema
    assert compact(spark, source, ["k"], newest(), schema) == 1
    # The owner keeps only the base: copy it alone to a new table.
    read_merged(spark, source, ["k"], newest(), schema).write.parquet(f"{path}/base=000000000001/attempt=a")
    assert _load(spark, path, (3, 1)) == 2
    assert _state(spark, path) == {(1, 1), (2, 1), (3, 1)}


def test_half_written_base_does_not_stop_the_next(spark):
    path = work_folder(spark, "keyed")
    _load(spark, path, (1, 1))
    half = f"{path}/base=000000000000/attempt=half"
    spark.createDataFrame([(9, 9)], SCHEMA).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half)
    assert _state(spark, path) == {(1, 1)}
    assert compact(spark, path, ["k"], newest(), spark.createDataFrame([], SCHEMA).schema) == 0
    assert _state(spark, path) == {(1, 1)}


def test_month_without_bills_is_empty(spark, data_root):
    path = work_folder(spark, "bill-store")
    save_bill_store(table(spark, os.path.join(data_root, "sf0.001"), "bills").limit(5), path)
    absent = load_bill_store(spark, path, month="1999-01")
    assert absent.count() == 0 and absent.columns == [f.name for f in schema_of("bills").fields]


def test_month_starts_do_not_precede_the_start(spark):
    got = [r.ts for r in date_range(spark, "2024-01-15", periods=2, freq="MS").orderBy("ts").collect()]
    assert got == [datetime.datetime(2024, 2, 1), datetime.datetime(2024, 3, 1)]


def test_left_closed_bins_leave_out_the_top_edge(spark):
    rows = spark.createDataFrame([(0.0,), (1.0,), (2.0,)], "x double")
    got = {r.x: r.bin for r in cut_edges(rows, "x", [0, 1, 2], right=False, include_lowest=True).collect()}
    assert got == {0.0: 0, 1.0: 1, 2.0: None}


def test_long_durations_are_cut_to_whole_microseconds(spark):
    rows = spark.createDataFrame([("9007199254740993999",), ("-1999",)], "t string")
    assert [r[0] for r in rows.select(parse_duration_micros("t")).collect()] == [9007199254740993, -1]

"""Jobs whose results SQL cannot state, restarts, round trips and plans."""

import math
import os
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.plans import checks, storage, trends, venues
from tessera.operators.labels import row_position
from tessera.plans.common import current_checks, distinct_lines, table
from tessera.sources.delimited import read_delimited, write_delimited
from tessera.sources.schemas import schema_of
from tessera.sources.deltas import append_batch, compact, pending_batches, read_merged
from tessera.streaming.checks import current_checks_table, start_bill_stream
from tessera.streaming.readings import hourly_table, start_hourly_stream
from tests.compare import assert_same_rows, duckdb_result


def _rates(data_dir):
    con = duckdb.connect()
    return con.execute(f"""
        WITH c AS (SELECT * FROM read_parquet('{data_dir}/bills.parquet')
                   QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY exported_at DESC) = 1)
        SELECT venue_id, tip / total_bill AS r FROM c
        WHERE tip IS NOT NULL AND total_bill IS NOT NULL AND NOT isnan(tip) AND NOT isnan(total_bill)
          AND total_bill > 0""").fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tip_rate_quantiles_within_rank_error(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    by_venue = {}
    for v, r in _rates(data_dir):
        by_venue.setdefault(v, []).append(r)
    got = {r.venue_id: r for r in trends.venue_tip_rate_quantiles(spark, data_dir).collect()}
    assert set(got) == set(by_venue)
    for v, rates in by_venue.items():
        rates.sort()
        n = len(rates)
        assert got[v].n == n
        for q, value in ((0.1, got[v].p10), (0.5, got[v].p50), (0.9, got[v].p90)):
            ranks = [i + 1 for i, x in enumerate(rates) if x == value]
            assert ranks, f"venue {v}: {value} is not one of its rates"
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_servers_approx_within_five_percent(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    exact = dict(duckdb.connect().execute(
        f"SELECT venue_id, count(DISTINCT server_id) FROM read_parquet('{data_dir}/bills.parquet') GROUP BY 1"
    ).fetchall())
    rows = dict(duckdb.connect().execute(
        f"SELECT venue_id, count(*) FROM read_parquet('{data_dir}/bills.parquet') GROUP BY 1"
    ).fetchall())
    for r in trends.venue_servers_approx(spark, data_dir).collect():
        e = exact[r.venue_id]
        assert math.floor(e * 0.95) <= r.approx_servers <= math.ceil(e * 1.05)
        assert r.n_rows == rows[r.venue_id]


def _land(source, folder, pieces, seed=0):
    """Split a Parquet file into ``pieces`` files with shuffled rows; returns the paths."""
    import numpy as np

    data = pq.read_table(source)
    order = np.random.default_rng(seed).permutation(data.num_rows)
    data = data.take(order)
    size = math.ceil(data.num_rows / pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * size, size), path)
        paths.append(path)
    return paths


def _stage(paths, landing, upto):
    for p in paths[:upto]:
        target = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(target):
            with open(p, "rb") as src, open(target, "wb") as dst:
                dst.write(src.read())


def test_bill_stream_survives_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="bill-stream-")
    staged, landing = os.path.join(work, "staged"), os.path.join(work, "landing")
    os.makedirs(staged), os.makedirs(landing)
    paths = _land(f"{sf001}/bills.parquet", staged, 6, seed=1)
    table_path, progress = os.path.join(work, "table"), os.path.join(work, "progress")
    _stage(paths, landing, 3)
    start_bill_stream(spark, landing, table_path, progress, files_per_batch=1).awaitTermination()
    first = pending_batches(spark, table_path)
    _stage(paths, landing, 6)
    start_bill_stream(spark, landing, table_path, progress, files_per_batch=1).awaitTermination()
    assert first == 3 and pending_batches(spark, table_path) == 6
    expected = duckdb_result(sf001, storage.BILLS_CURRENT_UPSERT_SQL)
    assert_same_rows(current_checks_table(spark, table_path), expected)


def test_hourly_stream_survives_restart_and_late_rows(spark, sf001):
    from tessera.plans import streams

    work = tempfile.mkdtemp(prefix="reading-stream-")
    staged, landing = os.path.join(work, "staged"), os.path.join(work, "landing")
    os.makedirs(staged), os.makedirs(landing)
    paths = _land(f"{sf001}/readings.parquet", staged, 4, seed=2)
    table_path, progress = os.path.join(work, "table"), os.path.join(work, "progress")
    _stage(paths, landing, 2)
    start_hourly_stream(spark, landing, table_path, progress, files_per_batch=1).awaitTermination()
    _stage(paths, landing, 4)
    start_hourly_stream(spark, landing, table_path, progress, files_per_batch=1).awaitTermination()
    expected = duckdb_result(sf001, streams.READINGS_STREAM_HOURLY_SQL)
    assert_same_rows(hourly_table(spark, table_path), expected)


def test_upsert_is_idempotent_and_order_free(spark, sf001):
    bills = table(spark, sf001, "bills")
    one = tempfile.mkdtemp(prefix="upsert-one-") + "/t"
    storage.upsert_checks(spark, one, bills)
    storage.upsert_checks(spark, one, bills)
    pieces = tempfile.mkdtemp(prefix="upsert-pieces-") + "/t"
    parts = bills.randomSplit([1.0, 1.0, 1.0], seed=4)
    for part in reversed(parts):
        storage.upsert_checks(spark, pieces, part)
    expected = current_checks(bills)
    a, b = storage.current_check_table(spark, one), storage.current_check_table(spark, pieces)
    for got in (a, b):
        assert got.count() == expected.count()
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_bill_store_refuses_to_overwrite(spark, sf001):
    bills = table(spark, sf001, "bills").limit(50)
    path = tempfile.mkdtemp(prefix="store-") + "/s"
    storage.save_bill_store(bills, path)
    with pytest.raises(Exception):
        storage.save_bill_store(bills, path)
    storage.save_bill_store(bills, path, mode="overwrite")
    back = storage.load_bill_store(spark, path)
    assert back.exceptAll(bills).count() == 0 and bills.exceptAll(back).count() == 0


def test_bill_store_month_read_skips_other_months(spark, sf001):
    bills = table(spark, sf001, "bills")
    path = tempfile.mkdtemp(prefix="store-") + "/s"
    storage.save_bill_store(bills, path)
    plan = storage.load_bill_store(spark, path, month="2024-03")._jdf.queryExecution().executedPlan().toString()
    assert "opened_month=2024-03" in plan and "opened_month=2024-04" not in plan


def test_delimited_round_trip_keeps_awkward_text(spark):
    # Made-up values that stress quoting, blanks, empties and line breaks.
    rows = [
        ("a,b", 1, '"quoted"', " padded ", "", None, "two\nlines", "Grüße €", "\\N", 5),
        ("", 2, "   ", "NULL", "", "", None, None, "", None),
    ]
    df = spark.createDataFrame(rows, schema_of("deliveries"))
    path = tempfile.mkdtemp(prefix="csv-") + "/d"
    write_delimited(df, path)
    back = read_delimited(spark, path, schema_of("deliveries"))
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_filter_reaches_scan(spark, sf001):
    plan = _plan(checks.dinner_tip_rate_head(spark, sf001))
    assert "PushedFilters: [IsNotNull(time), EqualTo(time,Dinner)]" in plan
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<bill_id:bigint,total_bill:double,tip:double,smoker:string,time:string,exported_at" in plan


def test_current_checks_limit_before_shuffle(spark, sf001):
    plan = _plan(current_checks(table(spark, sf001, "bills")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_rolling_window_splits_hot_venue(spark, sf001):
    plan = _plan(trends.venue_rolling_24h(spark, sf001))
    assert "hashpartitioning(venue_id" in plan and "_tessera_bucket" in plan
    assert "SinglePartition" not in plan


def test_delta_table_replay_and_compaction(spark, sf001):
    bills = table(spark, sf001, "bills")
    path = tempfile.mkdtemp(prefix="deltas-") + "/t"
    newest = [F.col("exported_at").desc()]
    parts = bills.randomSplit([1.0, 1.0, 1.0], seed=9)
    for i, part in enumerate(parts):
        assert append_batch(spark, path, part, i)
    assert not append_batch(spark, path, parts[0], 0)
    expected = current_checks(bills)
    merged = read_merged(spark, path, ["bill_id"], newest, schema_of("bills"))
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0
    assert compact(spark, path, ["bill_id"], newest, schema_of("bills")) == 2
    assert pending_batches(spark, path) == 0
    after = read_merged(spark, path, ["bill_id"], newest, schema_of("bills"))
    assert after.exceptAll(expected).count() == 0 and expected.exceptAll(after).count() == 0


def test_positions_gather_only_partition_counts(spark, sf001):
    plan = _plan(checks.bills_row_position(spark, sf001))
    # The only single-partition step is the running count over one row per range partition.
    assert plan.count("SinglePartition") == 1
    single = plan[plan.index("SinglePartition"):]
    assert "HashAggregate(keys=[_tessera_part" in single
    assert "Window [row_number()" not in plan


def test_venue_statistics_combine_before_shuffle(spark, sf001):
    plan = _plan(checks.venue_bill_stats(spark, sf001))
    assert "partial_count" in plan and "partial_percentile" in plan


def test_partitioned_save_spreads_a_hot_folder(spark):
    from tessera.sources.tables import save_table

    # One partition value holds most rows; it must be written by several tasks.
    df = spark.range(20000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.lit("cold")).alias("k"), F.col("id")
    )
    path = tempfile.mkdtemp(prefix="spread-") + "/t"
    save_table(df, path, partition_by=["k"])
    hot_files = [f for f in os.listdir(os.path.join(path, "k=hot")) if f.endswith(".parquet")]
    assert len(hot_files) > 1
    back = spark.read.parquet(path)
    assert back.count() == 20000 and back.where("k = 'hot'").count() == 16000


def test_label_lookups_filter_at_the_scan(spark, sf001):
    for job in (venues.venue_get_seats, venues.venue_take_list):
        plan = _plan(job(spark, sf001))
        assert "PushedFilters: [In(venue_id" in plan or "PushedFilters: [IsNotNull(venue_id), In(venue_id" in plan


def test_partitioned_upserts_compact(spark, sf001):
    from tessera.sources.deltas import upsert

    bills = table(spark, sf001, "bills").withColumn("opened_month", F.date_format("opened_at", "yyyy-MM"))
    schema = schema_of("bills").add("opened_month", "string")
    path = tempfile.mkdtemp(prefix="deltas-part-") + "/t"
    newest = [F.col("exported_at").desc()]
    for part in bills.randomSplit([1.0, 1.0, 1.0], seed=3):
        upsert(spark, path, part, ["bill_id"], newest, schema, partition_by=["opened_month"], compact_every=2)
    assert pending_batches(spark, path) == 1
    merged = read_merged(spark, path, ["bill_id"], newest, schema)
    expected = current_checks(bills)
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0


def test_streams_compact_across_a_restart(spark, sf001):
    from tessera.plans import streams

    work = tempfile.mkdtemp(prefix="stream-compact-")
    for name, start, read, sql in (
        ("bills", start_bill_stream, current_checks_table, storage.BILLS_CURRENT_UPSERT_SQL),
        ("readings", start_hourly_stream, hourly_table, streams.READINGS_STREAM_HOURLY_SQL),
    ):
        staged, landing = os.path.join(work, name, "staged"), os.path.join(work, name, "landing")
        os.makedirs(staged), os.makedirs(landing)
        paths = _land(f"{sf001}/{name}.parquet", staged, 5, seed=6)
        table_path, progress = os.path.join(work, name, "table"), os.path.join(work, name, "progress")
        _stage(paths, landing, 3)
        start(spark, landing, table_path, progress, files_per_batch=1, compact_every=2).awaitTermination()
        _stage(paths, landing, 5)
        start(spark, landing, table_path, progress, files_per_batch=1, compact_every=2).awaitTermination()
        assert any(n.startswith("base=") for n in os.listdir(table_path))
        assert_same_rows(read(spark, table_path), duckdb_result(sf001, sql))


def test_row_position_with_identical_rows(spark):
    # Ties only between identical rows: positions stay dense and unique.
    rows = [(k % 7, "x") for k in range(200)]
    df = spark.createDataFrame(rows, "k INT, s STRING")
    got = row_position(df, ["k", "s"], partitions=4).collect()
    assert sorted(r.pos for r in got) == list(range(200))
    by_pos = [r.k for r in sorted(got, key=lambda r: r.pos)]
    assert by_pos == sorted(by_pos)


def test_money_totals_do_not_depend_on_partitions(spark, sf001):
    expected = dict(duckdb_result(sf001, trends.VENUE_REVENUE_BARS_SQL)[["venue_id", "revenue"]].itertuples(index=False))
    for partitions in ("8", "3"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            got = {r.venue_id: r.revenue for r in trends.venue_revenue_bars(spark, sf001).collect()}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert got == pytest.approx({int(k): float(v) for k, v in expected.items()}, rel=1e-12)


def test_more_order_lines_get_more_tasks(spark):
    lines = spark.range(3000).selectExpr("id div 3 AS bill_id", "CAST(id % 3 AS INT) AS line_no", "id AS qty")
    once = distinct_lines(lines.union(lines), task_rows=250)
    assert once.rdd.getNumPartitions() == 24
    assert sorted(r.qty for r in once.collect()) == list(range(3000))

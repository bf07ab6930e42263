"""Operator edge cases and properties on small tables built here."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tessera.functions import parse_duration_micros, parse_timestamp
from tessera.operators import (
    concat_columns,
    concat_rows,
    cut_edges,
    cut_equal_width,
    dropna,
    duplicated,
    factorize,
    fill_directional,
    fillna,
    groupby_aggregate,
    merge,
    melt,
    pivot,
    pivot_table,
    resample,
    rolling_rows,
    rolling_time,
    row_position,
    shift_dates,
    shift_rows,
    take_positions,
    transpose,
)
from tessera.operators.timeseries import asfreq, date_range


def test_row_position_does_not_depend_on_partitioning(spark):
    rng = random.Random(7)
    rows = [(rng.randrange(1000), rng.random()) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k BIGINT, v DOUBLE").repartition(13)
    expected = sorted(rows)
    for parts in (1, 5, 16):
        got = row_position(df, ["k", "v"], partitions=parts).orderBy("pos").collect()
        assert [r.pos for r in got] == list(range(len(rows)))
        assert [(r.k, r.v) for r in got] == expected


def test_row_position_empty_table(spark):
    df = spark.createDataFrame([], "k BIGINT")
    assert row_position(df, ["k"]).count() == 0


def test_take_positions_slice(spark):
    df = spark.range(25).withColumnRenamed("id", "k")
    got = [r.k for r in take_positions(df, ["k"], start=2, stop=20, step=5).orderBy("k").collect()]
    assert got == [2, 7, 12, 17]


def test_merge_options(spark):
    left = spark.createDataFrame([(1, "a", "l1"), (2, "b", "l2"), (None, "n", "l3")], "k INT, x STRING, note STRING")
    right = spark.createDataFrame([(1, "r1"), (3, "r3"), (None, "rn")], "k INT, note STRING")
    out = merge(left, right, "outer", on=["k"], indicator=True).collect()
    by_key = {(r.k, r.note_x, r.note_y): r._merge for r in out}
    assert by_key[(1, "l1", "r1")] == "both"
    assert by_key[(2, "l2", None)] == "left_only"
    assert by_key[(3, None, "r3")] == "right_only"
    assert by_key[(None, "l3", "rn")] == "both"
    sql_like = merge(left, right, "outer", on=["k"], indicator=True, match_nulls=False).collect()
    assert sorted(r._merge for r in sql_like if r.k is None) == ["left_only", "right_only"]
    with pytest.raises(ValueError):
        merge(left, left.unionByName(left), "inner", on=["k"], validate="1:1")
    named = merge(left, right.withColumnRenamed("k", "rk"), "inner", left_on=["k"], right_on=["rk"])
    assert named.columns == ["k", "x", "note_x", "rk", "note_y"]
    assert merge(left, right, "inner", on=["k"], sort=True, match_nulls=False).first().k == 1


def test_rows_without_a_key_stay_apart_in_outer_merges(spark):
    left = spark.createDataFrame([(None, 1)] * 50 + [(1, 2), (2, 3)], "k INT, v INT")
    right = spark.createDataFrame([(None, "n"), (2, "b"), (3, "c")], "k INT, w STRING")
    out = merge(left, right, "outer", on=["k"], indicator=True, match_nulls=False)
    assert out.columns == ["k", "v", "w", "_merge"]
    found = sorted(((r.k, r.v, r.w, r._merge) for r in out.collect() if r.k is not None))
    assert found == [(1, 2, None, "left_only"), (2, 3, "b", "both"), (3, None, "c", "right_only")]
    assert out.where("k IS NULL AND v = 1 AND w IS NULL AND _merge = 'left_only'").count() == 50
    assert out.where("k IS NULL AND w = 'n' AND _merge = 'right_only'").count() == 1


def test_concat_columns_and_rows(spark):
    a = spark.createDataFrame([(1, 10), (2, 20)], "k INT, n BIGINT")
    b = spark.createDataFrame([(2, 5), (3, 6)], "k INT, n BIGINT")
    side = {r.k: (r.a_n, r.b_n) for r in concat_columns({"a": a, "b": b}, ["k"]).collect()}
    assert side == {1: (10, None), 2: (20, 5), 3: (None, 6)}
    inner = concat_columns({"a": a, "b": b}, ["k"], join="inner").collect()
    assert [(r.k, r.a_n, r.b_n) for r in inner] == [(2, 20, 5)]
    text = spark.createDataFrame([(1, "x")], "k INT, n STRING")
    mixed = concat_rows([a, text])
    assert dict(mixed.dtypes)["n"] == "string" and mixed.count() == 3
    keyed = concat_rows([a, b], keys=["a", "b"], key_name="src")
    assert keyed.columns == ["src", "k", "n"]


def test_dropna_fillna_nan_and_null(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, None)], "x DOUBLE, s STRING")
    assert dropna(df).count() == 1
    assert dropna(df, how="all").count() == 2
    assert dropna(df, thresh=1).count() == 2
    filled = fillna(df, {"x": 0.0, "s": "?"}).collect()
    assert sorted((r.x, r.s) for r in filled) == [(0.0, "?"), (0.0, "b"), (1.0, "a")]


def test_fill_directional_limit_and_groups(spark):
    rows = [("a", i, v) for i, v in enumerate([None, 1.0, None, float("nan"), None, None, 2.0])]
    rows += [("b", 0, None), ("b", 1, 5.0)]
    df = spark.createDataFrame(rows, "g STRING, t INT, v DOUBLE")
    out = fill_directional(df, ["v"], ["t"], by=["g"], limit=3, suffix="_f")
    got = {(r.g, r.t): r.v_f for r in out.collect()}
    assert [got[("a", i)] for i in range(7)] == [None, 1.0, 1.0, 1.0, 1.0, None, 2.0]
    assert got[("b", 0)] is None
    back = fill_directional(df, ["v"], ["t"], by=["g"], direction="backward", suffix="_b")
    assert {(r.g, r.t): r.v_b for r in back.collect()}[("a", 0)] == 1.0


def test_cut_edges_on_edges_and_outside(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (3,), (20,), (40,), (None,)], "x INT")
    out = cut_edges(df, "x", [0, 1, 2, 4, 6, 20], labels=["solo", "pair", "small", "medium", "large"], name="b")
    got = {r.x: r.b_label for r in out.collect()}
    assert got == {0: None, 1: "solo", 2: "pair", 3: "small", 20: "large", 40: None, None: None}


def test_cut_equal_width_constant_column(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (float("nan"),)], "x DOUBLE")
    binned, edges = cut_equal_width(df, "x", 2)
    assert edges[0] == pytest.approx(4.995) and edges[-1] == pytest.approx(5.005)
    assert sorted((r.bin is None) for r in binned.collect()) == [False, False, True]


def test_duplicated_grouped_matches_window(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(5), rng.choice(["a", None]), rng.choice([1.0, float("nan")])) for _ in range(300)]
    df = spark.createDataFrame(rows, "a INT, b STRING, c DOUBLE").withColumn("o", F.monotonically_increasing_id())
    whole = duplicated(df.drop("o")).groupBy("is_duplicated").count().collect()
    windowed = duplicated(df, subset=["a", "b", "c"], order_by=["o"]).groupBy("is_duplicated").count().collect()
    assert sorted(tuple(r) for r in whole) == sorted(tuple(r) for r in windowed)


def test_factorize_round_trip(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(["x", None, "y", "x", None, "z"])], "o INT, v STRING")
    coded, dictionary = factorize(df, "v", order_by=["o"])
    decoded = coded.join(dictionary.withColumnRenamed("v", "dv"), "code", "left")
    assert all(r.v == r.dv for r in decoded.collect())
    assert sorted(r.code for r in coded.collect()) == [-1, -1, 0, 0, 1, 2]


def test_pivot_and_melt_round_trip(spark):
    long = spark.createDataFrame([(1, "a", 1.0), (1, "b", 2.0), (2, "a", 3.0)], "id INT, k STRING, v DOUBLE")
    wide = pivot(long, ["id"], "k", "v", ["a", "b"])
    back = melt(wide, ["id"], ["a", "b"], "k", "v").where(F.col("v").isNotNull())
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in long.collect())
    with pytest.raises(ValueError):
        pivot(long.unionByName(long), ["id"], "k", "v", ["a", "b"])


def test_pivot_table_margins(spark):
    rows = spark.createDataFrame(
        [("n", "A", 1.0), ("n", "B", 2.0), ("s", "A", 3.0), ("s", "C", 4.0)], "r STRING, c STRING, v DOUBLE"
    )
    wide = {r.r: r for r in pivot_table(rows, ["r"], "c", "v", "sum", ["A", "B"], fill_value=0.0, margins=True).collect()}
    assert (wide["n"].A, wide["n"].B, wide["n"].All) == (1.0, 2.0, 3.0)
    assert (wide["s"].A, wide["s"].B, wide["s"].All) == (3.0, 0.0, 7.0)
    assert (wide["All"].A, wide["All"].B, wide["All"].All) == (4.0, 2.0, 10.0)


def test_transpose(spark):
    df = spark.createDataFrame([("x", 1, 2.0), ("y", 3, 4.0)], "g STRING, n INT, m DOUBLE")
    t = {r.metric: (r.x, r.y) for r in transpose(df, "g", ["x", "y", "z"]).collect()}
    assert t == {"n": (1.0, 3.0), "m": (2.0, 4.0)}


def test_groupby_aggregate_rules(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 1), ("a", float("nan"), 2), ("a", 3.0, 3), ("b", None, 1)], "g STRING, v DOUBLE, o INT"
    )
    aggs = {
        "size": ("size", None), "n": ("count", "v"), "s": ("sum", "v"), "m": ("median", "v"),
        "sd": ("std", "v"), "first": ("first", "v"), "last": ("last", "v"), "u": ("nunique", "v"),
    }
    got = {r.g: r for r in groupby_aggregate(df, ["g"], aggs, order_by=["o"]).collect()}
    a, b = got["a"], got["b"]
    assert (a.size, a.n, a.s, a.m, a.first, a.last, a.u) == (3, 2, 4.0, 2.0, 1.0, 3.0, 2)
    assert (b.size, b.n, b.s, b.m, b.sd) == (1, 0, 0.0, None, None)


def test_rolling_time_matches_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        g = rng.choice(["hot", "hot", "hot", "cold"])
        t = base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 5))
        rows.append((i, g, t, rng.choice([1.0, 2.5, None, float("nan")])))
    df = spark.createDataFrame(rows, "id INT, g STRING, t TIMESTAMP_NTZ, v DOUBLE")
    window = 6 * 3600 * 1_000_000
    out = rolling_time(df, "t", window, {"n": ("size", None), "s": ("sum", "v")}, by=["g"], bucket_micros=window)
    got = {r.id: (r.n, r.s) for r in out.collect()}
    assert len(got) == len(rows)
    span = dt.timedelta(hours=6)
    for i, g, t, _ in rows:
        frame = [r for r in rows if r[1] == g and t - span < r[2] <= t]
        clean = [r[3] for r in frame if r[3] is not None and r[3] == r[3]]
        assert got[i][0] == len(frame)
        assert got[i][1] == pytest.approx(sum(clean))


def test_rolling_rows_min_periods(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(5)], "t INT, v DOUBLE")
    out = rolling_rows(df, "v", 3, ["sum"], ["t"], prefix="")
    assert [r.sum_3 for r in out.orderBy("t").collect()] == [None, None, 3.0, 6.0, 9.0]


def test_resample_and_asfreq_fill_empty_periods(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [("s", base + dt.timedelta(minutes=m), float(m)) for m in (0, 10, 130)]
    df = spark.createDataFrame(rows, "k STRING, t TIMESTAMP_NTZ, v DOUBLE")
    hourly = resample(df, "t", 3600 * 1_000_000, {"n": ("count", "v"), "m": ("mean", "v")}, by=["k"], label="h")
    got = [(r.h.hour, r.n, r.m) for r in hourly.orderBy("h").collect()]
    assert got == [(0, 2, 5.0), (1, 0, None), (2, 1, 130.0)]
    grid = asfreq(df, "t", 600 * 1_000_000, ["v"], by=["k"], method="ffill")
    values = [r.v for r in grid.orderBy("t").collect()]
    assert len(values) == 14 and values[:3] == [0.0, 10.0, 10.0] and values[-1] == 130.0


def test_date_range_and_shift_dates(spark):
    days = [r.ts for r in date_range(spark, "2024-01-30", "2024-02-02", freq="d").collect()]
    assert [d.day for d in days] == [30, 31, 1, 2]
    month_ends = [r.ts.date() for r in date_range(spark, "2024-01-01", periods=3, freq="M").collect()]
    assert month_ends == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 10, 0),)], "t TIMESTAMP_NTZ")
    assert shift_dates(df, "t", 1, "MONTH", "n").first().n == dt.datetime(2024, 2, 29, 10, 0)


def test_text_parsers(spark):
    texts = [" 2024-03-05 10:11:12 ", "20240305", "05/03/2024", "31/02/2024", "2024-3-5", "soon", None, "2024-03-05T10:11"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    formats = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm", "yyyyMMdd", "dd/MM/yyyy"]
    got = [r.p for r in df.select(parse_timestamp("t", formats).alias("p")).collect()]
    assert got == [
        dt.datetime(2024, 3, 5, 10, 11, 12), dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 5),
        None, None, None, None, dt.datetime(2024, 3, 5, 10, 11),
    ]
    durations = ["3 days", "72 HOURS", "270 min", "1 day", "3", "2500", "fresh", None, ""]
    dd = spark.createDataFrame([(d,) for d in durations], "d STRING")
    got = [r.us for r in dd.select(parse_duration_micros("d").alias("us")).collect()]
    day = 86_400_000_000
    assert got == [3 * day, 3 * day, 270 * 60_000_000, day, 0, 2, None, None, None]


def test_bucketed_shift_matches_plain_shift(spark):
    rng = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    rows = [(i, rng.choice(["a", "a", "b"]), base + dt.timedelta(hours=rng.randrange(0, 24 * 20))) for i in range(500)]
    df = spark.createDataFrame(rows, "id INT, g STRING, t TIMESTAMP_NTZ")
    plain = shift_rows(df, ["id", "t"], 1, ["t", "id"], by=["g"])
    bucketed = shift_rows(df, ["id", "t"], 1, ["t", "id"], by=["g"], bucket=F.to_date("t"))
    a = {r.id: (r.prev_id, r.prev_t) for r in plain.collect()}
    b = {r.id: (r.prev_id, r.prev_t) for r in bucketed.collect()}
    assert a == b


def test_concat_columns_verifies_labels(spark):
    a = spark.createDataFrame([(1, 10), (1, 11)], "k INT, n BIGINT")
    b = spark.createDataFrame([(1, 5)], "k INT, m BIGINT")
    with pytest.raises(ValueError):
        concat_columns({"a": a, "b": b}, ["k"], verify_integrity=True)


def test_bucketed_expanding_sum_matches_plain(spark):
    from tessera.operators import expanding_sum

    rng = random.Random(8)
    base = dt.datetime(2024, 1, 1)
    rows = [(i, rng.choice(["a", "a", "b"]), base + dt.timedelta(hours=rng.randrange(0, 24 * 15)), rng.choice([1, 2, None]))
            for i in range(400)]
    df = spark.createDataFrame(rows, "id INT, g STRING, t TIMESTAMP_NTZ, v INT")
    plain = {r.id: r.s for r in expanding_sum(df, "v", ["t", "id"], by=["g"], name="s").collect()}
    split = {r.id: r.s for r in expanding_sum(df, "v", ["t", "id"], by=["g"], name="s", bucket=F.to_date("t")).collect()}
    assert plain == split


def test_bucketed_forward_fill_matches_plain(spark):
    rng = random.Random(12)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for g in ("a", "b"):
        for i in range(300):
            v = rng.choice([1.0, 2.0, None, None, None, float("nan")])
            rows.append((g, base + dt.timedelta(minutes=37 * i), v))
    df = spark.createDataFrame(rows, "g STRING, t TIMESTAMP_NTZ, v DOUBLE")
    for limit in (None, 3):
        plain = fill_directional(df, ["v"], ["t"], by=["g"], limit=limit, suffix="_f")
        split = fill_directional(df, ["v"], ["t"], by=["g"], limit=limit, suffix="_f", bucket=F.to_date("t"))
        a = {(r.g, r.t): r.v_f for r in plain.collect()}
        b = {(r.g, r.t): r.v_f for r in split.collect()}
        assert a == b


def test_bucketed_rolling_rows_matches_plain(spark):
    rng = random.Random(21)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for g in ("a", "b"):
        t = base
        for i in range(250):
            # Uneven gaps make some hourly buckets hold fewer rows than the window.
            t += dt.timedelta(minutes=rng.choice([5, 20, 45, 180]))
            rows.append((g, t, rng.choice([1.0, 4.0, 9.0, None, float("nan")])))
    df = spark.createDataFrame(rows, "g STRING, t TIMESTAMP_NTZ, v DOUBLE")
    hour = F.date_trunc("hour", F.col("t"))
    for n, periods in ((5, None), (5, 2), (1, None)):
        plain = rolling_rows(df, "v", n, ["sum", "max", "count"], ["t"], by=["g"], min_periods=periods, prefix="")
        split = rolling_rows(df, "v", n, ["sum", "max", "count"], ["t"], by=["g"], min_periods=periods, prefix="", bucket=hour)
        a = {(r.g, r.t): (r[f"sum_{n}"], r[f"max_{n}"], r[f"count_{n}"]) for r in plain.collect()}
        b = {(r.g, r.t): (r[f"sum_{n}"], r[f"max_{n}"], r[f"count_{n}"]) for r in split.collect()}
        assert a.keys() == b.keys()
        for k in a:
            assert a[k][1:] == b[k][1:] and (a[k][0] == b[k][0] or abs(a[k][0] - b[k][0]) < 1e-9)

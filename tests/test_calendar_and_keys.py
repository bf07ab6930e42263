"""Calendar steps, exact quantile bins, whole rows, keys, pairs and versions on hand-worked rows."""

import datetime as dt
import math
import random

import pytest

from tessera.functions import duration_from_number, timestamp_from_number
from tessera.operators import (
    asfreq, audit_reference, concat_rows, cut_edges, cut_quantiles, date_range, pair_counts, pairs,
    quantile_edges, resample, rolling_time, row_changes, set_axis,
)

D = dt.date


def test_calendar_periods_have_their_own_lengths(spark):
    rows = [("a", D(2023, 12, 31), 1), ("a", D(2024, 1, 1), 2), ("a", D(2024, 5, 31), 4), ("b", D(2024, 2, 29), 8)]
    df = spark.createDataFrame(rows, "k STRING, day DATE, n INT")
    got = lambda step: [(r.k, r.period_start, r.n) for r in resample(df, "day", step, {"n": ("sum", "n")}, ["k"]).orderBy("k", "period_start").collect()]
    assert got("month") == [("a", D(2023, 12, 1), 1), *(("a", D(2024, m, 1), n) for m, n in ((1, 2), (2, 0), (3, 0), (4, 0), (5, 4))), ("b", D(2024, 2, 1), 8)]
    assert got("quarter") == [("a", D(2023, 10, 1), 1), ("a", D(2024, 1, 1), 2), ("a", D(2024, 4, 1), 4), ("b", D(2024, 1, 1), 8)]
    weeks = [r for r in got("week") if r[0] == "a"]
    assert weeks[:2] == [("a", D(2023, 12, 25), 1), ("a", D(2024, 1, 1), 2)] and len(weeks) == 23 and weeks[-1][1] == D(2024, 5, 27)
    with pytest.raises(ValueError):
        resample(df, "day", "fortnight", {"n": ("sum", "n")})


def test_ranges_count_back_and_follow_the_local_clock(spark):
    rows = date_range(spark, end="2024-04-07", periods=3, freq="7d", tz="Europe/Berlin").orderBy("ts").collect()
    assert [(r.ts.day, r.ts_utc.hour) for r in rows] == [(24, 23), (31, 23), (7, 22)]
    values = lambda **options: [r.ts for r in date_range(spark, **options).orderBy("ts").collect()]
    assert values(start="2024-01-01", end="2024-01-03", periods=3, freq=None, closed="left") == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)]
    assert values(start="2024-01-01 13:00", end="2024-01-03 01:00", normalize=True, closed="right") == [dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)]
    assert values(end="2024-03-30", periods=2, freq="M") == [dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 29)]
    assert values(end="2024-03-31", periods=2, freq="MS") == [dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)]
    with pytest.raises(ValueError):
        date_range(spark, start="2024-01-01")


def test_moving_time_frames_are_made_of_small_buckets(spark):
    pick, base = random.Random(5), dt.datetime(2024, 1, 1)
    rows = [(i, pick.choice(["hot", "hot", None]), base + dt.timedelta(minutes=pick.randrange(4000)), pick.choice([1.5, -2.0, None, math.nan])) for i in range(500)]
    df = spark.createDataFrame(rows, "id INT, g STRING, t TIMESTAMP_NTZ, v DOUBLE")
    aggs = {"n": ("size", None), "c": ("count", "v"), "s": ("sum", "v"), "m": ("mean", "v"), "lo": ("min", "v"), "hi": ("max", "v")}
    found = rolling_time(df, "t", 24 * 3_600_000_000, aggs, ["g"]).collect()
    assert len(found) == len(rows)
    for r in found:
        frame = [v for _, g, t, v in rows if g == r.g and r.t - dt.timedelta(hours=24) < t <= r.t]
        clean = [v for v in frame if v is not None and v == v]
        mean = pytest.approx(sum(clean) / len(clean)) if clean else None
        assert (r.n, r.c, r.s, r.m, r.lo, r.hi) == (len(frame), len(clean), pytest.approx(sum(clean)), mean, min(clean, default=None), max(clean, default=None))


def test_quantile_edges_are_exact(spark):
    pick = random.Random(8)
    values = [pick.choice([0.0, 0.0, 3.5, round(pick.random() * 9, 1), math.nan, None]) for _ in range(700)]
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE").repartition(5)
    clean = sorted(v for v in values if v is not None and v == v)
    expected = [clean[0], *(clean[-(-k * len(clean) // 20) - 1] for k in range(1, 21))]
    assert quantile_edges(df, "v", 20) == expected
    binned, edges = cut_quantiles(df, "v", 20, precision=1, duplicates="drop")
    assert edges == sorted(set(expected)) and {r.bin_label for r in binned.where("v = 0").collect()} == {f"[0.0, {edges[1]:.1f}]"}
    assert binned.where("bin IS NULL").count() == len(values) - len(clean)
    with pytest.raises(ValueError):
        cut_quantiles(df, "v", 20)
    alike, edges = cut_quantiles(df.where("v = 3.5"), "v", 4, precision=2, duplicates="drop")
    assert edges == [3.5, 3.5] and {(r.bin, r.bin_label) for r in alike.collect()} == {(0, "[3.50, 3.50]")}
    assert quantile_edges(df.where("v IS NULL"), "v", 4) == [] and cut_quantiles(df.where("v IS NULL"), "v", 4)[0].count() == values.count(None)


def test_interval_labels_mark_the_side_that_belongs(spark):
    df = spark.createDataFrame([(1.0,), (2.0,)], "v DOUBLE")
    out, edges = cut_edges(df, "v", [1, 2, 2, 3], right=False, precision=0, duplicates="drop", retbins=True)
    assert edges == [1, 2, 3] and [r.bin_label for r in out.orderBy("v").collect()] == ["[1, 2)", "[2, 3)"]


def test_whole_rows_are_carried_with_their_gaps(spark):
    rows = [("a", D(2024, 1, 1), 1, 5.0), ("a", D(2024, 1, 15), 2, None), ("a", D(2024, 1, 29), 3, 7.0)]
    df = spark.createDataFrame(rows, "k STRING, week DATE, plan INT, hours DOUBLE")
    whole = asfreq(df, "week", "week", ["plan", "hours"], ["k"], "ffill", whole_rows=True).orderBy("week").collect()
    assert [(r.plan, r.hours) for r in whole] == [(1, 5.0), (1, 5.0), (2, None), (2, None), (3, 7.0)]
    each = asfreq(df, "week", "week", ["plan", "hours"], ["k"], "ffill").orderBy("week").collect()
    assert [r.hours for r in each] == [5.0, 5.0, 5.0, 5.0, 7.0]


def test_appended_labels_are_checked(spark):
    a, b = spark.createDataFrame([("x", 1)], "label STRING, z INT"), spark.createDataFrame([("y", 2)], "label STRING, b INT")
    assert concat_rows([a, b], sort=True, verify=["label"]).columns == ["b", "label", "z"]
    with pytest.raises(ValueError, match="'x'"):
        concat_rows([a, b, a], verify=["label"])


def test_columns_are_renamed_by_position(spark):
    df = spark.createDataFrame([(1, 2)], "a INT, b INT")
    assert set_axis(df, ["x", "y"], axis=1).columns == ["x", "y"]
    with pytest.raises(ValueError):
        set_axis(df, ["x"], axis=1)


def test_numbers_become_times(spark):
    df = spark.createDataFrame([(45292.75, 7.5), (-1.0, -0.5), (math.nan, math.nan), (None, None), (45292.0 + 1 / 86400, 1e300)], "d DOUBLE, h DOUBLE")
    got = df.select(timestamp_from_number("d", "d", "1899-12-30", "s").alias("t"), duration_from_number("h", "h").alias("us")).collect()
    assert [r.t for r in got] == [dt.datetime(2024, 1, 1, 18), dt.datetime(1899, 12, 29), None, None, dt.datetime(2024, 1, 1, 0, 0, 1)]
    assert [r.us for r in got] == [27_000_000_000, -1_800_000_000, None, None, None]


def test_references_are_audited_in_both_directions(spark):
    child = spark.createDataFrame([(1,), (1,), (5,), (5,), (6,), (None,)], "k BIGINT")
    parent = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "id BIGINT")
    assert tuple(audit_reference(child, "k", parent, "id").first()) == (6, 1, 3, 2, 2)
    assert tuple(audit_reference(child.where("false"), "k", parent.where("false"), "id").first()) == (0, 0, 0, 0, 0)


def test_versions_tell_missing_from_nan(spark):
    rows = [(1, 1, None, "a"), (1, 2, math.nan, "a"), (1, 3, math.nan, "A "), (1, 4, math.nan, "A "), (2, 1, 1.0, None)]
    log = row_changes(spark.createDataFrame(rows, "id INT, at INT, v DOUBLE, note STRING"), ["id"], ["at"])
    assert [(r.at, r.changed, r.previous["at"]) for r in log.orderBy("at").collect()] == [(2, ["v"], 1), (3, ["note"], 2), (4, [], 3)]


@pytest.mark.parametrize("block", [2, 256])
def test_pairs_are_counted_once_per_basket(spark, monkeypatch, block):
    monkeypatch.setattr(pairs, "_BLOCK", block)
    pick = random.Random(2)
    rows = [(b, pick.randrange(9)) for b in range(30) for _ in range(pick.choice([1, 2, 12]))] + [(None, 1), (3, None)]
    found, singles = pair_counts(spark.createDataFrame(rows, "b INT, i INT"), "b", "i")
    baskets = [{i for x, i in rows if x == b and i is not None} for b in range(30)]
    expected = {(i, j): n for i in range(9) for j in range(i + 1, 9) if (n := sum({i, j} <= s for s in baskets))}
    assert {(r.item_a, r.item_b): r.n_together for r in found.collect()} == expected
    assert {r["item"]: r["n"] for r in singles.collect()} == {i: n for i in range(9) if (n := sum(i in s for s in baskets))}

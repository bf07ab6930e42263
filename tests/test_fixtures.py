"""Small literal tables with hand-derived results, one case per expectation."""

import math

import pytest

from tessera.operators import (
    astype,
    column_bytes,
    cut_equal_width,
    duplicated,
    factorize,
    melt,
    reset_index,
    set_axis,
    table_info,
    table_shape,
    to_numeric,
)


def frame(spark, ddl, values):
    """A fixture table: ``values`` in order, with ``pos`` counting from 0."""
    rows = [(i, *(v if isinstance(v, tuple) else (v,))) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"pos BIGINT, {ddl}")


def ordered(df, col, by="pos"):
    return [r[col] for r in df.orderBy(by).collect()]


def test_cut_equal_width_three_bins(spark):
    df = frame(spark, "x BIGINT", [1, 7, 5, 4, 6, 3])
    binned, edges = cut_equal_width(df, "x", 3)
    assert edges == [1.0, 3.0, 5.0, 7.0]
    assert ordered(binned, "bin") == [0, 2, 1, 1, 2, 0]


def test_factorize_first_appearance_and_sorted(spark):
    df = frame(spark, "v STRING", ["b", "b", "a", "c", "b"])
    coded, dictionary = factorize(df, "v", order_by=["pos"])
    assert ordered(coded, "code") == [0, 0, 1, 2, 0]
    assert ordered(dictionary, "v", by="code") == ["b", "a", "c"]
    coded_sorted, dict_sorted = factorize(df, "v", sort=True)
    assert ordered(coded_sorted, "code") == [1, 1, 0, 2, 1]
    assert ordered(dict_sorted, "v", by="code") == ["a", "b", "c"]


def test_duplicated_letters(spark):
    df = frame(spark, "v STRING", ["b", "b", "a", "c", "b"])
    flags = duplicated(df, subset=["v"], order_by=["pos"])
    assert ordered(flags, "is_duplicated") == [False, True, False, False, True]


def test_to_numeric_modes(spark):
    df = frame(spark, "v STRING", ["apple", "1.0", "2", "-3"])
    ignored, converted = to_numeric(df, "v", errors="ignore")
    assert not converted
    assert dict(ignored.dtypes)["v"] == "string"
    assert ordered(ignored, "v") == ["apple", "1.0", "2", "-3"]
    coerced, _ = to_numeric(df, "v", errors="coerce")
    assert ordered(coerced, "v") == [None, 1.0, 2.0, -3.0]
    with pytest.raises(ValueError):
        to_numeric(df, "v", errors="raise")


def test_seven_shape_and_bytes(spark):
    df = frame(spark, "v BIGINT", list(range(1, 8))).drop("pos")
    shape = table_shape(df).first()
    assert (shape.n_rows, shape.n_columns, shape.n_cells, shape.is_empty) == (7, 1, 7, False)
    size = column_bytes(df).first()
    assert (size.total_bytes, size.bytes_per_row) == (56, 8.0)


def test_six_types_info(spark):
    df = spark.createDataFrame(
        [(1, "x", True, "h", 10.0, None), (2, "y", False, "i", None, 100.5), (3, "z", None, None, 20.0, 200.0)],
        "a INT, b STRING, c BOOLEAN, d STRING, e DOUBLE, f DOUBLE",
    )
    assert ordered(table_info(df), "non_missing", by="position") == [3, 3, 2, 2, 2, 2]


def test_two_columns_melt(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "a INT, b STRING")
    long = melt(df, [], ["a", "b"])
    assert long.count() == 6
    assert dict(long.dtypes)["value"] == "string"


def test_three_reset_index_and_set_axis(spark):
    df = frame(spark, "v BIGINT", [1, 2, 3])
    reset = reset_index(df, ["index"], name="pos", old_name="index", index="pos")
    assert [(r.pos, r.v) for r in reset.orderBy("pos").collect()] == [(0, 1), (1, 2), (2, 3)]
    relabelled = set_axis(df.drop("pos"), ["a", "b", "c"], ["v"], name="label")
    assert [(r.label, r.v) for r in relabelled.orderBy("label").collect()] == [("a", 1), ("b", 2), ("c", 3)]
    assert df.columns == ["pos", "v"]
    with pytest.raises(ValueError):
        set_axis(df, ["a", "b"], ["v"], name="label")


def test_square_info(spark):
    df = spark.createDataFrame([(1, 3), (2, 4)], "col1 BIGINT, col2 BIGINT")
    info = table_info(df).orderBy("position").collect()
    assert [(r.column_name, r.non_missing) for r in info] == [("col1", 2), ("col2", 2)]


def tips(spark):
    return frame(
        spark,
        "total_bill DOUBLE, tip DOUBLE, smoker STRING, time STRING",
        [(20.0, 4.0, "No", "Dinner"), (10.0, 1.0, "Yes", "Lunch"), (40.0, 10.0, "No", "Dinner"), (0.0, 1.0, "No", None)],
    )

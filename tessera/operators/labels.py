"""Row labels as columns: positions, relabelling, lookups and slices.

Spark rows have no order and no index. Positions are computed from an
explicit ``order_by`` that is unique (or whose ties are identical rows), and
labels are ordinary columns named by ``index``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ID = "_tessera_rowid"
_PART = "_tessera_part"
_N = "_tessera_n"
_OFF = "_tessera_offset"
_POS = "_tessera_pos"


def _order_cols(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def ensure_checkpoint_folder(spark) -> None:
    """Point ``SparkContext`` checkpoints at the shared folder if none is set."""
    from tessera.sources.tables import shared_folder

    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(shared_folder(spark) + "/rdd-checkpoints")


def row_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "pos",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: dense positions 0..n-1 in ``order_by`` order.

    A global ``row_number()`` would sort every row in one task. Instead the
    rows are range-partitioned on the order key and sorted within each
    partition; a row's index within its partition plus the row count of all
    earlier partitions is its position. Only one count per partition is
    gathered (and broadcast back).

    Range boundaries come from a random sample, so the sorted partitions
    are checkpointed to the shared folder before they are counted: the
    counts and the rows then come from the same materialised partitions,
    also when a lost executor forces a recomputation. This makes the call
    eager (one sort-and-write job). ``order_by`` should be unique, or tie
    only identical rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_folder(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _order_cols(order_by)
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_ID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn(_PART, F.shiftright(F.col(_ID), 33))
    )
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_N))
    # One row per range partition: the running count is over at most n rows.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_OFF))
    local = F.col(_ID) - F.shiftleft(F.col(_PART), 33)
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col(_OFF) + local).cast("bigint"))
        .drop(_ID, _PART, _OFF)
    )


def reset_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "pos",
    old_name: str | None = None,
    index: str | None = None,
) -> DataFrame:
    """Renumber rows 0..n-1 and keep the old label as data.

    ``index`` names the current label column; it is renamed to ``old_name``
    (if given) and kept. The new ``name`` follows ``order_by``.
    """
    out = df
    if index is not None and old_name is not None and old_name != index:
        out = out.withColumnRenamed(index, old_name)
        order_by = [old_name if (isinstance(c, str) and c == index) else c for c in order_by]
    return row_position(out, order_by, name=name)


def set_axis(
    df: DataFrame,
    labels: Sequence[Any],
    order_by: Sequence[Column | str] = (),
    name: str | None = None,
    label_type: str = "string",
    axis: int = 0,
) -> DataFrame:
    """Replace row labels by position: the label at position i goes to row i.

    With ``axis=1`` the labels are the new column names instead, and only
    their number is checked.

    The label list must have exactly as many entries as ``df`` has rows; a
    different length raises ``ValueError`` (the positioned rows are counted
    from their checkpoint). The input DataFrame is not modified. The labels
    are a literal list and travel as a broadcast table of that size.
    """
    if axis == 1:
        if len(labels) != len(df.columns):
            raise ValueError(f"length mismatch: {len(labels)} names for {len(df.columns)} columns")
        return df.toDF(*labels)
    if not order_by or name is None:
        raise ValueError("row labels need order_by and name")
    spark = df.sparkSession
    positioned = row_position(df, order_by, name=_POS)
    n_rows = positioned.count()
    if n_rows != len(labels):
        raise ValueError(f"length mismatch: {len(labels)} labels for {n_rows} rows")
    lookup = spark.createDataFrame(
        list(enumerate(labels)), schema=f"{_POS} BIGINT, {name} {label_type}"
    )
    return positioned.join(F.broadcast(lookup), _POS).drop(_POS).select(
        name, *[c for c in df.columns]
    )


def cross_section(df: DataFrame, level: str, key: Any, drop_level: bool = True) -> DataFrame:
    """Rows whose label ``level`` equals ``key`` exactly, with that level dropped."""
    out = df.where(F.col(level) == F.lit(key))
    return out.drop(level) if drop_level else out


def slice_labels(df: DataFrame, index: str, start: Any = None, stop: Any = None) -> DataFrame:
    """Rows whose label lies between ``start`` and ``stop``, both ends included.

    Either end may be None for an open range. Pass Spark literal columns (for
    example from :func:`tessera.functions.ntz`) for timestamp labels.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(index) >= (start if isinstance(start, Column) else F.lit(start)))
    if stop is not None:
        cond = cond & (F.col(index) <= (stop if isinstance(stop, Column) else F.lit(stop)))
    return df.where(cond)


def _request_table(df: DataFrame, index: str, labels: Sequence[Any], pos_name: str) -> DataFrame:
    dtype = df.schema[index].dataType.simpleString()
    return df.sparkSession.createDataFrame(
        list(enumerate(labels)), schema=f"{pos_name} INT, {index} {dtype}"
    )


def take_labels(
    df: DataFrame,
    index: str,
    labels: Sequence[Any],
    pos_name: str = "request_pos",
    strict: bool = True,
) -> DataFrame:
    """Fancy indexing: the rows for a list of labels, in request order, repeats kept.

    ``pos_name`` is each request entry's place. With ``strict`` a label absent
    from ``df`` raises ``KeyError`` (checked with a small job over the
    requested labels only). The table is first filtered to the requested
    labels, a filter that reaches the Parquet scan; the literal request list
    is broadcast.
    """
    request = _request_table(df, index, labels, pos_name)
    wanted = df.where(F.col(index).isin(list(set(labels))))
    if strict:
        found = {r[0] for r in wanted.select(index).distinct().collect()}
        missing = [x for x in labels if x not in found]
        if missing:
            raise KeyError(f"labels not found: {missing}")
    return F.broadcast(request).join(wanted, index, "inner").select(pos_name, *df.columns)


def get_by_label(
    df: DataFrame,
    index: str,
    labels: Sequence[Any],
    value: str,
    default: Any = None,
    found_name: str = "found",
) -> DataFrame:
    """Look up ``value`` for each requested label, with ``default`` where it is absent.

    One row per requested label: a label that exists gives its value (even a
    NULL value); only an absent label gives ``default``. ``found_name`` says
    which. ``df`` must have each label at most once. The table is filtered
    to the requested labels first (the filter reaches the Parquet scan), so
    only those rows meet the request list.
    """
    request = _request_table(df, index, labels, "_tessera_req")
    wanted = df.where(F.col(index).isin(list(set(labels))))
    marked = wanted.select(index, value).withColumn("_tessera_hit", F.lit(True))
    joined = request.join(marked, index, "left")
    hit = F.coalesce(F.col("_tessera_hit"), F.lit(False))
    fill = F.lit(default).cast(df.schema[value].dataType)
    return joined.select(
        index,
        F.when(hit, F.col(value)).otherwise(fill).alias(value),
        hit.alias(found_name),
    )


def take_positions(
    df: DataFrame,
    order_by: Sequence[Column | str],
    positions: Sequence[int] | None = None,
    start: int = 0,
    stop: int | None = None,
    step: int = 1,
    name: str = "pos",
) -> DataFrame:
    """Rows at given positions of ``order_by`` order: a list, or start/stop/step.

    Positions count from 0; ``stop`` is exclusive as in a Python slice.
    """
    positioned = row_position(df, order_by, name=name)
    p = F.col(name)
    if positions is not None:
        return positioned.where(p.isin(list(positions)))
    if step <= 0:
        raise ValueError("step must be positive")
    cond = (p >= F.lit(start)) & (((p - F.lit(start)) % F.lit(step)) == 0)
    if stop is not None:
        cond = cond & (p < F.lit(stop))
    return positioned.where(cond)

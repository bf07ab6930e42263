"""Grouping, counting, distinct values, codes and duplicates.

Aggregations are plain ``groupBy().agg()``: Spark combines each partition's
rows before the shuffle, so a hot key costs one partial row per partition,
not one task holding all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.missing import missing_flag
from tessera.operators.joins import sized_broadcast
from tessera.operators.labels import row_position


def _order_struct(order_by: Sequence[Column | str]) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])


def _clean(df: DataFrame, col: str) -> Column:
    """The column with NaN shown as NULL, so aggregates skip it."""
    return F.when(missing_flag(df, col), F.lit(None)).otherwise(F.col(col))


def total(value: Column) -> Column:
    """Sum of a DOUBLE column without its NaN values, 0 when nothing is present."""
    return F.coalesce(F.sum(F.nanvl(value, F.lit(None).cast("double"))), F.lit(0.0))


def agg_expr(df: DataFrame, func: str, col: str | None, order_by: Sequence[Column | str] = ()) -> Column:
    """One aggregate with missing-value rules: NULL and NaN are skipped.

    ``size`` counts rows; ``count`` present values; ``sum`` is 0 when no
    value is present; ``mean``, ``min``, ``max``, ``median``, ``std`` and
    ``var`` (sample, NULL under two values) are NULL then; ``nunique``
    counts distinct present values; ``first``/``last`` take the value of the
    first/last row in ``order_by`` order, even when it is missing.
    """
    if func == "size":
        return F.count(F.lit(1))
    if col is None:
        raise ValueError(f"{func} needs a column")
    v = _clean(df, col)
    if func == "count":
        return F.count(v)
    if func == "sum":
        return F.coalesce(F.sum(v), F.lit(0).cast(df.schema[col].dataType))
    if func == "mean":
        return F.avg(v)
    if func == "min":
        return F.min(v)
    if func == "max":
        return F.max(v)
    if func == "median":
        return F.median(v)
    if func == "std":
        return F.stddev_samp(v)
    if func == "var":
        return F.var_samp(v)
    if func == "nunique":
        return F.count_distinct(v)
    if func in ("first", "last"):
        if not order_by:
            raise ValueError(f"{func} needs order_by")
        pick = F.min_by if func == "first" else F.max_by
        # Wrap the value so a missing value is still the first/last value.
        return pick(F.struct(v.alias("v")), _order_struct(order_by))["v"]
    raise ValueError(f"unknown aggregate {func!r}")


def groupby_aggregate(
    df: DataFrame,
    by: Sequence[str],
    aggs: dict[str, tuple[str, str | None]],
    dropna: bool = True,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """One row per group with named aggregates ``{name: (func, column)}``.

    See :func:`agg_expr` for the functions. ``dropna`` drops groups whose
    key is missing; with False a missing key is a group of its own.
    """
    src = df
    if dropna:
        for k in by:
            src = src.where(~missing_flag(df, k))
    return src.groupBy(*by).agg(
        *[agg_expr(src, f, c, order_by).alias(name) for name, (f, c) in aggs.items()]
    )


def groupby_transform(
    df: DataFrame,
    by: Sequence[str],
    aggs: dict[str, tuple[str, str | None]],
) -> DataFrame:
    """Put group statistics on every row of the group (for shares, z-scores).

    The statistics are aggregated once per group (map-side combined) and
    joined back on the group key. Unlike a window over the group, a hot
    group is never gathered in one task. The group table is a derived
    table, so its size is measured at run time: adaptive execution
    broadcasts it only when the materialised table is under the broadcast
    threshold (counting it first would run the whole input twice). Rows
    with a missing key get NULL statistics.
    """
    stats = groupby_aggregate(df, by, aggs, dropna=True)
    return df.join(stats, list(by), "left")


def level_aggregate(
    df: DataFrame,
    levels: Sequence[str],
    aggs: dict[str, tuple[str, str | None]],
    subtotals: bool = False,
    level_name: str = "level",
) -> DataFrame:
    """Aggregate at hierarchical label levels, optionally with subtotals.

    With ``subtotals`` the result also holds one row per prefix of
    ``levels``: ``level_name`` is 0 for the finest rows, 1 when the last
    level is rolled up, ... up to ``len(levels)`` for the grand total;
    rolled-up labels are NULL.
    """
    exprs = [agg_expr(df, f, c).alias(name) for name, (f, c) in aggs.items()]
    if not subtotals:
        return df.groupBy(*levels).agg(*exprs).withColumn(level_name, F.lit(0))
    gid = F.grouping_id(*levels)
    depth = F.lit(0)
    for k in range(1, len(levels) + 1):
        depth = F.when(gid == F.lit((1 << k) - 1), F.lit(k)).otherwise(depth)
    return df.rollup(*levels).agg(*exprs, depth.alias(level_name))


def value_counts(
    df: DataFrame,
    col: str,
    name: str = "n",
    rank: str | None = "rank",
    dropna: bool = True,
) -> DataFrame:
    """Count each value; ``rank`` orders by count descending, ties by value, from 0."""
    src = df.where(~missing_flag(df, col)) if dropna else df
    counts = src.groupBy(col).agg(F.count(F.lit(1)).alias(name))
    if rank is None:
        return counts
    ranked = row_position(counts, [F.col(name).desc(), F.col(col).asc_nulls_first()], name=rank)
    return ranked.select(col, name, F.col(rank).cast("int").alias(rank))


def unique(
    df: DataFrame,
    col: str,
    order_by: Sequence[Column | str],
    pos: str = "first_pos",
) -> DataFrame:
    """Distinct values in order of first appearance; a missing value appears once.

    Each value's first occurrence is found by a map-side combined minimum,
    then the distinct values are numbered by it.
    """
    first = df.groupBy(col).agg(F.min(_order_struct(order_by)).alias("_tessera_first"))
    ranked = row_position(first, ["_tessera_first"], name=pos)
    return ranked.select(F.col(pos).cast("int").alias(pos), col)


def factorize(
    df: DataFrame,
    col: str,
    order_by: Sequence[Column | str] | None = None,
    sort: bool = False,
    code: str = "code",
    na_sentinel: int = -1,
) -> tuple[DataFrame, DataFrame]:
    """Encode values as dense codes; returns ``(coded, dictionary)``.

    Codes follow first appearance in ``order_by`` order, or the sorted
    values with ``sort=True``. A missing value gets ``na_sentinel``.
    ``coded`` is ``df`` with ``code`` added; ``dictionary`` has one row per
    code: ``(code, col)``. Decoding the codes gives back the column.
    """
    present = df.where(~missing_flag(df, col))
    if sort:
        dictionary = row_position(present.select(col).distinct(), [col], name=code)
    else:
        if not order_by:
            raise ValueError("factorize by first appearance needs order_by")
        first = present.groupBy(col).agg(F.min(_order_struct(order_by)).alias("_tessera_first"))
        dictionary = row_position(first, ["_tessera_first"], name=code).drop("_tessera_first")
    dictionary = dictionary.select(F.col(code).cast("bigint").alias(code), col)
    coded = df.join(sized_broadcast(dictionary), col, "left").withColumn(
        code, F.coalesce(F.col(code), F.lit(na_sentinel).cast("bigint"))
    )
    return coded.select(*df.columns, code), dictionary


def duplicated(
    df: DataFrame,
    subset: Sequence[str] | None = None,
    order_by: Sequence[Column | str] = (),
    keep: str | bool = "first",
    name: str = "is_duplicated",
) -> DataFrame:
    """Flag rows that repeat an earlier (``keep='first'``) or later row.

    With ``keep=False`` every member of a repeated group is flagged. Rows
    compare NULL-to-NULL and NaN-to-NaN. When ``subset`` is all columns the
    rows of a group are identical, so which one is "first" does not matter:
    the table is grouped (map-side combined) and each group is expanded back
    to its rows, which keeps a huge group of copies out of any single
    window. For a strict ``subset`` a window partitioned by it is used.
    """
    cols = list(subset) if subset is not None else df.columns
    if set(cols) == set(df.columns):
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_tessera_n"))
        expanded = counted.withColumn(
            "_tessera_i", F.explode(F.sequence(F.lit(1), F.col("_tessera_n").cast("int")))
        )
        i, n = F.col("_tessera_i"), F.col("_tessera_n")
        if keep == "first":
            flag = i > 1
        elif keep == "last":
            flag = i < n
        elif keep is False:
            flag = n > 1
        else:
            raise ValueError(f"unknown keep {keep!r}")
        return expanded.select(*df.columns, flag.alias(name))
    if keep is False:
        w = Window.partitionBy(*cols)
        return df.withColumn(name, F.count(F.lit(1)).over(w) > 1)
    if not order_by:
        raise ValueError("duplicated on a subset needs order_by")
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if keep == "last":
        order = [o.desc() for o in order]
    elif keep != "first":
        raise ValueError(f"unknown keep {keep!r}")
    w = Window.partitionBy(*cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w) > 1)


def is_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: ``n_rows``, ``n_distinct`` key values and ``is_unique``.

    Two missing values count as a repeat, as two equal values do.
    """
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_tessera_n"))
    return groups.agg(
        F.coalesce(F.sum("_tessera_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        (F.coalesce(F.max("_tessera_n"), F.lit(0)) <= 1).alias("is_unique"),
    )

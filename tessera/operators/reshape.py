"""Long and wide forms: pivot, pivot_table, melt, stack, unstack, transpose.

Wide results need their column values up front; they are always passed in
(``column_values``) so Spark never runs a job to discover them and a huge
number of distinct values cannot blow up the schema.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tessera.operators.aggregate import agg_expr


def pivot(
    df: DataFrame,
    index: Sequence[str],
    columns: str,
    values: str,
    column_values: Sequence[Any],
    check: bool = True,
) -> DataFrame:
    """Long to wide without aggregating: one row per index, one column per value.

    A repeated (index, column) cell is an error; with ``check`` (the
    default) this is verified first with a small job. Cells without a row
    are NULL; rows whose column value is not listed are left out.
    """
    if check:
        dup = (
            df.groupBy(*index, columns)
            .count()
            .where(F.col("count") > 1)
            .limit(1)
            .collect()
        )
        if dup:
            raise ValueError(f"pivot: index {list(index)} and column {columns!r} repeat a cell")
    return df.groupBy(*index).pivot(columns, list(column_values)).agg(F.first(values))


def pivot_table(
    df: DataFrame,
    index: Sequence[str],
    columns: str,
    values: str,
    aggfunc: str,
    column_values: Sequence[Any],
    fill_value: Any = None,
    margins: bool = False,
    margins_name: str = "All",
) -> DataFrame:
    """Long to wide with an aggregate per cell, an optional fill and totals.

    ``aggfunc`` is one of the functions of
    :func:`tessera.operators.aggregate.agg_expr`. With ``margins`` a row and
    a column named ``margins_name`` hold the aggregate over all rows of the
    column / row, computed from the raw rows (so rows whose column value is
    not listed still count there); index columns become strings then.
    """
    value = agg_expr(df, aggfunc, values).alias("_tessera_v")
    if not margins:
        wide = df.groupBy(*index).pivot(columns, list(column_values)).agg(value)
        return wide.fillna(fill_value) if fill_value is not None else wide
    keys = [*index, columns]
    k = len(index)
    cube = df.cube(*keys).agg(value, F.grouping_id(*keys).alias("_tessera_g"))
    all_index, only_col = (1 << (k + 1)) - 2, 1
    kept = cube.where(F.col("_tessera_g").isin(0, only_col, all_index, (1 << (k + 1)) - 1))
    index_rolled = F.col("_tessera_g") >= F.lit(all_index)
    col_rolled = (F.col("_tessera_g") % 2) == 1
    labelled = kept.select(
        *[
            F.when(index_rolled, F.lit(margins_name if i == 0 else ""))
            .otherwise(F.col(c).cast("string"))
            .alias(c)
            for i, c in enumerate(index)
        ],
        F.when(col_rolled, F.lit(margins_name)).otherwise(F.col(columns).cast("string")).alias(columns),
        "_tessera_v",
    )
    wide = labelled.groupBy(*index).pivot(
        columns, [str(v) for v in column_values] + [margins_name]
    ).agg(F.first("_tessera_v"))
    return wide.fillna(fill_value) if fill_value is not None else wide


def _common_type(df: DataFrame, cols: Sequence[str]) -> str | None:
    types = [df.schema[c].dataType for c in cols]
    if len({t.simpleString() for t in types}) == 1:
        return None
    if all(isinstance(t, NumericType) for t in types):
        return "double"
    return "string"


def melt(
    df: DataFrame,
    id_vars: Sequence[str],
    value_vars: Sequence[str],
    var_name: str = "variable",
    value_name: str = "value",
) -> DataFrame:
    """Wide to long: one row per input row and value column.

    Value columns of different types are cast to one type first (DOUBLE
    for numbers, else STRING).
    """
    target = _common_type(df, value_vars)
    src = df if target is None else df.withColumns({c: F.col(c).cast(target) for c in value_vars})
    return src.unpivot(list(id_vars), list(value_vars), var_name, value_name)


def stack(
    df: DataFrame,
    index: Sequence[str],
    columns: Sequence[str],
    level_name: str,
    value_name: str,
    dropna: bool = True,
) -> DataFrame:
    """Move a column level into the rows; missing cells are dropped by default."""
    long = melt(df, index, columns, level_name, value_name)
    return long.where(F.col(value_name).isNotNull()) if dropna else long


def unstack(
    df: DataFrame,
    index: Sequence[str],
    level: str,
    values: str,
    column_values: Sequence[Any],
) -> DataFrame:
    """Move a row label level into the columns (the inverse of :func:`stack`)."""
    return pivot(df, index, level, values, column_values)


def transpose(
    df: DataFrame,
    index: str,
    column_values: Sequence[Any],
    name: str = "metric",
    value_type: str = "double",
) -> DataFrame:
    """Swap rows and columns of a small, aggregated table.

    Every non-index column becomes a row labelled ``name``; every listed
    value of ``index`` becomes a column (others are left out).
    """
    metrics = [c for c in df.columns if c != index]
    src = df.withColumns({c: F.col(c).cast(value_type) for c in metrics})
    long = src.unpivot([index], metrics, name, "_tessera_v")
    return long.groupBy(name).pivot(index, list(column_values)).agg(F.first("_tessera_v"))

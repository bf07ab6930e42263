"""Small tables from literal columns, and ragged lists made rectangular."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def from_columns(
    spark: SparkSession, columns: dict[str, Sequence[Any]], schema: str | None = None
) -> DataFrame:
    """A table from named columns of equal length, such as a lookup for a join.

    ``schema`` is a DDL string naming the columns in order; without it the
    types are inferred from the values. The data travels with the plan, so
    this is for small, literal tables only.
    """
    names = list(columns)
    lengths = {len(v) for v in columns.values()}
    if len(lengths) > 1:
        raise ValueError(f"columns differ in length: {sorted(lengths)}")
    rows = list(zip(*[columns[n] for n in names]))
    return spark.createDataFrame(rows, schema=schema or names)


def from_ragged(
    df: DataFrame,
    col: str,
    index: list[str],
    width: int | None = None,
    position: str = "pos",
    value: str | None = None,
) -> DataFrame:
    """Make an ``ARRAY`` column rectangular.

    Long form (``width`` None): one row per entry with its 0-based ``position``;
    a NULL or empty list gives one row with position and value NULL.
    Wide form: columns ``{col}_0`` .. ``{col}_{width-1}`` padded with NULL,
    plus ``n_{col}``, the full list length (NULL for a NULL list).
    """
    value = value or col
    keys = [F.col(c) for c in index]
    if width is None:
        return df.select(*keys, F.posexplode_outer(F.col(col)).alias(position, value))
    arr = F.col(col)
    length = F.when(arr.isNull(), F.lit(None)).otherwise(F.size(arr))
    return df.select(
        *keys,
        length.alias(f"n_{col}"),
        *[F.get(arr, i).alias(f"{value}_{i}") for i in range(width)],
    )

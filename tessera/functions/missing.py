"""Missing values: NULL everywhere, and NaN as well in floating columns.

Spark treats NaN as an ordinary value (``NaN > 3`` and ``NaN = NaN`` are
true), so every test for a missing value goes through these helpers. The NaN
test is written next to the comparison rather than by rewriting the column,
so filters still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def _is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def is_missing(col: Column | str, dtype: DataType | None = None) -> Column:
    """True where the value is NULL, or NaN when ``dtype`` is floating. Never NULL."""
    c = F.col(col) if isinstance(col, str) else col
    if dtype is not None and _is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_present(col: Column | str, dtype: DataType | None = None) -> Column:
    """Negation of :func:`is_missing`; never NULL."""
    return ~is_missing(col, dtype)


def missing_flag(df: DataFrame, name: str) -> Column:
    """:func:`is_missing` for a column of ``df``, using its declared type."""
    return is_missing(F.col(name), df.schema[name].dataType)


def nan_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Show NaN as NULL in the floating columns among ``cols`` (all by default)."""
    names = cols if cols is not None else df.columns
    floating = {f.name for f in df.schema.fields if _is_floating(f.dataType)}
    exprs = {
        n: F.when(F.isnan(F.col(n)), F.lit(None)).otherwise(F.col(n))
        for n in names
        if n in floating
    }
    return df.withColumns(exprs) if exprs else df

"""Whole-column conversions with the three error modes.

``errors='coerce'`` gives NULL for each bad value; ``'raise'`` fails if any
value is bad; ``'ignore'`` converts the column only if every value converts
and otherwise leaves it as it was. ``raise`` and ``ignore`` decide from one
aggregate over the column before the result exists (an eager job).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.missing import missing_flag
from tessera.functions.numeric import parse_decimal
from tessera.functions.temporal import (
    duration_from_number,
    parse_duration_micros,
    parse_timestamp,
    timestamp_from_number,
)

_MODES = ("coerce", "raise", "ignore")


def count_bad(df: DataFrame, bad: Column) -> int:
    """Rows where ``bad`` is true (one aggregate job)."""
    return int(df.agg(F.count_if(bad)).first()[0])


def _apply(df: DataFrame, col: str, converted: Column, bad: Column, errors: str, name: str) -> tuple[DataFrame, bool]:
    if errors not in _MODES:
        raise ValueError(f"unknown errors mode {errors!r}")
    if errors == "coerce":
        return df.withColumn(name, converted), True
    n_bad = count_bad(df, bad)
    if errors == "raise" and n_bad:
        raise ValueError(f"{n_bad} values of {col!r} do not convert")
    if n_bad:
        return (df if name == col else df.withColumn(name, F.col(col))), False
    return df.withColumn(name, converted), True


def to_numeric(df: DataFrame, col: str, errors: str = "raise", name: str | None = None) -> tuple[DataFrame, bool]:
    """Text to DOUBLE; returns the table and whether the column was converted.

    A value converts when, trimmed, it is an optionally signed decimal
    number with an optional exponent. NULL counts as convertible.
    """
    name = name or col
    converted = parse_decimal(F.col(col))
    bad = F.col(col).isNotNull() & converted.isNull()
    return _apply(df, col, converted, bad, errors, name)


def astype(df: DataFrame, col: str, dtype: str, errors: str = "raise", name: str | None = None) -> tuple[DataFrame, bool]:
    """Cast to ``dtype``; returns the table and whether the column was converted.

    For an integer target a missing value is bad (it cannot be an integer),
    as is a value out of the target's range; fractions are truncated.
    """
    name = name or col
    converted = F.col(col).try_cast(dtype)
    integer = dtype.lower() in ("tinyint", "byte", "smallint", "short", "int", "integer", "bigint", "long")
    bad = converted.isNull() if integer else (F.col(col).isNotNull() & converted.isNull())
    return _apply(df, col, converted, bad, errors, name)


def to_datetime(
    df: DataFrame,
    col: str,
    formats: list[str] | None = None,
    errors: str = "coerce",
    name: str | None = None,
    unit: str | None = None,
    origin: str = "1970-01-01",
    round_to: str = "us",
) -> tuple[DataFrame, bool]:
    """A column to TIMESTAMP_NTZ.

    Text is read by the first of ``formats`` that matches all of it; with
    ``unit``, numbers count such units since ``origin`` and are rounded to the
    nearest ``round_to``. NaN is a missing value.
    """
    if (formats is None) == (unit is None):
        raise ValueError("give formats for text or unit for numbers")
    name = name or col
    converted = parse_timestamp(F.col(col), formats) if unit is None else timestamp_from_number(col, unit, origin, round_to)
    return _apply(df, col, converted, ~missing_flag(df, col) & converted.isNull(), errors, name)


def to_timedelta_micros(
    df: DataFrame, col: str, errors: str = "coerce", name: str | None = None, unit: str | None = None
) -> tuple[DataFrame, bool]:
    """A column to durations in BIGINT microseconds.

    Text is such as '3 days', '72 hours', '270 min' or bare nanoseconds; with
    ``unit``, numbers count such units. NaN is a missing value.
    """
    name = name or col
    converted = parse_duration_micros(F.col(col)) if unit is None else duration_from_number(col, unit)
    return _apply(df, col, converted, ~missing_flag(df, col) & converted.isNull(), errors, name)

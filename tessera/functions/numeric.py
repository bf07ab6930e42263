"""Text to number and arithmetic that yields NULL instead of failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal number with an optional exponent, such as
# '7.25', '-7.25', '.5' or '7.3e+00'. Thousands separators and suffixes such
# as the 'd' of '7.25d' are rejected, although Spark's cast accepts the latter.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An optionally signed whole number.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blank(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(col), r"^\s+|\s+$", "")


def parse_decimal(col: Column | str, pattern: str = DECIMAL_TEXT) -> Column:
    """Text to DOUBLE after trimming; NULL for anything not matching ``pattern``."""
    t = strip_blank(col)
    return F.when(t.rlike(pattern), t.try_cast("double"))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Division that is NULL when either side is NULL or NaN, or the divisor is 0."""
    n, d = _col(numerator), _col(denominator)
    q = F.try_divide(n.cast("double"), d.cast("double"))
    return F.when(F.isnan(q), F.lit(None)).otherwise(q)

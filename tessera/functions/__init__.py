"""Column expressions shared by the operators: missing values, number and
date parsing, safe arithmetic."""
from tessera.functions.missing import is_missing, is_present, nan_to_null, missing_flag
from tessera.functions.numeric import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    parse_decimal,
    safe_divide,
    strip_blank,
)
from tessera.functions.temporal import (
    duration_from_number,
    epoch_micros,
    from_epoch_micros,
    from_epoch_seconds,
    hour_start,
    ntz,
    parse_duration_micros,
    parse_timestamp,
    period_start,
    round_to_step,
    timestamp_from_number,
    to_utc,
)

__all__ = [
    "DECIMAL_TEXT",
    "INTEGER_TEXT",
    "duration_from_number",
    "epoch_micros",
    "from_epoch_micros",
    "from_epoch_seconds",
    "hour_start",
    "is_missing",
    "is_present",
    "missing_flag",
    "nan_to_null",
    "ntz",
    "parse_decimal",
    "parse_duration_micros",
    "parse_timestamp",
    "period_start",
    "round_to_step",
    "safe_divide",
    "strip_blank",
    "timestamp_from_number",
    "to_utc",
]

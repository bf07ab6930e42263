"""Timestamps without a zone (TIMESTAMP_NTZ) and durations.

All arithmetic here stays in TIMESTAMP_NTZ so that results do not depend on
the session time zone: ``date_trunc`` and ``unix_micros`` would pass through
a zoned type, so they are avoided.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.numeric import strip_blank

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Fixed frequencies and units in microseconds, by their short names.
FIXED_FREQ_MICROS = {
    "us": 1,
    "ms": 1_000,
    "s": 1_000_000,
    "min": 60_000_000,
    "h": 3_600_000_000,
    "d": 86_400_000_000,
    "w": 7 * 86_400_000_000,
}

# Calendar periods of unequal length, with the interval from one start to the next.
CALENDAR_STEPS = {
    "week": "INTERVAL 7 DAYS",
    "month": "INTERVAL 1 MONTH",
    "quarter": "INTERVAL 3 MONTHS",
    "year": "INTERVAL 12 MONTHS",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: str | _dt.datetime | _dt.date) -> Column:
    """A TIMESTAMP_NTZ literal from text or a naive datetime/date."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ, as BIGINT."""
    interval = _col(ts) - F.expr(_EPOCH)
    return (interval.cast("decimal(20,6)") * F.lit(1_000_000)).cast("bigint")


def from_epoch_micros(micros: Column | str) -> Column:
    """TIMESTAMP_NTZ from microseconds since the epoch."""
    return F.timestamp_add("MICROSECOND", _col(micros), F.expr(_EPOCH))


def from_epoch_seconds(seconds: Column | str) -> Column:
    """TIMESTAMP_NTZ from whole seconds since the epoch; NULL stays NULL."""
    return F.timestamp_add("SECOND", _col(seconds), F.expr(_EPOCH))


def round_to_step(ts: Column | str, step_micros: int, how: str = "floor") -> Column:
    """Round a TIMESTAMP_NTZ to a multiple of ``step_micros`` since the epoch.

    ``how`` is ``floor`` (period start) or ``nearest`` (half up).
    """
    m = epoch_micros(ts)
    if how == "nearest":
        m = m + F.lit(step_micros // 2)
    elif how != "floor":
        raise ValueError(f"unknown rounding {how!r}")
    step = F.lit(step_micros)
    return from_epoch_micros((F.floor(m / step) * step).cast("bigint"))


def hour_start(ts: Column | str) -> Column:
    """The clock hour a TIMESTAMP_NTZ falls in, labelled by its start."""
    c = _col(ts)
    return F.timestamp_add("HOUR", F.hour(c), F.to_date(c).cast("timestamp_ntz"))


def parse_timestamp(text: Column | str, formats: list[str]) -> Column:
    """Text to TIMESTAMP_NTZ by the first Spark datetime pattern that matches.

    The text is trimmed first. A pattern matches only when it reads the whole
    text and the date exists, so '31/02/2024' is NULL; anything unreadable is
    NULL. Date-only patterns give midnight.
    """
    t = strip_blank(text)
    parsed = [
        F.when(F.try_to_timestamp(t, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(t, F.lit(fmt)))
        for fmt in formats
    ]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]


# Microseconds per duration unit word, singular and plural, as pandas reads them.
DURATION_UNITS = {
    "day": 86_400_000_000,
    "days": 86_400_000_000,
    "hour": 3_600_000_000,
    "hours": 3_600_000_000,
    "min": 60_000_000,
}

_DURATION_TEXT = r"^([+-]?[0-9]+)\s*([A-Za-z]+)$"


def parse_duration_micros(text: Column | str, units: dict[str, int] | None = None) -> Column:
    """Duration text such as '3 days' or '72 hours' to BIGINT microseconds.

    The text is trimmed and the unit compared without regard to case. A bare
    integer counts as nanoseconds, truncated to whole microseconds. Anything
    else, and NULL, gives NULL.
    """
    table = units or DURATION_UNITS
    t = strip_blank(text)
    amount = F.regexp_extract(t, _DURATION_TEXT, 1)
    unit = F.lower(F.regexp_extract(t, _DURATION_TEXT, 2))
    factor = F.coalesce(*[F.when(unit == F.lit(k), F.lit(v)) for k, v in table.items()])
    with_unit = F.when(t.rlike(_DURATION_TEXT), F.try_multiply(amount.try_cast("bigint"), factor))
    nanos = t.try_cast("bigint")
    bare = F.when(t.rlike(r"^[+-]?[0-9]+$"), F.call_function("div", nanos, F.lit(1000)))
    return F.coalesce(with_unit, bare)


def period_start(ts: Column | str, step: str) -> Column:
    """First day (DATE) of the calendar week (from Monday), month, quarter or year of a timestamp or date."""
    if step not in CALENDAR_STEPS:
        raise ValueError(f"unknown calendar step {step!r}")
    return F.trunc(F.to_date(_col(ts)), step)


def to_utc(ts: Column | str, zone: str) -> Column:
    """The instant in UTC (TIMESTAMP_NTZ) of a clock time in ``zone``, whatever the session's zone."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(ts))


def duration_from_number(value: Column | str, unit: str, round_to: str = "us") -> Column:
    """A number of ``unit`` as BIGINT microseconds, rounded to the nearest ``round_to``.

    Units are the keys of ``FIXED_FREQ_MICROS``. NULL, NaN and numbers too
    large for microseconds give NULL.
    """
    number = F.nanvl(_col(value).cast("double"), F.lit(None).cast("double"))
    steps = F.round(number * F.lit(FIXED_FREQ_MICROS[unit] / FIXED_FREQ_MICROS[round_to]))
    return F.try_multiply(steps.try_cast("bigint"), F.lit(FIXED_FREQ_MICROS[round_to]).cast("bigint"))


def timestamp_from_number(
    value: Column | str, unit: str = "s", origin: str | _dt.datetime | _dt.date = "1970-01-01", round_to: str = "us"
) -> Column:
    """TIMESTAMP_NTZ from a number of ``unit`` since ``origin``, rounded to the nearest ``round_to``.

    Spreadsheets, for example, store days since 1899-12-30 with the time of
    day as a fraction. NULL and NaN give NULL.
    """
    return F.timestamp_add("MICROSECOND", duration_from_number(value, unit, round_to), ntz(origin))

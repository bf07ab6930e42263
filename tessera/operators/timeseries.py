"""Time series: date ranges, regular grids, resampling, moving windows, lags.

Windows are partitioned by an entity (``by``): a sensor, a venue-day. A
moving window over time is additionally split into time buckets, so a hot
entity holding a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.missing import missing_flag
from tessera.functions.temporal import (
    CALENDAR_STEPS,
    FIXED_FREQ_MICROS,
    epoch_micros,
    ntz,
    period_start,
    round_to_step,
    to_utc,
)
from tessera.operators.aggregate import agg_expr
from tessera.operators.missing import fill_directional

_M = "_tessera_micros"
_B = "_tessera_bucket"
_ROLE = "_tessera_target"

def freq_micros(freq: str) -> int:
    """Microseconds of a fixed frequency such as ``'5min'``, ``'h'`` or ``'2d'``."""
    f = freq.strip().lower()
    digits = ""
    while f and f[0].isdigit():
        digits, f = digits + f[0], f[1:]
    if f not in FIXED_FREQ_MICROS:
        raise ValueError(f"unsupported fixed frequency {freq!r}")
    return int(digits or 1) * FIXED_FREQ_MICROS[f]


def _step_interval(step: int | str) -> Column:
    if isinstance(step, str):
        return F.expr(CALENDAR_STEPS[step])
    return F.expr(f"make_dt_interval(0, 0, 0, {step / 1_000_000:.6f})")


def _moment(value: _dt.datetime | _dt.date | str | None, normalize: bool) -> _dt.datetime | None:
    if value is None:
        return None
    t = _dt.datetime.fromisoformat(value) if isinstance(value, str) else value
    if not isinstance(t, _dt.datetime):
        t = _dt.datetime.combine(t, _dt.time())
    return _dt.datetime.combine(t, _dt.time()) if normalize else t


def date_range(
    spark: SparkSession,
    start: _dt.datetime | _dt.date | str | None = None,
    end: _dt.datetime | _dt.date | str | None = None,
    periods: int | None = None,
    freq: str | None = "d",
    name: str = "ts",
    tz: str | None = None,
    normalize: bool = False,
    closed: str | None = None,
) -> DataFrame:
    """Evenly spaced TIMESTAMP_NTZ values.

    Give two of ``start``, ``end`` and ``periods``: steps run forward from
    ``start``, or back from ``end`` if only that is given. ``freq`` is a
    fixed frequency (see :func:`freq_micros`), month end ``'M'`` or month
    start ``'MS'``; with ``freq=None`` and all three, ``periods`` values
    divide the span evenly. ``normalize`` moves both ends to midnight.
    ``closed='left'`` leaves out a value equal to ``end``, ``'right'`` one
    equal to ``start``.

    With ``tz`` the values are clock times in that zone, so a day may have 23
    or 25 hours, and ``{name}_utc`` is each one's instant in UTC. Rows come
    from ``spark.range``, so the range is generated in parallel.
    """
    t0, t1 = _moment(start, normalize), _moment(end, normalize)
    if closed not in (None, "left", "right"):
        raise ValueError(f"unknown side {closed!r}")
    if [t0, t1, periods].count(None) != (0 if freq is None else 1):
        raise ValueError("give two of start, end and periods, and all three without freq")
    if freq in ("M", "MS"):
        ts, periods = _month_steps(t0, t1, periods, freq)
    else:
        if freq is None:
            step = (t1 - t0) / _dt.timedelta(microseconds=1) / max(periods - 1, 1)
            offset = F.round(F.col("id") * F.lit(step)).cast("bigint")
        else:
            step = freq_micros(freq)
            offset = F.col("id") * F.lit(step)
            if periods is None:
                periods = max(int((t1 - t0) / _dt.timedelta(microseconds=1)) // step + 1, 0)
        t0 = t0 or t1 - _dt.timedelta(microseconds=step * (periods - 1))
        ts = F.timestamp_add("MICROSECOND", offset, ntz(t0))
    out = spark.range(periods).select(ts.alias(name))
    if freq in ("M", "MS"):
        for bound, inside in ((start and t0, F.col(name) >= ntz(t0 or t1)), (end and t1, F.col(name) <= ntz(t1 or t0))):
            out = out.where(inside) if bound else out
    if closed == "left" and end is not None:
        out = out.where(F.col(name) != ntz(t1))
    if closed == "right" and start is not None:
        out = out.where(F.col(name) != ntz(t0))
    return out if tz is None else out.withColumn(f"{name}_utc", to_utc(name, tz))


def _month_steps(t0: _dt.datetime | None, t1: _dt.datetime | None, periods: int | None, freq: str) -> tuple[Column, int]:
    """Month starts or ends by ``id``, counted from the first one at or after ``t0`` or back from the last up to ``t1``."""
    if t0 is not None:
        first = t0.year * 12 + t0.month - 1 + int(freq == "MS" and t0.day > 1)
        if periods is None:
            periods = max(t1.year * 12 + t1.month - first, 0)
    else:
        is_end = (t1 + _dt.timedelta(days=1)).day == 1
        first = t1.year * 12 + t1.month - 1 - int(freq == "M" and not is_end) - (periods - 1)
    base = F.timestamp_add("MONTH", F.col("id").cast("int"), ntz(_dt.datetime(first // 12, first % 12 + 1, 1)))
    return (base if freq == "MS" else F.last_day(base).cast("timestamp_ntz")), periods


def grid(
    bounds: DataFrame,
    lo: str,
    hi: str,
    name: str,
    step: int | str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """One row per step from ``lo`` to ``hi`` (both included) for each bounds row.

    ``step`` is in microseconds or a calendar period (``week``, ``month``,
    ``quarter``, ``year``), counted from ``lo``; for DATE bounds it is one day
    unless given. Each bounds row expands in one task, so the number of steps
    per row, not the data size, bounds the work.
    """
    if step is None and bounds.schema[lo].dataType.typeName() != "date":
        raise ValueError("a step is needed for timestamps")
    seq = F.sequence(F.col(lo), F.col(hi)) if step is None else F.sequence(F.col(lo), F.col(hi), _step_interval(step))
    return bounds.select(*by, F.explode(seq).alias(name))


def resample(
    df: DataFrame,
    ts: str,
    step: int | str,
    aggs: dict[str, tuple[str, str | None]],
    by: Sequence[str] = (),
    label: str = "period_start",
    fill_empty: bool = True,
) -> DataFrame:
    """Aggregate to a coarser frequency; empty periods appear too.

    ``step`` is a fixed number of microseconds, or a calendar period whose
    length varies: ``week`` (from Monday), ``month``, ``quarter`` or ``year``.
    Periods are closed on the left and labelled by their start, calendar
    ones by its DATE. With ``fill_empty`` every period from each group's first
    to its last period is present: counts and sums are 0 there, other
    aggregates NULL.
    """
    start = period_start(ts, step) if isinstance(step, str) else round_to_step(F.col(ts), step)
    bucketed = df.withColumn(label, start)
    exprs = [agg_expr(bucketed, f, c).alias(n) for n, (f, c) in aggs.items()]
    stats = bucketed.groupBy(*by, label).agg(*exprs)
    if not fill_empty:
        return stats
    bounds = stats.groupBy(*by).agg(F.min(label).alias("_lo"), F.max(label).alias("_hi"))
    periods = grid(bounds, "_lo", "_hi", label, step, by)
    zero = {
        n: F.coalesce(F.col(n), F.lit(0))
        for n, (f, _) in aggs.items()
        if f in ("size", "count", "sum")
    }
    return periods.join(stats, [*by, label], "left").withColumns(zero)


def asfreq(
    df: DataFrame,
    ts: str,
    step: int | str,
    cols: Sequence[str],
    by: Sequence[str] = (),
    method: str | None = None,
    limit: int | None = None,
    whole_rows: bool = False,
) -> DataFrame:
    """Put each group's series on a regular grid from its first timestamp.

    ``step`` is as in :func:`grid`. Grid points without a row get NULL, or
    with ``method`` ('ffill' or 'bfill') the nearest earlier/later value on
    the grid. Each column is filled on its own; with ``whole_rows`` a point
    takes all of ``cols`` from the nearest row, missing values included.
    Rows off the grid are left out. ``df`` must have one row per (group,
    timestamp).
    """
    if whole_rows:
        packed = df.select(*by, ts, F.struct(*cols).alias("_tessera_row"))
        filled = asfreq(packed, ts, step, ["_tessera_row"], by, method, limit)
        return filled.select(*by, ts, *[F.col("_tessera_row")[c].alias(c) for c in cols])
    bounds = df.groupBy(*by).agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
    points = grid(bounds, "_lo", "_hi", ts, step, by)
    on_grid = points.join(df.select(*by, ts, *cols), [*by, ts], "left")
    if method is None:
        return on_grid
    direction = {"ffill": "forward", "bfill": "backward"}[method]
    filled = fill_directional(on_grid, cols, [ts], by, direction, limit, suffix="_tessera_f")
    return filled.select(*by, ts, *[F.col(f"{c}_tessera_f").alias(c) for c in cols])


def rolling_rows(
    df: DataFrame,
    col: str,
    n: int,
    stats: Sequence[str],
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    min_periods: int | None = None,
    prefix: str | None = None,
    bucket: Column | None = None,
    center: bool = False,
) -> DataFrame:
    """Statistics of the last ``n`` rows (this one included) per group.

    With ``center`` the row stands in the middle of its ``n`` rows; of an even
    number, one more lies before it than after.

    ``stats`` among sum, mean, min, max, std, count. A missing value (NULL
    or NaN) takes a place in the window but no part in the statistic; the
    result is NULL unless at least ``min_periods`` (default ``n``) present
    values are in the window.

    Without ``bucket`` the window is partitioned by ``by``, so a group must
    fit in one task. With ``bucket`` (an expression that never decreases
    along ``order_by``, such as a day) the window runs per (group, bucket),
    and each bucket also receives copies of the rows just before it (and,
    with ``center``, just after it) that its windows reach: only boundary
    rows move twice.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    v = F.when(missing_flag(df, col), F.lit(None)).otherwise(F.col(col))
    need = n if min_periods is None else min_periods
    fn = {
        "sum": F.sum,
        "mean": F.avg,
        "min": F.min,
        "max": F.max,
        "std": F.stddev_samp,
        "count": F.count,
    }
    for s in stats:
        if s not in fn:
            raise ValueError(f"unknown statistic {s!r}")
    pre = prefix if prefix is not None else f"{col}_"
    ahead = (n - 1) // 2 if center else 0
    behind = n - 1 - ahead
    if bucket is None or n <= 1:
        w = Window.partitionBy(*by).orderBy(*order).rowsBetween(-behind, ahead)
        source = df
    else:
        source, w = _with_bucket_context(df, order, by, bucket, behind, ahead)
    present = F.count(v).over(w)
    exprs = {}
    for s in stats:
        value = fn[s](v).over(w)
        exprs[f"{pre}{s}_{n}"] = value if s == "count" else F.when(present >= F.lit(need), value)
    out = source.withColumns(exprs)
    if source is df:
        return out
    return out.where(F.col(_ROLE)).drop(_B, _ROLE, "_tessera_gpos")


def _with_bucket_context(
    df: DataFrame, order: list[Column], by: Sequence[str], bucket: Column, behind: int, ahead: int
) -> tuple[DataFrame, Window]:
    """Rows tagged by bucket, plus copies of the ``behind`` rows before and the
    ``ahead`` rows after each bucket (marked as context), and the rows window."""
    based = df.withColumn(_B, bucket)
    local = based.withColumn("_tessera_idx", F.row_number().over(Window.partitionBy(*by, _B).orderBy(*order)))
    sizes = local.groupBy(*by, _B).agg(F.count(F.lit(1)).alias("_tessera_rows"))
    # One row per group and bucket: bounded by the number of buckets.
    before = Window.partitionBy(*by).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *by,
        _B,
        "_tessera_rows",
        F.coalesce(F.sum("_tessera_rows").over(before), F.lit(0)).alias("_tessera_start"),
        F.row_number().over(Window.partitionBy(*by).orderBy(_B)).alias("_tessera_ord"),
    )
    placed = local.join(starts, [*by, _B], "inner").withColumn(
        "_tessera_gpos", F.col("_tessera_start") + F.col("_tessera_idx")
    )
    targets = placed.withColumn(_ROLE, F.lit(True))
    # Only the last rows of a bucket can precede a later bucket's rows closely
    # enough, only its first ones can follow an earlier bucket's; each may serve
    # as many buckets as a window has rows on that side.
    place, last = F.col("_tessera_ord"), F.col("_tessera_rows")
    reach = [F.lit(None).cast("array<int>")]
    if behind:
        reach.append(F.when(F.col("_tessera_idx") > last - behind, F.sequence(place + 1, place + behind)))
    if ahead:
        reach.append(F.when(F.col("_tessera_idx") <= ahead, F.sequence(place - ahead, place - 1)))
    served = F.concat(*[F.coalesce(r, F.array().cast("array<int>")) for r in reach])
    edges = placed.withColumn("_tessera_to", F.explode(served))
    others = starts.select(
        *by,
        F.col("_tessera_ord").alias("_tessera_to"),
        F.col(_B).alias("_tessera_to_bucket"),
        F.col("_tessera_start").alias("_tessera_to_start"),
        (F.col("_tessera_start") + F.col("_tessera_rows")).alias("_tessera_to_end"),
    )
    position = F.col("_tessera_gpos")
    context = (
        edges.join(others, [*by, "_tessera_to"], "inner")
        .where((position > F.col("_tessera_to_start") - behind) & (position <= F.col("_tessera_to_end") + ahead))
        .withColumn(_B, F.col("_tessera_to_bucket"))
        .withColumn(_ROLE, F.lit(False))
    )
    keep = [*df.columns, _B, "_tessera_gpos", _ROLE]
    both = targets.select(*keep).unionByName(context.select(*keep))
    w = Window.partitionBy(*by, _B).orderBy("_tessera_gpos").rowsBetween(-behind, ahead)
    return both, w


def rolling_time(
    df: DataFrame,
    ts: str,
    window_micros: int,
    aggs: dict[str, tuple[str, str | None]],
    by: Sequence[str] = (),
    bucket_micros: int | None = None,
) -> DataFrame:
    """Aggregates over the time frame ``(t - window, t]`` of each row, per group.

    Rows with equal times share a frame. Aggregates are ``size``, ``count``,
    ``sum``, ``mean``, ``min``, ``max`` with the missing-value rules of
    :func:`tessera.operators.aggregate.agg_expr`.

    Time is cut into buckets of ``bucket_micros``, which divides the window (by
    default a twenty-fourth of it, if that is whole). A frame is made of the
    row's own bucket so far, the end of the oldest bucket it reaches, and
    one summary of the whole buckets between. So a task holds two buckets of a
    group, however long the window and however hot the group.
    """
    width = bucket_micros or next(window_micros // k for k in range(24, 0, -1) if window_micros % k == 0)
    if window_micros % width:
        raise ValueError("the bucket must divide the window")
    n_buckets = window_micros // width
    # What each aggregate adds up: (function, value per row).
    parts: dict[str, tuple] = {}
    results = {}
    for name, (f, c) in aggs.items():
        v = None if c is None else F.when(missing_flag(df, c), F.lit(None)).otherwise(F.col(c))
        if f == "size":
            parts[f"_tessera_{name}"] = (F.sum, F.lit(1).cast("bigint"))
        elif f in ("min", "max", "sum"):
            parts[f"_tessera_{name}"] = (getattr(F, f), v)
        elif f == "mean":
            parts[f"_tessera_{name}"] = (F.sum, v.cast("double"))
        elif f != "count":
            raise ValueError(f"unsupported rolling aggregate {f!r}")
        if f in ("count", "mean"):
            parts[f"_tessera_{name}_n"] = (F.sum, v.isNotNull().cast("bigint"))
    placed = df.withColumn(_M, epoch_micros(F.col(ts))).withColumn(_B, F.floor(F.col(_M) / F.lit(width)).cast("bigint"))
    rows = placed.withColumns({p: v for p, (_, v) in parts.items()})
    # Roles: a row itself, one of the oldest bucket moved on by the window, a summary.
    target = rows.withColumn(_ROLE, F.lit(0))
    oldest = rows.where(F.col(_M).isNotNull()).select(
        *by, (F.col(_B) + n_buckets).alias(_B), (F.col(_M) + window_micros).alias(_M), F.lit(1).alias(_ROLE), *parts
    )
    both = target.unionByName(oldest, allowMissingColumns=True)
    if n_buckets > 1:
        # One row per group and bucket: bounded by the time span.
        between = Window.partitionBy(*by).orderBy(_B).rangeBetween(-(n_buckets - 1), -1)
        whole = rows.where(F.col(_M).isNotNull()).groupBy(*by, _B).agg(*[f(F.col(p)).alias(p) for p, (f, _) in parts.items()])
        whole = whole.select(*by, _B, (F.col(_B) * width).alias(_M), F.lit(2).alias(_ROLE), *[f(F.col(p)).over(between).alias(p) for p, (f, _) in parts.items()])
        both = both.unionByName(whole, allowMissingColumns=True)
    w = Window.partitionBy(*by, _B).orderBy(_M)
    upto, after = w.rangeBetween(Window.unboundedPreceding, 0), w.rangeBetween(1, Window.unboundedFollowing)
    value = {}
    for p, (f, _) in parts.items():
        near = f(F.when(F.col(_ROLE) != 1, F.col(p))).over(upto)
        far = f(F.when(F.col(_ROLE) == 1, F.col(p))).over(after)
        value[p] = {F.min: F.least, F.max: F.greatest}[f](near, far) if f is not F.sum else F.coalesce(near + far, near, far)
    for name, (f, c) in aggs.items():
        p = f"_tessera_{name}"
        if f == "count":
            results[name] = F.coalesce(value[f"{p}_n"], F.lit(0))
        elif f == "mean":
            results[name] = F.try_divide(value[p], value[f"{p}_n"])
        elif f == "sum":
            results[name] = F.coalesce(value[p], F.lit(0).cast(df.schema[c].dataType))
        else:
            results[name] = value[p]
    return both.withColumns(results).where(F.col(_ROLE) == 0).drop(_M, _B, _ROLE, *parts)


def shift_rows(
    df: DataFrame,
    cols: Sequence[str],
    periods: int,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    fill_value=None,
    prefix: str = "prev_",
    bucket: Column | None = None,
) -> DataFrame:
    """Values from ``periods`` rows earlier (positive) or later (negative) per group.

    Adds ``{prefix}{col}``; ``fill_value`` stands in where no such row exists.
    Without ``bucket`` the window is partitioned by ``by``, so each group
    must fit in one task. With ``bucket`` (an expression that never
    decreases along ``order_by``, such as the day of a timestamp) and
    ``periods=1``, rows are lagged within (group, bucket) partitions, and the
    first row of a bucket takes the last row of the group's previous
    non-empty bucket from a small table of bucket tails: a hot group is
    spread over as many tasks as it has buckets. ``order_by`` must then be
    column names.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if bucket is None or periods != 1:
        w = Window.partitionBy(*by).orderBy(*order)
        exprs = {}
        for c in cols:
            f = F.lag if periods >= 0 else F.lead
            exprs[f"{prefix}{c}"] = f(F.col(c), abs(periods), fill_value).over(w)
        return df.withColumns(exprs)
    if not all(isinstance(c, str) for c in order_by):
        raise ValueError("bucketed shifts need order_by as column names")
    based = df.withColumn(_B, bucket)
    w = Window.partitionBy(*by, _B).orderBy(*order)
    lagged = based.withColumns({f"{prefix}{c}": F.lag(F.col(c), 1).over(w) for c in cols}).withColumn(
        _ROLE, F.row_number().over(w) == 1
    )
    tail = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_tessera_tail")
    tails = based.groupBy(*by, _B).agg(tail)
    # One row per group and bucket: bounded by the time span, not the data.
    previous = tails.select(
        *by, _B, F.lag("_tessera_tail", 1).over(Window.partitionBy(*by).orderBy(_B)).alias("_tessera_prev")
    )
    joined = lagged.join(previous, [*by, _B], "left")
    exprs = {}
    for c in cols:
        carried = F.when(F.col(_ROLE), F.col("_tessera_prev")[c]).otherwise(F.col(f"{prefix}{c}"))
        exprs[f"{prefix}{c}"] = carried if fill_value is None else F.coalesce(carried, F.lit(fill_value))
    return joined.withColumns(exprs).drop(_B, _ROLE, "_tessera_prev")


def shift_dates(df: DataFrame, ts: str, periods: int, unit: str, name: str) -> DataFrame:
    """Move timestamps by ``periods`` calendar or clock ``unit`` (YEAR, MONTH,
    WEEK, DAY, HOUR, MINUTE, SECOND). A month shift that lands past a
    month's end uses its last day."""
    return df.withColumn(name, F.timestamp_add(unit.upper(), F.lit(periods), F.col(ts)))


def expanding_sum(
    df: DataFrame,
    col: str,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    name: str | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Running total of ``col`` per group in ``order_by`` order (NULL counts as 0).

    Without ``bucket`` the window is partitioned by ``by``. With ``bucket``
    (an expression that never decreases along ``order_by``), totals run
    within (group, bucket) partitions and each bucket adds the sum of the
    group's earlier buckets, taken from a small table of bucket totals: a
    hot group is spread over as many tasks as it has buckets.
    """
    name = name or f"{col}_cumsum"
    value = F.coalesce(F.col(col), F.lit(0))
    order = [F.col(c) for c in order_by]
    if bucket is None:
        w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(name, F.sum(value).over(w))
    based = df.withColumn(_B, bucket)
    w = Window.partitionBy(*by, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = based.withColumn(name, F.sum(value).over(w))
    totals = based.groupBy(*by, _B).agg(F.sum(value).alias("_tessera_total"))
    # One row per group and bucket: bounded by the time span, not the data.
    earlier = Window.partitionBy(*by).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, _B, F.coalesce(F.sum("_tessera_total").over(earlier), F.lit(0)).alias("_tessera_off"))
    joined = local.join(offsets, [*by, _B], "left")
    return joined.withColumn(name, F.col(name) + F.col("_tessera_off")).drop(_B, "_tessera_off")

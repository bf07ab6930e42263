"""Missing data: flags, dropping, constant fills and directional fills."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.missing import is_missing, missing_flag


def isna(df: DataFrame, cols: Sequence[str], suffix: str = "_na") -> DataFrame:
    """Add ``{col}{suffix}``: true where the value is NULL (or NaN if floating)."""
    return df.withColumns({f"{c}{suffix}": missing_flag(df, c) for c in cols})


def notna(df: DataFrame, cols: Sequence[str], suffix: str = "_present") -> DataFrame:
    """Add ``{col}{suffix}``: true where the value is present."""
    return df.withColumns({f"{c}{suffix}": ~missing_flag(df, c) for c in cols})


def dropna(
    df: DataFrame,
    how: str = "any",
    thresh: int | None = None,
    subset: Sequence[str] | None = None,
) -> DataFrame:
    """Drop rows with missing values (NULL, or NaN in floating columns).

    ``how='any'`` drops a row with any missing value, ``'all'`` only a row
    with all values missing; ``thresh`` keeps rows with at least that many
    present values and overrides ``how``.
    """
    cols = list(subset) if subset is not None else df.columns
    present = sum((F.when(missing_flag(df, c), 0).otherwise(1) for c in cols), F.lit(0))
    if thresh is not None:
        return df.where(present >= F.lit(thresh))
    if how == "any":
        return df.where(present == F.lit(len(cols)))
    if how == "all":
        return df.where(present > F.lit(0))
    raise ValueError(f"unknown how {how!r}")


def fillna(df: DataFrame, values: dict[str, Any]) -> DataFrame:
    """Replace missing values with a constant per column; other values stay."""
    exprs = {}
    for name, value in values.items():
        dtype = df.schema[name].dataType
        lit = value if isinstance(value, Column) else F.lit(value).cast(dtype)
        exprs[name] = F.when(is_missing(F.col(name), dtype), lit).otherwise(F.col(name))
    return df.withColumns(exprs)


def fill_directional(
    df: DataFrame,
    cols: Sequence[str],
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    direction: str = "forward",
    limit: int | None = None,
    suffix: str = "",
    bucket: Column | None = None,
) -> DataFrame:
    """Carry the last present value forward (or the next one backward).

    Within each ``by`` group in ``order_by`` order. With ``limit``, at most
    that many consecutive missing rows after (before) a present value are
    filled. A missing value is NULL, or NaN in floating columns. The result
    columns are ``{col}{suffix}``.

    Without ``bucket`` the window is partitioned by ``by``, so each group
    must fit in one task. With ``bucket`` (forward only; an expression that
    never decreases along ``order_by``, such as a day) rows are filled
    within (group, bucket) partitions, and rows before a bucket's first
    present value take the value carried from earlier buckets through a
    small per-bucket summary, the limit still counted in rows.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if bucket is not None:
        if direction != "forward":
            raise ValueError("bucketed fills run forward only")
        return _bucketed_forward_fill(df, cols, order, by, limit, suffix, bucket)
    w = Window.partitionBy(*by).orderBy(*order)
    if direction == "forward":
        frame = w.rowsBetween(-limit if limit is not None else Window.unboundedPreceding, 0)
        pick = F.last
    elif direction == "backward":
        frame = w.rowsBetween(0, limit if limit is not None else Window.unboundedFollowing)
        pick = F.first
    else:
        raise ValueError(f"unknown direction {direction!r}")
    exprs = {}
    for c in cols:
        clean = F.when(missing_flag(df, c), F.lit(None)).otherwise(F.col(c))
        exprs[f"{c}{suffix}"] = pick(clean, ignorenulls=True).over(frame)
    return df.withColumns(exprs)


_BK, _IDX = "_tessera_bucket", "_tessera_idx"


def _bucketed_forward_fill(
    df: DataFrame,
    cols: Sequence[str],
    order: list[Column],
    by: Sequence[str],
    limit: int | None,
    suffix: str,
    bucket: Column,
) -> DataFrame:
    based = df.withColumn(_BK, bucket)
    w = Window.partitionBy(*by, _BK).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    local = based.withColumn(_IDX, F.row_number().over(w))
    summary_aggs = [F.count(F.lit(1)).alias("_tessera_rows")]
    for c in cols:
        clean = F.when(missing_flag(df, c), F.lit(None)).otherwise(F.col(c))
        present_idx = F.when(clean.isNotNull(), F.col(_IDX))
        local = local.withColumns(
            {
                f"_tessera_v_{c}": F.last(clean, ignorenulls=True).over(upto),
                f"_tessera_p_{c}": F.last(present_idx, ignorenulls=True).over(upto),
            }
        )
        summary_aggs.append(F.max_by(clean, F.when(clean.isNotNull(), F.col(_IDX))).alias(f"_tessera_lv_{c}"))
        summary_aggs.append(F.max(present_idx).alias(f"_tessera_lp_{c}"))
    # One row per group and bucket: bounded by the number of buckets.
    summary = local.groupBy(*by, _BK).agg(*summary_aggs)
    before = Window.partitionBy(*by).orderBy(_BK).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("_tessera_rows").over(before), F.lit(0))
    carries = summary.select(*by, _BK, start.alias("_tessera_start"), *[
        F.col(f"_tessera_lv_{c}") for c in cols
    ], *[F.col(f"_tessera_lp_{c}") for c in cols])
    carry_exprs = []
    for c in cols:
        pos = F.when(F.col(f"_tessera_lp_{c}").isNotNull(), F.col("_tessera_start") + F.col(f"_tessera_lp_{c}"))
        carry_exprs += [
            F.last(F.col(f"_tessera_lv_{c}"), ignorenulls=True).over(before).alias(f"_tessera_cv_{c}"),
            F.last(pos, ignorenulls=True).over(before).alias(f"_tessera_cp_{c}"),
        ]
    carried = carries.select(*by, _BK, "_tessera_start", *carry_exprs)
    joined = local.join(carried, [*by, _BK], "left")
    exprs = {}
    for c in cols:
        here = F.col(f"_tessera_p_{c}").isNotNull()
        gap_here = F.col(_IDX) - F.col(f"_tessera_p_{c}")
        gap_carried = F.col("_tessera_start") + F.col(_IDX) - F.col(f"_tessera_cp_{c}")
        value = F.when(here, F.col(f"_tessera_v_{c}")).otherwise(F.col(f"_tessera_cv_{c}"))
        gap = F.when(here, gap_here).otherwise(gap_carried)
        exprs[f"{c}{suffix}"] = value if limit is None else F.when(gap <= F.lit(limit), value)
    helpers = [x for c in cols for x in (f"_tessera_v_{c}", f"_tessera_p_{c}", f"_tessera_cv_{c}", f"_tessera_cp_{c}")]
    return joined.withColumns(exprs).drop(_BK, _IDX, "_tessera_start", *helpers)

"""Joins and alignment by label.

Every join here is an equi-join; Spark picks broadcast, shuffled-hash or
sort-merge. A side is broadcast explicitly only after its row count has been
checked against a bound (:func:`sized_broadcast`); otherwise the choice is
left to the planner and adaptive execution, which also splits skewed
partitions of a sort-merge join at run time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension table is broadcast to every task only within both bounds: its
# row count, and its row count times the schema's estimated row width.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024

_L = "_tessera_in_left"
_R = "_tessera_in_right"


def sized_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """``broadcast(df)`` if ``df`` is within the row and byte bounds, else ``df``.

    Meant for base dimension tables, where counting is a cheap scan; the
    measured size, not a guess about the data, decides whether every
    executor gets a copy. A side derived from a large input should rather
    be left to adaptive execution, which measures it as it is produced.
    """
    width = max(int(df._jdf.schema().defaultSize()), 1)
    n = df.count()
    return F.broadcast(df) if n <= max_rows and n * width <= max_bytes else df


def _key_cond(lk: Column, rk: Column, match_nulls: bool) -> Column:
    return lk.eqNullSafe(rk) if match_nulls else (lk == rk)


def _spread_missing(df: DataFrame, keys: Sequence[str]) -> Column:
    """0 for rows with all keys, a hash of the row for others: as one more join key it
    keeps rows that can match nothing from meeting in one task."""
    missing = F.lit(False)
    for k in keys:
        missing = missing | df[k].isNull()
    plain = [df[c] for c, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
    return F.when(missing, F.xxhash64(*plain)).otherwise(F.lit(0))


def _check_unique(df: DataFrame, keys: Sequence[str], side: str) -> None:
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"merge keys {list(keys)} are not unique in the {side} table")


def merge(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    on: Sequence[str] | None = None,
    left_on: Sequence[str] | None = None,
    right_on: Sequence[str] | None = None,
    suffixes: tuple[str, str] = ("_x", "_y"),
    indicator: bool | str = False,
    validate: str | None = None,
    sort: bool = False,
    match_nulls: bool = True,
    broadcast: str | None = None,
) -> DataFrame:
    """Join two tables on keys, with the options of a labelled-table merge.

    ``how`` is inner, left, right or outer. ``on`` names keys present on both
    sides (default: all common columns) and yields one set of key columns,
    taken from whichever side has the row; ``left_on``/``right_on`` join
    differently named keys and keep both. Other columns present on both
    sides get ``suffixes``. ``indicator`` adds ``_merge`` (or the given
    name): ``both``, ``left_only`` or ``right_only``. ``validate`` is one of
    ``1:1``, ``1:m``, ``m:1``, ``m:m`` and fails the call (eagerly) if a side
    that must be unique is not. ``match_nulls`` makes missing keys match
    each other; False gives SQL semantics. ``broadcast`` ('left'/'right')
    broadcasts that side if :func:`sized_broadcast` allows it. ``sort``
    orders the result by the keys, missing keys last.
    """
    joins = {"inner": "inner", "left": "left", "right": "right", "outer": "full", "full": "full"}
    if how not in joins:
        raise ValueError(f"unknown how {how!r}")
    if on is None and left_on is None:
        on = [c for c in left.columns if c in right.columns]
        if not on:
            raise ValueError("no common columns to merge on")
    shared_keys = on is not None
    lkeys = list(on) if shared_keys else list(left_on or [])
    rkeys = list(on) if shared_keys else list(right_on or [])
    if len(lkeys) != len(rkeys) or not lkeys:
        raise ValueError("left_on and right_on must name the same number of keys")

    if validate:
        if validate not in ("1:1", "1:m", "m:1", "m:m"):
            raise ValueError(f"unknown validate {validate!r}")
        if validate in ("1:1", "1:m"):
            _check_unique(left, lkeys, "left")
        if validate in ("1:1", "m:1"):
            _check_unique(right, rkeys, "right")

    # Rename every right column so the join is free of ambiguity.
    rmap = {c: f"_tessera_r_{i}" for i, c in enumerate(right.columns)}
    r = right.select(*[F.col(c).alias(rmap[c]) for c in right.columns])
    lft = left
    if indicator:
        lft = lft.withColumn(_L, F.lit(True))
        r = r.withColumn(_R, F.lit(True))
    if broadcast == "left":
        lft = sized_broadcast(lft)
    elif broadcast == "right":
        r = sized_broadcast(r)
    cond = None
    for lk, rk in zip(lkeys, rkeys):
        c = _key_cond(lft[lk], r[rmap[rk]], match_nulls)
        cond = c if cond is None else cond & c
    if joins[how] == "full" and not match_nulls:
        cond = cond & (_spread_missing(lft, lkeys) == _spread_missing(r, [rmap[k] for k in rkeys]))
    joined = lft.join(r, cond, joins[how])

    key_set_r = set(rkeys) if shared_keys else set()
    common = (set(left.columns) & set(right.columns)) - (set(lkeys) if shared_keys else set())
    out: list[Column] = []
    for c in left.columns:
        if shared_keys and c in lkeys:
            rk = rkeys[lkeys.index(c)]
            if how in ("right", "outer", "full"):
                out.append(F.coalesce(F.col(c), F.col(rmap[rk])).alias(c))
            else:
                out.append(F.col(c))
        elif c in common:
            out.append(F.col(c).alias(f"{c}{suffixes[0]}"))
        else:
            out.append(F.col(c))
    for c in right.columns:
        if c in key_set_r:
            continue
        name = f"{c}{suffixes[1]}" if c in common else c
        out.append(F.col(rmap[c]).alias(name))
    if indicator:
        name = indicator if isinstance(indicator, str) else "_merge"
        in_l, in_r = F.col(_L).isNotNull(), F.col(_R).isNotNull()
        out.append(
            F.when(in_l & in_r, "both").when(in_l, "left_only").otherwise("right_only").alias(name)
        )
    result = joined.select(*out)
    if sort:
        result = result.orderBy(*[F.col(k).asc_nulls_last() for k in lkeys])
    return result


def align(
    left: DataFrame,
    right: DataFrame,
    index: Sequence[str],
    how: str = "outer",
    prefixes: tuple[str, str] = ("left_", "right_"),
    match_nulls: bool = True,
) -> DataFrame:
    """Put two labelled series on common labels, as one table.

    One row per label of either side (``how='outer'``), or of the left,
    right or both sides. Value columns are renamed with ``prefixes``; a
    side lacking a label gives NULL. Missing labels match each other unless
    ``match_nulls`` is False (then a plain equi-join on never-missing labels
    keeps the inputs' partitioning).
    """
    lv = [c for c in left.columns if c not in index]
    rv = [c for c in right.columns if c not in index]
    lt = left.select(*index, *[F.col(c).alias(prefixes[0] + c) for c in lv])
    rt = right.select(*index, *[F.col(c).alias(prefixes[1] + c) for c in rv])
    return merge(lt, rt, how=how, on=list(index), match_nulls=match_nulls)


def reindex(
    df: DataFrame,
    index: Sequence[str],
    labels: DataFrame,
    fill_value: dict[str, Any] | None = None,
) -> DataFrame:
    """Conform ``df`` to the labels in ``labels``: one row per label, in no order.

    Labels absent from ``df`` get ``fill_value`` per column (NULL otherwise);
    a present row keeps its values, even NULL ones. ``df`` must have each
    label at most once.
    """
    marked = df.withColumn(_R, F.lit(True))
    joined = labels.select(*index).join(marked, list(index), "left")
    hit = F.col(_R).isNotNull()
    exprs = {}
    for c, v in (fill_value or {}).items():
        exprs[c] = F.when(hit, F.col(c)).otherwise(F.lit(v).cast(df.schema[c].dataType))
    return joined.withColumns(exprs).select(*index, *[c for c in df.columns if c not in index])


def aligned_arithmetic(
    left: DataFrame,
    right: DataFrame,
    index: Sequence[str],
    left_col: str,
    right_col: str,
    op: str,
    name: str,
    fill_value: Any = None,
) -> DataFrame:
    """Combine two series by label with ``+ - * /`` after an outer alignment.

    With ``fill_value``, a side that lacks the label counts as that value;
    the result is NULL where both sides are missing. Division by zero is NULL.
    """
    aligned = merge(left.select(*index, left_col), right.select(*index, right_col), "outer", on=list(index))
    lv, rv = F.col(left_col), F.col(right_col)
    if fill_value is not None:
        both_missing = lv.isNull() & rv.isNull()
        lv = F.coalesce(lv, F.lit(fill_value))
        rv = F.coalesce(rv, F.lit(fill_value))
    else:
        both_missing = F.lit(False)
    ops = {"+": lv + rv, "-": lv - rv, "*": lv * rv, "/": F.try_divide(lv, rv)}
    if op not in ops:
        raise ValueError(f"unknown operator {op!r}")
    return aligned.withColumn(name, F.when(both_missing, F.lit(None)).otherwise(ops[op]))


def concat_columns(
    frames: dict[str, DataFrame],
    index: Sequence[str],
    join: str = "outer",
    verify_integrity: bool = False,
) -> DataFrame:
    """Set labelled tables side by side: one row per label, columns of each.

    ``join='outer'`` keeps labels found in any table, ``'inner'`` only those
    found in all. Each table must have unique labels; ``verify_integrity``
    checks that first (a small job per table). A column name used by more
    than one table is prefixed with ``{table}_``.

    Instead of a chain of full outer joins (a shuffle per table), the tables
    are stacked and grouped once by label: a single shuffle for any number
    of tables, with map-side combining.
    """
    if join not in ("outer", "inner"):
        raise ValueError(f"unknown join {join!r}")
    if verify_integrity:
        for tname, df in frames.items():
            _check_unique(df, index, tname)
    counts: dict[str, int] = {}
    for df in frames.values():
        for c in df.columns:
            if c not in index:
                counts[c] = counts.get(c, 0) + 1
    parts, values, markers = [], [], []
    for i, (tname, df) in enumerate(frames.items()):
        cols = [c for c in df.columns if c not in index]
        renamed = {c: (f"{tname}_{c}" if counts[c] > 1 else c) for c in cols}
        marker = f"_tessera_in_{i}"
        markers.append(marker)
        values.extend(renamed.values())
        parts.append(
            df.select(*index, *[F.col(c).alias(renamed[c]) for c in cols], F.lit(True).alias(marker))
        )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    aggs = [F.first(v, ignorenulls=True).alias(v) for v in values]
    aggs += [F.max(m).alias(m) for m in markers]
    grouped = stacked.groupBy(*index).agg(*aggs)
    if join == "inner":
        for m in markers:
            grouped = grouped.where(F.col(m))
    return grouped.select(*index, *values)

"""Appending tables by column name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tessera.operators.labels import row_position


def _target_types(frames: Sequence[DataFrame], cols: Sequence[str]) -> dict[str, str]:
    """A common type per column: unchanged, widened numbers, or STRING."""
    out = {}
    for c in cols:
        types = [f.schema[c].dataType for f in frames if c in f.columns]
        names = {t.simpleString() for t in types}
        if len(names) <= 1:
            continue
        if all(isinstance(t, NumericType) for t in types):
            continue  # Spark widens numbers on union.
        out[c] = "string"
    return out


def concat_rows(
    frames: Sequence[DataFrame],
    join: str = "outer",
    keys: Sequence[str] | None = None,
    key_name: str = "source",
    sort: bool = False,
    verify: Sequence[str] | None = None,
) -> DataFrame:
    """Append tables by column name, keeping every row.

    ``join='outer'`` keeps all columns (NULL where a table lacks one),
    ``'inner'`` only those every table has, in the first table's order.
    ``keys`` tags each row with a label of its input, as ``key_name``.
    Columns whose types cannot be widened to a number become STRING.

    ``sort`` puts the columns in alphabetical order, after ``key_name``.
    ``verify`` names the columns that label a row: if a label occurs twice in
    the result, ``ValueError`` is raised (one aggregate job over the labels).
    """
    if join not in ("outer", "inner"):
        raise ValueError(f"unknown join {join!r}")
    if keys is not None and len(keys) != len(frames):
        raise ValueError("one key per table")
    if join == "inner":
        cols = [c for c in frames[0].columns if all(c in f.columns for f in frames)]
    else:
        cols = []
        for f in frames:
            cols += [c for c in f.columns if c not in cols]
    casts = _target_types(frames, cols)
    parts = []
    for i, f in enumerate(frames):
        present = [c for c in cols if c in f.columns]
        sel: list[Column] = [F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in present]
        if keys is not None:
            sel = [F.lit(keys[i]).alias(key_name), *sel]
        parts.append(f.select(*sel))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=(join == "outer"))
    if verify is not None:
        repeated = out.groupBy(*verify).count().where(F.col("count") > 1).drop("count").first()
        if repeated is not None:
            raise ValueError(f"label {tuple(repeated)} occurs more than once")
    order = ([key_name] if keys is not None else []) + (sorted(cols) if sort else cols)
    return out.select(*order)


def concat_relabel(
    frames: Sequence[tuple[DataFrame, Sequence[Column | str]]],
    name: str = "pos",
    join: str = "outer",
    keys: Sequence[str] | None = None,
    key_name: str = "source",
) -> DataFrame:
    """Append tables and number the result 0..n-1 instead of keeping old labels.

    Each entry is ``(table, order_by)``: rows are numbered table after table,
    each in its own order. Each table's positioned rows are checkpointed by
    :func:`row_position`, so counting them to offset the next table reads
    the checkpoint, not the table's inputs again.
    """
    positioned = []
    offset = 0
    for i, (df, order_by) in enumerate(frames):
        p = row_position(df, order_by, name=name)
        positioned.append(p.withColumn(name, F.col(name) + F.lit(offset)))
        if i < len(frames) - 1:
            offset += p.count()
    out = concat_rows(positioned, join=join, keys=keys, key_name=key_name)
    rest = [c for c in out.columns if c != name]
    return out.select(name, *rest)

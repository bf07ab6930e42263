"""Binning a numeric column and scaling it for data bars.

Bin edges that depend on the data (the column's range) take one aggregate
job first; the edges then enter the plan as literals, so binning itself is a
per-row expression with no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.missing import missing_flag
from tessera.operators.timeseries import expanding_sum


def value_range(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    """Least and greatest present value of ``col`` (NULL and NaN skipped)."""
    v = F.when(missing_flag(df, col), F.lit(None)).otherwise(F.col(col))
    row = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    return row["lo"], row["hi"]


def equal_width_edges(lo: float, hi: float, bins: int) -> list[float]:
    """``bins + 1`` edges splitting [lo, hi] evenly; a zero range is widened
    by 0.1% of the value on each side (0.001 for zero)."""
    if hi == lo:
        pad = abs(lo) * 0.001 if lo != 0 else 0.001
        lo, hi = lo - pad, hi + pad
    edges = [lo + k * (hi - lo) / bins for k in range(bins + 1)]
    edges[-1] = hi
    return edges


def _bin_expr(x: Column, edges: Sequence[float], right: bool, include_lowest: bool) -> Column:
    idx = F.lit(None).cast("int")
    for k in range(len(edges) - 2, -1, -1):
        lo, hi = F.lit(float(edges[k])), F.lit(float(edges[k + 1]))
        if right:
            inside = (x > lo) & (x <= hi)
            if include_lowest and k == 0:
                inside = inside | (x == lo)
        else:
            inside = (x >= lo) & (x < hi)
            if include_lowest and k == len(edges) - 2:
                inside = inside | (x == hi)
        idx = F.when(inside, F.lit(k)).otherwise(idx)
    return idx


def interval_labels(edges: Sequence[float], precision: int = 3, right: bool = True, include_lowest: bool = False) -> list[str]:
    """Each bin between neighbouring ``edges`` as text such as ``'(3.50, 7.20]'``; a bracket marks an end that belongs to it."""
    ends = [f"{e:.{precision}f}" for e in edges]
    return [
        f"{'[' if not right or (include_lowest and k == 0) else '('}{ends[k]}, {ends[k + 1]}{']' if right else ')'}"
        for k in range(len(ends) - 1)
    ]


def cut_edges(
    df: DataFrame,
    col: str,
    edges: Sequence[float],
    labels: Sequence[str] | None = None,
    right: bool = True,
    include_lowest: bool = False,
    name: str = "bin",
    precision: int | None = None,
    duplicates: str = "raise",
    retbins: bool = False,
) -> DataFrame | tuple[DataFrame, list[float]]:
    """Bin ``col`` by the given edges.

    Adds ``name`` (the bin number from 0), ``{name}_left`` and
    ``{name}_right`` (its edges), and with ``labels`` a ``{name}_label``
    column; with ``precision`` the labels are the intervals, written with so
    many decimals (see :func:`interval_labels`). Bins are closed on the right
    (``right=True``) or the left; ``include_lowest`` adds the least edge to the
    first bin of the former. Values outside every bin, NULL and NaN give NULL.

    Equal edges are an error, or count once with ``duplicates='drop'``; if
    only one edge is left, it is both edges of a single bin. With ``retbins``
    the edges that were used are returned too.
    """
    if duplicates not in ("raise", "drop"):
        raise ValueError(f"unknown choice {duplicates!r} for duplicates")
    if duplicates == "drop":
        edges = list(dict.fromkeys(edges))
        edges = edges * 2 if len(edges) == 1 else edges
    elif len(set(edges)) != len(edges):
        raise ValueError("bin edges must differ")
    if list(edges) != sorted(edges):
        raise ValueError("bin edges must increase")
    if labels is None and precision is not None:
        labels = interval_labels(edges, precision, right, include_lowest)
    if labels is not None and len(labels) != len(edges) - 1:
        raise ValueError("one label per bin")
    x = F.when(missing_flag(df, col), F.lit(None)).otherwise(F.col(col))
    b = _bin_expr(x, edges, right, include_lowest and right)
    lefts = F.array(*[F.lit(float(e)) for e in edges[:-1]])
    rights = F.array(*[F.lit(float(e)) for e in edges[1:]])
    out = df.withColumn(name, b).withColumns(
        {f"{name}_left": F.get(lefts, F.col(name)), f"{name}_right": F.get(rights, F.col(name))}
    )
    if labels is not None:
        out = out.withColumn(f"{name}_label", F.get(F.array(*[F.lit(s) for s in labels]), F.col(name)))
    return (out, list(edges)) if retbins else out


def quantile_edges(df: DataFrame, col: str, parts: int) -> list[float]:
    """Exact edges that cut the present values of ``col`` into ``parts`` of about equal size.

    Edge 0 is the least value, edge k the least value that at least k parts of
    the rows don't exceed. Equal values are counted first and the counts added
    up in ranges of values, so no task holds all values and only the edges
    reach the driver. Without present values there are no edges.
    """
    present = df.where(~missing_flag(df, col)).select(F.col(col).alias("value"))
    counts = present.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    # Rough cuts only balance the ranges; the counts decide.
    rough = sorted(set(present.approxQuantile("value", [k / 64 for k in range(1, 64)], 0.01)))
    if not rough:
        return []
    cuts = F.array(*[F.lit(v) for v in rough])
    upto = expanding_sum(counts, "n", ["value"], name="upto", bucket=F.size(F.filter(cuts, lambda c: c < F.col("value"))))
    total = present.count()
    reached = F.expr(f"upto * {parts} DIV {total}"), F.expr(f"(upto - n) * {parts} DIV {total}")
    rows = upto.where((reached[0] > reached[1]) | (F.col("upto") == F.col("n"))).select("value", reached[0].alias("k")).orderBy("value").collect()
    edges = [float(rows[0]["value"])]
    for row in rows:
        edges += [float(row["value"])] * (row["k"] + 1 - len(edges))
    return edges


def cut_quantiles(
    df: DataFrame, col: str, parts: int, name: str = "bin", precision: int | None = None, duplicates: str = "raise"
) -> tuple[DataFrame, list[float]]:
    """Split ``col`` into ``parts`` bins with about equally many rows, closed on the right.

    The least value falls in the first bin. Returns the binned table and the
    edges of :func:`quantile_edges`; the other options are those of :func:`cut_edges`.
    """
    edges = quantile_edges(df, col, parts) or [0.0, 0.0]
    duplicates = "drop" if edges == [0.0, 0.0] else duplicates
    return cut_edges(df, col, edges, include_lowest=True, name=name, precision=precision, duplicates=duplicates, retbins=True)


def cut_equal_width(
    df: DataFrame, col: str, bins: int, name: str = "bin"
) -> tuple[DataFrame, list[float]]:
    """Split the range of ``col`` into ``bins`` equal bins closed on the right.

    The least value falls in the first bin. Returns the binned table and
    the edges. Finding the range is one aggregate job.
    """
    lo, hi = value_range(df, col)
    if lo is None:
        edges = [0.0] * (bins + 1)
        out = df.withColumns(
            {name: F.lit(None).cast("int"), f"{name}_left": F.lit(None).cast("double"),
             f"{name}_right": F.lit(None).cast("double")}
        )
        return out, edges
    edges = equal_width_edges(float(lo), float(hi), bins)
    return cut_edges(df, col, edges, right=True, include_lowest=True, name=name), edges


def bar_scale(
    df: DataFrame,
    col: str,
    name: str = "bar",
    width: float = 100.0,
    vmin: float | None = None,
    vmax: float | None = None,
) -> DataFrame:
    """Scale ``col`` to 0..``width`` between its least and greatest value.

    ``vmin``/``vmax`` fix the bounds instead (values beyond them are
    clipped). NULL when the bounds are equal or the value is missing. The
    data bounds take one aggregate job.
    """
    lo, hi = vmin, vmax
    if lo is None or hi is None:
        dlo, dhi = value_range(df, col)
        lo = dlo if lo is None else lo
        hi = dhi if hi is None else hi
    if lo is None or hi is None or hi == lo:
        return df.withColumn(name, F.lit(None).cast("double"))
    x = F.when(missing_flag(df, col), F.lit(None)).otherwise(F.col(col))
    x = F.least(F.greatest(x, F.lit(float(lo))), F.lit(float(hi)))
    return df.withColumn(name, F.lit(float(width)) * (x - F.lit(float(lo))) / F.lit(float(hi - lo)))

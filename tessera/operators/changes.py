"""What changed between one version of a record and the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def changed_columns(before: str, after: str, cols: Sequence[str]) -> Column:
    """The names of ``cols`` in which two structs differ, in the given order, as an array that may be empty.

    NULL equals NULL and NaN equals NaN, but NULL and NaN differ. Text is compared exactly.
    """
    names = [F.when(~F.col(before)[c].eqNullSafe(F.col(after)[c]), F.lit(c)) for c in cols]
    return F.array_compact(F.array(*names, F.lit(None).cast("string")))


def row_changes(df: DataFrame, by: Sequence[str], order_by: Sequence[str], name: str = "changed") -> DataFrame:
    """Each row of ``df`` that follows another of the same ``by`` key, with that one as struct ``previous``.

    ``name`` lists the other columns that differ from it. The versions of one
    key are compared in one task, so a key must have a bounded number of them.
    """
    compared = [c for c in df.columns if c not in (*by, *order_by)]
    whole = F.struct(*df.columns)
    earlier = df.withColumn("previous", F.lag(whole).over(Window.partitionBy(*by).orderBy(*order_by))).where(F.col("previous").isNotNull())
    return earlier.withColumn("_tessera_now", whole).withColumn(name, changed_columns("previous", "_tessera_now", compared)).drop("_tessera_now")

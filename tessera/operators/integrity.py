"""How well the keys of one table refer to another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def audit_reference(child: DataFrame, key: Column | str, parent: DataFrame, parent_key: Column | str) -> DataFrame:
    """One row on the references from ``child`` to ``parent``: n_rows, n_missing, n_orphans, n_orphan_keys and n_unused.

    Orphans are child rows whose key is present but not in the parent; unused
    are distinct parent keys that no child row names. Each side is first
    reduced to one row per key, with a count, so that a hot key is no load
    for the join; both directions come from that one join. NULL is a missing key.
    """
    named = child.select((F.col(key) if isinstance(key, str) else key).alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    known = parent.select((F.col(parent_key) if isinstance(parent_key, str) else parent_key).alias("key")).where("key IS NOT NULL").distinct()
    both = named.withColumn("named", F.lit(True)).join(known.withColumn("known", F.lit(True)), "key", "full")
    orphan = F.col("key").isNotNull() & F.col("known").isNull()
    rows = lambda chosen: F.coalesce(F.sum(F.when(chosen, F.col("n"))), F.lit(0))
    return both.agg(
        rows(F.lit(True)).alias("n_rows"),
        rows(F.col("key").isNull()).alias("n_missing"),
        rows(orphan).alias("n_orphans"),
        F.count_if(orphan).alias("n_orphan_keys"),
        F.count_if(F.col("named").isNull()).alias("n_unused"),
    )

"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two columns of one type), the component being its least node.

    Each round is distributed union-find: first every node's larger neighbours,
    then its smaller ones, are linked to the least node known to it, until the
    links form stars. Minima are taken by pre-aggregated groups, so a node with
    very many links is no task of its own.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high <> low").distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(links.select("low", "low").distinct())
        before = state
        both = links.union(links.select("low", "high")).toDF("node", "next")
        least = both.groupBy("node").agg(F.least("node", F.min("next")).alias("least"))
        large = both.where("next > node").join(least, "node").select(F.col("next").alias("high"), F.col("least").alias("low")).distinct()
        low = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(low, "high").select(F.explode(F.array(F.struct("high", "least"), F.struct(F.col("low").alias("high"), "least"))).alias("x"))
        links = stored(small.select(F.col("x.high"), F.col("x.least").alias("low")).where("high <> low").distinct(), "links")

"""Which items occur together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items of a basket that are paired in one row.
_BLOCK = 256


def pair_counts(df: DataFrame, basket: str, item: str) -> tuple[DataFrame, DataFrame]:
    """How many baskets hold each pair of items, and each item.

    Returns (item_a, item_b, n_together), with item_a < item_b, and (item, n).
    An item counts once per basket; rows without basket or item don't count.
    Baskets with the same items are counted together before they are paired,
    and a very large one is cut into blocks whose pairs are made in many tasks.
    """
    held = df.where(F.col(basket).isNotNull() & F.col(item).isNotNull()).select(F.col(basket).alias("basket"), F.col(item).alias("item"))
    baskets = held.groupBy("basket").agg(F.sort_array(F.collect_set("item")).alias("items")).groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    singles = baskets.select(F.explode("items").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("n"))

    small = baskets.where(F.size("items") <= _BLOCK).select("items", F.lit(None).cast(baskets.schema["items"].dataType).alias("others"), "n")
    blocks = f"transform(sequence(1, size(items), {_BLOCK}), i -> slice(items, i, {_BLOCK}))"
    large = (
        baskets.where(F.size("items") > _BLOCK).select(F.expr(blocks).alias("blocks"), "n").select(F.posexplode("blocks").alias("at", "items"), "blocks", "n")
        .select("items", F.posexplode("blocks").alias("other_at", "others"), "at", "n").where("other_at >= at")
        .select("items", F.when(F.col("other_at") > F.col("at"), F.col("others")).alias("others"), "n").repartition("items", "others")
    )
    each = small.unionByName(large).select(F.posexplode("items").alias("at", "item_a"), "items", "others", "n")
    rest = F.coalesce("others", F.expr("slice(items, at + 2, size(items))"))
    pairs = each.select("item_a", F.explode(rest).alias("item_b"), "n").groupBy("item_a", "item_b").agg(F.sum("n").alias("n_together"))
    return pairs, singles

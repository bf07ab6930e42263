"""What the menu sells: price bands and dishes ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.binning import cut_quantiles
from tessera.operators.pairs import pair_counts
from tessera.plans.common import distinct_lines, table

#: Price bands aimed at; equal edges make fewer.
BANDS = 20


def price_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines in price bands of about equal size, and what each band sells."""
    lines = distinct_lines(table(spark, data_dir, "bill_lines").select("bill_id", "line_no", "qty", "unit_price"))
    priced = lines.where("qty IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)")
    binned, _ = cut_quantiles(priced, "unit_price", BANDS, name="band", precision=2, duplicates="drop")
    return binned.groupBy("band", F.col("band_left").alias("left_edge"), F.col("band_right").alias("right_edge"), F.col("band_label").alias("label")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("qty").alias("qty"), F.sum(F.col("qty") * F.col("unit_price")).alias("revenue")
    )


PRICE_BAND_SALES_SQL = f"""
WITH l AS (SELECT DISTINCT ON (bill_id, line_no) * FROM bill_lines),
p AS (SELECT qty, unit_price FROM l WHERE qty IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)),
c AS (SELECT unit_price AS price, sum(count(*)) OVER (ORDER BY unit_price) AS upto, sum(count(*)) OVER () AS n FROM p GROUP BY 1),
e AS (SELECT min(price) AS edge FROM c UNION SELECT min(price) FROM c, range(1, {BANDS + 1}) AS r(k) WHERE upto * {BANDS} >= k * n GROUP BY k),
b AS (SELECT CAST(row_number() OVER (ORDER BY edge) - 2 AS INTEGER) AS band, lag(edge) OVER (ORDER BY edge) AS lo, edge AS hi, count(*) OVER () AS edges FROM e),
bands AS (SELECT band, lo, hi FROM b WHERE lo IS NOT NULL UNION ALL SELECT 0, hi, hi FROM b WHERE edges = 1)
SELECT band, lo AS left_edge, hi AS right_edge, printf('%s%.2f, %.2f]', CASE WHEN band = 0 THEN '[' ELSE '(' END, lo, hi) AS label,
       count(*) AS n_lines, CAST(sum(qty) AS BIGINT) AS qty, sum(qty * unit_price) AS revenue
FROM p JOIN bands ON unit_price <= hi AND (unit_price > lo OR band = 0 AND unit_price = lo)
GROUP BY band, lo, hi
"""


def dish_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often than chance two dishes are ordered together (lift)."""
    ordered = table(spark, data_dir, "bill_lines").where("qty > 0 AND dish_id IS NOT NULL").select("bill_id", "dish_id")
    pairs, dishes = pair_counts(ordered, "bill_id", "dish_id")
    n = ordered.select("bill_id").distinct().count()
    counted = pairs.toDF("dish_a", "dish_b", "n_together").join(dishes.toDF("dish_a", "n_a"), "dish_a").join(dishes.toDF("dish_b", "n_b"), "dish_b")
    lift = F.col("n_together").cast("double") * n / (F.col("n_a").cast("double") * F.col("n_b"))
    return counted.select("dish_a", "dish_b", "n_together", "n_a", "n_b", lift.alias("lift"))


DISH_PAIR_AFFINITY_SQL = """
WITH o AS (SELECT DISTINCT bill_id, dish_id FROM bill_lines WHERE qty > 0 AND dish_id IS NOT NULL),
s AS (SELECT dish_id, count(*) AS n FROM o GROUP BY 1),
p AS (SELECT a.dish_id AS dish_a, b.dish_id AS dish_b, count(*) AS n_together FROM o a JOIN o b ON a.bill_id = b.bill_id AND a.dish_id < b.dish_id GROUP BY ALL)
SELECT dish_a, dish_b, n_together, a.n AS n_a, b.n AS n_b,
       CAST(n_together AS DOUBLE) * (SELECT count(DISTINCT bill_id) FROM o) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM p JOIN s a ON a.dish_id = dish_a JOIN s b ON b.dish_id = dish_b
"""

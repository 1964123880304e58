"""SKUs bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bought_together(lines: DataFrame) -> DataFrame:
    """Per pair of SKUs that share an order of ``lines(order_id, sku_id)``: how many orders hold both, and the lift.

    An order is the set of its SKUs. The lift is the number of shared orders over the number
    expected if SKUs were bought independently. Pairs are counted map-side before the shuffle.
    """
    baskets = lines.select("order_id", "sku_id").distinct()
    per_sku = baskets.groupBy("sku_id").agg(F.count("*").alias("orders"))
    a = baskets.select("order_id", F.col("sku_id").alias("sku_a"))
    b = baskets.select("order_id", F.col("sku_id").alias("sku_b"))
    pairs = a.join(b, "order_id").where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count("*").alias("pair_orders"))
    every = lines.select(F.count_distinct("order_id")).scalar()
    return pairs.join(per_sku.select(F.col("sku_id").alias("sku_a"), F.col("orders").alias("a_orders")), "sku_a").join(
        per_sku.select(F.col("sku_id").alias("sku_b"), F.col("orders").alias("b_orders")), "sku_b").select(
        "sku_a", "sku_b", "pair_orders", "a_orders", "b_orders",
        ((F.col("pair_orders").cast("double") * every) / (F.col("a_orders").cast("double") * F.col("b_orders"))).alias("lift"))

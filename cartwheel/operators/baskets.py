"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import ratio


def baskets(gapped: DataFrame) -> DataFrame:
    """Distinct products bought per built session: ``session_id``, ``product_id``."""
    return gapped.where(F.col("is_purchase") == 1).select("session_id", "product_id").distinct()


def bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, with their lift over chance.

    ``items`` comes from ``baskets``.  Baskets of one product take part in the
    counts but not in the join that makes the pairs.
    """
    total = items.agg(F.count_distinct("session_id")).scalar()
    sold = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    several = items.groupBy("session_id").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    shared = items.join(several, "session_id", "left_semi")
    left = shared.withColumnRenamed("product_id", "product_a")
    right = shared.withColumnRenamed("product_id", "product_b")
    pairs = (left.join(right, "session_id").where("product_a < product_b")
                 .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_both")))
    for side in ("a", "b"):
        pairs = pairs.join(sold.select(F.col("product_id").alias(f"product_{side}"),
                                       F.col("_n").alias(f"baskets_{side}")), f"product_{side}")
    lift = ratio(F.col("baskets_both") * total, F.col("baskets_a") * F.col("baskets_b"))
    return pairs.select("product_a", "product_b", "baskets_both", "baskets_a", "baskets_b", lift.alias("lift"))

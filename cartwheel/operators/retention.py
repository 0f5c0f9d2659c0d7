"""Lists and tables for winning customers back: abandoned carts, repeat purchases, retention offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import columns as C

#: Segments that retention offers go to.
RETENTION_SEGMENTS = ["At Risk", "Needs Attention"]


def abandoned_carts(facts: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Products a user put in the cart and didn't buy at that time or later.

    The price is that of the latest cart event (the lowest of several at that
    time); ``cart_additions`` counts the cart events since the last purchase.
    """
    key = ["user_id", "product_id"]
    cart, bought = F.col("is_cart_add") == 1, F.col("is_purchase") == 1
    used = facts.where(F.col("user_id").isNotNull() & (cart | bought))
    # The greatest (time, negative price) is the latest time with its lowest price; NULL prices come last.
    latest = used.groupBy(*key).agg(
        F.max(F.when(cart, F.struct("event_time", (-F.col("price")).alias("_price")))).alias("_cart"),
        F.max(F.when(bought, F.col("event_time"))).alias("_bought"))
    left = latest.where(F.col("_cart").isNotNull()
                        & (F.col("_bought").isNull() | (F.col("_bought") < F.col("_cart.event_time"))))
    since = (used.where(cart).select(*key, "event_time").join(left, key)
                 .where(F.col("_bought").isNull() | (F.col("event_time") > F.col("_bought")))
                 .groupBy(*key).agg(F.first("_cart").alias("_cart"), F.count(F.lit(1)).alias("cart_additions")))
    end = facts.agg(F.max("event_date")).scalar()
    return (since.join(products.select("product_id", F.col("category_lvl_1").alias("product_category_lvl_1")),
                       "product_id", "left")
                 .join(customers.select("user_id", "rfm_segment_inclusive"), "user_id", "left")
                 .select("user_id", "product_id", F.col("_cart.event_time").alias("last_cart_time"),
                         (-F.col("_cart._price")).alias("price"), "cart_additions",
                         F.datediff(end, C.utc_date("_cart.event_time")).cast("long").alias("days_since_cart"),
                         "product_category_lvl_1", "rfm_segment_inclusive"))


def repeat_purchase_cohorts(facts: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: who bought again, how often and for how much.

    Every cohort has a row for each month up to the latest event, also months
    in which nobody bought.
    """
    month = F.trunc("event_date", "month").alias("month")
    monthly = (facts.where((F.col("is_purchase") == 1) & F.col("user_id").isNotNull())
                    .groupBy("user_id", month)
                    .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("revenue").cast(C.MONEY)).alias("_revenue")))
    first = monthly.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("long").alias("months_since")
    bought = (monthly.join(first, "user_id").groupBy("cohort_month", since)
                     .agg(F.count(F.lit(1)).alias("buyers"), F.sum("_n").alias("purchases"),
                          F.sum("_revenue").cast("double").alias("revenue")))
    last = F.trunc(facts.agg(F.max("event_date")).scalar(), "month")
    grid = (first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
                 .withColumn("months_since", F.explode(F.sequence(
                     F.lit(0).cast("long"), F.months_between(last, "cohort_month").cast("long")))))
    none = F.lit(0).cast("long")
    return grid.join(bought, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_users", F.coalesce("buyers", none).alias("buyers"),
        F.coalesce("purchases", none).alias("purchases"), "revenue",
        C.rate(F.coalesce("buyers", none), "cohort_users").alias("buyer_rate"))


def retention_targets(facts: DataFrame, products: DataFrame, profiles: DataFrame, scores: DataFrame,
                      segments: list[str] = RETENTION_SEGMENTS) -> DataFrame:
    """Customers of the given segments with their value and the category they spent most on.

    Equal sums go to the smaller name; a category without any price comes last.
    """
    targets = scores.where(F.col("user_id").isNotNull() & F.col("rfm_segment").isin(segments)).select(
        "user_id", "rfm_segment")
    spent = (facts.where(F.col("is_purchase") == 1).groupBy("user_id", "product_id")
                  .agg(F.sum(C.cents("revenue")).alias("_cents"))
                  .join(targets, "user_id", "left_semi")
                  .join(products.select("product_id", F.col("category_lvl_1").alias("top_category")), "product_id")
                  .where(F.col("top_category").isNotNull())
                  .groupBy("user_id", "top_category").agg(F.sum("_cents").alias("_cents")))
    best = Window.partitionBy("user_id").orderBy(F.col("_cents").desc_nulls_last(), "top_category")
    top = spent.withColumn("_rank", F.row_number().over(best)).where("_rank = 1").select(
        "user_id", "top_category", (F.col("_cents") / 100.0).alias("top_category_revenue"))
    value = profiles.select("user_id", "activity_status", "total_revenue", "avg_order_value",
                            "days_since_last_purchase")
    return targets.join(value, "user_id").join(top, "user_id", "left").select(
        "user_id", "rfm_segment", "activity_status", "total_revenue", "avg_order_value",
        "days_since_last_purchase", "top_category", "top_category_revenue")

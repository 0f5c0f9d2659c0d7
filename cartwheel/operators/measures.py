"""Named measures: aggregate columns over the facts, sessions, users and RFM.

Each ``*_measures(df, by)`` runs one ``groupBy(*by).agg(...)`` (with
``by=[]`` a single global row).  Ratios are unrounded and computed after
aggregation; a zero denominator gives NULL.  Money sums and means are exact
(see ``functions.columns``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import count_if, money_sum, ratio


def money_avg(c: str) -> Column:
    """Exact mean of a money column over its non-NULL values."""
    return ratio(money_sum(c), F.count(c))


def _grouped(df: DataFrame, by: list[str]):
    return df.groupBy(*by) if by else df


SESSION_MEASURES = ["sessions", "total_events", "sessions_reached_view", "sessions_reached_cart",
                    "sessions_reached_purchase", "conversion_rate", "revenue_per_session",
                    "view_to_cart_rate", "cart_to_purchase_rate",
                    "avg_revenue_per_purchasing_session", "bounce_rate"]


def session_measures(sessions: DataFrame, by: list[str]) -> DataFrame:
    """The eleven session measures per group."""
    agg = _grouped(sessions, by).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("event_count").alias("total_events"),
        F.sum("reached_view").alias("sessions_reached_view"),
        F.sum("reached_cart").alias("sessions_reached_cart"),
        F.sum("reached_purchase").alias("sessions_reached_purchase"),
        count_if(F.col("purchase_count") > 0).alias("_converting"),
        money_sum("total_revenue").alias("_revenue"),
        count_if(F.col("event_count") == 1).alias("_bounces"),
    )
    return agg.select(
        *by,
        F.col("sessions").cast("long"), F.col("total_events").cast("long"),
        F.col("sessions_reached_view").cast("long"), F.col("sessions_reached_cart").cast("long"),
        F.col("sessions_reached_purchase").cast("long"),
        ratio("_converting", "sessions").alias("conversion_rate"),
        ratio("_revenue", "sessions").alias("revenue_per_session"),
        ratio("sessions_reached_cart", "sessions_reached_view").alias("view_to_cart_rate"),
        ratio("sessions_reached_purchase", "sessions_reached_cart").alias("cart_to_purchase_rate"),
        ratio("_revenue", "_converting").alias("avg_revenue_per_purchasing_session"),
        ratio("_bounces", "sessions").alias("bounce_rate"),
    )


EVENT_MEASURES = ["events", "sum_revenue", "avg_revenue_per_event", "avg_price", "purchase_count",
                  "cart_add_count", "view_count", "unique_users", "unique_products",
                  "unique_sessions", "purchase_rate", "cart_add_rate", "avg_events_per_session"]


def event_measures(events: DataFrame, by: list[str]) -> DataFrame:
    """The thirteen event measures per group (distinct counts are exact)."""
    agg = _grouped(events, by).agg(
        F.count(F.lit(1)).alias("events"),
        money_sum("revenue").alias("sum_revenue"),
        money_avg("revenue").alias("avg_revenue_per_event"),
        money_avg("price").alias("avg_price"),
        F.sum("is_purchase").alias("purchase_count"),
        F.sum("is_cart_add").alias("cart_add_count"),
        F.sum("is_view").alias("view_count"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("product_id").alias("unique_products"),
        F.count_distinct("user_session").alias("unique_sessions"),
    )
    return agg.select(
        *by, F.col("events").cast("long"), "sum_revenue", "avg_revenue_per_event", "avg_price",
        F.col("purchase_count").cast("long"), F.col("cart_add_count").cast("long"),
        F.col("view_count").cast("long"), F.col("unique_users").cast("long"),
        F.col("unique_products").cast("long"), F.col("unique_sessions").cast("long"),
        ratio("purchase_count", "events").alias("purchase_rate"),
        ratio("cart_add_count", "events").alias("cart_add_rate"),
        ratio("view_count", "unique_sessions").alias("avg_events_per_session"),
    )


CUSTOMER_MEASURES = ["users", "total_sessions", "total_events", "sum_revenue",
                     "avg_revenue_per_user", "total_purchases", "avg_purchase_count",
                     "avg_session_count", "avg_ltv", "avg_aov", "churned_user_count",
                     "churn_rate", "avg_days_since_last_purchase", "avg_customer_lifespan",
                     "purchaser_count", "purchaser_rate"]


def customer_measures(users: DataFrame, by: list[str]) -> DataFrame:
    """The sixteen customer measures per group."""
    agg = _grouped(users, by).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("session_count").alias("total_sessions"),
        F.sum("event_count").alias("total_events"),
        money_sum("total_revenue").alias("sum_revenue"),
        money_avg("total_revenue").alias("avg_revenue_per_user"),
        F.sum("purchase_count").alias("total_purchases"),
        F.avg("purchase_count").alias("avg_purchase_count"),
        F.avg("session_count").alias("avg_session_count"),
        money_avg("customer_ltv").alias("avg_ltv"),
        money_avg("avg_order_value").alias("avg_aov"),
        count_if(F.col("is_churned") == 1).alias("churned_user_count"),
        F.avg("days_since_last_purchase").alias("avg_days_since_last_purchase"),
        F.avg("customer_lifespan_days").alias("avg_customer_lifespan"),
        count_if(F.col("purchase_count") > 0).alias("purchaser_count"),
    )
    return agg.select(
        *by, F.col("users").cast("long"), F.col("total_sessions").cast("long"),
        F.col("total_events").cast("long"), "sum_revenue", "avg_revenue_per_user",
        F.col("total_purchases").cast("long"), "avg_purchase_count", "avg_session_count",
        "avg_ltv", "avg_aov", "churned_user_count",
        ratio("churned_user_count", "users").alias("churn_rate"),
        "avg_days_since_last_purchase", "avg_customer_lifespan", "purchaser_count",
        ratio("purchaser_count", "users").alias("purchaser_rate"),
    )


def rfm_measures(rfm: DataFrame, by: list[str]) -> DataFrame:
    """Scored users and mean scores per group."""
    return _grouped(rfm, by).agg(
        F.count(F.lit(1)).cast("long").alias("users"),
        F.avg("recency_score").alias("avg_recency_score"),
        F.avg("frequency_score").alias("avg_frequency_score"),
        F.avg("monetary_score").alias("avg_monetary_score"),
        F.avg("rfm_score").alias("avg_rfm_score"),
    )


def product_measures(products: DataFrame, by: list[str]) -> DataFrame:
    """Products, their distinct brands and their distinct level-1 categories per group."""
    return _grouped(products, by).agg(
        F.count(F.lit(1)).cast("long").alias("products"),
        F.count_distinct("brand").cast("long").alias("unique_brands"),
        F.count_distinct("category_lvl_1").cast("long").alias("unique_categories"),
    )


def history_measures(history: DataFrame, by: list[str]) -> DataFrame:
    """Version rows (not users) per group, plus distinct users and open versions."""
    return _grouped(history, by).agg(
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.count_distinct("user_id").cast("long").alias("users"),
        count_if(F.col("valid_to").isNull()).alias("still_open"),
    )


def measures_once_per_key(wide: DataFrame, by: list[str], key: str,
                          aggs: list[Column]) -> DataFrame:
    """Aggregate per-key measures from a fanned-out table, counting each key once per group.

    ``wide`` repeats a key's attributes on many rows (a user's on each of
    their sessions); the rows are first reduced to one per (group, key) --
    a partially aggregated distinct -- and then aggregated.
    """
    once = wide.where(F.col(key).isNotNull()).dropDuplicates([*by, key])
    return _grouped(once, by).agg(*aggs)

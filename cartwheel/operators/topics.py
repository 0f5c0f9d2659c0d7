"""Wide reporting tables: a base table plus its fixed tree of left joins.

Customers = profiles + RFM (one to one); sessions = sessions + customer
labels (many to one); events = facts + product attributes + customer labels.
Joined columns that would clash take a ``user_`` or ``product_`` prefix.
Only the columns the reports use are carried, so the joins shuffle narrow
rows; adaptive execution broadcasts a side when its measured size is small
and splits skewed join partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import columns as C
from cartwheel.operators import events

CUSTOMER_COLUMNS = [
    "user_id", "activity_status", "purchase_count", "total_revenue", "avg_order_value",
    "is_churned", "session_count", "lifecycle_stage", "order_value_bin", "revenue_bin",
    "rfm_segment_inclusive", "recency_score", "frequency_score", "monetary_score", "rfm_score",
]
SESSION_WIDE_COLUMNS = [
    "session_id", "user_id", "session_start_date", "event_count", "purchase_count",
    "total_revenue", "session_length", "funnel_stage", "user_activity_status",
    "user_lifecycle_stage", "user_is_churned", "user_data_quality_flag",
    "rfm_segment_inclusive", "rfm_score",
]
EVENT_WIDE_COLUMNS = [
    "event_id", "event_date", "event_type", "user_id", "user_session", "price", "revenue",
    "is_purchase", "is_cart_add", "is_view", "product_id", "product_brand",
    "product_category_lvl_1", "user_activity_status", "rfm_segment_inclusive",
]

NO_RFM_SCORE = "No RFM Score"


def customers_wide(profiles: DataFrame, rfm: DataFrame) -> DataFrame:
    """Profiles with RFM scores, lifecycle stage, value bins and inclusive segment."""
    scores = rfm.select("user_id", "recency_score", "frequency_score", "monetary_score",
                        "rfm_score", "rfm_segment")
    wide = profiles.join(scores, "user_id", "left")
    return wide.select(
        "user_id", "activity_status", "purchase_count", "total_revenue", "avg_order_value",
        "is_churned", "session_count",
        C.lifecycle_stage("purchase_count").alias("lifecycle_stage"),
        C.order_value_bin("avg_order_value").alias("order_value_bin"),
        C.revenue_bin("total_revenue").alias("revenue_bin"),
        F.coalesce(F.col("rfm_segment"), F.lit(NO_RFM_SCORE)).alias("rfm_segment_inclusive"),
        "recency_score", "frequency_score", "monetary_score", "rfm_score",
        "data_quality_flag",
    )


def sessions_wide(sessions: DataFrame, customers: DataFrame) -> DataFrame:
    """Sessions with their owner's labels and RFM segment (NULL without an owner)."""
    owner = customers.select(
        "user_id",
        F.col("activity_status").alias("user_activity_status"),
        F.col("lifecycle_stage").alias("user_lifecycle_stage"),
        F.col("is_churned").alias("user_is_churned"),
        F.col("data_quality_flag").alias("user_data_quality_flag"),
        "rfm_segment_inclusive", "rfm_score")
    keep = [c for c in sessions.columns if c not in ("user_id",)]
    return sessions.select("user_id", *keep).join(owner, "user_id", "left")


def events_wide(facts: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Facts with the product's modal brand and level-1 category and the user's segment.

    The joins move only what an event was logged with; its id, date, flags and
    revenue would more than double the rows and are made again behind them.
    Users come first: the events of a session, stored together, stay so on the way.
    """
    prod, owner = _labels(products, customers)
    labelled = (facts.select(*events.EVENT_KEY, "price").join(owner, "user_id", "left")
                     .join(prod, "product_id", "left"))
    return events.event_keys(events.flag_events(labelled)).withColumn(
        "event_date", C.utc_date("event_time")).select(*EVENT_WIDE_COLUMNS)


def _labels(products: DataFrame, customers: DataFrame):
    prod = products.select("product_id", F.col("brand").alias("product_brand"),
                           F.col("category_lvl_1").alias("product_category_lvl_1"))
    owner = customers.select("user_id", F.col("activity_status").alias("user_activity_status"),
                             "rfm_segment_inclusive")
    return prod, owner


def _event_totals() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("events"),
        F.sum("is_purchase").alias("purchases"),
        F.sum("is_cart_add").alias("carts"),
        F.sum("is_view").alias("views"),
        F.sum(C.cents("revenue")).alias("revenue_cents"),
        F.count("revenue").alias("revenue_n"),
        F.sum(C.cents("price")).alias("price_cents"),
        F.count("price").alias("price_n"),
    ]


def product_user_totals(facts: DataFrame) -> DataFrame:
    """Facts summed per (product, user): counts, type counts and money in cents.

    A partial (map-side) aggregation: a user's repeated views of a product
    collapse before any shuffle, and a hot product or user is combined in
    every task before it meets in one.
    """
    return facts.groupBy("product_id", "user_id").agg(*_event_totals())


def product_user_wide(facts: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """``product_user_totals`` with the product's modal brand and level-1 category
    and the user's status and inclusive segment.

    Aggregating before joining means the joins move one row per (product,
    user) instead of one per event; reports sum the totals.
    """
    prod, owner = _labels(products, customers)
    return (product_user_totals(facts).join(prod, "product_id", "left")
                                      .join(owner, "user_id", "left"))


def visits_wide(facts: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Facts summed per (product, user, raw session) with the labels of ``product_user_wide``.

    For counts of sessions: ``user_session`` is the MD5 of the id, which takes half the room.
    """
    prod, owner = _labels(products, customers)
    base = facts.select("product_id", "user_id", F.unhex(F.md5("user_session")).alias("user_session"),
                        "is_purchase", "is_cart_add", "is_view", "revenue", "price")
    labelled = base.join(prod, "product_id", "left").join(owner, "user_id", "left")
    # the last join has brought each user's rows together
    return labelled.groupBy("product_id", "user_id", "user_session", *prod.columns[1:], *owner.columns[1:]).agg(
        *_event_totals())


def product_session_wide(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Views per (product, raw session) with the product's brand and category."""
    prod = products.select("product_id", F.col("brand").alias("product_brand"),
                           F.col("category_lvl_1").alias("product_category_lvl_1"))
    per_session = facts.groupBy("product_id", "user_session").agg(F.sum("is_view").alias("views"))
    return per_session.join(prod, "product_id", "left")


def user_session_totals(sessions: DataFrame) -> DataFrame:
    """Sessions summed per owner: counts, converting sessions and funnel reach."""
    return sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.when(F.col("purchase_count") > 0, 1).otherwise(0)).alias("converting"),
        F.sum("reached_view").alias("reached_view"),
        F.sum("reached_cart").alias("reached_cart"),
        F.sum("reached_purchase").alias("reached_purchase"),
    )


def user_session_wide(sessions: DataFrame, customers: DataFrame) -> DataFrame:
    """``user_session_totals`` with the owner's lifecycle stage and inclusive segment.

    One row per owner instead of one per session goes through the join.
    """
    owner = customers.select("user_id", F.col("lifecycle_stage").alias("user_lifecycle_stage"),
                             "rfm_segment_inclusive")
    return user_session_totals(sessions).join(owner, "user_id", "left")

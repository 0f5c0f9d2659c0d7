"""Customer profiles: one row per user.

Activity and purchase figures come from one partially aggregated pass over
the facts; session counts from the sessions, aggregated per owner before the
join.  Recency is measured against the dataset's latest event date, a
scalar subquery that Spark evaluates once and inlines as a literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import columns as C

PROFILE_COLUMNS = [
    "user_id", "first_event_time", "first_event_date", "last_event_time", "last_event_date",
    "session_count", "event_count", "total_revenue", "purchase_count", "first_purchase_date",
    "last_purchase_date", "avg_order_value", "customer_lifespan_days",
    "days_since_last_activity", "days_since_last_purchase", "customer_ltv", "activity_status",
    "is_churned", "has_purchase_history", "data_quality_flag",
]


def user_activity(facts: DataFrame, by: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Per user (NULL is one group): activity span, events and purchase figures."""
    purchase = F.col("is_purchase") == 1
    return facts.groupBy(*by).agg(
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"),
        F.count(F.lit(1)).alias("event_count"),
        C.count_if(purchase).alias("purchase_count"),
        F.sum(F.when(purchase, C.cents("revenue"))).alias("_revenue_cents"),
        F.count(F.when(purchase, F.col("revenue"))).alias("_priced_purchases"),
        F.min(F.when(purchase, F.col("event_date"))).alias("first_purchase_date"),
        F.max(F.when(purchase, F.col("event_date"))).alias("last_purchase_date"),
    )


def daily_activity(facts: DataFrame) -> DataFrame:
    """``user_activity`` per day and user: sums that ``merged_activity`` can add up."""
    return user_activity(facts, ("event_date", "user_id"))


def merged_activity(daily: DataFrame) -> DataFrame:
    """``user_activity`` from the daily sums, without the events."""
    earliest = ["first_event_time", "first_event_date", "first_purchase_date"]
    latest = ["last_event_time", "last_event_date", "last_purchase_date"]
    summed = ["event_count", "purchase_count", "_revenue_cents", "_priced_purchases"]
    return daily.groupBy("user_id").agg(*[F.min(c).alias(c) for c in earliest], *[F.max(c).alias(c) for c in latest],
                                        *[F.sum(c).alias(c) for c in summed])


def sessions_per_user(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("session_count"))


def user_profiles(facts: DataFrame, sessions: DataFrame, churn_days: int = 60,
                  at_risk_days: int = 45, declining_days: int = 30,
                  outlier_ratio: int = 200) -> DataFrame:
    """One profile per user with recency, lifetime value and status labels."""
    return profiles_of_activity(user_activity(facts), facts.agg(F.max("event_date")).scalar(), sessions,
                                churn_days, at_risk_days, declining_days, outlier_ratio)


def profiles_of_activity(activity: DataFrame, end: Column, sessions: DataFrame, churn_days: int = 60,
                         at_risk_days: int = 45, declining_days: int = 30, outlier_ratio: int = 200) -> DataFrame:
    """Profiles from ``user_activity``; ``end`` is the latest day of any user."""
    owned = sessions_per_user(sessions.where(F.col("user_id").isNotNull()))
    p = activity.join(owned, "user_id", "left")
    buyer = F.col("purchase_count") > 0
    revenue = F.when(buyer, F.col("_revenue_cents") / 100.0)
    aov = F.when(buyer, C.round_div("_revenue_cents", "_priced_purchases") / 100.0)
    p = p.withColumns({
        "session_count": F.coalesce(F.col("session_count"), F.lit(0)).cast("long"),
        "total_revenue": revenue,
        "avg_order_value": aov,
        "customer_lifespan_days": F.when(
            buyer, F.greatest(F.datediff("last_purchase_date", "first_purchase_date"), F.lit(1))
        ).cast("long"),
        "days_since_last_activity": F.datediff(end, F.col("last_event_date")).cast("long"),
        "days_since_last_purchase": F.datediff(end, F.col("last_purchase_date")).cast("long"),
    })
    status = C.activity_status("purchase_count", "days_since_last_purchase",
                               "days_since_last_activity", churn_days, at_risk_days,
                               declining_days)
    p = p.withColumns({
        "customer_ltv": F.col("total_revenue"),
        "activity_status": status,
        "is_churned": F.when(status == "churned", 1).otherwise(0).cast("long"),
        "has_purchase_history": buyer,
        "data_quality_flag": C.user_quality_flag("session_count", "event_count", outlier_ratio),
    })
    return p.select(*PROFILE_COLUMNS)

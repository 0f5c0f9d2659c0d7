"""Users who share sessions: who owns a shared session, and which accounts belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import columns as C
from cartwheel.operators.graph import components


def session_users(gapped: DataFrame) -> DataFrame:
    """Events per (built session, user), leaving out events without a user."""
    return (gapped.where(F.col("user_id").isNotNull()).groupBy("session_id", "user_id")
                  .agg(F.count(F.lit(1)).alias("events")))


def session_owner_mismatch(pairs: DataFrame) -> DataFrame:
    """One row per session with several users and per user who doesn't own it.

    ``pairs`` comes from ``session_users``.  The owner is the greatest user id
    as text, as in the session table, so sessions owned elsewhere are counted
    from the same rows.
    """
    owners = pairs.groupBy("session_id").agg(
        F.max(F.struct("user_id", "events")).alias("_owner"), F.count(F.lit(1)).alias("_users"))
    owned = owners.groupBy(F.col("_owner.user_id").alias("other_user_id")).agg(
        F.count(F.lit(1)).alias("other_session_count"))
    others = (pairs.join(owners.where(F.col("_users") > 1), "session_id")
                   .where(F.col("user_id") != F.col("_owner.user_id"))
                   .select("session_id", F.col("_owner.user_id").alias("owner_user_id"),
                           F.col("user_id").alias("other_user_id"), F.col("_owner.events").alias("owner_events"),
                           F.col("events").alias("other_events")))
    return others.join(owned, "other_user_id", "left").select(
        "session_id", "owner_user_id", "other_user_id", "owner_events", "other_events",
        F.coalesce("other_session_count", F.lit(0)).cast("long").alias("other_session_count"),
        F.col("other_session_count").isNull().alias("left_without_sessions"))


def linked_users(facts: DataFrame) -> DataFrame:
    """Every user with the group of accounts that share raw sessions, directly or through others.

    Each user of a session is linked to its smallest user only, which keeps the
    groups and makes as many links as there are (session, user) pairs.
    """
    known = facts.where(F.col("user_id").isNotNull())
    pairs = known.select("user_session", "user_id").distinct()
    hubs = pairs.groupBy("user_session").agg(F.min("user_id").alias("b"), F.max("user_id").alias("_last"))
    hubs = hubs.where(F.col("b") != F.col("_last")).drop("_last")
    links = pairs.join(hubs, "user_session").select(F.col("user_id").alias("a"), "b")
    totals = known.groupBy("user_id").agg(F.sum("is_purchase").alias("_purchases"),
                                          F.sum(F.col("revenue").cast(C.MONEY)).alias("_revenue"))
    users = totals.join(components(links).withColumnRenamed("node", "user_id"), "user_id", "left").select(
        "user_id", F.coalesce("component", "user_id").alias("group_id"), "_purchases", "_revenue")
    groups = users.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_users"), F.sum("_purchases").alias("group_purchase_count"),
        F.sum("_revenue").cast("double").alias("group_revenue"))
    return users.join(groups, "group_id").select(
        "user_id", "group_id", "group_users", "group_purchase_count", "group_revenue")

"""Approximate answers with stated error bounds, cheaper than exact ones.

* Daily distinct users: HyperLogLog++ sketches (``approx_count_distinct``)
  merge map-side, so no per-user shuffle is needed.  Days whose estimate is
  small are recounted exactly -- only their (few) rows are shuffled -- so
  small days are exact and large days stay within the sketch's error.
* Session-length quantiles: ``percentile_approx`` keeps a mergeable
  summary per partition; its rank error is at most n / accuracy.
* Heavy products: counts per product are partially aggregated map-side (the
  hottest product never meets in one task) and filtered at a share
  threshold, so every product at or above it is reported with its count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_daily_unique_users(facts: DataFrame, rsd: float = 0.01,
                              exact_below: int = 200) -> DataFrame:
    """Per event_date: facts and an estimate of distinct non-NULL users.

    With ``rsd`` = 0.01 the estimate's relative standard error is 1%, so 5%
    is five standard errors.  Days estimated under ``exact_below`` users are
    counted exactly.
    """
    est = facts.groupBy("event_date").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.approx_count_distinct("user_id", rsd).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select("event_date")
    exact = (facts.join(small, "event_date", "left_semi")
                  .where(F.col("user_id").isNotNull())
                  .select("event_date", "user_id").distinct()
                  .groupBy("event_date").agg(F.count(F.lit(1)).alias("_exact")))
    out = est.join(exact, "event_date", "left")
    value = F.when(F.col("_est") < exact_below, F.coalesce(F.col("_exact"), F.lit(0))) \
             .otherwise(F.col("_est"))
    return out.select("event_date", "events", value.cast("double").alias("unique_users_estimate"))


def approx_session_length_quantiles(sessions: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                    accuracy: int = 10000) -> DataFrame:
    """One row per quantile: a session length whose rank is within n/accuracy."""
    qs = list(quantiles)
    a = sessions.agg(F.percentile_approx("session_length", qs, accuracy).alias("_v"),
                     F.count(F.lit(1)).cast("long").alias("sessions"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return a.select(F.explode(pairs).alias("_p"), "sessions").select(
        F.col("_p.q").alias("quantile"), F.col("_p.v").cast("long").alias("session_length"),
        "sessions")


def approx_top_products(facts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all facts, with their counts."""
    counts = facts.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    total = facts.agg(F.count(F.lit(1))).scalar()
    return (counts.where(F.col("_n") >= F.lit(min_share) * total)
                  .select("product_id", F.col("_n").cast("double").alias("events_estimate")))

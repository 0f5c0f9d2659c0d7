"""RFM scores and segments for purchasers.

Recency and monetary scores are quintiles of an exact global order
(``ranking.global_row_number``), frequency is a percent-rank score computed
from a histogram of purchase counts.  No step gathers all purchasers in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import rfm_segment
from cartwheel.operators.ranking import global_row_number, ntile_of, percent_rank_score

RFM_COLUMNS = ["user_id", "recency_score", "frequency_score", "monetary_score", "rfm_score",
               "rfm_segment"]


def purchasers(users: DataFrame) -> DataFrame:
    """Profiles with at least one purchase."""
    return users.where(F.col("purchase_count") > 0)


def rfm_segments(users: DataFrame) -> DataFrame:
    """Score every purchaser 1-5 on recency, frequency and money; label a segment.

    recency: quintile by days since the last purchase, descending (5 = most
    recent); monetary: quintile by revenue, ascending; both break ties by
    user id as text.  frequency: percent rank of the purchase count cut at
    0.2/0.4/0.6/0.8, equal counts sharing a score.
    """
    buyers = purchasers(users).select("user_id", "days_since_last_purchase", "total_revenue",
                                      "purchase_count")
    uid = F.col("user_id").asc_nulls_last()
    by_recency = global_row_number(
        buyers, [F.col("days_since_last_purchase").desc_nulls_last(), uid], "_r_rank", "_n")
    n = F.col("_n")
    by_money = global_row_number(
        by_recency, [F.col("total_revenue").asc_nulls_last(), uid], "_m_rank")
    scored = percent_rank_score(by_money, "purchase_count", "frequency_score")
    scored = scored.withColumns({
        "recency_score": ntile_of("_r_rank", n),
        "monetary_score": ntile_of("_m_rank", n),
    })
    scored = scored.withColumn(
        "rfm_score", F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score"))
    scored = scored.withColumn(
        "rfm_segment", rfm_segment("recency_score", "frequency_score", "monetary_score"))
    return scored.select(*RFM_COLUMNS)

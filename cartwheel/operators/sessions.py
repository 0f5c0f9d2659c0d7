"""Timeout-split sessions.

A raw session id is split wherever its events are more than ``timeout``
whole seconds apart; events sharing a timestamp never split.

No window ever holds a whole raw session.  Time is cut into buckets one
timeout wide: two distinct times in the same bucket are less than a timeout
apart, so a split can only happen at the first time of a bucket, and only
when the previous non-empty bucket ended more than a timeout earlier.  The
per-session window therefore runs over bucket summaries (at most one row
per timeout-wide slice of the session's span, however many events it has),
and the within-bucket window over the events of one bucket.

Summaries need no gap per event: all events of a session's bucket belong to
the same split, so ``sessionize`` sums the events of each bucket first and
moves one row per bucket from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import columns as C
from cartwheel.operators.ranking import earlier_total

SESSION_COLUMNS = [
    "session_id", "session_start_time", "session_start_date", "user_id", "session_end_time",
    "event_count", "unique_product_count", "cart_additions", "purchase_count", "view_count",
    "total_revenue", "session_length", "reached_view", "reached_cart", "reached_purchase",
    "funnel_stage",
]

#: The fact columns that sessions are built from.
INPUT_COLUMNS = ["event_time", "user_session", "user_id", "product_id", "is_view", "is_cart_add", "is_purchase",
                 "revenue"]


def bucket_splits(buckets: DataFrame, timeout: int, by: tuple[str, ...] = ("user_session",)) -> DataFrame:
    """Number the splits of each raw session over its non-empty buckets ``_b``.

    Buckets have their first and last time, ``_first`` and ``_last``.  Adds
    ``_prev_last``, the last time of the bucket before, and ``split_ordinal``.
    ``by`` may name columns that depend on the session, besides itself.
    """
    by_bucket = Window.partitionBy(*by).orderBy("_b")
    gap = C.floor_div(F.col("_first") - F.col("_prev_last"), F.lit(1_000_000))
    flagged = (buckets.withColumn("_prev_last", F.lag("_last").over(by_bucket))
                      .withColumn("_split", F.when(gap > timeout, 1).otherwise(0)))
    so_far = by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("split_ordinal", F.sum("_split").over(so_far)).drop("_split")


def split_points(facts: DataFrame, timeout: int = 3600) -> DataFrame:
    """Per distinct (user_session, time): previous time, gap, split flag and ordinal.

    Columns: user_session, _t (epoch microseconds), seconds_since_previous,
    new_split, split_ordinal.
    """
    width = timeout * 1_000_000
    times = (facts.select("user_session", F.unix_micros("event_time").alias("_t"))
                  .where(F.col("user_session").isNotNull())
                  .distinct()
                  .withColumn("_b", C.floor_div(F.col("_t"), F.lit(width))))
    buckets = times.groupBy("user_session", "_b").agg(F.min("_t").alias("_first"),
                                                      F.max("_t").alias("_last"))
    ordinals = bucket_splits(buckets, timeout).select("user_session", "_b", "_prev_last", "split_ordinal")
    in_bucket = Window.partitionBy("user_session", "_b").orderBy("_t")
    local = times.withColumn("_local_prev", F.lag("_t").over(in_bucket))
    points = local.join(ordinals, ["user_session", "_b"])
    prev = F.coalesce(F.col("_local_prev"), F.col("_prev_last"))
    gap = C.floor_div(F.col("_t") - prev, F.lit(1_000_000))
    return points.select(
        "user_session", "_t",
        gap.alias("seconds_since_previous"),
        F.when(gap > timeout, 1).otherwise(0).cast("long").alias("new_split"),
        F.col("split_ordinal").cast("long").alias("split_ordinal"))


def event_gaps(facts: DataFrame, timeout: int = 3600) -> DataFrame:
    """Per event: seconds since the previous distinct time of its raw session,
    the 0/1 split flag, the split ordinal and the built session id.

    Keeps all fact columns and adds ``seconds_since_previous``,
    ``new_split``, ``split_ordinal`` and ``session_id``.
    """
    timed = facts.withColumn("_t", F.unix_micros("event_time")).withColumn(
        "_b", C.floor_div(F.col("_t"), F.lit(timeout * 1_000_000)))
    buckets = timed.groupBy("user_session", "_b").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    splits = bucket_splits(buckets, timeout).select("user_session", "_b", "_prev_last", "split_ordinal")
    earlier = Window.partitionBy("user_session", "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    joined = timed.withColumn("_local_prev", F.max("_t").over(earlier)).join(splits, ["user_session", "_b"], "left")
    gap = C.floor_div(F.col("_t") - F.coalesce(F.col("_local_prev"), F.col("_prev_last")), F.lit(1_000_000))
    split = F.col("split_ordinal").isNotNull()  # not so without a session or time
    out = joined.select(
        *facts.columns, F.when(split, gap).alias("seconds_since_previous"),
        F.when(split, F.when(gap > timeout, 1).otherwise(0)).cast("long").alias("new_split"),
        F.col("split_ordinal").cast("long").alias("split_ordinal"))
    return split_session_ids(out)


def split_session_ids(events: DataFrame) -> DataFrame:
    """``session_id``: the raw id for split 0, else ``<raw id>_timeout_<n>``."""
    return events.withColumn(
        "session_id",
        F.when(F.col("split_ordinal") == 0, F.col("user_session"))
         .otherwise(F.concat(F.col("user_session"), F.lit("_timeout_"),
                             F.col("split_ordinal").cast("string"))))


#: Columns of the facts that are summed per session.
_SUMMED = ["_events", "is_cart_add", "is_purchase", "is_view", "_revenue"]


def bucket_totals(facts: DataFrame, timeout: int = 3600) -> DataFrame:
    """One row per raw session and timeout-wide bucket: times, sums, greatest user id and distinct products."""
    t = F.unix_micros("event_time")
    return facts.groupBy("user_session", C.floor_div(t, F.lit(timeout * 1_000_000)).alias("_b")).agg(
        F.min(t).alias("_first"), F.max(t).alias("_last"), F.max("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("_events"), *[F.sum(c).alias(c) for c in ("is_cart_add", "is_purchase", "is_view")],
        F.sum(F.col("revenue").cast(C.MONEY)).alias("_revenue"), F.collect_set("product_id").alias("_products"))


def dealt_by_root(buckets: DataFrame) -> DataFrame:
    """Add ``_root``, the raw session id without ``_timeout_<n>`` endings, and bring its rows together.

    Splits of one raw session have the same root, and so have raw ids that
    look like the id of a split.  Rows that are dealt by root are therefore
    in place both for splitting raw sessions and for summing built ones.
    """
    return buckets.withColumn("_root", F.regexp_replace("user_session", "(_timeout_[0-9]+)+$", "")).repartition("_root")


def product_rows(buckets: DataFrame) -> DataFrame:
    """Buckets with a row per product, ``_at`` counting them, if their session has several buckets.

    Most sessions have one, whose distinct products are ``_counted`` as they are.
    """
    alone = F.count(F.lit(1)).over(Window.partitionBy("_root", "session_id")) == 1
    counted = buckets.withColumn("_alone", alone).withColumns({
        "_counted": F.when(F.col("_alone"), F.size("_products")).otherwise(0),
        "_products": F.when(~F.col("_alone"), F.col("_products"))})
    return counted.select("_root", "session_id", "user_id", "_first", "_last", "_counted", *_SUMMED,
                          F.posexplode_outer("_products").alias("_at", "product_id"))


def session_totals(buckets: DataFrame) -> DataFrame:
    """One row per built session id with counts, revenue, length and stage, from its ``bucket_totals``.

    The buckets come from ``dealt_by_root``.  Their products are laid out in rows
    only after that shuffle; a bucket's sums stay with the first of them.
    """
    rows = product_rows(buckets)
    once = F.coalesce(F.col("_at"), F.lit(0)) == 0
    parts = rows.groupBy("_root", "session_id", "user_id", "product_id").agg(
        F.timestamp_micros(F.min("_first")).alias("_start"), F.timestamp_micros(F.max("_last")).alias("_end"),
        *[F.sum(F.when(once, F.col(c))).alias(c) for c in ["_counted", *_SUMMED]])
    agg = parts.groupBy("_root", "session_id").agg(
        F.min("_start").alias("session_start_time"),
        F.max("_end").alias("session_end_time"),
        F.sum("_events").alias("event_count"),
        (F.sum("_counted") + F.count_distinct("product_id")).alias("unique_product_count"),
        F.sum("is_cart_add").alias("cart_additions"),
        F.sum("is_purchase").alias("purchase_count"),
        F.sum("is_view").alias("view_count"),
        F.sum("_revenue").cast("double").alias("total_revenue"),
        F.max("user_id").alias("user_id"),
    )
    return agg.select(
        "session_id", "session_start_time",
        C.utc_date("session_start_time").alias("session_start_date"),
        "user_id", "session_end_time",
        F.col("event_count").cast("long"), F.col("unique_product_count").cast("long"),
        F.col("cart_additions").cast("long"), F.col("purchase_count").cast("long"),
        F.col("view_count").cast("long"), "total_revenue",
        C.whole_seconds_between("session_end_time", "session_start_time").alias("session_length"),
        F.when(F.col("view_count") > 0, 1).otherwise(0).cast("long").alias("reached_view"),
        F.when(F.col("cart_additions") > 0, 1).otherwise(0).cast("long").alias("reached_cart"),
        F.when(F.col("purchase_count") > 0, 1).otherwise(0).cast("long").alias("reached_purchase"),
        C.funnel_stage("purchase_count", "cart_additions", "view_count").alias("funnel_stage"),
    )


def sessionize(facts: DataFrame, timeout: int = 3600) -> DataFrame:
    """Split raw sessions at gaps over ``timeout`` seconds and summarize them."""
    splits = bucket_splits(dealt_by_root(bucket_totals(facts, timeout)), timeout, ("_root", "user_session"))
    return session_totals(split_session_ids(splits)).select(*SESSION_COLUMNS)


def with_labels(sessions: DataFrame) -> DataFrame:
    """Sessions with their converting flag, quality tier and length bucket."""
    return sessions.withColumns({
        "is_converting": F.when(F.col("purchase_count") > 0, 1).otherwise(0).cast("long"),
        "quality_tier": C.quality_tier("session_length", "event_count"),
        "length_bucket": C.length_bucket("session_length"),
    })


def session_labels(sessions: DataFrame) -> DataFrame:
    """Converting flag, quality tier and length bucket per session id."""
    return with_labels(sessions).select("session_id", "is_converting", "quality_tier", "length_bucket")


def purchase_history_group(sessions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Purchases the user made in sessions that started strictly earlier.

    ``keep`` names further session columns to carry along.

    Sessions starting at the same instant do not count each other; sessions
    without a user have 0.  The running totals come from
    ``ranking.earlier_total`` (day buckets), so a user with a huge number
    of sessions is never ordered in one task.
    """
    starts = sessions.select("session_id", "user_id", "session_start_time", *keep,
                             F.unix_micros("session_start_time").alias("_start"))
    owned = sessions.where(F.col("user_id").isNotNull()).select(
        "user_id", F.unix_micros("session_start_time").alias("_start"), "purchase_count")
    prior = earlier_total(owned, "user_id", "_start", "purchase_count", "prior_purchases")
    out = starts.join(prior, ["user_id", "_start"], "left").select(
        "session_id", "user_id", "session_start_time", *keep,
        F.coalesce(F.col("prior_purchases"), F.lit(0)).cast("long").alias("prior_purchases"))
    return out.withColumn("purchase_history_group", C.purchase_history_label("prior_purchases"))

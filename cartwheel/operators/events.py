"""From the raw log to clean events and event facts.

clean_events = dedupe -> normalize -> drop events of multi-brand products
-> drop rows without product or session.  event_facts adds type flags,
purchase revenue and a stable event id.

Shuffles: one hash exchange of all rows on session and hour (deduplication;
the pair spreads evenly even when one product, user or session is very hot).
The clean events then lie together by session, in order of time, so stored
tables and later shuffles of them compress to a fraction.  The brand rule must
see deduplicated rows, but only products whose raw rows already carry two
brands can fail it, so it deduplicates just those candidates' rows; the
candidates come from a partially aggregated pass over (product, brand)
pairs.  Both short lists of ids are stored before they are joined: Spark then
knows their size and broadcasts them, instead of shuffling all rows once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import floor_div, null_as, utc_date
from cartwheel.operators.ranking import global_row_number
from cartwheel.sources.tables import staged

#: The columns that identify one event; NULLs compare equal.
EVENT_KEY = ["event_time", "event_type", "product_id", "user_id", "user_session"]

#: So many product ids are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 200_000

#: The columns that decide which of several rows with one event key stays.
SURVIVOR_ORDER = ["price", "brand", "category_id", "category_code"]

#: The global order of events; NULLs come first.
EVENT_ORDER = ["event_time", "user_id", "user_session", "product_id", "event_type"]

FACT_COLUMNS = [
    "event_time", "event_date", "event_type", "user_id", "user_session", "product_id",
    "brand", "category_code", "category_id", "price", "quantity", "is_purchase",
    "is_cart_add", "is_view", "revenue", "event_id",
]

CLEAN_COLUMNS = [
    "event_time", "event_type", "product_id", "category_id", "category_code", "brand",
    "price", "user_id", "user_session", "event_date",
]


def _survivors(dealt: DataFrame, by: list[str]) -> DataFrame:
    # ``by`` follows from the event key, so it changes no group but keeps the rows where they are
    w = Window.partitionBy(*by, *[c for c in EVENT_KEY if c not in by]).orderBy(
        *[F.col(c).asc_nulls_last() for c in SURVIVOR_ORDER if c in dealt.columns])
    return dealt.withColumn("_survivor", F.row_number().over(w)).where(F.col("_survivor") == 1).drop("_survivor")


def dedupe_events(raw: DataFrame) -> DataFrame:
    """One row per event key (NULLs equal), with a fixed survivor.

    The survivor has the lowest price, then brand, category_id and
    category_code, each ascending with NULLs last, compared as stored.
    Columns that ``raw`` lacks are left out of that order, which changes
    nothing in the others.  The rows of a session's hour meet in one task and
    leave it sorted by session and time.
    """
    dealt = raw.withColumn("_hour", floor_div(F.unix_micros("event_time"), F.lit(3_600_000_000))).repartition(
        "user_session", "_hour")
    return _survivors(dealt, ["user_session", "_hour"]).drop("_hour")


def dedupe_days(raw: DataFrame, parts: int = 4) -> DataFrame:
    """``dedupe_events`` with ``event_date``, the rows of a day being in ``parts`` tasks at most.

    They can be written in day partitions as they lie, without another shuffle.
    """
    dealt = raw.withColumns({"event_date": utc_date("event_time"),
                             "_part": F.pmod(F.xxhash64("user_session"), F.lit(parts))})
    return _survivors(dealt.repartition("event_date", "_part"), ["event_date", "_part", "user_session"]).drop("_part")


def normalize_events(events: DataFrame) -> DataFrame:
    """Ids as decimal text, lowercased code and brand, UTC ``event_date``.

    Nothing is trimmed and ``event_type`` is left as it is.  Product
    attributes that ``events`` lacks stay out.
    """
    attributes = {"category_id": F.col("category_id").cast("string"), "category_code": F.lower("category_code"),
                  "brand": F.lower("brand")}
    return events.select(
        "event_time", "event_type",
        F.col("product_id").cast("string").alias("product_id"),
        *[value.alias(name) for name, value in attributes.items() if name in events.columns],
        "price",
        F.col("user_id").cast("string").alias("user_id"),
        "user_session",
        utc_date("event_time").alias("event_date"),
    )


def multi_brand_products(events: DataFrame) -> DataFrame:
    """Products whose events carry more than one distinct lowercased brand.

    Expects deduplicated events (raw or normalized).  Returns product_id as
    text, brand_count, first_brand, last_brand and the number of events.
    Aggregated in two partial steps ((product, brand) then product), so a
    product holding a large share of all rows never meets in one task.
    """
    e = events.select(F.col("product_id").cast("string").alias("product_id"),
                      F.lower("brand").alias("brand"))
    per_brand = (e.where(F.col("product_id").isNotNull())
                  .groupBy("product_id", "brand").agg(F.count(F.lit(1)).alias("events")))
    return (per_brand.groupBy("product_id")
                     .agg(F.count("brand").alias("brand_count"),
                          F.min("brand").alias("first_brand"),
                          F.max("brand").alias("last_brand"),
                          F.sum("events").alias("events"))
                     .where(F.col("brand_count") > 1))


def _bad_product_ids(events: DataFrame) -> DataFrame:
    # Distinct (product, brand) pairs by hash aggregation, then a count per
    # product: no step compares strings, so both run as hash aggregates.
    pairs = (events.where(F.col("product_id").isNotNull())
                   .select("product_id", F.lower("brand").alias("_brand"))
                   .where(F.col("_brand").isNotNull())
                   .distinct())
    return (pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("_brands"))
                 .where(F.col("_brands") > 1).select("product_id"))


def drop_multi_brand_events(events: DataFrame, bad: DataFrame | None = None) -> DataFrame:
    """Remove every event of a product seen under several brands.

    The rule looks at all rows given, including rows without a session
    (``bad`` may supply the offending product ids, as text, instead).
    A plain anti join: a NULL product id never matches and is kept here
    (it is dropped later as unkeyed).
    """
    if bad is None:
        bad = _bad_product_ids(events)
    return events.join(bad, "product_id", "left_anti")


def multi_brand_product_ids(raw: DataFrame) -> DataFrame:
    """Ids (as text) of products with several brands among their deduplicated raw rows.

    A product whose raw rows carry a single brand cannot have two after
    deduplication, so only candidates with two or more raw brands are
    deduplicated and checked.
    """
    candidates = staged(_bad_product_ids(raw.select("product_id", "brand")), "several-raw-brands")
    suspect_rows = raw.drop("category_id", "category_code").join(candidates, "product_id", "left_semi")
    return _bad_product_ids(dedupe_events(suspect_rows)).select(
        F.col("product_id").cast("string").alias("product_id"))


def drop_unkeyed_events(events: DataFrame) -> DataFrame:
    """Drop rows whose product_id or user_session is NULL."""
    return events.where(F.col("product_id").isNotNull() & F.col("user_session").isNotNull())


def dated_from(raw: DataFrame, day) -> DataFrame:
    """Raw rows of ``day`` (UTC) and later; None keeps all.

    The bound is a literal on the stored time column, so it reaches the scan.
    """
    return raw if day is None else raw.where(F.col("event_time") >= F.lit(f"{day} 00:00:00+00:00").cast("timestamp"))


def latest_clean_day(raw: DataFrame, bad: DataFrame):
    """The latest day that has a clean event (a Python date), or None.

    Removing repeats never empties a day, so one pass without a shuffle of all
    rows finds it.  ``bad`` holds the ids of products with several brands.
    """
    keyed = drop_unkeyed_events(raw.select(F.col("product_id").cast("string").alias("product_id"),
                                           "user_session", "event_time"))
    return drop_multi_brand_events(keyed, bad).agg(utc_date(F.max("event_time"))).first()[0]


def without_unread(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Raw rows without the product attributes that neither ``columns`` nor the choice of survivors needs."""
    read = max(i for i, c in enumerate(SURVIVOR_ORDER) if c in {"price", *columns})
    return raw.drop(*SURVIVOR_ORDER[read + 1:])


def clean_events(raw: DataFrame, since=None, bad: DataFrame | None = None,
                 columns: list[str] = CLEAN_COLUMNS, by_day: bool = False) -> DataFrame:
    """Deduplicated, normalized events without unkeyed or multi-brand rows.

    ``since`` (a date) gives only the events from that day on, and reads only
    two columns of the older rows: those of the brand rule, which sees every
    day.  ``bad`` may supply the ids of products with several brands.  Product
    attributes not among ``columns`` may be missing; they aren't shuffled.
    ``by_day`` leaves each day's events in few tasks (``dedupe_days``), for tables
    in day partitions.
    """
    dedupe = dedupe_days if by_day else dedupe_events
    normalized = normalize_events(dedupe(dated_from(without_unread(raw, columns), since)))
    if bad is None:
        bad = staged(multi_brand_product_ids(raw), "multi-brand-products")
        # Spark's own limit is in bytes, and a list just above it would shuffle the whole log once more
        bad = F.broadcast(bad) if bad.count() <= BROADCAST_IDS else bad
    return drop_unkeyed_events(drop_multi_brand_events(normalized, bad)).select(
        *[c for c in CLEAN_COLUMNS if c in normalized.columns])


def event_id(event_time="event_time", event_type="event_type", user_id="user_id",
             product_id="product_id", user_session="user_session"):
    """Stable event id: hex MD5 of the key fields joined by '-'.

    Time is written as epoch microseconds and NULLs as '_null_'.
    """
    parts = [null_as(F.unix_micros(F.col(event_time))), null_as(event_type),
             null_as(user_id), null_as(product_id), null_as(user_session)]
    return F.md5(F.concat_ws("-", *parts))


def flag_events(events: DataFrame) -> DataFrame:
    """Add quantity, 0/1 type flags and revenue (price on purchases, else NULL)."""
    t = F.col("event_type")
    return events.withColumns({
        "quantity": F.lit(1).cast("long"),
        "is_purchase": F.when(t == "purchase", 1).otherwise(0).cast("long"),
        "is_cart_add": F.when(t == "cart", 1).otherwise(0).cast("long"),
        "is_view": F.when(t == "view", 1).otherwise(0).cast("long"),
        "revenue": F.when(t == "purchase", F.col("price")),
    })


def event_keys(events: DataFrame) -> DataFrame:
    """Add the stable ``event_id`` (see ``event_id``)."""
    return events.withColumn("event_id", event_id())


def event_ordinals(facts: DataFrame) -> DataFrame:
    """``event_id`` and ``event_ordinal``: every fact numbered 1..n in ``EVENT_ORDER``."""
    order = [F.col(c).asc_nulls_first() for c in EVENT_ORDER]
    return global_row_number(facts.select("event_id", *EVENT_ORDER), order, "event_ordinal").select(
        "event_id", "event_ordinal")


def event_facts(clean: DataFrame) -> DataFrame:
    """The event fact table from clean events (no shuffle)."""
    facts = event_keys(flag_events(clean))
    return facts.select(*[c for c in FACT_COLUMNS if c in facts.columns])

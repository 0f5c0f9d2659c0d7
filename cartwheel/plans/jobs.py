"""Runnable jobs: each reads the stored tables below ``root`` and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
stored tables (``raw_events.parquet``, ``event_files.parquet``, the stored
histories and dimensions).  Jobs that store a table write it below the
session's shared checkpoint folder and return what they read back.

Intermediate tables that several later steps read (the event facts, the
profiles) are written once and reread, which cuts their lineage: a lost
executor recomputes from the stored copy, and no scan or shuffle is repeated.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import columns as C
from cartwheel.operators import (accounts, approx, baskets, catalog, cohorts, cube, events, history, incremental,
                                 measures, quality, reports, repurchase, retention, rfm, sessions, topics, uniques,
                                 users)
from cartwheel.plans.warehouse import Warehouse
from cartwheel.plans.workbooks import workbook_rows
from cartwheel.session import scratch_path
from cartwheel.sources import landing, tables

log = logging.getLogger(__name__)


# ---------------------------------------------------------------------------
# Shared building blocks

def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the checkpoint root and reread it."""
    path = scratch_path(spark, name)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def raw_events(spark: SparkSession, root: str) -> DataFrame:
    """The raw event log stored below ``root``."""
    return tables.read_raw_events(spark, root)


def facts_once(spark: SparkSession, root: str, columns: list[str] = events.FACT_COLUMNS) -> DataFrame:
    """Event facts over the raw log for a job that reads them once: nothing is stored."""
    return events.event_facts(events.clean_events(raw_events(spark, root), columns=columns)).select(*columns)


def build_facts(spark: SparkSession, root: str, columns: list[str] = events.FACT_COLUMNS) -> DataFrame:
    """The named columns of the event facts, stored once and reread.

    The event id, which would take as much room as all other columns, is not
    stored but made again from them by those who read it.
    """
    made = {"event_id"} if set(events.EVENT_KEY) < set(columns) else set()
    kept = stored(spark, facts_once(spark, root, [c for c in columns if c not in made]), "event-facts")
    return (events.event_keys(kept) if made else kept).select(*columns)


def build_sessions(spark: SparkSession, facts: DataFrame) -> DataFrame:
    """Sessions over the facts, stored once and reread."""
    return stored(spark, sessions.sessionize(facts), "sessions")


#: The fact columns that sessions and profiles are built from.
PROFILE_INPUT = [*sessions.INPUT_COLUMNS, "event_date"]


def build_profiles(spark: SparkSession, root: str, columns: list[str] = PROFILE_INPUT):
    """(facts, sessions, profiles), each stored once; ``columns`` are those of the facts."""
    facts = build_facts(spark, root, columns)
    sess = build_sessions(spark, facts)
    profiles = stored(spark, users.user_profiles(facts, sess), "user-profiles")
    return facts, sess, profiles


def _report_checks(name: str, results: DataFrame, observed: quality.ObservedRows | None = None) -> None:
    rows = [*(observed.results() if observed else []), *results.collect()]  # one row per declared test
    for row in (r for r in rows if not r["passed"]):
        log.warning("%s: %s fails on %d rows", name, row["check_name"], row["failing_rows"])


# ---------------------------------------------------------------------------
# Clean events and facts

def dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw events with repeats removed (one survivor per event key)."""
    return events.dedupe_events(raw_events(spark, root))


def multi_brand_products(spark: SparkSession, root: str) -> DataFrame:
    """Products seen under more than one brand, ignoring case."""
    return events.multi_brand_products(events.dedupe_events(raw_events(spark, root)))


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated, normalized, keyed events without multi-brand products."""
    return events.clean_events(raw_events(spark, root))


def event_facts(spark: SparkSession, root: str) -> DataFrame:
    """The event fact table, stored in day partitions, checked, and reread."""
    facts = events.event_facts(events.clean_events(raw_events(spark, root), by_day=True))
    path = scratch_path(spark, "fct-events")
    checked = quality.ObservedRows(quality.event_fact_rules())
    tables.write_partitioned(facts, path, "event_date", ["event_time"], watch=checked.watch, together=True)
    out = spark.read.parquet(path).select(*events.FACT_COLUMNS)
    _report_checks("event_facts", quality.unique_check(out, "event_id"), checked)
    return out


def event_facts_for_range(spark: SparkSession, root: str, start="2020-03-01",
                          end="2020-03-14") -> DataFrame:
    """Facts stored by day, read back for an inclusive date range.

    The bounds are literals on the partition column, so only the day
    folders inside the range are listed and scanned.
    """
    path = _facts_at(spark, raw_events(spark, root), "fct-events")
    return tables.scan_table(spark, path, "event_date", start, end).select(*events.FACT_COLUMNS)


def event_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Every fact numbered 1..n by time, user, session, product and type."""
    return events.event_ordinals(build_facts(spark, root))


# ---------------------------------------------------------------------------
# Sessions

def event_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per fact: gap to the previous time of its raw session and its split session id."""
    facts = build_facts(spark, root)
    return sessions.event_gaps(facts).select(
        "event_id", "user_session", "event_time", "seconds_since_previous", "new_split",
        "split_ordinal", "session_id")


def sessionize(spark: SparkSession, root: str) -> DataFrame:
    """Sessions stored by start date, checked against the profiles, and reread."""
    facts = build_facts(spark, root, sessions.INPUT_COLUMNS)
    sess = sessions.sessionize(facts)
    path = scratch_path(spark, "fct-sessions")
    tables.write_partitioned(sess, path, "session_start_date", ["user_id", "session_start_time"])
    out = spark.read.parquet(path).select(*sessions.SESSION_COLUMNS)
    # Profiles exist exactly for the user ids of the facts, so the known-user
    # test needs only those ids, not the profiles themselves.
    known_users = facts.select("user_id").distinct()
    _report_checks("sessionize", quality.session_checks(out, known_users))
    return out


def session_labels(spark: SparkSession, root: str) -> DataFrame:
    """Converting flag, quality tier and length bucket per session."""
    return sessions.session_labels(_sessions(spark, root))


def purchase_history_group(spark: SparkSession, root: str) -> DataFrame:
    """Each session labelled by its user's purchases in earlier sessions."""
    return sessions.purchase_history_group(stored(spark, _sessions(spark, root), "sessions"))


# ---------------------------------------------------------------------------
# Dimensions

def category_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per category id with its code and four levels."""
    return catalog.category_dimension(facts_once(spark, root))


def product_attribute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Facts per (product, brand, category id)."""
    return catalog.product_attribute_counts(facts_once(spark, root))


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per product with its modal brand and category levels."""
    facts = build_facts(spark, root)
    return catalog.product_dimension(facts, catalog.category_dimension(facts))


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles merged into a stored user table by user_id, checked, and reread."""
    facts = build_facts(spark, root, PROFILE_INPUT)
    sess = build_sessions(spark, facts)
    # Stored first, so the clustered write's sampling pass rereads it cheaply.
    profiles = stored(spark, users.user_profiles(facts, sess), "user-profiles")
    path = scratch_path(spark, "dim-users")
    # A fresh stored table: merging into an empty target keeps every profile.
    target = spark.createDataFrame([], profiles.schema)
    checked = quality.ObservedRows(quality.user_profile_rules())
    tables.write_clustered(incremental.upsert(target, profiles, "user_id"), path, ["user_id"], watch=checked.watch)
    out = spark.read.parquet(path).select(*users.PROFILE_COLUMNS)
    _report_checks("user_profiles", quality.unique_check(out, "user_id"), checked)
    return out


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """RFM scores and segments, stored clustered by the four scores and reread."""
    _, _, profiles = build_profiles(spark, root)
    scores = rfm.rfm_segments(profiles)
    path = scratch_path(spark, "dim-user-rfm")
    tables.write_clustered(scores, path, ["recency_score", "frequency_score",
                                          "monetary_score", "rfm_score"])
    return spark.read.parquet(path).select(*rfm.RFM_COLUMNS)


def cohort_churn(spark: SparkSession, root: str) -> DataFrame:
    """Churn of eligible purchaser cohorts, overall and per first-purchase month."""
    _, _, profiles = build_profiles(spark, root)
    return cohorts.cohort_churn(profiles)


# ---------------------------------------------------------------------------
# Wide reporting tables

def build_customers(spark: SparkSession, root: str, columns: list[str] = PROFILE_INPUT):
    """(facts, sessions, profiles, rfm, customers_wide), the first four stored."""
    facts, sess, profiles = build_profiles(spark, root, columns)
    scores = stored(spark, rfm.rfm_segments(profiles), "user-rfm")
    return facts, sess, profiles, scores, topics.customers_wide(profiles, scores)


def customers_wide(spark: SparkSession, root: str) -> DataFrame:
    """Profiles with RFM scores, lifecycle stage, value bins and inclusive segment."""
    return build_customers(spark, root)[-1].select(*topics.CUSTOMER_COLUMNS)


def sessions_wide(spark: SparkSession, root: str) -> DataFrame:
    """Sessions with their owner's labels and segment."""
    _, sess, _, _, customers = build_customers(spark, root)
    return topics.sessions_wide(sess, customers).select(*topics.SESSION_WIDE_COLUMNS)


def _events_wide(spark: SparkSession, root: str) -> DataFrame:
    facts, _, _, _, customers = build_customers(spark, root, events.FACT_COLUMNS)
    products = catalog.product_dimension(facts)
    return topics.events_wide(facts, products, customers)


def events_wide(spark: SparkSession, root: str) -> DataFrame:
    """Facts with the product's modal attributes and the user's segment."""
    return _events_wide(spark, root)


# ---------------------------------------------------------------------------
# Reports over sessions

def _sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.sessionize(facts_once(spark, root, sessions.INPUT_COLUMNS))


def funnel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline funnel over all sessions."""
    return reports.funnel_summary(_sessions(spark, root))


def funnel_steps(spark: SparkSession, root: str) -> DataFrame:
    """Sessions reaching view, cart and purchase."""
    return reports.funnel_steps(_sessions(spark, root))


def _labelled_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.with_labels(_sessions(spark, root))


def conversion_by_quality(spark: SparkSession, root: str) -> DataFrame:
    """Share, conversion and step rates per session quality tier."""
    return reports.conversion_by_quality(_labelled_sessions(spark, root))


def conversion_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Session conversion per inclusive RFM segment."""
    _, sess, _, _, customers = build_customers(spark, root)
    return reports.conversion_by_segment_owners(topics.user_session_wide(sess, customers))


def conversion_by_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Session conversion and step rates per owner lifecycle stage."""
    _, sess, _, _, customers = build_customers(spark, root)
    return reports.conversion_by_lifecycle_owners(topics.user_session_wide(sess, customers))


def conversion_by_purchase_history(spark: SparkSession, root: str) -> DataFrame:
    """Session conversion by the user's purchases before each session."""
    sess = stored(spark, _sessions(spark, root), "sessions")
    return reports.conversion_by_purchase_history(
        sessions.purchase_history_group(sess, keep=("purchase_count", "total_revenue")))


def session_measures_by_day(spark: SparkSession, root: str) -> DataFrame:
    """All eleven session measures per session start date."""
    return measures.session_measures(_sessions(spark, root), ["session_start_date"])


def rfm_averages_by_quality_tier(spark: SparkSession, root: str) -> DataFrame:
    """Mean RFM scores of the users behind each session quality tier."""
    facts, sess, profiles = build_profiles(spark, root)
    return reports.rfm_averages_by_quality_tier(sessions.with_labels(sess), rfm.rfm_segments(profiles))


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row per day of events, users, raw sessions, revenue and session conversion."""
    facts = build_facts(spark, root, PROFILE_INPUT)
    return reports.daily_kpis(facts, sessions.sessionize(facts))


def session_split_stats(spark: SparkSession, root: str) -> DataFrame:
    """How often raw session ids are split, and the longest raw span."""
    return reports.session_split_stats(sessions.split_points(facts_once(spark, root)))


def shared_session_ids(spark: SparkSession, root: str) -> DataFrame:
    """Raw session ids used by several users."""
    return reports.shared_session_ids(facts_once(spark, root))


def revenue_conservation(spark: SparkSession, root: str) -> DataFrame:
    """Events and revenue totalled over facts, sessions and profiles."""
    facts, sess, profiles = build_profiles(spark, root)
    return reports.revenue_conservation(facts, sess, profiles)


# ---------------------------------------------------------------------------
# Reports over customers

def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline customer figures."""
    return reports.customer_summary(build_profiles(spark, root)[2])


def customer_measures_by_status(spark: SparkSession, root: str) -> DataFrame:
    """All sixteen customer measures per activity status."""
    return measures.customer_measures(build_profiles(spark, root)[2], ["activity_status"])


def rfm_measures_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Scored users and mean scores per RFM segment."""
    return measures.rfm_measures(rfm.rfm_segments(build_profiles(spark, root)[2]), ["rfm_segment"])


def segment_value(spark: SparkSession, root: str) -> DataFrame:
    """Customers and revenue per segment with shares of all purchasers."""
    return reports.segment_value(build_customers(spark, root)[-1])


def segment_churn_risk(spark: SparkSession, root: str) -> DataFrame:
    """Churn, mean sessions and revenue per inclusive segment."""
    return reports.segment_churn_risk(build_customers(spark, root)[-1])


def segment_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean order value and churn per inclusive segment."""
    return reports.segment_order_value(build_customers(spark, root)[-1])


def ltv_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Users and revenue per lifetime-revenue bin."""
    return reports.ltv_distribution(build_customers(spark, root)[-1])


def churn_by_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Users, churn, purchasers and revenue per lifecycle stage."""
    return reports.churn_by_lifecycle(build_customers(spark, root)[-1])


# ---------------------------------------------------------------------------
# Reports over events and products

def _product_user_wide(spark: SparkSession, root: str):
    facts, _, _, _, customers = build_customers(spark, root, events.FACT_COLUMNS)
    products = catalog.product_dimension(facts)
    return topics.product_user_wide(facts, products, customers), facts, products


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, purchases and purchase rate per level-1 category."""
    return reports.category_performance_totals(_product_user_wide(spark, root)[0])


def category_cart_gap(spark: SparkSession, root: str) -> DataFrame:
    """How far cart adds outrun purchases per level-1 category."""
    return reports.category_cart_gap_totals(_product_user_wide(spark, root)[0])


def category_browse_depth(spark: SparkSession, root: str) -> DataFrame:
    """Views per raw session touching each level-1 category."""
    facts = build_facts(spark, root)
    products = catalog.product_dimension(facts)
    return reports.category_browse_depth_sessions(topics.product_session_wide(facts, products))


def category_segment_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue matrix of level-1 category by inclusive RFM segment."""
    return reports.category_segment_revenue_totals(_product_user_wide(spark, root)[0])


def top_sellers(spark: SparkSession, root: str) -> DataFrame:
    """The ten brands with the most purchase revenue."""
    return reports.top_sellers_totals(_product_user_wide(spark, root)[0], "product_brand", 10)


def event_measures_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """All thirteen event measures per product (modal) brand."""
    wide, facts, products = _product_user_wide(spark, root)
    return reports.event_measures_totals(wide, topics.product_session_wide(facts, products),
                                         "product_brand")


def brand_catalog_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Products and distinct level-1 categories per brand."""
    products = catalog.product_dimension(build_facts(spark, root))
    return measures.product_measures(products, ["brand"]).drop("unique_brands")


# ---------------------------------------------------------------------------
# Histories

#: Time of the weekly snapshot run the history jobs record (Sunday 01:00 UTC).
SNAPSHOT_AT = "2020-04-19 01:00:00+00:00"
#: Past time for the as-of lookup.
AS_OF = "2020-02-01 00:00:00+00:00"


def _write_history(spark: SparkSession, new_history: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    new_history.write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    conflicts = history.open_version_conflicts(out).count()
    if conflicts:
        log.warning("%s: %d users have more than one open version", name, conflicts)
    return out


def snapshot_rfm(spark: SparkSession, root: str, at=SNAPSHOT_AT) -> DataFrame:
    """This week's RFM scores recorded in the stored RFM history (written anew)."""
    past = tables.read_table(spark, root, "rfm_history")
    _, _, profiles = build_profiles(spark, root)
    new = history.snapshot_rfm(past, rfm.rfm_segments(profiles), at)
    return _write_history(spark, new.select(*past.columns), "snap-user-rfm")


def snapshot_status(spark: SparkSession, root: str, at=SNAPSHOT_AT) -> DataFrame:
    """This week's profiles recorded in the stored status history (written anew)."""
    past = tables.read_table(spark, root, "status_history")
    _, _, profiles = build_profiles(spark, root)
    new = history.snapshot_status(past, profiles, at)
    return _write_history(spark, new.select(*past.columns), "snap-user-status")


def weekly_snapshots(spark: SparkSession, root: str, at=SNAPSHOT_AT) -> DataFrame:
    """Rebuild profiles and RFM once, then record both histories.

    Returns one row per history: versions before and after, versions opened
    and versions closed by this run.
    """
    _, _, profiles = build_profiles(spark, root)
    scores = stored(spark, rfm.rfm_segments(profiles), "user-rfm")
    rows = []
    for name, past, new in (
            ("rfm", tables.read_table(spark, root, "rfm_history"), None),
            ("status", tables.read_table(spark, root, "status_history"), None)):
        current = scores if name == "rfm" else profiles
        check = history.RFM_CHECK_COLUMNS if name == "rfm" else history.STATUS_CHECK_COLUMNS
        new = _write_history(spark, history.scd2(past, current, "user_id", check, at)
                             .select(*past.columns), f"snap-{name}")
        at_ts = history._ts(at)
        rows.append(new.agg(
            F.lit(name).alias("history"),
            past.agg(F.count(F.lit(1)).cast("long")).scalar().alias("versions_before"),
            F.count(F.lit(1)).cast("long").alias("versions_after"),
            F.count(F.when(F.col("valid_from") == at_ts, 1)).cast("long").alias("opened"),
            F.count(F.when(F.col("valid_to") == at_ts, 1)).cast("long").alias("closed")))
    return rows[0].unionByName(rows[1])


def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """Moves between RFM segments across consecutive stored versions."""
    return history.segment_migration(tables.read_table(spark, root, "rfm_history"))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Changes of activity status across the stored status history."""
    return history.status_transitions(tables.read_table(spark, root, "status_history"))


def segment_as_of(spark: SparkSession, root: str, t=AS_OF) -> DataFrame:
    """Each user's RFM segment as it stood at a past time."""
    return history.segment_as_of(tables.read_table(spark, root, "rfm_history"), t)


def segment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Users per RFM segment at every weekly snapshot time."""
    return history.segment_trend(tables.read_table(spark, root, "rfm_history"))


def history_version_counts(spark: SparkSession, root: str) -> DataFrame:
    """Versions, users and open versions per snapshot date in both histories."""
    return history.history_version_counts(tables.read_table(spark, root, "rfm_history"),
                                          tables.read_table(spark, root, "status_history"))


# ---------------------------------------------------------------------------
# Data-quality jobs

def raw_event_checks(spark: SparkSession, root: str) -> DataFrame:
    """Declared tests of the raw source over every raw row."""
    return quality.raw_event_checks(raw_events(spark, root))


def event_fact_checks(spark: SparkSession, root: str) -> DataFrame:
    """Declared tests of the event facts."""
    return quality.event_fact_checks(build_facts(spark, root))


def session_integrity_checks(spark: SparkSession, root: str) -> DataFrame:
    """Declared tests of the sessions, including known users."""
    _, sess, profiles = build_profiles(spark, root)
    return quality.session_checks(sess, profiles)


def user_profile_checks(spark: SparkSession, root: str) -> DataFrame:
    """Declared tests of the user profiles."""
    return quality.user_profile_checks(build_profiles(spark, root)[2])


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All declared tests over every built table, one row per (table, test)."""
    raw = raw_events(spark, root)
    # The log is cleaned once; facts only add columns to the stored clean events.
    clean = stored(spark, events.clean_events(raw), "clean-events")
    facts = events.event_facts(clean)
    sess = build_sessions(spark, facts)
    profiles = stored(spark, users.user_profiles(facts, sess), "user-profiles")
    scores = stored(spark, rfm.rfm_segments(profiles), "user-rfm")
    categories = catalog.category_dimension(facts)
    return quality.quality_report({
        "raw_events": raw,
        "clean_events": clean,
        "event_facts": facts,
        "sessions": sess,
        "user_profiles": profiles,
        "rfm_segments": scores,
        "product_dimension": catalog.product_dimension(facts, categories),
        "category_dimension": categories,
        "cohort_churn": cohorts.cohort_churn(profiles),
    })


#: Time the freshness check is evaluated at.
FRESHNESS_NOW = "2020-04-16 12:00:00+00:00"


def freshness_check(spark: SparkSession, root: str, now=FRESHNESS_NOW,
                    hours: float = 24) -> DataFrame:
    """Warn when the raw source has nothing newer than ``hours`` before ``now``."""
    return quality.check_freshness(raw_events(spark, root), "event_time", now, hours)


# ---------------------------------------------------------------------------
# Approximate answers

def approx_daily_unique_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per day within a small relative error (exact on small days)."""
    return approx.approx_daily_unique_users(build_facts(spark, root))


def approx_session_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile session length with bounded rank error."""
    return approx.approx_session_length_quantiles(_sessions(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Products holding at least one percent of all facts."""
    return approx.approx_top_products(build_facts(spark, root))


# ---------------------------------------------------------------------------
# Landed files (from the table of landed lines)

def _landed_lines(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "event_files").select("file_name", "line_no", "line")


def malformed_file_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line that cannot be loaded, with the reason."""
    return landing.malformed_lines(_landed_lines(spark, root))


def file_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: lines, loaded and rejected rows, time range and duplicate."""
    return landing.file_load_audit(_landed_lines(spark, root))


def landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw event rows of the well-formed landed lines (nothing deduplicated)."""
    return landing.loaded_lines(_landed_lines(spark, root)).select(*tables.RAW_EVENT_COLUMNS)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows dated before the raw log's latest day, per file and day."""
    mark = raw_events(spark, root).agg(F.max(C.utc_date("event_time"))).scalar()
    rows = landing.loaded_lines(_landed_lines(spark, root)).withColumn(
        "event_date", C.utc_date("event_time"))
    late = rows.where(F.col("event_date") < mark)
    return (late.groupBy("file_name", "event_date")
                .agg(F.count(F.lit(1)).cast("long").alias("late_rows"))
                .select("file_name", "event_date", "late_rows",
                        F.datediff(mark, F.col("event_date")).cast("long").alias("days_late")))


# ---------------------------------------------------------------------------
# Incremental refresh

def _facts_at(spark: SparkSession, raw: DataFrame, name: str) -> str:
    """Build event facts over ``raw`` stored in day partitions; returns the path."""
    path = scratch_path(spark, name)
    tables.write_partitioned(events.event_facts(events.clean_events(raw, by_day=True)), path, "event_date",
                             ["event_time"], together=True)
    return path


def refresh_event_facts(spark: SparkSession, batch_raw: DataFrame, path: str,
                        lookback_days: int = 0) -> None:
    """Refresh stored facts at ``path`` from a raw batch, from the stored latest day on.

    The batch is cleaned as a whole (so the brand rule sees all of it), rows
    before the stored mark are ignored, and every day from the mark on is
    replaced, also one that has no rows any more.  An empty or missing table loads everything.
    """
    try:
        mark = incremental.high_water_mark(spark.read.parquet(path), "event_date")
    except AnalysisException:  # no stored table yet: load everything
        mark = None
    first = incremental.first_redone_day(mark, lookback_days)
    facts = events.event_facts(events.clean_events(batch_raw, since=first, by_day=True))
    tables.replace_days_since(facts, path, "event_date", first, ["event_time"], together=True)


def incremental_event_facts(spark: SparkSession, root: str) -> DataFrame:
    """Stored facts refreshed with the raw log plus the landed rows.

    Days from the stored mark on are replaced; older days are kept; late
    rows before the mark are ignored.
    """
    raw = raw_events(spark, root)
    path = _facts_at(spark, raw, "fct-events")
    # Stored, as the brand rule and the refresh would each parse all lines anew.
    batch = raw.unionByName(stored(spark, landed_rows(spark, root), "landed-rows"))
    refresh_event_facts(spark, batch, path)
    return spark.read.parquet(path).select(*events.FACT_COLUMNS)


def raw_with_landed(spark: SparkSession, root: str) -> DataFrame:
    """The raw log with the rows of all landed files."""
    return raw_events(spark, root).unionByName(landed_rows(spark, root))


def _latest_facts(spark: SparkSession, root: str) -> DataFrame:
    """Facts of the latest day only; the brand rule still sees every day."""
    batch = raw_with_landed(spark, root)
    bad = stored(spark, events.multi_brand_product_ids(batch), "multi-brand-products")
    day = events.latest_clean_day(batch, bad)
    return stored(spark, events.event_facts(events.clean_events(batch, since=day, bad=bad)), "event-facts")


def _merged_categories(spark: SparkSession, root: str, facts: DataFrame) -> DataFrame:
    day = incremental.latest_day(facts, "event_date")
    batch = catalog.category_dimension(day)
    target = tables.read_table(spark, root, "stored_categories")
    return incremental.upsert(target, batch, "raw_category_id")


def upsert_categories(spark: SparkSession, root: str) -> DataFrame:
    """The latest day's categories merged into the stored category dimension."""
    merged = _merged_categories(spark, root, _latest_facts(spark, root))
    out = stored(spark, merged, "dim-categories")
    _report_checks("upsert_categories", quality.category_checks(out))
    return out.select(*catalog.CATEGORY_COLUMNS)


def upsert_products(spark: SparkSession, root: str) -> DataFrame:
    """The latest day's products merged into the stored product dimension (new layout)."""
    facts = _latest_facts(spark, root)
    categories = stored(spark, _merged_categories(spark, root, facts), "dim-categories")
    day = incremental.latest_day(facts, "event_date")
    batch = catalog.product_dimension(day, categories)
    target = tables.read_table(spark, root, "stored_products")
    out = stored(spark, incremental.upsert(target, batch, "product_id"), "dim-products")
    _report_checks("upsert_products", quality.product_checks(out))
    return out.select(*catalog.PRODUCT_COLUMNS)


def file_by_file_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Replay landed files one load at a time into the raw log and the facts.

    Each load appends one file's well-formed rows to the raw log and then
    replaces the stored fact days from the stored mark on with the clean
    events of the whole log so far.  The loads are sequential by nature --
    each one's mark depends on the previous result -- so the driver steps
    through the file names, and every step is a distributed job.  A step
    costs the size of its file plus the days it rewrites: the log is kept
    as a deduplicated, day-partitioned state with per-day brand pairs, so
    the clean events from the mark on are read from the recent day folders
    only, while the brand rule still sees every day.
    """
    from cartwheel.streaming import tables as state_tables
    raw = raw_events(spark, root)
    log_path, state = scratch_path(spark, "raw-log"), scratch_path(spark, "clean-state")
    raw.write.mode("overwrite").parquet(log_path)
    state_tables.seed_clean_state(spark, raw, state)
    facts_path = _facts_at(spark, raw, "fct-events")
    rows = landing.loaded_lines(_landed_lines(spark, root))
    # One name per landed file, in name order.
    names = [r[0] for r in rows.select("file_name").distinct().orderBy("file_name").collect()]
    for step, name in enumerate(names):
        batch = rows.where(F.col("file_name") == name).select(*tables.RAW_EVENT_COLUMNS)
        tables.append_events(batch, log_path)
        state_tables.merge_clean_batch(spark, batch, state, step)
        mark = incremental.high_water_mark(spark.read.parquet(facts_path), "event_date")
        clean = state_tables.clean_events_view(spark, state, since=mark)
        tables.replace_days_since(events.event_facts(clean), facts_path, "event_date", mark, ["event_time"])
    return spark.read.parquet(facts_path).select(*events.FACT_COLUMNS)


def refresh_tables(spark: SparkSession, root: str, full: bool = False) -> DataFrame:
    """Rebuild or incrementally refresh every stored table in dependency order.

    Facts are refreshed from the stored mark on (or rebuilt with ``full``);
    categories and products are merged into the stored dimensions; users are
    merged by user_id; sessions, RFM and cohort churn are rebuilt in full.
    Returns one row per table: its name, rows and location.
    """
    from cartwheel.plans.refresh import refresh_all
    warehouse = scratch_path(spark, "warehouse")
    raw = raw_events(spark, root)
    if not full:
        # A first, full build; then the landed rows arrive and are refreshed in.
        refresh_all(spark, raw, root, warehouse, full=True)
        raw = raw.unionByName(landed_rows(spark, root))
    return refresh_all(spark, raw, root, warehouse, full=full)


def category_session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Raw sessions viewing, carting and buying per level-1 category, with step rates."""
    facts = build_facts(spark, root)
    return reports.category_session_funnel(facts, catalog.product_dimension(facts))


def category_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Sales, engagement, products and brands at every category level."""
    facts = build_facts(spark, root)
    return reports.category_drilldown(topics.product_user_totals(facts), catalog.product_dimension(facts))


def session_measures_by_value_bin(spark: SparkSession, root: str) -> DataFrame:
    """Session conversion, revenue and funnel rates by the owner's order value and lifetime revenue."""
    _, sess, _, _, customers = build_customers(spark, root)
    return reports.session_measures_by_value_bin(sess, customers)


# ---------------------------------------------------------------------------
# Repair after late files

def backfill_late_events(spark: SparkSession, root: str) -> DataFrame:
    """Stored facts repaired with late rows that the incremental load left out.

    The table then equals a full build over the raw log and all landed rows.
    The rows added and removed are logged per changed day.
    """
    from cartwheel.plans.refresh import repair_event_facts
    log_rows = raw_with_landed(spark, root)
    path = _facts_at(spark, raw_events(spark, root), "fct-events")
    refresh_event_facts(spark, log_rows, path)
    full = stored(spark, events.event_facts(events.clean_events(log_rows)), "event-facts")
    for day in repair_event_facts(spark, full, path).collect():  # a row per changed day
        log.info("%s: %d rows added, %d removed", *day)
    return spark.read.parquet(path).select(*events.FACT_COLUMNS)


# ---------------------------------------------------------------------------
# Keeping customers, and what they buy together

def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Products left in the cart, with price, category and the user's segment, for reminders."""
    facts, _, _, _, customers = build_customers(spark, root, events.FACT_COLUMNS)
    return retention.abandoned_carts(facts, catalog.product_dimension(facts), customers)


def repeat_purchase_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's first-time buyers who buy again in every later month."""
    facts = build_facts(spark, root, ["event_date", "user_id", "is_purchase", "revenue"])
    return retention.repeat_purchase_cohorts(facts)


def retention_targets(spark: SparkSession, root: str) -> DataFrame:
    """Customers at risk, with their value and favourite category, for retention offers."""
    facts, _, profiles = build_profiles(spark, root, events.FACT_COLUMNS)
    return retention.retention_targets(facts, catalog.product_dimension(facts), profiles, rfm.rfm_segments(profiles))


def purchase_prediction(spark: SparkSession, root: str, horizon: int = 60) -> DataFrame:
    """Chance that a customer buys within ``horizon`` days, tested on the log's last days.

    The model learns from the log as it stood ``horizon`` days before its end;
    ``bought_again`` tells what happened since.
    """
    raw = raw_events(spark, root)
    end = raw.agg(C.utc_date(F.max("event_time"))).first()[0] or dt.date(1970, 12, 31)  # any day for an empty log
    cut = end - dt.timedelta(days=horizon)
    next_day = cut + dt.timedelta(days=1)
    before = raw.where(F.col("event_time") < F.lit(f"{next_day} 00:00:00+00:00").cast("timestamp"))
    past = stored(spark, events.event_facts(events.clean_events(before)).select(
        "event_date", "user_id", "is_purchase"), "past-events")
    later = events.event_facts(events.clean_events(raw, since=next_day))
    return repurchase.with_outcome(repurchase.repurchase_chance(past, cut, horizon),
                                   repurchase.buyers_after(later, cut))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products bought in the same session, and how far above chance, for cross-selling."""
    gapped = sessions.event_gaps(build_facts(spark, root, sessions.INPUT_COLUMNS))
    return baskets.bought_together(stored(spark, baskets.baskets(gapped), "baskets"))


def brand_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Each brand's share of the revenue of its level-1 category."""
    facts = build_facts(spark, root, ["product_id", "brand", "category_id", "category_code", "revenue"])
    return reports.brand_share_by_category(facts, catalog.product_dimension(facts))


def session_owner_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Sessions with several users: the owner, each other user, and whether that one is left without sessions."""
    gapped = sessions.event_gaps(build_facts(spark, root, sessions.INPUT_COLUMNS))
    return accounts.session_owner_mismatch(stored(spark, accounts.session_users(gapped), "session-users"))


def linked_users(spark: SparkSession, root: str) -> DataFrame:
    """User accounts grouped by shared sessions, so that one shopper counts as one customer."""
    facts = events.event_facts(events.clean_events(raw_with_landed(spark, root)))
    return accounts.linked_users(stored(spark, facts.select(
        "user_session", "user_id", "is_purchase", "revenue"), "event-facts"))


# ---------------------------------------------------------------------------
# Jobs over stored tables and summaries

def refresh_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every stored table brought up to date with the landed rows; returns the rows that changed."""
    stored_tables = Warehouse(spark, scratch_path(spark, "warehouse"))
    stored_tables.refresh(raw_events(spark, root))
    return stored_tables.refresh(landed_rows(spark, root))


def rolling_uniques(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly active users, products and sessions, from a stored summary a day."""
    return uniques.rolling_uniques(stored(spark, uniques.day_summaries(facts_once(spark, root)), "day-uniques"))


def workbook_tables(spark: SparkSession, root: str) -> DataFrame:
    """The funnel, customer and category workbooks, filled from stored tables alone."""
    facts, sess, profiles, scores, _ = build_customers(spark, root, events.FACT_COLUMNS)
    products = stored(spark, catalog.product_dimension(facts), "dim-products")
    return workbook_rows({"event_facts": facts, "sessionize": sess, "product_dimension": products,
                          "user_profiles": profiles, "rfm_segments": scores}.__getitem__)


def event_measures_cube(spark: SparkSession, root: str) -> DataFrame:
    """All event measures by category, brand and customer segment in every combination, with subtotals."""
    facts, _, _, _, customers = build_customers(spark, root, events.FACT_COLUMNS)
    return cube.event_measures_cube(facts, catalog.product_dimension(facts), customers)

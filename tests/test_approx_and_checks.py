"""Error bounds of the approximate answers, and checks that fail on seeded faults."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from cartwheel.operators import approx, quality
from cartwheel.plans import jobs


@pytest.fixture(scope="module")
def root():
    return str(data_dir() / "sf0.01")


def test_daily_unique_users_within_bounds(spark, root):
    facts = jobs.build_facts(spark, root)
    exact = {r.event_date: r.n for r in facts.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("n")).collect()}
    for r in approx.approx_daily_unique_users(facts, exact_below=50).collect():
        truth = exact[r.event_date]
        if truth <= 100:
            assert r.unique_users_estimate == truth or abs(r.unique_users_estimate - truth) <= 0.05 * truth
        assert abs(r.unique_users_estimate - truth) <= 0.05 * truth
    small = approx.approx_daily_unique_users(facts).collect()
    assert all(r.unique_users_estimate == exact[r.event_date] for r in small
               if exact[r.event_date] <= 100)


def test_session_length_quantiles_rank_error(spark, root):
    sess = jobs._sessions(spark, root)
    values = sorted(r.session_length for r in sess.select("session_length").collect())
    n = len(values)
    for r in approx.approx_session_length_quantiles(sess).collect():
        positions = [i + 1 for i, v in enumerate(values) if v == r.session_length]
        assert positions, r
        assert min(abs(p - r.quantile * n) for p in positions) <= 0.01 * n
        assert r.sessions == n


def test_top_products_threshold(spark, root):
    facts = jobs.build_facts(spark, root)
    n = facts.count()
    counts = {r.product_id: r["count"] for r in facts.groupBy("product_id").count().collect()}
    out = {r.product_id: r.events_estimate for r in approx.approx_top_products(facts).collect()}
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in out
        if c < 0.009 * n:
            assert pid not in out
    for pid, est in out.items():
        assert abs(est - counts[pid]) <= 0.001 * n


def test_checks_fail_on_seeded_faults(spark):
    profiles = spark.createDataFrame(
        [("u1", "active", "weird_flag", -1.0), ("u1", "bogus", None, 5.0), (None, "active", None, None)],
        "user_id string, activity_status string, data_quality_flag string, total_revenue double")
    assert quality.check_unique(profiles, "user_id").count() == 2
    assert quality.check_not_null(profiles, "user_id").count() == 1
    assert quality.check_accepted_values(profiles, "activity_status",
                                         quality.ACTIVITY_STATUSES).count() == 1
    assert quality.check_non_negative(profiles, "total_revenue").count() == 1
    sessions = spark.createDataFrame([("s1", "u1"), ("s2", "ghost"), ("s3", None)],
                                     "session_id string, user_id string")
    assert quality.check_references(sessions, "user_id", profiles, "user_id").count() == 1


def test_clean_tables_pass_their_checks(spark, root):
    results = {r.check_name: r for r in jobs.user_profile_checks(spark, root).collect()}
    assert len(results) == 14
    assert results["unique_user_id"].passed
    facts = {r.check_name: r for r in jobs.event_fact_checks(spark, root).collect()}
    assert len(facts) == 11 and facts["unique_event_id"].passed


def test_freshness(spark):
    latest = dt.datetime(2020, 4, 15, 12, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(latest,)], "event_time timestamp")
    warn = quality.check_freshness(df, "event_time", "2020-04-16 12:00:01 UTC").first()
    ok = quality.check_freshness(df, "event_time", "2020-04-16 12:00:00 UTC").first()
    assert (warn.status, ok.status) == ("warn", "pass")
    assert ok.age_hours == pytest.approx(24.0)


def test_quality_report_covers_all_declared_tests(spark, root):
    assert jobs.quality_report(spark, root).count() == 71

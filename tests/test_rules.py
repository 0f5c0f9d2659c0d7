"""Boundaries of every rule, on small inputs built in the tests (made-up rows)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwheel.functions import columns as C
from cartwheel.operators import events, ranking, sessions
from cartwheel.sources.tables import RAW_EVENT_SCHEMA

UTC = dt.timezone.utc
BASE = dt.datetime(2020, 1, 1, tzinfo=UTC)


def raw_row(seconds, etype="view", product=1, category=10, code="a.b", brand="x", price=1.0,
            user=1, session="s"):
    return (BASE + dt.timedelta(seconds=seconds), etype, product, category, code, brand, price,
            user, session)


def test_duplicate_keeps_lowest_price_and_null_product_rows_do_not_drop_others(spark):
    raw = spark.createDataFrame([
        raw_row(0, price=5.0), raw_row(0, price=3.0), raw_row(0, price=None),
        raw_row(10, product=None, brand="p"), raw_row(11, product=None, brand="q"),
    ], RAW_EVENT_SCHEMA)
    deduped = events.dedupe_events(raw)
    assert sorted(r.price or 0 for r in deduped.where("product_id = 1").collect()) == [3.0]
    clean = events.clean_events(raw)
    assert clean.count() == 1  # product 1 survives; NULL products are dropped as unkeyed


def test_tied_times_after_a_long_gap_start_one_new_session(spark):
    raw = spark.createDataFrame([
        raw_row(0, product=1), raw_row(4000, product=2), raw_row(4000, product=3),
        raw_row(7600, product=4), raw_row(7601 + 3600, product=5),
    ], RAW_EVENT_SCHEMA)
    facts = events.event_facts(events.clean_events(raw))
    gaps = {r.product_id: r for r in sessions.event_gaps(facts).collect()}
    assert gaps["1"].seconds_since_previous is None and gaps["1"].new_split == 0
    assert (gaps["2"].seconds_since_previous, gaps["2"].new_split, gaps["2"].session_id) == \
        (4000, 1, "s_timeout_1")
    assert (gaps["3"].seconds_since_previous, gaps["3"].session_id) == (4000, "s_timeout_1")
    assert (gaps["4"].seconds_since_previous, gaps["4"].new_split) == (3600, 0)
    assert (gaps["5"].seconds_since_previous, gaps["5"].session_id) == (3601, "s_timeout_2")


def test_splits_match_a_plain_window_on_random_sessions(spark):
    rng = random.Random(7)
    rows = []
    for s in range(30):
        t = 0
        for _ in range(rng.randint(1, 40)):
            t += rng.choice([0, 1, 59, 3599, 3600, 3601, 7200, 86400 * 3])
            rows.append(raw_row(t, product=rng.randint(1, 5), user=s, session=f"s{s}",
                                etype=rng.choice(["view", "cart", "purchase"])))
    raw = spark.createDataFrame(rows, RAW_EVENT_SCHEMA)
    facts = events.event_facts(events.clean_events(raw)).cache()
    ours = {r.event_id: (r.seconds_since_previous, r.split_ordinal)
            for r in sessions.event_gaps(facts).collect()}
    # Brute force: previous distinct time and running count of split times per raw session.
    t = F.unix_micros("event_time")
    w = Window.partitionBy("user_session").orderBy(t).rangeBetween(Window.unboundedPreceding, -1)
    gap = F.floor((t - F.max(t).over(w)) / 1_000_000).cast("long")
    flagged = facts.withColumn("gap", gap).withColumn(
        "split_time", F.when(F.col("gap") > 3600, F.col("event_time")))
    w2 = Window.partitionBy("user_session").orderBy(t).rangeBetween(Window.unboundedPreceding, 0)
    brute = flagged.withColumn("ordinal", F.size(F.collect_set("split_time").over(w2)))
    for r in brute.collect():
        assert ours[r.event_id] == (r.gap, r.ordinal)


@pytest.mark.parametrize("days,expected", [
    (30, "active"), (31, "declining"), (45, "declining"), (46, "at_risk"), (60, "at_risk"),
    (61, "churned")])
def test_activity_status_boundaries(spark, days, expected):
    df = spark.createDataFrame([(1, days, days)], "pc long, dp long, da long")
    assert df.select(C.activity_status("pc", "dp", "da")).first()[0] == expected


def test_prospect_and_outlier_flags(spark):
    df = spark.createDataFrame([(0, None, None, 1, 200), (1, 70, 10, 1, 201), (2, 0, 0, 0, 5)],
                               "pc long, dp long, da long, sc long, ec long")
    out = df.select(C.activity_status("pc", "dp", "da").alias("s"),
                    C.user_quality_flag("sc", "ec").alias("q")).collect()
    assert [(r.s, r.q) for r in out] == [("prospect", None), ("at_risk", "anomalous_session_ratio"),
                                         ("active", "missing_sessions")]


@pytest.mark.parametrize("length,n,tier", [
    (149, 3, "Low"), (150, 3, "Medium"), (600, 10, "Medium"), (601, 3, "High"),
    (150, 11, "High"), (601, 2, "Low")])
def test_quality_tier(spark, length, n, tier):
    df = spark.createDataFrame([(length, n)], "l long, n long")
    assert df.select(C.quality_tier("l", "n")).first()[0] == tier


def test_length_buckets_and_bins(spark):
    df = spark.createDataFrame([(60,), (61,), (300,), (301,), (600,), (601,)], "l long")
    assert [r[0] for r in df.select(C.length_bucket("l")).collect()] == [
        "Very Short (0-60s)", "Short (61-300s)", "Short (61-300s)", "Medium (301-600s)",
        "Medium (301-600s)", "Long (600+s)"]
    v = spark.createDataFrame([(49.99,), (50.0,), (399.99,), (400.0,), (None,)], "v double")
    assert [r[0] for r in v.select(C.order_value_bin("v")).collect()] == [
        "$0-50", "$50-100", "$200-400", "$400+", None]


@pytest.mark.parametrize("n", list(range(1, 23)))
def test_ntile_matches_the_builtin(spark, n):
    df = spark.range(1, n + 1).withColumn("n", F.lit(n))
    ours = df.select(ranking.ntile_of("id", "n")).collect()
    builtin = df.select(F.ntile(5).over(Window.orderBy("id"))).collect()
    assert [r[0] for r in ours] == [r[0] for r in builtin]


def test_quintile_sizes(spark):
    for n, sizes in [(1, [1]), (4, [1, 1, 1, 1]), (7, [2, 2, 1, 1, 1])]:
        df = spark.range(1, n + 1).withColumn("n", F.lit(n))
        counts = df.select(ranking.ntile_of("id", "n").alias("t")).groupBy("t").count()
        assert [r["count"] for r in counts.orderBy("t").collect()] == sizes


def test_global_row_number_is_exact_and_total(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 1, 1, 2, 3]), f"u{i:04d}") for i in range(2000)]  # a hot leading value
    df = spark.createDataFrame(rows, "k long, u string")
    order = [F.col("k").desc(), F.col("u").asc()]
    ours = {r.u: r.rn for r in ranking.global_row_number(df, order, "rn", num_partitions=7).collect()}
    builtin = {r.u: r.rn for r in df.select("u", F.row_number().over(
        Window.orderBy(*order)).alias("rn")).collect()}
    assert ours == builtin


def test_percent_rank_score_shares_ties(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate([1, 1, 1, 2, 2, 3, 5, 8, 8, 13])],
                               "u long, c long")
    ours = {r.u: r.f for r in ranking.percent_rank_score(df, "c", "f").collect()}
    pr = df.select("u", F.percent_rank().over(Window.orderBy("c")).alias("p")).collect()
    for r in pr:
        expected = 1 if r.p < 0.2 else 2 if r.p < 0.4 else 3 if r.p < 0.6 else 4 if r.p < 0.8 else 5
        assert ours[r.u] == expected


def test_earlier_total_excludes_ties(spark):
    df = spark.createDataFrame([("a", 1, 2), ("a", 1, 3), ("a", 5, 1), ("a", 86_400_000_001, 4),
                                ("b", 1, 7)], "k string, t long, v long")
    out = {(r.k, r.t): r.before for r in ranking.earlier_total(df, "k", "t", "v", "before",
                                                               bucket_us=10).collect()}
    assert out == {("a", 1): 0, ("a", 5): 5, ("a", 86_400_000_001): 6, ("b", 1): 0}


def _profiles(spark, rows):
    return spark.createDataFrame(rows, "user_id string, purchase_count long, "
                                       "first_purchase_date date, last_purchase_date date")


def test_round_div_half_away_from_zero(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (1, 3), (2, 3), (7, 0)], "n long, d long")
    assert [r[0] for r in df.select(C.round_div("n", "d")).collect()] == [3, -3, 0, 1, None]


def _hist(spark, rows):
    return spark.createDataFrame(rows, "user_id string, seg string, score long, note string, "
                                       "version_id string, updated_at timestamp, "
                                       "valid_from timestamp, valid_to timestamp")


def test_fan_out_counts_each_user_once(spark):
    from cartwheel.operators import reports
    sess = spark.createDataFrame([("s1", "u1", "Low"), ("s2", "u1", "Low"), ("s3", "u1", "Low"),
                                  ("s4", "u2", "Low")], "session_id string, user_id string, "
                                                        "quality_tier string")
    scores = spark.createDataFrame([("u1", 5, 5, 5, 15), ("u2", 1, 1, 1, 3)],
                                   "user_id string, recency_score long, frequency_score long, "
                                   "monetary_score long, rfm_score long")
    r = reports.rfm_averages_by_quality_tier(sess, scores).first()
    assert (r.sessions, r.users, r.scored_users, r.avg_rfm_score) == (4, 2, 2, 9.0)

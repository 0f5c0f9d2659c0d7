"""An 18-row event log built in the test, with every result worked out by hand.

The rows are made up for the test: a few shoppers, a product whose brand
differs only in case, a product that gains a second brand on a row without a
session, gaps of exactly 3600 and 3601 seconds, a shared session id, and a
row without a product.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cartwheel.operators import catalog, events, rfm, sessions, topics, users
from cartwheel.sources.tables import RAW_EVENT_SCHEMA

UTC = dt.timezone.utc


def _t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


ROWS = [
    ("2020-01-01 10:00:00", "view", 1, 100, "Home.Kitchen.Kettle", "Acme", 10.00, 1, "a"),
    ("2020-01-01 10:00:00", "view", 1, 100, "Home.Kitchen.Kettle", "Acme", 10.00, 1, "a"),
    ("2020-01-01 11:00:00", "cart", 1, 100, "home.kitchen.kettle", "ACME", 10.00, 1, "a"),
    ("2020-01-01 12:00:01", "purchase", 1, 100, "home.kitchen.kettle", "acme", 10.00, 1, "a"),
    ("2020-01-02 23:59:00", "view", 2, 200, None, None, 25.50, 2, "b"),
    ("2020-01-03 00:01:00", "purchase", 2, 200, None, None, 25.50, 2, "b"),
    ("2020-04-20 09:00:00", "purchase", 2, 200, None, "zed", 25.50, 2, "c"),
    ("2020-01-10 09:00:00", "purchase", 4, 400, "a.b.c.d.e", "bolt", 100.00, 3, "d"),
    ("2020-02-10 09:00:00", "purchase", 4, 400, "a.b.c.d.e", "bolt", 100.00, 3, "e"),
    ("2020-04-29 09:00:00", "view", 4, 400, "a.b.c.d.e", "bolt", 100.00, 3, "f"),
    ("2020-03-16 09:00:00", "purchase", 1, 100, "home.kitchen.kettle", "acme", 12.00, 4, "g"),
    ("2020-04-30 09:00:00", "purchase", 4, 400, "a.b.c.d.e", "bolt", 400.00, 5, "h"),
    ("2020-02-01 09:00:00", "view", 1, 100, "home.kitchen.kettle", "acme", 10.00, 9, "i"),
    ("2020-02-01 09:00:30", "view", 1, 100, "home.kitchen.kettle", "acme", 10.00, 10, "i"),
    ("2020-02-02 09:00:00", "purchase", 3, 300, "toys", "red", 5.00, 6, "j"),
    ("2020-02-02 09:05:00", "view", 3, 300, "toys", "blue", 5.00, 6, None),
    ("2020-02-03 09:00:00", "view", 1, 100, "home.kitchen.kettle", "acme", 10.00, 7, None),
    ("2020-02-03 09:00:00", "view", None, 100, "home.kitchen.kettle", "acme", 10.00, 8, "k"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([(_t(r[0]),) + r[1:] for r in ROWS], RAW_EVENT_SCHEMA)


@pytest.fixture(scope="module")
def built(raw):
    facts = events.event_facts(events.clean_events(raw)).cache()
    sess = sessions.sessionize(facts).cache()
    profiles = users.user_profiles(facts, sess).cache()
    scores = rfm.rfm_segments(profiles).cache()
    return facts, sess, profiles, scores


def test_dedupe_and_clean_counts(raw, built):
    assert events.dedupe_events(raw).count() == 17
    facts = built[0]
    assert facts.count() == 13
    assert facts.where("product_id = '3'").count() == 0  # second brand on a sessionless row
    assert facts.where("product_id = '1'").count() > 0  # brands differ only in case
    revenue = facts.agg({"revenue": "sum"}).first()[0]
    assert revenue == pytest.approx(673.00)


def test_multi_brand_products(raw):
    rows = events.multi_brand_products(events.dedupe_events(raw)).collect()
    assert [(r.product_id, r.brand_count, r.first_brand, r.last_brand) for r in rows] == [
        ("3", 2, "blue", "red")]


def test_sessions(built):
    sess = {r.session_id: r for r in built[1].collect()}
    assert set(sess) == {"a", "a_timeout_1", "b", "c", "d", "e", "f", "g", "h", "i"}
    expect = {  # id: (user, events, seconds, revenue, stage)
        "a": ("1", 2, 3600, None, "cart"),
        "a_timeout_1": ("1", 1, 0, 10.0, "purchase"),
        "b": ("2", 2, 120, 25.5, "purchase"),
        "c": ("2", 1, 0, 25.5, "purchase"),
        "d": ("3", 1, 0, 100.0, "purchase"),
        "e": ("3", 1, 0, 100.0, "purchase"),
        "f": ("3", 1, 0, None, "view"),
        "g": ("4", 1, 0, 12.0, "purchase"),
        "h": ("5", 1, 0, 400.0, "purchase"),
        "i": ("9", 2, 30, None, "view"),
    }
    for sid, (user, n, secs, rev, stage) in expect.items():
        r = sess[sid]
        assert (r.user_id, r.event_count, r.session_length, r.total_revenue, r.funnel_stage) == \
            (user, n, secs, rev, stage), sid


def test_funnel_counts(built):
    sess = built[1]
    totals = sess.agg({"reached_view": "sum", "reached_cart": "sum", "reached_purchase": "sum"}).first()
    assert (totals["sum(reached_view)"], totals["sum(reached_cart)"],
            totals["sum(reached_purchase)"]) == (4, 1, 7)


def test_profiles_and_segments(built):
    _, _, profiles, scores = built
    p = {r.user_id: r for r in profiles.collect()}
    s = {r.user_id: r for r in scores.collect()}
    expect = {  # user: (sessions, purchases, revenue, days activity, days purchase, status)
        "1": (2, 1, 10.0, 120, 120, "churned"),
        "2": (2, 2, 51.0, 10, 10, "active"),
        "3": (3, 2, 200.0, 1, 80, "at_risk"),
        "4": (1, 1, 12.0, 45, 45, "declining"),
        "5": (1, 1, 400.0, 0, 0, "active"),
        "9": (1, 0, None, 89, None, "prospect"),
        "10": (0, 0, None, 89, None, "prospect"),
    }
    for uid, (n_s, n_p, rev, da, dp, status) in expect.items():
        r = p[uid]
        assert (r.session_count, r.purchase_count, r.total_revenue, r.days_since_last_activity,
                r.days_since_last_purchase, r.activity_status) == (n_s, n_p, rev, da, dp, status), uid
    assert p["10"].data_quality_flag == "missing_sessions"
    rfm_expect = {"1": (1, 1, 1, "Lost"), "2": (4, 4, 3, "Loyal Customers"),
                  "3": (2, 4, 4, "At Risk"), "4": (3, 1, 2, "Promising"),
                  "5": (5, 1, 5, "Recent Customers")}
    for uid, (r_, f_, m_, seg) in rfm_expect.items():
        row = s[uid]
        assert (row.recency_score, row.frequency_score, row.monetary_score, row.rfm_segment) == \
            (r_, f_, m_, seg), uid
    assert set(s) == set(rfm_expect)
    customers = {r.user_id: r for r in topics.customers_wide(profiles, scores).collect()}
    assert customers["9"].rfm_segment_inclusive == "No RFM Score"


def test_dimensions(built):
    facts = built[0]
    cats = {r.raw_category_id: r for r in catalog.category_dimension(facts).collect()}
    c = cats["400"]
    assert (c.category_lvl_1, c.category_lvl_2, c.category_lvl_3, c.category_lvl_4) == \
        ("a", "b", "c", "d")
    products = {r.product_id: r for r in catalog.product_dimension(facts).collect()}
    assert products["2"].brand is None  # two NULL-brand rows beat one 'zed'

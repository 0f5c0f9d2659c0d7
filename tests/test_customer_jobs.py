"""Repairs, linked accounts, predictions, weekly snapshots and quality checks on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cartwheel.operators import accounts, graph, repurchase
from cartwheel.plans import jobs
from cartwheel.sources import tables

HISTORY = "version_id string, updated_at timestamp, valid_from timestamp, valid_to timestamp"


def event(day: int, product: int, brand: str | None = "b", user: int | None = 1, kind="view", month=3, price=5.0):
    time = dt.datetime(2020, month, day, 12, 0, product % 60, tzinfo=dt.timezone.utc)
    return time, kind, product, product * 10, f"c{product}.x", brand, price, user, f"s{month}-{day}-{user}"


def raw(spark, rows):
    return spark.createDataFrame(rows, tables.RAW_EVENT_SCHEMA)


def test_long_chains_of_linked_accounts(spark):
    chain = [(f"s{k}", str(u), 0, None) for k in range(12) for u in (k + 10, k + 11)]
    rows = [*chain, ("t", "90", 1, 2.5), ("t", None, 1, 9.0), ("s3", "13", 1, 4.0)]
    facts = spark.createDataFrame(rows, "user_session string, user_id string, is_purchase long, revenue double")
    out = {r.user_id: tuple(r)[1:] for r in accounts.linked_users(facts).collect()}
    assert out == {**{str(u): ("10", 13, 1, 4.0) for u in range(10, 23)}, "90": ("90", 1, 1, 2.5)}


def test_components_of_a_graph_without_links(spark):
    assert graph.components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_chance_of_another_purchase_ignores_the_future(spark, tmp_path):
    # everybody bought in October, two thirds again in December; the log ends on 15 March
    rows = [event(1 + u % 28, u, user=u, kind="purchase", month=m) for u in range(60)
            for m in ((10, 12) if u % 3 else (10,))]
    rows = [(r[0].replace(year=2019), *r[1:]) for r in rows]
    chances = []
    for name, later in (("a", [event(15, 1, user=1, kind="purchase")]), ("b", [event(15, 2, user=2)])):
        root = str(tmp_path / name)
        raw(spark, rows + later).write.parquet(f"{root}/raw_events.parquet")
        out = {r.user_id: (r.probability, r.bought_again) for r in jobs.purchase_prediction(spark, root).collect()}
        assert len(out) == 60 and all(0 <= p <= 1 for p, _ in out.values())
        chances.append({u: round(p, 9) for u, (p, _) in out.items()})
        assert out["1"][1] == (1 if name == "a" else 0)
    assert chances[0] == chances[1]


def test_chance_without_anything_to_learn_from(spark):
    facts = spark.createDataFrame([("1", 1, dt.date(2020, 1, 1)), ("2", 0, dt.date(2020, 1, 1))],
                                  "user_id string, is_purchase long, event_date date")
    [row] = repurchase.repurchase_chance(facts, dt.date(2020, 1, 31)).collect()
    assert (row.user_id, row.probability) == ("1", pytest.approx(0.25))


def test_chance_in_a_session_that_has_observed_counts(spark):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    # every second customer comes back after a month
    rows = [(str(u), 1, dt.date(2020, month, 1 + u % 20)) for u in range(40) for month in ((1, 2) if u % 2 else (1,))]
    facts = spark.createDataFrame(rows, "user_id string, is_purchase long, event_date date")
    chances = {r.user_id: r.probability for r in repurchase.repurchase_chance(facts, dt.date(2020, 2, 28), 30).collect()}
    assert len(chances) == 40 and all(0 < p < 1 for p in chances.values())


def small_shop(spark, root):
    rows = [event(1, 1, user=1, kind="purchase"), event(2, 2, user=2, kind="purchase"), event(3, 3, user=3),
            event(3, 4, user=None), event(4, 4, user=3, kind="refund", price=-1.0)]
    raw(spark, rows).write.parquet(f"{root}/raw_events.parquet")


def test_weekly_snapshots_open_and_close_versions(spark, tmp_path):
    root = str(tmp_path)
    small_shop(spark, root)
    start = dt.datetime(2020, 3, 1)
    # user 1 has another segment now, user 9 is gone and stays as it was
    past = [(u, 9, 9, 9, 27, "Old Label", u, start, start, None) for u in ("1", "9")]
    spark.createDataFrame(past, "user_id string, recency_score long, frequency_score long, monetary_score long, "
                                f"rfm_score long, rfm_segment string, {HISTORY}").write.parquet(
        f"{root}/rfm_history.parquet")
    spark.createDataFrame([], "user_id string, activity_status string, is_churned long, customer_ltv double, "
                              f"purchase_count long, {HISTORY}").write.parquet(f"{root}/status_history.parquet")
    out = {tuple(r) for r in jobs.weekly_snapshots(spark, root).select(
        "history", "versions_before", "versions_after", "opened", "closed").collect()}
    assert out == {("rfm", 2, 4, 2, 1), ("status", 0, 3, 3, 0)}


def test_quality_report_names_each_failing_test(spark, tmp_path):
    small_shop(spark, str(tmp_path))
    failed = {(r.table_name, r.check_name): r.failing_rows
              for r in jobs.quality_report(spark, str(tmp_path)).where("not passed").collect()}
    assert failed[("event_facts", "not_null_user_id")] == 1
    assert failed[("user_profiles", "not_null_user_id")] == 1
    assert failed[("raw_events", "not_null_user_id")] == 1
    assert {name for table, name in failed if table == "clean_events"} == {
        "not_null_user_id", "accepted_values_event_type"}
    assert not [name for table, name in failed if table in ("product_dimension", "category_dimension")]

"""How often the steps over the whole event log move its rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartwheel.operators import cube, events, sessions, topics
from cartwheel.plans import jobs
from cartwheel.sources import tables


def log(spark):
    start = dt.datetime(2020, 3, 1, 10, tzinfo=dt.timezone.utc)
    # the third product has two brands
    rows = [(start + dt.timedelta(minutes=25 * n), "view", n % 3, 1, "c", "xy"[n % 2 if n % 3 == 2 else 0], 5.0, 1, "s")
            for n in range(12)]
    return spark.createDataFrame(rows + rows[:4], tables.RAW_EVENT_SCHEMA)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_shuffles_the_log_once(spark):
    clean = events.clean_events(log(spark))
    assert plan(clean).count(" Exchange ") == 1
    assert sorted(r.product_id for r in clean.collect()) == ["0"] * 4 + ["1"] * 4


def test_sessions_are_made_without_a_join_of_events(spark):
    facts = events.event_facts(events.clean_events(log(spark))).localCheckpoint()
    found = sessions.sessionize(facts)
    assert "Join" not in plan(found)
    # products seen in several hours count once
    assert [(r.session_id, r.event_count, r.unique_product_count) for r in found.collect()] == [("s", 8, 2)]


def test_gaps_join_events_with_hours_only(spark):
    facts = events.event_facts(events.clean_events(log(spark))).localCheckpoint()
    found = sessions.event_gaps(facts)
    assert plan(found).count("Join") == 1
    assert sorted(r.seconds_since_previous for r in found.where("seconds_since_previous is not null").collect()) == [
        1500] * 4 + [3000] * 3


def test_cube_joins_the_events_once_and_shuffles_no_eightfold_rows(spark):
    facts = events.event_facts(events.clean_events(log(spark))).localCheckpoint()
    products = spark.createDataFrame([("0", "x", "c"), ("1", "y", "c")], "product_id string, brand string, category_lvl_1 string")
    customers = spark.createDataFrame([("1", "active", "Loyal")],
                                      "user_id string, activity_status string, rfm_segment_inclusive string")
    found = cube.event_measures_cube(facts, products, customers)
    assert "Join" not in plan(found)
    # one for the sums, two for each kind of id, one for the whole
    assert plan(found).count(" Exchange ") == 8
    total = found.where("not by_category and not by_brand and not by_segment").first()
    assert (total.unique_users, total.unique_products, total.unique_sessions) == (1, 2, 1)
    assert found.count() == 12


def test_sessions_move_once_after_their_hours_are_summed(spark):
    start = dt.datetime(2020, 3, 1, 10, tzinfo=dt.timezone.utc)
    # the second raw id is what the later split of the first one is called
    rows = [(start, "view", 1, 1, "c", "x", 5.0, 1, "s"), (start + dt.timedelta(hours=3), "view", 2, 1, "c", "x", 5.0, 1, "s"),
            (start, "view", 3, 1, "c", "x", 5.0, 2, "s_timeout_1")]
    facts = events.event_facts(events.clean_events(spark.createDataFrame(rows, tables.RAW_EVENT_SCHEMA))).localCheckpoint()
    found = sessions.sessionize(facts)
    assert plan(found).count(" Exchange ") == 2
    assert {(r.session_id, r.event_count, r.unique_product_count, r.user_id) for r in found.collect()} == {
        ("s", 1, 1, "1"), ("s_timeout_1", 2, 2, "2")}


def test_unread_attributes_are_not_shuffled(spark):
    raw = log(spark)
    dealt = events.clean_events(raw, columns=["price"])
    shuffled = plan(dealt).split(" Exchange ")[1].split("Scan")[0]
    assert "category" not in shuffled and "brand" not in shuffled
    assert sorted(dealt.collect()) == sorted(events.clean_events(raw).select(*dealt.columns).collect())


def test_facts_by_day_are_written_without_another_shuffle(spark, tmp_path):
    raw = log(spark)
    dealt = events.event_facts(events.clean_events(raw, by_day=True))
    assert plan(tables._by_day_ranges(dealt, "event_date", ["event_time"], together=True)).count(" Exchange ") == 1
    path = str(tmp_path / "facts")
    tables.write_partitioned(dealt, path, "event_date", ["event_time"], together=True)
    stored = spark.read.parquet(path).select(*events.FACT_COLUMNS)
    assert sorted(stored.collect()) == sorted(events.event_facts(events.clean_events(raw)).collect())


def test_stored_days_are_replaced_without_another_copy(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "part int, value string")
    path = str(tmp_path / "table")
    tables.create_parts(rows, path, "part")
    new = tables.staged(rows.where("part < 3").selectExpr("part", "upper(value) value").where("part != 2"), "new")
    monkeypatch.setattr(tables, "staged", None)
    tables.replace_parts(new, path, "part", [1, 2], together=True)
    assert sorted((r.part, r.value) for r in spark.read.parquet(path).collect()) == [(1, "A"), (3, "c")]


def test_wide_events_move_without_ids_and_flags(spark):
    facts = events.event_facts(events.clean_events(log(spark))).localCheckpoint()
    products = spark.createDataFrame([("0", "x", "c")], "product_id string, brand string, category_lvl_1 string")
    customers = spark.createDataFrame([("1", "active", "Loyal")],
                                      "user_id string, activity_status string, rfm_segment_inclusive string")
    wide = topics.events_wide(facts, products, customers)
    below = plan(wide).split("Join", 1)[1]
    assert "md5" in plan(wide) and not any(f"{c}#" in step for c in ("event_id", "revenue", "is_view")
                                           for step in below.splitlines() if "Project" in step)
    same = ["event_id", "event_date", "event_type", "user_id", "price", "revenue", "is_purchase", "is_cart_add", "is_view"]
    assert sorted(wide.select(*same).collect()) == sorted(facts.select(*same).collect())
    assert {(r.product_id, r.product_brand, r.rfm_segment_inclusive) for r in wide.collect()} == {
        ("0", "x", "Loyal"), ("1", None, "Loyal")}


def test_products_of_a_session_in_one_hour_are_not_laid_out(spark):
    start = dt.datetime(2020, 3, 1, 10, tzinfo=dt.timezone.utc)
    # the second session goes on in the next hour
    rows = [(start + dt.timedelta(minutes=minute), "view", product, 1, "c", "x", 5.0, 1, session)
            for session, minute, product in [("a", 1, 1), ("a", 2, 2), ("a", 3, 3), ("b", 50, 1), ("b", 51, 2), ("b", 65, 2)]]
    facts = events.event_facts(events.clean_events(spark.createDataFrame(rows, tables.RAW_EVENT_SCHEMA))).localCheckpoint()
    buckets = sessions.dealt_by_root(sessions.bucket_totals(facts)).withColumn("session_id", F.col("user_session"))
    assert sorted(sessions.product_rows(buckets).select("session_id", "product_id").collect(), key=str) == [
        ("a", None), ("b", "1"), ("b", "2"), ("b", "2")]
    assert {(r.session_id, r.event_count, r.unique_product_count) for r in sessions.sessionize(facts).collect()} == {
        ("a", 3, 3), ("b", 3, 2)}


def test_a_list_of_products_above_sparks_byte_limit_moves_no_events(spark):
    raw, limit = log(spark), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        assert plan(events.clean_events(raw)).count(" Exchange ") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_session_labels_store_no_facts(spark, tmp_path, monkeypatch):
    log(spark).write.parquet(str(tmp_path / "raw_events.parquet"))
    monkeypatch.setattr(jobs, "stored", None)
    assert [r.session_id for r in jobs.session_labels(spark, str(tmp_path)).collect()] == ["s"]


def test_purchase_history_stores_sessions_only(spark, tmp_path, monkeypatch):
    log(spark).write.parquet(str(tmp_path / "raw_events.parquet"))
    names, store = [], jobs.stored
    monkeypatch.setattr(jobs, "stored", lambda s, df, name: names.append(name) or store(s, df, name))
    assert jobs.purchase_history_group(spark, str(tmp_path)).count() == 1
    assert names == ["sessions"]


def test_quality_report_cleans_the_log_once(spark, tmp_path, monkeypatch):
    log(spark).write.parquet(str(tmp_path / "raw_events.parquet"))
    cleaned, clean = [], events.clean_events
    monkeypatch.setattr(events, "clean_events", lambda *a, **b: cleaned.append(1) or clean(*a, **b))
    report = jobs.quality_report(spark, str(tmp_path))
    assert len(cleaned) == 1
    assert all(r.passed for r in report.where("table_name in ('clean_events', 'event_facts')").collect())

"""Refreshed tables equal a full build, and only what changes is written."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from cartwheel.operators import  sessions, users
from cartwheel.session import scratch_path
from cartwheel.sources import tables


def event(minute, day=1, product=1, session="s1", user=7, kind="view", brand="a", category=None, code=None, price=5.0):
    """A raw event of March 2020, made up for the test."""
    category = product * 10 if category is None else category
    return (dt.datetime(2020, 3, day) + dt.timedelta(minutes=minute), kind, product, category, code or f"c{category}.x",
            brand, price, user, session)


def raw(spark, rows):
    return spark.createDataFrame(rows, tables.RAW_EVENT_SCHEMA)


def content(table):
    return sorted((tuple(r) for r in table.select(*sorted(table.columns)).collect()), key=repr)


def files(path):
    return {p for p in Path(path.replace("file:", "")).rglob("*.parquet")}


FIRST = [
    event(0), event(50), event(170), event(200, kind="purchase"),               # s1 has a gap of two hours
    event(0, day=2, product=2, session="s2", user=8), event(5, day=2, product=3, session="s2", user=8),
    event(9, day=3, product=4, session="s3", user=9, category=20, kind="purchase"),
    event(9, day=4, product=5, session="s1_timeout_1", user=None),
]
#: Rows that arrive together, and what they do.
LATE = [event(110)]  # joins two sessions
ARRIVALS = [
    [event(0, product=2, session="s3", user=9),                      # splits s3 before its only session
     event(1, day=5, product=2, session="s6", category=20, code="aa.b")],  # gives a category another code
    [event(3, day=5, product=3, session="s5", brand="other")],      # gives a product a second brand
    [event(3, day=5, product=3, session="s5", brand="a", price=1.0), *FIRST[:2]],  # wins over it: one brand again
]


def test_merging_one_user_leaves_other_buckets_alone(spark):
    path = scratch_path(spark, "merge-test")
    people = spark.createDataFrame([(str(i), i) for i in range(40)] + [(None, -1)], "user_id string, n int")
    tables.write_partitioned(tables.bucketed(people, "user_id", 8), path, "bucket")
    before = files(path)
    batch = spark.createDataFrame([("7", 700), ("8", 8)], "user_id string, n int")
    changed = tables.merge_buckets(batch, path, "user_id", 8)
    assert {(r.user_id, r.side) for r in changed.collect()} == {("7", -1), ("7", 1)}
    assert len({p.parent for p in before - files(path)}) == 1
    assert dict(spark.read.parquet(path).select("user_id", "n").collect()) == {
        **{str(i): i for i in range(40)}, "7": 700, None: -1}
    tables.merge_buckets(spark.createDataFrame([(None, 5), ("new", 6)], "user_id string, n int"), path, "user_id", 8)
    merged = dict(spark.read.parquet(path).select("user_id", "n").collect())
    assert (merged[None], merged["new"], len(merged)) == (5, 6, 42)

"""A stored history equals one that is rewritten whole, and closed versions keep their files."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from cartwheel.plans import histories
from cartwheel.session import scratch_path

SCHEMA = "user_id string, level int"
AT = [dt.datetime(2020, 3, day, 1, tzinfo=dt.timezone.utc) for day in (1, 8, 15, 22)]


def people(spark, levels):
    return spark.createDataFrame([(str(user), level) for user, level in levels.items()], SCHEMA)


def content(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)


def files(path):
    return {p for p in Path(path.replace("file:", "")).rglob("*.parquet")}


def test_a_new_history_has_no_closed_versions(spark):
    path = scratch_path(spark, "history-test")
    none = people(spark, {}).selectExpr("*", "'' version_id", "timestamp'2020-01-01' updated_at",
                                        "timestamp'2020-01-01' valid_from", "timestamp'2020-01-01' valid_to")
    histories.store_history(none, path)
    for level, at in ((1, AT[0]), (2, AT[1])):
        histories.record_versions(people(spark, {5: level}), path, ["level"], at)
    assert [(r.level, r.valid_to is None) for r in histories.read_history(spark, path).orderBy("level").collect()] == [
        (1, False), (2, True)]

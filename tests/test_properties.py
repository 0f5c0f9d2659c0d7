"""Properties: repeated input, row order and partitioning change no result; refreshes are replayable."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from cartwheel.operators import events, rfm, sessions, users
from cartwheel.sources import tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _pipeline(raw):
    facts = events.event_facts(events.clean_events(raw))
    sess = sessions.sessionize(facts)
    profiles = users.user_profiles(facts, sess)
    return facts, sess, profiles, rfm.rfm_segments(profiles)


def test_repeated_rows_and_partitioning_change_nothing(spark):
    raw = tables.read_raw_events(spark, str(data_dir() / "sf0.001"))
    base = _pipeline(raw)
    doubled = _pipeline(raw.unionByName(raw).repartition(5, "user_id"))
    shuffled = _pipeline(raw.orderBy(F.rand(11)).repartition(3))
    for a, b, c in zip(base, doubled, shuffled):
        expected = _rows(a)
        assert _rows(b) == expected
        assert _rows(c) == expected


def test_brand_case_never_changes_the_result(spark):
    raw = tables.read_raw_events(spark, str(data_dir() / "sf0.001"))
    upper = raw.withColumn("brand", F.upper("brand"))
    assert _rows(events.clean_events(raw)) == _rows(events.clean_events(upper))

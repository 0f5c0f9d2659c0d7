"""Landed CSV files: parsing rules, batch and streaming loads, restarts, incremental facts.

The small CSV files written here are made up for the tests, including
deliberately malformed lines.
"""

from __future__ import annotations

import csv
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from cartwheel.operators import events
from cartwheel.plans import jobs
from cartwheel.sources import landing, tables

HEADER = landing.EVENT_CSV_HEADER
GOOD = [
    "2020-04-16 02:09:53 UTC,view,10,20,sport,\"wex, grazu & co\",691.78,5,s1",
    "2020-04-16 02:10:00 UTC,purchase,10,20,sport,\"wex, grazu & co\",691.78,5,s1",
    "2020-04-16 02:11:00 UTC, VIEW,11,,,,,6,",
]
BAD = {
    "2020-03-20 01:49:23 UTC,view,10000267,2053013557933180790,sport,bridor,106.30": "field_count",
    "2020/04/16 01:16,view,1,2,a,b,5.0,3,s": "bad_time",
    "2020-04-16 08:17:13 UTC,cart,1,2,a,b,n/a,3,s": "bad_number",
    "2020-04-16 10:54:55 UTC,view,1,2,a,b,1.0,3,s,1": "field_count",
    "2020-04-16 10:54:55 UTC,view,1.5,2,a,b,1.0,3,s": "bad_number",
}


def _brute_reason(line: str):
    fields = next(csv.reader([line]))
    if len(fields) != 9:
        return "field_count"
    if fields[0] and not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC", fields[0]):
        return "bad_time"
    for i in (2, 3, 7):
        if fields[i] and not re.fullmatch(r"-?\d+", fields[i]):
            return "bad_number"
    if fields[6]:
        try:
            float(fields[6])
        except ValueError:
            return "bad_number"
    return None


def _lines_df(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_line_rules_on_made_up_lines(spark):
    lines = _lines_df(spark, {"f1.csv": [HEADER, *GOOD, *BAD, ""]})
    parsed = {r.line: r for r in landing.parse_event_lines(lines).collect()}
    for line in GOOD:
        assert parsed[line].reason is None
    for line, reason in BAD.items():
        assert parsed[line].reason == reason
    spaced = parsed[GOOD[2]]
    assert spaced.event_type == " VIEW" and spaced.category_id is None and spaced.user_session is None
    assert parsed[GOOD[0]].brand == "wex, grazu & co"


def test_line_rules_match_a_brute_force_parser(spark):
    lines = tables.read_table(spark, str(data_dir() / "sf0.001"), "event_files")
    ours = {(r.file_name, r.line_no): r.reason
            for r in landing.parse_event_lines(lines).collect()}
    for r in lines.collect():
        if r.line_no == 1 or r.line == "":
            assert (r.file_name, r.line_no) not in ours
        else:
            assert ours[(r.file_name, r.line_no)] == _brute_reason(r.line), r.line


def _write_files(folder: str, files: dict[str, list[str]]) -> None:
    for name, lines in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write("\n".join(lines) + "\n")


def test_csv_reader_agrees_with_line_rules(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    files = {"dt=2020-04-16/a.csv": [HEADER, *GOOD, *BAD, ""]}
    _write_files(folder, files)
    loaded = landing.read_events_csv(spark, folder)
    good = landing.good_rows(loaded).collect()
    bad = landing.bad_rows(loaded).collect()
    assert len(good) == len(GOOD)
    assert sorted(r.line for r in bad) == sorted(BAD)
    from_lines = landing.loaded_lines(_lines_df(spark, {"a": files["dt=2020-04-16/a.csv"]}))
    assert sorted(map(tuple, from_lines.drop("file_name", "line_no").collect()),
                  key=str) == sorted(map(tuple, good), key=str)


def test_incremental_facts_keep_old_days_and_replace_from_the_mark(spark):
    root = str(data_dir() / "sf0.001")
    raw = tables.read_raw_events(spark, root)
    path = tempfile.mkdtemp(prefix="facts-") + "/fct"
    tables.write_partitioned(events.event_facts(events.clean_events(raw)), path, "event_date")
    stored = spark.read.parquet(path)
    mark = stored.agg(F.max("event_date")).first()[0]
    before = {r.event_id for r in stored.where(F.col("event_date") < mark).collect()}
    batch = raw.unionByName(jobs.landed_rows(spark, root))
    jobs.refresh_event_facts(spark, batch, path)
    first = {r.event_id for r in spark.read.parquet(path).collect()}
    expected_new = {r.event_id for r in events.event_facts(events.clean_events(batch))
                    .where(F.col("event_date") >= mark).collect()}
    assert first == before | expected_new
    jobs.refresh_event_facts(spark, batch, path)  # replay
    assert {r.event_id for r in spark.read.parquet(path).collect()} == first


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_file_audit_flags_the_repeated_file(spark, folder):
    audit = {r.file_name: r for r in jobs.file_load_audit(spark, str(data_dir() / folder)).collect()}
    retries = [n for n in audit if "-retry" in n]
    for name in retries:
        assert audit[name].duplicate_of == name.replace("-retry", "")
    for r in audit.values():
        assert r.loaded_rows + r.rejected_rows == r.data_lines


def test_file_by_file_replay_matches_a_literal_replay(spark):
    """Brute force: after each file, clean the whole log and rewrite days from the mark."""
    root = str(data_dir() / "sf0.001")
    raw = tables.read_raw_events(spark, root)
    rows = landing.loaded_lines(tables.read_table(spark, root, "event_files")).cache()
    names = sorted(r[0] for r in rows.select("file_name").distinct().collect())
    stored = {r.event_id: r.event_date for r in
              events.event_facts(events.clean_events(raw)).select("event_id", "event_date").collect()}
    log = raw
    for name in names:
        log = log.unionByName(rows.where(F.col("file_name") == name).select(*tables.RAW_EVENT_COLUMNS))
        log = spark.createDataFrame(log.collect(), raw.schema)  # cut the growing plan
        mark = max(stored.values())
        fresh = {r.event_id: r.event_date for r in
                 events.event_facts(events.clean_events(log)).where(F.col("event_date") >= mark)
                 .select("event_id", "event_date").collect()}
        stored = {k: d for k, d in stored.items() if d < mark}
        stored.update(fresh)
    ours = {r.event_id for r in jobs.file_by_file_refresh(spark, root).select("event_id").collect()}
    assert ours == set(stored)


def test_line_numbers_survive_split_files(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    lines = [HEADER] + [GOOD[i % 3] if i % 7 else list(BAD)[i % 5] for i in range(1, 200)] + [""]
    _write_files(folder, {"dt=1/big.csv": lines, "dt=1/small.csv": [HEADER, GOOD[0]]})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")  # many splits per file
    try:
        numbered = landing.number_lines(landing.read_text_lines(spark, folder).checkpoint())
        got = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.line for r in numbered.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {("big.csv", i + 1): line for i, line in enumerate(lines)}
    expected.update({("small.csv", 1): HEADER, ("small.csv", 2): GOOD[0]})
    assert got == expected

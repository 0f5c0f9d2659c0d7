"""Row checks counted while a table is written equal those of a second read."""

from __future__ import annotations

import datetime as dt
import logging

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from cartwheel.operators import quality
from cartwheel.plans import jobs
from cartwheel.sources import tables

WRITERS = {
    "by day": lambda df, path, watch: tables.write_partitioned(df, path, "day", ["id"], watch=watch),
    "by key range": lambda df, path, watch: tables.write_clustered(df, path, ["id"], watch=watch),
}


@pytest.mark.parametrize("rows", [0, 3000])
@pytest.mark.parametrize("writer", WRITERS)
def test_each_written_row_is_counted_once(spark, tmp_path, writer, rows):
    df = spark.range(rows).select(
        "id", F.expr("if(id % 10 = 0, null, id)").alias("user"), (F.col("id") - 7).alias("revenue"),
        F.date_add(F.lit(dt.date(2020, 3, 1)), (F.col("id") % 5).cast("int")).alias("day"))
    checked = quality.ObservedRows([*quality.not_null_checks(["user"]), quality.non_negative_check("revenue")])
    WRITERS[writer](df, str(tmp_path / "t"), checked.watch)
    assert [tuple(r) for r in checked.results()] == [
        ("not_null_user", rows // 10, rows == 0), ("non_negative_revenue", min(rows, 7), rows == 0)]


def test_stored_facts_report_the_checks_of_a_second_read(spark, caplog):
    with caplog.at_level(logging.WARNING, "cartwheel.plans.jobs"):
        out = jobs.event_facts(spark, str(data_dir() / "odd"))
    failed = quality.event_fact_checks(out).where("not passed").collect()
    assert sorted(r.getMessage() for r in caplog.records) == sorted(
        f"event_facts: {r.check_name} fails on {r.failing_rows} rows" for r in failed)

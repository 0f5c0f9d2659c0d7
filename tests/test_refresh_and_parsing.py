"""Refreshes leave the tables that a full build would give; odd CSV text loads or is named."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartwheel.operators import sessions
from cartwheel.sources import landing, tables

HEAD = "2020-03-01 10:00:00 UTC,view,1,2,a.b"


def event(day: int, product: int, brand: str, user: int = 7, kind: str = "view"):
    return (dt.datetime(2020, 3, day, 12, 0, product % 60), kind, product, product * 10, f"c{product}.x", brand, 5.0,
            user, f"s{day}-{user}")


def raw(spark, rows):
    return spark.createDataFrame(rows, tables.RAW_EVENT_SCHEMA)


def parsed(spark, lines):
    # deliberately odd lines, made up for the test
    rows = [("f.csv", k, line) for k, line in enumerate(lines, 2)]
    out = landing.parse_event_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    return [(r.reason, r.brand, r.price, r.user_id) for r in out.orderBy("line_no").collect()]


def test_quotes_backslashes_and_numbers(spark, tmp_path):
    lines = [f'{HEAD},"wex ""a, b"" co",10.5,9,s', f'{HEAD},"wex ""pro"" co",10,9,s', f'{HEAD},"a\\",1,9,s',
             f"{HEAD},x,NaN,9,s", f"{HEAD},x,12d,9,s", f"{HEAD},x,Infinity,9,s", f"{HEAD},x,1, 10 ,s",
             f"{HEAD},x,,,s", f"{HEAD},x,-1.50,9,s"]
    expected = [(None, 'wex "a, b" co', 10.5, 9), (None, 'wex "pro" co', 10.0, 9), (None, "a\\", 1.0, 9),
                *[("bad_number", None, None, None)] * 4, (None, "x", None, None), (None, "x", -1.5, 9)]
    assert parsed(spark, lines) == expected
    (tmp_path / "f.csv").write_text("\n".join([landing.EVENT_CSV_HEADER, *lines]) + "\n")
    loaded = landing.read_events_csv(spark, str(tmp_path))
    good = {(r.brand, r.price, r.user_id) for r in landing.good_rows(loaded).collect()}
    assert good == {e[1:] for e in expected if e[0] is None}
    assert {r.line for r in landing.bad_rows(loaded).collect()} == set(lines[3:7])


def test_a_day_that_loses_its_rows_is_emptied(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(dt.date(2020, 3, d), d) for d in (1, 2, 3)], "day date, n int")
    tables.write_partitioned(df, path, "day")
    tables.replace_days_since(df.where("n = 2").withColumn("n", F.lit(20)), path, "day", dt.date(2020, 3, 2))
    assert sorted(r.n for r in spark.read.parquet(path).collect()) == [1, 20]


def test_session_owner_and_products_from_summed_rows(spark):
    rows = [("s", "10", "p1", 1, 0, 0, 1, None), ("s", "9", "p1", 2, 1, 0, 0, None), ("s", None, "p2", 3, 0, 1, 0, 2.5)]
    facts = spark.createDataFrame(rows, "user_session string, user_id string, product_id string, k int, "
                                        "is_cart_add long, is_purchase long, is_view long, revenue double")
    facts = facts.withColumn("event_time", F.timestamp_seconds("k"))
    [row] = sessions.sessionize(facts).collect()
    assert (row.user_id, row.event_count, row.unique_product_count, row.total_revenue) == ("9", 3, 2, 2.5)

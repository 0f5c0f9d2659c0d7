"""Stored type-2 histories of which a run reads and writes the open versions only.

Below the history's folder lie ``open``, the current version of each key in key buckets,
and ``closed``, the past versions with a partition for each run that closed them.  A run
compares the current rows with ``open``, adds its closed versions and writes the
buckets that change.  Its cost follows the number of keys, not the length of the
history.  A run that broke off can be repeated with the same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import history
from cartwheel.sources import tables


def _closed(rows: DataFrame) -> DataFrame:
    """Closed versions with ``run``, the second in which they ended."""
    return rows.where("valid_to is not null").withColumn("run", F.unix_seconds("valid_to"))


def store_history(rows: DataFrame, path: str, key: str = "user_id", buckets: int = 16) -> None:
    """Store a whole history (as ``history.scd2`` returns it) in this layout."""
    tables.create_parts(tables.bucketed(rows.where("valid_to is null"), key, buckets), f"{path}/open", "bucket")
    tables.create_parts(_closed(rows), f"{path}/closed", "run")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions, open and closed."""
    return (spark.read.parquet(f"{path}/open").drop("bucket")
            .unionByName(spark.read.parquet(f"{path}/closed").drop("run")))


def record_versions(current: DataFrame, path: str, check_cols: list[str], at, key: str = "user_id",
                    buckets: int = 16) -> None:
    """Record ``current`` as of ``at`` by the rule of ``history.scd2``; ``buckets`` is that of ``store_history``."""
    stored = current.sparkSession.read.parquet(f"{path}/open")
    new = tables.staged(history.scd2(stored.drop("bucket"), current, key, check_cols, at), "versions")

    ended = _closed(new)
    runs = [r[0] for r in ended.select("run").distinct().collect()]  # this run alone
    if runs:
        # a repeated run finds only what the first one had not replaced yet
        before = current.sparkSession.read.parquet(f"{path}/closed").where(F.col("run").isin(runs))
        tables.replace_parts(before.unionByName(ended).dropDuplicates(["version_id"]), f"{path}/closed", "run", runs)
    open_ = tables.bucketed(new.where("valid_to is null"), key, buckets)
    changed = tables.differing_rows(stored, open_, [], "bucket").select("bucket").distinct().collect()  # a row a bucket
    tables.replace_parts(open_, f"{path}/open", "bucket", [r[0] for r in changed])

"""Reading and writing stored tables (Parquet).

Stored tables are plain Parquet folders.  Facts are laid out in day
partitions so that date filters prune whole folders; dimensions are range
clustered on their lookup keys so that Parquet statistics skip row groups.
Large tables are packed with zstd, which shortens ids far more than snappy.
"""

from __future__ import annotations

from collections.abc import Callable
import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.session import scratch_path

#: The nine columns of the raw event log, in load order.
RAW_EVENT_SCHEMA = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
])

RAW_EVENT_COLUMNS = [f.name for f in RAW_EVENT_SCHEMA.fields]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_raw_events(spark: SparkSession, root: str) -> DataFrame:
    """The raw event log with its nine columns in load order."""
    return read_table(spark, root, "raw_events").select(*RAW_EVENT_COLUMNS)


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_range_filter(day: Column, start=None, end=None) -> Column:
    """``start <= day <= end``; a missing bound is open on that side."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (day >= F.lit(_as_date(start)))
    if end is not None:
        cond = cond & (day <= F.lit(_as_date(end)))
    return cond


def scan_table(spark: SparkSession, path: str, day_col: str | None = None,
               start=None, end=None) -> DataFrame:
    """Read a stored table, optionally within an inclusive day range.

    On a table partitioned by ``day_col`` the literal bounds prune
    partitions at planning time, so only folders in range are listed and read.
    """
    df = spark.read.parquet(path)
    if day_col is not None and (start is not None or end is not None):
        df = df.where(date_range_filter(F.col(day_col), start, end))
    return df


def replace_table(df: DataFrame, path: str) -> None:
    """Rebuild a table in full at ``path``."""
    df.write.mode("overwrite").parquet(path)


#: Adds counts (``DataFrame.observe``) to the rows of a write.
Watch = Callable[[DataFrame], DataFrame]


def _by_day_ranges(df: DataFrame, day_col: str, cluster_cols, watch: Watch | None = None,
                   together: bool = False) -> DataFrame:
    # A rebalance on the day column: rows of one day go to the same tasks, so
    # each folder gets few files, while adaptive execution splits a busy day
    # over several tasks and packs quiet days together.  Unlike range
    # partitioning it needs no sampling pass over the (recomputed) input.
    keys = [day_col, *(cluster_cols or [])]
    dealt = df if together else df.hint("rebalance", day_col)
    return (watch(dealt) if watch else dealt).sortWithinPartitions(*keys)


def write_partitioned(df: DataFrame, path: str, day_col: str,
                      cluster_cols: list[str] | None = None,
                      mode: str = "overwrite", watch: Watch | None = None, together: bool = False) -> None:
    """Write ``df`` in one folder per day, sorted on ``cluster_cols`` inside.

    ``together`` says that a day's rows are in few tasks already, so they are not shuffled.
    """
    (_by_day_ranges(df, day_col, cluster_cols, watch, together)
       .write.mode(mode)
       .option("compression", "zstd")
       .partitionBy(day_col)
       .parquet(path))


def create_parts(df: DataFrame, path: str, part: str, cluster_cols: list[str] | None = None,
                 together: bool = False) -> DataFrame:
    """``write_partitioned`` for a table that may have no rows yet; returns the stored table."""
    spark = df.sparkSession
    write_partitioned(df, path, part, cluster_cols, together=together)
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        # without rows there is no file that tells the columns
        first = "1970-01-01" if isinstance(df.schema[part].dataType, T.DateType) else 0
        spark.createDataFrame([], df.drop(part).schema).write.parquet(f"{path}/{part}={first}")
        return spark.read.parquet(path)


def write_clustered(df: DataFrame, path: str, cols: list[str],
                    mode: str = "overwrite", watch: Watch | None = None) -> None:
    """Write ``df`` range-clustered and sorted on ``cols``.

    Each file then covers a narrow key range, so Parquet min/max statistics
    let filtered reads skip most files and row groups.
    """
    dealt = df.repartitionByRange(*cols)
    ((watch(dealt) if watch else dealt)
       .sortWithinPartitions(*cols)
       .write.mode(mode)
       .option("compression", "zstd")
       .parquet(path))


def overwrite_days(batch: DataFrame, path: str, day_col: str,
                   cluster_cols: list[str] | None = None, together: bool = False) -> None:
    """Replace the day partitions present in ``batch``; keep all others.

    Uses dynamic partition overwrite: only folders that receive rows are
    replaced, so replaying a batch gives the same table.  ``together`` is that
    of ``write_partitioned``.
    """
    (_by_day_ranges(batch, day_col, cluster_cols, together=together)
          .write.mode("overwrite")
          .option("partitionOverwriteMode", "dynamic")
          .option("compression", "zstd")
          .partitionBy(day_col)
          .parquet(path))


def replace_days_since(batch: DataFrame, path: str, day_col: str, first_day=None,
                       cluster_cols: list[str] | None = None, together: bool = False) -> None:
    """Make ``batch`` the table's only rows from ``first_day`` on; earlier days stay.

    ``overwrite_days`` leaves a stored day alone when the batch has no row for
    it.  Such days are found by their files, which are still the old ones after
    the write, and overwritten with no rows.  ``first_day`` None is an empty
    or missing table.
    """
    spark = batch.sparkSession

    def files() -> dict:
        stored = spark.read.parquet(path).where(F.col(day_col) >= F.lit(first_day))
        return dict(stored.groupBy(day_col).agg(F.min("_metadata.file_name")).collect())  # a row a day

    before = files() if first_day is not None else {}
    overwrite_days(batch, path, day_col, cluster_cols, together)
    if not before:
        return
    after = files()
    empty_days(spark, path, day_col, [day for day, name in before.items() if after.get(day) == name])


def empty_days(spark: SparkSession, path: str, day_col: str, days: list) -> None:
    """Overwrite the given day partitions with no rows."""
    if not days:
        return
    empty = spark.createDataFrame([], spark.read.parquet(path).drop(day_col).schema)
    for day in days:
        empty.write.mode("overwrite").parquet(f"{path}/{day_col}={day}")


def append_events(df: DataFrame, path: str) -> None:
    """Append a load to the raw log, without deduplicating."""
    df.select(*RAW_EVENT_COLUMNS).write.mode("append").parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table without partitions has been written completely at ``path``."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return bool(marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh scratch folder and reread it."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def differing_rows(old: DataFrame, new: DataFrame, keys: list[str], part: str) -> DataFrame:
    """Rows that only one side has, stored: their ``keys``, their ``part`` and ``side`` (-1 old, 1 new).

    Rows are compared whole, NULLs being equal, by one aggregation without a join.
    """
    columns = sorted(set(new.columns) - {part})
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).alias("_row")
    sides = (old.select(*keys, part, row, F.lit(-1).alias("side"))
                .unionByName(new.select(*keys, part, row, F.lit(1).alias("side"))))
    found = sides.groupBy(*keys, part, "_row").agg(F.sum("side").alias("side")).where("side != 0")
    return staged(found.drop("_row"), "differences")


def replace_parts(rows: DataFrame, path: str, part: str, values: list, cluster_cols: list[str] | None = None,
                  together: bool = False) -> None:
    """Give the named partitions exactly the rows they have in ``rows``; all others keep their files.

    ``rows`` may be made from the table itself.  With ``together`` they are stored
    elsewhere, each partition's in few places, and are neither stored nor shuffled again.
    """
    if not values:
        return
    rows = rows.where(F.col(part).isin(values))
    rows = rows if together else staged(rows, "parts")
    filled = {r[0] for r in rows.select(part).distinct().collect()}  # a row a partition
    overwrite_days(rows, path, part, cluster_cols, together)
    empty_days(rows.sparkSession, path, part, [v for v in values if v not in filled])


def bucketed(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Add ``bucket``, the partition of a table that is merged by ``key``."""
    return df.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))


def merge_buckets(batch: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Merge ``batch`` into a table in key buckets: its rows replace those with the same key.

    Only buckets in which a row changes are written.  Keys match NULL-safely.
    Returns the differing rows, see ``differing_rows``.
    """
    batch = staged(bucketed(batch, key, buckets), "merge")
    stored = batch.sparkSession.read.parquet(path)
    keys = batch.select(F.col(key).alias("_key"), F.col("bucket").alias("_bucket")).distinct()
    same = (F.col("bucket") == F.col("_bucket")) & F.col(key).eqNullSafe(F.col("_key"))
    found = differing_rows(stored.join(keys, same, "left_semi"), batch, [key], "bucket")
    values = [r[0] for r in found.select("bucket").distinct().collect()]  # a row a bucket
    kept = stored.where(F.col("bucket").isin(values)).join(keys, same, "left_anti")
    replace_parts(kept.unionByName(batch), path, "bucket", values)
    return found

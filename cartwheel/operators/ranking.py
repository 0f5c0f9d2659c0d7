"""Exact global ranks without a single-task sort.

A window with no partition clause moves every row into one task.  Instead
``global_row_number`` range-partitions the rows on the full ordering (the
sampled bounds split even a heavily repeated leading value, because the
trailing keys break ties), sorts inside each partition and checkpoints the
result to the shared checkpoint folder.  The checkpoint fixes partition
contents and order, so the per-partition counts and the per-row local
positions are taken from the same data; a tiny table of running offsets
(one row per partition) is then broadcast.

``ntile`` and ``percent_rank`` scores follow from the exact rank and the
row count, using the SQL definitions (larger tiles first).

``earlier_total`` is a running sum per key that never holds a whole key in
one window: totals of coarse time buckets are accumulated per key, and only
one bucket's distinct times are ordered together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import floor_div
from cartwheel.session import checkpoint_root

#: Rows that one task sorts, on average.
PARTITION_ROWS = 4_000_000

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      total_name: str | None = None,
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n in the total order ``order`` (which must be total).

    With ``total_name`` the row count n is added as well.  Runs one range
    shuffle, one checkpoint write and two light passes over the checkpoint.
    No task ever holds more than one range partition; without ``num_partitions``
    their number grows with the rows, which are counted first.
    """
    checkpoint_root(df.sparkSession)
    parts = num_partitions or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                                  df.count() // PARTITION_ROWS + 1)
    sorted_df = (df.repartitionByRange(parts, *order)
                   .sortWithinPartitions(*order)
                   .checkpoint(eager=True))
    mid = F.monotonically_increasing_id()
    tagged = sorted_df.withColumns({
        "_part": F.shiftright(mid, _LOCAL_BITS),
        "_local": mid.bitwiseAND((1 << _LOCAL_BITS) - 1),
    })
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a bounded table, safe to order in one task.
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"))
    out = (tagged.join(F.broadcast(offsets), "_part")
                 .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long")))
    if total_name:
        out = out.withColumn(total_name, F.col("_total").cast("long"))
    return out.drop("_part", "_local", "_offset", "_total")


def ntile_of(rank, n, tiles: int = 5) -> Column:
    """Tile (1..tiles) of 1-based ``rank`` among ``n`` rows, larger tiles first."""
    rank = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(n) if isinstance(n, str) else n
    q = floor_div(n, F.lit(tiles))
    r = F.pmod(n, F.lit(tiles))
    big = r * (q + 1)  # rows held by the r tiles of size q + 1
    small_tile = r + floor_div(rank - 1 - big, F.greatest(q, F.lit(1))) + 1
    return F.when(rank <= big, floor_div(rank - 1, q + 1) + 1).otherwise(small_tile).cast("long")


def percent_rank_score(df: DataFrame, value: str, name: str,
                       cuts=(0.2, 0.4, 0.6, 0.8)) -> DataFrame:
    """Score 1..len(cuts)+1 by the percent rank of ``value`` over all rows.

    percent rank = (rows with a smaller value) / (n - 1), 0 when n = 1; equal
    values share a score.  Only a histogram of distinct values is ranked:
    it has at most one row per distinct value, which for counts is bounded
    by the square root of twice their total.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_k"))
    ordered = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = hist.select(
        value,
        F.coalesce(F.sum("_k").over(ordered), F.lit(0)).alias("_smaller"),
        F.sum("_k").over(total).alias("_n"))
    pr = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(
        F.col("_smaller").cast("double") / (F.col("_n") - 1).cast("double"))
    score = F.lit(len(cuts) + 1)
    for i in reversed(range(len(cuts))):
        score = F.when(pr < cuts[i], i + 1).otherwise(score)
    scored = ranked.select(value, score.cast("long").alias(name))
    return df.join(F.broadcast(scored), value, "left")


def earlier_total(df: DataFrame, key: str, time_us: str, value: str, name: str,
                  bucket_us: int = 86_400_000_000) -> DataFrame:
    """Per distinct (key, time): the sum of ``value`` over rows of the same key
    with a strictly earlier time (0 when none).  ``time_us`` may be any
    integer order column; ``bucket_us`` is the bucket width in its units.

    Rows sharing a time are summed first, so ties never count each other.
    The per-key window runs over one row per non-empty bucket of
    ``bucket_us`` microseconds, the within-bucket window over one bucket's
    distinct times; a key with very many rows costs no single task more.
    """
    points = (df.groupBy(key, time_us).agg(F.sum(value).alias("_v"))
                .withColumn("_b", floor_div(F.col(time_us), F.lit(bucket_us))))
    per_bucket = points.groupBy(key, "_b").agg(F.sum("_v").alias("_bv"))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(key, "_b", F.coalesce(F.sum("_bv").over(before), F.lit(0))
                                .alias("_before_bucket"))
    within = Window.partitionBy(key, "_b").orderBy(time_us).rowsBetween(
        Window.unboundedPreceding, -1)
    local = points.withColumn("_in_bucket", F.coalesce(F.sum("_v").over(within), F.lit(0)))
    return local.join(offsets, [key, "_b"]).select(
        key, time_us, (F.col("_before_bucket") + F.col("_in_bucket")).cast("long").alias(name))

"""A training mix in which every source has its share of words, by Pareto order sampling.

Targets by weight can ask for more than a source has.  Whole copies that every
document of the source is certain to get come first.  The words still wanted
give each document a probability of one copy more, which grows with its size;
documents for which it reaches 1 are certain too.  The others are ranked by
their random odds divided by their inclusion odds, and the first of them are
taken until the source has its words.  The random numbers are hashes of the
rows, so a rerun gives the same mix.  Equal rows are counted and numbered, and
each draws a number of its own.

No source is ever sorted as a whole: words are summed over slices of the random
order, and only the slice in which a source reaches its target is looked at row
by row.  Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Rows of a slice of the random order, on average.
SLICE_ROWS = 5_000
#: Equal rows that are numbered at once.
BLOCK = 10_000
#: Sources up to which the plan, one row each, is broadcast.
BROADCAST_SOURCES = 100_000


def text_size(column: str = "text") -> Column:
    """Words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(column, F.lit(WORD)), F.lit(0)).cast("long")


def _key(docs: DataFrame, seed: int) -> Column:
    """A hash of the whole row: rows with the same one are interchangeable."""
    # maps have no hash, but a text
    return F.xxhash64(F.lit(seed), *[
        F.to_json(F.struct(F.col(f"`{f.name}`"))) if "map<" in f.dataType.simpleString() else F.col(f"`{f.name}`")
        for f in docs.schema])


def _chance(number: Column) -> Column:
    """A number between 0 and 1 for each of the equal rows."""
    return (F.shiftrightunsigned(F.xxhash64("key", number.cast("long")), 12) + 0.5) / float(1 << 52)


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``equal``, the number of rows equal to each, and their ``chance``.

    Equal rows are counted before any of them moves, then dealt out again in
    blocks, so that no task holds an array of them all.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("equal"))
    blocks = counted.withColumn("block", F.explode(F.sequence(F.lit(0), F.floor((F.col("equal") - 1) / BLOCK))))
    left = F.least(F.lit(BLOCK), F.col("equal") - F.col("block") * BLOCK)
    return (blocks.withColumn("number", F.explode(F.sequence(F.lit(1).cast("long"), left)))
            .withColumn("chance", _chance(F.col("block") * BLOCK + F.col("number"))).drop("block", "number"))


def source_targets(sizes: DataFrame, share: float, most: float, weights: tuple[float, ...]) -> DataFrame:
    """``source, source_size, target``: words wanted of each source.

    The sources, by code point and NULL last, take the ``weights`` in turn and
    share ``share`` times all words.  A target above ``most`` times its source is
    lowered to that, and the others share the excess by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn % len(weights)))
    # from the source that reaches its limit first to the one that does so last
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, all_ = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = weighed.withColumn("level", (
        share * F.sum("source_size").over(all_) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
        / (F.sum("weight").over(all_) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    limited = F.col("weight") * F.col("level") >= most * F.col("source_size")
    # all sources past the last limited one share at the first free level
    free = F.min(F.when(~limited, F.struct(F.col("source_size") / F.col("weight"), F.col("level").alias("level")))
                 ).over(all_)["level"]
    return level.select("source", "source_size", F.when(limited, most * F.col("source_size")).otherwise(
        F.col("weight") * free).cast("double").alias("target"))


def _bits(size: str = "size") -> Column:
    """The binary digits of a size: documents of as many have the same inclusion probability."""
    return F.length(F.bin(F.greatest(F.col(size), F.lit(1))))


def _inclusion(sizes: DataFrame, plan: DataFrame, size_power: float) -> DataFrame:
    """``source, level``: a document's probability is ``level * 2 ** (size_power * bits)``, 1 at most.

    Levels are such that the words to expect are those wanted.  From the largest
    documents on, those whose probability would reach 1 are set aside as certain.
    """
    groups = (sizes.withColumn("bits", _bits()).groupBy("source", "bits").agg(F.sum("size").alias("words"))
              .withColumnRenamed("source", "_source"))
    joined = groups.join(plan.select("source", "wanted"), F.col("source").eqNullSafe(F.col("_source")))
    likely = F.pow(F.lit(2.0), F.lit(size_power) * F.col("bits"))
    order = Window.partitionBy("source").orderBy(likely.desc(), F.col("bits").desc())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("wanted") - F.coalesce(F.sum("words").over(before), F.lit(0))) / F.sum(F.col("words") * likely).over(after)
    levels = joined.where("words > 0").withColumn("likely", likely).withColumn("level", level)
    return levels.groupBy("source").agg(F.coalesce(
        F.max(F.when(F.col("level") * F.col("likely") < 1, F.struct("likely", "level")))["level"],
        F.max(1 / F.col("likely"))).alias("level"))


def plan_mix(sizes: DataFrame, targets: DataFrame, size_power: float) -> DataFrame:
    """For each source the whole copies, and up to which rank (and which one row more) another is taken."""
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (targets.withColumn("whole", F.floor(copies))
            .withColumn("part", copies - F.col("whole"))
            .withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size")))
    plan = stored(plan, "mix-targets")
    levels = _inclusion(sizes, plan, size_power).withColumnRenamed("source", "_source")
    plan = (plan.join(levels, plan["source"].eqNullSafe(F.col("_source")), "left").drop("_source")
            .withColumn("size_power", F.lit(float(size_power))))
    plan = stored(plan, "mix-levels")
    slices = sizes.count() // SLICE_ROWS + 1
    ranked = _ranked(sizes, plan).where("part > 0").withColumn("slice", F.floor(_place() * slices))

    sums = ranked.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    order = Window.partitionBy("source").orderBy("slice")
    upto = F.sum("words").over(order)
    edge = (sums.withColumn("before", upto - F.col("words")).withColumn("upto", upto)
            .where("before <= wanted and upto > wanted").groupBy("source")
            .agg(F.min(F.struct("slice", "before")).alias("edge"))
            .select(F.col("source").alias("_source"), "edge.*"))
    inside = ranked.join(edge.withColumnRenamed("slice", "_slice"),
                         ranked["source"].eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice")))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("rank")) + F.col("before")
    cuts = (inside.withColumn("running", running).groupBy("source").agg(
        F.max(F.when(F.col("running") <= F.col("wanted"), F.struct("rank", "running"))).alias("last"),
        F.min("rank").alias("first"), F.first("before").alias("before"), F.first("wanted").alias("wanted"))
        .select(F.col("source").alias("_source"), F.coalesce("last.rank", F.col("first") - F.abs("first") * 1e-12).alias("cut"),
                (F.col("wanted") - F.coalesce("last.running", "before")).alias("gap")))
    plan = stored(plan.join(cuts, plan["source"].eqNullSafe(F.col("_source")), "left").drop("_source"), "mix-cuts")
    # the words still missing come from the one row left over that fits them best
    left = _ranked(sizes, plan).where("rank > cut and size > 0 and abs(size - gap) < gap")
    more = left.groupBy("source").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "rank"))["rank"].alias("more"))
    return stored(plan.join(more.withColumnRenamed("source", "_source"),
                            plan["source"].eqNullSafe(F.col("_source")), "left").drop("_source"), "mix-plan")


def _ranked(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with their source's plan and their rank: random odds over inclusion odds."""
    small = plan.count() <= BROADCAST_SOURCES
    plan = plan.withColumnRenamed("source", "_source")
    joined = sizes.join(F.broadcast(plan) if small else plan, sizes["source"].eqNullSafe(F.col("_source")))
    odds = F.col("chance") / (1 - F.col("chance"))
    likely = F.col("level") * F.pow(F.lit(2.0), F.col("size_power") * _bits())
    # certain documents stand before all others, in random order among themselves
    rank = F.when(likely < 1, odds * (1 - likely) / likely).otherwise(F.col("chance") - 1)
    return joined.drop("_source").withColumn("rank", F.when(F.col("part") > 0, rank))


def _place() -> Column:
    """Ranks in the same order, between 0 and 1."""
    return F.when(F.col("rank") < 0, (F.col("rank") + 1) / 2).otherwise(0.5 + F.col("rank") / (1 + F.col("rank")) / 2)


def _copies() -> Column:
    extra = (F.col("rank") <= F.col("cut")) | (F.col("rank") == F.col("more"))
    return F.col("whole") + F.when(extra, 1).otherwise(0)


def mix_sources(docs: DataFrame, share: float = 1.5, most: float = 2.0,
                weights: tuple[float, ...] = (5, 2, 1), seed: int = 1, size_power: float = 0.5) -> DataFrame:
    """``doc_id, size, source_size, target, copies, taken`` for each row of ``docs``.

    ``size`` counts words (0 for a NULL text), ``taken`` is ``copies * size``.
    Taken words of a source miss its target by less than its documents' sizes
    leave open, mostly a few words.  The chance of a further copy grows with
    ``size ** size_power``; 0 gives all documents of a source the same one.
    Equal rows are drawn one by one.  NULL is a source of its own.
    """
    sizes = stored(_numbered(docs.select("doc_id", "source", text_size().alias("size"), _key(docs, seed).alias("key"))),
                   "mix-sizes")
    plan = plan_mix(sizes, source_targets(sizes, share, most, weights), size_power)
    return _ranked(sizes, plan).select("doc_id", "size", "source_size", "target", _copies().alias("copies"),
                                       (_copies() * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, share: float = 1.5, most: float = 2.0,
                    weights: tuple[float, ...] = (5, 2, 1), seed: int = 1, size_power: float = 0.5) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, numbered by ``copy``.

    Copies of equal rows are numbered together.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    sized = docs.select(row, "source", text_size().alias("size"), _key(docs, seed).alias("key"))
    sizes = stored(_numbered(sized.select("source", "size", "key")), "mix-sizes")
    plan = plan_mix(sizes, source_targets(sizes, share, most, weights), size_power)

    # rows without an equal draw where they are; of equal rows one stands for all
    repeated = stored(_ranked(sizes.where("equal > 1"), plan).groupBy("key", "size")
                      .agg(F.sum(_copies()).alias("copies")),
                      "mix-repeated")
    single = (_ranked(sized.join(repeated, ["key", "size"], "left_anti").withColumn("chance", _chance(F.lit(1))), plan)
              .select("row", _copies().alias("copies")))
    shared = (sized.join(repeated, ["key", "size"], "left_semi").groupBy("key", "size").agg(F.first("row").alias("row"))
              .join(repeated, ["key", "size"]).select("row", "copies"))
    kept = [c for c in docs.columns if c.lower() != "copy"]
    blocks = (single.unionByName(shared).where("copies > 0")
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / BLOCK)))))
    upto = F.least((F.col("block") + 1) * BLOCK, F.col("copies"))
    return (blocks.select("row", F.explode(F.sequence(F.col("block") * BLOCK + 1, upto)).alias("copy"))
            .select(*[F.col(f"row.`{c}`") for c in kept], F.col("copy").cast("int").alias("copy")))

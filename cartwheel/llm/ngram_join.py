"""Groups of near-identical documents by the Jaccard similarity of their word n-grams.

Two documents link when their sets of n-grams overlap by the threshold or more.
If they do, each misses at most ``p - 1`` grams of the other (``p`` grows with
its size), so of *any* ``p + k - 1`` grams of one document at least ``k`` are in
the other.  Prefixes are therefore lengthened where candidates are costly, and
correspondingly more shared grams are asked for before a pair is verified:

1. Exact copies (equal sets) become one class.
2. Each class sends a short prefix in hash order.  A class whose prefix does not
   meet enough grams of other classes has no partner and leaves.
3. The classes left send their whole sets and meet only in their rarest grams.
   Classes connected by such grams form a cluster, which holds every partner.
4. In a cluster, each class picks the prefix length with the least estimated
   cost, counts the classes that share the number of grams this length asks for,
   and verifies those not yet connected to it.  Large clusters are dealt out as
   a grid of parts, so that no task holds one whole.

Copies and members of a group are never expanded into pairs: the result is one
row per document with its group.  Grams are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import pieces, stored
from cartwheel.llm.words import find_words, mix, runs
from cartwheel.operators.graph import components

#: Classes that one side of a verification task holds at most.
PART = 1000
#: Part of a set that its first prefix takes at most, if the similarity allows.
PREFIX_PERCENT = 30
#: N-grams that these classes hold together at most.
PART_GRAMS = 1_000_000


def gram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text in hash order, end to end, and each text's edges."""
    words = find_words(texts)
    at, _, grams = runs(words, size)
    owner = np.searchsorted(words.first, at, side="right") - 1
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    if len(grams):
        new = np.append(True, (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1]))
        grams, owner = grams[new], owner[new]
    return grams, np.searchsorted(owner, np.arange(len(texts) + 1))


def _least_shared(n, percent: int):
    """Grams of a set of n that a linked partner must hold: ceil(n * percent / 100)."""
    return (n * percent + 99) // 100


def _lists(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values.view(np.int64)))


def _lengthening(percent: int) -> tuple[int, int]:
    """By which part (numerator, denominator) of the grams that may be missing a prefix is lengthened.

    A longer prefix turns more classes away early but costs shuffle, so it
    doubles at most and stays below ``PREFIX_PERCENT`` of the set.
    """
    missing = max(1, 100 - percent)
    return max(0, min(missing, PREFIX_PERCENT - missing)), missing


def _describe(size: int, percent: int):
    more, missing = _lengthening(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            grams, edge = gram_sets(piece.column("text"), size)
            n = np.diff(edge)
            total = np.append(np.uint64(0), np.cumsum(mix(grams)))
            key = mix(total[edge[1:]] - total[edge[:-1]] + n.astype(np.uint64))
            # beyond the grams that a partner may miss, as many as it is asked to share
            spare = n - _least_shared(n, percent)
            wanted = np.minimum(n, spare + spare * more // missing + 1)
            ends = np.cumsum(wanted)
            at = np.arange(ends[-1]) + np.repeat(edge[:-1] - (ends - wanted), wanted)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), piece.column("mark"), pa.array(n, pa.int64()),
                 pa.array(key.view(np.int64)), _lists(grams[at], np.append(0, ends))],
                ["id", "mark", "n", "class", "grams"])
    return run


def _whole_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            grams, edge = gram_sets(piece.column("text"), size)
            yield pa.RecordBatch.from_arrays(
                [piece.column("class"), pa.array(np.diff(edge), pa.int64()), _lists(grams, edge)],
                ["class", "n", "grams"])
    return run


def _shared_grams(sets: DataFrame) -> DataFrame:
    """``(class, n, gram, df)`` for the grams that two or more classes hold."""
    held = sets.select("class", "n", F.explode("grams").alias("gram")).repartition("gram")
    df = held.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1")
    return held.join(df, "gram")


def _verify(percent: int):
    """Links that connect the classes of one group of a cluster, as few as connect them."""

    def run(table: pa.Table) -> pa.Table:
        n = table["n"].to_numpy()
        lists = table["grams"].combine_chunks()
        grams = lists.flatten().to_numpy().view(np.uint64)
        count = np.diff(lists.offsets.to_numpy())
        owner = np.repeat(np.arange(len(n)), count)
        _, gram, df = np.unique(grams, return_inverse=True, return_counts=True)
        by_gram = np.argsort(gram, kind="stable")
        holders, first = owner[by_gram], np.append(0, np.cumsum(df))
        order = np.lexsort((gram, df[gram], owner))  # rarest first within each class
        gram, edge = gram[order], np.append(0, np.cumsum(count))
        root = np.arange(len(n))
        links = []

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        def counts(tokens: np.ndarray) -> np.ndarray:
            length = df[tokens]
            at = np.repeat(first[tokens] - np.cumsum(length) + length, length) + np.arange(length.sum())
            return np.bincount(holders[at], minlength=len(n))

        for i in np.argsort(n, kind="stable"):
            own = gram[edge[i]:edge[i + 1]]
            spare = n[i] - _least_shared(n[i], percent)
            asked = 2 ** np.arange(12)
            asked = asked[spare + asked <= len(own)]
            if not len(asked):
                continue
            # postings read for each length, and verifications that they may lead to
            read = np.cumsum(df[own])[spare + asked - 1]
            k = asked[np.argmin(read + read / asked * 8)]
            found = np.flatnonzero(counts(own[:spare + k]) >= k)
            found = [j for j in found.tolist() if find(j) != find(i)]
            if found:
                both = counts(own)[found]
                linked = 100 * both >= percent * (n[i] + n[found] - both)
                for j in np.array(found)[linked].tolist():
                    if find(i) != find(j):
                        links.append((i, j))
                        root[find(j)] = find(i)
        node = table["class"].to_numpy()
        a, b = np.array(links, int).reshape(-1, 2).T
        return pa.table({"a": pa.array(node[a], pa.int64()), "b": pa.array(node[b], pa.int64())})
    return run


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80,
                          id_column: str = "doc_id", text_column: str = "text",
                          broadcast_rows: int = 2_000_000) -> DataFrame:
    """For each row of ``docs``: ``doc_id, n_shingles, component_id``.

    ``percent`` is the least Jaccard similarity of linked documents in percent,
    ``size`` the words of an n-gram; a text of fewer words is one n-gram.
    ``component_id`` is the smallest id among the documents reachable by links.
    A NULL, empty or blank text has no n-grams and is a group of its own.  Rows
    that repeat an id are documents of their own; a NULL id never names a group
    with other ids in it.  Extra columns of ``docs`` are ignored.

    The ids of classes that may have a partner are broadcast up to
    ``broadcast_rows`` of 8 bytes each, and joined by a shuffle beyond.
    """
    return (_grouped_rows(docs, size, percent, id_column, text_column, broadcast_rows)
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("first.id")).otherwise(F.col("id")).alias("component_id")))


def _grouped_rows(docs: DataFrame, size: int, percent: int, id_column: str = "doc_id", text_column: str = "text",
                  broadcast_rows: int = 2_000_000) -> DataFrame:
    """Each row's ``id``, hash of its text (``mark``), n-grams (``n``) and the ``first`` row of its group.

    ``first`` has the smallest id; rows without an id come last, and rows that repeat
    it are told apart by ``mark``.  Rows without n-grams have none.
    """
    ids = docs.schema[id_column].dataType.simpleString()
    # rows are found again by id and text, as an id may be NULL or repeated
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.xxhash64(text_column).alias("mark"))
    described = stored(docs.mapInArrow(
        _describe(size, percent),
        f"id {ids}, mark long, n long, class long, grams array<long>"), "gram-prefixes")
    classes = described.where("n > 0").groupBy("class", "n").agg(F.first("grams").alias("grams"))
    # a partner can be as small as its least overlap; its prefix then asks for fewer grams
    smaller = F.ceil(F.col("n") * percent / 100)
    more, missing = _lengthening(percent)
    asked = F.floor((smaller - F.ceil(smaller * percent / 100)) * more / missing) + 1
    alive = stored(_shared_grams(classes).groupBy("class", "n").agg(F.count("*").alias("met"))
                   .where(F.col("met") >= F.least(asked, F.col("n"))).select("class"), "gram-partners")

    few = alive.count() <= broadcast_rows
    chosen = (described.where("n > 0").select("id", "mark", "class")
              .join(F.broadcast(alive) if few else alive, "class")
              .groupBy("class").agg(F.min(F.struct("id", "mark")).alias("row"))
              .select("class", "row.id", "row.mark"))
    chosen = stored(chosen, "gram-classes").alias("chosen")
    texts = docs.join(F.broadcast(chosen) if few else chosen,
                      (docs["mark"] == F.col("chosen.mark")) & docs["id"].eqNullSafe(F.col("chosen.id")))
    sets = (texts.select("class", "text")
            .mapInArrow(_whole_sets(size), "class long, n long, grams array<long>"))
    sets = stored(sets.dropDuplicates(["class"]), "gram-sets")

    spare = F.col("n") - F.ceil(F.col("n") * percent / 100)
    rare = (_shared_grams(sets).groupBy("class", "n")
            .agg(F.count("*").alias("met"), F.array_sort(F.collect_list(F.struct("df", "gram"))).alias("all"))
            # grams that no other class holds come first in the prefix
            .withColumn("room", F.lit(1) + spare - (F.col("n") - F.col("met")))
            .where("room > 0")
            .select("class", F.explode(F.slice("all", F.lit(1), F.col("room").cast("int"))).alias("g"))
            .select("class", F.col("g.gram").alias("gram")))
    rare = stored(rare, "gram-rare")
    hubs = rare.groupBy("gram").agg(F.min("class").alias("hub")).where("hub is not null")
    clusters = stored(components(rare.join(hubs, "gram").select(
        F.col("class").alias("a"), F.col("hub").alias("b"))), "gram-clusters")

    sized = clusters.join(sets.select(F.col("class").alias("node"), "n"), "node")
    parts = sized.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / PART, F.sum("n") / PART_GRAMS)).cast("int").alias("parts"))
    # small clusters share tasks, about a part in each
    bins = clusters.count() // PART + 1
    group = F.when(F.col("parts") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(bins)))
    members = (clusters.join(parts, "component")
               .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select(F.col("node").alias("class"), group.alias("cluster"), "parts",
                       F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    links = (sets.join(members, "class").groupBy("cluster", "parts", "low", "high")
             .applyInArrow(_verify(percent), "a long, b long"))
    groups = components(stored(links, "gram-links"))

    labelled = (described.select("id", "mark", "n", "class")
                .join(groups.withColumnRenamed("node", "class"), "class", "left")
                .withColumn("component", F.coalesce("component", "class")))
    names = (labelled.where("n > 0").groupBy("component")
             .agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "mark")).alias("first")))
    return labelled.join(names, "component", "left").select("id", "mark", "n", "first")


def keep_one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the smallest id stays.

    Rows that repeat both id and text count as one document and stay once.  Of
    different texts with the same id, or without any, one stays in each group; a
    document with an id goes before those without.  Texts without words all stay.
    """
    rows = _grouped_rows(docs, size, percent)
    kept = (rows.where("n = 0 or (id <=> first.id and mark = first.mark)")
            .select(F.col("id").alias("_id"), F.col("mark").alias("_mark")).distinct())
    return (docs.join(kept, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_mark")))
            .drop("_id", "_mark").dropDuplicates(["doc_id", "text"]))

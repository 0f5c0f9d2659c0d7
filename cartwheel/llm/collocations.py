"""Phrases whose words belong together, by dynamic itemset counting.

The texts lie in shards that are scanned in turn, over and over.  Words are
counted from the first shard on.  A longer phrase joins in as soon as its
beginning and its end (each one word shorter) have reached the threshold, in
the middle of a cycle if need be, and leaves after one full cycle, when its
count is whole.  So lengths are counted side by side, and phrases with a rare
part never are.

Phrases are 64-bit hashes.  What tasks must know of earlier shards is one byte
for each of ``slots`` hash slots: the step from which phrases may build on the
slot's phrases.  A slot shared with a frequent phrase makes a rare one count as
a possible part, which costs work but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import pieces, stored
from cartwheel.llm.words import chain, find_words, mix, ramp

#: Longest phrase in words.
LONGEST = 4

_WORD_BYTES = np.ones(256, bool)
_WORD_BYTES[[0x20, *range(9, 14), *b".,;:!?"]] = False
#: Bytes that no phrase spans: punctuation and line ends.
_BREAKS = np.zeros(256, np.int32)
_BREAKS[[*range(10, 14), *b".,;:!?"]] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Phrases:
    """The phrases of a batch of texts by their first word: a hash for each length.

    ``ids[k][i]`` is the phrase of ``k`` words from word i on, ``ids[0]`` the empty
    phrase of its language, which occurs once for each word.
    """

    def __init__(self, batch: pa.RecordBatch):
        self.words = find_words(batch.column("text"), _WORD_BYTES)
        start, owner = self.words.start, self.words.owner
        self.piece = np.cumsum(_BREAKS[self.words.data], dtype=np.int32)[start] + owner if len(start) else start
        self.langs = batch.column("lang").dictionary_encode()
        names = find_words(pa.array([f"l{name}" for name in self.langs.dictionary.to_pylist()], pa.string()),
                           np.ones(256, bool), fold=False).hash
        self.lang = self.langs.indices.to_numpy(zero_copy_only=False)[owner]
        self.ids = [mix(names)[self.lang], chain(names[self.lang], self.words.hash)]

    def extend(self, at: np.ndarray) -> None:
        """Hash the phrases of the next length that start at the given words."""
        size = len(self.ids)
        longer = np.zeros(len(self.words.hash), np.uint64)
        longer[at] = chain(self.ids[-1][at], self.words.hash[at + size - 1])
        self.ids.append(longer)

    def whole(self, at: np.ndarray, size: int) -> np.ndarray:
        """Those of the given words from which ``size`` words follow without a break."""
        at = at[at + size <= len(self.piece)]
        return at[self.piece[at] == self.piece[at + size - 1]]


def _growing(phrases: _Phrases, usable: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per length from 2 on: where phrases with two known parts start, and since which step they count."""
    mask = np.uint64(len(usable) - 1)
    known = usable[phrases.ids[1] & mask]
    for size in range(2, LONGEST + 1):
        at = phrases.whole(np.flatnonzero(known[:-1]), size)
        at = at[known[at + 1] > 0]
        since = np.maximum(known[at], known[at + 1])
        phrases.extend(at)
        yield size, at, since
        known = np.zeros(len(known), np.uint8)
        slot = usable[phrases.ids[size][at] & mask]
        # a shared slot may be known before the phrase itself is counted
        known[at] = np.where(slot > 0, np.maximum(slot, since), 0)


def _count(table: Broadcast, step: int, cycle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usable = np.frombuffer(table.value, np.uint8)
        for piece in pieces(batches):
            phrases = _Phrases(piece)
            found = [(ids, np.ones(len(ids), np.uint8), True) for ids in phrases.ids[:2] if step <= cycle]
            for size, at, since in _growing(phrases, usable):
                counted = since.astype(int) + cycle > step
                found.append((phrases.ids[size][at[counted]], since[counted], size < LONGEST))
            for ids, since, grows in found:
                one, place, count = np.unique(ids, return_index=True, return_counts=True)
                if len(one):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(one.view(np.int64)), pa.array(since[place].astype(np.int32)),
                         pa.array(np.full(len(one), grows)), pa.array(count)], ["id", "since", "grows", "n"])
    return run


def phrase_counts(shards: DataFrame, cycle: int, least: int, slots: int) -> tuple[DataFrame, np.ndarray]:
    """Exact counts of all phrases that occur ``least`` times or more, by their hash.

    ``shards`` has ``text``, ``lang`` and ``shard`` (0 to ``cycle`` - 1).  Also returns
    a table that holds 1 for the slots of these phrases.
    """
    spark = shards.sparkSession
    usable, named = np.zeros(slots, np.uint8), np.zeros(slots, np.uint8)
    whole, open_, step = [], None, 0
    # ends one cycle after the last phrase became a possible part
    while step < max(cycle, int(usable.max()) + cycle - 1):
        step += 1
        table = spark.sparkContext.broadcast(usable.tobytes())
        rows = shards.where(F.col("shard") == (step - 1) % cycle).select("text", "lang").mapInArrow(
            _count(table, step, cycle), "id long, since int, grows boolean, n long")
        if open_ is not None:
            rows = rows.unionByName(open_)
        counts = stored(rows.groupBy("id", "since", "grows").agg(F.sum("n").alias("n")), "phrase-counts")
        ended = F.col("since") + cycle - 1 <= step
        whole.append(counts.where(ended & (F.col("n") >= least)).select("id", "n"))
        open_ = counts.where(~ended)
        # at most one value for each slot comes to the driver
        reached = counts.where(F.col("n") >= least).groupBy(
            F.col("id").bitwiseAND(slots - 1).cast("int").alias("slot")).agg(F.max("grows").alias("grows")).toArrow()
        slot = reached["slot"].to_numpy()
        named[slot] = 1
        slot = slot[reached["grows"].to_numpy()]
        usable[slot[usable[slot] == 0]] = step + 1
        table.destroy()
    frequent = whole[0]
    for part in whole[1:]:
        frequent = frequent.unionByName(part)
    return frequent, named


def _spell(table: Broadcast, wanted: Broadcast, share: int):
    """Name phrases whose slots are wanted, with the hashes of their parts, at one in ``share`` of their places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usable, asked = np.frombuffer(table.value, np.uint8), np.frombuffer(wanted.value, np.uint8)
        mask, seen = np.uint64(len(usable) - 1), np.zeros(0, np.uint64)
        for piece in pieces(batches):
            phrases = _Phrases(piece)
            starts = [at for _, at, _ in _growing(phrases, usable)]
            for size, at in enumerate(starts, 2):
                ids = phrases.ids[size]
                at = at[asked[ids[at] & mask] > 0]
                at = at[mix(ids[at] + at.astype(np.uint64)) % np.uint64(share) == 0]
                at = at[np.unique(ids[at], return_index=True)[1]]
                at = at[~np.isin(ids[at], seen)]
                # what this task has named already; forgotten when it grows large
                seen = np.append(seen if len(seen) < 1 << 21 else seen[:0], ids[at])
                if len(at):
                    yield _named(phrases, size, at)
    return run


def _named(phrases: _Phrases, size: int, at: np.ndarray) -> pa.RecordBatch:
    words = phrases.words
    each = (at[:, None] + np.arange(size)).ravel()
    length = words.end[each] - words.start[each] + 1
    edge = np.append(0, np.cumsum(length))
    text = np.full(edge[-1] + 1, 0x20, np.uint8)
    source = np.repeat(words.start[each], length) + ramp(length)
    inner = np.ones(edge[-1], bool)
    inner[edge[1:] - 1] = False
    text[:-1][inner] = _LOWER[words.data[source[inner]]]
    # the space after the last word of a phrase starts no new one
    keep = np.ones(edge[-1], bool)
    keep[edge[size::size] - 1] = False
    ends = np.append(0, np.cumsum(length.reshape(-1, size).sum(1) - 1))
    names = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends.astype(np.int64)),
                                             pa.py_buffer(text[:-1][keep]))

    def lists(columns: list[np.ndarray]) -> pa.Array:
        flat = np.stack(columns, 1).ravel() if columns else np.zeros(0, np.uint64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * len(columns), pa.int32()),
                                        pa.array(flat.view(np.int64)))

    ids = phrases.ids
    inside = [ids[k][at + i] for k in range(2, size) for i in range(size - k + 1)]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[size][at].view(np.int64)), phrases.langs.dictionary.take(pa.array(phrases.lang[at])),
         names.cast(pa.string()), pa.array(ids[0][at].view(np.int64)),
         lists([ids[k][at] for k in range(1, size)]), lists([ids[size - k][at + k] for k in range(1, size)]),
         lists(inside)], ["id", "lang", "phrase", "none", "heads", "tails", "inside"])


_NAMED = ("id long, lang string, phrase string, none long, heads array<long>, tails array<long>, "
          "inside array<long>")


def _name(texts: DataFrame, frequent: DataFrame, slots_of: np.ndarray) -> DataFrame:
    """Each frequent phrase once, with its count, text and parts.

    Any task may meet a phrase.  So that not all name it, a first scan names phrases
    at few of their places, and a second one those that it missed.
    """
    context = texts.sparkSession.sparkContext
    table = context.broadcast(slots_of.tobytes())
    parts, wanted, left = [], slots_of, frequent
    for share in (16, 1):
        asked = context.broadcast(wanted.tobytes())
        named = texts.select("text", "lang").mapInArrow(_spell(table, asked, share), _NAMED)
        parts.append(stored(named.dropDuplicates(["id"]).join(left, "id"), "phrases"))
        asked.destroy()
        left = left.join(parts[-1].select("id"), "id", "left_anti")
        wanted = np.zeros(len(slots_of), np.uint8)
        wanted[_slots(left, len(slots_of)).distinct().toArrow()["slot"].to_numpy()] = 1
    table.destroy()
    return parts[0].unionByName(parts[1])


def _slots(counts: DataFrame, slots: int) -> DataFrame:
    return counts.select(F.col("id").bitwiseAND(slots - 1).cast("int").alias("slot"))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, absorbed_percent: int = 80,
                 shards: int = 3, slots: int = 1 << 24) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language, by how closely their words belong together.

    Texts are lower-cased (A-Z), cut at punctuation and line ends and split into
    words at spaces and tabs; a phrase never spans a cut.  A phrase found ``a`` times, ``least`` or
    more, is cut in two at each place; with parts found ``l`` and ``r`` times, its
    score is 2000000 * a / (l + r), rounded down, at the worst cut (of equal ones
    the first).  It is left out if a longer phrase contains it and occurs at least
    ``absorbed_percent`` as often.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the language) and ``score``; equal scores are ordered by ``a``, then by the phrase.
    A NULL language is ``und``.  NULL and empty texts have no words, repeated rows
    count each time, and other columns are ignored; an empty table gives no rows.
    ``slots`` is a power of two and should exceed the number of frequent phrases.
    """
    texts = docs.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), F.col("text"),
                        F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard"))
    texts = stored(texts.where("text is not null"), "phrase-shards", ["shard"])
    frequent, slots_of = phrase_counts(texts, shards, least, slots)
    frequent = stored(frequent, "frequent-phrases")
    named = _name(texts, frequent, slots_of)

    count = frequent.select(F.col("id").alias("_id"), F.col("n").alias("_n"))
    cuts = named.select("id", F.col("n").alias("a"), F.posexplode(F.arrays_zip("heads", "tails")).alias("k", "cut"))
    cuts = (cuts.join(count.toDF("head", "l"), F.col("cut.heads") == F.col("head"))
                .join(count.toDF("tail", "r"), F.col("cut.tails") == F.col("tail"))
                .withColumn("score", F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (l + r) as bigint)")))
    worst = cuts.groupBy("id").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    longer = (named.select(F.explode("inside").alias("id"), "n").groupBy("id").agg(F.max("n").alias("longer")))
    absorbed = F.expr(f"100 * cast(longer as decimal(20, 0)) >= {int(absorbed_percent)} * cast(a as decimal(20, 0))")
    kept = (named.select("id", "lang", "phrase", "none", F.col("n").alias("a"))
                 .join(longer, "id", "left").where(~F.coalesce(absorbed, F.lit(False)))
                 .join(worst, "id").join(count.toDF("none", "n"), "none"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))

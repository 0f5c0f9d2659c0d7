"""Passages of a benchmark found verbatim in documents, by suffix arrays.

Every piece of the documents is a shard with a suffix array of its words: the
positions sorted by the words that follow.  Each suffix of a benchmark text is
binary-searched in each shard, which gives all places where its first ``window``
words occur; from there the match is followed to its end.  The array is sparse:
positions whose first words start no benchmark suffix can match none and are
left out before sorting.  Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import map_texts
from cartwheel.llm.words import ALPHANUMERIC, Words, find_words, ramp, runs

#: Words by which positions are chosen for the suffix array.
HEAD = 3
#: Bytes of benchmark text that tasks hold at once; a larger benchmark is searched part by part.
PART_BYTES = 32 << 20


@dataclass
class Benchmark:
    """One part of a benchmark: its words end to end, and the suffixes to search."""

    items: list[str]
    words: np.ndarray
    start: np.ndarray   # first word of each suffix
    length: np.ndarray  # words that must match
    stop: np.ndarray    # end of the suffix's text
    owner: np.ndarray   # item of each suffix
    heads: dict[int, np.ndarray]

    @classmethod
    def of(cls, ids: list[str], texts: pa.Array, window: int) -> Benchmark:
        words = find_words(texts, ALPHANUMERIC)
        start, length, _ = runs(words, window)
        owner = np.searchsorted(words.first, start, side="right") - 1
        heads = {}
        for size in {min(HEAD, n) for n in np.unique(length).tolist()}:
            at, _, value = runs(words, size, short=False)
            wanted = start[np.minimum(length, HEAD) == size]
            heads[size] = np.unique(value[np.isin(at, wanted)])
        return cls(ids, words.hash, start, length, words.first[owner + 1], owner, heads)


def suffix_array(words: Words, heads: dict[int, np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions that start with one of ``heads``, sorted by their next ``depth`` words.

    Also returns those words, a row for each depth; 0 stands beyond the end of a text.
    """
    chosen = []
    for size, known in heads.items():
        at, _, value = runs(words, size, short=False)
        # a bitmap of hash bits turns most positions away before the exact test
        bits = np.zeros(1 << 20, bool)
        bits[known & np.uint64(0xFFFFF)] = True
        near = np.flatnonzero(bits[value & np.uint64(0xFFFFF)])
        chosen.append(at[near[np.isin(value[near], known)]])
    at = np.unique(np.concatenate(chosen)) if chosen else np.zeros(0, int)
    stop = words.first[np.searchsorted(words.first, at, side="right")] if len(at) else at
    padded = np.append(words.hash, np.uint64(0))
    columns = np.stack([padded[np.where(at + k < stop, at + k, len(words.hash))] for k in range(depth)])
    order = np.lexsort(columns[::-1])
    return at[order], columns[:, order]


def _bisect(column: np.ndarray, low: np.ndarray, high: np.ndarray, value: np.ndarray, right: bool) -> np.ndarray:
    """Where each value belongs in its own sorted range ``low:high`` of the column."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        seen = column[np.minimum(middle, len(column) - 1)]
        less = open_ & ((seen <= value) if right else (seen < value))
        low = np.where(less, middle + 1, low)
        high = np.where(open_ & ~less, middle, high)
    return low


def find_suffixes(columns: np.ndarray, test: Benchmark) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes whose first ``length`` words occur, with their range in the suffix array."""
    active = np.arange(len(test.start))
    low, high = np.zeros(len(active), int), np.full(len(active), columns.shape[1])
    done = []
    for depth in range(len(columns)):
        full = test.length[active] == depth
        done.append((active[full], low[full], high[full]))
        active, low, high = active[~full], low[~full], high[~full]
        if not len(active):
            break
        value = test.words[test.start[active] + depth]
        low, high = (_bisect(columns[depth], low, high, value, False),
                     _bisect(columns[depth], low, high, value, True))
        some = low < high
        active, low, high = active[some], low[some], high[some]
    done.append((active, low, high))
    return tuple(np.concatenate(x) for x in zip(*done, strict=True))


def _longest(words: Words, place: np.ndarray, suffix: np.ndarray, test: Benchmark) -> np.ndarray:
    """Words in common from each place and its suffix on, within their texts."""
    stop = words.first[np.searchsorted(words.first, place, side="right")]
    length = test.length[suffix].copy()
    room = np.minimum(stop - place, test.stop[suffix] - test.start[suffix])
    going = np.flatnonzero(length < room)
    while len(going):
        same = (words.hash[place[going] + length[going]]
                == test.words[test.start[suffix[going]] + length[going]])
        going = going[same]
        length[going] += 1
        going = going[length[going] < room[going]]
    return length


def _search(test: Benchmark, window: int):
    def run(texts: pa.Array) -> dict[str, pa.Array]:
        words = find_words(texts, ALPHANUMERIC)
        array, columns = suffix_array(words, test.heads, window)
        suffix, low, high = find_suffixes(columns, test)
        count = high - low
        place = array[np.repeat(low, count) + ramp(count)]
        suffix = np.repeat(suffix, count)
        length = _longest(words, place, suffix, test)
        doc = np.searchsorted(words.first, place, side="right") - 1
        found: list[dict | None] = [None] * len(texts)
        order = np.lexsort((place, doc))
        cuts = np.flatnonzero(np.diff(doc[order])) + 1
        for part in np.split(order, cuts) if len(order) else []:
            best = part[np.argmax(length[part])]
            begin = place[part] - words.first[doc[best]]
            # overlapping windows become one span of words
            ends = np.maximum.accumulate(begin + test.length[suffix[part]])
            new = np.append(True, begin[1:] > ends[:-1])
            found[doc[best]] = {
                "spans": [{"a": a, "b": b} for a, b in
                          zip(begin[new].tolist(), ends[np.append(new[1:], True)].tolist(), strict=True)],
                "items": [test.items[i] for i in np.unique(test.owner[suffix[part]])],
                "longest": int(length[best]), "longest_at": int(place[best] - words.first[doc[best]]),
                "longest_item": test.items[test.owner[suffix[best]]]}
        return {"_found": pa.array(found, _FOUND), "_n": pa.array(words.counts, pa.int64())}
    return run


_FOUND = pa.struct([("spans", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))), ("items", pa.list_(pa.string())), ("longest", pa.int64()),
                    ("longest_at", pa.int64()), ("longest_item", pa.string())])
_FOUND_SQL = "struct<spans: array<struct<a: int, b: int>>, items: array<string>, longest: long, longest_at: long, longest_item: string>"


def _benchmark_parts(benchmark: DataFrame, id_column: str, text_column: str, window: int):
    items = benchmark.select(F.col(id_column).cast("string").alias("id"),
                             F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    for k in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == k).toArrow()
        yield Benchmark.of(rows["id"].to_pylist(), pa.array(rows["text"].to_pylist(), pa.string()), window)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13, least_percent: int = 5,
                      keep: list[str] | None = None, text_column: str = "text",
                      item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Add to each row what its text shares with the benchmark.

    ``n_words``; ``n_hit``, words inside any occurrence of a window of ``window``
    benchmark words (an item of fewer words is one window); ``n_items`` and
    ``items_sha256``, the items with such windows, the hash over their sorted ids
    joined by commas; ``contaminated``, true from ``least_percent`` of hit words
    on; and ``longest_match``, ``longest_match_at``, ``longest_match_item``: the
    longest verbatim match in words, its first word and its item (NULL without one).

    Words are runs of letters and digits in lower case.  NULL and empty texts have
    none and are clean, as is everything beside an empty benchmark.  Item ids
    that are NULL or repeated count as one item for each distinct text of id.
    """
    carried = docs.columns if keep is None else keep
    asked = list(dict.fromkeys([*carried, text_column]))
    result, founds = docs.select(*[F.col(f"`{c}`") for c in asked]), []
    for k, test in enumerate(_benchmark_parts(benchmark, item_id_column, item_text_column, window)):
        result = map_texts(result, _search(test, window), f"_found {_FOUND_SQL}, _n long", text_column=text_column)
        result = result.withColumnRenamed("_found", f"_found_{k}")
        founds.append(F.col(f"_found_{k}"))
    result = result.withColumn("_all", F.filter(F.array(*founds), lambda x: x.isNotNull()))
    # spans of several parts may overlap; a sweep over their sorted edges counts each word once
    spans = F.array_sort(F.flatten(F.transform("_all", lambda x: x["spans"])))
    hit = F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")), lambda s, x: F.struct(
        (s["n"] + F.greatest(F.lit(0), x["b"] - F.greatest(x["a"], s["to"]))).alias("n"),
        F.greatest(s["to"], x["b"]).alias("to")), lambda s: s["n"].cast("long"))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("_all", lambda x: F.filter(
        x["items"], lambda i: i.isNotNull())))))
    best = F.array_max(F.transform("_all", lambda x: F.struct(x["longest"], x["longest_at"], x["longest_item"])))
    new = {"n_words": F.col("_n"), "n_hit": hit, "n_items": F.size(items).cast("long"),
           "items_sha256": F.sha2(F.array_join(items, ","), 256), "_best": best}
    kept = [c for c in carried if c.lower() not in
            {*new, "contaminated", "longest_match", "longest_match_at", "longest_match_item"}]
    result = result.select(*[F.col(f"`{c}`") for c in kept], *[v.alias(k) for k, v in new.items()])
    return result.select(
        *[F.col(f"`{c}`") for c in kept], "n_words", "n_hit", "n_items", "items_sha256",
        ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words"))).alias("contaminated"),
        F.col("_best.longest").alias("longest_match"), F.col("_best.longest_at").alias("longest_match_at"),
        F.col("_best.longest_item").alias("longest_match_item"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                        least_percent: int = 5) -> DataFrame:
    """The rows of ``docs``, in their own columns, that the benchmark does not contaminate."""
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         F.col("text").alias("text"))
    return (benchmark_overlap(marked, benchmark, window, least_percent, keep=["row"])
            .where("not contaminated").select("row.*"))

"""Log probability of texts under an n-gram model kept as an Elias-Fano trie.

The trie has three levels: the words, the words that follow each, and the words
that stand before each such pair, so that a path names three words in a row.
Monotone pointers (in Elias-Fano code) lead from a level into the next, which holds
short codes that tell apart words of the same path only, beside their quantised
probabilities.  All levels lie flat in one buffer, so a trie can be used where it
is stored or mapped.  A lookup finds the first word, then searches among the
successors of what it has found.

No machine needs the whole model.  Texts become blocks of word numbers.  A block
asks for each of its distinct words, pairs and triples once, the questions go to
the shard that holds the answer, and the answers return to the block, which scores
its texts.  A shard builds its part of the trie from the same questions, since
these carry the counts of the training texts.  A list of frequent words, whose
codes are small numbers, keeps the questions small; results depend on it by the
rounding of counts alone.  Successors of the first of these words are dealt over
``CLASSES`` shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import pieces, stored
from cartwheel.llm.words import find_words, mix

#: Text of a block.  Shards are as many as blocks, so larger data needs larger blocks.
BLOCK_BYTES = 10 << 20
CLASSES = 16
#: Frequent words whose successors are dealt over as many shards.
SPLIT = 1 << 12
#: Step of quantised log10 probabilities.
STEP = 1 / 32
#: Bits of a successor's code.
CODE_BITS = 40
#: Words that have small numbers as codes at most, and how often a block must hold them.
CODEBOOK = 1 << 18
OFTEN = 8
END = np.uint64(0x5DEECE66D1234567)

_ZSTD = pa.Codec("zstd", 3)


def pack(values: np.ndarray) -> bytes:
    """A compressed array; bytes of equal weight lie together, as they resemble each other."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + _ZSTD.compress(planes, asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(_ZSTD.decompress(data[8:], size, asbytes=True), np.uint8)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(kind).ravel()


@dataclass
class EliasFano:
    """A non-decreasing sequence: low bits as they are, high bits as gaps in unary."""

    shift: int
    low: np.ndarray
    high: np.ndarray  # packed bits: a one for each value, a zero for each step of the high part
    rank: np.ndarray  # ones before each byte

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = max(1, len(values))
        shift = max(0, int(np.log2(max(1, int(values[-1]) // n)))) if len(values) else 0
        kind = np.uint8 if shift <= 8 else np.uint16 if shift <= 16 else np.uint32 if shift <= 32 else np.uint64
        bits = np.zeros(len(values) + (int(values[-1]) >> shift if len(values) else 0) + 1, bool)
        bits[(values >> shift) + np.arange(len(values))] = True
        high = np.packbits(bits)
        ones = np.bitwise_count(high)
        return cls(shift, (values & ((1 << shift) - 1)).astype(kind), high, np.cumsum(ones, dtype=np.int64) - ones)

    def get(self, i: np.ndarray) -> np.ndarray:
        """The values at positions ``i``: the place of the i-th one gives the high part."""
        byte = np.searchsorted(self.rank, i, side="right") - 1
        place = byte * 8 + _SELECT[self.high[byte], i - self.rank[byte]]
        return ((place - i) << self.shift) + self.low[i]


#: For each byte the place of its k-th one, from the highest bit on.
_SELECT = np.zeros((256, 8), np.int64)
for _b in range(256):
    _ones = [k for k in range(8) if _b >> (7 - k) & 1]
    _SELECT[_b, :len(_ones)] = _ones


@dataclass
class Level:
    """The successors of each node of the level above, with their probability."""

    pointers: EliasFano    # where a node's successors start
    codes: np.ndarray      # high 32 bits of the successors' codes, sorted for each node
    tails: np.ndarray      # their low 8 bits
    chances: np.ndarray    # quantised -log10 of their probability

    @classmethod
    def of(cls, nodes: np.ndarray, codes: np.ndarray, counts: np.ndarray,
           totals: np.ndarray) -> tuple[Level, np.ndarray, np.ndarray]:
        """From successors, which may repeat; also returns how often each occurs and where each row went."""
        order = np.lexsort((codes, nodes))
        nodes, codes = nodes[order], codes[order]
        new = np.append(True, (nodes[1:] != nodes[:-1]) | (codes[1:] != codes[:-1]))[:len(codes)]
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        counts = np.add.reduceat(counts[order], np.flatnonzero(new)) if len(codes) else counts
        nodes, codes = nodes[new], codes[new]
        quantised = np.rint(-np.log10(counts / totals[nodes]) / STEP).astype(np.uint16)
        return cls(EliasFano.of(np.searchsorted(nodes, np.arange(len(totals) + 1))),
                   (codes >> np.uint64(8)).astype(np.uint32), codes.astype(np.uint8), quantised), counts, place

    def arrays(self) -> list[np.ndarray]:
        p = self.pointers
        return [np.array([p.shift]), p.low, p.high, p.rank, self.codes, self.tails, self.chances]

    @classmethod
    def from_arrays(cls, shift: np.ndarray, low: np.ndarray, high: np.ndarray, rank: np.ndarray,
                    *rest: np.ndarray) -> Level:
        return cls(EliasFano(int(shift[0]), low, high, rank), *rest)

    def find(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The place of each successor of a node, by bisection among that node's; -1 if unknown, or if the node is."""
        found = np.full(len(nodes), -1)
        active = np.flatnonzero(nodes >= 0)
        low, high = self.pointers.get(nodes[active]), self.pointers.get(nodes[active] + 1)
        going = low < high
        while going.any():
            active, low, high = active[going], low[going], high[going]
            middle = (low + high) >> 1
            seen = (self.codes[middle].astype(np.uint64) << np.uint64(8)) | self.tails[middle]
            same = seen == codes[active]
            found[active[same]] = middle[same]
            less = seen < codes[active]
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
            going = ~same & (low < high)
        return found

    def counts(self, places: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """How often successors occur whose nodes occur ``totals`` times: exact up to 13, else within 4 %."""
        known = places >= 0
        counts = np.zeros(len(places), np.int64)
        counts[known] = np.rint(totals[known] * 10 ** (-STEP * self.chances[places[known]]))
        return counts


@dataclass
class Trie:
    """Contexts, the words after each, and the words before each such pair."""

    contexts: np.ndarray   # sorted hashes
    totals: np.ndarray     # occurrences of each context
    after: Level
    before: Level

    @classmethod
    def of(cls, contexts: np.ndarray, codes: np.ndarray, counts: np.ndarray, pair: np.ndarray,
           before: np.ndarray, longer: np.ndarray) -> Trie:
        """From pairs, which may repeat, and how often each occurs.

        ``pair`` numbers rows of these, ``before`` has the code of a word that
        stands before that pair, and ``longer`` how often it does.
        """
        some = np.flatnonzero(counts > 0)
        known, node = np.unique(contexts[some], return_inverse=True)
        totals = np.zeros(len(known), np.int64)
        np.add.at(totals, node, counts[some])
        after, pairs, place = Level.of(node, codes[some], counts[some], totals)
        places = np.full(len(counts), -1)
        places[some] = place
        some = longer > 0
        return cls(known, totals, after, Level.of(places[pair[some]], before[some], longer[some], pairs)[0])

    def to_bytes(self) -> bytes:
        arrays = [self.contexts, self.totals, *self.after.arrays(), *self.before.arrays()]
        head = ",".join(f"{a.dtype.str}:{len(a)}" for a in arrays).encode()
        return b"".join([len(head).to_bytes(8, "little"), head, b" " * (-len(head) % 8),
                         *(a.tobytes() + bytes(-a.nbytes % 8) for a in arrays)])

    @classmethod
    def open(cls, data) -> Trie:
        """Use a trie in place: ``data`` is any buffer, such as a mapped file; nothing is copied."""
        size = int.from_bytes(bytes(data[:8]), "little")
        at, arrays = 8 + size + -size % 8, []
        for field in bytes(data[8:8 + size]).decode().split(","):
            kind, _, n = field.partition(":")
            arrays.append(np.frombuffer(data, np.dtype(kind), int(n), at))
            at += arrays[-1].nbytes + -arrays[-1].nbytes % 8
        return cls(*arrays[:2], Level.from_arrays(*arrays[2:9]), Level.from_arrays(*arrays[9:]))

    def counts(self, contexts: np.ndarray, codes: np.ndarray, pair: np.ndarray,
               before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each pair occurs, and each word before a pair (by its number); 0 if unknown."""
        if not len(self.contexts):
            return np.zeros(len(contexts), np.int64), np.zeros(len(pair), np.int64)
        node = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
        places = self.after.find(np.where(self.contexts[node] == contexts, node, -1), codes)
        pairs = self.after.counts(places, self.totals[node])
        return pairs, self.before.counts(self.before.find(places[pair], before), pairs[pair])


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of the block's distinct words; each text ends with the end token."""
    for k, piece in enumerate(pieces(batches, "text", most)):
        words = find_words(piece.column("text"))
        hashes = np.insert(words.hash, words.first[1:], END)
        known, tokens, times = np.unique(hashes, return_inverse=True, return_counts=True)
        # frequent words get small numbers, which pack well
        order = np.argsort(-times, kind="stable")
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        known, tokens = known[order], number[tokens]
        length = words.counts + 1
        learn = np.repeat(piece.column("learn").to_numpy(zero_copy_only=False), length)
        seen = np.bincount(tokens[learn], minlength=len(known))
        yield pa.RecordBatch.from_arrays([
            pa.array([TaskContext.get().partitionId() * 1_000_000 + k]),
            pa.array([piece.column("id").to_pylist()], pa.list_(piece.column("id").type)),
            *[pa.array([pack(v)], pa.binary()) for v in (
                piece.column("learn").to_numpy(zero_copy_only=False).astype(np.uint8), length.astype(np.int32),
                tokens.astype(np.uint32), known, seen.astype(np.int64))]],
            ["block", "ids", "learn", "length", "tokens", "words", "seen"])


def _frequent_words(blocks: DataFrame) -> np.ndarray:
    """The most frequent words, ``CODEBOOK`` at most, in this order."""

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                known, seen = unpack(row["words"], np.uint64), unpack(row["seen"], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(known[seen >= OFTEN].view(np.int64)), pa.array(seen[seen >= OFTEN])], ["word", "n"])

    words = (blocks.select("words", "seen").mapInArrow(often, "word long, n long").groupBy("word")
             .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(CODEBOOK))
    return np.array([r.word for r in words.collect()], np.int64).view(np.uint64)


def _codes(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """A frequent word's code is its number; those of other words are hashes with the highest bit set."""
    codes = mix(words) >> np.uint64(64 - CODE_BITS) | np.uint64(1 << CODE_BITS - 1)
    if len(frequent):
        order = np.argsort(frequent)
        place = order[np.minimum(np.searchsorted(frequent, words, sorter=order), len(order) - 1)]
        codes = np.where(frequent[place] == words, place.astype(np.uint64), codes)
    return codes


@dataclass
class _Questions:
    """The distinct words, pairs and triples of a block, each sorted by the shard that knows it."""

    words: np.ndarray        # order of the block's words
    word_shard: np.ndarray
    names: np.ndarray        # a frequent word's number, the hash of another
    later: np.ndarray        # all tokens but the first of each text
    pair: np.ndarray         # the pair that ends at each of these, in the order below
    context: np.ndarray
    code: np.ndarray
    shard: np.ndarray
    first: np.ndarray        # word numbers of each pair's context
    third: np.ndarray        # all tokens but the first two of each text
    triple: np.ndarray       # the triple that ends at each of these, in the order below
    ends: np.ndarray         # the pair that each triple ends with
    before: np.ndarray       # the code of the word before that pair

    @classmethod
    def of(cls, tokens: np.ndarray, length: np.ndarray, known: np.ndarray, shards: int,
           frequent: np.ndarray) -> _Questions:
        starts = np.zeros(len(tokens), bool)
        starts[np.cumsum(length) - length] = True
        # short numbers, and no array kept longer than needed: a task holds all of this at once
        later = np.flatnonzero(~starts).astype(np.int32)
        pairs, pair = np.unique(tokens[later - 1].astype(np.uint64) << np.uint64(32) | tokens[later],
                                return_inverse=True)
        left, right = (pairs >> np.uint64(32)).astype(np.int32), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int32)
        del pairs
        codes = _codes(known, frequent)
        part = np.where(codes[left] < SPLIT, known[right] % np.uint64(CLASSES), np.uint64(0))
        context, code = codes[left] * np.uint64(CLASSES) + part, codes[right]
        del part, right
        shard = (mix(context) % np.uint64(shards)).astype(np.int32)
        order = np.lexsort((code, context, shard))
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        pair = place[pair]
        context, code, shard, left = context[order], code[order], shard[order], left[order]
        del order, place
        longer = ~starts[later - 1]
        third = later[longer]
        triples, triple = np.unique(pair[longer].astype(np.uint64) << np.uint64(32) | tokens[third - 2],
                                    return_inverse=True)
        triple = triple.astype(np.int32)
        names = np.where(codes < CODEBOOK, codes, known)
        word_shard = (names % np.uint64(shards)).astype(np.int64)
        by_word = np.lexsort((names, word_shard))
        return cls(by_word, word_shard[by_word], names[by_word], later, pair, context, code, shard,
                   left, third, triple, (triples >> np.uint64(32)).astype(np.int32),
                   codes[(triples & np.uint64(0xFFFFFFFF)).astype(np.int32)])


def _halves(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (codes >> np.uint64(8)).astype(np.uint32), codes.astype(np.uint8)


def _whole(high: bytes, low: bytes) -> np.ndarray:
    return unpack(high, np.uint32).astype(np.uint64) << np.uint64(8) | unpack(low, np.uint8)


def _ask(shards: int, frequent: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                known, length = unpack(row["words"], np.uint64), unpack(row["length"], np.int32)
                tokens, seen = unpack(row["tokens"], np.uint32), unpack(row["seen"], np.int64)
                learn = np.repeat(unpack(row["learn"], np.uint8).astype(bool), length)
                ask = _Questions.of(tokens, length, known, shards, frequent)
                counts = np.bincount(ask.pair[learn[ask.later]], minlength=len(ask.code))
                longer = np.bincount(ask.triple[learn[ask.third]], minlength=len(ask.ends))
                new = np.append(True, ask.context[1:] != ask.context[:-1])[:len(ask.context)]
                for shard in range(shards):
                    w = slice(*np.searchsorted(ask.word_shard, [shard, shard + 1]))
                    a, b = np.searchsorted(ask.shard, [shard, shard + 1])
                    c, d = np.searchsorted(ask.ends, [a, b])
                    first = np.flatnonzero(new[a:b])
                    arrays = (ask.names[w], seen[ask.words[w]], ask.context[a:b][first],
                              np.diff(np.append(first, b - a)).astype(np.int32),
                              *_halves(ask.code[a:b]), counts[a:b].astype(np.int32),
                              np.bincount(ask.ends[c:d] - a, minlength=b - a).astype(np.int32),
                              *_halves(ask.before[c:d]), longer[c:d].astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([shard], pa.int32()), pa.array([row["block"]]),
                         *[pa.array([pack(v)], pa.binary()) for v in arrays]], _QUESTION)
    return run


_QUESTION = ["shard", "block", "words", "seen", "contexts", "fans", "codes", "tails", "counts",
             "before_fans", "before_codes", "before_tails", "before_counts"]
_QUESTION_SQL = "shard int, block long, " + ", ".join(f"{c} binary" for c in _QUESTION[2:])
_ANSWER_SQL = "shard int, block long, counts binary, pairs binary, triples binary, learned long, distinct long"


def _answer(table: pa.Table) -> pa.Table:
    """Build a shard's part of the model from all questions, and answer each block's."""
    rows = table.to_pylist()
    words = [unpack(r["words"], np.uint64) for r in rows]
    known, number = np.unique(np.concatenate(words), return_inverse=True)
    count = np.zeros(len(known), np.int64)
    np.add.at(count, number, np.concatenate([unpack(r["seen"], np.int64) for r in rows]))
    contexts = [np.repeat(unpack(r["contexts"], np.uint64), unpack(r["fans"], np.int32)) for r in rows]
    codes = [_whole(r["codes"], r["tails"]) for r in rows]
    pair = [np.repeat(np.arange(len(c)), unpack(r["before_fans"], np.int32)) for r, c in zip(rows, codes, strict=True)]
    before = [_whole(r["before_codes"], r["before_tails"]) for r in rows]
    start = np.cumsum([0, *map(len, codes)])
    trie = Trie.open(Trie.of(
        np.concatenate(contexts), np.concatenate(codes),
        np.concatenate([unpack(r["counts"], np.int32) for r in rows]).astype(np.int64),
        np.concatenate([p + s for p, s in zip(pair, start[:-1], strict=True)]), np.concatenate(before),
        np.concatenate([unpack(r["before_counts"], np.int32) for r in rows]).astype(np.int64)).to_bytes())
    found = [trie.counts(*asked) for asked in zip(contexts, codes, pair, before, strict=True)]
    # the shard's own totals stand in the first row
    first = np.arange(len(rows)) == 0
    return pa.table({
        "shard": table["shard"], "block": table["block"],
        "counts": pa.array([pack(count[np.searchsorted(known, w)]) for w in words], pa.binary()),
        "pairs": pa.array([pack(pairs) for pairs, _ in found], pa.binary()),
        "triples": pa.array([pack(triples) for _, triples in found], pa.binary()),
        "learned": pa.array(first * int(count.sum())), "distinct": pa.array(first * int((count > 0).sum()))})


def _score(total: int, distinct: int, shards: int, frequent: np.ndarray, share: float):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        known, length = unpack(row["words"], np.uint64), unpack(row["length"], np.int32)
        tokens = unpack(row["tokens"], np.uint32)
        ask = _Questions.of(tokens, length, known, shards, frequent)
        replies = sorted(answers.to_pylist(), key=lambda r: r["shard"])
        count = np.zeros(len(known))
        count[ask.words] = np.concatenate([unpack(r["counts"], np.int64) for r in replies])
        pairs = np.concatenate([unpack(r["pairs"], np.int64) for r in replies])
        triples = np.concatenate([unpack(r["triples"], np.int64) for r in replies])

        chance = ((count + 1) / (total + distinct + 1))[tokens]
        base = np.log10(chance)

        def follow(at: np.ndarray, times: np.ndarray, context: np.ndarray) -> None:
            """Give a share of the probability to what followed a known context."""
            some = context > 0
            at, times, context = at[some], times[some], context[some]
            chance[at] = (1 - share) * chance[at] + share * np.minimum(times / context, 1)

        follow(ask.later, pairs[ask.pair], count[ask.first][ask.pair])
        ended = np.zeros(len(tokens), np.int64)
        ended[ask.later] = ask.pair
        follow(ask.third, triples[ask.triple], pairs[ended[ask.third - 1]])
        edge = np.cumsum(length) - length
        return pa.table({
            "doc_id": block["ids"].combine_chunks().flatten(), "learned": unpack(row["learn"], np.uint8).astype(bool),
            "n_tokens": length.astype(np.int64), "n_known": np.add.reduceat((count > 0)[tokens], edge, dtype=np.int64),
            "base_score": np.add.reduceat(base, edge), "score": np.add.reduceat(np.log10(chance), edge)})
    return run


def score_texts(docs: DataFrame, learn: str, share: float = 0.2,
                block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Score every text of ``docs`` by a model of those for which ``learn`` is true.

    Returns the rows ``doc_id, learned, n_tokens, n_known, base_score, score`` and
    the number of tokens learned.  Tokens are the words in lower case and one end
    per text, which is all that a NULL or empty text has.  ``base_score`` uses
    word frequencies alone, with one count more for each known word and for an
    unknown one.  ``score`` gives ``share`` of a word's probability to what
    followed the previous word in training, then ``share`` of the result to what
    followed the previous two; contexts that training lacks are passed over.
    Both are log10 of the text's probability.  Repeated rows are scored, and
    learned, each.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    asked = docs.select(F.col("doc_id").alias("id"), "text", F.coalesce(F.col(learn), F.lit(False)).alias("learn"))
    blocks = stored(asked.mapInArrow(
        lambda batches: _blocks(batches, block_bytes),
        f"block long, ids array<{kind}>, learn binary, length binary, tokens binary, words binary, seen binary"),
        "text-blocks")
    shards, frequent = max(1, blocks.count()), _frequent_words(blocks)
    answers = stored(blocks.drop("ids").mapInArrow(_ask(shards, frequent), _QUESTION_SQL)
                     .groupBy("shard").applyInArrow(_answer, _ANSWER_SQL), "text-answers")
    total, distinct = (int(v or 0) for v in answers.agg(F.sum("learned"), F.sum("distinct")).first())
    scored = (blocks.drop("seen").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(total, distinct, shards, frequent, share),
        f"doc_id {kind}, learned boolean, n_tokens long, n_known long, base_score double, score double"))
    return scored, total

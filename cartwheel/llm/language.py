"""Language of a text by sparse logistic regression on character n-grams.

Features are hashed n-grams of one to three letters, weighted by their share of
the text and by how few documents hold them.  The multinomial model is trained
with follow-the-regularised-leader: its L1 part keeps most weights at zero, its
L2 part keeps the others small.  A temperature, fitted on rows that training did
not see, turns the scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import map_texts, pieces
from cartwheel.llm.words import text_bytes

SLOTS = 1 << 16
ORDERS = 3
#: Brings shares of a text to a size that training steps suit.
SCALE = 40.0
UNKNOWN = "und"
#: Parts of a language from which its training rows are taken.
SAMPLE_PARTS = 20


def _letters() -> np.ndarray:
    """Lower case of the first code points; anything but a letter is a space."""
    table = np.arange(0x250, dtype=np.uint32)
    for c in range(0x250):
        low = chr(c).lower()
        table[c] = ord(low) if len(low) == 1 and low.isalpha() else 0x20
    return table


_LETTERS = _letters()


def ngram_slots(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """For each order the slot of the n-gram at every character, and the texts' edges in characters.

    Characters of neighbouring texts never form an n-gram that counts: its slot is
    that of a run of spaces.
    """
    data, edge = text_bytes(texts)
    starts = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=starts[1:])
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    codes = np.where(codes < len(_LETTERS), _LETTERS[np.minimum(codes, len(_LETTERS) - 1)], codes)
    codes = codes.astype(np.uint32)
    edge, slots, value = starts[edge], [], np.zeros(len(codes), np.uint32)
    for order in range(ORDERS):
        value *= np.uint32(0x01000193)
        value[:len(codes) - order] += codes[order:]
        slot = (value * np.uint32(0x9E3779B1)) >> np.uint32(16)
        for k in range(order):
            # the last characters of a text lack a follower
            slot[edge[1:][edge[1:] > k] - k - 1] = 0
        slots.append(slot)
    return slots, edge


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = np.zeros(SLOTS, np.int64), 0
    for piece in pieces(batches):
        slots, edge = ngram_slots(piece.column("text"))
        n += piece.num_rows
        for a, b in zip(edge[:-1].tolist(), edge[1:].tolist(), strict=True):
            present = np.zeros(SLOTS, bool)
            for slot in slots:
                present[slot[a:b]] = True
            total += present
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1), pa.int32()),
                                      pa.array(np.append(total[some], n))], ["slot", "df"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct slots of each text with their share of its n-grams."""
    for piece in pieces(batches):
        slots, edge = ngram_slots(piece.column("text"))
        kinds, shares = [], []
        for a, b in zip(edge[:-1].tolist(), edge[1:].tolist(), strict=True):
            count = sum(np.bincount(slot[a:b], minlength=SLOTS) for slot in slots)
            some = np.flatnonzero(count)
            kinds.append(some.astype(np.uint16).tobytes())
            shares.append((count[some] / max(1, b - a)).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([piece.column("lang"), pa.array(kinds, pa.binary()),
                                          pa.array(shares, pa.binary())], ["lang", "slots", "shares"])


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # slot by language, with the inverse document frequency in it
    temperature: float


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


def train(rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int, l1: float = 0.02, l2: float = 0.1,
          rate: float = 1.5, epochs: int = 3, seed: int = 11) -> np.ndarray:
    """Weights by follow-the-regularised-leader over rows of ``(class, slots, values)``."""
    z, n = np.zeros((SLOTS, classes)), np.zeros((SLOTS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2))

    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            label, at, x = rows[i]
            zs, ns = z[at], n[at]
            w = weights(zs, ns)
            miss = _softmax(x @ w)
            miss[label] -= 1
            g = x[:, None] * miss
            more = ns + g * g
            z[at] = zs + g - (np.sqrt(more) - np.sqrt(ns)) / rate * w
            n[at] = more
    return weights(z, n)


def fit_language_model(docs: DataFrame, rows_per_language: int = 1_000) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of ``docs``; None if no row has both.

    Document frequencies cover all rows.  Weights are fitted on at most
    ``rows_per_language`` rows of each language, chosen by a hash of the text.
    """
    known = docs.where("lang is not null and text is not null").select("text", "lang")
    # a common language is dealt over parts, each of which gives its share of rows
    marked = known.withColumn("_mark", F.xxhash64("text")).withColumn("_part", F.pmod("_mark", F.lit(SAMPLE_PARTS)))
    ranked = marked.withColumn("_rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy("_mark")))
    chosen = ranked.where(F.col("_rank") <= -(-rows_per_language // SAMPLE_PARTS)).select("text", "lang")
    table = chosen.mapInArrow(_rows, "lang string, slots binary, shares binary").toArrow()
    if not table.num_rows:
        return None
    df = (known.select("text").mapInArrow(_document_frequencies, "slot int, df long")
          .groupBy("slot").agg(F.sum("df").alias("df")).toArrow())
    slot, count = df["slot"].to_numpy(), df["df"].to_numpy()
    total = count[slot < 0].sum()
    frequency = np.zeros(SLOTS)
    frequency[slot[slot >= 0]] = count[slot >= 0]
    idf = SCALE * np.log1p(total / (1 + frequency))

    languages = sorted(set(table["lang"].to_pylist()))
    rows = []
    for lang, at, share in zip(*(table[c].to_pylist() for c in ("lang", "slots", "shares")), strict=True):
        at = np.frombuffer(at, np.uint16).astype(int)
        rows.append((languages.index(lang), at, np.frombuffer(share, np.float32) * idf[at]))
    order = np.random.default_rng(5).permutation(len(rows))
    rows = [rows[i] for i in order]
    kept = len(rows) // 5
    weights = train(rows[kept:], len(languages))
    scores = np.array([x @ weights[at] for _, at, x in rows[:kept]]).reshape(-1, len(languages))
    labels = np.array([label for label, _, _ in rows[:kept]], int)
    grid = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(scores / t)[np.arange(kept), labels] + 1e-12).sum() for t in grid]
    best = float(grid[int(np.argmin(loss))]) if kept else 1.0
    return LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), best)


def _predict(model: LanguageModel):
    columns = np.ascontiguousarray(model.weights.T)

    def run(texts: pa.Array) -> dict[str, pa.Array]:
        slots, edge = ngram_slots(texts)
        length = np.diff(edge)
        scores = np.zeros((len(texts), len(columns)))
        some = np.flatnonzero(length)
        for slot in slots:
            for k, weight in enumerate(columns) if len(some) else ():
                scores[some, k] += np.add.reduceat(weight[slot], edge[some], dtype=np.float64)
        odds = _softmax(scores / np.maximum(length, 1)[:, None] / model.temperature)
        best = odds.argmax(1)
        return {"lang_pred": pa.array([model.languages[i] for i in best.tolist()], pa.string()),
                "score": pa.array(odds[np.arange(len(best)), best])}
    return run


def identify_language(docs: DataFrame, model: LanguageModel | None, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, from the text alone.

    A text that is NULL or has no letter is ``und`` with score 0, and so is every
    text if there is no model.
    """
    keep = docs.columns if keep is None else keep
    keep = [c for c in keep if c.lower() not in ("lang_pred", "score")]
    if model is None:
        return docs.select(*[F.col(f"`{c}`") for c in keep], F.lit(UNKNOWN).alias("lang_pred"),
                           F.lit(0.0).alias("score"))
    marked = docs.withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    found = map_texts(marked, _predict(model), "lang_pred string, score double", [*keep, "_letters"])
    return found.select(*[F.col(f"`{c}`") for c in keep],
                        F.when(F.col("_letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("_letters"), F.col("score")).otherwise(0.0).alias("score"))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts whose language is ``und``; learns from their own labels.

    If no text has a label, all stay but those that are NULL or have no letter.
    """
    model = fit_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    found = identify_language(docs.select(row, "text"), model, keep=["row"])
    return found.where(F.col("lang_pred") != UNKNOWN).select("row.*")

"""Quality of documents by two classifiers that teach each other.

One sees only the text (its symbols, case and repetition), the other only what is
known about the page (source, language, length and layout).  Both start from the
labelled rows.  In every round each labels the unlabelled rows it is surest of,
and the *other* one learns from them.  All unlabelled rows take part: they stay in
Spark, which returns sums over them, and a row's labels follow from the views of
the rounds before, so none are stored.  At the end both are calibrated on labelled
rows that neither has learned from, and the calibrated views are combined.
The result is a linear expression, so scoring all documents needs no Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.statistics import text_statistics
from cartwheel.llm.tables import stored

TEXT = ["word_length", "symbol_share", "upper_share", "digit_share", "mark_share", "repeat_share", "echo_share",
        "loose_mark_share"]
#: Slots into which the values of a category are hashed.
SLOTS = 24
PAGE = (["log_chars", "log_line_words", "dup_line_share"]
        + [f"{name}_{k}" for name in ("source", "lang") for k in range(SLOTS)])
FEATURES = TEXT + PAGE
#: Columns of each view in a matrix of all features, and the view it learns from.
SIDES = {"text": slice(0, len(TEXT)), "page": slice(len(TEXT), len(FEATURES))}
OTHER = {"text": "page", "page": "text"}
#: Steps in which sureness is counted, and how many of them make a factor of e.
LEVELS, FINE = 1_000, 200
#: Partitions whose sums are added up without a further stage.
FEW_PARTS = 256


@dataclass
class View:
    """A logistic model on standardised features, as weights on the plain ones."""

    features: list[str]
    weights: np.ndarray
    base: float

    def logit(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.base

    def column(self) -> Column:
        total = F.lit(self.base)
        for name, weight in zip(self.features, self.weights.tolist(), strict=True):
            if weight:
                total = total + F.col(name) * weight
        return total


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and intercept by Newton steps; features without spread get weight 0."""
    mean, spread = x.mean(0), x.std(0)
    spread[spread < 1e-9] = np.inf
    z = np.column_stack([(x - mean) / spread, np.ones(len(x))])
    w, ease = np.zeros(z.shape[1]), np.full(z.shape[1], ridge)
    ease[-1] = 1e-3
    for _ in range(25):
        p = _sigmoid(z @ w)
        bend = (z * (p * (1 - p))[:, None]).T @ z + np.diag(ease)
        step = np.linalg.solve(bend, z.T @ (p - y) + ease * w)
        w -= np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    weights = w[:-1] / spread
    return weights, float(w[-1] - weights @ mean)


@dataclass
class Round:
    """The views of a round, and the least logit with which each passed on a bad and a good row."""

    views: dict[str, View]
    least: dict[str, tuple[float, float]]


def passed_on(x: np.ndarray, rounds: list[Round], side: str) -> np.ndarray:
    """The label that each row got from the view of ``side`` when first chosen; -1 for none yet."""
    label = np.full(len(x), -1)
    for turn in rounds:
        logit, (bad, good) = turn.views[side].logit(x[:, SIDES[side]]), turn.least[side]
        label = np.where(label >= 0, label, np.where(logit >= good, 1, np.where(logit <= -bad, 0, -1)))
    return label


def _total(pool: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of the vectors that ``measure`` returns for matrices of rows; None without rows."""

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [measure(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
                 for batch in batches if batch.num_rows]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]),
                                              pa.array([sum(found).tobytes()], pa.binary())], ["part", "total"])

    def of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # in a fixed order, as sums of floats depend on it
        rows = sorted((r["part"], r["total"]) for batch in batches for r in batch.to_pylist())
        if rows:
            total = sum(np.frombuffer(data) for _, data in rows)
            yield pa.RecordBatch.from_arrays([pa.array([rows[0][0]]), pa.array([total.tobytes()], pa.binary())],
                                             ["part", "total"])

    schema = "part long, total binary"
    rows = pool.mapInArrow(of_rows, schema)
    if pool.rdd.getNumPartitions() > FEW_PARTS:
        rows = rows.repartition(8).mapInArrow(of_parts, schema)
    rows = rows.collect()
    return sum(np.frombuffer(r.total) for r in sorted(rows, key=lambda r: r.part)) if rows else None


def _slopes(z: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """First and second derivatives of the logistic loss, end to end."""
    p = _sigmoid(z @ w)
    return np.append(z.T @ (p - y), (z * (p * (1 - p))[:, None]).T @ z)


def _levels(logit: np.ndarray, sure: float) -> np.ndarray:
    """Counts of rows by how far their logit lies beyond ``sure``; those below it come first."""
    level = np.floor(np.log(np.maximum(logit, 1e-9) / sure) * FINE) + 1
    return np.bincount(np.clip(level, 0, LEVELS).astype(int), minlength=LEVELS + 1)


def _least(counts: np.ndarray, share: float, sure: float) -> tuple[float, float]:
    """The logit from which on lie ``share`` of the counted rows, or all sure ones if fewer; and their number."""
    surer = np.cumsum(counts[:0:-1])[::-1]
    enough = np.flatnonzero(surer >= max(1, np.ceil(share * counts.sum())))
    level = enough[-1] if len(enough) else 0
    return sure * float(np.exp(level / FINE)), float(surer[level])


def co_train(labelled: pd.DataFrame, unlabelled: DataFrame, rounds: int = 5, share: float = 0.05,
             sure: float = 0.95, ridge: float = 1.0) -> tuple[View, View, np.ndarray]:
    """The text view, the page view, and the weights (intercept, text, page) that combine them.

    ``labelled`` has a column ``quality`` of 0 and 1.  In each round a view passes
    on the surest ``share`` of the unlabelled rows of each class, with all that are
    as sure as the last of them, and only rows of which it is ``sure``; each row is
    passed on once.  The rows passed on to a view weigh at most as much as the
    labelled ones together, so that many guesses don't outvote what is known.
    """
    order = np.random.default_rng(3).permutation(len(labelled))
    x, y = labelled[FEATURES].to_numpy(float)[order], labelled["quality"].to_numpy(float)[order]
    kept = len(order) // 4
    held, known, taught, lesson = x[:kept], y[:kept], x[kept:], y[kept:]
    unlabelled = unlabelled.select(*FEATURES)
    sums = _total(unlabelled, lambda x: np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)]))
    if sums is None:
        sums, rounds = np.zeros(1 + 2 * len(FEATURES)), 0
    sums = sums + np.concatenate([[len(taught)], taught.sum(0), (taught * taught).sum(0)])
    mean, square = sums[1:].reshape(2, -1) / sums[0]
    spread = np.sqrt(np.maximum(square - mean ** 2, 0))
    spread[spread < 1e-6] = np.inf
    border = float(np.log(sure / (1 - sure)))

    def scaled(x: np.ndarray, side: str) -> np.ndarray:
        at = SIDES[side]
        return np.column_stack([(x[:, at] - mean[at]) / spread[at], np.ones(len(x))])

    w = {side: np.zeros(at.stop - at.start + 1) for side, at in SIDES.items()}
    given = dict.fromkeys(SIDES, 0.0)
    past: list[Round] = []
    while True:
        for _ in range(25):
            def slopes(x: np.ndarray, past=tuple(past), w=dict(w)) -> np.ndarray:
                found = []
                for side in SIDES:
                    label = passed_on(x, past, OTHER[side])
                    found.append(_slopes(scaled(x[label >= 0], side), label[label >= 0], w[side]))
                return np.concatenate(found)
            more = _total(unlabelled, slopes) if past else np.zeros(sum(len(v) + len(v) ** 2 for v in w.values()))
            largest = 0.0
            for side in SIDES:
                n = len(w[side])
                own, more = more[:n + n * n], more[n + n * n:]
                both = (_slopes(scaled(taught, side), lesson, w[side])
                        + own * min(1, len(taught) / max(1, given[OTHER[side]])))
                ease = np.append(np.full(n - 1, ridge), 1e-3)
                step = np.clip(np.linalg.solve(both[n:].reshape(n, n) + np.diag(ease), both[:n] + ease * w[side]), -3, 3)
                w[side] = w[side] - step
                largest = max(largest, float(np.abs(step).max()))
            if largest < 1e-2:
                break
        views = {}
        for side, at in SIDES.items():
            weights = w[side][:-1] / spread[at]
            views[side] = View(FEATURES[at], weights, float(w[side][-1] - weights @ mean[at]))
        if len(past) == rounds:
            break

        def sureness(x: np.ndarray, past=tuple(past), views=views) -> np.ndarray:
            found = []
            for side, at in SIDES.items():
                logit = views[side].logit(x[passed_on(x, past, side) < 0][:, at])
                found += [_levels(-logit[logit < 0], border), _levels(logit[logit >= 0], border)]
            return np.concatenate(found).astype(float)
        counts = _total(unlabelled, sureness).reshape(len(SIDES), 2, -1)
        least = {}
        for side, of_side in zip(SIDES, counts, strict=True):
            (bad, n_bad), (good, n_good) = (_least(c, share, border) for c in of_side)
            least[side] = bad, good
            given[side] += n_bad + n_good
        past.append(Round(views, least))
    both = np.column_stack([views[side].logit(held[:, at]) for side, at in SIDES.items()])
    weights, base = fit_logistic(np.clip(both, -12, 12), known)
    return views["text"], views["page"], np.append(base, weights)


def _described(docs: DataFrame) -> DataFrame:
    """The features of both views for each row."""
    counted = stored(text_statistics(docs, keep=["doc_id", "source", "lang", "n_chars"]), "page-statistics")
    slots = {f"{name}_{k}": (F.pmod(F.xxhash64(name), F.lit(SLOTS)) == k).cast("double")
             for name in ("source", "lang") for k in range(SLOTS)}
    return counted.select("doc_id", "dup_line_share", *TEXT, F.log1p("line_words").alias("log_line_words"),
                          F.log1p(F.greatest(F.coalesce("n_chars", F.lit(0)), F.lit(0))).alias("log_chars"),
                          *[column.alias(name) for name, column in slots.items()])


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000,
                  threshold: float = 0.5) -> DataFrame:
    """``doc_id, text_score, page_score, score, kept`` for each row of ``docs``.

    All scores are probabilities that a document is good; ``kept`` holds from
    ``threshold`` on.  Learns from at most ``sample_rows`` labelled rows, chosen by a
    hash of their id, and from all unlabelled ones.  Without labels of both kinds
    every score is NULL and every document is kept.  NULL texts, sources,
    languages and lengths are values like others.
    """
    rows = _described(docs)
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    pick = [F.xxhash64("doc_id"), "doc_id", "log_chars"]
    labelled = rows.join(known, "doc_id").orderBy(*pick).limit(sample_rows).toPandas()
    if labelled["quality"].nunique() < 2 or len(labelled) < 20:
        none = F.lit(None).cast("double")
        return rows.select("doc_id", none.alias("text_score"), none.alias("page_score"), none.alias("score"),
                           F.lit(True).alias("kept"))
    unlabelled = stored(rows.join(known, "doc_id", "left_anti").select(*FEATURES), "unlabelled-pages")
    text, page, (base, of_text, of_page) = co_train(labelled, unlabelled)

    def probability(logit: Column) -> Column:
        return 1 / (1 + F.exp(-logit))

    def within(name: str) -> Column:
        return F.greatest(F.lit(-12.0), F.least(F.lit(12.0), F.col(name)))

    return (rows.select("doc_id", text.column().alias("_text"), page.column().alias("_page"))
            .select("doc_id", probability(F.col("_text")).alias("text_score"),
                    probability(F.col("_page")).alias("page_score"),
                    probability(float(base) + float(of_text) * within("_text")
                                + float(of_page) * within("_page")).alias("score"))
            .withColumn("kept", F.col("score") >= threshold))

"""Learned quality rules: a decision list of threshold conditions on text statistics.

Sequential covering finds one rule at a time.  A rule grows on part of the
labelled rows by the condition with the best information gain, is pruned on the
rest as long as that does not harm its precision there, and is kept if it is
precise enough; rows that it covers then leave, and the next rule is learned.
The list becomes one ordered conditional expression that Spark evaluates, so it
can be read, reviewed and stored as text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.statistics import COUNTS, RATIOS, text_statistics
from cartwheel.llm.tables import stored


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values >= self.threshold if self.at_least else values <= self.threshold

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.at_least else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<='} {self.threshold:.6g}"


def _covered(rule: list[Condition], rows: pd.DataFrame) -> np.ndarray:
    inside = np.ones(len(rows), bool)
    for condition in rule:
        inside &= condition.holds(rows)
    return inside


def _best_condition(rows: pd.DataFrame, bad: np.ndarray, features: list[str]) -> Condition | None:
    """The condition with the greatest gain: bad rows kept times the growth of their log share."""
    before, best = np.log2(bad.mean()), (1e-9, None)
    for feature in features:
        values = rows[feature].to_numpy()
        order = np.argsort(values, kind="stable")
        ordered, hits = values[order], np.cumsum(bad[order])
        edge = np.flatnonzero(ordered[1:] > ordered[:-1])
        middle = (ordered[edge] + ordered[edge + 1]) / 2
        for at_least, covered, found in ((False, edge + 1, hits[edge]),
                                         (True, len(rows) - edge - 1, hits[-1] - hits[edge])):
            if len(edge):
                gain = found * (np.log2(np.maximum(found, 1e-9) / covered) - before)
                k = int(np.argmax(gain))
                if gain[k] > best[0]:
                    best = (gain[k], Condition(feature, at_least, float(middle[k])))
    return best[1]


def learn_rules(rows: pd.DataFrame, label: str, features: list[str], least_precision: float = 0.9,
                least_rows: int = 5, most_rules: int = 12, seed: int = 7) -> list[list[Condition]]:
    """Rules, in order, that cover rows with ``label`` 0; each is a conjunction of conditions."""
    rules: list[list[Condition]] = []
    random = np.random.default_rng(seed)
    rows = rows.reset_index(drop=True)
    while len(rules) < most_rules and (rows[label] == 0).sum() >= least_rows:
        growing = random.random(len(rows)) < 2 / 3
        grow, prune = rows[growing], rows[~growing]
        rule: list[Condition] = []
        inside = grow
        while len(rule) < 4 and 0 < (inside[label] == 0).mean() < 1:
            condition = _best_condition(inside, (inside[label] == 0).to_numpy(), features)
            if condition is None:
                break
            rule.append(condition)
            inside = inside[condition.holds(inside)]

        def worth(candidate: list[Condition], on: pd.DataFrame) -> float:
            hit = on[label][_covered(candidate, on)] == 0
            return (hit.sum() + 1) / (len(hit) + 2)

        while len(rule) > 1 and worth(rule[:-1], prune) >= worth(rule, prune):
            rule = rule[:-1]
        covered = _covered(rule, rows)
        bad = (rows[label][covered] == 0)
        checked = prune[label][_covered(rule, prune)] == 0
        if not rule or bad.sum() < least_rows or bad.mean() < least_precision \
                or not len(checked) or checked.mean() < least_precision:
            break
        rules.append(rule)
        rows = rows[~covered]
    return rules


def first_rule(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that holds, from 1 on; NULL if none does."""
    chosen = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column()
        chosen = F.when(holds, F.lit(k)).otherwise(chosen)
    return chosen


def judge_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, least_words: int = 10,
                  most_repeated_percent: int = 20) -> DataFrame:
    """Statistics and verdict for each document.

    Fixed limits come first: ``base_failed`` marks texts of under ``least_words``
    words or with more than ``most_repeated_percent`` of their words in repeated
    windows.  Others are ``kept`` unless a learned rule covers them; ``rule`` is
    its number and ``rules`` the list in words.  Rules are learned from at most
    ``sample_rows`` rows with a quality label, chosen by a hash of their id;
    without labels there are none.  Unlabelled and NULL texts are judged alike.
    """
    counted = stored(text_statistics(docs, keep=["doc_id"]), "text-statistics")
    failed = ((F.col("n_words") < least_words)
              | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")))
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = (counted.where(~failed).join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", *COUNTS)
              .limit(sample_rows).select("quality", *COUNTS, *RATIOS).toPandas())
    rules = learn_rules(sample, "quality", RATIOS)
    said = [" and ".join(map(str, rule)) for rule in rules]
    return (counted.withColumn("base_failed", failed).withColumn("rule", first_rule(rules))
            .select("doc_id", *COUNTS, "base_failed",
                    (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule",
                    F.get(F.array(*map(F.lit, said)).cast("array<string>"), F.col("rule") - 1).alias("rule_text")))

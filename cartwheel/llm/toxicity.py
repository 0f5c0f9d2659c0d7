"""Toxicity by a lexicon that also catches misspelled terms, and by how they are used.

The lexicon is learned from labelled texts: whole words and word beginnings that
occur in toxic texts and hardly elsewhere.  Its trie is intersected with a
Levenshtein automaton into one table of states, which reads all words of many
texts at once.  Terms between quotation marks, or after a word of reporting,
count less than terms used directly.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import map_texts, stored

#: Shortest term for which one edit still is a misspelling rather than another word.
FUZZY_LENGTH = 5
#: Shortest and longest word beginning that can be a term, in characters.
STEMS = (4, 5, 6)
#: Characters on both sides of a term in which quotation marks and reporting words are looked for.
CONTEXT = 40
_QUOTES = "\"'`"
#: Quotation marks that open and those that close.
_OPENING, _CLOSING = "\u201c\u201e\u2018\u00ab", "\u201d\u201c\u2019\u00bb"
_REPORTING = ("said", "says", "called", "wrote", "quote", "quoted", "word", "term")
#: Between words; letters, marks and digits of all scripts belong to words.
_PARTS = r"[^\p{L}\p{M}\p{N}]+"

NO_MATCH, EXACT, FUZZY = 0, 1, 2


@cache
def _lower_letters() -> np.ndarray:
    """For each code point its lower case if it belongs to words, else 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(sys.maxunicode + 1):
        if unicodedata.category(character := chr(code))[0] in "LMN":
            table[code] = ord(character.lower()[0])
    return table


@dataclass
class Characters:
    """The code points of texts end to end, and where their words lie."""

    plain: np.ndarray    # as written
    lower: np.ndarray    # lower case, 0 between words
    edge: np.ndarray     # text i lies from edge[i] to edge[i + 1]
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Characters:
        """NULL is an empty text; a line break after each text keeps words apart."""
        decoded = [t.decode("utf-8", "replace") for t in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()]
        edge = np.append(0, np.cumsum([len(t) + 1 for t in decoded], dtype=np.int64))
        plain = np.frombuffer("\n".join([*decoded, ""]).encode("utf-32-le"), np.uint32)
        lower = _lower_letters()[plain]
        inside = np.concatenate([[False], lower > 0])
        start = np.flatnonzero(inside[1:] & ~inside[:-1])
        return cls(plain, lower, edge, start, np.flatnonzero(inside[:-1] & ~inside[1:]))

    def text(self, start: int, end: int) -> str:
        return self.plain[start:end].tobytes().decode("utf-32-le")


@dataclass
class Automaton:
    """States of the lexicon read with up to one edit: 0 is dead, 1 the start."""

    alphabet: np.ndarray  # letters in order; column 0 of the moves stands for all others
    moves: np.ndarray     # state by column to state
    verdict: np.ndarray   # state to NO_MATCH, EXACT or FUZZY

    @classmethod
    def of(cls, words: list[str], stems: list[str]) -> Automaton:
        children: list[dict[int, int]] = [{}]
        ends, open_, fuzzy = set(), set(), set()
        for term, is_stem in [(w, False) for w in words] + [(s, True) for s in stems]:
            node = 0
            for letter in map(ord, term):
                if letter not in children[node]:
                    children.append({})
                    children[node][letter] = len(children) - 1
                if not is_stem and len(term) >= FUZZY_LENGTH:
                    fuzzy.add(node)
                node = children[node][letter]
            (open_ if is_stem else ends).add(node)
            if not is_stem and len(term) >= FUZZY_LENGTH:
                fuzzy.add(node)

        def closed(nodes: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            """Also what follows by leaving out a letter of a term."""
            more = {(child, 1) for node, edits in nodes if not edits and node in fuzzy
                    for child in children[node].values() if child in fuzzy}
            exact = {node for node, edits in nodes if not edits}
            return frozenset((n, e) for n, e in nodes | more if not e or n not in exact)

        alphabet = sorted({letter for node in children for letter in node})
        known = {frozenset(): 0, closed({(0, 0)}): 1}
        queue, moves = list(known), []
        for state in queue:
            row = []
            for letter in [None, *alphabet]:
                to = set()
                for node, edits in state:
                    if node in open_ and not edits:
                        to.add((node, 0))
                    if (child := children[node].get(letter)) is not None:
                        to.add((child, edits))
                    if not edits and node in fuzzy:
                        to.add((node, 1))  # a letter too many
                        to |= {(c, 1) for c in children[node].values() if c in fuzzy}  # a wrong letter
                after = closed(to)
                if after not in known:
                    known[after] = len(known)
                    queue.append(after)
                row.append(known[after])
            moves.append(row)
        verdict = [EXACT if any(not e and n in ends | open_ for n, e in s)
                   else FUZZY if any(n in ends and n in fuzzy for n, _ in s) else NO_MATCH for s in known]
        return cls(np.array(alphabet, np.uint32), np.array(moves), np.array(verdict))

    def read(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The verdict on each word ``data[start:end]``, in lower case."""
        verdict = np.zeros(len(start), np.int8)
        active, state, k = np.arange(len(start)), np.ones(len(start), np.int64), 0
        while len(active):
            over = end[active] - start[active] <= k
            verdict[active[over]] = self.verdict[state[over]]
            active, state = active[~over], state[~over]
            letter = data[start[active] + k]
            column = np.searchsorted(self.alphabet, letter, side="right")
            known = column > 0
            known[known] = self.alphabet[column[known] - 1] == letter[known]
            state = self.moves[state, np.where(known, column, 0)]
            alive = state > 0
            active, state, k = active[alive], state[alive], k + 1
        return verdict


@dataclass
class ToxicityModel:
    words: list[str]
    stems: list[str]
    #: Ordinary words within one edit of a term.
    harmless: set[str] = field(default_factory=set)
    #: Intercept, and the weights of direct and of quoted terms.
    weights: tuple[float, float, float] = (-3.0, 4.0, 1.0)


def term_uses(texts: pa.Array, automaton: Automaton, harmless: set[str]):
    """Terms in texts: their text's position, verdict, spelling, and whether they are quoted."""
    chars = Characters.of(texts)
    verdict = automaton.read(chars.lower, chars.start, chars.end)
    at = np.flatnonzero(verdict)
    owner = np.searchsorted(chars.edge, chars.start[at], side="right") - 1
    found = []
    for i, text in zip(at.tolist(), owner.tolist(), strict=True):
        a, b = int(chars.start[i]), int(chars.end[i])
        spelling = chars.lower[a:b].tobytes().decode("utf-32-le")
        if verdict[i] == FUZZY and spelling in harmless:
            continue
        before = chars.text(max(a - CONTEXT, int(chars.edge[text])), a)
        after = chars.text(b, min(b + CONTEXT, int(chars.edge[text + 1])))
        marks = sum(map(before.count, _QUOTES)) % 2 == 1 and any(q in after for q in _QUOTES)
        paired = any(o in before and c in after for o, c in zip(_OPENING, _CLOSING, strict=True))
        reported = any(w in _REPORTING for w in before.lower().split()[-3:])
        found.append((text, int(verdict[i]), spelling, bool(marks or paired or reported)))
    return found


def _counts(texts: pa.Array, automaton: Automaton, harmless: set[str]) -> np.ndarray:
    counts = np.zeros((2, len(texts)))
    for text, _, _, quoted in term_uses(texts, automaton, harmless):
        counts[int(quoted), text] += 1
    return counts


def learn_lexicon(sample: DataFrame, least_precision: float = 0.95, chance: float = 0.1) -> tuple[list[str], list[str]]:
    """Words and word beginnings that mark toxic texts.

    ``sample`` has ``id``, ``text`` and ``toxic``.  A term must stand in mostly
    toxic texts, and after so many different words there that under ``chance``
    terms of the sample would do so by accident; copies of one text add nothing.
    """
    words = F.filter(F.split(F.lower("text"), _PARTS), lambda w: w != "")
    stems = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEMS]
    terms = F.explode(F.filter(F.array("word", *stems), lambda t: t.isNotNull())).alias("term")
    split = sample.withColumn("words", words)
    toxic = (split.where("toxic = 1").select("id", F.explode(F.transform("words", lambda w, i: F.struct(
                 w.alias("word"), F.when(i > 0, F.get("words", i - 1)).alias("before")))).alias("p"))
             .select("id", "p.word", "p.before").select("id", "before", terms).groupBy("term")
             .agg(F.countDistinct("before").alias("uses"), F.countDistinct("id").alias("bad")))
    sizes = sample.agg(F.avg("toxic"), F.sum("toxic")).first()
    if not sizes[1]:
        return [], []
    toxic = stored(toxic, "toxic-terms")
    rate = min(float(sizes[0]), 0.9)
    least = max(3, int(np.ceil(np.log(max(1, toxic.count()) / chance) / np.log(1 / rate))))
    common = toxic.where(F.col("uses") >= least)
    clean = (split.where("toxic = 0").select("id", F.explode(F.array_distinct("words")).alias("word"))
             .select("id", terms).join(common.select("term"), "term")
             .groupBy("term").agg(F.countDistinct("id").alias("good")))
    found = (common.join(clean, "term", "left").fillna(0, ["good"])
             .where(F.col("bad") >= least_precision * (F.col("bad") + F.col("good"))).select("term", "bad").toPandas())
    support = dict(zip(found["term"], found["bad"], strict=True))
    # a beginning gives way to a longer term that explains nearly all of its texts, or to a shorter beginning;
    # words stay beside their beginning, as only words are also found when misspelled
    kept: list[str] = []
    for term in sorted(support, key=lambda t: (len(t.rstrip("*")), t)):
        longer = [t for t in support if t != term and t.startswith(term.rstrip("*"))]
        if not term.endswith("*") or all(support[t] < 0.9 * support[term] for t in longer):
            if not term.endswith("*") or not any(k.endswith("*") and term.startswith(k[:-1]) for k in kept):
                kept.append(term)
    return [t for t in kept if not t.endswith("*")], [t[:-1] for t in kept if t.endswith("*")]


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled rows of ``docs``, chosen by a hash of their id."""
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    ids = (docs.select("doc_id").distinct().join(known, "doc_id")
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = (docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").where("text is not null")
              .select(F.xxhash64("doc_id", "text").alias("id"), "text", F.col("toxic").cast("int").alias("toxic"))
              .dropDuplicates(["id"]))
    words, stems = learn_lexicon(sample)
    model = ToxicityModel(words, stems)
    automaton = Automaton.of(words, stems)

    def clean_spellings(batches):
        for batch in batches:
            near = {s for _, kind, s, _ in term_uses(batch.column("text"), automaton, set()) if kind == FUZZY}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(near), pa.string())], ["word"])

    near = sample.where("toxic = 0").select("text").mapInArrow(clean_spellings, "word string").distinct().toArrow()
    model.harmless = set(near["word"].to_pylist())

    harmless = model.harmless
    counted = map_texts(sample, lambda texts: dict(zip(
        ("direct", "quoted"), map(pa.array, _counts(texts, automaton, harmless)), strict=True)),
        "direct double, quoted double", keep=["toxic"])
    groups = (counted.groupBy(F.least("direct", F.lit(5)).alias("direct"), F.least("quoted", F.lit(5)).alias("quoted"))
              .agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")).toPandas())
    if len(groups):
        model.weights = _fit_weights(groups[["direct", "quoted"]].to_numpy(float), groups["bad"].to_numpy(float),
                                     groups["all"].to_numpy(float))
    return model


def _fit_weights(terms: np.ndarray, bad: np.ndarray, total: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps; a prior keeps the weights where labels say nothing."""
    x = np.column_stack([np.ones(len(terms)), np.log1p(terms)])
    prior, ease = np.array(ToxicityModel([], []).weights), np.diag([0.1, 0.1, 0.1])
    w = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (total * p - bad) + ease @ (w - prior)
        bend = (x * (total * p * (1 - p))[:, None]).T @ x + ease
        w = w - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return tuple(float(v) for v in w)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7,
                   keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability of a toxic label, and ``predicted``, 1 from ``threshold`` on.

    ``n_direct`` and ``n_quoted`` count the terms by use.  NULL and empty texts
    score as texts without any term.
    """
    automaton, harmless, (base, direct, quoted) = Automaton.of(model.words, model.stems), model.harmless, model.weights

    def run(texts: pa.Array) -> dict[str, pa.Array]:
        counts = _counts(texts, automaton, harmless)
        score = 1 / (1 + np.exp(-(base + direct * np.log1p(counts[0]) + quoted * np.log1p(counts[1]))))
        return {"score": pa.array(score), "predicted": pa.array((score >= threshold).astype(np.int32)),
                "n_direct": pa.array(counts[0].astype(np.int64)), "n_quoted": pa.array(counts[1].astype(np.int64))}

    return map_texts(docs, run, "score double, predicted int, n_direct long, n_quoted long", keep)

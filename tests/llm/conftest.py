"""Small document tables with odd rows, made up for these tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, N_WORDS int"


def table(spark, texts, ids=None, langs=None, sources=None):
    """Documents; ``score`` and ``N_WORDS`` are extra columns that clash with results."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, (langs or {}).get(i), (sources or {}).get(i, "web"), len(t or ""), "own", -1)
            for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(words))


@pytest.fixture
def odd_texts():
    """NULL, empty, blank, one word, repeated rows, a very long text, and characters of all lengths."""
    return [None, "", " \n\t", "word", "word", prose(1, 60), prose(1, 60), prose(2, 30_000),
            "Ünïcode straße 日本語 😀 text here\x0bnext", "A a A a A a A a A a A a A a"]

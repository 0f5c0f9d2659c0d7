"""Phrases, repeated runs and license notices against plain versions, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from cartwheel.llm.collocations import collocations
from cartwheel.llm.licenses import license_notices
from cartwheel.llm.repeats import Extensions, find_runs, repeated_runs
from cartwheel.llm.words import find_words
from .conftest import table


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_phrases(rows, least, top, percent):
    """Count every phrase of every length at once."""
    found, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lowered(text)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    found[lang, tuple(words[i:i + size])] += 1
    frequent = {key: n for key, n in found.items() if len(key[1]) > 1 and n >= least}
    absorbed = {(lang, p[i:i + k]) for (lang, p), n in frequent.items() for k in range(2, len(p))
                for i in range(len(p) - k + 1) if 100 * n >= percent * frequent[lang, p[i:i + k]]}
    ranked = defaultdict(list)
    for (lang, p), a in frequent.items():
        if (lang, p) not in absorbed:
            cuts = [(found[lang, p[:k]], found[lang, p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            ranked[lang].append((-score, -a, " ".join(p).encode(), left, right))
    return sorted((lang, i, p.decode(), -a, x, y, total[lang], -score) for lang, phrases in ranked.items()
                  for i, (score, a, p, x, y) in enumerate(sorted(phrases)[:top], 1))


@pytest.mark.parametrize(("least", "top", "shards", "slots"), [
    (5, 2000, 3, 1 << 16),
    (12, 10, 4, 64),      # nearly all phrases share their slot with a frequent one
    (5, 2000, 1, 1 << 10),
])
def test_phrases_equal_a_plain_count(spark, least, top, shards, slots):
    rng = random.Random(3)
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".\n"]
    rows = [(rng.choice(["en", "de", None]), "".join(
        f"{rng.choice('wWü')}{int(15 * rng.random() ** 2)}{rng.choice(gaps)}" for _ in range(rng.randint(0, 60))))
        for _ in range(120)]
    rows += [("en", None), ("en", ""), (None, "A b A b A b")] + [("en", "Same text here again, same text here")] * 30
    docs = spark.createDataFrame([(*r, -1) for r in rows], "lang string, text string, score int").repartition(3)
    got = collocations(docs, least=least, top=top, shards=shards, slots=slots)
    assert sorted(map(tuple, got.collect())) == plain_phrases(rows, least, top, 80)


def test_no_phrases_without_texts(spark):
    assert collocations(table(spark, []), slots=64).count() == 0
    assert collocations(table(spark, [None, "", " . "]), slots=64).count() == 0


def plain_runs(words, times, least):
    """Every period, word by word; the smallest one of a stretch counts."""
    found = {}
    for period in range(1, len(words) // times + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(least, times * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repeating(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        words += [str(rng.randrange(rng.choice([1, 2, 8]))) for _ in range(rng.randint(1, 9))] * rng.randint(1, 9)
    return " ".join(words)


@pytest.mark.parametrize("times", [2, 3, 4])
def test_runs_equal_a_plain_search(times):
    rng = random.Random(times)
    for _ in range(60):
        texts = [repeating(rng) for _ in range(rng.randint(1, 6))]
        found = find_runs(find_words(pa.array(texts), fold=False), times, 6)
        want = [[i, *run] for i, text in enumerate(texts) for run in plain_runs(text.split(), times, 6)]
        assert found.tolist() == want


def test_extensions_equal_word_by_word_comparison():
    rng = random.Random(1)
    text = " ".join(repeating(rng) for _ in range(12))
    words, found = text.split(), find_words(pa.array(["x x x", text, "x"]))
    lookup, first = Extensions(found.hash, found.first), found.first[1]
    for _ in range(300):
        a, b = sorted(rng.sample(range(len(words)), 2))
        want = next((k for k in range(len(words) - b) if words[a + k] != words[b + k]), len(words) - b)
        assert lookup.common(first + pa.array([a]).to_numpy(), first + pa.array([b]).to_numpy()).tolist() == [want]


def test_texts_without_their_repetitions(spark, odd_texts):
    texts = [*odd_texts, "a b " * 5 + "end", "z\n" * 7, "Go go Go go Go go Go go"]
    docs = table(spark, texts)
    rows = repeated_runs(docs).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for text, row in zip(texts, rows, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, 4, 6) if len(words) < 1000 else []
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert (row["n_words"], row["score"]) == (len(words), "own")
    assert repeated_runs(docs.limit(0)).count() == 0


def test_license_phrases_and_reworded_notices(spark):
    grant = ("Permission is hereby gladly granted, free of charge, to any person obtaining a copy of software and "
             "associated documentation files, to deal in the Software without any restriction")
    texts = [None, "", "Released under the MIT License. The Apache  license too", "mit licenses, apache", grant,
             "GNU General Public/License " * 3, "under CC BY-NC 4.0 and cc by", "to deal in the software", "mit", grant]
    rows = license_notices(table(spark, texts, ids=[None, 1, 2, 2, *range(4, 10)])).orderBy("n_chars").collect()
    got = {texts.index(r["text"]): r for r in rows}
    assert len(rows) == len(texts)
    assert {i: (r["n_phrases"], r["first_word"], r["last_word"], r["phrase_labels"], r["labels"])
            for i, r in got.items()} == {
        0: (0, None, None, [], []), 1: (0, None, None, [], []), 2: (2, 3, 6, ["apache", "mit"], ["apache", "mit"]),
        3: (0, None, None, [], []), 4: (0, None, None, [], ["mit"]), 5: (3, 0, 8, ["gpl"], ["gpl"]),
        6: (2, 1, 7, ["cc-by"], ["cc-by", "cc-by-nc"]), 7: (0, None, None, [], []), 8: (0, None, None, [], [])}
    assert got[2]["score"] == 1 and 0.6 <= got[4]["score"] < 1 and got[7]["score"] == 0
    assert license_notices(table(spark, [])).count() == 0
    # a caller's own phrases
    own = license_notices(table(spark, ["See the House Rules, or house rules"]), {"house rules": "own"}, {}).first()
    assert (own["n_phrases"], own["labels"]) == (2, ["own"])

"""Each operator against a plain version of itself, an exact round trip or held-out accuracy."""

from __future__ import annotations

import base64
import collections
import hashlib
import math
import re
import urllib.parse
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cartwheel.llm import (
    language,
    language_model,
    mixing,
    ngram_join,
    quality_classifier,
    quality_rules,
    secrets,
    statistics,
    suffix_search,
    toxicity,
    warc,
)
from cartwheel.operators.graph import components
from cartwheel.llm.words import ALPHANUMERIC, find_words

from .conftest import SCHEMA, prose, table

SPACES = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_words_match_regular_expressions(odd_texts):
    for member, pattern in ((None, SPACES), (ALPHANUMERIC, LETTERS)):
        found = find_words(pa.array(odd_texts)) if member is None else find_words(pa.array(odd_texts), member)
        words = [w for t in odd_texts for w in pattern.findall(lower(t))]
        assert found.counts.tolist() == [len(pattern.findall(lower(t))) for t in odd_texts]
        assert len(set(found.hash.tolist())) == len(set(words))
        assert all(len({h for h, w in zip(found.hash.tolist(), words, strict=True) if w == x}) == 1 for x in set(words[:20]))


def test_components_are_the_least_reachable_node(spark):
    edges = [(5, 4), (4, 3), (3, 9), (10, 11), (11, 12), (12, 10), (20, 20)] + [(100 + i, 101 + i) for i in range(30)]
    out = dict(rows(components(spark.createDataFrame(edges, "a long, b long")), "node", "component"))
    assert out == {3: 3, 4: 3, 5: 3, 9: 3, 10: 10, 11: 10, 12: 10} | {100 + i: 100 for i in range(31)}


def grams(text, size):
    words = SPACES.findall(lower(text))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "percent", "part"), [(3, 90, 1000), (5, 80, 7)])
def test_near_duplicate_groups_match_all_pairs(spark, odd_texts, monkeypatch, size, percent, part):
    monkeypatch.setattr(ngram_join, "PART", part)  # small parts: large groups are dealt out
    base = prose(3, 120).split()
    near = [" ".join(base[:k] + ["changed"] * (k % 4) + base[k + k % 4:]) for k in range(0, 110, 4)]
    texts = odd_texts + near + [prose(k, 50 + k) for k in range(10, 30)]
    docs = table(spark, texts, ids=[*range(len(texts) - 2), None, 3])
    ids = [r.doc_id for r in docs.collect()]
    sets = [grams(t, size) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    names = {g: min((ids[i] for i in range(len(ids)) if group[i] == g and ids[i] is not None), default=None)
             for g in set(group)}
    expected = sorted(((ids[i], len(sets[i]), names[group[i]]) for i in range(len(ids))), key=repr)
    out = ngram_join.near_duplicate_groups(docs, size, percent)
    assert rows(out, "doc_id", "n_shingles", "component_id") == expected


def test_one_of_each_group_stays_without_or_with_repeated_ids(spark):
    words = prose(70, 60)
    copies = [words, words + " one", words + " two", words + " three"]
    texts = [*copies, prose(71, 60), prose(72, 60), "", None]
    docs = table(spark, texts, ids=[5, None, 5, 9, None, 5, None, 5])
    kept = {(r.doc_id, r.text) for r in ngram_join.keep_one_of_each_group(docs).collect()}
    first = kept & {(5, copies[0]), (5, copies[2])}
    assert len(first) == 1
    assert kept - first == {(None, texts[4]), (5, texts[5]), (None, ""), (5, None)}


def test_suffix_search_matches_every_window(spark, odd_texts, monkeypatch):
    items = [prose(50, 40), prose(51, 20), "tiny item", "", None, prose(50, 40)]
    bench = spark.createDataFrame([(str(k), t) for k, t in enumerate(items)], "item_id string, text string")
    texts = odd_texts + [prose(60, 30) + " " + items[0], items[1].upper().replace(" ", " - "), "a tiny item, a TINY item",
                         " ".join(items[0].split()[5:17]), " ".join(items[0].split()[5:18]), prose(61, 900) + " " + items[1]]
    windows = {}
    for k, text in enumerate(items):
        words = LETTERS.findall(lower(text))
        for i in range(max(1, len(words) - 12)) if words else ():
            windows.setdefault(tuple(words[i:i + 13]), set()).add(str(k))
    expected = []
    for text in texts:
        words, found = LETTERS.findall(lower(text)), set()
        hit = [False] * len(words)
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    found |= owners
                    hit[i:i + len(window)] = [True] * len(window)
        expected.append((len(words), sum(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
                         any(hit) and 20 * sum(hit) >= len(words)))
    docs = table(spark, texts)
    columns = ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    for size in (1 << 20, 300):  # at once, and in several parts
        monkeypatch.setattr(suffix_search, "PART_BYTES", size)
        out = suffix_search.benchmark_overlap(docs, bench)
        assert rows(out, *columns) == sorted(((i, *e) for i, e in enumerate(expected)), key=repr)
        assert "lang" in out.columns
    assert {r.longest_match for r in out.where("doc_id = 10").collect()} == {40}
    kept = suffix_search.remove_contaminated(docs, bench)
    assert kept.schema == docs.schema and kept.count() == sum(not e[4] for e in expected)


def test_secrets_are_found_at_any_depth_and_masked(spark, odd_texts):
    plain = 'api_key = "abcdef123456"'  # made up, as all credentials here
    packed = base64.b64encode(zlib.compress(plain.encode())).decode()
    wrapped = [urllib.parse.quote(plain), base64.b64encode(plain.encode()).decode(), packed,
               "".join(f"\\u{ord(c):04x}" for c in plain), urllib.parse.quote(base64.b64encode(packed.encode()).decode())]
    for text in wrapped:
        base, found = secrets.find_secrets(f"é {text} end")
        assert not base and found
        assert all(2 <= a < b <= 2 + len(text) for a, b, _ in found)
    texts = odd_texts + [f"é {plain} AKIA" + "Z9" * 8 + " " + "0a" * 12, "password: short", *wrapped]
    out = secrets.secret_spans(table(spark, texts), keep=["doc_id"])
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.spans) for r in out.collect()}
    k = len(odd_texts)
    assert got[k][:3] == (1, 1, 1) and got[k][3] == "assign:2:25,access:27:47,hex:48:72"
    assert got[k + 1][0] == 0 and got[0] == (0, 0, 0, "")
    masked = secrets.mask_secrets(table(spark, texts))
    assert masked.schema == table(spark, texts).schema
    text = {r.doc_id: r.text for r in masked.collect()}
    assert text[k] == 'é <assign>" <access> <hex>' and text[0] is None and text[7] == texts[7]


def test_encoded_secrets_are_found_behind_other_characters():
    run = base64.b64encode(b"password=hunter2222").decode()  # made up
    for before in ("https://host.test/r/", "https://host.test/ab/", "x-", "abc_", "/q", "id/7/token-"):
        text = f"see {before}{run} there"
        start = text.index(run)
        assert any(a == start and b >= start + len(run) - 2 for a, b, _ in secrets.find_secrets(text)[1]), before
        packed = base64.b64encode(zlib.compress(b"password=hunter2222")).decode()
        assert secrets.find_secrets(f"see {before}{packed} there")[1], before


@pytest.mark.parametrize("size", [6_000, 3_000_000])
def test_encoded_runs_across_chunks_are_read_whole(size):
    # a made-up password at the end of a long encoded run that starts before a chunk's edge
    inner = base64.b64encode(b"lorem " * (size // 6) + b"password=hunter2222").decode()
    text = "word " * ((secrets._CHUNK - 5_000) // 5) + inner + " end"
    parts = list(secrets._unpack(zlib.compress(text.encode())))
    assert any(inner in part for part in parts)


def test_statistics_match_plain_counts(spark, odd_texts):
    texts = odd_texts + ["a b\na b\n \n \nc", "x " * 40, "one two three four five | one two three four five # 9"]
    expected = []
    for i, text in enumerate(texts):
        words, seen, again = SPACES.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            if SPACES.search(line):
                again += line in seen
                seen.add(line)
        count = collections.Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        inside = {k + j for k in range(len(words) - 4) if count[tuple(words[k:k + 5])] > 1 for j in range(5)}
        expected.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(inside)))
    out = statistics.text_statistics(table(spark, texts))
    assert rows(out, "doc_id", *statistics.COUNTS) == sorted(expected, key=repr)


def quality_tables(spark):
    good = [prose(k, 80) for k in range(120)]
    bad = [" ".join(f"{w}###" for w in prose(k, 60).split()) for k in range(200, 240)]
    docs = table(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 120), 0) for i in range(160) if i % 4], "doc_id long, quality int, toxic int")
    return docs, labels


def test_learned_rules_tell_junk_from_prose(spark):
    docs, labels = quality_tables(spark)
    kept = dict(rows(quality_rules.judge_quality(docs, labels), "doc_id", "kept"))
    assert kept == {i: i < 120 for i in range(162)}
    none = quality_rules.judge_quality(docs, labels.limit(0))
    assert none.where("kept").count() == 160 and none.where("rule is not null").count() == 0


def test_co_trained_scores_tell_junk_from_prose(spark):
    docs, labels = quality_tables(spark)
    score = dict(rows(quality_classifier.score_quality(docs, labels), "doc_id", "score"))
    assert all((score[i] > 0.5) == (i < 120) for i in range(160))
    assert quality_classifier.score_quality(docs, labels.limit(0)).where("kept").count() == 162


def test_co_training_learns_from_every_unlabelled_row(spark):
    # junk of a source without labels, and last in the order in which rows are sampled
    order = [r.id for r in spark.range(600).selectExpr("id", "xxhash64(id) as h").orderBy("h").collect()]
    labelled, good, junk = order[:160], order[160:540], order[540:]
    bad = {*labelled[::4], *junk}
    texts = [" ".join(f"{w[:-1]}#" if i in bad else w for w in prose(i, 60).split()) for i in range(600)]
    docs = table(spark, texts, sources=dict.fromkeys(junk, "farm"))
    labels = spark.createDataFrame([(i, int(i not in bad), 0) for i in labelled], "doc_id long, quality int, toxic int")
    page = dict(rows(quality_classifier.score_quality(docs, labels, sample_rows=160), "doc_id", "page_score"))
    assert max(page[i] for i in junk) < min(page[i] for i in good)


def test_language_of_unseen_texts(spark):
    sounds = {"aa": "lomi ra tesu", "bb": "krzt grodz wyk", "cc": "öster åsk blå"}
    rng = np.random.default_rng(1)

    def say(lang, n):
        parts = sounds[lang].replace(" ", "")
        return " ".join("".join(rng.choice(list(parts), 4)) for _ in range(n))
    texts = [say(lang, 30) for lang in sounds for _ in range(40)]
    known = {i: lang for i, lang in enumerate(x for x in sounds for _ in range(40))}
    model = language.fit_language_model(table(spark, texts, langs=known))
    fresh = [say(lang, 20) for lang in sounds for _ in range(10)] + [None, "", "123 !?"]
    out = dict(rows(language.identify_language(table(spark, fresh), model, keep=["doc_id"]), "doc_id", "lang_pred"))
    assert [out[i] for i in range(33)] == [x for x in sounds for _ in range(10)] + ["und"] * 3
    assert language.keep_known_languages(table(spark, [*texts, None, "7"], langs=known)).count() == len(texts)
    assert language.fit_language_model(table(spark, texts)) is None


def test_texts_without_any_language_label_stay(spark):
    kept = language.keep_known_languages(table(spark, ["some words", "blå", None, "", "123 !?"]))
    assert rows(kept, "doc_id") == [(0,), (1,)]


def edits(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_automaton_accepts_exactly_one_edit():
    terms, stems = ["villain", "rotter", "cad"], ["snoll"]
    rng = np.random.default_rng(2)
    words = ["villain", "vilain", "villlain", "villa", "rotter", "rottr", "otter", "cad", "cat", "snollygoster", "snolygoster"]
    for _ in range(400):
        word = list(terms[rng.integers(2)])
        for _ in range(rng.integers(1, 4)):
            k = rng.integers(len(word))
            word[k:k + rng.integers(2)] = list(rng.choice(list("abrtvil"), rng.integers(2)))
        words.append("".join(word) or "x")
    found = find_words(pa.array([" ".join(words)]), ALPHANUMERIC)
    verdict = toxicity.Automaton.of(terms, stems).read(found.data, found.start, found.end)
    expected = [1 if w in terms or w.startswith("snoll") else 2 if min(edits(w, t) for t in terms[:2]) <= 1 else 0
                for w in words]
    assert verdict.tolist() == expected


def test_toxicity_of_unseen_texts(spark):
    insults = ["villain", "rotter", "scoundrel"]  # made up for the test

    def text(k, word=None, quote=""):
        words = prose(k, 40).split()
        return " ".join(words[:20] + ([f"{quote}{word}{quote}"] if word else []) + words[20:])
    docs = table(spark, [text(k, insults[k % 3] if k % 4 == 0 else None) for k in range(400)])
    labels = spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(400)], "doc_id long, quality int, toxic int")
    model = toxicity.fit_toxicity_model(docs, labels)
    assert set(model.words) == set(insults)
    fresh = table(spark, [text(900), text(901, "rotter"), text(902, "scoundrl"), text(903, "villain", '"'), None, ""])
    out = {r.doc_id: r for r in toxicity.score_toxicity(fresh, model, keep=["doc_id"]).collect()}
    assert [out[k].predicted for k in (0, 1, 2, 4, 5)] == [0, 1, 1, 0, 0]
    assert out[3].n_quoted == 1 and out[3].score < out[1].score


def test_misspelled_terms_are_found_beside_their_beginning(spark):
    # a made-up insult, and other forms of it in a fifth of its texts
    forms = ["blorgat"] * 4 + ["blorgats", "blorgatry", "blorgish"]
    texts = [" ".join([*prose(k, 20).split(), *([forms[k // 4 % 7]] if k % 4 == 0 else []), "end"]) for k in range(600)]
    labels = spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(600)], "doc_id long, quality int, toxic int")
    model = toxicity.fit_toxicity_model(table(spark, texts), labels)
    assert model.stems and "blorgat" in model.words
    fresh = table(spark, ["you blrgat", "you blorgatish", "you there"])
    out = toxicity.score_toxicity(fresh, model, keep=["doc_id"])
    assert rows(out, "doc_id", "predicted") == [(0, 1), (1, 1), (2, 0)]


@pytest.mark.parametrize("text, terms", [
    ("you villain\u2026", 1), ("a villain\u2014there", 1), ("VILLAIN!", 1), ("villainvillain", 0),
    ("\u0442\u044b \u041d\u0415\u0413\u041e\u0414\u042f\u0419", 1), ("\u043d\u0435\u0433\u043e\u0434\u0439", 1),
    ("\u043d\u0435\u0433\u043e\u0439", 0), (None, 0), ("", 0)])
def test_terms_beside_any_punctuation_and_in_any_script(text, terms):
    automaton = toxicity.Automaton.of(["villain", "\u043d\u0435\u0433\u043e\u0434\u044f\u0439"], [])
    found = toxicity.term_uses(pa.array(["villain", text, "end"], pa.string()), automaton, set())
    assert [owner for owner, *_ in found] == [0] + [1] * terms


@pytest.mark.parametrize("text, quoted", [
    ("\u201cvillain\u201d is rude", True), ("\u00abvillain\u00bb", True), ("you \u2026 villain", False)])
def test_terms_between_quotation_marks(text, quoted):
    (_, _, _, seen), = toxicity.term_uses(pa.array([text]), toxicity.Automaton.of(["villain"], []), set())
    assert seen == quoted


def test_mix_reaches_targets_and_repeats(spark):
    sources = {i: [None, "a", "b", "ü"][i % 4 if i % 3 else 1] for i in range(600)}
    docs = table(spark, [None if i == 5 else prose(i, 5 + i % 40) for i in range(600)], sources=sources)
    out = mixing.mix_sources(docs).toPandas()
    again = mixing.mix_sources(docs).toPandas()
    order = ["doc_id"]
    pd.testing.assert_frame_equal(out.sort_values(order, ignore_index=True), again.sort_values(order, ignore_index=True))
    assert (out.taken <= 2 * out["size"]).all() and math.isclose(out.drop_duplicates("target").target.sum(), 1.5 * out["size"].sum())
    by = out.assign(source=[str(sources[i]) for i in out.doc_id]).groupby("source").agg(
        taken=("taken", "sum"), target=("target", "first"))
    assert ((by.taken - by.target).abs() <= 5).all()
    assert mixing.mixed_documents(docs).count() == out.copies.sum()


def test_equal_rows_are_drawn_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 70)
    texts = [prose(1, 150)] * 400 + [prose(i, 50 + i % 200) for i in range(400)]
    docs = table(spark, texts, ids=[7] * 400 + list(range(1000, 1400)), sources={7: "a"} | {i: "ab"[i % 2] for i in range(1000, 1400)})
    out = mixing.mix_sources(docs, share=0.5).toPandas()
    assert len(out) == 800 and 0 < out[out.doc_id == 7].copies.sum() < 400
    taken = out.groupby("target").taken.sum()
    assert (abs(taken - taken.index) <= 150).all()
    mixed = mixing.mixed_documents(docs, share=0.5).groupBy("doc_id").count().toPandas().set_index("doc_id")["count"]
    assert mixed.to_dict() == out.groupby("doc_id").copies.sum().loc[lambda c: c > 0].to_dict()


def test_longer_documents_are_likelier_to_be_taken(spark):
    docs = table(spark, [prose(i, 10 if i % 2 else 160) for i in range(2000)])
    for power, low, high in ((0.5, 2.5, 6.0), (0.0, 0.8, 1.25)):
        out = mixing.mix_sources(docs, share=0.2, size_power=power).toPandas()
        rates = out.groupby("size").copies.mean()
        assert low < rates[160] / rates[10] < high
        assert abs(out.taken.sum() - out.target[0]) <= 80  # half of the longest text


def test_archives_return_every_page(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(warc, "SEGMENT_CHARS", 700)
    same = "é<p>" * 600 + "\r\n\r\nWARC/1.1\r\n"
    html = {1: same, 2: same, 9: same, 3: "tiny", 4: "tiny", 5: None, 6: "", 7: prose(1, 2_000), None: "no id"}
    pages = spark.createDataFrame([(k, "http://x/\r\n", v) for k, v in html.items()], "page_id long, url string, html string")
    expected = []
    for k, v in html.items():
        data = (v or "").encode()
        twin = 9 if v == same and k != 9 else None
        expected.append((k, len(data), hashlib.sha1(data).hexdigest(), "revisit" if twin else "response", twin))
    names = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert rows(warc.archived_pages(pages), *names) == sorted(expected, key=repr)
    warc.write_archive(pages, str(tmp_path / "a"))
    chunks = collections.defaultdict(dict)
    for r in warc.chunk_table(spark, str(tmp_path / "a")).collect():
        chunks[r.record_id][r.chunk] = bytes(r.data)
    whole = {k: b"".join(v for _, v in sorted(parts.items())).decode() for k, parts in chunks.items()}
    monkeypatch.setattr(warc, "CHUNK_BYTES", 256)
    parts = [c for f in (tmp_path / "a").glob("part-*") for c in warc.read_chunks(f.read_bytes())]
    assert max(len(c[4]) for c in parts) <= 256
    assert {c[0]: c[5:7] for c in parts if not c[7]}["<urn:page:7>"] == (
        len(html[7]), hashlib.sha1(html[7].encode()).hexdigest())
    assert whole["<urn:page:7>"] == html[7] and whole["<urn:page:9>"] == same and whole["<urn:page:1>"] == ""


def test_trie_counts_pairs_and_triples_in_place(tmp_path):
    rng = np.random.default_rng(4)
    contexts, codes = rng.integers(0, 50, 3_000).astype(np.uint64), rng.integers(0, 1 << 40, 300).astype(np.uint64)
    codes = codes[rng.integers(0, 300, 3_000)]
    counts = rng.integers(0, 4, 3_000) * 20
    counts[:5] = 10**10  # pairs far rarer than others after the same word keep their counts
    row = rng.integers(0, 3_000, 9_000)
    before = rng.integers(0, 40, 9_000).astype(np.uint64)
    longer = np.where(counts[row] > 0, rng.integers(0, 2, 9_000), 0)
    built = language_model.Trie.of(contexts, codes, counts, row, before, longer)
    (tmp_path / "trie").write_bytes(built.to_bytes())
    trie = language_model.Trie.open(np.memmap(tmp_path / "trie", np.uint8, "r"))
    pair, triple = collections.Counter(), collections.Counter()
    for c, w, n in zip(contexts.tolist(), codes.tolist(), counts.tolist(), strict=True):
        pair[c, w] += n
    for r, b, n in zip(row.tolist(), before.tolist(), longer.tolist(), strict=True):
        triple[int(contexts[r]), int(codes[r]), b] += n
    asked = [(c, w) for c in range(52) for w in sorted(set(codes.tolist()))]
    deeper = [(i, b) for i in range(0, len(asked), 7) for b in range(42)]
    pairs, triples = trie.counts(*(np.array(x, np.uint64) for x in zip(*asked, strict=True)),
                                 np.array([i for i, _ in deeper]), np.array([b for _, b in deeper], np.uint64))
    for key, n in zip(asked, pairs.tolist(), strict=True):
        assert abs(n - pair[key]) <= 0.04 * pair[key] + 0.5  # counts are rounded
    for (i, b), n in zip(deeper, triples.tolist(), strict=True):
        assert abs(n - triple[*asked[i], b]) <= 0.08 * triple[*asked[i], b] + 0.5


@pytest.mark.parametrize(("size", "often"), [(10 << 20, 8), (2_000, 2)])
def test_language_model_scores(spark, odd_texts, monkeypatch, size, often):
    monkeypatch.setattr(language_model, "OFTEN", often)
    texts = odd_texts + [prose(k, 60) for k in range(20)] + [prose(k, 40) + " end" for k in range(9)]
    docs = table(spark, texts).selectExpr("*", "doc_id % 5 <> 2 as learn")
    tokens = [[*SPACES.findall(lower(t)), None] for t in texts]
    learned_tokens = [ws for i, ws in enumerate(tokens) if i % 5 != 2]
    count = collections.Counter(w for ws in learned_tokens for w in ws)
    pairs = collections.Counter(p for ws in learned_tokens for p in zip(ws, ws[1:], strict=False))
    triples = collections.Counter(p for ws in learned_tokens for p in zip(ws, ws[1:], ws[2:], strict=False))
    total = count.total()
    out, learned = language_model.score_texts(docs, "learn", block_bytes=size)
    got = {r.doc_id: r for r in out.collect()}
    assert learned == total and len(got) == len(texts)
    for i, ws in enumerate(tokens):
        plain = [(count[w] + 1) / (total + len(count) + 1) for w in ws]
        mixed = list(plain)
        for k in range(1, len(ws)):
            if count[ws[k - 1]]:
                mixed[k] = 0.8 * mixed[k] + 0.2 * pairs[ws[k - 1], ws[k]] / count[ws[k - 1]]
            if k > 1 and pairs[ws[k - 2], ws[k - 1]]:
                mixed[k] = 0.8 * mixed[k] + 0.2 * triples[tuple(ws[k - 2:k + 1])] / pairs[ws[k - 2], ws[k - 1]]
        assert (got[i].n_tokens, got[i].n_known) == (len(ws), sum(count[w] > 0 for w in ws))
        assert math.isclose(got[i].base_score, sum(map(math.log10, plain)), rel_tol=1e-9)
        assert abs(got[i].score - sum(map(math.log10, mixed))) <= 0.02 * len(ws)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        language_model.score_texts(docs.selectExpr("*", "true as learn"), "learn")[0], ngram_join.near_duplicate_groups(docs),
        quality_rules.judge_quality(docs, labels), suffix_search.benchmark_overlap(docs, bench),
        language.identify_language(docs, language.fit_language_model(docs)), warc.archived_pages(pages),
        mixing.mix_sources(docs), toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels)),
        secrets.secret_spans(docs), quality_classifier.score_quality(docs, labels)]
    assert [r.count() for r in results] == [0] * len(results)

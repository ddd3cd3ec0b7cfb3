"""Periodic runs and benchmark passages against plain searches, on texts made up for these tests."""

import re

import numpy as np
import pytest

from cohortlens.llm import contamination, periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        place = 0
        while place + period < len(words):
            start = place
            while place + period < len(words) and words[place] == words[place + period]:
                place += 1
            length = place - start + period
            if place > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            place += place == start
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_a_plain_search():
    rng = np.random.default_rng(0)
    for _ in range(60):
        texts = []
        for _ in range(rng.integers(1, 8)):
            text = rng.integers(0, rng.integers(1, 6), rng.integers(0, 120))
            if len(text) > 8:
                start, period = rng.integers(0, len(text)), rng.integers(1, 9)
                text[start:] = np.resize(text[start:start + period], len(text) - start)
            texts += [text] * rng.integers(1, 3)
        found = [[] for _ in texts]
        for i, *run in zip(*periodic_runs.find_runs(texts), strict=True):
            found[i].append(tuple(map(int, run)))
        assert found == [plain_runs(text.tolist()) for text in texts]


def test_copies_of_long_texts_do_not_match_each_other():
    copies = [np.arange(2000)] * 3 + [np.arange(10)]
    assert [x.tolist() for x in periodic_runs.find_runs([*copies, np.zeros(8, int)])] == [[4], [0], [8], [1]]


def test_long_repeats_are_found_through_the_lookup(monkeypatch):
    monkeypatch.setattr(periodic_runs, "AT_ONCE", 100)
    text = np.arange(20_000)
    text[1000:9000] = np.resize(text[1000:2999], 8000)
    assert [x.tolist() for x in periodic_runs.find_runs([text[:10], text])] == [[1], [1000], [8000], [1999]]


def test_collapsed_texts_keep_one_period(spark):
    rows = [(1, "a\tb  " + "x y " * 5 + "end", "r"), (2, None, None), (3, "", ""), (4, "z " * 5, "t"), (4, "é " * 6, "t"), (None, "plain text", None)]
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert sorted(((r.doc_id, r.text, [tuple(run) for run in r.runs]) for r in found), key=repr) == sorted([
        (1, "a b x y end", [(2, 10, 2)]), (2, "", []), (3, "", []), (4, "z z z z z", []), (4, "é", [(0, 6, 1)]), (None, "plain text", [])], key=repr)


def lower_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def benchmark_and_documents(spark):
    rng = np.random.default_rng(1)

    def text(n):
        return " ".join(rng.choice([*"abcdefgh", "É", "Σa", "bΣ"], n))

    items = [(i, text(n)) for i, n in enumerate([30, 12, 10, 9, 5, 3, 40])] + [(7, None), (8, "..."), (9, "one two three")]
    docs = [(i, text(60)) for i in range(40)] + [(40, None), (41, ""), (42, "ONE, two; Three!"), (42, "one two"), (None, items[0][1].upper())]
    docs += [(100 + i, f"{text(8)}, {item} {text(8)}") for i, item in items if item] + [(200, " ".join(str(item) for _, item in items) * 50)]
    return (spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame([(*row, "clash") for row in docs], "doc_id long, text string, items string"))


def test_passages_match_a_plain_search(benchmark_and_documents):
    benchmark, docs = benchmark_and_documents
    windows = {}
    for item in benchmark.collect():
        words = lower_words(item.text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item.item_id))
    expected = []
    for doc in docs.collect():
        words, hit, items = lower_words(doc.text), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i:i + size])):
                    hit |= {*range(i, i + size)}
                    items |= own
        expected.append((doc.doc_id, len(words), sorted(hit), sorted(items)))
    found = contamination.find_passages(docs, benchmark).collect()
    assert all(a.end < b.start for r in found for a, b in zip(r.passages, r.passages[1:], strict=False))
    got = [(r.doc_id, r.n_words, [i for p in r.passages for i in range(p.start, p.end)], r["items"]) for r in found]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_an_empty_benchmark_hits_nothing(benchmark_and_documents):
    benchmark, docs = benchmark_and_documents
    assert contamination.find_passages(docs, benchmark.limit(0)).where("size(passages) > 0").count() == 0
    assert contamination.find_passages(docs.limit(0), benchmark).count() == 0

"""Benchmark passages against a word-by-word search."""

from __future__ import annotations

import re

import numpy as np
import pytest

from patronage.llm.decontamination import drop_contaminated, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        p = words_of(passage)
        for i in range(max(1, len(p) - 9) if p else 0):
            w = p[i:i + 10]
            for j in range(len(words) - len(w) + 1):
                if words[j:j + len(w)] == w:
                    hit |= set(range(j, j + len(w)))
                    found.add(item)
    return len(words), len(hit), sorted(x for x in found if x is not None)


@pytest.fixture(scope="module")
def tables():
    rng = np.random.default_rng(3)
    vocabulary = ["a", "be", "Straße", "naïve", "x1", "house", "considerable", "the", "of", "über"]
    some = lambda n: " ".join(rng.choice(vocabulary, n))
    items = [(i, some(int(n))) for i, n in enumerate(rng.integers(16, 40, 12))]
    items += [(50, "Rare short-item!"), (51, "zebra"), (52, None), (53, " ... "), (None, "nameless item of nine words or so yes"), (0, items[0][1])]
    docs = []
    for k in range(60):
        parts = [some(int(rng.integers(0, 60)))]
        if k % 3 == 0:
            passage = items[k % 12][1].split()
            parts.append((", " if k % 2 else "\n").join(passage[k % 4:k % 4 + 9 + k % 4]).replace("e", "E"))
        if k % 10 == 1:
            parts.append(["Zebra", "rare SHORT item", "nameless item of nine words or so yes", "zebras"][k // 10 % 4])
        docs.append((k, " ".join([*parts, some(5)])))
    docs += [(100, None), (101, ""), (102, "?!"), (103, "very long " * 4_000 + items[3][1]), (1, docs[1][1])]
    return docs, items


@pytest.mark.parametrize("pass_bytes", [16_000_000, 300])
def test_matches_word_by_word_search(spark, tables, pass_bytes):
    docs, items = tables
    frame = spark.createDataFrame([(d, t, "clash") for d, t in docs], "doc_id bigint, text string, item_ids string")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = sorted((r.doc_id, (r.n_words, sum(x.end - x.first for x in r.hit_ranges), r.item_ids))
                 for r in find_contamination(frame, bench, pass_bytes=pass_bytes).collect())
    want = sorted((d, brute(t, items)) for d, t in docs)
    assert got == want
    assert sum(w[1] > 0 for _, w in want) > 12
    kept = drop_contaminated(frame, bench)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == [d for d, w in want if not w[1]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert [(r.n_words, r.hit_ranges) for r in find_contamination(docs, none).collect()] == [(2, [])]
    assert find_contamination(docs.limit(0), none).collect() == []

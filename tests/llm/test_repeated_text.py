"""Repeated strings against a search position by position."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from patronage.llm import repeated_text
from patronage.llm.repeated_text import remove_repeated_text


def brute(rows, size):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), dtype=bool)
        for i in range(len(raw) - size + 1):
            if raw[i:i + size] in seen:
                gone[i:i + size] = True
            seen.add(raw[i:i + size])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out[doc] = (len(raw), int(gone.sum()), int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum()), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("chunk, task", [(1 << 21, 24_000_000), (700, 5_000)])
def test_matches_search_by_position(spark, monkeypatch, chunk, task):
    monkeypatch.setattr(repeated_text, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(repeated_text, "PART_BYTES", task)
    rng = np.random.default_rng(9)
    words = ["ab", "straße", "the", "of", "naïve", "x", "considerable", "stone"]
    some = lambda n: " ".join(rng.choice(words, n))
    passages = [some(int(n)) for n in rng.integers(15, 80, 8)]
    rows = [(i, some(int(rng.integers(1, 50))) + passages[i % 8][int(rng.integers(0, 20)):] + some(int(rng.integers(0, 50)))) for i in range(90)]
    rows += [(100, None), (101, ""), (102, "a" * 500), (103, "a" * 99), (104, "a" * 100), (105, "ab" * 2_000), (106, rows[5][1]), (107, some(9_000))]
    want = brute(rows, 100)
    frame = spark.createDataFrame([(d, t, "x") for d, t in rows + rows[5:9]], "doc_id bigint, text string, first string").repartition(3)
    got = remove_repeated_text(frame).collect()
    assert len(got) == len(rows) + 4
    for r in got:
        assert (r.n_bytes, sum(s.end - s.first for s in r.spans), len(r.spans), r.kept_sha256) == want[r.doc_id], r.doc_id
        assert hashlib.sha256(r.kept).hexdigest() == r.kept_sha256
    assert sum(w[1] > 0 for w in want.values()) > 60


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "b" * 300), (None, "b" * 300)], "doc_id bigint, text string")
    assert [r.spans for r in remove_repeated_text(docs).collect()] == [[], []]
    assert remove_repeated_text(docs.limit(0)).collect() == []

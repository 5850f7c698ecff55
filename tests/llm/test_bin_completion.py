"""Whole documents in few sequences, against an exhaustive search and the tokenizer."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from patronage.llm import bin_completion
from patronage.llm.bin_completion import WordEncoder, _fillings, best_fit, pack_lengths, pack_whole_documents, read_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return read_tokenizer()


def fewest(lengths: list[int], capacity: int) -> int:
    """Over all subsets: the fewest sequences, and the room used in the last one."""
    best = [(1, 0)] + [(99, 0)] * ((1 << len(lengths)) - 1)
    for done in range(1, len(best)):
        for i, x in enumerate(lengths):
            if done >> i & 1:
                n, used = best[done ^ 1 << i]
                best[done] = min(best[done], (n, used + x) if used + x <= capacity else (n + 1, x))
    return best[-1][0]


def test_as_few_sequences_as_an_exhaustive_search():
    rng, better = np.random.default_rng(3), 0
    for _ in range(150):
        lengths = rng.integers(8, 60, 11).tolist()
        bins = pack_lengths(lengths, 100)
        assert sorted(x for b in bins for x in b) == sorted(lengths) and max(map(sum, bins)) <= 100
        assert len(bins) == fewest(lengths, 100)
        better += len(bins) < len(best_fit(lengths, 100))
    assert better


def test_fillings_are_judged_one_by_one():
    """Most sequences take the first one, so the others aren't compared before they are asked for."""
    fillings = _fillings([10, 20, 30, 40], 50)
    assert next(fillings) == (0, (40, 10))
    assert list(_fillings([20, 45], 10)) == [(10, ())]


def test_ids_are_those_of_the_tokenizer(tokenizer):
    from tokenizers import Tokenizer

    texts = ["Plain words, (with signs). It's 12a3 _a_ \"x\".", "", " \n ", "a\x1cb c", "<|endoftext|> x<|startoftext|>y <|end", "Σας ΣΑΣ İx ǅ ſt", "नमस्ते दुनिया 漢字 ʰb ②x", "a\xa0b　c​d é", "x" * 3_000]
    plain = Tokenizer.from_str(tokenizer)
    got = [np.frombuffer(ids, "<u4").tolist() for ids in WordEncoder(tokenizer).encode(texts)]
    assert got == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_every_document_is_placed_whole(spark, tokenizer, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(bin_completion, "POOL", 60)
    rng = np.random.default_rng(4)
    texts = ["some words été 7 " * int(n) for n in rng.integers(0, 30, 500)] + [None, "", "long text 123 " * 900]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 1), (None, "x", 1)], "doc_id bigint, text string, length int").coalesce(2)
    rows = pack_whole_documents(docs, tokenizer, window=256).collect()
    plain, sequences, pieces = Tokenizer.from_str(tokenizer), defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.ids))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    for i, text in enumerate(texts):
        if i != 3:
            own = sorted(pieces[i])
            assert [p[:2] for p in own] == [(k, 256 * k) for k in range(len(own))]
            assert np.frombuffer(b"".join(p[2] for p in own), "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids + [0]
    assert len(pieces[3]) == 2 and len(pieces[None]) == 1
    assert sum(r.length for r in rows) > 0.97 * 256 * len(sequences)


def test_empty_table(spark, tokenizer):
    assert pack_whole_documents(spark.createDataFrame([], "doc_id bigint, text string"), tokenizer).collect() == []

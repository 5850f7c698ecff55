"""Sequences hold every token once, in order, with little padding."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from patronage.llm.packing import encoder, pack_documents, read_ranks, share_out


@pytest.fixture(scope="module")
def ranks():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return read_ranks()


def test_share_out_keeps_the_capacity_and_evens_the_windows():
    lengths = np.random.default_rng(1).integers(1, 300, 500)
    windows = np.bincount(share_out(lengths, 1024), lengths)
    assert windows.max() <= 1024 and windows.sum() == lengths.sum()
    assert windows.max() - windows.min() < 40
    assert share_out(np.array([5]), 8).tolist() == [0]
    assert sorted(share_out(np.array([8, 8, 8]), 8).tolist()) == [0, 1, 2]


def test_every_token_lies_in_one_place(spark, ranks):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = np.random.default_rng(2)
    texts = ["word été %%% \n\n x  y " * int(n) for n in rng.integers(0, 60, 700)]
    texts += [None, "", " ", "a  b \n", "<|endoftext|>", "a <|endoftext|>\n<|endoftext|><|endoftext |> b", "long text 123 " * 9_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 1)], "doc_id bigint, text string, length int").coalesce(2)
    rows = pack_documents(docs, ranks, window=256).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.ids))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    for i, text in enumerate(texts):
        if i != 3:
            ids = np.frombuffer(b"".join(x for _, x in sorted(pieces[i])), "<u4").tolist()
            assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    assert len(pieces[3]) % 2 == 0
    assert sum(r.length for r in rows) > 0.95 * 256 * len(sequences)


@pytest.mark.parametrize("text", [
    "a" + " " * 1_000_000 + "b", "\n" * 300_000, "x" + "\t \r\n" * 2_000 + "'s", " " * 1_500 + "<|endoftext|>" + "\n" * 1_500 + "<|endoftext|> y",
    "\xa0\u3000" * 900 + " é", "\x1c" * 3_000 + " z", "a" * 500_000, "!" * 500_000, "7 " * 100_000, ("word" + " " * 1_200) * 50])
def test_long_runs_are_encoded_as_the_tokenizer_does(ranks, text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert encoder(ranks)(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_empty_table(spark, ranks):
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), ranks).collect() == []

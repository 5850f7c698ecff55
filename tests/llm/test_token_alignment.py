"""Token links against a reading of whole texts, token by token."""

from __future__ import annotations

import base64
import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from patronage.llm import token_alignment
from patronage.llm.packing import read_ranks
from patronage.llm.token_alignment import align_tokenizers, piece_bytes, read_pieces

TEXTS = ["The quick brown fox, isn't it?", "  two  spaces \n\n and lines\n x ", "héllo wörld ñ 漢字 नमस्ते 🎉🎉", "<|endoftext|> <s> <0x41>", "a\tb\x00c\r\n y", " ", "x" * 700 + " !!!!",
         "the the the cat", "a▁b", None, "", "long words here 12345 " * 900, "a\xa0b\x1c c", " " * 3_000 + "x"]


def brute(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_of = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a_of.encode_special_tokens = True
    b_of = SentencePieceProcessor(model_proto=read_pieces())
    bytes_a = {int(b): base64.b64decode(a) for a, b in map(bytes.split, read_ranks().splitlines())}
    bytes_b, aligned = piece_bytes(b_of), []
    for text in texts:
        a, b = a_of.encode(f" {text}", add_special_tokens=False).ids, b_of.encode(text or "")
        whole = f" {text}".encode()
        if not text or b"".join(map(bytes_a.get, a)) != whole or b"".join(bytes_b[i] for i in b) != whole:
            aligned.append(([], [], []))
            continue
        ends_a, ends_b = np.cumsum([len(bytes_a[i]) for i in a]), np.cumsum([len(bytes_b[i]) for i in b])
        cuts = sorted({*ends_a.tolist()} & {*ends_b.tolist()})
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        aligned.append((a, b, [([a[i] for i in np.flatnonzero(group_a == g)], [b[i] for i in np.flatnonzero(group_b == g)]) for g in range(len(cuts))]))
    links = [Counter((x, y) for own_a, own_b in groups for x in own_a for y in own_b) for _, _, groups in aligned]
    count = Counter(p for each in links for p in each)
    best = {}
    for (x, _), n in count.items():
        best[x] = max(best.get(x, 0), n)
    out = []
    for (a, b, groups), own in zip(aligned, links):
        digest = hashlib.sha256(";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups).encode()).hexdigest() if groups else ""
        out.append((len(a), len(b), len(groups), own.total(), sum(n for p, n in own.items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in own.items()), digest))
    return out, count


@pytest.mark.parametrize("block, kept", [(6_000_000, 600_000), (2_000, 10)])
def test_links_match_whole_texts(spark, monkeypatch, block, kept):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", block)
    monkeypatch.setattr(token_alignment, "KEPT_STRETCHES", kept)
    rng = np.random.default_rng(7)
    words = ["the", "cat", "considerable,", "straße", "naïve.", "x1", "(ab)", "Überfahrt"]
    texts = TEXTS + [" ".join(rng.choice(words, 30)) for _ in range(40)] + [TEXTS[0]] * 5
    want, count = brute(texts)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, key string").repartition(3)
    measures, pairs = align_tokenizers(docs, read_ranks(), read_pieces())
    got = {r.doc_id: tuple(r)[1:] for r in measures.collect()}
    assert [got[i] for i in range(len(texts))] == want
    assert {(r.a, r.b): r.n for r in pairs.collect()} == dict(count)
    assert want[8][-1] == "" and want[3][0] > 5


def test_empty_table(spark):
    if os.environ.get("TOKENIZER_DIR"):
        measures, pairs = align_tokenizers(spark.createDataFrame([], "doc_id bigint, text string"), read_ranks(), read_pieces())
        assert measures.collect() == [] and pairs.collect() == []

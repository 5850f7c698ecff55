"""Secrets by form against Python's regular expressions, and by randomness on made-up tokens."""

from __future__ import annotations

import base64
import re

import numpy as np

from patronage.llm.secret_scan import ACCESS, ASSIGN, HEX, find_secrets


def brute(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text, re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def made_up_texts():
    """None of these credentials is real."""
    rng = np.random.default_rng(6)
    hexes = ["".join(rng.choice(list("0123456789abcdef"), n)) for n in (23, 24, 40)]
    texts = [f'été 😀 token = "{hexes[2]}" and PASSWORD:short api_key=\'longer-value\'', "secret=token:abcdefg", "x" + hexes[0] + " " + hexes[1],
             "AKIA" + "A1" * 8 + " AKIAKIA" + "B2" * 5, hexes[2] * 3_000, "token=abc token=abcdef\nsecret : 'a.b/c=d'", None, "", "plain words " * 9_000 + "passwd=123456"]
    return texts


def test_forms_match_python(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x")], "doc_id bigint, text string, secrets string")
    rows = find_secrets(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert [(s.start, s.rank, s.end) for s in r.secrets if s.rank < 3] == brute(texts[r.doc_id])
        assert all(texts[r.doc_id][s.start:s.end] == s.value for s in r.secrets)
    assert re.compile(ACCESS) and re.compile(HEX)


def test_random_tokens_are_told_from_identifiers(spark):
    rng = np.random.default_rng(7)
    keys = [base64.b64encode(rng.bytes(30)).decode().rstrip("=") for _ in range(300)]
    words = ["load", "customer", "table", "index", "the", "version", "order", "value"]
    names = ["_".join(rng.choice(words, 5)) + f"_{i % 9}" for i in range(300)]
    docs = spark.createDataFrame([(i, f"see {k} or {n} .") for i, (k, n) in enumerate(zip(keys, names))], "doc_id bigint, text string")
    found = {s.value for r in find_secrets(docs).collect() for s in r.secrets if s.rank == 3}
    assert len(found & set(keys)) > 0.9 * sum(bool(re.search(r"\d", k)) for k in keys)
    assert len(found - set(keys)) <= 0.05 * len(found)


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_random_letters_are_told_from_names(spark):
    """None of these keys is real."""
    rng = np.random.default_rng(8)
    letters = list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
    mixed, small = ({"".join(rng.choice(a, 40)) for _ in range(200)} for a in (letters, letters[:26]))
    words = ["load", "customer", "table", "index", "the", "version", "order", "value", "internal", "response"]
    names = {join.join(w.title() if join == "" else w for w in rng.choice(words, 7)) for _ in range(200) for join in ("", "_", "/")}
    docs = spark.createDataFrame([(i, f"see {t} .") for i, t in enumerate(sorted(mixed | small | names))], "doc_id bigint, text string")
    found = {s.value for r in find_secrets(docs).collect() for s in r.secrets if s.rank == 3}
    assert len(found & mixed) > 0.9 * len(mixed) and len(found & small) > 0.9 * len(small)
    assert len(found & names) <= 0.05 * len(found)

"""Fingerprints, covering masks, and groups against all pairs."""

from __future__ import annotations

import itertools

import numpy as np

from patronage.llm.simhash import covering_masks, drop_near_duplicates, fingerprint, near_duplicate_groups


def brute_fingerprint(text):
    """Majority bit by bit, from the definition."""
    import xxhash

    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(rows):
    group = {d: d for d, _ in rows}
    prints = {d: brute_fingerprint(t) for d, t in rows}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(group, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def made_up_documents():
    rng = np.random.default_rng(5)
    words = [f"w{i}é" if i % 9 == 0 else f"W{i}" for i in range(400)]
    rows = []
    for base in range(12):
        text = list(rng.choice(words, 300))
        for edits in range(6):
            copy = text.copy()
            for at in rng.integers(0, 300, edits // 2):
                copy[at] = str(rng.choice(words))
            rows.append((len(rows) * 3 + 1, " ".join(copy)))
    return rows + [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (905, "long " * 40_000)]


def test_every_pair_within_the_distance_shares_a_mask():
    for distance in (1, 2, 3):
        masks = covering_masks(distance)
        assert len(masks) == 2 ** (distance + 1) - 1
        for bits in itertools.combinations(range(64), distance):
            assert any(not m & sum(1 << b for b in bits) for m in masks)


def test_fingerprint_matches_the_definition():
    for _, text in made_up_documents()[:-1]:
        assert fingerprint(text) == brute_fingerprint(text)


def test_groups_match_all_pairs(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id bigint, text string, component_id string")
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    want = brute_groups(rows)
    assert {d: r.component_id for d, r in got.items()} == want
    assert got[900].fingerprint == "0" * 16
    assert 12 < len(set(want.values())) < len(rows)
    kept = drop_near_duplicates(docs.union(docs.limit(5)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicate_groups(docs).collect() == []
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (7, "a b c"), (None, "quite other words here")], docs.schema)
    assert sorted((r.doc_id or 0, r.component_id) for r in near_duplicate_groups(docs).collect() if r.component_id) == [(0, 7), (0, 7), (7, 7)]
    assert drop_near_duplicates(docs).count() == 2


def test_different_texts_stay_without_an_id_of_their_own(spark):
    texts = [" ".join(f"{subject}{i}" for i in range(40)) for subject in ("stone", "river", "light", "garden", "window")]
    rows = [(None, texts[0], "a"), (None, texts[1], None), (None, texts[2], "a"), (None, texts[2], "a"), (4, texts[3], "a"), (4, texts[4], "b"), (4, texts[4], "c"), (None, texts[4], "d")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = drop_near_duplicates(docs).collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    assert {r.doc_id for r in kept if r.text in texts[3:]} == {4}

"""Quality scores on held-out labels, shrinkage of sparse hosts, and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from patronage.llm.quality import SHAPE_FEATURES, ToxicWords, fit_text_model, fit_toxic_words, judge_documents, keep_good, score_quality


def made_up_documents():
    """Invented prose and invented junk, labelled."""
    rng = np.random.default_rng(4)
    words = ["stone", "river", "walks", "over", "the", "and", "small", "light"]
    rows = []
    for i in range(400):
        good = i % 4 != 0
        text = " ".join(rng.choice(words, 60)) if good else " ".join(w.upper() + "!!$$" for w in rng.choice(words[:3], 60))
        rows.append((i, text, f"site{i % 7}", "en" if i % 2 else None, int(good)))
    return rows


def test_held_out_labels(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, truth int")
    labels = docs.filter("doc_id < 200").select("doc_id", F.col("truth").alias("quality"))
    labels = labels.union(labels.limit(9)).union(spark.createDataFrame([(5000, 1), (3, None)], "doc_id bigint, quality int"))
    scored = judge_documents(docs, labels)
    assert scored.count() == 400
    assert scored.filter("doc_id >= 200 and (quality >= 0.5) != (truth = 1)").count() == 0
    assert keep_good(docs, labels).columns == docs.columns


def test_hosts_pull_unclear_documents_and_sparse_hosts_little(spark):
    """With weights that only look at one letter, the hosts decide the unclear texts."""
    weights = np.zeros(256 + SHAPE_FEATURES + 1)
    weights[ord("g")], weights[ord("b")] = 6.0, -6.0
    rows = [("g", "good", 0)] * 80 + [("b", "bad", 0)] * 80 + [("x", "good", 1), ("x", "bad", 1), ("x", "lone", 1), (None, None, 1)]
    docs = spark.createDataFrame([(t, h, "p", k) for t, h, k in rows], "text string, host string, path string, unclear int")
    got = {r.host: r.quality for r in score_quality(docs, weights).filter("unclear = 1").collect()}
    assert got["good"] > 0.9 and got["bad"] < 0.1
    assert abs(got["lone"] - 0.5) < 0.05 and abs(got[None] - 0.5) < 0.05


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "a " * 50_000, "s", "en"), (2, "a", "s", "en")], "doc_id bigint, text string, source string, lang string")
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert {round(r.text_quality, 6) for r in judge_documents(docs, none).collect()} == {0.5}
    assert judge_documents(docs.limit(0), none).collect() == []
    ones = fit_text_model(docs, spark.createDataFrame([(1, 1), (2, 1)], "doc_id bigint, good int"))
    assert ones[-1] > 0 and not ones[:-1].any()


def test_toxic_documents_are_bad_and_clean_ones_stay(spark):
    """Made-up insults in otherwise good prose; half of the documents have labels."""
    rng = np.random.default_rng(5)
    words = ["stone", "river", "walks", "over", "the", "and", "small", "light", "window", "garden"]
    rows = []
    for i in range(600):
        text = list(rng.choice(words, 80))
        if i % 5 == 0:
            text[i % 70], text[i % 70 + 5] = "Blockhead", "nitwit,"
        rows.append((i, " ".join(text), f"site{i % 3}", "en", int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, toxic int")
    labels = docs.filter("doc_id < 300").select("doc_id", F.lit(1).alias("quality"), "toxic")
    assert fit_toxic_words(docs, labels).words == {b"blockhead", b"nitwit"}
    assert not fit_toxic_words(docs, labels.filter("toxic = 0")).words
    assert {r.doc_id for r in keep_good(docs, labels).collect()} == {i for i in range(600) if i % 5}


def test_one_marked_word_in_a_long_text_is_no_evidence():
    toxic_words = ToxicWords(frozenset([b"nitwit"]), toxic_rate=0.02, clean_rate=0.0002, odds=0.1)
    assert toxic_words.clean("nitwit, you nitwit") < 0.1
    assert toxic_words.clean("nitwit " + "word " * 1000) > 0.99
    assert toxic_words.clean("word") == toxic_words.clean(None) == toxic_words.clean("") == 1.0


def test_toxic_passages_count_in_long_texts():
    """Made-up insults, gathered in one passage or spread over a text with few of the words that are known."""
    toxic_words = ToxicWords(frozenset([b"nitwit"]), toxic_rate=0.018, clean_rate=0.00036, odds=0.12)
    assert toxic_words.clean("word " * 5_000 + "you nitwit " * 40 + "word " * 5_000) < 0.01
    assert toxic_words.clean(("nitwit " + "word " * 249) * 40) < 0.01
    assert toxic_words.clean(("nitwit " + "word " * 99) * 4 + "word " * 370) < 0.5
    assert toxic_words.clean(("nitwit " + "word " * 2_500) * 4) > 0.99

"""Review operators on small hand-built rows and against SQL over the tables."""

from __future__ import annotations

import os

import pytest

from patronage.operators import reviews as rv
from patronage.plans import reviews as plans
from tests.oracle import assert_matches

CASES = [
    (plans.product_sentiment, plans.PRODUCT_SENTIMENT_SQL),
    (plans.sentiment_summary, plans.SENTIMENT_SUMMARY_SQL),
    (plans.customer_sentiment_profiles, plans.CUSTOMER_SENTIMENT_PROFILES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches(job(spark, data_dir), sql, data_dir)


def test_aspects_whole_words_in_order(spark):
    rows = [("r1", "Great PRICE, bad customer  service"), ("r2", "priceless sizes"), ("r3", "size-value: ok"),
            ("r4", "no aspect at all")]
    df = spark.createDataFrame(rows, "review_id string, clean_text string")
    got = {r["review_id"]: r["aspects"] for r in rv.extract_aspects(df, rv.REVIEW_ASPECTS).collect()}
    assert got["r1"] == ["price"]  # two spaces do not match a one-space term
    assert got["r2"] == []
    assert got["r3"] == ["value", "size"]
    assert got["r4"] == []


def test_aspect_sentiment_window(spark):
    text = "the price was great but " + "x" * 80 + " shipping was terrible and bad"
    df = spark.createDataFrame([("r", "c", 4, text)], "review_id string, customer_id string, rating bigint, clean_text string")
    got = {r["aspect"]: r for r in rv.aspect_sentiment(df, rv.REVIEW_ASPECTS, ["great"], ["terrible", "bad"]).collect()}
    assert (got["price"]["pos"], got["price"]["neg"], got["price"]["label"]) == (1, 0, "positive")
    assert got["price"]["confidence"] == pytest.approx(0.8)
    assert (got["shipping"]["pos"], got["shipping"]["neg"]) == (0, 2)
    assert got["shipping"]["confidence"] == pytest.approx(0.9)


def test_redaction(spark):
    # Made-up comment text with invented contact details, for the test only.
    rows = [("1", "Mail jane.doe@example.com or call +1 555-123-4567 from 10.0.0.12, ask Olaf."),
            ("2", "Version 1.2 costs 12 dollars")]
    df = spark.createDataFrame(rows, "interaction_id string, comments string")
    text, n = rv.redact(df["comments"], ["olaf"])
    got = {r[0]: (r[1], r[2]) for r in df.select("interaction_id", text, n).collect()}
    assert got["1"] == ("Mail <EMAIL> or call <PII> from <PII>, ask <NAME>.", 4)
    assert got["2"] == ("Version 1.2 costs 12 dollars", 0)


def test_sample_rows_exact_and_stable(spark):
    df = spark.range(1000).selectExpr("cast(id as string) as review_id")
    a = [r[0] for r in rv.sample_rows(df, 100, 42, "review_id").collect()]
    b = [r[0] for r in rv.sample_rows(df, 100, 42, "review_id").collect()]
    assert len(a) == 100 == len(set(a)) and sorted(a) == sorted(b)
    assert rv.sample_rows(df, 5000, 42, "review_id").count() == 1000


def test_stratified_quotas(spark):
    rows = [(str(i), i % 3, "2024-01" if i < 900 else "2024-02") for i in range(1000)] + [("lonely", 9, "2024-03")]
    df = spark.createDataFrame(rows, "review_id string, rating int, stratum_month string")
    out = rv.stratified_sample(df, ["rating", "stratum_month"], 100, 42, "review_id")
    got = out.groupBy("rating", "stratum_month").count().collect()
    counts = {(r[0], r[1]): r[2] for r in got}
    assert (9, "2024-03") not in counts
    for (rating, month), size in {(0, "2024-01"): 300, (1, "2024-01"): 300, (2, "2024-01"): 300,
                                  (0, "2024-02"): 33, (1, "2024-02"): 34, (2, "2024-02"): 33}.items():
        assert counts[(rating, month)] == max(1, min(size, round(100 * size / 1000)))
    ids = [r[0] for r in out.select("review_id").collect()]
    assert len(ids) == len(set(ids))


def test_apply_translations(spark):
    # Made-up texts and translations for the test only.
    rows = [("a", "muy bueno", "es"), ("b", "great", "en"), ("c", "très bien", "fr"), ("d", "gut", None)]
    df = spark.createDataFrame(rows, "review_id string, clean_text string, lang string")
    tr = spark.createDataFrame([("a", "very good"), ("b", "ignored")], "review_id string, text_en string")
    got = {r["review_id"]: r for r in rv.apply_translations(df, tr, "review_id", "clean_text", "lang").collect()}
    assert (got["a"]["clean_text"], got["a"]["original_text"], got["a"]["translated"]) == ("very good", "muy bueno", True)
    assert (got["b"]["clean_text"], got["b"]["translated"]) == ("great", False)
    assert (got["c"]["clean_text"], got["c"]["translated"]) == ("très bien", False)
    assert got["d"]["clean_text"] == "gut"

"""No rows are lost, no input is taken for another, and big columns stay off the driver. All personal data is made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from patronage.functions import ranking
from patronage.operators import clv, media, reviews, segments
from patronage.plans import accounts, feedback, media as media_plans
from patronage.sources.tables import ContractError


def test_null_stratum_is_sampled(spark):
    df = spark.createDataFrame([(str(i), i % 3 or None, "q") for i in range(90)], "id string, rating int, quarter string")
    sizes = {r.rating: r["count"] for r in reviews.stratified_sample(df, ["rating", "quarter"], 30, 7, "id").groupBy("rating").count().collect()}
    assert sizes == {None: 10, 1: 10, 2: 10}


def test_addresses_beside_full_stops_are_redacted(spark):
    texts = ["from 10.1.2.3.", "see.10.1.2.3, ok", "10.1.2.3", "version 1.2.3.4.5 stays"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = [r[0] for r in df.select(reviews.redact(F.col("t"), [])[0]).collect()]
    assert out[:3] == ["from <PII>.", "see.<PII>, ok", "<PII>"] and "<PII>" not in out[3]


def test_file_without_a_mandatory_column_is_rejected(spark, small_dir, tmp_path):
    surveys = spark.read.parquet(f"{small_dir}/account_surveys.parquet")
    surveys.drop("nps_score").write.parquet(f"{tmp_path}/account_surveys.parquet")
    with pytest.raises(ContractError, match="nps_score"):
        accounts.survey_ingest(spark, str(tmp_path))


def test_calibration_counts_customers_of_age_zero(spark):
    rfm = spark.createDataFrame([(0, 0.0, 0.0), (0, 0.0, 30.0), (2, 20.0, 40.0)], "frequency bigint, recency double, T double")
    rows = clv.frequency_calibration(rfm, clv.BGNBD(0.5, 10.0, 0.8, 2.5)).collect()
    assert sum(r.actual for r in rows) == 3 and sum(r.expected for r in rows) == pytest.approx(3.0)


def test_members_without_activity_have_no_tensor(spark):
    daily = spark.createDataFrame([("a", dt.date(2024, 1, 1), "logins", 2.0)], "customer_id string, date date, metric string, value double")
    labels = spark.createDataFrame([("a", 0), ("b", 1)], "customer_id string, label int")
    rows = media.engagement_tensors(daily, labels, days=2, metrics=["logins"]).collect()
    assert [(r.customer_id, list(r.tensor)) for r in rows] == [("a", [0.0, 2.0])]


def test_stream_reads_a_table_of_several_files(spark, small_dir, tmp_path):
    events = spark.read.parquet(f"{small_dir}/viewing_events.parquet")
    events.repartition(3).write.parquet(f"{tmp_path}/viewing_events.parquet")
    got = media_plans.viewing_stream_dedupe(spark, str(tmp_path))
    assert got.count() == events.select("event_id").distinct().count()


def test_percentiles_of_many_values_narrow_their_brackets(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MOST_VALUES", 20)
    df = spark.range(5000).select((F.col("id") * 7 % 5000).cast("double").alias("v"))
    assert ranking.exact_percentiles(df, "v", [0.0, 0.25, 0.5, 1.0], accuracy=100) == [0.0, 1249.75, 2499.5, 4999.0]


def test_running_totals_and_positions(spark):
    df = spark.range(1000).repartition(7).select("id", F.lit(2).alias("n"))
    assert df.count() == ranking.running_totals(df, "id", ["n"]).where("cum_n = 2 * (id + 1)").count()
    assert ranking.running_totals(df, "id", ["n"], descending=True).where("cum_n = 2 * (1000 - id)").count() == 1000
    assert ranking.positions(df, [F.col("id")]).where("position = id + 1").count() == 1000


def test_newest_usable_translation_is_taken(spark, small_dir):
    rows = accounts.translated_comments(spark, small_dir).collect()
    assert len(rows) == accounts.survey_ingest(spark, small_dir).count()
    done = [r for r in rows if r.translated]
    assert len(done) > 20 and all(r.comments_en not in ("ERROR", r.original) for r in done)
    assert all(r.comments_en == r.original for r in rows if not r.translated)


def test_export_survives_every_string(spark, small_dir, tmp_path):
    from patronage.sources.sinks import export_csv, read_exported_csv

    ids = ["a,b", 'say "x"', "back\\slash", 'end\\"', "two\nlines", "cr\r\nlf", " padded ", "007", "é", "", None, "\t", "#x"]
    df = spark.createDataFrame([(s, i / 3, i) for i, s in enumerate(ids)] + [("n", None, None)], "account_id string, x double, n bigint")
    back = read_exported_csv(spark, export_csv(df, f"{tmp_path}/csv"), "account_id string, x double, n bigint")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    rows = accounts.account_health_export(spark, small_dir)
    table = accounts.account_health(spark, small_dir)
    assert rows.where("output = 'accounts'").select(*table.columns).exceptAll(table).count() == 0
    assert rows.where("output = 'portfolio'").count() == 1 and rows.count() == table.count() + 1


def test_action_lists_are_ranked_across_tasks(spark):
    rows = [(i, float(i * 7 % 50), 0.95, 6.0, i % 4, "Q5_Elite" if i % 2 else "Q1_Low", 0.9 if i % 3 else 0.1) for i in range(200)]
    df = spark.createDataFrame(rows, "customer_id int, clv_12 double, p_alive double, expected_purchases_360 double, frequency int, segment string, churn_prob_30 double")
    out = segments.clv_action_lists(df.drop("segment", "churn_prob_30"), df.select("customer_id", "segment"), df.select("customer_id", "churn_prob_30"))
    assert "windowspecdefinition(list_name" not in out._jdf.queryExecution().analyzed().toString()
    lists = {}
    for r in out.collect():
        lists.setdefault(r.list_name, []).append((r.rank, -r.clv_12, r.customer_id))
    assert len(lists["upsell"]) == 200 and len(lists) > 2
    for found in lists.values():
        assert [r[0] for r in sorted(found, key=lambda r: r[1:])] == list(range(1, len(found) + 1))


def test_word_vectors_are_trained_in_more_tasks_for_more_reviews(spark, small_dir, monkeypatch):
    class Asked(Exception):
        pass

    def word2vec(numPartitions=1, **others):
        raise Asked(numPartitions)

    monkeypatch.setattr("pyspark.ml.feature.Word2Vec", word2vec)
    monkeypatch.setattr(feedback, "WORD_VECTOR_REVIEWS", 100, raising=False)
    with pytest.raises(Asked) as asked:
        feedback.diversify_keywords(spark, small_dir)
    assert asked.value.args[0] > 1

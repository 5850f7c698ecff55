"""Rows that a fit reads many times are worked out once and read from storage."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from patronage.plans import models as plans
from patronage.plans import retail


def counted(spark, rows):
    """The rows, and a counter of how many were worked out."""
    seen = spark.sparkContext.accumulator(0)

    def see(key):
        seen.add(1)
        return key

    return rows.withColumn("customer_id", F.udf(see, "string").asNondeterministic()("customer_id")), seen


def test_linear_fit_reads_its_summary_once(spark, monkeypatch):
    rows, seen = counted(spark, spark.range(20).select(F.col("id").cast("string").alias("customer_id"), F.col("id").alias("frequency"), (F.col("id") % 7).alias("recency"), (F.col("id") % 3).alias("T")))
    rows = rows.where("customer_id is not null").withColumn("monetary_value", 2.0 + 3.0 * F.col("frequency") - F.col("T"))
    monkeypatch.setattr(retail, "rfm", lambda *_: rows)
    found = {r.term: r.coef for r in retail.fit_linear(spark, "").collect()}
    assert found == pytest.approx({"intercept": 2.0, "frequency": 3.0, "recency": 0.0, "T": -1.0}, abs=1e-6)
    assert seen.value == 20


def test_labelled_members_are_stored(spark, monkeypatch):
    members = spark.range(50).select(F.concat(F.lit("m"), "id").alias("customer_id"), F.col("id").alias("n_binge"))
    monkeypatch.setattr(plans.media_plans, "customer_feature_table", lambda *_: members)
    monkeypatch.setattr(plans.media_plans, "engagement_churn_label", lambda *_: members.select("customer_id", (F.col("n_binge") % 2).alias("label")))
    monkeypatch.setattr(plans.media_plans, "subscription_features", lambda *_: members.where("n_binge < 40").select("customer_id", F.lit(dt.date(2024, 1, 1)).alias("first_start")))
    monkeypatch.setattr(plans, "_log_end", lambda *_: dt.date(2024, 1, 11))
    rows = plans._labelled(spark, "")
    assert rows.inputFiles()
    assert {(r.n_binge, r.label, r.tenure) for r in rows.collect()} == {(i, float(i % 2), 10 if i < 40 else 0) for i in range(50)}


def test_sequence_value_reads_its_windows_once(spark, monkeypatch):
    window = F.transform(F.sequence(F.lit(0), F.lit(4)), lambda i: (F.col("id") + i).cast("double"))
    rows, seen = counted(spark, spark.range(40).select(F.col("id").cast("string").alias("customer_id"), window.alias("window"), F.col("id").cast("double").alias("target"),
                                                       F.when(F.col("id") < 30, "train").otherwise("score").alias("role")))
    monkeypatch.setattr(retail, "next_value_windows", lambda *_: rows.where("customer_id is not null"))
    assert retail.fit_sequence_value(spark, "").select("customer_id", "predicted_next_value").dropna().count() == 10
    assert seen.value == 40


def test_refined_values_come_from_stored_rows(spark, monkeypatch):
    numbers = ["p_alive", "expected_purchases_360", "clv_12", "engagement_score", "actual"]
    rows = spark.range(40).select(F.col("id").cast("string").alias("customer_id"), *[F.col("id").cast("double").alias(c) for c in numbers])
    monkeypatch.setattr(plans, "_retail_holdout", lambda *_: rows)
    refined = plans.fit_stacked_clv(spark, "")
    assert refined.inputFiles() and refined.dropna().count() == 40


@pytest.mark.parametrize("learner", ["forest", "neural"])
def test_survival_curves_come_from_stored_members(spark, monkeypatch, learner):
    members = spark.range(40).select(F.col("id").cast("string").alias("customer_id"), *[F.col("id").cast("double").alias(c) for c in plans.CHURN_FEATURES])
    durations = members.select("customer_id", F.lit(100).alias("T"), (F.col("n_binge") % 2).cast("int").alias("E"))
    monkeypatch.setattr(plans.survival_plans, "subscription_durations", lambda *_: durations)
    monkeypatch.setattr(plans.media_plans, "customer_feature_table", lambda *_: members)
    curves = plans.fit_survival_forest(spark, "", learner=learner)
    assert curves.inputFiles() and curves.where(F.size("survival") == 12).count() == 40

"""Churn models score in any session."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from patronage.operators import models
from patronage.plans import models as plans


@pytest.mark.parametrize("kind", ["logistic", "rf"])
def test_scores_after_an_observed_query(spark, kind):
    seen = Observation()
    spark.range(5).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 5}
    rows = spark.range(200).select(F.col("id").alias("customer_id"), F.col("id").alias("x"), (F.col("id") % 100 > 60).cast("double").alias("label"))
    scored = models.score_churn(models.fit_churn(rows, ["x"], kind), rows, ["customer_id"])
    assert scored.where(F.col("churn_prob").between(0, 1)).count() == 200


def test_every_setting_of_the_grid_is_fitted_at_once(spark, monkeypatch):
    """The fits are many short steps: those of a fold don't wait for each other, and a step over few rows is one task."""
    asked = {}

    class Validator:
        avgMetrics = [0.6, 0.9, 0.7, 0.8]

        def __init__(self, **settings):
            asked.update(settings)

        def fit(self, train):
            asked["tasks"] = train.rdd.getNumPartitions()
            return self

    monkeypatch.setattr(plans, "_labelled", lambda *_: spark.range(0, 20, 1, 5).select(F.col("id").cast("string").alias("customer_id")))
    monkeypatch.setattr(plans, "CrossValidator", Validator)
    rows = plans.tune_model(spark, "").collect()
    assert asked["parallelism"] == len(asked["estimatorParamMaps"]) == len(rows) == 4
    assert asked["tasks"] == 1
    assert [(r.max_depth, r.step_size, r.mean_auc) for r in rows if r.best] == [(3, 0.2, 0.9)]

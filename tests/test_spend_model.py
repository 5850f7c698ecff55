"""The spend model finds planted coefficients, also with features of very long tails."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.operators import models
from patronage.plans import models as plans


def test_recovers_planted_coefficients(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(4000, 2))
    mean = np.exp(1.0 + 0.5 * x[:, 0] - 0.3 * x[:, 1])
    y = np.where(rng.random(4000) < 0.5, 2 * mean, 0.0)
    frame = spark.createDataFrame([(float(a), float(b), float(v)) for (a, b), v in zip(x, y)], "a double, b double, y double")
    model = models.fit_tweedie(frame, ["a", "b"], "y")
    assert model.converged
    assert np.array(model.coefficients) / model.deviations == pytest.approx([0.5, -0.3], abs=0.06)


def test_long_tails_converge(spark):
    rng = np.random.default_rng(6)
    tail = np.exp(rng.normal(size=3000) * 3)
    y = np.where(rng.random(3000) < 0.03, 1000.0 * rng.random(3000), 0.0)
    y[np.argmax(tail)] = 0.0
    frame = spark.createDataFrame([(float(a), float(v)) for a, v in zip(tail, y)], "a double, y double")
    model = models.fit_tweedie(frame, ["a"], "y")
    assert model.converged
    rows = model.transform(frame).select("prediction", "y").toPandas()
    assert rows.prediction.mean() == pytest.approx(rows.y.mean(), rel=0.5) and np.isfinite(rows.prediction).all()


def test_value_of_revenue_streams_with_long_tails(spark, monkeypatch):
    """Every member gets a finite value, whatever the spread of the features."""
    rng = np.random.default_rng(6)
    tail = np.exp(rng.normal(size=(2000, len(plans.SPEND_FEATURES))) * 3)
    spend = np.where(rng.random(2000) < 0.03, 1000.0 * rng.random(2000), 0.0)
    rows = spark.createDataFrame([(f"m{i}", *map(float, x), float(y)) for i, (x, y) in enumerate(zip(tail, spend))],
                                 ", ".join(["customer_id string", *[f"{c} double" for c in plans.SPEND_FEATURES], "spend_12m double"]))
    durations = rows.select("customer_id", F.lit(dt.date(2024, 1, 1)).alias("first_start"), F.lit(100).alias("T"))
    ads = rows.select("customer_id", F.lit(dt.datetime(2024, 6, 1)).cast("timestamp_ntz").alias("event_timestamp"), F.lit(2.0).alias("cpm_usd"))
    monkeypatch.setattr(plans, "_window_end", lambda *_: dt.date(2024, 12, 31))
    monkeypatch.setattr(plans, "spend_rows", lambda *_: rows)
    monkeypatch.setattr(plans.survival_plans, "subscription_durations", lambda *_: durations)
    monkeypatch.setattr(plans.media_plans, "raw", lambda *_: ads)
    values = plans.revenue_stream_clv(spark, "").toPandas()
    assert len(values) == 2000 and np.isfinite(values.clv_12).all() and (values.clv_12 > 0).all()

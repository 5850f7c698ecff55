"""Churn probabilities of members: quality on held-out members, and what follows from each probability."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from patronage.operators.evaluation import roc_auc
from patronage.operators.models import last_digit_odd
from patronage.plans import media, models


def test_member_churn(spark, small_dir):
    table = models.member_churn_job(spark, small_dir)
    labels = media.engagement_churn_label(spark, small_dir).select("customer_id", "label").persist()
    assert roc_auc(table.join(labels, "customer_id").where(last_digit_odd()), "churn_30", "label") >= 0.7
    rows = table.collect()
    assert len({r.customer_id for r in rows}) == len(rows) == labels.count()
    for r in rows:
        p = r.churn_30
        assert 0 <= p <= 1 and r.churn_60 == pytest.approx(1 - (1 - p) ** 2) and r.churn_90 == pytest.approx(1 - (1 - p) ** 3)
        assert r.risk_tier == ("High" if p > 0.67 else "Medium" if p > 0.33 else "Low")
        assert (r.level, r.intervention) == (("Critical", "payment_recovery") if p > 0.8 else ("High", "content_reengagement") if p > 0.65
                                             else ("Medium", "tier_offer") if p > 0.45 else ("Low", "none"))


def test_boosted_churn(spark, small_dir):
    scored = models.fit_boosted_churn(spark, small_dir)
    labels = media.engagement_churn_label(spark, small_dir).select("customer_id", "label")
    assert roc_auc(scored.join(labels, "customer_id").where(last_digit_odd()), "churn_prob", "label") >= 0.7
    assert scored.where(~F.col("churn_prob").between(0, 1) | (F.col("predicted") != (F.col("churn_prob") > 0.5))).isEmpty()

"""Further jobs against the same results stated in SQL (DuckDB)."""

from __future__ import annotations

import os

import pytest

from patronage.plans import media, survival
from tests.oracle import assert_matches

CASES = [
    (media.title_purchase_ingest, media.TITLE_PURCHASES_SQL),
    (media.title_purchase_features, media.TITLE_PURCHASE_FEATURES_SQL),
    (media.genre_preferences, media.GENRE_PREFERENCES_SQL),
    (media.engagement_pivot, media.ENGAGEMENT_PIVOT_SQL),
    (media.engagement_churn_label, media.ENGAGEMENT_CHURN_LABEL_SQL),
    (media.point_in_time_features, media.POINT_IN_TIME_SQL),
    (survival.subscription_durations, survival.SUBSCRIPTION_DURATIONS_SQL),
    (survival.kaplan_meier, survival.KAPLAN_MEIER_SQL),
    (survival.concordance_index, survival.CONCORDANCE_SQL),
    (survival.contractual_clv, survival.CONTRACTUAL_CLV_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches(job(spark, data_dir), sql, data_dir)


from patronage.plans import models as model_plans
from patronage.plans import reviews as review_plans

MORE = [
    (media.null_profile, media.NULL_PROFILE_SQL),
    (media.histogram, media.HISTOGRAM_SQL),
    (media.describe_columns, media.DESCRIBE_PLAYBACK_SQL),
    (model_plans.standardize_features, model_plans.STANDARDIZE_PLAYBACK_SQL),
    (review_plans.extract_aspects, review_plans.EXTRACT_ASPECTS_SQL),
    (review_plans.sentiment_by_rating, review_plans.SENTIMENT_BY_RATING_SQL),
    (review_plans.customer_sentiment_summary, review_plans.CUSTOMER_SENTIMENT_SUMMARY_SQL),
    (review_plans.customer_hierarchy, review_plans.CUSTOMER_HIERARCHY_SQL),
    (review_plans.product_leaderboards, review_plans.PRODUCT_LEADERBOARDS_SQL),
    (review_plans.sentiment_drift, review_plans.SENTIMENT_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches(job(spark, data_dir), sql, data_dir)

"""Member and engagement jobs against the same results stated in SQL (DuckDB)."""

from __future__ import annotations

import os

import pytest

from patronage.plans import media
from tests.oracle import assert_matches

CASES = [
    (media.engagement_ingest, media.DAILY_ENGAGEMENT_SQL),
    (media.engagement_totals, media.ENGAGEMENT_TOTALS_SQL),
    (media.viewing_features, media.VIEWING_FEATURES_SQL),
    (media.advertising_features, media.ADVERTISING_FEATURES_SQL),
    (media.playback_features, media.PLAYBACK_FEATURES_SQL),
    (media.social_degree_features, media.SOCIAL_DEGREE_SQL),
    (media.member_subscriptions_ingest, media.SUBSCRIPTIONS_SQL),
    (media.subscription_features, media.SUBSCRIPTION_FEATURES_SQL),
    (media.latest_features, media.LATEST_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches(job(spark, data_dir), sql, data_dir)


def test_asof_join_against_brute_force(spark):
    """Each entity takes the newest feature row at or before it, within the time to live."""
    import datetime as dt
    import random

    from patronage.operators.media import asof_join

    rng = random.Random(5)
    base = dt.datetime(2023, 1, 1)
    feats = []
    for c in ("a", "b", "c"):
        days = sorted(rng.sample(range(0, 400), 60))
        feats += [(c, base + dt.timedelta(days=d), float(d)) for d in days]
    ents = [(i, rng.choice("abcd"), base + dt.timedelta(days=rng.randint(-20, 450))) for i in range(300)]
    e = spark.createDataFrame(ents, "id long, customer_id string, at timestamp_ntz")
    f = spark.createDataFrame(feats, "customer_id string, feature_time timestamp_ntz, v double")
    got = {r["id"]: r["v"] for r in asof_join(e, f, "customer_id", "at", "feature_time", 90, ["v"], "id").collect()}
    for i, c, at in ents:
        cands = [(t, v) for cc, t, v in feats if cc == c and at - dt.timedelta(days=90) <= t <= at]
        want = max(cands)[1] if cands else None
        assert got[i] == want, (i, c, at)


def test_engagement_tensor_shape(spark, data_root):
    t = media.engagement_tensors(spark, os.path.join(data_root, "sf0.01"))
    sizes = {r[0] for r in t.selectExpr("size(tensor)").distinct().collect()}
    assert sizes == {720}

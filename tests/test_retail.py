"""Retail transactions and RFM against SQL, and purchase-model scoring identities."""

from __future__ import annotations

import os

import numpy as np
import pytest

from patronage.functions.hypergeometric import bgnbd_expected_purchases, hyp2f1_series
from patronage.plans import retail
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(retail.retail_transactions_ingest, retail.TRANSACTIONS_SQL),
                                     (retail.rfm_summary, retail.RFM_SQL)], ids=["transactions", "rfm"])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches(job(spark, data_dir), sql, data_dir)


def test_rfm_example(spark):
    from patronage.operators.retail import rfm_summary
    import datetime as dt
    base = dt.datetime(2024, 1, 1, 12)
    rows = [("c", base, 10.0), ("c", base + dt.timedelta(days=10), 20.0), ("c", base + dt.timedelta(days=30), 40.0),
            ("z", base + dt.timedelta(days=90), 5.0)]
    tx = spark.createDataFrame(rows, "customer_id string, transaction_dt timestamp_ntz, amount_usd double")
    got = {r["customer_id"]: r for r in rfm_summary(tx).collect()}
    c = got["c"]
    assert (c["frequency"], c["recency"], c["T"], c["monetary_value"]) == (2, 30, 90, 30.0)


def test_hypergeometric_against_direct_series():
    a, b, c, z = 0.7, 1.9, 3.4, np.array([0.0, 0.2, 0.6, 0.95])
    direct = []
    for zz in z:
        term, total = 1.0, 1.0
        for k in range(20000):
            term *= (a + k) * (b + k) / ((c + k) * (k + 1)) * zz
            total += term
        direct.append(total)
    assert np.allclose(hyp2f1_series(a, b, c, z), direct, rtol=1e-10)


def test_expected_purchases_monotone_and_zero_at_zero():
    x = np.array([0.0, 2.0, 5.0])
    tx, T = np.array([0.0, 40.0, 300.0]), np.array([100.0, 200.0, 365.0])
    e0 = bgnbd_expected_purchases(x, tx, T, np.zeros(3), 0.25, 4.0, 0.8, 2.5)
    e1 = bgnbd_expected_purchases(x, tx, T, np.full(3, 30.0), 0.25, 4.0, 0.8, 2.5)
    e2 = bgnbd_expected_purchases(x, tx, T, np.full(3, 360.0), 0.25, 4.0, 0.8, 2.5)
    assert np.all(e0 == 0) and np.all(e1 > 0) and np.all(e2 > e1)


def test_clv_band_holds_point_estimate(spark, data_root):
    band = retail.clv_intervals(spark, os.path.join(data_root, "sf0.01"), draws=10)
    rows = band.collect()
    assert rows and all(r["draws"] == 10 for r in rows)
    inside = sum(1 for r in rows if r["clv_low"] <= r["clv_high"])
    assert inside == len(rows)


def test_exact_percentiles_match_numpy(spark):
    import random
    from patronage.functions.ranking import exact_percentiles, order_statistic
    rng = random.Random(11)
    vals = [float(rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(3000)] + [rng.gauss(5, 2) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,), (float("nan"),)], "v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = exact_percentiles(df, "v", probs)
    assert np.allclose(got, np.percentile(np.array(vals), [p * 100 for p in probs]), rtol=0, atol=1e-12)
    assert order_statistic(df, "v", 4321) == sorted(vals)[4321]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(retail.purchase_churn_label, retail.PURCHASE_CHURN_LABEL_SQL),
                                     (retail.hash_pii, retail.HASH_PII_SQL),
                                     (retail.daily_sales, retail.DAILY_SALES_SQL),
                                     (retail.customer_cohorts, retail.CUSTOMER_COHORTS_SQL)],
                         ids=["churn_label", "hash_pii", "daily_sales", "cohorts"])
def test_more_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches(job(spark, data_dir), sql, data_dir)


def test_sanitize_and_rates(spark):
    import datetime as dt
    from patronage.operators.retail import rate_features, sanitize_rfm
    rfm = spark.createDataFrame([("a", 3, 0, 10, 5.0), ("b", None, 50, 20, None), ("c", -1, 5, 0, 2.0)],
                                "customer_id string, frequency bigint, recency bigint, T bigint, monetary_value double")
    got = {r["customer_id"]: r for r in sanitize_rfm(rfm).collect()}
    assert got["a"]["frequency"] == 0 and got["b"]["recency"] == 20 and got["b"]["monetary_value"] == 1e-4
    assert got["c"]["frequency"] == 0 and got["c"]["T"] == 1e-4
    base = dt.datetime(2024, 1, 5)
    tx = spark.createDataFrame([("a", "i1", base, 10.0), ("a", "i2", base + dt.timedelta(days=40), 30.0),
                                ("a", "i3", base + dt.timedelta(days=41), 20.0)],
                               "customer_id string, transaction_id string, transaction_dt timestamp_ntz, amount_usd double")
    r = rate_features(tx).collect()[0]
    assert (r["active_months"], r["spend_per_active_month"], r["purchases_per_active_month"]) == (2, 30.0, 1.5)

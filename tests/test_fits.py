"""Purchase-model and retention fits recover parameters planted in simulated customers."""

from __future__ import annotations

import numpy as np
import pytest

from patronage.operators import clv


def _simulate_bgnbd(n, r, alpha, a, b, horizon, rng):
    """Customers from the BG/NBD story: gamma purchase rates, beta dropout, observed over ``horizon`` days."""
    rows = []
    lam = rng.gamma(r, 1.0 / alpha, size=n)
    p = rng.beta(a, b, size=n)
    for i in range(n):
        t, last, x = 0.0, 0.0, 0
        while True:
            t += rng.exponential(1.0 / lam[i])
            if t > horizon:
                break
            x += 1
            last = t
            if rng.random() < p[i]:
                break
        rows.append((f"c{i}", x, int(round(last)) if x else 0, int(horizon)))
    return rows


def test_bgnbd_recovers_planted_parameters(spark):
    rng = np.random.default_rng(1)
    rows = _simulate_bgnbd(4000, 0.8, 40.0, 0.6, 2.5, 365.0, rng)
    rfm = spark.createDataFrame(rows, "customer_id string, frequency bigint, recency bigint, T bigint")
    model, res = clv.fit_bgnbd(rfm, penalty=0.0)
    assert res.converged
    assert model.r == pytest.approx(0.8, rel=0.25)
    assert model.alpha == pytest.approx(40.0, rel=0.3)
    assert model.a / (model.a + model.b) == pytest.approx(0.6 / 3.1, rel=0.3)


def test_sbg_recovers_planted_parameters(spark):
    rng = np.random.default_rng(2)
    a, b = 1.2, 3.5
    theta = rng.beta(a, b, size=6000)
    periods = rng.geometric(theta)
    horizon = 12
    rows = [(int(min(k, horizon) * 30), int(k <= horizon)) for k in periods]
    dur = spark.createDataFrame(rows, "T bigint, E int")
    fa, fb, res = clv.fit_sbg(dur)
    assert res.converged
    assert fa == pytest.approx(a, rel=0.2)
    assert fb == pytest.approx(b, rel=0.25)

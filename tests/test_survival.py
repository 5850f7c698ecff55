"""Survival operators on small hand-built inputs, against brute force."""

from __future__ import annotations

import random

import pytest

from patronage.operators import survival


def test_kaplan_meier_example(spark):
    rows = [("a", 1, 1, "P"), ("b", 2, 0, "P"), ("c", 3, 1, "P"), ("d", 4, 0, "P")]
    dur = spark.createDataFrame(rows, "customer_id string, T bigint, E int, plan_type string")
    km = {(r["grp"], r["t"]): r for r in survival.kaplan_meier(dur).collect()}
    assert km[("ALL", 1)]["survival"] == pytest.approx(0.75)
    assert km[("ALL", 3)]["survival"] == pytest.approx(0.375)
    assert km[("ALL", 2)]["at_risk"] == 3 and km[("ALL", 2)]["censored"] == 1
    assert km[("P", 4)]["survival"] == pytest.approx(0.375)


def test_kaplan_meier_all_die(spark):
    dur = spark.createDataFrame([("a", 5, 1, "X"), ("b", 5, 1, "X")], "customer_id string, T bigint, E int, plan_type string")
    km = survival.kaplan_meier(dur).where("grp = 'ALL'").collect()
    assert km[0]["survival"] == 0.0


def _brute_concordance(rows):
    comparable = concordant = tied = 0
    for ti, ei, ri in rows:
        if ei != 1:
            continue
        for tj, _, rj in rows:
            if ti < tj:
                comparable += 1
                concordant += ri > rj
                tied += ri == rj
    return comparable, concordant, tied


@pytest.mark.parametrize("risk", [lambda r: float(r.choice([0, 1, 1, 2, 3.5, 7, 7, 10])), lambda r: round(r.gauss(0, 9), 2), lambda r: 4.0])
def test_concordance_matches_pairs(spark, risk):
    rng = random.Random(7)
    rows = [(rng.randint(1, 30), rng.randint(0, 1), risk(rng)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "T bigint, E int, risk double")
    got = survival.concordance_index(df).collect()[0]
    comparable, concordant, tied = _brute_concordance(rows)
    assert (got["comparable"], got["concordant"], got["tied"]) == (comparable, concordant, tied)
    assert got["c_index"] == pytest.approx((concordant + 0.5 * tied) / comparable)


def test_concordance_nothing_comparable(spark):
    df = spark.createDataFrame([(3, 0, 1.0), (5, 0, 2.0)], "T bigint, E int, risk double")
    assert survival.concordance_index(df).collect()[0]["c_index"] is None


def test_cox_gradient_vanishes(spark):
    """At the fitted coefficients the penalised Efron score is zero (checked with numpy)."""
    import math
    import numpy as np
    rng = random.Random(3)
    rows = []
    for i in range(200):
        x = rng.gauss(0, 1)
        t = max(1, int(rng.expovariate(math.exp(0.7 * x)) * 50))
        rows.append((t, int(rng.random() < 0.8), x))
    df = spark.createDataFrame(rows, "T bigint, E int, f double")
    model = survival.fit_cox(df, ["f"], penalty=0.1)
    assert model.converged
    b = model.coef[0]
    z = np.array([(r[2] - model.means[0]) / model.scales[0] for r in rows])
    T = np.array([r[0] for r in rows])
    E = np.array([r[1] for r in rows])
    grad = 0.0
    for t in sorted(set(T[E == 1])):
        at = T >= t
        dead = (T == t) & (E == 1)
        d = dead.sum()
        s0, s1 = np.sum(np.exp(b * z[at])), np.sum(z[at] * np.exp(b * z[at]))
        e0, e1 = np.sum(np.exp(b * z[dead])), np.sum(z[dead] * np.exp(b * z[dead]))
        grad += z[dead].sum() - sum((s1 - l / d * e1) / (s0 - l / d * e0) for l in range(d))
    assert -grad / len(rows) + 0.1 * b == pytest.approx(0.0, abs=1e-6)
    assert b > 0


def _numpy_efron(rows, beta):
    """Gradient of the Efron log partial likelihood over (start, stop, event, x) by plain sums."""
    import math
    out = 0.0
    for t in {r[1] for r in rows if r[2]}:
        at = [(math.exp(beta * x), x) for a, b, _, x in rows if a < t <= b]
        dead = [(math.exp(beta * x), x) for a, b, e, x in rows if b == t and e]
        out += sum(x for _, x in dead)
        for k in range(len(dead)):
            f = k / len(dead)
            out -= (sum(w * x for w, x in at) - f * sum(w * x for w, x in dead)) / (sum(w for w, _ in at) - f * sum(w for w, _ in dead))
    return out


def test_cox_on_intervals_counts_risk_from_the_start(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(150):
        start, stop = 0, rng.choice([10, 20, 30, 40])
        while start < stop:
            rows.append((start, min(start + 15, stop), int(start + 15 >= stop and rng.random() < 0.7), rng.gauss(0, 1)))
            start += 15
    model = survival.fit_cox(spark.createDataFrame(rows, "t_start bigint, T bigint, E int, f double"), ["f"], penalty=0.1, start="t_start")
    scaled = [(a, b, e, (x - model.means[0]) / model.scales[0]) for a, b, e, x in rows]
    assert -_numpy_efron(scaled, model.coef[0]) / len(rows) + 0.1 * model.coef[0] == pytest.approx(0.0, abs=1e-6)


def test_curves_of_a_hand_worked_case(spark, tmp_path):
    """Two leave on day 10, one on day 40; the hazard ratios are 1 and 2."""
    import math
    rows = spark.createDataFrame([("a", 10, 1, 0.0), ("b", 10, 1, 1.0), ("c", 20, 0, 0.0), ("d", 40, 1, 1.0), ("e", 50, 0, 0.0)], "customer_id string, T bigint, E int, f double")
    model = survival.CoxModel(["f"], [0.0], [1.0], [math.log(2)], True, 0.0)
    folder = survival.save_cox(model, survival.cox_baseline(rows, model), str(tmp_path))
    model, baseline = survival.load_cox(spark, folder)
    first, second = 2 / 7, 2 / 7 + 1 / 3
    assert [(r.t, pytest.approx(r.hazard)) for r in baseline.orderBy("t").collect()] == [(10, first), (40, second)]
    curves = {(r.customer_id, r.day): r.survival for r in survival.survival_curves(rows, model, baseline, [5, 10, 39, 40, 90]).collect()}
    assert [curves["b", t] for t in (5, 10, 39, 40, 90)] == pytest.approx([1.0, math.exp(-2 * first), math.exp(-2 * first), math.exp(-2 * second), math.exp(-2 * second)])
    scores = {r.customer_id: r for r in survival.survival_scores(rows, model, baseline).collect()}
    assert scores["b"].s_30 == pytest.approx(math.exp(-2 * first)) and scores["b"].median_tenure == 40 and scores["a"].median_tenure == 75
    assert scores["a"].priority == "Critical" and scores["a"].risk_class == "Imminent" and scores["a"].hazard_ratio == 1


def test_intervals_of_a_member(spark):
    import datetime as dt
    dur = spark.createDataFrame([("a", 70, 1, dt.date(2024, 1, 31)), ("b", 30, 0, dt.date(2024, 1, 1))], "customer_id string, T bigint, E int, first_start date")
    days = [("a", dt.date(2024, 1, 1), "watch_minutes", 5.0), ("a", dt.date(2024, 1, 30), "logins", 1.0), ("a", dt.date(2024, 1, 31), "watch_minutes", None),
            ("a", dt.date(2024, 3, 1), "watch_minutes", 7.0), ("a", dt.date(2024, 5, 1), "watch_minutes", 9.0), ("c", dt.date(2024, 1, 1), "logins", 1.0)]
    got = survival.counting_process(dur, spark.createDataFrame(days, "customer_id string, date date, metric string, value double"))
    assert sorted(map(tuple, got.collect())) == [("a", 0, 30, 0, 5.0, 2), ("a", 30, 60, 0, 0.0, 1), ("a", 60, 70, 1, 7.0, 1), ("b", 0, 30, 0, 0.0, 0)]


def test_jobs_on_tables(spark, small_dir):
    from patronage.plans import survival as plans
    from tests.oracle import assert_matches
    assert_matches(plans.counting_process(spark, small_dir), plans.COUNTING_PROCESS_SQL, small_dir)
    scored = plans.membership_survival_job(spark, small_dir).persist()
    assert scored.count() > 0 and scored.where("not (s_30 >= s_60 and s_60 >= s_90 and s_90 >= s_180 and s_180 >= s_365)").isEmpty()
    curves = plans.survival_curves(spark, small_dir)
    assert curves.columns == ["customer_id", "day", "survival"] and curves.count() == 24 * scored.count()
    assert len(plans.engagement_hazard(spark, small_dir).collect()) == 2

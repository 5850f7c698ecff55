"""Purchase-model lifetime value: BG/NBD, modified BG/NBD, Gamma-Gamma, sBG.

Fits run on Spark. The customer table is first compressed to its distinct
(frequency, recency, T) triples with counts, which is bounded by the span of
the data in days rather than by the number of customers. Each optimiser step
evaluates the likelihood at a batch of parameter points in one aggregate:
the points ride along as an exploded literal array, so the job is one scan of
the compressed table. The driver only ever holds a parameter vector.

Scoring is done once per distinct triple and joined back to the customers.
Formulas: Fader, Hardie and Lee (2005) for BG/NBD and Gamma-Gamma; Batislam,
Denizel and Filiztekin (2007) for the modified BG/NBD; Fader and Hardie
(2007) for the shifted beta-geometric. Time is in days.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from patronage.functions.hypergeometric import bgnbd_expected_purchases
from patronage.functions.optimize import FitResult, newton_minimize
from patronage.functions.special import lgamma, log_beta, np_lgamma
from patronage.sources import stored

PENALTY = 0.01
MONTH_DAYS = 30


@dataclass(frozen=True)
class BGNBD:
    r: float
    alpha: float
    a: float
    b: float


@dataclass(frozen=True)
class GammaGamma:
    p: float
    q: float
    v: float


def _log_sum_exp(u: Column, w: Column, use_w: Column) -> Column:
    m = F.when(use_w, F.greatest(u, w)).otherwise(u)
    return m + F.log(F.exp(u - m) + F.when(use_w, F.exp(w - m)).otherwise(F.lit(0.0)))


def bgnbd_loglik(x: Column, tx: Column, T: Column, r: Column, alpha: Column, a: Column, b: Column,
                 modified: bool = False) -> Column:
    """Per-customer log-likelihood of BG/NBD (or its modified form)."""
    shift = 1.0 if modified else 0.0
    a1 = lgamma(r + x) - lgamma(r) + r * F.log(alpha)
    a2 = lgamma(a + b) + lgamma(b + x + shift) - lgamma(b) - lgamma(a + b + x + shift)
    a3 = -(r + x) * F.log(alpha + T)
    a4 = F.log(a) - F.log(b + x + shift - 1.0) - (r + x) * F.log(alpha + tx)
    use = F.lit(True) if modified else (x > 0)
    return a1 + a2 + _log_sum_exp(a3, a4, use)


def gamma_gamma_loglik(x: Column, m: Column, p: Column, q: Column, v: Column) -> Column:
    px = p * x
    return (lgamma(px + q) - lgamma(px) - lgamma(q) + q * F.log(v) + (px - 1.0) * F.log(m)
            + px * F.log(x) - (px + q) * F.log(v + m * x))


def np_bgnbd_loglik(d, r, alpha, a, b, modified: bool = False):
    """Per-row BG/NBD (or modified BG/NBD) log-likelihood over numpy columns x, tx, T."""
    x, tx, T = d["x"], d["tx"], d["T"]
    shift = 1.0 if modified else 0.0
    a1 = np_lgamma(r + x) - np_lgamma(r) + r * np.log(alpha)
    a2 = np_lgamma(a + b) + np_lgamma(b + x + shift) - np_lgamma(b) - np_lgamma(a + b + x + shift)
    a3 = -(r + x) * np.log(alpha + T)
    with np.errstate(divide="ignore", invalid="ignore"):
        a4 = np.log(a) - np.log(b + x + shift - 1.0) - (r + x) * np.log(alpha + tx)
    use = np.ones_like(x, dtype=bool) if modified else (x > 0)
    m = np.where(use, np.maximum(a3, a4), a3)
    return a1 + a2 + m + np.log(np.exp(a3 - m) + np.where(use, np.exp(a4 - m), 0.0))


def np_gamma_gamma_loglik(d, p, q, v):
    x, m = d["x"], d["m"]
    px = p * x
    return (np_lgamma(px + q) - np_lgamma(px) - np_lgamma(q) + q * np.log(v) + (px - 1.0) * np.log(m)
            + px * np.log(x) - (px + q) * np.log(v + m * x))


def np_sbg_loglik(d, a, b):
    t, e = d["t"], d["e"]

    def lbeta(u, w):
        return np_lgamma(u) + np_lgamma(w) - np_lgamma(u + w)

    with np.errstate(invalid="ignore"):
        died = lbeta(a + 1.0, np.maximum(b + t - 1.0, 1e-300)) - lbeta(a, b)
    alive = lbeta(a, b + t) - lbeta(a, b)
    return np.where(e == 1, died, alive)


def _batched_objective(compressed: DataFrame, loglik, penalty: float, weight: str = "n"):
    """Return f(points) -> mean negative log-likelihood + penalty * |theta|^2 for each point.

    One job per batch: every partition of the compressed table sums, with
    numpy, the weighted log-likelihood of its rows at every point and emits
    one partial sum per point; Spark adds the partial sums.
    """
    cols = compressed.columns

    def batch(points: list[np.ndarray]) -> list[float]:
        params = [tuple(float(math.exp(v)) for v in t) for t in points]

        def partial(frames):
            sums = np.zeros(len(params))
            total_w = 0.0
            for pdf in frames:
                d = {c: pdf[c].to_numpy(dtype=float) for c in cols}
                w = d[weight]
                total_w += float(w.sum())
                for k, p in enumerate(params):
                    with np.errstate(all="ignore"):
                        sums[k] += float(np.sum(w * loglik(d, *p)))
            yield pd.DataFrame({"k": np.arange(len(params)), "ll": sums, "w": np.full(len(params), total_w)})

        rows = (compressed.mapInPandas(partial, "k long, ll double, w double")
                .groupBy("k").agg(F.sum("ll").alias("ll"), F.sum("w").alias("w")).collect())
        by_k = {int(r["k"]): (r["ll"], r["w"]) for r in rows}
        out = []
        for k, t in enumerate(points):
            ll_sum, w = by_k.get(k, (None, None))
            if ll_sum is None or w is None or not math.isfinite(ll_sum):
                out.append(float("inf"))
            else:
                out.append(-ll_sum / w + penalty * float(np.sum(np.square(t))))
        return out

    return batch


def _ship(df: DataFrame) -> None:
    from patronage.session import ship_package
    ship_package(df.sparkSession)


def compress_rfm(rfm: DataFrame) -> DataFrame:
    """Distinct (frequency, recency, T) with the number of customers on each."""
    return (rfm.groupBy(F.col("frequency").cast("double").alias("x"), F.col("recency").cast("double").alias("tx"),
                        F.col("T").cast("double").alias("T"))
            .agg(F.count("*").cast("double").alias("n")))


def fit_bgnbd(rfm: DataFrame, penalty: float = PENALTY, modified: bool = False) -> tuple[BGNBD, FitResult]:
    _ship(rfm)
    data = stored(compress_rfm(rfm), "purchase_counts")

    def ll(d, r, alpha, a, b):
        return np_bgnbd_loglik(d, r, alpha, a, b, modified)

    res = newton_minimize(_batched_objective(data, ll, penalty), np.zeros(4))
    r, alpha, a, b = np.exp(res.theta)
    return BGNBD(float(r), float(alpha), float(a), float(b)), res


def fit_gamma_gamma(rfm: DataFrame, penalty: float = PENALTY) -> tuple[GammaGamma, FitResult, int]:
    """Gamma-Gamma spend model on customers with repeat purchases and positive spend."""
    _ship(rfm)
    buyers = rfm.where((F.col("frequency") > 0) & (F.col("monetary_value") > 0))
    data = stored(buyers.groupBy(F.col("frequency").cast("double").alias("x"), F.col("monetary_value").alias("m"))
                  .agg(F.count("*").cast("double").alias("n")), "spend_counts")
    n_customers = int(data.agg(F.sum("n")).collect()[0][0] or 0)
    if n_customers == 0:
        raise ValueError("no customer with repeat purchases and positive spend")

    res = newton_minimize(_batched_objective(data, np_gamma_gamma_loglik, penalty), np.zeros(3))
    p, q, v = np.exp(res.theta)
    return GammaGamma(float(p), float(q), float(v)), res, n_customers


def sbg_periods(durations: DataFrame, period_days: int = MONTH_DAYS) -> DataFrame:
    """(periods, churned) counts from day durations: periods = ceil(T / period_days)."""
    return (durations.groupBy(F.ceil(F.col("T") / period_days).cast("double").alias("t"),
                              F.col("E").cast("int").alias("e"))
            .agg(F.count("*").cast("double").alias("n")))


def sbg_loglik(t: Column, e: Column, a: Column, b: Column) -> Column:
    died = log_beta(a + 1.0, b + t - 1.0) - log_beta(a, b)
    alive = log_beta(a, b + t) - log_beta(a, b)
    return F.when(e == 1, died).otherwise(alive)


def fit_sbg(durations: DataFrame, period_days: int = MONTH_DAYS) -> tuple[float, float, FitResult]:
    _ship(durations)
    data = sbg_periods(durations, period_days).persist()
    try:
        res = newton_minimize(_batched_objective(data, np_sbg_loglik, 0.0), np.zeros(2))
    finally:
        data.unpersist()
    a, b = np.exp(res.theta)
    return float(a), float(b), res


def sbg_survival(a: float, b: float, periods: int = 12) -> list[float]:
    def lbeta(x, y):
        return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    return [math.exp(lbeta(a, b + t) - lbeta(a, b)) for t in range(1, periods + 1)]


# ---------------------------------------------------------------- scoring

def p_alive(m: BGNBD, x: Column, tx: Column, T: Column) -> Column:
    log_r = (F.log(F.lit(m.a)) - F.log(F.lit(m.b) + x - 1.0)
             + (F.lit(m.r) + x) * (F.log(F.lit(m.alpha) + T) - F.log(F.lit(m.alpha) + tx)))
    return F.when(x > 0, F.lit(1.0) / (F.lit(1.0) + F.exp(log_r))).otherwise(F.lit(1.0))


def expected_purchases_udf(m: BGNBD):
    from pyspark.sql import SparkSession
    from patronage.session import ship_package
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)

    @pandas_udf("double")
    def expected(x: pd.Series, tx: pd.Series, T: pd.Series, t: pd.Series) -> pd.Series:
        return pd.Series(bgnbd_expected_purchases(x.to_numpy(), tx.to_numpy(), T.to_numpy(), t.to_numpy(),
                                                  m.r, m.alpha, m.a, m.b))
    return expected


def expected_order_value(g: GammaGamma, x: Column, mv: Column) -> Column:
    return F.lit(g.p) * (F.lit(g.v) + mv * x) / (F.lit(g.p) * x + F.lit(g.q) - 1.0)


def _horizon_weights(i: Column, months: int, rate: float) -> Column:
    """Weight of E[Y(30 i)] in the discounted sum of monthly increments up to ``months``."""
    d = 1.0 / (1.0 + rate)
    di = F.pow(F.lit(d), i)
    return F.when(i < months, di - di * d).when(i == months, di).otherwise(F.lit(0.0))


def score_triples(rfm: DataFrame, m: BGNBD, horizons: tuple[int, ...] = (12, 24, 36), rate: float = 0.01,
                  extra_days: tuple[int, ...] = (360,)) -> DataFrame:
    """Per distinct (x, t_x, T): p_alive, expected purchases and discount sums.

    ``disc_K`` = sum over months i <= K of (E[Y(30 i)] - E[Y(30 (i - 1))]) / (1 + rate)^i,
    so that clv_K = expected order value * disc_K.
    """
    triples = rfm.select(F.col("frequency").alias("x"), F.col("recency").alias("tx"), "T").distinct()
    top = max(horizons)
    steps = F.concat(F.sequence(F.lit(1), F.lit(top)), F.array(*[F.lit(-d) for d in extra_days]))
    rows = triples.select("x", "tx", "T", F.explode(steps).alias("i"))
    days = F.when(F.col("i") > 0, F.col("i") * MONTH_DAYS).otherwise(-F.col("i"))
    ey = expected_purchases_udf(m)(F.col("x").cast("double"), F.col("tx").cast("double"),
                                  F.col("T").cast("double"), days.cast("double"))
    scored = rows.withColumn("ey", ey)
    aggs = [F.sum(F.when(F.col("i") > 0, _horizon_weights(F.col("i"), k, rate) * F.col("ey"))).alias(f"disc_{k}")
            for k in horizons]
    aggs += [F.max(F.when(F.col("i") == -d, F.col("ey"))).alias(f"ey_{d}") for d in extra_days]
    per = scored.groupBy("x", "tx", "T").agg(*aggs)
    return per.withColumn("p_alive", p_alive(m, F.col("x").cast("double"), F.col("tx").cast("double"),
                                             F.col("T").cast("double")))


def clv_scores(rfm: DataFrame, m: BGNBD, g: GammaGamma, horizons: tuple[int, ...] = (12, 24, 36),
               rate: float = 0.01) -> DataFrame:
    """Alive probability, expected purchases in 360 days, order value and discounted CLV per customer."""
    per = score_triples(rfm, m, horizons, rate).withColumnsRenamed(
        {"x": "frequency", "tx": "recency"})
    joined = rfm.join(per, ["frequency", "recency", "T"])
    eov = expected_order_value(g, F.col("frequency").cast("double"), F.col("monetary_value"))
    cols = ["customer_id", "frequency", "recency", "T", "monetary_value", "p_alive",
            F.col("ey_360").alias("expected_purchases_360"), eov.alias("expected_order_value")]
    for k in horizons:
        v = eov * F.col(f"disc_{k}")
        cols.append(F.when(F.isnan(v) | v.isNull(), F.lit(0.0)).otherwise(v).alias(f"clv_{k}"))
    return joined.select(*cols)


def bgnbd_pmf_terms(m: BGNBD, x: int, t: Column) -> Column:
    """P(X(t) = x) under BG/NBD (Fader, Hardie and Lee 2005, eq. 8) for a fixed count x.

    At time zero nobody has bought again yet.
    """
    r, alpha, a, b = (F.lit(v) for v in (m.r, m.alpha, m.a, m.b))
    lb0 = log_beta(a, b)
    log_p = F.log(alpha / (alpha + t))
    log_q = F.log(t / (alpha + t))
    first = F.exp(log_beta(a, b + F.lit(float(x))) - lb0 + lgamma(r + F.lit(float(x))) - lgamma(r)
                  - F.lit(math.lgamma(x + 1.0)) + r * log_p + F.lit(float(x)) * log_q)
    if x == 0:
        return F.when(t > 0, first).otherwise(F.lit(1.0))
    inner = F.lit(0.0)
    for j in range(x):
        inner = inner + F.exp(lgamma(r + F.lit(float(j))) - lgamma(r) - F.lit(math.lgamma(j + 1.0))
                              + F.lit(float(j)) * log_q)
    second = F.exp(log_beta(a + 1.0, b + F.lit(float(x - 1))) - lb0) * (F.lit(1.0) - F.exp(r * log_p) * inner)
    return F.when(t > 0, first + second).otherwise(F.lit(0.0))


def frequency_calibration(rfm: DataFrame, m: BGNBD, max_bucket: int = 7) -> DataFrame:
    """Actual against expected customers by repeat-purchase count, the last bucket open."""
    spark = rfm.sparkSession
    by_t = rfm.groupBy(F.col("T").cast("double").alias("t")).agg(F.count("*").alias("n"))
    probs = [bgnbd_pmf_terms(m, x, F.col("t")) for x in range(max_bucket)]
    tail = F.lit(1.0)
    for p in probs:
        tail = tail - p
    expected = by_t.agg(*[F.sum(F.col("n") * p).alias(f"e{x}") for x, p in enumerate(probs)],
                        F.sum(F.col("n") * tail).alias(f"e{max_bucket}"))
    stack = ", ".join(f"{x}, e{x}" for x in range(max_bucket + 1))
    expected = expected.selectExpr(f"stack({max_bucket + 1}, {stack}) as (frequency_bucket, expected)")
    actual = (rfm.groupBy(F.least(F.col("frequency"), F.lit(max_bucket)).cast("int").alias("frequency_bucket"))
              .agg(F.count("*").alias("actual")))
    buckets = spark.range(max_bucket + 1).select(F.col("id").cast("int").alias("frequency_bucket"))
    return (buckets.join(actual, "frequency_bucket", "left").join(expected, "frequency_bucket", "left")
            .select("frequency_bucket", F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
                    F.col("expected").cast("double")))


def frequency_recency_grid(rfm: DataFrame, m: BGNBD, step: int = 30) -> DataFrame:
    """p_alive and E[Y(360)] over frequency 0..max by recency 0..max (step days), T at its maximum."""
    lim = rfm.agg(F.max("frequency").alias("fx"), F.max("recency").alias("rx"), F.max("T").alias("tx"))
    grid = (lim.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("fx"))).alias("frequency"),
                       F.col("rx"), F.col("tx"))
            .select("frequency", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("rx"), F.lit(step).cast("bigint")))
                    .alias("recency"), F.col("tx").alias("T"))
            .where(F.col("recency") <= F.col("T")))
    x, tx, T = (F.col(c).cast("double") for c in ("frequency", "recency", "T"))
    return grid.select("frequency", "recency", p_alive(m, x, tx, T).alias("p_alive"),
                       expected_purchases_udf(m)(x, tx, T, F.lit(360.0)).alias("expected_purchases_360"))


# ---------------------------------------------------------------- uncertainty

def fit_spread(rfm: DataFrame, bg: BGNBD, gg: GammaGamma, penalty: float = PENALTY):
    """Covariances of the log-parameters of both fits, from the curvature of their objectives."""
    from patronage.functions.optimize import curvature, draw_covariance
    _ship(rfm)
    data = compress_rfm(rfm).persist()
    buyers = rfm.where((F.col("frequency") > 0) & (F.col("monetary_value") > 0))
    spend = (buyers.groupBy(F.col("frequency").cast("double").alias("x"), F.col("monetary_value").alias("m"))
             .agg(F.count("*").cast("double").alias("n"))).persist()
    try:
        n_bg = float(data.agg(F.sum("n")).collect()[0][0] or 0.0)
        n_gg = float(spend.agg(F.sum("n")).collect()[0][0] or 0.0)
        h_bg = curvature(_batched_objective(data, lambda d, r, al, a, b: np_bgnbd_loglik(d, r, al, a, b), penalty),
                         np.log([bg.r, bg.alpha, bg.a, bg.b]))
        h_gg = curvature(_batched_objective(spend, np_gamma_gamma_loglik, penalty), np.log([gg.p, gg.q, gg.v]))
    finally:
        data.unpersist()
        spend.unpersist()
    return draw_covariance(h_bg, max(n_bg, 1.0)), draw_covariance(h_gg, max(n_gg, 1.0))


def parameter_draws(bg: BGNBD, gg: GammaGamma, cov_bg, cov_gg, draws: int, seed: int) -> list[tuple]:
    """Parameter sets drawn from normals on the log scale around the fit (seeded)."""
    rng = np.random.default_rng(seed)
    lb = rng.multivariate_normal(np.log([bg.r, bg.alpha, bg.a, bg.b]), cov_bg, size=draws)
    lg = rng.multivariate_normal(np.log([gg.p, gg.q, gg.v]), cov_gg, size=draws)
    return [(i,) + tuple(float(v) for v in np.exp(b)) + tuple(float(v) for v in np.exp(g))
            for i, (b, g) in enumerate(zip(lb, lg))]


def _expected_purchases_by_row():
    from pyspark.sql import SparkSession
    from patronage.session import ship_package
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)

    @pandas_udf("double")
    def expected(x: pd.Series, tx: pd.Series, T: pd.Series, t: pd.Series, r: pd.Series, alpha: pd.Series,
                 a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(bgnbd_expected_purchases(x.to_numpy(), tx.to_numpy(), T.to_numpy(), t.to_numpy(),
                                                  r.to_numpy(), alpha.to_numpy(), a.to_numpy(), b.to_numpy()))
    return expected


def clv_intervals(rfm: DataFrame, bg: BGNBD, gg: GammaGamma, cov_bg, cov_gg, draws: int = 20,
                  level: float = 0.9, months: int = 12, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """Per-customer band of discounted CLV over parameter draws, with the point estimate.

    Every draw rescores the distinct (frequency, recency, age) triples (the
    work grows with draws x triples, not with customers); each customer then
    has exactly ``draws`` values, a bounded group, from which the band's
    quantiles are taken. The point value uses the fitted parameters and the
    same formula, so the band and the estimate agree.
    """
    sets = [(-1, bg.r, bg.alpha, bg.a, bg.b, gg.p, gg.q, gg.v)] + parameter_draws(bg, gg, cov_bg, cov_gg, draws, seed)
    names = ["draw", "r", "alpha", "a", "b", "p", "q", "v"]
    # The parameter sets ride along as a literal array: one copy of each triple per set.
    sets_col = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row)]) for row in sets])
    triples = rfm.select(F.col("frequency").cast("double").alias("x"), F.col("recency").cast("double").alias("tx"),
                         F.col("T").cast("double").alias("T")).distinct()
    grid = (triples.select("*", F.explode(sets_col).alias("__s")).select("x", "tx", "T", "__s.*")
            .select("*", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("i")))
    ey = _expected_purchases_by_row()(F.col("x"), F.col("tx"), F.col("T"), (F.col("i") * MONTH_DAYS).cast("double"),
                                      F.col("r"), F.col("alpha"), F.col("a"), F.col("b"))
    disc = (grid.withColumn("ey", ey)
            .groupBy("x", "tx", "T", "draw", "p", "q", "v")
            .agg(F.sum(_horizon_weights(F.col("i"), months, rate) * F.col("ey")).alias("disc")))
    cust = rfm.select("customer_id", F.col("frequency").cast("double").alias("x"),
                      F.col("recency").cast("double").alias("tx"), F.col("T").cast("double").alias("T"),
                      "monetary_value")
    eov = F.col("p") * (F.col("v") + F.col("monetary_value") * F.col("x")) / (F.col("p") * F.col("x") + F.col("q") - 1.0)
    value = eov * F.col("disc")
    per = cust.join(disc, ["x", "tx", "T"]).select(
        "customer_id", "draw", F.when(F.isnan(value) | value.isNull(), F.lit(0.0)).otherwise(value).alias("clv"))
    lo, hi = (1.0 - level) / 2.0, 1.0 - (1.0 - level) / 2.0
    draws_only = F.when(F.col("draw") >= 0, F.col("clv"))
    return per.groupBy("customer_id").agg(
        F.max(F.when(F.col("draw") < 0, F.col("clv"))).alias(f"clv_{months}"),
        F.percentile(draws_only, F.array(F.lit(lo), F.lit(hi))).alias("__band"),
        F.count(draws_only).alias("draws")).select(
        "customer_id", f"clv_{months}", F.col("__band")[0].alias("clv_low"), F.col("__band")[1].alias("clv_high"),
        "draws")

"""Survival analysis of memberships: durations, Kaplan-Meier, horizons,
concordance, Cox and Weibull fits.

Survival curves and the Cox likelihood only need sums per distinct
duration, and durations are whole days, so their number is bounded by the
span of the data (a few thousand) however many members there are. Every
operator therefore aggregates the members per duration first (a partial
aggregation on Spark) and runs its ordered work (running products, risk-set
sums) over that short table.

References: Kaplan and Meier (1958); Cox (1972) with Efron (1977) ties;
Harrell et al. (1982) for concordance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.ranking import positions
from patronage.sources import write_table

HORIZONS = (30, 60, 90, 180, 365)


def durations(subs: DataFrame) -> DataFrame:
    """Censored duration per member from canonical subscriptions.

    The member's latest subscription (by start, then id) decides the event;
    a churned member stops at that subscription's end (its start when the
    end is unknown), others are censored at the latest start in the table.
    """
    as_of = subs.agg(F.max("start_date")).collect()[0][0]
    latest = F.struct("start_date", "subscription_id")
    per = subs.groupBy("customer_id").agg(
        F.min("start_date").alias("first_start"),
        F.max_by(F.struct("churned", "end_date", "start_date", "plan_type"), latest).alias("last"))
    event = F.coalesce(F.col("last.churned"), F.lit(False))
    stop = F.when(event, F.coalesce(F.col("last.end_date"), F.col("last.start_date"))).otherwise(F.lit(as_of))
    t = F.datediff(stop, F.col("first_start")).cast("bigint")
    return (per.select("customer_id", t.alias("T"), event.cast("int").alias("E"),
                       F.col("last.plan_type").alias("plan_type"), "first_start")
            .where(F.col("T") > 0))


def kaplan_meier(dur: DataFrame, group: str | None = "plan_type", all_label: str = "ALL") -> DataFrame:
    """Kaplan-Meier curve per group (and over everyone as ``all_label``), one row per distinct duration.

    Each member counts in its group and in the overall curve; counts per
    (group, duration) come from one partial aggregate. At-risk counts are
    suffix sums and survival a running product, both windows over the short
    per-duration table of one group.
    """
    groups = F.array(F.lit(all_label)) if group is None else F.array(F.lit(all_label), F.col(group))
    counts = (dur.select(F.explode(groups).alias("grp"), "T", "E")
              .groupBy("grp", F.col("T").alias("t"))
              .agg(F.count("*").alias("n"), F.sum("E").cast("bigint").alias("events")))
    by_desc = Window.partitionBy("grp").orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    by_asc = Window.partitionBy("grp").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    risk = counts.withColumn("at_risk", F.sum("n").over(by_desc))
    factor = F.lit(1.0) - F.col("events") / F.col("at_risk")
    steps = risk.withColumn("__zero", (factor <= 0).cast("int")).withColumn(
        "__log", F.when(factor > 0, F.log(factor)).otherwise(F.lit(0.0)))
    surv = F.when(F.sum("__zero").over(by_asc) > 0, F.lit(0.0)).otherwise(F.exp(F.sum("__log").over(by_asc)))
    return steps.select("grp", "t", F.col("at_risk").cast("bigint"), "events",
                        (F.col("n") - F.col("events")).cast("bigint").alias("censored"),
                        surv.alias("survival"))


def survival_horizons(km: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Survival, churn probability and average hazard at fixed horizons, and the median lifetime."""
    aggs = []
    for h in horizons:
        aggs.append(F.coalesce(F.max_by(F.when(F.col("t") <= h, F.col("survival")),
                                        F.when(F.col("t") <= h, F.col("t"))), F.lit(1.0)).alias(f"s_{h}"))
    aggs += [F.min(F.when(F.col("survival") <= 0.5, F.col("t"))).alias("__median"), F.max("t").alias("__tmax")]
    per = km.groupBy("grp").agg(*aggs)
    cols = ["grp"] + [F.col(f"s_{h}") for h in horizons]
    cols += [(F.lit(1.0) - F.col(f"s_{h}")).alias(f"churn_{h}") for h in horizons]
    cols += [((F.lit(1.0) - F.col(f"s_{h}")) / h).alias(f"hazard_{h}") for h in horizons]
    cols.append(F.coalesce(F.col("__median").cast("double"), F.col("__tmax") * 1.5).alias("median_lifetime"))
    return per.select(*cols)


def risk_columns(churn_30: Column, churn_90: Column) -> list[Column]:
    """Retention ``priority`` and ``risk_class`` from the chance to leave within 30 and 90 days."""
    priority = F.when(churn_30 > 0.15, "Critical").when(churn_30 > 0.10, "High").when(churn_30 > 0.05, "Medium").otherwise("Low")
    risk = F.when(churn_30 > 0.15, "Imminent").when(churn_90 > 0.25, "At-Risk").otherwise("Passive")
    return [priority.alias("priority"), risk.alias("risk_class")]


def survival_priorities(dur: DataFrame, horizons: DataFrame) -> DataFrame:
    """Members still active take their plan's short-horizon churn risk, priority and risk class."""
    h = horizons.select(F.col("grp").alias("plan_type"), "churn_30", "churn_90")
    return (dur.where(F.col("E") == 0).join(h, "plan_type")
            .select("customer_id", "churn_30", "churn_90", *risk_columns(F.col("churn_30"), F.col("churn_90"))))


# ------------------------------------------------------------------ intervals

def counting_process(dur: DataFrame, activity: DataFrame, width: int = 30, metric: str = "watch_minutes") -> DataFrame:
    """Start-stop intervals of ``width`` days per member, with the activity known when each one starts.

    Args:
        dur: ``customer_id``, ``T``, ``E`` and ``first_start``, as ``durations`` returns them.
        activity: sums per ``customer_id``, ``date`` and ``metric``, in ``value``.

    A member's intervals join without gap or overlap from 0 to ``T``, and only the
    last one carries the event. ``active_days`` and the sum of ``metric`` cover the
    ``width`` days before the interval. Activity is summed per day and then per
    interval before it meets the intervals, so no interval is compared with a date.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("T") - 1, F.lit(width).cast("bigint")))
    intervals = dur.select("customer_id", "T", "E", starts.alias("t_start"))
    days = activity.groupBy("customer_id", "date").agg(F.sum(F.when(F.col("metric") == metric, F.col("value"))).alias("value"))
    since = F.datediff("date", "first_start")
    before = (days.join(dur.select("customer_id", "first_start", "T"), "customer_id")
              .select("customer_id", ((F.floor(since / width) + 1) * width).alias("t_start"), "value", "T")
              .where((F.col("t_start") >= 0) & (F.col("t_start") < F.col("T")))
              .groupBy("customer_id", "t_start").agg(F.sum("value").alias("value"), F.count("*").alias("active_days")))
    last = F.col("t_start") + width >= F.col("T")
    return intervals.join(before, ["customer_id", "t_start"], "left").select(
        "customer_id", "t_start", F.least(F.col("t_start") + width, F.col("T")).alias("t_stop"), F.when(last, F.col("E")).otherwise(0).alias("event"),
        F.coalesce("value", F.lit(0.0)).alias(metric), F.coalesce("active_days", F.lit(0).cast("bigint")).alias("active_days"))


# ------------------------------------------------------------------ concordance

def concordance_index(df: DataFrame, time: str = "T", event: str = "E", risk: str = "risk") -> DataFrame:
    """Harrell's C from sums per duration, without forming pairs.

    A pair (i, j) is comparable when T_i < T_j and i had the event; it is
    concordant when risk_i > risk_j. Risks are numbered in order. Two different
    numbers share their leading binary digits up to one place, where the larger has
    a 1 and the smaller a 0. So members are counted once for every place, among
    those with the same digits before it, and each pair is found at exactly one
    place. What is counted there are running sums over durations, so a table with
    one row per place, digits and duration is all that is ever ordered.

    Rows whose risk is null take no part.
    """
    cells = (df.where(F.col(risk).isNotNull()).groupBy(F.col(time).alias("t"), F.col(risk).cast("double").alias("r"))
             .agg(F.count("*").alias("n"), F.sum(F.col(event).cast("long")).alias("e")))
    numbers = positions(cells.select("r").distinct(), [F.col("r")], "number").persist()
    digits = int(numbers.agg(F.max("number")).first()[0] or 0).bit_length()
    # at place 0 stand equal risks, at place k those that share all digits above the k-th
    place, number = F.col("place"), F.col("number")
    one = F.when(place > 0, F.expr("shiftright(number, place - 1) & 1")).otherwise(0) == 1
    count = lambda which, c: F.coalesce(F.sum(F.when(which, F.col(c))), F.lit(0)).alias
    per = (cells.join(numbers, "r").withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(digits))))
           .groupBy("place", F.expr("shiftright(number, place)").alias("above"), "t")
           .agg(count(one, "n")("high"), count(~one, "n")("low"), count(one, "e")("high_events"), count(~one, "e")("low_events")))
    later = Window.partitionBy("place", "above").orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, -1)
    pairs = per.select("place", "high_events", "low_events", F.sum("high").over(later).alias("later_high"), F.sum("low").over(later).alias("later_low"))
    total = lambda keep, events, rest: F.coalesce(F.sum(F.when(keep, F.col(events) * F.col(rest))), F.lit(0).cast("bigint"))
    found = pairs.agg(total(place > 0, "high_events", "later_low").alias("concordant"), total(place > 0, "low_events", "later_high").alias("discordant"),
                      total(place == 0, "low_events", "later_low").alias("tied"))
    comparable = F.col("concordant") + F.col("discordant") + F.col("tied")
    return found.select(comparable.alias("comparable"), "concordant", "tied", F.try_divide(F.col("concordant") + 0.5 * F.col("tied"), comparable).alias("c_index"))


# ------------------------------------------------------------------ Cox proportional hazards

@dataclass(frozen=True)
class CoxModel:
    """Coefficients of features that are scaled by their mean and deviation."""

    features: list[str]
    means: list[float]
    scales: list[float]
    coef: list[float]
    converged: bool
    objective: float

    @property
    def score(self) -> Column:
        """The linear score of a row; its exponential is the row's hazard ratio."""
        return sum(((F.col(f) - m) / s * c for f, m, s, c in zip(self.features, self.means, self.scales, self.coef)), F.lit(0.0))


def _cox_sums(rows: DataFrame, p: int, beta: np.ndarray) -> np.ndarray:
    """Per distinct duration: sums of w, w x, w x x' over all rows and over events, with w = exp(x beta).

    One Spark aggregate; the result has one row per distinct duration.
    """
    xb = sum(F.col(f"x{k}") * float(beta[k]) for k in range(p)) if p else F.lit(0.0)
    w = F.exp(xb) * F.col("sign")
    ev = F.col("E") == 1
    aggs = [F.sum(w).alias("s0"), F.count_if(ev).alias("d"), F.sum(F.when(ev, w)).alias("e0")]
    for k in range(p):
        aggs += [F.sum(w * F.col(f"x{k}")).alias(f"s1_{k}"), F.sum(F.when(ev, w * F.col(f"x{k}"))).alias(f"e1_{k}"),
                 F.sum(F.when(ev, F.col(f"x{k}"))).alias(f"xs_{k}")]
        for m in range(k, p):
            xx = w * F.col(f"x{k}") * F.col(f"x{m}")
            aggs += [F.sum(xx).alias(f"s2_{k}_{m}"), F.sum(F.when(ev, xx)).alias(f"e2_{k}_{m}")]
    got = rows.groupBy("T").agg(*aggs).orderBy(F.col("T").desc()).collect()
    return got


def _efron(got, p: int, beta: np.ndarray, n: int, penalty: float):
    """Objective, gradient and Hessian of -(Efron log partial likelihood)/n + penalty/2 |beta|^2."""
    S0 = 0.0
    S1 = np.zeros(p)
    S2 = np.zeros((p, p))
    ll = 0.0
    grad = np.zeros(p)
    hess = np.zeros((p, p))
    for r in got:  # durations in descending order: risk sets grow
        S0 += r["s0"] or 0.0
        for k in range(p):
            S1[k] += r[f"s1_{k}"] or 0.0
            for m in range(k, p):
                S2[k, m] += r[f"s2_{k}_{m}"] or 0.0
                S2[m, k] = S2[k, m]
        d = int(r["d"] or 0)
        if d == 0:
            continue
        E0 = r["e0"] or 0.0
        E1 = np.array([r[f"e1_{k}"] or 0.0 for k in range(p)])
        E2 = np.zeros((p, p))
        for k in range(p):
            for m in range(k, p):
                E2[k, m] = E2[m, k] = r[f"e2_{k}_{m}"] or 0.0
        xs = np.array([r[f"xs_{k}"] or 0.0 for k in range(p)])
        ll += float(xs @ beta)
        grad += xs
        share = np.arange(d) / d
        den = S0 - share * E0
        one, part = (1 / den).sum(), (share / den).sum()
        square, mixed, parts = (1 / den ** 2).sum(), (share / den ** 2).sum(), (share ** 2 / den ** 2).sum()
        ll -= float(np.log(den).sum())
        grad -= one * S1 - part * E1
        hess -= one * S2 - part * E2 - square * np.outer(S1, S1) + mixed * (np.outer(S1, E1) + np.outer(E1, S1)) - parts * np.outer(E1, E1)
    obj = -ll / n + 0.5 * penalty * float(beta @ beta)
    g = -grad / n + penalty * beta
    H = -hess / n + penalty * np.eye(p)
    return obj, g, H


def fit_cox(rows: DataFrame, features: list[str], penalty: float = 0.1, max_iter: int = 50,
            tol: float = 1e-9, start: str | None = None) -> CoxModel:
    """Penalised Cox fit with Efron ties, by Newton steps with step halving.

    With ``start``, rows are intervals from that column's time (exclusive) to ``T``,
    and are at risk only in between: each leaves the sums again at its start.

    Features are z-scored (population deviation); constant ones are
    dropped. Each Newton step is one grouped aggregate by duration.
    """
    stats = rows.agg(F.count("*").alias("n"), *[F.avg(c).alias(f"m_{c}") for c in features],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in features]).collect()[0]
    n = int(stats["n"])
    kept = [c for c in features if stats[f"s_{c}"] and stats[f"s_{c}"] > 0]
    means = [float(stats[f"m_{c}"]) for c in kept]
    scales = [float(stats[f"s_{c}"]) for c in kept]
    p = len(kept)
    x = rows.select("T", "E", F.lit(1).alias("sign"), F.col(start or "T").alias("start"),
                    *[((F.col(c) - mu) / sd).alias(f"x{k}") for k, (c, mu, sd) in enumerate(zip(kept, means, scales))])
    if start:
        x = x.union(x.where("start > 0").select(F.col("start"), F.lit(0), F.lit(-1), "start", *[f"x{k}" for k in range(p)]))
    x = x.drop("start").persist()
    try:
        beta = np.zeros(p)
        obj, g, H = _efron(_cox_sums(x, p, beta), p, beta, n, penalty)
        converged = False
        for _ in range(max_iter):
            step = np.linalg.solve(H, g)
            t = 1.0
            while True:
                cand = beta - t * step
                c_obj, c_g, c_H = _efron(_cox_sums(x, p, cand), p, cand, n, penalty)
                if c_obj <= obj or t < 1e-6:
                    break
                t /= 2
            done = abs(obj - c_obj) < tol * (1 + abs(obj))
            beta, obj, g, H = cand, c_obj, c_g, c_H
            if done or np.max(np.abs(g)) < 1e-8:
                converged = True
                break
    finally:
        x.unpersist()
    return CoxModel(kept, means, scales, [float(b) for b in beta], converged, float(obj))


def cox_baseline(rows: DataFrame, model: CoxModel) -> DataFrame:
    """Breslow's cumulative baseline hazard: a step function with one row per event time ``t``.

    Rows are summed per duration first, so the running sums go over days.
    """
    per = rows.groupBy(F.col("T").alias("t")).agg(F.sum(F.exp(model.score)).alias("w"), F.sum("E").alias("events"))
    all_times = Window.partitionBy(F.lit(0))
    at_risk = F.sum("w").over(all_times.orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0))
    steps = per.withColumn("step", F.col("events") / at_risk).where("events > 0")
    return steps.select("t", F.sum("step").over(all_times.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)).alias("hazard"))


def save_cox(model: CoxModel, baseline: DataFrame, folder: str) -> str:
    """Store coefficients with their scaling, and the baseline, as two tables."""
    rows = list(zip(range(len(model.coef)), model.features, model.means, model.scales, model.coef, [model.converged] * len(model.coef), [model.objective] * len(model.coef)))
    kind = "number int, feature string, mean double, scale double, coef double, converged boolean, objective double"
    write_table(baseline.sparkSession.createDataFrame(rows, kind), f"{folder}/coefficients")
    write_table(baseline, f"{folder}/baseline")
    return folder


def load_cox(spark: SparkSession, folder: str) -> tuple[CoxModel, DataFrame]:
    """The model and baseline that ``save_cox`` stored."""
    rows = spark.read.parquet(f"{folder}/coefficients").orderBy("number").collect()
    column = lambda name: [r[name] for r in rows]
    model = CoxModel(column("feature"), column("mean"), column("scale"), column("coef"), all(column("converged")), rows[0].objective if rows else 0.0)
    return model, spark.read.parquet(f"{folder}/baseline")


def survival_curves(rows: DataFrame, model: CoxModel, baseline: DataFrame, times: list[int]) -> DataFrame:
    """Each row's chance to stay beyond every one of ``times``, as ``day`` and ``survival``; other columns stay."""
    hazards = baseline.agg(*[F.coalesce(F.max(F.when(F.col("t") <= t, F.col("hazard"))), F.lit(0.0)) for t in times]).first()
    points = F.array(*[F.struct(F.lit(t).cast("bigint").alias("day"), F.exp(-F.lit(h) * F.exp(model.score)).alias("survival")) for t, h in zip(times, hazards)])
    return rows.select(*rows.columns, F.inline(points))


def survival_scores(rows: DataFrame, model: CoxModel, baseline: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Survival at fixed horizons, hazard ratio, median tenure and retention priority of every row.

    The median tenure is the first event time by which half of such members have
    left, else 1.5 times the longest ``T``. The baseline has a step per day at most,
    so its times fit into the plan; a row finds its own by binary search.
    """
    from pyspark.ml.feature import Bucketizer

    steps = sorted((r.hazard, r.t) for r in baseline.collect())
    hazards, times = [h for h, _ in steps], [t for _, t in steps]
    at = [max((h for h, t in steps if t <= x), default=0.0) for x in horizons]
    longest = rows.agg(F.max("T")).first()[0]
    scored = rows.select("customer_id", F.exp(model.score).alias("hazard_ratio")).withColumn("half", F.lit(math.log(2)) / F.col("hazard_ratio"))
    found = Bucketizer(splits=[-math.inf, *(hazards or [0.0]), math.inf], inputCol="half", outputCol="after").transform(scored)
    after = F.col("after").cast("int")
    known = F.array(*map(F.lit, hazards)).cast("array<double>")
    first = F.when(F.get(known, after - 1) == F.col("half"), after - 1).otherwise(after)
    median = F.coalesce(F.get(F.array(*map(F.lit, times)).cast("array<double>"), first), F.lit(longest * 1.5 if longest else None))
    survival = [F.exp(-F.lit(h) * F.col("hazard_ratio")).alias(f"s_{x}") for x, h in zip(horizons, at)]
    out = found.select("customer_id", *survival, "hazard_ratio", median.cast("double").alias("median_tenure"))
    return out.select("*", *risk_columns(1 - F.col("s_30"), 1 - F.col("s_90")))


# ------------------------------------------------------------------ Weibull AFT

def fit_weibull_aft(dur: DataFrame, category: str = "plan_type", reference: str = "Basic"):
    """Weibull AFT with one indicator per category level except ``reference``; MLlib's L-BFGS fit.

    MLlib's prediction is the scale lambda = exp(x beta) and its ``scale``
    parameter is sigma, so S(t) = exp(-(t / lambda)^(1 / sigma)) and the mean
    lifetime is lambda * Gamma(1 + sigma).
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import AFTSurvivalRegression

    levels = sorted(r[0] for r in dur.select(category).distinct().collect() if r[0] is not None)
    others = [lv for lv in levels if lv != reference]
    ind = [(F.col(category) == lv).cast("double").alias(f"is_{i}") for i, lv in enumerate(others)]
    rows = dur.select(F.greatest(F.col("T").cast("double"), F.lit(0.001)).alias("label"),
                      F.col("E").cast("double").alias("censor"), category, *ind)
    cols = [f"is_{i}" for i in range(len(others))]
    assembler = VectorAssembler(inputCols=cols, outputCol="features") if cols else None
    data = assembler.transform(rows) if assembler else rows.withColumn("features", F.array().cast("array<double>"))
    model = AFTSurvivalRegression(censorCol="censor", maxIter=200, tol=1e-9).fit(data)
    levels_df = dur.sparkSession.createDataFrame([(lv,) for lv in levels], f"{category} string")
    lv_rows = levels_df.select(category, *[(F.col(category) == lv).cast("double").alias(f"is_{i}")
                                           for i, lv in enumerate(others)])
    pred = model.transform(assembler.transform(lv_rows)) if assembler else model.transform(lv_rows)
    sigma = float(model.scale)
    return pred.select(category, F.col("prediction").alias("lambda"), F.lit(sigma).alias("sigma"),
                       (F.col("prediction") * F.lit(math.gamma(1.0 + sigma))).alias("mean_lifetime")), model

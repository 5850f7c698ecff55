"""Membership survival jobs: durations, curves, horizons, concordance and hazard fits."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import clv, media, survival
from patronage.plans import media as media_plans
from patronage.session import run_folder
from patronage.sources import write_table

COX_FEATURES = ["completed_ads", "total_buffering_sec", "total_errors", "tvod_spend", "total_session_min"]


def subscription_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.durations(media_plans.subscriptions(spark, data_dir))


def kaplan_meier(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.kaplan_meier(subscription_durations(spark, data_dir))


def survival_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.survival_horizons(kaplan_meier(spark, data_dir))


def survival_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    dur = subscription_durations(spark, data_dir)
    return survival.survival_priorities(dur, survival.survival_horizons(survival.kaplan_meier(dur)))


def concordance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concordance of playback errors (as a churn risk) with membership durations."""
    dur = subscription_durations(spark, data_dir)
    errors = media_plans.playback_features(spark, data_dir).select("customer_id", "total_errors")
    rows = dur.join(errors, "customer_id", "left").select(
        "T", "E", F.coalesce(F.col("total_errors"), F.lit(0)).alias("risk"))
    return survival.concordance_index(rows)


def counting_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day intervals of every membership with the engagement before each."""
    return survival.counting_process(subscription_durations(spark, data_dir), media_plans.daily(spark, data_dir))


def engagement_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """How recent engagement moves the risk to leave: a Cox fit on intervals, each at risk only while it lasts."""
    rows = counting_process(spark, data_dir).withColumnsRenamed({"t_stop": "T", "event": "E"})
    model = survival.fit_cox(rows, ["watch_minutes", "active_days"], start="t_start")
    return spark.createDataFrame([(f, c, math.exp(c)) for f, c in zip(model.features, model.coef)], "feature string, coef double, exp_coef double")


def _cox_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscription_durations(spark, data_dir).join(media_plans.customer_feature_table(spark, data_dir), "customer_id").select("customer_id", "T", "E", *COX_FEATURES)


def _stored_cox(rows: DataFrame) -> str:
    """Fit the hazard model and store it; returns its folder."""
    model = survival.fit_cox(rows, COX_FEATURES, penalty=0.1)
    return survival.save_cox(model, survival.cox_baseline(rows, model), run_folder(rows.sparkSession, "fit_cox"))


def fit_cox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised Cox fit; coefficients, feature scaling and baseline are stored as tables."""
    folder = _stored_cox(_cox_rows(spark, data_dir).persist())
    return spark.read.parquet(f"{folder}/coefficients").select("feature", "coef", F.exp("coef").alias("exp_coef"))


def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member's survival curve, month by month for two years, scored from the stored hazard model."""
    rows = _cox_rows(spark, data_dir).persist()
    model, baseline = survival.load_cox(spark, _stored_cox(rows))
    return survival.survival_curves(rows, model, baseline, [30 * m for m in range(1, 25)]).select("customer_id", "day", "survival")


def membership_survival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw payments to a stored hazard model and the written table of scored members."""
    rows = _cox_rows(spark, data_dir).persist()
    model, baseline = survival.load_cox(spark, _stored_cox(rows))
    path = write_table(survival.survival_scores(rows, model, baseline), run_folder(spark, "membership_survival") + "/members")
    return spark.read.parquet(path)


def fit_weibull_aft(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = survival.fit_weibull_aft(subscription_durations(spark, data_dir))
    return out


def fit_sbg(spark: SparkSession, data_dir: str) -> DataFrame:
    a, b, res = clv.fit_sbg(subscription_durations(spark, data_dir))
    return spark.createDataFrame([(a, b, float(res.objective), clv.sbg_survival(a, b, 12), bool(res.converged))],
                                 "a double, b double, objective double, survival_12 array<double>, "
                                 "converged boolean")


def contractual_clv(spark: SparkSession, data_dir: str, margin: float = 10.0, rate: float = 0.01,
                    months: int = 12) -> DataFrame:
    """Value of each member from its share of churned subscriptions used as a monthly churn risk."""
    subs = media_plans.subscriptions(spark, data_dir)
    per = subs.groupBy("customer_id").agg(F.avg(F.col("churned").cast("double")).alias("risk"))
    q = (F.lit(1.0) - F.col("risk")) / F.lit(1.0 + rate)
    total = F.aggregate(F.sequence(F.lit(1), F.lit(months)), F.lit(0.0), lambda acc, t: acc + F.pow(q, t))
    value = F.lit(margin) * total
    return per.select("customer_id", "risk", F.when(F.col("risk") > 0.7, value / 2).otherwise(value).alias("clv"))


def raw_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return media.members(media_plans.raw(spark, data_dir, "member_transactions"))


# ------------------------------------------------------------------ the same results in SQL
# The same results stated in plain SQL over the raw tables, used to check the jobs.

SUBSCRIPTION_DURATIONS_SQL = f"""
WITH s AS ({media_plans.SUBSCRIPTIONS_SQL}),
a AS (SELECT MAX(start_date) AS as_of FROM s),
per AS (SELECT customer_id, MIN(start_date) AS first_start,
               arg_max_null(churned, (start_date, subscription_id)) AS churned,
               arg_max_null(end_date, (start_date, subscription_id)) AS end_date,
               arg_max_null(start_date, (start_date, subscription_id)) AS last_start,
               arg_max_null(plan_type, (start_date, subscription_id)) AS plan_type
        FROM s GROUP BY customer_id),
d AS (SELECT customer_id, first_start, plan_type, COALESCE(churned, false) AS ev,
             (CASE WHEN COALESCE(churned, false) THEN COALESCE(end_date, last_start) ELSE as_of END - first_start)
                 ::BIGINT AS T
      FROM per, a)
SELECT customer_id, T, ev::INT AS E, plan_type, first_start FROM d WHERE T > 0
"""

KAPLAN_MEIER_SQL = f"""
WITH d AS ({SUBSCRIPTION_DURATIONS_SQL}),
g AS (SELECT 'ALL' AS grp, T, E FROM d UNION ALL SELECT plan_type AS grp, T, E FROM d),
c AS (SELECT grp, T AS t, COUNT(*) AS n, SUM(E)::BIGINT AS events FROM g GROUP BY grp, T),
r AS (SELECT *, SUM(n) OVER (PARTITION BY grp ORDER BY t DESC) AS at_risk FROM c),
f AS (SELECT *, 1.0 - events / at_risk AS factor FROM r)
SELECT grp, t, at_risk::BIGINT AS at_risk, events, (n - events)::BIGINT AS censored,
       CASE WHEN SUM(CASE WHEN factor <= 0 THEN 1 ELSE 0 END) OVER w > 0 THEN 0.0
            ELSE exp(SUM(CASE WHEN factor > 0 THEN ln(factor) ELSE 0 END) OVER w) END AS survival
FROM f WINDOW w AS (PARTITION BY grp ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CONCORDANCE_SQL = f"""
WITH d AS ({SUBSCRIPTION_DURATIONS_SQL}),
e AS (SELECT customer_id, SUM(error_count)::BIGINT AS total_errors FROM playback_quality GROUP BY customer_id),
r AS (SELECT d.T, d.E, COALESCE(e.total_errors, 0) AS risk FROM d LEFT JOIN e USING (customer_id)),
p AS (SELECT COUNT(*) AS comparable, COUNT(*) FILTER (WHERE a.risk > b.risk) AS concordant,
             COUNT(*) FILTER (WHERE a.risk = b.risk) AS tied
      FROM r a JOIN r b ON a.T < b.T WHERE a.E = 1)
SELECT comparable, concordant, tied,
       CASE WHEN comparable > 0 THEN (concordant + 0.5 * tied) / comparable END AS c_index FROM p
"""

COUNTING_PROCESS_SQL = f"""
WITH d AS ({SUBSCRIPTION_DURATIONS_SQL}),
e AS ({media_plans.DAILY_ENGAGEMENT_SQL}),
i AS (SELECT customer_id, T, E, first_start, UNNEST(range(0, T, 30)) AS t_start FROM d)
SELECT i.customer_id, t_start, LEAST(t_start + 30, T) AS t_stop, CASE WHEN t_start + 30 >= T THEN i.E ELSE 0 END AS event,
       COALESCE(SUM(value) FILTER (WHERE metric = 'watch_minutes'), 0.0) AS watch_minutes, COUNT(DISTINCT date) AS active_days
FROM i LEFT JOIN e ON e.customer_id = i.customer_id AND date >= first_start + t_start::INT - 30 AND date < first_start + t_start::INT
GROUP BY i.customer_id, t_start, T, i.E
"""

CONTRACTUAL_CLV_SQL = f"""
WITH s AS ({media_plans.SUBSCRIPTIONS_SQL}),
r AS (SELECT customer_id, AVG(churned::INT::DOUBLE) AS risk FROM s GROUP BY customer_id),
v AS (SELECT customer_id, risk,
             10.0 * (SELECT SUM(pow((1 - risk) / 1.01, t)) FROM range(1, 13) AS x(t)) AS value FROM r)
SELECT customer_id, risk, CASE WHEN risk > 0.7 THEN value / 2 ELSE value END AS clv FROM v
"""

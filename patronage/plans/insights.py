"""Dashboard and report views over the feedback, account and value tables:
trends by period, topic and aspect summaries, KPIs, alerts and queues.

Each view is a small aggregate of an upstream job; top-n selections are
bounded (``orderBy().limit(n)``) and pivots name their values explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.operators import reviews as rv
from patronage.plans import accounts as account_plans
from patronage.plans import feedback
from patronage.plans import retail as retail_plans
from patronage.plans import reviews as review_plans

MONTH = "month"


def _period(col: str, grain: str = MONTH):
    return F.date_trunc(grain, F.col(col)).cast("date")


def sentiment_trend(spark: SparkSession, data_dir: str, grain: str = MONTH) -> DataFrame:
    """Mean polarity, mean intensity and the product of the means per period (also times 100)."""
    s = feedback.review_context_sentiment(spark, data_dir).join(
        review_plans.cleaned(spark, data_dir).select("review_id", "review_date"), "review_id")
    per = s.groupBy(_period("review_date", grain).alias("period")).agg(
        F.count("*").alias("n"), F.avg("polarity").alias("mean_polarity"), F.avg("intensity").alias("mean_intensity"))
    product = F.col("mean_polarity") * F.col("mean_intensity")
    return per.select("period", "n", "mean_polarity", "mean_intensity", product.alias("weighted_polarity"),
                      (product * 100).alias("weighted_polarity_pct"))


def _top_topics(topics: DataFrame, n: int) -> list[str]:
    return [r["topic"] for r in topics.where(F.col("topic") != "-1").groupBy("topic").agg(F.count("*").alias("c"))
            .orderBy(F.col("c").desc(), "topic").limit(n).collect()]


def topic_trend(spark: SparkSession, data_dir: str, n: int = 5, grain: str = MONTH) -> DataFrame:
    """Review volume of the ``n`` largest topics per period, outliers excluded, zero-filled."""
    t = feedback.stand_in_topics(spark, data_dir).withColumn("period", _period("review_date", grain))
    top = _top_topics(t, n)
    counts = t.where(F.col("topic").isin(top)).groupBy("period", "topic").agg(F.count("*").alias("n"))
    grid = t.select("period").distinct().select("period", F.explode(F.array(*[F.lit(x) for x in top])).alias("topic"))
    return grid.join(counts, ["period", "topic"], "left").select(
        "period", "topic", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def aspect_trend(spark: SparkSession, data_dir: str, grain: str = MONTH) -> DataFrame:
    """Mean 1-5 aspect score per period and aspect."""
    s = review_plans.aspect_star_scores(spark, data_dir).join(
        review_plans.cleaned(spark, data_dir).select("review_id", "review_date"), "review_id")
    return s.groupBy(_period("review_date", grain).alias("period"), "aspect").agg(
        F.count("*").alias("mentions"), F.avg("aspect_score").alias("mean_score"))


def aspect_strength(spark: SparkSession, data_dir: str, cut: float = 50.0) -> DataFrame:
    """Each aspect's mean score on a 0-100 scale, a strength at or above ``cut``, else a weakness."""
    s = review_plans.aspect_star_scores(spark, data_dir).groupBy("aspect").agg(
        F.count("*").alias("mentions"), F.avg("aspect_score").alias("mean_score"))
    pct = (F.col("mean_score") - 1.0) / 4.0 * 100.0
    return s.select("aspect", "mentions", "mean_score", pct.alias("score_pct"),
                    F.when(pct >= cut, "strength").otherwise("weakness").alias("kind"))


def topic_summary(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Size of every topic and whether it is among the ``n`` largest (outliers never are)."""
    t = feedback.stand_in_topics(spark, data_dir).groupBy("topic").agg(F.count("*").alias("reviews"))
    total = t.agg(F.sum("reviews")).collect()[0][0] or 0
    top = set(_top_topics(feedback.stand_in_topics(spark, data_dir), n))
    return t.select("topic", "reviews", (F.col("reviews") * 100.0 / F.lit(max(total, 1))).alias("pct"),
                    F.col("topic").isin(list(top)).alias("largest"))


def topic_sentiment_matrix(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Stand-in sentiment percents for the ``n`` largest topics; missing cells are 0."""
    t = rv.rating_sentiment(feedback.stand_in_topics(spark, data_dir))
    top = _top_topics(t, n)
    kept = t.where(F.col("topic").isin(top))
    per = kept.groupBy("topic").pivot("label", rv.LABELS).agg(F.count("review_id")).fillna(0)
    total = sum(F.col(lab) for lab in rv.LABELS)
    return per.select("topic", total.alias("reviews"),
                      *[(F.col(lab) * 100.0 / total).alias(f"pct_{lab}") for lab in rv.LABELS])


def topic_extremes(spark: SparkSession, data_dir: str, n: int = 5, min_rows: int = 5) -> DataFrame:
    """Topics with the highest positive and highest negative share, among topics with more than ``min_rows``."""
    t = rv.rating_sentiment(feedback.stand_in_topics(spark, data_dir)).where(F.col("topic") != "-1")
    per = t.groupBy("topic").agg(F.count("*").alias("n"),
                                 F.avg((F.col("label") == "positive").cast("double")).alias("positive"),
                                 F.avg((F.col("label") == "negative").cast("double")).alias("negative"))
    per = per.where(F.col("n") > min_rows)
    out = None
    for label in ("positive", "negative"):
        top = per.orderBy(F.col(label).desc(), "topic").limit(n)
        w = Window.orderBy(F.col(label).desc(), "topic")
        part = top.select(F.lit(label).alias("label"), F.row_number().over(w).cast("int").alias("rank"), "topic",
                          F.col(label).alias("share"), "n")
        out = part if out is None else out.unionByName(part)
    return out


def emotion_mix(spark: SparkSession, data_dir: str, top: int = 6, by_account: bool = False) -> DataFrame:
    """Counts of the dominant learnt emotion of survey comments, overall (largest ``top``) or per account."""
    from patronage.operators import textmodels as tm
    surveys = account_plans.surveys(spark, data_dir).where(F.trim("comments") != "")
    scored = tm.score_text(feedback.emotion_model(spark, data_dir), surveys, "comments",
                           ["interaction_id", "account_id"], feedback.EMOTIONS, prefix="e_")
    if by_account:
        return scored.groupBy("account_id", F.col("label").alias("emotion")).agg(F.count("*").alias("n"))
    counts = scored.groupBy(F.col("label").alias("emotion")).agg(F.count("*").alias("n"))
    return counts.orderBy(F.col("n").desc(), "emotion").limit(top)


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per drift alert: sentiment drift is high severity, topic drift medium."""
    s = review_plans.sentiment_drift(spark, data_dir).where("drift").select(
        F.lit("sentiment").alias("kind"), F.lit("high").alias("severity"),
        F.format_string("sentiment shares differ from an even split by %.1f points", F.col("max_gap")).alias("message"))
    t = feedback.topic_drift(spark, data_dir).agg(F.max("max_shift").alias("shift"), F.max("new_topics").alias("new"))
    t = t.where((F.col("shift") > 0.1) | (F.col("new") > 0)).select(
        F.lit("topic").alias("kind"), F.lit("medium").alias("severity"),
        F.format_string("largest topic share shift %.2f, %d new topics", F.col("shift"), F.col("new")).alias("message"))
    return s.unionByName(t)


def feedback_kpis(spark: SparkSession, data_dir: str, nps_baseline: float = 0.0, nps_target: float = 50.0) -> DataFrame:
    """One row of feedback KPIs: CSAT percent, NPS, urgent customers, quality complaints and NPS progress."""
    fb = account_plans.surveys(spark, data_dir)
    s = fb.agg(F.avg("csat_score").alias("csat"),
               F.avg(F.when(F.col("nps_score") >= 9, 100.0).when(F.col("nps_score") <= 6, -100.0)
                     .when(F.col("nps_score").isNotNull(), 0.0)).alias("nps")).collect()[0]
    u = feedback.unified_feedback_triage(spark, data_dir)
    k = u.agg(F.count_distinct(F.when(F.col("urgency") == "high", F.col("customer_id"))).alias("urgent_customers"),
              F.count_if((F.col("sentiment") == "negative")
                         & F.col("topic").rlike("(?i)quality|issue|problem|bug")).alias("quality_complaints"),
              F.avg((F.col("sentiment") == "positive").cast("double")).alias("positive_share")).collect()[0]
    csat_pct = s["csat"] / 5.0 * 100.0 if s["csat"] is not None else (k["positive_share"] or 0.0) * 100.0
    nps = s["nps"]
    progress = None
    if nps is not None and nps_target != nps_baseline:
        progress = min(1.0, max(0.0, (nps - nps_baseline) / (nps_target - nps_baseline)))
    return spark.createDataFrame(
        [(float(csat_pct), nps, int(k["urgent_customers"] or 0), int(k["quality_complaints"] or 0), progress)],
        "csat_pct double, nps double, urgent_customers bigint, quality_complaints bigint, nps_progress double")


def _survey_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey responses with their first mentioned account aspect as topic ("-1" when none)."""
    s = feedback.survey_signals(spark, data_dir)
    aspects = [c for c in s.columns if c.startswith("aspect_")]
    first = F.coalesce(*[F.when(F.col(c) > 0, F.lit(c[len("aspect_"):])) for c in aspects], F.lit("-1"))
    return s.withColumn("topic", first)


def top_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and worst survey topics by mean NPS, min(3, topics / 2) each, disjoint, outliers excluded."""
    t = _survey_topics(spark, data_dir).where(F.col("topic") != "-1")
    per = t.groupBy("topic").agg(F.avg("nps_score").alias("mean_nps"), F.count("*").alias("n")).where(
        F.col("mean_nps").isNotNull())
    topics = per.count()
    k = min(3, topics // 2)
    best = per.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mean_nps").desc(), "topic")))
    worst = per.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mean_nps").asc(), F.col("topic").desc())))
    return (best.where(F.col("rank") <= k).select(F.lit("best").alias("side"), "rank", "topic", "mean_nps", "n")
            .unionByName(worst.where(F.col("rank") <= k).select(F.lit("worst").alias("side"), "rank", "topic",
                                                                   "mean_nps", "n")))


def account_aspect_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and aspect mentioned, the account's mean NPS beside the portfolio's for that aspect."""
    s = feedback.survey_signals(spark, data_dir)
    aspects = [c for c in s.columns if c.startswith("aspect_")]
    stack = ", ".join(f"'{c[len('aspect_'):]}', `{c}`" for c in aspects)
    long = s.selectExpr("account_id", "nps_score", f"stack({len(aspects)}, {stack}) as (aspect, mentioned)").where(
        F.col("mentioned") > 0)
    acct = long.groupBy("account_id", "aspect").agg(F.count("*").alias("mentions"), F.avg("nps_score").alias("account_nps"))
    port = long.groupBy("aspect").agg(F.avg("nps_score").alias("portfolio_nps"))
    return acct.join(port, "aspect").withColumn("gap", F.col("account_nps") - F.col("portfolio_nps"))


def customer_topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer topic profiles by dominant topic and in total: customers, mean topics and diversity."""
    p = feedback.customer_topic_profiles(spark, data_dir)
    agg = p.rollup("dominant_topic").agg(F.count("*").alias("customers"), F.avg("n_topics").alias("mean_topics"),
                                         F.avg("diversity").alias("mean_diversity"),
                                         F.grouping("dominant_topic").alias("__t"))
    return agg.select(F.when(F.col("__t") == 1, "TOTAL").otherwise(F.col("dominant_topic")).alias("dominant_topic"),
                      "customers", "mean_topics", "mean_diversity")


def compare_customers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most active reviewers side by side: volume, positivity, confidence, diversity, engagement."""
    prof = review_plans.customer_sentiment_profiles(spark, data_dir)
    topics = feedback.customer_topic_profiles(spark, data_dir).select("customer_id", "n_topics", "diversity")
    top = prof.orderBy(F.col("n_reviews").desc(), "customer_id").limit(n).join(topics, "customer_id", "left")
    biggest = top.agg(F.max("n_reviews")).collect()[0][0] or 1
    volume = F.col("n_reviews") / F.lit(float(biggest))
    return top.select("customer_id", "n_reviews", volume.alias("relative_volume"),
                      (F.col("pct_positive") / 100.0).alias("positivity"), "mean_confidence",
                      F.coalesce("diversity", F.lit(0.0)).alias("diversity"),
                      (volume * F.col("mean_confidence")).alias("engagement"))


def retention_queue(spark: SparkSession, data_dir: str, at_risk: int = 20, priority: int = 10) -> DataFrame:
    """Two queues of retail customers: the most valuable with 30-day churn risk above 0.1, and the first
    Critical or High priority whales, each ordered by 12-month value."""
    s = retail_plans.clv_scoring(spark, data_dir)
    churn = s.select("customer_id", "clv_12", (F.lit(1.0) - F.col("p_alive")).alias("p30"))
    risky = churn.where(F.col("p30") > 0.1).orderBy(F.col("clv_12").desc(), "customer_id").limit(at_risk)
    w = Window.orderBy(F.col("clv_12").desc(), "customer_id")
    first = risky.select(F.lit("at_risk").alias("queue"), F.row_number().over(w).cast("int").alias("rank"),
                         "customer_id", "clv_12", "p30")
    whales = retail_plans.whale_priority(spark, data_dir).where(F.col("priority").isin("Critical", "High"))
    cand = whales.join(churn, "customer_id").orderBy(F.col("clv_12").desc(), "customer_id").limit(priority)
    second = cand.select(F.lit("priority").alias("queue"), F.row_number().over(w).cast("int").alias("rank"),
                         "customer_id", "clv_12", "p30")
    return first.unionByName(second)


def prediction_trend(spark: SparkSession, data_dir: str, grain: str = MONTH) -> DataFrame:
    """Per period: actual mean NPS and that predicted from comments alone, the gap of those means, an accuracy score
    (100 minus ten times the gap, at least 0), and the mean survey churn risk with its band."""
    imputed = feedback.impute_survey_scores(spark, data_dir)
    churn = feedback.feedback_churn(spark, data_dir).select("interaction_id", "churn_prob")
    dates = account_plans.surveys(spark, data_dir).select("interaction_id", "survey_date")
    j = imputed.join(churn, "interaction_id").join(dates, "interaction_id")
    per = j.groupBy(_period("survey_date", grain).alias("period")).agg(
        F.avg("nps_score").alias("actual_nps"), F.avg("nps_score_predicted").alias("predicted_nps"),
        F.avg("churn_prob").alias("churn_risk"))
    gap = F.abs(F.col("actual_nps") - F.col("predicted_nps"))
    band = F.when(F.col("churn_risk") >= 0.6, "High").when(F.col("churn_risk") >= 0.3, "Medium").otherwise("Low")
    return per.select("period", "actual_nps", "predicted_nps", gap.alias("mae"),
                      F.greatest(F.lit(0.0), F.lit(100.0) - F.lit(10.0) * gap).alias("accuracy"),
                      "churn_risk", band.alias("risk_band"))

"""Feedback intelligence jobs: learnt language, sentiment and emotion tagging,
rating prediction, topics, unified triage and alerts, and survey drivers.

Text models train on ``text_examples`` rows with an even id and report on
the odd ones; the fitted pipelines then tag reviews and survey comments.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, Normalizer, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.operators import reviews as rv
from patronage.operators import textmodels as tm
from patronage.operators import topics
from patronage.plans import reviews as review_plans
from patronage.session import run_folder
from patronage.sources import read_table, write_table

LANGS = ["en", "es", "fr", "de"]
SENTIMENTS = ["negative", "neutral", "positive"]
EMOTIONS = ["joy", "anger", "sadness", "fear", "surprise", "disgust", "neutral"]


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_examples")


def _train(spark, data_dir, label: str, char_grams: bool = False):
    ex = examples(spark, data_dir)
    return tm.fit_text_model(ex.where(tm.even_id("example_id")), "text", label, char_grams=char_grams)


def _held_out(spark, data_dir, label: str | None = None) -> DataFrame:
    ex = examples(spark, data_dir).where(~tm.even_id("example_id"))
    return ex if label is None else ex.where(F.col(label).isNotNull())


# ------------------------------------------------------------------ language

def tag_language(model, df: DataFrame, text: str, keep: list[str], min_chars: int = 3) -> DataFrame:
    s = tm.score_text(model, df, text, keep + [text], LANGS)
    short = F.coalesce(F.length(F.col(text)), F.lit(0)) < min_chars
    return s.select(*keep, F.when(short, "en").otherwise(F.col("label")).alias("lang"),
                    F.when(short, 0.0).otherwise(F.col("confidence")).alias("score"))


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out language tags; reviews and survey comments are tagged and written, with the accuracy."""
    model = _train(spark, data_dir, "lang", char_grams=True)
    folder = run_folder(spark, "detect_language")
    held = _held_out(spark, data_dir)
    out = tag_language(model, held, "text", ["example_id"])
    scored = spark.read.parquet(write_table(out, folder + "/held_out"))
    acc = scored.join(held.select("example_id", F.col("lang").alias("truth")), "example_id").agg(
        F.avg((F.col("lang") == F.col("truth")).cast("double")).alias("accuracy"))
    acc.write.mode("overwrite").json(folder + "/accuracy")
    reviews = read_table(spark, data_dir, "product_reviews")
    write_table(tag_language(model, reviews, "review_text", ["review_id"]), folder + "/reviews")
    surveys = read_table(spark, data_dir, "account_surveys")
    write_table(tag_language(model, surveys, "improvement_comments", ["interaction_id"]), folder + "/surveys")
    return scored


# ------------------------------------------------------------------ sentiment and emotion

#: Folders of the models stored by this application, by its id, the data folder and the label.
_STORED: dict[tuple[str, str, str], str] = {}


def stored_model(spark: SparkSession, data_dir: str, label: str) -> PipelineModel:
    """The text model of ``label``: fitted and stored once per application and data folder, loaded after that."""
    known = (spark.sparkContext.applicationId, data_dir, label)
    if known not in _STORED:
        folder = run_folder(spark, "text_models") + f"/{label}"
        _train(spark, data_dir, label).write().save(folder)
        _STORED[known] = folder
    return PipelineModel.load(_STORED[known])


def sentiment_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    return stored_model(spark, data_dir, "sentiment")


def emotion_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    return stored_model(spark, data_dir, "emotion")


def classify_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out sentiment with class probabilities; every cleaned review is scored and written too."""
    model = sentiment_model(spark, data_dir)
    out = tm.score_text(model, _held_out(spark, data_dir), "text", ["example_id"], SENTIMENTS)
    reviews = review_plans.cleaned(spark, data_dir)
    write_table(tm.score_text(model, reviews, "clean_text", ["review_id"], SENTIMENTS),
                run_folder(spark, "classify_sentiment") + "/reviews")
    return out.select("example_id", "label", "confidence", "p_negative", "p_neutral", "p_positive")


def classify_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out emotion probabilities; every survey comment is scored and written too."""
    model = emotion_model(spark, data_dir)
    out = tm.score_text(model, _held_out(spark, data_dir, "emotion"), "text", ["example_id"], EMOTIONS, prefix="")
    surveys = read_table(spark, data_dir, "account_surveys").where(F.col("improvement_comments").isNotNull())
    write_table(tm.score_text(model, surveys, "improvement_comments", ["interaction_id"], EMOTIONS, prefix=""),
                run_folder(spark, "classify_emotion") + "/surveys")
    return out.select("example_id", *EMOTIONS, F.col("label").alias("dominant"))


def context_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment in context of every survey comment."""
    from patronage.plans import accounts as account_plans
    surveys = account_plans.surveys(spark, data_dir).where(F.trim("comments") != "")
    return sentiment_in_context(spark, data_dir, surveys, "comments", "interaction_id")


def review_context_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment in context of every cleaned review."""
    return sentiment_in_context(spark, data_dir, review_plans.cleaned(spark, data_dir), "clean_text", "review_id")


def sentiment_in_context(spark: SparkSession, data_dir: str, texts: DataFrame, column: str, key: str) -> DataFrame:
    """Polarity (positive minus negative probability), intensity (one minus neutral) and their product."""
    s = tm.score_text(sentiment_model(spark, data_dir), texts, column, [key], SENTIMENTS)
    pol = F.col("p_positive") - F.col("p_negative")
    inten = F.lit(1.0) - F.col("p_neutral")
    return s.select(key, "label", pol.alias("polarity"), inten.alias("intensity"),
                    (pol * inten).alias("weighted_polarity"))


# ------------------------------------------------------------------ star rating from text

def even_hex(col: str) -> F.Column:
    return F.lower(F.substring(F.col(col), -1, 1)).isin("0", "2", "4", "6", "8", "a", "c", "e")


def fit_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced text model of the star rating; held-out reviews get a predicted rating."""
    reviews = review_plans.cleaned(spark, data_dir).withColumn("stars", F.col("rating").cast("string"))
    model = tm.fit_text_model(reviews.where(even_hex("review_id")), "clean_text", "stars", balanced=True)
    s = tm.score_text(model, reviews.where(~even_hex("review_id")), "clean_text", ["review_id"],
                      ["1", "2", "3", "4", "5"])
    return s.select("review_id", F.col("label").cast("bigint").alias("predicted_rating"))


# ------------------------------------------------------------------ topics

def stand_in_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic per cleaned review: its first aspect, or "-1" (outlier) when it names none."""
    asp = review_plans.extract_aspects(spark, data_dir)
    rev = review_plans.cleaned(spark, data_dir)
    return rev.join(asp, "review_id").withColumn(
        "topic", F.coalesce(F.try_element_at(F.col("aspects"), F.lit(1)), F.lit("-1")))


def customer_topic_profiles(spark: SparkSession, data_dir: str, min_reviews: int = 3) -> DataFrame:
    everything = stand_in_topics(spark, data_dir)
    all_topics = everything.where(F.col("topic") != "-1").agg(F.count_distinct("topic")).collect()[0][0] or 0
    t = everything.where(F.col("customer_id").isNotNull())
    counts = t.groupBy("customer_id", "topic").agg(F.count("*").alias("c"))
    totals = counts.groupBy("customer_id").agg(F.sum("c").alias("n")).where(F.col("n") >= min_reviews)
    j = counts.join(totals, "customer_id")
    p = F.col("c") / F.col("n")
    real = F.col("topic") != "-1"
    per = j.groupBy("customer_id").agg(
        F.min_by("topic", F.struct((-F.col("c")).alias("neg"), F.col("topic"))).alias("dominant_topic"),
        (F.max("c") * 100.0 / F.first("n")).alias("dominant_pct"),
        F.count_if(real).alias("n_topics"),
        F.coalesce(F.sum(F.when(real, -p * F.log2(p + F.lit(1e-10)))), F.lit(0.0)).alias("entropy"))
    div = F.col("n_topics") / F.lit(all_topics) if all_topics else F.lit(None).cast("double")
    return per.select("customer_id", "dominant_topic", "dominant_pct", "n_topics", div.alias("diversity"), "entropy")


def fit_topics(spark: SparkSession, data_dir: str, k: int = 8, min_size: int = 10, far_share: float = 0.05,
               keywords: int = 5) -> DataFrame:
    """Topics of review texts: clusters of word weights, with small clusters and far reviews as topic -1.

    K-means finds the clusters. What a cluster is about, and how close each review
    is to it, then comes from weighted one- and two-word terms: ``similarity`` is the
    cosine to the review's own topic, and the least similar ``far_share`` of a topic
    leaves it. ``reassigned_topic`` is the most similar topic that is large enough.
    """
    rev = review_plans.cleaned(spark, data_dir).select("review_id", "clean_text")
    stop = [r.term for r in review_plans.lexicon(spark, data_dir).where("kind = 'stop'").select("term").distinct().collect()]
    terms = rev.select("review_id", F.coalesce(topics.text_terms(F.col("clean_text"), stop), F.array().cast("array<string>")).alias("terms"))
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 12).transform(terms)
    vec = Normalizer(inputCol="idf", outputCol="features").transform(IDF(inputCol="tf", outputCol="idf").fit(tf).transform(tf)).persist()
    found = KMeans(k=k, seed=42, maxIter=30).fit(vec).transform(vec).select("review_id", "terms", F.col("prediction").cast("string").alias("topic"))
    found = found.join(found.groupBy("topic").agg(F.count("*").alias("size")), "topic").persist()
    scored = topics.topic_terms(found.where(F.col("size") >= min_size)).persist()
    similar = topics.topic_similarity(found, scored, "review_id").persist()
    own = found.join(similar, ["review_id", "topic"], "left").withColumn("similarity", F.coalesce("similarity", F.lit(0.0)))
    far = own.groupBy("topic").agg(F.percentile_approx("similarity", far_share, 10000).alias("far"))
    outlier = (F.col("size") < min_size) | (F.col("similarity") < F.col("far")) | (F.col("similarity") == 0)
    closest = topics.closest_topic(similar, "review_id").select("review_id", F.col("topic").alias("closest"))
    assigned = own.join(far, "topic").join(closest, "review_id", "left").select(
        "review_id", F.when(outlier, topics.OUTLIER).otherwise(F.col("topic")).alias("topic"),
        F.when(outlier, F.coalesce("closest", F.lit(topics.OUTLIER))).otherwise(F.col("topic")).alias("reassigned_topic"), "similarity")
    names = topics.topic_names(assigned.select("topic").distinct(), topics.topic_keywords(scored))
    vec.unpersist()
    return assigned.join(names, "topic", "left").select(
        "review_id", F.col("topic").cast("int").alias("topic"), F.col("reassigned_topic").cast("int").alias("reassigned_topic"),
        "similarity", F.slice("keywords", 1, keywords).alias("keywords"), F.col("name").alias("topic_name"))


def topic_drift(spark: SparkSession, data_dir: str, new_share: float = 0.02) -> DataFrame:
    """Share of each stand-in topic in the first year against the last; largest shift and new topics."""
    t = stand_in_topics(spark, data_dir).withColumn("y", F.year("review_date"))
    years = t.agg(F.min("y"), F.max("y")).collect()[0]
    base = t.where(F.col("y") == years[0]).groupBy("topic").agg(F.count("*").alias("b"))
    cur = t.where(F.col("y") == years[1]).groupBy("topic").agg(F.count("*").alias("c"))
    j = base.join(cur, "topic", "full").fillna(0, ["b", "c"])
    tot = j.agg(F.sum("b").alias("B"), F.sum("c").alias("C")).collect()[0]
    shares = j.select("topic", (F.col("b") / F.lit(max(tot["B"], 1))).alias("baseline_share"),
                      (F.col("c") / F.lit(max(tot["C"], 1))).alias("current_share"))
    shares = shares.withColumn("shift", F.col("current_share") - F.col("baseline_share"))
    summary = shares.agg(F.max(F.abs("shift")).alias("max_shift"),
                         F.count_if((F.col("baseline_share") == 0) & (F.col("current_share") >= new_share))
                         .alias("new_topics")).collect()[0]
    return shares.withColumn("max_shift", F.lit(summary["max_shift"]).cast("double")).withColumn(
        "new_topics", F.lit(int(summary["new_topics"] or 0)).cast("bigint"))


# ------------------------------------------------------------------ unified record, alerts

def unified_feedback_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review: learnt sentiment and emotion, aspects and stand-in topic, urgency and action; every review has a row.

    Urgency is high for confident negative reviews and for angry or fearful
    ones, medium for other negative ones, low otherwise. Negative reviews about
    shipping, price, quality or customer service go to the team for it.
    """
    rev = review_plans.cleaned(spark, data_dir)
    sent = tm.score_text(sentiment_model(spark, data_dir), rev, "clean_text", ["review_id"], SENTIMENTS)
    emo = tm.score_text(emotion_model(spark, data_dir), rev, "clean_text", ["review_id"], EMOTIONS, prefix="e_")
    found = stand_in_topics(spark, data_dir)
    j = rv.unified_interactions(
        rev.select("review_id", "customer_id", "product_id", "rating", "review_date", "clean_text"),
        sent.select("review_id", F.col("label").alias("sentiment"), F.col("confidence").alias("sentiment_conf")), found.select("review_id", "aspects", "n_aspects"),
        found.select("review_id", F.nullif("topic", F.lit("-1")).alias("topic")), emo.select("review_id", F.col("label").alias("emotion"), F.col("e_anger").alias("anger")))
    neg = F.col("sentiment") == "negative"
    urgency = (F.when((neg & (F.col("sentiment_conf") > 0.8)) | F.col("emotion").isin("anger", "fear"), "high")
               .when(neg, "medium").otherwise("low"))
    action = F.when(F.col("sentiment") == "positive", "thank the customer")
    for subject in ("shipping", "price", "quality", "customer service"):
        action = action.when(neg & F.lower("topic").contains(subject), f"route to the {subject} team")
    action = action.when(F.col("emotion") == "anger", "crisis outreach").otherwise("monitor")
    return j.withColumn("urgency", urgency).withColumn("action", action)


def urgent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-urgency reviews with a 100-character preview, plus a drift row when sentiment shares drift."""
    u = unified_feedback_triage(spark, data_dir).where(F.col("urgency") == "high")
    alerts = u.select(F.lit("review").alias("alert_type"), "review_id", "customer_id", "topic", "emotion", "action",
                      F.substring("clean_text", 1, 100).alias("preview"))
    drift = review_plans.sentiment_drift(spark, data_dir).where("drift").select(
        F.lit("sentiment_drift").alias("alert_type"), F.lit(None).cast("string").alias("review_id"),
        F.lit(None).cast("string").alias("customer_id"), F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("string").alias("emotion"), F.lit("review sentiment mix").alias("action"),
        F.format_string("largest share gap %.1f points", F.col("max_gap")).alias("preview"))
    return alerts.unionByName(drift)


def review_insights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole review job: the unified record, customer profiles, aspect summary and alerts, written as tables."""
    folder = run_folder(spark, "review_insights_job")
    unified = spark.read.parquet(write_table(unified_feedback_triage(spark, data_dir), folder + "/unified"))
    write_table(review_plans.customer_sentiment_profiles(spark, data_dir), folder + "/customer_profiles")
    write_table(review_plans.aspect_summary(spark, data_dir), folder + "/aspect_summary")
    write_table(urgent_alerts(spark, data_dir), folder + "/alerts")
    return unified


# ------------------------------------------------------------------ survey drivers

def survey_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned survey responses with account-aspect mentions and learnt emotion probabilities."""
    from patronage.plans import accounts as account_plans
    fb = account_plans.surveys(spark, data_dir)
    lex = review_plans.lexicon(spark, data_dir)
    aspects = rv.ordered_aspects(lex, "accounts", [])
    text = F.lower(F.coalesce(F.col("comments"), F.lit("")))
    with_aspects = fb.select("*", *[(F.regexp_instr(text, F.lit(rv.word_bounded(a))) > 0).cast("double")
                                   .alias(f"aspect_{a.replace(' ', '_')}") for a in aspects])
    emo = tm.score_text(emotion_model(spark, data_dir), with_aspects, "comments",
                        with_aspects.columns, EMOTIONS, prefix="emotion_")
    return emo.drop("label", "confidence")


def score_drivers(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Correlation of each aspect, emotion and topic column with NPS and CSAT; the five highest and lowest each.

    A response's topic is the first aspect it names. Only responses that have the
    score take part.
    """
    s = survey_signals(spark, data_dir)
    aspects = [c for c in s.columns if c.startswith("aspect_")]
    first = F.coalesce(*[F.when(F.col(c) > 0, F.lit(c)) for c in aspects], F.lit(""))
    s = s.withColumns({c.replace("aspect_", "topic_", 1): (first == c).cast("double") for c in aspects})
    return rank_drivers(s, [c for c in s.columns if c.startswith(("aspect_", "emotion_", "topic_"))], ["nps_score", "csat_score"], top)


def rank_drivers(rows: DataFrame, drivers: list[str], targets: list[str], top: int = 5) -> DataFrame:
    """The drivers that rise and fall most with each target, by correlation over the rows that have both."""
    out = []
    for target in targets:
        spread = lambda c, other: F.stddev_pop(F.when(F.col(other).isNotNull(), F.col(c)))
        both = lambda c: F.try_divide(F.covar_pop(c, target), spread(c, target) * spread(target, c))
        found = [(c, v) for c, v in rows.agg(*[both(c).alias(c) for c in drivers]).first().asDict().items() if v is not None and v == v]
        for side, sign in (("top", -1), ("bottom", 1)):
            out += [(target, side, i, c, v) for i, (c, v) in enumerate(sorted(found, key=lambda f: (sign * f[1], f[0]))[:top], 1)]
    return rows.sparkSession.createDataFrame(out, "target string, side string, rank int, driver string, correlation double")


def feedback_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proxy churn of survey responses (low NPS, anger in the comment) and a boosted model of it.

    The proxy label is 0.7 (1 - NPS / 10) + 0.3 anger above one half. Boosted trees learn it from aspect mentions, emotion
    probabilities, NPS and contract value on responses whose id hashes even,
    and score every response.
    """
    from patronage.operators import models as mdl
    s = survey_signals(spark, data_dir)
    label = ((1 - F.col("nps_score") / 10) * 0.7 + F.col("emotion_anger") * 0.3 > 0.5).cast("double")
    # Trees take a missing score as its own value below the scale.
    rows = s.withColumn("label", F.coalesce(label, F.lit(0.0))).fillna(-1.0, ["nps_score", "contract_value"]).persist()
    feats = [c for c in rows.columns if c.startswith("aspect_") or c.startswith("emotion_")] + \
        ["nps_score", "contract_value"]
    train = rows.where(F.xxhash64("interaction_id") % 2 == 0)
    model = mdl.fit_churn(train, feats, "gbt")
    return mdl.score_churn(model, rows, ["interaction_id", "account_id", "label"]).withColumn(
        "predicted", F.col("churn_prob") > 0.5)


def comment_scores(spark: SparkSession, data_dir: str, surveys: DataFrame) -> DataFrame:
    """Mean 1-5 score of the aspects that each comment names, by the lexicon words around them."""
    lex = review_plans.lexicon(spark, data_dir)
    texts = surveys.select(F.col("interaction_id").alias("review_id"), F.col("account_id").alias("customer_id"), F.col("nps_score").alias("rating"),
                           F.lower(F.coalesce("comments", F.lit(""))).alias("clean_text"))
    found = rv.aspect_sentiment(texts, rv.ordered_aspects(lex, "accounts", []), rv.lexicon_terms(lex, "positive"), rv.lexicon_terms(lex, "negative"))
    return found.groupBy(F.col("review_id").alias("interaction_id")).agg(F.avg(3 + 2 * rv.polarity(F.col("label")) * F.col("confidence")).alias("aspect_score"))


def rule_score(target: str, aspect_score: Column) -> Column:
    """NPS or CSAT that a mean aspect score of 1 to 5 stands for."""
    value = (aspect_score - 1) / 4 * 10 if target == "nps_score" else aspect_score
    return F.least(F.greatest(value, F.lit(0.0 if target == "nps_score" else 1.0)), F.lit(10.0 if target == "nps_score" else 5.0))


def impute_survey_scores(spark: SparkSession, data_dir: str, least_rows: int = 20) -> DataFrame:
    """Missing NPS and CSAT filled from the comment, with the source of every value.

    A regression on aspect mentions and emotion probabilities predicts the score of
    each response with a comment; it is fitted on the other half of the responses,
    so ``nps_score_predicted`` never comes from the response's own score. Where a half
    has no more than ``least_rows`` scores to learn from, the mean score of the named
    aspects stands in, and the overall mean where none is named.
    """
    from pyspark.ml.regression import LinearRegression
    from patronage.operators import models as mdl
    s = survey_signals(spark, data_dir).fillna("", ["comments"])
    s = s.join(comment_scores(spark, data_dir, s), "interaction_id", "left").withColumn("half", F.pmod(F.xxhash64("interaction_id"), F.lit(2))).persist()
    feats = [c for c in s.columns if c.startswith(("aspect_", "emotion_")) and c != "aspect_score"]
    spoken, out = F.trim("comments") != "", s
    for target, lo, hi in (("nps_score", 0.0, 10.0), ("csat_score", 1.0, 5.0)):
        predicted = None
        for half in (0, 1):
            train, rest = s.where(F.col(target).isNotNull() & spoken & (F.col("half") != half)), s.where(spoken & (F.col("half") == half))
            if train.count() > least_rows:
                model = mdl.pipeline(feats, LinearRegression(labelCol=target, featuresCol="features", regParam=0.1)).fit(train)
                found = model.transform(rest).select("interaction_id", F.least(F.greatest("prediction", F.lit(lo)), F.lit(hi)).alias(f"{target}_predicted"))
                predicted = found if predicted is None else predicted.union(found)
        out = out.join(predicted, "interaction_id", "left") if predicted is not None else out.withColumn(f"{target}_predicted", F.lit(None).cast("double"))
        overall = s.agg(F.avg(target)).first()[0]
        sources = {"observed": F.col(target), "text_regression": F.col(f"{target}_predicted"), "aspect_mean": rule_score(target, F.col("aspect_score"))}
        out = out.withColumn(f"{target}_filled", F.coalesce(*sources.values(), F.lit(overall)))
        out = out.withColumn(f"{target}_source", F.coalesce(*[F.when(v.isNotNull(), F.lit(k)) for k, v in sources.items()], F.lit("overall_mean")))
    return out.select("interaction_id", *[f"{t}{end}" for t in ("nps_score", "csat_score") for end in ("", "_filled", "_source", "_predicted")])


def representative_documents(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` reviews most similar to each topic, with their text.

    A rank filter over a per-topic window is planned by Spark as a group
    limit before the shuffle, so a large topic sends at most ``n`` rows per task.
    """
    t = fit_topics(spark, data_dir).where(F.col("topic") >= 0)
    w = Window.partitionBy("topic").orderBy(F.col("similarity").desc(), "review_id")
    top = t.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    text = review_plans.cleaned(spark, data_dir).select("review_id", "clean_text")
    return top.join(text, "review_id").select("topic", "topic_name", "rank", "review_id", "similarity", "clean_text")


def aspect_sentiment_model(spark: SparkSession, data_dir: str, window: int = 50) -> DataFrame:
    """Sentiment of each mentioned aspect from the learnt sentiment model applied to its context.

    The context is the text around the aspect's first mention, as in the
    lexicon version; a context the model cannot score gets ``unknown`` and 0.
    """
    aspects = rv.ordered_aspects(review_plans.lexicon(spark, data_dir), "reviews")
    ctx = rv.aspect_contexts(review_plans.cleaned(spark, data_dir), aspects, window)
    s = tm.score_text(sentiment_model(spark, data_dir), ctx, "ctx", ["review_id", "aspect"], SENTIMENTS)
    return s.select("review_id", "aspect", F.coalesce(F.col("label"), F.lit("unknown")).alias("label"),
                    F.coalesce(F.col("confidence"), F.lit(0.0)).alias("confidence"),
                    "p_negative", "p_neutral", "p_positive")


#: Word vectors are trained in one task for each so many reviews.
WORD_VECTOR_REVIEWS = 50_000


def diversify_keywords(spark: SparkSession, data_dir: str, candidates: int = 20, keep: int = 5,
                       diversity: float = 0.3, k: int = 8) -> DataFrame:
    """Topic keywords re-ranked by maximal marginal relevance (Carbonell and Goldstein 1998).

    Term vectors come from MLlib Word2Vec over the review words. Each
    topic's ``candidates`` best class TF-IDF terms are scored by similarity
    to the topic (the score-weighted mean of their vectors) minus
    ``diversity`` times their similarity to terms already chosen. The
    per-topic step runs as a grouped pandas function over at most
    ``candidates`` rows.
    """
    from pyspark.ml.feature import Word2Vec

    from patronage.session import ship_package

    rev = review_plans.cleaned(spark, data_dir).select("review_id", "clean_text")
    words = StopWordsRemover(inputCol="w", outputCol="words").transform(
        RegexTokenizer(inputCol="clean_text", outputCol="w", pattern=tm.WORD_SPLIT).transform(rev))
    partitions = -(-rev.count() // WORD_VECTOR_REVIEWS) or 1
    w2v = Word2Vec(vectorSize=32, minCount=2, seed=42, numPartitions=partitions, inputCol="words", outputCol="__v").fit(words)
    vectors = w2v.getVectors().select(F.col("word").alias("term"), vector_to_array("vector").alias("vec"))
    found = fit_topics(spark, data_dir, k=k).where(F.col("topic") >= 0).select("review_id", "topic")
    terms = found.join(words.select("review_id", "words"), "review_id").select(
        "topic", F.explode("words").alias("term"))
    tcount = terms.groupBy("topic", "term").agg(F.count("*").alias("tf"))
    per_topic = tcount.groupBy("topic").agg(F.sum("tf").alias("n_words"))
    avg_words = per_topic.agg(F.avg("n_words")).collect()[0][0] or 1.0
    total = tcount.groupBy("term").agg(F.sum("tf").alias("total"))
    score = (F.col("tf") / F.col("n_words")) * F.log(F.lit(1.0) + F.lit(avg_words) / F.col("total"))
    ranked = tcount.join(per_topic, "topic").join(total, "term").withColumn("score", score)
    top = ranked.withColumn("r", F.row_number().over(Window.partitionBy("topic").orderBy(F.col("score").desc(), "term")))
    cand = top.where(F.col("r") <= candidates).join(vectors, "term").select("topic", "term", "score", "vec")

    def mmr(pdf: pd.DataFrame) -> pd.DataFrame:
        vec = np.stack(pdf["vec"].to_numpy())
        vec = vec / np.maximum(np.linalg.norm(vec, axis=1, keepdims=True), 1e-12)
        weights = pdf["score"].to_numpy()
        centre = (vec * weights[:, None]).sum(axis=0)
        centre = centre / max(np.linalg.norm(centre), 1e-12)
        relevance = vec @ centre
        chosen: list[int] = []
        rest = list(range(len(pdf)))
        while rest and len(chosen) < keep:
            redundancy = (vec[rest] @ vec[chosen].T).max(axis=1) if chosen else np.zeros(len(rest))
            value = (1 - diversity) * relevance[rest] - diversity * redundancy
            best = rest[int(np.argmax(value))]
            chosen.append(best)
            rest.remove(best)
        return pd.DataFrame({"topic": pdf["topic"].iloc[chosen].to_numpy(), "rank": np.arange(1, len(chosen) + 1),
                             "term": pdf["term"].iloc[chosen].to_numpy(), "relevance": relevance[chosen]})

    ship_package(spark)
    return cand.groupBy("topic").applyInPandas(mmr, "topic int, rank long, term string, relevance double")

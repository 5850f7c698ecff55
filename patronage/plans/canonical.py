"""Feedback from every channel: one canonical table, translations checked, and scores from saved models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.dates import parse_date
from patronage.operators import accounts, reviews as rv
from patronage.operators import textmodels as tm
from patronage.plans import accounts as account_plans
from patronage.plans import feedback
from patronage.plans import reviews as review_plans
from patronage.session import run_folder
from patronage.sources import read_table, write_json_report, write_table
from patronage.sources.mapping import Target, map_columns, mapping_report

FEEDBACK = {"interaction_id": "string", "payload": "string", "customer_id": "string", "feedback_date": "date", "channel_id": "string", "target_object_id": "string",
            "language_code": "string", "rating": "bigint", "nps_score": "double", "contract_value": "double"}
#: Source columns of the canonical feedback table, and what stands in where a source has no such column.
FEEDBACK_SOURCES = {
    "reviews": ("product_reviews", {"interaction_id": "review_id", "payload": "review_text", "feedback_date": "review_date", "target_object_id": "product_id"},
                {"channel_id": "Web_Review", "language_code": "en"}),
    "surveys": ("account_surveys", {"payload": "improvement_comments", "customer_id": "account_id", "feedback_date": "survey_date", "channel_id": "survey_source"},
                {"target_object_id": "General", "contract_value": 0}),
}


def canonical_feedback(spark: SparkSession, data_dir: str, sources: dict[str, tuple[str, dict, dict]] = FEEDBACK_SOURCES) -> DataFrame:
    """Reviews and surveys as one table with the same columns; a report says where every column came from."""
    out, origins = None, []
    for source, (table, mapping, defaults) in sources.items():
        raw = read_table(spark, data_dir, table)
        when = mapping["feedback_date"]
        raw = raw.withColumn(when, parse_date(F.col(when), "yyyy-MM-dd", "yyyy-MM-dd'T'HH:mm:ss"))
        targets = [Target(name, kind, mandatory=name == "interaction_id", default=defaults.get(name)) for name, kind in FEEDBACK.items()]
        part = map_columns(raw, targets, mapping).select(F.lit(source).alias("source"), "*")
        out = part if out is None else out.union(part)
        origins += [(source, *row) for row in mapping_report(raw, targets, mapping)]
    write_json_report(spark.createDataFrame(origins, "source string, target string, source_column string, origin string"), run_folder(spark, "canonical_feedback") + "/columns")
    return out


def audit_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable and failed translations per language.

    Every translation is written with its validity, and the texts without any valid
    one as the list to send again.
    """
    valid = F.coalesce((F.col("text_en") != "ERROR") & (F.length("text_en") >= 3), F.lit(False))
    checked = read_table(spark, data_dir, "translations").withColumns({"lang": F.lower("source_lang"), "valid": valid})
    folder = run_folder(spark, "audit_translations")
    checked = spark.read.parquet(write_table(checked, folder + "/checked"))
    texts = checked.groupBy("lang", "source_text").agg(F.count("*").alias("n"), F.count_if("valid").alias("n_valid"))
    write_table(texts.where((F.col("n_valid") == 0) & F.col("source_text").isNotNull()).select("lang", "source_text"), folder + "/send_again")
    n, ok = F.sum("n"), F.sum("n_valid")
    return texts.groupBy("lang").agg(
        n.alias("n_translations"), ok.alias("n_valid"), (n - ok).alias("n_invalid"), (ok / n).alias("valid_share"), F.count("source_text").alias("n_texts"),
        F.count_if((F.col("n_valid") == 0) & F.col("source_text").isNotNull()).alias("n_failed"))


def save_sentiment_model(spark: SparkSession, data_dir: str, path: str) -> str:
    """Learn three-class sentiment from all labelled texts and save the model."""
    tm.fit_text_model(feedback.examples(spark, data_dir), "text", "sentiment").write().save(path)
    return path


def score_with_saved_model(reviews: DataFrame, path: str) -> DataFrame:
    """Sentiment of cleaned reviews by a model saved earlier."""
    scored = tm.score_text(PipelineModel.load(path), reviews, "clean_text", ["review_id"], feedback.SENTIMENTS)
    return scored.select("review_id", "label", "confidence", "p_negative", "p_neutral", "p_positive")


def score_saved_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of every cleaned review, scored from a saved model alone."""
    path = save_sentiment_model(spark, data_dir, run_folder(spark, "score_saved_sentiment") + "/model")
    return score_with_saved_model(review_plans.cleaned(spark, data_dir), path)


def account_feedback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw survey answers to an English, redacted and scored feedback table, published with an event time per response."""
    lexicon = review_plans.lexicon(spark, data_dir)
    aspects = rv.ordered_aspects(lexicon, "accounts", [])
    surveys = account_plans.surveys(spark, data_dir)
    redacted, n_tags = rv.redact(F.col("comments_en"), rv.lexicon_terms(lexicon, "person_name"))
    english = account_plans.translated_comments(spark, data_dir).select("interaction_id", redacted.alias("text"), n_tags.alias("n_tags"))
    named = F.array(*[F.when(F.regexp_instr(F.lower("text"), F.lit(rv.word_bounded(a))) > 0, F.lit(a)) for a in aspects]).cast("array<string>")
    rows = (surveys.select("interaction_id", "survey_date", "nps_score").join(english, "interaction_id")
            .join(accounts.revenue_at_risk(surveys).select("interaction_id", "account_id", "nps_band", "risk"), "interaction_id")
            .withColumn("aspects", F.array_sort(F.array_compact(named))))
    scored = tm.score_text(feedback.emotion_model(spark, data_dir), rows, "text", rows.columns, feedback.EMOTIONS, prefix="e_")
    spoken = F.trim("text") != ""
    scored = scored.withColumns({"emotion": F.when(spoken, F.col("label")), "p_anger": F.when(spoken, F.col("e_anger"))})
    churn = 0.7 * (1 - F.col("nps_score") / 10) + 0.3 * F.coalesce("p_anger", F.lit(0.0))
    out = scored.withColumn("churn_score", churn).select(
        "interaction_id", "account_id", "survey_date", "nps_score", "text", "n_tags", "aspects", "nps_band", "risk", "emotion", "p_anger", "churn_score",
        (F.col("churn_score") > 0.5).cast("int").alias("churn_label"))
    folder = run_folder(spark, "account_feedback_job")
    table = spark.read.parquet(write_table(out, folder + "/feedback"))
    write_table(table.select("interaction_id", "account_id", F.col("survey_date").cast("timestamp_ntz").alias("event_timestamp"), "nps_score", "risk", "p_anger", "churn_score"),
                folder + "/features")
    return table


# ------------------------------------------------------------------ the same results in SQL
# The same results stated in plain SQL over the raw tables, used to check the jobs.

CANONICAL_FEEDBACK_SQL = """
SELECT 'reviews' AS source, review_id AS interaction_id, review_text AS payload, customer_id, review_date AS feedback_date, 'Web_Review' AS channel_id,
       product_id AS target_object_id, 'en' AS language_code, rating, NULL::DOUBLE AS nps_score, NULL::DOUBLE AS contract_value FROM product_reviews
UNION ALL
SELECT 'surveys', interaction_id, improvement_comments, account_id,
       COALESCE(TRY_STRPTIME(trim(survey_date), '%Y-%m-%d'), TRY_STRPTIME(trim(survey_date), '%Y-%m-%dT%H:%M:%S'))::DATE,
       NULL, 'General', language_code, NULL, nps_score, contract_value FROM account_surveys
"""

AUDIT_TRANSLATIONS_SQL = """
WITH t AS (SELECT lower(source_lang) AS lang, source_text, COALESCE(text_en <> 'ERROR' AND length(text_en) >= 3, false) AS valid FROM translations),
x AS (SELECT lang, source_text, bool_or(valid) AS done FROM t WHERE source_text IS NOT NULL GROUP BY ALL),
f AS (SELECT lang, COUNT(*) AS n_texts, COUNT(*) FILTER (WHERE NOT done) AS n_failed FROM x GROUP BY lang)
SELECT t.lang, COUNT(*) AS n_translations, COUNT(*) FILTER (WHERE valid) AS n_valid, COUNT(*) FILTER (WHERE NOT valid) AS n_invalid,
       COUNT(*) FILTER (WHERE valid) / COUNT(*) AS valid_share, ANY_VALUE(n_texts) AS n_texts, ANY_VALUE(n_failed) AS n_failed
FROM t JOIN f ON t.lang IS NOT DISTINCT FROM f.lang GROUP BY t.lang
"""

"""Product-review jobs: cleaning, aspects, lexicon and stand-in sentiment,
customer and product profiles, boards, word counts and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import reviews as rv
from patronage.operators.quality import null_profile
from patronage.session import run_folder
from patronage.sources import read_table, write_table


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_reviews")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.clean_reviews(raw_reviews(spark, data_dir))


def review_ingest(spark: SparkSession, data_dir: str, max_null_share: float = 0.05) -> DataFrame:
    """Null report of the raw reviews (with warnings), then the cleaned reviews written as a table."""
    raw = raw_reviews(spark, data_dir)
    folder = run_folder(spark, "review_ingest")
    null_profile(raw, max_null_share).write.mode("overwrite").json(folder + "/null_report")
    path = write_table(rv.clean_reviews(raw), folder + "/reviews")
    return spark.read.parquet(path)


def _terms(spark: SparkSession, data_dir: str):
    lex = lexicon(spark, data_dir)
    return (rv.ordered_aspects(lex, "reviews"), rv.lexicon_terms(lex, "positive"), rv.lexicon_terms(lex, "negative"))


def extract_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    aspects, _, _ = _terms(spark, data_dir)
    return rv.extract_aspects(cleaned(spark, data_dir), aspects)


def aspect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    aspects, pos, neg = _terms(spark, data_dir)
    return rv.aspect_sentiment(cleaned(spark, data_dir), aspects, pos, neg)


def aspect_sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return aspect_rows(spark, data_dir).select("review_id", "aspect", "pos", "neg", "label", "confidence")


def aspect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.aspect_summary(aspect_rows(spark, data_dir))


def customer_aspect_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.customer_aspect_profiles(aspect_rows(spark, data_dir))


def aspect_star_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.aspect_star_scores(aspect_rows(spark, data_dir))


def rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.rating_sentiment(cleaned(spark, data_dir))


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.sentiment_summary(rated(spark, data_dir))


def sentiment_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    _, pos, neg = _terms(spark, data_dir)
    return rv.sentiment_by_rating(rv.lexicon_sentiment(cleaned(spark, data_dir), pos, neg))


def customer_sentiment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.customer_sentiment_profiles(rated(spark, data_dir), 3)


def customer_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.customer_sentiment_summary(customer_sentiment_profiles(spark, data_dir))


def product_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.product_sentiment(rated(spark, data_dir))


def product_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.product_leaderboards(product_sentiment(spark, data_dir), 5)


def customer_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.customer_leaderboards(customer_sentiment_profiles(spark, data_dir), 20)


def customer_sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.customer_sentiment_timeline(rated(spark, data_dir), 10)


def customer_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.customer_hierarchy(customer_sentiment_profiles(spark, data_dir))


def sentiment_drift(spark: SparkSession, data_dir: str, limit_points: float = 5.0) -> DataFrame:
    """Largest gap, in percentage points, between label shares and an even three-way split."""
    per = rated(spark, data_dir).groupBy("label").agg(F.count("*").alias("n"))
    total = per.agg(F.sum("n")).collect()[0][0] or 0
    share = F.col("n") * 100.0 / F.lit(total)
    gap = per.select(F.abs(share - F.lit(100.0 / 3)).alias("gap")).agg(F.max("gap").alias("max_gap"))
    drift = F.col("max_gap") > limit_points
    return gap.select("max_gap", drift.alias("drift"), F.when(drift, "high").otherwise("none").alias("severity"))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    stop = rv.lexicon_terms(lexicon(spark, data_dir), "stop")
    return rv.term_frequencies(cleaned(spark, data_dir), stop, 100)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    src = raw_reviews(spark, data_dir).select("review_id", "product_id", "rating", "review_text")
    return rv.sample_rows(src, n, seed, "review_id")


def stratified_sample(spark: SparkSession, data_dir: str, n: int = 5_000, seed: int = 42) -> DataFrame:
    src = raw_reviews(spark, data_dir).select(
        "review_id", "rating", F.date_format("review_date", "yyyy-MM").alias("stratum_month"))
    return rv.stratified_sample(src, ["rating", "stratum_month"], n, seed, "review_id").select(
        "review_id", "rating", "stratum_month")


def redact_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    names = rv.lexicon_terms(lexicon(spark, data_dir), "person_name")
    surveys = read_table(spark, data_dir, "account_surveys").where(F.col("improvement_comments").isNotNull())
    text, n = rv.redact(F.col("improvement_comments"), names)
    return surveys.select("interaction_id", text.alias("redacted"), n.alias("n_tags"))


# ------------------------------------------------------------------ the same results in SQL
# The same results stated in plain SQL over the raw tables, used to check the jobs.

CLEAN_REVIEWS_SQL = """
SELECT review_id, product_id, customer_id, rating, review_date,
       trim(regexp_replace(lower(regexp_replace(regexp_replace(review_text, '<[^>]*>', '', 'g'),
                                                'https?://\\S+', '', 'g')), '\\s+', ' ', 'g')) AS clean_text
FROM product_reviews
WHERE review_text IS NOT NULL AND length(review_text) BETWEEN 10 AND 500 AND rating BETWEEN 1 AND 5
"""

RATED_REVIEWS_SQL = f"""
SELECT *, CASE WHEN rating <= 2 THEN 'negative' WHEN rating = 3 THEN 'neutral' ELSE 'positive' END AS label,
       0.5 + abs(rating - 3) / 4.0 AS confidence
FROM ({CLEAN_REVIEWS_SQL}) WHERE length(clean_text) > 0
"""

PRODUCT_SENTIMENT_SQL = f"""
SELECT product_id, COUNT(*) AS n_reviews, AVG(rating) AS mean_rating,
       COUNT(*) FILTER (WHERE label = 'positive') AS n_positive,
       COUNT(*) FILTER (WHERE label = 'negative') AS n_negative,
       ((COUNT(*) FILTER (WHERE label = 'positive')) - (COUNT(*) FILTER (WHERE label = 'negative')))::DOUBLE
           / COUNT(*) AS net_score
FROM ({RATED_REVIEWS_SQL}) GROUP BY product_id
"""

SENTIMENT_SUMMARY_SQL = f"""
SELECT label, COUNT(*) AS n, COUNT(*) * 100.0 / SUM(COUNT(*)) OVER () AS pct,
       AVG(confidence) AS conf_mean, STDDEV_SAMP(confidence) AS conf_std, MIN(confidence) AS conf_min,
       QUANTILE_CONT(confidence, 0.25) AS conf_q25, QUANTILE_CONT(confidence, 0.5) AS conf_q50,
       QUANTILE_CONT(confidence, 0.75) AS conf_q75, MAX(confidence) AS conf_max
FROM ({RATED_REVIEWS_SQL}) GROUP BY label
"""

CUSTOMER_SENTIMENT_PROFILES_SQL = f"""
WITH p AS (
  SELECT customer_id, COUNT(*) AS n_reviews,
         COUNT(*) FILTER (WHERE label = 'positive') AS n_positive,
         COUNT(*) FILTER (WHERE label = 'neutral') AS n_neutral,
         COUNT(*) FILTER (WHERE label = 'negative') AS n_negative,
         AVG(confidence) AS mean_confidence, AVG(rating) AS mean_rating
  FROM ({RATED_REVIEWS_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) >= 3)
SELECT customer_id, n_reviews, n_positive, n_neutral, n_negative, n_positive * 100.0 / n_reviews AS pct_positive,
       mean_confidence, mean_rating, (n_positive - n_negative)::DOUBLE / n_reviews AS score,
       CASE WHEN n_positive >= n_neutral AND n_positive >= n_negative THEN 'positive'
            WHEN n_neutral >= n_negative THEN 'neutral' ELSE 'negative' END AS dominant
FROM p
"""

EXTRACT_ASPECTS_SQL = f"""
WITH r AS ({RATED_REVIEWS_SQL}),
terms AS (SELECT * FROM (VALUES (1, 'price'), (2, 'quality'), (3, 'shipping'), (4, 'delivery'), (5, 'packaging'),
                                (6, 'customer service'), (7, 'value'), (8, 'size'), (9, 'durability')) t(k, term)),
hits AS (SELECT review_id, k, term FROM r JOIN terms
         ON regexp_matches(clean_text, '(?i)(^|[^\\p{{L}}])' || term || '([^\\p{{L}}]|$)'))
SELECT r.review_id, COALESCE(list(term ORDER BY k) FILTER (WHERE term IS NOT NULL), []) AS aspects,
       COUNT(term)::INT AS n_aspects
FROM r LEFT JOIN hits USING (review_id) GROUP BY r.review_id
"""

SENTIMENT_BY_RATING_SQL = f"""
WITH r AS ({RATED_REVIEWS_SQL}),
lex AS (SELECT DISTINCT lower(term) AS term, kind FROM lexicon WHERE kind IN ('positive', 'negative')),
c AS (SELECT review_id, COUNT(DISTINCT term) FILTER (WHERE kind = 'positive') AS pos,
             COUNT(DISTINCT term) FILTER (WHERE kind = 'negative') AS neg
      FROM r JOIN lex ON contains(clean_text, term) GROUP BY review_id),
l AS (SELECT r.rating, CASE WHEN COALESCE(neg, 0) > COALESCE(pos, 0) THEN 'negative'
                            WHEN COALESCE(pos, 0) > COALESCE(neg, 0) THEN 'positive' ELSE 'neutral' END AS label
      FROM r LEFT JOIN c USING (review_id))
SELECT rating, label, COUNT(*) AS n, COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER (PARTITION BY rating) AS share
FROM l GROUP BY rating, label
"""

CUSTOMER_SENTIMENT_SUMMARY_SQL = f"""
WITH p AS ({CUSTOMER_SENTIMENT_PROFILES_SQL})
SELECT COALESCE(dominant, 'TOTAL') AS dominant, COUNT(*) AS customers, AVG(n_reviews) AS mean_reviews,
       AVG(score) AS mean_score, COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM p) AS share
FROM p GROUP BY ROLLUP (dominant)
"""

CUSTOMER_HIERARCHY_SQL = f"""
WITH p AS ({CUSTOMER_SENTIMENT_PROFILES_SQL})
SELECT CASE GROUPING(dominant, customer_id) WHEN 3 THEN 'all' WHEN 1 THEN 'sentiment' ELSE 'customer' END AS level,
       dominant, customer_id, SUM(n_reviews)::BIGINT AS reviews
FROM p GROUP BY ROLLUP (dominant, customer_id)
"""

PRODUCT_LEADERBOARDS_SQL = f"""
WITH p AS ({PRODUCT_SENTIMENT_SQL}),
a AS (SELECT 'most_reviewed' AS board, ROW_NUMBER() OVER (ORDER BY n_reviews DESC, product_id)::INT AS rank,
             product_id, n_reviews::DOUBLE AS value FROM p),
b AS (SELECT 'best_score' AS board, ROW_NUMBER() OVER (ORDER BY net_score DESC, product_id)::INT AS rank,
             product_id, net_score AS value FROM p WHERE n_reviews > 5)
SELECT * FROM a WHERE rank <= 5 UNION ALL SELECT * FROM b WHERE rank <= 5
"""

SENTIMENT_DRIFT_SQL = f"""
WITH s AS (SELECT label, COUNT(*) * 100.0 / SUM(COUNT(*)) OVER () AS pct FROM ({RATED_REVIEWS_SQL}) GROUP BY label)
SELECT MAX(abs(pct - 100.0 / 3)) AS max_gap, MAX(abs(pct - 100.0 / 3)) > 5 AS drift,
       CASE WHEN MAX(abs(pct - 100.0 / 3)) > 5 THEN 'high' ELSE 'none' END AS severity
FROM s
"""

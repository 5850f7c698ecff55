"""Topics of reviews: keywords, names, and vectors that make reviews comparable."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, HashingTF, IDF, Normalizer, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import topics
from patronage.plans import feedback
from patronage.plans import reviews as review_plans
from patronage.session import run_folder

#: Words are hashed into so many columns before they are condensed.
HASHED_WORDS = 1024


def stop_terms(spark: SparkSession, data_dir: str) -> list[str]:
    return [r.term for r in review_plans.lexicon(spark, data_dir).where("kind = 'stop'").select("term").distinct().collect()]


def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic and terms of every cleaned review."""
    terms = topics.text_terms(F.col("clean_text"), stop_terms(spark, data_dir))
    return feedback.stand_in_topics(spark, data_dir).select("review_id", "topic", terms.alias("terms"))


def topic_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten strongest one- and two-word keywords of every review topic."""
    return topics.topic_keywords(topics.topic_terms(review_terms(spark, data_dir)))


def name_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readable name for every review topic, with its number of reviews."""
    reviews = review_terms(spark, data_dir)
    sizes = reviews.groupBy("topic").agg(F.count("*").alias("n_reviews"))
    return topics.topic_names(sizes, topics.topic_keywords(topics.topic_terms(reviews))).select("topic", "name", "n_reviews")


def reduce_topics(spark: SparkSession, data_dir: str, keep: int = 5) -> DataFrame:
    """Review topics merged by similarity until five remain."""
    return topics.merge_topics(review_terms(spark, data_dir), keep)


def embed_reviews(spark: SparkSession, data_dir: str, size: int = 64) -> DataFrame:
    """A vector of length 1 per review; similar reviews have similar vectors.

    Hashed word weights are condensed to their main directions, around their mean.
    The fitted pipeline is stored and loaded again, as for later reviews. A review
    without words has a vector of zeros.
    """
    stop = stop_terms(spark, data_dir)
    single = lambda text: F.filter(topics.text_terms(text, stop), lambda t: ~t.contains(" "))
    rows = review_plans.cleaned(spark, data_dir).select("review_id", F.coalesce(single(F.col("clean_text")), F.array().cast("array<string>")).alias("words"))
    stages = [HashingTF(inputCol="words", outputCol="counts", numFeatures=HASHED_WORDS, binary=True), IDF(inputCol="counts", outputCol="weights"),
              Normalizer(inputCol="weights", outputCol="direction"), PCA(k=size, inputCol="direction", outputCol="condensed"),
              StandardScaler(withMean=True, withStd=False, inputCol="condensed", outputCol="centred")]
    folder = run_folder(spark, "review_vectors")
    Pipeline(stages=stages).fit(rows.where(F.size("words") > 0)).write().save(folder)
    values = PipelineModel.load(folder).transform(rows).select("review_id", "words", vector_to_array("centred").alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    scaled = values.withColumn("length", length)
    vector = F.transform("v", lambda x: F.when((F.size("words") > 0) & (F.col("length") > 0), x / F.col("length")).otherwise(0.0))
    return scaled.select("review_id", vector.alias("vector"))


# ------------------------------------------------------------------ the same results in SQL
# The same results stated in plain SQL over the raw tables, used to check the jobs.

TOPIC_KEYWORDS_SQL = rf"""
WITH r AS ({review_plans.CLEAN_REVIEWS_SQL}),
a AS ({review_plans.EXTRACT_ASPECTS_SQL}),
s AS (SELECT list(DISTINCT term) AS stop FROM lexicon WHERE kind = 'stop'),
w AS (SELECT COALESCE(a.aspects[1], '-1') AS topic, s.stop,
             regexp_split_to_array(lower(regexp_replace(regexp_replace(r.clean_text, 'https?://\S+', ' ', 'g'),
                 '[A-Za-z0-9._%+\-]+@[A-Za-z0-9\-]+(\.[A-Za-z0-9\-]+)+', ' ', 'g')), '[^\p{{L}}]+') AS words
      FROM r JOIN a USING (review_id) CROSS JOIN s),
k AS (SELECT topic, list_filter(words, lambda x: length(x) >= 3 AND NOT list_contains(stop, x)) AS words FROM w WHERE topic <> '-1'),
t AS (SELECT topic, UNNEST(list_concat(words, list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1]))) AS term FROM k),
c AS (SELECT topic, term, COUNT(*) AS n FROM t GROUP BY topic, term),
f AS (SELECT *, n * ln(1 + (SELECT SUM(n) FROM c) / (SELECT COUNT(DISTINCT topic) FROM k) / SUM(n) OVER (PARTITION BY term)) AS score FROM c)
SELECT topic, ROW_NUMBER() OVER (PARTITION BY topic ORDER BY score DESC, term)::INT AS rank, term, n, score FROM f
QUALIFY rank <= 10
"""

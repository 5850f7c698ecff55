"""Streaming-service jobs: canonical member tables, per-customer features,
point-in-time feature lookups and the viewing-event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patronage.operators import media
from patronage.operators.quality import describe_columns as describe, histogram as histogram_of
from patronage.operators.quality import null_profile as null_profile_of
from patronage.session import run_folder
from patronage.sources import read_table, write_json_report, write_table
from patronage.sources.mapping import ADVERTISING, PLAYBACK, SOCIAL_EDGES, map_columns
from patronage.sources.tables import table_path
from patronage.streaming import viewing


#: Tables that may come in other layouts, with fewer columns or other names.
LAYOUTS = {"playback_quality": PLAYBACK, "ad_impressions": ADVERTISING, "follow_edges": SOCIAL_EDGES}


def raw(spark: SparkSession, data_dir: str, name: str, mapping: dict[str, str] | None = None) -> DataFrame:
    """A raw table; ``mapping`` gives the names of its columns where they aren't the canonical ones."""
    if name in LAYOUTS:
        return map_columns(spark.read.parquet(table_path(data_dir, name)), LAYOUTS[name], mapping)
    return read_table(spark, data_dir, name)


def subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return media.subscriptions(raw(spark, data_dir, "member_transactions"))


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return media.daily_engagement(raw(spark, data_dir, "daily_engagement"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return media.distinct_events(raw(spark, data_dir, "viewing_events"))


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return media.title_purchases(raw(spark, data_dir, "title_purchases"))


# ------------------------------------------------------------------ ingest jobs

def member_subscriptions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical subscriptions written as a table; rows without a member id quarantined."""
    folder = run_folder(spark, "member_subscriptions_ingest")
    src = raw(spark, data_dir, "member_transactions")
    write_table(src.where(F.col("msno").isNull()).withColumn("reason", F.lit("no member id")),
                folder + "/quarantine")
    return spark.read.parquet(write_table(media.subscriptions(src), folder + "/subscriptions"))


def engagement_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical daily metric rows, written partitioned by date, with drop counts by reason."""
    folder = run_folder(spark, "engagement_ingest")
    src = raw(spark, data_dir, "daily_engagement")
    (media.engagement_rejects(src).groupBy("reason").agg(F.count("*").alias("n"))
     .write.mode("overwrite").json(folder + "/dropped_counts"))
    # Range-partitioning by date gives each task a run of whole dates: about one
    # file per date, written by all tasks in parallel (a plain hash repartition
    # may be coalesced into a single writing task).
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = media.daily_engagement(src).repartitionByRange(parts, "date", "customer_id")
    path = write_table(rows, folder + "/engagement", partition_by=["date"])
    return spark.read.parquet(path).select("customer_id", "date", "metric", "value", "n_rows")


def title_purchase_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases(spark, data_dir)


def viewing_stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the viewing events through the dedupe job into a fresh table and read it back."""
    folder = run_folder(spark, "viewing_stream_dedupe")
    table = table_path(data_dir, "viewing_events")
    # A stream reads a folder: the table itself, or the folder around it when it is a single file.
    source, name = (table, None) if viewing.is_folder(spark, table) else (data_dir, "viewing_events.parquet")
    viewing.dedupe_viewing_stream(spark, source, folder + "/events", folder + "/checkpoint", file_glob=name)
    return viewing.read_events(spark, folder + "/events")


# ------------------------------------------------------------------ features

def subscription_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return media.subscription_features(subscriptions(spark, data_dir))


def engagement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return media.engagement_totals(daily(spark, data_dir))


def engagement_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return media.engagement_pivot(daily(spark, data_dir))


def viewing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return media.viewing_features(events(spark, data_dir))


def genre_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return media.genre_preferences(events(spark, data_dir))


def advertising_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return media.advertising_features(raw(spark, data_dir, "ad_impressions"))


def playback_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return media.playback_features(raw(spark, data_dir, "playback_quality"))


def title_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return media.title_purchase_features(purchases(spark, data_dir))


def social_degree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return media.social_degree_features(raw(spark, data_dir, "follow_edges"))


FEATURE_COLUMNS = ["n_subscriptions", "value_sum", "active_days", "total_session_min", "n_binge",
                   "completed_ads", "ad_exposure_sec", "total_buffering_sec", "total_errors", "tvod_spend",
                   "out_degree", "weight_sum"]


def customer_features(spark: SparkSession, data_dir: str, before: str | None = None) -> DataFrame:
    """The customer feature table, optionally from rows dated before ``before`` (a ``yyyy-MM-dd`` day).

    Models that predict a later window use the cut so that no feature sees it.
    The social graph carries no time and is used whole.
    """
    def cut(df: DataFrame, when) -> DataFrame:
        return df if before is None else df.where(when < F.lit(before).cast("date"))

    tx = cut(raw(spark, data_dir, "member_transactions"), media.parse_day_number(F.col("transaction_date")))
    customers = media.members(raw(spark, data_dir, "member_transactions"))
    day = cut(media.daily_engagement(raw(spark, data_dir, "daily_engagement")), F.col("date"))
    ev = cut(media.distinct_events(raw(spark, data_dir, "viewing_events")), F.col("event_timestamp"))
    ads = cut(raw(spark, data_dir, "ad_impressions"), F.col("event_timestamp"))
    play = cut(raw(spark, data_dir, "playback_quality"), F.col("event_timestamp"))
    tp = cut(media.title_purchases(raw(spark, data_dir, "title_purchases")), F.col("transaction_date"))
    parts = [media.subscription_features(media.subscriptions(tx)), media.engagement_totals(day),
             media.viewing_features(ev), media.advertising_features(ads), media.playback_features(play),
             media.title_purchase_features(tp), media.social_degree_features(raw(spark, data_dir, "follow_edges"))]
    return media.join_features(customers, parts, FEATURE_COLUMNS)


def customer_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every per-customer aggregate left-joined onto the member list; numeric gaps are 0."""
    return customer_features(spark, data_dir)


def publish_features(table: DataFrame, path: str) -> int:
    """Overwrite the published table unless there is nothing to publish; returns the number of rows written."""
    staged = table.persist()
    try:
        if staged.isEmpty():
            return 0
        written = Observation()
        write_table(staged.observe(written, F.count("*").alias("n")), path, mode="overwrite")
        return written.get["n"]
    finally:
        staged.unpersist()


def feature_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-member media features with an event timestamp, overwritten as the published table.

    The write is skipped when there is no member. The written table is returned; its
    number of rows is reported beside it.
    """
    tx = raw(spark, data_dir, "member_transactions").where(F.col("msno").isNotNull())
    subs = tx.groupBy(F.col("msno").alias("customer_id")).agg(
        F.count("*").alias("n_subscriptions"),
        F.max(media.parse_day_number(F.col("transaction_date"))).cast("timestamp_ntz").alias("event_timestamp"))
    ads = raw(spark, data_dir, "ad_impressions").groupBy("customer_id").agg(
        F.count_if(F.col("ad_completed") == 1).alias("completed_ads"),
        F.sum(F.col("ad_duration_sec").cast("bigint")).alias("ad_exposure_sec"))
    play = raw(spark, data_dir, "playback_quality").groupBy("customer_id").agg(
        F.sum("buffering_duration_sec").alias("total_buffering_sec"),
        F.sum(F.col("error_count").cast("bigint")).alias("total_errors"))
    tvod = raw(spark, data_dir, "title_purchases").groupBy("customer_id").agg(
        F.sum("amount").alias("tvod_spend"), F.count("amount").alias("tvod_purchases"))
    view = events(spark, data_dir).groupBy("customer_id").agg(
        F.sum("session_duration_min").alias("total_session_min"))
    columns = ["n_subscriptions", "completed_ads", "ad_exposure_sec", "total_buffering_sec", "total_errors",
               "tvod_spend", "tvod_purchases", "total_session_min", "event_timestamp"]
    table = media.join_features(subs.select("customer_id"), [subs, ads, play, tvod, view], columns)
    folder = run_folder(spark, "feature_table_publish")
    written = publish_features(table, folder + "/customer_features")
    if not written:
        return table
    write_json_report(spark.createDataFrame([(written,)], "rows_written bigint"), folder + "/report")
    return spark.read.parquet(folder + "/customer_features")


def engagement_churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    d = daily(spark, data_dir)
    as_of = d.agg(F.max("date")).collect()[0][0]
    customers = media.members(raw(spark, data_dir, "member_transactions"))
    return media.engagement_churn_label(customers, media.engagement_totals(d), as_of)


def engagement_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return media.engagement_tensors(daily(spark, data_dir), engagement_churn_label(spark, data_dir))


def watch_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    d = daily(spark, data_dir).where(F.col("metric") == "watch_minutes")
    return d.select("customer_id", "date", F.col("value").alias("watch_minutes"))


def point_in_time_features(spark: SparkSession, data_dir: str, ttl_days: int = 90) -> DataFrame:
    entities = subscriptions(spark, data_dir).select(
        "subscription_id", "customer_id", F.col("start_date").cast("timestamp_ntz").alias("at"))
    feats = watch_minutes(spark, data_dir).select(
        "customer_id", F.col("date").cast("timestamp_ntz").alias("feature_time"), "watch_minutes")
    return media.asof_join(entities, feats, "customer_id", "at", "feature_time", ttl_days, ["watch_minutes"],
                           "subscription_id")


def latest_features(spark: SparkSession, data_dir: str, start: str = "2024-01-01",
                    end: str = "2024-12-31") -> DataFrame:
    return media.latest_in_range(watch_minutes(spark, data_dir), "customer_id", "date", start, end,
                                 ["watch_minutes"])


# ------------------------------------------------------------------ profiles of raw tables

def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile_of(raw(spark, data_dir, "product_reviews"), 0.05)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe(raw(spark, data_dir, "playback_quality"))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram_of(raw(spark, data_dir, "playback_quality"), "startup_time_sec", 30)


# ------------------------------------------------------------------ the same results in SQL
# The same results stated in plain SQL over the raw tables, used to check the jobs.

DAILY_ENGAGEMENT_SQL = """
WITH d AS (SELECT DISTINCT customer_key, date_key, engagement_metric, engagement_value
           FROM daily_engagement WHERE customer_key IS NOT NULL),
p AS (SELECT customer_key AS customer_id,
             COALESCE(TRY_STRPTIME(trim(date_key), '%Y%m%d'), TRY_STRPTIME(trim(date_key), '%Y-%m-%d'))::DATE AS date,
             lower(trim(engagement_metric)) AS metric,
             CASE WHEN isnan(engagement_value) THEN NULL ELSE engagement_value END AS value
      FROM d)
SELECT customer_id, date, metric, SUM(value) AS value, COUNT(*) AS n_rows
FROM p WHERE date IS NOT NULL GROUP BY customer_id, date, metric
"""

ENGAGEMENT_TOTALS_SQL = f"""
WITH e AS ({DAILY_ENGAGEMENT_SQL})
SELECT customer_id, MAX(date) AS last_date, COALESCE(SUM(value), 0.0) AS value_sum,
       SUM(n_rows)::BIGINT AS n_events, COUNT(DISTINCT date) AS active_days
FROM e GROUP BY customer_id
"""

VIEWING_FEATURES_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM viewing_events)
SELECT customer_id, COALESCE(SUM(session_duration_min), 0.0) AS total_session_min,
       AVG(session_duration_min) AS mean_session_min, COUNT(*) AS n_interactions,
       COUNT(*) FILTER (WHERE interaction_type = 'binge') AS n_binge
FROM e GROUP BY customer_id
"""

ADVERTISING_FEATURES_SQL = """
SELECT customer_id, COUNT(*) AS n_impressions,
       COUNT(*) FILTER (WHERE ad_completed = 1) AS completed_ads,
       SUM(ad_duration_sec)::BIGINT AS ad_exposure_sec,
       CASE WHEN COUNT(ad_completed) > 0
            THEN (COUNT(*) FILTER (WHERE ad_completed = 1))::DOUBLE / COUNT(ad_completed) END AS completion_rate,
       AVG(cpm_usd) AS mean_cpm
FROM ad_impressions GROUP BY customer_id
"""

PLAYBACK_FEATURES_SQL = """
SELECT customer_id, SUM(buffering_duration_sec) AS total_buffering_sec, AVG(startup_time_sec) AS mean_startup_sec,
       SUM(error_count)::BIGINT AS total_errors, AVG(bitrate_kbps) AS mean_bitrate_kbps,
       AVG(rebuffer_ratio) AS mean_rebuffer_ratio, COUNT(*) AS n_sessions
FROM playback_quality GROUP BY customer_id
"""

SOCIAL_DEGREE_SQL = """
WITH e AS (SELECT DISTINCT * FROM follow_edges WHERE source_node <> target_node)
SELECT source_node AS customer_id, COUNT(DISTINCT target_node) AS out_degree,
       COALESCE(SUM(weight), 0.0) AS weight_sum, COUNT(DISTINCT edge_type) AS n_edge_types
FROM e GROUP BY source_node
"""

SUBSCRIPTIONS_SQL = """
SELECT txn_id AS subscription_id, msno AS customer_id,
       TRY_STRPTIME(lpad(transaction_date::VARCHAR, 8, '0'), '%Y%m%d')::DATE AS start_date,
       CASE WHEN membership_expire_date <> 19700101
             AND TRY_STRPTIME(lpad(membership_expire_date::VARCHAR, 8, '0'), '%Y%m%d')::DATE
                 >= TRY_STRPTIME(lpad(transaction_date::VARCHAR, 8, '0'), '%Y%m%d')::DATE
            THEN TRY_STRPTIME(lpad(membership_expire_date::VARCHAR, 8, '0'), '%Y%m%d')::DATE END AS end_date,
       TRY_STRPTIME(lpad(registration_init_time::VARCHAR, 8, '0'), '%Y%m%d')::DATE AS registration_date,
       COALESCE(upper(substr(trim(plan_type), 1, 1)) || lower(substr(trim(plan_type), 2)), 'Standard') AS plan_type,
       COALESCE(lower(trim(status)), 'active') AS status,
       COALESCE(lower(trim(status)), 'active') IN ('churned', 'cancelled') OR COALESCE(is_cancel = 1, false) AS churned,
       COALESCE(acquisition_channel, 'Unknown') AS acquisition_channel, actual_amount_paid AS amount_paid
FROM member_transactions WHERE msno IS NOT NULL
"""

SUBSCRIPTION_FEATURES_SQL = f"""
WITH s AS ({SUBSCRIPTIONS_SQL})
SELECT customer_id, MIN(start_date) AS first_start, COUNT(*) AS n_subscriptions,
       arg_max(status, (start_date, subscription_id)) AS last_status,
       arg_max(churned, (start_date, subscription_id)) AS last_churned
FROM s GROUP BY customer_id
"""

LATEST_FEATURES_SQL = f"""
WITH e AS ({DAILY_ENGAGEMENT_SQL})
SELECT customer_id, MAX(date) AS date, arg_max_null(value, date) AS watch_minutes
FROM e WHERE metric = 'watch_minutes' AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY customer_id
"""

TITLE_PURCHASES_SQL = """
SELECT transaction_id, customer_id,
       COALESCE(TRY_STRPTIME(trim(transaction_date), '%Y-%m-%d'), TRY_STRPTIME(trim(transaction_date), '%Y/%m/%d'))::DATE
           AS transaction_date,
       amount::DOUBLE AS amount_usd, trim(regexp_replace(content_title, '\\s+', ' ', 'g')) AS content_title,
       COALESCE(transaction_type, 'PURCHASE') AS transaction_type
FROM title_purchases WHERE customer_id IS NOT NULL AND amount IS NOT NULL
"""

TITLE_PURCHASE_FEATURES_SQL = f"""
SELECT customer_id, SUM(amount_usd) AS tvod_spend,
       COUNT(*) FILTER (WHERE transaction_type <> 'REFUND') AS tvod_purchases,
       COUNT(DISTINCT lower(content_title)) AS distinct_titles
FROM ({TITLE_PURCHASES_SQL}) GROUP BY customer_id
"""

GENRE_PREFERENCES_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM viewing_events),
g AS (SELECT customer_id,
             COUNT(*) FILTER (WHERE genre = 'drama') AS n_drama, COUNT(*) FILTER (WHERE genre = 'comedy') AS n_comedy,
             COUNT(*) FILTER (WHERE genre = 'documentary') AS n_documentary,
             COUNT(*) FILTER (WHERE genre = 'kids') AS n_kids, COUNT(*) FILTER (WHERE genre = 'action') AS n_action,
             COUNT(*) FILTER (WHERE genre = 'horror') AS n_horror,
             COUNT(*) FILTER (WHERE genre = 'romance') AS n_romance,
             COUNT(*) FILTER (WHERE genre = 'sci_fi') AS n_sci_fi,
             COALESCE(SUM(session_duration_min), 0.0) AS total_watch_min
      FROM e GROUP BY customer_id)
SELECT *, n_drama / NULLIF(total_watch_min, 0) AS share_drama, n_comedy / NULLIF(total_watch_min, 0) AS share_comedy,
       n_documentary / NULLIF(total_watch_min, 0) AS share_documentary, n_kids / NULLIF(total_watch_min, 0) AS share_kids,
       n_action / NULLIF(total_watch_min, 0) AS share_action, n_horror / NULLIF(total_watch_min, 0) AS share_horror,
       n_romance / NULLIF(total_watch_min, 0) AS share_romance, n_sci_fi / NULLIF(total_watch_min, 0) AS share_sci_fi
FROM g
"""

ENGAGEMENT_PIVOT_SQL = f"""
SELECT customer_id,
       COALESCE(SUM(value) FILTER (WHERE metric = 'watch_minutes'), 0.0) AS watch_minutes,
       COALESCE(SUM(value) FILTER (WHERE metric = 'sessions'), 0.0) AS sessions,
       COALESCE(SUM(value) FILTER (WHERE metric = 'logins'), 0.0) AS logins,
       COALESCE(SUM(value) FILTER (WHERE metric = 'downloads'), 0.0) AS downloads,
       COALESCE(SUM(value) FILTER (WHERE metric = 'shares'), 0.0) AS shares,
       COALESCE(SUM(value) FILTER (WHERE metric = 'searches'), 0.0) AS searches,
       COALESCE(SUM(value) FILTER (WHERE metric = 'ratings_given'), 0.0) AS ratings_given,
       COALESCE(SUM(value) FILTER (WHERE metric = 'profile_switches'), 0.0) AS profile_switches
FROM ({DAILY_ENGAGEMENT_SQL})
WHERE metric IN ('watch_minutes', 'sessions', 'logins', 'downloads', 'shares', 'searches', 'ratings_given',
                 'profile_switches')
GROUP BY customer_id
"""

ENGAGEMENT_CHURN_LABEL_SQL = f"""
WITH e AS ({DAILY_ENGAGEMENT_SQL}),
m AS (SELECT DISTINCT msno AS customer_id FROM member_transactions WHERE msno IS NOT NULL),
l AS (SELECT customer_id, MAX(date) AS last_date FROM e GROUP BY customer_id),
a AS (SELECT MAX(date) AS as_of FROM e)
SELECT m.customer_id, COALESCE(a.as_of - l.last_date, 9999)::BIGINT AS days_inactive,
       (COALESCE(a.as_of - l.last_date, 9999) > 90)::INT AS label
FROM m LEFT JOIN l USING (customer_id), a
"""

POINT_IN_TIME_SQL = f"""
WITH s AS ({SUBSCRIPTIONS_SQL}),
f AS (SELECT customer_id, date::TIMESTAMP AS feature_time, value AS watch_minutes
      FROM ({DAILY_ENGAGEMENT_SQL}) WHERE metric = 'watch_minutes'),
e AS (SELECT subscription_id, customer_id, start_date::TIMESTAMP AS at FROM s)
SELECT e.subscription_id, e.customer_id, e.at,
       CASE WHEN f.feature_time >= e.at - INTERVAL 90 DAY THEN f.feature_time END AS feature_time,
       CASE WHEN f.feature_time >= e.at - INTERVAL 90 DAY THEN f.watch_minutes END AS watch_minutes
FROM e ASOF LEFT JOIN f ON e.customer_id = f.customer_id AND e.at >= f.feature_time
"""

NULL_PROFILE_SQL = """
WITH t AS (SELECT * FROM product_reviews),
n AS (UNPIVOT (SELECT COUNT(*) - COUNT(review_id) AS review_id, COUNT(*) - COUNT(product_id) AS product_id,
                      COUNT(*) - COUNT(customer_id) AS customer_id, COUNT(*) - COUNT(review_title) AS review_title,
                      COUNT(*) - COUNT(review_text) AS review_text, COUNT(*) - COUNT(rating) AS rating,
                      COUNT(*) - COUNT(review_date) AS review_date,
                      COUNT(*) - COUNT(verified_purchase) AS verified_purchase,
                      COUNT(*) - COUNT(helpful_votes) AS helpful_votes FROM t)
      ON COLUMNS(*) INTO NAME column_name VALUE nulls)
SELECT column_name, nulls::BIGINT AS nulls, nulls / (SELECT COUNT(*) FROM t) AS share,
       nulls / (SELECT COUNT(*) FROM t) > 0.05 AS over_limit
FROM n
"""

HISTOGRAM_SQL = """
WITH v AS (SELECT startup_time_sec::DOUBLE AS v FROM playback_quality WHERE startup_time_sec IS NOT NULL
           AND NOT isnan(startup_time_sec)),
r AS (SELECT MIN(v) AS lo, MAX(v) AS hi FROM v),
b AS (SELECT CASE WHEN hi = lo THEN 0 ELSE LEAST(FLOOR((v - lo) / ((hi - lo) / 30)), 29) END::INT AS bin
      FROM v, r),
c AS (SELECT bin, COUNT(*) AS n FROM b GROUP BY bin)
SELECT i::INT AS bin, lo + i * (hi - lo) / 30 AS lower,
       CASE WHEN i = 29 THEN hi ELSE lo + (i + 1) * (hi - lo) / 30 END AS upper, COALESCE(n, 0)::BIGINT AS n
FROM range(30) AS g(i) CROSS JOIN r LEFT JOIN c ON c.bin = g.i
"""

# Deviations are taken on values shifted by the minimum, which keeps large ids exact.
DESCRIBE_PLAYBACK_SQL = """
SELECT 'session_id' AS column_name, COUNT(CASE WHEN isnan(session_id::DOUBLE) THEN NULL ELSE session_id::DOUBLE END) AS count, COUNT(DISTINCT CASE WHEN isnan(session_id::DOUBLE) THEN NULL ELSE session_id::DOUBLE END) AS n_distinct, AVG(CASE WHEN isnan(session_id::DOUBLE) THEN NULL ELSE session_id::DOUBLE END) AS mean, STDDEV_SAMP(CASE WHEN isnan(session_id::DOUBLE) THEN NULL ELSE session_id::DOUBLE END - (SELECT MIN(session_id::DOUBLE) FROM playback_quality)) AS std, MIN(CASE WHEN isnan(session_id::DOUBLE) THEN NULL ELSE session_id::DOUBLE END) AS min, QUANTILE_CONT(CASE WHEN isnan(session_id::DOUBLE) THEN NULL ELSE session_id::DOUBLE END, 0.25) AS q25, QUANTILE_CONT(CASE WHEN isnan(session_id::DOUBLE) THEN NULL ELSE session_id::DOUBLE END, 0.5) AS q50, QUANTILE_CONT(CASE WHEN isnan(session_id::DOUBLE) THEN NULL ELSE session_id::DOUBLE END, 0.75) AS q75, MAX(CASE WHEN isnan(session_id::DOUBLE) THEN NULL ELSE session_id::DOUBLE END) AS max FROM playback_quality
UNION ALL
SELECT 'customer_id' AS column_name, COUNT(customer_id) AS count, COUNT(DISTINCT customer_id) AS n_distinct, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max FROM playback_quality
UNION ALL
SELECT 'event_timestamp' AS column_name, COUNT(event_timestamp) AS count, COUNT(DISTINCT event_timestamp) AS n_distinct, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max FROM playback_quality
UNION ALL
SELECT 'device_type' AS column_name, COUNT(device_type) AS count, COUNT(DISTINCT device_type) AS n_distinct, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max FROM playback_quality
UNION ALL
SELECT 'buffering_duration_sec' AS column_name, COUNT(CASE WHEN isnan(buffering_duration_sec::DOUBLE) THEN NULL ELSE buffering_duration_sec::DOUBLE END) AS count, COUNT(DISTINCT CASE WHEN isnan(buffering_duration_sec::DOUBLE) THEN NULL ELSE buffering_duration_sec::DOUBLE END) AS n_distinct, AVG(CASE WHEN isnan(buffering_duration_sec::DOUBLE) THEN NULL ELSE buffering_duration_sec::DOUBLE END) AS mean, STDDEV_SAMP(CASE WHEN isnan(buffering_duration_sec::DOUBLE) THEN NULL ELSE buffering_duration_sec::DOUBLE END - (SELECT MIN(buffering_duration_sec::DOUBLE) FROM playback_quality)) AS std, MIN(CASE WHEN isnan(buffering_duration_sec::DOUBLE) THEN NULL ELSE buffering_duration_sec::DOUBLE END) AS min, QUANTILE_CONT(CASE WHEN isnan(buffering_duration_sec::DOUBLE) THEN NULL ELSE buffering_duration_sec::DOUBLE END, 0.25) AS q25, QUANTILE_CONT(CASE WHEN isnan(buffering_duration_sec::DOUBLE) THEN NULL ELSE buffering_duration_sec::DOUBLE END, 0.5) AS q50, QUANTILE_CONT(CASE WHEN isnan(buffering_duration_sec::DOUBLE) THEN NULL ELSE buffering_duration_sec::DOUBLE END, 0.75) AS q75, MAX(CASE WHEN isnan(buffering_duration_sec::DOUBLE) THEN NULL ELSE buffering_duration_sec::DOUBLE END) AS max FROM playback_quality
UNION ALL
SELECT 'startup_time_sec' AS column_name, COUNT(CASE WHEN isnan(startup_time_sec::DOUBLE) THEN NULL ELSE startup_time_sec::DOUBLE END) AS count, COUNT(DISTINCT CASE WHEN isnan(startup_time_sec::DOUBLE) THEN NULL ELSE startup_time_sec::DOUBLE END) AS n_distinct, AVG(CASE WHEN isnan(startup_time_sec::DOUBLE) THEN NULL ELSE startup_time_sec::DOUBLE END) AS mean, STDDEV_SAMP(CASE WHEN isnan(startup_time_sec::DOUBLE) THEN NULL ELSE startup_time_sec::DOUBLE END - (SELECT MIN(startup_time_sec::DOUBLE) FROM playback_quality)) AS std, MIN(CASE WHEN isnan(startup_time_sec::DOUBLE) THEN NULL ELSE startup_time_sec::DOUBLE END) AS min, QUANTILE_CONT(CASE WHEN isnan(startup_time_sec::DOUBLE) THEN NULL ELSE startup_time_sec::DOUBLE END, 0.25) AS q25, QUANTILE_CONT(CASE WHEN isnan(startup_time_sec::DOUBLE) THEN NULL ELSE startup_time_sec::DOUBLE END, 0.5) AS q50, QUANTILE_CONT(CASE WHEN isnan(startup_time_sec::DOUBLE) THEN NULL ELSE startup_time_sec::DOUBLE END, 0.75) AS q75, MAX(CASE WHEN isnan(startup_time_sec::DOUBLE) THEN NULL ELSE startup_time_sec::DOUBLE END) AS max FROM playback_quality
UNION ALL
SELECT 'bitrate_kbps' AS column_name, COUNT(CASE WHEN isnan(bitrate_kbps::DOUBLE) THEN NULL ELSE bitrate_kbps::DOUBLE END) AS count, COUNT(DISTINCT CASE WHEN isnan(bitrate_kbps::DOUBLE) THEN NULL ELSE bitrate_kbps::DOUBLE END) AS n_distinct, AVG(CASE WHEN isnan(bitrate_kbps::DOUBLE) THEN NULL ELSE bitrate_kbps::DOUBLE END) AS mean, STDDEV_SAMP(CASE WHEN isnan(bitrate_kbps::DOUBLE) THEN NULL ELSE bitrate_kbps::DOUBLE END - (SELECT MIN(bitrate_kbps::DOUBLE) FROM playback_quality)) AS std, MIN(CASE WHEN isnan(bitrate_kbps::DOUBLE) THEN NULL ELSE bitrate_kbps::DOUBLE END) AS min, QUANTILE_CONT(CASE WHEN isnan(bitrate_kbps::DOUBLE) THEN NULL ELSE bitrate_kbps::DOUBLE END, 0.25) AS q25, QUANTILE_CONT(CASE WHEN isnan(bitrate_kbps::DOUBLE) THEN NULL ELSE bitrate_kbps::DOUBLE END, 0.5) AS q50, QUANTILE_CONT(CASE WHEN isnan(bitrate_kbps::DOUBLE) THEN NULL ELSE bitrate_kbps::DOUBLE END, 0.75) AS q75, MAX(CASE WHEN isnan(bitrate_kbps::DOUBLE) THEN NULL ELSE bitrate_kbps::DOUBLE END) AS max FROM playback_quality
UNION ALL
SELECT 'error_count' AS column_name, COUNT(CASE WHEN isnan(error_count::DOUBLE) THEN NULL ELSE error_count::DOUBLE END) AS count, COUNT(DISTINCT CASE WHEN isnan(error_count::DOUBLE) THEN NULL ELSE error_count::DOUBLE END) AS n_distinct, AVG(CASE WHEN isnan(error_count::DOUBLE) THEN NULL ELSE error_count::DOUBLE END) AS mean, STDDEV_SAMP(CASE WHEN isnan(error_count::DOUBLE) THEN NULL ELSE error_count::DOUBLE END - (SELECT MIN(error_count::DOUBLE) FROM playback_quality)) AS std, MIN(CASE WHEN isnan(error_count::DOUBLE) THEN NULL ELSE error_count::DOUBLE END) AS min, QUANTILE_CONT(CASE WHEN isnan(error_count::DOUBLE) THEN NULL ELSE error_count::DOUBLE END, 0.25) AS q25, QUANTILE_CONT(CASE WHEN isnan(error_count::DOUBLE) THEN NULL ELSE error_count::DOUBLE END, 0.5) AS q50, QUANTILE_CONT(CASE WHEN isnan(error_count::DOUBLE) THEN NULL ELSE error_count::DOUBLE END, 0.75) AS q75, MAX(CASE WHEN isnan(error_count::DOUBLE) THEN NULL ELSE error_count::DOUBLE END) AS max FROM playback_quality
UNION ALL
SELECT 'rebuffer_ratio' AS column_name, COUNT(CASE WHEN isnan(rebuffer_ratio::DOUBLE) THEN NULL ELSE rebuffer_ratio::DOUBLE END) AS count, COUNT(DISTINCT CASE WHEN isnan(rebuffer_ratio::DOUBLE) THEN NULL ELSE rebuffer_ratio::DOUBLE END) AS n_distinct, AVG(CASE WHEN isnan(rebuffer_ratio::DOUBLE) THEN NULL ELSE rebuffer_ratio::DOUBLE END) AS mean, STDDEV_SAMP(CASE WHEN isnan(rebuffer_ratio::DOUBLE) THEN NULL ELSE rebuffer_ratio::DOUBLE END - (SELECT MIN(rebuffer_ratio::DOUBLE) FROM playback_quality)) AS std, MIN(CASE WHEN isnan(rebuffer_ratio::DOUBLE) THEN NULL ELSE rebuffer_ratio::DOUBLE END) AS min, QUANTILE_CONT(CASE WHEN isnan(rebuffer_ratio::DOUBLE) THEN NULL ELSE rebuffer_ratio::DOUBLE END, 0.25) AS q25, QUANTILE_CONT(CASE WHEN isnan(rebuffer_ratio::DOUBLE) THEN NULL ELSE rebuffer_ratio::DOUBLE END, 0.5) AS q50, QUANTILE_CONT(CASE WHEN isnan(rebuffer_ratio::DOUBLE) THEN NULL ELSE rebuffer_ratio::DOUBLE END, 0.75) AS q75, MAX(CASE WHEN isnan(rebuffer_ratio::DOUBLE) THEN NULL ELSE rebuffer_ratio::DOUBLE END) AS max FROM playback_quality
"""

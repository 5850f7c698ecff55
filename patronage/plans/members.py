"""Member jobs over time: rolling engagement and its serving table, churned friends, event history, live totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import members
from patronage.plans import media as media_plans
from patronage.plans import survival as survival_plans
from patronage.session import run_folder
from patronage.sources import serving, write_json_report, write_table
from patronage.sources.mapping import Target, map_columns, mapping_report
from patronage.sources.tables import table_path
from patronage.streaming import totals, viewing

#: Ends of the periods that the serving table is loaded in.
REFRESH_ENDS = (dt.date(2024, 6, 30), dt.date(2024, 9, 30), dt.date(2024, 12, 31))

EVENT = [Target("event_id", "string", mandatory=True), Target("customer_id", "string", mandatory=True), Target("event_time", "timestamp_ntz", mandatory=True),
         Target("event_type", "string", default="session"), Target("object_id", "string"), Target("value", "double")]
#: Source columns of an event, by source. Playback has no type of its own and gets the default.
EVENT_SOURCES = {
    "subscriptions": {"event_id": "subscription_id", "event_time": "start_date", "event_type": "status", "object_id": "plan_type", "value": "amount_paid"},
    "interactions": {"event_time": "event_timestamp", "event_type": "interaction_type", "object_id": "content_id", "value": "session_duration_min"},
    "playback": {"event_id": "session_id", "event_time": "event_timestamp", "object_id": "device_type", "value": "buffering_duration_sec"},
    "advertising": {"event_id": "impression_id", "event_time": "event_timestamp", "event_type": "ad_type", "object_id": "ad_id", "value": "ad_duration_sec"},
    "titles": {"event_id": "transaction_id", "event_time": "transaction_date", "event_type": "transaction_type", "object_id": "content_title", "value": "amount_usd"},
}


def rolling_engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement of the last 7, 30 and 90 days at every active day, published with the day as event time."""
    rows = members.rolling_engagement(media_plans.daily(spark, data_dir)).withColumn("event_timestamp", F.col("date").cast("timestamp_ntz"))
    return spark.read.parquet(write_table(rows, run_folder(spark, "rolling_engagement_features") + "/features")).drop("event_timestamp")


def materialize_features(spark: SparkSession, data_dir: str, ends: tuple[dt.date, ...] = REFRESH_ENDS, ttl_days: int = 90) -> DataFrame:
    """Load the newest engagement features of every member into a serving table, period by period."""
    store = run_folder(spark, "materialize_features") + "/serving"
    for end in ends:
        refresh_features(media_plans.daily(spark, data_dir), store, end, ttl_days)
    expired = F.col("date") < F.lit(ends[-1] - dt.timedelta(days=ttl_days))
    return serving.read_store(spark, store).withColumn("expired", expired)


def refresh_features(daily: DataFrame, store: str, end: dt.date, ttl_days: int = 90) -> None:
    """Load what came since the last run, up to and including ``end``; the first run goes back ``ttl_days``.

    Features look back 90 days, so the log is read from so long before the first new day.
    """
    before = serving.last_run(daily.sparkSession, store)
    start = before.until if before else end - dt.timedelta(days=ttl_days)
    log = daily.where((F.col("date") > F.lit(start - dt.timedelta(days=90))) & (F.col("date") <= F.lit(end)))
    new = members.rolling_engagement(log).where(F.col("date") > F.lit(start))
    serving.merge_newest(new.select("customer_id", "date", "minutes_30", "active_30", "velocity"), store, "customer_id", "date", end)


def social_churn_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friends who had left before each member; the churn rates of exposed and other members are reported."""
    durations = survival_plans.subscription_durations(spark, data_dir)
    folder = run_folder(spark, "social_churn_exposure")
    exposure = spark.read.parquet(write_table(members.churn_exposure(durations, media_plans.raw(spark, data_dir, "follow_edges")), folder + "/exposure"))
    rates = exposure.join(durations, "customer_id").groupBy("exposed").agg(F.count("*").alias("members"), F.avg("E").alias("churn_rate"))
    write_json_report(rates, folder + "/churn_rates")
    return exposure


def member_event_history(spark: SparkSession, data_dir: str, mappings: dict[str, dict[str, str]] = EVENT_SOURCES) -> DataFrame:
    """Payments, viewing, playback, ads and title purchases in one time-ordered table.

    Rows without customer or time are set aside. The report says where every column came from.
    """
    tables = {"subscriptions": media_plans.subscriptions(spark, data_dir), "interactions": viewing.first_arrivals(media_plans.raw(spark, data_dir, "viewing_events")),
              "playback": media_plans.raw(spark, data_dir, "playback_quality"), "advertising": media_plans.raw(spark, data_dir, "ad_impressions"),
              "titles": media_plans.purchases(spark, data_dir)}
    folder = run_folder(spark, "member_event_history")
    mapped = None
    for source, table in tables.items():
        part = map_columns(table, EVENT, mappings[source]).select(F.lit(source).alias("source"), "*")
        mapped = part if mapped is None else mapped.union(part)
    usable = F.col("customer_id").isNotNull() & F.col("event_time").isNotNull()
    staged = spark.read.parquet(write_table(mapped.withColumn("usable", usable), folder + "/mapped", partition_by=["usable"]))
    write_table(staged.where("usable = 'false'").drop("usable"), folder + "/quarantine")
    origins = [(source, *row) for source, table in tables.items() for row in mapping_report(table, EVENT, mappings[source])]
    write_json_report(spark.createDataFrame(origins, "source string, target string, source_column string, origin string"), folder + "/columns")
    return spark.read.parquet(write_table(members.ordered_history(staged.where("usable = 'true'").drop("usable")), folder + "/events"))


def live_viewing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily viewing totals per member, kept by a stream over the viewing events."""
    table = table_path(data_dir, "viewing_events")
    source, name = (table, None) if viewing.is_folder(spark, table) else (data_dir, "viewing_events.parquet")
    return totals.run_totals(spark, source, run_folder(spark, "live_viewing_totals"), file_glob=name)


# ------------------------------------------------------------------ the same results in SQL
# The same results stated in plain SQL over the raw tables, used to check the jobs.

ROLLING_ENGAGEMENT_SQL = f"""
WITH d AS (SELECT customer_id, date, COALESCE(SUM(value) FILTER (WHERE metric = 'watch_minutes'), 0.0) AS m
           FROM ({media_plans.DAILY_ENGAGEMENT_SQL}) GROUP BY customer_id, date),
w AS (SELECT a.customer_id, a.date, SUM(b.m) FILTER (WHERE a.date - b.date < 7) AS minutes_7, SUM(b.m) FILTER (WHERE a.date - b.date < 30) AS minutes_30,
             SUM(b.m) FILTER (WHERE a.date - b.date < 90) AS minutes_90, COUNT(*) FILTER (WHERE a.date - b.date < 7) AS active_7,
             COUNT(*) FILTER (WHERE a.date - b.date < 30) AS active_30, COUNT(*) AS active_90, SUM(b.m) FILTER (WHERE a.date - b.date BETWEEN 30 AND 59) AS p
      FROM d a JOIN d b ON a.customer_id = b.customer_id AND b.date <= a.date AND a.date - b.date < 90 GROUP BY a.customer_id, a.date)
SELECT * EXCLUDE (p), CASE WHEN p > 0 THEN GREATEST(-1.0, LEAST(1.0, (minutes_30 - p) / p)) END AS velocity FROM w
"""

MATERIALIZED_FEATURES_SQL = f"""
WITH r AS (SELECT *, CASE WHEN date <= '2024-06-30' THEN 1 WHEN date <= '2024-09-30' THEN 2 ELSE 3 END AS run
           FROM ({ROLLING_ENGAGEMENT_SQL}) WHERE date > DATE '2024-06-30' - 90 AND date <= '2024-12-31')
SELECT customer_id, date, minutes_30, active_30, velocity, run, date < '2024-10-02' AS expired
FROM r QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY date DESC) = 1
"""

SOCIAL_CHURN_EXPOSURE_SQL = f"""
WITH m AS (SELECT customer_id, first_start + T::INT AS stop, E FROM ({survival_plans.SUBSCRIPTION_DURATIONS_SQL})),
f AS (SELECT source_node AS a, target_node AS b FROM follow_edges WHERE source_node <> target_node
      UNION SELECT target_node, source_node FROM follow_edges WHERE source_node <> target_node),
c AS (SELECT x.customer_id, COUNT(*) AS friends, COUNT(*) FILTER (WHERE y.E = 1 AND y.stop < x.stop) AS churned_before
      FROM f JOIN m x ON f.a = x.customer_id JOIN m y ON f.b = y.customer_id GROUP BY x.customer_id)
SELECT customer_id, COALESCE(friends, 0) AS friends, COALESCE(churned_before, 0) AS churned_before,
       COALESCE(churned_before / friends, 0.0) AS churned_share, COALESCE(churned_before, 0) >= 2 AS exposed
FROM m LEFT JOIN c USING (customer_id)
"""

MEMBER_EVENT_HISTORY_SQL = f"""
WITH e AS (
  SELECT 'subscriptions' AS source, subscription_id::VARCHAR AS event_id, customer_id, start_date::TIMESTAMP AS event_time, status AS event_type,
         plan_type AS object_id, amount_paid::DOUBLE AS value FROM ({media_plans.SUBSCRIPTIONS_SQL})
  UNION ALL SELECT 'interactions', event_id::VARCHAR, customer_id, event_timestamp, interaction_type, content_id, session_duration_min
            FROM (SELECT * FROM viewing_events QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at) = 1)
  UNION ALL SELECT 'playback', session_id::VARCHAR, customer_id, event_timestamp, 'session', device_type, buffering_duration_sec FROM playback_quality
  UNION ALL SELECT 'advertising', impression_id, customer_id, event_timestamp, ad_type, ad_id, ad_duration_sec FROM ad_impressions
  UNION ALL SELECT 'titles', transaction_id, customer_id, transaction_date::TIMESTAMP, transaction_type, content_title, amount_usd FROM ({media_plans.TITLE_PURCHASES_SQL}))
SELECT *, ROW_NUMBER() OVER w AS seq, date_diff('microsecond', LAG(event_time) OVER w, event_time) / 1e6 AS gap_sec
FROM e WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY event_time, source, event_id)
"""

LIVE_VIEWING_TOTALS_SQL = """
WITH e AS (SELECT * FROM viewing_events QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at) = 1)
SELECT customer_id, event_timestamp::DATE AS day, COUNT(*) AS n_events, COALESCE(SUM(session_duration_min), 0.0) AS minutes,
       COUNT(*) FILTER (WHERE interaction_type = 'binge') AS n_binge, MAX(received_at) AS last_received
FROM e WHERE event_timestamp IS NOT NULL GROUP BY ALL
"""

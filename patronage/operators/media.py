"""Streaming-service members: canonical tables and per-customer features.

Every feature here is one aggregate keyed by customer. Spark computes them
with a partial (map-side) aggregation before the shuffle, so a customer that
holds a large share of the rows still sends one partial row per input task.
Where the raw table repeats rows (redelivered events, duplicate log lines,
repeated edges) the repeats are removed by a shuffle on the row's own key
first, which spreads a hot customer's rows over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import parse_date, parse_day_number
from patronage.functions.text import collapse_spaces

# The engagement metrics of the daily log, in the order used by pivots and tensors.
ENGAGEMENT_METRICS = ["watch_minutes", "sessions", "logins", "downloads", "shares", "searches",
                      "ratings_given", "profile_switches"]

# The genres of the viewing catalogue.
GENRES = ["drama", "comedy", "documentary", "kids", "action", "horror", "romance", "sci_fi"]

# Status values that mark a subscription as churned.
CHURN_STATUSES = ["churned", "cancelled"]


def title_case_word(col: Column) -> Column:
    """First character upper case, the rest lower case."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 30)))


def nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


# ------------------------------------------------------------------ canonical tables

def subscriptions(raw: DataFrame, churn_statuses: list[str] = CHURN_STATUSES) -> DataFrame:
    """Member payment transactions as canonical subscriptions (rows with a member id).

    Dates are ``yyyyMMdd`` numbers; an expiry of 19700101, an unreadable one
    or one before the start becomes null. Churn is one boolean: a churn
    status or a cancelled payment.
    """
    start = parse_day_number(F.col("transaction_date"))
    end = parse_day_number(F.col("membership_expire_date"))
    end = F.when((F.col("membership_expire_date") != 19700101) & (end >= start), end)
    status = F.coalesce(F.lower(F.trim(F.col("status"))), F.lit("active"))
    plan = F.coalesce(title_case_word(F.trim(F.col("plan_type"))), F.lit("Standard"))
    churned = status.isin(churn_statuses) | F.coalesce(F.col("is_cancel") == 1, F.lit(False))
    return raw.where(F.col("msno").isNotNull()).select(
        F.col("txn_id").alias("subscription_id"),
        F.col("msno").alias("customer_id"),
        start.alias("start_date"),
        end.alias("end_date"),
        parse_day_number(F.col("registration_init_time")).alias("registration_date"),
        plan.alias("plan_type"),
        status.alias("status"),
        churned.alias("churned"),
        F.coalesce(F.col("acquisition_channel"), F.lit("Unknown")).alias("acquisition_channel"),
        F.col("actual_amount_paid").alias("amount_paid"))


def engagement_day(date_key: Column) -> Column:
    return parse_date(date_key, "yyyyMMdd", "yyyy-MM-dd")


def engagement_rejects(raw: DataFrame) -> DataFrame:
    """Rows the engagement ingest drops, with the reason."""
    reason = (F.when(F.col("customer_key").isNull(), F.lit("no customer"))
              .when(engagement_day(F.col("date_key")).isNull(), F.lit("bad date")))
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


def daily_engagement(raw: DataFrame) -> DataFrame:
    """One row per (customer, date, metric): summed value over the distinct raw rows.

    Exact copies are removed first (a shuffle on the whole row, so one busy
    customer is spread over all tasks); the sum is then a partial aggregate.
    """
    distinct = raw.where(F.col("customer_key").isNotNull()).dropDuplicates()
    rows = distinct.select(
        F.col("customer_key").alias("customer_id"),
        engagement_day(F.col("date_key")).alias("date"),
        F.lower(F.trim(F.col("engagement_metric"))).alias("metric"),
        nan_to_null(F.col("engagement_value")).alias("value")).where(F.col("date").isNotNull())
    return rows.groupBy("customer_id", "date", "metric").agg(
        F.sum("value").alias("value"), F.count("*").alias("n_rows"))


def title_purchases(raw: DataFrame) -> DataFrame:
    """Pay-per-title rows with a customer and an amount, canonical types and titles."""
    return raw.where(F.col("customer_id").isNotNull() & F.col("amount").isNotNull()).select(
        "transaction_id", "customer_id",
        parse_date(F.col("transaction_date"), "yyyy-MM-dd", "yyyy/MM/dd").alias("transaction_date"),
        F.col("amount").cast("double").alias("amount_usd"),
        collapse_spaces(F.col("content_title")).alias("content_title"),
        F.coalesce(F.col("transaction_type"), F.lit("PURCHASE")).alias("transaction_type"))


def distinct_events(viewing: DataFrame) -> DataFrame:
    """One row per event id; redeliveries differ only in arrival time."""
    return viewing.dropDuplicates(["event_id"])


# ------------------------------------------------------------------ per-customer features

def subscription_features(subs: DataFrame) -> DataFrame:
    latest = F.struct(F.col("start_date"), F.col("subscription_id"))
    return subs.groupBy("customer_id").agg(
        F.min("start_date").alias("first_start"),
        F.count("*").alias("n_subscriptions"),
        F.max_by("status", latest).alias("last_status"),
        F.max_by("churned", latest).alias("last_churned"))


def engagement_totals(daily: DataFrame) -> DataFrame:
    return daily.groupBy("customer_id").agg(
        F.max("date").alias("last_date"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("value_sum"),
        F.sum("n_rows").alias("n_events"),
        F.count_distinct("date").alias("active_days"))


def engagement_pivot(daily: DataFrame, metrics: list[str] = ENGAGEMENT_METRICS) -> DataFrame:
    """One zero-filled summed column per metric; the metric list is fixed, so no values pass."""
    known = daily.where(F.col("metric").isin(metrics))
    return known.groupBy("customer_id").agg(*[
        F.coalesce(F.sum(F.when(F.col("metric") == m, F.col("value"))), F.lit(0.0)).alias(m) for m in metrics])


def viewing_features(events: DataFrame) -> DataFrame:
    return events.groupBy("customer_id").agg(
        F.coalesce(F.sum("session_duration_min"), F.lit(0.0)).alias("total_session_min"),
        F.avg("session_duration_min").alias("mean_session_min"),
        F.count("*").alias("n_interactions"),
        F.count_if(F.col("interaction_type") == "binge").alias("n_binge"))


def genre_preferences(events: DataFrame, genres: list[str] = GENRES) -> DataFrame:
    """Event counts per genre and total minutes; shares divide counts by minutes."""
    counts = [F.count_if(F.col("genre") == g).alias(f"n_{g}") for g in genres]
    agg = events.groupBy("customer_id").agg(
        *counts, F.coalesce(F.sum("session_duration_min"), F.lit(0.0)).alias("total_watch_min"))
    shares = [F.when(F.col("total_watch_min") != 0, F.col(f"n_{g}") / F.col("total_watch_min")).alias(f"share_{g}")
              for g in genres]
    return agg.select("customer_id", *[f"n_{g}" for g in genres], "total_watch_min", *shares)


def advertising_features(ads: DataFrame) -> DataFrame:
    return ads.groupBy("customer_id").agg(
        F.count("*").alias("n_impressions"),
        F.count_if(F.col("ad_completed") == 1).alias("completed_ads"),
        F.sum(F.col("ad_duration_sec").cast("bigint")).alias("ad_exposure_sec"),
        F.try_divide(F.count_if(F.col("ad_completed") == 1), F.count("ad_completed")).alias("completion_rate"),
        F.avg("cpm_usd").alias("mean_cpm"))


def playback_features(playback: DataFrame) -> DataFrame:
    return playback.groupBy("customer_id").agg(
        F.sum("buffering_duration_sec").alias("total_buffering_sec"),
        F.avg("startup_time_sec").alias("mean_startup_sec"),
        F.sum(F.col("error_count").cast("bigint")).alias("total_errors"),
        F.avg("bitrate_kbps").alias("mean_bitrate_kbps"),
        F.avg("rebuffer_ratio").alias("mean_rebuffer_ratio"),
        F.count("*").alias("n_sessions"))


def title_key(title: Column) -> Column:
    """A title compared without case: upper then lower case approximates Unicode case folding (ß, ς)."""
    return F.lower(F.upper(collapse_spaces(title)))


def title_purchase_features(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer_id").agg(
        F.sum("amount_usd").alias("tvod_spend"),
        F.count_if(F.col("transaction_type") != "REFUND").alias("tvod_purchases"),
        F.count_distinct(title_key(F.col("content_title"))).alias("distinct_titles"))


def social_degree_features(edges: DataFrame) -> DataFrame:
    """Out-degree, weight and edge kinds per source node, over distinct non-loop edges.

    Distinct counts are planned by Spark as an aggregation on (node,
    target) first, so a hub's edges are spread before they are counted.
    """
    kept = edges.dropDuplicates().where(F.col("source_node") != F.col("target_node"))
    return kept.groupBy(F.col("source_node").alias("customer_id")).agg(
        F.count_distinct("target_node").alias("out_degree"),
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight_sum"),
        F.count_distinct("edge_type").alias("n_edge_types"))


def members(raw_transactions: DataFrame) -> DataFrame:
    """The customer list: distinct member ids."""
    return raw_transactions.where(F.col("msno").isNotNull()).select(F.col("msno").alias("customer_id")).distinct()


def fill_numeric_zero(df: DataFrame, keep: list[str]) -> DataFrame:
    """Null numeric columns become 0 (of their own type); others stay as they are."""
    from pyspark.sql.types import NumericType
    cols = []
    for f in df.schema.fields:
        if f.name in keep or not isinstance(f.dataType, NumericType):
            cols.append(F.col(f.name))
        else:
            cols.append(F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def join_features(customers: DataFrame, features: list[DataFrame], columns: list[str]) -> DataFrame:
    """Left-join per-customer aggregates onto the customer list.

    Every side is keyed by customer, so all of them hash-partition on that
    one key and the joins need no further shuffle; each side has one row per
    customer, so no key is hot after aggregation.
    """
    out = customers
    for f in features:
        out = out.join(f, "customer_id", "left")
    return fill_numeric_zero(out.select("customer_id", *columns), keep=["customer_id"])


def engagement_churn_label(customers: DataFrame, totals: DataFrame, as_of, inactive_days: int = 90,
                           missing_days: int = 9999) -> DataFrame:
    days = F.coalesce(F.datediff(F.lit(as_of), F.col("last_date")), F.lit(missing_days)).cast("bigint")
    return customers.join(totals.select("customer_id", "last_date"), "customer_id", "left").select(
        "customer_id", days.alias("days_inactive"), (days > inactive_days).cast("int").alias("label"))


def engagement_tensors(daily: DataFrame, labels: DataFrame, days: int = 90,
                       metrics: list[str] = ENGAGEMENT_METRICS) -> DataFrame:
    """Last ``days`` active days per customer as a flat vector, oldest first, zero-padded in front.

    Per (customer, date) the metrics become one vector; a window per
    customer ranks dates, which holds at most one row per calendar day, so
    its size is bounded by the span of the data, not by the customer's rows.
    """
    from pyspark.sql import Window
    per_day = daily.groupBy("customer_id", "date").agg(*[
        F.coalesce(F.sum(F.when(F.col("metric") == m, F.col("value"))), F.lit(0.0)).alias(m) for m in metrics])
    w = Window.partitionBy("customer_id").orderBy(F.col("date").desc())
    recent = (per_day.withColumn("rk", F.row_number().over(w)).where(F.col("rk") <= days)
              .join(labels.select("customer_id"), "customer_id", "left_semi"))
    grouped = recent.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("date"), F.array(*[F.col(m) for m in metrics]).alias("v"))))
        .alias("seq"))
    width = len(metrics)
    pad = F.array_repeat(F.lit(0.0), F.lit(days * width) - F.size(F.col("seq")) * width)
    flat = F.flatten(F.transform(F.col("seq"), lambda s: s["v"]))
    vectors = grouped.select("customer_id", F.concat(pad, flat).alias("tensor"))
    return (labels.select("customer_id", F.col("label").cast("int").alias("label"))
            .join(vectors, "customer_id").select("customer_id", "tensor", "label"))


# ------------------------------------------------------------------ point-in-time lookups

def asof_join(entities: DataFrame, features: DataFrame, key: str, entity_time: str, feature_time: str,
              ttl_days: int, value_columns: list[str], entity_id: str) -> DataFrame:
    """For each entity row, the newest feature row of its key at or before its time, within ``ttl_days``.

    Time is cut into buckets one time-to-live wide. An entity can only match
    features in its own bucket or the one before, so each entity is written
    twice and joined on (key, bucket): a busy key is split across its
    buckets, and the candidate rows per entity are bounded by the features
    one key has in two buckets. The newest candidate is kept with ``max_by``.
    """
    width = ttl_days * 86400
    e_sec = F.unix_timestamp(F.col(entity_time).cast("timestamp"))
    f_sec = F.unix_timestamp(F.col(feature_time).cast("timestamp"))
    e = entities.select(entity_id, key, entity_time,
                        F.explode(F.array(F.floor(e_sec / width), F.floor(e_sec / width) - 1)).alias("__eb"))
    f = features.select(F.col(key).alias("__k"), F.col(feature_time).alias("__ft"), *value_columns,
                        F.floor(f_sec / width).alias("__fb"))
    cond = ((F.col(key) == F.col("__k")) & (F.col("__eb") == F.col("__fb")) & (F.col("__ft") <= F.col(entity_time))
            & (F.col("__ft") >= F.col(entity_time) - F.expr(f"INTERVAL {ttl_days} DAYS")))
    pairs = e.join(f, cond, "inner").select(entity_id, "__ft", *value_columns)
    best = pairs.groupBy(entity_id).agg(
        F.max_by(F.struct(F.col("__ft"), *[F.col(c) for c in value_columns]), F.col("__ft")).alias("__best"))
    return (entities.join(best, entity_id, "left")
            .select(*entities.columns, F.col("__best.__ft").alias(feature_time),
                    *[F.col(f"__best.{c}").alias(c) for c in value_columns]))


def latest_in_range(rows: DataFrame, key: str, time: str, start: str, end: str, value_columns: list[str]) -> DataFrame:
    """Newest row per key with ``start <= time <= end``, the load of an online store."""
    kept = rows.where((F.col(time) >= F.lit(start).cast("date")) & (F.col(time) <= F.lit(end).cast("date")))
    best = F.max_by(F.struct(F.col(time), *[F.col(c) for c in value_columns]), F.col(time))
    return kept.groupBy(key).agg(best.alias("__b")).select(
        key, F.col(f"__b.{time}").alias(time), *[F.col(f"__b.{c}").alias(c) for c in value_columns])

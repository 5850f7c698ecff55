"""Customers over time: cohorts month by month, and purchase summaries as of past month ends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Activity and value of each first-purchase month in every month since, quiet months included.

    Transactions are summed per customer and month first, so later steps see at
    most one row per customer and month; from there on the table has one row per
    cohort. A month counts as active with a transaction above zero.
    """
    monthly = tx.groupBy("customer_id", F.trunc(F.to_date("transaction_dt"), "month").alias("month")).agg(
        F.sum("amount_usd").alias("value"), F.max((F.col("amount_usd") > 0).cast("int")).alias("active"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    seen = monthly.withColumn("cohort", first).groupBy("cohort", "month").agg(
        F.count("*").alias("customers"), F.sum("active").alias("active"), F.sum("value").alias("value"))
    cohorts = seen.groupBy("cohort").agg(
        F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).alias("customers"), F.max("month").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("active", "value")))).alias("months"))
    latest = cohorts.withColumn("last", F.max("last").over(Window.partitionBy()))
    filled = latest.select("cohort", "customers", "months", F.posexplode(F.sequence("cohort", "last", F.expr("INTERVAL 1 MONTH"))).alias("months_since", "month"))
    found = filled.withColumn("m", F.try_element_at("months", F.col("month")))
    value, active = F.coalesce("m.value", F.lit(0.0)), F.coalesce("m.active", F.lit(0))
    so_far = Window.partitionBy("cohort").orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0)
    return found.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since", "customers", active.alias("active"),
        (active / F.col("customers")).alias("retention"), value.alias("value"), (F.sum(value).over(so_far) / F.col("customers")).alias("value_to_date"))


def month_end_summaries(days: DataFrame, last: dt.date, ahead: int = 90) -> DataFrame:
    """Purchase summary of every customer at every month end since the first purchase, with the spend that followed.

    ``days`` has one row per customer and purchase day (``day``, ``value``), none after
    ``last``. ``next_value`` is the spend in the ``ahead`` days after the month end, null
    where these aren't over yet.

    Each purchase day is written to its own month end, where it enters the summary,
    and to the earlier ones that it follows closely. One aggregate then leaves a row
    per customer and month with news; running totals carry the summary through
    the quiet months. Nothing is joined.
    """
    final = last if (last + dt.timedelta(days=1)).day == 1 else last.replace(day=1) - dt.timedelta(days=1)
    ends = F.transform(F.sequence(F.lit(0), F.lit(ahead // 28 + 1)), lambda back: F.last_day(F.add_months("day", -back)))
    spread = days.select("customer_id", "day", "value", F.posexplode(ends).alias("back", "snapshot")).where(F.col("snapshot") <= F.lit(final))
    own, follows = F.col("back") == 0, (F.col("back") > 0) & (F.datediff("day", "snapshot") <= ahead)
    news = spread.where(own | follows).groupBy("customer_id", "snapshot").agg(
        F.count_if(own).alias("n"), F.sum(F.when(own, F.col("value"))).alias("value"), F.min(F.when(own, F.col("day"))).alias("first"),
        F.max(F.when(own, F.col("day"))).alias("last"), F.min_by(F.when(own, F.col("value")), F.when(own, F.col("day"))).alias("first_value"),
        F.sum(F.when(follows, F.col("value"))).alias("next_value"))
    order = Window.partitionBy("customer_id").orderBy("snapshot")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    totals = news.select(
        "customer_id", "snapshot", "next_value", F.lead("snapshot").over(order).alias("until"), F.sum("n").over(so_far).alias("n"), F.sum("value").over(so_far).alias("value"),
        F.min("first").over(so_far).alias("first"), F.max("last").over(so_far).alias("last"), F.first("first_value", True).over(so_far).alias("first_value"))
    month = lambda c: F.trunc(c, "month")
    quiet_to = F.coalesce(F.add_months(month("until"), -1), month(F.lit(final)))
    every = totals.where(F.col("n") > 0).select("*", F.posexplode(F.sequence(month("snapshot"), quiet_to, F.expr("INTERVAL 1 MONTH"))).alias("quiet", "month"))
    snapshot, frequency = F.last_day("month"), F.col("n") - 1
    followed = F.when(F.col("quiet") == 0, F.col("next_value"))
    return every.select(
        snapshot.alias("snapshot"), "customer_id", frequency.alias("frequency"), F.datediff("last", "first").cast("bigint").alias("recency"),
        F.datediff(snapshot, "first").cast("bigint").alias("T"),
        F.when(frequency > 0, (F.col("value") - F.col("first_value")) / frequency).otherwise(0.0).alias("monetary_value"),
        F.when(F.date_add(snapshot, ahead) <= F.lit(last), F.coalesce(followed, F.lit(0.0))).alias("next_value"))

"""Members over time: rolling engagement, churned friends, and one ordered history of all their events.

Windows here hold at most one row per member and calendar day, however busy a
member is: rows are aggregated by day first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.dates import seconds_between


def rolling_engagement(daily: DataFrame, days: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Watch minutes and active days of the windows that end on each active day, and the watch-time velocity.

    Velocity is the change of the last 30 days against the 30 before, within -1 and 1;
    it is null when nothing was watched before.
    """
    watched = F.sum(F.when(F.col("metric") == "watch_minutes", F.col("value")))
    per_day = daily.groupBy("customer_id", "date").agg(F.coalesce(watched, F.lit(0.0)).alias("minutes"))
    by_day = Window.partitionBy("customer_id").orderBy(F.unix_date("date"))
    window = {n: by_day.rangeBetween(1 - n, 0) for n in days}
    rows = per_day.select(
        "customer_id", "date", *[F.sum("minutes").over(w).alias(f"minutes_{n}") for n, w in window.items()],
        *[F.count("*").over(w).alias(f"active_{n}") for n, w in window.items()],
        F.sum("minutes").over(by_day.rangeBetween(-29, 0)).alias("late"), F.sum("minutes").over(by_day.rangeBetween(-59, -30)).alias("earlier"))
    change = (F.col("late") - F.col("earlier")) / F.col("earlier")
    velocity = F.when(F.col("earlier") > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), change)))
    return rows.withColumn("velocity", velocity).drop("earlier", "late")


def churn_exposure(durations: DataFrame, edges: DataFrame, exposed_from: int = 2) -> DataFrame:
    """How many friends of each member had left before the member's own end.

    An edge in either direction makes a friendship, repeated or not. Pairs are made
    distinct before both directions are joined, so a hub's edges are spread over all
    tasks and then only counted.
    """
    members = durations.select("customer_id", F.date_add("first_start", F.col("T").cast("int")).alias("end"), "E")
    a, b = F.col("source_node"), F.col("target_node")
    pairs = edges.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("customer_id"), F.col("b").alias("friend")),
                                          F.struct(F.col("b").alias("customer_id"), F.col("a").alias("friend")))).alias("p")).select("p.*")
    friends = members.select(F.col("customer_id").alias("friend"), F.when(F.col("E") == 1, F.col("end")).alias("left_on"))
    left = F.count_if(F.col("left_on") < F.col("end"))
    counted = both.join(friends, "friend").join(members, "customer_id").groupBy("customer_id").agg(F.count("*").alias("friends"), left.alias("churned_before"))
    n, before = F.coalesce("friends", F.lit(0)), F.coalesce("churned_before", F.lit(0))
    return members.select("customer_id").join(counted, "customer_id", "left").select(
        "customer_id", n.alias("friends"), before.alias("churned_before"), F.when(n > 0, before / n).otherwise(0.0).alias("churned_share"), (before >= exposed_from).alias("exposed"))


def ordered_history(events: DataFrame) -> DataFrame:
    """Number every customer's events in order of time (``seq``), with the seconds since the one before (``gap_sec``).

    Ties go by source and event id. Events are numbered within a day; what came on
    earlier days is added from a table with one row per customer and day, so the
    events of a very busy customer are never sorted in one task.
    """
    dated = events.withColumn("day", F.to_date("event_time"))
    in_day = Window.partitionBy("customer_id", "day").orderBy("event_time", "source", "event_id")
    numbered = dated.withColumns({"place": F.row_number().over(in_day), "previous": F.lag("event_time").over(in_day)})
    days = Window.partitionBy("customer_id").orderBy("day")
    per_day = dated.groupBy("customer_id", "day").agg(F.count("*").alias("n"), F.max("event_time").alias("latest"))
    earlier = per_day.select("customer_id", "day", (F.sum("n").over(days) - F.col("n")).alias("before"), F.lag("latest").over(days).alias("before_that"))
    previous: Column = F.coalesce("previous", "before_that")
    return numbered.join(earlier, ["customer_id", "day"]).select(
        *events.columns, (F.col("before") + F.col("place")).alias("seq"), seconds_between(previous, F.col("event_time")).alias("gap_sec"))

"""Daily viewing totals kept up to date by a stream whose events come late and more than once.

Every batch adds its events to a table partitioned by the week in which they
happened, then works out the totals of those weeks anew. A repeated delivery has
the same event time, so it meets the first one in its week, however late it is.
A batch that runs again after a stop adds rows that are there already, which
changes no total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.sources.tables import TABLE_SCHEMAS

WEEK = "event_week"
KEPT = ["event_id", "customer_id", "event_timestamp", "received_at", "interaction_type", "session_duration_min"]


def daily_totals(events: DataFrame) -> DataFrame:
    """Events, minutes and binges per customer and day; each event counts once, by its first arrival."""
    firsts = events.groupBy("event_id").agg(F.min_by(F.struct(*[c for c in events.columns if c != "event_id"]), "received_at").alias("e")).select("e.*")
    return firsts.groupBy("customer_id", F.to_date("event_timestamp").alias("day")).agg(
        F.count("*").alias("n_events"), F.coalesce(F.sum("session_duration_min"), F.lit(0.0)).alias("minutes"),
        F.count_if(F.col("interaction_type") == "binge").alias("n_binge"), F.max("received_at").alias("last_received"))


def update_totals(batch: DataFrame, folder: str) -> None:
    """Add a batch of events and renew the totals of the weeks that it touches."""
    spark = batch.sparkSession
    week = F.trunc(F.to_date("event_timestamp"), "week")
    rows = batch.select(*KEPT, week.alias(WEEK)).where(F.col(WEEK).isNotNull()).persist()
    weeks = [r[0] for r in rows.select(WEEK).distinct().collect()]
    if weeks:
        rows.repartition(WEEK, F.pmod(F.xxhash64("event_id"), F.lit(4))).write.mode("append").partitionBy(WEEK).parquet(f"{folder}/events")
        touched = spark.read.parquet(f"{folder}/events").where(F.col(WEEK).isin(weeks)).select(*KEPT)
        totals = daily_totals(touched).withColumn(WEEK, F.trunc("day", "week"))
        (totals.repartition(WEEK).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(WEEK).parquet(f"{folder}/totals"))
    rows.unpersist()


def run_totals(spark: SparkSession, source_dir: str, folder: str, file_glob: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the event files now in ``source_dir`` that an earlier run hasn't read; returns the stored totals."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["viewing_events"])
    options = {"pathGlobFilter": file_glob, "maxFilesPerTrigger": files_per_trigger}
    stream = reader.options(**{k: v for k, v in options.items() if v}).parquet(source_dir)
    query = (stream.writeStream.foreachBatch(lambda batch, _: update_totals(batch, folder)).option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/totals").drop(WEEK)

"""Viewing events as a stream: drop redeliveries and append each event once.

The source delivers events in arrival order; a redelivery repeats an event
id with a later ``received_at``, up to ``late_days`` late. Each micro-batch:

1. keeps, per event id, its earliest arrival in the batch (``min_by``, one
   JVM-side aggregate keyed by event id, so no key is hot);
2. drops event ids already in the sink among rows that arrived in the last
   ``late_days`` days before the batch. The sink is partitioned by arrival
   month, so only the last one or two months are read, and only their
   ids and arrival times: this is the dedupe state, kept in the table
   itself and bounded by the lateness window;
3. appends the rest.

The stream's offsets live in the checkpoint folder. A restart replays at
most the batch that was running; its rows already in the sink are dropped by
step 2, so a restart neither loses nor repeats events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.sources.tables import TABLE_SCHEMAS, path_exists

MONTH_COLUMN = "received_month"


def first_arrivals(batch: DataFrame, key: str = "event_id", arrival: str = "received_at") -> DataFrame:
    """Per key, the row of its earliest arrival."""
    cols = [c for c in batch.columns if c != key]
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(arrival))
    return batch.groupBy(key).agg(best.alias("__r")).select(key, *[F.col(f"__r.{c}").alias(c) for c in cols])


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()


#: Tasks that share the writing of a month.
WRITERS_PER_MONTH = 8


def dedupe_batch(spark: SparkSession, batch: DataFrame, sink: str, columns: list[str], late_days: int,
                 key: str = "event_id", arrival: str = "received_at") -> DataFrame:
    """Rows of one micro-batch that are first arrivals and not yet in the sink."""
    firsts = first_arrivals(batch.select(*columns), key, arrival).persist()
    bounds = firsts.agg(F.min(arrival).alias("lo")).collect()[0]
    out = firsts
    if bounds["lo"] is not None and path_exists(spark, sink):
        since = (bounds["lo"] - dt.timedelta(days=late_days)).date().replace(day=1)
        seen = (spark.read.parquet(sink).where(F.col(MONTH_COLUMN) >= F.lit(since))
                .where(F.col(arrival) >= F.lit(bounds["lo"] - dt.timedelta(days=late_days)))
                .select(key))
        out = firsts.join(seen, key, "left_anti")
    return out


def dedupe_viewing_stream(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                          late_days: int = 10, files_per_trigger: int | None = None, file_glob: str | None = None) -> None:
    """Run the dedupe stream over the files now in ``source_dir`` and stop.

    ``source_dir`` holds Parquet files of viewing events (``file_glob``
    picks them by name when the folder holds other files); the sink is a
    Parquet table partitioned by arrival month.
    """
    schema = TABLE_SCHEMAS["viewing_events"]
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = dedupe_batch(spark, batch, sink, columns, late_days)
        month = F.trunc(F.col("received_at"), "month")
        (rows.withColumn(MONTH_COLUMN, month).repartition(MONTH_COLUMN, F.pmod(F.xxhash64("event_id"), F.lit(WRITERS_PER_MONTH)))
         .write.mode("append").partitionBy(MONTH_COLUMN).parquet(sink))

    query = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_events(spark: SparkSession, sink: str) -> DataFrame:
    schema = TABLE_SCHEMAS["viewing_events"]
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    return spark.read.parquet(sink).select(*columns)

"""A stored table with the newest row of every key, refreshed run by run.

The folder holds one complete version of the table per run and a table of the
finished runs. A run counts once it is in that table, so a stopped one leaves the
served version as it was and is simply repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from patronage.sources.sinks import write_table
from patronage.sources.tables import path_exists

RUNS = "run int, until date, version string, n_read bigint, n_added bigint, n_replaced bigint"


def last_run(spark: SparkSession, store: str) -> Row | None:
    """The latest finished run of a store, with the end of what it has loaded; none for a new store."""
    if not path_exists(spark, f"{store}/runs"):
        return None
    return spark.read.schema(RUNS).parquet(f"{store}/runs").orderBy(F.col("run").desc()).first()


def merge_newest(rows: DataFrame, store: str, key: str, time: str, until: dt.date) -> None:
    """Put the newest of ``rows`` per ``key`` in the place of the key's stored row; other keys keep theirs.

    ``until`` is the last day that ``rows`` covers. A run whose days are already loaded changes nothing.
    """
    spark = rows.sparkSession
    before = last_run(spark, store)
    if before and until <= before.until:
        return
    run = before.run + 1 if before else 1
    version = f"{store}/version-{run:06d}"
    newest = rows.groupBy(key).agg(F.max_by(F.struct(*rows.columns), time).alias("row"), F.count("*").alias("n"))
    news = spark.read.parquet(write_table(newest.select("row.*", F.lit(run).alias("run"), "n"), f"{version}/news"))
    table, replaced = news.drop("n"), 0
    if before:
        stored = spark.read.parquet(before.version)
        table = stored.join(news.select(key), key, "left_anti").unionByName(table)
        replaced = stored.join(news.select(key), key, "left_semi").count()
    write_table(table, f"{version}/table")
    n_read, n = news.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    spark.createDataFrame([(run, until, f"{version}/table", n_read, n - replaced, replaced)], RUNS).coalesce(1).write.mode("append").parquet(f"{store}/runs")


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored table as the latest finished run left it."""
    return spark.read.parquet(last_run(spark, store).version)

"""Writing result tables, CSV exports and JSON reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.session import run_folder


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a table; overwrite replaces data and schema."""
    writer = df.write.format(fmt).mode(mode)
    if mode == "overwrite":
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def stored(df: DataFrame, job: str) -> DataFrame:
    """The same rows, worked out once, written under the work folder and read back.

    For rows that are read many times, as by an iterative fit. Each pass then has a task per
    stretch of stored data, not one per shuffle partition, and its tasks no longer
    report the counters of all steps that led to the rows.
    """
    spark = df.sparkSession
    return spark.read.parquet(write_table(df, run_folder(spark, job) + "/rows"))


#: Keeps every string as it is: quotes are doubled, backslashes are plain, white space and line breaks stay.
EXACT_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

#: What a quoted empty string is read as, before it becomes empty again; an empty one would be taken for a null.
EMPTY = "\x01empty\x01"


def export_csv(df: DataFrame, path: str) -> str:
    """Export a result as CSV files with a header line."""
    df.write.mode("overwrite").options(**EXACT_CSV).csv(path)
    return path


def read_exported_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read what ``export_csv`` wrote; nulls and empty strings stay apart."""
    rows = spark.read.schema(schema).options(**EXACT_CSV, emptyValue=EMPTY, multiLine=True, enforceSchema=False, mode="FAILFAST").csv(path)
    return rows.withColumns({name: F.when(F.col(name) == EMPTY, "").otherwise(F.col(name)) for name, kind in rows.dtypes if kind == "string"})


def write_json_report(df: DataFrame, path: str) -> str:
    """Write rows as JSON objects that name every column, null ones included."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


def read_json_report(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)

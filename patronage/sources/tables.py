"""Declared schemas of the raw input tables and the readers that apply them.

Reading with a declared schema (instead of inferring one) keeps the job's
types fixed whatever the files hold, lets the Parquet reader prune columns and
push filters, and fails early when a file lacks a column the contract names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Raw table schemas in Spark DDL, one per input table.
TABLE_SCHEMAS: dict[str, str] = {
    "retail_lines": (
        "invoice STRING, stock_code STRING, description STRING, quantity BIGINT, "
        "price DOUBLE, invoice_date STRING, customer_id STRING, country STRING, "
        "return_flag INT, acquisition_channel STRING, customer_feedback STRING"),
    "member_transactions": (
        "txn_id BIGINT, msno STRING, plan_type STRING, payment_method_id INT, "
        "payment_plan_days INT, plan_list_price DOUBLE, actual_amount_paid DOUBLE, "
        "is_auto_renew INT, is_cancel INT, status STRING, registration_init_time BIGINT, "
        "transaction_date BIGINT, membership_expire_date BIGINT, acquisition_channel STRING"),
    "daily_engagement": (
        "customer_key STRING, date_key STRING, engagement_metric STRING, engagement_value DOUBLE"),
    "viewing_events": (
        "event_id BIGINT, customer_id STRING, event_timestamp TIMESTAMP_NTZ, "
        "received_at TIMESTAMP_NTZ, interaction_type STRING, content_id STRING, genre STRING, "
        "session_duration_min DOUBLE, device_type STRING"),
    "ad_impressions": (
        "impression_id STRING, customer_id STRING, event_timestamp TIMESTAMP_NTZ, ad_id STRING, "
        "ad_type STRING, ad_completed INT, ad_duration_sec INT, cpm_usd DOUBLE"),
    "playback_quality": (
        "session_id BIGINT, customer_id STRING, event_timestamp TIMESTAMP_NTZ, device_type STRING, "
        "buffering_duration_sec DOUBLE, startup_time_sec DOUBLE, bitrate_kbps INT, "
        "error_count INT, rebuffer_ratio DOUBLE"),
    "title_purchases": (
        "transaction_id STRING, customer_id STRING, transaction_date STRING, amount DOUBLE, "
        "content_title STRING, transaction_type STRING"),
    "product_reviews": (
        "review_id STRING, product_id STRING, customer_id STRING, review_title STRING, "
        "review_text STRING, rating BIGINT, review_date DATE, verified_purchase BOOLEAN, "
        "helpful_votes BIGINT"),
    "account_surveys": (
        "interaction_id STRING, account_id STRING, account_name STRING, tier STRING, "
        "respondent_role STRING, survey_date STRING, nps_score DOUBLE, csat_score DOUBLE, "
        "contract_value DOUBLE, channel STRING, language_code STRING, improvement_comments STRING"),
    "follow_edges": "source_node STRING, target_node STRING, weight DOUBLE, edge_type STRING",
    "text_examples": (
        "example_id BIGINT, text STRING, lang STRING, sentiment STRING, emotion STRING"),
    "lexicon": "term STRING, kind STRING, scope STRING, lang STRING",
}


class ContractError(ValueError):
    """Raised when an input lacks mandatory columns or rows."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema; fail when the files lack one of its columns."""
    path = table_path(data_dir, name)
    if name not in TABLE_SCHEMAS:
        return spark.read.parquet(path)
    return scan_parquet(spark, path, TABLE_SCHEMAS[name])


def scan_parquet(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """Read Parquet files with a declared schema, which alone would turn missing columns into nulls."""
    found = spark.read.parquet(path)
    if schema is None:
        return found
    declared = spark.read.schema(schema).parquet(path)
    missing = sorted(set(declared.columns) - set(found.columns))
    if missing:
        raise ContractError(f"{path} lacks mandatory columns: {missing}")
    return declared


def scan_csv(spark: SparkSession, path: str, schema: str | StructType | None = None,
             lenient: bool = True, header: bool = True) -> DataFrame:
    """Delimited read. Lenient mode turns unparseable fields into nulls."""
    reader = spark.read.option("header", header).option("mode", "PERMISSIVE" if lenient else "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet", version: int | None = None) -> DataFrame:
    """Read a stored table; ``version`` is passed through for formats that keep versions."""
    reader = spark.read.format(fmt)
    if version is not None:
        reader = reader.option("versionAsOf", version)
    return reader.load(path)

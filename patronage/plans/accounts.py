"""Account-survey jobs: NPS, account health, portfolio views and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import accounts as acc
from patronage.operators import trends
from patronage.operators.quality import require_input
from patronage.session import run_folder
from patronage.sources import export_csv, read_json_report, read_table, write_json_report, write_table
from patronage.sources.sinks import read_exported_csv


def surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned survey responses, one row per interaction id."""
    return acc.clean_surveys(read_table(spark, data_dir, "account_surveys"))


def survey_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and clean the raw responses and write the cleaned table."""
    raw = require_input(read_table(spark, data_dir, "account_surveys"),
                        ["interaction_id", "account_id", "nps_score"])
    path = write_table(acc.clean_surveys(raw), run_folder(spark, "survey_ingest") + "/feedback")
    return spark.read.parquet(path)


def nps_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.nps_summary(surveys(spark, data_dir))


def account_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account table, exported as CSV, with the portfolio summary kept as a JSON report."""
    fb = surveys(spark, data_dir)
    accounts = acc.account_health(fb)
    folder = run_folder(spark, "account_health")
    written = spark.read.parquet(write_table(accounts, folder + "/accounts"))
    export_csv(written, folder + "/accounts_csv")
    report = write_json_report(acc.portfolio_health(fb, written), folder + "/portfolio_report")
    read_json_report(spark, report, "health bigint, nps double, csat double, at_risk bigint, "
                                    "needs_attention bigint, healthy bigint").collect()
    return written


def account_health_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account table as CSV and portfolio summary as a JSON report, both read back from their files.

    One row per account (``output`` is ``accounts``) and one for the portfolio.
    """
    fb = surveys(spark, data_dir)
    folder = run_folder(spark, "account_health_export")
    accounts = acc.account_health(fb)
    table = export_csv(accounts, folder + "/accounts_csv")
    report = write_json_report(acc.portfolio_health(fb, accounts), folder + "/portfolio_report")
    summary = "health bigint, nps double, csat double, at_risk bigint, needs_attention bigint, healthy bigint"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in accounts.schema)
    rows = read_exported_csv(spark, table, columns).withColumn("output", F.lit("accounts")).unionByName(
        read_json_report(spark, report, summary).withColumn("output", F.lit("portfolio")), allowMissingColumns=True)
    return rows.select("output", *accounts.columns, "nps", "csat", "at_risk", "needs_attention", "healthy")


def account_health_dashboard(spark: SparkSession, data_dir: str, start: str = "2024-01-01",
                             end: str = "2024-06-30", tiers: tuple[str, ...] = ("Enterprise", "Strategic")) -> DataFrame:
    """Account health over a date range and a set of tiers, as a dashboard filter asks."""
    fb = surveys(spark, data_dir).where(
        (F.col("survey_date") >= F.lit(start).cast("date")) & (F.col("survey_date") <= F.lit(end).cast("date"))
        & F.col("tier").isin(list(tiers)))
    return acc.account_health(fb)


def portfolio_health(spark: SparkSession, data_dir: str) -> DataFrame:
    fb = surveys(spark, data_dir)
    return acc.portfolio_health(fb, acc.account_health(fb))


def segment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.segment_scores(surveys(spark, data_dir), "tier")


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.revenue_at_risk(surveys(spark, data_dir))


def period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.period_metrics(surveys(spark, data_dir), "month")


def period_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.period_deltas(period_metrics(spark, data_dir))


def trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.trend_changes(period_metrics(spark, data_dir), "mean_nps", 1.0)


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.moving_average(period_metrics(spark, data_dir), "mean_nps", 3)


def account_health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.account_health_trend(surveys(spark, data_dir), "month")


def period_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.period_volatility(surveys(spark, data_dir), "month")


def period_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.period_overview(period_volatility(spark, data_dir), "mean_nps")


def category_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.category_share_trend(surveys(spark, data_dir), "month")


def rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rolling_correlation(period_metrics(spark, data_dir), "mean_nps", "mean_csat", 5)


def top_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest five dated responses per account."""
    fb = surveys(spark, data_dir).where(F.col("survey_date").isNotNull())
    top = acc.top_per_group(fb, "account_id", [F.col("survey_date").desc(), F.col("interaction_id").desc()], 5)
    return top.select("account_id", "rank", "interaction_id", "survey_date", "nps_score")


def account_action_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.account_action_queue(acc.account_health(surveys(spark, data_dir)), 5)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.correlation_matrix(surveys(spark, data_dir), ["nps_score", "csat_score", "contract_value"])


def search_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detractor responses of 2023 that mention support."""
    hits = acc.search_feedback(surveys(spark, data_dir), start="2023-01-01", end="2023-12-31",
                               band="Detractor", pattern="support")
    return hits.select("interaction_id", "account_id", "survey_date", "nps_score", "comments")


# SQL (DuckDB dialect) stating what the survey queries return, over the raw
# table registered as a view named account_surveys. The test suite compares
# the Spark jobs with these.
CLEAN_SURVEYS_SQL = """
WITH typed AS (
  SELECT interaction_id, account_id, account_name,
    CASE lower(trim(tier)) WHEN 'enterprise' THEN 'Enterprise' WHEN 'mid-market' THEN 'Mid-Market'
      WHEN 'smb' THEN 'SMB' WHEN 'strategic' THEN 'Strategic' ELSE 'Unknown' END AS tier,
    CAST(COALESCE(TRY_STRPTIME(trim(survey_date), '%Y-%m-%d'),
                  TRY_STRPTIME(trim(survey_date), '%Y-%m-%dT%H:%M:%S')) AS DATE) AS survey_date,
    CASE WHEN nps_score BETWEEN 0 AND 10 THEN nps_score END AS nps_score,
    CASE WHEN csat_score BETWEEN 1 AND 5 THEN csat_score END AS csat_score,
    COALESCE(contract_value, 0.0) AS contract_value,
    respondent_role, channel, language_code, COALESCE(improvement_comments, '') AS comments
  FROM account_surveys)
SELECT * FROM typed
QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY survey_date NULLS LAST,
  interaction_id NULLS LAST, account_id NULLS LAST, account_name NULLS LAST, tier NULLS LAST,
  survey_date NULLS LAST, nps_score NULLS LAST, csat_score NULLS LAST, contract_value NULLS LAST,
  respondent_role NULLS LAST, channel NULLS LAST, language_code NULLS LAST, comments NULLS LAST) = 1
"""

NPS_SUMMARY_SQL = f"""
WITH fb AS ({CLEAN_SURVEYS_SQL})
SELECT count(nps_score) AS responses, count(*) FILTER (WHERE nps_score >= 9) AS promoters,
  count(*) FILTER (WHERE nps_score >= 7 AND nps_score < 9) AS passives,
  count(*) FILTER (WHERE nps_score < 7) AS detractors, count(*) FILTER (WHERE nps_score IS NULL) AS unknown,
  100.0 * (count(*) FILTER (WHERE nps_score >= 9) - count(*) FILTER (WHERE nps_score < 7)) / count(nps_score) AS nps
FROM fb
"""

ACCOUNT_HEALTH_SQL = f"""
WITH fb AS ({CLEAN_SURVEYS_SQL}),
latest AS (SELECT account_id, max(survey_date) AS latest FROM fb GROUP BY account_id),
per AS (
  SELECT fb.account_id, count(*) AS responses, avg(nps_score) AS mean_nps, avg(csat_score) AS mean_csat,
    avg(nps_score) FILTER (WHERE survey_date > latest.latest - INTERVAL 30 DAY) AS recent_nps,
    max(latest.latest) AS latest
  FROM fb JOIN latest USING (account_id) GROUP BY fb.account_id),
h AS (
  SELECT *, CAST(floor(
    (COALESCE(CASE WHEN mean_nps > 0 THEN mean_nps * 10 END, 0)
     + COALESCE(CASE WHEN mean_csat > 0 THEN (mean_csat - 1) / 4 * 100 END, 0))
    / NULLIF((mean_nps > 0)::INT + (mean_csat > 0)::INT, 0)) AS BIGINT) AS health
  FROM per)
SELECT account_id, responses, mean_nps, mean_csat, health,
  CASE WHEN health < 60 THEN 'At Risk' WHEN health < 75 THEN 'Needs Attention' ELSE 'Healthy' END AS status,
  CASE WHEN health < 60 THEN 'High' WHEN health < 75 THEN 'Medium' ELSE 'Low' END AS priority,
  CASE WHEN latest IS NULL THEN 'flat' WHEN recent_nps > mean_nps THEN 'up' ELSE 'down' END AS trend
FROM h
"""

SEGMENT_SCORES_SQL = f"""
WITH fb AS ({CLEAN_SURVEYS_SQL})
SELECT tier, avg(nps_score) AS mean_nps, count(*) AS responses, count(DISTINCT account_id) AS accounts
FROM fb GROUP BY tier
"""

PERIOD_METRICS_SQL = f"""
WITH fb AS ({CLEAN_SURVEYS_SQL}),
p AS (
  SELECT CAST(date_trunc('month', survey_date) AS DATE) AS period, count(*) AS responses,
    100.0 * (count(*) FILTER (WHERE nps_score >= 9) - count(*) FILTER (WHERE nps_score < 7))
      / NULLIF(count(nps_score), 0) AS nps_index,
    avg(nps_score) AS mean_nps, avg(csat_score) AS mean_csat
  FROM fb WHERE survey_date IS NOT NULL GROUP BY 1)
SELECT *, (COALESCE(mean_nps * 10, 0) + COALESCE((mean_csat - 1) / 4 * 100, 0))
  / NULLIF((mean_nps IS NOT NULL)::INT + (mean_csat IS NOT NULL)::INT, 0) AS health
FROM p
"""

MOVING_AVERAGE_SQL = f"""
WITH p AS ({PERIOD_METRICS_SQL})
SELECT period, mean_nps,
  CASE WHEN count(mean_nps) OVER w = 3 THEN avg(mean_nps) OVER w END AS ma_nps
FROM p WINDOW w AS (ORDER BY period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

TOP_PER_GROUP_SQL = f"""
WITH fb AS ({CLEAN_SURVEYS_SQL})
SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY survey_date DESC,
  interaction_id DESC) AS INTEGER) AS rank, interaction_id, survey_date, nps_score
FROM fb WHERE survey_date IS NOT NULL
QUALIFY rank <= 5
"""

SEARCH_FEEDBACK_SQL = f"""
WITH fb AS ({CLEAN_SURVEYS_SQL})
SELECT interaction_id, account_id, survey_date, nps_score, comments FROM fb
WHERE survey_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND nps_score <= 6
  AND (comments ILIKE '%support%' OR account_name ILIKE '%support%')
"""


# ------------------------------------------------------------------ translations

def translated_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey comments in English: the newest usable translation of each foreign one, else the original.

    A translation belongs to a text, not only to a form, because a form can be
    sent again with other words. Failed translations and those of texts that
    were English already are not used.
    """
    text = F.trim("text_en")
    usable = (F.length(text) >= 3) & (text != "ERROR") & (F.lower("source_lang") != "en")
    newest = (read_table(spark, data_dir, "translations").where(usable)
              .groupBy(F.col("source_id").alias("interaction_id"), F.trim("source_text").alias("comments"))
              .agg(F.max_by("text_en", F.struct("translated_at", "translation_id")).alias("text_en")))
    comments = surveys(spark, data_dir).select("interaction_id", "account_id", F.trim("comments").alias("comments"))
    return comments.join(newest, ["interaction_id", "comments"], "left").select(
        "interaction_id", "account_id", F.coalesce("text_en", "comments").alias("comments_en"),
        F.col("comments").alias("original"), F.col("text_en").isNotNull().alias("translated"))

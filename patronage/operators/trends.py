"""Time buckets and window functions over survey responses.

Grains are calendar months (or weeks from Monday). Empty periods are not
filled, so "previous" means the previous observed period. Windows without a
partition key run only over per-period aggregates, whose size is the number
of periods, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.accounts import health_status, health_terms, nps_band, nps_value

BANDS = ["Promoter", "Passive", "Detractor", "Unknown"]


def _period(fb: DataFrame, grain: str) -> DataFrame:
    return fb.where(F.col("survey_date").isNotNull()).withColumn(
        "period", F.date_trunc(grain, F.col("survey_date")).cast("date"))


def period_metrics(fb: DataFrame, grain: str = "month") -> DataFrame:
    return (_period(fb, grain).groupBy("period")
            .agg(F.count("*").alias("responses"), nps_value(F.col("nps_score")).alias("nps_index"),
                 F.avg("nps_score").alias("mean_nps"), F.avg("csat_score").alias("mean_csat"))
            .withColumn("health", health_terms(F.col("mean_nps"), F.col("mean_csat"), positive_only=False)))


def period_deltas(periods: DataFrame) -> DataFrame:
    """Latest observed period against the one before it.

    A delta is null when the earlier value is 0 or missing.
    """
    w = Window.orderBy("period")
    ranked = (periods.withColumn("__prev_period", F.lag("period").over(w))
              .withColumn("__pn", F.lag("nps_index").over(w))
              .withColumn("__pc", F.lag("mean_csat").over(w))
              .withColumn("__ph", F.lag("health").over(w))
              .withColumn("__pr", F.lag("responses").over(w))
              .orderBy(F.col("period").desc()).limit(1))

    def delta(cur, prev):
        return F.when(F.col(prev).isNotNull() & (F.col(prev) != 0), F.col(cur) - F.col(prev))

    return ranked.select(
        F.col("period").alias("latest"), F.col("__prev_period").alias("previous"),
        delta("nps_index", "__pn").cast("double").alias("delta_nps"),
        delta("mean_csat", "__pc").cast("double").alias("delta_csat"),
        delta("health", "__ph").cast("double").alias("delta_health"),
        delta("responses", "__pr").cast("bigint").alias("delta_responses"),
        F.when(F.col("__pr").isNotNull() & (F.col("__pr") != 0),
               F.lit(100.0) * (F.col("responses") - F.col("__pr")) / F.col("__pr")).alias("volume_pct"))


def trend_changes(periods: DataFrame, metric: str = "mean_nps", threshold: float = 1.0) -> DataFrame:
    w = Window.orderBy("period")
    prev = F.lag(metric).over(w)
    d = periods.select("period", F.col(metric).alias("__cur"), prev.alias("__prev"))
    change = F.col("__cur") - F.col("__prev")
    return (d.where(F.col("__prev").isNotNull() & F.col("__cur").isNotNull())
            .select("period", change.alias("change"),
                    F.when(F.col("__prev") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * change / F.col("__prev")).alias("pct"))
            .where(F.abs(F.col("change")) >= threshold)
            .withColumn("direction", F.when(F.col("change") > 0, "up").otherwise("down")))


def moving_average(periods: DataFrame, column: str = "mean_nps", n: int = 3) -> DataFrame:
    """Trailing mean over this and the previous n - 1 observed periods; null until n exist."""
    w = Window.orderBy("period").rowsBetween(1 - n, 0)
    return periods.select("period", column,
                          F.when(F.count(column).over(w) == n, F.avg(column).over(w)).alias("ma_" + column.replace("mean_", "")))


def rolling_correlation(periods: DataFrame, a: str = "mean_nps", b: str = "mean_csat", max_window: int = 5) -> DataFrame:
    """Sample correlation of two period means over trailing rows.

    The window is min(max_window, periods - 1); with a window of 1 or less the
    result is empty. A constant input inside the window gives null.
    """
    n_periods = periods.count()
    window = min(max_window, n_periods - 1)
    if window <= 1:
        return periods.sparkSession.createDataFrame([], "period date, r double")
    w = Window.orderBy("period").rowsBetween(1 - window, 0)
    cnt = F.count("*").over(w)
    r = F.try_divide(F.covar_samp(a, b).over(w), F.stddev_samp(a).over(w) * F.stddev_samp(b).over(w))
    return periods.select("period", cnt.alias("__n"), r.alias("r")).where(F.col("__n") >= window).select(
        "period", F.col("r").cast("double"))


def period_volatility(fb: DataFrame, grain: str = "month") -> DataFrame:
    return (_period(fb, grain).where(F.col("nps_score").isNotNull()).groupBy("period")
            .agg(F.avg("nps_score").alias("mean_nps"), F.stddev_samp("nps_score").alias("std_nps"),
                 F.count("*").alias("n"), F.count_distinct("account_id").alias("accounts")))


def period_overview(periods: DataFrame, column: str = "mean_nps") -> DataFrame:
    return periods.agg(F.avg(column).alias("mean"), F.min(column).alias("min"), F.max(column).alias("max"),
                       F.stddev_samp(column).alias("std"), F.count(column).alias("n_periods"))


def category_share_trend(fb: DataFrame, grain: str = "month") -> DataFrame:
    """Percent mix of NPS bands per observed period, zero-filled."""
    p = _period(fb, grain).withColumn("band", nps_band(F.col("nps_score")))
    counts = p.groupBy("period", "band").agg(F.count("*").alias("n"))
    totals = p.groupBy("period").agg(F.count("*").alias("__total"))
    grid = totals.select("period", "__total", F.explode(F.array(*[F.lit(b) for b in BANDS])).alias("band"))
    return (grid.join(counts, ["period", "band"], "left")
            .select("period", "band", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
            .join(totals, "period")
            .select("period", "band", "n", (F.lit(100.0) * F.col("n") / F.col("__total")).alias("pct")))


def account_health_trend(fb: DataFrame, grain: str = "month") -> DataFrame:
    per = (_period(fb, grain).groupBy("period", "account_id")
           .agg(F.avg("nps_score").alias("__nps"), F.avg("csat_score").alias("__csat"))
           .withColumn("health", health_terms(F.col("__nps"), F.col("__csat")))
           .withColumn("status", health_status(F.col("health"))))
    at_risk = per.groupBy("period").agg(F.count_if(F.col("status") == "At Risk").alias("n_at_risk"))
    return per.join(at_risk, "period").select("period", "account_id", "health", "status",
                                              F.col("n_at_risk").cast("bigint"))

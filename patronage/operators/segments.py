"""Value segments, churn-risk views and action lists over scored customers.

Percentile cut points are computed exactly (linear interpolation) by a
bracketing pass that only brings a bounded set of values to the driver; the
cuts are then applied as literals.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.ranking import exact_percentiles, order_statistic, positions

QUINTILE_LABELS = ["Q1_Low", "Q2_Fair", "Q3_Medium", "Q4_High", "Q5_Elite"]


def clv_quintiles(scored: DataFrame, column: str = "clv_12", labels: list[str] = QUINTILE_LABELS) -> DataFrame:
    cuts = exact_percentiles(scored, column, [0.2, 0.4, 0.6, 0.8])
    seg = F.lit(labels[4])
    for cut, label in reversed(list(zip(cuts, labels[:4]))):
        if cut is not None:
            seg = F.when(F.col(column) <= F.lit(cut), F.lit(label)).otherwise(seg)
    return scored.select("customer_id", column, seg.alias("segment"))


def clv_tiers(scored: DataFrame, column: str = "clv_12") -> DataFrame:
    p75, p95 = exact_percentiles(scored, column, [0.75, 0.95])
    tier = (F.when(F.col(column) > F.lit(p95), F.lit("Whale"))
            .when(F.col(column) > F.lit(p75), F.lit("High-Value")).otherwise(F.lit("Standard")))
    return scored.select("customer_id", column, tier.alias("tier"))


def churn_from_alive(scored: DataFrame) -> DataFrame:
    p30 = F.lit(1.0) - F.col("p_alive")
    return scored.select("customer_id", "p_alive", p30.alias("churn_prob_30"),
                         F.least(F.lit(1.0), p30 * 1.1).alias("churn_prob_90"))


def whale_priority(quintiles: DataFrame, churn: DataFrame) -> DataFrame:
    j = quintiles.join(churn, "customer_id")
    whale = F.col("segment") == "Q5_Elite"
    pr = (F.when(whale & (F.col("churn_prob_30") > 0.3), F.lit("Critical"))
          .when(F.col("churn_prob_30") > 0.3, F.lit("High")).otherwise(F.lit("Low")))
    return j.select("customer_id", whale.alias("is_whale"), "churn_prob_30", pr.alias("priority"))


def top_share(df: DataFrame, column: str, share: float = 0.2) -> float | None:
    """Sum of the floor(share * n) largest values over the total.

    The k-th largest value is found exactly as an order statistic; values
    above it are summed and the remaining places filled with it, so ties do
    not change the sum.
    """
    stats = df.agg(F.count(column).alias("n"), F.sum(column).alias("total")).collect()[0]
    n, total = int(stats["n"]), stats["total"]
    k = int(math.floor(share * n))
    if n == 0 or not total:
        return None
    if k == 0:
        return 0.0
    kth = order_statistic(df, column, n - k)
    above = df.agg(F.count_if(F.col(column) > kth).alias("c"),
                   F.sum(F.when(F.col(column) > kth, F.col(column))).alias("s")).collect()[0]
    top = (above["s"] or 0.0) + (k - int(above["c"])) * kth
    return top / total


def clv_business_kpis(scored: DataFrame, tiers: DataFrame, cac: float = 130.0, baseline: float = 325.0) -> DataFrame:
    spark = scored.sparkSession
    j = scored.select("customer_id", "clv_12", "p_alive").join(tiers.select("customer_id", "tier"), "customer_id")
    s = j.agg(F.count("*").alias("n"), F.avg("clv_12").alias("mean"),
              F.avg((F.col("tier").isin("Whale", "High-Value") & (F.col("p_alive") > 0.8)).cast("double"))
              .alias("engaged")).collect()[0]
    share = top_share(j, "clv_12", 0.2)
    mean = s["mean"]
    return spark.createDataFrame(
        [(int(s["n"]), mean, s["engaged"], (cac / mean) if mean else None, share,
          ((mean - baseline) * s["n"]) if mean is not None else None)],
        "n_customers bigint, mean_clv double, engaged_share double, cac_ratio double, "
        "top_fifth_value_share double, uplift_value double")


def clv_portfolio_summary(scored: DataFrame, quintiles: DataFrame, cac: float = 50.0) -> DataFrame:
    j = scored.join(quintiles.select("customer_id", "segment"), "customer_id")
    agg = j.rollup("segment").agg(
        F.count("*").alias("customers"), F.sum("clv_12").alias("clv_sum"), F.avg("clv_12").alias("clv_mean"),
        F.max("clv_12").alias("clv_max"), F.avg("frequency").alias("mean_frequency"),
        F.avg("recency").alias("mean_recency"), F.avg("monetary_value").alias("mean_monetary"),
        F.count_if(F.col("p_alive") < 0.2).alias("at_risk_20"), F.count_if(F.col("p_alive") < 0.5).alias("at_risk_50"),
        F.grouping_id().alias("__g"))
    return agg.select(F.when(F.col("__g") == 1, F.lit("TOTAL")).otherwise(F.col("segment")).alias("segment"),
                      "customers", "clv_sum", "clv_mean", "clv_max", "mean_frequency", "mean_recency",
                      "mean_monetary", (F.col("clv_mean") / cac).alias("clv_to_cac"),
                      "at_risk_20", "at_risk_50", (F.col("clv_sum") * 0.01).alias("churn_1pct_value"))


def clv_action_lists(scored: DataFrame, quintiles: DataFrame, churn: DataFrame) -> DataFrame:
    """Customers on each action list, ranked by value within the list.

    A customer's lists are an array of matching names exploded into rows;
    list sizes are unbounded, so all rows are numbered by one distributed
    sort, and each list's ranks start anew at its first row.
    """
    j = (scored.select("customer_id", "clv_12", "p_alive", "expected_purchases_360", "frequency")
         .join(quintiles.select("customer_id", "segment"), "customer_id")
         .join(churn.select("customer_id", "churn_prob_30"), "customer_id"))
    mean_freq = j.agg(F.avg("frequency")).collect()[0][0]
    p80 = exact_percentiles(j, "frequency", [0.8])[0]
    p30, alive, ey, seg = F.col("churn_prob_30"), F.col("p_alive"), F.col("expected_purchases_360"), F.col("segment")
    lists = {
        "retention": p30 > 0.8,
        "support": (seg == "Q5_Elite") & (p30 > 0.4),
        "bridge": (alive > 0.5) & (ey < F.lit(mean_freq)),
        "upsell": (alive > 0.9) & (ey > 5),
        "win_back": seg.isin("Q5_Elite", "Q4_High") & (alive < 0.2),
        "burnout": (F.col("frequency") > F.lit(p80)) & (p30 > 0.6),
    }
    names = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in lists.items()]), lambda v: v.isNotNull())
    rows = j.select("customer_id", "clv_12", F.explode(names).alias("list_name"))
    placed = positions(rows, [F.col("list_name"), F.col("clv_12").desc(), F.col("customer_id").asc()])
    starts = placed.groupBy("list_name").agg(F.min("position").alias("first_position"))
    return placed.join(F.broadcast(starts), "list_name").select(
        "list_name", "customer_id", (F.col("position") - F.col("first_position") + 1).cast("int").alias("rank"), "clv_12")


def churn_horizons(churn: DataFrame) -> DataFrame:
    p30 = F.col("churn_prob_30")
    hazard = -F.log(F.greatest(F.lit(1.0) - p30, F.lit(1e-7))) / 30.0
    base = churn.select("customer_id", p30.alias("p30"), hazard.alias("hazard"))
    median_hazard = exact_percentiles(base, "hazard", [0.5])[0]
    cols = [F.col("customer_id"), F.col("p30")]
    for h in (60, 90, 180, 365):
        cols.append((F.lit(1.0) - F.pow(F.lit(1.0) - F.col("p30"), F.lit(h / 30.0))).alias(f"p{h}"))
    out = base.select(*cols, "hazard")
    ratio = F.col("hazard") / F.lit(median_hazard) if median_hazard else F.lit(None).cast("double")
    return out.select("customer_id", "p30", "p60", "p90", "p180", "p365", (F.lit(1.0) - F.col("p90")).alias("s_90"),
                      "hazard", ratio.alias("hazard_ratio"),
                      (F.lit(math.log(2.0)) / (F.col("hazard") + 1e-7)).alias("median_tenure"),
                      F.floor(F.col("p30") * 100).cast("int").alias("risk_score"))


def churn_interventions(churn: DataFrame, rfm: DataFrame) -> DataFrame:
    j = churn.join(rfm.select("customer_id", "frequency", "T"), "customer_id")
    p = F.col("churn_prob_30")
    level = (F.when(p > 0.80, "Critical").when(p > 0.65, "High").when(p > 0.45, "Medium").otherwise("Low"))
    action = (F.when(p > 0.80, "payment_recovery").when(p > 0.65, "content_reengagement")
              .when(p > 0.45, "tier_offer").otherwise("none"))
    band = F.when(p > 0.67, "High").when(p > 0.33, "Medium").otherwise("Low")
    return j.select("customer_id", level.alias("level"), action.alias("intervention"),
                    ((F.col("frequency") > 3) & (F.col("T") < 90)).alias("serial_churner"), band.alias("risk_band"))


def contractual_clv(risk: DataFrame, margin: float = 10.0, rate: float = 0.01, periods: int = 12) -> DataFrame:
    """margin * sum over t of (1 - risk)^t / (1 + rate)^t; halved when risk > 0.7."""
    t = F.sequence(F.lit(1), F.lit(periods))
    total = F.aggregate(t, F.lit(0.0), lambda acc, i: acc + F.pow(F.lit(1.0) - F.col("risk"), i)
                        / F.pow(F.lit(1.0 + rate), i))
    clv = F.lit(margin) * total
    return risk.select("customer_id", "risk", F.when(F.col("risk") > 0.7, clv / 2).otherwise(clv).alias("clv"))

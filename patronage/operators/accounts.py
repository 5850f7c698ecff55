"""Business-account surveys: cleaning, NPS, account health and segments.

Scores follow the usual definitions: promoters answer 9 or 10, passives 7 or
8, detractors 0 to 6, and NPS is 100 * (promoters - detractors) / answers.
A missing score is Unknown and is left out of every NPS and mean.

Accounts are skewed (one account can answer a large share of all surveys),
so per-account work is written as grouped aggregates, which Spark combines
map-side before the shuffle, rather than windows over the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.dates import parse_date
from patronage.operators.quality import require_input

# Canonical tier names; raw values are matched to them ignoring case.
TIERS = ["Enterprise", "Mid-Market", "SMB", "Strategic"]

SURVEY_COLUMNS = ["interaction_id", "account_id", "account_name", "tier", "survey_date", "nps_score",
                  "csat_score", "contract_value", "respondent_role", "channel", "language_code", "comments"]


def canonical_tier(col: Column) -> Column:
    t = F.lower(F.trim(col))
    expr = F.lit("Unknown")
    for name in reversed(TIERS):
        expr = F.when(t == F.lit(name.lower()), F.lit(name)).otherwise(expr)
    return expr


def clean_surveys(raw: DataFrame) -> DataFrame:
    """Lenient casts and defaults, then one row per interaction id.

    A re-submitted form keeps the answer with the earliest date (undated last);
    the rest of the tie goes to the smallest row, column by column. Picking
    one row per id is a window over the id, which is near-unique, so no
    partition of the window grows with the skew of accounts.
    """
    require_input(raw, ["interaction_id", "account_id", "nps_score"], allow_empty=True)
    nps = F.col("nps_score").cast("double")
    csat = F.col("csat_score").cast("double")
    typed = raw.select(
        F.col("interaction_id").cast("string").alias("interaction_id"),
        F.col("account_id").cast("string").alias("account_id"),
        F.col("account_name").cast("string").alias("account_name"),
        canonical_tier(F.col("tier")).alias("tier"),
        parse_date(F.col("survey_date"), "yyyy-MM-dd", "yyyy-MM-dd'T'HH:mm:ss").alias("survey_date"),
        F.when((nps >= 0) & (nps <= 10), nps).alias("nps_score"),
        F.when((csat >= 1) & (csat <= 5), csat).alias("csat_score"),
        F.coalesce(F.col("contract_value").cast("double"), F.lit(0.0)).alias("contract_value"),
        F.col("respondent_role").cast("string").alias("respondent_role"),
        F.col("channel").cast("string").alias("channel"),
        F.col("language_code").cast("string").alias("language_code"),
        F.coalesce(F.col("improvement_comments").cast("string"), F.lit("")).alias("comments"),
    )
    order = [F.col("survey_date").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in SURVEY_COLUMNS]
    w = Window.partitionBy("interaction_id").orderBy(*order)
    return typed.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def nps_band(score: Column) -> Column:
    return (F.when(score.isNull(), F.lit("Unknown"))
            .when(score >= 9, F.lit("Promoter"))
            .when(score <= 6, F.lit("Detractor"))
            .otherwise(F.lit("Passive")))


def nps_value(score: Column) -> Column:
    """Aggregate: NPS over the non-null scores of a group (null when none)."""
    counted = F.count(score)
    promoters = F.count_if(score >= 9)
    detractors = F.count_if(score < 7)
    return F.when(counted > 0, F.lit(100.0) * (promoters - detractors) / counted)


def nps_summary(fb: DataFrame) -> DataFrame:
    s = F.col("nps_score")
    return fb.agg(
        F.count(s).alias("responses"),
        F.count_if(s >= 9).alias("promoters"),
        F.count_if((s >= 7) & (s < 9)).alias("passives"),
        F.count_if(s < 7).alias("detractors"),
        F.count_if(s.isNull()).alias("unknown"),
        nps_value(s).alias("nps"),
    )


def health_terms(mean_nps: Column, mean_csat: Column, positive_only: bool = True) -> Column:
    """Mean of 10 * NPS and the CSAT scaled to 0-100 over the terms present.

    With ``positive_only`` a term counts only when its mean is above zero.
    """
    t1 = F.when(mean_nps > 0, mean_nps * 10) if positive_only else mean_nps * 10
    t2 = F.when(mean_csat > 0, (mean_csat - 1) / 4 * 100) if positive_only else (mean_csat - 1) / 4 * 100
    n = t1.isNotNull().cast("int") + t2.isNotNull().cast("int")
    return F.when(n > 0, (F.coalesce(t1, F.lit(0.0)) + F.coalesce(t2, F.lit(0.0))) / n)


def health_status(health: Column) -> Column:
    return (F.when(health < 60, F.lit("At Risk"))
            .when(health < 75, F.lit("Needs Attention"))
            .otherwise(F.lit("Healthy")))


def account_health(fb: DataFrame, trend_days: int = 30) -> DataFrame:
    """Health score, status, priority and recent trend per account.

    Scores are summed per account and day first, so an account with very many
    responses is a few hundred rows when it is joined with its latest date.
    """
    days = fb.groupBy("account_id", "survey_date").agg(
        F.count("*").alias("rows"), F.sum("nps_score").alias("nps"), F.count("nps_score").alias("n_nps"),
        F.sum("csat_score").alias("csat"), F.count("csat_score").alias("n_csat"))
    latest = days.groupBy(F.col("account_id").alias("__account")).agg(F.max("survey_date").alias("__latest"))
    recent = F.col("survey_date") > F.date_sub(F.col("__latest"), trend_days)
    per = (days.join(latest, F.col("account_id").eqNullSafe(F.col("__account")))
           .groupBy("account_id")
           .agg(F.sum("rows").alias("responses"),
                F.try_divide(F.sum("nps"), F.sum("n_nps")).alias("mean_nps"),
                F.try_divide(F.sum("csat"), F.sum("n_csat")).alias("mean_csat"),
                F.try_divide(F.sum(F.when(recent, F.col("nps"))), F.sum(F.when(recent, F.col("n_nps")))).alias("__recent_nps"),
                F.max("__latest").alias("__latest")))
    health = health_terms(F.col("mean_nps"), F.col("mean_csat"))
    status = health_status(F.col("health"))
    return (per.withColumn("health", F.floor(health).cast("bigint"))
            .withColumn("status", status)
            .withColumn("priority", F.when(F.col("status") == "At Risk", "High")
                        .when(F.col("status") == "Needs Attention", "Medium").otherwise("Low"))
            .withColumn("trend", F.when(F.col("__latest").isNull(), F.lit("flat"))
                        .when(F.col("__recent_nps") > F.col("mean_nps"), F.lit("up")).otherwise(F.lit("down")))
            .select("account_id", "responses", "mean_nps", "mean_csat", "health", "status", "priority", "trend"))


def portfolio_health(fb: DataFrame, accounts: DataFrame) -> DataFrame:
    """One portfolio score from the NPS and the mean of account CSAT means."""
    nps = nps_summary(fb).select("nps")
    acc = accounts.agg(F.avg("mean_csat").alias("csat"),
                       F.count_if(F.col("status") == "At Risk").alias("at_risk"),
                       F.count_if(F.col("status") == "Needs Attention").alias("needs_attention"),
                       F.count_if(F.col("status") == "Healthy").alias("healthy"))
    t1 = (F.col("nps") + 100) / 2
    t2 = (F.col("csat") - 1) / 4 * 100
    n = t1.isNotNull().cast("int") + t2.isNotNull().cast("int")
    mean = F.when(n > 0, (F.coalesce(t1, F.lit(0.0)) + F.coalesce(t2, F.lit(0.0))) / n)
    clipped = F.least(F.greatest(mean, F.lit(0.0)), F.lit(100.0))
    # Two single-row aggregates folded into one row by a union and a max.
    both = (nps.select("nps", *[F.lit(None).cast(t).alias(c) for c, t in
                                [("csat", "double"), ("at_risk", "bigint"), ("needs_attention", "bigint"), ("healthy", "bigint")]])
            .unionByName(acc.select(F.lit(None).cast("double").alias("nps"), "csat", "at_risk", "needs_attention", "healthy"))
            .agg(*[F.max(c).alias(c) for c in ["nps", "csat", "at_risk", "needs_attention", "healthy"]]))
    return both.select(F.floor(clipped).cast("bigint").alias("health"), "nps", "csat",
                       "at_risk", "needs_attention", "healthy")


def segment_scores(fb: DataFrame, by: str = "tier") -> DataFrame:
    return fb.groupBy(by).agg(F.avg("nps_score").alias("mean_nps"), F.count("*").alias("responses"),
                              F.count_distinct("account_id").alias("accounts"))


def revenue_at_risk(fb: DataFrame) -> DataFrame:
    """Contract-value weight and revenue at risk per response.

    The table total is a single scalar, fetched once and applied as a literal.
    """
    total = fb.agg(F.sum("contract_value").alias("t")).collect()[0]["t"]
    total = float(total) if total is not None else 0.0
    weight = F.lit(1.0) if total <= 0 else F.col("contract_value") / F.lit(total)
    nps_norm = F.col("nps_score") / 10.0
    return fb.select("interaction_id", "account_id", weight.cast("double").alias("weight"),
                     nps_norm.alias("nps_norm"),
                     ((F.lit(1.0) - nps_norm) * weight).alias("risk"),
                     nps_band(F.col("nps_score")).alias("nps_band"))


def account_action_queue(accounts: DataFrame, attention: int = 5) -> DataFrame:
    """All At Risk accounts plus the weakest Needs Attention ones, worst first.

    Positions come from a distributed sort (``positions``), so however many
    accounts are at risk no single task numbers them all.
    """
    from patronage.functions.ranking import positions
    at_risk = accounts.where(F.col("status") == "At Risk")
    needs = (accounts.where(F.col("status") == "Needs Attention")
             .orderBy(F.col("health").asc(), F.col("account_id").asc()).limit(attention))
    chosen = at_risk.unionByName(needs).select("account_id", "health", "status")
    ranked = positions(chosen, [F.col("health").asc(), F.col("account_id").asc()])
    return ranked.select("position", "account_id", "health", "status")


def top_per_group(df: DataFrame, group: str, order: list[Column], n: int) -> DataFrame:
    """First ``n`` rows of each group in the given order, with a rank from 1.

    Spark plans a rank filter over a window as a partial group limit before the
    shuffle, so a hot group sends at most ``n`` rows per map task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def search_feedback(fb: DataFrame, start: str | None = None, end: str | None = None,
                    accounts: list[str] | None = None, band: str | None = None,
                    pattern: str | None = None) -> DataFrame:
    """AND of a date range, an account set, an NPS band and a text pattern.

    The pattern is a literal, matched ignoring case (Unicode-aware) in the
    comments or the account name.
    """
    cond = F.lit(True)
    if start:
        cond = cond & (F.col("survey_date") >= F.lit(start).cast("date"))
    if end:
        cond = cond & (F.col("survey_date") <= F.lit(end).cast("date"))
    if accounts:
        cond = cond & F.col("account_id").isin(accounts)
    if band:
        cond = cond & (nps_band(F.col("nps_score")) == F.lit(band))
    if pattern:
        import re
        rx = "(?iu)" + re.escape(pattern)
        cond = cond & (F.coalesce(F.col("comments").rlike(rx), F.lit(False))
                       | F.coalesce(F.col("account_name").rlike(rx), F.lit(False)))
    return fb.where(cond)


def correlation_matrix(df: DataFrame, columns: list[str], strong: float = 0.5) -> DataFrame:
    """Sample Pearson correlation of each column pair over rows where both are present.

    One aggregate over the table. A constant column has no correlation (null).
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs += [F.count_if(both).alias(f"n{k}"),
                 F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb)).alias(f"r{k}")]
    stack = ", ".join(f"'{a}', '{b}', n{k}, r{k}" for k, (a, b) in enumerate(pairs))
    out = df.agg(*aggs).selectExpr(f"stack({len(pairs)}, {stack}) as (col_a, col_b, n, r)")
    return out.select("col_a", "col_b", F.col("n").cast("bigint"), F.col("r").cast("double"),
                      F.coalesce(F.abs(F.col("r")) > strong, F.lit(False)).alias("strong"))

"""Retail lifetime-value jobs over the raw invoice lines (``retail_lines``)."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.operators import clv, drift, evaluation, retail, segments
from patronage.operators.quality import check_contract
from patronage.session import ensure_checkpoint_dir, run_folder
from patronage.sources import read_table, stored, write_table

# Fixed purchase-model parameters used by the scoring views when no fit is asked for.
FIXED_BGNBD = clv.BGNBD(r=0.25, alpha=4.0, a=0.8, b=2.5)
FIXED_GAMMA_GAMMA = clv.GammaGamma(p=6.0, q=4.0, v=15.0)
LOOKUP_ID = "C00000000042"


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_lines")


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.canonical_transactions(lines(spark, data_dir))


def retail_transactions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical signed transactions, with unusable lines quarantined by reason.

    The raw lines are read once: every distinct line is written with its
    outcome into one table partitioned by outcome, so the transactions table
    and the quarantine are its partitions. The quarantine keeps lines as they
    were sent. Counts come from that table; copies of a line are read, but neither
    kept nor quarantined.
    """
    folder = run_folder(spark, "retail_transactions_ingest")
    classified = retail.classify_lines(lines(spark, data_dir))
    staged = write_table(classified.select(*retail.TRANSACTION_COLUMNS, F.when(F.col("outcome") != "kept", F.col("line")).alias("line"), "copies", "outcome"), folder + "/classified",
                         partition_by=["outcome"])
    table = spark.read.parquet(staged)
    tx = write_table(table.where(F.col("outcome") == "kept").select(*retail.TRANSACTION_COLUMNS),
                     folder + "/transactions")
    write_table(table.where(F.col("outcome") != "kept").select("line.*", F.col("outcome").alias("reason")),
                folder + "/quarantine")
    per = table.groupBy("outcome").agg(F.count("*").alias("n"), F.sum("copies").alias("sent")).collect()
    counts, sent = {r["outcome"]: int(r["n"]) for r in per}, sum(r["sent"] for r in per)
    spark.createDataFrame(
        [("read", sent), ("kept", counts.get("kept", 0)),
         ("quarantined", sum(v for k, v in counts.items() if k != "kept"))]
        + [(f"quarantined_{k}", v) for k, v in sorted(counts.items()) if k != "kept"],
        "measure string, n bigint").write.mode("overwrite").json(folder + "/counts")
    return spark.read.parquet(tx)


def rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.rfm_summary(transactions(spark, data_dir))


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm(spark, data_dir)


def purchase_churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.purchase_churn_label(rfm(spark, data_dir), 90)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.customer_cohorts(retail.canonical_transactions(lines(spark, data_dir), keep_channel=True))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales including guest checkouts."""
    return retail.daily_sales(retail.canonical_transactions(lines(spark, data_dir), require_customer=False))


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.purchase_sequences(transactions(spark, data_dir), 2)


def next_value_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.next_value_windows(purchase_sequences(spark, data_dir), 5)


def contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_contract(lines(spark, data_dir), retail.retail_contract())


def hash_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = lines(spark, data_dir)
    return raw.select("invoice", "stock_code", retail.hash_identifier(F.col("customer_id")).alias("customer_hash"),
                      "quantity", "price", "invoice_date")


def _years(spark: SparkSession, data_dir: str, first: int = 2022, last: int = 2024):
    tx = transactions(spark, data_dir).select("amount_usd", F.year("transaction_dt").alias("y"))
    return tx.where(F.col("y") == first), tx.where(F.col("y") == last)


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    base, cur = _years(spark, data_dir)
    return drift.population_stability(base, cur, "amount_usd", 10)


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    base, cur = _years(spark, data_dir)
    return drift.ks_drift(base, cur, "amount_usd", 0.05)


def js_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    base, cur = _years(spark, data_dir)
    return drift.js_drift(base, cur, "amount_usd", 50)


# ------------------------------------------------------------------ scoring views

def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_scores(rfm(spark, data_dir), FIXED_BGNBD, FIXED_GAMMA_GAMMA)


def clv_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored(spark, data_dir).select("customer_id", "p_alive", "expected_purchases_360",
                                          "expected_order_value", "clv_12", "clv_24", "clv_36")


def _scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored customers, checkpointed for views that read them several times.

    Scoring runs the expected-purchase series once per distinct RFM triple;
    percentile cuts and the join back would otherwise each repeat it.
    The checkpoint goes to the shared checkpoint folder, so it survives the
    loss of an executor.
    """
    ensure_checkpoint_dir(spark)
    return scored(spark, data_dir).checkpoint(eager=True)


def clv_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.clv_quintiles(_scored_table(spark, data_dir))


def clv_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.clv_tiers(_scored_table(spark, data_dir))


def churn_from_alive(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.churn_from_alive(scored(spark, data_dir))


def whale_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scored_table(spark, data_dir)
    return segments.whale_priority(segments.clv_quintiles(s), segments.churn_from_alive(s))


def clv_business_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scored_table(spark, data_dir)
    return segments.clv_business_kpis(s, segments.clv_tiers(s))


def clv_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scored_table(spark, data_dir)
    return segments.clv_portfolio_summary(s, segments.clv_quintiles(s))


def clv_action_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scored_table(spark, data_dir)
    return segments.clv_action_lists(s, segments.clv_quintiles(s), segments.churn_from_alive(s))


def churn_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.churn_horizons(segments.churn_from_alive(scored(spark, data_dir)))


def churn_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    r = rfm(spark, data_dir)
    s = clv.clv_scores(r, FIXED_BGNBD, FIXED_GAMMA_GAMMA)
    return segments.churn_interventions(segments.churn_from_alive(s), r)


def frequency_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.frequency_calibration(rfm(spark, data_dir), FIXED_BGNBD)


def frequency_recency_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.frequency_recency_grid(rfm(spark, data_dir), FIXED_BGNBD)


def page_results(spark: SparkSession, data_dir: str, page: int = 3, size: int = 25) -> DataFrame:
    """One page of customers by clv_12 descending; the sort keeps only the first page * size rows."""
    s = clv_scoring(spark, data_dir)
    top = s.orderBy(F.col("clv_12").desc(), F.col("customer_id").asc()).limit(page * size)
    w = Window.orderBy(F.col("clv_12").desc(), F.col("customer_id").asc())
    return (top.select(F.row_number().over(w).cast("int").alias("position"), "customer_id", "clv_12")
            .where(F.col("position") > (page - 1) * size))


def lookup_customers(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    s = clv_scoring(spark, data_dir)
    smallest = s.select("customer_id").where(F.col("customer_id") != LOOKUP_ID).orderBy("customer_id").limit(3)
    ids = smallest.unionByName(spark.createDataFrame([(LOOKUP_ID,)], "customer_id string"))
    return (s.join(F.broadcast(ids), "customer_id", "left_semi")
            .select("customer_id", "p_alive", "clv_12").orderBy("customer_id").limit(limit))


def _labelled_scores(spark, data_dir):
    r = rfm(spark, data_dir)
    churn = segments.churn_from_alive(clv.clv_scores(r, FIXED_BGNBD, FIXED_GAMMA_GAMMA))
    return churn.join(retail.purchase_churn_label(r, 90), "customer_id")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_curve(_labelled_scores(spark, data_dir), "churn_prob_30", "churn_label")


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    j = _labelled_scores(spark, data_dir).persist()
    rows = []
    for model, score in (("alive", "churn_prob_30"), ("horizon", "churn_prob_90")):
        rows.append((model, evaluation.roc_auc(j, score, "churn_label"), evaluation.accuracy(j, score, "churn_label")))
    j.unpersist()
    return spark.createDataFrame(rows, "model string, auc double, accuracy double")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(_labelled_scores(spark, data_dir), "churn_prob_30", "churn_label")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_report(confusion_matrix(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    r = rfm(spark, data_dir)
    s = clv.clv_scores(r, FIXED_BGNBD, FIXED_GAMMA_GAMMA).select("customer_id", "expected_order_value")
    j = r.select("customer_id", "monetary_value").join(s, "customer_id")
    return evaluation.regression_metrics(j, "monetary_value", "expected_order_value")


def prediction_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scored_table(spark, data_dir)
    h = segments.churn_horizons(segments.churn_from_alive(s))
    j = h.join(s.select("customer_id", "clv_12"), "customer_id")
    return j.agg(F.count("*").alias("rows"), F.avg("clv_12").alias("mean_clv_12"), F.avg("p30").alias("mean_p30"),
                 F.avg("p90").alias("mean_p90"), F.avg("median_tenure").alias("mean_median_tenure"))


# ------------------------------------------------------------------ fits

def _fit_row(spark, model, res, names):
    return spark.createDataFrame(
        [tuple(float(getattr(model, n)) for n in names) + (float(res.objective), bool(res.converged))],
        ", ".join(f"{n} double" for n in names) + ", objective double, converged boolean")


def fit_bgnbd(spark: SparkSession, data_dir: str) -> DataFrame:
    model, res = clv.fit_bgnbd(rfm(spark, data_dir))
    return _fit_row(spark, model, res, ["r", "alpha", "a", "b"])


def fit_mbgnbd(spark: SparkSession, data_dir: str) -> DataFrame:
    model, res = clv.fit_bgnbd(rfm(spark, data_dir), modified=True)
    return _fit_row(spark, model, res, ["r", "alpha", "a", "b"])


def fit_gamma_gamma(spark: SparkSession, data_dir: str) -> DataFrame:
    model, res, n = clv.fit_gamma_gamma(rfm(spark, data_dir))
    return spark.createDataFrame([(model.p, model.q, model.v, float(res.objective), n, bool(res.converged))],
                                 "p double, q double, v double, objective double, n_customers bigint, converged boolean")


def retail_clv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines to a scored customer table with fitted models.

    Cleans the lines as the ingest job does, fits BG/NBD and Gamma-Gamma,
    stores the parameters (with whether each fit converged) as a table for
    later scoring, scores every customer, tiers them, and overwrites the
    scored table. The RFM table is written first so the fits and the scoring
    read a short lineage.
    """
    folder = run_folder(spark, "retail_clv_job")
    tx_path = write_table(transactions(spark, data_dir), folder + "/transactions")
    rfm_path = write_table(retail.rfm_summary(spark.read.parquet(tx_path)), folder + "/rfm")
    r = spark.read.parquet(rfm_path)
    bg, bg_res = clv.fit_bgnbd(r)
    gg, gg_res, _ = clv.fit_gamma_gamma(r)
    params = spark.createDataFrame(
        [("bgnbd", "r", bg.r, bg_res.converged), ("bgnbd", "alpha", bg.alpha, bg_res.converged),
         ("bgnbd", "a", bg.a, bg_res.converged), ("bgnbd", "b", bg.b, bg_res.converged),
         ("gamma_gamma", "p", gg.p, gg_res.converged), ("gamma_gamma", "q", gg.q, gg_res.converged),
         ("gamma_gamma", "v", gg.v, gg_res.converged)],
        "model string, parameter string, value double, converged boolean")
    write_table(params, folder + "/model_parameters")
    s = clv.clv_scores(r, bg, gg, horizons=(12,))
    s = spark.read.parquet(write_table(s, folder + "/scores_stage"))
    tiers = segments.clv_tiers(s)
    out = s.join(tiers.select("customer_id", "tier"), "customer_id").select(
        "customer_id", "frequency", "recency", "T", "monetary_value", "p_alive", "expected_purchases_360",
        "expected_order_value", "clv_12", "tier")
    return spark.read.parquet(write_table(out, folder + "/scored_customers", mode="overwrite"))


def load_parameters(spark: SparkSession, path: str) -> tuple[clv.BGNBD, clv.GammaGamma]:
    """Read a stored parameter table back into model objects for a later scoring run."""
    vals = {(r["model"], r["parameter"]): r["value"] for r in spark.read.parquet(path).collect()}
    return (clv.BGNBD(vals[("bgnbd", "r")], vals[("bgnbd", "alpha")], vals[("bgnbd", "a")], vals[("bgnbd", "b")]),
            clv.GammaGamma(vals[("gamma_gamma", "p")], vals[("gamma_gamma", "q")], vals[("gamma_gamma", "v")]))


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum-norm least squares of monetary value on frequency, recency and T.

    The Gram matrix and the cross products are one aggregate (a 4 x 4 and a
    4-vector whatever the row count); the pseudo-inverse gives the minimum-norm
    solution, so collinear features still fit. R squared is a second pass, so the
    summary of purchases is stored first.
    """
    r = stored(rfm(spark, data_dir).select(F.lit(1.0).alias("intercept"), *[F.col(c).cast("double") for c in
                                                                            ("frequency", "recency", "T")],
                                           F.col("monetary_value").alias("y")), "fit_linear")
    names = ["intercept", "frequency", "recency", "T"]
    aggs = [F.sum(F.col(a) * F.col(b)).alias(f"g_{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names)]
    aggs += [F.sum(F.col(a) * F.col("y")).alias(f"c_{i}") for i, a in enumerate(names)]
    row = r.agg(*aggs).collect()[0]
    d = len(names)
    gram = np.array([[row[f"g_{i}_{j}"] or 0.0 for j in range(d)] for i in range(d)])
    cross = np.array([row[f"c_{i}"] or 0.0 for i in range(d)])
    beta = np.linalg.pinv(gram, rcond=1e-12, hermitian=True) @ cross
    pred = sum(F.lit(float(b)) * F.col(n) for b, n in zip(beta, names))
    mean_y = r.agg(F.avg("y")).collect()[0][0]
    fit = r.agg(F.sum(F.pow(F.col("y") - pred, 2)).alias("sse"),
                F.sum(F.pow(F.col("y") - F.lit(mean_y), 2)).alias("sst")).collect()[0]
    r2 = 1.0 - fit["sse"] / fit["sst"] if fit["sst"] else None
    return spark.createDataFrame([(n, float(b), r2) for n, b in zip(names, beta)], "term string, coef double, r2 double")


def train_test_split(spark: SparkSession, data_dir: str, share: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded split stratified by label, with exactly round(share * n) test rows per label.

    Each row gets a 52-bit hash of the seed and its key; the test rows of a
    label are those whose hash is at most that label's k-th smallest hash,
    found exactly as an order statistic. No window over a whole label is used.
    """
    from patronage.functions.ranking import order_statistic
    labels = purchase_churn_label(spark, data_dir).select("customer_id", "churn_label")
    h = labels.withColumn("__h", F.xxhash64(F.lit(seed), F.col("customer_id")).bitwiseAND(F.lit((1 << 52) - 1)).cast("double"))
    h = h.persist()
    counts = {r["churn_label"]: int(r["n"]) for r in h.groupBy("churn_label").agg(F.count("*").alias("n")).collect()}
    cond = F.lit(False)
    for lab, n in counts.items():
        k = int(math.floor(share * n + 0.5))
        if k == 0:
            continue
        kth = order_statistic(h.where(F.col("churn_label") == lab), "__h", k - 1)
        cond = cond | ((F.col("churn_label") == lab) & (F.col("__h") <= F.lit(kth)))
    out = h.select("customer_id", "churn_label", F.when(cond, "test").otherwise("train").alias("split"))
    return out


# ------------------------------------------------------------------ the same results in SQL
# The same results stated in plain SQL over the raw tables, used to check the jobs.

TRANSACTIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM retail_lines),
t AS (SELECT NULLIF(trim(customer_id), '') AS customer_id, invoice AS transaction_id,
             TRY_STRPTIME(invoice_date, '%Y-%m-%d %H:%M:%S') AS transaction_dt, stock_code,
             CASE WHEN COALESCE(return_flag, 0) = 1 THEN -(quantity * price) ELSE quantity * price END AS amount_usd,
             CASE WHEN COALESCE(return_flag, 0) = 1 THEN 'RETURN' ELSE 'PURCHASE' END AS transaction_type, country
      FROM d)
SELECT * FROM t WHERE customer_id IS NOT NULL AND transaction_dt IS NOT NULL AND amount_usd <> 0
"""

RFM_SQL = f"""
WITH days AS (SELECT customer_id, transaction_dt::DATE AS day, SUM(amount_usd) AS value
              FROM ({TRANSACTIONS_SQL}) GROUP BY customer_id, transaction_dt::DATE),
fin AS (SELECT MAX(day) AS end_day FROM days),
per AS (SELECT customer_id, COUNT(*) AS n, MIN(day) AS first_day, MAX(day) AS last_day, SUM(value) AS total,
               arg_min(value, day) AS first_value
        FROM days GROUP BY customer_id)
SELECT customer_id, (n - 1)::BIGINT AS frequency, (last_day - first_day)::BIGINT AS recency,
       (end_day - first_day)::BIGINT AS T,
       CASE WHEN n > 1 THEN (total - first_value) / (n - 1) ELSE 0.0 END AS monetary_value
FROM per, fin
"""


def clv_intervals(spark: SparkSession, data_dir: str, draws: int = 20, level: float = 0.9) -> DataFrame:
    """Fit both purchase models, then a band of 12-month value per customer from parameter draws."""
    ensure_checkpoint_dir(spark)
    r = rfm(spark, data_dir).checkpoint(eager=True)
    bg, _ = clv.fit_bgnbd(r)
    gg, _, _ = clv.fit_gamma_gamma(r)
    cov_bg, cov_gg = clv.fit_spread(r, bg, gg)
    return clv.clv_intervals(r, bg, gg, cov_bg, cov_gg, draws=draws, level=level)

PURCHASE_CHURN_LABEL_SQL = f"""
SELECT customer_id, (T - recency)::BIGINT AS inactive_duration, ((T - recency) > 90)::INT AS churn_label
FROM ({RFM_SQL})
"""

HASH_PII_SQL = """
SELECT invoice, stock_code,
       CASE WHEN customer_id IS NULL THEN NULL ELSE sha256('cx-salt-1' || trim(customer_id)) END AS customer_hash,
       quantity, price, invoice_date
FROM retail_lines
"""

DAILY_SALES_SQL = """
WITH d AS (SELECT DISTINCT * FROM retail_lines),
t AS (SELECT TRY_STRPTIME(invoice_date, '%Y-%m-%d %H:%M:%S')::DATE AS day,
             CASE WHEN COALESCE(return_flag, 0) = 1 THEN -(quantity * price) ELSE quantity * price END AS amount_usd
      FROM d),
k AS (SELECT day, SUM(amount_usd) AS sales, COUNT(*) AS n_lines FROM t
      WHERE day IS NOT NULL AND amount_usd <> 0 GROUP BY day),
span AS (SELECT MIN(day) AS lo, MAX(day) AS hi FROM k)
SELECT g.day::DATE AS day, COALESCE(k.sales, 0.0) AS sales, COALESCE(k.n_lines, 0)::BIGINT AS n_lines
FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS g(day) LEFT JOIN k ON k.day = g.day::DATE
"""

CUSTOMER_COHORTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM retail_lines),
t AS (SELECT NULLIF(trim(customer_id), '') AS customer_id,
             TRY_STRPTIME(invoice_date, '%Y-%m-%d %H:%M:%S') AS ts, acquisition_channel,
             CASE WHEN COALESCE(return_flag, 0) = 1 THEN -(quantity * price) ELSE quantity * price END AS amount_usd
      FROM d),
k AS (SELECT * FROM t WHERE customer_id IS NOT NULL AND ts IS NOT NULL AND amount_usd <> 0),
c AS (SELECT customer_id, strftime(MIN(ts), '%Y-%m') AS cohort_month,
             COALESCE(arg_min(acquisition_channel, (ts, acquisition_channel))
                      FILTER (WHERE acquisition_channel IS NOT NULL), 'Unknown') AS acquisition_channel
      FROM k GROUP BY customer_id)
SELECT customer_id, cohort_month, acquisition_channel, COUNT(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM c
"""


def rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.rate_features(transactions(spark, data_dir))


def fit_sequence_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees predicting a customer's next purchase value from the previous five values.

    Trained on the training windows; every scoring window (each customer's
    last five values) gets a predicted next value.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import GBTRegressor
    windows = stored(next_value_windows(spark, data_dir), "fit_sequence_value").withColumn("features", array_to_vector("window"))
    train = windows.where(F.col("role") == "train").where(F.col("target").isNotNull())
    model = GBTRegressor(labelCol="target", featuresCol="features", maxIter=30, maxDepth=4, seed=42).fit(train)
    scored = model.transform(windows.where(F.col("role") == "score"))
    return scored.select("customer_id", F.col("prediction").alias("predicted_next_value"))

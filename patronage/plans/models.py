"""Model jobs: churn classifiers, spend and value models, survival curves,
explanations and model monitors.

Members whose id ends in an even digit train every model; members ending
in an odd digit are held out for the quality figures.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import clv, media, models, neighbours, retail, segments
from patronage.operators.evaluation import accuracy, roc_auc
from patronage.plans import media as media_plans
from patronage.plans import retail as retail_plans
from patronage.plans import survival as survival_plans
from patronage.session import run_folder
from patronage.sources import stored, write_json_report, write_table

CHURN_FEATURES = ["n_subscriptions", "total_session_min", "n_binge", "completed_ads", "ad_exposure_sec",
                  "total_buffering_sec", "total_errors", "tvod_spend", "out_degree", "weight_sum"]
#: Features of the churn classifiers: those above and the days since a member's first start.
MEMBER_FEATURES = [*CHURN_FEATURES, "tenure"]


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and churn label of every member, stored for the fits that read them again and again.

    Tenure counts to the last day of the engagement log.
    """
    feats = media_plans.customer_feature_table(spark, data_dir)
    labels = media_plans.engagement_churn_label(spark, data_dir).select("customer_id", "label")
    starts = media_plans.subscription_features(spark, data_dir).select("customer_id", "first_start")
    tenure = F.coalesce(F.datediff(F.lit(_log_end(spark, data_dir)), "first_start"), F.lit(0))
    rows = (feats.join(labels, "customer_id").join(starts, "customer_id", "left")
            .withColumns({"label": F.col("label").cast("double"), "tenure": tenure}).drop("first_start"))
    return stored(rows, "labelled_members")


def _log_end(spark: SparkSession, data_dir: str) -> dt.date:
    """The last day of the engagement log."""
    log = media_plans.raw(spark, data_dir, "daily_engagement").where(F.col("customer_key").isNotNull())
    return log.agg(F.max(media.engagement_day(F.col("date_key")))).first()[0]


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.standardize(media_plans.playback_features(spark, data_dir), "customer_id")


def fit_boosted_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree churn model: fitted on even ids, stored, held-out AUC and accuracy written."""
    rows = _labelled(spark, data_dir)
    model = models.fit_churn(rows.where(models.last_digit_even()), MEMBER_FEATURES, "gbt")
    folder = run_folder(spark, "fit_boosted_churn")
    model.write().overwrite().save(folder + "/model")
    scored = models.score_churn(model, rows, ["customer_id", "label"])
    path = write_table(scored, folder + "/scores")
    scored = spark.read.parquet(path)
    held = scored.where(models.last_digit_odd())
    spark.createDataFrame([(roc_auc(held, "churn_prob", "label"), accuracy(held, "churn_prob", "label"))],
                          "roc_auc double, accuracy double").write.mode("overwrite").json(folder + "/holdout")
    return scored.select("customer_id", "churn_prob", (F.col("churn_prob") > 0.5).alias("predicted"))


def member_churn_job(spark: SparkSession, data_dir: str, kinds: tuple[str, ...] = ("gbt", "logistic")) -> DataFrame:
    """Raw member logs to churn probabilities over several horizons and an intervention per member, written as a table.

    The probability is the mean vote of classifiers of different kinds, fitted on even ids.
    The features are published, the models saved, and the quality on odd ids reported.
    """
    folder = run_folder(spark, "member_churn_job")
    end = F.lit(_log_end(spark, data_dir)).cast("timestamp_ntz")
    rows = spark.read.parquet(write_table(_labelled(spark, data_dir).withColumn("event_timestamp", end), folder + "/features"))
    votes = rows.select("customer_id", *MEMBER_FEATURES, "label")
    for kind in kinds:
        model = models.fit_churn(rows.where(models.last_digit_even()), MEMBER_FEATURES, kind)
        model.write().save(f"{folder}/models/{kind}")
        votes = models.score_churn(model, votes, votes.columns, f"vote_{kind}")
    mean = sum(F.col(f"vote_{kind}") for kind in kinds) / len(kinds)
    scored = spark.read.parquet(write_table(votes.select("customer_id", "label", "n_subscriptions", "tenure", mean.alias("churn_30")), folder + "/votes"))
    acts = segments.churn_interventions(scored.select("customer_id", F.col("churn_30").alias("churn_prob_30")),
                                        scored.select("customer_id", F.col("n_subscriptions").alias("frequency"), F.col("tenure").alias("T")))
    later = [(1 - F.pow(1 - F.col("churn_30"), F.lit(days / 30))).alias(f"churn_{days}") for days in (60, 90, 180, 365)]
    out = scored.join(acts, "customer_id").select("customer_id", "churn_30", *later, F.col("risk_band").alias("risk_tier"), "level", "intervention", "serial_churner")
    table = spark.read.parquet(write_table(out, folder + "/scored_members"))
    held_out = scored.where(models.last_digit_odd())
    quality = table.agg(F.count("*").alias("members"), *[F.avg(c).alias(f"mean_{c}") for c in table.columns if c.startswith("churn_")])
    write_json_report(quality.withColumns({"roc_auc": F.lit(roc_auc(held_out, "churn_30", "label")).cast("double"),
                                           "accuracy": F.lit(accuracy(held_out, "churn_30", "label")).cast("double")}), folder + "/report")
    return table


def soft_vote_churn(spark: SparkSession, data_dir: str, weights: dict[str, float] | None = None) -> DataFrame:
    """Boosted trees, a random forest and a logistic model, each fitted on even ids, by mean vote."""
    rows = _labelled(spark, data_dir)
    train = rows.where(models.last_digit_even())
    scores = {}
    for kind in ("gbt", "rf", "logistic"):
        m = models.fit_churn(train, CHURN_FEATURES, kind)
        scores[kind] = models.score_churn(m, rows, ["customer_id"])
    return models.soft_vote(scores, weights=weights)


def tune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold cross-validated grid over tree depth and step size of boosted trees, by ROC AUC."""
    train = models.in_few_tasks(_labelled(spark, data_dir).where(models.last_digit_even()))
    gbt = models.classifier("gbt").setMaxIter(20)
    pipe = models.pipeline(CHURN_FEATURES, gbt)
    grid = ParamGridBuilder().addGrid(gbt.maxDepth, [3, 5]).addGrid(gbt.stepSize, [0.05, 0.2]).build()
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, numFolds=3, seed=42, parallelism=len(grid),
                        evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC"))
    fitted = cv.fit(train)
    metrics = list(fitted.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: metrics[i])
    rows = [(int(p[gbt.maxDepth]), float(p[gbt.stepSize]), float(m), i == best)
            for i, (p, m) in enumerate(zip(grid, metrics))]
    return spark.createDataFrame(rows, "max_depth int, step_size double, mean_auc double, best boolean")


def calibration_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration of a logistic churn model on subscription history against the engagement label."""
    subs = media_plans.subscription_features(spark, data_dir).select(
        "customer_id", "n_subscriptions", F.col("last_churned").cast("double").alias("last_churned"),
        F.datediff(F.lit(_log_end(spark, data_dir)), F.col("first_start")).cast("double").alias("tenure_days"))
    labels = media_plans.engagement_churn_label(spark, data_dir).select("customer_id", "label")
    rows = subs.join(labels, "customer_id").withColumn("label", F.col("label").cast("double"))
    feats = ["n_subscriptions", "last_churned", "tenure_days"]
    model = models.fit_churn(rows.where(models.last_digit_even()).fillna(0.0), feats, "logistic")
    scored = models.score_churn(model, rows.where(models.last_digit_odd()).fillna(0.0), ["customer_id", "label"])
    return models.calibration_bins(scored, "churn_prob", "label", 10, 0.1)


def feature_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql.types import NumericType
    table = media_plans.customer_feature_table(spark, data_dir)
    numeric = [f.name for f in table.schema.fields if isinstance(f.dataType, NumericType)]
    means = table.agg(*[F.avg(c).alias(c) for c in numeric])
    stack = ", ".join(f"'{c}', `{c}`" for c in numeric)
    out = means.selectExpr(f"stack({len(numeric)}, {stack}) as (column_name, mean)")
    warn = (F.col("column_name") == "tvod_spend") & F.coalesce(F.col("mean") < 0, F.lit(False))
    return out.select("column_name", F.col("mean").cast("double"), warn.alias("warning"))


# ------------------------------------------------------------------ spend and value

def _window_end(spark: SparkSession, data_dir: str) -> dt.date:
    tx = media_plans.raw(spark, data_dir, "member_transactions")
    return tx.agg(F.max(media.parse_day_number(F.col("transaction_date")))).collect()[0][0]


def spend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features before the last 365 days and the spend (title purchases and payments) inside them."""
    end = _window_end(spark, data_dir)
    cutoff = (end - dt.timedelta(days=364)).isoformat()
    feats = media_plans.customer_features(spark, data_dir, before=cutoff)
    paid = (media_plans.raw(spark, data_dir, "member_transactions")
            .where(media.parse_day_number(F.col("transaction_date")) >= F.lit(cutoff).cast("date"))
            .groupBy(F.col("msno").alias("customer_id")).agg(F.sum("actual_amount_paid").alias("paid")))
    titles = (media_plans.purchases(spark, data_dir).where(F.col("transaction_date") >= F.lit(cutoff).cast("date"))
              .groupBy("customer_id").agg(F.sum("amount_usd").alias("titles")))
    target = F.coalesce(F.col("paid"), F.lit(0.0)) + F.coalesce(F.col("titles"), F.lit(0.0))
    return (feats.join(paid, "customer_id", "left").join(titles, "customer_id", "left")
            .withColumn("spend_12m", F.greatest(target, F.lit(0.0))).drop("paid", "titles"))


SPEND_FEATURES = media_plans.FEATURE_COLUMNS


def fit_tweedie_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = spend_rows(spark, data_dir).persist()
    model = models.fit_tweedie(rows.where(models.last_digit_even()), SPEND_FEATURES, "spend_12m", 1.5)
    out = model.transform(rows).select("customer_id", F.greatest(F.col("prediction"), F.lit(0.0))
                                       .alias("predicted_spend"))
    return out


def active_months(dur: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Months between two days in which each member had a membership; it ends ``T`` days after its start."""
    stop = F.least(F.date_add("first_start", F.col("T").cast("int")), F.lit(end))
    months = F.months_between(stop, F.greatest("first_start", F.lit(start)))
    return dur.select("customer_id", F.greatest(F.lit(0.0), months).alias("tenure_months"))


def revenue_stream_clv(spark: SparkSession, data_dir: str, monthly_price: float = 14.99) -> DataFrame:
    """Media value from three streams: subscription tenure, advertising, and modelled title spend.

    clv_12 is half the observed stream value of the last year (months of membership in it
    at the monthly price plus ad revenue at each impression's CPM) and half
    the Tweedie spend prediction; 24 and 36 months scale it by 1.8 and 2.5;
    the band is plus or minus 20 percent.
    """
    end = _window_end(spark, data_dir)
    start = end - dt.timedelta(days=364)
    tenure = active_months(survival_plans.subscription_durations(spark, data_dir), start, end)
    ads = (media_plans.raw(spark, data_dir, "ad_impressions")
           .where(F.col("event_timestamp") >= F.lit(start).cast("timestamp_ntz"))
           .groupBy("customer_id").agg((F.sum("cpm_usd") / 1000.0).alias("ad_value")))
    spend = fit_tweedie_spend(spark, data_dir)
    j = (spend.join(tenure, "customer_id", "left").join(ads, "customer_id", "left")
         .fillna(0.0, ["tenure_months", "ad_value"]))
    clv12 = 0.5 * (F.col("tenure_months") * monthly_price + F.col("ad_value")) + 0.5 * F.col("predicted_spend")
    return j.select("customer_id", "tenure_months", "ad_value", "predicted_spend", clv12.alias("clv_12"),
                    (clv12 * 1.8).alias("clv_24"), (clv12 * 2.5).alias("clv_36"),
                    (clv12 * 0.8).alias("clv_12_low"), (clv12 * 1.2).alias("clv_12_high"),
                    (clv12 / 12).alias("monthly_value"))


# ------------------------------------------------------------------ sequences and survival curves

def fit_sequence_churn(spark: SparkSession, data_dir: str, hidden: int = 32) -> DataFrame:
    """A feed-forward network over the flat 90-day engagement tensor (NaN and infinity become 0)."""
    t = media_plans.engagement_tensors(spark, data_dir)
    clean = F.transform("tensor", lambda v: F.when(F.isnan(v) | (F.abs(v) == float("inf")), 0.0).otherwise(v))
    rows = t.select("customer_id", F.col("label").cast("double").alias("label"),
                    array_to_vector(clean).alias("features")).persist()
    width = 90 * len(media.ENGAGEMENT_METRICS)
    mlp = MultilayerPerceptronClassifier(layers=[width, hidden, 2], maxIter=200, seed=42, blockSize=128)
    model = mlp.fit(rows.where(models.last_digit_even()))
    out = model.transform(rows).select("customer_id", models.positive_probability(rows).alias("churn_prob"))
    return out.withColumn("predicted", F.col("churn_prob") > 0.5)


def fit_survival_forest(spark: SparkSession, data_dir: str, period_days: int = 30, periods: int = 12,
                        learner: str = "forest") -> DataFrame:
    """Discrete-time survival curves from a random forest over member-period rows.

    Each member becomes one row per 30-day period it was observed; the last row of a churned member is an
    event. The forest learns the per-period hazard from the features and the
    period number, and each member's curve is the running product of one
    minus its hazards.
    """
    dur = survival_plans.subscription_durations(spark, data_dir)
    feats = media_plans.customer_feature_table(spark, data_dir)
    base = stored(dur.join(feats, "customer_id").withColumn("n_periods", F.ceil(F.col("T") / period_days)), "member_periods")
    k = F.explode(F.sequence(F.lit(1), F.greatest(F.col("n_periods"), F.lit(1)).cast("int")))
    pp = base.select("*", k.alias("period")).withColumn(
        "label", ((F.col("E") == 1) & (F.col("period") == F.col("n_periods"))).cast("double"))
    cols = CHURN_FEATURES + ["period"]
    if learner == "forest":
        est = RandomForestClassifier(numTrees=60, maxDepth=6, seed=42, labelCol="label")
    else:
        est = MultilayerPerceptronClassifier(layers=[len(cols), 16, 2], maxIter=200, seed=42, labelCol="label")
    # The network needs scaled inputs; the scaler is fitted inside the same pipeline.
    model = models.scorable(models.pipeline(cols, est, scale=(learner != "forest")).fit(pp.where(models.last_digit_even())))
    grid = base.select("customer_id", *CHURN_FEATURES, F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("period"))
    haz = model.transform(grid).select(
        "customer_id", "period", models.positive_probability(grid).alias("hazard"))
    curves = haz.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("period", "hazard"))).alias("h"))
    surv = F.transform(F.col("h"), lambda s, i: F.aggregate(
        F.slice(F.col("h"), 1, i + 1), F.lit(1.0), lambda acc, x: acc * (F.lit(1.0) - x["hazard"])))
    out = curves.select("customer_id", surv.alias("survival"))
    median = F.array_position(F.transform("survival", lambda s: s <= 0.5), True)
    return out.select("customer_id", "survival",
                      F.when(median > 0, median).cast("int").alias("median_period"))


# ------------------------------------------------------------------ explanations

def shapley_values(spark: SparkSession, data_dir: str, background_size: int = 100) -> DataFrame:
    """Per-customer additive attributions of a logistic churn model, in log-odds.

    The background set is the ``background_size`` training members with the
    smallest hash of their id: a fixed, seedless sample of known size.
    """
    rows = _labelled(spark, data_dir)
    train = rows.where(models.last_digit_even())
    model = models.fit_churn(train, CHURN_FEATURES, "logistic")
    background = train.orderBy(F.xxhash64("customer_id"), "customer_id").limit(background_size)
    return models.linear_shapley(model, rows, background, CHURN_FEATURES)


# ------------------------------------------------------------------ retail value refinement and monitoring

def _retail_holdout(spark: SparkSession, data_dir: str, days: int = 365):
    tx = retail_plans.transactions(spark, data_dir)
    end = tx.agg(F.max(F.to_date("transaction_dt"))).collect()[0][0]
    cutoff = end - dt.timedelta(days=days)
    calib = tx.where(F.to_date("transaction_dt") <= F.lit(cutoff))
    r = retail.rfm_summary(calib, cutoff.isoformat())
    actual = (tx.where(F.to_date("transaction_dt") > F.lit(cutoff)).groupBy("customer_id")
              .agg(F.sum("amount_usd").alias("actual")))
    scored = clv.clv_scores(r, retail_plans.FIXED_BGNBD, retail_plans.FIXED_GAMMA_GAMMA, horizons=(12,))
    return (scored.join(actual, "customer_id", "left").fillna(0.0, ["actual"])
            .withColumn("engagement_score", F.col("frequency") / (F.col("T") / 30.0 + 1.0)))


def accuracy_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """12-month value predicted a year before the end of the data against what customers then spent."""
    return models.value_accuracy(_retail_holdout(spark, data_dir), "actual", "clv_12")


def fit_stacked_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees over alive probability, expected purchases, base value and engagement, against later spend."""
    from pyspark.ml.regression import GBTRegressor
    rows = stored(_retail_holdout(spark, data_dir), "fit_stacked_clv")
    feats = ["p_alive", "expected_purchases_360", "clv_12", "engagement_score"]
    gbt = GBTRegressor(labelCol="actual", featuresCol="features", maxIter=50, maxDepth=4, seed=42)
    model = models.pipeline(feats, gbt).fit(rows.where(models.last_digit_even()))
    return model.transform(rows).select("customer_id", F.col("clv_12").alias("base_clv"),
                                        F.col("prediction").alias("stacked_clv"), "actual")


def _logistic_churn(spark: SparkSession, data_dir: str):
    rows = _labelled(spark, data_dir)
    model = models.fit_churn(rows.where(models.last_digit_even()), CHURN_FEATURES, "logistic")
    return rows, model


def local_surrogates(spark: SparkSession, data_dir: str, samples: int = 64, top: int = 10,
                     width: float = 0.75, seed: int = 42) -> DataFrame:
    """Weighted local linear explanations of the boosted churn model around each customer.

    Every customer gets ``samples`` perturbed copies (Gaussian noise scaled
    by each feature's deviation, drawn from a seed and the customer id), the
    model scores them in one distributed ``transform``, and a weighted least
    squares fit per customer is assembled from one grouped aggregate of
    X'WX and X'Wy, then solved in an Arrow-batched function. The ``top``
    features by absolute coefficient are returned per customer.
    """
    rows = _labelled(spark, data_dir)
    model = models.fit_churn(rows.where(models.last_digit_even()), CHURN_FEATURES, "gbt")
    p = len(CHURN_FEATURES)
    stds = rows.agg(*[F.stddev_pop(c).alias(c) for c in CHURN_FEATURES]).collect()[0]
    k = F.explode(F.sequence(F.lit(0), F.lit(samples - 1))).alias("__s")
    pert = rows.select("customer_id", *CHURN_FEATURES, k)
    zs = [F.when(F.col("__s") == 0, F.lit(0.0)).otherwise(F.randn(seed + i)) for i in range(p)]
    pert = pert.select("customer_id", *[(F.col(c) + z * F.lit(float(stds[c] or 0.0))).alias(c)
                                        for c, z in zip(CHURN_FEATURES, zs)],
                       *[z.alias(f"__z{i}") for i, z in enumerate(zs)])
    scored = model.transform(pert).select("customer_id", *[f"__z{i}" for i in range(p)],
                                          models.positive_probability(pert).alias("y"))
    dist2 = sum(F.col(f"__z{i}") * F.col(f"__z{i}") for i in range(p)) / F.lit(float(p))
    w = F.exp(-dist2 / F.lit(width * width))
    xs = [F.lit(1.0)] + [F.col(f"__z{i}") for i in range(p)]
    aggs = []
    for a in range(p + 1):
        aggs.append(F.sum(w * xs[a] * F.col("y")).alias(f"b{a}"))
        for b in range(a, p + 1):
            aggs.append(F.sum(w * xs[a] * xs[b]).alias(f"g{a}_{b}"))
    per = scored.groupBy("customer_id").agg(*aggs)
    names = ["intercept"] + CHURN_FEATURES

    def solve(frames):
        import numpy as np
        import pandas as pd
        for pdf in frames:
            g = np.zeros((len(pdf), p + 1, p + 1))
            for a in range(p + 1):
                for b in range(a, p + 1):
                    g[:, a, b] = g[:, b, a] = pdf[f"g{a}_{b}"]
            rhs = pdf[[f"b{a}" for a in range(p + 1)]].to_numpy()
            coef = np.linalg.solve(g + 1e-6 * np.eye(p + 1), rhs[:, :, None])[:, :, 0]
            order = np.argsort(-np.abs(coef[:, 1:]), axis=1, kind="stable")[:, :top] + 1
            kept = order.shape[1]
            yield pd.DataFrame({"customer_id": np.repeat(pdf["customer_id"].to_numpy(), kept), "feature": np.array(names)[order.ravel()],
                                "coef": np.take_along_axis(coef, order, axis=1).ravel(), "rank": np.tile(np.arange(1, kept + 1), len(pdf)),
                                "intercept": np.repeat(coef[:, 0], kept)})

    from patronage.session import ship_package
    ship_package(spark)
    return per.mapInPandas(solve, "customer_id string, feature string, coef double, rank int, intercept double")


def explanation_quality(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Faithfulness and consistency of the churn model's Shapley attributions, one row.

    ``faithfulness`` is the mean absolute change of the churn probability when each
    customer's ``top`` features by attribution are set to zero, for the mean
    probability. ``consistency`` is the mean attribution distance for the feature
    distance to each customer's nearest neighbour, over the ``compared`` ones that
    differ from theirs.
    """
    rows, model = _logistic_churn(spark, data_dir)
    background = rows.where(models.last_digit_even()).orderBy(F.xxhash64("customer_id"), "customer_id").limit(100)
    phi = models.linear_shapley(model, rows, background, CHURN_FEATURES)
    names = [f"phi_{c}" for c in CHURN_FEATURES]
    ranked = F.array_sort(F.array(*[F.struct(-F.abs(F.col(n)), F.lit(c).alias("feature")) for n, c in zip(names, CHURN_FEATURES)]))
    most = phi.select("customer_id", F.slice(ranked, 1, top)["feature"].alias("most"))
    zeroed = rows.join(most, "customer_id").withColumns({c: F.when(F.array_contains("most", c), F.lit(0).cast(rows.schema[c].dataType)).otherwise(F.col(c)) for c in CHURN_FEATURES})
    before = models.score_churn(model, rows, ["customer_id"], "before")
    after = models.score_churn(model, zeroed, ["customer_id"], "after")
    change = F.avg(F.abs(F.col("before") - F.col("after"))) / (F.avg(F.abs("before")) + 1e-9)
    faithful = before.join(after, "customer_id").agg(change.alias("faithfulness"))
    scaled = models.standardize(rows.select("customer_id", *CHURN_FEATURES), "customer_id")
    return faithful.crossJoin(neighbours.explanation_consistency(scaled, phi, "customer_id", CHURN_FEATURES, names))


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled churn features with as many members who stay as who leave, by new rows between near neighbours."""
    return neighbours.oversample_minority(_labelled(spark, data_dir), "customer_id", CHURN_FEATURES)


# ------------------------------------------------------------------ the same results in SQL
# The same results stated in plain SQL over the raw tables, used to check the jobs.

STANDARDIZE_PLAYBACK_SQL = f"""
WITH f AS ({media_plans.PLAYBACK_FEATURES_SQL})
SELECT customer_id,
       COALESCE((total_buffering_sec - AVG(total_buffering_sec) OVER ()) / NULLIF(STDDEV_POP(total_buffering_sec) OVER (), 0),
                CASE WHEN total_buffering_sec IS NOT NULL THEN 0.0 END) AS total_buffering_sec,
       COALESCE((mean_startup_sec - AVG(mean_startup_sec) OVER ()) / NULLIF(STDDEV_POP(mean_startup_sec) OVER (), 0),
                CASE WHEN mean_startup_sec IS NOT NULL THEN 0.0 END) AS mean_startup_sec,
       COALESCE((total_errors - AVG(total_errors) OVER ()) / NULLIF(STDDEV_POP(total_errors) OVER (), 0),
                CASE WHEN total_errors IS NOT NULL THEN 0.0 END) AS total_errors,
       COALESCE((mean_bitrate_kbps - AVG(mean_bitrate_kbps) OVER ()) / NULLIF(STDDEV_POP(mean_bitrate_kbps) OVER (), 0),
                CASE WHEN mean_bitrate_kbps IS NOT NULL THEN 0.0 END) AS mean_bitrate_kbps,
       COALESCE((mean_rebuffer_ratio - AVG(mean_rebuffer_ratio) OVER ())
                    / NULLIF(STDDEV_POP(mean_rebuffer_ratio) OVER (), 0),
                CASE WHEN mean_rebuffer_ratio IS NOT NULL THEN 0.0 END) AS mean_rebuffer_ratio,
       COALESCE((n_sessions - AVG(n_sessions) OVER ()) / NULLIF(STDDEV_POP(n_sessions) OVER (), 0),
                CASE WHEN n_sessions IS NOT NULL THEN 0.0 END) AS n_sessions
FROM f
"""


def fit_neural_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrete-time survival curves from a small neural network over member-period rows."""
    return fit_survival_forest(spark, data_dir, learner="neural")

"""Supervised models on customer tables, fitted with Spark MLlib.

Each fit is an MLlib pipeline (feature assembly, optional scaling, the
estimator), so scaling is learnt on training rows only and the same fitted
pipeline scores every row. Hold-out rows are chosen by a rule on the
customer id (its last digit), which needs no random numbers and no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.session import run_folder, ship_package


def last_digit_even(id_col: str = "customer_id") -> Column:
    """True for ids ending in an even digit: the training side of a fixed split."""
    last = F.substring(F.col(id_col), -1, 1)
    return last.isin("0", "2", "4", "6", "8")


def last_digit_odd(id_col: str = "customer_id") -> Column:
    last = F.substring(F.col(id_col), -1, 1)
    return last.isin("1", "3", "5", "7", "9")


def classifier(kind: str, label: str = "label", seed: int = 42):
    """One of the churn classifiers: ``gbt`` (boosted trees), ``rf`` or ``logistic``."""
    if kind == "gbt":
        return GBTClassifier(labelCol=label, featuresCol="features", maxIter=50, maxDepth=4, stepSize=0.1,
                             seed=seed)
    if kind == "rf":
        return RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=100, maxDepth=6, seed=seed)
    if kind == "logistic":
        return LogisticRegression(labelCol=label, featuresCol="features", maxIter=100, regParam=0.01)
    raise ValueError(f"unknown classifier {kind!r}")


def pipeline(features: list[str], estimator, scale: bool = False) -> Pipeline:
    stages = [VectorAssembler(inputCols=features, outputCol="raw_features" if scale else "features",
                              handleInvalid="keep")]
    if scale:
        stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True))
    stages.append(estimator)
    return Pipeline(stages=stages)


def in_few_tasks(rows: DataFrame, per_task: int = 100_000) -> DataFrame:
    """The same rows in no more tasks than one for every ``per_task`` of them.

    Boosted trees take a job for every level of every tree. On small tables, handing
    out its tasks takes far longer than reading their rows.
    """
    return rows.coalesce(max(1, math.ceil(rows.count() / per_task)))


def positive_probability(scored: DataFrame) -> Column:
    """Probability of the label 1; it is 0 from a model that saw no such row."""
    return F.coalesce(F.get(vector_to_array(F.col("probability")), F.lit(1)), F.lit(0.0))


def fit_churn(train: DataFrame, features: list[str], kind: str = "gbt", label: str = "label") -> PipelineModel:
    return scorable(pipeline(features, classifier(kind, label), scale=(kind == "logistic")).fit(train))


def scorable(model: PipelineModel) -> PipelineModel:
    """The same model without the summary of its training, which it would send to every task.

    The summary holds the session, and a session that has observed a query
    can't be sent. A stored and loaded model has none.
    """
    if not getattr(model.stages[-1], "hasSummary", False):
        return model
    folder = run_folder(SparkSession.active(), "models")
    model.write().save(folder)
    return PipelineModel.load(folder)


def score_churn(model: PipelineModel, rows: DataFrame, keep: list[str], name: str = "churn_prob") -> DataFrame:
    return model.transform(rows).select(*keep, positive_probability(rows).alias(name))


def attach_scores(base: DataFrame, scores: DataFrame, key: str, column: str, default: float) -> DataFrame:
    """Every row of ``base`` with its score; rows that no model scored get the default."""
    return base.join(scores.select(key, column), key, "left").withColumn(column, F.coalesce(column, F.lit(default)))


def soft_vote(scores: dict[str, DataFrame], key: str = "customer_id", weights: dict[str, float] | None = None,
              column: str = "churn_prob") -> DataFrame:
    """Weighted mean of several models' probabilities per key (equal weights by default)."""
    weights = weights or {name: 1.0 for name in scores}
    total = sum(weights.values())
    out = None
    for name, df in scores.items():
        part = df.select(key, F.col(column).alias(f"prob_{name}"))
        out = part if out is None else out.join(part, key)
    vote = sum(F.col(f"prob_{n}") * F.lit(weights[n] / total) for n in scores)
    return out.withColumn("vote_prob", vote).withColumn("predicted", F.col("vote_prob") > 0.5)


def tweedie_deviance(y: Column, mu: Column, power: float = 1.5) -> Column:
    """Unit deviance of the Tweedie family with 1 < power < 2."""
    p = power
    return 2.0 * (F.pow(F.greatest(y, F.lit(0.0)), 2 - p) / ((1 - p) * (2 - p))
                  - y * F.pow(mu, 1 - p) / (1 - p) + F.pow(mu, 2 - p) / (2 - p))


@dataclass(frozen=True)
class TweedieModel:
    """A fitted log-link model over scaled features; ``transform`` adds the expected value as ``prediction``."""

    features: list[str]
    means: list[float]
    deviations: list[float]
    coefficients: list[float]
    intercept: float
    converged: bool

    def transform(self, rows: DataFrame) -> DataFrame:
        eta = F.lit(self.intercept)
        for c, mean, deviation, b in zip(self.features, self.means, self.deviations, self.coefficients):
            eta = eta + F.lit(b) * (_number(c) - F.lit(mean)) / F.lit(deviation)
        return rows.withColumn("prediction", F.exp(eta))


def _number(column: str) -> Column:
    return F.coalesce(F.col(column).cast("double"), F.lit(0.0))


def fit_tweedie(train: DataFrame, features: list[str], label: str, power: float = 1.5, reg: float = 1e-4, tol: float = 1e-8) -> TweedieModel:
    """Log-link Tweedie model with 1 < power < 2, by Newton steps that are shortened until the fit improves.

    The deviance is convex in the coefficients, so shortened steps always end at its
    minimum, where full ones can run off on features with long tails. Each step is
    one Spark job: every partition sums the deviance, its slope and its
    curvature at a few step lengths.
    """
    ship_package(train.sparkSession)
    rows = train.select(*[_number(c).alias(f"x{i}") for i, c in enumerate(features)], F.greatest(_number(label), F.lit(0.0)).alias("y"))
    stats = rows.agg(F.avg("y"), *[F.avg(f"x{i}") for i in range(len(features))], *[F.stddev_samp(f"x{i}") for i in range(len(features))]).first()
    if not stats[0]:
        raise ValueError(f"no training row has a positive {label}")
    means, deviations = np.array(stats[1:len(features) + 1]), np.array([d or float("inf") for d in stats[len(features) + 1:]])
    size = len(features) + 1

    def sums(points: list[np.ndarray]) -> list[tuple[float, float, np.ndarray, np.ndarray]]:
        """Per point: mean half deviance up to a constant, mean weight, slope and curvature."""
        def partial(batches):
            total = np.zeros((len(points), 3 + size + size * size))
            for batch in batches:
                *x, y = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                x = np.column_stack([np.ones(len(y)), (np.column_stack(x) - means) / deviations])
                for k, point in enumerate(points):
                    with np.errstate(over="ignore", invalid="ignore"):
                        eta = x @ point
                        paid, weight = y * np.exp((1 - power) * eta), np.exp((2 - power) * eta)
                        curved = (power - 1) * paid + (2 - power) * weight
                        total[k] += np.concatenate([[len(y), np.sum(paid / (power - 1) + weight / (2 - power)), weight.sum()],
                                                    x.T @ (weight - paid), (x.T @ (x * curved[:, None])).ravel()])
            yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "total": total.ravel()})

        found = rows.mapInArrow(partial, "at bigint, total double").groupBy("at").agg(F.sum("total")).collect()
        total = np.array([v for _, v in sorted(map(tuple, found))]).reshape(len(points), -1)
        return [(t[1] / t[0], t[2] / t[0], t[3:3 + size] / t[0], t[3 + size:].reshape(size, size) / t[0]) for t in total]

    free = np.r_[0.0, np.ones(size - 1)]  # the intercept isn't held back
    theta = np.r_[math.log(stats[0]), np.zeros(size - 1)]
    loss, weight, slope, curvature = sums([theta])[0]
    converged, reach = False, 1.0
    for _ in range(100):
        hold = reg * weight * free
        step = -np.linalg.solve(curvature + np.diag(hold + 1e-12), slope + hold * theta)
        if np.max(np.abs(step)) < tol * max(1.0, np.max(np.abs(theta))):
            converged = True
            break
        trials = [theta + reach * s * step for s in (1.0, 0.5, 0.25, 0.1)]
        tried = sums(trials)
        losses = [t[0] + np.sum(hold * p * p) / 2 for p, t in zip(trials, tried)]
        best = min(range(len(trials)), key=lambda k: losses[k] if np.isfinite(tried[k][3]).all() and math.isfinite(losses[k]) else math.inf)
        if not losses[best] <= (loss + np.sum(hold * theta * theta) / 2) * (1 + 1e-13):
            reach /= 16
            if reach < 1e-9:
                break
            continue
        theta, (loss, weight, slope, curvature), reach = trials[best], tried[best], 1.0
    return TweedieModel(features, means.tolist(), deviations.tolist(), theta[1:].tolist(), float(theta[0]), converged)


def standardize(df: DataFrame, key: str) -> DataFrame:
    """Z-score every numeric column (population deviation, nulls left out); constant columns become 0."""
    from pyspark.sql.types import NumericType
    numeric = [f.name for f in df.schema.fields if f.name != key and isinstance(f.dataType, NumericType)]
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in numeric],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in numeric]).collect()[0]
    cols = [F.col(key)]
    for c in numeric:
        mu, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mu is None:
            cols.append(F.col(c).cast("double").alias(c))
        elif not sd:
            cols.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
        else:
            cols.append(((F.col(c) - F.lit(mu)) / F.lit(sd)).cast("double").alias(c))
    return df.select(*cols)


def linear_shapley(model: PipelineModel, rows: DataFrame, background: DataFrame, features: list[str],
                   key: str = "customer_id") -> DataFrame:
    """Exact Shapley values of a logistic pipeline in log-odds, against a background set.

    For a linear margin with independent features, feature j's attribution
    is coef_j * (z_j - mean of z_j over the background), where z is the scaled
    feature; base value plus the attributions equals the customer's log-odds.
    The background means are one small aggregate.
    """
    scaler = model.stages[1]
    lr = model.stages[-1]
    mean = scaler.mean.toArray() if scaler.getWithMean() else [0.0] * len(features)
    std = scaler.std.toArray()
    coef = lr.coefficients.toArray()

    def z(c: str, i: int) -> Column:
        return F.when(F.lit(std[i]) > 0, (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(mean[i])) / F.lit(std[i])) \
            .otherwise(F.lit(0.0))

    bg = background.agg(*[F.avg(z(c, i)).alias(c) for i, c in enumerate(features)]).collect()[0]
    base = float(lr.intercept) + sum(float(coef[i]) * float(bg[c] or 0.0) for i, c in enumerate(features))
    phis = [(F.lit(float(coef[i])) * (z(c, i) - F.lit(float(bg[c] or 0.0)))).alias(f"phi_{c}")
            for i, c in enumerate(features)]
    out = rows.select(key, F.lit(base).alias("base_value"), *phis)
    total = sum(F.col(f"phi_{c}") for c in features)
    return out.withColumn("log_odds", F.col("base_value") + total).withColumn(
        "churn_prob", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("log_odds"))))


def calibration_bins(scored: DataFrame, prob: str, label: str, bins: int = 10, alert_gap: float = 0.1) -> DataFrame:
    """Observed rate against mean predicted probability in equal-width probability bins."""
    b = F.least(F.floor(F.col(prob) * bins), F.lit(bins - 1)).cast("int")
    per = scored.groupBy(b.alias("bin")).agg(
        F.count("*").alias("n"), F.avg(prob).alias("mean_predicted"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"))
    per = per.withColumn("gap", F.abs(F.col("observed_rate") - F.col("mean_predicted")))
    mean_gap = per.agg(F.avg("gap")).collect()[0][0]
    return per.withColumn("mean_gap", F.lit(mean_gap)).withColumn(
        "alert", F.lit(mean_gap is not None and mean_gap > alert_gap)).orderBy("bin")


def value_accuracy(df: DataFrame, actual: str, predicted: str, mape_limit: float = 0.5,
                   r2_limit: float = 0.3) -> DataFrame:
    """MAPE (over non-zero actuals), R squared, MAE and RMSE in one aggregate, with a status."""
    err = F.col(predicted) - F.col(actual)
    r = df.agg(F.count("*").alias("n"),
               F.avg(F.when(F.col(actual) != 0, F.abs(err / F.col(actual)))).alias("mape"),
               F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
               F.sum(err * err).alias("sse"), F.var_pop(actual).alias("var"))
    r2 = F.when(F.col("var") > 0, F.lit(1.0) - F.col("sse") / (F.col("var") * F.col("n")))
    out = r.select("n", "mape", r2.alias("r2"), "mae", "rmse")
    degraded = (F.col("mape") > mape_limit) | (F.col("r2") < r2_limit)
    return out.withColumn("status", F.when(degraded, "degraded").otherwise("healthy"))


def safe_log(x: float) -> float:
    return math.log(x) if x > 0 else float("-inf")

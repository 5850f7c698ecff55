"""Classifier and regression metrics computed as aggregates.

ROC points and AUC come from counts per distinct score and running sums in
score order (``running_totals``), so no pair of rows is ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.ranking import running_totals


def _score_counts(scored: DataFrame, score: str, label: str) -> DataFrame:
    return (scored.groupBy(F.col(score).cast("double").alias("s"))
            .agg(F.count_if(F.col(label) == 1).cast("double").alias("pos"),
                 F.count_if(F.col(label) == 0).cast("double").alias("neg")))


def roc_curve(scored: DataFrame, score: str, label: str) -> DataFrame:
    """(threshold, fpr, tpr) per distinct score, rates of rows scoring at least the threshold."""
    spark = scored.sparkSession
    counts = _score_counts(scored, score, label)
    tot = counts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).collect()[0]
    p, n = float(tot["p"] or 0), float(tot["n"] or 0)
    cum = running_totals(counts, "s", ["pos", "neg"], descending=True)
    pts = cum.select(F.col("s").alias("threshold"),
                     (F.col("cum_neg") / F.lit(n) if n else F.lit(None).cast("double")).alias("fpr"),
                     (F.col("cum_pos") / F.lit(p) if p else F.lit(None).cast("double")).alias("tpr"))
    top = spark.createDataFrame([(float("inf"), 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return pts.unionByName(top)


def roc_auc(scored: DataFrame, score: str, label: str) -> float | None:
    """Probability that a positive outscores a negative, ties counting one half."""
    counts = _score_counts(scored, score, label)
    cum = running_totals(counts, "s", ["neg"], descending=False)
    r = cum.agg(F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + 0.5 * F.col("neg"))).alias("u"),
                F.sum("pos").alias("p"), F.sum("neg").alias("n")).collect()[0]
    if not r["p"] or not r["n"]:
        return None
    return float(r["u"]) / (float(r["p"]) * float(r["n"]))


def accuracy(scored: DataFrame, score: str, label: str, threshold: float = 0.5) -> float | None:
    return scored.agg(F.avg(((F.col(score) > threshold).cast("int") == F.col(label)).cast("double"))).collect()[0][0]


def confusion_matrix(scored: DataFrame, score: str, label: str, threshold: float = 0.5) -> DataFrame:
    spark = scored.sparkSession
    counts = (scored.groupBy(F.col(label).cast("int").alias("actual"),
                             (F.col(score) > threshold).cast("int").alias("predicted"))
              .agg(F.count("*").alias("n")))
    cells = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    return cells.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def classification_report(cm: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class from a confusion matrix; macro F1 on each row."""
    spark = cm.sparkSession
    cells = {(int(r["actual"]), int(r["predicted"])): int(r["n"]) for r in cm.collect()}
    rows = []
    for c in (0, 1):
        tp = cells.get((c, c), 0)
        fp = sum(v for (a, p), v in cells.items() if p == c and a != c)
        fn = sum(v for (a, p), v in cells.items() if a == c and p != c)
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        rows.append([c, prec, rec, f1, tp + fn])
    macro = sum(r[3] for r in rows) / len(rows)
    return spark.createDataFrame([tuple(r) + (macro,) for r in rows],
                                 "class_label int, precision double, recall double, f1 double, "
                                 "support bigint, macro_f1 double")


def regression_metrics(df: DataFrame, truth: str, prediction: str) -> DataFrame:
    mean_truth = df.agg(F.avg(truth)).collect()[0][0]
    err = F.col(truth) - F.col(prediction)
    return df.agg(F.count("*").alias("n"), F.avg(F.abs(err)).alias("mae"),
                  (F.lit(1.0) - F.try_divide(F.sum(err * err), F.sum(F.pow(F.col(truth) - F.lit(mean_truth), 2))))
                  .alias("r2"))

"""Learnt text classifiers: language, sentiment, emotion and star rating.

Each model is an MLlib pipeline fitted on labelled texts: Unicode word
tokens (and, for language, character trigrams) hashed into a sparse vector,
IDF-weighted, then a multinomial logistic regression. Scoring is a
``transform`` on any DataFrame with a text column, so a fitted model tags
reviews and survey comments in parallel like any other column expression.
They are lightweight models, not pretrained transformers: they need labelled
texts and will not match a large pretrained model's quality.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_SPLIT = r"[^\p{L}\p{N}']+"

# Models read their text from this column whatever the input calls it.
TEXT = "__text"


def text_pipeline(text: str, label: str, char_grams: bool = False, reg: float = 0.01,
                  weight: str | None = None) -> Pipeline:
    """Tokens (plus optional character trigrams) -> hashed TF-IDF -> multinomial logistic regression."""
    stages = []
    stages.append(StringIndexer(inputCol=label, outputCol="__label", handleInvalid="skip",
                                stringOrderType="alphabetAsc"))
    stages.append(RegexTokenizer(inputCol=text, outputCol="__words", pattern=WORD_SPLIT, toLowercase=True))
    stages.append(HashingTF(inputCol="__words", outputCol="__wtf", numFeatures=1 << 16))
    stages.append(IDF(inputCol="__wtf", outputCol="__widf", minDocFreq=1))
    feature_cols = ["__widf"]
    if char_grams:
        stages.append(RegexTokenizer(inputCol=text, outputCol="__chars", pattern=".", gaps=False, toLowercase=True))
        stages.append(NGram(n=3, inputCol="__chars", outputCol="__tri"))
        stages.append(HashingTF(inputCol="__tri", outputCol="__ctf", numFeatures=1 << 14))
        stages.append(IDF(inputCol="__ctf", outputCol="__cidf", minDocFreq=1))
        feature_cols.append("__cidf")
    stages.append(VectorAssembler(inputCols=feature_cols, outputCol="__features"))
    lr = LogisticRegression(featuresCol="__features", labelCol="__label", family="multinomial", regParam=reg,
                            elasticNetParam=0.0, maxIter=60)
    if weight:
        lr = lr.setWeightCol(weight)
    stages.append(lr)
    return Pipeline(stages=stages)


def fit_text_model(train: DataFrame, text: str, label: str, char_grams: bool = False, reg: float = 0.01,
                   balanced: bool = False) -> PipelineModel:
    """Fit on rows with a non-null text and label; ``balanced`` weights classes by inverse frequency."""
    rows = train.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    weight = None
    if balanced:
        counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
        total = sum(counts.values())
        w = F.lit(0.0)
        for k, c in counts.items():
            w = F.when(F.col(label) == k, F.lit(total / (len(counts) * c))).otherwise(w)
        rows = rows.withColumn("__w", w)
        weight = "__w"
    rows = rows.withColumn(TEXT, F.col(text))
    return text_pipeline(TEXT, label, char_grams=char_grams, reg=reg, weight=weight).fit(rows)


def model_labels(model: PipelineModel) -> list[str]:
    return list(model.stages[0].labelsArray[0])


def score_text(model: PipelineModel, df: DataFrame, text: str, keep: list[str], classes: list[str],
               prefix: str = "p_") -> DataFrame:
    """Class probabilities as named columns, the winning label and its probability.

    Rows with a null text get null scores. ``classes`` fixes the output
    column order and the tie order (the first listed class wins a tie).
    """
    labels = model_labels(model)
    # The label indexer only matters for fitting; scoring rows need no label column.
    scorer = PipelineModel(stages=model.stages[1:])
    scored = scorer.transform(df.withColumn(TEXT, F.coalesce(F.col(text), F.lit(""))))
    probs = vector_to_array(F.col("probability"))
    cols = [F.col(k) for k in keep]
    named = []
    for c in classes:
        named.append((probs[labels.index(c)] if c in labels else F.lit(0.0)).alias(f"{prefix}{c}"))
    out = scored.select(*cols, *named)
    best = F.greatest(*[F.col(f"{prefix}{c}") for c in classes])
    label = None
    for c in reversed(classes):
        label = F.when(F.col(f"{prefix}{c}") == best, F.lit(c)) if label is None else \
            F.when(F.col(f"{prefix}{c}") == best, F.lit(c)).otherwise(label)
    return out.withColumn("label", label).withColumn("confidence", best)


def even_id(col: str) -> Column:
    return (F.col(col) % 2) == 0

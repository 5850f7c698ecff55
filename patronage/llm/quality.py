"""Document quality from the text and from where it was found, by hierarchical empirical Bayes.

A logistic model judges each text alone. Its verdicts over all documents are
then summed per host and per path, and turned into priors: a path's good share
is shrunk towards its host's, and a host's towards the whole corpus, the more so
the fewer documents it has. How far is estimated from the data, from the spread
between groups against the spread within them. A document's own verdict is
left out of its prior, so that it doesn't count twice.

Toxic documents are told by words that labelled documents use too often for
chance when they are toxic. Clean texts hold such a word now and then, the more
the longer they are, so the number of them is judged against the text's length,
and every stretch against what chance puts into one like it: a toxic passage
counts however much clean text surrounds it. A text without such words loses
nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from patronage.session import ship_package

#: The model learns from about this many labelled documents, chosen by a hash of the id.
TRAINING_ROWS = 20_000
#: Documents under this posterior probability of being good are rejected.
THRESHOLD = 0.5
SHAPE_FEATURES = 5
#: At most so many words mark toxic documents, the surest first.
TOXIC_WORDS = 2_000
#: Log-likelihood ratio from which a word's toxic share is no chance, even among a hundred thousand words.
SURE_RATIO = 30
#: Documents with a marked word are toxic at least in this share.
LEAST_SHARE = 0.8
#: A marked word makes toxicity at most so many times likelier: the words were chosen for being rare in clean texts, so their rate there looks too low.
MOST_EVIDENCE = 50
#: A text is toxic when fewer than this share of clean ones of its length hold marked words as close together as it does.
CHANCE = 3e-4
#: Lower-cases A-Z and turns every other ASCII byte but a-z into a space.
_LETTERS = bytes(i + 32 if 65 <= i <= 90 else i if 97 <= i <= 122 or i > 127 else 32 for i in range(256))


@dataclass(frozen=True)
class ToxicWords:
    """Words that mark toxic documents, their share of all words in toxic and in clean ones, and the odds that a document is toxic."""

    words: frozenset[bytes] = frozenset()
    toxic_rate: float = 0.0
    clean_rate: float = 0.0
    odds: float = 0.0

    def count(self, text: str | None) -> tuple[int, int]:
        """How many of a text's words are marked, and how many words it has."""
        words = plain_words(text)
        return sum(w in self.words for w in words), len(words)

    def clean(self, text: str | None) -> float:
        """Probability that a text isn't toxic, as a whole and in its worst stretch.

        As a whole, marked words fall like a Poisson process at either rate. A
        stretch is judged by the clean rate alone, as toxic ones differ in theirs.
        """
        words = plain_words(text) if self.words else []
        places = np.array([i for i, w in enumerate(words) if w in self.words])
        if not len(places):
            return 1.0
        evidence = len(places) * log(self.toxic_rate / self.clean_rate) - len(words) * (self.toxic_rate - self.clean_rate) + log(self.odds)
        chance = self._chance(places, len(words))
        return min(1 / (1 + exp(min(evidence, 700.0))), chance / (chance + CHANCE))

    def _chance(self, places: np.ndarray, words: int) -> float:
        """How many stretches a clean text of so many words is expected to hold that are as dense as the densest one here."""
        least, n = float("inf"), 1
        while True:  # the shortest stretches with 1, 2, 4, ... and all marked words
            length = int((places[n - 1:] - places[:len(places) - n + 1]).min()) + 1
            least = min(least, words * self.clean_rate * poisson_tail(n - 1, length * self.clean_rate))
            if n == len(places):
                return least
            n = min(2 * n, len(places))


def poisson_tail(least: int, mean: float) -> float:
    """Upper bound, close where it is small, of the probability of ``least`` or more events where ``mean`` are expected."""
    if least <= mean or not least:
        return 1.0
    return min(1.0, exp(least * log(mean) - mean - lgamma(least + 1)) / (1 - mean / (least + 1)))


def plain_words(text: str | None) -> list[bytes]:
    """Words of a text in lower case (A-Z alone), split at every other ASCII character."""
    return (text or "").encode().translate(_LETTERS).split()


def text_features(text: str | None) -> np.ndarray:
    """Share of each byte value (as square root), length, word length, repeated words and lines, upper-case share."""
    raw = (text or "").encode()
    shares = np.sqrt(np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256) / max(1, len(raw)))
    words, lines = raw.split(), raw.splitlines()
    shape = [np.log1p(len(words)) / 10, len(raw) / (len(words) + 1) / 10, len(set(words)) / (len(words) + 1),
             len(set(lines)) / (len(lines) + 1), float((shares[65:91] ** 2).sum())]
    return np.concatenate([shares, shape])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label, text in zip(batch.column("label").to_pylist(), batch.column("text")):
            words = [w.decode() for w in set(plain_words(text.as_py()))]
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(words), type=pa.int32()), pa.array(words, type=pa.string())], names=["label", "word"])


def _counts(batches: Iterator[pa.RecordBatch], toxic_words: ToxicWords) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marked, words = zip(*[toxic_words.count(t) for t in batch.column("text").to_pylist()]) if len(batch) else ((), ())
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(marked, type=pa.int64()), pa.array(words, type=pa.int64())], names=["label", "marked", "words"])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_features(t.as_py()) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, type=pa.list_(pa.float64()))], names=["label", "features"])


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``label`` and ``text`` of about ``training_rows`` labelled documents, chosen by a hash of the id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` ``doc_id`` and the column
    named by ``label`` (0 or 1; other rows are left out).
    """
    labels = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("label in (0, 1)").dropDuplicates(["doc_id"])
    share = min(1.0, training_rows / max(1, labels.count()))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * share)
    # About training_rows labels are drawn, whatever the input's size: small enough to broadcast, so that no text is shuffled.
    return docs.select("doc_id", "text").filter(drawn).join(F.broadcast(labels.filter(drawn)), "doc_id").select("label", "text")


def fit_toxic_words(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, most: int = TOXIC_WORDS) -> ToxicWords:
    """Learn the words that mark toxic documents.

    Input as for ``labelled_texts`` with the label ``toxic``. With labels of only
    one kind, or none, no word marks anything.
    """
    ship_package(docs.sparkSession)
    texts = labelled_texts(docs, labels, "toxic", training_rows).persist()
    try:
        n, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
        if not 0 < toxic < n:
            return ToxicWords()
        base, share = toxic / n, F.col("toxic") / F.col("seen")
        ratio = 2 * F.col("seen") * (share * F.log(share / base) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0))
        words = texts.mapInArrow(_words, "label int, word string").groupBy("word").agg(F.count("*").alias("seen"), F.sum("label").alias("toxic"))
        sure = words.filter((share > max(base, LEAST_SHARE)) & (ratio > SURE_RATIO)).orderBy(ratio.desc(), "word").limit(most).collect()
        if not sure:
            return ToxicWords()
        found = ToxicWords(frozenset(r.word.encode() for r in sure))
        counts = texts.mapInArrow(lambda b: _counts(b, found), "label int, marked long, words long").groupBy("label").agg(F.sum("marked"), F.sum("words")).collect()
        rate = {label: (marked + 0.5) / (words + 1) for label, marked, words in counts}
        return ToxicWords(found.words, rate[1], min(max(rate[0], rate[1] / MOST_EVIDENCE), rate[1]), toxic / (n - toxic))
    finally:
        texts.unpersist()


def fit_text_model(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights of the text features, the intercept last.

    Input as for ``labelled_texts`` with the label ``good``. With labels of only
    one kind, or none, the model gives their share to every text.
    """
    ship_package(docs.sparkSession)
    sample = labelled_texts(docs, labels, "good", training_rows).mapInArrow(_features, "label int, features array<double>")
    sample = sample.select(F.col("label").cast("double").alias("label"), array_to_vector("features").alias("features")).persist()
    n, good = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < good < n:
        model = LogisticRegression(regParam=1e-4, maxIter=60).fit(sample)
        weights = np.append(model.coefficients.toArray(), model.intercept)
    else:
        weights = np.zeros(256 + SHAPE_FEATURES + 1)
        weights[-1] = np.log((good + 1) / (n - good + 1))
    sample.unpersist()
    return weights


def _judge(batches: Iterator[pa.RecordBatch], weights: np.ndarray, toxic_words: ToxicWords, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("_text").to_pylist()
        new = {"_evidence": [float(text_features(t) @ weights[:-1] + weights[-1]) for t in texts]}
        if "_clean" in schema.names:
            new["_clean"] = [toxic_words.clean(t) for t in texts]
        yield pa.RecordBatch.from_arrays([pa.array(new[f.name], type=pa.float64()) if f.name in new else batch.column(f.name) for f in schema], schema=schema)


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, parent: str) -> float:
    """Documents that a group's prior counts for: variance within groups over variance between them.

    ``groups`` has ``n``, ``total`` and ``squares`` of the verdicts, and the parent's mean.
    """
    mean = F.col("total") / F.col("n")
    r = groups.agg(F.sum("n"), F.count("*"), F.sum(F.col("squares") - F.col("total") * mean), F.sum(F.col("n") * (mean - F.col(parent)) ** 2),
                   F.sum(F.col("n") ** 2)).first()
    n, k, inside, outside, squares = (float(x or 0) for x in r)
    within = max(inside / max(1.0, n - k), 1e-6)
    between = (outside - (k - 1) * within) / max(1.0, n - squares / max(1.0, n))
    return within / max(between, within / 1e6)


def score_quality(docs: DataFrame, weights: np.ndarray, host: str = "host", path: str = "path", keep_text: bool = True,
                  toxic_words: ToxicWords = ToxicWords()) -> DataFrame:
    """Posterior probability ``quality`` that each document is good, and not toxic by ``toxic_words``.

    ``docs`` has ``text`` and the columns named by ``host`` and ``path``; its
    columns are returned (``text`` only on request) with ``text_quality`` (the
    text alone) and ``quality``, which replace columns of those names. Documents
    without a host or path form a group of their own. Null texts are judged as
    empty ones. Repeated rows are scored alike; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    from pyspark.sql.pandas.types import to_arrow_schema

    def judged(frame: DataFrame, out: DataFrame, *scores: str) -> DataFrame:
        kind = out.select("*", *[F.lit(0.0).alias(c) for c in ("_evidence", *scores)]).schema
        schema = to_arrow_schema(kind)
        return frame.mapInArrow(lambda b: _judge(b, weights, toxic_words, schema), kind)

    others = [c for c in docs.columns if c not in ("text", "text_quality", "quality")]
    keyed = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("_row"), F.col(host).alias("_host"), F.col(path).alias("_path"), F.col("text").alias("_text"))
    places = keyed.select("_host", "_path", "_text")
    p = 1 / (1 + F.exp(-F.col("_evidence")))
    sums = lambda *names: [F.sum(x).alias(x) for x in names]
    paths = (judged(places, places.drop("_text")).groupBy("_host", "_path")
             .agg(F.count("*").alias("n"), F.sum(p).alias("total"), F.sum(p * p).alias("squares")).persist())
    hosts = paths.groupBy("_host").agg(*sums("n", "total", "squares"))
    n, total = hosts.agg(F.sum("n"), F.sum("total")).first()
    overall = ((total or 0.0) + 0.5) / ((n or 0) + 1)
    host_weight = _strength(hosts.withColumn("mean", F.lit(overall)), "mean")
    hosts = hosts.select("_host", ((F.col("total") + host_weight * overall) / (F.col("n") + host_weight)).alias("host_share"))
    priors = paths.join(hosts.withColumnRenamed("_host", "_h"), F.col("_host").eqNullSafe(F.col("_h"))).drop("_h")
    path_weight = _strength(priors, "host_share")
    priors = priors.select(F.col("_host").alias("_h"), F.col("_path").alias("_p"), "n", "total", "host_share")
    scored = judged(keyed, keyed if keep_text else keyed.drop("_text"), "_clean").join(priors, F.col("_host").eqNullSafe(F.col("_h")) & F.col("_path").eqNullSafe(F.col("_p")))
    rest = (F.col("total") - p + path_weight * F.col("host_share")) / (F.col("n") - 1 + path_weight)
    prior = F.least(F.greatest(rest, F.lit(1e-6)), F.lit(1 - 1e-6))
    posterior = 1 / (1 + F.exp(-(F.col("_evidence") + _log_odds(prior) - float(np.log(overall / (1 - overall))))))
    own = [F.col("_text").alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns if c in others or keep_text and c == "text"]
    return scored.select(*own, p.alias("text_quality"), (posterior * F.col("_clean")).alias("quality"))


def judge_documents(docs: DataFrame, labels: DataFrame, keep_text: bool = True) -> DataFrame:
    """Fit on the labelled documents and score all, with ``source`` as host.

    ``labels`` has ``doc_id``, ``quality`` (0 or 1) and, where known, ``toxic`` (0
    or 1). A source's documents in one language stand for a path: sites keep
    their languages in sections of their own.
    """
    weights = fit_text_model(docs, labels.withColumn("good", F.col("quality")))
    toxic_words = fit_toxic_words(docs, labels) if "toxic" in labels.columns else ToxicWords()
    return score_quality(docs, weights, "source", "lang", keep_text, toxic_words)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that are not rejected, with their own columns (none of them named ``quality`` or ``text_quality``)."""
    return judge_documents(docs, labels).filter(F.col("quality") >= threshold).select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every row of ``documents`` and whether it is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    scored = judge_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), keep_text=False)
    return scored.select("doc_id", "source", "text_quality", "quality", (F.col("quality") >= THRESHOLD).alias("kept"))

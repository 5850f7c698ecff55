"""Language of texts, first by family and then among close relatives.

A linear support vector machine for every pair of families decides the family,
then one for every pair of its languages decides the language. All of them see
the text as shares of hashed three-byte sequences, so scoring a text means
looking up each sequence's weight.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F

from patronage.session import ship_package

#: Families of ISO 639-1 codes. A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is fy lb yi", "romance": "fr es it pt ro ca gl oc", "slavic": "ru uk be pl cs sk bg mk sr hr bs sl",
    "baltic": "lt lv", "uralic": "fi et hu", "indo-aryan": "hi bn mr ne gu pa ur", "turkic": "tr az kk ky uz tk", "semitic": "ar he mt am",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
#: The machines learn from about this many texts of each language, chosen by a hash of the id.
TEXTS_PER_LANGUAGE = 1_000
FEATURE_BITS = 11
UNDETERMINED = "und"


def sequence_numbers(text: str) -> np.ndarray:
    """Hashed three-byte sequences of the lower-case text, one per byte."""
    raw = np.frombuffer((" " + text.lower() + " ").encode() + b"  ", dtype=np.uint8).astype(np.uint32)
    return ((raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)


def text_shares(text: str) -> np.ndarray:
    numbers = sequence_numbers(text)
    return np.sqrt(np.bincount(numbers, minlength=1 << FEATURE_BITS) / len(numbers))


@dataclass
class LanguageModel:
    """Pairs of labels and the weights that tell them apart; a positive margin speaks for the first."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray  # one row per pair, the intercept last

    def predict(self, text: str) -> tuple[str, float]:
        """Language and confidence between 0 and 1, the product of both decisions'."""
        margins = self.weights[:, :-1] @ text_shares(text) + self.weights[:, -1] if self.pairs else []
        wins = {pair: 1 / (1 + np.exp(-np.clip(2 * m, -500, 500))) for pair, m in zip(self.pairs, margins)}

        def best(labels: list[str]) -> tuple[str, float]:
            votes = {x: [wins[p] if p[0] == x else 1 - wins[p] for p in itertools.combinations(labels, 2) if x in p] for x in labels}
            winner = max(sorted(votes), key=lambda x: (sum(v > 0.5 for v in votes[x]), sum(votes[x])))
            return winner, float(min(votes[winner], default=1.0))

        family, sure = best(["family " + f for f in self.families])
        language, surer = best(self.families[family.removeprefix("family ")])
        return language, sure * surer


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = pa.array([text_shares(t.as_py()) for t in batch.column(1)], type=pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), rows], names=["lang", "features"])


def fit_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows without text or language are left out."""
    ship_package(labelled.sparkSession)
    known = labelled.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    families: dict[str, list[str]] = {}
    for lang in sorted(counts):
        families.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
    groups = {"family " + f: langs for f, langs in families.items()} | {x: [x] for x in counts}
    pairs = [p for labels in (["family " + f for f in families], *families.values()) for p in itertools.combinations(labels, 2)]
    if not pairs:
        return LanguageModel(families, [], np.zeros((0, (1 << FEATURE_BITS) + 1)))
    share = F.create_map(*itertools.chain.from_iterable((F.lit(x), F.lit(min(1.0, texts_per_language / n))) for x, n in counts.items()))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = known.filter(draw < share[F.col("lang")]).select("lang", "text").mapInArrow(_shares, "lang string, features array<double>")
    sample = sample.select("lang", array_to_vector("features").alias("features")).persist()
    weights = []
    for a, b in pairs:
        both = sample.filter(F.col("lang").isin(groups[a] + groups[b])).withColumn("label", F.col("lang").isin(groups[a]).cast("double"))
        machine = LinearSVC(regParam=1e-4, maxIter=25, standardization=False).fit(both)
        weights.append(np.append(machine.coefficients.toArray(), machine.intercept))
    sample.unpersist()
    return LanguageModel(families, pairs, np.array(weights))


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [model.predict(t.as_py()) if t.is_valid and model.families else (UNDETERMINED, 0.0) for t in batch.column("_text")]
        new = {"lang_pred": pa.array([f[0] for f in found], type=pa.string()), "score": pa.array([f[1] for f in found], type=pa.float64())}
        yield pa.RecordBatch.from_arrays([new[f.name] if f.name in new else batch.column(f.name) for f in schema], schema=schema)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score``; other columns stay unless they have these names.

    Texts that are null or hold no letter are ``und`` with score 0, and so is every
    text when the model knows no language. Repeated rows are treated alike; an
    empty table gives no rows.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    ship_package(docs.sparkSession)
    kept = docs.drop("text", "lang_pred", "score")
    kind = kept.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    schema = to_arrow_schema(kind)
    text = F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("_text")
    return docs.select(*kept.columns, text).mapInArrow(lambda b: _predict(b, model, schema), kind)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every row of ``documents``. A quarter of them, by a checksum of the id, is never learnt from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.filter(~held_out))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model)

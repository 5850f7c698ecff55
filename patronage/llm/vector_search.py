"""Exact nearest vectors by inner product, with bounds from segment statistics.

A vector is cut into segments, first few and long, then many and short. The means
and deviations of two vectors' segments bound their inner product from above,
and so their distance from below. A candidate is dropped at the first resolution
at which even the bound can't reach the best scores found so far; survivors are
scored exactly.

Queries and candidates are packed into blocks of bounded size. Every block of
queries meets every block of candidates in a task of its own, so no task grows
with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from patronage.session import ship_package

NEAREST = 5
QUERY_BLOCK, CANDIDATE_BLOCK = 8192, 4096
#: Queries of a block that are bounded at once.
BOUNDED_AT_ONCE = 512
#: Segments per vector, coarse to fine.
RESOLUTIONS = (4, 16)


class Block:
    """Integer vectors with the statistics of their segments."""

    def __init__(self, ids: list, vectors: np.ndarray):
        self.ids = np.array(ids)
        self.vectors = vectors
        exact = self.vectors.astype(np.float64)
        self.levels = []
        for n in RESOLUTIONS:
            parts = np.array_split(exact, min(n, exact.shape[1]), axis=1)
            root = np.sqrt([p.shape[1] for p in parts])
            means, deviations = np.column_stack([p.mean(axis=1) for p in parts]), np.column_stack([p.std(axis=1) for p in parts])
            self.levels.append(np.hstack([means * root, deviations * root]))


def best_scores(queries: Block, candidates: Block, k: int) -> Iterator[tuple[object, object, int]]:
    """(query id, candidate id, score) of each query's k best candidates, ties to the smaller id; never a query itself."""
    for at, query in enumerate(queries.ids.tolist()):
        i = at % BOUNDED_AT_ONCE
        if i == 0:
            coarse, *finer = [q[at:at + BOUNDED_AT_ONCE] @ c.T for q, c in zip(queries.levels, candidates.levels)]
        others = np.flatnonzero(candidates.ids != query)
        first = others[np.argsort(-coarse[i, others], kind="stable")[:k]]  # most promising by the coarse bound
        floor = np.sort(candidates.vectors[first] @ queries.vectors[at])[-k:][0] if len(first) == k else -np.inf
        slack = 1e-9 * (np.abs(coarse[i]).max() + 1)  # the bounds are rounded
        for bound in (coarse, *finer):
            others = others[bound[i, others] + slack >= floor]
        scores = candidates.vectors[others] @ queries.vectors[at]
        order = np.lexsort((candidates.ids[others], -scores))[:k]
        yield from zip([query] * k, candidates.ids[others[order]].tolist(), scores[order].tolist())


def _block(rows: pa.StructArray) -> Block:
    vectors = rows.field("v")
    lengths = pc.list_value_length(vectors).unique().to_pylist()
    if len(lengths) > 1:
        raise ValueError(f"vectors differ in length: {sorted(lengths)}")
    return Block(rows.field("id").to_pylist(), vectors.flatten().to_numpy().astype(np.int64).reshape(-1, lengths[0]))


def _search(batches: Iterator[pa.RecordBatch], k: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            queries, candidates = (_block(batch.column(i)[row].values) for i in (0, 1))
            found = list(zip(*best_scores(queries, candidates, k))) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(found, schema)], schema=schema)


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = NEAREST) -> DataFrame:
    """Each query's ``k`` highest inner products with the other rows (all of them, if fewer).

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers of one length
    whose inner products fit a long. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.

    Rows without an id or a vector, or with a null in it, take no part. Rows that
    repeat a whole row count once; other columns are ignored; an empty table
    gives no rows.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    ship_package(vectors.sparkSession)
    rows = (vectors.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()) & (F.size("vector") > 0))
            .select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("query")).distinct())
    n, queries = rows.agg(F.count("*"), F.count_if("query")).first()
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def blocks(frame: DataFrame, count: int, size: int, name: str) -> tuple[DataFrame, int]:
        parts = max(1, -(-count // size))
        entry = F.struct(F.col("vec_id").alias("id"), F.col("vector").alias("v"))
        return frame.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(name)).agg(F.collect_list(entry).alias(f"{name}_rows")), parts

    asked, n_asked = blocks(rows.filter("query"), queries, QUERY_BLOCK, "q")
    offered, n_offered = blocks(rows, n, CANDIDATE_BLOCK, "c")
    # Copied blocks are far larger than the table they come from, so a join that sends one side to every machine is ruled out.
    met = (asked.withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(n_offered - 1)).cast("array<bigint>")))
           .join(offered.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(n_asked - 1)).cast("array<bigint>"))).hint("merge"), ["q", "c"]))
    kind = f"query_id {id_type}, vec_id {id_type}, score bigint"
    schema = to_arrow_schema(vectors.sparkSession.createDataFrame([], kind).schema)
    scores = met.select("q_rows", "c_rows").mapInArrow(lambda b: _search(b, k, schema), kind)
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id"))), 1, k)
    return (scores.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "b"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "b.vec_id", (-F.col("b.less")).alias("score")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows of ``embeddings``, in steps of 1/256, for every fiftieth vector."""
    x = F.col("embedding")
    whole = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    vectors = (spark.read.parquet(f"{data_dir}/embeddings.parquet").filter(whole)
               .select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * 256)).alias("vector")))
    return nearest_by_inner_product(vectors, F.col("vec_id") % 50 == 0)

"""Nearest vectors against all inner products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from patronage.llm import vector_search
from patronage.llm.vector_search import nearest_by_inner_product


def test_matches_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 20)
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 150)
    rng = np.random.default_rng(8)
    vectors = rng.integers(-300, 300, (500, 37))
    vectors[100:160] = vectors[3]  # many ties
    vectors[200] = 0
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows + rows[:30] + [(None, rows[0][1], "x"), (900, None, "x"), (950, [None] * 37, "x")], "vec_id bigint, vector array<bigint>, rank string")
    got = {}
    for r in nearest_by_inner_product(frame, F.col("vec_id") % 10 == 0, 7).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    scores = vectors @ vectors.T
    assert set(got) == set(range(0, 500, 10))
    for q, found in got.items():
        order = [j for j in np.lexsort((np.arange(500), -scores[q])) if j != q][:7]
        assert found == {i + 1: (j, scores[q, j]) for i, j in enumerate(order)}


def test_few_rows_and_none(spark):
    frame = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "vec_id bigint, vector array<bigint>")
    assert [tuple(r) for r in nearest_by_inner_product(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 11)]
    assert nearest_by_inner_product(frame.limit(0), F.lit(True)).collect() == []


def test_copied_blocks_are_not_broadcast(spark):
    frame = spark.range(300).select(F.col("id").alias("vec_id"), F.array(F.col("id"), F.col("id") % 7).alias("vector"))
    found = nearest_by_inner_product(frame, F.col("vec_id") % 50 == 0)
    assert found.count() == 30
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

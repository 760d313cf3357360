"""Exact top-k search against brute force over small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventhouse.llm import topk


@pytest.mark.parametrize("dims,spread", [(2, 1000), (8, 3), (32, 200)])
def test_blocks_return_the_best_with_ties_to_smaller_ids(dims, spread):
    rng = np.random.default_rng(dims)
    vectors, ids = rng.integers(-spread, spread, (900, dims)), rng.permutation(900)
    vectors[:40] = vectors[0]
    for own, found, scores in topk.search_block(vectors, ids, vectors[::30], ids[::30], 5):
        every = vectors @ vectors[ids == own][0]
        want = [i for i in np.lexsort((ids, -every)) if ids[i] != own][:5]
        assert (found.tolist(), scores.tolist()) == (ids[want].tolist(), every[want].tolist())


@pytest.mark.parametrize("k", range(1, 41))
def test_any_number_of_answers(k):
    rng = np.random.default_rng(k)
    vectors, ids = rng.integers(-1000, 1000, (120, 1)), np.arange(120)
    for own, found, scores in topk.search_block(vectors, ids, vectors[:30], ids[:30], k):
        every = vectors @ vectors[own]
        want = [i for i in np.lexsort((ids, -every)) if i != own][:k]
        assert (found.tolist(), scores.tolist()) == (want, every[want].tolist())


def test_queries_meet_all_blocks_and_odd_rows_have_a_defined_part(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 4)
    rng = np.random.default_rng(0)
    data = {i: rng.normal(size=4).tolist() for i in range(300)}
    rows = [*data.items(), (400, None), (401, [0.1, None, 0.2, 0.3]), (402, [float("nan")] * 4), (403, [float("inf")] * 4), (None, [9.0] * 4)]
    df = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<double>, score int")
    df = df.withColumn("vector", topk.whole_numbers(F.col("embedding")))
    got = topk.top_k(df.filter(F.col("vec_id") % 50 == 0), df).collect()
    whole = np.floor(np.array(list(data.values())) * 256).astype(int)
    want = set()
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want |= {(q, r + 1, int(i), int(scores[i])) for r, i in enumerate(best)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert topk.top_k(df.limit(0), df).count() == topk.top_k(df, df.limit(0)).count() == 0

"""Exact top-k search by inner product, with Fagin's threshold algorithm.

Vectors are dealt into blocks. In a block each dimension has a list of its
vectors by value. A query reads all lists from the end that raises its score,
scores every vector it meets in full, and stops when no vector further down
can reach its k-th best score: the sum of the query's products with the values
where its lists stand bounds them all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024
_FIRST_DEPTH = 16


def whole_numbers(embedding: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null for a vector with a null or non-finite component."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(embedding.isNotNull() & ~bad, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int):
    """Yield (query id, ids, scores) of the ``k`` best of a block, ties to smaller ids."""
    n, dims = vectors.shape
    by_value = np.argsort(vectors, axis=0, kind="stable").T  # per dimension, ascending
    every = np.arange(dims)
    for query, own in zip(queries, query_ids):
        down = query > 0  # these lists are read from the largest value
        seen, found, scores, depth, done = np.zeros(n, bool), np.zeros(0, np.int64), np.zeros(0, np.int64), _FIRST_DEPTH, 0
        while done < n:
            depth = min(depth, n)
            step = np.concatenate([by_value[down, n - depth:n - done].ravel(), by_value[~down, done:depth].ravel()])
            fresh = np.zeros(n, bool)
            fresh[step] = True
            fresh = np.flatnonzero(fresh & ~seen)
            seen[fresh] = True
            fresh = fresh[ids[fresh] != own]
            found, scores = np.concatenate([found, fresh]), np.concatenate([scores, vectors[fresh] @ query])
            best = np.lexsort((ids[found], -scores))[:k]
            found, scores = found[best], scores[best]
            stand = by_value[every, np.where(down, n - depth, depth - 1)]
            if seen.all() or len(found) == k and scores[-1] > int(vectors[stand, every] @ query):
                break
            done, depth = depth, depth * 4
        yield own, ids[found], scores


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of largest inner product with each query.

    Both sides have (vec_id, vector), vectors of whole numbers. A vector is no
    answer to the query of its own vec_id. Rows with a null in either column
    take no part; missing dimensions count as zero. Rows that repeat a vec_id
    are vectors of their own. Scores are 64-bit integers.
    """
    queries, vectors = (x.select("vec_id", "vector").dropna() for x in (queries, vectors))
    rows, asked = vectors.count(), queries.count()
    blocks, sets = rows // BLOCK_VECTORS + 1, asked // BLOCK_QUERIES + 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")
    to_all = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Every set of queries meets every block of vectors.
    left = queries.select("vec_id", "vector", deal(sets).alias("set"), to_all(blocks).alias("block"))
    right = vectors.select("vec_id", "vector", to_all(sets).alias("set"), deal(blocks).alias("block"))

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        dims = max((len(v) for x in (asked, block) for v in x["vector"]), default=0)
        matrix = lambda x: np.array([np.pad(v, (0, dims - len(v))) for v in x["vector"]], np.int64).reshape(len(x), dims)
        out = [(q, i, s) for q, ids, scores in search_block(matrix(block), block["vec_id"].to_numpy(), matrix(asked),
                                                            asked["vec_id"].to_numpy(), k) for i, s in zip(ids, scores)] \
            if len(asked) and len(block) else []
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = left.groupBy("set", "block").cogroup(right.groupBy("set", "block")) \
        .applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")

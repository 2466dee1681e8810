"""Exact top-k search by inner product, with columnar branch and bound.

Candidates lie in blocks with one array per dimension. A query adds up its
products over a few dimensions at a time. What the remaining dimensions can
still add is bounded by the lengths of what remains of the two vectors.
Candidates whose upper bound is below the k-th best lower bound are dropped
and the others compacted before the next dimensions are read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dqkit.llm.common import stored

DIMENSIONS_AT_ONCE = 16
CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096


class Block:
    """Candidates in vertical layout: ``columns[d]`` holds dimension d of all of them, in whole numbers."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.columns = ids, np.ascontiguousarray(vectors.T)
        self.cuts = [*range(DIMENSIONS_AT_ONCE, vectors.shape[1], DIMENSIONS_AT_ONCE), vectors.shape[1]]
        self.rests = {cut: np.sqrt((self.columns[cut:].astype(float) ** 2).sum(axis=0)) for cut in self.cuts}

    def best(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the k best candidates, those with the id ``own`` left out; ties go to smaller ids."""
        alive, score, start = np.flatnonzero(self.ids != own), 0, 0
        for cut in self.cuts:
            score = score + query[start:cut] @ self.columns[start:cut, alive]
            if len(alive) > k:
                # The margin covers rounding in the lengths.
                slack = np.sqrt((query[cut:].astype(float) ** 2).sum()) * self.rests[cut][alive] * (1 + 1e-9) + 1e-3
                bound = np.partition(score - slack, len(alive) - k)[len(alive) - k]
                keep = score + slack >= bound
                alive, score = alive[keep], score[keep]
            start = cut
        order = np.lexsort([self.ids[alive], -score])[:k]
        return alive[order], score[order]


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, null for a vector that is null or holds null or a non-finite number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """For every query row, the ``k`` rows with the highest inner product.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Components are first turned into whole numbers (``scale`` times the value,
    rounded down), so scores are exact; they must fit into a long. Every row
    is a candidate, except for queries of the same id. Vectors that are null or
    hold null or non-finite components take no part, and vectors are compared
    with those of their own length only. Returns ``query_id, rank, vec_id,
    score``, ranked from 1, ties by smaller ``vec_id``. A repeated query row
    is answered once.

    Queries and candidates meet block by block, so a task holds one block of
    each whatever the size of the table.
    """
    rows = stored(
        vectors.select("vec_id", whole_numbers(F.col("embedding"), scale).alias("vector"), is_query.alias("is_query"))
        .where(F.col("vector").isNotNull() & F.col("vec_id").isNotNull())
        .withColumn("size", F.size("vector"))
    )
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    blocks, query_blocks = n // CANDIDATES_PER_BLOCK + 1, n_queries // QUERIES_PER_BLOCK + 1
    block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks))
    query_block = F.pmod(F.xxhash64("vector", "vec_id"), F.lit(query_blocks))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    candidates = rows.select("size", block.alias("block"), every(query_blocks).alias("query_block"), "vec_id", "vector")
    queries = rows.where("is_query").select("size", "vec_id", "vector").distinct().select("size", F.xxhash64("vector").alias("query_hash"), every(blocks).alias("block"), query_block.alias("query_block"), "vec_id", "vector")

    def search(some: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(some) and len(asking):
            held = Block(some["vec_id"].to_numpy(), np.stack(some["vector"]).astype(np.int64))
            for own, query_hash, query in zip(asking["vec_id"], asking["query_hash"], asking["vector"]):
                at, score = held.best(own, np.asarray(query, np.int64), k)
                parts.append(pd.DataFrame({"query_id": own, "query_hash": query_hash, "vec_id": held.ids[at], "score": score}))
        return pd.concat(parts) if parts else pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "query_hash", "vec_id", "score")})

    meeting = ["size", "block", "query_block"]
    found = candidates.groupBy(*meeting).cogroup(queries.groupBy(*meeting)).applyInPandas(search, "query_id long, query_hash long, vec_id long, score long")
    best = W.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

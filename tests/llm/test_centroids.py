import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dqkit.llm import jobs
from dqkit.llm.centroids import Bisectors, cluster_vectors


def clusters(rows, k, rounds, size, scale):
    """Every vector's cluster and distance, and the centroids, with whole-number arithmetic in plain Python."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((distance(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        held = [nearest(v)[1] for _, v in kept]
        for n in range(len(centroids)):
            mine = [v for (_, v), h in zip(kept, held) if h == n]
            if mine:
                centroids[n] = [sum(column) // len(mine) for column in zip(*mine)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


def test_given_vectors(spark, tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding").collect()]
    want, centroids = clusters(rows, 16, 3, 64, 64)
    got = jobs.vector_clusters(spark, tables).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in got) == want
    assert {r["inertia"] for r in got} == {sum(d for _, _, d in want)}
    for r in got:
        assert r["cluster_inertia"] == sum(d for _, n, d in want if n == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_ties_repeats_and_vectors_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(k, [float(k % 3), float(k % 2)]) for k in range(40)] + [(5, [2.0, 1.0])] * 3
    rows += [(90, None), (91, [1.0, None]), (92, [nan, 0.0]), (93, [inf, 0.0]), (94, [1.0]), (95, []), (96, [1.0, 2.0, 3.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x"))
    want, _ = clusters(rows, 5, 2, 2, 1)
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in cluster_vectors(df, 5, 2, 2, 1).collect()) == want


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, -0.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in cluster_vectors(df, size=2).collect()] == [(1, 0, 0, 0, 0, [32, -32])]
    assert cluster_vectors(df.limit(0), size=2).collect() == []


def test_tournament_equals_all_distances():
    random.seed(3)
    vectors, centroids = (np.array([[random.randint(-2, 2) for _ in range(3)] for _ in range(n)], float) for n in (500, 20))
    distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    winner, distance = Bisectors(centroids).nearest(vectors)
    assert (winner == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_components_too_large_for_exact_distances(spark):
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(spark.createDataFrame([(1, [1e300, 0.0])], "vec_id long, embedding array<double>"), size=2).collect()

"""Clustering of vectors around centroids, assigned by a tournament of bisectors.

Between any two centroids lies a plane of points equally far from both. Its
normal and threshold are whole numbers, worked out once per round. A vector
starts with centroid 0 as its candidate and tests the plane between the
candidate and each following centroid: the sign tells which of the two is
nearer, and zero keeps the smaller number. After ``k - 1`` tests one centroid
is left, and only its distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqkit.llm.common import stored


def whole_numbers(components: np.ndarray, size: int, scale: int) -> np.ndarray:
    """Vectors of ``floor(scale * x)``, one per row, as doubles that hold whole numbers.

    Sums of products stay exact below 2**53. Components too large for that are an error.
    """
    whole = np.floor(scale * components.astype(float)).reshape(-1, size)
    if 2 * np.abs(whole).max(initial=0) + 1 >= (2**53 / size) ** 0.5:
        raise ValueError("vector components are too large for exact distances")
    return whole


class Bisectors:
    """The planes between all pairs of centroids; memory grows with the square of their number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.normals = 2 * (centroids[None] - centroids[:, None])
        lengths = (centroids**2).sum(axis=1)
        self.thresholds = lengths[None] - lengths[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of every vector, ties to the smaller number, and the squared distance to it."""
        winner = np.zeros(len(vectors), int)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, rival]) - self.thresholds[winner, rival]
            winner[side > 0] = rival
        return winner, ((vectors - self.centroids[winner]) ** 2).sum(axis=1).astype(np.int64)


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Assign every vector to one of ``k`` centroids that move ``rounds`` times.

    ``vectors`` has ``vec_id`` and ``embedding``. Only vectors with exactly
    ``size`` components take part, none of them null or non-finite; components
    are turned into ``floor(scale * x)``. The first centroids are the vectors
    whose ids have the least SHA-256 with the ``seed``, fewer than ``k`` when
    the table is smaller. A round assigns all vectors and moves each centroid to
    the mean of its vectors, rounded down; one without vectors stays.

    Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed up) and ``centroid`` (an array). Repeated
    rows count each time, an empty table gives no rows, and other columns are
    ignored. Tasks send sums per centroid, never vectors.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = vectors.select("vec_id", "embedding").where((F.size("embedding") == size) & finite)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = kept.orderBy(digest.asc_nulls_last(), "embedding").limit(k).collect()
    centroids = whole_numbers(np.array([x for row in first for x in row["embedding"]]), size, scale)

    def read(batch: pa.RecordBatch) -> np.ndarray:
        return whole_numbers(batch.column("embedding").flatten().to_numpy(zero_copy_only=False), size, scale)

    for _ in range(rounds if first else 0):

        def sums(batches: Iterator[pa.RecordBatch], held: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            planes, total = Bisectors(held), np.zeros((len(held), size + 1), np.int64)
            for batch in batches:
                some = read(batch)
                # The last place counts the vectors.
                np.add.at(total, planes.nearest(some)[0], np.c_[some, np.ones(len(some))].astype(np.int64))
            cluster, place = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (cluster, place, total)], ["cluster", "place", "total"])

        found = kept.mapInArrow(sums, "cluster long, place long, total long").groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        total = [[0] * (size + 1) for _ in first]
        for row in found.collect():
            total[row["cluster"]][row["place"]] = int(row["total"])
        centroids = np.array([[s // count for s in summed] if count else list(old) for (*summed, count), old in zip(total, centroids)], float)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = Bisectors(centroids)
        for batch in batches:
            cluster, distance = planes.nearest(read(batch))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    key = vectors.schema["vec_id"].dataType.simpleString()
    assigned = stored(kept.mapInArrow(assign, f"vec_id {key}, cluster int, distance long"))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [(i, inertia[i], sum(inertia.values()), [int(x) for x in centroids[i]]) for i in inertia]
    places = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(places), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")

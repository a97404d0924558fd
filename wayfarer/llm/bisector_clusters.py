"""K-means on an integer grid, with nearest centroids found by a tournament of bisector tests.

Between two centroids lies a hyperplane, and the sign of one linear form tells on which side a vector is.
Each test eliminates one centroid, so k - 1 of them leave the nearest, without computing a distance. The
grid makes every step exact: results depend neither on the order of rows nor on how they are partitioned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.small_tables import small_table
from wayfarer.llm.words import slices

#: Largest absolute grid coordinate: sums of products over 64 of them fit in 64 bits.
LIMIT = 1 << 27


class Bisectors:
    """Normals and thresholds between all pairs of centroids: b beats a if x . normal[a, b] > threshold[a, b]."""

    def __init__(self, centroids: np.ndarray):
        squares = (centroids * centroids).sum(1)
        self.centroids = centroids
        self.normals = centroids[None] - centroids[:, None]
        # Halved and rounded down: a whole number exceeds t / 2 exactly if it exceeds floor(t / 2).
        self.thresholds = (squares[None] - squares[:, None]) >> 1

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Number of each point's nearest centroid. Rivals stay in order, so that ties go to the smaller number."""
        rivals: list = list(range(len(self.centroids)))
        while len(rivals) > 1:
            winners = [np.where(self._beyond(points, a, b), b, a) for a, b in zip(rivals[::2], rivals[1::2])]
            rivals = winners + rivals[2 * len(winners):]
        return np.broadcast_to(rivals[0], len(points))

    def _beyond(self, points: np.ndarray, a, b) -> np.ndarray:
        normals = np.broadcast_to(self.normals[a, b], points.shape)
        return np.einsum("nd,nd->n", points, normals) > self.thresholds[a, b]


def _points(column: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    return np.floor(column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions) * scale).astype(np.int64)


def _sums(centroids: np.ndarray, scale: int):
    """A task's sum of vectors and number of vectors for each centroid."""
    def run(batches):
        bisectors, (k, dimensions) = Bisectors(centroids), centroids.shape
        sums, counts = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for batch in slices(batches, 2048):
            points = _points(batch.column(1), dimensions, scale)
            cluster = bisectors.nearest(points)
            order = np.argsort(cluster, kind="stable")
            found, first = np.unique(cluster[order], return_index=True)
            if len(found):
                sums[found] += np.add.reduceat(points[order], first, axis=0)
                counts += np.bincount(cluster, minlength=k)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held), pa.array(counts[held]), pa.array(sums[held].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])
    return run


def _distances(centroids: np.ndarray, scale: int):
    def run(batches):
        bisectors = Bisectors(centroids)
        for batch in slices(batches, 2048):
            points = _points(batch.column(1), centroids.shape[1], scale)
            cluster = bisectors.nearest(points)
            distance = ((points - centroids[cluster]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])
    return run


def _moved(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Every centroid at the floor of its vectors' mean; those without vectors stay."""
    parts = vectors.mapInArrow(_sums(centroids, scale), "cluster long, n long, sums array<long>")
    means = (parts.select("cluster", "n", F.posexplode("sums").alias("at", "part"))
             .groupBy("cluster", "at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")))
    centroids = centroids.copy()
    for row in means.collect():  # one row per centroid and dimension
        centroids[row.cluster, row.at] = int(row.total) // row.n
    return centroids


def bisector_clusters(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256,
                      seed: int = 2, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid) of every vector with exactly ``dimensions`` finite components.

    A component x becomes the whole number ``floor(scale * x)``, and all else is exact integer arithmetic.
    The first centroids are the vectors whose ids have the smallest SHA-256 of ``<seed>:<id>``. Each round
    assigns all vectors to their nearest centroids, the smaller number on a tie, and moves every centroid
    to the floor of its vectors' mean; empty ones stay. ``distance`` is the squared distance to the final
    centroid, ``cluster_inertia`` and ``inertia`` its sums over the cluster and over all vectors.

    Null vectors, those of another length, and those with null, non-finite or huge components (over 2^27 on
    the grid, where distances exceed 64 bits) give no row. Repeated rows count each time. With fewer vectors
    than ``clusters``, each vector starts one. The vectors are read once per round and three times more, so
    pass a stored table. ``clusters`` is a small number: each task holds a normal for every pair of them.
    """
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x * scale) <= LIMIT, F.lit(False)))
    vectors = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
               .filter((F.size("vector") == dimensions) & usable))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(drawn, "id", "vector").limit(clusters).collect()
    centroids = np.floor(np.array([r.vector for r in first], np.float64).reshape(-1, dimensions) * scale).astype(np.int64)
    for _ in range(rounds if first else 0):
        centroids = _moved(vectors, centroids, scale)
    assigned = vectors.mapInArrow(_distances(centroids, scale), "id long, cluster int, distance long")
    inertia = {r.cluster: int(r.total) for r in
               assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    whole = sum(inertia.values())
    found = small_table(vectors.sparkSession, [(c, n, whole, centroids[c].tolist()) for c, n in inertia.items()],
                        cluster=pa.int32(), cluster_inertia=pa.int64(), inertia=pa.int64(), centroid=pa.list_(pa.int64()))
    return assigned.join(F.broadcast(found), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid")

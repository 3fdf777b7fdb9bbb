"""Cluster vectors around centroids with exact integer arithmetic and few distance computations.

The distances from a vector to a few fixed pivots place it as the apex of a simplex over them. Two apexes bound
the distance of their vectors from below and above, whatever the number of components. The apex of every
vector is stored once; in each round, only centroids that these bounds cannot rule out are compared exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.tallies import merged_array
from cairn.session import scratch_path

# Larger integers are set to this one, so that squared distances of up to 64 components fit 63 bits.
_LARGEST = 1 << 27
_SLICE_ROWS = 2048
# Rounding moves a bound by far less than this share of the squared distances behind it.
_ROUNDING = 1e-4
_LEAST_ALTITUDE = 1e-2
_ABOUT_CLUSTERS = "cluster_inertia long, inertia long, centroid_sha256 string"


class Simplex:
    """Pivots in general position, with the coordinates of their base simplex."""

    def __init__(self, candidates: np.ndarray, most: int):
        """Takes up to ``most`` pivots from ``candidates`` that stand well off the base of those before them."""
        self.pivots, self._base, self._inverse, self._edges = candidates[:1], np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0)
        for candidate in candidates[1:]:
            if len(self.pivots) == most:
                break
            apex = self.apexes(candidate[None])[0]
            if apex[-1] > _LEAST_ALTITUDE * np.sqrt(apex @ apex):
                size = len(self._base)
                self._base = np.pad(self._base, ((0, 1), (0, 1)))
                self._base[size] = apex
                self._inverse = np.linalg.inv(self._base)
                self._edges = np.append(self._edges, apex @ apex)
                self.pivots = np.vstack([self.pivots, candidate])

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """One coordinate per pivot for each point, from its distances to the pivots alone; the last is the altitude."""
        squared = np.stack([((points - p).astype(np.float64) ** 2).sum(axis=1) for p in self.pivots], axis=1)
        inner = (squared[:, :1] + self._edges - squared[:, 1:]) / 2
        flat = inner @ self._inverse.T
        altitude = np.sqrt(np.maximum(squared[:, 0] - (flat ** 2).sum(axis=1), 0))
        return np.column_stack([flat, altitude])


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point, the first of equally near ones, and its exact squared distance.

    ``apexes`` and ``tops`` are the apexes of the points and of the centroids.
    """
    sizes, lengths = (apexes ** 2).sum(axis=1)[:, None], (tops ** 2).sum(axis=1)
    lower = sizes + lengths - 2 * apexes @ tops.T
    upper = lower + 4 * np.outer(apexes[:, -1], tops[:, -1])
    slack = _ROUNDING * (sizes + lengths.max())
    rows, near = np.nonzero(lower <= upper.min(axis=1, keepdims=True) + slack)
    exact = np.full(lower.shape, np.iinfo(np.int64).max)
    for first in range(0, len(rows), _SLICE_ROWS):
        some = slice(first, first + _SLICE_ROWS)
        gap = points[rows[some]] - centroids[near[some]]
        exact[rows[some], near[some]] = np.einsum("ij,ij->i", gap, gap)
    best = exact.argmin(axis=1)
    return best, exact[np.arange(len(best)), best]


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy().astype(kind, copy=False).reshape(len(column), -1)


def _parts(batches):
    """Slices of the stored points as (batch, points, apexes)."""
    for batch in batches:
        for first in range(0, batch.num_rows, _SLICE_ROWS):
            some = batch.slice(first, _SLICE_ROWS)
            yield some, _matrix(some["point"], np.int64), _matrix(some["apex"], np.float64)


def integer_points(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Vectors (vec_id, embedding) of ``dimensions`` finite components as integers floor(scale * component).

    Others are left out: null vectors, those of another length, and those with null, NaN or infinite components.
    """
    infinite = float("inf")
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < infinite))
    scaled = F.transform("embedding", lambda x: F.floor(F.greatest(
        F.lit(-float(_LARGEST)), F.least(F.lit(float(_LARGEST)), x.cast("double") * scale))).cast("int"))
    return vectors.where((F.size("embedding") == dimensions) & whole).select("vec_id", scaled.alias("point"))


def cluster(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1,
            pivots: int = 16) -> DataFrame:
    """Assign every vector of ``vectors`` (vec_id, embedding) to the nearest of ``clusters`` centroids.

    Centroids start as the vectors with the smallest hash of ``seed`` and vec_id. Each round assigns all vectors and
    moves every centroid to the floored mean of its own; an empty one stays. Returns vec_id, cluster, distance
    (squared), cluster_inertia and inertia (sums of distance, at most 2^63 - 1) and centroid_sha256. All arithmetic
    that decides is exact. ``integer_points`` says which vectors are left out; ``dimensions`` may be 64 at most and
    components count as at most 2^27 after scaling. Repeated rows count each time, a null vec_id is hashed as
    an empty one, ties go to the smaller centroid number, and a table without vectors gives an empty result.
    Only centroids and their sums, never vectors, pass the driver.
    """
    if dimensions > 64:
        raise ValueError("squared distances of more than 64 components may not fit 64 bits")
    spark, root = vectors.sparkSession, scratch_path(vectors.sparkSession, "clusters")
    points = integer_points(vectors, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    starts = points.orderBy(order, "point").limit(clusters).collect()
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    if not starts:
        return spark.createDataFrame([], f"vec_id {id_type}, cluster int, distance long, {_ABOUT_CLUSTERS}")
    centroids = np.array([r.point for r in starts], dtype=np.int64)
    simplex = Simplex(centroids, pivots)

    def with_apexes(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, _SLICE_ROWS):
                some = batch.slice(first, _SLICE_ROWS)
                apexes = simplex.apexes(_matrix(some["point"], np.int64))
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(list(apexes), pa.list_(pa.float64()))],
                                                 names=["vec_id", "point", "apex"])

    points.mapInArrow(with_apexes, f"vec_id {id_type}, point array<int>, apex array<double>").write.parquet(f"{root}/points")
    stored = spark.read.parquet(f"{root}/points")
    for _ in range(rounds):
        sums = merged_array(stored.select("point", "apex"), _summed(centroids, simplex), np.add)
        count, filled = sums[-1], sums[-1] > 0
        centroids = np.where(filled[:, None], (sums[:-1] // np.maximum(count, 1)).T, centroids)

    def assign(batches):
        tops = simplex.apexes(centroids)
        for some, own, apexes in _parts(batches):
            best, distance = nearest(own, apexes, centroids, tops)
            yield pa.RecordBatch.from_arrays([some["vec_id"], pa.array(best, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    stored.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long").write.parquet(f"{root}/assigned")
    assigned = spark.read.parquet(f"{root}/assigned")
    inertia = {r.cluster: int(r.total) for r in
               assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()}
    most = int(np.iinfo(np.int64).max)
    about = [(i, min(own, most), min(sum(inertia.values()), most),
              hashlib.sha256(",".join(map(str, centroids[i].tolist())).encode()).hexdigest()) for i, own in inertia.items()]
    about = spark.createDataFrame(about, f"cluster int, {_ABOUT_CLUSTERS}")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _summed(centroids: np.ndarray, simplex: Simplex):
    """Sums up the components of each centroid's points, and counts the points in the last row."""
    def fill(batches) -> np.ndarray:
        sums, tops = np.zeros((centroids.shape[1] + 1, len(centroids)), dtype=np.int64), simplex.apexes(centroids)
        for _, own, apexes in _parts(batches):
            best, _ = nearest(own, apexes, centroids, tops)
            np.add.at(sums.T, best, np.column_stack([own, np.ones(len(own), np.int64)]))
        return sums
    return fill

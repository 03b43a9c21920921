"""Group vectors around centroids, with exact integer distances."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.llm.grid import matrix, on_grid
from postmood.llm.staging import ship_package, staged

#: Centroids that are compared one by one at the end of a search.
LEAF = 4
#: Vectors searched together.
CHUNK = 4096
#: Share of a distance that rounding may take from a bound.
SLACK = 1e-14

RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def _squares(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances of all ``rows`` (n, d) to ``points`` (m, d)."""
    return np.stack([np.einsum("ij,ij->i", gap, gap) for gap in (rows - p for p in points)], axis=1)


class VantageTree:
    """Finds the nearest of a set of points.

    Each inner node holds one point, the vantage point, and two halves of the
    others: those near to it and those far from it.  With the distance to the
    vantage point, the triangle inequality bounds how near a half can come."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.held: list[np.ndarray] = []
        self.halves: list[list[tuple[int, float, float]]] = []
        self._grow(np.arange(len(points)))

    def _grow(self, members: np.ndarray) -> int:
        node = len(self.held)
        self.held.append(members)
        self.halves.append([])
        if len(members) > LEAF:
            self.held[node], rest = members[:1], members[1:]
            away = np.sqrt(_squares(self.points[rest], self.points[members[:1]])[:, 0])
            for half in np.array_split(np.argsort(away, kind="stable"), 2):
                self.halves[node].append((self._grow(rest[half]), away[half].min(), away[half].max()))
        return node

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row the number of its nearest point, the smaller one on
        ties, and the squared distance.

        Every row has bounds of its own for the nodes that it may still visit,
        and goes to the most promising one next.  It is done when that bound
        lies beyond its best distance; an equal bound may hide a tie."""
        best = np.full(len(rows), np.iinfo(np.int64).max)
        found = np.zeros(len(rows), dtype=np.int64)
        bounds = np.full((len(rows), len(self.held)), np.inf)
        bounds[:, 0] = 0
        active = np.arange(len(rows))
        while len(active):
            node = bounds[active].argmin(axis=1)
            open_ = bounds[active, node] <= np.sqrt(best[active])
            active, node = active[open_], node[open_]
            for k in np.unique(node):
                here = active[node == k]
                bound = bounds[here, k]
                bounds[here, k] = np.inf
                squares = _squares(rows[here], self.points[self.held[k]])
                for point, square in zip(self.held[k], squares.T):
                    nearer = (square < best[here]) | ((square == best[here]) & (point < found[here]))
                    best[here[nearer]], found[here[nearer]] = square[nearer], point
                away = np.sqrt(squares[:, 0])
                for half, low, high in self.halves[k]:
                    gap = np.maximum(away - high, low - away) - SLACK * (away + high)
                    bounds[here, half] = np.maximum(bound, gap)
        return found, best


def _searched(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
    """Every batch's vectors with their nearest centroids and distances."""
    tree = VantageTree(centroids)
    for batch in batches:
        for k in range(0, len(batch), CHUNK):
            part = batch.slice(k, CHUNK)
            rows = matrix(part.column("x"))
            yield part, rows, *tree.nearest(rows)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of each cluster's mean.

    Every task adds up its own vectors by cluster.  Only one sum for each
    component of a centroid comes back."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
        for _, rows, found, _ in _searched(batches, centroids):
            np.add.at(total, found, np.column_stack([rows, np.ones(len(rows), dtype=np.int64)]))
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "total": total.ravel()})

    added = vectors.select("x").mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    total = np.zeros(len(centroids) * (centroids.shape[1] + 1), dtype=np.int64)
    for r in added.collect():
        total[r["place"]] = r["total"]
    total = total.reshape(len(centroids), -1)
    count = total[:, -1:]
    return np.where(count > 0, total[:, :-1] // np.maximum(count, 1), centroids)


def cluster_vectors(vectors: DataFrame, size: int = 64, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Each vector's cluster and squared distance, with the inertia (summed
    distance) of its cluster and of all, and a digest of the final centroid.

    Works on ``vectors`` (vec_id, embedding) of ``size`` components as whole
    numbers, floor(64 * c), so that the result doesn't depend on the order of
    rows; others are left out (see ``on_grid``).  The first centroids are the
    vectors with the smallest hash of seed and vec_id.  Each round assigns
    every vector to its nearest centroid and moves the centroids; one that has
    lost all vectors stays.  The tree over the centroids is built anew for each
    round and goes to all tasks: clusters * size numbers.

    Rows with a repeated vec_id count as vectors of their own; a null vec_id
    can't start a cluster unless there are too few others.  With fewer vectors
    than ``clusters`` each starts one.  No vectors, no rows.  An inertia beyond
    64 bits is null."""
    spark = vectors.sparkSession
    ship_package(spark)
    kept = staged(on_grid(vectors.where(F.size("embedding") == size)), "grid")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = [r["x"] for r in kept.orderBy(order.asc_nulls_last(), "x").limit(clusters).collect()]
    if not starts:
        return spark.createDataFrame([], RESULT)
    centroids = np.array(starts, dtype=np.int64)
    for _ in range(rounds):
        centroids = _moved(kept, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, found, distance in _searched(batches, centroids):
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    told = staged(kept.mapInArrow(assigned, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in told.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    whole = None if None in inertia.values() or sum(inertia.values()) >= 1 << 63 else sum(inertia.values())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    groups = spark.createDataFrame(
        [(k, n, whole, digests[k]) for k, n in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return told.join(F.broadcast(groups), "cluster").select(*[c.split()[0] for c in RESULT.split(", ")])

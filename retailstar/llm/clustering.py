"""Clusters of vectors around centroids, in whole numbers throughout, so that
every run and every cluster size gives the same result.

The nearest centroid wins a tournament. For each pair of centroids the plane
halfway between them is known by an integer normal and a threshold; on which
side of it a vector lies tells which of the two is further away. One sign
test each eliminates all centroids but one. A vector on the plane stays with
the smaller number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.vectors import matrix, whole_numbers
from retailstar.session import stage


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Number of the centroid nearest to each point."""
    normals = 2 * (centroids[None] - centroids[:, None])  # [a, b] points from a to b
    squares = (centroids * centroids).sum(1)
    thresholds = squares[None] - squares[:, None]
    winner = np.zeros(len(points), np.int64)
    for rival in range(1, len(centroids)):
        side = np.einsum("nd,nd->n", points, normals[winner, rival]) - thresholds[winner, rival]
        winner = np.where(side > 0, rival, winner)
    return winner


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Mean of each centroid's vectors, rounded down; an empty one stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)  # the last column counts
        for batch in batches:
            values = matrix(batch.column(0))
            np.add.at(sums, nearest(values, centroids), np.column_stack([values, np.ones(len(values), np.int64)]))
        cluster, place = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (cluster, place, sums)], ["cluster", "place", "total"])

    totals = points.select("v").mapInArrow(add, "cluster long, place long, total long").groupBy("cluster", "place")
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for row in totals.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():  # a row for each component of each centroid
        sums[row.cluster, row.place] = int(row.total)
    moved = centroids.copy()
    for cluster, (*total, count) in enumerate(sums.tolist()):
        if count:
            moved[cluster] = [x // count for x in total]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Cluster all vectors of `width` finite components: a row for each with
    the id, `cluster` (from 0), `distance` (squared, in units of 1/scale),
    `cluster_inertia` and `inertia` (distances summed over the cluster and
    over all) and `centroid`.

    Centroids start as the `k` vectors whose seeded id hashes lowest, fewer if
    there are fewer vectors, and move `rounds` times. Other vectors (null, of
    another length, with a component that is null, not finite or beyond
    2**27 / scale) are left out. Repeated rows count as often as they occur; a
    vector without an id is clustered but never starts a centroid.
    """
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    rows = vectors.select(F.col(id_col).alias("id"), whole_numbers(vector_col, scale).alias("v"), start.alias("start"))
    points = stage(rows.where(F.size("v") == width), "points")
    first = points.where("start is not null").orderBy("start", "v").limit(k).select("v").collect()
    centroids = np.array([row.v for row in first], np.int64).reshape(len(first), width)
    kind = points.schema["id"].dataType.simpleString()
    if not first:
        return points.select(F.col("id").alias(id_col), *(F.lit(0).cast(t).alias(c) for c, t in [("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long")]), F.lit([0]).cast("array<long>").alias("centroid")).limit(0)
    for _ in range(rounds):
        moved = _moved(points, centroids)
        if (moved == centroids).all():
            break  # further rounds change nothing
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column(1))
            cluster = nearest(values, centroids)
            gap = values - centroids[cluster]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array((gap * gap).sum(1))], ["id", "cluster", "distance"])

    placed = stage(points.select("id", "v").mapInArrow(assign, f"id {kind}, cluster int, distance long"), "clusters")
    sums = {row.cluster: row.inertia for row in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    every = sum(sums.values())
    known = [(cluster, inertia, every, centroids[cluster].tolist()) for cluster, inertia in sums.items()]
    described = placed.sparkSession.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(described), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")

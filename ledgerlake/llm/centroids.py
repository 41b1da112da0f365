"""Clustering of embedding vectors around centroids, in exact integer arithmetic.

A vector's nearest centroid is found by a threshold search. Every dimension keeps the centroids sorted by their value
there. From the vector's own value the search walks outward in all of these lists at once, and measures each centroid
when a list first meets it. The gaps to the next centroids of all lists bound the distance of every centroid not met
yet; once that bound exceeds the best distance found, the search ends.

Vectors stay where they are stored. A round sends only sums over clusters through the shuffle, and the centroids, whose
number is a parameter, are all that the driver holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import work_dir
from ledgerlake.sources.sinks import materialize

COMPONENTS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10

# Vectors searched for at once, so that the working arrays stay small.
BLOCK_ROWS = 1024


def largest_component(components: int) -> int:
    """The largest size of a component with which every squared distance still fits a signed 64-bit integer."""
    return math.isqrt((2**63 - 1) // components) // 4


def integer_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Vectors that are null, have another number of components, or hold a null, infinite, NaN or extremely large one
    (see :func:`largest_component`) are left out. Repeated rows stay and count each time; other columns are not read.
    """
    scaled = lambda x: x.cast("double") * F.lit(float(scale))
    vector = F.col(vector_column)
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(scaled(x)) < F.lit(float(largest_component(components)))))
    kept = rows.where((F.size(vector) == components) & usable)
    return kept.select(
        F.col(id_column).cast("bigint").alias("vec_id"),
        F.transform(vector, lambda x: F.floor(scaled(x)).cast("int")).alias("vector"),
    )


class CentroidLists:
    """Centroids, and for every dimension their values in ascending order between two values that lie beyond all."""

    def __init__(self, centroids: list[list[int]]):
        self.centroids = np.array(centroids, dtype=np.int64)
        components = self.centroids.shape[1]
        beyond = np.full((1, components), 3 * largest_component(components), dtype=np.int64)
        order = np.argsort(self.centroids, axis=0, kind="stable")
        self.values = np.concatenate([-beyond, np.take_along_axis(self.centroids, order, axis=0), beyond])
        edge = np.zeros((1, components), dtype=np.int64)
        self.order = np.concatenate([edge, order, edge])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the one of smallest number among equals, and the squared distance."""
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        winner = np.zeros(len(vectors), dtype=np.int64)
        dims = np.arange(vectors.shape[1])
        above = np.empty(vectors.shape, dtype=np.int64)
        for d in dims:
            above[:, d] = np.searchsorted(self.values[:, d], vectors[:, d])
        below = above - 1
        met = np.zeros((len(vectors), len(self.centroids)), dtype=bool)
        rows = np.arange(len(vectors))
        while len(rows):
            x = vectors[rows]
            down = x - self.values[below, dims] <= self.values[above, dims] - x
            reached = np.zeros_like(met)
            reached[np.arange(len(rows))[:, None], self.order[np.where(down, below, above), dims]] = True
            self._measure(x, rows, reached & ~met, best, winner)
            met |= reached
            below, above = below - down, above + ~down
            frontier = np.minimum(x - self.values[below, dims], self.values[above, dims] - x)
            open_ = (np.einsum("ij,ij->i", frontier, frontier) <= best[rows]) & ~met.all(axis=1)
            rows, below, above, met = rows[open_], below[open_], above[open_], met[open_]
        return winner, best

    def _measure(self, x: np.ndarray, rows: np.ndarray, new: np.ndarray, best: np.ndarray, winner: np.ndarray) -> None:
        """Measure the centroids that are ``new`` to a vector and keep the better one."""
        for c in np.flatnonzero(new.any(axis=0)):
            which = np.flatnonzero(new[:, c])
            gap = x[which] - self.centroids[c]
            distance = np.einsum("ij,ij->i", gap, gap)
            at = rows[which]
            better = (distance < best[at]) | ((distance == best[at]) & (c < winner[at]))
            best[at[better]], winner[at[better]] = distance[better], c


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors of the batches in blocks of :data:`BLOCK_ROWS`."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            flat = part.column("vector").flatten().to_numpy()
            yield part.column("vec_id"), flat.reshape(part.num_rows, -1).astype(np.int64)


def assign(vectors: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``vec_id``, the number of its nearest centroid as ``cluster``, and their squared ``distance``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = CentroidLists(centroids)
        for ids, block in _blocks(batches):
            cluster, distance = lists.nearest(block)
            columns = [ids, pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(search, "vec_id bigint, cluster int, distance bigint")


def _cluster_sums(vectors: DataFrame, centroids: list[list[int]]) -> dict[int, tuple[int, list[int]]]:
    """For each cluster with vectors their number and the sums of their components; every task adds up its own first."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = CentroidLists(centroids)
        count = np.zeros(len(centroids), dtype=np.int64)
        total = np.zeros(lists.centroids.shape, dtype=np.int64)
        for _, block in _blocks(batches):
            cluster, _ = lists.nearest(block)
            for c in np.unique(cluster):
                members = block[cluster == c]
                count[c] += len(members)
                total[c] += members.sum(axis=0)
        held = np.flatnonzero(count)
        columns = [pa.array(held.astype(np.int32)), pa.array(count[held]), pa.array(list(total[held]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "n", "sums"])

    parts = vectors.mapInArrow(add_up, "cluster int, n bigint, sums array<bigint>")
    by_component = parts.select("cluster", "n", F.posexplode("sums").alias("component", "part")).groupBy("cluster", "component")
    sums = by_component.agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    found: dict[int, tuple[int, list[int]]] = {}
    # One row for each component of each centroid.
    for row in sums.orderBy("cluster", "component").collect():
        found.setdefault(row.cluster, (row.n, []))[1].append(int(row.total))
    return found


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors with the smallest SHA-256 of ``<seed>:<vec_id>``; equal ids in the order of their components."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [list(r.vector) for r in vectors.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).collect()]


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """Cluster the rows of :func:`integer_vectors`; return their clusters (see :func:`assign`) and the centroids.

    In every round the vectors go to their nearest centroids, then each centroid moves to the mean of its vectors,
    rounded down; one without vectors stays. Fewer vectors than ``clusters`` give as many centroids as vectors, and an
    empty table gives none and no rows. Equal centroids may occur; the first of them takes all their vectors.
    """
    spark = vectors.sparkSession
    vectors = materialize(vectors, work_dir(spark, "integer_vectors"))
    centroids = first_centroids(vectors, clusters, seed)
    if not centroids:
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint"), []
    for _ in range(rounds):
        moved = list(centroids)
        for c, (n, total) in _cluster_sums(vectors, centroids).items():
            moved[c] = [t // n for t in total]
        if moved == centroids:  # further rounds would change nothing
            break
        centroids = moved
    return materialize(assign(vectors, centroids), work_dir(spark, "vector_clusters")), centroids


def vector_cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector of ``embeddings`` its cluster and squared distance, the sums of the distances over its cluster and over
    all vectors, and the SHA-256 of its centroid's components."""
    assigned, centroids = cluster_vectors(integer_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")))
    within = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # at most one row for each centroid
    inertia = sum(within.values())
    rows = [(c, total, inertia, ",".join(map(str, centroids[c]))) for c, total in within.items()]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, components string")
    clusters = clusters.withColumn("centroid_sha256", F.sha2("components", 256)).drop("components")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )

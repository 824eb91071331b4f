"""Cluster vectors around centroids with exact integer arithmetic, keeping every vector's products with the centroids.

A nearest centroid needs only the vector's inner products with all centroids. These are stored beside the vector and
carried from round to round. When a centroid moves, each product changes by the moved components alone, so a round costs
as much as the centroids moved, and late rounds cost little. Integers make the result the same on any number of tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystack.settings import new_run_id, shared_dir
from tallystack.sources.tables import read_table

CENTROIDS = 40
ROUNDS = 5
DIMENSIONS = 64
SEED = 2
#: Components must be smaller than this in size, so that squared distances fit 64 bits.
MOST_COMPONENT = 1 << 27

STATE = "vec_id long, vector array<int>, products array<long>, cluster int, distance long"


def scaled_vectors(vectors: DataFrame, column: str, dimensions: int = DIMENSIONS, scale: int = 256) -> DataFrame:
    """(vec_id, vector): each component x as the integer floor(scale * x).

    Vectors that are null, have another number of components or hold a null or non-finite one are left out. A scaled
    component of ``MOST_COMPONENT`` or more in size stops the job, since its distances could not be exact.
    """
    x = F.col(column)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    kept = vectors.where(x.isNotNull() & (F.size(x) == dimensions) & finite)
    bounded = F.forall("vector", lambda v: F.abs(v) < MOST_COMPONENT)
    scaled = kept.select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"))
    exact = F.when(bounded, F.col("vector").cast("array<int>")).otherwise(F.raise_error(F.lit("a vector component is too large")).cast("array<int>"))
    return scaled.select("vec_id", exact.alias("vector"))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids hash lowest, in the order of their hashes; equal ids go by their components."""
    lowest = vectors.orderBy(_id_hash(seed), "vector").limit(count).select("vector").toArrow()["vector"].to_pylist()
    return np.array(lowest, np.int64).reshape(len(lowest), len(lowest[0]) if lowest else 0)


def _id_hash(seed: int) -> Column:
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)


def assigned(state: DataFrame, before: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """Bring each vector's products from the centroids ``before`` to ``centroids``, and choose the nearest one anew."""
    moves = [(j, np.flatnonzero(move), move[np.flatnonzero(move)]) for j, move in enumerate(centroids - before) if move.any()]
    lengths = (centroids**2).sum(axis=1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
            products = batch.column("products").flatten().to_numpy().reshape(batch.num_rows, -1).copy()
            for j, places, by in moves:
                products[:, j] += vectors[:, places] @ by
            apart = lengths - 2 * products
            nearest = apart.argmin(axis=1)
            distance = apart[np.arange(len(nearest)), nearest] + (vectors**2).sum(axis=1)
            ends = pa.array(np.arange(0, products.size + 1, len(lengths)), pa.int32())
            columns = [batch.column("vec_id"), batch.column("vector"), pa.ListArray.from_arrays(ends, pa.array(products.ravel()))]
            yield pa.record_batch([*columns, pa.array(nearest, pa.int32()), pa.array(distance)], names=["vec_id", "vector", "products", "cluster", "distance"])

    return state.select("vec_id", "vector", "products").mapInArrow(update, STATE)


def moved_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The componentwise floor of each cluster's mean; a centroid without vectors stays."""
    sums = [F.sum(F.get("vector", F.lit(i))) for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, count, *total in state.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
        moved[cluster] = [t // count for t in total]
    return moved


class _Rounds:
    """Parquet folders for the state of one run; a new state takes the place of the last one."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.folder, self.written = spark, f"{shared_dir(spark)}/clusters/{new_run_id()}", 0

    def stored(self, state: DataFrame) -> DataFrame:
        state.write.parquet(f"{self.folder}/{self.written}")
        if self.written:
            last = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{self.written - 1}")
            last.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(last, True)
        self.written += 1
        return self.spark.read.schema(state.schema).parquet(f"{self.folder}/{self.written - 1}")


def cluster_vectors(vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every row, and the final centroids.

    ``vectors`` holds (vec_id, vector) with integer components of equal number, as ``scaled_vectors`` gives them. Each of
    the ``rounds`` assigns all vectors to the nearest centroid (of equally near ones the first) and moves the centroids;
    then all are assigned once more. Repeated rows count each time and give a row each. With fewer vectors than ``count``
    each is a centroid; without any, the result is empty. Each round's products are stored in the folder that the cluster
    shares, in place of those of the round before.
    """
    centroids = first_centroids(vectors, count, seed)
    products = F.array_repeat(F.lit(0).cast("long"), len(centroids))
    state = vectors.select("vec_id", "vector", products.alias("products"))
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    before, kept = np.zeros_like(centroids), _Rounds(vectors.sparkSession)
    for _ in range(rounds):
        state = kept.stored(assigned(state, before, centroids))
        before, centroids = centroids, moved_centroids(state, centroids)
    return kept.stored(assigned(state, before, centroids).select("vec_id", "cluster", "distance")), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, how far it lies from the centroid, and these distances summed up."""
    vectors = scaled_vectors(read_table(spark, data_dir, "embeddings"), "embedding")
    state, centroids = cluster_vectors(vectors)
    hashes = [(j, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for j, c in enumerate(centroids.tolist())]
    inertia = {r["cluster"]: r["inertia"] for r in state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(j, inertia.get(j, 0), sum(inertia.values()), digest) for j, digest in hashes]
    table = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )

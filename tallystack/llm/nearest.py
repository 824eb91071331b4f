"""Exact search for the vectors with the highest inner product, by best-first search of M-trees.

Inner products become distances by giving every vector one more component that makes all of them equally long: the
nearest vector is then the one with the highest product. Vectors are dealt into shards; the task that has a shard builds
a tree of pages over it and answers every query, one after the other. A page entry stores its covering radius and its
distance to the entry above, so the triangle inequality rules out most entries before their distance is computed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystack.sources.tables import read_table

PAGE_ENTRIES = 64
SHARD_VECTORS = 16_384


@dataclass
class Page:
    """Entries of a tree node: points, distances to the entry above, and radii with pages below, or ids in a leaf."""

    points: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray | None
    below: list[Page] | None
    ids: np.ndarray | None


class MTree:
    """An M-tree over whole-number vectors; inner products are exact while they stay below 2**53."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        squares = (vectors**2).sum(axis=1)
        self.longest = squares.max(initial=0.0)
        self._random = np.random.default_rng(0)
        points = np.concatenate([vectors, np.sqrt(self.longest - squares)[:, None]], axis=1)
        self.root = self._page(ids, points, np.full(len(ids), np.inf))

    def _page(self, ids: np.ndarray, points: np.ndarray, to_parent: np.ndarray) -> Page:
        if len(ids) <= PAGE_ENTRIES:
            return Page(points, to_parent, None, None, ids)
        fan = min(PAGE_ENTRIES, -(-len(ids) // PAGE_ENTRIES) + 1)
        pivots = self._random.choice(len(ids), fan, replace=False)
        away = _distances(points, points[pivots])
        nearest = away.argmin(axis=1)
        if np.bincount(nearest).max() == len(ids):  # many equal points: any even split will do
            nearest = np.arange(len(ids)) % fan
        used = np.unique(nearest)
        parts = [np.flatnonzero(nearest == i) for i in used]
        distances = [away[part, i] for part, i in zip(parts, used)]
        pages = [self._page(ids[part], points[part], d) for part, d in zip(parts, distances)]
        return Page(points[pivots[used]], to_parent[pivots[used]], np.array([d.max() for d in distances]), pages, None)

    def search(self, query: np.ndarray, k: int, leave_out: int) -> list[tuple[int, int]]:
        """The k best (product, id) pairs, ties to smaller ids, without the id ``leave_out``."""
        square = float(query @ query)
        slack = 1e-6 * (1 + square + self.longest) ** 0.5
        best: list[tuple[float, int]] = []
        reach = np.inf
        waiting = [(0.0, 0, self.root, np.nan)]
        count = 0
        while waiting and waiting[0][0] <= reach + slack:
            _, _, page, above = heapq.heappop(waiting)
            apart = np.zeros(len(page.points)) if np.isnan(above) else np.abs(page.to_parent - above)
            if page.below is None:
                near = np.flatnonzero(apart <= reach + slack)
                products = page.points[near, :-1] @ query
                if len(best) == k:
                    near, products = near[products >= best[0][0]], products[products >= best[0][0]]
                for product, vec_id in zip(products.tolist(), page.ids[near].tolist()):
                    if vec_id != leave_out:
                        (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (product, -vec_id))
                if len(best) == k:
                    reach = max(0.0, square + self.longest - 2 * best[0][0]) ** 0.5
                continue
            near = np.flatnonzero(apart - page.radii <= reach + slack)
            away = np.sqrt(np.maximum(0, square + self.longest - 2 * (page.points[near, :-1] @ query)))
            for i, distance, least in zip(near.tolist(), away.tolist(), (away - page.radii[near]).tolist()):
                if least <= reach + slack:
                    count += 1
                    heapq.heappush(waiting, (max(0.0, least), count, page.below[i], distance))
        return [(int(product), -minus) for product, minus in sorted(best, reverse=True)]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(0, squares))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, short ones filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), max(width, int(sizes.max(initial=0)))))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return rows


def highest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k vectors with the highest inner product.

    Both tables have a unique integer ``vec_id`` and ``vector``, an array of whole numbers without nulls; missing
    components at the end count as zero. A query never finds its own id. Ties go to the smaller id; with fewer than
    k other vectors, all are returned.
    """
    sized = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    shards, width = max(1, -(-sized[0] // SHARD_VECTORS)), max(1, sized[1] or 0)
    stored = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("long").alias("shard"), F.lit(0).alias("asks"), "vec_id", "vector")
    asked = queries.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.lit(1).alias("asks"), "vec_id", "vector")
    dealt = stored.unionByName(asked).repartition("shard").sortWithinPartitions("shard", "asks", "vec_id")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree = None, None
        ids: list[np.ndarray] = []
        rows: list[np.ndarray] = []
        for batch in batches:
            shard_ids, asks = batch.column("shard").to_numpy(), batch.column("asks").to_numpy()
            vec_ids, points = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"), width)
            found = []
            cuts = np.flatnonzero((shard_ids[1:] != shard_ids[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(asks)]):
                if shard_ids[start] != shard:
                    shard, tree, ids, rows = shard_ids[start], None, [], []
                if not asks[start]:
                    ids.append(vec_ids[start:end])
                    rows.append(points[start:end, :width])
                elif ids:
                    tree = tree or MTree(np.concatenate(ids), np.concatenate(rows))
                    for i in range(start, end):
                        found += [(vec_ids[i], vec_id, score) for score, vec_id in tree.search(points[i, :width], k, vec_ids[i])]
            columns = [pa.array(x, pa.int64()) for x in zip(*found)] if found else [pa.array([], pa.int64())] * 3
            yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])

    found = dealt.mapInArrow(answer, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(vector: str, steps: int) -> Column:
    """Each component times ``steps``, rounded down; null for vectors that hold nulls, NaN or infinity."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(wide, lambda x: F.floor(x * steps)))


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The k highest inner products with other embeddings for each embedding whose id is divisible by ``every``."""
    table = read_table(spark, data_dir, "embeddings").select("vec_id", whole_numbers("embedding", 256).alias("vector"))
    table = table.where("vec_id is not null and vector is not null")
    return highest_products(table, table.where(F.col("vec_id") % every == 0), k)

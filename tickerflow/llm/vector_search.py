"""Approximate nearest neighbours by an adaptive dimension scan.

Index.  Vectors are turned by one random rotation, which keeps distances and spreads them
evenly over the dimensions, and filed under the nearest of a few hundred centroids.  In a
table too large for that many lists, each list is cut again by what is left of a vector
after its centroid, so lists keep about ``LIST_ROWS`` vectors up to a billion vectors.  A list is
stored in parts of about ``PART_ROWS`` vectors, and a list that many alike vectors make long is
searched by several tasks.

Search.  A query probes its nearest lists.  Inside a part, distances grow by blocks of
columns.  After each block a hypothesis test compares a candidate's partial distance,
scaled up to all dimensions, with the query's bound, and abandons the candidate once it is
very unlikely to be near enough.  What survives is measured exactly on the original vectors.
The first bound is the distance of the query's ``k``-th neighbour in a sample.  Queries that
find fewer than ``k`` in their lists search all lists without a bound, so every query gets
``k`` results where there are as many vectors.

The rotation's centroids, the number of lists to probe and the first bound of each query
come from a sample of a quarter of the vectors, about ``SAMPLE_ROWS`` at most; every vector is indexed.  The number of
probes is the smallest that finds ``recall`` of the true neighbours inside the sample.

Vectors that are null, zero, of another length than most, or that hold null or non-finite
components take no part.  Ties go to the smaller id.  A table without usable vectors gives
no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tickerflow._shipping import ship_by_value
from tickerflow.llm.sampling import sample_by_hash
from tickerflow.session import storage_root

ship_by_value()

SAMPLE_ROWS = 16_000
MIN_SAMPLE_ROWS = 500
PART_ROWS = 2_048
PARTS_TOGETHER = 8
LIST_ROWS = PARTS_TOGETHER * PART_ROWS
QUERY_ROWS = 256
COLUMN_BLOCK = 16
#: How far beyond the bound a partial distance must lie; 2.1 gives up about one true neighbour in a thousand.
TEST_WIDTH = 2.1


@dataclass(frozen=True)
class VectorIndex:
    rotation: np.ndarray
    centroids: np.ndarray
    n_probes: int
    sample_ids: np.ndarray
    sample: np.ndarray
    offsets: np.ndarray | None = None  # centroids of the second cut, relative to those of the first

    @property
    def lists(self) -> np.ndarray:
        """The centre of every list."""
        if self.offsets is None:
            return self.centroids
        return (self.centroids[:, None] + self.offsets).reshape(-1, self.centroids.shape[1])

    def list_of(self, turned: np.ndarray) -> np.ndarray:
        first = _squares(turned, self.centroids).argmin(1)
        if self.offsets is None:
            return first
        return first * len(self.offsets) + _squares(turned - self.centroids[first], self.offsets).argmin(1)


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id`` and ``v`` (array of doubles) of the vectors that take part."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("v"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", bad)
                      & F.exists("v", lambda x: x != 0))
    common = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return rows.where(F.size("v") == (common["d"] if common else 0))


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def _centres(points: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """``n`` centroids by k-means."""
    centroids = points[rng.choice(len(points), n, replace=False)]
    for _ in range(8):
        near = _squares(points, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, points)
        size = np.bincount(near, minlength=n)
        centroids = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centroids)
    return centroids


def fit_index(rows: DataFrame, k: int = 10, recall: float = 0.98, seed: int = 7,
              list_rows: int = LIST_ROWS) -> VectorIndex | None:
    """Fit rotation, centroids and probe count on a bounded sample of ``usable_vectors``."""
    n_rows = rows.count()
    size = min(SAMPLE_ROWS, max(MIN_SAMPLE_ROWS, n_rows // 4))
    taken = sample_by_hash(rows, "vec_id", size).collect()
    if not taken:
        return None
    ids, x = np.array([r["vec_id"] for r in taken]), np.array([r["v"] for r in taken])
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((x.shape[1], x.shape[1])))[0]
    turned = x @ rotation
    most = max(1, min(256, len(x) // 60))
    centroids = _centres(turned, most, rng)
    index = VectorIndex(rotation, centroids, 1, ids, x)
    cuts = min(most, -(-n_rows // (most * list_rows)))
    if cuts > 1:
        index = replace(index, offsets=_centres(turned - centroids[index.list_of(turned)], cuts, rng))
    own, lists = index.list_of(turned), index.lists
    needed = []
    for i in range(min(400, len(x))):
        distances = _squares(turned[i:i + 1], turned)[0]
        distances[i] = np.inf
        to_lists = _squares(turned[i:i + 1], lists)[0]
        neighbours = distances.argsort()[:min(k, len(x) - 1)]
        needed.append(np.searchsorted(np.sort(to_lists), to_lists[own[neighbours]]))
    needed = np.sort(np.concatenate(needed))
    n_probes = int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1 if len(needed) else 1
    return replace(index, n_probes=n_probes)


def scan(queries: np.ndarray, own_ids: np.ndarray, bounds: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
         rotation: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its position and the ids and distances of up to ``k`` nearest in one part."""
    turned, asked = vectors @ rotation, queries @ rotation
    dims = turned.shape[1]
    columns = [np.ascontiguousarray(turned[:, a:a + COLUMN_BLOCK]) for a in range(0, dims, COLUMN_BLOCK)]
    for i, q in enumerate(asked):
        alive = np.flatnonzero(ids != own_ids[i])
        partial, seen = np.zeros(len(alive)), 0
        for block in columns:
            difference = block[alive] - q[seen:seen + block.shape[1]]
            partial += np.einsum("ij,ij->i", difference, difference)
            seen += block.shape[1]
            if seen < dims and np.isfinite(bounds[i]):
                keep = np.sqrt(partial * (dims / seen)) <= bounds[i] * (1 + TEST_WIDTH / np.sqrt(seen))
                alive, partial = alive[keep], partial[keep]
        alive = alive[np.sqrt(partial) <= bounds[i] * (1 + 1e-9)]
        exact = np.sqrt(((vectors[alive] - queries[i]) ** 2).sum(1))
        best = np.lexsort((ids[alive], exact))[:k]
        yield i, ids[alive][best], exact[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id",
            embedding: str = "embedding", index: VectorIndex | None = None) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance) of the ``k`` nearest found.

    ``queries`` has the columns of ``vectors``; a query never finds its own id.
    """
    spark = vectors.sparkSession
    storage_root(spark)
    rows = usable_vectors(vectors, vec_id, embedding)
    index = index or fit_index(rows, k)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims = len(index.rotation)

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            near = index.list_of(matrix(b.column(1)) @ index.rotation) if b.num_rows else []
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(near, pa.int32())], ["vec_id", "v", "list"])

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = index.lists
        for b in (b.slice(start, QUERY_ROWS) for b in batches for start in range(0, b.num_rows, QUERY_ROWS)):
            ids, x = b.column(0).to_numpy(), matrix(b.column(1))
            distances = np.where(ids[:, None] == index.sample_ids, np.inf, _squares(x, index.sample))
            near = distances.argsort(1, kind="stable")[:, :k]
            bounds = np.full(len(x), np.inf)
            for i in np.flatnonzero(np.isfinite(distances).sum(1) >= k):
                farthest = np.sqrt(((index.sample[near[i]] - x[i]) ** 2).sum(1)).max()
                bounds[i] = farthest + 1e-9 * np.linalg.norm(x[i])  # room for rounding between equal vectors
            lists = _squares(x @ index.rotation, centres).argsort(1)[:, :index.n_probes]
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(bounds, pa.float64()), pa.array(lists.tolist(), pa.list_(pa.int32()))],
                ["query_id", "q", "bound", "lists"])

    indexed = rows.mapInArrow(filed, "vec_id long, v array<double>, list int").checkpoint()
    parts = F.broadcast(indexed.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).alias("n")))  # 65,536 rows at most
    together = lambda part: F.floor(part / PARTS_TOGETHER).alias("stretch")
    stored = (indexed.join(parts, "list")
              .groupBy("list", F.pmod(F.xxhash64("vec_id"), "n").alias("part"))
              .agg(F.collect_list("vec_id").alias("ids"), F.flatten(F.collect_list("v")).alias("vs"))
              .select("list", together(F.col("part")), "ids", "vs"))
    asked = (usable_vectors(queries, vec_id, embedding).where(F.size("v") == dims)
             .mapInArrow(probed, "query_id long, q array<double>, bound double, lists array<int>").checkpoint())

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in range(b.num_rows):
                ids, vs, query_ids, qs, bounds = (b.column(c)[r].values.to_numpy() for c in range(5))
                found = [(np.full(len(near), query_ids[i]), near, far) for i, near, far in
                         scan(qs.reshape(-1, dims), query_ids, bounds, ids, vs.reshape(-1, dims), index.rotation, k)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 ["query_id", "vec_id", "score"])

    def search(asked: DataFrame) -> DataFrame:
        probes = asked.select(F.explode("lists").alias("list"), "query_id", "q", "bound")
        groups = F.broadcast(probes.groupBy("list").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("groups")))  # one row a list
        stretches = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / PARTS_TOGETHER)))
        grouped = (probes.join(groups, "list")
                   .groupBy("list", F.pmod(F.xxhash64("query_id"), "groups").alias("group"))
                   .agg(F.collect_list("query_id").alias("query_ids"), F.flatten(F.collect_list("q")).alias("qs"),
                        F.collect_list("bound").alias("bounds"))
                   .join(parts, "list").select("*", stretches.alias("stretch")))
        found = (stored.join(grouped, ["list", "stretch"]).select("ids", "vs", "query_ids", "qs", "bounds")
                 .mapInArrow(searched, "query_id long, vec_id long, score double")
                 .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))

    found = search(asked).checkpoint()
    short = asked.join(found.where(F.col("rank") == k), "query_id", "left_anti").checkpoint()
    if short.isEmpty():
        return found
    every = F.sequence(F.lit(0), F.lit(len(index.lists) - 1))
    again = search(short.withColumn("lists", every).withColumn("bound", F.lit(float("inf"))))
    return found.join(short, "query_id", "left_anti").unionByName(again)

"""Exact search for the highest inner products of whole-number vectors.

Queries and candidates are packed into matrices of bounded size.  Every matrix of queries
meets every matrix of candidates in one tile: a matrix product gives all its scores, and
each query keeps its ``k`` best of the tile.  These short lists are then merged in a tree,
up to ``MERGE_WIDTH`` at a time, until each query has one.

Components count as 64-bit whole numbers.  Scores are exact: products of numbers that a
double can't hold are computed with Python's integers.  Scores beyond 64 bits count as
the nearest 64-bit number.  Rows with a null id, and vectors that are null or hold a null,
take no part.  Only vectors of one length are compared.  Repeated rows are candidates of
their own; a query never finds rows with its own id, and a repeated query is answered once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow._shipping import ship_by_value
from tickerflow.session import storage_root

ship_by_value()

#: Components of a packed matrix: 16 MB.
TILE_CELLS = 1 << 21
#: Scores that are held at a time.
SCORE_CELLS = 1 << 22
MERGE_WIDTH = 16
LIMIT = 2**63 - 1
PACKED = "dims int, ids array<long>, cells array<long>"


def whole_vectors(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id`` and ``v`` (array of longs) of the vectors that take part."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<long>").alias("v"))
    return rows.where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull()))


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack ``(vec_id, v)`` rows into matrices of equal-length vectors, at most ``TILE_CELLS`` each."""
    held: dict[int, list] = {}

    def matrix(dims: int) -> pa.RecordBatch:
        ids, rows = (np.concatenate(part) for part in zip(*held.pop(dims)))
        lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in (ids, rows.ravel())]
        return pa.RecordBatch.from_arrays([pa.array([dims], pa.int32()), *lists], ["dims", "ids", "cells"])

    for b in batches:
        ids, lengths = b.column(0).to_numpy(), b.column(1).value_lengths().to_numpy()
        cells, ends = b.column(1).flatten().to_numpy(), np.cumsum(lengths)
        for dims in np.unique(lengths).tolist():
            own = np.flatnonzero(lengths == dims)
            room = max(1, TILE_CELLS // max(dims, 1))
            while len(own):
                free = room - sum(len(i) for i, _ in held.get(dims, []))
                taken, own = own[:free], own[free:]
                columns = (ends[taken] - dims)[:, None] + np.arange(dims)
                held.setdefault(dims, []).append((ids[taken], cells[columns]))
                if len(taken) == free:
                    yield matrix(dims)
    for dims in list(held):
        yield matrix(dims)


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products, as doubles where these hold every partial sum."""
    largest = [max(abs(int(m.min(initial=0))), abs(int(m.max(initial=0)))) for m in (queries, candidates)]
    if largest[0] * largest[1] * max(1, queries.shape[1]) < 2**53:
        return queries.astype(float) @ candidates.astype(float).T
    exact = queries.astype(object) @ candidates.astype(object).T
    return np.clip(exact, -LIMIT, LIMIT).astype(np.int64)


def best_of_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(query_id, scores, ids)`` of the ``k`` best candidates for each query, best first."""
    order = np.argsort(ids, kind="stable")  # equal scores then stand in the order of their ids
    ids, candidates = ids[order], candidates[order]
    step = max(1, SCORE_CELLS // len(ids))
    for start in range(0, len(queries), step):
        scores = products(queries[start:start + step], candidates)
        for query_id, row in zip(query_ids[start:start + step], scores):
            first, last = np.searchsorted(ids, query_id), np.searchsorted(ids, query_id, "right")
            others = np.delete(row, slice(first, last)) if last > first else row
            if not len(others):
                continue
            bound = np.partition(others, -k)[-k] if len(others) > k else others.min()
            above, equal = np.flatnonzero(others > bound), np.flatnonzero(others == bound)
            chosen = np.concatenate([above, equal[:k - len(above)]])
            chosen = chosen[np.lexsort((chosen, -others[chosen]))]
            places = chosen + np.where(chosen >= first, last - first, 0)
            yield int(query_id), others[chosen].astype(np.int64), ids[places]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id",
                 embedding: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` highest inner products.

    ``queries`` has the columns of ``vectors``.  Ties go to the smaller ``vec_id``.
    """
    storage_root(vectors.sparkSession)
    shards = whole_vectors(vectors, vec_id, embedding).mapInArrow(packed, PACKED).checkpoint()
    asked = (whole_vectors(queries, vec_id, embedding).groupBy("vec_id").agg(F.min("v").alias("v"))
             .mapInArrow(packed, PACKED).checkpoint())
    # Lanes and blocks number the matrices; a tile is one lane of candidates with one block of queries.
    lanes, blocks = max(1, shards.count()), max(1, asked.count())
    numbered = lambda n, salt: F.pmod(F.xxhash64("ids", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    shards = shards.select("dims", "ids", "cells", numbered(lanes, "lane").alias("lane"), every(blocks).alias("block"))
    asked = asked.select("dims", F.col("ids").alias("query_ids"), F.col("cells").alias("queries"),
                         numbered(blocks, "block").alias("block"), every(lanes).alias("lane"))

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in range(b.num_rows):
                lane, dims = b.column(0)[r].as_py(), b.column(1)[r].as_py()
                ids, cells, query_ids, asked = (b.column(c)[r].values.to_numpy() for c in range(2, 6))
                found = [(lane, q, [{"below": -s, "vec_id": i} for s, i in zip(scores.tolist(), near.tolist())])
                         for q, scores, near in best_of_tile(query_ids, asked.reshape(len(query_ids), dims), ids,
                                                             cells.reshape(len(ids), dims), k)]
                if found:
                    kinds = (pa.int32(), pa.int64(), pa.list_(pa.struct([("below", pa.int64()), ("vec_id", pa.int64())])))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)],
                                                     ["lane", "query_id", "best"])

    best = (shards.join(asked.hint("merge"), ["lane", "block", "dims"])
            .select("lane", "dims", "ids", "cells", "query_ids", "queries")
            .mapInArrow(multiplied, "lane int, query_id long, best array<struct<below:long,vec_id:long>>"))
    while True:
        lanes = -(-lanes // MERGE_WIDTH)
        best = (best.groupBy("query_id", F.floor(F.col("lane") / MERGE_WIDTH).cast("int").alias("lane"))
                .agg(F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best")))
        if lanes == 1:
            break
    return (best.select("query_id", F.posexplode("best").alias("place", "b"))
            .select("query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("b.vec_id").alias("vec_id"),
                    (-F.col("b.below")).alias("score")))

"""Exact search for the largest inner products with a ball tree per shard.

Each shard's vectors lie in a tree of balls.  A block of queries goes down the
tree together; a query leaves it where the largest inner product that a ball
could hold, q.c + |q| r, is below its k-th score.  Shards share the k-th score:
a first round reads only one promising leaf of every shard, and the k-th best
of all those is where the second round starts to prune.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored
from ledgerlens.llm.vectors import by_shard, query_blocks, ranked, shard_count, usable

LEAF = 128
LOWEST = -(1 << 63)
_FOUND = "query_id long, query long, vec_id long, score long"


class BallTree:
    """Balls over rows of integer vectors; node i has the children 2i + 1 and 2i + 2."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids.copy(), vectors.copy()
        self.spans: dict[int, tuple[int, int]] = {}
        self.balls: dict[int, tuple[np.ndarray, float]] = {}
        waiting = [(0, 0, len(ids))]
        while waiting:
            node, start, end = waiting.pop()
            part = self.vectors[start:end].astype(float)
            center = part.mean(axis=0)
            away = np.sqrt(((part - center) ** 2).sum(axis=1))
            self.spans[node], self.balls[node] = (start, end), (center, float(away.max()))
            if end - start <= LEAF or not away.max():
                continue
            one = part[away.argmax()]
            other = part[((part - one) ** 2).sum(axis=1).argmax()]
            order = np.argsort(part @ (other - one), kind="stable") + start
            self.ids[start:end], self.vectors[start:end] = self.ids[order], self.vectors[order]
            middle = (start + end) // 2
            waiting += [(2 * node + 1, start, middle), (2 * node + 2, middle, end)]

    def search(
        self, queries: np.ndarray, own: np.ndarray, k: int, floors: np.ndarray, one_leaf: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Up to ``k`` best rows for each query with its floor as score or more: query's place, id and score.

        Rows with the query's ``own`` id are left out.  With ``one_leaf`` each
        query sees only the leaf that it reaches by the better ball at each step.
        """
        places, floors = queries.astype(float), floors.copy()
        lengths = np.sqrt((places**2).sum(axis=1))

        def bound(node: int, which: np.ndarray) -> np.ndarray:
            center, radius = self.balls[node]
            # The last term covers rounding.
            return places[which] @ center + lengths[which] * (radius + 1e-9 * (float(np.abs(center).sum()) + radius))

        best = (np.empty(0, np.int64),) * 3
        waiting = [(0, np.arange(len(queries)))]
        while waiting:
            node, which = waiting.pop()
            which = which[bound(node, which) >= floors[which]]
            if not len(which):
                continue
            one, other = 2 * node + 1, 2 * node + 2
            if one in self.balls:
                first = bound(one, which) >= bound(other, which) if one_leaf else None
                waiting += [(one, which), (other, which)] if first is None else [(one, which[first]), (other, which[~first])]
                continue
            start, end = self.spans[node]
            scores, ids = products(queries[which], self.vectors[start:end]), self.ids[start:end]
            at, near = np.nonzero((scores >= floors[which, None]) & (ids != own[which, None]))
            query, vec, score = map(np.concatenate, zip(best, (which[at], ids[near], scores[at, near]), strict=True))
            order = np.lexsort((vec, -score, query))
            query, vec, score = query[order], vec[order], score[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            last = rank == k - 1
            floors[query[last]] = score[last]
            best = query[rank < k], vec[rank < k], score[rank < k]
        return best


def products(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of integers; doubles multiply faster and are exact up to 2^53."""
    largest = some.shape[1] * float(np.abs(some).max(initial=0)) * float(np.abs(others).max(initial=0))
    if largest < 1 << 53:
        return (some.astype(float) @ others.T.astype(float)).astype(np.int64)
    return some @ others.T


def _search(rows: DataFrame, shards: int, queries: DataFrame, k: int, one_leaf: bool) -> DataFrame:
    def search(part: pa.Table, blocks: Iterator[dict]) -> Iterator[tuple]:
        vectors = part["vector"].combine_chunks().flatten().to_numpy().reshape(part.num_rows, -1)
        tree = BallTree(part["vec_id"].to_numpy(), vectors)
        for block in blocks:
            own, queries = block["ids"], block["queries"]
            query, vec, score = tree.search(queries, own, k, block["floor"], one_leaf)
            # Queries of one id with different vectors are told apart by their vector's checksum.
            marks = np.array([zlib.crc32(q.tobytes()) for q in queries])
            yield own[query], marks[query], vec, score

    return by_shard(rows, shards, query_blocks(queries, shards, "floor"), search, _FOUND)


def largest_inner_products(embeddings: DataFrame, is_query: F.Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` rows with the largest integer inner product for each query row.

    Components become floor(scale * x).  Returns ``query_id``, ``rank`` (from
    1; ties go to the smaller id), ``vec_id`` and ``score``.  ``is_query`` is
    a condition on ``vec_id``.  Rows with a null vector or id, or a null or
    non-finite component, take no part; a row never meets rows of its own id
    or of another dimension.  Repeated equal rows count once.  Scaled
    components and scores must fit into 64 bits.
    """
    rows = usable(embeddings, allow_zero=True).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))).cast("long"))
    )
    rows = stored(rows.distinct(), "integer-vectors")
    shards = shard_count(rows)
    placed = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.size("vector").alias("size"), "vec_id", "vector")
    queries = rows.filter(is_query)
    first = _search(placed, shards, queries.withColumn("floor", F.lit(LOWEST)), k, one_leaf=True)
    kth = ranked(first, k, descending=True).filter(F.col("rank") == k).groupBy("query_id").agg(F.min("score").alias("floor"))
    floors = queries.join(kth, F.col("vec_id") == F.col("query_id"), "left").select(
        "vec_id", "vector", F.coalesce("floor", F.lit(LOWEST)).alias("floor")
    )
    # Stored, since counting and packing the queries would search for their floors again.
    found = ranked(_search(placed, shards, stored(floors, "floors"), k, one_leaf=False), k, descending=True)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")

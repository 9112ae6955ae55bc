"""Approximate nearest neighbours on a graph grown by NN-descent.

Every vector starts with random neighbours.  Neighbours of neighbours are likely
neighbours, so in each round a vector keeps the nearest of those it meets.  Queries walk the finished graph
greedily from the nearest vectors known to the next, keeping a beam of the
best.  The nearest of a vector in a tight cluster all lie in that cluster, so
some random links join the clusters: without them a walk would only see the
clusters it starts in.

The graph lies in shards of bounded size, and blocks of queries visit every
shard.  Equal vectors are one node with the smallest ids that carry it, which
is all that a list of k nearest can show of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored
from ledgerlens.llm.vectors import by_shard, matrix, query_blocks, ranked, shaped, shard_count, usable

DEGREE = 16
ROUNDS = 5
BEAM = 256
#: Random rings through all nodes of a shard; each gives a node two links.
RINGS = 4
#: Nodes that look for nearer neighbours at once, and numbers that are compared at once: few enough for a processor's cache.
BLOCK, PAIR_NUMBERS = 256, 1 << 16
_NODE = "shard int, size int, node int, vector array<double>, carriers array<long>, near array<int>"


def _grow(vectors: np.ndarray, rounds: int) -> list[list[int]]:
    """Neighbours of each of a shard's ``vectors``: random ones at first, then the nearest of those met in each round.

    A node meets its neighbours and what the links of its links lead to.
    """
    n, size = vectors.shape
    rng, degree = np.random.default_rng(n), min(DEGREE, n - 1)
    if not degree:
        return [[] for _ in range(n)]
    near = (np.arange(n)[:, None] + rng.integers(1, n, (n, degree))) % n
    for _ in range(rounds):
        links, better = _open_both_ways(near), []
        for start in range(0, n, BLOCK):
            own = np.arange(start, min(start + BLOCK, n))
            met = np.zeros((len(own), n + 1), bool)
            met[np.arange(len(own))[:, None], np.hstack([near[own], links[links[own]].reshape(len(own), -1)])] = True
            met[np.arange(len(own)), own] = met[:, n] = False
            lines, nodes = np.nonzero(met)
            away = np.full((len(own), n), np.inf)
            for at in range(0, len(lines), step := max(1, PAIR_NUMBERS // size)):
                i, j = lines[at : at + step], nodes[at : at + step]
                apart = vectors[own[i]] - vectors[j]
                away[i, j] = np.einsum("ij,ij->i", apart, apart)
            best = np.argpartition(away, degree - 1, axis=1)[:, :degree]
            # Who has met too few nodes keeps its own number in their place.
            better.append(np.where(np.take_along_axis(met, best, axis=1), best, own[:, None]))
        near = np.vstack(better)
    return [sorted({*row} - {i}) for i, row in enumerate(near.tolist())]


def _open_both_ways(near: np.ndarray) -> np.ndarray:
    """Up to ``3 * DEGREE`` links of each node, from it or to it; rows are filled up with the number of nodes."""
    n = len(near)
    ends = np.repeat(np.arange(n), near.shape[1]), near.ravel()
    both = np.unique(np.concatenate([ends[0] * n + ends[1], ends[1] * n + ends[0]]))
    node, other = both // n, both % n
    place = np.arange(len(both)) - np.searchsorted(node, node)
    other = np.where(node != other, other, n)
    links, kept = np.full((n + 1, 3 * DEGREE), n), place < 3 * DEGREE
    links[node[kept], place[kept]] = other[kept]
    return links


def build_graph(rows: DataFrame, shards: int, k: int, rounds: int = ROUNDS) -> DataFrame:
    """Neighbour graph over ``rows`` (``vec_id``, ``vector``): one row per distinct vector.

    Links never leave a shard, so each shard grows its part in one task, and
    only the vectors themselves are shuffled.
    """
    few = Window.partitionBy("vector").orderBy("vec_id")
    nodes = rows.withColumn("n", F.row_number().over(few)).filter(F.col("n") <= k + 1).groupBy("vector").agg(
        F.sort_array(F.collect_list("vec_id")).alias("carriers")
    ).select(
        F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), F.size("vector").alias("size"), "vector", "carriers"
    )

    def grow(table: pa.Table) -> pa.Table:
        near = _grow(matrix(table["vector"]), rounds)
        return table.append_column("node", pa.array(range(table.num_rows), pa.int32())).append_column("near", pa.array(near, pa.list_(pa.int32())))

    return stored(nodes.repartition(shards, "shard", "size").groupBy("shard", "size").applyInArrow(shaped(grow, _NODE), _NODE), "graph")


def walk(near: np.ndarray, vectors: np.ndarray, queries: np.ndarray, beam: int, width: int = 8) -> np.ndarray:
    """Nodes in the beams of all queries after a greedy walk; -1 fills beams of small graphs.

    Each step looks at the neighbours of the ``width`` nearest nodes of a beam
    that were not looked at before, for all queries at once.
    """
    n, lines = len(vectors), np.arange(len(queries))[:, None]
    squares, seen = (vectors**2).sum(axis=1), np.zeros((len(queries), n + 1), bool)
    first = np.unique(np.linspace(0, n - 1, min(n, 64)).astype(np.int64))
    nodes = np.broadcast_to(first, (len(queries), len(first)))
    away = squares[nodes] - 2 * queries @ vectors[first].T
    seen[:, first] = seen[:, n] = True
    done = np.zeros(nodes.shape, bool)
    while True:
        order = np.argsort(away, axis=1, kind="stable")[:, :beam]
        nodes, away, done = nodes[lines, order], away[lines, order], done[lines, order]
        open_ = np.argsort(np.where(done | (nodes == n), np.inf, away), axis=1, kind="stable")[:, :width]
        fresh = ~done[lines, open_] & (nodes[lines, open_] != n)
        if not fresh.any():
            return np.where(nodes == n, -1, nodes)
        done[lines, open_] = True
        new = np.where(fresh[:, :, None], near[np.minimum(nodes[lines, open_], n - 1)], n).reshape(len(queries), -1)
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = n
        new[seen[lines, new]] = n
        seen[lines, new] = True
        costs = np.full(new.shape, np.inf)
        at, ends = np.nonzero(new != n)
        for start in range(0, len(at), step := max(1, PAIR_NUMBERS // vectors.shape[1])):
            i, j = at[start : start + step], ends[start : start + step]
            found = new[i, j]
            costs[i, j] = squares[found] - 2 * np.einsum("ij,ij->i", queries[i], vectors[found])
        nodes, away = np.hstack([nodes, new]), np.hstack([away, costs])
        done = np.hstack([done, np.zeros(new.shape, bool)])


def _links(near: list[list[int]]) -> np.ndarray:
    """Links of a shard's nodes: each edge open in both directions, and random rings that keep the graph in one piece.

    Rows are filled up with the number of nodes.
    """
    both: list[list[int]] = [list(x) for x in near]
    for i, row in enumerate(near):
        for j in row:
            if len(both[j]) < 3 * DEGREE:
                both[j].append(i)
    rng = np.random.default_rng(len(both))
    for _ in range(RINGS if len(both) > 1 else 0):
        ring = rng.permutation(len(both)).tolist()
        for i, j in zip(ring, ring[1:] + ring[:1], strict=True):
            both[i].append(j)
            both[j].append(i)
    links = np.full((len(both), max(1, *map(len, both), 1)), len(both))
    for i, found in enumerate(both):
        links[i, : len(found)] = found
    return links


def nearest_vectors(embeddings: DataFrame, is_query: F.Column, k: int = 10, beam: int = BEAM) -> DataFrame:
    """The ``k`` nearest rows found for each query row by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1; ties go to the smaller id),
    ``vec_id`` and ``score`` (the exact distance in double precision).
    ``is_query`` is a condition on ``vec_id``.  Rows with a null id, a null or
    zero vector, or a null or non-finite component take no part; a row never
    meets rows of its own id or of another dimension.
    """
    rows = stored(usable(embeddings, allow_zero=False), "vectors")
    shards = shard_count(rows)
    graph = build_graph(rows, shards, k)

    def search(part: pa.Table, blocks: Iterator[dict]) -> Iterator[tuple]:
        part = part.sort_by("node")
        vectors, carriers, links = matrix(part["vector"]), part["carriers"].to_pylist(), _links(part["near"].to_pylist())
        for block in blocks:
            out: list[tuple] = []
            for own, query, nodes in zip(block["ids"].tolist(), block["queries"], walk(links, vectors, block["queries"], beam), strict=True):
                nodes = nodes[nodes >= 0]
                away = np.sqrt(((vectors[nodes] - query) ** 2).sum(axis=1))
                mark = zlib.crc32(query.tobytes())
                best = sorted((d, v) for d, j in zip(away.tolist(), nodes, strict=True) for v in carriers[j] if v != own)
                out += [(own, mark, v, d) for d, v in best[:k]]
            if out:
                yield tuple(map(list, zip(*out, strict=True)))

    found = by_shard(graph, shards, query_blocks(rows.filter(is_query), shards), search, "query_id long, query long, vec_id long, score double")
    found = ranked(found, k, descending=False)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")

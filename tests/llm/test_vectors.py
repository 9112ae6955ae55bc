"""Shards of vectors and the blocks of queries that visit them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import ball_tree, neighbour_graph, vectors


def _frame(spark, n: int = 300):
    points = np.random.default_rng(4).normal(size=(n, 6))
    return points, spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>")


def test_a_shard_meets_its_blocks_in_one_call(spark, monkeypatch):
    monkeypatch.setattr(vectors, "QUERIES", 10)
    _, frame = _frame(spark)
    rows = vectors.usable(frame, allow_zero=False)
    shard = rows.select(F.lit(0).alias("shard"), F.size("vector").alias("size"), "vec_id", "vector")

    def search(part, blocks):
        sizes = [len(block["queries"]) for block in blocks]
        yield [part.num_rows], [len(sizes)], [sum(sizes)]

    met = vectors.by_shard(shard, 1, vectors.query_blocks(rows.filter("vec_id < 100"), 1), search, "rows long, blocks long, queries long")
    found = met.collect()
    assert len(found) == 1 and found[0].rows == 300 and found[0].blocks > 5 and found[0].queries == 100


def test_queries_in_many_parts_find_the_largest_products(spark, monkeypatch):
    monkeypatch.setattr(vectors, "QUERIES", 10)
    monkeypatch.setattr(vectors, "BLOCKS", 2)
    points, frame = _frame(spark)
    whole = np.floor(1024 * points).astype(int)
    products = ball_tree.largest_inner_products(frame, F.col("vec_id") % 4 == 0, k=3).collect()
    assert len(products) == 75 * 3
    for own in range(0, 300, 4):
        best = sorted((-int(whole[own] @ v), i) for i, v in enumerate(whole) if i != own)[:3]
        assert [(-r.score, r.vec_id) for r in sorted(products, key=lambda r: r.rank) if r.query_id == own] == best


def test_queries_in_many_parts_find_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "QUERIES", 10)
    monkeypatch.setattr(vectors, "BLOCKS", 2)
    points, frame = _frame(spark)
    found = neighbour_graph.nearest_vectors(frame, F.col("vec_id") % 4 == 0, k=3).collect()
    hits = 0
    for own in range(0, 300, 4):
        away = ((points - points[own]) ** 2).sum(axis=1)
        away[own] = np.inf
        hits += len({r.vec_id for r in found if r.query_id == own} & set(np.argsort(away)[:3].tolist()))
    assert len(found) == 75 * 3 and hits >= 0.9 * len(found)


def test_a_graph_is_written_once_whatever_its_rounds(spark, monkeypatch):
    written = []
    stored = neighbour_graph.stored
    monkeypatch.setattr(neighbour_graph, "stored", lambda frame, purpose: written.append(purpose) or stored(frame, purpose))
    points, frame = _frame(spark)
    graph = neighbour_graph.build_graph(vectors.usable(frame, allow_zero=False), 1, k=3, rounds=4).collect()
    assert written == ["graph"] and len(graph) == 300
    own = {r.node: r.carriers[0] for r in graph}
    hits = 0
    for r in graph:
        away = ((points - points[r.carriers[0]]) ** 2).sum(axis=1)
        hits += len({own[x] for x in r.near} & set(np.argsort(away)[1:17].tolist()))
        assert r.node not in r.near
    assert hits >= 0.9 * 16 * 300

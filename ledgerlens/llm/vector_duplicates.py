"""Near-duplicate vectors, found on one robust-pruned graph over all vectors.

1. Equal vectors become one node.  Each node belongs to the clusters of its
   ``overlap`` nearest centres, so neighbours near a border still meet.
2. Each cluster, cut into parts that fit a task, gives its nodes links: of the
   nearest nodes, those that no nearer link leads to.  A node's links from all
   its clusters are joined to one list, which makes a single flat graph.
3. Every node searches its regions of that graph.  It starts at the region's
   medoid and at its own links, walks greedily to the nearest nodes, and from
   each node in range goes on to all of that node's links.  A region holds a
   cluster and the nodes outside it to which close links lead.
4. Counts on a sample are compared with those over all vectors.  Where too
   many links are missing, everything is done again with more overlap.

Nodes within half the range of the same centre are all in range of each other.
They are counted without being compared, so a group of copies that holds a
large share of all rows costs no more than other rows do.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import map_rows, stored
from ledgerlens.llm.vectors import matrix, shaped, usable
from ledgerlens.operators.components import connected_components

#: Nodes of a cluster that meet in one task.
PART = 2048
#: Centres are fitted on a sample of at most so many vectors and so many numbers.
SAMPLE, SAMPLE_NUMBERS = 16_384, 1 << 22
CENTRES = 4096
DEGREE, CANDIDATES, RANDOM = 16, 32, 8
#: A link stays if no chosen neighbour is nearer to its end by this factor.
SLACK = 1.2
BEAM = 16
#: Vectors that the audit compares with all others, and the share of their links that has to be found.
AUDITED, LEAST_RECALL = 1024, 0.97
#: Cosines this close to the limit are worked out again from the vectors as they came.
_ROUNDING = 1e-9


def unit(vectors: np.ndarray) -> np.ndarray:
    # The largest component goes first, so that squares neither overflow nor vanish.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, wanted: int, half: float) -> np.ndarray:
    """At most ``wanted`` unit vectors, none within half the range of another, each in the middle of those near it."""
    chosen = np.zeros((0, sample.shape[1]))
    for vector in sample:
        if len(chosen) == wanted:
            break
        if not len(chosen) or (chosen @ vector).max() < half:
            chosen = np.vstack([chosen, vector])
    nearness = sample @ chosen.T
    home, best = nearness.argmax(axis=1), nearness.max(axis=1)
    for i in range(len(chosen)):
        mine = sample[(home == i) & (best >= half)]
        chosen[i] = unit((mine if len(mine) > 1 else sample[home == i]).sum(axis=0)[None])[0] if (home == i).any() else chosen[i]
    return chosen


def prune(vectors: np.ndarray, seed: int = 0) -> list[np.ndarray]:
    """Links of each of the unit ``vectors``: near ones in different directions and some that lead away, open both ways."""
    n, rng = len(vectors), np.random.default_rng(seed)
    links: list[list[int]] = [[] for _ in range(n)]
    for start in range(0, n if n > 1 else 0, 256):
        own = np.arange(start, min(start + 256, n))
        near = vectors[own] @ vectors.T
        near[np.arange(len(own)), own] = -np.inf
        some = np.argpartition(-near, min(CANDIDATES, n - 1) - 1, axis=1)[:, :CANDIDATES]
        some = np.hstack([some, (own[:, None] + rng.integers(1, n, (len(own), RANDOM))) % n])
        away = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(near, some, axis=1), 0))
        order = np.argsort(away, axis=1, kind="stable")
        some, away = np.take_along_axis(some, order, axis=1), np.take_along_axis(away, order, axis=1)
        ends = vectors[some]
        between = np.sqrt(np.maximum(2 - 2 * ends @ ends.transpose(0, 2, 1), 0))
        left, lines = np.ones(some.shape, bool), np.arange(len(own))
        for _ in range(DEGREE):
            pick = left.argmax(axis=1)
            fresh = left[lines, pick]
            for i in np.flatnonzero(fresh):
                links[own[i]].append(int(some[i, pick[i]]))
            left &= SLACK * between[lines, pick] > away
            left[lines, pick] = False
    back: list[list[int]] = [[] for _ in range(n)]
    for i, row in enumerate(links):
        for j in row:
            if len(back[j]) < 2 * DEGREE:
                back[j].append(i)
    return [np.unique(np.array(a + b, np.int64)) for a, b in zip(links, back, strict=True)]


def search(vectors: np.ndarray, near: np.ndarray, queries: np.ndarray, starts: np.ndarray, least: float, beam: int = BEAM) -> np.ndarray:
    """Cosines of the nodes that each query meets on its walk; minus infinity for the others.

    ``near`` and ``starts`` hold positions in ``vectors``, filled up with their
    number.  A walk goes on from its ``beam`` nearest nodes and from every node
    that reaches ``least``.
    """
    n = len(vectors)
    met = np.full((len(queries), n + 1), -np.inf)
    done = np.zeros(met.shape, bool)
    done[:, n] = True
    lines, nodes = np.repeat(np.arange(len(queries)), starts.shape[1]), starts.ravel()
    while True:
        new = np.zeros(met.shape, bool)
        new[lines, nodes] = True
        new[:, n] = False
        lines, nodes = np.nonzero(new & np.isneginf(met))
        for i in range(0, len(lines), 65536):
            part = slice(i, i + 65536)
            met[lines[part], nodes[part]] = np.einsum("ij,ij->i", queries[lines[part]], vectors[nodes[part]])
        bound = np.partition(met, n - beam, axis=1)[:, n - beam] if n > beam else np.full(len(queries), -np.inf)
        open_ = ~done & (met > -np.inf) & (met >= np.minimum(bound, least)[:, None])
        at, ends = np.nonzero(open_)
        if not len(at):
            return met[:, :n]
        done[at[:32768], ends[:32768]] = True
        lines, nodes = np.repeat(at[:32768], near.shape[1]), near[ends[:32768]].ravel()


def joined_labels(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position connected with each of ``size`` positions by links from ``a`` to ``b``."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _padded(lists: pa.ListArray, ids: np.ndarray) -> np.ndarray:
    """Positions in the ascending ``ids`` of each list's members, as far as they are there; filled up with the number of ids."""
    sizes, flat = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    place = np.searchsorted(ids, flat)
    place[ids[np.minimum(place, len(ids) - 1)] != flat] = len(ids)
    out = np.full((len(lists), max(1, int(sizes.max(initial=0)))), len(ids))
    out[np.arange(out.shape[1]) < sizes[:, None]] = place
    return out


_FOUND = "node long, n long, a long, b long"


@dataclass(frozen=True)
class _Region:
    """Task that lets a block of nodes search one part of a region."""

    least: float

    def __call__(self, queries: pa.Table, nodes: pa.Table) -> pa.Table:
        if not len(queries) or not len(nodes):
            return pa.table({name: pa.array([], pa.int64()) for name in ("node", "n", "a", "b")})
        nodes, queries = nodes.sort_by("node").combine_chunks(), queries.sort_by("node").combine_chunks()
        column = lambda rows, name: rows[name].combine_chunks()
        ids, own = column(nodes, "node").to_numpy(), column(queries, "node").to_numpy()
        cluster = nodes["cluster"][0].as_py()
        raw, asked = matrix(nodes["vector"]), matrix(queries["vector"])
        vectors = unit(raw)
        near, starts = _padded(column(nodes, "links"), ids), _padded(column(queries, "links"), ids)
        medoid = int((vectors @ vectors.mean(axis=0)).argmax())
        starts = np.hstack([np.full((len(own), 1), medoid), starts])
        weight, ball = column(nodes, "weight").to_numpy(), column(nodes, "ball").to_numpy()
        own_weight, own_ball = column(queries, "weight").to_numpy(), column(queries, "ball").to_numpy()
        regions, own_regions = column(nodes, "regions").to_pylist(), column(queries, "regions").to_pylist()
        counts, back = np.zeros(len(own), np.int64), np.zeros(len(ids), np.int64)
        links = []
        for i in range(0, len(own), 128):
            score = search(vectors, near, unit(asked[i : i + 128]), starts[i : i + 128], self.least - _ROUNDING)
            a, b = np.nonzero(score >= self.least - _ROUNDING)
            sure = score[a, b] >= self.least + _ROUNDING
            for j in np.flatnonzero(~sure):
                x, y = asked[i + a[j]], raw[b[j]]
                sure[j] = x @ y / np.sqrt((x @ x) * (y @ y)) >= self.least
            a, b = a[sure] + i, b[sure]
            apart = own[a] != ids[b]
            a, b = a[apart], b[apart]
            links.append((a, b))
            # Pairs of the same ball are counted as such; others in the first region that holds both.
            open_ = np.flatnonzero((own_ball[a] != ball[b]) | (ball[b] < 0))
            kinds: dict[tuple, bool] = {}
            first = np.array([
                kinds[key] if (key := (tuple(own_regions[x]), tuple(regions[y]))) in kinds
                else kinds.setdefault(key, min(set(key[0]) & set(key[1])) == cluster)
                for x, y in zip(a[open_], b[open_], strict=True)
            ], bool)
            a, b = a[open_][first], b[open_][first]
            np.add.at(counts, a, weight[b])
            # Nodes in this cluster's ball don't search it themselves.
            quiet = ball[b] == cluster
            np.add.at(back, b[quiet], own_weight[a[quiet]])
        a, b = (np.concatenate(x) for x in zip(*links, strict=True))
        label = joined_labels(len(ids) + len(own), a + len(ids), b)
        lows = np.concatenate([column(nodes, "low").to_numpy(), column(queries, "low").to_numpy()])
        tied = np.flatnonzero(label != np.arange(len(label)))
        some, others = np.flatnonzero(counts), np.flatnonzero(back)
        none = pa.nulls(len(tied), pa.int64())
        found = pa.table({"node": np.concatenate([own[some], ids[others]]), "n": np.concatenate([counts[some], back[others]])})
        found = found.append_column("a", pa.nulls(len(found), pa.int64())).append_column("b", pa.nulls(len(found), pa.int64()))
        return pa.concat_tables([found, pa.table({"node": none, "n": none, "a": lows[tied], "b": lows[label[tied]]})])


def _assigned(nodes: DataFrame, centres: dict[int, np.ndarray], overlap: int, half: float) -> DataFrame:
    """``nodes`` with their ``clusters`` (ascending) and the ``ball`` that they lie in, or -1.

    Clusters of all dimensions are numbered through; a dimension without centres is one cluster.
    """
    first = dict(zip(centres, np.cumsum([0, *(len(c) for c in centres.values())]).tolist(), strict=False))

    def task(batches):
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            clusters: list[list[int]] = [[-1 - int(size)] for size in sizes]
            balls = np.full(len(sizes), -1)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                if size not in centres:
                    continue
                near = unit(matrix(batch.column(1).take(pa.array(at)))) @ centres[size].T
                best = np.argsort(-near, axis=1, kind="stable")[:, :overlap]
                inside = near[np.arange(len(at)), best[:, 0]] >= half + _ROUNDING
                balls[at[inside]] = best[inside, 0] + first[size]
                for i, row in zip(at, np.sort(best, axis=1) + first[size], strict=True):
                    clusters[i] = row.tolist()
            yield {n: batch.column(i) for i, n in enumerate(("node", "vector", "low", "weight"))} | {"clusters": clusters, "ball": balls}

    rows = nodes.select("node", "vector", "low", "weight")
    return map_rows(rows, task, "node long, vector array<double>, low long, weight long, clusters array<int>, ball int")


def _built(rows: pa.Table, close: float) -> pa.Table:
    """Links of the nodes of one part, and those of them with a cosine of ``close`` or more."""
    vectors, ids = unit(matrix(rows["vector"])), rows["node"].to_numpy()
    links = prune(vectors)
    strong = [x[vectors[x] @ vectors[i] >= close] if len(x) else x for i, x in enumerate(links)]
    return pa.table({"node": ids, "links": [ids[x] for x in links], "close": [ids[x] for x in strong]})


def _dealt(column: str, parts: dict[int, int]) -> F.Column:
    """Number of parts of the cluster in ``column``; there is one entry for each centre at most."""
    several = [x for pair in parts.items() if pair[1] > 1 for x in pair]
    return F.coalesce(F.create_map(*map(F.lit, several))[F.col(column)], F.lit(1)) if several else F.lit(1)


def _sizes(rows: DataFrame) -> dict[int, int]:
    return {r.cluster: -(-r["count"] // PART) for r in rows.groupBy("cluster").count().collect()}


def _search_all(nodes: DataFrame, least: float, centres: dict[int, np.ndarray], overlap: int) -> tuple[DataFrame, DataFrame]:
    """Linked vectors of each node (``node``, ``n``) and links that connect what hangs together (``a``, ``b``)."""
    half = float(np.sqrt((1 + least) / 2))
    # Two neighbours of one node have at least this cosine.
    close = 2 * least * least - 1
    assigned = stored(_assigned(nodes, centres, overlap, half), "clusters")
    members = assigned.select("*", F.explode("clusters").alias("cluster"))
    parts = _sizes(members)
    part = lambda column, count: F.pmod(F.xxhash64(column), count).cast("int")
    links = "node long, links array<long>, close array<long>"
    built = members.select("cluster", part("node", _dealt("cluster", parts)).alias("part"), "node", "vector")
    built = built.groupBy("cluster", "part").applyInArrow(shaped(lambda rows: _built(rows, close), links), links)
    graph = stored(built.groupBy("node").agg(*(F.array_distinct(F.flatten(F.collect_list(x))).alias(x) for x in ("links", "close"))), "graph")

    led = graph.join(assigned.select("node", "clusters"), "node").select(F.explode("close").alias("node"), "clusters")
    led = led.select("node", F.explode("clusters").alias("cluster")).distinct()
    regions = led.unionByName(members.select("node", "cluster")).groupBy("node").agg(F.sort_array(F.collect_set("cluster")).alias("regions"))
    flat = stored(assigned.drop("clusters").join(graph.select("node", "links"), "node").join(regions, "node"), "regions")

    placed = flat.select("*", F.explode("regions").alias("cluster"))
    asking = placed.filter("ball != cluster")
    parts, blocks = _sizes(placed), _sizes(asking)
    each = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    asking = asking.withColumn("block", part("node", _dealt("cluster", blocks))).withColumn("part", each(_dealt("cluster", parts)))
    placed = placed.withColumn("part", part("node", _dealt("cluster", parts))).withColumn("block", each(_dealt("cluster", blocks)))
    keys = ["cluster", "part", "block"]
    task = _Region(least)
    found = stored(asking.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInArrow(lambda a, b: task(a, b), _FOUND), "found")

    # One row for each centre at most.
    balls = F.broadcast(assigned.filter("ball >= 0").groupBy("ball").agg(F.sum("weight").alias("total"), F.min("low").alias("first")))
    inside = assigned.join(balls, "ball")
    counts = found.filter("node is not null").select("node", "n").unionByName(
        inside.select("node", (F.col("total") - F.col("weight")).alias("n"))
    ).groupBy("node").agg(F.sum("n").alias("n"))
    tied = found.filter("a is not null").select("a", "b").unionByName(inside.select(F.col("low").alias("a"), F.col("first").alias("b")))
    return stored(counts, "counts"), tied


def audit_recall(nodes: DataFrame, counts: DataFrame, least: float, audited: int = AUDITED) -> float:
    """Share of the links of up to ``audited`` nodes that ``counts`` has, measured against all vectors."""
    sample = nodes.orderBy("mark").limit(audited).select("node", "vector").collect()
    by_size = {size: [r for r in sample if len(r.vector) == size] for size in {len(r.vector) for r in sample}}
    matrices = {size: (np.array([r.node for r in rows]), unit(np.array([r.vector for r in rows]))) for size, rows in by_size.items()}

    def task(batches):
        totals = {size: np.zeros(len(ids), np.int64) for size, (ids, _) in matrices.items()}
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            for size, (ids, vectors) in matrices.items():
                at = pa.array(np.flatnonzero(sizes == size))
                if len(at):
                    linked = unit(matrix(batch.column(1).take(at))) @ vectors.T >= least
                    linked &= batch.column(0).take(at).to_numpy()[:, None] != ids
                    totals[size] += batch.column(2).take(at).to_numpy() @ linked
        for size, (ids, _) in matrices.items():
            yield {"node": ids, "true": totals[size]}

    true = map_rows(nodes.select("node", "vector", "weight"), task, "node long, true long").groupBy("node").agg(F.sum("true").alias("true"))
    both = true.join(counts, "node", "left").agg(F.sum("true").alias("true"), F.sum(F.least("true", F.coalesce("n", F.lit(0)))).alias("found"))
    row = both.first()
    return row.found / row.true if row.true else 1.0


def vector_duplicates(embeddings: DataFrame, least: float = 0.9, overlap: int = 2, least_recall: float = LEAST_RECALL) -> DataFrame:
    """Links of every row of ``embeddings`` to vectors with a cosine of ``least`` or more.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links, its own included) and
    ``kept`` (whether that is the row's own id).  A null or zero vector and one
    with null or non-finite components have no links, nor has a row without an
    id.  Rows that repeat an id and its vector count once, and vectors of
    different lengths are never linked.  An empty table gives an empty one.
    """
    marks = {"mark": F.xxhash64("vector"), "mark2": F.xxhash64(F.lit(1), "vector")}
    rows = usable(embeddings, allow_zero=False).withColumns(marks)
    nodes = rows.groupBy("mark", "mark2").agg(F.any_value("vector").alias("vector"), F.min("vec_id").alias("low"), F.count("*").alias("weight"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    number, longest = nodes.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()

    sample = [r.vector for r in nodes.orderBy("mark2").limit(max(1, min(SAMPLE, SAMPLE_NUMBERS // longest))).select("vector").collect()]
    centres: dict[int, np.ndarray] = {}
    for size in sorted({len(v) for v in sample}):
        own = unit(np.array([v for v in sample if len(v) == size]))
        wanted = min(CENTRES, max(1, number * overlap * len(own) // (len(sample) * PART)))
        centres[size] = fit_centres(own, wanted, float(np.sqrt((1 + least) / 2)))
    most = max(map(len, centres.values()), default=1)
    while True:
        counts, links = _search_all(nodes, least, centres, overlap)
        if overlap >= most or audit_recall(nodes, counts, least) >= least_recall:
            break
        overlap = min(2 * overlap, most)

    components = connected_components(links)
    found = nodes.join(counts, "node", "left").join(components.withColumnRenamed("node", "low"), "low", "left").select(
        F.col("mark").alias("_mark"), F.col("mark2").alias("_mark2"), (F.col("weight") - 1 + F.coalesce("n", F.lit(0))).alias("n"),
        F.coalesce("component", "low").alias("first"),
    )
    every = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    every = every.select("vec_id", *(mark.alias(name) for name, mark in marks.items()))
    same = (F.col("mark") == F.col("_mark")) & (F.col("mark2") == F.col("_mark2")) & F.col("vec_id").isNotNull()
    return every.join(found, same, "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("first", "vec_id").alias("component_id"),
        F.coalesce(F.col("first") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )

"""Near-duplicate vectors against all pairs, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm import vector_duplicates

# The extra columns have names that the operator uses inside.
SCHEMA = "vec_id long, embedding array<float>, node long, mark long, n long, first long"


def _table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1, 2, 3, 4) for i, v in rows], SCHEMA)


def _plain(rows, least):
    """Links and component of every usable row, by comparing all pairs."""
    usable = [(i, np.float32(v).astype(float)) for i, v in rows if i is not None and v is not None and None not in v]
    usable = [(i, v) for i, v in usable if len(v) and np.isfinite(v).all() and v.any()]
    links, root = {i: 0 for i, _ in rows}, {i: i for i, _ in rows}
    for i, x in usable:
        for j, y in usable:
            if i != j and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= least:
                links[i] += 1
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return links, root


def _vectors(rng, spread):
    """Single vectors, groups around common centres and a chain whose ends are far apart."""
    rows = list(rng.normal(size=(60, 16)))
    for size in (2, 5, 90):
        centre = rng.normal(size=16)
        rows += [centre + spread * rng.normal(size=16) for _ in range(size)]
    a, b = np.linalg.qr(rng.normal(size=(16, 2)))[0].T
    rows += [5 * (np.cos(t) * a + np.sin(t) * b) for t in np.linspace(0, 3, 12)]
    return [rows[i] for i in rng.permutation(len(rows))]


@pytest.mark.parametrize(("spread", "part"), [(0.05, 2048), (0.3, 40)])
def test_links_match_all_pairs(spark, monkeypatch, spread, part):
    monkeypatch.setattr(vector_duplicates, "PART", part)
    rows = list(enumerate(_vectors(np.random.default_rng(5), spread), start=3))
    rows += [(500 + i, rows[i % 4][1]) for i in range(40)]
    rows += [(600, [0.0] * 16), (601, None), (602, [None] * 16), (603, [np.nan] * 16), (604, [np.inf] * 16), (605, []), (606, [1.0, 2.0]), (607, [2.0, 4.0])]
    want, root = _plain(rows, 0.9)
    found = vector_duplicates.vector_duplicates(_table(spark, [*rows, rows[0]]), least_recall=1.0).collect()
    assert len(found) == len(rows) + 1
    assert {r.vec_id: r.n_links for r in found} == want
    assert {r.vec_id: r.component_id for r in found} == root
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_rows_without_id_and_empty_tables(spark):
    assert vector_duplicates.vector_duplicates(_table(spark, [])).collect() == []
    found = vector_duplicates.vector_duplicates(_table(spark, [(None, [1, 2]), (None, None), (4, [1, 2])])).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in found) == [(0, 0, 0, True)] * 2 + [(4, 0, 4, True)]


def test_the_audit_sees_missing_links(spark):
    rows = [(1, 1, [1.0, 0.0], 1), (2, 2, [1.0, 0.1], 3), (3, 3, [0.0, 1.0], 1)]
    nodes = spark.createDataFrame(rows, "node long, mark long, vector array<double>, weight long")
    found = lambda n: vector_duplicates.audit_recall(nodes, spark.createDataFrame([(1, n), (2, 1)], "node long, n long"), 0.9)
    assert (found(3), found(1)) == (1.0, 0.5)


def test_a_walk_finds_what_is_in_range():
    rng = np.random.default_rng(1)
    vectors = vector_duplicates.unit(np.vstack([rng.normal(size=(300, 8)), rng.normal(size=8) + 0.1 * rng.normal(size=(100, 8))]))
    links = vector_duplicates.prune(vectors)
    near = np.full((400, max(map(len, links))), 400)
    for i, row in enumerate(links):
        near[i, : len(row)] = row
    score = vector_duplicates.search(vectors, near, vectors, near, 0.9)
    true = vectors @ vectors.T >= 0.9
    assert (score[true] >= 0.9).mean() > 0.99 and not (score[~true] >= 0.9).any()

"""The packing rule against trying every level, and how much it places."""

from __future__ import annotations

import numpy as np

from ledgerlens.llm.packing import Packer


def _ids(n):
    return np.arange(n, dtype="<u4").tobytes()


def _plain_level(levels, length):
    """Level whose window, with ``length`` units more, gives the least sum of squares; the fullest of equal ones."""
    best = None
    for level in range(len(levels) - length):
        if level and not levels[level]:
            continue
        after = list(levels)
        after[level] -= level > 0
        if level + length < len(levels) - 1:
            after[level + length] += 1
        cost = sum(x * x for x in after[1:-1]), -level
        best = min(best or (cost, level), (cost, level))
    return best[1]


def test_documents_go_to_the_level_with_the_least_sum_of_squares():
    rng = np.random.default_rng(2)
    packer = Packer(256)
    for doc in range(600):
        length = int(rng.integers(1, packer.top))
        assert packer._level_for(length) == _plain_level(packer.levels.tolist(), length)
        packer.add(doc, _ids(length * packer.unit + int(rng.integers(0, packer.unit))))


def test_the_rule_places_nearly_all_tokens():
    rng = np.random.default_rng(4)
    packer, total = Packer(4096), 0
    for doc in range(1600):
        n = int(rng.lognormal(6.5, 1))
        packer.add(doc, _ids(n))
        total += n
    placed = sum(r[2] for r in packer.rows)
    assert placed >= 0.95 * total
    packer.finish()
    assert sum(r[2] for r in packer.rows) == total

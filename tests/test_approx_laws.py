"""Sketch quantiles: every answer is an input value whose rank is within 0.001 * n of ceil(p * n)."""

from __future__ import annotations

import math

import numpy as np

from ledgerlens.plans import exploration as ex
from tests.sqlcheck import duck

DEST_ERR = "(oldbalanceDest + amount - newbalanceDest)"


def _rank_ok(sorted_values: np.ndarray, value: float, p: float) -> bool:
    n = len(sorted_values)
    target = math.ceil(p * n)
    slack = max(1.0, 0.001 * n)
    lo = np.searchsorted(sorted_values, value, side="left") + 1
    hi = np.searchsorted(sorted_values, value, side="right")
    if hi < lo:
        return False  # not an input value
    return lo - slack <= target <= hi + slack


def _legit_errors(folder: str) -> np.ndarray:
    sql = f"SELECT {DEST_ERR} AS e FROM txn_history WHERE isFraud = 0 AND {DEST_ERR} IS NOT NULL ORDER BY e"
    return duck(folder).execute(sql).df()["e"].to_numpy()


def test_approx_legit_quantiles(spark, data_root):
    folder = str(data_root / "sf0.01")
    values = _legit_errors(folder)
    rows = ex.approx_legit_quantiles(spark, folder).orderBy("pct").collect()
    assert len(rows) == 8
    assert [r["value"] for r in rows] == sorted(r["value"] for r in rows)
    for r in rows:
        assert _rank_ok(values, r["value"], r["pct"] / 100.0), r


def test_approx_threshold_counts_follow(spark, data_root):
    folder = str(data_root / "sf0.01")
    values = _legit_errors(folder)
    row = ex.approx_dest_error_threshold(spark, folder).first()
    assert _rank_ok(values, row["threshold"], 0.99)
    t = row["threshold"]
    want = duck(folder).execute(
        f"SELECT count(*) FILTER (WHERE abs({DEST_ERR}) > {t!r}), count(*) FILTER (WHERE abs({DEST_ERR}) > {t!r} AND isFraud = 1)"
        " FROM txn_history"
    ).fetchone()
    assert (row["flagged"], row["flagged_fraud"]) == tuple(want)


def test_approx_describe_quartiles(spark, data_root):
    folder = str(data_root / "sf0.01")
    got = {(r["isFraud"], r["measure"]): r for r in ex.approx_describe_by_label(spark, folder).collect()}
    exact = {(r["isFraud"], r["measure"]): r for r in ex.describe_by_label(spark, folder).collect()}
    assert got.keys() == exact.keys()
    con = duck(folder)
    for (label, measure), r in got.items():
        for c in ("count", "min", "max"):
            assert r[c] == exact[(label, measure)][c]
        expr = {"orig_balance_error": "oldbalanceOrg - amount - newbalanceOrig", "dest_balance_error": DEST_ERR}.get(measure, measure)
        values = con.execute(
            f"SELECT ({expr})::DOUBLE AS v FROM txn_history WHERE isFraud = {label} AND ({expr}) IS NOT NULL ORDER BY v"
        ).df()["v"].to_numpy()
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(values, r[name], q), (label, measure, name)

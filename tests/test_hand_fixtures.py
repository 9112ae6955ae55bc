"""Small hand-built inputs that pin the tricky semantics.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import columns as C
from ledgerlens.operators import features as feat
from ledgerlens.operators import metrics, profiling, quantiles, validation
from ledgerlens.operators import reconcile as rec
from ledgerlens.schema import HISTORY_SCHEMA

# seq, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest, isFraud
EIGHT = [
    (0, 1, "PAYMENT", 50.0, "A", 100.0, 50.0, "D1", 0.0, 0.0, 0),
    (1, 1, "TRANSFER", 99.0, "C", 99.0, 0.0, "D1", 0.0, 0.0, 1),
    (2, 1, "CASH_OUT", 10.0, "B", 0.0, 0.0, "D1", 5.0, 15.0, 0),
    (3, 2, "CASH_IN", 20.0, "D", 0.0, 20.0, "D2", 40.0, 20.0, 0),
    (4, 3, "TRANSFER", 10000000.0, "E", 10000000.0, 0.0, "D2", 0.0, 0.0, 1),
    (5, 4, "CASH_OUT", 30.0, "F", 59.0, 29.0, "D1", 15.0, 45.0, 0),
    (6, 5, "DEBIT", 5.0, "A", 50.0, 45.0, "D3", 0.0, 5.0, 0),
    (7, 6, "TRANSFER", 25.0, "G", -1.0, 0.0, "D2", 20.0, 45.0, 0),
]


@pytest.fixture()
def eight(spark):
    return spark.createDataFrame([r + (0,) for r in EIGHT], HISTORY_SCHEMA)


def test_balance_errors_and_ratio(eight):
    rows = {
        r["seq"]: r
        for r in eight.select(
            "seq",
            C.orig_balance_error().alias("o"),
            C.dest_balance_error().alias("d"),
            C.amount_to_balance_ratio().alias("r"),
        ).collect()
    }
    assert [rows[i]["o"] for i in range(8)] == [0, 0, -10, -40, 0, 0, 0, -26]
    assert [rows[i]["d"] for i in range(8)] == [50, 99, 0, 40, 10000000, 0, 0, 0]
    assert rows[0]["r"] == pytest.approx(0.4950495, abs=1e-7)
    assert rows[4]["r"] == pytest.approx(0.9999999, abs=1e-7)
    assert rows[7]["r"] is None  # a balance of -1 divides by zero


def test_three_destination_counts(eight):
    w2 = feat.with_dest_prior_count(eight, feat.ALL_TYPES_ORDER, name="c").select("seq", "c").collect()
    assert dict((r["seq"], r["c"]) for r in w2) == {0: 0, 1: 1, 2: 2, 3: 0, 4: 1, 5: 3, 6: 0, 7: 2}
    w3 = feat.with_dest_prior_count(feat.scorable(eight)).select("seq", "dest_txn_count_so_far").collect()
    assert dict((r[0], r[1]) for r in w3) == {1: 1, 2: 0, 4: 0, 5: 2, 7: 1}


def test_large_amount_key(eight):
    key = eight.where("seq = 4").select(C.txn_key().alias("k")).first()["k"]
    assert key == "E|D2|3|10000000.00"


def test_null_part_makes_null_key(spark):
    df = spark.createDataFrame([("A", None, 1, 0.5)], "nameOrig string, nameDest string, step int, amount double")
    assert df.select(C.txn_key().alias("k")).first()["k"] is None


def test_cut_leaves_last_row_as_test(eight):
    cut = validation.step_cut(feat.scorable(eight))
    assert cut == pytest.approx(4.4)


TIED = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.6), (0, 0.4), (0, 0.4), (1, 0.2), (0, 0.1)]


def test_tied_scores(spark):
    df = spark.createDataFrame(TIED, "isFraud int, score double")
    m = metrics.ranking_metrics(df, "score").first()
    assert m["auc"] == pytest.approx(0.71875)
    assert m["ap"] == pytest.approx(0.747024, abs=1e-6)


def test_interpolated_quantile_and_std(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    q = quantiles.exact_quantiles(df, "v", [0.8]).first()["value"]
    assert q == pytest.approx(5.8)
    d = quantiles.describe(df, "v").first()
    assert d["std"] == pytest.approx(4.082483, abs=1e-6)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(x, 0.0, 10.0) for x in (-1.0, 0.0, 2.0, 9.0, 10.0, 11.0)], "v double, lo double, hi double")
    df = df.withColumn("g", F.lit(1))
    counts = profiling.binned_counts(df, "v", "lo", "hi", 5, ["g"]).orderBy("bin").collect()
    assert [r["count"] for r in counts] == [1, 1, 0, 0, 2]


def test_fold_bounds(spark):
    df = spark.createDataFrame([(s, 0) for s in range(1, 14)], "step int, isFraud int")
    folds = validation.fold_layout(df).orderBy("fold").collect()
    assert [f["train_end"] for f in folds] == [3.0, 5.0, 7.0, 9.0, 11.0]
    assert folds[0]["train_size"] == 3 and folds[0]["test_size"] == 2


def test_flag_before_rounding(spark):
    df = spark.createDataFrame([(0.4999996,), (0.5,)], "p double")
    rows = df.select(C.round_half_up(F.col("p"), 6).alias("stored"), C.flag_at(F.col("p")).alias("flag")).collect()
    assert [r["stored"] for r in rows] == [0.5, 0.5]
    assert [r["flag"] for r in rows] == [0, 1]


def test_empty_join_gives_zero_counts_and_null_metrics(spark):
    speed = spark.createDataFrame([("k1", 0.9, 1, 0)], "txn_key string, probability double, flagged int, dest_count bigint")
    batch = spark.createDataFrame(
        [("k2", 1, 0.1, 0, 3)], "txn_key string, isFraud int, probability double, flagged int, dest_count bigint"
    )
    joined = rec.reconcile_join(speed, batch)
    counts = rec.match_counts(speed, batch, joined).first()
    assert (counts["joined_rows"], counts["joined_frauds"]) == (0, 0)
    assert rec.agreement_rate(joined).first()["agreement_rate"] is None
    assert all(r["auc"] is None for r in rec.layer_metrics(joined).collect())

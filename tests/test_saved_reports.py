"""Reports and records that jobs save beside their result."""

from __future__ import annotations

from functools import partial

from pyspark.sql import functions as F

from ledgerlens.operators import joins
from ledgerlens.plans import models, reconciliation, staging

LAYER = "txn_key string, probability double, flagged int, dest_count long"


def test_reconciliation_saves_every_report(spark, scratch):
    # Made-up scores: both flag k1, only one flags k2, k3 has no speed score and k4 no partner.
    speed = spark.createDataFrame([("k1", 0.9, 1, 0), ("k2", 0.2, 0, 1), ("k3", None, 0, 0), ("k4", 0.1, 0, 0)], LAYER)
    batch = spark.createDataFrame(
        [("k1", 0.8, 1, 2, 1), ("k2", 0.7, 1, 1, 1), ("k3", 0.3, 0, 0, 0)], LAYER + ", isFraud int"
    )
    out = f"{scratch}/out"
    assert reconciliation.save_reconciliation(speed, batch, out).count() == 3
    read = {name: spark.read.parquet(f"{out}/{name}") for name in ("match_counts", *reconciliation.REPORTS)}
    assert read["match_counts"].first().asDict() == {"speed_rows": 4, "batch_rows": 3, "joined_rows": 3, "joined_frauds": 2}
    assert read["agreement_rate"].first()["agree"] == 2
    assert [r["txn_key"] for r in read["disagreements"].collect()] == ["k2"]
    assert [(r["layer"], r["txn_key"]) for r in read["false_negatives"].collect()] == [("speed", "k2")]
    assert {r["layer"]: r["rows"] for r in read["layer_metrics"].collect()} == {"speed": 2, "batch": 3}
    assert {r["dest_count_gap"]: r["rows"] for r in read["state_gap"].collect()} == {2: 1, 0: 2}


def test_landing_saves_its_loads(spark, small, scratch):
    landed = staging.land_staged_scores(spark, small, record=f"{scratch}/loads")
    loads = spark.read.parquet(f"{scratch}/loads").orderBy("load_no").collect()
    assert loads[-1]["total_rows"] == sum(r["rows_added"] for r in loads) == landed.count()


def test_few_groups_join_without_moving_the_large_side(spark, monkeypatch):
    big = spark.range(1000).select((F.col("id") % 3).alias("g"), "id").withColumn("g", F.when(F.col("g") > 0, F.col("g")))
    small = spark.createDataFrame([(None, "none"), (1, "one")], "g long, name string")
    joined = joins.attach_few(big, small, ["g"], "left")
    assert "Exchange hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()
    want = {("none", 334), ("one", 333), (None, 333)}
    assert {tuple(r) for r in joined.groupBy("name").count().collect()} == want
    monkeypatch.setattr(joins, "FEW_ROWS", 1)
    assert {tuple(r) for r in joins.attach_few(big, small, ["g"], "left").groupBy("name").count().collect()} == want


def test_folds_are_summarised_and_fitted_anew(spark, scratch, monkeypatch):
    # Made-up history: every tenth transfer empties its account and is fraud; few rounds keep the test short.
    monkeypatch.setattr(models.mdl, "fit_gbt", partial(models.mdl.fit_gbt, rounds=2))
    fraud = (F.col("id") % 10 == 0).cast("int")
    rows = spark.range(600).select(
        F.col("id").alias("seq"), (F.col("id") / 10).cast("int").alias("step"), F.lit("TRANSFER").alias("type"),
        F.lit(100.0).alias("amount"), F.concat(F.lit("C"), "id").alias("nameOrig"), F.when(fraud == 1, 99.0).otherwise(900.0).alias("oldbalanceOrg"),
        F.lit(0.0).alias("newbalanceOrig"), F.concat(F.lit("D"), F.col("id") % 50).alias("nameDest"), F.lit(0.0).alias("oldbalanceDest"),
        F.lit(100.0).alias("newbalanceDest"), fraud.alias("isFraud"), F.lit(0).alias("isFlaggedFraud"),
    )
    rows.write.parquet(f"{scratch}/data/txn_history.parquet")
    folds = models.walk_forward_validation(spark, f"{scratch}/data", summary=f"{scratch}/summary").collect()
    assert [(r["feature_set"], r["fold"]) for r in folds] == [(s, i) for s in ("exploratory", "final") for i in range(1, 6)]
    assert all(r["auc"] == 1.0 for r in folds)
    found = spark.read.parquet(f"{scratch}/summary").collect()
    assert {(r["feature_set"], r["metric"], r["folds"], r["mean"], r["std"]) for r in found} == {
        (s, m, 5, 1.0, 0.0) for s in ("exploratory", "final") for m in ("auc", "pr_auc")
    }

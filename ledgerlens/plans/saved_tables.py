"""Reconciliation of the score tables that the landing job and the batch layer have saved.

Both tables are kept in buckets by transaction key.  Rows with equal keys lie in
buckets of the same number, so the join reads them side by side and moves
nothing over the network, however large the tables are.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import columns as C
from ledgerlens.operators.reconcile import JOINED_COLUMNS
from ledgerlens.plans.models import Fitted, batch_retrain
from ledgerlens.plans.reconciliation import save_reports
from ledgerlens.plans.staging import land_staged_scores
from ledgerlens.session import run_folder
from ledgerlens.sources.tables import save_in_buckets


def join_saved(spark: SparkSession, speed_table: str, batch_table: str) -> DataFrame:
    """One row per pair of rows with the same ``txn_key`` in both tables."""
    speed = spark.table(speed_table).where("txn_key IS NOT NULL").select(
        "txn_key", "transaction_id", F.col("fraud_probability").alias("speed_probability"),
        F.col("is_flagged").cast("int").alias("speed_flagged"), F.col("dest_txn_count_so_far").alias("speed_dest_count"),
    )
    batch = spark.table(batch_table).where("txn_key IS NOT NULL").select(
        "txn_key", "seq", F.col("isFraud").alias("true_label"), F.col("batch_fraud_probability").alias("batch_probability"),
        F.col("batch_is_flagged").alias("batch_flagged"), F.col("dest_txn_count_so_far").alias("batch_dest_count"),
    )
    return speed.join(batch, "txn_key").select("transaction_id", "seq", *JOINED_COLUMNS)


def reconcile_tables(spark: SparkSession, speed_table: str, batch_table: str, out: str) -> DataFrame:
    """Join two saved tables, save the pairs and all reports on them below ``out``, and return the pairs.

    Without any pair the counts are 0, the metrics null, and a warning is logged.
    """
    joined = join_saved(spark, speed_table, batch_table)
    joined.write.parquet(f"{out}/pairs")
    pairs = spark.read.schema(joined.schema).parquet(f"{out}/pairs")
    save_reports(spark.table(speed_table), spark.table(batch_table), pairs, out)
    if not spark.read.parquet(f"{out}/match_counts").first().joined_rows:
        logging.getLogger(__name__).warning("No transaction of %s is in %s", speed_table, batch_table)
    return pairs


def reconcile_saved_tables(
    spark: SparkSession, folder: str, database: str = "fraud", out: str | None = None, fitted: Fitted | None = None
) -> DataFrame:
    """Land the live scores, retrain the batch layer, and reconcile the two tables as saved."""
    batch_retrain(spark, folder, database, "batch_scores", fitted)
    # The scorer writes amounts in another notation, so the key is made anew from the fields.
    landed = land_staged_scores(spark, folder).withColumn("txn_key", C.txn_key())
    save_in_buckets(landed, f"{database}.speed_scores", "txn_key")
    return reconcile_tables(spark, f"{database}.speed_scores", f"{database}.batch_scores", out or run_folder(spark, "reconciliation"))

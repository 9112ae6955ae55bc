"""Reconciliation of speed-layer and batch-layer scores.

The input of every report is the inner join of the two layers on
``txn_key`` with columns ``txn_key, true_label, speed_probability,
speed_flagged, batch_probability, batch_flagged, speed_dest_count,
batch_dest_count``.  Callers should persist (or checkpoint) the joined rows
when they build several reports from them; each report is then one small
aggregate over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import columns as C
from ledgerlens.operators.joins import attach_few, attach_small
from ledgerlens.operators.metrics import ranking_metrics
from ledgerlens.operators.profiling import binned_counts

JOINED_COLUMNS = (
    "txn_key",
    "true_label",
    "speed_probability",
    "speed_flagged",
    "batch_probability",
    "batch_flagged",
    "speed_dest_count",
    "batch_dest_count",
)


def reconcile_join(speed: DataFrame, batch: DataFrame) -> DataFrame:
    """Inner equi-join on ``txn_key``; a key on k and m rows gives k*m rows.

    ``speed`` needs ``txn_key, probability, flagged, dest_count``; ``batch``
    needs the same plus ``isFraud``.  Null keys never join.
    """
    s = speed.where(F.col("txn_key").isNotNull()).select(
        "txn_key",
        F.col("probability").alias("speed_probability"),
        F.col("flagged").alias("speed_flagged"),
        F.col("dest_count").alias("speed_dest_count"),
    )
    b = batch.where(F.col("txn_key").isNotNull()).select(
        "txn_key",
        F.col("isFraud").alias("true_label"),
        F.col("probability").alias("batch_probability"),
        F.col("flagged").alias("batch_flagged"),
        F.col("dest_count").alias("batch_dest_count"),
    )
    return s.join(b, "txn_key", "inner").select(*JOINED_COLUMNS)


def match_counts(speed: DataFrame, batch: DataFrame, joined: DataFrame) -> DataFrame:
    """Rows per layer, joined rows and frauds among them; zeros when nothing matches."""
    s = speed.agg(F.count(F.lit(1)).alias("speed_rows"))
    b = batch.agg(F.count(F.lit(1)).alias("batch_rows"))
    j = joined.agg(F.count(F.lit(1)).alias("joined_rows"), F.count_if(F.col("true_label") == 1).alias("joined_frauds"))
    return attach_small(attach_small(s, b, []), j, [])


def agreement_rate(joined: DataFrame) -> DataFrame:
    """Share of joined rows where both layers flag alike; null when nothing joined."""
    agg = joined.agg(
        F.count(F.lit(1)).alias("joined"),
        F.count_if(F.col("speed_flagged") == F.col("batch_flagged")).alias("agree"),
    )
    return agg.withColumn("agreement_rate", C.safe_rate(F.col("agree"), F.col("joined")))


def flag_matrix(joined: DataFrame) -> DataFrame:
    """Joined rows per observed (speed_flagged, batch_flagged) pair."""
    return (
        joined.groupBy("speed_flagged", "batch_flagged")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("speed_flagged", "batch_flagged")
    )


def layer_scores(joined: DataFrame) -> DataFrame:
    """Long form: one row per joined row and layer (layer, label, probability, flagged, dest_count)."""
    return joined.select(
        "txn_key",
        "true_label",
        F.explode(
            F.array(
                F.struct(F.lit("speed").alias("layer"), F.col("speed_probability").alias("probability"),
                         F.col("speed_flagged").alias("flagged"), F.col("speed_dest_count").alias("dest_count")),
                F.struct(F.lit("batch").alias("layer"), F.col("batch_probability").alias("probability"),
                         F.col("batch_flagged").alias("flagged"), F.col("batch_dest_count").alias("dest_count")),
            )
        ).alias("_l"),
    ).select("txn_key", "true_label", "_l.layer", "_l.probability", "_l.flagged", "_l.dest_count")


def layer_metrics(joined: DataFrame) -> DataFrame:
    """Exact ROC-AUC and average precision of each layer against the label."""
    spark = joined.sparkSession
    m = ranking_metrics(layer_scores(joined), "probability", "true_label", ["layer"])
    layers = spark.createDataFrame([("speed",), ("batch",)], "layer string")
    return layers.join(m, "layer", "left").select(
        "layer",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("pos", F.lit(0)).cast("bigint").alias("pos"),
        "auc",
        "ap",
    )


def disagreements(joined: DataFrame) -> DataFrame:
    """Joined rows flagged by exactly one layer, with the flagging layer."""
    return joined.where(F.col("speed_flagged") != F.col("batch_flagged")).select(
        F.when(F.col("speed_flagged") == 1, F.lit("speed_only")).otherwise(F.lit("batch_only")).alias("direction"),
        "txn_key",
        "true_label",
        "speed_probability",
        "batch_probability",
    )


def false_negatives(joined: DataFrame) -> DataFrame:
    """Frauds each layer did not flag, one row per layer and miss."""
    return layer_scores(joined).where((F.col("true_label") == 1) & (F.col("flagged") == 0)).select(
        "layer", "txn_key", "probability", "dest_count"
    )


def score_histogram(joined: DataFrame, bins: int = 50) -> DataFrame:
    """Per layer, counts in equal bins over that layer's own min..max."""
    long = layer_scores(joined).where(F.col("probability").isNotNull()).select("layer", "probability")
    ranges = long.groupBy("layer").agg(F.min("probability").alias("_lo"), F.max("probability").alias("_hi"))
    with_range = attach_few(long, ranges, ["layer"])
    return binned_counts(with_range, "probability", "_lo", "_hi", bins, ["layer"]).select(
        "layer", "bin", "bin_lo", "bin_hi", "count"
    )


def outcome_classes(joined: DataFrame) -> DataFrame:
    """Joined rows per outcome: fraud, disagree (flags differ) or agree."""
    outcome = (
        F.when(F.col("true_label") == 1, F.lit("fraud"))
        .when(F.col("speed_flagged") != F.col("batch_flagged"), F.lit("disagree"))
        .otherwise(F.lit("agree"))
    )
    return joined.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))


def state_gap(joined: DataFrame) -> DataFrame:
    """Joined rows and disagreements per gap between the layers' destination counts."""
    gap = (F.col("batch_dest_count") - F.col("speed_dest_count")).alias("dest_count_gap")
    return joined.groupBy(gap).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("speed_flagged") != F.col("batch_flagged")).alias("disagreements"),
    )

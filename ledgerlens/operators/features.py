"""Transaction features shared by analysis, training and reconciliation.

Counting features use the skew-safe ``prior_count`` (no destination is ever
gathered in one task).  Thresholds and cuts are one-row aggregates fetched as
literals, so filters on them reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import columns as C
from ledgerlens.operators.joins import attach_small, scalar
from ledgerlens.operators.quantiles import exact_quantiles
from ledgerlens.operators.ranking import prior_count
from ledgerlens.schema import FROZEN_DEST_ERROR_THRESHOLD

# Orders that define "earlier" for the destination counts.
BATCH_ORDER = ("step", "nameOrig", "seq")  # the batch layer: step, then origin, then arrival
ALL_TYPES_ORDER = ("step", "seq")  # the exploratory count over every type


def scorable(df: DataFrame, type_col: str = "type") -> DataFrame:
    """Rows of the two scored types (exact match)."""
    return df.where(C.is_scorable(type_col))


def with_balance_errors(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"orig_balance_error": C.orig_balance_error(), "dest_balance_error": C.dest_balance_error()}
    )


def with_dest_prior_count(df: DataFrame, order=BATCH_ORDER, name: str = "dest_txn_count_so_far") -> DataFrame:
    """Earlier rows of the frame to the same ``nameDest`` in ``order``; null without a destination."""
    return prior_count(df, "nameDest", list(order), name=name)


def with_dest_txn_count(df: DataFrame, name: str = "dest_txn_count") -> DataFrame:
    """Whole-history row count of the row's destination (looks ahead: analysis only).

    A partial aggregate per destination joined back, instead of a window that
    would gather a hot destination in one task.
    """
    counts = df.where(F.col("nameDest").isNotNull()).groupBy("nameDest").agg(F.count(F.lit(1)).alias(name))
    joined = attach_small(df, counts, ["nameDest"], how="left")
    return joined.withColumn(name, F.when(F.col("nameDest").isNotNull(), F.col(name)))


def dest_error_threshold(history: DataFrame, prob: float = 0.99) -> float | None:
    """Interpolated ``prob`` quantile of the signed destination error over legitimate rows."""
    legit = history.where(F.col("isFraud") == 0).select(C.dest_balance_error().alias("e"))
    return scalar(exact_quantiles(legit, "e", [prob]).select("value"))


def with_dest_error_flag(df: DataFrame, threshold: float | None, name: str = "dest_error_flag") -> DataFrame:
    """1 when ``abs(dest_balance_error) > threshold``; a null error (or threshold) gives 0."""
    err = C.dest_balance_error()
    flag = F.coalesce((F.abs(err) > F.lit(threshold).cast("double")).cast("int"), F.lit(0))
    return df.withColumn(name, flag)


def batch_feature_table(history: DataFrame) -> DataFrame:
    """The leakage-safe four-feature table with join keys, one row per scorable row."""
    rows = scorable(history).select("seq", "step", "nameOrig", "nameDest", "amount", "oldbalanceOrg", "isFraud")
    counted = with_dest_prior_count(rows)
    return counted.select(
        "seq",
        "step",
        "nameDest",
        C.txn_key().alias("txn_key"),
        F.lit(1).alias("is_transfer_type"),
        C.amount_to_balance_ratio().alias("amount_to_balance_ratio"),
        "dest_txn_count_so_far",
        "amount",
        "isFraud",
    )


def model_frame(history: DataFrame, threshold: float = FROZEN_DEST_ERROR_THRESHOLD) -> DataFrame:
    """The exploratory seven-feature frame over scorable rows, with step and label."""
    rows = scorable(history).select(
        "seq", "step", "nameOrig", "nameDest", "amount", "oldbalanceOrg", "newbalanceOrig",
        "oldbalanceDest", "newbalanceDest", "isFraud",
    )
    counted = with_dest_prior_count(rows)
    return with_dest_error_flag(counted, threshold).select(
        "seq",
        "step",
        "isFraud",
        F.lit(1).alias("is_transfer_type"),
        C.amount_to_balance_ratio().alias("amount_to_balance_ratio"),
        "dest_txn_count_so_far",
        "amount",
        C.orig_balance_error().alias("orig_balance_error"),
        C.dest_balance_error().alias("dest_balance_error"),
        "dest_error_flag",
    )

"""Column names, schemas and fixed parameters of the transaction data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Transaction types that the models score (all fraud happens in these two).
SCORABLE_TYPES = ("TRANSFER", "CASH_OUT")

# Final model features, in the order the fitted model expects them.
FINAL_FEATURES = (
    "is_transfer_type",
    "amount_to_balance_ratio",
    "dest_txn_count_so_far",
    "amount",
)

# Exploratory feature set: the final four plus the two balance errors and the
# destination-error flag.
EXPLORATORY_FEATURES = FINAL_FEATURES + (
    "orig_balance_error",
    "dest_balance_error",
    "dest_error_flag",
)

# Destination-error threshold frozen from the exploratory analysis
# (99th percentile of legitimate rows).
FROZEN_DEST_ERROR_THRESHOLD = 788640.33

# Tail percentiles of legitimate destination balance error reported by the
# exploratory analysis.
LEGIT_TAIL_PERCENTILES = (0.1, 1.0, 90.0, 95.0, 97.0, 99.0, 99.5, 99.9)

# Money columns described per label.
MONEY_COLUMNS = (
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
)

# Boosted-tree settings: 200 rounds, depth 6, learning rate 0.1, seed 42.
GBT_ROUNDS = 200
GBT_DEPTH = 6
GBT_STEP = 0.1

# Header of the CSV exports, in column order.
CSV_HEADER = (
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("oldbalanceOrg", T.DoubleType()),
        T.StructField("newbalanceOrig", T.DoubleType()),
        T.StructField("nameDest", T.StringType()),
        T.StructField("oldbalanceDest", T.DoubleType()),
        T.StructField("newbalanceDest", T.DoubleType()),
        T.StructField("isFraud", T.IntegerType()),
        T.StructField("isFlaggedFraud", T.IntegerType()),
    ]
)

# Fields of one message on the transaction topic (no label).
MESSAGE_FIELDS = (
    "transaction_id",
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "event_timestamp",
)

BALANCE_COLUMNS = ("oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")

# Output of the live scorer, one row per scored message.
SCORED_COLUMNS = (
    "msg_seq",
    "transaction_id",
    "txn_key",
    "step",
    "nameDest",
    "amount",
    "dest_txn_count_so_far",
    "is_transfer_type",
    "amount_to_balance_ratio",
    "fraud_probability",
    "is_flagged",
)

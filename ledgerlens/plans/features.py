"""Feature jobs over the labelled transaction log.

The ``*_SQL`` constants restate each result in DuckDB SQL over a view named
``txn_history``; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import columns as C
from ledgerlens.operators import features as feat
from ledgerlens.operators import validation as val
from ledgerlens.operators.joins import attach_few
from ledgerlens.session import run_folder
from ledgerlens.sources.tables import history

SCORABLE = "type in ('TRANSFER','CASH_OUT')"
KEY_SQL = "nameOrig || '|' || nameDest || '|' || step::VARCHAR || '|' || amount::DECIMAL(38,2)::VARCHAR"
RATIO_SQL = "CASE WHEN oldbalanceOrg + 1 <> 0 THEN amount / (oldbalanceOrg + 1) END"


def txn_key(spark: SparkSession, folder: str) -> DataFrame:
    """The natural key shared by the speed and batch layers, for every row."""
    return history(spark, folder).select("seq", C.txn_key().alias("txn_key"))


TXN_KEY_SQL = f"SELECT seq, {KEY_SQL} AS txn_key FROM txn_history"


def balance_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Origin and destination balance inconsistencies of every row."""
    return history(spark, folder).select(
        "seq",
        C.orig_balance_error().alias("orig_balance_error"),
        C.dest_balance_error().alias("dest_balance_error"),
    )


BALANCE_ERRORS_SQL = """
SELECT seq, oldbalanceOrg - amount - newbalanceOrig AS orig_balance_error,
       oldbalanceDest + amount - newbalanceDest AS dest_balance_error
FROM txn_history
"""


def dest_txn_count(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-history transaction count of each row's destination (analysis only)."""
    h = history(spark, folder).select("seq", "nameDest")
    return feat.with_dest_txn_count(h).select("seq", "nameDest", "dest_txn_count")


DEST_TXN_COUNT_SQL = """
SELECT seq, nameDest, CASE WHEN nameDest IS NOT NULL THEN count(*) OVER (PARTITION BY nameDest) END AS dest_txn_count
FROM txn_history
"""


def prior_count_all_types(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier rows of any type to the same destination, by step then arrival."""
    h = history(spark, folder).select("seq", "step", "nameDest")
    return feat.with_dest_prior_count(h, feat.ALL_TYPES_ORDER, name="prior_count").select("seq", "nameDest", "prior_count")


PRIOR_COUNT_ALL_TYPES_SQL = """
SELECT seq, nameDest,
       CASE WHEN nameDest IS NOT NULL THEN row_number() OVER (PARTITION BY nameDest ORDER BY step, seq) - 1 END AS prior_count
FROM txn_history
"""


def prior_count_scorable(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier scorable rows to the same destination, in the batch layer's order."""
    h = feat.scorable(history(spark, folder)).select("seq", "step", "nameOrig", "nameDest")
    return feat.with_dest_prior_count(h, name="prior_count").select("seq", "nameDest", "prior_count")


PRIOR_COUNT_SCORABLE_SQL = f"""
SELECT seq, nameDest,
       CASE WHEN nameDest IS NOT NULL THEN
         row_number() OVER (PARTITION BY nameDest ORDER BY step, nameOrig NULLS FIRST, seq) - 1 END AS prior_count
FROM txn_history WHERE {SCORABLE}
"""


def write_feature_table(table: DataFrame, path: str) -> None:
    """Write a feature table in day folders (24 steps each), rows sorted by step.

    Training reads the steps up to the cut and reconciliation the steps after
    it; both prune whole day folders and skip row groups by step statistics.
    Range partitioning on step keeps each task to one or two folders, so the
    file count grows with the task count, not tasks times days.
    """
    (
        table.withColumn("day", F.floor((F.col("step") - 1) / 24).cast("int"))
        .repartitionByRange("step")
        .sortWithinPartitions("step")
        .write.mode("overwrite")
        .partitionBy("day")
        .parquet(path)
    )


def read_feature_table(spark: SparkSession, path: str, after_step: float | None = None,
                       upto_step: float | None = None) -> DataFrame:
    """Read a feature table written by ``write_feature_table``, optionally for
    ``after_step < step <= upto_step``.

    The step bounds are also turned into bounds on the day folders, so whole
    folders are pruned before any file is opened.
    """
    table = spark.read.parquet(path)
    if after_step is not None:
        table = table.where((F.col("step") > F.lit(after_step)) & (F.col("day") >= F.lit(int((after_step - 1) // 24))))
    if upto_step is not None:
        table = table.where((F.col("step") <= F.lit(upto_step)) & (F.col("day") <= F.lit(int((upto_step - 1) // 24))))
    return table.drop("day")


def batch_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The four-feature table with join keys, written in day folders and read back."""
    table = feat.batch_feature_table(history(spark, folder))
    path = run_folder(spark, "batch_features")
    write_feature_table(table, path)
    return read_feature_table(spark, path).select(
        "seq", "step", "nameDest", "txn_key", "is_transfer_type",
        "amount_to_balance_ratio", "dest_txn_count_so_far", "amount", "isFraud",
    )


BATCH_FEATURE_TABLE_SQL = f"""
SELECT seq, step, nameDest, {KEY_SQL} AS txn_key, 1 AS is_transfer_type, {RATIO_SQL} AS amount_to_balance_ratio,
       CASE WHEN nameDest IS NOT NULL THEN
         row_number() OVER (PARTITION BY nameDest ORDER BY step, nameOrig NULLS FIRST, seq) - 1 END AS dest_txn_count_so_far,
       amount, isFraud
FROM txn_history WHERE {SCORABLE}
"""


def model_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The exploratory seven-feature frame over scorable rows."""
    return feat.model_frame(history(spark, folder))


MODEL_FRAME_SQL = f"""
SELECT seq, step, isFraud, 1 AS is_transfer_type, {RATIO_SQL} AS amount_to_balance_ratio,
       CASE WHEN nameDest IS NOT NULL THEN
         row_number() OVER (PARTITION BY nameDest ORDER BY step, nameOrig NULLS FIRST, seq) - 1 END AS dest_txn_count_so_far,
       amount, oldbalanceOrg - amount - newbalanceOrig AS orig_balance_error,
       oldbalanceDest + amount - newbalanceDest AS dest_balance_error,
       CASE WHEN abs(oldbalanceDest + amount - newbalanceDest) > 788640.33 THEN 1 ELSE 0 END AS dest_error_flag
FROM txn_history WHERE {SCORABLE}
"""


def flag_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in scores turned into stored probabilities and flags (flag before rounding)."""
    rows = feat.scorable(history(spark, folder))
    score = C.near_ratio(C.amount_to_balance_ratio())
    return rows.select(
        "seq",
        C.round_half_up(score, 6).alias("fraud_probability"),
        C.flag_at(score).alias("is_flagged"),
    )


FLAG_SCORES_SQL = f"""
WITH r AS (SELECT seq, {RATIO_SQL} AS r FROM txn_history WHERE {SCORABLE}),
s AS (SELECT seq, CASE WHEN r IS NOT NULL THEN least(r, 1) / greatest(r, 1) END AS s FROM r)
SELECT seq, round(s, 6) AS fraud_probability, CASE WHEN s >= 0.5 THEN 1 ELSE 0 END AS is_flagged FROM s
"""


def dest_time_since_prev(spark: SparkSession, folder: str) -> DataFrame:
    """Steps since the destination's previous scorable transaction, in the batch order.

    A lag without a window: rows are numbered per destination with the
    skew-safe running count, then each row is joined to the row numbered one
    before it.  The join key is (destination, position), so a hot destination
    spreads over the whole cluster.
    """
    rows = feat.scorable(history(spark, folder)).select("seq", "step", "nameOrig", "nameDest")
    numbered = feat.with_dest_prior_count(rows, name="_pos")
    previous = numbered.select(
        "nameDest", (F.col("_pos") + 1).alias("_pos"), F.col("step").alias("_prev_step")
    ).where(F.col("nameDest").isNotNull())
    joined = numbered.join(previous, ["nameDest", "_pos"], "left")
    return joined.select(
        "seq", "nameDest", "step", (F.col("step") - F.col("_prev_step")).alias("steps_since_prev")
    )


DEST_TIME_SINCE_PREV_SQL = f"""
SELECT seq, nameDest, step,
       CASE WHEN nameDest IS NOT NULL THEN
         step - lag(step) OVER (PARTITION BY nameDest ORDER BY step, nameOrig NULLS FIRST, seq) END AS steps_since_prev
FROM txn_history WHERE {SCORABLE}
"""


def type_risk_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate of each exact type value among rows at or before the 80% step cut,
    attached to every row after the cut (null for a type unseen before the cut)."""
    h = history(spark, folder).select("seq", "step", "type", "isFraud")
    train, test, _ = val.split_rows(h)
    rates = train.groupBy("type").agg(F.avg("isFraud").alias("type_fraud_rate"))
    return attach_few(test.select("seq", "type"), rates, ["type"], how="left")


TYPE_RISK_ENCODING_SQL = """
WITH c AS (SELECT quantile_cont(step, 0.8) AS cut FROM txn_history),
r AS (SELECT type, avg(isFraud) AS type_fraud_rate FROM txn_history, c WHERE step <= cut GROUP BY type)
SELECT seq, t.type, r.type_fraud_rate FROM txn_history t, c LEFT JOIN r ON t.type IS NOT DISTINCT FROM r.type
WHERE t.step > c.cut
"""

"""Jobs on what accounts did lately and on labels that arrive after scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import columns as C
from ledgerlens.session import run_folder
from ledgerlens.sources.staging import speed_rows
from ledgerlens.sources.tables import LABELS, STAGED, history, read_table


def rolling_dest_activity(spark: SparkSession, folder: str, steps: int = 24) -> DataFrame:
    """Each transaction with its destination's count, sum and mean amount over the previous ``steps`` hours.

    Rows are first summed per destination and hour, so a busy destination has
    at most one row an hour in the window however many transactions it gets.
    """
    rows = history(spark, folder).select("seq", "step", "nameDest", "amount")
    hourly = rows.where("nameDest IS NOT NULL").groupBy("nameDest", "step").agg(
        F.count("*").alias("n"), F.count("amount").alias("paid"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total")
    )
    before = Window.partitionBy("nameDest").orderBy("step").rangeBetween(-steps, -1)
    recent = hourly.select(
        F.col("nameDest").alias("dest"), F.col("step").alias("at"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("txn_count_24"),
        F.coalesce(F.sum("total").over(before), F.lit(0.0)).alias("amount_sum_24"),
        F.try_divide(F.sum("total").over(before), F.sum("paid").over(before)).alias("amount_mean_24"),
    )
    joined = rows.join(recent, (F.col("nameDest") == F.col("dest")) & (F.col("step") == F.col("at")), "left")
    return joined.select(
        "seq", "step", "nameDest", "txn_count_24", "amount_sum_24", "amount_mean_24",
        (F.col("amount") - F.col("amount_mean_24")).alias("amount_deviation"),
    )


ROLLING_DEST_ACTIVITY_SQL = """
SELECT a.seq, a.step, a.nameDest,
       CASE WHEN a.nameDest IS NOT NULL THEN count(b.seq) END AS txn_count_24,
       CASE WHEN a.nameDest IS NOT NULL THEN coalesce(sum(b.amount), 0) END AS amount_sum_24,
       avg(b.amount) AS amount_mean_24, any_value(a.amount) - avg(b.amount) AS amount_deviation
FROM txn_history a LEFT JOIN txn_history b ON a.nameDest = b.nameDest AND b.step BETWEEN a.step - 24 AND a.step - 1
GROUP BY a.seq, a.step, a.nameDest
"""


def label_delays(joined: DataFrame) -> DataFrame:
    """Scores, labelled scores and mean label delay per transaction step."""
    return joined.groupBy("step").agg(
        F.count("*").alias("scores"), F.count("true_label").alias("labelled"), F.avg("label_delay").alias("mean_delay")
    )


def labelled_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Live scores with the latest investigation result, or null labels where none has arrived."""
    scores = speed_rows(read_table(spark, folder, STAGED)).select(
        "transaction_id", F.col("step").cast("int").alias("step"), "fraud_probability",
        F.col("is_flagged").cast("int").alias("is_flagged"), C.txn_key().alias("score_key"),
    )
    latest = read_table(spark, folder, LABELS).groupBy(C.txn_key().alias("label_key")).agg(
        F.max(F.struct("label_step", "label_id", "isFraud")).alias("result")
    )
    return scores.join(latest, F.col("score_key") == F.col("label_key"), "left").select(
        "transaction_id", "step", "fraud_probability", "is_flagged", F.col("result.isFraud").alias("true_label"),
        F.col("result.label_step").alias("label_step"), (F.col("result.label_step") - F.col("step")).alias("label_delay"),
    )


def delayed_label_join(spark: SparkSession, folder: str) -> DataFrame:
    """Live scores with the investigation result known by now, and how many hours it took.

    The latest result of a transaction counts; scores without one keep null
    labels.  The delays per step are written to the run folder.
    """
    joined = labelled_scores(spark, folder)
    label_delays(joined).write.parquet(run_folder(spark, "label_delays"))
    return joined


DELAYED_LABEL_JOIN_SQL = """
WITH j AS (SELECT line_id, json(line) AS j FROM staged_lines WHERE json_valid(line)),
s AS (SELECT j->>'$.transaction_id' AS transaction_id, (j->>'$.step')::INT AS step, (j->>'$.fraud_probability')::DOUBLE AS fraud_probability,
             (j->>'$.is_flagged')::INT AS is_flagged, j->>'$.nameOrig' AS o, j->>'$.nameDest' AS d, (j->>'$.amount')::DECIMAL(38, 2) AS a
      FROM j WHERE j->>'$.transaction_id' IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY j->>'$.transaction_id' ORDER BY line_id) = 1),
l AS (SELECT * FROM txn_labels
      QUALIFY row_number() OVER (PARTITION BY nameOrig, nameDest, step, amount::DECIMAL(38, 2) ORDER BY label_step DESC, label_id DESC) = 1)
SELECT transaction_id, s.step, fraud_probability, is_flagged, l.isFraud AS true_label, l.label_step, l.label_step - s.step AS label_delay
FROM s LEFT JOIN l ON s.o = l.nameOrig AND s.d = l.nameDest AND s.step = l.step AND s.a = l.amount::DECIMAL(38, 2)
"""

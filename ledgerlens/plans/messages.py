"""Jobs over the raw transaction topic (``txn_messages``).

The ``*_SQL`` constants restate the results in DuckDB SQL over a view named
``txn_messages``; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources import messages as msg
from ledgerlens.sources.tables import MESSAGES, read_table
from ledgerlens.session import run_folder


def decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    return msg.decode_messages(read_table(spark, folder, MESSAGES))


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transaction columns per message; invalid messages marked and quarantined.

    Messages are decoded once into a checkpoint; the quarantine (msg_seq,
    reason, raw value) and the result are both read from it.
    """
    raw = read_table(spark, folder, MESSAGES)
    decoded = msg.decode_messages(raw, keep=("msg_seq", "msg_value")).checkpoint(eager=True)
    decoded.where(~F.col("is_valid")).select(
        "msg_seq", F.col("reject_reason").alias("reason"), "msg_value"
    ).write.mode("overwrite").parquet(run_folder(spark, "quarantine"))
    return decoded.select("msg_seq", "is_valid", *msg.DECODED_COLUMNS)


_NUM = "('BIGINT','UBIGINT','DOUBLE')"
REASON_SQL = f"""
CASE
  WHEN msg_value = '' OR starts_with(msg_value, chr(65279)) OR NOT coalesce(json_valid(msg_value), false) THEN 'unparsable'
  WHEN json_type(msg_value) <> 'OBJECT' THEN 'not_object'
  WHEN {" OR ".join(f"coalesce(json_type(msg_value, '$.{f}'), 'NULL') = 'NULL'" for f in msg.REQUIRED_FIELDS)} THEN 'missing_field'
  WHEN {" OR ".join(f"json_type(msg_value, '$.{f}') <> 'VARCHAR'" for f in msg.TEXT_FIELDS)}
    OR json_type(msg_value, '$.step') NOT IN ('BIGINT','UBIGINT')
    OR json_type(msg_value, '$.amount') NOT IN {_NUM}
    OR {" OR ".join(f"coalesce(json_type(msg_value, '$.{b}'), 'NULL') NOT IN ('NULL','BIGINT','UBIGINT','DOUBLE')" for b in ("oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"))}
    THEN 'wrong_type'
END"""

DECODED_SQL = f"""
WITH r AS (SELECT msg_seq, msg_value, {REASON_SQL} AS reason FROM txn_messages)
SELECT msg_seq, reason IS NULL AS is_valid,
  CASE WHEN reason IS NULL THEN msg_value->>'$.transaction_id' END AS transaction_id,
  CASE WHEN reason IS NULL THEN (msg_value->>'$.step')::INT END AS step,
  CASE WHEN reason IS NULL THEN msg_value->>'$.type' END AS type,
  CASE WHEN reason IS NULL THEN (msg_value->>'$.amount')::DOUBLE END AS amount,
  CASE WHEN reason IS NULL THEN msg_value->>'$.nameOrig' END AS nameOrig,
  CASE WHEN reason IS NULL THEN (msg_value->>'$.oldbalanceOrg')::DOUBLE END AS oldbalanceOrg,
  CASE WHEN reason IS NULL THEN (msg_value->>'$.newbalanceOrig')::DOUBLE END AS newbalanceOrig,
  CASE WHEN reason IS NULL THEN msg_value->>'$.nameDest' END AS nameDest,
  CASE WHEN reason IS NULL THEN (msg_value->>'$.oldbalanceDest')::DOUBLE END AS oldbalanceDest,
  CASE WHEN reason IS NULL THEN (msg_value->>'$.newbalanceDest')::DOUBLE END AS newbalanceDest,
  CASE WHEN reason IS NULL AND json_type(msg_value, '$.event_timestamp') = 'VARCHAR'
       THEN try_cast(msg_value->>'$.event_timestamp' AS TIMESTAMPTZ) END AS event_timestamp
FROM r
"""

DECODE_MESSAGES_SQL = DECODED_SQL


def rejected_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages counted by reason, with the first msg_seq of each reason."""
    return msg.rejected_report(decoded_messages(spark, folder))


REJECTED_MESSAGE_REPORT_SQL = f"""
WITH r AS (SELECT msg_seq, {REASON_SQL} AS reason FROM txn_messages)
SELECT reason, count(*) AS messages, min(msg_seq) AS first_msg_seq FROM r WHERE reason IS NOT NULL GROUP BY reason
"""


def dedup_replayed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per natural transaction key across producer replays and redeliveries."""
    return msg.dedup_by_txn_key(decoded_messages(spark, folder))


DEDUP_REPLAYED_MESSAGES_SQL = f"""
WITH d AS ({DECODED_SQL}),
k AS (SELECT msg_seq, transaction_id,
             nameOrig || '|' || nameDest || '|' || step::VARCHAR || '|' || amount::DECIMAL(38,2)::VARCHAR AS txn_key
      FROM d WHERE is_valid)
SELECT txn_key, min(msg_seq) AS msg_seq, arg_min(transaction_id, msg_seq) AS transaction_id, count(*) AS copies
FROM k WHERE txn_key IS NOT NULL GROUP BY txn_key
"""

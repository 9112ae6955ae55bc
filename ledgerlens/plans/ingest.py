"""Ingesting CSV exports and replaying history onto the topic.

The ``*_SQL`` constants restate results in DuckDB SQL over views named
``export_lines`` and ``txn_history``; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import run_folder
from ledgerlens.sources import csv_export as csv
from ledgerlens.sources import topic
from ledgerlens.sources.tables import EXPORTS, history, read_table


def ingest_history_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transactions from CSV export lines under an explicit schema; bad lines quarantined.

    Both outputs are written (typed table and quarantine with file, line and
    reason); the typed table is returned as read back.
    """
    typed, quarantine = csv.parse_export_lines(read_table(spark, folder, EXPORTS))
    out = run_folder(spark, "csv_ingest")
    typed.write.mode("overwrite").parquet(f"{out}/transactions")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/transactions")


INGEST_HISTORY_CSV_SQL = r"""
WITH c AS (SELECT line_id, trim(regexp_replace(line, '\r$', '')) AS t FROM export_lines),
s AS (SELECT line_id, t, string_split(t, ',') AS f FROM c
      WHERE t <> '' AND t <> 'step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud'),
ok AS (SELECT * FROM s WHERE len(f) = 11
   AND list_bool_and([x = '' OR (regexp_full_match(x, '[+-]?[0-9]+') AND try_cast(x AS INTEGER) IS NOT NULL) FOR x IN [f[1], f[10], f[11]]])
   AND list_bool_and([x = '' OR (regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                 AND isfinite(try_cast(x AS DOUBLE))) FOR x IN [f[3], f[5], f[6], f[8], f[9]]])
   AND NOT list_bool_or([contains(x, '"') FOR x IN [f[2], f[4], f[7]]]))
SELECT line_id, nullif(f[1], '')::INTEGER AS step, nullif(f[2], '') AS type, nullif(f[3], '')::DOUBLE AS amount,
       nullif(f[4], '') AS nameOrig, nullif(f[5], '')::DOUBLE AS oldbalanceOrg, nullif(f[6], '')::DOUBLE AS newbalanceOrig,
       nullif(f[7], '') AS nameDest, nullif(f[8], '')::DOUBLE AS oldbalanceDest, nullif(f[9], '')::DOUBLE AS newbalanceDest,
       nullif(f[10], '')::INTEGER AS isFraud, nullif(f[11], '')::INTEGER AS isFlaggedFraud
FROM ok
"""


def replay_feed(spark: SparkSession, folder: str, start_step: int = 355, limit: int = 0) -> DataFrame:
    """History from ``start_step`` replayed as keyed, label-free JSON messages.

    The messages are published to a topic folder and returned as read back
    from it, one row per message with the value's fields as columns.
    """
    rows = topic.slice_feed(history(spark, folder), start_step, limit)
    path = run_folder(spark, "topic")
    topic.publish(topic.encode_messages(rows), path)
    return topic.read_topic(spark, path)


# The message fields that follow from the history rows (ids and send times are
# generated, so only these can be stated in SQL).
REPLAY_FEED_FIELDS_SQL = """
SELECT seq, nameDest AS key, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
       oldbalanceDest, newbalanceDest
FROM txn_history WHERE step >= 355
"""

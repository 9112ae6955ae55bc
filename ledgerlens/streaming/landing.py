"""Continuous landing of staged speed-layer lines into the speed table.

Each micro-batch keeps, per transaction_id, its line with the smallest
line_id, and inserts the ids the table does not hold yet.  A batch replayed
after a failure finds its ids already in the table and adds nothing, so the
landing is idempotent; the checkpoint records the source position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources import staging as stg

LANDED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("txn_key", T.StringType()),
        T.StructField("dest_txn_count_so_far", T.LongType()),
        T.StructField("fraud_probability", T.DoubleType()),
        T.StructField("is_flagged", T.IntegerType()),
    ]
)


def _land_batch(table_path: str):
    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = stg.parse_lines(batch, LANDED_LINE_SCHEMA, keep=("line_id",))
        stg.append_new(spark, stg.first_line_per_id(parsed), table_path)

    return land


def start_landing(
    lines_stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start landing a stream of ``(line_id, line)`` rows into the speed table."""
    return (
        lines_stream.select("line_id", "line")
        .writeStream.foreachBatch(_land_batch(table_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def read_landed(spark, table_path: str) -> DataFrame:
    return stg.read_speed_table(spark, table_path).select(
        "transaction_id", "line_id", "txn_key", "dest_txn_count_so_far", "fraud_probability",
        F.col("is_flagged").cast("int").alias("is_flagged"),
    )

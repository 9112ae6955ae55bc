"""Access to the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HISTORY = "txn_history"
MESSAGES = "txn_messages"
STAGED = "staged_lines"
EXPORTS = "export_lines"
LABELS = "txn_labels"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table as a DataFrame (Parquet: columns are pruned and filters pushed to the scan)."""
    return spark.read.parquet(table_path(folder, name))


def history(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled transaction log."""
    return read_table(spark, folder, HISTORY)


def save_in_buckets(rows: DataFrame, name: str, key: str, buckets: int = 32) -> None:
    """Overwrite the catalog table ``name`` with ``rows`` in sorted buckets by ``key``.

    Tables with the same number of buckets join on ``key`` without a shuffle.
    Choose ``buckets`` so that one bucket fits a task; each is one file.
    """
    rows.repartition(buckets, key).write.mode("overwrite").bucketBy(buckets, key).sortBy(key).saveAsTable(name)

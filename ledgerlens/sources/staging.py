"""Landing speed-layer staging lines into the speed table.

The live scorer commits JSON lines into hourly folders.  A loader run reads
every line committed so far and inserts only transaction ids the table does
not hold yet (an insert-only merge: rows are never updated, so a rerun adds
nothing).  Fields that first appear in a later run widen the table; rows
written earlier read null there.

Parquet has no MERGE, so the merge is an anti-join against the table's ids
followed by an append.  That is safe to rerun but assumes one writer at a
time; a table format with MERGE (``mergeInto(...).whenNotMatched()``) lifts
that restriction.

Lines are ``(line_id, bucket, line)``; ``line_id`` grows with commit time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field order of a staged line: the message fields, then the scorer's output.
STAGED_FIELD_ORDER = (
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
    "channel",
    "txn_key",
    "dest_txn_count_so_far",
    "is_transfer_type",
    "amount_to_balance_ratio",
    "fraud_probability",
    "is_flagged",
)

# Explicit schema of the fields the reports read.
SCORED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("step", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("nameDest", T.StringType()),
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("txn_key", T.StringType()),
        T.StructField("dest_txn_count_so_far", T.LongType()),
        T.StructField("fraud_probability", T.DoubleType()),
        T.StructField("is_flagged", T.LongType()),
    ]
)

_WHOLE_FIELDS = ("step", "dest_txn_count_so_far", "is_transfer_type", "is_flagged")
_AMOUNT_FIELDS = (
    "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
    "amount_to_balance_ratio", "fraud_probability",
)
_NUMBERS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")


def _spark_type(name: str, kind: str | None) -> T.DataType | None:
    """Type of a field, the same whatever values a load happens to hold.

    Known fields have their own type.  New numbers are doubles, because whole
    numbers in one load may be followed by decimals in the next.  A new field
    that is always null has no type yet and waits for a load with values.
    """
    if name in _WHOLE_FIELDS:
        return T.LongType()
    if name in _AMOUNT_FIELDS:
        return T.DoubleType()
    if name in STAGED_FIELD_ORDER:
        return T.StringType()
    if kind is None or kind == "VOID":
        return None
    if kind.startswith(_NUMBERS):
        return T.DoubleType()
    return T.BooleanType() if kind == "BOOLEAN" else T.StringType()


def infer_line_schema(lines: DataFrame, column: str = "line") -> T.StructType:
    """Schema of JSON object lines: every key seen that has a value somewhere, or is a known field.

    One grouped aggregate: each object is exploded into its (key, value)
    fields and the variant types of each key are merged.  Its result has one
    row per distinct key.  Known fields keep the staging order; new ones
    follow in name order.
    """
    spark = lines.sparkSession
    kinds = spark.sql(
        "SELECT f.key AS key, schema_of_variant_agg(f.value) AS kind "
        f"FROM {{lines}} l, LATERAL variant_explode_outer(try_parse_json(l.`{column}`)) f "
        "WHERE f.key IS NOT NULL GROUP BY f.key",
        lines=lines,
    ).collect()
    types = {r["key"]: t for r in kinds if (t := _spark_type(r["key"], r["kind"])) is not None}
    known = [k for k in STAGED_FIELD_ORDER if k in types]
    extra = sorted(k for k in types if k not in STAGED_FIELD_ORDER)
    return T.StructType([T.StructField(k, types[k]) for k in known + extra])


def parse_lines(lines: DataFrame, schema: T.StructType, keep: Sequence[str] = ("line_id", "bucket")) -> DataFrame:
    parsed = lines.select(*keep, F.from_json("line", schema).alias("j"))
    return parsed.select(*keep, *[F.col(f"j.`{f.name}`").alias(f.name) for f in schema.fields])


def first_line_per_id(parsed: DataFrame) -> DataFrame:
    """Per transaction_id, the line with the smallest line_id (a partial aggregate, no sort)."""
    cols = [c for c in parsed.columns if c not in ("line_id", "transaction_id")]
    first = F.min(F.struct("line_id", *cols))
    return parsed.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(first.alias("_w")).select(
        "transaction_id", "_w.line_id", *[F.col(f"_w.`{c}`").alias(c) for c in cols]
    )


def speed_rows(lines: DataFrame) -> DataFrame:
    """Scored speed rows: the earliest line of each transaction_id, fields the reports need."""
    return first_line_per_id(parse_lines(lines, SCORED_LINE_SCHEMA, keep=("line_id", "bucket", "written_at")))


def _existing_keys(spark: SparkSession, path: str, key: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path).select(key)
    except AnalysisException:
        return None


def read_speed_table(spark: SparkSession, path: str) -> DataFrame:
    """The speed table with every column any load added (older rows read null)."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def append_new(
    spark: SparkSession,
    rows: DataFrame,
    table_path: str,
    key: str = "transaction_id",
    load: tuple[str, int] | None = None,
) -> int:
    """Insert-only merge: append the rows whose ``key`` the table does not hold. Returns rows added.

    With ``load = (column, value)`` the rows carry that constant column and
    land in their own partition folder, which is then counted; a rerun of a
    load finds every key present and appends nothing.
    """
    seen = _existing_keys(spark, table_path, key)
    if seen is not None:
        # Columns the table already has keep the table's type; new ones widen it.
        current = {f.name: f.dataType for f in read_speed_table(spark, table_path).schema.fields}
        rows = rows.select(*[F.col(c).try_cast(current[c]).alias(c) if c in current else F.col(c) for c in rows.columns])
        rows = rows.join(seen, key, "left_anti")
    if load is None:
        fresh = rows.checkpoint(eager=True)
        added = fresh.count()
        if added:
            fresh.write.mode("append").parquet(table_path)
        return added
    column, value = load
    rows.withColumn(column, F.lit(value)).write.mode("append").partitionBy(column).parquet(table_path)
    try:
        return spark.read.parquet(f"{table_path}/{column}={value}").count()
    except AnalysisException:
        return 0


def land(spark: SparkSession, lines: DataFrame, table_path: str, load_no: int) -> int:
    """One loader run over ``lines``: parse with the schema they carry, keep each id's first
    line, and insert the ids the table lacks, stamped with ``load_no``."""
    schema = infer_line_schema(lines)
    parsed = parse_lines(lines, schema, keep=("line_id",))
    winners = first_line_per_id(parsed)
    return append_new(spark, winners, table_path, load=("load_no", load_no))


def land_by_bucket(spark: SparkSession, lines: DataFrame, table_path: str) -> list[tuple[int, str, int]]:
    """Replay the loader once per hourly bucket, each run seeing every line up to that bucket.

    Returns ``(load_no, bucket, rows_added)`` per run.  The bucket list is
    one row per hour of staging, so it is fetched to drive the runs.
    """
    buckets = [r[0] for r in lines.select("bucket").distinct().orderBy("bucket").collect()]
    history = []
    for k, bucket in enumerate(buckets, start=1):
        added = land(spark, lines.where(F.col("bucket") <= F.lit(bucket)), table_path, k)
        history.append((k, bucket, added))
    return history


def load_history(spark: SparkSession, table_path: str, runs: list[tuple[int, str, int]] | None = None) -> DataFrame:
    """Rows added per load and the running table size.

    The counts come from the table's ``load_no`` stamps, so they describe
    what the table holds, whoever loaded it.
    """
    per_load = read_speed_table(spark, table_path).groupBy(F.col("load_no").cast("int").alias("load_no")).agg(
        F.count(F.lit(1)).alias("_added")
    )
    loads = spark.createDataFrame([(k, b) for k, b, _ in runs or []], "load_no int, bucket string")
    joined = loads.join(per_load, "load_no", "left").select(
        "load_no", "bucket", F.coalesce("_added", F.lit(0)).cast("bigint").alias("rows_added")
    )
    # One row per load: a window over this small table needs no partitioning.
    running = Window.orderBy("load_no").rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn("total_rows", F.sum("rows_added").over(running))


def read_staging_folder(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a staging folder with hourly subfolders, as ``(line_id, bucket, file_name, line)``.

    ``line_id`` is unique and follows line order within a file.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.input_file_name().alias("_path"), F.col("value").alias("line"), F.monotonically_increasing_id().alias("_pos")
    )
    parts = F.split(F.col("_path"), "/")
    with_names = raw.select(
        F.element_at(parts, -2).alias("bucket"), F.element_at(parts, -1).alias("file_name"), "line", "_pos"
    )
    return with_names.select(F.col("_pos").alias("line_id"), "bucket", "file_name", "line").where(F.col("line") != "")

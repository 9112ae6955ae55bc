"""Parsing headed CSV transaction exports.

Two readers:

* ``parse_export_lines`` takes the text lines of export files
  (``line_id, file_name, line_no, line``) and applies an explicit schema with
  strict rules, sending every line that does not parse to a quarantine with
  a reason instead of guessing.  It is a projection plus one filter: no
  shuffle, any number of files.
* ``read_csv_inferred`` reads export files with Spark's CSV reader and
  inferred column types, the way an ad-hoc batch job does.  Inference costs
  an extra pass and widens a column to string as soon as one dirty value
  (such as a header repeated mid-file) appears in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schema import CSV_HEADER

HEADER_LINE = ",".join(CSV_HEADER)
INTEGER_FIELDS = ("step", "isFraud", "isFlaggedFraud")
MONEY_FIELDS = ("amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")
TEXT_FIELDS = ("type", "nameOrig", "nameDest")

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

TYPED_COLUMNS = (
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


def _clean(line: Column) -> Column:
    """Drop one trailing carriage return, then surrounding spaces."""
    return F.trim(F.regexp_replace(line, r"\r$", ""))


def classify_export_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``status`` (data, skipped, quarantined), ``reason`` and typed fields."""
    text = _clean(F.col("line"))
    fields = F.split(text, ",", -1)
    staged = lines.withColumns({"_text": text, "_f": fields, "_n": F.size(fields)})

    def field(i: int) -> Column:
        return F.col("_f").getItem(i)

    checks: list[tuple[str, Column]] = []
    typed: dict[str, Column] = {}
    for i, name in enumerate(CSV_HEADER):
        raw = field(i)
        empty = raw == ""
        if name in INTEGER_FIELDS:
            ok = empty | raw.rlike(INTEGER_PATTERN) & raw.try_cast("int").isNotNull()
            typed[name] = F.when(~empty, raw.try_cast("int"))
            checks.append((f"bad_integer_{name}", ~ok))
        elif name in MONEY_FIELDS:
            as_double = raw.try_cast("double")
            ok = empty | (raw.rlike(DECIMAL_PATTERN) & as_double.isNotNull() & ~F.isnan(as_double)
                          & (F.abs(as_double) < F.lit(float("inf"))))
            typed[name] = F.when(~empty, as_double)
            checks.append((f"bad_number_{name}", ~ok))
        else:
            typed[name] = F.when(~empty, raw)
            checks.append((f"quoted_{name}", raw.contains('"')))

    reason = F.when(F.col("_n") != len(CSV_HEADER), F.lit("field_count"))
    for label, bad in checks:
        reason = reason.when(bad, F.lit(label))
    status = (
        F.when((F.col("_text") == "") | (F.col("_text") == HEADER_LINE), F.lit("skipped"))
        .when(reason.isNull(), F.lit("data"))
        .otherwise(F.lit("quarantined"))
    )
    with_status = staged.withColumn("status", status)
    return with_status.select(
        "line_id",
        "file_name",
        "line_no",
        "line",
        "status",
        F.when(F.col("status") == "quarantined", reason).alias("reason"),
        *[F.when(F.col("status") == "data", typed[c]).alias(c) for c in TYPED_COLUMNS],
    )


def parse_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantine) of export lines; blank and header lines are skipped."""
    classified = classify_export_lines(lines)
    typed = classified.where(F.col("status") == "data").select("line_id", *TYPED_COLUMNS)
    quarantine = classified.where(F.col("status") == "quarantined").select("line_id", "file_name", "line_no", "line", "reason")
    return typed, quarantine


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files with inferred column types, plus the source file of each row."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("ignoreTrailingWhiteSpace", True)
        .csv(path)
        .withColumn("source_file", F.input_file_name())
    )

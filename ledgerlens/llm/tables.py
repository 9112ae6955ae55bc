"""Reading the collections and small helpers shared by the operators."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One collection of a data folder, read where it lies."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def give_back_memory() -> None:
    """Return freed memory to the system.

    Drivers and Python workers live on after a task or a fit, and would keep
    room for the largest one they have seen.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        # Other C libraries than glibc have no such function, and no such need.
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)


def map_rows(frame: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str) -> DataFrame:
    """Run ``task`` once per partition over Arrow batches; it yields dicts of column lists.

    Each dict becomes one output batch with the columns of ``schema``, so a
    task holds one input batch and one output batch at a time.
    """
    fields = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in task(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], type=f.type) for f in arrow], schema=arrow
            )
        give_back_memory()

    return frame.mapInArrow(run, fields)


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs the rows it was working on,
    not the steps that led to the table.
    """
    path = run_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def in_remainder(column: str, parts: int, remainder: int) -> F.Column:
    """Whether the CRC-32 of an id written as decimal text leaves ``remainder`` modulo ``parts``."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts == remainder, F.lit(False))


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores in front as long as ``frame`` has such a column; Spark ignores case in names."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


#: Numbers that :func:`by_slots` sends to every task at most.
SLOTS = 1 << 22


def _slot(column: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(column), F.lit(SLOTS)).cast("int")


def by_slots(rows: DataFrame, column: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``column`` may be among the single column of ``ids``, and rows where it isn't.

    Each id is reduced to one of ``SLOTS`` numbers, so what is broadcast has a
    bound.  Large rows that no id can match needn't be shuffled to find out.
    """
    slots = F.broadcast(ids.select(_slot(F.col(ids.columns[0])).alias("slot")).distinct())
    same = _slot(rows[column].cast("long")) == slots["slot"]
    return rows.join(slots, same, "left_semi"), rows.join(slots, same, "left_anti")

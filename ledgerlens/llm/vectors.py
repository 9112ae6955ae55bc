"""Vectors in shards of bounded size, queries in blocks, and merging what shards find."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SHARD = 4096
QUERIES = 512
#: Most blocks of queries that meet a shard in one call.
BLOCKS = 16


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of a list column without nulls, all of one length, as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def shaped(task: Callable[[pa.Table], pa.Table], schema: str) -> Callable[[pa.Table], pa.Table]:
    """``task`` with its result brought to the columns and types of a Spark schema."""
    arrow = to_arrow_schema(T._parse_datatype_string(schema))
    return lambda rows: task(rows).select(arrow.names).cast(arrow)


def usable(embeddings: DataFrame, allow_zero: bool) -> DataFrame:
    """``vec_id`` and ``vector`` of distinct rows with an id and finite components only."""
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & finite)
    if not allow_zero:
        rows = rows.filter(F.exists("vector", lambda x: x != 0))
    return rows.distinct()


def shard_count(rows: DataFrame) -> int:
    """How many shards keep each near ``SHARD`` rows."""
    return max(1, -(-rows.count() // SHARD))


def query_blocks(queries: DataFrame, shards: int, extra: str = "") -> tuple[DataFrame, int]:
    """Queries packed into blocks, each block sent to every shard of its dimension, and how many parts they make.

    One row per block and shard: ``shard``, ``size``, ``part`` (up to about
    ``BLOCKS`` blocks), ``ids``, ``queries`` (one vector after the other) and, if
    named, the column ``extra`` as a list.
    """
    number = max(1, -(-queries.count() // QUERIES))
    kept = ["vec_id", "vector", *([extra] if extra else [])]
    blocks = (
        queries.groupBy(F.size("vector").alias("size"), F.pmod(F.xxhash64("vec_id", "vector"), F.lit(number)).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct(*kept))).alias("rows"))
        .select(
            F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "size",
            F.floor(F.col("block") / BLOCKS).cast("int").alias("part"),
            F.col("rows.vec_id").alias("ids"), F.flatten("rows.vector").alias("queries"),
            *([F.col(f"rows.{extra}").alias(extra)] if extra else []),
        )
    )
    return blocks, -(-number // BLOCKS)


def ranked(found: DataFrame, k: int, descending: bool) -> DataFrame:
    """The ``k`` best rows of each query (``query_id``, ``query``) over all shards; ties go to the smaller id."""
    order = F.desc("score") if descending else F.asc("score")
    window = Window.partitionBy("query_id", "query").orderBy(order, "vec_id")
    return found.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k)


def by_shard(
    rows: DataFrame, shards: int, blocks: tuple[DataFrame, int], search: Callable[[pa.Table, Iterator[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    """What ``search`` finds in each shard of ``rows`` (``shard``, ``size``) for the blocks of queries sent there.

    ``search`` gets a shard's rows and its blocks, each a dict of arrays with
    the queries as a matrix, and yields columns of ``schema``.  A shard is sent
    once for each part of the queries and not for each block, so neither the
    exchange nor a task holds many copies of it.
    """
    queries, parts = blocks
    key, arrow = ["shard", "size", "part"], to_arrow_schema(T._parse_datatype_string(schema))

    def run(part: pa.Table, sent: pa.Table) -> pa.Table:
        if not part.num_rows or not sent.num_rows:
            return arrow.empty_table()
        width = part["size"][0].as_py()
        names = [name for name in sent.column_names if name not in key]
        rows = ({name: sent[name][i].values.to_numpy() for name in names} for i in range(sent.num_rows))
        found = search(part, (row | {"queries": row["queries"].reshape(-1, width)} for row in rows))
        return pa.concat_tables([arrow.empty_table(), *(pa.table(list(columns), schema=arrow) for columns in found)])

    each = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    # By number, so that small shards with many queries aren't put together in one task.
    left, right = (frame.repartition(shards * parts, *key).groupBy(*key) for frame in (each, queries))
    return left.cogroup(right).applyInArrow(run, schema)

"""Exact running counts and running sums within groups, safe under key skew.

``Window.partitionBy(group).orderBy(...)`` sends every row of a group to one
task.  In transaction data one destination account can receive a large share
of all rows, so that task would hold an unbounded group.  ``running_totals``
computes the same numbers without ever gathering a group in one place:

1. Range-partition the rows on the full key ``(group..., order...)`` and sort
   within partitions.  Spark samples the key to pick balanced bounds, so a hot
   group is spread over many partitions, each of bounded size.
2. In each partition, an Arrow batch pass (``mapInArrow``) adds running
   totals per group.  Rows of a group are contiguous there, and batches of a
   partition arrive in order, so a carry between batches is enough.
3. The partitioned result is checkpointed to the session's checkpoint folder.
   This cuts lineage and, more importantly, pins one partitioning: two
   independent range exchanges may sample different bounds.
4. Per ``(partition, group)`` totals are pre-aggregated, and a small window
   over partitions gives each group the totals of earlier partitions.  Only
   the first group of a partition can continue from an earlier partition, so
   at most ``partitions - 1`` offset rows are non-zero.  That bound is what
   makes the broadcast join back safe at any data size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import checkpoint_root

_PART = "_rt_part"


def _as_sort(c) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def _same_as_previous(column: pa.Array) -> np.ndarray:
    """Null-safe equality of each element with the one before it (length n - 1)."""
    cur, prev = column.slice(1), column.slice(0, len(column) - 1)
    eq = pc.fill_null(pc.equal(cur, prev), False)
    both_null = pc.and_(pc.is_null(cur), pc.is_null(prev))
    return pc.or_(eq, both_null).to_numpy(zero_copy_only=False)


def _same_value(a: pa.Scalar, b: pa.Scalar) -> bool:
    if not a.is_valid or not b.is_valid:
        return not a.is_valid and not b.is_valid
    return a.as_py() == b.as_py()


def _local_running(group_names: Sequence[str], value_names: Sequence[str], count_name: str):
    """Build the per-partition pass: inclusive running count and sums per group.

    Rows arrive sorted by group, so groups are runs of equal keys.  Each Arrow
    batch is handled with vectorised run detection and cumulative sums; the
    open run's totals carry over to the next batch of the same partition.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = None
        carry_n = 0
        carry_v = [0] * len(value_names)
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            starts = np.zeros(n, dtype=bool)
            starts[0] = True
            for g in group_names:
                if n > 1:
                    starts[1:] |= ~_same_as_previous(batch.column(g))
            continues = last_key is not None and all(
                _same_value(batch.column(g)[0], last_key[i]) for i, g in enumerate(group_names)
            )
            idx = np.arange(n)
            run_start = np.maximum.accumulate(np.where(starts, idx, 0))
            in_first_run = run_start == 0
            counts = idx - run_start + 1
            if continues:
                counts = counts + np.where(in_first_run, carry_n, 0)
            new_cols = [pa.array(counts, type=pa.int64())]
            new_carry = []
            for i, v in enumerate(value_names):
                values = batch.column(v).to_numpy(zero_copy_only=False)
                total = np.cumsum(values)
                before_run = total[run_start] - values[run_start]
                cum = total - before_run
                if continues:
                    cum = cum + np.where(in_first_run, carry_v[i], 0)
                new_cols.append(pa.array(cum, type=batch.schema.field(v).type))
                new_carry.append(cum[-1])
            last_key = tuple(batch.column(g)[n - 1] for g in group_names)
            carry_n = int(counts[-1])
            carry_v = new_carry
            names = [count_name] + [f"{v}_cum" for v in value_names]
            yield pa.RecordBatch.from_arrays(list(batch.columns) + new_cols, names=list(batch.schema.names) + names)

    return run


def running_totals(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str | Column],
    sums: Mapping[str, Column | str] | None = None,
    count_name: str = "running_count",
    partitions: int | None = None,
) -> DataFrame:
    """Add inclusive running totals within each group, in the given order.

    ``count_name`` receives the 1-based position of the row in its group;
    each ``sums`` entry ``name -> expr`` receives the running sum of ``expr``
    down to and including the row.  ``order_by`` should make the order total
    (end it with a unique column) when positions must be deterministic.
    Null group values form a group of their own.  String order entries sort
    ascending with nulls first; pass ``Column`` sort orders for anything else.
    ``partitions`` fixes the number of range partitions; by default adaptive
    execution sizes them to the data.
    """
    spark = df.sparkSession
    sums = dict(sums or {})
    checkpoint_root(spark)

    value_names = []
    keyed = df
    for name, expr in sums.items():
        src = f"_rt_v_{name}"
        value = F.col(expr) if isinstance(expr, str) else expr
        # Null values add nothing, as in a SQL running sum.
        keyed = keyed.withColumn(src, F.coalesce(value, F.lit(0).cast(keyed.select(value).schema[0].dataType)))
        value_names.append(src)

    sort_spec = [F.col(g).asc_nulls_first() for g in partition_by] + [_as_sort(o) for o in order_by]
    # Without an explicit count, adaptive execution sizes the range partitions
    # to the data; coalescing only merges neighbouring ranges, so partition
    # order still follows key order.
    exchanged = keyed.repartitionByRange(partitions, *sort_spec) if partitions else keyed.repartitionByRange(*sort_spec)
    ranged = (
        exchanged
        .sortWithinPartitions(*sort_spec)
        .withColumn(_PART, F.spark_partition_id())
    )

    local_count = "_rt_count"
    fields = list(ranged.schema.fields) + [T.StructField(local_count, T.LongType())]
    for v in value_names:
        fields.append(T.StructField(f"{v}_cum", ranged.schema[v].dataType))
    local = ranged.mapInArrow(
        _local_running(list(partition_by), value_names, local_count), T.StructType(fields)
    ).checkpoint(eager=True)

    totals = local.groupBy(_PART, *partition_by).agg(
        F.count(F.lit(1)).alias("_rt_n"), *[F.sum(v).alias(f"{v}_tot") for v in value_names]
    )
    before = Window.partitionBy(*partition_by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(_PART).alias("_rt_opart"),
        *[F.col(g).alias(f"_rt_og_{i}") for i, g in enumerate(partition_by)],
        F.sum("_rt_n").over(before).alias("_rt_on"),
        *[F.sum(f"{v}_tot").over(before).alias(f"{v}_off") for v in value_names],
    ).where(F.col("_rt_on").isNotNull())

    cond = F.col(_PART) == F.col("_rt_opart")
    for i, g in enumerate(partition_by):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_rt_og_{i}"))
    joined = local.join(F.broadcast(offsets), cond, "left")

    out_cols = [F.col(c) for c in df.columns]
    out_cols.append((F.col(local_count) + F.coalesce(F.col("_rt_on"), F.lit(0))).alias(count_name))
    for name, v in zip(sums.keys(), value_names):
        zero = F.lit(0).cast(local.schema[f"{v}_cum"].dataType)
        out_cols.append((F.col(f"{v}_cum") + F.coalesce(F.col(f"{v}_off"), zero)).alias(name))
    return joined.select(*out_cols)


def prior_count(
    df: DataFrame,
    group: str,
    order_by: Sequence[str | Column],
    name: str = "prior_count",
    partitions: int | None = None,
) -> DataFrame:
    """Number of earlier rows of the same group in the given order.

    Rows whose group value is null get a null count.
    """
    ranked = running_totals(df, [group], order_by, count_name="_pc_pos", partitions=partitions)
    value = F.when(F.col(group).isNull(), F.lit(None).cast("bigint")).otherwise(F.col("_pc_pos") - 1)
    return ranked.withColumn(name, value).drop("_pc_pos")

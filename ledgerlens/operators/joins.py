"""Joins of a large frame with a table derived from it by aggregation.

Aggregated lookup tables (one row per group) are usually small, but their
size grows with the number of groups, so they are never broadcast blindly.
The join is left to adaptive execution: the aggregate is a shuffle stage
whose size is measured when it finishes, and the join becomes a broadcast
hash join only if that measured size is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``.  Past it the join stays a
sort-merge join in which adaptive execution splits the partitions of hot
keys on the large side.  No extra job is spent on counting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lookup rows that :func:`attach_few` sends to every task at most.
FEW_ROWS = 10_000


def attach_few(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join a lookup table of a handful of groups onto ``big`` without moving ``big``.

    Labels, layers and types have so few values that a shuffle by them would
    put the whole of ``big`` into as many tasks.  ``small`` is worked out
    first and counted; up to ``FEW_ROWS`` rows it is broadcast, and beyond
    that the join is that of :func:`attach_small`.
    """
    saved = small.checkpoint(eager=True)
    return attach_small(big, F.broadcast(saved) if saved.count() <= FEW_ROWS else saved, on, how)


def attach_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``small`` (a per-group table) onto ``big`` by the ``on`` columns.

    Keys are matched null-safely, so a null group finds its own row.  With no
    keys the small side is a one-row aggregate: its values are fetched and
    attached as literals, which also lets filters on them reach the scan.
    """
    on = list(on)
    if not on:
        return attach_scalars(big, small)
    renamed = small
    for i, k in enumerate(on):
        renamed = renamed.withColumnRenamed(k, f"_as_k{i}")
    cond = None
    for i, k in enumerate(on):
        c = big[k].eqNullSafe(renamed[f"_as_k{i}"])
        cond = c if cond is None else cond & c
    joined = big.join(renamed, cond, how)
    return joined.drop(*[f"_as_k{i}" for i in range(len(on))])


def attach_scalars(big: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``big`` as literals.

    An empty aggregate gives nulls.
    """
    rows = one_row.limit(2).collect()
    if len(rows) > 1:
        raise ValueError("attach_scalars expects a one-row aggregate")
    values = rows[0].asDict() if rows else {f.name: None for f in one_row.schema.fields}
    return big.withColumns(
        {f.name: F.lit(values[f.name]).cast(f.dataType) for f in one_row.schema.fields}
    )


def scalar(one_row: DataFrame, name: str | None = None):
    """The single value of a one-row, one-column aggregate (or column ``name``)."""
    rows = one_row.limit(2).collect()
    if len(rows) > 1:
        raise ValueError("scalar expects a one-row aggregate")
    if not rows:
        return None
    return rows[0][name] if name else rows[0][0]

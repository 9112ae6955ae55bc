"""Quantiles and describe-style summaries.

Exact quantiles follow the linear interpolation used by pandas, numpy and
SQL ``quantile_cont``: for ``n`` sorted values and probability ``p`` the
answer lies at 0-based position ``h = p * (n - 1)``, between the order
statistics ``floor(h)`` and ``ceil(h)``.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one
aggregation buffer, which does not scale to billions of distinct amounts.
``exact_quantiles`` instead counts each distinct value (a partial aggregate),
gives each value its cumulative position with the skew-safe
``running_totals``, and keeps only the values that sit at the wanted
positions.  ``approx_quantiles`` uses ``percentile_approx`` (a bounded-memory
sketch) for a rank error of at most ``n / accuracy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import attach_few, attach_small
from ledgerlens.operators.ranking import running_totals


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    group_by: Sequence[str] = (),
    prob_col: str = "prob",
    out_col: str = "value",
) -> DataFrame:
    """Interpolated quantiles of ``value`` per group, one row per group and prob.

    Nulls are ignored; a group without values gets no rows.
    """
    group_by = list(group_by)
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group_by, value)
        .agg(F.count(F.lit(1)).alias("_q_c"))
    )
    ranked = running_totals(counted, group_by, [value], sums={"_q_cum": "_q_c"}, count_name="_q_pos")
    # Group sizes from the materialised running totals: no second pass over the input.
    sizes = ranked.groupBy(*group_by).agg(F.max("_q_cum").alias("_q_n"))
    with_n = attach_few(ranked, sizes, group_by) if group_by else attach_small(ranked, sizes, [])

    targets = F.array(
        *[
            F.struct(
                F.lit(float(p)).alias("p"),
                F.floor(F.lit(float(p)) * (F.col("_q_n") - 1)).cast("bigint").alias("lo"),
                F.ceil(F.lit(float(p)) * (F.col("_q_n") - 1)).cast("bigint").alias("hi"),
            )
            for p in probs
        ]
    )
    # A distinct value covers the 0-based positions [cum - c, cum).
    first = F.col("_q_cum") - F.col("_q_c")
    last = F.col("_q_cum")

    def covers(pos: Column) -> Column:
        return (first <= pos) & (pos < last)

    hits = (
        with_n.withColumn("_q_t", targets)
        .where(F.exists("_q_t", lambda t: covers(t["lo"]) | covers(t["hi"])))
        .select(*group_by, value, "_q_n", "_q_cum", "_q_c", F.explode("_q_t").alias("_q_t"))
        .where(covers(F.col("_q_t.lo")) | covers(F.col("_q_t.hi")))
        .groupBy(*group_by, F.col("_q_t.p").alias(prob_col))
        .agg(
            F.max(F.when(covers(F.col("_q_t.lo")), F.col(value))).alias("_q_vlo"),
            F.max(F.when(covers(F.col("_q_t.hi")), F.col(value))).alias("_q_vhi"),
            F.first("_q_n").alias("_q_n"),
        )
    )
    h = F.col(prob_col) * (F.col("_q_n") - 1)
    frac = h - F.floor(h)
    interpolated = F.col("_q_vlo") + (F.col("_q_vhi") - F.col("_q_vlo")) * frac
    return hits.select(*group_by, prob_col, interpolated.cast("double").alias(out_col))


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    group_by: Sequence[str] = (),
    accuracy: int = 10000,
    prob_col: str = "prob",
    out_col: str = "value",
) -> DataFrame:
    """``percentile_approx`` per group: each answer is an input value whose
    rank is within ``n / accuracy`` of the exact one."""
    probs = [float(p) for p in probs]
    agg = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group_by)
        .agg(F.percentile_approx(F.col(value).cast("double"), probs, accuracy).alias("_aq"))
    )
    return agg.select(
        *group_by,
        F.posexplode("_aq").alias("_aq_i", out_col),
    ).select(
        *group_by,
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_aq_i") + 1).alias(prob_col),
        out_col,
    )


DESCRIBE_PROBS = (0.25, 0.5, 0.75)


def describe(
    df: DataFrame,
    value: str,
    group_by: Sequence[str] = (),
    approximate: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """count, mean, std (sample), min, q25, q50, q75 and max of ``value`` per group.

    Moments come from one partial aggregate; quartiles are exact unless
    ``approximate`` is set.  Groups without non-null values keep a row with
    count 0 and nulls elsewhere.
    """
    group_by = list(group_by)
    moments = df.groupBy(*group_by).agg(
        F.count(value).alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).cast("double").alias("min"),
        F.max(value).cast("double").alias("max"),
    )
    if approximate:
        qs = approx_quantiles(df, value, DESCRIBE_PROBS, group_by, accuracy)
    else:
        qs = exact_quantiles(df, value, DESCRIBE_PROBS, group_by)
    wide = qs.groupBy(*group_by).agg(
        *[F.max(F.when(F.col("prob") == p, F.col("value"))).alias(name) for p, name in zip(DESCRIBE_PROBS, ("q25", "q50", "q75"))]
    )
    return attach_small(moments, wide, group_by, how="left").select(
        *group_by, "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def unpivot_measures(df: DataFrame, keep: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Long format: one row per input row and measure, as (keep..., measure, value)."""
    cols = [F.struct(F.lit(name).alias("measure"), expr.cast("double").alias("value")) for name, expr in measures.items()]
    return df.select(*keep, F.explode(F.array(*cols)).alias("_m")).select(*keep, "_m.measure", "_m.value")

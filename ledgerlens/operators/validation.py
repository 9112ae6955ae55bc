"""Time-ordered splits for training and validation.

All splits are predicates on ``step``: a cut at the row-weighted quantile of
step (temporal split) or evenly spaced bounds from the first to the last step
(walk-forward folds).  Fold membership is computed on per-step counts, a
table with one row per step, so laying out folds never re-reads rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import columns as C
from ledgerlens.operators.joins import scalar
from ledgerlens.operators.quantiles import exact_quantiles


def step_cut(df: DataFrame, q: float = 0.8, step: str = "step") -> float | None:
    """The interpolated ``q`` quantile of ``step`` over the rows, each row counting once."""
    return scalar(exact_quantiles(df.select(step), step, [q]).select("value"))


def temporal_split(df: DataFrame, q: float = 0.8, label: str = "isFraud") -> DataFrame:
    """Rows, frauds and fraud rate on each side of the step cut (train: step <= cut)."""
    cut = step_cut(df, q)
    spark = df.sparkSession
    sides = spark.createDataFrame([("train",), ("test",)], "side string")
    if cut is None:
        agg = df.limit(0).select(F.lit("train").alias("side"), F.lit(0).alias("rows"), F.lit(0).alias("frauds"))
    else:
        side = F.when(F.col("step") <= F.lit(cut), F.lit("train")).otherwise(F.lit("test"))
        agg = df.where(F.col("step").isNotNull()).groupBy(side.alias("side")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(label).cast("bigint").alias("frauds")
        )
    out = sides.join(agg, "side", "left").select(
        "side",
        F.lit(cut).cast("double").alias("cut"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("frauds", F.lit(0)).cast("bigint").alias("frauds"),
    )
    return out.withColumn("fraud_rate", C.safe_rate(F.col("frauds"), F.col("rows")))


def split_rows(df: DataFrame, q: float = 0.8) -> tuple[DataFrame, DataFrame, float | None]:
    """(train, test, cut): rows at or before the step cut, rows after it."""
    cut = step_cut(df, q)
    if cut is None:
        return df.limit(0), df.limit(0), None
    return df.where(F.col("step") <= F.lit(cut)), df.where(F.col("step") > F.lit(cut)), cut


def fold_layout(df: DataFrame, n: int = 5, min_pos: int = 5, label: str = "isFraud") -> DataFrame:
    """Walk-forward folds over the step range.

    Bounds ``b_j = lo + j * (hi - lo) / (n + 1)`` for j = 0..n+1.  Fold i
    trains on ``step <= b_i`` and tests on ``b_i < step <= b_(i+1)``.  Fold
    membership is decided in integers, ``(step - lo) * (n + 1) <= i * (hi - lo)``,
    so it never depends on floating-point rounding of the bounds.
    """
    per_step = df.where(F.col("step").isNotNull()).groupBy("step").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(label).cast("bigint").alias("_f")
    )
    lo, hi = step_range(df)
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame(
            [],
            "fold int, train_end double, test_end double, train_size bigint, test_size bigint, "
            "train_frauds bigint, test_frauds bigint, train_fraud_rate double, test_fraud_rate double, kept boolean",
        )
    span = hi - lo
    aggs = []
    for i in range(1, n + 1):
        train, test = fold_predicates(lo, hi, n, i)
        aggs += [
            F.sum(F.when(train, F.col("_n"))).alias(f"trn{i}"),
            F.sum(F.when(test, F.col("_n"))).alias(f"tst{i}"),
            F.sum(F.when(train, F.col("_f"))).alias(f"trf{i}"),
            F.sum(F.when(test, F.col("_f"))).alias(f"tsf{i}"),
        ]
    wide = per_step.agg(*aggs)
    folds = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("fold"),
                        F.lit(lo + i * span / (n + 1)).cast("double").alias("train_end"),
                        F.lit(lo + (i + 1) * span / (n + 1)).cast("double").alias("test_end"),
                        F.coalesce(F.col(f"trn{i}"), F.lit(0)).cast("bigint").alias("train_size"),
                        F.coalesce(F.col(f"tst{i}"), F.lit(0)).cast("bigint").alias("test_size"),
                        F.coalesce(F.col(f"trf{i}"), F.lit(0)).cast("bigint").alias("train_frauds"),
                        F.coalesce(F.col(f"tsf{i}"), F.lit(0)).cast("bigint").alias("test_frauds"),
                    )
                    for i in range(1, n + 1)
                ]
            )
        ).alias("f")
    ).select("f.*")
    return folds.select(
        "*",
        C.safe_rate(F.col("train_frauds"), F.col("train_size")).alias("train_fraud_rate"),
        C.safe_rate(F.col("test_frauds"), F.col("test_size")).alias("test_fraud_rate"),
        (F.col("test_frauds") >= min_pos).alias("kept"),
    ).select(
        "fold", "train_end", "test_end", "train_size", "test_size", "train_frauds", "test_frauds",
        "train_fraud_rate", "test_fraud_rate", "kept",
    )


def fold_predicates(lo: int, hi: int, n: int, i: int):
    """(train, test) predicates of fold ``i`` for steps in [lo, hi]."""
    span = hi - lo
    k = F.col("step").cast("bigint") - F.lit(lo)
    train = k * (n + 1) <= F.lit(i * span)
    test = (~train) & (k * (n + 1) <= F.lit((i + 1) * span))
    return train, test


def step_range(df: DataFrame) -> tuple[int | None, int | None]:
    row = df.agg(F.min("step").alias("lo"), F.max("step").alias("hi")).collect()[0]
    return row["lo"], row["hi"]


def class_weights(train: DataFrame, label: str = "isFraud") -> DataFrame:
    """negatives, positives and pos_weight = negatives / max(positives, 1) of the training rows."""
    return train.agg(
        F.count_if(F.col(label) == 0).alias("negatives"),
        F.count_if(F.col(label) == 1).alias("positives"),
    ).withColumn("pos_weight", F.col("negatives") / F.greatest(F.col("positives"), F.lit(1)).cast("double"))

"""Exact ranking metrics: ROC-AUC with ties counted half, and average precision.

Both are computed from one table of distinct scores per group with the count
of positives (``pos``) and negatives (``neg``) at each score.  Walking the
scores from highest to lowest, ``tp`` and ``fp`` are the running totals down
to and including the score, and ``P``/``N`` the group totals:

* ROC-AUC           = sum(neg * (tp - pos / 2)) / (P * N)
* average precision = sum(pos * tp / (tp + fp)) / P

This is the exact step-wise area (no binning, no trapezoids); an MLlib
``BinaryClassificationEvaluator`` gives a trapezoidal PR area instead.  The
running totals use the skew-safe ``running_totals`` so no group of distinct
scores is gathered in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import running_totals


def ranking_metrics(
    df: DataFrame,
    score: str | Column,
    label: str = "isFraud",
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Per group: rows, pos, neg, auc and ap of ``score`` against ``label``.

    Rows with a null score or label are left out.  ``auc`` is null when a
    class is missing, ``ap`` when there are no positives.
    """
    group_by = list(group_by)
    score_col = F.col(score) if isinstance(score, str) else score
    scored = df.select(*group_by, score_col.cast("double").alias("_s"), F.col(label).alias("_y")).where(
        F.col("_s").isNotNull() & F.col("_y").isNotNull()
    )
    points = scored.groupBy(*group_by, "_s").agg(
        F.count_if(F.col("_y") == 1).alias("_pos"),
        F.count_if(F.col("_y") != 1).alias("_neg"),
    )
    walked = running_totals(
        points,
        group_by,
        [F.col("_s").desc()],
        sums={"_tp": "_pos", "_fp": "_neg"},
        count_name="_rank",
    )
    agg = walked.groupBy(*group_by).agg(
        F.sum("_pos").alias("pos"),
        F.sum("_neg").alias("neg"),
        F.sum(F.col("_neg") * (F.col("_tp") - F.col("_pos") / 2.0)).alias("_auc_num"),
        F.sum(F.col("_pos") * F.col("_tp") / (F.col("_tp") + F.col("_fp"))).alias("_ap_num"),
    )
    return agg.select(
        *group_by,
        (F.col("pos") + F.col("neg")).alias("rows"),
        "pos",
        "neg",
        F.when((F.col("pos") > 0) & (F.col("neg") > 0), F.col("_auc_num") / (F.col("pos") * F.col("neg"))).alias("auc"),
        F.when(F.col("pos") > 0, F.col("_ap_num") / F.col("pos")).alias("ap"),
    )


def metric_summary(per_fold: DataFrame, metrics: Sequence[str], group_by: Sequence[str] = ()) -> DataFrame:
    """Mean and sample standard deviation of each metric over its non-null values.

    One row per group and metric: folds (non-null values), mean, std (null
    when fewer than two).
    """
    group_by = list(group_by)
    long = per_fold.select(
        *group_by,
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics])).alias("_m"),
    ).select(*group_by, "_m.metric", "_m.v")
    stats = long.groupBy(*group_by, "metric").agg(
        F.count("v").alias("folds"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
    )
    if group_by:
        return stats
    # Without groups every metric gets a row, even when there are no folds.
    names = per_fold.sparkSession.createDataFrame([(m,) for m in metrics], "metric string")
    return names.join(stats, "metric", "left").select(
        "metric", F.coalesce("folds", F.lit(0)).alias("folds"), "mean", "std"
    )

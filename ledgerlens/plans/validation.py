"""Splits, folds and exact ranking metrics over scorable history.

The metric jobs score rows with the stand-in score
``least(r, 1) / greatest(r, 1)`` where ``r = amount / (oldbalanceOrg + 1)``:
it peaks when a transfer empties the paying account, the pattern the fraud
follows, and needs no fitted model, so its results can be stated exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import columns as C
from ledgerlens.operators import features as feat
from ledgerlens.operators import profiling as prof
from ledgerlens.operators import validation as val
from ledgerlens.operators.joins import attach_small
from ledgerlens.operators.metrics import metric_summary, ranking_metrics
from ledgerlens.operators.ranking import running_totals
from ledgerlens.sources.tables import history

SCORABLE = "type in ('TRANSFER','CASH_OUT')"
RATIO_SQL = "CASE WHEN oldbalanceOrg + 1 <> 0 THEN amount / (oldbalanceOrg + 1) END"


def standin_score() -> F.Column:
    return C.near_ratio(C.amount_to_balance_ratio())


def scorable_history(spark: SparkSession, folder: str) -> DataFrame:
    return feat.scorable(history(spark, folder))


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Size and fraud rate on each side of the 80% step cut."""
    return val.temporal_split(scorable_history(spark, folder).select("step", "isFraud"))


TEMPORAL_SPLIT_SQL = f"""
WITH r AS (SELECT step, isFraud FROM txn_history WHERE {SCORABLE}),
c AS (SELECT quantile_cont(step, 0.8) AS cut FROM r),
s AS (SELECT 'train' AS side UNION ALL SELECT 'test'),
a AS (SELECT CASE WHEN step <= cut THEN 'train' ELSE 'test' END AS side, count(*) AS rows, sum(isFraud)::BIGINT AS frauds
      FROM r, c GROUP BY 1)
SELECT s.side, (SELECT cut FROM c) AS cut, coalesce(rows, 0) AS rows, coalesce(frauds, 0) AS frauds,
       frauds::DOUBLE / nullif(rows, 0) AS fraud_rate
FROM s LEFT JOIN a USING (side)
"""


def walk_forward_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five walk-forward folds by step with sizes, frauds and whether each is kept."""
    return val.fold_layout(scorable_history(spark, folder).select("step", "isFraud"))


WALK_FORWARD_FOLDS_SQL = f"""
WITH r AS (SELECT step, isFraud FROM txn_history WHERE {SCORABLE}),
b AS (SELECT min(step) AS lo, max(step) AS hi FROM r),
f AS (SELECT i AS fold FROM range(1, 6) t(i)),
x AS (SELECT f.fold, lo, hi,
        count(*) FILTER (WHERE (step - lo) * 6 <= f.fold * (hi - lo)) AS train_size,
        count(*) FILTER (WHERE (step - lo) * 6 > f.fold * (hi - lo) AND (step - lo) * 6 <= (f.fold + 1) * (hi - lo)) AS test_size,
        coalesce(sum(isFraud) FILTER (WHERE (step - lo) * 6 <= f.fold * (hi - lo)), 0)::BIGINT AS train_frauds,
        coalesce(sum(isFraud) FILTER (WHERE (step - lo) * 6 > f.fold * (hi - lo) AND (step - lo) * 6 <= (f.fold + 1) * (hi - lo)), 0)::BIGINT AS test_frauds
      FROM f, r, b GROUP BY f.fold, lo, hi)
SELECT fold::INT AS fold, lo + fold * (hi - lo) / 6.0 AS train_end, lo + (fold + 1) * (hi - lo) / 6.0 AS test_end,
       train_size, test_size, train_frauds, test_frauds,
       train_frauds::DOUBLE / nullif(train_size, 0) AS train_fraud_rate, test_frauds::DOUBLE / nullif(test_size, 0) AS test_fraud_rate,
       test_frauds >= 5 AS kept
FROM x
"""


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Positive-class weight from the training side of the step cut."""
    train, _, _ = val.split_rows(scorable_history(spark, folder).select("step", "isFraud"))
    return val.class_weights(train)


CLASS_WEIGHTS_SQL = f"""
WITH r AS (SELECT step, isFraud FROM txn_history WHERE {SCORABLE}),
c AS (SELECT quantile_cont(step, 0.8) AS cut FROM r)
SELECT count(*) FILTER (WHERE isFraud = 0) AS negatives, count(*) FILTER (WHERE isFraud = 1) AS positives,
       (count(*) FILTER (WHERE isFraud = 0))::DOUBLE / greatest(count(*) FILTER (WHERE isFraud = 1), 1) AS pos_weight
FROM r, c WHERE step <= cut
"""


def _standin_by_type(spark: SparkSession, folder: str) -> DataFrame:
    rows = scorable_history(spark, folder).select("type", "isFraud", standin_score().alias("score"))
    return rows.select(
        F.explode(F.array(F.col("type"), F.lit("ALL"))).alias("grp"), "isFraud", "score"
    )


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC-AUC of the stand-in score per type and overall (ties count half)."""
    m = ranking_metrics(_standin_by_type(spark, folder), "score", "isFraud", ["grp"])
    return m.select("grp", "pos", "neg", "auc")


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Average precision (step-wise PR area) of the stand-in score per type and overall."""
    m = ranking_metrics(_standin_by_type(spark, folder), "score", "isFraud", ["grp"])
    return m.select("grp", "pos", "ap")


_POINTS = f"""
WITH s AS (SELECT type, isFraud, CASE WHEN r IS NOT NULL THEN least(r, 1) / greatest(r, 1) END AS score
           FROM (SELECT type, isFraud, {RATIO_SQL} AS r FROM txn_history WHERE {SCORABLE})),
g AS (SELECT type AS grp, isFraud, score FROM s WHERE score IS NOT NULL
      UNION ALL SELECT 'ALL', isFraud, score FROM s WHERE score IS NOT NULL),
p AS (SELECT grp, score, count(*) FILTER (WHERE isFraud = 1) AS pos, count(*) FILTER (WHERE isFraud <> 1) AS neg
      FROM g GROUP BY grp, score),
w AS (SELECT *, sum(pos) OVER (PARTITION BY grp ORDER BY score DESC) AS tp,
             sum(neg) OVER (PARTITION BY grp ORDER BY score DESC) AS fp FROM p)
"""

ROC_AUC_SQL = _POINTS + """
SELECT grp, sum(pos)::BIGINT AS pos, sum(neg)::BIGINT AS neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (tp - pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM w GROUP BY grp
"""

AVERAGE_PRECISION_SQL = _POINTS + """
SELECT grp, sum(pos)::BIGINT AS pos,
       CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS ap
FROM w GROUP BY grp
"""


def walk_forward_standin(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC-AUC and average precision of the stand-in score on each kept fold's test rows."""
    rows = scorable_history(spark, folder).select("step", "isFraud", standin_score().alias("score"))
    return _standin_fold_metrics(rows)


def _standin_fold_metrics(rows: DataFrame, n: int = 5, min_pos: int = 5) -> DataFrame:
    layout = val.fold_layout(rows, n, min_pos)
    kept = [r["fold"] for r in layout.where("kept").select("fold").collect()]
    lo, hi = val.step_range(rows)
    spark = rows.sparkSession
    if not kept:
        return spark.createDataFrame([], "fold int, test_size bigint, test_frauds bigint, auc double, pr_auc double")
    # Each test row belongs to exactly one fold, so one pass tags it and one
    # grouped metric computation covers every fold.
    fold_of = F.lit(None).cast("int")
    for i in reversed(kept):
        _, test = val.fold_predicates(lo, hi, n, i)
        fold_of = F.when(test, F.lit(i)).otherwise(fold_of)
    tagged = rows.withColumn("fold", fold_of).where(F.col("fold").isNotNull() & F.col("score").isNotNull())
    m = ranking_metrics(tagged, "score", "isFraud", ["fold"])
    return m.select(
        "fold", F.col("rows").alias("test_size"), F.col("pos").alias("test_frauds"),
        "auc", F.col("ap").alias("pr_auc"),
    )


_FOLD_POINTS = f"""
WITH r AS (SELECT step, isFraud, CASE WHEN x IS NOT NULL THEN least(x, 1) / greatest(x, 1) END AS score
           FROM (SELECT step, isFraud, {RATIO_SQL} AS x FROM txn_history WHERE {SCORABLE})),
b AS (SELECT min(step) AS lo, max(step) AS hi FROM r),
f AS (SELECT i AS fold FROM range(1, 6) t(i)),
k AS (SELECT f.fold FROM f, r, b
      WHERE (step - lo) * 6 > f.fold * (hi - lo) AND (step - lo) * 6 <= (f.fold + 1) * (hi - lo)
      GROUP BY f.fold HAVING sum(isFraud) >= 5),
t AS (SELECT k.fold, isFraud, score FROM k, r, b
      WHERE (step - lo) * 6 > k.fold * (hi - lo) AND (step - lo) * 6 <= (k.fold + 1) * (hi - lo) AND score IS NOT NULL),
p AS (SELECT fold, score, count(*) FILTER (WHERE isFraud = 1) AS pos, count(*) FILTER (WHERE isFraud <> 1) AS neg
      FROM t GROUP BY fold, score),
w AS (SELECT *, sum(pos) OVER (PARTITION BY fold ORDER BY score DESC) AS tp,
             sum(neg) OVER (PARTITION BY fold ORDER BY score DESC) AS fp FROM p),
m AS (SELECT fold::INT AS fold, (sum(pos) + sum(neg))::BIGINT AS test_size, sum(pos)::BIGINT AS test_frauds,
             CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (tp - pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc,
             CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS pr_auc
      FROM w GROUP BY fold)
"""

WALK_FORWARD_STANDIN_SQL = _FOLD_POINTS + "SELECT * FROM m"


def fold_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample standard deviation of the per-fold stand-in metrics."""
    per_fold = walk_forward_standin(spark, folder)
    return metric_summary(per_fold, ["auc", "pr_auc"]).select("metric", "folds", "mean", "std")


FOLD_SUMMARY_SQL = _FOLD_POINTS + """
SELECT 'auc' AS metric, count(auc) AS folds, avg(auc) AS mean, stddev_samp(auc) AS std FROM m
UNION ALL
SELECT 'pr_auc', count(pr_auc), avg(pr_auc), stddev_samp(pr_auc) FROM m
"""

SCREENED_FEATURES = (
    "dest_balance_error",
    "orig_balance_error",
    "dest_error_flag",
    "amount_to_balance_ratio",
    "dest_txn_count_so_far",
    "amount",
)


def _feature_screen(spark: SparkSession, folder: str) -> DataFrame:
    frame = feat.model_frame(history(spark, folder))
    long = frame.select(
        "isFraud",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in SCREENED_FEATURES])
        ).alias("_f"),
    ).select("isFraud", "_f.feature", "_f.v")
    return ranking_metrics(long, "v", "isFraud", ["feature"])


def single_feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Leakage screen: ROC-AUC of each raw feature used as a score on its own."""
    return _feature_screen(spark, folder).select("feature", "rows", "pos", "neg", "auc")


SINGLE_FEATURE_AUC_SQL = f"""
WITH base AS (
  SELECT isFraud, {RATIO_SQL} AS amount_to_balance_ratio, amount,
         oldbalanceOrg - amount - newbalanceOrig AS orig_balance_error,
         oldbalanceDest + amount - newbalanceDest AS dest_balance_error,
         CASE WHEN abs(oldbalanceDest + amount - newbalanceDest) > 788640.33 THEN 1 ELSE 0 END AS dest_error_flag,
         CASE WHEN nameDest IS NOT NULL THEN
           row_number() OVER (PARTITION BY nameDest ORDER BY step, nameOrig NULLS FIRST, seq) - 1 END AS dest_txn_count_so_far
  FROM txn_history WHERE {SCORABLE}),
l AS (UNPIVOT (SELECT isFraud, dest_balance_error::DOUBLE AS dest_balance_error, orig_balance_error::DOUBLE AS orig_balance_error,
                      dest_error_flag::DOUBLE AS dest_error_flag, amount_to_balance_ratio::DOUBLE AS amount_to_balance_ratio,
                      dest_txn_count_so_far::DOUBLE AS dest_txn_count_so_far, amount::DOUBLE AS amount FROM base)
      ON dest_balance_error, orig_balance_error, dest_error_flag, amount_to_balance_ratio, dest_txn_count_so_far, amount
      INTO NAME feature VALUE v),
p AS (SELECT feature, v, count(*) FILTER (WHERE isFraud = 1) AS pos, count(*) FILTER (WHERE isFraud <> 1) AS neg
      FROM l WHERE v IS NOT NULL GROUP BY feature, v),
w AS (SELECT *, sum(pos) OVER (PARTITION BY feature ORDER BY v DESC) AS tp FROM p)
SELECT feature, (sum(pos) + sum(neg))::BIGINT AS rows, sum(pos)::BIGINT AS pos, sum(neg)::BIGINT AS neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (tp - pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM w GROUP BY feature
"""


def leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Single-feature AUCs plus the balance artifacts that reveal the label."""
    h = history(spark, folder)
    aucs = _feature_screen(spark, folder).select(F.concat(F.lit("auc_"), "feature").alias("check"), F.col("auc").alias("value"))
    unchanged = prof.unchanged_dest_balance(h).select(F.lit("unchanged_dest_share").alias("check"), F.col("share").alias("value"))
    artifacts = prof.balance_artifacts(h).select(
        F.explode(
            F.array(
                F.struct(F.lit("zero_legit_share").alias("check"), F.col("zero_legit_share").alias("value")),
                F.struct(F.lit("reconciled_fraud_share").alias("check"), F.col("reconciled_fraud_share").alias("value")),
            )
        ).alias("_c")
    ).select("_c.check", "_c.value")
    return aucs.unionByName(unchanged).unionByName(artifacts)


LEAKAGE_AUDIT_SQL = (
    "WITH a AS (" + SINGLE_FEATURE_AUC_SQL + """)
SELECT 'auc_' || feature AS check, auc AS value FROM a
UNION ALL
SELECT 'unchanged_dest_share', (count(*) FILTER (WHERE newbalanceDest = oldbalanceDest))::DOUBLE / nullif(count(*), 0)
FROM txn_history WHERE isFraud = 1
UNION ALL
SELECT 'zero_legit_share', (count(*) FILTER (WHERE isFraud = 0 AND oldbalanceOrg = 0 AND newbalanceOrig = 0))::DOUBLE
       / nullif(count(*) FILTER (WHERE isFraud = 0), 0) FROM txn_history
UNION ALL
SELECT 'reconciled_fraud_share', (count(*) FILTER (WHERE isFraud = 1 AND abs(oldbalanceOrg - amount - newbalanceOrig) < 0.01))::DOUBLE
       / nullif(count(*) FILTER (WHERE isFraud = 1), 0) FROM txn_history
"""
)


def precision_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of the stand-in score at every distinct score used as threshold.

    Thresholds run from the highest score down; ``tp`` and ``fp`` count the
    frauds and legitimate rows scoring at or above the threshold.
    """
    rows = scorable_history(spark, folder).select("isFraud", standin_score().alias("score")).where(
        F.col("score").isNotNull()
    )
    points = rows.groupBy("score").agg(
        F.count_if(F.col("isFraud") == 1).alias("_pos"), F.count_if(F.col("isFraud") != 1).alias("_neg")
    )
    walked = running_totals(points, [], [F.col("score").desc()], sums={"tp": "_pos", "fp": "_neg"}, count_name="_r")
    total = points.agg(F.sum("_pos").alias("_P"))
    with_total = attach_small(walked, total, [])
    return with_total.select(
        F.col("score").alias("threshold"),
        "tp",
        "fp",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        C.safe_rate(F.col("tp"), F.col("_P")).alias("recall"),
    )


PRECISION_RECALL_CURVE_SQL = f"""
WITH s AS (SELECT isFraud, CASE WHEN r IS NOT NULL THEN least(r, 1) / greatest(r, 1) END AS score
           FROM (SELECT isFraud, {RATIO_SQL} AS r FROM txn_history WHERE {SCORABLE})),
p AS (SELECT score, count(*) FILTER (WHERE isFraud = 1) AS pos, count(*) FILTER (WHERE isFraud <> 1) AS neg
      FROM s WHERE score IS NOT NULL GROUP BY score),
w AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
             sum(pos) OVER () AS total FROM p)
SELECT score AS threshold, tp, fp, tp::DOUBLE / (tp + fp) AS precision, tp::DOUBLE / nullif(total, 0) AS recall FROM w
"""

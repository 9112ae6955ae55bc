"""Model jobs: fit, score, explain, save, retrain and validate.

The batch model and the speed model are the same fit: class-weighted boosted
trees on the four final features of the scorable rows at or before the 80%
step cut.  Every job fits on the data as it is now.  Fitting 200 rounds is the
expensive part, so jobs take the result of :func:`batch_model` as ``fitted``
to share one fit.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import columns as C
from ledgerlens.operators import features as feat
from ledgerlens.operators import model as mdl
from ledgerlens.operators import validation as val
from ledgerlens.operators.boosting import BoostedTrees
from ledgerlens.operators.metrics import metric_summary, ranking_metrics
from ledgerlens.schema import EXPLORATORY_FEATURES, FINAL_FEATURES
from ledgerlens.session import run_folder
from ledgerlens.sources.tables import LABELS, history, read_table, save_in_buckets

Fitted = tuple[BoostedTrees, DataFrame, float | None]


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The batch feature table of the folder, materialised once per call."""
    return feat.batch_feature_table(history(spark, folder)).checkpoint(eager=True)


def batch_model(spark: SparkSession, folder: str) -> Fitted:
    """(model, feature table, cut): the final-feature model fitted on rows at or before the cut."""
    table = feature_table(spark, folder)
    cut = val.step_cut(table)
    return mdl.fit_gbt(table.where(F.col("step") <= F.lit(cut)), FINAL_FEATURES), table, cut


def train_gbt(spark: SparkSession, folder: str, fitted: Fitted | None = None) -> DataFrame:
    """Fit the batch model; report trees, deepest tree, training rows and training ROC-AUC."""
    model, table, cut = fitted or batch_model(spark, folder)
    train = mdl.complete_rows(table.where(F.col("step") <= F.lit(cut)), FINAL_FEATURES)
    scored = mdl.probability_of_fraud(model, train, out="p")
    trees, depth = mdl.tree_summary(model)
    m = ranking_metrics(scored, "p", "isFraud")
    return m.select(
        F.lit(trees).cast("int").alias("trees"),
        F.lit(depth).cast("int").alias("max_depth"),
        F.col("rows").alias("train_rows"),
        F.col("auc").alias("train_auc"),
    )


def score_batch(spark: SparkSession, folder: str, fitted: Fitted | None = None) -> DataFrame:
    """Class-1 probability and flag of every scorable row, all steps."""
    model, table, _ = fitted or batch_model(spark, folder)
    scored = mdl.probability_of_fraud(model, table, out="probability")
    return scored.select("seq", "probability", C.flag_at(F.col("probability")).alias("flag"))


def feature_importance(spark: SparkSession, folder: str, fitted: Fitted | None = None) -> DataFrame:
    """Normalised importances of the batch model, rank 1 for the largest."""
    model, _, _ = fitted or batch_model(spark, folder)
    return mdl.importances(model)


def train_speed_model(spark: SparkSession, folder: str, fitted: Fitted | None = None) -> DataFrame:
    """Fit and save the speed model with its feature order; report its importances."""
    model, _, _ = fitted or batch_model(spark, folder)
    mdl.save_model(model, run_folder(spark, "speed_model"))
    return mdl.importances(model)


def model_roundtrip(spark: SparkSession, folder: str, fitted: Fitted | None = None) -> DataFrame:
    """Save the model, load it back in a new session, and count rows where the two score differently."""
    model, table, _ = fitted or batch_model(spark, folder)
    path = run_folder(spark, "model")
    mdl.save_model(model, path)
    rows_path, scores_path = run_folder(spark, "rows"), run_folder(spark, "scores")
    mdl.complete_rows(table, FINAL_FEATURES).select("seq", *FINAL_FEATURES).write.parquet(rows_path)
    # What passes between the sessions goes through files.
    later = spark.newSession()
    reloaded, order = mdl.load_model(path, later)
    mdl.probability_of_fraud(reloaded, later.read.parquet(rows_path), out="p2").select("seq", "p2").write.parquet(scores_path)
    a = mdl.probability_of_fraud(model, spark.read.parquet(rows_path), out="p1").select("seq", "p1")
    both = a.join(spark.read.parquet(scores_path), "seq")
    return both.agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(~F.col("p1").eqNullSafe(F.col("p2"))).alias("mismatches"),
    ).withColumn("features", F.lit(",".join(order)))


def batch_retrain(
    spark: SparkSession, folder: str, database: str = "fraud", table_name: str = "batch_scores",
    fitted: Fitted | None = None,
) -> DataFrame:
    """The batch layer: fit before the cut, score the rows after it, save model and scored table.

    The scored test rows overwrite a catalog table (its database is created
    if needed, in the run folder) and its row and fraud counts are written beside
    it; the job returns the table as read back.
    """
    model, table, cut = fitted or batch_model(spark, folder)
    mdl.save_model(model, run_folder(spark, "batch_model"))
    test = table.where(F.col("step") > F.lit(cut))
    scored = mdl.probability_of_fraud(model, test, out="batch_fraud_probability")
    out = scored.select(
        "seq", "txn_key", "step", "nameDest", "is_transfer_type", "amount_to_balance_ratio",
        "dest_txn_count_so_far", "amount", "isFraud", "batch_fraud_probability",
        C.flag_at(F.col("batch_fraud_probability")).alias("batch_is_flagged"),
    )
    location = run_folder(spark, f"{database}_db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    save_in_buckets(out, f"{database}.{table_name}", "txn_key")
    table_totals(spark, f"{database}.{table_name}").write.parquet(run_folder(spark, f"{table_name}_totals"))
    return spark.table(f"{database}.{table_name}")


def table_totals(spark: SparkSession, name: str) -> DataFrame:
    """Row count and fraud count of a saved table."""
    return spark.sql(f"SELECT count(*) AS rows, sum(isFraud) AS frauds FROM {name}")


def known_results(labels: DataFrame, step: int) -> DataFrame:
    """The investigation result of each transaction as known at ``step``: ``label_key`` and ``known_fraud``.

    Of several results the latest counts; those that arrive after ``step`` don't.
    """
    latest = F.max(F.struct("label_step", "label_id", "isFraud")).alias("latest")
    known = labels.where(F.col("label_step") <= step).groupBy(C.txn_key().alias("label_key")).agg(latest)
    return known.where("label_key IS NOT NULL").select("label_key", F.col("latest.isFraud").alias("known_fraud"))


def retrain_on_new_labels(
    spark: SparkSession, folder: str, retrain_step: int = 600, first_step: int = 354, rounds: int = mdl.GBT_ROUNDS
) -> DataFrame:
    """Compare the original model with one retrained at ``retrain_step`` on the labels known by then.

    The original model learns from the history up to ``first_step``.  The
    retrained one also learns from the later transactions whose investigation
    had a result in time.  Both are saved and tested on all transactions after
    ``retrain_step``.  One row per model with the rows and frauds of its training
    and test sets, ROC-AUC and average precision.
    """
    rows = mdl.complete_rows(feature_table(spark, folder), FINAL_FEATURES).select("txn_key", "step", "isFraud", *FINAL_FEATURES)
    original = rows.where(F.col("step") <= first_step)
    between = rows.where((F.col("step") > first_step) & (F.col("step") <= retrain_step))
    known = known_results(read_table(spark, folder, LABELS), retrain_step)
    later = between.join(known, F.col("txn_key") == F.col("label_key")).withColumn("isFraud", F.col("known_fraud")).select(*rows.columns)
    test = rows.where(F.col("step") > retrain_step)
    sizes = (F.count("*").alias("rows"), F.count_if(F.col("isFraud") == 1).alias("frauds"))
    test_size = test.agg(*sizes).first()

    def compared(job: tuple[str, DataFrame]) -> tuple:
        name, train = job
        size = train.agg(*sizes).first()
        model = mdl.fit_gbt(train, FINAL_FEATURES, rounds=rounds)
        mdl.save_model(model, run_folder(spark, f"{name}_model"))
        found = ranking_metrics(mdl.probability_of_fraud(model, test, out="p"), "p").first()
        return (name, *size, *test_size, found and found.auc, found and found.ap)

    # The fits are independent sets of distributed jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        results = list(pool.map(compared, [("original", original), ("retrained", original.unionByName(later))]))
    return spark.createDataFrame(
        results, "model string, train_rows long, train_frauds long, test_rows long, test_frauds long, auc double, pr_auc double"
    )


FEATURE_SETS = {"final": FINAL_FEATURES, "exploratory": EXPLORATORY_FEATURES}


FOLD_SCHEMA = (
    "fold int, train_size bigint, test_size bigint, train_fraud_rate double, test_fraud_rate double, "
    "auc double, pr_auc double"
)


def fold_plan(frame: DataFrame, features, n: int = 5, min_pos: int = 5):
    """(complete rows, lo, hi, [(fold, sizes)]) for the kept folds.

    Bounds come from all rows of ``frame``; rows with a null feature are then
    dropped and folds with fewer than ``min_pos`` test frauds skipped.  Sizes
    of all folds come from one aggregate.
    """
    lo, hi = val.step_range(frame)
    if lo is None:
        return None, lo, hi, []
    rows = mdl.complete_rows(frame, features).checkpoint(eager=True)
    aggs = []
    for i in range(1, n + 1):
        tr, te = val.fold_predicates(lo, hi, n, i)
        fraud = F.col("isFraud") == 1
        aggs += [
            F.count_if(tr).alias(f"trn{i}"), F.count_if(te).alias(f"tst{i}"),
            F.count_if(tr & fraud).alias(f"trf{i}"), F.count_if(te & fraud).alias(f"tsf{i}"),
        ]
    sizes = rows.agg(*aggs).collect()[0]
    kept = []
    for i in range(1, n + 1):
        s = (sizes[f"trn{i}"], sizes[f"tst{i}"], sizes[f"trf{i}"], sizes[f"tsf{i}"])
        if s[3] >= min_pos:
            kept.append((i, s))
    return rows, lo, hi, kept


def _fit_fold(rows: DataFrame, features, lo: int, hi: int, n: int, fold: int, sizes) -> tuple:
    train_pred, test_pred = val.fold_predicates(lo, hi, n, fold)
    model = mdl.fit_gbt(rows.where(train_pred), features)
    scored = mdl.probability_of_fraud(model, rows.where(test_pred), features, out="p")
    m = ranking_metrics(scored, "p", "isFraud").collect()
    auc, ap = (m[0]["auc"], m[0]["ap"]) if m else (None, None)
    trn, tst, trf, tsf = sizes
    return (fold, trn, tst, trf / trn if trn else None, tsf / tst if tst else None, auc, ap)


def walk_forward_validation(spark: SparkSession, folder: str, parallelism: int = 5, summary: str | None = None) -> DataFrame:
    """Walk-forward ROC-AUC and average precision of the final and exploratory feature sets.

    Each fold's fit is an independent set of distributed jobs, so up to
    ``parallelism`` folds are fitted at once from driver threads (as MLlib's
    cross-validation does); raise it only as far as cluster memory allows for
    that many cached training sets.  Mean and deviation of each metric over
    the folds are saved as ``summary``.
    """
    schema = "feature_set string, " + FOLD_SCHEMA
    frame = feat.model_frame(history(spark, folder)).checkpoint(eager=True)
    n = 5
    plans = {name: fold_plan(frame, features, n) for name, features in FEATURE_SETS.items()}
    # The largest fits begin first, so that none of them is left over at the end.
    jobs = sorted(((name, k) for name, plan in plans.items() for k in plan[3]), key=lambda job: (-job[1][1][0], job[0]))

    def run(job):
        name, (fold, sizes) = job
        rows, lo, hi, _ = plans[name]
        return (name, *_fit_fold(rows, FEATURE_SETS[name], lo, hi, n, fold, sizes))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = sorted(pool.map(run, jobs), key=lambda r: (r[0], r[1]))
    per_fold = spark.createDataFrame(results, schema)
    walk_forward_summary(per_fold).write.parquet(summary or run_folder(spark, "fold_summary"))
    return per_fold


def walk_forward_summary(per_fold: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of each metric per feature set."""
    return metric_summary(per_fold, ["auc", "pr_auc"], ["feature_set"])

"""Whole-workflow jobs: the exploratory report and the speed/batch end-to-end run.

Both return a long report ``(section, metric, value)`` built from small
aggregates of the distributed jobs they run; no row-level data passes
through the driver.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.operators import model as mdl
from ledgerlens.operators import profiling as prof
from ledgerlens.operators import reconcile as rec
from ledgerlens.operators import validation as val
from ledgerlens.plans import models as models_plan
from ledgerlens.plans import validation as val_plan
from ledgerlens.session import run_folder
from ledgerlens.sources import staging as stg
from ledgerlens.sources import topic
from ledgerlens.sources.tables import history
from ledgerlens.streaming import scorer

REPORT_SCHEMA = "section string, metric string, value double"


def _num(v) -> float | None:
    if v is None:
        return None
    v = float(v)
    return None if math.isnan(v) else v


def _rows(section: str, row, names=None) -> list[tuple]:
    d = row.asDict()
    return [(section, k, _num(d[k])) for k in (names or d.keys())]


def eda_report(spark: SparkSession, folder: str) -> DataFrame:
    """The exploratory analysis end to end: profiles, leakage screens, validation and the final fit."""
    h = history(spark, folder)
    scorable = feat.scorable(h)
    out: list[tuple] = []
    totals = h.agg(F.count(F.lit(1)).alias("rows"), F.avg("isFraud").alias("fraud_rate")).collect()[0]
    out += _rows("profile", totals)
    for r in prof.fraud_rate_by_type(h).collect():
        out.append(("fraud_rate_by_type", str(r["type"]), _num(r["fraud_rate"])))
    for r in prof.filter_coverage(h).collect():
        out.append(("filter_coverage", f"{r['scope']}_kept_share", _num(r["kept_share"])))
    threshold = feat.dest_error_threshold(h)
    out.append(("dest_error_flag", "threshold", _num(threshold)))
    for r in prof.flag_lift(feat.with_dest_error_flag(h, threshold)).collect():
        out.append(("dest_error_flag", f"flag_rate_label_{r['isFraud']}", _num(r["flag_rate"])))
        out.append(("dest_error_flag", "lift", _num(r["lift"])))
    for r in prof.account_activity(h).collect():
        out.append(("account_activity", f"{r['side']}_single_share", _num(r["single"] / r["accounts"] if r["accounts"] else None)))
    for r in val_plan.leakage_audit(spark, folder).collect():
        out.append(("leakage", r["check"], _num(r["value"])))
    for r in val.temporal_split(scorable.select("step", "isFraud")).collect():
        out.append(("temporal_split", f"{r['side']}_fraud_rate", _num(r["fraud_rate"])))
        out.append(("temporal_split", "cut", _num(r["cut"])))
    # The final fit doesn't need the folds, so its jobs run beside theirs.
    with ThreadPoolExecutor(max_workers=1) as pool:
        final = pool.submit(models_plan.batch_model, spark, folder)
        per_fold = models_plan.walk_forward_validation(spark, folder)
    for r in models_plan.walk_forward_summary(per_fold).collect():
        out.append(("walk_forward", f"{r['feature_set']}_{r['metric']}_mean", _num(r["mean"])))
        out.append(("walk_forward", f"{r['feature_set']}_{r['metric']}_std", _num(r["std"])))
    fitted = final.result()
    for r in models_plan.train_gbt(spark, folder, fitted).collect():
        out += _rows("final_model", r)
    for r in models_plan.feature_importance(spark, folder, fitted).collect():
        out.append(("final_model", f"importance_{r['feature']}", _num(r["importance"])))
    dedup = list(dict.fromkeys(out))
    return spark.createDataFrame(dedup, REPORT_SCHEMA)


def _topic_as_messages(spark: SparkSession, topic_path: str) -> DataFrame:
    """Read a topic folder as a stream of raw messages (msg_seq, msg_key, msg_value, msg_ts)."""
    stream = spark.readStream.schema("seq bigint, key string, value string").parquet(topic_path)
    return stream.select(
        F.col("seq").alias("msg_seq"), F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
        F.current_timestamp().alias("msg_ts"),
    )


def speed_batch_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Replay, live scoring, landing, batch retraining and reconciliation, in order.

    Both models are fitted on rows at or before the step cut; the replay
    starts right after the cut, so the live scorer only sees unseen steps.
    """
    model, table, cut = models_plan.batch_model(spark, folder)
    speed_model_path = run_folder(spark, "speed_model")
    mdl.save_model(model, speed_model_path)
    speed_model, order = mdl.load_model(speed_model_path)

    start = int(math.floor(cut)) + 1 if cut is not None else 0
    topic_path = run_folder(spark, "topic")
    topic.publish(topic.encode_messages(topic.slice_feed(history(spark, folder), start)), topic_path)

    staging, ckpt = run_folder(spark, "staging"), run_folder(spark, "ckpt")
    alerts = run_folder(spark, "alerts")
    q = scorer.start_scorer(
        _topic_as_messages(spark, topic_path), staging, ckpt, alerts=alerts,
        scorer=scorer.model_scorer(speed_model, tuple(order)), trigger={"availableNow": True},
    )
    q.awaitTermination()

    lines = spark.read.text(staging).select(
        F.monotonically_increasing_id().alias("line_id"), F.lit("all").alias("bucket"), F.col("value").alias("line")
    )
    speed_table = run_folder(spark, "speed_table")
    stg.land(spark, lines, speed_table, 1)
    landed = stg.read_speed_table(spark, speed_table)

    batch = models_plan.batch_retrain(spark, folder, fitted=(model, table, cut))
    speed = landed.select(
        "txn_key", F.col("fraud_probability").alias("probability"),
        F.col("is_flagged").cast("int").alias("flagged"), F.col("dest_txn_count_so_far").alias("dest_count"),
    )
    batch_side = batch.select(
        "txn_key", "isFraud", F.col("batch_fraud_probability").alias("probability"),
        F.col("batch_is_flagged").alias("flagged"), F.col("dest_txn_count_so_far").alias("dest_count"),
    )
    joined = rec.reconcile_join(speed, batch_side).checkpoint(eager=True)

    out: list[tuple] = [("replay", "start_step", float(start)), ("replay", "cut", _num(cut))]
    out += _rows("batch_table", models_plan.table_totals(spark, "fraud.batch_scores").first())
    out += _rows("match_counts", rec.match_counts(speed, batch_side, joined).collect()[0])
    out += _rows("agreement", rec.agreement_rate(joined).collect()[0])
    for r in rec.flag_matrix(joined).collect():
        out.append(("flag_matrix", f"speed_{r['speed_flagged']}_batch_{r['batch_flagged']}", float(r["rows"])))
    for r in rec.layer_metrics(joined).collect():
        out.append(("layer_metrics", f"{r['layer']}_auc", _num(r["auc"])))
        out.append(("layer_metrics", f"{r['layer']}_ap", _num(r["ap"])))
    for r in rec.outcome_classes(joined).collect():
        out.append(("outcomes", r["outcome"], float(r["rows"])))
    alerts_n = scorer.read_alerts(spark, alerts).count() if _exists(spark, alerts) else 0
    out.append(("alerts", "rows", float(alerts_n)))
    return spark.createDataFrame(out, REPORT_SCHEMA)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False

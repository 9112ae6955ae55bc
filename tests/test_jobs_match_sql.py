"""Every job that SQL can state is compared with its SQL statement in DuckDB.

Runs on the smallest scale folder and on the folder of odd rows (nulls,
repeated lines, repeated keys) when it is present.
"""

from __future__ import annotations

import pytest

from ledgerlens.plans import activity as ac
from ledgerlens.plans import exploration as ex
from ledgerlens.plans import features as fe
from ledgerlens.plans import ingest as ig
from ledgerlens.plans import investigation as iv
from ledgerlens.plans import messages as ms
from ledgerlens.plans import reconciliation as rc
from ledgerlens.plans import staging as st
from ledgerlens.plans import validation as va
from tests.sqlcheck import differences, duck

JOBS = {
    "trace_cash_outs": (iv.trace_cash_outs, iv.TRACE_CASH_OUTS_SQL),
    "fraud_rings": (iv.fraud_rings, iv.FRAUD_RINGS_SQL),
    "account_risk_encoding": (iv.account_risk_encoding, iv.ACCOUNT_RISK_ENCODING_SQL),
    "alert_outcome_timeline": (iv.alert_outcome_timeline, iv.ALERT_OUTCOME_TIMELINE_SQL),
    "describe_features_by_label": (ex.describe_features_by_label, ex.DESCRIBE_FEATURES_BY_LABEL_SQL),
    "rolling_dest_activity": (ac.rolling_dest_activity, ac.ROLLING_DEST_ACTIVITY_SQL),
    "delayed_label_join": (ac.delayed_label_join, ac.DELAYED_LABEL_JOIN_SQL),
    "txn_key": (fe.txn_key, fe.TXN_KEY_SQL),
    "balance_errors": (fe.balance_errors, fe.BALANCE_ERRORS_SQL),
    "dest_txn_count": (fe.dest_txn_count, fe.DEST_TXN_COUNT_SQL),
    "prior_count_all_types": (fe.prior_count_all_types, fe.PRIOR_COUNT_ALL_TYPES_SQL),
    "prior_count_scorable": (fe.prior_count_scorable, fe.PRIOR_COUNT_SCORABLE_SQL),
    "batch_feature_table": (fe.batch_feature_table, fe.BATCH_FEATURE_TABLE_SQL),
    "model_frame": (fe.model_frame, fe.MODEL_FRAME_SQL),
    "flag_scores": (fe.flag_scores, fe.FLAG_SCORES_SQL),
    "dest_error_flag": (ex.dest_error_flag, ex.DEST_ERROR_FLAG_SQL),
    "profile_columns": (ex.profile_columns, ex.PROFILE_COLUMNS_SQL),
    "class_balance": (ex.class_balance, ex.CLASS_BALANCE_SQL),
    "fraud_rate_by_type": (ex.fraud_rate_by_type, ex.FRAUD_RATE_BY_TYPE_SQL),
    "describe_by_label": (ex.describe_by_label, ex.DESCRIBE_BY_LABEL_SQL),
    "box_stats": (ex.box_stats, ex.BOX_STATS_SQL),
    "density_histogram": (ex.density_histogram, ex.DENSITY_HISTOGRAM_SQL),
    "tail_summary": (ex.tail_summary, ex.TAIL_SUMMARY_SQL),
    "legit_quantiles": (ex.legit_quantiles, ex.LEGIT_QUANTILES_SQL),
    "flag_lift": (ex.flag_lift, ex.FLAG_LIFT_SQL),
    "filter_coverage": (ex.filter_coverage, ex.FILTER_COVERAGE_SQL),
    "account_activity": (ex.account_activity, ex.ACCOUNT_ACTIVITY_SQL),
    "fraud_by_step": (ex.fraud_by_step, ex.FRAUD_BY_STEP_SQL),
    "step_series_summary": (ex.step_series_summary, ex.STEP_SERIES_SUMMARY_SQL),
    "unchanged_dest_balance": (ex.unchanged_dest_balance, ex.UNCHANGED_DEST_BALANCE_SQL),
    "balance_artifacts": (ex.balance_artifacts, ex.BALANCE_ARTIFACTS_SQL),
    "temporal_split": (va.temporal_split, va.TEMPORAL_SPLIT_SQL),
    "walk_forward_folds": (va.walk_forward_folds, va.WALK_FORWARD_FOLDS_SQL),
    "class_weights": (va.class_weights, va.CLASS_WEIGHTS_SQL),
    "roc_auc": (va.roc_auc, va.ROC_AUC_SQL),
    "average_precision": (va.average_precision, va.AVERAGE_PRECISION_SQL),
    "walk_forward_standin": (va.walk_forward_standin, va.WALK_FORWARD_STANDIN_SQL),
    "fold_summary": (va.fold_summary, va.FOLD_SUMMARY_SQL),
    "single_feature_auc": (va.single_feature_auc, va.SINGLE_FEATURE_AUC_SQL),
    "leakage_audit": (va.leakage_audit, va.LEAKAGE_AUDIT_SQL),
    "reconcile_layers": (rc.reconcile_layers, rc.RECONCILE_LAYERS_SQL),
    "match_counts": (rc.match_counts, rc.MATCH_COUNTS_SQL),
    "agreement_rate": (rc.agreement_rate, rc.AGREEMENT_RATE_SQL),
    "flag_matrix": (rc.flag_matrix, rc.FLAG_MATRIX_SQL),
    "layer_metrics": (rc.layer_metrics, rc.LAYER_METRICS_SQL),
    "disagreements": (rc.disagreements, rc.DISAGREEMENTS_SQL),
    "false_negatives": (rc.false_negatives, rc.FALSE_NEGATIVES_SQL),
    "score_histogram": (rc.score_histogram, rc.SCORE_HISTOGRAM_SQL),
    "outcome_classes": (rc.outcome_classes, rc.OUTCOME_CLASSES_SQL),
    "state_gap": (rc.state_gap, rc.STATE_GAP_SQL),
    "decode_messages": (ms.decode_messages, ms.DECODE_MESSAGES_SQL),
    "rejected_message_report": (ms.rejected_message_report, ms.REJECTED_MESSAGE_REPORT_SQL),
    "dedup_replayed_messages": (ms.dedup_replayed_messages, ms.DEDUP_REPLAYED_MESSAGES_SQL),
    "ingest_history_csv": (ig.ingest_history_csv, ig.INGEST_HISTORY_CSV_SQL),
    "land_staged_scores": (st.land_staged_scores, st.LAND_STAGED_SCORES_SQL),
    "load_history": (st.load_history, st.LOAD_HISTORY_SQL),
    "flagged_transactions": (st.flagged_transactions, st.FLAGGED_TRANSACTIONS_SQL),
    "scoring_latency": (st.scoring_latency, st.SCORING_LATENCY_SQL),
    "speed_drift_by_step": (st.speed_drift_by_step, st.SPEED_DRIFT_BY_STEP_SQL),
    "score_drift_histogram": (st.score_drift_histogram, st.SCORE_DRIFT_HISTOGRAM_SQL),
    "reconcile_landed_speed": (st.reconcile_landed_speed, st.RECONCILE_LANDED_SPEED_SQL),
    "dest_time_since_prev": (fe.dest_time_since_prev, fe.DEST_TIME_SINCE_PREV_SQL),
    "type_risk_encoding": (fe.type_risk_encoding, fe.TYPE_RISK_ENCODING_SQL),
    "precision_recall_curve": (va.precision_recall_curve, va.PRECISION_RECALL_CURVE_SQL),
}


def _folders(data_root):
    out = [data_root / "sf0.001"]
    if (data_root / "odd").exists():
        out.append(data_root / "odd")
    return out


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, name):
    job, sql = JOBS[name]
    for folder in _folders(data_root):
        got = job(spark, str(folder)).toPandas()
        want = duck(str(folder)).execute(sql).df()
        problem = differences(got, want)
        assert problem is None, f"{name} on {folder.name}: {problem}"


def test_replay_feed_fields_match_history(spark, small):
    got = ig.replay_feed(spark, small).drop("transaction_id", "event_timestamp").toPandas()
    want = duck(small).execute(ig.REPLAY_FEED_FIELDS_SQL).df()
    assert differences(got, want) is None

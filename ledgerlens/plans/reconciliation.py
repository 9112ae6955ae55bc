"""Reconciliation of the two layers, built from the labelled history.

Both layers score the scorable rows with a usable key after the 80% step cut
with a stand-in score, so every report has an exact expected value:

* batch: ``near^2 * 50 / (50 + nb)`` with ``nb`` the earlier rows to the
  destination over the whole history (step, nameOrig, seq);
* speed: ``near^4 * 4 / (4 + ns)`` with ``ns`` the earlier kept rows to the
  destination in arrival order, as a scorer started at the cut would count.

``near = least(r, 1) / greatest(r, 1)`` with ``r = amount / (oldbalanceOrg + 1)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import columns as C
from ledgerlens.operators import features as feat
from ledgerlens.operators import reconcile as rec
from ledgerlens.operators import validation as val
from ledgerlens.operators.ranking import prior_count
from ledgerlens.session import run_folder
from ledgerlens.sources.tables import history

SCORABLE = "type in ('TRANSFER','CASH_OUT')"
RATIO_SQL = "CASE WHEN oldbalanceOrg + 1 <> 0 THEN amount / (oldbalanceOrg + 1) END"
KEY_SQL = "nameOrig || '|' || nameDest || '|' || step::VARCHAR || '|' || amount::DECIMAL(38,2)::VARCHAR"


def standin_layers(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(speed, batch) stand-in layers with ``txn_key, probability, flagged, dest_count`` (+ label on batch)."""
    rows = feat.scorable(history(spark, folder)).select(
        "seq", "step", "nameOrig", "nameDest", "amount", "oldbalanceOrg", "isFraud", C.txn_key().alias("txn_key")
    ).where(F.col("txn_key").isNotNull())
    cut = val.step_cut(rows)
    near = C.near_ratio(C.amount_to_balance_ratio())

    batch_all = prior_count(rows, "nameDest", list(feat.BATCH_ORDER), name="dest_count")
    batch_score = near * near * 50.0 / (F.lit(50.0) + F.col("dest_count"))
    batch = batch_all.where(F.col("step") > F.lit(cut)).select(
        "txn_key", "isFraud", batch_score.alias("probability"), C.flag_at(batch_score).alias("flagged"), "dest_count"
    )

    kept = rows.where(F.col("step") > F.lit(cut))
    speed_counted = prior_count(kept, "nameDest", ["seq"], name="dest_count")
    speed_score = near * near * near * near * 4.0 / (F.lit(4.0) + F.col("dest_count"))
    speed = speed_counted.select(
        "txn_key", speed_score.alias("probability"), C.flag_at(speed_score).alias("flagged"), "dest_count"
    )
    return speed, batch


def joined_layers(spark: SparkSession, folder: str) -> DataFrame:
    speed, batch = standin_layers(spark, folder)
    return rec.reconcile_join(speed, batch)


REPORTS = {
    "agreement_rate": rec.agreement_rate,
    "flag_matrix": rec.flag_matrix,
    "layer_metrics": rec.layer_metrics,
    "disagreements": rec.disagreements,
    "false_negatives": rec.false_negatives,
    "score_histogram": rec.score_histogram,
    "outcome_classes": rec.outcome_classes,
    "state_gap": rec.state_gap,
}


def save_reconciliation(speed: DataFrame, batch: DataFrame, out: str) -> DataFrame:
    """Join both layers once, save the pairs and every report on them below ``out``; return the pairs.

    ``out`` gets one Parquet folder per report (``match_counts`` and those of
    ``REPORTS``) and one named ``pairs``.
    """
    joined = rec.reconcile_join(speed, batch)
    joined.write.parquet(f"{out}/pairs")
    pairs = joined.sparkSession.read.schema(joined.schema).parquet(f"{out}/pairs")
    save_reports(speed, batch, pairs, out)
    return pairs


def save_reports(speed: DataFrame, batch: DataFrame, pairs: DataFrame, out: str) -> None:
    """Save ``match_counts`` and every report of ``REPORTS`` on the joined ``pairs`` below ``out``."""
    rec.match_counts(speed, batch, pairs).write.parquet(f"{out}/match_counts")
    for name, report in REPORTS.items():
        report(pairs).write.parquet(f"{out}/{name}")


def reconcile_layers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Speed and batch scores joined on txn_key, one row per joined pair; the reports are saved below ``out``."""
    return save_reconciliation(*standin_layers(spark, folder), out or run_folder(spark, "reconciliation"))


JOINED_SQL = f"""
WITH r AS (SELECT seq, step, nameOrig, nameDest, isFraud, {KEY_SQL} AS txn_key, {RATIO_SQL} AS x
           FROM txn_history WHERE {SCORABLE}),
k AS (SELECT *, CASE WHEN x IS NOT NULL THEN least(x, 1) / greatest(x, 1) END AS near FROM r WHERE txn_key IS NOT NULL),
c AS (SELECT quantile_cont(step, 0.8) AS cut FROM k),
b0 AS (SELECT *, row_number() OVER (PARTITION BY nameDest ORDER BY step, nameOrig NULLS FIRST, seq) - 1 AS nb FROM k),
b AS (SELECT txn_key, isFraud, near * near * 50 / (50 + nb) AS p, nb FROM b0, c WHERE step > cut),
s0 AS (SELECT k.* FROM k, c WHERE step > cut),
s AS (SELECT txn_key, near * near * near * near * 4 / (4 + ns) AS p, ns
      FROM (SELECT *, row_number() OVER (PARTITION BY nameDest ORDER BY seq) - 1 AS ns FROM s0)),
j AS (SELECT s.txn_key, b.isFraud AS true_label, s.p AS speed_probability,
             CASE WHEN s.p >= 0.5 THEN 1 ELSE 0 END AS speed_flagged, b.p AS batch_probability,
             CASE WHEN b.p >= 0.5 THEN 1 ELSE 0 END AS batch_flagged, s.ns AS speed_dest_count, b.nb AS batch_dest_count
      FROM s JOIN b USING (txn_key))
"""

RECONCILE_LAYERS_SQL = JOINED_SQL + "SELECT * FROM j"


def match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in each layer, rows joined and frauds among them."""
    speed, batch = standin_layers(spark, folder)
    return rec.match_counts(speed, batch, rec.reconcile_join(speed, batch))


MATCH_COUNTS_SQL = JOINED_SQL + """
SELECT (SELECT count(*) FROM s) AS speed_rows, (SELECT count(*) FROM b) AS batch_rows,
       (SELECT count(*) FROM j) AS joined_rows, (SELECT count(*) FROM j WHERE true_label = 1) AS joined_frauds
"""


def agreement_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of joined rows where both layers flag alike."""
    return rec.agreement_rate(joined_layers(spark, folder))


AGREEMENT_RATE_SQL = JOINED_SQL + """
SELECT count(*) AS joined, count(*) FILTER (WHERE speed_flagged = batch_flagged) AS agree,
       (count(*) FILTER (WHERE speed_flagged = batch_flagged))::DOUBLE / nullif(count(*), 0) AS agreement_rate
FROM j
"""


def flag_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Joined rows per pair of speed and batch flags."""
    return rec.flag_matrix(joined_layers(spark, folder))


FLAG_MATRIX_SQL = JOINED_SQL + """
SELECT speed_flagged, batch_flagged, count(*) AS rows FROM j GROUP BY ALL ORDER BY ALL
"""


def layer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """ROC-AUC and average precision of each layer on the joined rows."""
    return rec.layer_metrics(joined_layers(spark, folder))


LAYER_METRICS_SQL = JOINED_SQL + """,
l AS (SELECT 'speed' AS layer, true_label, speed_probability AS p FROM j
      UNION ALL SELECT 'batch', true_label, batch_probability FROM j),
p AS (SELECT layer, p, count(*) FILTER (WHERE true_label = 1) AS pos, count(*) FILTER (WHERE true_label <> 1) AS neg
      FROM l WHERE p IS NOT NULL GROUP BY layer, p),
w AS (SELECT *, sum(pos) OVER (PARTITION BY layer ORDER BY p DESC) AS tp,
             sum(neg) OVER (PARTITION BY layer ORDER BY p DESC) AS fp FROM p),
m AS (SELECT layer, (sum(pos) + sum(neg))::BIGINT AS rows, sum(pos)::BIGINT AS pos,
             CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (tp - pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc,
             CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS ap
      FROM w GROUP BY layer),
names AS (SELECT 'speed' AS layer UNION ALL SELECT 'batch')
SELECT layer, coalesce(rows, 0) AS rows, coalesce(pos, 0) AS pos, auc, ap FROM names LEFT JOIN m USING (layer)
"""


def disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Joined rows flagged by only one layer."""
    return rec.disagreements(joined_layers(spark, folder))


DISAGREEMENTS_SQL = JOINED_SQL + """
SELECT CASE WHEN speed_flagged = 1 THEN 'speed_only' ELSE 'batch_only' END AS direction,
       txn_key, true_label, speed_probability, batch_probability
FROM j WHERE speed_flagged <> batch_flagged
"""


def false_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Frauds each layer failed to flag."""
    return rec.false_negatives(joined_layers(spark, folder))


FALSE_NEGATIVES_SQL = JOINED_SQL + """
SELECT 'speed' AS layer, txn_key, speed_probability AS probability, speed_dest_count AS dest_count
FROM j WHERE true_label = 1 AND speed_flagged = 0
UNION ALL
SELECT 'batch', txn_key, batch_probability, batch_dest_count FROM j WHERE true_label = 1 AND batch_flagged = 0
"""


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """50-bin histogram of each layer's probabilities over its own range."""
    return rec.score_histogram(joined_layers(spark, folder))


SCORE_HISTOGRAM_SQL = JOINED_SQL + """,
l AS (SELECT 'speed' AS layer, speed_probability AS p FROM j WHERE speed_probability IS NOT NULL
      UNION ALL SELECT 'batch', batch_probability FROM j WHERE batch_probability IS NOT NULL),
rng AS (SELECT layer, min(p) AS lo, max(p) AS hi FROM l GROUP BY layer),
cnt AS (SELECT layer, CASE WHEN hi = lo THEN 1 ELSE least(floor((p - lo) / ((hi - lo) / 50))::BIGINT + 1, 50) END AS bin,
             count(*) AS n FROM l JOIN rng USING (layer) GROUP BY ALL),
g AS (SELECT layer, lo, hi, b.bin FROM rng, range(1, 51) b(bin) WHERE hi > lo OR b.bin = 1)
SELECT g.layer, g.bin::INT AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * ((hi - lo) / 50) END AS bin_lo,
       CASE WHEN hi = lo THEN hi ELSE lo + g.bin * ((hi - lo) / 50) END AS bin_hi,
       coalesce(n, 0) AS count
FROM g LEFT JOIN cnt USING (layer, bin)
"""


def outcome_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Joined rows per outcome class: fraud, disagree, agree."""
    return rec.outcome_classes(joined_layers(spark, folder))


OUTCOME_CLASSES_SQL = JOINED_SQL + """
SELECT CASE WHEN true_label = 1 THEN 'fraud' WHEN speed_flagged <> batch_flagged THEN 'disagree' ELSE 'agree' END AS outcome,
       count(*) AS rows
FROM j GROUP BY 1
"""


def state_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Gap between batch and speed destination counts, with disagreements per gap."""
    return rec.state_gap(joined_layers(spark, folder))


STATE_GAP_SQL = JOINED_SQL + """
SELECT batch_dest_count - speed_dest_count AS dest_count_gap, count(*) AS rows,
       count(*) FILTER (WHERE speed_flagged <> batch_flagged) AS disagreements
FROM j GROUP BY 1
"""

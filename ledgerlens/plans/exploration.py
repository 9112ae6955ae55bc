"""Exploratory analysis of the labelled transaction log.

Each job reads ``txn_history`` from ``folder`` and returns one profile.  The
``*_SQL`` constants state the same results in plain SQL (DuckDB dialect, over
a view named ``txn_history``); the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.operators import profiling as prof
from ledgerlens.operators.joins import attach_scalars
from ledgerlens.operators.quantiles import approx_quantiles, describe, unpivot_measures
from ledgerlens.functions import columns as C
from ledgerlens.schema import FROZEN_DEST_ERROR_THRESHOLD
from ledgerlens.sources.tables import history

SCORABLE = "type in ('TRANSFER','CASH_OUT')"
DEST_ERR = "(oldbalanceDest + amount - newbalanceDest)"
ORIG_ERR = "(oldbalanceOrg - amount - newbalanceOrig)"


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, SQL type and null count of every column of the log."""
    return prof.profile_columns(history(spark, folder))


_PROFILE_TYPES = (
    ("seq", "bigint"), ("step", "int"), ("type", "string"), ("amount", "double"), ("nameOrig", "string"),
    ("oldbalanceOrg", "double"), ("newbalanceOrig", "double"), ("nameDest", "string"), ("oldbalanceDest", "double"),
    ("newbalanceDest", "double"), ("isFraud", "int"), ("isFlaggedFraud", "int"),
)
PROFILE_COLUMNS_SQL = (
    "WITH t AS (SELECT count(*) AS n, "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS n{i}" for i, (c, _) in enumerate(_PROFILE_TYPES))
    + " FROM txn_history)\n"
    + "\nUNION ALL\n".join(
        f"SELECT {i + 1}::INT AS position, '{c}' AS column_name, '{t}' AS data_type, n{i} AS null_count, n AS row_count FROM t"
        for i, (c, t) in enumerate(_PROFILE_TYPES)
    )
)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per label value and their percentage."""
    return prof.class_balance(history(spark, folder))


CLASS_BALANCE_SQL = """
SELECT isFraud, count(*) AS rows, 100.0 * count(*) / (SELECT count(*) FROM txn_history) AS pct
FROM txn_history GROUP BY isFraud
"""


def fraud_rate_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Which transaction types carry the fraud, highest fraud rate first."""
    return prof.fraud_rate_by_type(history(spark, folder))


FRAUD_RATE_BY_TYPE_SQL = """
SELECT type, sum(isFraud)::BIGINT AS frauds, count(*) AS total, sum(isFraud)::DOUBLE / count(*) AS fraud_rate
FROM txn_history GROUP BY type ORDER BY fraud_rate DESC, type ASC NULLS LAST
"""


def describe_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Money columns and balance errors described per label, exact quartiles."""
    return prof.describe_by_label(history(spark, folder))


def approx_describe_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """As ``describe_by_label`` with sketch quartiles, for logs too large for exact ones."""
    return prof.describe_by_label(history(spark, folder), approximate=True)


_MEASURES = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
DESCRIBE_BY_LABEL_SQL = (
    "WITH m AS ("
    + " UNION ALL ".join(
        [f"SELECT isFraud, '{c}' AS measure, {c}::DOUBLE AS v FROM txn_history" for c in _MEASURES]
        + [
            f"SELECT isFraud, 'orig_balance_error', {ORIG_ERR} FROM txn_history",
            f"SELECT isFraud, 'dest_balance_error', {DEST_ERR} FROM txn_history",
        ]
    )
    + """)
SELECT isFraud, measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM m GROUP BY isFraud, measure
"""
)


def describe_features_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Describe the derived features per label, over all rows and over the scorable ones."""
    rows = history(spark, folder)
    counted = feat.with_dest_prior_count(feat.with_dest_txn_count(rows), feat.ALL_TYPES_ORDER)
    scorable = feat.with_dest_error_flag(feat.scorable(rows), FROZEN_DEST_ERROR_THRESHOLD)
    ratio = {"amount_to_balance_ratio": C.amount_to_balance_ratio()}
    populations = {
        "all": (counted, ratio | {c: F.col(c) for c in ("dest_txn_count", "dest_txn_count_so_far")}),
        "scorable": (scorable, ratio | {
            "orig_balance_error": C.orig_balance_error(), "dest_balance_error": C.dest_balance_error(),
            "dest_error_flag": F.col("dest_error_flag"),
        }),
    }
    keys = ["population", "isFraud"]
    all_rows, scorable_rows = (
        unpivot_measures(frame.withColumn("population", F.lit(name)), keys, measures) for name, (frame, measures) in populations.items()
    )
    return describe(all_rows.unionByName(scorable_rows), "value", [*keys, "measure"])


DESCRIBE_FEATURES_BY_LABEL_SQL = f"""
WITH a AS (SELECT isFraud, amount / nullif(oldbalanceOrg + 1, 0) AS ratio,
                  CASE WHEN nameDest IS NOT NULL THEN count(*) OVER (PARTITION BY nameDest) END AS n,
                  CASE WHEN nameDest IS NOT NULL THEN row_number() OVER (PARTITION BY nameDest ORDER BY step, seq) - 1 END AS so_far
           FROM txn_history),
b AS (SELECT isFraud, amount / nullif(oldbalanceOrg + 1, 0) AS ratio, {ORIG_ERR} AS o, {DEST_ERR} AS d FROM txn_history WHERE {SCORABLE}),
m AS (SELECT 'all' AS population, isFraud, 'amount_to_balance_ratio' AS measure, ratio AS v FROM a
      UNION ALL SELECT 'all', isFraud, 'dest_txn_count', n FROM a
      UNION ALL SELECT 'all', isFraud, 'dest_txn_count_so_far', so_far FROM a
      UNION ALL SELECT 'scorable', isFraud, 'amount_to_balance_ratio', ratio FROM b
      UNION ALL SELECT 'scorable', isFraud, 'orig_balance_error', o FROM b
      UNION ALL SELECT 'scorable', isFraud, 'dest_balance_error', d FROM b
      UNION ALL SELECT 'scorable', isFraud, 'dest_error_flag', coalesce((abs(d) > {FROZEN_DEST_ERROR_THRESHOLD})::INT, 0) FROM b)
SELECT population, isFraud, measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM m GROUP BY population, isFraud, measure
"""


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of scorable amounts per label."""
    return prof.box_stats(feat.scorable(history(spark, folder)))


BOX_STATS_SQL = f"""
WITH r AS (SELECT isFraud, amount AS v FROM txn_history WHERE {SCORABLE} AND amount IS NOT NULL),
q AS (SELECT isFraud, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM r GROUP BY isFraud)
SELECT q.isFraud, n, q1, median, q3, q3 - q1 AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM r JOIN q USING (isFraud) GROUP BY q.isFraud, n, q1, median, q3
"""


def density_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """100-bin density histograms of both balance errors per label."""
    return prof.density_histogram(history(spark, folder))


DENSITY_HISTOGRAM_SQL = f"""
WITH s AS (
  SELECT 'dest_balance_error' AS series, -1e6 AS lo, 1e7 AS hi UNION ALL
  SELECT 'orig_balance_error', -1e6, 1e6),
v AS (
  SELECT 'dest_balance_error' AS series, isFraud, {DEST_ERR} AS x FROM txn_history UNION ALL
  SELECT 'orig_balance_error', isFraud, {ORIG_ERR} FROM txn_history),
labels AS (SELECT DISTINCT isFraud FROM txn_history),
grid AS (SELECT s.series, labels.isFraud, b.bin, s.lo, s.hi FROM s, labels, range(1, 101) b(bin)),
inr AS (SELECT v.series, isFraud, x, lo, hi FROM v JOIN s USING (series) WHERE x >= lo AND x <= hi),
c AS (SELECT series, isFraud, least(floor((x - lo) / ((hi - lo) / 100))::BIGINT + 1, 100) AS bin, count(*) AS n
      FROM inr GROUP BY ALL),
t AS (SELECT series, isFraud, count(*) AS total FROM inr GROUP BY ALL)
SELECT g.series, g.isFraud, g.bin::INT AS bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 100) AS bin_lo,
       g.lo + g.bin * ((g.hi - g.lo) / 100) AS bin_hi, coalesce(c.n, 0) AS count,
       CASE WHEN coalesce(t.total, 0) > 0 THEN coalesce(c.n, 0) / (t.total * ((g.hi - g.lo) / 100)) END AS density
FROM grid g LEFT JOIN c USING (series, isFraud, bin) LEFT JOIN t USING (series, isFraud)
"""


def tail_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Destination-error tail among fraud: above one million, total, median."""
    return prof.tail_summary(history(spark, folder))


TAIL_SUMMARY_SQL = f"""
SELECT count(*) FILTER (WHERE {DEST_ERR} > 1000000) AS above, count(*) AS total,
       quantile_cont({DEST_ERR}, 0.5) AS median
FROM txn_history WHERE isFraud = 1
"""


def legit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Tail percentiles of legitimate destination balance error (exact)."""
    return prof.legit_quantiles(history(spark, folder))


def approx_legit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Tail percentiles of legitimate destination balance error (bounded rank error)."""
    return prof.legit_quantiles(history(spark, folder), approximate=True)


LEGIT_QUANTILES_SQL = "WITH e AS (SELECT " + DEST_ERR + " AS x FROM txn_history WHERE isFraud = 0 AND " + DEST_ERR + " IS NOT NULL)\n" + \
    " UNION ALL ".join(
        f"SELECT {p}::DOUBLE AS pct, quantile_cont(x, {p / 100.0}) AS value FROM e"
        for p in (0.1, 1.0, 90.0, 95.0, 97.0, 99.0, 99.5, 99.9)
    )


def dest_error_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Destination-error flag at the legitimate 99th percentile, per row."""
    h = history(spark, folder)
    threshold = feat.dest_error_threshold(h)
    flagged = feat.with_dest_error_flag(h, threshold)
    return flagged.select(
        "seq",
        C.dest_balance_error().alias("dest_balance_error"),
        F.lit(threshold).cast("double").alias("threshold"),
        "dest_error_flag",
    )


DEST_ERROR_FLAG_SQL = f"""
WITH t AS (SELECT quantile_cont({DEST_ERR}, 0.99) AS threshold FROM txn_history WHERE isFraud = 0)
SELECT seq, {DEST_ERR} AS dest_balance_error, threshold,
       CASE WHEN abs({DEST_ERR}) > threshold THEN 1 ELSE 0 END AS dest_error_flag
FROM txn_history, t
"""


def approx_dest_error_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch 99th-percentile threshold and the rows it flags."""
    h = history(spark, folder)
    legit = h.where(F.col("isFraud") == 0).select(C.dest_balance_error().alias("e"))
    threshold = approx_quantiles(legit, "e", [0.99]).select(F.col("value").alias("threshold"))
    with_t = attach_scalars(h.select("isFraud", C.dest_balance_error().alias("e")), threshold)
    return with_t.agg(
        F.first("threshold").alias("threshold"),
        F.count_if(F.abs("e") > F.col("threshold")).alias("flagged"),
        F.count_if((F.abs("e") > F.col("threshold")) & (F.col("isFraud") == 1)).alias("flagged_fraud"),
    )


def flag_lift(spark: SparkSession, folder: str) -> DataFrame:
    """How much more often the destination-error flag fires on fraud."""
    h = history(spark, folder)
    flagged = feat.with_dest_error_flag(h, feat.dest_error_threshold(h))
    return prof.flag_lift(flagged)


FLAG_LIFT_SQL = f"""
WITH t AS (SELECT quantile_cont({DEST_ERR}, 0.99) AS th FROM txn_history WHERE isFraud = 0),
f AS (SELECT isFraud, CASE WHEN abs({DEST_ERR}) > th THEN 1 ELSE 0 END AS flag FROM txn_history, t),
g AS (SELECT isFraud, sum(flag)::BIGINT AS flagged_count, count(*) AS total_count,
             sum(flag)::DOUBLE / count(*) AS flag_rate FROM f GROUP BY isFraud)
SELECT g.*, (SELECT max(flag_rate) FILTER (WHERE isFraud = 1) / nullif(max(flag_rate) FILTER (WHERE isFraud = 0), 0) FROM g) AS lift
FROM g
"""


def filter_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of fraud and legitimate rows the scorable-type filter keeps."""
    return prof.filter_coverage(history(spark, folder))


FILTER_COVERAGE_SQL = f"""
WITH s AS (SELECT 'fraud' AS scope, 1 AS o UNION ALL SELECT 'legit', 2 UNION ALL SELECT 'all', 3),
r AS (SELECT CASE WHEN isFraud = 1 THEN 'fraud' WHEN isFraud = 0 THEN 'legit' END AS scope,
             CASE WHEN {SCORABLE} THEN 1 ELSE 0 END AS k FROM txn_history
      UNION ALL SELECT 'all', CASE WHEN {SCORABLE} THEN 1 ELSE 0 END FROM txn_history),
a AS (SELECT scope, count(*) AS rows, sum(k)::BIGINT AS kept FROM r WHERE scope IS NOT NULL GROUP BY scope)
SELECT s.scope, coalesce(rows, 0) AS rows, coalesce(kept, 0) AS kept,
       kept::DOUBLE / nullif(rows, 0) AS kept_share, 1 - kept::DOUBLE / nullif(rows, 0) AS removed_share
FROM s LEFT JOIN a USING (scope)
"""


def account_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per origin and destination account; single-use and busy accounts."""
    return prof.account_activity(history(spark, folder))


ACCOUNT_ACTIVITY_SQL = """
WITH c AS (SELECT 'origin' AS side, nameOrig AS a, count(*) AS n FROM txn_history WHERE nameOrig IS NOT NULL GROUP BY nameOrig
           UNION ALL
           SELECT 'destination', nameDest, count(*) FROM txn_history WHERE nameDest IS NOT NULL GROUP BY nameDest)
SELECT side, count(*) AS accounts, avg(n) AS mean, stddev_samp(n) AS std, min(n) AS min,
       quantile_cont(n, 0.25) AS q25, quantile_cont(n, 0.5) AS q50, quantile_cont(n, 0.75) AS q75, max(n) AS max,
       count(*) FILTER (WHERE n = 1) AS single, count(*) FILTER (WHERE n >= 5) AS five_plus,
       count(*) FILTER (WHERE n >= 10) AS ten_plus
FROM c GROUP BY side
"""


def fraud_by_step(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud count, volume and rate per hourly step of scorable rows."""
    return prof.fraud_by_step(feat.scorable(history(spark, folder)))


FRAUD_BY_STEP_SQL = f"""
SELECT step, sum(isFraud)::BIGINT AS frauds, count(*) AS volume, sum(isFraud)::DOUBLE / count(*) AS fraud_rate
FROM txn_history WHERE {SCORABLE} GROUP BY step
"""


def step_series_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How the per-step fraud rate and volume vary over time."""
    return prof.step_series_summary(feat.scorable(history(spark, folder)))


STEP_SERIES_SUMMARY_SQL = f"""
WITH s AS (SELECT step, sum(isFraud)::DOUBLE / count(*) AS fraud_rate, count(*)::DOUBLE AS volume
           FROM txn_history WHERE {SCORABLE} GROUP BY step),
m AS (SELECT 'fraud_rate' AS measure, fraud_rate AS v FROM s UNION ALL SELECT 'volume', volume FROM s)
SELECT measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM m GROUP BY measure
"""


def unchanged_dest_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rows whose destination balance did not move."""
    return prof.unchanged_dest_balance(history(spark, folder))


UNCHANGED_DEST_BALANCE_SQL = """
SELECT count(*) FILTER (WHERE newbalanceDest = oldbalanceDest) AS unchanged, count(*) AS frauds,
       (count(*) FILTER (WHERE newbalanceDest = oldbalanceDest))::DOUBLE / nullif(count(*), 0) AS share
FROM txn_history WHERE isFraud = 1
"""


def balance_artifacts(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-balance legitimate rows and fraud rows whose origin balance reconciles."""
    return prof.balance_artifacts(history(spark, folder))


BALANCE_ARTIFACTS_SQL = f"""
SELECT count(*) FILTER (WHERE isFraud = 0 AND oldbalanceOrg = 0 AND newbalanceOrig = 0) AS zero_legit,
       count(*) FILTER (WHERE isFraud = 0) AS legit,
       (count(*) FILTER (WHERE isFraud = 0 AND oldbalanceOrg = 0 AND newbalanceOrig = 0))::DOUBLE
         / nullif(count(*) FILTER (WHERE isFraud = 0), 0) AS zero_legit_share,
       count(*) FILTER (WHERE isFraud = 1 AND abs({ORIG_ERR}) < 0.01) AS reconciled_fraud,
       count(*) FILTER (WHERE isFraud = 1) AS frauds,
       (count(*) FILTER (WHERE isFraud = 1 AND abs({ORIG_ERR}) < 0.01))::DOUBLE
         / nullif(count(*) FILTER (WHERE isFraud = 1), 0) AS reconciled_fraud_share
FROM txn_history
"""

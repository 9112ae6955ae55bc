"""Jobs over the speed layer's staging lines (``staged_lines``).

The ``*_SQL`` constants restate results in DuckDB SQL over views named
``staged_lines`` and ``txn_history``; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import columns as C
from ledgerlens.operators.joins import attach_small
from ledgerlens.operators.quantiles import exact_quantiles
from ledgerlens.plans.reconciliation import save_reconciliation, standin_layers
from ledgerlens.session import run_folder
from ledgerlens.sources import staging as stg
from ledgerlens.sources.tables import STAGED, history, read_table

LANDED_COLUMNS = (
    "transaction_id", "line_id", "load_no", "step", "type", "amount", "nameOrig", "oldbalanceOrg",
    "newbalanceOrig", "nameDest", "oldbalanceDest", "newbalanceDest", "event_timestamp", "channel",
    "txn_key", "dest_txn_count_so_far", "is_transfer_type", "amount_to_balance_ratio", "fraud_probability",
    "is_flagged",
)


def _landed(spark: SparkSession, folder: str) -> tuple[str, list[tuple[int, str, int]]]:
    lines = read_table(spark, folder, STAGED).select("line_id", "bucket", "line")
    table = run_folder(spark, "speed_table")
    runs = stg.land_by_bucket(spark, lines, table)
    return table, runs


def land_staged_scores(spark: SparkSession, folder: str, record: str | None = None) -> DataFrame:
    """The speed table after one insert-only load per hourly bucket.

    The rows that each load added and the running total are saved as ``record``.
    """
    table, runs = _landed(spark, folder)
    stg.load_history(spark, table, runs).write.parquet(record or run_folder(spark, "load_record"))
    landed = stg.read_speed_table(spark, table)
    cols = [c for c in LANDED_COLUMNS if c in landed.columns]
    extra = [c for c in landed.columns if c not in LANDED_COLUMNS]
    return landed.select(*cols, *extra).withColumn("load_no", F.col("load_no").cast("int"))


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rows added by each load and the running table size."""
    table, runs = _landed(spark, folder)
    return stg.load_history(spark, table, runs)


_FIRST_LINES_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line->>'$.transaction_id' ORDER BY line_id) AS rn
                          FROM staged_lines WHERE line->>'$.transaction_id' IS NOT NULL) WHERE rn = 1)
"""

LOAD_HISTORY_SQL = """
WITH ids AS (SELECT line->>'$.transaction_id' AS tid, min(bucket) AS first_bucket FROM staged_lines
             WHERE line->>'$.transaction_id' IS NOT NULL GROUP BY 1),
b AS (SELECT bucket, row_number() OVER (ORDER BY bucket) AS load_no FROM (SELECT DISTINCT bucket FROM staged_lines)),
a AS (SELECT b.load_no::INT AS load_no, b.bucket, count(ids.tid) AS rows_added
      FROM b LEFT JOIN ids ON ids.first_bucket = b.bucket GROUP BY b.load_no, b.bucket)
SELECT load_no, bucket, rows_added, sum(rows_added) OVER (ORDER BY load_no) AS total_rows FROM a
"""

LAND_STAGED_SCORES_SQL = """
WITH ids AS (SELECT line->>'$.transaction_id' AS tid, min(bucket) AS first_bucket FROM staged_lines
             WHERE line->>'$.transaction_id' IS NOT NULL GROUP BY 1),
b AS (SELECT bucket, row_number() OVER (ORDER BY bucket) AS load_no FROM (SELECT DISTINCT bucket FROM staged_lines)),
w AS (SELECT tid, min(line_id) AS line_id FROM staged_lines s JOIN ids ON s.line->>'$.transaction_id' = ids.tid GROUP BY tid)
SELECT w.tid AS transaction_id, w.line_id, b.load_no::INT AS load_no,
  (s.line->>'$.step')::BIGINT AS step, s.line->>'$.type' AS type, (s.line->>'$.amount')::DOUBLE AS amount,
  s.line->>'$.nameOrig' AS nameOrig, (s.line->>'$.oldbalanceOrg')::DOUBLE AS oldbalanceOrg,
  (s.line->>'$.newbalanceOrig')::DOUBLE AS newbalanceOrig, s.line->>'$.nameDest' AS nameDest,
  (s.line->>'$.oldbalanceDest')::DOUBLE AS oldbalanceDest, (s.line->>'$.newbalanceDest')::DOUBLE AS newbalanceDest,
  s.line->>'$.event_timestamp' AS event_timestamp, s.line->>'$.channel' AS channel, s.line->>'$.txn_key' AS txn_key,
  (s.line->>'$.dest_txn_count_so_far')::BIGINT AS dest_txn_count_so_far, (s.line->>'$.is_transfer_type')::BIGINT AS is_transfer_type,
  (s.line->>'$.amount_to_balance_ratio')::DOUBLE AS amount_to_balance_ratio,
  (s.line->>'$.fraud_probability')::DOUBLE AS fraud_probability, (s.line->>'$.is_flagged')::BIGINT AS is_flagged
FROM w JOIN staged_lines s ON s.line_id = w.line_id JOIN ids ON ids.tid = w.tid JOIN b ON b.bucket = ids.first_bucket
"""


def flagged_transactions(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The top ``n`` flagged rows of the landed speed table by score (a top-k report)."""
    rows = stg.speed_rows(read_table(spark, folder, STAGED))
    return (
        rows.where(F.col("is_flagged") == 1)
        .orderBy(F.col("fraud_probability").desc(), F.col("transaction_id").asc())
        .limit(n)
        .select("transaction_id", "dest_txn_count_so_far", "fraud_probability", "is_flagged")
    )


FLAGGED_TRANSACTIONS_SQL = _FIRST_LINES_SQL + """
SELECT line->>'$.transaction_id' AS transaction_id, (line->>'$.dest_txn_count_so_far')::BIGINT AS dest_txn_count_so_far,
       (line->>'$.fraud_probability')::DOUBLE AS fraud_probability, (line->>'$.is_flagged')::BIGINT AS is_flagged
FROM f WHERE (line->>'$.is_flagged')::BIGINT = 1
ORDER BY fraud_probability DESC, transaction_id ASC LIMIT 20
"""


def scoring_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Send-to-commit latency per hourly staging folder: p50, p99 and max in milliseconds."""
    lines = read_table(spark, folder, STAGED)
    ts = C.iso_instant(F.get_json_object("line", "$.event_timestamp"))
    lat = lines.select(
        "bucket", ((F.unix_micros("written_at") - F.unix_micros(ts)) / 1000.0).alias("latency_ms")
    ).where(F.col("latency_ms").isNotNull())
    qs = exact_quantiles(lat, "latency_ms", [0.5, 0.99], ["bucket"]).groupBy("bucket").agg(
        F.max(F.when(F.col("prob") == 0.5, F.col("value"))).alias("p50_ms"),
        F.max(F.when(F.col("prob") == 0.99, F.col("value"))).alias("p99_ms"),
    )
    per = lat.groupBy("bucket").agg(F.count(F.lit(1)).alias("lines"), F.max("latency_ms").alias("max_ms"))
    return attach_small(per, qs, ["bucket"]).select("bucket", "lines", "p50_ms", "p99_ms", "max_ms")


SCORING_LATENCY_SQL = """
WITH l AS (SELECT bucket, (epoch_us(written_at) - epoch_us(try_cast(line->>'$.event_timestamp' AS TIMESTAMPTZ))) / 1000.0 AS ms
           FROM staged_lines)
SELECT bucket, count(*) AS lines, quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.99) AS p99_ms, max(ms) AS max_ms
FROM l WHERE ms IS NOT NULL GROUP BY bucket
"""


def speed_drift_by_step(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of the speed layer per step against the history labels."""
    rows = stg.speed_rows(read_table(spark, folder, STAGED))
    labels = history(spark, folder).groupBy("nameOrig", "nameDest", "step", "amount").agg(F.max("isFraud").alias("label"))
    joined = rows.select(
        "nameOrig", "nameDest", F.col("step").cast("int").alias("step"), "amount", "is_flagged"
    ).join(labels, ["nameOrig", "nameDest", "step", "amount"], "inner")
    agg = joined.groupBy("step").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_flagged") == 1).alias("flagged"),
        F.count_if(F.col("label") == 1).alias("frauds"),
        F.count_if((F.col("is_flagged") == 1) & (F.col("label") == 1)).alias("true_pos"),
    )
    return agg.select(
        "step", "rows", "flagged", "frauds", "true_pos",
        C.safe_rate(F.col("true_pos"), F.col("flagged")).alias("precision"),
        C.safe_rate(F.col("true_pos"), F.col("frauds")).alias("recall"),
    )


SPEED_DRIFT_BY_STEP_SQL = _FIRST_LINES_SQL + """,
lab AS (SELECT nameOrig, nameDest, step, amount, max(isFraud) AS label FROM txn_history GROUP BY ALL),
j AS (SELECT (line->>'$.step')::INT AS step, (line->>'$.is_flagged')::BIGINT AS flag, label
      FROM f JOIN lab ON lab.nameOrig = f.line->>'$.nameOrig' AND lab.nameDest = f.line->>'$.nameDest'
       AND lab.step = (f.line->>'$.step')::INT AND lab.amount = (f.line->>'$.amount')::DOUBLE)
SELECT step, count(*) AS rows, count(*) FILTER (WHERE flag = 1) AS flagged, count(*) FILTER (WHERE label = 1) AS frauds,
       count(*) FILTER (WHERE flag = 1 AND label = 1) AS true_pos,
       (count(*) FILTER (WHERE flag = 1 AND label = 1))::DOUBLE / nullif(count(*) FILTER (WHERE flag = 1), 0) AS precision,
       (count(*) FILTER (WHERE flag = 1 AND label = 1))::DOUBLE / nullif(count(*) FILTER (WHERE label = 1), 0) AS recall
FROM j GROUP BY step
"""


def score_drift_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Distribution of speed-layer scores per hourly folder in 10 equal bins over [0, 1]."""
    rows = stg.speed_rows(read_table(spark, folder, STAGED)).where(F.col("fraud_probability").isNotNull())
    b = F.least(F.greatest(F.floor(F.col("fraud_probability") * bins).cast("int") + 1, F.lit(1)), F.lit(bins))
    counts = rows.groupBy("bucket", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    totals = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("_total"))
    grid = totals.select("bucket", "_total", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = attach_small(grid, counts, ["bucket", "bin"], how="left")
    return out.select(
        "bucket", "bin", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        (F.coalesce("count", F.lit(0)) / F.col("_total")).alias("share"),
    )


SCORE_DRIFT_HISTOGRAM_SQL = _FIRST_LINES_SQL + """,
p AS (SELECT bucket, (line->>'$.fraud_probability')::DOUBLE AS p FROM f WHERE (line->>'$.fraud_probability')::DOUBLE IS NOT NULL),
c AS (SELECT bucket, least(greatest(floor(p * 10)::BIGINT + 1, 1), 10) AS bin, count(*) AS n FROM p GROUP BY ALL),
t AS (SELECT bucket, count(*) AS total FROM p GROUP BY bucket)
SELECT t.bucket, g.bin::INT AS bin, coalesce(c.n, 0) AS count, coalesce(c.n, 0)::DOUBLE / t.total AS share
FROM t CROSS JOIN range(1, 11) g(bin) LEFT JOIN c ON c.bucket = t.bucket AND c.bin = g.bin
"""


def reconcile_landed_speed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Landed live-scorer rows joined to batch stand-in scores on a recomputed key; the reports are saved below ``out``."""
    rows = stg.speed_rows(read_table(spark, folder, STAGED))
    speed = rows.select(
        C.txn_key().alias("txn_key"),
        F.col("fraud_probability").alias("probability"),
        F.col("is_flagged").cast("int").alias("flagged"),
        F.col("dest_txn_count_so_far").alias("dest_count"),
    )
    _, batch = standin_layers(spark, folder)
    return save_reconciliation(speed, batch, out or run_folder(spark, "reconciliation"))


def _reconcile_landed_sql() -> str:
    from ledgerlens.plans.reconciliation import JOINED_SQL

    return JOINED_SQL.replace("WITH r AS", "WITH " + _FIRST_LINES_SQL.strip()[5:] + ",\nr AS", 1) + """,
sp AS (SELECT (line->>'$.nameOrig') || '|' || (line->>'$.nameDest') || '|' || (line->>'$.step')::BIGINT::VARCHAR || '|'
              || (line->>'$.amount')::DOUBLE::DECIMAL(38,2)::VARCHAR AS txn_key,
              (line->>'$.fraud_probability')::DOUBLE AS p, (line->>'$.is_flagged')::INT AS fl,
              (line->>'$.dest_txn_count_so_far')::BIGINT AS cnt FROM f)
SELECT sp.txn_key, b.isFraud AS true_label, sp.p AS speed_probability, sp.fl AS speed_flagged, b.p AS batch_probability,
       CASE WHEN b.p >= 0.5 THEN 1 ELSE 0 END AS batch_flagged, sp.cnt AS speed_dest_count, b.nb AS batch_dest_count
FROM sp JOIN b USING (txn_key)
"""


RECONCILE_LANDED_SPEED_SQL = _reconcile_landed_sql()

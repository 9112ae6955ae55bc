"""Jobs for fraud investigators: money trails, rings of accounts, risk of segments and the fate of alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.operators import validation as val
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.joins import attach_few
from ledgerlens.plans.activity import DELAYED_LABEL_JOIN_SQL, labelled_scores
from ledgerlens.sources.tables import history, read_table

PROFILES = "account_profiles"


def trace_cash_outs(spark: SparkSession, folder: str) -> DataFrame:
    """Each transfer with the first cash-out by which the receiver passes the same amount on.

    Only the first cash-out of an account, amount and hour can follow anything,
    so the search runs over one row an hour and a busy account stays small.
    """
    rows = history(spark, folder).select("seq", "step", "type", "nameOrig", "nameDest", "amount", "isFraud")
    transfers, cash_outs = rows.where("type = 'TRANSFER'"), rows.where("type = 'CASH_OUT'")
    first = F.struct("seq", "step", F.col("nameDest").alias("agent"), "isFraud")
    hours = transfers.select(F.col("nameDest").alias("mule"), "amount", "step").distinct()
    paid = cash_outs.groupBy(F.col("nameOrig").alias("mule"), "amount", "step").agg(F.min_by(first, "seq").alias("first"))
    hourly = hours.join(paid, ["mule", "amount", "step"], "full")
    later = Window.partitionBy("mule", "amount").orderBy("step").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    following = hourly.where("mule IS NOT NULL AND amount IS NOT NULL AND step IS NOT NULL").select(
        "mule", "amount", "step", F.first("first", ignorenulls=True).over(later).alias("out")
    ).where("out IS NOT NULL")
    return transfers.withColumnRenamed("nameDest", "mule").join(following, ["mule", "amount", "step"]).select(
        F.col("seq").alias("transfer_seq"), F.col("out.seq").alias("cash_out_seq"), F.col("nameOrig").alias("victim"),
        "mule", F.col("out.agent").alias("agent"), "amount", (F.col("out.step") - F.col("step")).alias("steps_between"),
        F.col("isFraud").alias("transfer_fraud"), F.col("out.isFraud").alias("cash_out_fraud"),
    )


TRACE_CASH_OUTS_SQL = """
SELECT t.seq AS transfer_seq, c.seq AS cash_out_seq, t.nameOrig AS victim, t.nameDest AS mule, c.nameDest AS agent,
       t.amount, c.step - t.step AS steps_between, t.isFraud AS transfer_fraud, c.isFraud AS cash_out_fraud
FROM txn_history t JOIN txn_history c ON c.nameOrig = t.nameDest AND c.amount = t.amount AND c.step >= t.step
WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT'
QUALIFY row_number() OVER (PARTITION BY t.seq ORDER BY c.step, c.seq) = 1
"""


def fraud_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that fraudulent transactions connect, over any number of steps, with the size of their ring."""
    frauds = history(spark, folder).where("isFraud = 1 AND nameOrig IS NOT NULL AND nameDest IS NOT NULL")
    found = connected_components(frauds.select(F.col("nameOrig").alias("a"), F.col("nameDest").alias("b")))
    accounts = frauds.select(F.explode(F.array("nameOrig", "nameDest")).alias("account")).distinct()
    rings = accounts.join(found, F.col("account") == F.col("node"), "left").select(
        "account", F.coalesce("component", "account").alias("ring")
    )
    sizes = rings.groupBy("ring").agg(F.count("*").alias("ring_accounts"))
    paid = frauds.groupBy(F.col("nameOrig").alias("account")).agg(F.count("*").alias("n"), F.sum("amount").alias("total"))
    totals = paid.join(rings, "account").groupBy("ring").agg(
        F.sum("n").alias("ring_transactions"), F.coalesce(F.sum("total"), F.lit(0.0)).alias("ring_amount")
    )
    return rings.join(sizes, "ring").join(totals, "ring").select(
        "account", "ring", "ring_accounts", "ring_transactions", "ring_amount"
    )


FRAUD_RINGS_SQL = """
WITH RECURSIVE f AS (SELECT nameOrig AS a, nameDest AS b, amount FROM txn_history
                     WHERE isFraud = 1 AND nameOrig IS NOT NULL AND nameDest IS NOT NULL),
e AS (SELECT a, b FROM f UNION SELECT b, a FROM f),
r(account, reached) AS (SELECT a, a FROM e UNION SELECT r.account, e.b FROM r JOIN e ON r.reached = e.a),
m AS (SELECT account, min(reached) AS ring, count(*) AS ring_accounts FROM r GROUP BY account),
t AS (SELECT ring, count(*) AS ring_transactions, coalesce(sum(amount), 0) AS ring_amount
      FROM f JOIN m ON f.a = m.account GROUP BY ring)
SELECT account, ring, ring_accounts, ring_transactions, ring_amount FROM m JOIN t USING (ring)
"""


def segments_at(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Segment of every ``account`` of ``rows`` as known at its ``step``; one row per account and step.

    Accounts and steps are made distinct before they are ordered, so a busy
    account has one row an hour at most.
    """
    asked = rows.where("account IS NOT NULL").select("account", "step", F.lit(True).alias("asked"), F.lit(None).alias("known"))
    known = profiles.select(
        "account", F.col("since_step").alias("step"), F.lit(False).alias("asked"), F.struct("profile_id", "segment").alias("known")
    )
    hourly = asked.distinct().unionByName(known).groupBy("account", "step").agg(
        F.max("asked").alias("asked"), F.max("known").alias("known")
    )
    so_far = Window.partitionBy("account").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = hourly.withColumn("latest", F.last("known", ignorenulls=True).over(so_far))
    return latest.where("asked").select("account", "step", F.col("latest.segment").alias("segment"))


def account_risk_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier fraud rate of the paying and the receiving account's segment, for each row after the step cut.

    Segments are those known at the row's own step, and rates come from the
    rows up to the cut only.
    """
    rows = feat.scorable(history(spark, folder)).select("seq", "step", "nameOrig", "nameDest", "isFraud")
    pairs = rows.select("step", F.explode(F.array("nameOrig", "nameDest")).alias("account"))
    segments = segments_at(pairs, read_table(spark, folder, PROFILES))
    for name, segment in (("nameOrig", "orig_segment"), ("nameDest", "dest_segment")):
        found = segments.select(F.col("account").alias(name), "step", F.col("segment").alias(segment))
        rows = rows.join(found, [name, "step"], "left")
    train, test, _ = val.split_rows(rows.checkpoint(eager=True))
    for segment in ("orig_segment", "dest_segment"):
        rates = train.where(F.col(segment).isNotNull()).groupBy(segment).agg(F.avg("isFraud").alias(f"{segment}_risk"))
        test = attach_few(test, rates, [segment], how="left")
    return test.select("seq", "orig_segment", "orig_segment_risk", "dest_segment", "dest_segment_risk")


ACCOUNT_RISK_ENCODING_SQL = """
WITH h AS (SELECT * FROM txn_history WHERE type IN ('TRANSFER', 'CASH_OUT')),
c AS (SELECT quantile_cont(step, 0.8) AS cut FROM h),
o AS (SELECT seq, p.segment FROM h JOIN account_profiles p ON p.account = h.nameOrig AND p.since_step <= h.step
      QUALIFY row_number() OVER (PARTITION BY seq ORDER BY since_step DESC, profile_id DESC) = 1),
d AS (SELECT seq, p.segment FROM h JOIN account_profiles p ON p.account = h.nameDest AND p.since_step <= h.step
      QUALIFY row_number() OVER (PARTITION BY seq ORDER BY since_step DESC, profile_id DESC) = 1),
s AS (SELECT h.seq, step, isFraud, o.segment AS os, d.segment AS ds FROM h LEFT JOIN o USING (seq) LEFT JOIN d USING (seq)),
ro AS (SELECT os, avg(isFraud) AS risk FROM s, c WHERE step <= cut GROUP BY os),
rd AS (SELECT ds, avg(isFraud) AS risk FROM s, c WHERE step <= cut GROUP BY ds)
SELECT seq, s.os AS orig_segment, ro.risk AS orig_segment_risk, s.ds AS dest_segment, rd.risk AS dest_segment_risk
FROM s LEFT JOIN ro ON s.os = ro.os LEFT JOIN rd ON s.ds = rd.ds WHERE step > (SELECT cut FROM c)
"""


def alert_outcome_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: alerts fired, alerts confirmed and cleared, frauds missed, and alerts that still await an outcome."""
    rows = labelled_scores(spark, folder).where("step IS NOT NULL")
    alert = F.coalesce(F.col("is_flagged") == 1, F.lit(False))
    arrived, fraud = F.col("label_step"), F.col("true_label") == 1

    def event(step, **counts):
        names = ("alerts", "confirmed", "cleared", "missed", "closed", "listed")
        return F.struct(step.alias("at"), *[counts.get(n, F.lit(False)).cast("int").alias(n) for n in names])

    # A result counts as the end of an alert once the alert has fired, and such an hour is listed anyway.
    events = rows.select(F.explode(F.array(
        event(F.col("step"), alerts=alert, listed=alert),
        event(arrived, confirmed=alert & fraud, cleared=alert & (F.col("true_label") == 0), missed=~alert & fraud, listed=F.lit(True)),
        event(F.when(arrived.isNotNull(), F.greatest(arrived, "step")), closed=alert),
    )).alias("e")).select("e.*").where("at IS NOT NULL")
    counted = ("alerts", "confirmed", "cleared", "missed")
    hourly = events.groupBy(F.col("at").alias("step")).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*counted, "closed", "listed")]
    )
    # One row an hour is left here, so one ordered pass over them stays small.
    so_far = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = hourly.withColumn("open_alerts", F.sum(F.col("alerts") - F.col("closed")).over(so_far))
    return running.where("listed > 0").select("step", *counted, "open_alerts")


ALERT_OUTCOME_TIMELINE_SQL = f"""
WITH j AS (SELECT *, coalesce(is_flagged = 1, false) AS alert FROM ({DELAYED_LABEL_JOIN_SQL}) WHERE step IS NOT NULL),
s AS (SELECT step FROM j WHERE alert UNION SELECT label_step FROM j WHERE label_step IS NOT NULL)
SELECT s.step, count(*) FILTER (WHERE alert AND j.step = s.step) AS alerts,
       count(*) FILTER (WHERE alert AND label_step = s.step AND true_label = 1) AS confirmed,
       count(*) FILTER (WHERE alert AND label_step = s.step AND true_label = 0) AS cleared,
       count(*) FILTER (WHERE NOT alert AND label_step = s.step AND true_label = 1) AS missed,
       count(*) FILTER (WHERE alert AND j.step <= s.step AND (label_step IS NULL OR label_step > s.step)) AS open_alerts
FROM s, j GROUP BY s.step
"""

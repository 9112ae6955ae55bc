"""Exploratory profiles of the labelled transaction log.

Every profile is one pass of partial aggregates (map-side combine) over the
log, plus at most a few small derived tables.  Exact quantiles go through
``exact_quantiles``; histograms use bin arithmetic, not a sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import columns as C
from ledgerlens.operators.joins import attach_few, attach_small
from ledgerlens.operators.quantiles import approx_quantiles, describe, exact_quantiles, unpivot_measures
from ledgerlens.schema import LEGIT_TAIL_PERCENTILES, MONEY_COLUMNS


def profile_columns(df: DataFrame) -> DataFrame:
    """Position, name, SQL type, null count and row count of every column."""
    spark = df.sparkSession
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    )
    meta = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string",
    )
    long = counts.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(i + 1).alias("p"), F.col(f"_n{i}").alias("n")) for i in range(len(df.columns))])).alias("_c"),
    ).select(F.col("_c.p").alias("position"), F.col("_c.n").alias("null_count"), F.col("_rows").alias("row_count"))
    rows = meta.join(long, "position").select("position", "column_name", "data_type", "null_count", "row_count")
    return rows.orderBy("position")


def class_balance(df: DataFrame, label: str = "isFraud") -> DataFrame:
    """Rows per label value and their percentage of all rows."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return attach_small(counts, total, []).select(
        label, "rows", (F.lit(100.0) * F.col("rows") / F.col("_total")).alias("pct")
    )


def fraud_rate_by_type(df: DataFrame, by: str = "type", label: str = "isFraud") -> DataFrame:
    """Fraud count, total and fraud rate per exact type value, highest rate first."""
    return (
        df.groupBy(by)
        .agg(F.sum(label).cast("bigint").alias("frauds"), F.count(F.lit(1)).alias("total"))
        .withColumn("fraud_rate", C.safe_rate(F.col("frauds"), F.col("total")))
        .orderBy(F.col("fraud_rate").desc(), F.col(by).asc_nulls_last())
    )


def measures_long(df: DataFrame, label: str = "isFraud") -> DataFrame:
    """Money columns and both balance errors in long form (label, measure, value)."""
    measures = {c: F.col(c) for c in MONEY_COLUMNS}
    measures["orig_balance_error"] = C.orig_balance_error()
    measures["dest_balance_error"] = C.dest_balance_error()
    return unpivot_measures(df, [label], measures)


def describe_by_label(df: DataFrame, label: str = "isFraud", approximate: bool = False) -> DataFrame:
    """Describe each money column and balance error per label value."""
    return describe(measures_long(df, label), "value", [label, "measure"], approximate=approximate)


def box_stats(df: DataFrame, value: str = "amount", label: str = "isFraud") -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier count of ``value`` per label."""
    rows = df.where(F.col(value).isNotNull()).select(label, F.col(value).cast("double").alias("v"))
    qs = exact_quantiles(rows, "v", [0.25, 0.5, 0.75], [label]).groupBy(label).agg(
        F.max(F.when(F.col("prob") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("prob") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("prob") == 0.75, F.col("value"))).alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    with_q = attach_few(rows, qs, [label])
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = with_q.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < lo) | (F.col("v") > hi)).alias("outliers"),
    )
    return attach_small(whiskers, qs, [label]).select(
        label, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )


def binned_counts(
    df: DataFrame,
    value: str,
    lo_col: str,
    hi_col: str,
    bins: int,
    group_by: Sequence[str],
) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal bins over [lo, hi] per group.

    Values outside the range are dropped, ``hi`` falls in the last bin, and a
    group whose range is a single point puts everything in bin 1.  Empty bins
    are included.  ``lo_col``/``hi_col`` are columns of ``df`` (constant per group).
    """
    group_by = list(group_by)
    lo, hi = F.col(lo_col), F.col(hi_col)
    width = (hi - lo) / bins
    inside = df.where(F.col(value).isNotNull() & (F.col(value) >= lo) & (F.col(value) <= hi))
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.floor((F.col(value) - lo) / width).cast("int") + 1, F.lit(bins)))
    counts = inside.groupBy(*group_by, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    ranges = df.select(*group_by, lo_col, hi_col).dropDuplicates(group_by)
    grid = ranges.select(
        *group_by, lo_col, hi_col,
        F.explode(F.when(F.col(hi_col) == F.col(lo_col), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"),
    )
    out = attach_small(grid, counts, group_by + ["bin"], how="left")
    single = F.col(hi_col) == F.col(lo_col)
    return out.select(
        *group_by,
        "bin",
        F.when(single, lo).otherwise(lo + (F.col("bin") - 1) * width).alias("bin_lo"),
        F.when(single, hi).otherwise(lo + F.col("bin") * width).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


DENSITY_SERIES = (
    ("dest_balance_error", -1e6, 1e7),
    ("orig_balance_error", -1e6, 1e6),
)


def density_histogram(df: DataFrame, label: str = "isFraud", bins: int = 100) -> DataFrame:
    """100-bin densities of both balance errors per label over fixed ranges."""
    long = df.select(
        label,
        F.explode(
            F.array(
                F.struct(F.lit("dest_balance_error").alias("series"), C.dest_balance_error().alias("v"),
                         F.lit(-1e6).alias("lo"), F.lit(1e7).alias("hi")),
                F.struct(F.lit("orig_balance_error").alias("series"), C.orig_balance_error().alias("v"),
                         F.lit(-1e6).alias("lo"), F.lit(1e6).alias("hi")),
            )
        ).alias("_s"),
    ).select(label, "_s.series", "_s.v", "_s.lo", "_s.hi")
    # Every label present in the data gets its 100 bins, even with no in-range value.
    keys = df.select(label).distinct().select(
        label, F.explode(F.array(*[F.struct(F.lit(s).alias("series"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi")) for s, lo, hi in DENSITY_SERIES])).alias("_k")
    ).select(label, "_k.series", "_k.lo", "_k.hi", F.lit(None).cast("double").alias("v"))
    counts = binned_counts(long.unionByName(keys), "v", "lo", "hi", bins, ["series", label])
    width = F.lit(None).cast("double")
    for s_name, lo, hi in DENSITY_SERIES:
        width = F.when(F.col("series") == s_name, F.lit((hi - lo) / bins)).otherwise(width)
    totals = counts.groupBy("series", label).agg(F.sum("count").alias("_in"))
    with_tot = attach_small(counts, totals, ["series", label])
    return with_tot.select(
        "series", label, "bin", "bin_lo", "bin_hi", "count",
        F.when(F.col("_in") > 0, F.col("count") / (F.col("_in") * width)).alias("density"),
    )


def tail_summary(df: DataFrame, cutoff: float = 1e6, label: str = "isFraud") -> DataFrame:
    """Among fraud rows: errors above the cutoff, all fraud rows, median error."""
    fraud = df.where(F.col(label) == 1).select(C.dest_balance_error().alias("e"))
    counts = fraud.agg(F.count_if(F.col("e") > cutoff).alias("above"), F.count(F.lit(1)).alias("total"))
    med = exact_quantiles(fraud, "e", [0.5]).select(F.col("value").alias("median"))
    return attach_small(counts, med.agg(F.max("median").alias("median")), [])


def legit_quantiles(df: DataFrame, pcts: Sequence[float] = LEGIT_TAIL_PERCENTILES, approximate: bool = False,
                    label: str = "isFraud") -> DataFrame:
    """Tail percentiles of destination balance error among legitimate rows."""
    legit = df.where(F.col(label) == 0).select(C.dest_balance_error().alias("e"))
    probs = [p / 100.0 for p in pcts]
    fn = approx_quantiles if approximate else exact_quantiles
    qs = fn(legit, "e", probs)
    mapping = F.create_map(*[x for p, q in zip(pcts, probs) for x in (F.lit(q), F.lit(float(p)))])
    return qs.select(mapping[F.col("prob")].alias("pct"), "value")


def flag_lift(flagged: DataFrame, flag: str = "dest_error_flag", label: str = "isFraud") -> DataFrame:
    """Flag rate per label and the ratio of the fraud rate to the legitimate rate."""
    per = flagged.groupBy(label).agg(
        F.sum(flag).cast("bigint").alias("flagged_count"), F.count(F.lit(1)).alias("total_count")
    ).withColumn("flag_rate", C.safe_rate(F.col("flagged_count"), F.col("total_count")))
    rates = per.agg(
        F.max(F.when(F.col(label) == 1, F.col("flag_rate"))).alias("_fr"),
        F.max(F.when(F.col(label) == 0, F.col("flag_rate"))).alias("_lr"),
    ).select(F.try_divide(F.col("_fr"), F.col("_lr")).alias("lift"))
    return attach_small(per, rates, [])


def filter_coverage(df: DataFrame, label: str = "isFraud") -> DataFrame:
    """Share of fraud, legitimate and all rows that the scorable-type filter keeps.

    One pass of conditional counts; the three scopes are read off that one row.
    """
    kept = F.coalesce(C.is_scorable(), F.lit(False))
    fraud, legit = F.col(label) == 1, F.col(label) == 0
    counts = df.agg(
        F.count_if(fraud).alias("fr"), F.count_if(fraud & kept).alias("fk"),
        F.count_if(legit).alias("lr"), F.count_if(legit & kept).alias("lk"),
        F.count(F.lit(1)).alias("ar"), F.count_if(kept).alias("ak"),
    )
    scopes = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("fraud").alias("scope"), F.col("fr").alias("rows"), F.col("fk").alias("kept")),
                F.struct(F.lit("legit").alias("scope"), F.col("lr").alias("rows"), F.col("lk").alias("kept")),
                F.struct(F.lit("all").alias("scope"), F.col("ar").alias("rows"), F.col("ak").alias("kept")),
            )
        ).alias("s")
    ).select("s.scope", "s.rows", "s.kept")
    share = C.safe_rate(F.col("kept"), F.col("rows"))
    return scopes.select("scope", "rows", "kept", share.alias("kept_share"), (F.lit(1.0) - share).alias("removed_share"))


def account_activity(df: DataFrame) -> DataFrame:
    """Per side (origin, destination): describe of transactions per account, and
    the number of single-use, five-plus and ten-plus accounts."""
    per_account = df.select(
        F.explode(
            F.array(
                F.struct(F.lit("origin").alias("side"), F.col("nameOrig").alias("acct")),
                F.struct(F.lit("destination").alias("side"), F.col("nameDest").alias("acct")),
            )
        ).alias("_a")
    ).select("_a.side", "_a.acct").where(F.col("acct").isNotNull()).groupBy("side", "acct").agg(
        F.count(F.lit(1)).alias("n")
    )
    stats = describe(per_account, "n", ["side"])
    extra = per_account.groupBy("side").agg(
        F.count_if(F.col("n") == 1).alias("single"),
        F.count_if(F.col("n") >= 5).alias("five_plus"),
        F.count_if(F.col("n") >= 10).alias("ten_plus"),
    )
    return attach_small(stats, extra, ["side"]).select(
        "side",
        F.col("count").alias("accounts"),
        "mean",
        "std",
        F.col("min").cast("bigint").alias("min"),
        "q25",
        "q50",
        "q75",
        F.col("max").cast("bigint").alias("max"),
        "single",
        "five_plus",
        "ten_plus",
    )


def fraud_by_step(df: DataFrame, label: str = "isFraud") -> DataFrame:
    """Fraud count, volume and fraud rate per step (callers pass scorable rows)."""
    return df.groupBy("step").agg(
        F.sum(label).cast("bigint").alias("frauds"), F.count(F.lit(1)).alias("volume")
    ).withColumn("fraud_rate", C.safe_rate(F.col("frauds"), F.col("volume")))


def step_series_summary(df: DataFrame, label: str = "isFraud") -> DataFrame:
    """Describe of the per-step fraud rate and volume."""
    series = fraud_by_step(df, label)
    long = unpivot_measures(series, [], {"fraud_rate": F.col("fraud_rate"), "volume": F.col("volume")})
    return describe(long, "value", ["measure"])


def unchanged_dest_balance(df: DataFrame, label: str = "isFraud") -> DataFrame:
    """Fraud rows whose destination balance did not change, out of all fraud."""
    fraud = df.where(F.col(label) == 1)
    return fraud.agg(
        F.count_if(F.col("newbalanceDest") == F.col("oldbalanceDest")).alias("unchanged"),
        F.count(F.lit(1)).alias("frauds"),
    ).withColumn("share", C.safe_rate(F.col("unchanged"), F.col("frauds")))


def balance_artifacts(df: DataFrame, tol: float = 0.01, label: str = "isFraud") -> DataFrame:
    """Zero-balance legitimate rows and fraud rows whose origin balance reconciles."""
    legit = F.col(label) == 0
    fraud = F.col(label) == 1
    agg = df.agg(
        F.count_if(legit & (F.col("oldbalanceOrg") == 0) & (F.col("newbalanceOrig") == 0)).alias("zero_legit"),
        F.count_if(legit).alias("legit"),
        F.count_if(fraud & (F.abs(C.orig_balance_error()) < tol)).alias("reconciled_fraud"),
        F.count_if(fraud).alias("frauds"),
    )
    return agg.select(
        "zero_legit",
        "legit",
        C.safe_rate(F.col("zero_legit"), F.col("legit")).alias("zero_legit_share"),
        "reconciled_fraud",
        "frauds",
        C.safe_rate(F.col("reconciled_fraud"), F.col("frauds")).alias("reconciled_fraud_share"),
    )


__all__ = [
    "account_activity",
    "balance_artifacts",
    "binned_counts",
    "box_stats",
    "class_balance",
    "density_histogram",
    "describe_by_label",
    "filter_coverage",
    "flag_lift",
    "fraud_by_step",
    "fraud_rate_by_type",
    "legit_quantiles",
    "profile_columns",
    "step_series_summary",
    "tail_summary",
    "unchanged_dest_balance",
]

"""A destination holding most rows is spread over partitions, and its counts stay exact."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators.ranking import prior_count


def test_hot_destination_is_split_and_exact(spark):
    n = 20000
    # Made-up rows: 90% go to one destination, the rest to 500 others.
    df = spark.range(n).select(
        F.col("id").alias("seq"),
        (F.col("id") % 700).cast("int").alias("step"),
        F.when(F.col("id") % 10 == 0, F.concat(F.lit("D"), (F.col("id") % 500).cast("string"))).otherwise(F.lit("HOT")).alias("nameDest"),
    )
    counted = prior_count(df, "nameDest", ["step", "seq"], partitions=8)
    per_part = counted.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in per_part) < 0.3 * n
    hot = counted.where("nameDest = 'HOT'").agg(
        F.min("prior_count"), F.max("prior_count"), F.countDistinct("prior_count"), F.count(F.lit(1))
    ).first()
    assert (hot[0], hot[1], hot[2]) == (0, hot[3] - 1, hot[3])
    first_by_order = counted.where("nameDest = 'HOT'").orderBy("step", "seq").first()
    assert first_by_order["prior_count"] == 0

"""Null-key joins: same rows as the plain join, without one task holding every null key."""

from pyspark.sql import functions as F

from cartflow import jobs
from cartflow.operators import joins


def _data(spark):
    left = spark.range(60000).select(
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise((F.col("id") % 5000).cast("string"))
        .alias("order_id"), F.col("id").alias("v"))
    right = spark.range(2500).select(F.col("id").cast("string").alias("order_id"),
                                     (F.col("id") * 2).alias("w"))
    return left, right


def test_left_join_matches_plain_join(spark):
    left, right = _data(spark)
    got = sorted((tuple(r) for r in joins.left_join(left, right, "order_id").collect()), key=repr)
    want = sorted((tuple(r) for r in left.join(right, "order_id", "left").collect()), key=repr)
    assert got == want


def test_left_anti_matches_plain_join(spark):
    left, right = _data(spark)
    got = sorted((tuple(r) for r in joins.left_anti(left, right, "order_id").collect()), key=repr)
    want = sorted((tuple(r) for r in left.join(right, "order_id", "left_anti").collect()), key=repr)
    assert got == want


def test_null_keys_are_spread(spark):
    left, right = _data(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would be merged again
    try:
        nulls = joins.left_join(left, right, "order_id").where(F.col("order_id").isNull())
        sizes = [r["count"] for r in nulls.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(sizes) > 1 and sum(sizes) == 20000 and max(sizes) < 1.5 * 20000 / len(sizes)


def test_lookup_join_matches_plain_join(spark):
    left, right = _data(spark)
    left = left.withColumn("order_id", F.col("order_id").cast("long"))
    right = right.withColumn("order_id", F.col("order_id").cast("long"))
    got = sorted((tuple(r) for r in joins.lookup_join(left, right, "order_id", salt=4).collect()), key=repr)
    want = sorted((tuple(r) for r in left.join(right, "order_id", "left").collect()), key=repr)
    assert got == want
    assert joins.lookup_join(left, right, "order_id").schema == left.join(right, "order_id", "left").select(*left.columns, "w").schema


def test_joined_reports_read_only_the_columns_they_use(spark, sf0001):
    plan = jobs.basket_size_distribution(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    reads = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]
    assert reads and set(reads) == {"struct<order_id:string>"}

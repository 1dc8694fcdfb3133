"""Categories that customers buy one after another."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions.times import parse_time, utc_day
from cartflow.operators import history


def category_days(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Each customer's categories by order day, once."""
    headers = history.dedupe_raw_orders(raw_orders).where("user_id IS NOT NULL AND order_date IS NOT NULL").select(
        "order_id", "user_id", utc_day(parse_time("order_date", "order_date")).alias("day"))
    lines = raw_items.where("order_id IS NOT NULL AND category IS NOT NULL").select("order_id", "category").distinct()
    return lines.join(headers, "order_id").select("user_id", "category", "day").distinct()


def category_buying_sequences(purchases: DataFrame, folder: str, share: float = 0.02, at_least: int = 5) -> DataFrame:
    """Category sequences, each on a later day, that at least ``share`` of all customers follow.

    Longer sequences grow from frequent ones by one category at a time.  Of
    each customer and sequence only the earliest day on which it is complete is
    kept, as any later purchase that continues it also continues that one.
    Every length is stored before the next is built.
    """
    spark = purchases.sparkSession
    purchases.write.parquet(f"{folder}/purchases")
    bought = spark.read.parquet(f"{folder}/purchases")
    customers = bought.select("user_id").distinct().count()
    enough = max(at_least, math.ceil(round(share * customers, 6)))
    # Per customer and category its days in order, so that the next purchase after a day is found in one row.
    days = bought.groupBy("user_id", F.col("category").alias("next")).agg(F.array_sort(F.collect_list("day")).alias("days"))
    ends = bought.groupBy("user_id", "category").agg(F.min("day").alias("day")).select(
        "user_id", F.array("category").alias("categories"), "day")
    found, length = [], 1
    while True:
        counts = ends.groupBy("categories").agg(F.count("*").alias("customers")).where(F.col("customers") >= enough)
        counts.write.parquet(f"{folder}/counts-{length}")
        counts = spark.read.parquet(f"{folder}/counts-{length}")
        if counts.isEmpty():
            break
        found.append(counts)
        later = F.get(F.filter("days", lambda d: d > F.col("day")), F.lit(0))
        (ends.join(counts.select("categories"), "categories").join(days, "user_id")
         .select("user_id", F.concat("categories", F.array("next")).alias("categories"), later.alias("day"))
         .where("day IS NOT NULL").write.parquet(f"{folder}/ends-{length}"))
        ends = spark.read.parquet(f"{folder}/ends-{length}")
        length += 1
    result = spark.read.schema("categories array<string>, customers bigint").parquet(
        *[f"{folder}/counts-{i + 1}" for i in range(length)])
    return result.where("size(categories) > 1").withColumn("share", F.col("customers") / F.lit(float(customers or 1)))

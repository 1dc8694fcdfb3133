"""When customers come back: rolling active customers and the wait for the next order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions.times import parse_time, utc_day

# Hashes a day's summary may keep: 8,192 give a standard error of 1.1%.
SUMMARY_BITS = 13


def customer_days(raw_orders: DataFrame) -> DataFrame:
    """Each customer's order days, once."""
    return (raw_orders.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
            .select("user_id", utc_day(parse_time("order_date", "order_date")).alias("order_day")).distinct())


def daily_summaries(raw_orders: DataFrame) -> DataFrame:
    """One set sketch of the customers per order day; sketches of several days can be united."""
    days = raw_orders.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "user_id", utc_day(parse_time("order_date", "order_date")).alias("order_day"))
    return days.groupBy("order_day").agg(F.theta_sketch_agg("user_id", SUMMARY_BITS).alias("customers"))


def rolling_active_customers(summaries: DataFrame) -> DataFrame:
    """Customers of the last 7 and 30 days, and those of the 30 who also ordered in the 30 days before.

    Works from the daily summaries alone.  Unions of 2, 4, 8 and 16 days are
    built from each other, so a range of any length takes few steps.  All
    windows run over one row per calendar day.
    """
    span = summaries.agg(F.min("order_day").alias("a"), F.max("order_day").alias("b")).where("a IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("a", "b")).alias("order_day"))
    by_day = Window.orderBy("order_day")
    days = calendar.join(summaries, "order_day", "left").withColumn("active", F.col("customers").isNotNull())

    def united(a: str, b: str, later: int):
        """Sketch a of this day with sketch b of ``later`` days ago; either may be missing."""
        other = F.lag(b, later).over(by_day)
        return F.when(F.col(a).isNull(), other).when(other.isNull(), F.col(a)).otherwise(
            F.theta_union(F.col(a), other, F.lit(SUMMARY_BITS)))

    days = days.select("order_day", "active", "customers", united("customers", "customers", 1).alias("d2"))
    days = days.select("order_day", "active", united("d2", "d2", 2).alias("d4"))
    days = days.select("order_day", "active", united("d4", "d4", 3).alias("d7"), united("d4", "d4", 4).alias("d8"))
    days = days.select("order_day", "active", F.theta_sketch_estimate("d7").alias("customers_7d"), united("d8", "d8", 8).alias("d16"))
    days = days.select("order_day", "active", "customers_7d", united("d16", "d16", 14).alias("d30"))
    before = F.lag("d30", 30).over(by_day)
    both = F.when(F.col("d30").isNotNull() & before.isNotNull(), F.theta_sketch_estimate(F.theta_intersection("d30", before)))
    return days.select("order_day", "active", "customers_7d", F.theta_sketch_estimate("d30").alias("customers_30d"),
                       F.coalesce(both, F.lit(0)).cast("bigint").alias("returning_30d")).where("active").drop("active")


def time_to_next_order(raw_orders: DataFrame) -> DataFrame:
    """Per number of days, how many waits lasted so long, ended then, and the share that goes on.

    A customer's last wait is still open: it counts among those at risk up to
    the latest order day, but not as ended.  The windows run over a customer's
    order days and over one row per number of days.
    """
    days = customer_days(raw_orders)
    latest = days.agg(F.max("order_day").alias("latest"))
    following = F.lead("order_day").over(Window.partitionBy("user_id").orderBy("order_day"))
    waits = days.withColumn("next", following).crossJoin(F.broadcast(latest)).groupBy(
        F.datediff(F.coalesce("next", "latest"), "order_day").alias("days")).agg(
        F.count("*").alias("waits"), F.count("next").alias("returned"))
    longest_first = Window.orderBy(F.desc("days"))
    at_risk = waits.withColumn("at_risk", F.sum("waits").over(longest_first)).where("returned > 0")
    shortest_first = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return at_risk.select("days", "at_risk", "returned",
                          F.product(1 - F.col("returned") / F.col("at_risk")).over(shortest_first).alias("still_waiting"))

"""Customer behaviour: activity, retention, lifetime spend, RFM and segments.

Per-customer windows run over rows already reduced to one per customer and
day (or month), so even a customer with a large share of all orders holds at
most one row per calendar day in a task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions.money import cents, money_sum
from cartflow.functions.times import parse_time, utc_day

# Recency is measured to the end of the order window.
RFM_AS_OF = dt.date(2026, 1, 1)


def _dated(raw_orders: DataFrame) -> DataFrame:
    """Rows with a user id and an order date, with their UTC order day."""
    return (raw_orders.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
            .withColumn("order_day", utc_day(parse_time(F.col("order_date"), "order_date"))))


def daily_active_customers(raw_orders: DataFrame) -> DataFrame:
    """Distinct customers per order day and how many ordered for the first time."""
    user_days = _dated(raw_orders).select("user_id", "order_day").distinct()
    first = F.min("order_day").over(Window.partitionBy("user_id"))
    return (user_days.withColumn("_first", first).groupBy("order_day")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("order_day") == F.col("_first")).alias("new_customers")))


def customer_cohort_retention(raw_orders: DataFrame) -> DataFrame:
    """Active customers per first-order month and months since then."""
    months = (_dated(raw_orders)
              .select("user_id", F.trunc("order_day", "month").alias("month")).distinct())
    with_cohort = months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    offset = F.months_between("month", "cohort_month").cast("int")
    active = (with_cohort.groupBy("cohort_month", offset.alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = (with_cohort.where(F.col("month") == F.col("cohort_month"))
             .groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size")))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "active_customers", "cohort_size")


def customer_lifetime_spend(raw_orders: DataFrame) -> DataFrame:
    """Each customer's spend per order day and the running total to date."""
    per_day = (_dated(raw_orders).groupBy("user_id", "order_day")
               .agg(F.count_distinct("order_id").alias("day_orders"),
                    F.sum(cents("total_amount_usd")).alias("_cents")))
    w = (Window.partitionBy("user_id").orderBy("order_day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_day.select(
        "user_id", "order_day", "day_orders",
        (F.col("_cents") / F.lit(100.0)).alias("day_spend_usd"),
        (F.sum("_cents").over(w) / F.lit(100.0)).alias("cumulative_spend_usd"))


def customer_rfm(raw_orders: DataFrame, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per user id."""
    day = utc_day(parse_time(F.col("order_date"), "order_date"))
    return (raw_orders.where(F.col("user_id").isNotNull())
            .withColumn("order_day", day).groupBy("user_id")
            .agg(F.min("order_day").alias("first_order_day"),
                 F.max("order_day").alias("last_order_day"),
                 F.count_distinct("order_id").alias("orders"),
                 money_sum("total_amount_usd").alias("spend_usd"))
            .select("user_id", "first_order_day", "last_order_day",
                    F.datediff(F.lit(as_of), F.col("last_order_day")).alias("recency_days"),
                    "orders", "spend_usd"))


# Segment names by (recency score, frequency-and-spend score), each 1 (low) to 3 (high).
SEGMENT_NAMES = {
    (3, 3): "champions", (3, 2): "loyal", (3, 1): "new_or_promising",
    (2, 3): "loyal", (2, 2): "needs_attention", (2, 1): "about_to_sleep",
    (1, 3): "at_risk", (1, 2): "hibernating", (1, 1): "lost",
}


def customer_segments(raw_orders: DataFrame) -> DataFrame:
    """Behaviour segments from RFM scores for targeting.

    Recency, order count and spend are each scored 1-3 by tertiles of all
    customers (``percentile_approx``, one distributed aggregate whose single
    result row is broadcast).  The recency score and the mean of the
    frequency and spend scores name the segment.
    """
    rfm = customer_rfm(raw_orders).where(F.col("last_order_day").isNotNull())
    cuts = rfm.agg(
        F.percentile_approx("recency_days", [1 / 3, 2 / 3], 10000).alias("r"),
        F.percentile_approx("orders", [1 / 3, 2 / 3], 10000).alias("f"),
        F.percentile_approx("spend_usd", [1 / 3, 2 / 3], 10000).alias("m"))
    scored = rfm.crossJoin(F.broadcast(cuts))

    def score(col, cut, low_is_good=False):
        up = (F.when(F.col(col) > F.col(cut)[1], 3)
              .when(F.col(col) > F.col(cut)[0], 2).otherwise(1))
        return (4 - up) if low_is_good else up

    scored = scored.select(
        "user_id", "recency_days", "orders", "spend_usd",
        score("recency_days", "r", low_is_good=True).alias("r_score"),
        score("orders", "f").alias("f_score"),
        score("spend_usd", "m").alias("m_score"))
    fm = F.round((F.col("f_score") + F.col("m_score")) / 2).cast("int")
    names = F.create_map(*[x for (r, v), name in SEGMENT_NAMES.items()
                           for x in (F.lit(f"{r}{v}"), F.lit(name))])
    return scored.select(
        "user_id", "recency_days", "orders", "spend_usd", "r_score", "f_score", "m_score",
        names[F.concat(F.col("r_score").cast("string"), fm.cast("string"))].alias("segment"))


def hourly_order_volume(raw_orders: DataFrame) -> DataFrame:
    """Header rows, distinct orders and revenue per UTC hour of ingestion."""
    hour = F.date_trunc("hour", parse_time(F.col("ingested_at"), "ingested_at"))
    return (raw_orders.groupBy(hour.alias("ingest_hour"))
            .agg(F.count(F.lit(1)).alias("header_rows"),
                 F.count_distinct("order_id").alias("orders"),
                 money_sum("total_amount_usd").alias("revenue_usd")))


def repeat_purchase_rate(raw_orders: DataFrame) -> DataFrame:
    """Per month of order date: active customers, how many had ordered in an
    earlier month, and that share.

    Customer months are reduced to distinct (user, month) rows before the
    per-user window, so a customer contributes at most one row per month.
    """
    months = (_dated(raw_orders)
              .select("user_id", F.trunc("order_day", "month").alias("order_month")).distinct())
    first = F.min("order_month").over(Window.partitionBy("user_id"))
    return (months.withColumn("_first", first).groupBy("order_month")
            .agg(F.count(F.lit(1)).alias("active_customers"),
                 F.count_if(F.col("order_month") > F.col("_first")).alias("returning_customers"))
            .withColumn("repeat_share", F.col("returning_customers") / F.col("active_customers")))

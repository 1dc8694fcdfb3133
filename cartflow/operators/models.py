"""The model layer: staging views, dimensions, the order fact and KPI tables.

Nothing here filters or deduplicates: a header landed twice gives two fact
rows, each carrying the rollup of every item row of its order id, and counts
twice in revenue but once in distinct-order counts.  Money sums are exact
cents (``cartflow.functions.money``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions.money import money_avg, money_sum
from cartflow.operators import joins
from cartflow.functions.times import parse_time, utc_day
from cartflow.sources.schemas import ORDER_COLUMNS, ORDER_ITEM_COLUMNS

TIME_COLUMNS = ("order_date", "ingested_at", "processed_at")
FACT_COLUMNS = ["order_id", "user_id", "user_name", "user_city", "order_date",
                "total_amount_usd", "total_amount_inr", "currency_rate_usd_inr",
                "total_items", "total_quantity", "calculated_total_usd",
                "ingested_at", "processed_at"]


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Raw orders with their three time texts typed; a bad time fails the job."""
    return raw_orders.select(*[
        parse_time(F.col(c), c).alias(c) if c in TIME_COLUMNS else F.col(c)
        for c in ORDER_COLUMNS])


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Raw order items, the seven columns unchanged."""
    return raw_order_items.select(*ORDER_ITEM_COLUMNS)


def order_item_rollup(items: DataFrame) -> DataFrame:
    """Per order id: item lines, units and the recomputed USD total."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("total_items"),
        F.sum("quantity").alias("total_quantity"),
        money_sum("total_price_usd").alias("calculated_total_usd"),
    )


def fact_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every staged header with its item rollup; the email is dropped.

    The rollup is aggregated before the join, which also fixes the fact's
    grain at one row per header row.  Headers without items keep nulls.
    """
    return joins.left_join(orders, order_item_rollup(items), "order_id").select(*FACT_COLUMNS)


def dim_customers(orders: DataFrame) -> DataFrame:
    """Each distinct (user_id, user_name, user_email, user_city)."""
    return orders.select("user_id", "user_name", "user_email", "user_city").distinct()


def dim_products(items: DataFrame) -> DataFrame:
    """Each distinct (product_id, product_title, category) that was ordered."""
    return items.select("product_id", "product_title", "category").distinct()


def kpi_daily_revenue(fact: DataFrame) -> DataFrame:
    """Orders, USD and INR revenue and mean order value per UTC day of order_date."""
    return (fact.groupBy(utc_day("order_date").alias("order_day"))
            .agg(F.count_distinct("order_id").alias("total_orders"),
                 money_sum("total_amount_usd").alias("total_revenue_usd"),
                 money_sum("total_amount_inr").alias("total_revenue_inr"),
                 money_avg("total_amount_usd").alias("avg_order_value_usd"))
            .orderBy(F.col("order_day").desc_nulls_last()))


def kpi_top_products(items: DataFrame) -> DataFrame:
    """Units, revenue and orders per (product_id, title, category); no limit."""
    return (items.groupBy("product_id", "product_title", "category")
            .agg(F.sum("quantity").alias("total_quantity_sold"),
                 money_sum("total_price_usd").alias("total_revenue_usd"),
                 F.count_distinct("order_id").alias("times_ordered"))
            .orderBy(F.col("total_revenue_usd").desc_nulls_last()))


def kpi_category_revenue(items: DataFrame) -> DataFrame:
    """Revenue, units and orders per category, highest revenue first."""
    return (items.groupBy("category")
            .agg(money_sum("total_price_usd").alias("total_revenue_usd"),
                 F.sum("quantity").alias("total_units_sold"),
                 F.count_distinct("order_id").alias("total_orders"))
            .orderBy(F.col("total_revenue_usd").desc_nulls_last()))

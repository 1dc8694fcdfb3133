"""Revenue analyses and the data behind the dashboard tiles.

Windows without a partition run in a single task, so they are only applied
to tables with one row per day or per category, never to order rows.
Totals that every row needs are one-row aggregates joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions.money import cents, money_avg, money_sum, sql_round2
from cartflow.functions.times import utc_day


def top_customers(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k biggest spenders by (user_name, user_city) with distinct orders."""
    return (fact.groupBy("user_name", "user_city")
            .agg(F.count_distinct("order_id").alias("total_orders"),
                 money_sum("total_amount_usd").alias("total_spend_usd"))
            .orderBy(F.col("total_spend_usd").desc_nulls_last(),
                     F.col("user_name").asc_nulls_first(),
                     F.col("user_city").asc_nulls_first())
            .limit(k))


def _with_total(df: DataFrame, value: str, total: str) -> DataFrame:
    """Attach the grand total of ``value`` (a one-row aggregate, broadcast)."""
    grand = df.agg((F.sum(cents(value)) / F.lit(100.0)).alias(total))
    return df.crossJoin(F.broadcast(grand))


def _share(part: str, whole: str):
    return F.when(F.col(whole) != 0,
                  sql_round2(F.try_divide(F.col(part) * 100, F.col(whole))))


def category_revenue_share(kpi_category: DataFrame) -> DataFrame:
    """Each category's revenue and its rounded percentage of all revenue."""
    per = kpi_category.groupBy("category").agg(
        money_sum("total_revenue_usd").alias("category_revenue"))
    return (_with_total(per, "category_revenue", "_total")
            .select("category", "category_revenue",
                    _share("category_revenue", "_total").alias("pct_of_total_revenue"))
            .orderBy(F.col("category_revenue").desc_nulls_last()))


def daily_revenue_growth(kpi_daily: DataFrame) -> DataFrame:
    """Change against the previous row (the previous day with orders), oldest first."""
    w = Window.orderBy(F.col("order_day").asc_nulls_first())
    prev = F.lag("total_revenue_usd").over(w)
    return (kpi_daily.select("order_day", "total_revenue_usd", prev.alias("prev_day_revenue"))
            .withColumn("pct_change", F.when(
                F.col("prev_day_revenue") != 0,
                sql_round2((F.col("total_revenue_usd") - F.col("prev_day_revenue"))
                           / F.col("prev_day_revenue") * 100)))
            .orderBy(F.col("order_day").asc_nulls_first()))


def city_order_value(fact: DataFrame) -> DataFrame:
    """Distinct orders and rounded mean order value per city, highest first."""
    return (fact.groupBy("user_city")
            .agg(F.count_distinct("order_id").alias("total_orders"),
                 sql_round2(money_avg("total_amount_usd")).alias("avg_order_value_usd"))
            .orderBy(F.col("avg_order_value_usd").desc_nulls_last()))


def popular_products(items: DataFrame, k: int = 10) -> DataFrame:
    """The k (title, category) groups in the most distinct orders."""
    return (items.groupBy("product_title", "category")
            .agg(F.count_distinct("order_id").alias("num_orders_containing_product"),
                 F.sum("quantity").alias("total_units_sold"))
            .orderBy(F.col("num_orders_containing_product").desc_nulls_last(),
                     F.col("product_title").asc_nulls_first(),
                     F.col("category").asc_nulls_first())
            .limit(k))


def cumulative_revenue(kpi_daily: DataFrame) -> DataFrame:
    """Running total of daily revenue, oldest first (the null day first)."""
    order = F.col("order_day").asc_nulls_first()
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum(cents("total_revenue_usd")).over(w) / F.lit(100.0)
    return (kpi_daily.select("order_day", "total_revenue_usd",
                             running.alias("cumulative_revenue_usd"))
            .orderBy(order))


def dashboard_scorecards(fact: DataFrame) -> DataFrame:
    """Total revenue, distinct orders and mean order value over all fact rows."""
    return fact.agg(money_sum("total_amount_usd").alias("total_revenue_usd"),
                    F.count_distinct("order_id").alias("total_orders"),
                    money_avg("total_amount_usd").alias("avg_order_value_usd"))


def dashboard_revenue_by_category(kpi_category: DataFrame) -> DataFrame:
    return (kpi_category.select("category", "total_revenue_usd")
            .orderBy(F.col("total_revenue_usd").desc_nulls_last(),
                     F.col("category").asc_nulls_first()))


def dashboard_top_products(kpi_top: DataFrame, k: int = 10) -> DataFrame:
    return (kpi_top.orderBy(F.col("total_revenue_usd").desc_nulls_last(),
                            F.col("product_id").asc_nulls_first(),
                            F.col("product_title").asc_nulls_first(),
                            F.col("category").asc_nulls_first())
            .limit(k).select("product_id", "product_title", "total_revenue_usd"))


def dashboard_daily_trend(kpi_daily: DataFrame) -> DataFrame:
    return (kpi_daily.select("order_day", "total_revenue_usd")
            .orderBy(F.col("order_day").asc_nulls_first()))


def weekly_revenue(fact: DataFrame) -> DataFrame:
    """Distinct orders and revenue per week starting on Monday."""
    week = F.to_date(F.date_trunc("week", F.col("order_date")))
    return (fact.groupBy(week.alias("week_start"))
            .agg(F.count_distinct("order_id").alias("orders"),
                 money_sum("total_amount_usd").alias("revenue_usd")))


def moving_average_revenue(kpi_daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean over calendar days, days without orders counted as zero.

    The calendar spine is generated between the first and last day with a
    range over day numbers, so it costs one row per calendar day.
    """
    known = kpi_daily.where(F.col("order_day").isNotNull())
    span = known.agg(F.min("order_day").alias("lo"), F.max("order_day").alias("hi"))
    spine = span.select(F.explode(F.sequence("lo", "hi")).alias("order_day"))
    filled = (spine.join(known.select("order_day", "total_revenue_usd"), "order_day", "left")
              .select("order_day", F.coalesce("total_revenue_usd", F.lit(0.0)).alias("revenue_usd")))
    day_no = F.unix_date("order_day")
    w = Window.orderBy(day_no).rangeBetween(-(days - 1), 0)
    return (filled.select("order_day", "revenue_usd",
                          (F.sum(cents("revenue_usd")).over(w) / F.lit(100.0)
                           / F.count(F.lit(1)).over(w)).alias("avg_7d_usd"))
            .orderBy("order_day"))


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """Fact rows per number of item lines, with their share of all rows."""
    per = (fact.groupBy(F.coalesce("total_items", F.lit(0)).alias("basket_lines"))
           .agg(F.count(F.lit(1)).alias("orders")))
    # One row per basket size, so the window over all of them is small.
    return per.withColumn("share", F.col("orders") / F.sum("orders").over(Window.partitionBy()))


def city_category_share(items_with_city: DataFrame) -> DataFrame:
    """Each category's share of its city's item revenue.

    The city total is a window over the already aggregated (city, category)
    rows, partitioned by city, so a task holds one city's categories.
    """
    per = items_with_city.groupBy("user_city", "category").agg(
        F.sum(cents("total_price_usd")).alias("_cents"))
    city_total = F.sum("_cents").over(Window.partitionBy("user_city"))
    return per.select(
        "user_city", "category",
        (F.col("_cents") / F.lit(100.0)).alias("revenue_usd"),
        F.when(city_total != 0,
               sql_round2(F.try_divide(F.col("_cents") / F.lit(100.0) * 100,
                                       city_total / F.lit(100.0)))).alias("pct_of_city"))


def monthly_category_revenue(items_with_header: DataFrame) -> DataFrame:
    month = F.trunc(utc_day("order_date"), "month")
    return (items_with_header.groupBy(month.alias("order_month"), "category")
            .agg(money_sum("total_price_usd").alias("revenue_usd"),
                 F.sum("quantity").alias("units"),
                 F.count_distinct("order_id").alias("orders")))


def revenue_rollup_cube(items_with_city: DataFrame) -> DataFrame:
    """Revenue by city and category with all subtotals and the grand total."""
    # Summed per city and category first, so that only this small table is expanded for the subtotals.
    cells = items_with_city.groupBy("user_city", "category").agg(
        F.sum(cents("total_price_usd")).alias("_cents"), F.sum("quantity").alias("quantity"))
    return (cells.cube("user_city", "category")
            .agg(F.grouping("user_city").alias("_gc"), F.grouping("category").alias("_gk"),
                 (F.sum("_cents") / F.lit(100.0)).alias("revenue_usd"),
                 F.sum("quantity").alias("units"))
            .select("user_city", "category",
                    (F.col("_gc") == 1).alias("city_is_total"),
                    (F.col("_gk") == 1).alias("category_is_total"),
                    "revenue_usd", "units"))


def top_products_per_category(items: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-revenue product ids in each category (ties: smaller id)."""
    per = items.groupBy("category", "product_id").agg(
        money_sum("total_price_usd").alias("revenue_usd"),
        F.sum("quantity").alias("units"))
    w = Window.partitionBy("category").orderBy(F.col("revenue_usd").desc_nulls_last(),
                                               F.col("product_id").asc_nulls_first())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("category", "rank", "product_id", "revenue_usd", "units"))

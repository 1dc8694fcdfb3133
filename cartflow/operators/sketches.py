"""Approximate answers for dashboards over very large order tables.

Each is a single partial-aggregated pass; sketches (HyperLogLog++, the
Greenwald-Khanna quantile summary) keep per-group state small and fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions.times import parse_time, utc_day


def approx_distinct_customers_daily(raw_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct user ids per UTC order day (HyperLogLog++)."""
    day = utc_day(parse_time(F.col("order_date"), "order_date"))
    return (raw_orders.groupBy(day.alias("order_day"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("approx_customers")))


def approx_order_value_quantiles(raw_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of order value per city, with the exact count."""
    q = F.percentile_approx("total_amount_usd", [0.5, 0.9, 0.99], accuracy)
    return (raw_orders.groupBy("user_city")
            .agg(F.count("total_amount_usd").alias("n"), q.alias("_q"))
            .select("user_city", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def heavy_hitter_products(raw_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all units sold.

    Units per product are summed exactly: the number of product ids is
    bounded by the catalogue, so the grouped table is small and the partial
    aggregation does most of the work before the shuffle.  The grand total
    is a one-row aggregate joined by broadcast.
    """
    units = raw_items.groupBy("product_id").agg(F.sum("quantity").alias("est_units"))
    total = units.agg(F.sum("est_units").alias("_u"))
    return (units.crossJoin(F.broadcast(total))
            .where(F.col("est_units") >= F.col("_u") * share)
            .select("product_id", "est_units"))

"""Tests of the stored marts: required values, unique keys and the link from items to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.sources.warehouse import Warehouse

KEYS = [("fact_orders", "order_id"), ("dim_customers", "user_id"), ("dim_products", "product_id"),
        ("kpi_daily_revenue", "order_day")]


def check_models(wh: Warehouse, stg_orders: DataFrame, stg_items: DataFrame) -> DataFrame:
    """One row per test with its number of failures; 0 means that it passes.

    What failed is stored as ``failures/<model>.<column>.<test>``: the rows
    with a null, the repeated values with their number of rows, or the item
    rows without an order.
    """
    found = {}
    for model, column in KEYS:
        rows, value = wh.table(model), F.col(column)
        found[model, column, "not_null"] = rows.where(value.isNull())
        found[model, column, "unique"] = rows.where(value.isNotNull()).groupBy(column).agg(
            F.count("*").alias("found_rows")).where("found_rows > 1")
    known = F.col("order_id").isNotNull()
    found["stg_order_items", "order_id", "relationships"] = stg_items.where(known).join(
        stg_orders.where(known).select("order_id"), "order_id", "left_anti")
    results = None
    for (model, column, test), failing in found.items():
        name = f"failures/{model}.{column}.{test}"
        wh.replace(failing, name)
        row = wh.table(name, failing.schema).agg(F.count("*").alias("failures")).select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(test).alias("test"), "failures")
        results = row if results is None else results.union(row)
    return results

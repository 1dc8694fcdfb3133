"""Erasing customers' personal data from the stored orders and the tables built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.operators import joins, models
from cartflow.sources.schemas import ORDER_COLUMNS
from cartflow.sources.warehouse import Warehouse


def without_customers(orders: DataFrame, user_ids: DataFrame) -> DataFrame:
    """``orders`` where those of the given users look like orders of unknown users.

    No row is lost and no other column changes, so revenue stays as it is.
    """
    asked = user_ids.select("user_id").distinct().withColumn("_asked", F.lit(True))
    new = {"user_id": F.lit(None).cast("bigint"), "user_name": F.lit(""), "user_email": F.lit(""), "user_city": F.lit("")}
    return joins.lookup_join(orders, asked, "user_id").select(
        *[F.when(F.col("_asked"), new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in orders.columns])


def erase_customers(wh: Warehouse, user_ids: DataFrame, raw_items: DataFrame, orders: str = "orders") -> list[str]:
    """Erase the users' data from a table stored with ``Warehouse.replace`` and rebuild what is derived from it.

    Versions from before the erasure are deleted as far as ``wh`` wrote them.
    Returns the folders that other runs left and that still hold the data.
    """
    wh.replace(without_customers(wh.table(orders), user_ids).select(*ORDER_COLUMNS), orders)
    staged = models.stg_orders(wh.table(orders))
    wh.replace(models.dim_customers(staged), "dim_customers")
    wh.replace(models.fact_orders(staged, models.stg_order_items(raw_items)), "fact_orders")
    return [old for name in (orders, "dim_customers", "fact_orders") for old in wh.forget_earlier(name)]

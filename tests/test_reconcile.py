"""Reconciliation, live best sellers and erasure on a few hand-worked rows."""

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from cartflow.operators import reconcile
from cartflow.plans import erasure
from cartflow.sources.schemas import CART_POLLS, RAW_ORDER_ITEMS, RAW_ORDERS
from cartflow.sources.warehouse import Warehouse

STAMP = "2024-01-09T00:00:00.000000"


def _orders(spark, rows):
    """Headers from (order_id, user_id, total) rows."""
    return spark.createDataFrame([(o, u, f"name{u}", f"{u}@example.net", "Rome", "2024-01-01", usd, usd, 1.0, STAMP, STAMP)
                                  for o, u, usd in rows], RAW_ORDERS)


def test_each_kind_of_difference_is_named(spark):
    events = _orders(spark, [("same", 1, 1.0), ("same", 1, 1.0), ("lost", 1, 2.0), ("twice", 1, 3.0), ("other", 1, 4.0)])
    landed = _orders(spark, [("same", 1, 1.0), ("same", 1, 1.0), ("twice", 1, 3.0), ("twice", 1, 3.0), ("other", 1, 4.5),
                             ("new", 1, None), (None, 1, 6.0), (None, 2, 7.0)])
    got = {r.order_id: tuple(r)[1:] for r in reconcile.reconcile_orders(events, landed).collect()}
    assert got == {"lost": (1, 0, "missing", 2.0, None), "twice": (1, 2, "count", 3.0, 6.0), "other": (1, 1, "different", 4.0, 4.5),
                   "new": (0, 1, "unexpected", None, None), None: (0, 2, "unexpected", None, 13.0)}


def test_carts_that_left_without_an_order_are_abandoned(spark):
    def at(day):
        return datetime(2024, 1, day, 23, tzinfo=timezone.utc)
    carts = spark.createDataFrame(
        [(7, 5, None, [], at(1)), (7, 4, None, [], at(2)), (7, 9, None, [], at(2)), (7, None, None, [], at(2)), (8, 4, None, [], at(2)),
         (9, None, None, [], at(1)), (10, 1, None, [], at(1)), (10, 1, None, [], at(3))], CART_POLLS)
    orders = _orders(spark, [("ORD-7-1", 1, 1.0), ("ORD-08-1", 1, 1.0), ("ORD-9-1x", 1, 1.0), (None, 1, 1.0)])
    got = {(r.left_day.day, r.user_id): tuple(r)[2:] for r in reconcile.cart_abandonment(carts, orders).collect()}
    assert got == {(2, 4): (2, 1), (1, None): (1, 1)}


def test_erased_customers_leave_no_copy_and_all_revenue(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = [("a", 1, 1.5), ("a", 1, 1.5), ("b", 2, 2.5), (None, None, 3.5), ("c", 1, None)]
    wh.replace(_orders(spark, rows), "orders")
    asked = spark.createDataFrame([(1,), (1,), (99,)], "user_id bigint")
    for _ in range(2):  # erasing again changes nothing
        assert erasure.erase_customers(wh, asked, spark.createDataFrame([], RAW_ORDER_ITEMS)) == []
        got = sorted((r.order_id or "", r.user_id or 0, r.user_name, r.total_amount_usd or 0) for r in wh.table("orders").collect())
        assert got == [("", 0, "nameNone", 3.5), ("a", 0, "", 1.5), ("a", 0, "", 1.5), ("b", 2, "name2", 2.5), ("c", 0, "", 0)]
    stored = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "wh" / "orders"))
    assert stored.where(F.col("user_id") == 1).count() == 0
    assert wh.table("dim_customers").where("user_name = 'name1'").count() == 0
    other = Warehouse(spark, wh.root)
    other.replace(other.table("orders"), "orders")
    assert len(other.forget_earlier("orders")) == 1  # not its own, so it is only named

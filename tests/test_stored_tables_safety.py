"""Stored tables keep every row: batch beside stream, repeated bodies, empty first loads, failed writes."""

import json

import pytest
from pyspark.sql import functions as F

from cartflow.functions import events, times
from cartflow.plans import warehouse_jobs as wj
from cartflow.sources import messages
from cartflow.sources.schemas import RAW_ORDERS
from cartflow.sources.warehouse import Warehouse


def _body(order: str, day: str = "2024-01-01", name: str = "a") -> str:
    """A made-up order event."""
    item = {"product_id": 1, "product_title": "t", "category": "c", "quantity": 1, "unit_price_usd": 1.0,
            "total_price_usd": 1.0}
    return json.dumps({"order_id": order, "user_id": 1, "user_name": name, "user_email": "e", "user_city": "c",
                       "order_date": f"{day}T00:00:00Z", "items": [item], "total_amount_usd": 1.0,
                       "total_amount_inr": 83.5, "currency_rate_usd_inr": 83.5,
                       "ingested_at": "2024-01-01T00:00:00.000000"})


def _queue(tmp_path, name: str, *bodies: bytes):
    folder = tmp_path / "queue"
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(b"\n".join(bodies) + b"\n")
    return str(folder)


def _orders(spark, *days):
    rows = [(f"O{i}", 1, "n", "e", "c", f"2024-01-{d:02d}T00:00:00Z", 10.0, 830.0, 83.0, "2024-01-01T00:00:00",
             "2024-01-01T00:00:00") for i, d in enumerate(days)]
    return spark.createDataFrame(rows, RAW_ORDERS)


def test_empty_first_loads_and_three_runs(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wj.store_order_snapshot(_orders(spark), wh)
    wj.merge_order_snapshot(_orders(spark, 1, 2), wh)
    assert wj.read_order_snapshot(wh).count() == 2
    wj.store_daily_revenue(_orders(spark), wh)
    for run in (2, 3, 4):
        wj.update_daily_revenue(_orders(spark, 1, 2), wh, run=run)
    assert [(r.total_orders, r.total_revenue_usd) for r in wj.read_daily_revenue(wh).collect()] == [(1, 30.0)] * 2


def test_failed_replace_keeps_the_old_table(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.replace(spark.range(3), "t")
    with pytest.raises(Exception, match="made to fail"):
        wh.replace(spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("bigint").alias("id")), "t")
    assert wh.table("t").count() == 3
    for n in range(4):
        wh.replace(spark.range(n), "t")
    assert Warehouse(spark, wh.root).table("t").count() == 3


def test_only_full_iso_times_parse(spark):
    texts = {"2024-01-02T03:04:05Z": True, "2024-01-02T03:04:05.123456": True, "2024-01-02T03:04:05.1+05:30": True,
             "10:15:30": False, "2024-01-02T03:04:05 Europe/Paris": False, "2024-13-02T03:04:05Z": False, "": False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in df.select("t", times.try_parse_time("t").isNotNull().alias("ok")).collect()} == texts


@pytest.mark.parametrize("after", ["]{}", "] , {}", ",{}", " x"])
def test_text_after_the_event_is_malformed(spark, after):
    df = spark.createDataFrame([(_body("O") + after,)], "b string").select(F.col("b").cast("binary").alias("data"))
    assert events.with_reason(df).first().reason == "malformed"

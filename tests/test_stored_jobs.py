"""Jobs that store tables: reruns replace, merges are idempotent, restarts add nothing."""

import pyarrow.parquet as pq
from cartflow.plans import warehouse_jobs as wj
from cartflow.sources.tables import read_table
from cartflow.sources.warehouse import Warehouse


def test_refresh_marts_rerun_replaces_tables(spark, sf0001, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "marts"))
    raw_o = read_table(spark, sf0001, "raw_orders")
    raw_i = read_table(spark, sf0001, "raw_order_items")
    first = {r.mart: r.row_count for r in wj.refresh_marts(raw_o, raw_i, wh).collect()}
    second = {r.mart: r.row_count for r in wj.refresh_marts(raw_o, raw_i, wh).collect()}
    assert first == second
    assert first["fact_orders"] == raw_o.count()
    assert spark.table("stg_orders").count() == raw_o.count()


def test_incremental_refresh_rerun_changes_nothing(spark, odd, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "daily"))
    raw = read_table(spark, odd, "raw_orders")
    early, late = wj.split_by_processed(raw)
    wj.store_daily_revenue(early, wh)
    first = sorted((tuple(r) for r in wj.read_daily_revenue(wh).collect()), key=repr)
    wj.store_daily_revenue(early, wh)
    assert sorted((tuple(r) for r in wj.read_daily_revenue(wh).collect()), key=repr) == first
    wj.update_daily_revenue(late, wh, run=2)
    once = sorted((tuple(r) for r in wj.read_daily_revenue(wh).collect()), key=repr)
    wj.update_daily_revenue(late, wh, run=2)
    assert sorted((tuple(r) for r in wj.read_daily_revenue(wh).collect()), key=repr) == once
    from cartflow.operators import models
    whole = sorted((tuple(r) for r in models.kpi_daily_revenue(
        models.stg_orders(raw).select("order_id", "order_date", "total_amount_usd",
                                      "total_amount_inr")).collect()), key=repr)
    assert once == whole

"""Physical plans: no Python evaluation in queries, pruned scans, top-k as one operator."""

import pytest

from cartflow import jobs

ANALYSIS_JOBS = ["top_customers", "popular_products", "dashboard_top_products", "kpi_category_revenue",
                 "category_revenue_share", "daily_revenue_growth", "city_order_value",
                 "reject_malformed_messages", "build_order_events", "customer_city_history",
                 "dedupe_raw_orders", "raw_orders_quality_report", "cart_snapshot_changes",
                 "monthly_category_revenue", "revenue_rollup_cube", "product_pair_counts",
                 "product_recommendations", "daily_revenue_forecast", "lookup_misses_per_poll", "cart_abandonment",
                 "reconcile_carts_with_orders", "revenue_gap_by_cause", "restated_inr_revenue"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYSIS_JOBS)
def test_no_python_evaluation(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                 "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("name", ["top_customers", "popular_products", "dashboard_top_products"])
def test_top_k_is_one_operator(spark, sf0001, name):
    assert "TakeOrderedAndProject" in _plan(getattr(jobs, name)(spark, sf0001))


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = jobs.top_customers(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:string,user_name:string,user_city:string,total_amount_usd:double>" in plan \
        or "struct<order_id:string,user_name:string,user_city:string,total_amount_usd:double>" in plan
    assert "processed_at" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_fact_join_removed_when_no_rollup_column_is_read(spark, sf0001):
    plan = _plan(jobs.dashboard_scorecards(spark, sf0001))
    assert "raw_order_items" not in plan


@pytest.mark.parametrize("name, scans", [("basket_size_distribution", {"raw_orders": 1, "raw_order_items": 1}),
                                         ("refund_adjusted_revenue", {"raw_orders": 2})])
def test_tables_are_read_once(spark, sf0001, name, scans):
    """The second scan of the orders is for those without an id, which no version replaces."""
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for table, n in scans.items():
        assert sum("FileScan" in line and f"{table}.parquet" in line for line in plan.split("\n")) == n

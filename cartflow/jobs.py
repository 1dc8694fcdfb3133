"""Runnable jobs: one per question the library answers.

Every job takes a session and the folder holding the store's tables
(``<data_dir>/<table>.parquet``) and returns a DataFrame.  Jobs that must
store tables or checkpoints write them into a new folder under the
session's shared work folder (``spark.checkpoint.dir``) and return what
they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow import config
from cartflow.functions.times import parse_time
from cartflow.operators import (activity, adjusted_revenue, analyses, audits, baskets, customers, enrich,
                                forecast, history, ingest, ledger, lifetime, lookups, message_fields, models, network,
                                reconcile, sequences, sketches)
from cartflow.plans import model_tests, repairs
from cartflow.plans import warehouse_jobs as wj
from cartflow.sources import messages as msg_io
from cartflow.sources.tables import read_table, stream_table
from cartflow.sources.warehouse import Warehouse
from cartflow.streaming import jobs as streams
from cartflow.streaming import marts, matching


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    config.prepare(spark)
    return read_table(spark, data_dir, name)


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, config.run_folder(spark, label))


def _fact(spark, data_dir) -> DataFrame:
    return models.fact_orders(models.stg_orders(_t(spark, data_dir, "raw_orders")),
                              models.stg_order_items(_t(spark, data_dir, "raw_order_items")))


def _kpi_daily(spark, data_dir) -> DataFrame:
    return models.kpi_daily_revenue(_fact(spark, data_dir))


def _kpi_category(spark, data_dir) -> DataFrame:
    return models.kpi_category_revenue(models.stg_order_items(_t(spark, data_dir, "raw_order_items")))


def _kpi_top(spark, data_dir) -> DataFrame:
    return models.kpi_top_products(models.stg_order_items(_t(spark, data_dir, "raw_order_items")))


def _lookups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (lookups.load_user_lookup(_t(spark, data_dir, "store_users")),
            lookups.load_product_lookup(_t(spark, data_dir, "store_products")),
            lookups.fx_inr_rate(_t(spark, data_dir, "fx_quotes")))


# --- lookups and enrichment ---------------------------------------------------

def load_product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.load_product_lookup(_t(spark, data_dir, "store_products"))


def load_user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.load_user_lookup(_t(spark, data_dir, "store_users"))


def fx_inr_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.fx_inr_rate(_t(spark, data_dir, "fx_quotes"))


def fx_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.fx_rate_history(_t(spark, data_dir, "fx_quotes"))


def snapshot_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.snapshot_duplicate_ids(_t(spark, data_dir, "store_products"),
                                          _t(spark, data_dir, "store_users"))


def explode_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.explode_cart_lines(_t(spark, data_dir, "cart_polls"))


def price_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.price_cart_lines(_t(spark, data_dir, "cart_polls"),
                                   lookups.load_product_lookup(_t(spark, data_dir, "store_products")))


def nest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.nest_order_items(_t(spark, data_dir, "cart_polls"),
                                   lookups.load_product_lookup(_t(spark, data_dir, "store_products")))


def build_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    users, products, rate = _lookups(spark, data_dir)
    return enrich.build_order_events(_t(spark, data_dir, "cart_polls"), users, products, rate)


def publish_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every event as one JSON line and return the messages as written."""
    wh = _warehouse(spark, "publish")
    msg_io.write_messages(msg_io.order_messages(build_order_events(spark, data_dir)),
                          wh.path("messages"))
    return msg_io.read_messages(spark, wh.path("messages"))


def stream_enrich_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer stream over the cart polls and return what it published."""
    users, products, rate = _lookups(spark, data_dir)
    wh = _warehouse(spark, "enrich-stream")
    streams.stream_enrich_carts(stream_table(spark, data_dir, "cart_polls"), users, products,
                                rate, wh.path("messages"), wh.path("_checkpoint"))
    return streams.read_published(spark, wh.path("messages"))


def cart_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.cart_snapshot_changes(_t(spark, data_dir, "cart_polls"))


def lookup_misses_per_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.lookup_misses_per_poll(_t(spark, data_dir, "cart_polls"),
                                         _t(spark, data_dir, "store_users"),
                                         _t(spark, data_dir, "store_products"))


# --- ingest -----------------------------------------------------------------------

def reject_malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.reject_malformed_messages(_t(spark, data_dir, "order_messages"))


def dedupe_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.dedupe_order_messages(_t(spark, data_dir, "order_messages"))


def message_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.message_quality_summary(_t(spark, data_dir, "order_messages"))


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the order stream into a new orders table and return its rows."""
    wh = _warehouse(spark, "ingest")
    wj.land_messages(ingest.parse_order_messages(_t(spark, data_dir, "order_messages")), wh)
    return streams.landed_orders(wh)


def ingest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the order stream into a new order-items table and return its rows."""
    wh = _warehouse(spark, "ingest")
    wj.land_messages(ingest.parse_order_messages(_t(spark, data_dir, "order_messages")), wh)
    return streams.landed_order_items(wh)


def repair_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the order stream, then repair and land what the quarantine allows; returns the outcome per rejected message."""
    wh = _warehouse(spark, "repairs")
    wj.land_messages(ingest.parse_order_messages(_t(spark, data_dir, "order_messages")), wh)
    return repairs.repair_quarantine(wh)


def message_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_fields.message_schema_report(_t(spark, data_dir, "order_messages"))


def stream_ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming ingest over the order messages; returns the orders table."""
    wh = _warehouse(spark, "ingest-stream")
    streams.stream_ingest_orders(stream_table(spark, data_dir, "order_messages"), wh,
                                 wh.path("_checkpoint"))
    return streams.landed_orders(wh)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "daily-stream")
    streams.stream_daily_revenue(stream_table(spark, data_dir, "order_messages"), wh,
                                 wh.path("_checkpoint"))
    return streams.live_daily_revenue(wh)


def stream_hourly_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "hourly-stream")
    streams.stream_hourly_message_counts(stream_table(spark, data_dir, "order_messages"), wh,
                                         wh.path("_checkpoint"))
    return wh.table("hourly_message_counts")


def carts_to_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: build events, publish them, land them, model and report by day."""
    wh = _warehouse(spark, "end-to-end")
    msg_io.write_messages(msg_io.order_messages(build_order_events(spark, data_dir)),
                          wh.path("messages"))
    queue = msg_io.as_queue_messages(spark.read.text(wh.path("messages")))
    wj.land_messages(ingest.parse_order_messages(queue), wh)
    fact = wj.store_fact_orders(streams.landed_orders(wh), streams.landed_order_items(wh), wh)
    wh.replace(models.kpi_daily_revenue(fact), "kpi_daily_revenue")
    return wh.table("kpi_daily_revenue").orderBy(F.col("order_day").desc_nulls_last())


# --- models -------------------------------------------------------------------------

def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    df = models.stg_orders(_t(spark, data_dir, "raw_orders"))
    df.createOrReplaceTempView("stg_orders")
    return df


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    df = models.stg_order_items(_t(spark, data_dir, "raw_order_items"))
    df.createOrReplaceTempView("stg_order_items")
    return df


def order_item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.order_item_rollup(_t(spark, data_dir, "raw_order_items"))


def _stored(spark, data_dir, mart: str) -> DataFrame:
    wh = _warehouse(spark, mart.replace("_", "-"))
    raw_o, raw_i = _t(spark, data_dir, "raw_orders"), _t(spark, data_dir, "raw_order_items")
    so, si = wj.register_staging_views(raw_o, raw_i)
    if mart == "fact_orders":
        wh.replace(models.fact_orders(so, si), mart)
    elif mart == "kpi_daily_revenue":
        wh.replace(models.fact_orders(so, si), "fact_orders")
        wh.replace(models.kpi_daily_revenue(wh.table("fact_orders")), mart)
    else:
        build = {"dim_customers": lambda: models.dim_customers(so),
                 "dim_products": lambda: models.dim_products(si),
                 "kpi_top_products": lambda: models.kpi_top_products(si),
                 "kpi_category_revenue": lambda: models.kpi_category_revenue(si)}[mart]
        wh.replace(build(), mart)
    return wh.table(mart)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, "fact_orders")


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, "dim_customers")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, "dim_products")


def kpi_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, "kpi_daily_revenue").orderBy(F.col("order_day").desc_nulls_last())


def kpi_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, "kpi_top_products").orderBy(
        F.col("total_revenue_usd").desc_nulls_last())


def kpi_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, "kpi_category_revenue").orderBy(
        F.col("total_revenue_usd").desc_nulls_last())


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    return wj.refresh_marts(_t(spark, data_dir, "raw_orders"),
                            _t(spark, data_dir, "raw_order_items"), _warehouse(spark, "marts"))


# --- analyses and dashboard ---------------------------------------------------------

def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.top_customers(_fact(spark, data_dir))


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.category_revenue_share(_kpi_category(spark, data_dir))


def daily_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.daily_revenue_growth(_kpi_daily(spark, data_dir))


def city_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.city_order_value(_fact(spark, data_dir))


def popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.popular_products(_t(spark, data_dir, "raw_order_items"))


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.cumulative_revenue(_kpi_daily(spark, data_dir))


def dashboard_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.dashboard_scorecards(_fact(spark, data_dir))


def dashboard_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.dashboard_revenue_by_category(_kpi_category(spark, data_dir))


def dashboard_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.dashboard_top_products(_kpi_top(spark, data_dir))


def dashboard_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.dashboard_daily_trend(_kpi_daily(spark, data_dir))


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.weekly_revenue(_fact(spark, data_dir))


def moving_average_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.moving_average_revenue(_kpi_daily(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.basket_size_distribution(_fact(spark, data_dir))


def _items_with_current_header(spark, data_dir, columns):
    current = history.dedupe_raw_orders(_t(spark, data_dir, "raw_orders"))
    return history.items_with_header(_t(spark, data_dir, "raw_order_items"), current, columns)


def city_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.city_category_share(_items_with_current_header(spark, data_dir, ["user_city"]))


def revenue_rollup_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.revenue_rollup_cube(_items_with_current_header(spark, data_dir, ["user_city"]))


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    items = _items_with_current_header(spark, data_dir, ["order_date"])
    return analyses.monthly_category_revenue(
        items.withColumn("order_date", parse_time(F.col("order_date"), "order_date")))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.top_products_per_category(_t(spark, data_dir, "raw_order_items"))


# --- audits and history ---------------------------------------------------------------

def raw_orders_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.raw_orders_quality_report(_t(spark, data_dir, "raw_orders"))


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.order_total_mismatches(_fact(spark, data_dir))


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_order_ids(_t(spark, data_dir, "raw_orders"),
                                      _t(spark, data_dir, "raw_order_items"))


def orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.orphan_order_items(_t(spark, data_dir, "raw_orders"),
                                     _t(spark, data_dir, "raw_order_items"))


def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.orders_without_items(_t(spark, data_dir, "raw_orders"),
                                       _t(spark, data_dir, "raw_order_items"))


def late_processed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_processed_orders(_t(spark, data_dir, "raw_orders"))


def catalogue_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.catalogue_price_drift(
        _t(spark, data_dir, "raw_order_items"),
        lookups.load_product_lookup(_t(spark, data_dir, "store_products")))


def namesake_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.namesake_customer_groups(_t(spark, data_dir, "raw_orders"))


def cart_republish_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.cart_republish_summary(_t(spark, data_dir, "raw_orders"))


def dedupe_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.dedupe_raw_orders(_t(spark, data_dir, "raw_orders"))


def upsert_order_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load before the cutoff, then merge the later rows; returns the snapshot."""
    wh = _warehouse(spark, "snapshot")
    early, late = wj.split_by_processed(_t(spark, data_dir, "raw_orders"))
    wj.store_order_snapshot(early, wh)
    wj.merge_order_snapshot(late, wh)
    return wj.read_order_snapshot(wh)


def incremental_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load before the cutoff, then fold in the later rows; returns the table."""
    wh = _warehouse(spark, "daily-incremental")
    early, late = wj.split_by_processed(_t(spark, data_dir, "raw_orders"))
    wj.store_daily_revenue(early, wh)
    wj.update_daily_revenue(late, wh, run=2)
    return wj.read_daily_revenue(wh)


def customer_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.customer_city_history(_t(spark, data_dir, "raw_orders"), config.run_folder(spark, "city-history"))


# --- customers, sketches, baskets, forecasts ---------------------------------------------

def daily_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.daily_active_customers(_t(spark, data_dir, "raw_orders"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_cohort_retention(_t(spark, data_dir, "raw_orders"))


def customer_lifetime_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_lifetime_spend(_t(spark, data_dir, "raw_orders"))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_rfm(_t(spark, data_dir, "raw_orders"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_segments(_t(spark, data_dir, "raw_orders"))


def hourly_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.hourly_order_volume(_t(spark, data_dir, "raw_orders"))


def approx_distinct_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers_daily(_t(spark, data_dir, "raw_orders"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_order_value_quantiles(_t(spark, data_dir, "raw_orders"))


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitter_products(_t(spark, data_dir, "raw_order_items"))


def product_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_pair_counts(_t(spark, data_dir, "raw_order_items"))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.frequent_itemsets(_t(spark, data_dir, "raw_order_items"))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    config.work_root(spark)
    return baskets.association_rules(frequent_itemsets(spark, data_dir).checkpoint())  # mined once, read three times


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    config.work_root(spark)  # the recommender checkpoints
    current = history.dedupe_raw_orders(_t(spark, data_dir, "raw_orders"))
    return baskets.product_recommendations(_t(spark, data_dir, "raw_order_items"), current)


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.daily_revenue_forecast(_t(spark, data_dir, "raw_orders"))


def inr_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.inr_conversion_audit(_t(spark, data_dir, "raw_orders"))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.repeat_purchase_rate(_t(spark, data_dir, "raw_orders"))


def message_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.message_delivery_lag(_t(spark, data_dir, "order_messages"))


# --- corrected revenue ------------------------------------------------------------

def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the item-level fact: every line with its order's customer, city, date and rate."""
    wh = _warehouse(spark, "fact-order-items")
    wh.replace(adjusted_revenue.fact_order_items(_t(spark, data_dir, "raw_orders"),
                                                 _t(spark, data_dir, "raw_order_items")), "fact_order_items")
    return wh.table("fact_order_items")


def refund_adjusted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue net of cancellations and refunds; messages that don't count go to quarantine."""
    wh = _warehouse(spark, "returns")
    wh.replace(adjusted_revenue.parse_returns(_t(spark, data_dir, "cancellation_messages")), "returns")
    returns = wh.table("returns")
    wh.replace(returns.where("NOT counts").select("message_id", "publish_time", "data"), "quarantine")
    return adjusted_revenue.refund_adjusted_revenue(_t(spark, data_dir, "raw_orders"), returns)


def republish_adjusted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with each cart counted once, beside all that was published."""
    return adjusted_revenue.republish_adjusted_revenue(_t(spark, data_dir, "raw_orders"))


# --- reconciliation and tests -------------------------------------------------------

def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.cart_abandonment(_t(spark, data_dir, "cart_feed"), _t(spark, data_dir, "cart_feed_orders"))


def reconcile_carts_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events built from the polled carts against the headers that landed."""
    expected = enrich.build_order_events(_t(spark, data_dir, "cart_feed"), *_lookups(spark, data_dir))
    return reconcile.reconcile_orders(expected, _t(spark, data_dir, "cart_feed_orders"))


def revenue_gap_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.revenue_gap_by_cause(_t(spark, data_dir, "raw_orders"), _t(spark, data_dir, "raw_order_items"))


def restated_inr_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.restated_inr_revenue(_t(spark, data_dir, "raw_orders"), _t(spark, data_dir, "fx_quotes"))


def model_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the marts, then test their required values, unique keys and links."""
    wh = _warehouse(spark, "model-tests")
    raw_orders, raw_items = _t(spark, data_dir, "raw_orders"), _t(spark, data_dir, "raw_order_items")
    wj.refresh_marts(raw_orders, raw_items, wh)
    return model_tests.check_models(wh, models.stg_orders(raw_orders), models.stg_order_items(raw_items))


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "trending-stream")
    streams.stream_product_units(stream_table(spark, data_dir, "order_messages"), wh, wh.path("_checkpoint"))
    return streams.trending_products(wh)


def stream_refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order messages into the warehouse with its marts; returns the stored fact."""
    wh = _warehouse(spark, "marts-stream")
    marts.stream_refresh_marts(stream_table(spark, data_dir, "order_messages"), wh, wh.path("_checkpoint"))
    return marts.live_fact_orders(wh)


def stream_refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match returns to their orders, both read as streams."""
    wh = _warehouse(spark, "refund-stream")
    matching.stream_refund_matching(stream_table(spark, data_dir, "raw_orders"),
                                    stream_table(spark, data_dir, "cancellation_messages"), wh, wh.path("_checkpoint"))
    return matching.matched_refunds(wh)


def stream_order_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "burst-stream")
    matching.stream_order_bursts(stream_table(spark, data_dir, "order_messages"), wh, wh.path("_checkpoint"))
    return matching.order_bursts(wh)


# --- customers over time, sequences and networks --------------------------------------

def order_revenue_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.order_revenue_ledger(_t(spark, data_dir, "raw_orders"), config.run_folder(spark, "ledger"))


def revenue_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.revenue_level_changes(moving_average_revenue(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one summary per day, then answer from the summaries alone."""
    wh = _warehouse(spark, "active-customers")
    wh.replace(activity.daily_summaries(_t(spark, data_dir, "raw_orders")), "daily_customers")
    return activity.rolling_active_customers(wh.table("daily_customers"))


def time_to_next_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.time_to_next_order(_t(spark, data_dir, "raw_orders"))


def customer_lifetime_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime.customer_lifetime_forecast(_t(spark, data_dir, "raw_orders"), config.run_folder(spark, "lifetime"))


def category_buying_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = sequences.category_days(_t(spark, data_dir, "raw_orders"), _t(spark, data_dir, "raw_order_items"))
    return sequences.category_buying_sequences(purchases, config.run_folder(spark, "sequences"))


def product_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.product_importance(product_pair_counts(spark, data_dir), config.run_folder(spark, "network"))

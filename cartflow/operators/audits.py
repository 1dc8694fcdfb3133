"""Data-quality audits of the landed tables, run before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.functions.money import cents, money_sum, sql_round2
from cartflow.functions.text import is_blank
from cartflow.functions.times import parse_time, try_parse_time, utc_day
from cartflow.operators import joins
from cartflow.operators.models import TIME_COLUMNS


def raw_orders_quality_report(raw_orders: DataFrame) -> DataFrame:
    """One row per column: nulls, blanks, unparseable times, negatives, distinct values.

    Each column is profiled by its own aggregate over a scan of that column
    alone, and the eleven one-row results are unioned.  With one exact
    distinct count per aggregate, no aggregate has to expand every row once
    per distinct count, and each scan reads one column.
    """
    zero = F.lit(0).cast("long")
    rows = []
    for f in raw_orders.schema.fields:
        c = F.col(f.name)
        is_text = isinstance(f.dataType, T.StringType)
        is_number = isinstance(f.dataType, T.NumericType)
        rows.append(raw_orders.select(f.name).agg(
            F.lit(f.name).alias("column_name"),
            F.count_if(c.isNull()).alias("null_rows"),
            (F.count_if(is_blank(c)) if is_text else zero).alias("blank_rows"),
            (F.count_if(c.isNotNull() & try_parse_time(c).isNull())
             if f.name in TIME_COLUMNS else zero).alias("bad_time_rows"),
            (F.count_if(c < 0) if is_number else zero).alias("negative_rows"),
            F.count_distinct(c).alias("distinct_values")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def order_total_mismatches(fact: DataFrame) -> DataFrame:
    """Fact rows whose stated USD total differs from the item total by a cent or more."""
    both = F.col("total_amount_usd").isNotNull() & F.col("calculated_total_usd").isNotNull()
    differ = F.abs(cents("total_amount_usd") - cents("calculated_total_usd")) >= 1
    return fact.where(both & differ).select(
        "order_id", "total_amount_usd", "calculated_total_usd", "total_items",
        sql_round2(F.col("total_amount_usd") - F.col("calculated_total_usd"))
        .alias("difference_usd"))


def duplicate_order_ids(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Order ids with two or more header rows, with header and item row counts."""
    headers = (raw_orders.where(F.col("order_id").isNotNull()).groupBy("order_id")
               .agg(F.count(F.lit(1)).alias("header_rows"),
                    F.count_distinct(F.struct(*raw_orders.columns)).alias("distinct_header_rows"))
               .where(F.col("header_rows") >= 2))
    items = raw_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("item_rows"))
    return (headers.join(items, "order_id", "left")
            .select("order_id", "header_rows", "distinct_header_rows",
                    F.coalesce("item_rows", F.lit(0)).alias("item_rows")))


def orphan_order_items(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Item rows whose order id has no header (null ids form one row)."""
    headers = raw_orders.select("order_id").where(F.col("order_id").isNotNull())
    return (joins.left_anti(raw_items, headers, "order_id").groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("item_rows"),
                 money_sum("total_price_usd").alias("revenue_usd")))


def orders_without_items(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Header order ids that have no item row."""
    items = raw_items.select("order_id").where(F.col("order_id").isNotNull())
    return (raw_orders.where(F.col("order_id").isNotNull())
            .join(items, "order_id", "left_anti").groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("header_rows"),
                 F.max("total_amount_usd").alias("total_amount_usd")))


def late_processed_orders(raw_orders: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Header rows processed more than ``max_delay_seconds`` after ingestion."""
    rows = raw_orders.select(
        "order_id", "user_id",
        utc_day(parse_time(F.col("order_date"), "order_date")).alias("order_day"),
        parse_time(F.col("ingested_at"), "ingested_at").alias("ingested_at"),
        parse_time(F.col("processed_at"), "processed_at").alias("processed_at"))
    delay_us = F.unix_micros("processed_at") - F.unix_micros("ingested_at")
    return (rows.where(delay_us > max_delay_seconds * 1_000_000)
            .select("order_id", "user_id", "order_day", "ingested_at", "processed_at",
                    F.floor(delay_us / 1_000_000).cast("long").alias("delay_seconds")))


def catalogue_price_drift(raw_items: DataFrame, product_lookup: DataFrame) -> DataFrame:
    """Prices charged on lines that differ from the catalogue's price for the id."""
    lookup = product_lookup.select(F.col("id").alias("product_id"),
                                   F.col("price").alias("catalogue_price"))
    # Counted first, so a product on many lines is a few rows in the join.
    prices = raw_items.groupBy("product_id", "unit_price_usd").agg(F.count(F.lit(1)).alias("lines"))
    lines = prices.join(lookup, "product_id")
    differs = (F.col("unit_price_usd").isNull() | F.col("catalogue_price").isNull()
               | (F.col("unit_price_usd") != F.col("catalogue_price")))
    return lines.where(differs).select("product_id", "unit_price_usd", "catalogue_price", "lines")


def namesake_customer_groups(raw_orders: DataFrame) -> DataFrame:
    """(user_name, user_city) groups that merge two or more user ids."""
    ids = F.array_sort(F.collect_set("user_id"))
    return (raw_orders.groupBy("user_name", "user_city")
            .agg(ids.alias("user_id_list"), F.count_distinct("order_id").alias("orders"))
            .where(F.size("user_id_list") >= 2)
            .select("user_name", "user_city", F.size("user_id_list").cast("long").alias("user_ids"),
                    "orders", "user_id_list"))


def cart_republish_summary(raw_orders: DataFrame) -> DataFrame:
    """Per cart id (parsed from ORD-<cart>-<seconds>): header rows, order ids, totals."""
    pattern = r"^ORD-([0-9]+)-([0-9]+)$"
    rows = raw_orders.where(F.col("order_id").rlike(pattern)).select(
        F.regexp_extract("order_id", pattern, 1).try_cast("long").alias("cart_id"),
        "order_id", "total_amount_usd",
        parse_time(F.col("ingested_at"), "ingested_at").alias("ingested_at"))
    return (rows.where(F.col("cart_id").isNotNull()).groupBy("cart_id")
            .agg(F.count(F.lit(1)).alias("header_rows"),
                 F.count_distinct("order_id").alias("order_ids"),
                 F.count_distinct("total_amount_usd").alias("distinct_totals"),
                 F.min("ingested_at").alias("first_ingested"),
                 F.max("ingested_at").alias("last_ingested")))


def inr_conversion_audit(raw_orders: DataFrame) -> DataFrame:
    """Per USD-to-INR rate on landed headers: rows, distinct orders, revenue in both
    currencies, and rows whose INR total is not the USD total times the rate.

    Exposes orders converted with the fallback rate or a stale quote.  The
    INR total derives from the unrounded USD sum, so a row counts as off only
    when it differs from ``usd x rate`` by more than one cent per 100 USD.
    """
    expected = F.col("total_amount_usd") * F.col("currency_rate_usd_inr")
    off = (F.abs(F.col("total_amount_inr") - expected)
           > F.greatest(F.lit(0.01), F.abs(F.col("total_amount_usd")) * F.lit(0.0001)))
    return (raw_orders.groupBy(F.col("currency_rate_usd_inr").alias("rate_usd_inr"))
            .agg(F.count(F.lit(1)).alias("header_rows"),
                 F.count_distinct("order_id").alias("orders"),
                 money_sum("total_amount_usd").alias("revenue_usd"),
                 money_sum("total_amount_inr").alias("revenue_inr"),
                 F.count_if(off).alias("inconsistent_rows")))

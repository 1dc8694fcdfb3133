"""The marts behind the dashboard, kept current while order messages stream in.

Each batch first lands in the raw tables.  The marts then follow from the
batch's own rows and from the earlier rows of the same order ids, which are
few: only an order published twice has any.

* the fact is stored by landing batch; a batch writes its own part, and again
  the parts that hold an order which has now got more items;
* the customer and product dimensions take the combinations they lack;
* each KPI adds the batch to its totals.  The totals are stored per batch, so
  a batch repeated after a stop starts from the ones before it.

A stream that finds no totals of its own builds all marts from everything
that has landed so far.  One stream at a time may keep a warehouse's marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions.money import cents
from cartflow.functions.times import try_parse_time, utc_day
from cartflow.operators import joins, models
from cartflow.sources.warehouse import Warehouse
from cartflow.streaming.jobs import batch_folder, landed_parts, stream_ingest_orders, stream_key

FACT = ("order_id string, user_id bigint, user_name string, user_city string, order_date timestamp, "
        "total_amount_usd double, total_amount_inr double, currency_rate_usd_inr double, total_items bigint, "
        "total_quantity bigint, calculated_total_usd double, ingested_at timestamp, processed_at timestamp, "
        "stream string, batch string")
PART = "concat_ws('/', stream, batch)"

# Per KPI: its keys, the values it adds up, and its columns made from their sums.
KPIS = {
    "kpi_daily_revenue": (["order_day"], ["usd", "inr", "priced"], [
        "orders AS total_orders", "usd / 100D AS total_revenue_usd", "inr / 100D AS total_revenue_inr",
        "try_divide(usd / 100D, priced) AS avg_order_value_usd"]),
    "kpi_top_products": (["product_id", "product_title", "category"], ["units", "usd"], [
        "units AS total_quantity_sold", "usd / 100D AS total_revenue_usd", "orders AS times_ordered"]),
    "kpi_category_revenue": (["category"], ["usd", "units"], [
        "usd / 100D AS total_revenue_usd", "units AS total_units_sold", "orders AS total_orders"]),
}


def staged_orders(landed: DataFrame) -> DataFrame:
    """Landed headers with typed times; a bad time becomes null, so that one message can't stop the stream."""
    return landed.withColumns({c: try_parse_time(c) for c in models.TIME_COLUMNS})


def _day_values(orders: DataFrame) -> DataFrame:
    usd = cents("total_amount_usd")
    return orders.select(utc_day("order_date").alias("order_day"), "order_id", usd.alias("usd"),
                         cents("total_amount_inr").alias("inr"), usd.isNotNull().cast("bigint").alias("priced"))


def _item_values(items: DataFrame) -> DataFrame:
    return items.select("product_id", "product_title", "category", "order_id",
                        F.col("quantity").cast("bigint").alias("units"), cents("total_price_usd").alias("usd"))


def add_to_totals(new: DataFrame, earlier: DataFrame, totals: DataFrame | None, keys: list[str],
                  values: list[str]) -> DataFrame:
    """``totals`` plus the sums of ``new`` and its distinct orders per key.

    An order counts once per key, so not again where ``earlier`` has it.
    Null keys form a group like any other.  Summing per order first gives
    both the sums and the orders from one reading of ``new``.
    """
    rows = new.select(*keys, "order_id", *values, F.lit(1).alias("found")).unionByName(
        earlier.select(*keys, "order_id", F.lit(2).alias("found")), allowMissingColumns=True)
    # found: 1 for an order that only the new rows have, 2 for one that only the earlier rows have, 3 for both
    per_order = rows.groupBy(*keys, "order_id").agg(*[F.sum(c).alias(c) for c in values], F.bit_or("found").alias("found"))
    parts = per_order.where("found != 2").select(
        *keys, *values, F.expr("order_id IS NOT NULL AND found = 1").cast("bigint").alias("orders"))
    if totals is not None:
        parts = parts.unionByName(totals)
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in [*values, "orders"]])


def _store_fact(wh: Warehouse, orders: DataFrame, items: DataFrame, parts: list[str] | None) -> None:
    """Write the fact's rows of the given landing batches, or of all."""
    if parts is not None:
        orders = orders.where(F.expr(PART).isin(parts))
        items = items.join(orders.select("order_id").distinct(), "order_id", "left_semi")
    fact = joins.left_join(staged_orders(orders), models.order_item_rollup(items), "order_id").select(
        *models.FACT_COLUMNS, "stream", "batch").hint("rebalance", "stream", "batch")
    if parts is None:
        wh.replace(fact, "fact_orders", ["stream", "batch"])
    else:
        wh.overwrite_partitions(fact, "fact_orders", ["stream", "batch"])


def _add_rows(wh: Warehouse, rows: DataFrame, name: str, first: bool) -> None:
    """Add the distinct rows that the stored table lacks; adding them again changes nothing."""
    if first:
        wh.replace(rows.distinct(), name)
        return
    stored = wh.table(name, rows.schema)
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in rows.columns]
    wh.append(rows.distinct().alias("new").join(stored.alias("stored"), same, "left_anti"), name)


def update_marts(wh: Warehouse, key: str, batch_id: int) -> None:
    """Bring the six marts up to date with a batch that has landed."""
    all_orders, all_items = landed_parts(wh)
    previous = {kpi: batch_folder(f"mart_totals/{kpi}", key, batch_id - 1) for kpi in KPIS}
    first = not all(wh.exists(f"{folder}/_SUCCESS") for folder in previous.values())
    orders, items, old_orders, old_items = all_orders, all_items, all_orders.limit(0), all_items.limit(0)
    parts = None
    if not first:
        own = f"{key}/{batch_id}"
        orders, items = all_orders.where(F.expr(PART) == own), all_items.where(F.expr(PART) == own)
        ids = orders.select("order_id").distinct()  # those of the items too, as each comes with its header
        old_orders = all_orders.where(F.expr(PART) != own).join(ids, "order_id", "left_semi").checkpoint()
        old_items = all_items.where(F.expr(PART) != own).join(ids, "order_id", "left_semi").checkpoint()
        # Names of landing batches, of which there are as many as folders.
        parts = [own, *(r[0] for r in old_orders.selectExpr(PART).distinct().collect())]
    _store_fact(wh, all_orders, all_items, parts)
    _add_rows(wh, orders.select("user_id", "user_name", "user_email", "user_city"), "dim_customers", first)
    for kpi, (keys, values, columns) in KPIS.items():
        if kpi == "kpi_daily_revenue":
            new, earlier = _day_values(staged_orders(orders)), _day_values(staged_orders(old_orders))
        else:
            new, earlier = _item_values(items), _item_values(old_items)
        totals = None if first else wh.table(previous[kpi])
        folder = batch_folder(f"mart_totals/{kpi}", key, batch_id)
        add_to_totals(new, earlier, totals, keys, values).write.mode("overwrite").parquet(wh.path(folder))
        wh.replace(wh.table(folder).selectExpr(*keys, *columns), kpi)
        if kpi == "kpi_top_products":  # it has a row for each product combination
            _add_rows(wh, wh.table(folder).select(*keys), "dim_products", first)


def stream_refresh_marts(message_stream: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True):
    """Land order messages, and keep the fact, dimensions and KPI tables current with every batch."""
    key = stream_key(checkpoint)
    made: list[int] = []

    def follow(batch_id: int) -> None:
        update_marts(wh, key, batch_id)
        made.append(batch_id)
        while len(made) > 2:  # a repeated batch needs the totals before it, and no older ones
            done = made.pop(0)
            for kpi in KPIS:
                wh.remove(batch_folder(f"mart_totals/{kpi}", key, done))

    return stream_ingest_orders(message_stream, wh, checkpoint, available_now, follow)


def live_fact_orders(wh: Warehouse) -> DataFrame:
    return wh.table("fact_orders", FACT).select(*models.FACT_COLUMNS)

"""Jobs that store tables: landing messages, refreshing the marts, merging
late rows into a current-order snapshot and refreshing daily revenue
incrementally.

Stored tables live in a ``Warehouse`` folder.  Steps that overwrite data
they also read first cut the lineage with ``DataFrame.checkpoint`` (written
under the cluster's ``spark.checkpoint.dir``), so the write never reads the
files it replaces.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.functions import events
from cartflow.functions.money import cents
from cartflow.functions.times import format_event_time, parse_time, utc_day
from cartflow.operators import history, models
from cartflow.sources.schemas import ORDER_COLUMNS, ORDER_ITEM_COLUMNS, RAW_ORDERS
from cartflow.sources.warehouse import Warehouse

MART_ORDER = ["dim_customers", "dim_products", "fact_orders", "kpi_daily_revenue",
              "kpi_top_products", "kpi_category_revenue"]

# Rows processed before this instant form the first load of the incremental jobs.
DEFAULT_CUTOFF = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def land_messages(parsed: DataFrame, wh: Warehouse, processed_at=None, load: str | None = None) -> None:
    """Append parsed messages to the raw tables and the quarantine.

    Each message is parsed once: the typed header, the typed item array and
    the reason are written to a landing table in the warehouse, and the
    three appends read that table.  A written table, unlike a cache, keeps
    the parse result when executors are lost and does not hold a large
    backfill in executor memory or local disk.  Items are written before
    headers, so a header never becomes visible before its lines.  The
    landing table is removed afterwards.  Rows lie in a partition of their
    own beside those of streams; a retry under the same ``load`` name
    replaces what the failed attempt left.
    """
    part = f"stream=load/batch={load or uuid.uuid4().hex}"
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    landing = f"_landing/{uuid.uuid4().hex}"
    staged = parsed.select(
        "message_id", "publish_time", "reason",
        F.when(F.col("reason").isNotNull(), F.col("data")).alias("data"),
        *events.header_columns("v"),
        events.items_column("v").alias("items"),
        format_event_time(stamp).alias("processed_at"))
    wh.replace(staged, landing)
    try:
        rows = wh.table(landing)
        accepted = rows.where(F.col("reason").isNull())
        for table, df in (
                ("order_items", accepted.select("order_id", F.inline("items")).select(*ORDER_ITEM_COLUMNS)),
                ("orders", accepted.select(*ORDER_COLUMNS)),
                ("quarantine", rows.where(F.col("reason").isNotNull())
                 .select("message_id", "publish_time", "reason", "data"))):
            df.write.mode("overwrite").parquet(f"{wh.path(table)}/{part}")
    finally:
        wh.remove(landing)


def register_staging_views(raw_orders: DataFrame, raw_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Expose stg_orders and stg_order_items as named views over the raw tables."""
    so = models.stg_orders(raw_orders)
    si = models.stg_order_items(raw_items)
    so.createOrReplaceTempView("stg_orders")
    si.createOrReplaceTempView("stg_order_items")
    return so, si


def store_fact_orders(raw_orders: DataFrame, raw_items: DataFrame, wh: Warehouse) -> DataFrame:
    so, si = register_staging_views(raw_orders, raw_items)
    wh.replace(models.fact_orders(so, si), "fact_orders")
    return wh.table("fact_orders")


def refresh_marts(raw_orders: DataFrame, raw_items: DataFrame, wh: Warehouse) -> DataFrame:
    """Rebuild the six marts from the raw tables; returns (mart, row_count).

    Tables are replaced, never appended, so a rerun gives the same tables;
    rows landed since the last run are included.  The daily KPI is built
    from the stored fact.
    """
    so, si = register_staging_views(raw_orders, raw_items)
    wh.replace(models.dim_customers(so), "dim_customers")
    wh.replace(models.dim_products(si), "dim_products")
    wh.replace(models.fact_orders(so, si), "fact_orders")
    wh.replace(models.kpi_daily_revenue(wh.table("fact_orders")), "kpi_daily_revenue")
    wh.replace(models.kpi_top_products(si), "kpi_top_products")
    wh.replace(models.kpi_category_revenue(si), "kpi_category_revenue")
    counts = [wh.table(name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("mart"), "row_count") for name in MART_ORDER]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# --- current-order snapshot -------------------------------------------------

def partition_filter(values_df: DataFrame, column: str, partition_column: str):
    """A filter on ``partition_column`` for the distinct values of ``column``.

    The values are partition keys (bucket numbers or months), so the list
    brought to the driver is bounded by the table's partition count, and a
    literal ``IN`` filter lets the scan skip every other partition folder.
    """
    values = [r[0] for r in values_df.select(column).distinct().collect()]
    known = [v for v in values if v is not None]
    cond = F.col(partition_column).isin(known) if known else F.lit(False)
    if len(known) < len(values):
        cond = cond | F.col(partition_column).isNull()
    return cond


# Stated, because a table whose first load was empty has no file to infer columns from.
SNAPSHOT = T.StructType([*RAW_ORDERS.fields, T.StructField("bucket", T.IntegerType())])
DAILY_REVENUE = ("order_day date, total_orders bigint, total_revenue_usd double, total_revenue_inr double, "
                 "avg_order_value_usd double, order_month date")
DAY_ORDERS = "order_day date, order_id string, run int, order_month date"


def _bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def store_order_snapshot(rows: DataFrame, wh: Warehouse, name: str = "order_snapshot",
                         buckets: int | None = None) -> None:
    """First load: the current row per order id, in hash buckets of order id.

    The bucket count defaults to the session's shuffle partition count, so
    a cluster sized for large shuffles also gets buckets a merge can rewrite
    a few at a time.  It is stored beside the table (``<name>_layout``);
    every later merge reads it, because a row must always hash to the bucket
    it was stored in.
    """
    if buckets is None:
        buckets = int(wh.spark.conf.get("spark.sql.shuffle.partitions", "200"))
    current = history.dedupe_raw_orders(rows).select(*ORDER_COLUMNS)
    # One task per bucket, or a few for a large one; else every task writes to every bucket.
    wh.replace(current.withColumn("bucket", _bucket("order_id", buckets)).hint("rebalance", "bucket"), name,
               partition_by=["bucket"])
    wh.replace(wh.spark.range(1).select(F.lit(buckets).alias("buckets")), f"{name}_layout")


def merge_order_snapshot(rows: DataFrame, wh: Warehouse, name: str = "order_snapshot") -> None:
    """Merge newly landed header rows into the snapshot by order id.

    Only buckets that receive new rows are read and rewritten.  A stored row
    is replaced when a new copy wins by the same rule as ``dedupe_raw_orders``;
    merging the same rows again changes nothing.
    """
    buckets = wh.table(f"{name}_layout").first()["buckets"]
    incoming = (history.dedupe_raw_orders(rows).select(*ORDER_COLUMNS)
                .withColumn("bucket", _bucket("order_id", buckets)))
    stored = wh.table(name, SNAPSHOT).where(partition_filter(incoming, "bucket", "bucket"))
    both = stored.select(*ORDER_COLUMNS).unionByName(incoming.select(*ORDER_COLUMNS))
    merged = (history.dedupe_raw_orders(both).select(*ORDER_COLUMNS)
              .withColumn("bucket", _bucket("order_id", buckets))).checkpoint()
    wh.overwrite_partitions(merged.hint("rebalance", "bucket"), name, ["bucket"])


def read_order_snapshot(wh: Warehouse, name: str = "order_snapshot") -> DataFrame:
    return wh.table(name, SNAPSHOT).select(*ORDER_COLUMNS)


def split_by_processed(raw_orders: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF):
    """(rows processed before the cutoff, all other rows)."""
    processed = parse_time(F.col("processed_at"), "processed_at")
    early = processed < F.lit(cutoff)
    return raw_orders.where(early), raw_orders.where(~F.coalesce(early, F.lit(False)))


# --- incremental daily revenue ---------------------------------------------

def _day_rows(orders: DataFrame) -> DataFrame:
    return orders.select(utc_day(parse_time(F.col("order_date"), "order_date")).alias("order_day"),
                         "order_id", cents("total_amount_usd").alias("usd"),
                         cents("total_amount_inr").alias("inr"))


def _day_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_day").agg(
        F.sum("usd").alias("usd_cents"), F.sum("inr").alias("inr_cents"),
        F.count("usd").alias("usd_n"))


# Each refresh run writes its own partitions: the per-day changes it makes
# (``daily_deltas/run=<n>``) and the (day, order id) pairs it saw first
# (``daily_order_ids/run=<n>/order_month=<m>``), so rerunning a run replaces
# exactly its own output.  The daily table, ``daily_revenue``, is the sum of all
# runs' changes; a run rewrites only the months in which it changes a day.


def _month(col: str = "order_day"):
    return F.trunc(F.col(col), "month")


def refresh_daily_revenue(orders: DataFrame, wh: Warehouse, run: int) -> None:
    """Fold one run's newly landed header rows into the daily revenue state.

    Runs are numbered in landing order.  An order id counts as new on a day
    unless an earlier run already saw it there; that check reads only the
    stored pairs of the months this run touches (a literal partition filter).
    Rerunning run ``n`` with the same rows overwrites run ``n``'s partitions
    and so changes nothing.
    """
    rows = _day_rows(orders).withColumn("order_month", _month())
    pairs = (rows.where(F.col("order_id").isNotNull())
             .select("order_month", "order_day", "order_id").distinct())
    if wh.exists("daily_order_ids"):
        touched = partition_filter(rows, "order_month", "order_month")
        seen = wh.table("daily_order_ids", DAY_ORDERS).where((F.col("run") < run) & touched)
        pairs = pairs.join(seen, pairs.order_day.eqNullSafe(seen.order_day)
                           & (pairs.order_id == seen.order_id), "left_anti")
    pairs = pairs.checkpoint()
    delta = _null_safe_left(
        _day_totals(rows),
        pairs.groupBy("order_day").agg(F.count(F.lit(1)).alias("new_orders")), "order_day")
    # Rebalancing gives a month as many writers as its rows need.
    (pairs.hint("rebalance", "order_month").write.mode("overwrite")
     .partitionBy("order_month").parquet(f"{wh.path('daily_order_ids')}/run={run}"))
    delta.coalesce(1).write.mode("overwrite").parquet(f"{wh.path('daily_deltas')}/run={run}")
    changes = wh.table("daily_deltas").withColumn("order_month", _month())
    touched = partition_filter(changes.where(F.col("run") == run), "order_month", "order_month")
    wh.overwrite_partitions(_daily_revenue(changes.where(touched)).withColumn("order_month", _month()).coalesce(1),
                            "daily_revenue", ["order_month"])


def store_daily_revenue(orders: DataFrame, wh: Warehouse) -> None:
    """First load of the daily revenue state (run 1)."""
    refresh_daily_revenue(orders, wh, run=1)


def update_daily_revenue(orders: DataFrame, wh: Warehouse, run: int) -> None:
    """A later load: only days with new rows change.  Every load needs a ``run`` of its own."""
    refresh_daily_revenue(orders, wh, run=run)


def _null_safe_left(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` where a null key matches a null key (the null day is a day)."""
    r = right.withColumnRenamed(key, "_k")
    return left.join(r, F.col(key).eqNullSafe(F.col("_k")), "left").drop("_k")


def _daily_revenue(changes: DataFrame) -> DataFrame:
    """All runs' changes summed per day, in kpi_daily_revenue's columns."""
    usd = F.sum("usd_cents") / F.lit(100.0)
    return changes.groupBy("order_day").agg(
        F.sum(F.coalesce("new_orders", F.lit(0))).alias("total_orders"), usd.alias("total_revenue_usd"),
        (F.sum("inr_cents") / F.lit(100.0)).alias("total_revenue_inr"),
        F.try_divide(usd, F.sum("usd_n")).alias("avg_order_value_usd"))


def read_daily_revenue(wh: Warehouse) -> DataFrame:
    """The stored daily table, newest day first."""
    return wh.table("daily_revenue", DAILY_REVENUE).drop("order_month").orderBy(F.col("order_day").desc_nulls_last())

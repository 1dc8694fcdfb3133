"""Landing orders from the quarantine once their messages are repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions import events
from cartflow.functions.repairs import with_repairs
from cartflow.functions.times import format_event_time
from cartflow.sources.schemas import ORDER_COLUMNS, ORDER_ITEM_COLUMNS
from cartflow.sources.warehouse import Warehouse

QUARANTINE = "message_id string, publish_time timestamp, reason string, data binary, stream string, batch string"


def still_quarantined(wh: Warehouse, before_run: int | None = None) -> DataFrame:
    """Quarantined messages, once each, that no repair run (before the given one) has landed."""
    waiting = wh.table("quarantine", QUARANTINE).drop("stream", "batch").dropDuplicates(["message_id"])
    if not wh.exists("repairs/run=1/_SUCCESS"):
        return waiting
    landed = wh.table("repairs").where("repaired")
    if before_run is not None:
        landed = landed.where(F.col("run") < before_run)
    return waiting.join(landed.select("message_id"), "message_id", "left_anti")


def _land(wh: Warehouse, run: int) -> None:
    """Write a run's repaired orders to its own partitions, lines first, unless they are complete."""
    rows = wh.table(f"repairs/run={run}").where("repaired")
    for table, df in (("order_items", rows.select("order_id", F.inline("items")).select(*ORDER_ITEM_COLUMNS)),
                      ("orders", rows.select(*ORDER_COLUMNS))):
        part = f"{table}/stream=repair/batch={run}"
        if not wh.exists(f"{part}/_SUCCESS"):
            df.write.mode("overwrite").parquet(wh.path(part))


def repair_quarantine(wh: Warehouse, processed_at=None) -> DataFrame:
    """Repair what can be repaired in the quarantine and land it; returns this run's outcome per message.

    The outcomes are stored before anything lands.  So a run that was stopped
    is finished by the next one, and no message lands twice.  The quarantine
    itself stays as it is: ``still_quarantined`` leaves out what has landed.
    """
    run = 1
    while wh.exists(f"repairs/run={run}/_SUCCESS"):
        run += 1
    if run > 1:
        _land(wh, run - 1)
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    outcomes = with_repairs(still_quarantined(wh, run)).select(
        "message_id", "reason", "repaired", *events.header_columns("v"), events.items_column("v").alias("items"),
        format_event_time(stamp).alias("processed_at"))
    outcomes.write.mode("overwrite").parquet(wh.path(f"repairs/run={run}"))
    _land(wh, run)
    return wh.table(f"repairs/run={run}").select("message_id", "reason", "repaired", "order_id", "total_amount_usd")

"""Landing the order-message stream into the raw orders and order-items tables.

A message id delivered more than once is one message: redeliveries are
collapsed first.  The same body published under a second message id is a
second publication and lands again.  Each kept message is parsed once
(see ``cartflow.functions.events``); accepted messages give one header row
and one row per item, rejected ones go to a quarantine with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions import events
from cartflow.functions.times import format_event_time
from cartflow.sources.schemas import ORDER_ITEM

OUTCOMES = ["accepted", "bad_encoding", "malformed", "missing_field"]


def dedupe_order_messages(messages: DataFrame) -> DataFrame:
    """One row per message id with its delivery count."""
    return (messages.groupBy("message_id")
            .agg(F.any_value("publish_time").alias("publish_time"),
                 F.any_value("data").alias("data"),
                 F.count(F.lit(1)).alias("deliveries")))


def parse_order_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages with ``reason`` (null when accepted) and parsed ``v``."""
    unique = messages.dropDuplicates(["message_id"])
    return events.with_reason(unique)


def reject_malformed_messages(messages: DataFrame) -> DataFrame:
    """message_id, publish_time, reason, data of every message that cannot land."""
    return (parse_order_messages(messages).where(F.col("reason").isNotNull())
            .select("message_id", "publish_time", "reason", "data"))


def order_rows(parsed: DataFrame, processed_at=None) -> DataFrame:
    """Header rows of accepted parsed messages, stamped with processing time."""
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    return (parsed.where(F.col("reason").isNull())
            .select(*events.header_columns("v"),
                    format_event_time(stamp).alias("processed_at")))


def order_item_rows(parsed: DataFrame) -> DataFrame:
    """One row per item of accepted parsed messages (absent or empty items: none)."""
    fields = [f.name for f in ORDER_ITEM.fields]
    return (parsed.where(F.col("reason").isNull())
            .select(F.expr("try_variant_get(v, '$.order_id', 'string')").alias("order_id"),
                    F.inline(events.items_column("v")))
            .select("order_id", *fields))


def ingest_orders(messages: DataFrame, processed_at=None) -> DataFrame:
    """The raw orders rows the accepted messages land as."""
    return order_rows(parse_order_messages(messages), processed_at)


def ingest_order_items(messages: DataFrame) -> DataFrame:
    """The raw order-items rows the accepted messages land as."""
    return order_item_rows(parse_order_messages(messages))


def message_quality_summary(messages: DataFrame) -> DataFrame:
    """Five rows: distinct messages per outcome, plus redelivered copies."""
    per_id = dedupe_order_messages(messages)
    parsed = events.with_reason(per_id)
    outcome = F.coalesce(F.col("reason"), F.lit("accepted"))
    counts = parsed.agg(
        *[F.count_if(outcome == o).alias(o) for o in OUTCOMES],
        (F.sum("deliveries") - F.count(F.lit(1))).alias("redelivered"),
    )
    labels = ", ".join(f"'{o}', `{o}`" for o in [*OUTCOMES, "redelivered"])
    return counts.select(F.expr(f"stack(5, {labels}) AS (outcome, messages)")).select(
        "outcome", F.coalesce(F.col("messages").cast("long"), F.lit(0)).alias("messages"))


def message_delivery_lag(messages: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC hour of publish time: accepted messages, how late they were published
    after the producer stamped them (``ingested_at``), and how many were late.

    Sizes the streaming trigger and shows when late orders reach the queue.
    Quantiles are approximate (``percentile_approx``); counts and the maximum
    are exact.  Messages whose ``ingested_at`` does not parse have no lag.
    """
    accepted = parse_order_messages(messages).where(F.col("reason").isNull())
    ingested = F.expr("try_variant_get(v, '$.ingested_at', 'string')").try_cast("timestamp")
    lag = (F.unix_micros("publish_time") - F.unix_micros(ingested)) / F.lit(1_000_000.0)
    rows = accepted.select(F.date_trunc("hour", "publish_time").alias("publish_hour"),
                           lag.alias("lag_seconds"))
    return (rows.groupBy("publish_hour")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("lag_seconds") > late_after_seconds).alias("late_messages"),
                 F.max("lag_seconds").alias("max_lag_seconds"),
                 F.percentile_approx("lag_seconds", [0.5, 0.99], 10000).alias("_q"))
            .select("publish_hour", "messages", "late_messages", "max_lag_seconds",
                    F.col("_q")[0].alias("p50_lag_seconds"), F.col("_q")[1].alias("p99_lag_seconds")))

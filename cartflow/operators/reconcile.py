"""Comparing what the store's feeds say with what has landed, and revenue with itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions.money import cents, py_round2
from cartflow.functions.times import parse_time, utc_day
from cartflow.operators import joins
from cartflow.operators.enrich import EVENT_COLUMNS
from cartflow.operators.lookups import FALLBACK_INR_RATE

CAUSES = ["no_order_id", "no_header", "no_items", "totals_differ", "agree"]


def cart_abandonment(carts: DataFrame, orders: DataFrame) -> DataFrame:
    """Per day and user, carts that left the feed, and how many of them never landed an order.

    A cart has left when the latest poll does not list it, and it left on the
    day of its last listing.  Guests' carts (null user) form one group per day.
    """
    # Inverted bits order users downwards, so the greatest entry has the least user id and nulls lose.
    last = carts.groupBy("id").agg(F.max(F.struct("polled_at", F.bitwise_not("userId").alias("u"))).alias("last"))
    newest = F.broadcast(carts.agg(F.max("polled_at").alias("newest")))  # one row
    left = last.crossJoin(newest).where(F.col("last.polled_at") < F.col("newest")).select(
        F.col("id").cast("string").alias("cart"), utc_day("last.polled_at").alias("left_day"),
        F.bitwise_not("last.u").alias("user_id"))
    landed = orders.select(F.regexp_extract("order_id", r"^ORD-(-?[0-9]+)-[0-9]+\z", 1).alias("cart")).where(
        "cart <> ''").distinct().withColumn("landed", F.lit(True))
    return left.join(landed, "cart", "left").groupBy("left_day", "user_id").agg(
        F.count("*").alias("left_carts"), F.count_if(F.col("landed").isNull()).alias("abandoned_carts"))


def reconcile_orders(events: DataFrame, landed: DataFrame) -> DataFrame:
    """Order ids whose landed headers are not the events that should have landed.

    Rows are compared as often as they occur, in all columns that events and
    headers share.  Equal rows are counted before anything is compared, so
    both sides meet in one grouping instead of a join on the order id.
    """
    columns = [c for c in EVENT_COLUMNS if c != "items"]
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = events.select(*columns, one.alias("e"), none.alias("l")).union(
        landed.select(*columns, none.alias("e"), one.alias("l")))
    rows = both.groupBy(*columns).agg(F.sum("e").alias("e"), F.sum("l").alias("l"))
    usd = cents("total_amount_usd")
    per_id = rows.groupBy("order_id").agg(
        F.sum("e").alias("expected_rows"), F.sum("l").alias("landed_rows"),
        F.bool_or(F.col("e") != F.col("l")).alias("differ"),
        *[(F.sum(F.when(F.col(n) > 0, usd * F.col(n))) / 100.0).alias(name)
          for n, name in (("e", "expected_usd"), ("l", "landed_usd"))])
    status = (F.when(F.col("landed_rows") == 0, "missing").when(F.col("expected_rows") == 0, "unexpected")
              .when(F.col("expected_rows") != F.col("landed_rows"), "count").otherwise("different"))
    return per_id.where("differ").select("order_id", "expected_rows", "landed_rows", status.alias("status"),
                                         "expected_usd", "landed_usd")


def revenue_gap_by_cause(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Revenue by order and by item line, split by the reason why the two disagree.

    Always five rows.  Their sums are the totals of the daily and of the
    category revenue tables.
    """
    no_cents = F.lit(None).cast("bigint")
    both = raw_orders.select("order_id", F.lit(True).alias("header"), cents("total_amount_usd").alias("h"),
                             no_cents.alias("i")).union(
        raw_items.select("order_id", F.lit(False), no_cents, cents("total_price_usd")))
    zero = F.lit(0).cast("bigint")
    per_id = both.groupBy("order_id").agg(
        F.bool_or("header").alias("headers"), F.bool_and("header").alias("only_headers"),
        F.coalesce(F.sum("h"), zero).alias("h"), F.coalesce(F.sum("i"), zero).alias("i"))
    cause = (F.when(F.col("order_id").isNull(), CAUSES[0]).when(~F.col("headers"), CAUSES[1])
             .when(F.col("only_headers"), CAUSES[2]).when(F.col("h") != F.col("i"), CAUSES[3]).otherwise(CAUSES[4]))
    every = raw_orders.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, CAUSES))).alias("cause"), F.lit(None).cast("string"), zero, zero)
    return per_id.select(cause.alias("cause"), "order_id", "h", "i").union(every).groupBy("cause").agg(
        F.count("order_id").alias("order_ids"), (F.sum("h") / 100.0).alias("header_revenue_usd"),
        (F.sum("i") / 100.0).alias("item_revenue_usd"), ((F.sum("h") - F.sum("i")) / 100.0).alias("gap_usd"))


def daily_quotes(quotes: DataFrame) -> DataFrame:
    """Per calendar day from the first quote to the last, the INR quotes that can be in force on it, oldest first.

    These are the day's own and the last one before it, so an order looks up
    its day instead of being compared with every quote.
    """
    rate = F.coalesce(F.try_element_at("rates", F.lit("INR")), F.lit(FALLBACK_INR_RATE))
    days = quotes.where(F.col("fetched_at").isNotNull()).groupBy(utc_day("fetched_at").alias("day")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("fetched_at").alias("at"), rate.alias("rate")))).alias("own"))
    # One window over all rows is fine here: there is one row per day with quotes.
    days = days.withColumn("until", F.coalesce(F.lead("day").over(Window.orderBy("day")), F.col("day")))
    spread = days.select("own", F.col("day").alias("first"), F.explode(F.sequence("day", "until")).alias("quote_day"))
    valid = F.when(F.col("quote_day") == F.col("first"), F.col("own")).otherwise(F.slice("own", -1, 1))
    return spread.groupBy("quote_day").agg(F.array_sort(F.flatten(F.collect_list(valid))).alias("quotes"))


def restated_inr_revenue(raw_orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Daily INR revenue as stated and at the rate in force when each order was placed."""
    last = F.broadcast(quotes.agg(utc_day(F.max("fetched_at")).alias("last")))  # one row
    placed = raw_orders.select(parse_time("order_date", "order_date").alias("at"), "total_amount_usd",
                               "total_amount_inr").crossJoin(last)
    # After the last quote's day its quotes stay in force.
    day = F.when(F.col("at").isNotNull(), F.least(utc_day("at"), F.col("last")))
    rows = joins.left_join(placed.withColumn("quote_day", day), daily_quotes(quotes), "quote_day")
    known = F.filter("quotes", lambda q: q["at"] <= F.col("at"))
    rate = F.coalesce(F.try_element_at(known, F.lit(-1))["rate"], F.lit(FALLBACK_INR_RATE))
    per_day = rows.select(utc_day("at").alias("order_day"), cents("total_amount_inr").alias("stated"),
                          cents(py_round2(F.col("total_amount_usd") * rate)).alias("restated")).groupBy(
        "order_day").agg(F.sum("stated").alias("stated"), F.sum("restated").alias("restated"))
    return per_day.select("order_day", (F.col("stated") / 100.0).alias("stated_inr"),
                          (F.col("restated") / 100.0).alias("restated_inr"),
                          ((F.col("restated") - F.col("stated")) / 100.0).alias("difference_inr"))

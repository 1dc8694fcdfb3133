"""The producer's enrichment: polled carts become nested order events.

Each cart line is priced from the product lookup, the lines are regrouped
into one item array per cart row in the cart's own order, and the cart is
joined to its user and to the single INR rate.  Exactly one event comes out
of every cart row, also for empty carts and for unknown users or products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions.money import py_round2
from cartflow.functions.times import format_event_time
from cartflow.operators import joins

ITEM_FIELDS = ["product_id", "product_title", "category", "quantity",
               "unit_price_usd", "total_price_usd"]
EVENT_COLUMNS = ["order_id", "user_id", "user_name", "user_email", "user_city",
                 "order_date", "items", "total_amount_usd", "total_amount_inr",
                 "currency_rate_usd_inr", "ingested_at"]


def _explode(carts: DataFrame, keep: list[str]) -> DataFrame:
    """One row per cart line (posexplode_outer keeps empty carts as one row)."""
    return carts.select(
        *keep,
        F.col("id").alias("cart_id"), "polled_at",
        F.posexplode_outer("products").alias("line_pos", "line"),
    ).select(
        *keep, "cart_id", "polled_at", "line_pos",
        F.col("line.productId").alias("product_id"),
        F.col("line.quantity").alias("quantity"),
    )


def explode_cart_lines(carts: DataFrame) -> DataFrame:
    """cart_id, polled_at, line_pos, product_id, quantity; one row per line."""
    return _explode(carts, [])


def _price(lines: DataFrame, product_lookup: DataFrame) -> DataFrame:
    """Attach title, category and price, with the producer's defaults."""
    lookup = product_lookup.select(
        F.col("id").alias("product_id"), "title", "category", "price")
    priced = joins.lookup_join(lines, lookup, "product_id")
    unit_price = F.coalesce(F.col("price"), F.lit(0.0))
    return priced.select(
        *[c for c in lines.columns if c not in ("product_id", "quantity")],
        "product_id",
        F.coalesce(F.col("title"), F.lit("unknown")).alias("product_title"),
        F.coalesce(F.col("category"), F.lit("unknown")).alias("category"),
        "quantity",
        unit_price.alias("unit_price_usd"),
        py_round2(F.col("quantity") * unit_price).alias("total_price_usd"),
    )


def price_cart_lines(carts: DataFrame, product_lookup: DataFrame) -> DataFrame:
    """Every non-empty cart line priced from the catalogue lookup."""
    lines = explode_cart_lines(carts).where(F.col("line_pos").isNotNull())
    return _price(lines, product_lookup).select(
        "cart_id", "polled_at", "line_pos", *ITEM_FIELDS)


def _nest(carts: DataFrame, product_lookup: DataFrame, keep: list[str]) -> DataFrame:
    """Priced lines regrouped into one ordered item array per cart row.

    Every cart row gets its own id first, so a row repeated exactly within a
    poll stays two rows, each with its own lines once.  Lines are regrouped
    by that id; the lines of empty carts carry a null position and add no
    item, leaving ``[]``.
    """
    tagged = carts.withColumn("_row", F.monotonically_increasing_id())
    priced = _price(_explode(tagged, ["_row", *keep]), product_lookup)
    item = F.struct(*ITEM_FIELDS)
    entry = F.when(F.col("line_pos").isNotNull(), F.struct("line_pos", item.alias("item")))
    nested = priced.groupBy("_row").agg(
        *[F.any_value(c).alias(c) for c in ["cart_id", "polled_at", *keep]],
        F.array_sort(F.collect_list(entry)).alias("_entries"),
    )
    return nested.select(
        "cart_id", "polled_at", *keep,
        F.transform("_entries", lambda e: e["item"]).alias("items"))


def nest_order_items(carts: DataFrame, product_lookup: DataFrame) -> DataFrame:
    """cart_id, polled_at, items: one row per cart row, lines in cart order."""
    return _nest(carts, product_lookup, [])


def build_order_events(carts: DataFrame, user_lookup: DataFrame,
                       product_lookup: DataFrame, rate: DataFrame) -> DataFrame:
    """One nested order event per cart row.

    ``rate`` is the one-row result of ``fx_inr_rate``; it is broadcast, since
    it has exactly one row.
    """
    nested = _nest(carts, product_lookup, ["userId", "date"])
    users = user_lookup.select(F.col("id").alias("userId"), "user_name",
                               "user_email", "user_city")
    rate_col = F.broadcast(rate.select(F.col("rate_usd_inr").alias("currency_rate_usd_inr")))
    joined = joins.lookup_join(nested, users, "userId").crossJoin(rate_col)
    unrounded = F.aggregate(
        "items", F.lit(0.0).cast("double"),
        lambda acc, i: F.when(i["total_price_usd"].isNull(), acc)
        .otherwise(acc + i["total_price_usd"]))
    ingested = format_event_time(F.col("polled_at"))
    return joined.select(
        F.concat(F.lit("ORD-"), F.col("cart_id").cast("string"), F.lit("-"),
                 F.unix_seconds("polled_at").cast("string")).alias("order_id"),
        F.col("userId").alias("user_id"),
        F.coalesce("user_name", F.lit("")).alias("user_name"),
        F.coalesce("user_email", F.lit("")).alias("user_email"),
        F.coalesce("user_city", F.lit("")).alias("user_city"),
        F.coalesce(F.col("date"), ingested).alias("order_date"),
        "items",
        py_round2(unrounded).alias("total_amount_usd"),
        py_round2(unrounded * F.col("currency_rate_usd_inr")).alias("total_amount_inr"),
        "currency_rate_usd_inr",
        ingested.alias("ingested_at"),
    )


def cart_snapshot_changes(carts: DataFrame) -> DataFrame:
    """Carts that are new, changed or removed at each poll.

    A cart's state at a poll is the sorted set of its distinct rows there.
    Each poll is numbered (one row per poll, so the numbering window is
    small), and the states at poll n are matched to those at poll n-1 with a
    full outer join on (cart, poll number); unchanged carts give no row.
    """
    polls = carts.select("polled_at").distinct()
    polls = polls.withColumn("poll_no", F.row_number().over(Window.orderBy("polled_at")))
    states = (carts.groupBy(F.col("id").alias("cart_id"), "polled_at")
              .agg(F.array_sort(F.collect_set(F.struct("userId", "date", "products")))
                   .alias("state"))
              .join(polls, "polled_at"))
    cur = states.select("cart_id", "poll_no", "state")
    prev = states.select("cart_id", (F.col("poll_no") + 1).alias("poll_no"),
                         F.col("state").alias("prev_state"))
    change = (F.when(F.col("prev_state").isNull(), F.lit("new"))
              .when(F.col("state").isNull(), F.lit("removed"))
              .when(~F.col("state").eqNullSafe(F.col("prev_state")), F.lit("changed")))
    return (cur.join(prev, ["cart_id", "poll_no"], "full")
            .join(polls, "poll_no")
            .select("cart_id", "polled_at", change.alias("change"))
            .where(F.col("change").isNotNull()))


def lookup_misses_per_poll(carts: DataFrame, users: DataFrame,
                           products: DataFrame) -> DataFrame:
    """Per poll: carts, empty carts, unknown-user carts, lines, unknown-product lines."""
    user_ids = users.where(F.col("id").isNotNull()).select(
        F.col("id").alias("userId"), F.lit(True).alias("_known")).distinct()
    product_ids = products.where(F.col("id").isNotNull()).select(
        F.col("id").alias("product_id"), F.lit(True).alias("_known")).distinct()
    # Counted per poll and id first, so a user or product on many rows is one row in the join.
    size, one = F.size("products"), F.count(F.lit(1))
    by_user = carts.groupBy("polled_at", "userId").agg(
        one.alias("carts"), F.count_if(size == 0).alias("empty_carts"), F.sum(size).alias("lines"))
    per_cart = by_user.join(user_ids, "userId", "left").groupBy("polled_at").agg(
        F.sum("carts").alias("carts"), F.sum("empty_carts").alias("empty_carts"),
        F.sum(F.when(F.col("_known").isNull(), F.col("carts")).otherwise(0)).alias("unknown_user_carts"),
        F.sum("lines").alias("lines"))
    by_product = (carts.select("polled_at", F.explode("products.productId").alias("product_id"))
                  .groupBy("polled_at", "product_id").agg(one.alias("n")))
    per_line = by_product.join(product_ids, "product_id", "left").where(F.col("_known").isNull()).groupBy(
        "polled_at").agg(F.sum("n").alias("unknown_product_lines"))
    return (per_cart.join(per_line, "polled_at", "left")
            .select("polled_at", "carts", "empty_carts", "unknown_user_carts", "lines",
                    F.coalesce("unknown_product_lines", F.lit(0)).cast("long")
                    .alias("unknown_product_lines")))

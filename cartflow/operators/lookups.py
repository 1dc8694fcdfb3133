"""Lookups the producer enriches carts with: products, users and the INR rate.

Snapshots list some ids twice; the first listing in array order (smallest
``pos``) is the one a lookup uses.  Reducing each snapshot to one row per id
before joining keeps repeated listings from multiplying orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions.text import strip_space

# The rate applied when the latest quote has no INR entry.
FALLBACK_INR_RATE = 83.0


def _first_listing(snapshot: DataFrame, columns: list[str]) -> DataFrame:
    """One row per non-null id: the listing with the smallest pos.

    A grouped ``min`` over a struct led by ``pos`` is a partial aggregate, so
    each task reduces its own listings before the shuffle.
    """
    best = F.min(F.struct("pos", *columns)).alias("first")
    return (snapshot.where(F.col("id").isNotNull())
            .groupBy("id").agg(best)
            .select("id", "first.pos", *[F.col(f"first.{c}").alias(c) for c in columns]))


def load_product_lookup(products: DataFrame) -> DataFrame:
    """id, pos, title, category, price of each product id's first listing."""
    return _first_listing(products, ["title", "category", "price"])


def flatten_user(users: DataFrame) -> DataFrame:
    """user_name, user_email and user_city as the order event carries them."""
    first = F.coalesce(F.col("name.firstname"), F.lit(""))
    last = F.coalesce(F.col("name.lastname"), F.lit(""))
    return users.select(
        "id", "pos",
        strip_space(F.concat(first, F.lit(" "), last)).alias("user_name"),
        F.coalesce(F.col("email"), F.lit("")).alias("user_email"),
        F.coalesce(F.col("address.city"), F.lit("")).alias("user_city"),
    )


def load_user_lookup(users: DataFrame) -> DataFrame:
    """One row per user id (first listing) with flattened name, email, city."""
    flat = flatten_user(users)
    return _first_listing(flat, ["user_name", "user_email", "user_city"]).drop("pos")


def fx_inr_rate(quotes: DataFrame) -> DataFrame:
    """Exactly one row: the latest quote's INR rate, or the fallback rate.

    ``max_by`` keeps the aggregate to a single partial-aggregated pass; a
    global aggregate always yields one row, also over an empty table.
    """
    latest = quotes.agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max_by(F.try_element_at("rates", F.lit("INR")), F.col("fetched_at")).alias("inr"),
    )
    return latest.select(
        "fetched_at",
        F.coalesce(F.col("inr"), F.lit(FALLBACK_INR_RATE)).alias("rate_usd_inr"),
    )


def fx_rate_history(quotes: DataFrame) -> DataFrame:
    """One row per quote and currency with the change since the previous quote.

    The previous rate is the same currency's rate in the latest earlier quote
    that lists it; partitioning the window by currency bounds each task by
    the number of quotes, not the number of currencies.
    """
    entries = quotes.select("fetched_at", F.explode("rates").alias("currency", "rate"))
    w = Window.partitionBy("currency").orderBy("fetched_at")
    prev = F.lag("rate").over(w)
    return (entries.withColumn("prev_rate", prev)
            .withColumn("pct_change", F.when(
                F.col("prev_rate") != 0,
                (F.col("rate") - F.col("prev_rate")) / F.col("prev_rate") * 100))
            .select("fetched_at", "currency", "rate", "prev_rate", "pct_change"))


def snapshot_duplicate_ids(products: DataFrame, users: DataFrame) -> DataFrame:
    """Ids listed more than once in a snapshot, and whether the listings differ."""
    def dupes(df: DataFrame, name: str) -> DataFrame:
        body = [c for c in df.columns if c not in ("pos",)]
        return (df.where(F.col("id").isNotNull()).groupBy("id")
                .agg(F.count(F.lit(1)).alias("listings"),
                     F.count_distinct(F.struct(*body)).alias("distinct_listings"),
                     F.min("pos").alias("first_pos"))
                .where(F.col("listings") > 1)
                .select(F.lit(name).alias("snapshot"), "id", "listings",
                        "distinct_listings", "first_pos"))
    return dupes(products, "store_products").unionByName(dupes(users, "store_users"))

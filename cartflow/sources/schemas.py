"""Explicit schemas of the store's raw inputs and of the landed tables.

Reading with a declared schema keeps a job's types stable when a file is
missing a column or a writer changed a type, and lets the scan read only
the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import types as T

STORE_PRODUCTS = T.StructType([
    T.StructField("pos", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("rating", T.StructType([
        T.StructField("rate", T.DoubleType()),
        T.StructField("count", T.LongType()),
    ])),
])

STORE_USERS = T.StructType([
    T.StructField("pos", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StructType([
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
    ])),
    T.StructField("address", T.StructType([
        T.StructField("city", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("number", T.LongType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("geolocation", T.StructType([
            T.StructField("lat", T.StringType()),
            T.StructField("long", T.StringType()),
        ])),
    ])),
    T.StructField("phone", T.StringType()),
])

CART_LINE = T.StructType([
    T.StructField("productId", T.LongType()),
    T.StructField("quantity", T.LongType()),
])

CART_POLLS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("userId", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("products", T.ArrayType(CART_LINE)),
    T.StructField("polled_at", T.TimestampType()),
])

FX_QUOTES = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("base_code", T.StringType()),
    T.StructField("time_last_update_unix", T.LongType()),
    T.StructField("rates", T.MapType(T.StringType(), T.DoubleType())),
])

ORDER_MESSAGES = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("data", T.BinaryType()),
])

ORDER_ITEM = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price_usd", T.DoubleType()),
    T.StructField("total_price_usd", T.DoubleType()),
])

ORDER_EVENT = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_email", T.StringType()),
    T.StructField("user_city", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("items", T.ArrayType(ORDER_ITEM)),
    T.StructField("total_amount_usd", T.DoubleType()),
    T.StructField("total_amount_inr", T.DoubleType()),
    T.StructField("currency_rate_usd_inr", T.DoubleType()),
    T.StructField("ingested_at", T.StringType()),
])

RAW_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_email", T.StringType()),
    T.StructField("user_city", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("total_amount_usd", T.DoubleType()),
    T.StructField("total_amount_inr", T.DoubleType()),
    T.StructField("currency_rate_usd_inr", T.DoubleType()),
    T.StructField("ingested_at", T.StringType()),
    T.StructField("processed_at", T.StringType()),
])

RAW_ORDER_ITEMS = T.StructType([T.StructField("order_id", T.StringType())] + ORDER_ITEM.fields)

TABLES = {
    "store_products": STORE_PRODUCTS,
    "store_users": STORE_USERS,
    "cart_polls": CART_POLLS,
    "fx_quotes": FX_QUOTES,
    "order_messages": ORDER_MESSAGES,
    "raw_orders": RAW_ORDERS,
    "cart_feed": CART_POLLS,
    "cart_feed_orders": RAW_ORDERS,
    "cancellation_messages": ORDER_MESSAGES,
    "raw_order_items": RAW_ORDER_ITEMS,
}

ORDER_COLUMNS = [f.name for f in RAW_ORDERS.fields]
ORDER_ITEM_COLUMNS = [f.name for f in RAW_ORDER_ITEMS.fields]

"""Readers for the store's API payloads as they are landed on shared storage.

The catalogue, user and cart endpoints return one JSON array per fetch and
the exchange-rate endpoint one JSON object.  Landed as files, they are read
here into the same shapes as the store's tables, so every job runs on
either.  Array order matters (a lookup takes an id's first listing), so
each element carries its position.  A file is read whole by one task, which
suits arrays of any layout and modest size; ``by_line`` reads arrays that
have each element on a line of its own, split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.sources.schemas import CART_POLLS, STORE_PRODUCTS, STORE_USERS


def _element(schema: T.StructType, drop: tuple[str, ...]) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name not in drop])


def _elements(by_line: bool, element: T.StructType) -> Column:
    """The elements in a text that holds a whole array, or one line of it."""
    text = F.col("value")
    if by_line:
        text = F.concat(F.lit("["), F.rtrim(F.ltrim(text, F.lit("[, \t\r")), F.lit("], \t\r")), F.lit("]"))
    return F.from_json(text, T.ArrayType(element), {"mode": "FAILFAST"})


def _layout(by_line: bool) -> dict[str, str]:
    return {"lineSep": "\n"} if by_line else {"wholetext": "true"}


def _read_newest(spark: SparkSession, path: str, element: T.StructType, by_line: bool) -> DataFrame:
    """One row per array element of the newest file, with its ``pos`` in the array.

    The file is found first and picked by name, so that Spark knows how
    large the rows are and doesn't broadcast a big snapshot.
    """
    file, changed = F.col("_metadata.file_path"), F.col("_metadata.file_modification_time")
    newest = spark.read.format("binaryFile").load(path).select(
        file.alias("file"), changed.alias("changed")).orderBy(F.desc("changed"), F.desc("file")).head()
    text = spark.read.options(**_layout(by_line)).text(path).where(file == F.lit(newest and newest.file))
    if not by_line:
        return text.select(F.posexplode(_elements(by_line, element)).alias("pos", "e")).select(
            F.col("pos").cast("long").alias("pos"), "e.*")
    rows = text.select(F.col("_metadata.file_block_start").alias("_block"), F.explode(_elements(by_line, element)).alias("e")).select(
        "_block", F.monotonically_increasing_id().alias("_at"), "e.*")
    blocks = rows.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))  # one row per block of the file
    shift = blocks.select("_block", (F.sum("_n").over(Window.orderBy("_block")) - F.col("_n") - F.col("_first")).alias("_shift"))
    return rows.join(F.broadcast(shift), "_block").withColumn("pos", F.col("_at") + F.col("_shift"))


def read_products(spark: SparkSession, path: str, by_line: bool = False) -> DataFrame:
    """The newest fetched catalogue array -> the store_products shape."""
    rows = _read_newest(spark, path, _element(STORE_PRODUCTS, ("pos",)), by_line)
    return rows.select(*[f.name for f in STORE_PRODUCTS.fields])


def read_users(spark: SparkSession, path: str, by_line: bool = False) -> DataFrame:
    """The newest fetched user array -> the store_users shape."""
    rows = _read_newest(spark, path, _element(STORE_USERS, ("pos",)), by_line)
    return rows.select(*[f.name for f in STORE_USERS.fields])


def _carts(files: DataFrame, by_line: bool) -> DataFrame:
    carts = files.select(F.col("_metadata.file_modification_time").alias("_landed"), F.explode(_elements(by_line, CART_POLLS)).alias("c"))
    return carts.select(*[f"c.{f.name}" for f in CART_POLLS.fields if f.name != "polled_at"],
                        F.coalesce("c.polled_at", "_landed").alias("polled_at"))


def read_carts(spark: SparkSession, path: str, by_line: bool = False) -> DataFrame:
    """Fetched cart arrays, one file per poll -> the cart_polls shape.

    Each cart's own ``polled_at`` counts, so a copied file keeps its poll
    time; only a cart without one takes the time at which its file was landed.
    """
    return _carts(spark.read.options(**_layout(by_line)).text(path), by_line)


def stream_carts(spark: SparkSession, path: str, max_files_per_trigger: int = 1000, by_line: bool = False) -> DataFrame:
    """Landed cart arrays as a stream -> the cart_polls shape.

    Each cart's own ``polled_at`` counts; only a cart without one takes the
    time at which its file was landed.
    """
    return _carts(spark.readStream.options(**_layout(by_line)).option("recursiveFileLookup", "true")
                  .option("maxFilesPerTrigger", str(max_files_per_trigger)).text(path), by_line)


def read_fx_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Fetched exchange-rate objects, one per file -> the fx_quotes shape."""
    payload = T.StructType([
        T.StructField("base_code", T.StringType()),
        T.StructField("time_last_update_unix", T.LongType()),
        T.StructField("rates", T.MapType(T.StringType(), T.DoubleType())),
    ])
    files = spark.read.text(path, wholetext=True).select(
        "value", F.col("_metadata.file_modification_time").alias("fetched_at"))
    quotes = files.select("fetched_at", F.from_json("value", payload, {"mode": "FAILFAST"})
                          .alias("q"))
    return quotes.select("fetched_at", "q.base_code", "q.time_last_update_unix", "q.rates")

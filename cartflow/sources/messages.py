"""Order messages as files: the producer's output and the ingest's input.

A message is one UTF-8 JSON object per line.  The same frame (``value``)
suits a Kafka sink; here messages land as text files so any file system
shared by the cluster can carry the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.operators.enrich import EVENT_COLUMNS


def order_messages(events: DataFrame) -> DataFrame:
    """order_id and the JSON text of each event; null fields are written as null."""
    body = F.to_json(F.struct(*EVENT_COLUMNS), {"ignoreNullFields": "false"})
    return events.select("order_id", body.alias("value"))


def write_messages(messages: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write message bodies as UTF-8 text, one message per line."""
    messages.select("value").write.mode(mode).text(folder)


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Message bodies written by ``write_messages``, with their order ids."""
    return (spark.read.text(folder)
            .select(F.get_json_object("value", "$.order_id").alias("order_id"), "value"))


def as_queue_messages(lines: DataFrame) -> DataFrame:
    """Give text messages the queue's shape: a unique message id, a time and bytes.

    Ids come from ``monotonically_increasing_id`` and are unique within one read.
    """
    return lines.select(
        F.monotonically_increasing_id().cast("string").alias("message_id"),
        F.current_timestamp().alias("publish_time"),
        F.col("value").cast("binary").alias("data"))


# Streaming reads need the schema stated, also for this fixed one.
BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def message_stream(spark: SparkSession, folder: str, fmt: str = "text",
                   max_files_per_trigger: int | None = 1000) -> DataFrame:
    """An unbounded read of order messages landed as files.

    ``text`` folders hold one message body per line.  A message id is the
    file and the line number, so equal bodies are messages of their own and
    re-reading a file yields the same ids.  Bodies keep their bytes, also where
    they are no valid text.  A file is read whole, so keep files to some
    hundred megabytes.  ``parquet`` folders already carry message_id, publish_time
    and data.  A broker source (for example Kafka's topic, partition and
    offset) maps onto the same three columns.  ``max_files_per_trigger``
    bounds each micro-batch, also when a stream starts with a backlog.
    """
    from cartflow.sources.schemas import ORDER_MESSAGES
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "parquet":
        return reader.schema(ORDER_MESSAGES).parquet(folder)
    files = reader.format("binaryFile").schema(BINARY_FILE).load(folder)
    # Latin-1 has a character for every byte, so lines can be cut as text and turned back.
    lines = F.split(F.decode("content", "ISO-8859-1"), "\r\n|\r|\n")
    return (files.select("path", "modificationTime", F.posexplode(lines).alias("line", "body"), F.size(lines).alias("n"))
            .where((F.col("line") < F.col("n") - 1) | (F.col("body") != ""))  # what follows the last line end
            .select(F.concat_ws("#", "path", "line").alias("message_id"),
                    F.col("modificationTime").alias("publish_time"),
                    F.encode("body", "ISO-8859-1").alias("data")))

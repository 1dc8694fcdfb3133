"""Which fields and types the order messages carry, without a schema stated beforehand."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions import events

MOST_HELD = 100_000  # fields that a task adds up before it gives them out
_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}


def fields_of(text: str) -> set[tuple[str, str]]:
    """Every (path, type) inside one JSON object.

    Keys are joined by dots and an array's elements add "[]".  A number is an
    integer if it is written without fraction and exponent, however long.
    """
    found, open_values = set(), [(None, json.loads(text, parse_int=lambda _: 0, parse_float=lambda _: 0.5))]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inner = [(key if path is None else f"{path}.{key}", x) for key, x in value.items()]
        else:
            inner = [(f"{path}[]", x) for x in value]
        found.update((p, _TYPES[type(x)]) for p, x in inner)
        open_values += [(p, x) for p, x in inner if isinstance(x, dict | list)]
    return found


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(held):
        return pa.RecordBatch.from_pylist([
            # Half of a surrogate pair can't be stored as text.
            {"path": path.encode("utf-8", "replace").decode(), "type": kind, "messages": n, "first": first, "last": last}
            for (path, kind), (n, first, last) in held.items()],
            pa.schema({"path": pa.string(), "type": pa.string(), "messages": pa.int64(), "first": pa.int64(), "last": pa.int64()}))

    held: dict = {}
    for batch in batches:
        for text, time in zip(batch.column(0), batch.column(1).to_pylist()):
            for field in fields_of(text.as_py()):
                n, first, last = held.get(field, (0, time, time))
                held[field] = n + 1, min(first, time), max(last, time)
            if len(held) > MOST_HELD:
                yield rows(held)
                held = {}
    yield rows(held)


def message_schema_report(messages: DataFrame) -> DataFrame:
    """Per field path and type: messages that carry it, and when it was first and last seen.

    Counts each message id once, if its body is one JSON object; whether the
    fields are those of an order doesn't matter.  Tasks add up their own
    messages, so only one row per field and task is shuffled.
    """
    objects = events.with_parsed(messages.dropDuplicates(["message_id"])).where(events.one_object())
    return (objects.select("_text", F.unix_micros("publish_time"))
            .mapInArrow(_summed, "path string, type string, messages bigint, first bigint, last bigint")
            .groupBy("path", "type").agg(F.sum("messages").alias("messages"),
                                         F.timestamp_micros(F.min("first")).alias("first_seen"),
                                         F.timestamp_micros(F.max("last")).alias("last_seen")))

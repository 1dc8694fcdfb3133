"""The live marts equal the batch models over the landed tables after every run."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cartflow.operators import models
from cartflow.sources.tables import stream_table
from cartflow.streaming import marts


def _run(spark, tmp_path, wh):
    stream = stream_table(spark, str(tmp_path / "data"), "order_messages", max_files_per_trigger=1)
    marts.stream_refresh_marts(stream, wh, str(tmp_path / "ckpt"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_totals_come_from_one_reading_of_the_batch(spark, tmp_path):
    schema = "k string, order_id string, v bigint"
    new = [("a", "1", 5), ("a", "1", 5), ("a", "2", None), ("a", None, 1), ("a", None, 1), (None, "1", 2), (None, None, None), ("b", "3", 4)]
    earlier = [("a", "2", 100), ("b", "4", 100), ("c", "1", 100), (None, None, 100)]
    stored = {}
    for name, rows in (("new", new), ("earlier", earlier)):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}")
        stored[name] = spark.read.schema(schema).parquet(f"{tmp_path}/{name}")
    totals = spark.createDataFrame([("a", 10, 3), ("d", None, 1)], "k string, v bigint, orders bigint")
    first = marts.add_to_totals(stored["new"], stored["earlier"], None, ["k"], ["v"])
    assert {tuple(r) for r in first.collect()} == {("a", 12, 1), (None, 2, 1), ("b", 4, 1)}
    both = marts.add_to_totals(stored["new"], stored["earlier"], totals, ["k"], ["v"])
    assert {tuple(r) for r in both.collect()} == {("a", 22, 4), (None, 2, 1), ("b", 4, 1), ("d", None, 1)}
    plan = first._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2, plan

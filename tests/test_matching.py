"""Live matching of returns and bursts, and duplicate customers, against plain Python."""

import datetime as dt
import json
import random

from plain_python import classify
from pyspark.sql import functions as F

from cartflow import config
from cartflow.operators import duplicates
from cartflow.sources.schemas import TABLES

T0 = dt.datetime(2024, 3, 1)


def _stream(spark, folder, name):
    return spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", "1").parquet(f"{folder}/{name}")


def _land(spark, folder, name, rows, batch):
    table = spark.createDataFrame(rows, TABLES[name])
    table.coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def _orders(times):
    return [(o, 1, "n", "e", "Rome", None, 1.0, 83.0, 83.0, t and t.isoformat(timespec="microseconds"), T0.isoformat()) for o, t in times]


def test_bursts_of_all_messages(spark, sf001):
    from cartflow import jobs
    from cartflow.sources.tables import read_table
    runs, seen = {}, set()
    for r in read_table(spark, sf001, "order_messages").collect():
        reason, order = classify(bytes(r.data))
        if reason is None and r.message_id not in seen and order["user_id"] is not None and order["order_id"] is not None:
            runs.setdefault(order["user_id"], []).append((r.publish_time, order["order_id"]))
        seen.add(r.message_id)
    want = set()
    for user, messages in runs.items():
        messages.sort()
        start = 0
        for i in range(1, len(messages) + 1):
            if i == len(messages) or messages[i][0] - messages[i - 1][0] > dt.timedelta(hours=1):
                ids = {o for _, o in messages[start:i]}
                carts = {o.split("-")[1] for o in ids}
                if len(carts) > 1:
                    want.add((user, messages[start][0], messages[i - 1][0], len(carts), len(ids)))
                start = i
    assert {tuple(r) for r in jobs.stream_order_bursts(spark, sf001).collect()} == want and want


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_duplicate_customers(spark, monkeypatch):
    """Invented people, many of whom share a phone number."""
    config.work_root(spark)
    dice = random.Random(9)
    change = lambda s: "".join(dice.choice(["", c, c, c, c, c + "é", "x"]) for c in s)
    people = [(f"{i}", change(dice.choice(["Ann Lee", "Bo", "Ágnes Kovács", "A"])), dice.choice(["555-1", "555-1", "555-12", "556", change("777-88")]))
              for i in range(160)] + [("n1", None, "555-1"), ("n2", "", "555-1"), ("n3", "Bo", ""), ("n4", "Bo", None)]
    group = {a: a for a, _, _ in people}
    known = [p for p in people if p[1] and p[2]]
    changed = True
    while changed:
        changed = False
        for a, n, p in known:
            for b, m, q in known:
                if group[b] < group[a] and _edits(p, q) <= 1 and _edits(n, m) <= 2:
                    group[a], changed = group[b], True
    want = {a: (g, list(group.values()).count(g)) for a, g in group.items()}
    table = spark.createDataFrame(people, "account string, user_name string, phone string")
    for large in (50, 3):
        monkeypatch.setattr(duplicates, "LARGE_BLOCK", large)
        assert {r.account: (r.customer, r.accounts) for r in duplicates.merge_duplicate_customers(table).collect()} == want

"""Repaired messages and the report on message fields against plain Python."""

import collections
import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from cartflow import config, jobs
from cartflow.operators import message_fields
from plain_python import classify
from test_ingest import CASES, EVENT, _with, _without

ITEM = EVENT["items"][0]

# Message bodies made up for the test: broken in ways that can be repaired, or nearly so.
BROKEN = [
    b"[" + _with(user_id="0042") + b"]",
    b" [" + _without("user_city") + b"]\n",
    b"[" + _with() + b"," + _with() + b"]",
    b"[[" + _with() + b"]]",
    b"[" + _with() + b"] x",
    b"[" + _with() + b"],[1",
    _with(user_id="7\n"), _with(user_id=""), _with(user_id="-7"), _with(user_id="9" * 30), _with(user_id="٧"),
    _with(items=[{**ITEM, "quantity": "3", "product_id": "11"}, ITEM]),
    _with(items=[{**ITEM, "unit_price_usd": "3"}]),
    _with(items=None, user_id="5"),
    json.dumps({k: v for k, v in EVENT.items() if not k.startswith("user_n") and k != "user_email"}).encode(),
    _without("order_id"),
]


def _plain_repair(body: bytes):
    """The repaired event, or None if the message stays rejected."""
    def whole(x):
        return int(x) if isinstance(x, str) and x and set(x) <= set("0123456789") and int(x) < 2**63 else x

    try:
        event = json.loads(body.decode("utf-8"))
    except ValueError:
        return None
    if isinstance(event, list) and len(event) == 1:
        event = event[0]
    if not isinstance(event, dict):
        return None
    event = {"user_name": "", "user_email": "", "user_city": "", **event}
    if "user_id" in event:
        event["user_id"] = whole(event["user_id"])
    if "items" in event and event["items"] is None:
        event["items"] = []
    if isinstance(event.get("items"), list):
        event["items"] = [{k: whole(x) if k in ("product_id", "quantity") else x for k, x in i.items()}
                          if isinstance(i, dict) else i for i in event["items"]]
    return None if classify(json.dumps(event).encode())[0] else event


def _messages(spark, bodies):
    rows = [(str(i), dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame([*rows, rows[0]], "message_id string, publish_time timestamp, data binary")


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_repairs_of_whole_tables(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    bodies = {r["message_id"]: r["data"] for r in pq.read_table(f"{folder}/order_messages.parquet").to_pylist()}
    want = {m: _plain_repair(b) for m, b in bodies.items() if classify(b)[0]}
    found = {r.message_id: r for r in jobs.repair_rejected_messages(spark, folder).collect()}
    assert {m: (r.repaired, r.order_id) for m, r in found.items()} == {
        m: (e is not None, e["order_id"] if e else None) for m, e in want.items()}


def _plain_fields(value, path=None):
    """(path, type) of every value inside a parsed object; numbers are (text,) tuples."""
    inner = [(k if path is None else f"{path}.{k}", x) for k, x in value.items()] if isinstance(value, dict) else [
        (f"{path}[]", x) for x in value]
    for p, x in inner:
        if isinstance(x, tuple):
            yield p, "number" if set(x[0]) & set(".eE") else "integer"
        elif isinstance(x, dict | list):
            yield p, "object" if isinstance(x, dict) else "array"
            yield from _plain_fields(x, p)
        else:
            yield p, "null" if x is None else "boolean" if isinstance(x, bool) else "string"


def _plain_report(messages):
    seen = collections.defaultdict(list)
    for data, time in messages:
        try:
            event = json.loads(data.decode("utf-8"), parse_int=lambda t: (t,), parse_float=lambda t: (t,),
                               parse_constant=lambda t: 1 / 0)
        except (ValueError, ZeroDivisionError):
            continue
        if isinstance(event, dict):
            for field in set(_plain_fields(event)):
                seen[field].append(time)
    return {f: (len(t), min(t), max(t)) for f, t in seen.items()}


def _found_report(df):
    return {(r.path, r.type): (r.messages, r.first_seen, r.last_seen) for r in df.collect()}


def test_fields_of_odd_messages(spark):
    bodies = [*(b for b, _ in CASES), *BROKEN, b'{"a": {"b.c": [[1, 1.0], {"": true}]}, "": null, "n": ' + b"7" * 500 + b"}",
              b'{"a": 1e2, "a": -0, "e": {}, "f": []}', b'{"deep": ' + b"[" * 300 + b"]" * 300 + b"}"]
    messages = _messages(spark, bodies)
    want = _plain_report([(b, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)) for i, b in enumerate(bodies)])
    assert _found_report(message_fields.message_schema_report(messages)) == want
    assert message_fields.message_schema_report(messages.limit(0)).count() == 0
    assert message_fields.fields_of('{"a\\u0062": [2, "x", null]}') == {
        ("ab", "array"), ("ab[]", "integer"), ("ab[]", "string"), ("ab[]", "null")}


def test_fields_of_a_whole_table(spark, sf001):
    rows = {r["message_id"]: r for r in pq.read_table(f"{sf001}/order_messages.parquet").to_pylist()}
    want = _plain_report([(r["data"], r["publish_time"].replace(tzinfo=None)) for r in rows.values()])
    assert _found_report(jobs.message_schema_report(spark, sf001)) == want

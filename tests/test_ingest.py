"""Landing order messages: outcomes, header rows and item rows against plain Python."""

import collections
import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from cartflow import jobs
from cartflow.functions import events
from cartflow.operators import ingest
from plain_python import classify

EVENT = {"order_id": "ORD-1-1704067200", "user_id": 1, "user_name": "ada lane",
         "user_email": "ada@example.com", "user_city": "Northport",
         "order_date": "2020-03-01T00:00:00.000Z",
         "items": [{"product_id": 1, "product_title": "Backpack", "category": "bags", "quantity": 2,
                    "unit_price_usd": 109.95, "total_price_usd": 219.9}],
         "total_amount_usd": 219.9, "total_amount_inr": 18361.65, "currency_rate_usd_inr": 83.5,
         "ingested_at": "2024-01-01T00:00:00.000000"}


def _with(**changes):
    e = dict(EVENT)
    e.update(changes)
    return json.dumps(e).encode()


def _without(key):
    e = dict(EVENT)
    e.pop(key)
    return json.dumps(e).encode()


# Message bodies made up for the test, one per case the ingest must decide.
CASES = [
    (json.dumps(EVENT).encode(), None),
    (json.dumps(EVENT, ensure_ascii=True).replace("ada", "\\u00e5da").encode(), None),
    (_with(extra_key=1), None),
    (_with(processed_at="2030-01-01T00:00:00"), None),
    (_with(user_city=None), None),
    (_with(items=[]), None),
    (_without("items"), None),
    (b'  ' + json.dumps(EVENT).encode() + b'\n', None),
    (json.dumps(EVENT).encode()[:-1] + b', "user_id": 7}', None),
    (b"\xff" + json.dumps(EVENT).encode(), "bad_encoding"),
    (b"", "malformed"),
    (json.dumps(EVENT).encode()[:40], "malformed"),
    (json.dumps(EVENT).replace('"', "'").encode(), "malformed"),
    (json.dumps(EVENT).encode() + b" x", "malformed"),
    (json.dumps(EVENT).encode() + json.dumps(EVENT).encode(), "malformed"),
    (b"null", "malformed"), (b"3", "malformed"), (b"[]", "malformed"),
    (b"[" + json.dumps(EVENT).encode() + b"]", "malformed"),
    (_with(user_id="7"), "malformed"),
    (_with(user_id=7.5), "malformed"),
    (json.dumps(EVENT).replace("219.9,", "NaN,", 1).encode(), "malformed"),
    (_with(total_amount_usd="NaN"), "malformed"),
    (_with(user_name=5), "malformed"),
    (_with(items={"a": 1}), "malformed"),
    (_with(items=[1]), "malformed"),
    (_with(items=[{**EVENT["items"][0], "quantity": "2"}]), "malformed"),
    (b"{}", "missing_field"),
    (_without("user_email"), "missing_field"),
    (_with(items=[{k: v for k, v in EVENT["items"][0].items() if k != "quantity"}]), "missing_field"),
    (_with(items=None), "missing_field"),
    (_with(items=[EVENT["items"][0], None]), "malformed"),
    (_with(items=[[], EVENT["items"][0]]), "malformed"),
    (_with(items="none"), "malformed"),
    (_with(items=[dict.fromkeys(EVENT["items"][0])]), None),
    (_with(items=[EVENT["items"][0], {}]), "missing_field"),
    (_with(items=[{}, {**EVENT["items"][0], "category": 1}]), "malformed"),
    (_with(items=None, user_id="7"), "malformed"),
    (json.dumps({"user_id": 1, "items": 5}).encode(), "malformed"),
    (_with(total_amount_usd=10**25, total_amount_inr=1e300, currency_rate_usd_inr=83), None),
    (_with(user_id=10**25), "malformed"),
]


@pytest.fixture(scope="module")
def case_messages(spark):
    rows = [(str(i), dt.datetime(2024, 1, 1), body) for i, (body, _) in enumerate(CASES)]
    rows.append(("0", dt.datetime(2024, 1, 1), CASES[0][0]))  # a redelivery
    return spark.createDataFrame(rows, "message_id string, publish_time timestamp, data binary")


def test_python_statement_agrees_with_cases():
    assert [classify(b)[0] for b, _ in CASES] == [want for _, want in CASES]


def test_reasons_for_each_case(spark, case_messages):
    got = {r.message_id: r.reason for r in ingest.reject_malformed_messages(case_messages).collect()}
    want = {str(i): reason for i, (_, reason) in enumerate(CASES) if reason}
    assert got == want


def test_each_field_is_looked_up_once(spark):
    """Looking into the parsed body is most of what a check costs."""
    text = str(events.reason())
    fields = [*events.HEADER_STRINGS, *events.HEADER_INTEGERS, *events.HEADER_NUMBERS,
              *events.ITEM_STRINGS, *events.ITEM_INTEGERS, *events.ITEM_NUMBERS]
    assert {f: text.count(f) for f in fields} == dict.fromkeys(fields, 1)


def test_accepted_cases_land_once(spark, case_messages):
    orders = ingest.ingest_orders(case_messages).collect()
    accepted = [i for i, (_, r) in enumerate(CASES) if r is None]
    assert len(orders) == len(accepted)
    last_key = [r for r in orders if r.user_id == 7]
    assert len(last_key) == 1 and last_key[0].user_name == "ada lane"
    names = {r.user_name for r in orders}
    assert "åda lane" in names
    items = ingest.ingest_order_items(case_messages).collect()
    with_items = [i for i in accepted if json.loads(CASES[i][0]).get("items")]
    assert len(items) == len(with_items)


def test_quality_summary_counts(spark, case_messages):
    got = {r.outcome: r.messages for r in ingest.message_quality_summary(case_messages).collect()}
    reasons = collections.Counter(r or "accepted" for _, r in CASES)
    assert got == {"accepted": reasons["accepted"], "bad_encoding": reasons["bad_encoding"],
                   "malformed": reasons["malformed"], "missing_field": reasons["missing_field"],
                   "redelivered": 1}


def _python_landing(folder):
    rows = pq.read_table(f"{folder}/order_messages.parquet").to_pylist()
    first = {}
    for r in rows:
        first.setdefault(r["message_id"], r)
    outcomes, headers, items = {}, [], []
    for mid, r in first.items():
        reason, obj = classify(r["data"])
        outcomes[mid] = reason
        if reason is None:
            headers.append(tuple(obj[k] for k in
                                 ["order_id", "user_id", "user_name", "user_email", "user_city",
                                  "order_date", "total_amount_usd", "total_amount_inr",
                                  "currency_rate_usd_inr", "ingested_at"]))
            for it in obj.get("items") or []:
                items.append((obj["order_id"], it["product_id"], it["product_title"], it["category"],
                              it["quantity"], it["unit_price_usd"], it["total_price_usd"]))
    return outcomes, headers, items


def _f(v):
    return float(v) if isinstance(v, int) and not isinstance(v, bool) else v


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_landing_matches_python(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    outcomes, headers, items = _python_landing(folder)
    rejected = {r.message_id: r.reason for r in jobs.reject_malformed_messages(spark, folder).collect()}
    assert rejected == {m: r for m, r in outcomes.items() if r}
    got = jobs.ingest_orders(spark, folder).collect()
    got_h = sorted((tuple(_f(x) for x in r[:10]) for r in got), key=repr)
    assert got_h == sorted((tuple(_f(x) for x in h) for h in headers), key=repr)
    assert all(len(r.processed_at) == 26 for r in got)
    got_i = sorted((tuple(_f(x) for x in r) for r in jobs.ingest_order_items(spark, folder).collect()), key=repr)
    assert got_i == sorted((tuple(_f(x) for x in i) for i in items), key=repr)

"""Building order events from polled carts, publishing them, and cart changes."""

import json

import pyarrow.parquet as pq
import pytest

from cartflow import jobs
from plain_python import build_events


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _python_events(folder):
    quotes = _table(folder, "fx_quotes")
    for q in quotes:
        q["rates"] = dict(q["rates"]) if q["rates"] is not None else None
    return build_events(_table(folder, "cart_polls"), _table(folder, "store_users"),
                        _table(folder, "store_products"), quotes)


def _event_key(e):
    return json.dumps(e, sort_keys=True)


@pytest.mark.parametrize("folder_fixture", ["sf0001", "odd"])
def test_events_match_plain_python(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = [r.asDict(recursive=True) for r in jobs.build_order_events(spark, folder).collect()]
    want = _python_events(folder)
    assert sorted(map(_event_key, got)) == sorted(map(_event_key, want))


def test_published_messages_parse_back_to_events(spark, sf0001):
    events = {}
    for r in jobs.build_order_events(spark, sf0001).collect():
        events.setdefault(r.order_id, []).append(r.asDict(recursive=True))
    messages = jobs.publish_order_messages(spark, sf0001).collect()
    assert len(messages) == sum(len(v) for v in events.values())
    for m in messages:
        parsed = json.loads(m.value)
        assert set(parsed) == set(events[m.order_id][0])
        assert all(set(i) == {"product_id", "product_title", "category", "quantity",
                              "unit_price_usd", "total_price_usd"} for i in parsed["items"])
        assert parsed in events[m.order_id]


def test_stream_publishes_the_batch_messages(spark, sf0001):
    batch = sorted((r.order_id, r.value) for r in jobs.publish_order_messages(spark, sf0001).collect())
    streamed = sorted((r.order_id, r.value) for r in jobs.stream_enrich_carts(spark, sf0001).collect())
    assert [o for o, _ in streamed] == [o for o, _ in batch]
    assert sorted(json.dumps(json.loads(v), sort_keys=True) for _, v in streamed) == \
        sorted(json.dumps(json.loads(v), sort_keys=True) for _, v in batch)


def _python_changes(folder):
    rows = _table(folder, "cart_polls")
    polls = sorted({r["polled_at"] for r in rows})
    state = {}
    for r in rows:
        key = json.dumps([r["userId"], r["date"], r["products"]], sort_keys=True, default=str)
        state.setdefault((r["id"], r["polled_at"]), set()).add(key)
    out = set()
    carts = {c for c, _ in state}
    for i, p in enumerate(polls):
        for c in carts:
            cur = state.get((c, p))
            prev = state.get((c, polls[i - 1])) if i > 0 else None
            if cur is not None and prev is None:
                out.add((c, p, "new"))
            elif cur is None and prev is not None:
                out.add((c, p, "removed"))
            elif cur is not None and cur != prev:
                out.add((c, p, "changed"))
    return out


@pytest.mark.parametrize("folder_fixture", ["sf0001", "odd"])
def test_cart_snapshot_changes(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = {(r.cart_id, r.polled_at, r.change) for r in jobs.cart_snapshot_changes(spark, folder).collect()}
    want = _python_changes(folder)
    norm = lambda s: {(c, p.replace(tzinfo=None) if p.tzinfo is None else p.astimezone(None).replace(tzinfo=None), k) for c, p, k in s}
    assert norm(got) == norm(want)


def test_end_to_end_daily_revenue_matches_model_of_events(spark, sf0001):
    import datetime as dt
    events = _python_events(sf0001)
    days = {}
    for e in events:
        text = e["order_date"]
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        if t.tzinfo is None:
            t = t.replace(tzinfo=dt.timezone.utc)
        day = t.astimezone(dt.timezone.utc).date()
        d = days.setdefault(day, {"ids": set(), "usd": 0, "inr": 0, "n": 0})
        d["ids"].add(e["order_id"])
        d["usd"] += round(e["total_amount_usd"] * 100)
        d["inr"] += round(e["total_amount_inr"] * 100)
        d["n"] += 1
    got = {r.order_day: r for r in jobs.carts_to_daily_revenue(spark, sf0001).collect()}
    assert set(got) == set(days)
    for day, d in days.items():
        r = got[day]
        assert r.total_orders == len(d["ids"])
        assert r.total_revenue_usd == d["usd"] / 100
        assert r.total_revenue_inr == d["inr"] / 100
        assert abs(r.avg_order_value_usd - d["usd"] / 100 / d["n"]) < 1e-9


@pytest.mark.parametrize("folder_fixture", ["sf0001", "odd"])
def test_nested_items_match_plain_python(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    want = sorted(_event_key({"cart": e["order_id"].split("-")[1], "items": e["items"]})
                  for e in _python_events(folder))
    got = sorted(_event_key({"cart": str(r.cart_id), "items": [i.asDict() for i in r.items]})
                 for r in jobs.nest_order_items(spark, folder).collect())
    assert got == want

"""Reading landed API payloads and message files."""

import datetime as dt
import json
import os

import pytest

from cartflow.operators import enrich, lookups
from cartflow.sources import messages, store_api

# A small catalogue, user list, cart poll and rate quote, made up for the test.
PRODUCTS = [
    {"id": 1, "title": "Backpack", "category": "bags", "price": 109.95,
     "rating": {"rate": 3.9, "count": 120}},
    {"id": 2, "title": "T-Shirt", "category": "clothing", "price": 22.3},
    {"id": 1, "title": "Never chosen", "category": "bags", "price": 1.0},
]
USERS = [
    {"id": 1, "email": "ada@example.com", "name": {"firstname": "ada", "lastname": "lane"},
     "address": {"city": "Northport", "geolocation": {"lat": "1", "long": "2"}}},
    {"id": 2, "email": "ben@example.com", "name": {"firstname": "ben"},
     "address": {"city": "Southfield"}},
]
CARTS = [
    {"id": 1, "userId": 1, "date": "2020-03-01T00:00:00.000Z",
     "products": [{"productId": 1, "quantity": 2}, {"productId": 2, "quantity": 1}]},
    {"id": 5, "userId": 9, "products": []},
]
QUOTE = {"result": "success", "base_code": "USD", "time_last_update_unix": 1704067200,
         "rates": {"USD": 1, "INR": 83.5, "EUR": 0.92}}


def _write(path, obj):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps(obj), encoding="utf-8")


def test_payloads_read_into_table_shapes(spark, tmp_path):
    _write(tmp_path / "products" / "fetch-1.json", PRODUCTS)
    _write(tmp_path / "users" / "fetch-1.json", USERS)
    _write(tmp_path / "carts" / "poll-1.json", CARTS)
    _write(tmp_path / "fx" / "quote-1.json", QUOTE)
    products = store_api.read_products(spark, str(tmp_path / "products"))
    users = store_api.read_users(spark, str(tmp_path / "users"))
    carts = store_api.read_carts(spark, str(tmp_path / "carts"))
    quotes = store_api.read_fx_quotes(spark, str(tmp_path / "fx"))
    assert [(r.pos, r.id, r.title) for r in products.orderBy("pos").collect()] == [
        (0, 1, "Backpack"), (1, 2, "T-Shirt"), (2, 1, "Never chosen")]
    lookup = {r.id: r.title for r in lookups.load_product_lookup(products).collect()}
    assert lookup == {1: "Backpack", 2: "T-Shirt"}
    names = {r.id: r.user_name for r in lookups.load_user_lookup(users).collect()}
    assert names == {1: "ada lane", 2: "ben"}
    rate = lookups.fx_inr_rate(quotes).first().rate_usd_inr
    assert rate == 83.5
    events = {r.order_id.split("-")[1]: r for r in enrich.build_order_events(
        carts, lookups.load_user_lookup(users), lookups.load_product_lookup(products),
        lookups.fx_inr_rate(quotes)).collect()}
    assert events["1"].total_amount_usd == 242.2 and events["1"].total_amount_inr == 20223.7
    assert events["5"].items == [] and events["5"].user_name == ""


def test_copied_cart_files_keep_their_poll_time(spark, tmp_path):
    carts = [{"id": 1, "userId": 1, "products": [], "polled_at": "2024-03-05T10:00:00Z"}, {"id": 2, "userId": 1, "products": []}]
    _write(tmp_path / "carts" / "poll-1.json", carts)
    found = {r.id: r.polled_at for r in store_api.read_carts(spark, str(tmp_path / "carts")).collect()}
    assert found[1] == dt.datetime(2024, 3, 5, 10) and found[2] > dt.datetime(2025, 1, 1)


def _planned_bytes(df):
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def test_arrays_with_one_element_a_line_are_split_and_keep_their_order(spark, tmp_path):
    # Made-up catalogue; titles hold the characters that part array elements.
    products = [{"id": 7 * i % 501, "title": f"[{i}], {{\n}}]", "category": "c", "price": 1.0} for i in range(2000)]
    for n, listed in enumerate([[{"id": 1, "title": "old"}], products]):
        path = tmp_path / "products" / f"fetch-{n}.json"
        path.parent.mkdir(exist_ok=True)
        path.write_text("[" + ",\n".join(json.dumps(p) for p in listed) + "]\n", encoding="utf-8")
        os.utime(path, (1700000000 + n, 1700000000 + n))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, "9000")
        found = store_api.read_products(spark, str(tmp_path / "products"), by_line=True)
        assert found.rdd.getNumPartitions() > 4
        assert [(r.pos, r.id, r.title) for r in found.orderBy("pos").collect()] == [
            (i, p["id"], p["title"]) for i, p in enumerate(products)]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("layout", [{}, {"by_line": True}])
def test_a_large_snapshot_is_not_planned_as_a_small_one(spark, tmp_path, layout):
    """Spark broadcasts through its driver what it takes to be small."""
    path = tmp_path / "users" / "fetch-1.json"
    _write(path, USERS * 5000)
    users = lookups.load_user_lookup(store_api.read_users(spark, str(tmp_path / "users"), **layout))
    assert _planned_bytes(users) > path.stat().st_size / 10

"""Jobs without reference SQL, checked against plain-Python computations."""

import collections
import datetime as dt
import itertools
import math

import pyarrow.parquet as pq
import pytest

from cartflow import jobs


def _rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _parse(text):
    t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_quality_report(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    raw = _rows(folder, "raw_orders")
    got = {r.column_name: tuple(r[1:]) for r in jobs.raw_orders_quality_report(spark, folder).collect()}
    assert list(got) == list(raw[0].keys())
    for col in raw[0]:
        vals = [r[col] for r in raw]
        text = all(isinstance(v, str) for v in vals if v is not None)
        number = all(isinstance(v, (int, float)) for v in vals if v is not None)
        bad_time = 0
        if col in ("order_date", "ingested_at", "processed_at"):
            for v in vals:
                if v is not None:
                    try:
                        _parse(v)
                    except ValueError:
                        bad_time += 1
        want = (sum(v is None for v in vals),
                sum(1 for v in vals if isinstance(v, str) and v.strip() == "") if text else 0,
                bad_time,
                sum(1 for v in vals if v is not None and v < 0) if number and not text else 0,
                len({v for v in vals if v is not None}))
        assert got[col] == want, col


def test_approximate_answers_within_bounds(spark, sf001):
    raw = _rows(sf001, "raw_orders")
    exact = collections.defaultdict(set)
    for r in raw:
        day = _parse(r["order_date"]).astimezone(dt.timezone.utc).date() if r["order_date"] else None
        exact[day]
        if r["user_id"] is not None:
            exact[day].add(r["user_id"])
    got = {r.order_day: r.approx_customers for r in jobs.approx_distinct_customers_daily(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, users in exact.items():
        n = len(users)
        assert abs(got[day] - n) <= (2 if n < 40 else 0.05 * n)

    values = collections.defaultdict(list)
    for r in raw:
        values[r["user_city"]]
        if r["total_amount_usd"] is not None:
            values[r["user_city"]].append(r["total_amount_usd"])
    for r in jobs.approx_order_value_quantiles(spark, sf001).collect():
        v = sorted(values[r.user_city])
        assert r.n == len(v)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(v))

    items = _rows(sf001, "raw_order_items")
    units = collections.Counter()
    for r in items:
        if r["quantity"] is not None:
            units[r["product_id"]] += r["quantity"]
    total = sum(units.values())
    got = {r.product_id: r.est_units for r in jobs.heavy_hitter_products(spark, sf001).collect()}
    assert {p for p, u in units.items() if u >= 0.01 * total} <= set(got)
    assert all(units[p] >= 0.009 * total and abs(e - units[p]) <= 0.001 * total for p, e in got.items())


def _baskets(folder):
    b = collections.defaultdict(set)
    for r in _rows(folder, "raw_order_items"):
        if r["order_id"] is not None and r["product_id"] is not None:
            b[r["order_id"]].add(r["product_id"])
    return list(b.values())


def test_itemsets_and_rules_match_brute_force(spark, sf0001):
    baskets = _baskets(sf0001)
    total = len(baskets)
    need = max(2, math.ceil(0.002 * total - 1e-12))
    counts = collections.Counter()
    for b in baskets:
        for k in range(1, len(b) + 1):
            for combo in itertools.combinations(sorted(b), k):
                counts[combo] += 1
    want = {c: n for c, n in counts.items() if n >= need}
    got = {tuple(r["items"]): (r["orders"], r["support"]) for r in jobs.frequent_itemsets(spark, sf0001).collect()}
    assert {k: v[0] for k, v in got.items()} == want
    assert all(abs(s - want[k] / total) < 1e-12 for k, (_, s) in got.items())

    rules = {}
    for s, n in want.items():
        if len(s) < 2:
            continue
        for c in s:
            ante = tuple(x for x in s if x != c)
            conf = n / want[ante]
            if conf >= 0.1:
                rules[(ante, c)] = (n / total, conf, conf / (want[(c,)] / total))
    got_rules = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift)
                 for r in jobs.association_rules(spark, sf0001).collect()}
    assert set(got_rules) == set(rules)
    for k, v in rules.items():
        assert all(abs(a - b) < 1e-9 * max(1, abs(b)) for a, b in zip(got_rules[k], v))


def test_segments_cover_customers(spark, sf001):
    seg = jobs.customer_segments(spark, sf001).collect()
    rfm = [r for r in jobs.customer_rfm(spark, sf001).collect() if r.last_order_day is not None]
    assert {r.user_id for r in seg} == {r.user_id for r in rfm}
    assert all(r.segment is not None and 1 <= r.r_score <= 3 for r in seg)
    assert len({r.segment for r in seg}) >= 3


def test_recommendations_rank_held_out_purchases_above_chance(spark, sf001):
    recs = jobs.product_recommendations(spark, sf001).collect()
    per_user = collections.defaultdict(list)
    for r in recs:
        per_user[r.user_id].append(r)
    assert per_user and all(sorted(x.rank for x in v) == list(range(1, len(v) + 1)) for v in per_user.values())
    hit = sum(r.already_bought for r in recs) / len(recs)
    products = {r["product_id"] for r in _rows(sf001, "raw_order_items") if r["product_id"] is not None}
    bought = collections.defaultdict(set)
    orders = {r["order_id"]: r["user_id"] for r in _rows(sf001, "raw_orders")}
    for r in _rows(sf001, "raw_order_items"):
        if orders.get(r["order_id"]) is not None and r["product_id"] is not None:
            bought[orders[r["order_id"]]].add(r["product_id"])
    chance = sum(len(v) for v in bought.values()) / (len(bought) * len(products))
    assert hit > 2 * chance


def test_forecast_covers_the_next_four_weeks(spark, sf001):
    rows = jobs.daily_revenue_forecast(spark, sf001).collect()
    last = max(r.order_day for r in jobs.kpi_daily_revenue(spark, sf001).collect() if r.order_day)
    assert [r.order_day for r in rows] == [last + dt.timedelta(days=i) for i in range(1, 29)]
    assert all(r.lower_usd <= r.forecast_usd <= r.upper_usd for r in rows)


def test_message_delivery_lag(spark, odd):
    from plain_python import classify
    first = {}
    for r in _rows(odd, "order_messages"):
        first.setdefault(r["message_id"], r)
    hours = collections.defaultdict(list)
    for r in first.values():
        reason, obj = classify(r["data"])
        if reason is None:
            hour = r["publish_time"].replace(minute=0, second=0, microsecond=0)
            try:
                lag = (r["publish_time"] - _parse(obj["ingested_at"])).total_seconds()
            except (TypeError, ValueError, AttributeError):
                lag = None
            hours[hour.astimezone(dt.timezone.utc).replace(tzinfo=None)].append(lag)
    got = {r.publish_hour: r for r in jobs.message_delivery_lag(spark, odd).collect()}
    assert set(got) == set(hours)
    for h, lags in hours.items():
        r = got[h]
        known = sorted(x for x in lags if x is not None)
        assert r.messages == len(lags)
        assert r.late_messages == sum(1 for x in known if x > 3600)
        if known:
            assert abs(r.max_lag_seconds - known[-1]) < 1e-6
            assert known[0] - 1e-6 <= r.p50_lag_seconds <= known[-1] + 1e-6


def test_forecast_on_held_out_weeks_is_no_worse_than_the_mean(spark, sf001):
    from pyspark.sql import functions as F

    from cartflow.operators import forecast
    from cartflow.sources.tables import read_table
    raw = read_table(spark, sf001, "raw_orders")
    series = {r.order_day: r.revenue_usd for r in forecast.daily_revenue_series(raw).collect()}
    day = F.to_date(F.col("order_date").try_cast("timestamp"))
    for weeks in (4, 8, 12):
        cutoff = max(series) - dt.timedelta(weeks=weeks)
        known = [v for d, v in series.items() if d <= cutoff]
        pred = forecast.daily_revenue_forecast(raw.where(day <= F.lit(cutoff))).collect()
        mean = sum(known) / len(known)
        assert sum(abs(r.forecast_usd - series[r.order_day]) for r in pred) <= 1.001 * sum(
            abs(mean - series[r.order_day]) for r in pred)
        assert all(0 <= r.lower_usd <= r.forecast_usd for r in pred)


def test_forecast_follows_a_weekly_pattern(spark):
    from cartflow.operators import forecast
    start = dt.date(2024, 1, 1)
    rows = [((start + dt.timedelta(days=i)).isoformat(), 100.0 * (i % 7) + i % 3) for i in range(140)]
    got = forecast.daily_revenue_forecast(spark.createDataFrame(rows, "order_date string, total_amount_usd double")).collect()
    assert len(got) == 28 and all(abs(r.forecast_usd - 100 * ((140 + i) % 7) - 1) < 5 for i, r in enumerate(got))

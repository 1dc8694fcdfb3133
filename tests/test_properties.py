"""Properties of the model layer over generated raw tables with repeats and nulls."""

import datetime as dt

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from cartflow.operators import analyses, models

ORDER_IDS = st.sampled_from([f"ORD-{i}-1" for i in range(6)] + [None])
CENTS = st.one_of(st.none(), st.integers(min_value=0, max_value=500000).map(lambda c: c / 100))
DATES = st.one_of(st.none(), st.dates(dt.date(2023, 1, 1), dt.date(2023, 1, 20)).map(
    lambda d: d.isoformat() + "T12:00:00.000Z"))
HEADER = st.tuples(ORDER_IDS, st.sampled_from([1, 2, 3, None]), st.sampled_from(["a", "b", ""]),
                   st.sampled_from(["x", "y", None]), DATES, CENTS)
ITEM = st.tuples(ORDER_IDS, st.sampled_from([7, 8, 9, None]), st.sampled_from(["k", "K", None]),
                 st.one_of(st.none(), st.integers(1, 5)), CENTS)


@settings(max_examples=10, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(headers=st.lists(HEADER, min_size=1, max_size=25), items=st.lists(ITEM, max_size=40))
def test_revenue_adds_up(spark, headers, items):
    raw_o = spark.createDataFrame(
        [(o, u, n, "e", c, d, usd, usd, 83.25 if usd is not None else None,
          "2024-01-01T00:00:00.000000", "2024-01-01T00:00:01.000000")
         for o, u, n, c, d, usd in headers],
        "order_id string, user_id bigint, user_name string, user_email string, user_city string, "
        "order_date string, total_amount_usd double, total_amount_inr double, "
        "currency_rate_usd_inr double, ingested_at string, processed_at string")
    raw_i = spark.createDataFrame(
        [(o, p, "t", c, q, usd, usd) for o, p, c, q, usd in items],
        "order_id string, product_id bigint, product_title string, category string, "
        "quantity bigint, unit_price_usd double, total_price_usd double")
    fact = models.fact_orders(models.stg_orders(raw_o), models.stg_order_items(raw_i))
    assert fact.count() == len(headers)
    daily = models.kpi_daily_revenue(fact)
    cents = sum(round(h[5] * 100) for h in headers if h[5] is not None)
    total = sum(r.total_revenue_usd or 0 for r in daily.collect())
    assert abs(total - cents / 100) < 1e-6
    score = analyses.dashboard_scorecards(fact).first()
    assert round((score.total_revenue_usd or 0) * 100) == cents
    running = analyses.cumulative_revenue(daily).collect()
    assert abs((running[-1].cumulative_revenue_usd or 0) - cents / 100) < 1e-6
    item_cents = sum(round(i[4] * 100) for i in items if i[4] is not None)
    by_category = sum(r.total_revenue_usd or 0 for r in models.kpi_category_revenue(raw_i).collect())
    by_product = sum(r.total_revenue_usd or 0 for r in models.kpi_top_products(raw_i).collect())
    assert abs(by_category - item_cents / 100) < 1e-6 and abs(by_product - item_cents / 100) < 1e-6
    known = {h[0] for h in headers if h[0] is not None}
    rolled = {r.order_id: r.total_items for r in fact.collect() if r.total_items is not None}
    for oid, n in rolled.items():
        assert n == sum(1 for i in items if i[0] == oid) and oid in known

"""Rolling customers, revenue levels, buying sequences and the product network against plain versions."""

import datetime as dt
import itertools
import random
from statistics import median

import numpy as np
from compare import duck

from cartflow import jobs
from cartflow.operators import ledger, network, ranges, sequences


def test_running_sums_and_previous_rows_cross_ranges(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # restored by the next job
    dice = random.Random(2)
    rows = [(dice.choice([None, 1, 1, 2, 3]), dice.randrange(3)) for _ in range(500)]
    table = spark.createDataFrame(rows, "a int, b int").repartition(7)
    stored = ranges.store_ranges(table, ["a", "b"], str(tmp_path / "ranges"))
    assert stored.select(ranges.RANGE).distinct().count() > 1
    found = ranges.with_previous(stored, ["a", "b"], ["a", "b"], "previous")
    found = ranges.with_running_sums(found, ["a", "b"], {"n": stored.b * 0 + 1, "total": stored.b}).collect()
    found.sort(key=lambda r: r.n)
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert [(r.a, r.b) for r in found] == want
    assert [r.total for r in found] == list(itertools.accumulate(b for _, b in want))
    assert [r.previous and tuple(r.previous) for r in found] == [None, *want[:-1]]


def test_rolling_customers_are_near_the_exact_counts(spark, sf001):
    exact = duck(sf001).execute("""
        WITH d AS (SELECT DISTINCT user_id, CAST(CAST(order_date AS TIMESTAMPTZ) AS DATE) AS day FROM raw_orders
                   WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
        days AS (SELECT DISTINCT day FROM d),
        near AS (SELECT days.day, user_id, bool_or(d.day > days.day - 7) AS week, bool_or(d.day > days.day - 30) AS month,
                        bool_or(d.day <= days.day - 30) AS before
                 FROM days JOIN d ON d.day BETWEEN days.day - 59 AND days.day GROUP BY 1, 2)
        SELECT day, count(*) FILTER (week), count(*) FILTER (month), count(*) FILTER (month AND before), count(*) FROM near GROUP BY 1
        """).fetchall()
    found = {r.order_day: r for r in jobs.rolling_active_customers(spark, sf001).collect()}
    assert set(found) == {r[0] for r in exact}
    for day, week, month, back, both in exact:
        assert abs(found[day].customers_7d - week) <= 0.05 * week
        assert abs(found[day].customers_30d - month) <= 0.05 * month
        assert 0 <= found[day].returning_30d and abs(found[day].returning_30d - back) <= 0.05 * both


def _cheapest_cut(values, least):
    """Every way to cut the days, by total cost, number of periods and starts."""
    n = len(values)
    cost = lambda part: sum(abs(v - median(part)) for v in part)
    price = cost(values) / n * float(np.log(n))
    starts = [[0, *s] for k in range(n // least) for s in itertools.combinations(range(least, n - least + 1), k)]
    ways = [s for s in starts if all(b - a >= least for a, b in zip(s, [*s[1:], n]))] or [[0]]
    return min((round(sum(cost(values[a:b]) for a, b in zip(s, [*s[1:], n])) + len(s) * price, 6), len(s), s) for s in ways)[2]


def test_revenue_levels_are_the_cheapest_cut(spark):
    dice = random.Random(4)
    for n, level in [(1, 0), (7, 5), (13, 0), (14, 9), (18, 9), (18, 0)]:
        values = [dice.randrange(4) + (level if i > n // 2 else 0) + (50 if i == 3 else 0) for i in range(n)]
        days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(n)]
        daily = spark.createDataFrame([(d, v / 100) for d, v in zip(days, values)], "order_day date, revenue_usd double")
        found = sorted(ledger.revenue_level_changes(daily, least=4).collect())
        assert [r.first_day for r in found] == [days[i] for i in _cheapest_cut(values, 4)]
        assert sum(r.days for r in found) == n and found[-1].last_day == days[-1]
        for r in found:
            part = values[(r.first_day - days[0]).days:(r.last_day - days[0]).days + 1]
            assert r.median_revenue_usd == median(part) / 100
    assert ledger.revenue_level_changes(daily.limit(0)).count() == 0


def test_buying_sequences(spark, tmp_path):
    dice = random.Random(6)
    rows = {(u, dice.choice("abc"), dice.randrange(5)) for u in range(40) for _ in range(dice.randrange(1, 7))}
    table = spark.createDataFrame([(u, c, dt.date(2024, 1, 1 + d)) for u, c, d in rows], "user_id bigint, category string, day date")
    found = {tuple(r.categories): (r.customers, r.share)
             for r in sequences.category_buying_sequences(table, str(tmp_path / "s"), share=0.1, at_least=3).collect()}

    def follows(user, wanted):
        day = -1
        for c in wanted:
            later = [d for u, own, d in rows if u == user and own == c and d > day]
            if not later:
                return False
            day = min(later)
        return True

    users = {u for u, _, _ in rows}
    want = {}
    for length in range(2, 6):
        for wanted in itertools.product("abc", repeat=length):
            n = sum(follows(u, wanted) for u in users)
            if n >= max(3, 0.1 * len(users)):
                want[wanted] = (n, n / len(users))
    assert found == want and len(want) > 5


def test_product_importance_solves_its_equations(spark, tmp_path):
    dice = random.Random(8)
    weights = {(a, b): dice.randrange(3, 40) for a in range(30) for b in range(a + 1, 30) if a == 0 or dice.random() < 0.1}
    pairs = spark.createDataFrame([(*p, n) for p, n in weights.items()], "product_a bigint, product_b bigint, orders bigint")
    w = np.zeros((30, 30))
    for (a, b), n in weights.items():
        w[a, b] = w[b, a] = n
    exact = np.linalg.solve(np.eye(30) - 0.85 * w / w.sum(axis=0), np.full(30, 0.15 / 30))
    found = {r.product_id: r for r in network.product_importance(pairs, str(tmp_path / "n")).collect()}
    assert len(found) == 30
    for p, r in found.items():
        assert abs(r.importance / exact[p] - 1) < 1e-6 and r.partners == (w[p] > 0).sum()
    assert network.product_importance(pairs.limit(0), str(tmp_path / "none")).count() == 0

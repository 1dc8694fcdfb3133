"""The customer forecast against simulated customers whose future is known."""

import datetime as dt
import math

import numpy as np

from cartflow import jobs
from cartflow.operators import lifetime

SHAPE = (0.8, 20.0, 0.9, 2.5)  # r, alpha, a and b of the simulated customers


def _simulated(customers: int, seed: int, until: int, ahead: int):
    """(order times up to ``until``, orders in the ``ahead`` days after it, still active) of each customer."""
    dice = np.random.default_rng(seed)
    r, alpha, a, b = SHAPE
    for _ in range(customers):
        rate, stop = dice.gamma(r) / alpha, dice.beta(a, b)
        time = dice.uniform(0, until / 2)
        times, active = [time], True
        while active and time < until + ahead:
            time += dice.exponential(1 / max(rate, 1e-9))
            if time >= until + ahead:
                break
            times.append(time)
            active = dice.random() >= stop
        seen = [t for t in times if t < until]
        # Stopping takes effect with the last order; it counts if that order lies in the past.
        yield seen, len(times) - len(seen), active or len(times) > len(seen)


def test_forecast_equals_the_simulated_average():
    people = list(_simulated(60_000, 1, 200, 90))
    repeats = np.array([len(t) - 1 for t, _, _ in people])
    last = np.array([t[-1] - t[0] for t, _, _ in people])
    age = np.array([200 - t[0] for t, _, _ in people])
    active, expected = lifetime.forecast(tuple(map(math.log, SHAPE)), repeats, last, age, 90)
    future, alive = (np.array([p[i] for p in people], float) for i in (1, 2))
    for group in (repeats == 0, repeats == 1, (repeats > 1) & (repeats < 6), repeats >= 6, last < age / 3, last > 0.8 * age):
        assert abs(expected[group].mean() - future[group].mean()) < 0.05 * future[group].mean() + 0.02
        assert abs(active[group].mean() - alive[group].mean()) < 0.02


def test_forecast_is_finite_for_the_outermost_parameters():
    repeats, last, age = np.array([0, 1, 5, 3000]), np.array([0, 0, 30, 3650]), np.array([0, 900, 31, 3650])
    for signs in np.ndindex(2, 2, 2, 2):
        parameters = tuple(bounds[s] for bounds, s in zip(lifetime.BOUNDS, signs))
        active, expected = lifetime.forecast(parameters, repeats, last, age, 365)
        assert np.isfinite(expected).all() and (expected > -1e-6).all()
        assert ((active >= 0) & (active <= 1)).all()
        assert np.isfinite(lifetime.log_likelihood(parameters, repeats, last, age)).all()


def test_fitted_forecast_meets_the_held_out_orders(spark, tmp_path):
    start, rows, future = dt.datetime(2024, 1, 1), [], 0
    for i, (times, later, _) in enumerate(_simulated(4_000, 2, 300, 90)):
        rows += [(i, (start + dt.timedelta(days=t)).strftime("%Y-%m-%dT%H:%M:%S.000Z")) for t in times]
        future += later
    rows += [(None, rows[0][1]), (1, None), rows[5]]
    found = lifetime.customer_lifetime_forecast(spark.createDataFrame(rows, "user_id bigint, order_date string"), str(tmp_path / "a"))
    got = found.collect()
    assert len(got) == 4_000
    # Orders of one day count once, so slightly fewer are expected than were placed.
    assert 0.8 * future < sum(r.expected_order_days for r in got) < 1.1 * future
    empty = lifetime.customer_lifetime_forecast(spark.createDataFrame([], "user_id bigint, order_date string"), str(tmp_path / "b"))
    assert empty.count() == 0


def test_every_customer_has_a_forecast(spark, sf001):
    found = jobs.customer_lifetime_forecast(spark, sf001).toPandas()
    assert len(found) == jobs.customer_rfm(spark, sf001).where("last_order_day IS NOT NULL").count()
    assert found.active.between(0, 1).all() and (found.expected_order_days >= -1e-9).all()

"""How many more orders customers will place, and whether they are still active.

The model (BG/NBD, Fader, Hardie and Lee 2005): an active customer orders at
random at a rate of their own and, after each order, stops for good with a
chance of their own.  Rates vary between customers by a gamma distribution
(r, alpha), chances by a beta distribution (a, b).  All that the model needs
of a customer is the number of order days after the first, and the days from
the first order to the last one and to today.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.operators.activity import customer_days

HORIZON_DAYS = 90
START = (0.0, 3.0, 0.0, 1.0)  # logarithms of r, alpha (in days), a and b
BOUNDS = ((-4.0, 4.0), (0.0, 9.0), (-4.0, 4.0), (-4.0, 4.0))  # least and greatest of these logarithms
FIRST_STEP, LAST_STEP = 2.0, 0.02


def _log_gamma(start: float, repeats: np.ndarray) -> np.ndarray:
    """log gamma(start + x) for whole x, worked out once per distinct x."""
    distinct, at = np.unique(repeats, return_inverse=True)
    return np.array([math.lgamma(start + x) for x in distinct])[at]


def log_likelihood(parameters: tuple, repeats: np.ndarray, last: np.ndarray, age: np.ndarray) -> np.ndarray:
    """Of customers with so many repeat order days, the last one ``last`` days and today ``age`` days after the first."""
    r, alpha, a, b = np.exp(parameters)
    orders = _log_gamma(r, repeats) - math.lgamma(r) + r * math.log(alpha)
    chances = math.lgamma(a + b) - math.lgamma(b) + _log_gamma(b, repeats) - _log_gamma(a + b, repeats)
    active = -(r + repeats) * np.log(alpha + age)
    stopped = math.log(a) - np.log(np.maximum(b + repeats - 1, 1e-300)) - (r + repeats) * np.log(alpha + last)
    return orders + chances + np.where(repeats > 0, np.logaddexp(active, stopped), active)


def forecast(parameters: tuple, repeats: np.ndarray, last: np.ndarray, age: np.ndarray,
             days: int) -> tuple[np.ndarray, np.ndarray]:
    """(chance of being active, expected order days within the next ``days``) per customer."""
    r, alpha, a, b = np.exp(parameters)
    odds = a / np.maximum(b + repeats - 1, 1e-300) * np.exp((r + repeats) * np.log((alpha + age) / (alpha + last)))
    active = np.where(repeats > 0, 1 / (1 + odds), 1.0)
    # The expectation is a hypergeometric series; in this form its terms shrink at least like z ** j.
    z, c, less = days / (alpha + age + days), a + b + repeats - 1, a - 1 or 1e-12
    term = (a + b - 1 - r) * z
    series, j = term.copy(), 1
    while np.any(np.abs(term) > 1e-12 * (1 + np.abs(series))):
        term = term * (a + b - 1 - r + j) * (a + j - 1) / ((c + j) * (j + 1)) * z
        series, j = series + term, j + 1
    power = less * np.log1p(-z)
    return active, active * (-c * np.expm1(power) / less - np.exp(power) * series)


def customer_histories(raw_orders: DataFrame) -> DataFrame:
    """Per customer: order days after the first, and days from the first to the last one and to the latest of all."""
    days = customer_days(raw_orders)
    latest = days.agg(F.max("order_day").alias("latest"))
    return (days.groupBy("user_id").agg(F.count("*").alias("order_days"), F.min("order_day").alias("first"),
                                        F.max("order_day").alias("last_order_day"))
            .crossJoin(F.broadcast(latest))
            .select("user_id", "order_days", "last_order_day", (F.col("order_days") - 1).alias("repeats"),
                    F.datediff("last_order_day", "first").alias("last"), F.datediff("latest", "first").alias("age")))


def fit(histories: DataFrame, folder: str) -> tuple:
    """The likeliest parameters (as logarithms) given all customers.

    Customers with equal histories are counted together first.  Each pass over
    these counts tries the 81 neighbours of the best parameters so far; when
    none is better, the neighbours move closer.
    """
    histories.groupBy("repeats", "last", "age").agg(F.count("*").alias("n")).write.parquet(f"{folder}/histories")
    counts = histories.sparkSession.read.parquet(f"{folder}/histories")

    def passed(tried):
        def each(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for p in parts:
                repeats, last, age = (p[c].to_numpy() for c in ("repeats", "last", "age"))
                yield pd.DataFrame({"i": range(len(tried)), "fit": [
                    float((p["n"].to_numpy() * log_likelihood(t, repeats, last, age)).sum()) for t in tried]})
        sums = counts.mapInPandas(each, "i int, fit double").groupBy("i").agg(F.sum("fit").alias("fit"))
        return {tried[r.i]: r.fit for r in sums.collect()}

    best, step = START, FIRST_STEP
    while step >= LAST_STEP:
        near = [tuple(min(most, max(least, b + step * m)) for b, m, (least, most) in zip(best, moves, BOUNDS))
                for moves in itertools.product((0, -1, 1), repeat=len(best))]
        fits = passed(sorted(set(near)))
        if not fits:
            break
        better = max(fits, key=fits.get)
        if fits[better] > fits[best] + 0.01:
            best = better
        else:
            step /= 2
    return best


def customer_lifetime_forecast(raw_orders: DataFrame, folder: str, days: int = HORIZON_DAYS) -> DataFrame:
    """Per customer: order days so far, the last one, the chance of being active, and order days expected in the next ``days``.

    Several orders of one day count once, since a cart can be published again
    and again.  Rows without customer or date don't count.  After a single
    order day the model always calls a customer active, as customers stop only
    after an order that it can compare with the next.
    """
    customer_histories(raw_orders).write.parquet(f"{folder}/customers")
    histories = raw_orders.sparkSession.read.parquet(f"{folder}/customers")
    parameters = fit(histories, folder)

    def each(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in parts:
            active, expected = forecast(parameters, *(p[c].to_numpy() for c in ("repeats", "last", "age")), days)
            yield p[["user_id", "order_days", "last_order_day"]].assign(active=active, expected_order_days=expected)

    return histories.mapInPandas(each, "user_id bigint, order_days bigint, last_order_day date, active double, expected_order_days double")

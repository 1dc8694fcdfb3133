"""The ledger of landed orders and the periods of steady revenue."""

from __future__ import annotations

from bisect import insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions.money import cents
from cartflow.functions.times import parse_time
from cartflow.operators import ranges

MIN_PERIOD_DAYS = 28


def order_revenue_ledger(raw_orders: DataFrame, folder: str) -> DataFrame:
    """Every landed order in time order with its number and the exact revenue so far.

    Entries are ordered by ingestion time, order id and amount, nulls first.
    """
    entries = raw_orders.select("order_id", parse_time("ingested_at", "ingested_at").alias("ingested_at"), "total_amount_usd")
    order = ["ingested_at", "order_id", "total_amount_usd"]
    stored = ranges.store_ranges(entries, order, folder)
    numbered = ranges.with_running_sums(stored, order, {"entry_no": F.lit(1).cast("bigint"), "revenue": cents("total_amount_usd")})
    return numbered.select("entry_no", *["order_id", "ingested_at", "total_amount_usd"],
                           (F.col("revenue") / 100.0).alias("running_revenue_usd"))


def period_costs(values: list[int], start: int, least: int) -> list[int]:
    """For each end day, the sum of differences from the median of the days since ``start``.

    -1 stands for periods shorter than ``least``.  The days are kept sorted, so
    a day more changes the sum by its distance from the old middle.
    """
    days: list[int] = []
    costs, cost = [], 0
    for end in range(start, len(values)):
        x = values[end]
        if days:
            cost += max(days[(len(days) - 1) // 2] - x, x - days[len(days) // 2], 0)
        insort(days, x)
        costs.append(cost if len(days) >= least else -1)
    return costs


def best_cut(costs: np.ndarray, penalty: float) -> list[int]:
    """First days of the periods with the least cost plus ``penalty`` for each.

    ``costs[i, j]`` is the cost of a period from day i up to day j - 1, or -1.
    Of equal cuts, that with fewer periods and then the earlier start wins.
    """
    n = len(costs)
    far = np.iinfo(np.int64).max // 4
    costs = np.where(costs < 0, far, costs)
    rest = np.append(np.full(n, far), 0)  # least cost from each day to the end with so many periods
    found, steps = (float("inf"), []), []
    for periods in range(1, n + 1):
        ways = np.minimum(costs + rest[None, :], far)
        steps.append(ways.argmin(axis=1))  # the first, so the next period starts as early as it can
        rest = np.append(ways.min(axis=1), far)
        if rest[0] >= far:
            break
        total = int(rest[0]) + periods * penalty
        if total < found[0]:
            starts, day = [], 0
            for step in reversed(steps):
                starts.append(day)
                day = int(step[day])
            found = (total, starts)
    return found[1]


def revenue_level_changes(daily: DataFrame, least: int = MIN_PERIOD_DAYS) -> DataFrame:
    """Periods between lasting changes of the usual daily revenue, with their median.

    ``daily`` has a row per calendar day (order_day, revenue_usd).  The cut
    minimises each day's distance from its period's median plus a price per
    period, over all possible cuts.  Costs of the periods from one first day
    are one row, so they are found in parallel; the cut itself takes one task
    over a table that grows with the calendar alone.
    """
    spark = daily.sparkSession
    series = daily.agg(F.array_sort(F.collect_list(F.struct("order_day", cents("revenue_usd").alias("cents")))).alias("s")).select(
        F.transform("s", lambda x: x["order_day"]).alias("days"), F.transform("s", lambda x: x["cents"]).alias("cents"))
    starts = series.select("days", "cents", F.explode(F.sequence(F.lit(0), F.size("cents") - 1)).alias("start")).where("size(cents) > 0")

    def costs(batches):
        for batch in batches:
            found = []
            for values, start in zip(batch.column("cents").to_pylist(), batch.column("start").to_pylist()):
                found.append(period_costs(values, start, least if len(values) >= 2 * least else len(values)))
            yield pa.RecordBatch.from_arrays([batch.column("days"), batch.column("cents"), batch.column("start"),
                                              pa.array(found, pa.list_(pa.int64()))], ["days", "cents", "start", "costs"])

    def cut(table: pa.Table) -> pa.Table:
        table = table.sort_by("start")
        days, values = table.column("days")[0].as_py(), table.column("cents")[0].as_py()
        n = len(values)
        every = np.full((n, n + 1), -1, np.int64)
        for start, own in enumerate(table.column("costs").to_pylist()):
            every[start, start + 1:] = own
        whole = period_costs(values, 0, 1)[-1]
        first = best_cut(every, whole / n * float(np.log(n)))
        ends = [*first[1:], n]
        return pa.table({"first_day": pa.array([days[a] for a in first], pa.date32()),
                         "last_day": pa.array([days[b - 1] for b in ends], pa.date32()),
                         "days": pa.array([b - a for a, b in zip(first, ends)], pa.int64()),
                         "median_revenue_usd": pa.array([float(np.median(values[a:b])) / 100 for a, b in zip(first, ends)], pa.float64())})

    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return starts.repartition(parallel, "start").mapInArrow(
        costs, "days array<date>, cents array<bigint>, start int, costs array<bigint>").withColumn("all", F.lit(1)).groupBy("all").applyInArrow(
        cut, "first_day date, last_day date, days bigint, median_revenue_usd double")

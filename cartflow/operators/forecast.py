"""Forecasting daily revenue from its history.

The history is one row per calendar day (days without orders are zero), so
the model is fitted on a table whose size is the length of the calendar,
not of the order data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions.money import cents
from cartflow.functions.times import parse_time, utc_day


def daily_revenue_series(raw_orders: DataFrame) -> DataFrame:
    """order_day, revenue_usd for every calendar day from first to last order day."""
    day = utc_day(parse_time(F.col("order_date"), "order_date"))
    per_day = (raw_orders.withColumn("order_day", day).where(F.col("order_day").isNotNull())
               .groupBy("order_day").agg(F.sum(cents("total_amount_usd")).alias("_c")))
    span = per_day.agg(F.min("order_day").alias("lo"), F.max("order_day").alias("hi"))
    spine = span.select(F.explode(F.sequence("lo", "hi")).alias("order_day"))
    return (spine.join(per_day, "order_day", "left")
            .select("order_day", (F.coalesce("_c", F.lit(0)) / F.lit(100.0)).alias("revenue_usd")))


def weekday_levels(series: DataFrame) -> dict[int, float]:
    """Expected revenue by day of week: its mean, drawn to the overall mean.

    The means of seven weekdays differ by chance alone.  Only what exceeds
    twice the variance that chance explains is kept, so a history without a
    weekly pattern is forecast by its plain mean.
    """
    days = series.groupBy(F.dayofweek("order_day").alias("d")).agg(
        F.count("*").alias("n"), F.avg("revenue_usd").alias("mean"), F.var_pop("revenue_usd").alias("var")).collect()
    n = sum(r.n for r in days)
    mean = sum(r.n * r["mean"] for r in days) / n
    between = sum(r.n * (r["mean"] - mean) ** 2 for r in days) / 6
    within = sum(r.n * r["var"] for r in days) / max(1, n - 7)
    kept = max(0.0, 1 - 2 * within / between) if between > 0 and n > 14 else 0.0
    found = {r.d: r["mean"] for r in days}
    return {d: mean + kept * (found.get(d, mean) - mean) for d in range(1, 8)}


def daily_revenue_forecast(raw_orders: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast revenue for the ``horizon_days`` days after the last order day.

    Returns order_day, forecast_usd, lower_usd and upper_usd.  The band holds
    95% of the history's distances from its own weekday levels.
    """
    series = daily_revenue_series(raw_orders).cache()
    last = series.agg(F.max("order_day")).first()[0]
    if last is None:
        series.unpersist()
        return raw_orders.sparkSession.createDataFrame(
            [], "order_day date, forecast_usd double, lower_usd double, upper_usd double")
    levels = F.create_map(*[F.lit(v) for pair in weekday_levels(series).items() for v in pair])
    level = F.element_at(levels, F.dayofweek("order_day"))
    low, high = series.agg(F.percentile(F.col("revenue_usd") - level, F.array(F.lit(0.025), F.lit(0.975)))).first()[0]
    series.unpersist()
    future = raw_orders.sparkSession.range(1, horizon_days + 1).select(
        F.date_add(F.lit(last), F.col("id").cast("int")).alias("order_day"))
    return future.select("order_day", level.alias("forecast_usd"),
                         F.greatest(level + min(low, 0.0), F.lit(0.0)).alias("lower_usd"),
                         (level + max(high, 0.0)).alias("upper_usd")).orderBy("order_day")

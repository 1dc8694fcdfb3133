"""Whole-table order without a single task: previous rows and running sums over key ranges.

A table is sorted into ranges of its order and stored.  What a range needs to
know of the ranges before it (their last row, their totals) is one small row
per range, so a window over all rows becomes a window within each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE, TIE = "_range", "_tie"


def store_ranges(df: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``df`` stored in ranges of ``order`` (ascending, nulls first); equal rows may span several ranges."""
    tied = df.withColumn(TIE, F.monotonically_increasing_id())
    tied.repartitionByRange(*order, TIE).withColumn(RANGE, F.spark_partition_id()).write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def with_previous(stored: DataFrame, order: list[str], columns: list[str], name: str) -> DataFrame:
    """``stored`` plus ``name``, a struct of the columns in the row before; null for the first row."""
    row, earlier = F.struct(*columns), Window.orderBy(RANGE)  # one row per range
    last = stored.groupBy(RANGE).agg(F.max_by(row, F.struct(*order, TIE)).alias("__last")).select(
        RANGE, F.lag("__last").over(earlier).alias("__earlier"))
    inside = Window.partitionBy(RANGE).orderBy(*order, TIE)
    return stored.withColumn(name, F.lag(row).over(inside)).join(F.broadcast(last), RANGE).withColumn(
        name, F.coalesce(name, "__earlier")).drop("__earlier")


def with_running_sums(stored: DataFrame, order: list[str], sums: dict[str, Column]) -> DataFrame:
    """``stored`` plus the exact sum of each expression over this and all earlier rows."""
    earlier = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    totals = stored.groupBy(RANGE).agg(*[F.sum(c).alias(f"__{n}") for n, c in sums.items()])
    totals = totals.select(RANGE, *[F.coalesce(F.sum(f"__{n}").over(earlier), F.lit(0)).alias(f"__{n}") for n in sums])
    inside = Window.partitionBy(RANGE).orderBy(*order, TIE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = stored.withColumns({n: F.coalesce(F.sum(c).over(inside), F.lit(0)) for n, c in sums.items()})
    return running.join(F.broadcast(totals), RANGE).withColumns({n: F.col(n) + F.col(f"__{n}") for n in sums}).drop(
        *[f"__{n}" for n in sums])

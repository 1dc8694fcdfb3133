"""Rounding and exact-cents sums."""

import random

from pyspark.sql import functions as F

from cartflow.functions.money import money_avg, money_sum, py_round2, sql_round2


def test_py_round2_matches_python_round(spark):
    rng = random.Random(5)
    values = [2.675, 1.005, 0.125, 0.375, -2.675, 0.0, -0.0, 1e15 + 0.125]
    values += [rng.randint(0, 10**7) / 100 * 83.25 for _ in range(3000)]
    values += [rng.randint(1, 50) * rng.randint(1, 99999) / 100 for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.r for r in df.select(py_round2("x").alias("r")).collect()]
    assert got == [round(v, 2) for v in values]


def test_py_round2_keeps_null_and_non_finite(spark):
    df = spark.createDataFrame([(None,), (float("inf"),), (float("nan"),)], "x double")
    got = [r.r for r in df.select(py_round2("x").alias("r")).collect()]
    assert got[0] is None and got[1] == float("inf") and got[2] != got[2]


def test_sql_round2_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,), (2.5,), (1.0049,)], "x double")
    got = [r.r for r in df.select(sql_round2("x").alias("r")).collect()]
    assert got == [0.13, -0.13, 2.5, 1.0]


def test_money_sum_is_independent_of_partitioning(spark):
    rng = random.Random(9)
    values = [rng.randint(0, 10**6) / 100 for _ in range(5000)]
    exact = sum(round(v * 100) for v in values) / 100
    for parts in (1, 3, 7):
        df = spark.createDataFrame([(v,) for v in values], "x double").repartition(parts)
        row = df.agg(money_sum("x").alias("s"), money_avg("x").alias("a")).first()
        assert row.s == exact
        assert abs(row.a - exact / len(values)) < 1e-9


def test_money_sum_of_only_nulls_is_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    row = df.agg(money_sum("x").alias("s"), money_avg("x").alias("a")).first()
    assert row.s is None and row.a is None
    assert spark.range(0).select(F.lit(1.0).alias("x")).agg(money_sum("x")).first()[0] is None

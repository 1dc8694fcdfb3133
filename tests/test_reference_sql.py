"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from cartflow import jobs
from cartflow.oracles import oracle_queries
from compare import duck, rows_match

SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_sf001(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001).collect()
    want = duck(sf001).execute(SQL[name]).fetchall()
    assert rows_match(got, want) == []


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_odd_rows(spark, odd, name):
    got = getattr(jobs, name)(spark, odd).collect()
    want = duck(odd).execute(SQL[name]).fetchall()
    assert rows_match(got, want) == []

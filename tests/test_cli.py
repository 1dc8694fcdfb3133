"""The command line runner writes a job's result."""

from cartflow.__main__ import job_names, main


def test_lists_every_job():
    names = job_names()
    assert "kpi_daily_revenue" in names and "refresh_marts" in names
    assert not any(n.startswith("_") for n in names)


def test_writes_result(spark, sf0001, tmp_path):
    out = tmp_path / "top"
    main(["top_customers", sf0001, "--out", str(out)])
    rows = spark.read.parquet(str(out)).collect()
    assert len(rows) == 5 and rows[0].total_spend_usd is not None

"""Run one job from the command line.

    python -m cartflow kpi_daily_revenue /data/store --show 20
    python -m cartflow refresh_marts /data/store
    python -m cartflow top_customers /data/store --out /data/reports/top_customers

With ``--out`` the result is written as Parquet (replacing that folder);
otherwise the first rows are printed.  Under spark-submit the cluster's
master and settings apply.
"""

from __future__ import annotations

import argparse
import inspect

from cartflow import config, jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding <table>.parquet for each store table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    if args.master:
        spark = config.build_session(args.master)
    else:
        from pyspark.sql import SparkSession
        spark = config.prepare(SparkSession.builder.appName(f"cartflow-{args.job}").getOrCreate())
    df = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

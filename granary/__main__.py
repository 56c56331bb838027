"""Run one job from the command line.

    python -m granary rentals.rentals_monthly_rollup /data/tables
    python -m granary orders.harmonized_orders_view /data/tables --out /data/marts/orders_v

The job is ``granary.plans.<module>.<function>``; it reads its tables from
the given folder.  The result is shown, or written as Parquet with --out.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from granary.session import prepare


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m granary", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="module.function under granary.plans")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    if not module_name:
        parser.error("job must be module.function, for example rentals.rentals_monthly_rollup")
    job = getattr(importlib.import_module(f"granary.plans.{module_name}"), function_name)
    spark = prepare(SparkSession.builder.appName(f"granary {args.job}").getOrCreate())
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

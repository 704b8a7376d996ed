"""Run one ready-made job and write its result as Parquet, or start the continuous services.

    python -m tributary orders.daily_revenue /data/landed /data/reports/daily_revenue
    python -m tributary serve --brokers HOST:PORT --targets /data/live --checkpoints /data/progress

``JOB`` is ``module.function`` of ``tributary.plans``; the job reads the input tables of
``TABLES_DIR`` and its result is written to ``OUTPUT`` (which must not exist yet).
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["serve"]:
        from tributary.plans import services

        return services.main(argv[1:])
    parser = argparse.ArgumentParser(prog="python -m tributary", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function of tributary.plans, e.g. orders.daily_revenue")
    parser.add_argument("tables_dir", help="folder holding the input tables as {table}.parquet")
    parser.add_argument("output", help="folder to write the result to")
    args = parser.parse_args(argv)
    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tributary.plans.{module}"), name)
    spark = SparkSession.builder.appName(f"tributary {args.job}").getOrCreate()
    job(spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()

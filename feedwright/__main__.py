"""Run one job from the command line and show or save its result.

    python -m feedwright sensor.sensor_type_counts_batch /data/recordings
    python -m feedwright weather.weather_holdout_metrics /data/recordings --show 5
    python -m feedwright sensor_streams.sensor_type_counts /data/recordings --out /data/counts

The job is ``<module>.<function>`` under ``feedwright.plans``; it receives the
session and the folder holding the recorded tables.  Master, checkpoint folder
and other settings come from ``spark-submit`` or the Spark defaults.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedwright", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> under feedwright.plans")
    parser.add_argument("folder", help="folder holding the recorded tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--out", help="write the whole result here as Parquet")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"feedwright.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"feedwright {args.job}").getOrCreate()
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

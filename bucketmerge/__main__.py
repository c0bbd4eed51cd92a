"""Run one job from the command line.

    python -m bucketmerge upserts.merge_upsert /data/tables --output /data/out/merged
    python -m bucketmerge feed_reports.batch_audit /data/tables --show 20

The job is named as ``<module>.<function>`` of ``bucketmerge.plans``; the
data folder holds one Parquet file per table.  With ``--output`` the result
is written as Parquet (the folder must not exist); otherwise the first rows
are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m bucketmerge", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function in bucketmerge.plans, e.g. upserts.merge_upsert")
    parser.add_argument("data_dir", help="folder with one Parquet file per table")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    if not module_name:
        parser.error("name the job as module.function")
    job = getattr(importlib.import_module(f"bucketmerge.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"bucketmerge {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

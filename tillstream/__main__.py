"""Run one job over a folder of tables and save its result as Parquet.

    python -m tillstream feed.store_item_count /data/tables /data/out/store_item_count

The job is named by its module under ``tillstream.plans`` and its function;
the output path must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def run(job: str, folder: str, output: str, spark: SparkSession | None = None) -> None:
    module_name, _, function_name = job.rpartition(".")
    if not module_name:
        raise SystemExit(f"name the job as <module>.<function>, e.g. feed.store_item_count (got {job!r})")
    module = importlib.import_module(f"tillstream.plans.{module_name}")
    function = getattr(module, function_name, None)
    if function is None or function_name.startswith("_"):
        raise SystemExit(f"no job {function_name!r} in tillstream.plans.{module_name}")
    spark = spark or SparkSession.builder.appName(f"tillstream {job}").getOrCreate()
    function(spark, folder).write.mode("errorifexists").parquet(output)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillstream", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> under tillstream.plans, e.g. feed.store_item_count")
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="where to write the result (must not exist)")
    args = parser.parse_args(argv)
    run(args.job, args.folder, args.output)


if __name__ == "__main__":
    main()

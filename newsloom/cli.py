"""Run one job from the command line and write its result.

    spark-submit newsloom/cli.py JOB ROOT OUT [--format parquet] [--list]
    python -m newsloom.cli JOB ROOT OUT

``JOB`` is a job name (``python -m newsloom.cli --list`` prints them all),
``ROOT`` the folder holding the stored tables and ``OUT`` a new folder for the
result. Every ``<name>_job(spark, root)`` function of the package is a job.
The session keeps whatever the submitter configured (master, memory,
``spark.checkpoint.dir``) and adds the package's defaults for the rest.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from newsloom.session import SESSION_DEFAULTS

JOB_MODULES = (
    "newsloom.operators.analytics", "newsloom.operators.changes",
    "newsloom.operators.channels", "newsloom.operators.classifier",
    "newsloom.operators.digest", "newsloom.operators.extract", "newsloom.operators.pools",
    "newsloom.operators.quality", "newsloom.operators.runs", "newsloom.operators.sampling",
    "newsloom.operators.similarity", "newsloom.operators.trends", "newsloom.plans.ingest",
    "newsloom.plans.publish", "newsloom.plans.regional", "newsloom.plans.scheduled", "newsloom.streaming.hourly_counts",
    "newsloom.streaming.ingest", "newsloom.streaming.new_links",
    "newsloom.streaming.publish", "newsloom.streaming.run_ledger",
    "newsloom.streaming.trend_counts")

JOB_SUFFIX = "_job"


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``<name>_job`` function of the package, by ``<name>``."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for attr, value in vars(module).items():
            if (attr.endswith(JOB_SUFFIX) and not attr.startswith("_") and callable(value)
                    and getattr(value, "__module__", None) == module_name):
                found[attr[: -len(JOB_SUFFIX)]] = value
    return found


def session() -> SparkSession:
    spark = SparkSession.builder.appName("newsloom").getOrCreate()
    for key, value in SESSION_DEFAULTS.items():
        # Only SQL settings can change at run time; the rest stay as submitted.
        if key.startswith("spark.sql.") and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one newsloom job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding the stored tables")
    parser.add_argument("out", nargs="?", help="new folder for the result")
    parser.add_argument("--format", default="parquet", help="output format")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return
    if not (args.job and args.root and args.out):
        parser.error("JOB, ROOT and OUT are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    df = registry[args.job](session(), args.root)
    df.write.mode("errorifexists").format(args.format).save(args.out)


if __name__ == "__main__":
    main()

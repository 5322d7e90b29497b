"""Run one feed job from the command line.

    python -m partfeed JOB DATA_DIR [--out FOLDER] [--master URL]

JOB is a function of :mod:`partfeed.jobs` (``feed_refresh``, ``publish_feed``,
``year_ranges`` ...), DATA_DIR the folder of ``<table>.parquet`` inputs. The
job's result is written to FOLDER as '^'-separated text with a header (the
folder must not exist yet), or its row count is printed when no folder is
given. The session uses the recommended settings; ``spark.checkpoint.dir``
comes from the cluster's configuration.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from partfeed import jobs
from partfeed.session import RECOMMENDED_CONF
from partfeed.sources import write_delimited


def job_names() -> list[str]:
    """The jobs that need nothing but a session and a folder."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith(("_", "load_"))
        and all(p.default is not p.empty for p in list(inspect.signature(fn).parameters.values())[2:])
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m partfeed", description="Run one partfeed job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as '^'-separated text")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"partfeed-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()

    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        write_delimited(result, args.out)
        print(f"{args.job}: written to {args.out}")
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command-line runner: one job over a folder of tables, result written as Parquet.

    spark-submit --py-files reelrank.zip \\
        --conf spark.checkpoint.dir=hdfs:///shared/reelrank-work \\
        reelrank/plans/run.py recommend_item_implicit s3://bucket/tables s3://bucket/out/recs

or, with a local master, ``python -m reelrank.plans.run JOB TABLES OUTPUT``.

Job names are the ``*_job`` functions of :mod:`reelrank.plans.jobs` without
the suffix (plus the end-to-end jobs, whose names have none).  Streaming jobs
are started from :mod:`reelrank.streaming` instead, since they run until
stopped.
"""

from __future__ import annotations

import argparse
import inspect

from reelrank.plans import jobs
from reelrank.session import build_session


def available_jobs() -> dict[str, object]:
    """Job name -> function taking ``(spark, tables_dir)``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "tables_dir"]:
            found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir", help="folder with <table>.parquet inputs")
    parser.add_argument("output", help="where to write the result as Parquet")
    parser.add_argument("--mode", default="errorifexists",
                        choices=["errorifexists", "overwrite"])
    args = parser.parse_args(argv)
    spark = build_session()
    registry[args.job](spark, args.tables_dir).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()

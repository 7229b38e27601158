"""Run one job from the command line.

    python -m stumpline JOB FOLDER [--out PATH] [--show N] [--master URL]

``FOLDER`` holds the stored tables.  The result is written as Parquet to
``--out`` (replacing it) or, without ``--out``, its first ``--show`` rows are
printed.  Under ``spark-submit`` the cluster's master and settings apply.
"""

from __future__ import annotations

import argparse
import inspect

from stumpline import jobs
from stumpline.session import build_session


def available_jobs() -> dict:
    """Job name -> function, for every public job of :mod:`stumpline.jobs`."""
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> None:
    names = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m stumpline", description="Run one stumpline job.")
    parser.add_argument("job", choices=sorted(names))
    parser.add_argument("folder", help="folder holding the stored tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default=None,
                        help="Spark master, e.g. local[8]; by default spark-submit's (or local[*])")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = names[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

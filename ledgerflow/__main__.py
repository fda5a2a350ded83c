"""Command line: run one job on a folder of landed tables.

    python -m ledgerflow JOB FOLDER [--out PATH] [--master URL] [--show N]

The result is written as Parquet to PATH, or its first N rows are printed.  Jobs are
the public functions of ``ledgerflow.jobs`` and ``ledgerflow.streaming.jobs``.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerflow import jobs
from ledgerflow.session import build_session
from ledgerflow.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("folder", help="folder holding the landed tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", default=None, help="Spark master URL (default: from spark-submit)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

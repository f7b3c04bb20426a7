"""Run a named job from the command line.

    python -m runlens JOB TABLES_DIR [--output PATH] [--master URL] [--rows N]

Without ``--output`` the first rows are printed; with it the result is
written as Parquet.  ``python -m runlens --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from runlens.plans import batch, models, streams


def jobs() -> dict:
    found = {}
    for module in (batch, streams, models):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m runlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--master")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR")
    from runlens.session import build_session

    spark = build_session(args.master)
    result = available[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())

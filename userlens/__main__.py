"""Command line: run one job over a table folder.

    python -m userlens <job> <base_dir> [--out FOLDER] [--show N] [--master URL]

Without --out the first N rows are printed; with --out the whole result
is written as parquet.  ``python -m userlens --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect

from userlens import jobs
from userlens.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m userlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in registry or not args.base_dir:
        parser.error(f"unknown job or missing base_dir: {args.job}")
    spark = build_session(f"userlens-{args.job}", master=args.master)
    result = registry[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

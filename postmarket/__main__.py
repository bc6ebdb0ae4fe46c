"""Run one job over a tables folder: ``python -m postmarket JOB TABLES_DIR [--out PATH]``.

Without ``--out`` the first rows are shown; with it the full result is written as Parquet.
``python -m postmarket --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from postmarket.jobs import enrichment, loading, reports, search

MODULES = (reports, search, enrichment, loading)


def jobs() -> dict:
    """Every public ``(spark, tables_dir)`` job of the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m postmarket")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder; jobs: {', '.join(sorted(registry))}")
    from postmarket.session import build_session
    spark = build_session(args.master)
    df = registry[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(20, truncate=80)
    spark.stop()


if __name__ == "__main__":
    main()

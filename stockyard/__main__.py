"""Run one job over a folder of warehouse tables and write its result.

    python -m stockyard inventory_listing --tables /data/warehouse --out /data/reports/inventory
    python -m stockyard --list

Jobs are the functions of ``stockyard.plans.*_jobs`` taking (spark, root).
The result is written as Parquet (or CSV with ``--format csv``) to a folder
that must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import stockyard.plans as plans


def available_jobs() -> dict:
    jobs = {}
    for info in pkgutil.iter_modules(plans.__path__):
        if not info.name.endswith("_jobs"):
            continue
        module = importlib.import_module(f"stockyard.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] \
                    and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stockyard", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables or not args.out:
        parser.error("give a known job, --tables and --out")
    from pyspark.sql import SparkSession

    from stockyard.session import build_session

    existing = SparkSession.getActiveSession()
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables)
    if args.format == "csv":
        from stockyard.sources.export import export_csv

        export_csv(result, args.out, "position" if "position" in result.columns else None)
    else:
        result.write.mode("errorifexists").parquet(args.out)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

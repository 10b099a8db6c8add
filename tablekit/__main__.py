"""Run one tablekit query from the command line.

    python -m tablekit report_dept_dashboard /data/staffing
    python -m tablekit check_foreign_keys /data/staffing --out /data/reports/fk --master local[8]

The query's rows are written as Parquet to --out, or the first rows are
printed. Query names are the functions of tablekit.plans.
"""

from __future__ import annotations

import argparse
import inspect

from tablekit.plans import (access, approximate, changes, hierarchy, history, integrity, joins, loading, maintenance,
                            reports, script, shop, staff_reports, stock, views)
from tablekit.session import build_session

PLAN_MODULES = [staff_reports, joins, reports, changes, integrity, loading, views, access, shop, approximate, hierarchy,
                history, maintenance, script, stock]


def _runnable(fn) -> bool:
    """Takes (spark, data_dir) and nothing else without a default."""
    params = list(inspect.signature(fn).parameters.values())
    return ([p.name for p in params[:2]] == ["spark", "data_dir"]
            and all(p.default is not inspect.Parameter.empty for p in params[2:]))


def all_queries() -> dict[str, str]:
    """Every query name with the first line of its description."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if _runnable(fn):
                found[name] = (inspect.getdoc(fn) or "").split("\n")[0]
    return dict(sorted(found.items()))


def find_query(name: str):
    """The plan function called name, taking (spark, data_dir, ...)."""
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and _runnable(fn):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the query and print or write its rows."""
    parser = argparse.ArgumentParser(prog="python -m tablekit", description="Run one tablekit query.")
    if argv is None:
        import sys
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        for name, doc in all_queries().items():
            print(f"{name:40s} {doc}")
        return
    parser.add_argument("query", help="query name; --list prints them all")
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: as configured")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    fn = find_query(args.query)
    spark = build_session(args.master, app_name=f"tablekit {args.query}")
    result = fn(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

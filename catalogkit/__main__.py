"""Run one catalogkit job from the command line.

    python -m catalogkit JOB FOLDER [--out PATH] [--show N] [--master URL]

JOB is the name of a job in ``catalogkit.plans`` (for example
``company_price_rank``), FOLDER the folder holding the ``<table>.parquet``
datasets. With ``--out`` the result is written as Parquet; otherwise the
first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = ["feed", "etl", "warehouse", "lookups", "topics", "models"]


def find_job(name: str):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"catalogkit.plans.{module_name}")
        job = getattr(module, name, None)
        if inspect.isfunction(job) and not name.startswith("_") and job.__module__ == module.__name__:
            return job
    raise SystemExit(f"no job named {name!r}; see `python -m catalogkit --list`")


def list_jobs() -> list[str]:
    names = []
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"catalogkit.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base_dir"]:
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m catalogkit", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(list_jobs()))
        return
    if not args.folder:
        parser.error("FOLDER is required")
    from catalogkit.session import build_session
    spark = build_session(f"catalogkit-{args.job}", master=args.master)
    result = find_job(args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()

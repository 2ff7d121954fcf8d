"""Run one job from the command line.

    python -m orderlens QUERY DATA_DIR [--out PATH] [--show N]
    python -m orderlens --list

QUERY is a job name such as ``promo_points``; DATA_DIR holds the raw
``<table>.parquet`` files.  With ``--out`` the answer is written there as
Parquet, into a folder that must not exist yet; otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from orderlens.plans import (
    approx,
    cleaning,
    delivery,
    guests,
    habits,
    ingest,
    kitchen,
    loyalty,
    marts,
    models,
    orders,
    quality,
    refresh,
    runs,
    state,
    trips,
)

_MODULES = (loyalty, orders, delivery, marts, kitchen, trips, habits, guests, quality, cleaning, state, ingest, refresh, runs, approx, models)


def jobs() -> dict:
    """Every ``<name>_job(spark, data_dir)`` of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for attr, fn in vars(module).items():
            if attr.endswith("_job") and inspect.isfunction(fn) and fn.__module__ == module.__name__:
                found[attr.removesuffix("_job")] = fn
    return dict(sorted(found.items()))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m orderlens", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the answer here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.query:
        print("\n".join(registry))
        return
    if args.query not in registry or not args.data_dir:
        parser.error(f"unknown query {args.query!r} or missing DATA_DIR; see --list")
    spark = SparkSession.builder.appName(f"orderlens-{args.query}").getOrCreate()
    answer = registry[args.query](spark, args.data_dir)
    if args.out:
        answer.write.parquet(args.out)
    else:
        answer.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

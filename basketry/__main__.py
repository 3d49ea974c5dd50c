"""Run one job from the command line.

    python -m basketry --list
    python -m basketry build_training_set /data/grocery --show 20
    python -m basketry top_reorder_candidates /data/grocery --out /data/out/top3

Every public function of the plan modules that takes (spark, data folder) is
a job.  The result is shown, written as Parquet with ``--out``, or just
computed (``--out`` omitted and ``--show 0``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from basketry.plans import batch, exploration, features, forecasts, habits, stream, training, updates
from basketry.session import build_session

MODULES = (exploration, features, training, stream, batch, habits, forecasts, updates)


def jobs() -> dict[str, object]:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "base"] and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m basketry", description="Run one basketry job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data", nargs="?", help="folder holding the source tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--master", default=None, help="Spark master; default: the cluster's")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:34s} {doc}")
        return
    if args.job not in available or not args.data:
        parser.error(f"unknown job {args.job!r} or missing data folder")
    spark = build_session(args.master)
    result = available[args.job](spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    elif not args.out:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()

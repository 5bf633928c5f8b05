"""Run one job from the command line.

    python -m tessera monthly_payroll /data/tables --output /data/out/monthly
    spark-submit --py-files tessera.zip tessera/__main__.py genre_stats /data/tables --show 20

Jobs are the public functions of ``tessera.plans`` modules that take
``(spark, data_dir)``. The result is written as Parquet to ``--output``
(a new path), or its first rows are printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from tessera.plans import catalog, edits, files, payroll, ratings, recommend
from tessera.session import build_session

MODULES = (catalog, edits, files, payroll, ratings, recommend)


def jobs() -> dict:
    """Job name to function, for every ``(spark, data_dir, ...)`` function."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns_frame:
                found[name] = fn
    return found


def main(argv=None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="tessera", description="Run one tessera job over a table folder.")
    parser.add_argument("job", choices=sorted(registry), metavar="JOB", help="one of: " + ", ".join(sorted(registry)))
    parser.add_argument("data_dir", help="folder holding one Parquet table per name")
    parser.add_argument("--output", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"tessera-{args.job}")
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()

"""Command line: run one job over a folder of landed tables.

    python -m tickmetrics JOB TABLES_DIR [--param NAME=VALUE ...] [--out PATH] [--format parquet]
    python -m tickmetrics --list

Without ``--out`` the first rows are printed.  Parameter values are read as
integers, ``true``/``false``/``none``, or else text.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tickmetrics.plans import corrections, dashboard, feed, storage, streams, trades

MODULES = (dashboard, trades, feed, streams, storage, corrections)


def jobs() -> dict:
    """Every job function: public functions of the plan modules taking
    ``(spark, tables_dir, ...)``, named without a ``_job`` suffix."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns_frame = str(sig.return_annotation) in ("DataFrame", "<class 'pyspark.sql.dataframe.DataFrame'>")
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and returns_frame:
                found[name.removesuffix("_job")] = fn
    return found


def _value(text: str):
    low = text.lower()
    if low in ("true", "false"):
        return low == "true"
    if low == "none":
        return None
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickmetrics", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR; see --list")
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"tickmetrics-{args.job}").getOrCreate()
    df = registry[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one query over a folder of feed tables from the command line.

    python -m feedlens top_category_by_country /data/feeds --show 20
    python -m feedlens batch_refresh /data/feeds
    python -m feedlens enriched_posts /data/feeds --out /data/out/enriched_posts

The query is looked up by name in the ``from_tables`` modules of
``feedlens.plans``, ``feedlens.sources`` and ``feedlens.streaming``. Results
are shown, or written as Parquet to a new folder with ``--out``. Spark settings
come from the usual places (spark-submit, spark-defaults.conf); jobs that keep
files need ``spark.checkpoint.dir`` to name shared storage.
"""

from __future__ import annotations

import argparse
import sys

RUNNER_MODULES = ("feedlens.plans.from_tables", "feedlens.sources.from_tables", "feedlens.streaming.from_tables")


def list_queries() -> dict:
    """Every query in the runner modules: public functions of (spark, root) returning a DataFrame."""
    import importlib
    import inspect

    found = {}
    for module_name in RUNNER_MODULES:
        module = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            if (
                fn.__module__ == module_name
                and not name.startswith("_")
                and list(signature.parameters)[:2] == ["spark", "root"]
                and signature.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            ):
                found[name] = fn
    return dict(sorted(found.items()))


def find_query(name: str):
    """The query function called ``name``."""
    queries = list_queries()
    if name not in queries:
        raise SystemExit(f"unknown query: {name} (see --list)")
    return queries[name]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m feedlens", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name, for example top_category_by_country")
    parser.add_argument("root", nargs="?", help="folder holding the feed tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead of showing it")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in list_queries().items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:40s} {summary}")
        return 0
    if not args.query or not args.root:
        parser.error("a query name and a tables folder are required")

    from pyspark.sql import SparkSession

    from feedlens.plans.reports import ORDERS, report_order

    fn = find_query(args.query)
    spark = SparkSession.builder.appName(f"feedlens {args.query}").getOrCreate()
    result = fn(spark, args.root)
    if args.query in ORDERS:
        result = result.orderBy(*report_order(args.query, result))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

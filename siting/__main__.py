"""Run one query over a folder of input tables: ``python -m siting QUERY DATA_DIR [--out DIR]``.

Under spark-submit the session takes the cluster's settings; the session
must name a shared ``spark.checkpoint.dir`` for queries that write outputs
or checkpoint. With ``--out`` the result is committed as a new version of
``<DIR>/<QUERY>``; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from siting import catalog
from siting.sources.outputs import write_output


def available_queries() -> dict:
    """Every public catalog function taking ``(spark, data_dir)``."""
    found = {}
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != catalog.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    queries = available_queries()
    parser = argparse.ArgumentParser(prog="python -m siting", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted(queries))
    parser.add_argument("data_dir", help="folder holding the input Parquet tables")
    parser.add_argument("--out", help="folder to commit the result under, as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"siting-{args.query}").getOrCreate()
    result = queries[args.query](spark, args.data_dir)
    if args.out:
        print(write_output(result, args.out, args.query))
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

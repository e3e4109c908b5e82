"""Run one query by name and write its result.

    python -m cadence <query> <input folder> <output folder> [--csv]

The input folder holds the raw tables as Parquet. The result is written as
Parquet (or headed CSV with ``--csv``). Stream queries take the folder
where deliveries arrive. ``python -m cadence --list`` prints the names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from cadence.plans import arrest_models, batch, feature_stability, forecasts, incident_tables, incidents, places, profit_models, quality, reporting_delay, trading
from cadence.sources import adjacency
from cadence.streaming import bars as stream_bars
from cadence.streaming import incidents as stream_incidents

MODULES = [
    incidents, incident_tables, forecasts, places, arrest_models, reporting_delay, trading, profit_models, feature_stability, quality,
    batch, adjacency, stream_incidents, stream_bars,
]
# Helpers with the same leading parameters that are not queries.
HELPERS = {"current_rows", "follow_trades", "run_key", "delivery_stream", "incident_stream", "incident_batch_run_in", "trading_batch_run_in"}


def available() -> dict:
    """Public functions of ``(spark, folder, ...)`` defined in the query modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name.endswith("_of") or name in HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] in (["spark", "folder"], ["spark", "source"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cadence", description=__doc__.split("\n")[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--csv", action="store_true")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or not args.folder or not args.out:
        parser.error("give a query name from --list, an input folder and an output folder")
    spark = SparkSession.builder.appName(f"cadence-{args.query}").getOrCreate()
    result = queries[args.query](spark, args.folder)
    writer = result.write.mode("overwrite")
    if args.csv:
        from cadence.sources.text import CSV_OPTIONS

        writer.options(**CSV_OPTIONS).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

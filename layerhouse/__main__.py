"""Command line: run a warehouse job with ``spark-submit`` or ``python -m layerhouse``.

Examples::

    spark-submit -m layerhouse refresh --files s3://lake/extracts --warehouse s3://lake/wh
    python -m layerhouse refresh --tables /data/extract --warehouse /data/wh --run-ts "2026-01-01 00:00:00"
    python -m layerhouse load-new --files /data/extracts --warehouse /data/wh
    python -m layerhouse load-silver --warehouse /data/wh
    python -m layerhouse load-gold --warehouse /data/wh

``refresh`` reads the extract lines either from files (``--files``, any folder depth) or
from a ``feed_lines`` table in a folder (``--tables``), then creates the layers, loads
bronze, rebuilds silver and writes both quality reports.  ``load-new`` adds only files that
earlier runs of it haven't loaded.  ``load-silver`` rebuilds silver
from the warehouse's bronze tables and ``load-gold`` the gold tables from its silver
tables; both find those tables through the session catalog, so as separate runs they need
a persistent catalog (a Hive metastore).  The run timestamp defaults to the current time.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from layerhouse.plans import loads
from layerhouse.plans.extracts import load_new_extracts
from layerhouse.plans.warehouse import Warehouse
from layerhouse.session import configure
from layerhouse.sources.feeds import read_feed_lines
from layerhouse.sources.files import read_extract_files


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="layerhouse", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="full refresh from extract lines")
    source = refresh.add_mutually_exclusive_group(required=True)
    source.add_argument("--files", help="folder of extract files")
    source.add_argument("--tables", help="folder holding a feed_lines table")
    refresh.add_argument("--max-errors", type=int, default=None, help="rejected lines allowed per feed")
    refresh.add_argument("--with-gold", action="store_true", help="also rebuild the gold tables")
    new = sub.add_parser("load-new", help="add extract files that no earlier run has loaded to bronze")
    new.add_argument("--files", required=True, help="folder of extract files")
    silver = sub.add_parser("load-silver", help="rebuild silver from the bronze layer")
    gold = sub.add_parser("load-gold", help="rebuild the gold tables from the silver layer")
    for p in (refresh, new, silver, gold):
        p.add_argument("--warehouse", required=True, help="warehouse root folder")
        p.add_argument("--run-ts", default=None, help="run timestamp, yyyy-MM-dd HH:mm:ss (default: now)")
        p.add_argument("--as-of", default=None, help="instant after which dates are in the future (default: run-ts)")
        p.add_argument("--input-bytes", type=int, default=None, help="input size, to size shuffle partitions")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"layerhouse-{args.command}").getOrCreate()
    configure(spark, args.input_bytes)
    run_ts = args.run_ts or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    warehouse = Warehouse(spark, args.warehouse)
    if args.command == "refresh":
        lines = read_extract_files(spark, args.files) if args.files else read_feed_lines(spark, args.tables)
        written = loads.refresh_warehouse(warehouse, lines, run_ts, args.as_of, args.max_errors)
        if args.with_gold:
            written += [("gold", table, rows) for table, rows in loads.load_gold(warehouse).items()]
        summary = [{"layer": layer, "table": table, "rows": rows} for layer, table, rows in written]
    elif args.command == "load-new":
        warehouse.create_layers()
        summary = {"files": load_new_extracts(warehouse, read_extract_files(spark, args.files))}
    elif args.command == "load-silver":
        warehouse.create_layers()
        counts = loads.load_silver(warehouse, run_ts, args.as_of)
        summary = [{"layer": "silver", "table": table, "rows": rows} for table, rows in counts.items()]
    else:
        warehouse.create_layers()
        counts = loads.load_gold(warehouse)
        summary = [{"layer": "gold", "table": table, "rows": rows} for table, rows in counts.items()]
    print(json.dumps(summary))
    return 0


if __name__ == "__main__":
    sys.exit(main())

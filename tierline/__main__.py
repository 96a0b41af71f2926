"""Command line: run the full refresh or one layer, publish the tables, list silver's versions, or roll silver back.

    python -m tierline refresh  --raw-dir RAW --warehouse WH
    python -m tierline bronze   --raw-dir RAW --warehouse WH [--ingested-at TIME]
    python -m tierline silver   --warehouse WH
    python -m tierline gold     --warehouse WH
    python -m tierline publish  --warehouse WH
    python -m tierline history  --warehouse WH
    python -m tierline rollback --warehouse WH --to-version N

The session comes from spark-submit's settings when run there; run directly, a
local session is started. Tables go under the warehouse folder.
"""

from __future__ import annotations

import argparse
import logging
from datetime import datetime

from pyspark import SparkConf
from pyspark.sql import SparkSession

from tierline.plans.gold import write_marts
from tierline.plans.refresh import load_bronze, load_gold, load_silver, publish, reconcile, refresh
from tierline.plans.rollback import rollback
from tierline.plans.silver import SILVER_TABLE
from tierline.session import local_session
from tierline.sources.snapshots import VersionedTable
from tierline.sources.tables import Warehouse


def _session() -> SparkSession:
    """The session spark-submit configured, else a local one."""
    if SparkConf().contains("spark.master"):
        return SparkSession.builder.getOrCreate()
    return local_session()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tierline")
    sub = parser.add_subparsers(dest="command", required=True)
    for name, purpose in (
        ("refresh", "rebuild bronze, silver and gold from the raw feeds"),
        ("bronze", "replace the bronze tables with the raw feeds"),
    ):
        run = sub.add_parser(name, help=purpose)
        run.add_argument("--raw-dir", required=True)
        run.add_argument("--warehouse", required=True)
        run.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="feed file format")
        run.add_argument("--ingested-at", type=datetime.fromisoformat, help="load stamp in ISO form; the current time by default")
    for name, purpose in (
        ("silver", "add a silver version built from bronze"),
        ("gold", "replace the marts with those of current silver"),
        ("publish", "make all tables readable by name in SQL"),
    ):
        sub.add_parser(name, help=purpose).add_argument("--warehouse", required=True)
    hist = sub.add_parser("history", help="list silver's versions, newest first")
    hist.add_argument("--warehouse", required=True)
    back = sub.add_parser("rollback", help="restore a silver version and rebuild the marts")
    back.add_argument("--warehouse", required=True)
    back.add_argument("--to-version", type=int, required=True)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = _session()
    if args.command == "refresh":
        refresh(spark, args.raw_dir, args.warehouse, args.ingested_at, source_format=args.format).show(truncate=False)
        reconcile(spark, args.raw_dir, args.warehouse).show(truncate=False)
    elif args.command == "bronze":
        print(load_bronze(spark, args.raw_dir, args.warehouse, args.ingested_at, args.format))
    elif args.command in ("silver", "gold"):
        print({"silver": load_silver, "gold": load_gold}[args.command](spark, args.warehouse))
    elif args.command == "publish":
        print(*publish(spark, args.warehouse), sep="\n")
    elif args.command == "history":
        VersionedTable(spark, f"{args.warehouse}/{SILVER_TABLE}").history().show(truncate=False)
    else:
        warehouse = Warehouse(spark, args.warehouse)
        table = VersionedTable(spark, warehouse.path(SILVER_TABLE))
        result = rollback(table, args.to_version)
        result.as_frame(spark).show(truncate=False)
        result.preview.show(truncate=False)
        write_marts(table.read(), warehouse)


if __name__ == "__main__":
    main()

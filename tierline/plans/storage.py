"""Table and file round trips: CSV export and re-read, overwrite and merge-schema
sinks, previews and row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.operators.preview import preview, row_count
from tierline.plans.bronze import FIXED_LOAD_STAMP
from tierline.plans.silver import silver_from_feeds
from tierline.schemas import ORDER_COLUMNS
from tierline.session import new_work_dir
from tierline.sources.csv import read_csv, write_csv
from tierline.sources.feeds import ORDER_LINES, ORDER_LINES_RELOAD, RETURN_MARKS, read_feed
from tierline.sources.tables import Warehouse

ORDERS_TABLE = "orders"

INSPECT_COLUMNS = [
    "order_id",
    "order_date",
    "category",
    "region",
    "regional_manager",
    "sales",
    "profit",
    "is_returned",
]


def csv_roundtrip(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the 21 business columns as header CSV files and read them back as text."""
    path = new_work_dir(spark, "csv")
    write_csv(read_feed(spark, raw_dir, ORDER_LINES).select(*ORDER_COLUMNS), path)
    return read_csv(spark, path)


def sink_overwrite(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the reload, then the export twice, in overwrite mode; only the export remains."""
    warehouse = Warehouse(spark, new_work_dir(spark, "sink"))
    warehouse.overwrite(read_feed(spark, raw_dir, ORDER_LINES_RELOAD).select(*ORDER_COLUMNS), ORDERS_TABLE)
    for _ in range(2):
        warehouse.overwrite(read_feed(spark, raw_dir, ORDER_LINES).select(*ORDER_COLUMNS), ORDERS_TABLE)
    return warehouse.read(ORDERS_TABLE)


def sink_merge_schema(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the export, then overwrite it with the reload merging schemas."""
    warehouse = Warehouse(spark, new_work_dir(spark, "sink"))
    warehouse.overwrite(read_feed(spark, raw_dir, ORDER_LINES), ORDERS_TABLE)
    warehouse.overwrite_merging_schema(read_feed(spark, raw_dir, ORDER_LINES_RELOAD), ORDERS_TABLE)
    return warehouse.read(ORDERS_TABLE)


def table_preview(spark: SparkSession, raw_dir: str, n: int = 10) -> DataFrame:
    """Up to n return marks, unordered."""
    return preview(read_feed(spark, raw_dir, RETURN_MARKS), n)


def table_row_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The number of order lines delivered."""
    return row_count(read_feed(spark, raw_dir, ORDER_LINES))


def silver_inspect_columns(spark: SparkSession, raw_dir: str, n: int = 20) -> DataFrame:
    """Twenty silver rows of the columns that show the return flag and the manager."""
    return preview(silver_from_feeds(spark, raw_dir, FIXED_LOAD_STAMP), n, INSPECT_COLUMNS)


_BUSINESS = ", ".join(ORDER_COLUMNS)
CSV_ROUNDTRIP_SQL = f"SELECT {_BUSINESS} FROM order_lines_raw"
SINK_OVERWRITE_SQL = CSV_ROUNDTRIP_SQL
SINK_MERGE_SCHEMA_SQL = f"SELECT {_BUSINESS}, source_file, file_time, channel FROM order_lines_reload"
TABLE_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM order_lines_raw"

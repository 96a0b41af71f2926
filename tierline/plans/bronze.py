"""Bronze: copy each raw feed unchanged into its table, adding one load stamp.

Every business value stays text, so nothing is trimmed, re-cased or converted and a
postal code keeps its leading zeros. All rows of one load share one stamp value.
Each load replaces the table, so reruns never accumulate rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.schemas import STAMP
from tierline.session import new_work_dir
from tierline.sources.csv import read_csv
from tierline.sources.feeds import ORDER_LINES, REGION_MANAGERS, RETURN_MARKS, read_feed
from tierline.sources.tables import Warehouse

# The stamp the packaged query entry points give every load, so that their output
# is the same on every run. Jobs called without a stamp use the current time.
FIXED_LOAD_STAMP = datetime(2026, 2, 1, 0, 0, 0, tzinfo=timezone.utc)

BRONZE_ORDERS = "bronze_orders"
BRONZE_RETURNS = "bronze_returns"
BRONZE_PEOPLE = "bronze_people"

# Which feed lands in which bronze table.
BRONZE_SOURCES = {
    BRONZE_ORDERS: ORDER_LINES,
    BRONZE_RETURNS: RETURN_MARKS,
    BRONZE_PEOPLE: REGION_MANAGERS,
}


def stamp_value(ingested_at: datetime | None) -> Column:
    """One value for the whole load: the given time, or the query's current time."""
    if ingested_at is None:
        return F.current_timestamp()
    return F.lit(ingested_at).cast("timestamp")


def with_stamp(df: DataFrame, ingested_at: datetime | None = None) -> DataFrame:
    """Append `_ingestion_timestamp` to every row."""
    return df.withColumn(STAMP, stamp_value(ingested_at))


def ingest(
    df: DataFrame, warehouse: Warehouse, table: str, ingested_at: datetime | None = None
) -> DataFrame:
    """Write `df` plus the stamp to `table`, replacing it; return the table."""
    warehouse.overwrite(with_stamp(df, ingested_at), table)
    return warehouse.read(table)


def ingest_csv(
    spark: SparkSession,
    path: str,
    warehouse: Warehouse,
    table: str,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Bronze load of header CSV exports, every column read as text."""
    return ingest(read_csv(spark, path), warehouse, table, ingested_at)


PARQUET = "parquet"
CSV = "csv"


def read_source(spark: SparkSession, raw_dir: str, feed: str, source_format: str = PARQUET) -> DataFrame:
    """One raw feed: `<feed>.parquet`, or `<feed>.csv` (a header CSV file or folder of
    them, every column read as text)."""
    if source_format == PARQUET:
        return read_feed(spark, raw_dir, feed)
    if source_format == CSV:
        return read_csv(spark, f"{raw_dir.rstrip('/')}/{feed}.csv")
    raise ValueError(f"source_format must be {PARQUET!r} or {CSV!r}")


def ingest_feeds(
    spark: SparkSession,
    raw_dir: str,
    warehouse: Warehouse,
    ingested_at: datetime | None = None,
    source_format: str = PARQUET,
    orders_feed: str = ORDER_LINES,
) -> dict[str, DataFrame]:
    """Load the order lines and the other two feeds into their bronze tables, one after another."""
    feeds = BRONZE_SOURCES | {BRONZE_ORDERS: orders_feed}
    return {
        table: ingest(read_source(spark, raw_dir, feed, source_format), warehouse, table, ingested_at)
        for table, feed in feeds.items()
    }


def _ingest_one(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    warehouse = Warehouse(spark, new_work_dir(spark, "bronze"))
    feed = read_feed(spark, raw_dir, BRONZE_SOURCES[table])
    return ingest(feed, warehouse, table, FIXED_LOAD_STAMP)


def bronze_ingest_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The order-line export copied into bronze_orders with the load stamp."""
    return _ingest_one(spark, raw_dir, BRONZE_ORDERS)


def bronze_ingest_returns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The return marks copied into bronze_returns with the load stamp."""
    return _ingest_one(spark, raw_dir, BRONZE_RETURNS)


def bronze_ingest_people(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The region-manager list copied into bronze_people with the load stamp."""
    return _ingest_one(spark, raw_dir, BRONZE_PEOPLE)


STAMP_SQL = "TIMESTAMPTZ '2026-02-01 00:00:00+00'"

BRONZE_ORDERS_SQL = f"SELECT *, {STAMP_SQL} AS _ingestion_timestamp FROM order_lines_raw"
BRONZE_RETURNS_SQL = f"SELECT *, {STAMP_SQL} AS _ingestion_timestamp FROM return_marks_raw"
BRONZE_PEOPLE_SQL = f"SELECT *, {STAMP_SQL} AS _ingestion_timestamp FROM region_managers_raw"

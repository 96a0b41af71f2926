"""Continuous ingest of order-line exports as they land.

Exports land as Parquet files in a landing folder. The file source reads them with
the declared raw schema (no inference), oldest file first, `files_per_batch` files
per micro-batch, and records in its checkpoint which files it has taken, so a file
is never taken twice and a restarted query resumes where it stopped. Each micro-batch
writes a partition of the table named after its stream and its number, so one that is
repeated after a restart replaces itself. Batch loads and streams share tables.

- `start_bronze_stream` adds every new line to bronze with the time its batch was
  processed as the load stamp.
- `start_silver_stream` converts, flags and attaches managers to each new line
  exactly as the batch silver job does. The return set and the manager lookup are
  written once as small tables before the stream starts, so each micro-batch joins
  against stored lookups instead of recomputing them. Of the return set, only the orders
  of the micro-batch are broadcast. It can bring the marts up to date.
- `start_monthly_sales_stream` keeps sales by export and order date, a few rows for each
  export. `monthly_sales_result` sums them by month, without the lines that came too late:
  those dated before a watermark, the latest order date of all exports written earlier
  minus an allowed delay. The result depends on the exports alone, not on how they
  were dealt over files and micro-batches. Spark's own `withWatermark` advances only
  between micro-batches and does not say how many rows it dropped per month.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierline.functions.convert import to_decimal, to_mdy_date
from tierline.functions.measures import merge_sum, partial_sum
from tierline.operators.joins import keys_present
from tierline.plans.bronze import BRONZE_ORDERS, with_stamp
from tierline.plans.gold import extend_marts
from tierline.plans.silver import LENIENT, SILVER_TABLE, clean_orders, clean_people, clean_returns, enrich
from tierline.schemas import RAW_ORDER_SCHEMA
from tierline.sources.snapshots import VersionedTable
from tierline.sources.tables import Warehouse

SALES_BY_EXPORT = "sales_by_export"

DEFAULT_DELAY_DAYS = 30


def order_line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The landed exports as a stream, with the fixed raw schema.

    Files are found in `landing` and any folder below it; folder names are not read
    as columns, so only the declared schema reaches the stream.
    """
    return (
        spark.readStream.schema(RAW_ORDER_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def _start(
    stream: DataFrame, add: Callable[[DataFrame, str], None], checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Hand each micro-batch to `add`, with a key that stays the same if it is repeated."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        add(batch, f"{stream_id}-{batch_id:08d}")

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_bronze_stream(
    stream: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Add each landed file's lines to bronze, stamped with the processing time."""
    return _start(stream, lambda lines, key: warehouse.add(with_stamp(lines), BRONZE_ORDERS, key), checkpoint, available_now)


def store_lookups(
    spark: SparkSession, raw_returns: DataFrame, raw_people: DataFrame, lookups_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write the returned-order set and the checked manager lookup into a new folder
    under `lookups_path`; return their reads."""
    folder = f"{lookups_path.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    clean_returns(raw_returns).write.parquet(f"{folder}/returned_orders")
    clean_people(raw_people).write.parquet(f"{folder}/managers")
    return (
        spark.read.parquet(f"{folder}/returned_orders"),
        spark.read.parquet(f"{folder}/managers"),
    )


def start_silver_stream(
    spark: SparkSession,
    stream: DataFrame,
    raw_returns: DataFrame,
    raw_people: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    lookups_path: str,
    with_marts: bool = False,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep silver current: every landed line converted, flagged and given its manager.

    With `with_marts`, both marts follow after each micro-batch. The first one after a start
    or a new version builds them from all of silver; later ones add only their own lines.
    """
    returned, managers = store_lookups(spark, raw_returns, raw_people, lookups_path)
    silver, built = VersionedTable(spark, warehouse.path(SILVER_TABLE)), set()

    def add(lines: DataFrame, key: str) -> None:
        clean = clean_orders(with_stamp(lines), LENIENT)
        silver.add(enrich(clean, F.broadcast(keys_present(returned, clean, "order_id")), managers), key)
        if with_marts:
            version = silver.current_version()
            extend_marts(warehouse, *(silver.read_apart(key) if version in built else [silver.read()]))
            built.add(version)

    return _start(stream, add, checkpoint, available_now)


def start_monthly_sales_stream(
    stream: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Add the sales and lines of each export by order date; undated lines are left out."""

    def add(lines: DataFrame, key: str) -> None:
        dated = lines.select("file_time", to_mdy_date("order_date").alias("order_date"), to_decimal("sales").alias("sales"))
        sums = dated.where("order_date IS NOT NULL").groupBy("file_time", "order_date")
        warehouse.add(sums.agg(*partial_sum("sales", "sales"), F.count("*").alias("lines")), SALES_BY_EXPORT, key)

    return _start(stream, add, checkpoint, available_now)


def monthly_sales_result(warehouse: Warehouse, delay_days: int = DEFAULT_DELAY_DAYS) -> DataFrame:
    """Months with kept lines: rounded kept sales, kept lines and dropped late lines."""
    sales = warehouse.read(SALES_BY_EXPORT)
    # One row for each export, so a single task can order them.
    earlier = Window.orderBy("file_time").rowsBetween(Window.unboundedPreceding, -1)
    exports = sales.groupBy("file_time").agg(F.max("order_date").alias("latest"))
    exports = exports.select("file_time", F.date_sub(F.max("latest").over(earlier), delay_days).alias("watermark"))
    late = F.coalesce(F.col("order_date") < F.col("watermark"), F.lit(False))
    months = sales.join(exports, "file_time").withColumn("late", late)
    kept = months.where("NOT late").groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
    dropped = months.where("late").groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
    totals = kept.agg(merge_sum("sales").alias("total_sales"), F.sum("lines").cast("long").alias("lines"))
    return totals.join(
        dropped.agg(F.sum("lines").cast("long").alias("dropped_late")), ["order_year", "order_month"], "left"
    ).fillna(0, ["dropped_late"])

"""The full refresh: bronze, then silver, then gold, each layer retried on failure.

Layers run in order and a layer that still fails after its retries stops the run,
leaving the later layers' tables as they were. Every layer can be rerun safely:
bronze and gold replace their tables, and silver adds a version whose log row is
written last, so a silver write that stopped half-way is never current. Rerunning a
stopped refresh with the same inputs therefore ends with the same tables as one
clean run.

Errors that a retry cannot fix (conflicting managers, colliding headers, a column
type change) stop the run at once instead of waiting for retries.
"""

from __future__ import annotations

import logging
import threading
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.measures import exact
from tierline.functions.names import ColumnNameCollision
from tierline.operators.joins import DuplicateLookupKey, conflicting_keys
from tierline.plans.bronze import (
    BRONZE_ORDERS,
    BRONZE_PEOPLE,
    BRONZE_RETURNS,
    BRONZE_SOURCES,
    FIXED_LOAD_STAMP,
    ingest_feeds,
)
from tierline.plans.gold import (
    REGIONAL_PERFORMANCE,
    REGIONAL_PERFORMANCE_SQL,
    SALES_BY_CATEGORY,
    SALES_BY_CATEGORY_SQL,
    write_marts,
)
from tierline.plans.silver import SILVER_SQL, SILVER_TABLE, build_silver, write_silver
from tierline.session import new_work_dir
from tierline.sources.feeds import ORDER_LINES, ORDER_LINES_RELOAD, read_feed
from tierline.sources.snapshots import UnknownVersion, VersionedTable
from tierline.sources.tables import SchemaConflict, Warehouse, read_folder

log = logging.getLogger(__name__)


class MissingTable(LookupError):
    """A layer's input was never written."""


PERMANENT_ERRORS = (DuplicateLookupKey, ColumnNameCollision, SchemaConflict, MissingTable, UnknownVersion)

TABLE_ORDER = [
    BRONZE_ORDERS,
    BRONZE_RETURNS,
    BRONZE_PEOPLE,
    SILVER_TABLE,
    SALES_BY_CATEGORY,
    REGIONAL_PERFORMANCE,
]


@dataclass(frozen=True)
class RetryPolicy:
    """How each layer is retried: up to `retries` more attempts, `interval` seconds
    apart, all within `timeout` seconds."""

    retries: int = 3
    interval: float = 30.0
    timeout: float = 2 * 60 * 60


class LayerFailed(RuntimeError):
    """A layer failed after its retries; later layers were not run."""

    def __init__(self, layer: str, cause: BaseException):
        super().__init__(f"layer {layer} failed: {cause}")
        self.layer = layer
        self.cause = cause


def run_layer(spark: SparkSession, layer: str, work: Callable[[], None], policy: RetryPolicy) -> None:
    """Run `work`, retrying per `policy`.

    One time limit covers all attempts and the waits between them. From then on, every
    Spark job of the layer is cancelled as it starts, and the layer has failed.
    """
    sc = spark.sparkContext
    group, ended = f"refresh-{layer}-{uuid.uuid4().hex[:8]}", threading.Event()
    deadline = time.monotonic() + policy.timeout
    late = TimeoutError(f"not done within {policy.timeout:g} seconds")

    def stop_when_late() -> None:
        wait = policy.timeout
        while not ended.wait(wait):
            sc.cancelJobGroup(group)
            wait = 0.2

    threading.Thread(target=stop_when_late, daemon=True).start()
    sc.setJobGroup(group, f"refresh layer {layer}", interruptOnCancel=True)
    attempt = 0
    try:
        while True:
            try:
                work()
                if time.monotonic() >= deadline:
                    raise late
                return
            except PERMANENT_ERRORS as error:
                raise LayerFailed(layer, error) from error
            except Exception as error:
                attempt += 1
                if time.monotonic() + policy.interval >= deadline:
                    raise LayerFailed(layer, late) from error
                if attempt > policy.retries:
                    raise LayerFailed(layer, error) from error
                log.warning("layer %s attempt %d failed: %s; retrying", layer, attempt, error)
                time.sleep(policy.interval)
    finally:
        ended.set()
        sc.setLocalProperty("spark.jobGroup.id", None)


def load_bronze(
    spark: SparkSession,
    raw_dir: str,
    warehouse_root: str,
    ingested_at: datetime | None = None,
    source_format: str = "parquet",
    orders_feed: str = ORDER_LINES,
) -> dict[str, int]:
    """Replace the bronze tables with the raw feeds; returns their row counts."""
    warehouse = Warehouse(spark, warehouse_root)
    tables = ingest_feeds(spark, raw_dir, warehouse, ingested_at, source_format, orders_feed)
    return {name: df.count() for name, df in tables.items()}


def load_silver(spark: SparkSession, warehouse_root: str) -> dict[str, int]:
    """Add a silver version built from the bronze tables; returns its row count."""
    warehouse = Warehouse(spark, warehouse_root)
    if missing := [name for name in BRONZE_SOURCES if not warehouse.exists(name)]:
        raise MissingTable(f"{warehouse_root} has no {', '.join(missing)}")
    table = VersionedTable(spark, warehouse.path(SILVER_TABLE))
    version = write_silver(table, build_silver(*map(warehouse.read, BRONZE_SOURCES)))
    return {SILVER_TABLE: next(e.row_count for e in table.entries() if e.version == version)}


def load_gold(spark: SparkSession, warehouse_root: str) -> dict[str, int]:
    """Replace both marts with those of current silver; returns their row counts."""
    warehouse = Warehouse(spark, warehouse_root)
    marts = write_marts(VersionedTable(spark, warehouse.path(SILVER_TABLE)).read(), warehouse)
    return {name: df.count() for name, df in marts.items()}


def refresh(
    spark: SparkSession,
    raw_dir: str,
    warehouse_root: str,
    ingested_at: datetime | None = None,
    policy: RetryPolicy = RetryPolicy(),
    source_format: str = "parquet",
    orders_feed: str = ORDER_LINES,
) -> DataFrame:
    """Rebuild bronze, silver and gold under `warehouse_root` from the raw feeds.

    `source_format` is "parquet" (`<feed>.parquet`) or "csv" (`<feed>.csv`, header
    CSV exports). Returns one row per table written: table_name and row_count.
    """
    counts: dict[str, int] = {}
    layers = {
        "bronze": lambda: load_bronze(spark, raw_dir, warehouse_root, ingested_at, source_format, orders_feed),
        "silver": lambda: load_silver(spark, warehouse_root),
        "gold": lambda: load_gold(spark, warehouse_root),
    }
    for layer, load in layers.items():
        run_layer(spark, layer, lambda: counts.update(load()), policy)
    return spark.createDataFrame([(name, counts[name]) for name in TABLE_ORDER], "table_name string, row_count long")


def full_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run the full refresh into a new warehouse folder; one row per table written."""
    return refresh(spark, raw_dir, new_work_dir(spark, "refresh"), FIXED_LOAD_STAMP)


def table_counts(spark: SparkSession, warehouse_root: str) -> dict[str, int]:
    """The rows that each table holds now."""
    tables = current_tables(Warehouse(spark, warehouse_root))
    return {name: read_folder(spark, path).count() for name, path in tables.items()}


def current_tables(warehouse: Warehouse) -> dict[str, str]:
    """The folder that holds the present rows of each table."""
    silver = VersionedTable(warehouse.spark, warehouse.path(SILVER_TABLE))
    version = silver.current_version()
    if version is None:
        raise UnknownVersion(f"{silver.root} has no versions yet")
    return {name: silver.data_path(version) if name == SILVER_TABLE else warehouse.data_path(name) for name in TABLE_ORDER}


def layer_jobs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the re-export, then the export layer by layer; every table's rows after each layer."""
    root = new_work_dir(spark, "layers")
    refresh(spark, raw_dir, root, FIXED_LOAD_STAMP, orders_feed=ORDER_LINES_RELOAD)
    rows = []
    for layer, load in (
        ("bronze", lambda: load_bronze(spark, raw_dir, root, FIXED_LOAD_STAMP)),
        ("silver", lambda: load_silver(spark, root)),
        ("gold", lambda: load_gold(spark, root)),
    ):
        load()
        rows += [(layer, name, count) for name, count in table_counts(spark, root).items()]
    return spark.createDataFrame(rows, "layer_run string, table_name string, row_count long")


def publish(spark: SparkSession, warehouse_root: str) -> list[str]:
    """Make the present rows of all tables readable by name in SQL; returns the names.

    Each name is a view of the current database over the table's folder, streamed rows
    included. Publish again after a load or a restore; until then, the names show the
    earlier rows.
    """
    tables = current_tables(Warehouse(spark, warehouse_root))
    for name, path in tables.items():
        columns = ", ".join(f"`{column}`" for column in read_folder(spark, path).columns)
        spark.sql("CREATE OR REPLACE VIEW {} AS SELECT {} FROM parquet.`{}`".format(name, columns, path.replace("`", "``")))
    return list(tables)


def catalog_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What SQL clients find after a refresh was published: each table's columns, types and row count."""
    root = new_work_dir(spark, "catalog")
    refresh(spark, raw_dir, root, FIXED_LOAD_STAMP)
    rows = []
    for name in publish(spark, root):
        table = spark.table(name)
        count = table.count()
        rows += [(name, i, f.name, f.dataType.simpleString(), count) for i, f in enumerate(table.schema.fields, 1)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string, row_count long")


def reconcile(spark: SparkSession, raw_dir: str, warehouse_root: str) -> DataFrame:
    """Checks after a refresh: one row per check with `passed`.

    - silver_rows_match: silver has as many rows as the order-line export;
    - sales_totals_match: each mart's total sales is within 0.005 per mart row of
      the unrounded silver sales total (NaN equals NaN);
    - returned_within_orders: no regional row has more returned than total orders;
    - managers_unique: no region has two managers.
    """
    warehouse = Warehouse(spark, warehouse_root)
    silver = VersionedTable(spark, warehouse.path(SILVER_TABLE)).read()
    raw = read_feed(spark, raw_dir, ORDER_LINES)
    category = warehouse.read(SALES_BY_CATEGORY)
    regional = warehouse.read(REGIONAL_PERFORMANCE)

    def tagged(df: DataFrame, source: str, value: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), F.col(value).alias("value"))

    sales = (
        tagged(silver, "silver", "sales")
        .unionByName(tagged(category, "category", "total_sales"))
        .unionByName(tagged(regional, "regional", "total_sales"))
    )

    def total(source: str):
        mine = F.col("source") == source
        return (
            F.try_sum(F.when(mine, exact("value"))),
            F.count_if(mine & F.isnan("value")) > 0,
            F.count_if(mine),
        )

    s_sum, s_nan, _ = total("silver")
    checks = []
    for mart in ("category", "regional"):
        m_sum, m_nan, m_rows = total(mart)
        close = F.abs(F.coalesce(m_sum, F.lit(0)) - F.coalesce(s_sum, F.lit(0))) <= m_rows * 0.005
        checks.append(F.when(s_nan | m_nan, s_nan & m_nan).otherwise(close).alias(mart))
    sales_ok = sales.agg(*checks).select((F.col("category") & F.col("regional")).alias("passed"))

    rows_ok = (
        tagged(silver, "silver", "order_id")
        .unionByName(tagged(raw, "raw", "order_id"))
        .agg(
            (F.count_if(F.col("source") == "silver") == F.count_if(F.col("source") == "raw")).alias(
                "passed"
            )
        )
    )
    returned_ok = regional.agg(
        (F.count_if(F.col("returned_orders") > F.col("total_orders")) == 0).alias("passed")
    )
    managers_ok = conflicting_keys(warehouse.read(BRONZE_PEOPLE), "region", "person").agg(
        (F.count(F.lit(1)) == 0).alias("passed")
    )
    named = [
        ("silver_rows_match", rows_ok),
        ("sales_totals_match", sales_ok),
        ("returned_within_orders", returned_ok),
        ("managers_unique", managers_ok),
    ]
    result = None
    for name, df in named:
        row = df.select(F.lit(name).alias("check_name"), F.col("passed").cast("boolean"))
        result = row if result is None else result.unionByName(row)
    return result


def refresh_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run a refresh and report its reconciliation checks."""
    root = new_work_dir(spark, "refresh")
    refresh(spark, raw_dir, root, FIXED_LOAD_STAMP)
    return reconcile(spark, raw_dir, root)


# DuckDB statements stating what the refresh queries return.

FULL_REFRESH_SQL = f"""
SELECT 'bronze_orders' AS table_name, (SELECT count(*) FROM order_lines_raw) AS row_count
UNION ALL SELECT 'bronze_returns', (SELECT count(*) FROM return_marks_raw)
UNION ALL SELECT 'bronze_people', (SELECT count(*) FROM region_managers_raw)
UNION ALL SELECT 'silver_orders_enriched', (SELECT count(*) FROM ({SILVER_SQL}))
UNION ALL SELECT 'gold_sales_by_category', (SELECT count(*) FROM ({SALES_BY_CATEGORY_SQL}))
UNION ALL SELECT 'gold_regional_performance', (SELECT count(*) FROM ({REGIONAL_PERFORMANCE_SQL}))
"""

REFRESH_RECONCILIATION_SQL = """
SELECT * FROM (VALUES ('silver_rows_match', true), ('sales_totals_match', true),
                      ('returned_within_orders', true), ('managers_unique', true))
  AS t(check_name, passed)
"""

_RELOAD_SQL = FULL_REFRESH_SQL.replace("FROM order_lines_raw", "FROM order_lines_reload")

LAYER_JOBS_SQL = f"""
WITH export AS ({FULL_REFRESH_SQL}), reload AS ({_RELOAD_SQL})
SELECT layer_run, table_name,
       CASE WHEN table_name LIKE 'bronze%' OR layer_run = 'gold' OR (layer_run = 'silver' AND table_name LIKE 'silver%')
            THEN export.row_count ELSE reload.row_count END AS row_count
FROM export JOIN reload USING (table_name), (VALUES ('bronze'), ('silver'), ('gold')) AS runs(layer_run)
"""

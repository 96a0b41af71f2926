"""Silver versions after a faulty load: history, as-of reads, restore and rollback.

The scenario these jobs serve: version 0 of silver comes from the order-line
export; version 1 comes from a later full re-export that turned out faulty
(truncated, dirty values). Restoring adds version 2, which reads version 0's data,
and erases nothing; the gold marts stay stale until they are rebuilt from silver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from tierline.operators.multiset import multiset_diff, multiset_equal
from tierline.operators.preview import preview
from tierline.plans.bronze import FIXED_LOAD_STAMP
from tierline.plans.gold import read_category_mart, write_marts
from tierline.plans.silver import SILVER_SQL, SILVER_TABLE, silver_from_feeds, write_silver
from tierline.schemas import SILVER_COLUMNS, STAMP
from tierline.session import new_work_dir
from tierline.sources.feeds import ORDER_LINES_RELOAD
from tierline.sources.snapshots import VersionedTable
from tierline.sources.tables import Warehouse

log = logging.getLogger(__name__)

VERSION_LOG_COLUMNS = ["version", "operation", "restored_from", "row_count"]


@dataclass
class RollbackResult:
    """What a rollback did: the new version, its source, and the checks run."""

    restored_version: int
    restored_from: int
    row_count: int
    matches_source: bool
    history: DataFrame
    preview: DataFrame

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.restored_version, self.restored_from, self.row_count, self.matches_source)],
            "restored_version long, restored_from long, row_count long, matches_source boolean",
        )


def rollback(table: VersionedTable, to_version: int, preview_rows: int = 5) -> RollbackResult:
    """Show the history, restore `to_version` as a new version, then verify it.

    Verification counts the current rows and checks that they equal the source
    version as a multiset: exact and free when both versions read the same data
    folder (as a restore does), else a distributed comparison of all rows.
    """
    history = table.history()
    for row in history.collect():
        log.info("version %s: %s", row.version, row.asDict())
    new_version = table.restore(to_version)
    current = table.read_version(new_version)
    source = table.read_version(to_version)
    rows = current.count()
    same = table.same_data(new_version, to_version) or multiset_equal(
        current, source, source.columns
    )
    sample = preview(current, preview_rows)
    for row in sample.collect():
        log.info("restored row: %s", row.asDict())
    return RollbackResult(new_version, to_version, rows, same, table.history(), sample)


def write_export_then_reload(
    spark: SparkSession, raw_dir: str, table: VersionedTable, ingested_at: datetime | None = None
) -> tuple[int, int]:
    """Version from the export, then a version from the faulty re-export."""
    first = write_silver(table, silver_from_feeds(spark, raw_dir, ingested_at))
    second = write_silver(
        table, silver_from_feeds(spark, raw_dir, ingested_at, orders_feed=ORDER_LINES_RELOAD)
    )
    return first, second


def _scenario(spark: SparkSession, raw_dir: str) -> tuple[Warehouse, VersionedTable]:
    warehouse = Warehouse(spark, new_work_dir(spark, "rollback"))
    table = VersionedTable(spark, warehouse.path(SILVER_TABLE))
    write_export_then_reload(spark, raw_dir, table, FIXED_LOAD_STAMP)
    return warehouse, table


def snapshot_write(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The version log after the export and the re-export were written."""
    _, table = _scenario(spark, raw_dir)
    return table.history().select(*VERSION_LOG_COLUMNS)


def snapshot_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All versions, newest first, after restoring version 0 over the faulty one."""
    _, table = _scenario(spark, raw_dir)
    table.restore(0)
    return table.history()


def snapshot_as_of_version(spark: SparkSession, raw_dir: str, version: int = 1) -> DataFrame:
    """Silver as it was at `version` (here the faulty re-export)."""
    _, table = _scenario(spark, raw_dir)
    return table.read_version(version)


def between_versions(table: VersionedTable, earlier: int, later: int) -> datetime:
    """A point in time after version `earlier` was written and before `later` was."""
    times = {e.version: e.written_us for e in table.entries()}
    middle = (times[earlier] + times[later]) // 2
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=middle)


def snapshot_as_of_timestamp(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver as it was between the two writes: the export's version."""
    _, table = _scenario(spark, raw_dir)
    return table.read_as_of(between_versions(table, 0, 1))


def snapshot_restore(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current silver after restoring version 0 (equal to version 0 row for row)."""
    _, table = _scenario(spark, raw_dir)
    table.restore(0)
    return table.read()


def silver_rollback(spark: SparkSession, raw_dir: str, to_version: int = 0) -> DataFrame:
    """Roll silver back over the faulty load and report the verification."""
    _, table = _scenario(spark, raw_dir)
    return rollback(table, to_version).as_frame(spark)


def gold_rebuild_after_restore(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Both marts rebuilt from silver after the restore; returns the category mart."""
    warehouse, table = _scenario(spark, raw_dir)
    write_marts(table.read(), warehouse)
    table.restore(0)
    write_marts(table.read(), warehouse)
    return read_category_mart(warehouse)


def diff_versions(table: VersionedTable, left: int, right: int) -> DataFrame:
    """Rows whose multiplicity differs between two versions (stamps ignored)."""
    columns = [c for c in SILVER_COLUMNS if c != STAMP]
    return multiset_diff(
        table.read_version(left),
        table.read_version(right),
        columns,
        left_label=f"only_in_{left}",
        right_label=f"only_in_{right}",
    )


def snapshot_diff(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows that the export's version and the re-export's version do not share."""
    _, table = _scenario(spark, raw_dir)
    return diff_versions(table, 0, 1)


# DuckDB statements stating what the scenario queries return.

RELOAD_SILVER_SQL = SILVER_SQL.replace("FROM order_lines_raw", "FROM order_lines_reload")

SNAPSHOT_WRITE_SQL = """
SELECT CAST(0 AS BIGINT) AS version, 'WRITE' AS operation, CAST(NULL AS BIGINT) AS restored_from,
       (SELECT count(*) FROM order_lines_raw) AS row_count
UNION ALL
SELECT 1, 'WRITE', NULL, (SELECT count(*) FROM order_lines_reload)
"""

SILVER_ROLLBACK_SQL = """
SELECT CAST(2 AS BIGINT) AS restored_version, CAST(0 AS BIGINT) AS restored_from,
       (SELECT count(*) FROM order_lines_raw) AS row_count, true AS matches_source
"""

_DIFF_COLUMNS = [c for c in SILVER_COLUMNS if c != STAMP]
_SELECT = ", ".join(_DIFF_COLUMNS)

SNAPSHOT_DIFF_SQL = f"""
WITH a AS (SELECT {_SELECT}, count(*) AS n FROM ({SILVER_SQL}) GROUP BY ALL),
     b AS (SELECT {_SELECT}, count(*) AS n FROM ({RELOAD_SILVER_SQL}) GROUP BY ALL)
SELECT {", ".join(f"coalesce(a.{c}, b.{c}) AS {c}" for c in _DIFF_COLUMNS)},
       CASE WHEN coalesce(a.n, 0) > coalesce(b.n, 0) THEN 'only_in_0' ELSE 'only_in_1' END AS side,
       abs(coalesce(a.n, 0) - coalesce(b.n, 0)) AS copies
FROM a FULL JOIN b ON {" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _DIFF_COLUMNS)}
WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)
"""

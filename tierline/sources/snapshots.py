"""Numbered versions of a table, kept as Parquet snapshots plus a version log.

Every write stores its rows in a folder of its own and then appends one row to the
version log. Readers resolve versions only through the log, so a write that fails
before its log row leaves no visible version and the previous one stays current.
Versions are numbered from 0 and never reused. A restore adds a version that points at
the earlier version's folder: it copies no rows and erases nothing, whatever the table's
size.

Streams make no versions. Each of their micro-batches adds its rows to the version that is
current, as a partition of that version's folder, and so to all versions that share the
folder. `row_count` in the log is the number of rows a version was written with.

Layout under the table folder:
- ``data/<version>-<token>/``: the rows that one version wrote;
- ``log/``: one row per version (version, operation, restored_from, row_count,
  written_at, data_path).

One writer at a time is assumed; the log is small and is read on the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.sources.tables import PART, WHOLE, add_batch, align_to, merged_schema, read_folder

WRITE = "WRITE"
RESTORE = "RESTORE"

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("restored_from", T.LongType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("data_path", T.StringType()),
    ]
)

HISTORY_COLUMNS = ["version", "operation", "restored_from", "row_count", "written_at"]


class UnknownVersion(LookupError):
    """The requested version or point in time has no version."""


class VersionedTable:
    """A table whose every write becomes a new, separately readable version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/log"

    def _has_log(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.log_path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def entries(self) -> list[Row]:
        """The log on the driver (one small row per version), oldest first."""
        if not self._has_log():
            return []
        rows = self._log().withColumn("written_us", F.unix_micros("written_at")).collect()
        return sorted(rows, key=lambda r: r.version)

    def history(self) -> DataFrame:
        """All versions, newest first."""
        return self._log().select(*HISTORY_COLUMNS).orderBy(F.desc("version"))

    def current_version(self) -> int | None:
        entries = self.entries()
        return entries[-1].version if entries else None

    def _entry(self, version: int) -> Row:
        for entry in self.entries():
            if entry.version == version:
                return entry
        raise UnknownVersion(f"{self.root} has no version {version}")

    def read_version(self, version: int) -> DataFrame:
        """The rows of one version; an unknown number is an error."""
        return read_folder(self.spark, self.data_path(version))

    def data_path(self, version: int) -> str:
        """The folder that holds the rows of one version."""
        return self._entry(version).data_path

    def version_at(self, at: datetime) -> int:
        """The newest version written at or before `at`; earlier than all is an error."""
        found = (
            self._log()
            .where(F.col("written_at") <= F.lit(at))
            .agg(F.max("version").alias("version"))
            .collect()[0]
            .version
        )
        if found is None:
            raise UnknownVersion(f"{self.root} has no version at or before {at}")
        return found

    def read_as_of(self, at: datetime) -> DataFrame:
        return self.read_version(self.version_at(at))

    def read(self) -> DataFrame:
        """The current version's rows."""
        version = self.current_version()
        if version is None:
            raise UnknownVersion(f"{self.root} has no versions yet")
        return self.read_version(version)

    def write(
        self,
        df: DataFrame,
        merge_schema: bool = True,
        operation: str = WRITE,
        restored_from: int | None = None,
        accept: Callable[[DataFrame], bool] | None = None,
    ) -> int | None:
        """Store `df` as the next version and return its number.

        `accept` sees the stored rows before they become a version; if it refuses
        them, the table stays as it was and the result is None.

        With `merge_schema`, the new version keeps the columns of the current one
        and adds the new columns; a type change of an existing column is an error.
        """
        entries = self.entries()
        version = entries[-1].version + 1 if entries else 0
        if merge_schema and entries:
            current = self.read_version(entries[-1].version).schema
            df = align_to(df, merged_schema(current, df.schema))
        data_path, row_count = self._store(df, version)
        if accept is not None and not accept(read_folder(self.spark, data_path)):
            return None
        self._append_log(version, operation, restored_from, row_count, self._now(entries), data_path)
        return version

    def add(self, df: DataFrame, key: str) -> None:
        """Add the rows of `df` to the current version, once for each `key` (see `add_batch`)."""
        if not self.entries():
            self.write(df.limit(0))
        add_batch(df, self.entries()[-1].data_path, key)

    def read_apart(self, key: str) -> tuple[DataFrame, DataFrame]:
        """The current rows that were added under `key`, and all others."""
        folder = self.entries()[-1].data_path
        others = self.spark.read.parquet(folder).where(F.col(PART) != key).drop(PART)
        try:
            return self.spark.read.schema(others.schema).parquet(f"{folder}/{PART}={key}"), others
        except AnalysisException:
            # A batch without rows leaves no partition.
            return others.limit(0), others

    def _store(self, df: DataFrame, version: int) -> tuple[str, int]:
        """Write `df` to a new folder; returns it and the number of rows."""
        data_path = f"{self.root}/data/{version:06d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(f"{data_path}/{WHOLE}")
        # Parquet footers hold the row counts, so this reads no column data.
        return data_path, self.spark.read.parquet(data_path).count()

    def _now(self, entries: list[Row]) -> int:
        """The current time in microseconds, later than that of any version."""
        now = int(datetime.now(timezone.utc).timestamp() * 1_000_000)
        return max(now, entries[-1].written_us + 1000) if entries else now

    def restore(self, version: int) -> int:
        """Make `version` current again as a new version sharing its data folder."""
        source = self._entry(version)
        entries = self.entries()
        new_version = entries[-1].version + 1
        self._append_log(new_version, RESTORE, version, source.row_count, self._now(entries), source.data_path)
        return new_version

    def same_data(self, left: int, right: int) -> bool:
        """True when two versions read the very same data folder."""
        return self.data_path(left) == self.data_path(right)

    def _append_log(self, version, operation, restored_from, row_count, written_us, data_path):
        entry = self.spark.range(1).select(
            F.lit(version).cast("long").alias("version"),
            F.lit(operation).alias("operation"),
            F.lit(restored_from).cast("long").alias("restored_from"),
            F.lit(row_count).cast("long").alias("row_count"),
            F.timestamp_micros(F.lit(written_us)).alias("written_at"),
            F.lit(data_path).alias("data_path"),
        )
        entry.coalesce(1).write.mode("append").parquet(self.log_path)

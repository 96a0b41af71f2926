"""Path-based tables: one folder per table under a warehouse root.

A table is addressed by name inside a warehouse folder, so jobs never depend on a
session catalog and a new session finds every table again. Writes replace a table's
rows (a rerun never accumulates rows); a merge-schema write also keeps the union of
old and new columns.

Each write goes to a folder of its own under the table's, and readers take the last one
that was completed. A write that fails leaves the table as it was. Earlier loads stay in
storage until its own rules for old files remove them.

Such a folder is partitioned by a column that readers don't see. A whole load is one
partition, and each micro-batch of a stream writes its own beside it with Spark's dynamic
partition overwrite, so a batch that is repeated after a restart replaces itself.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


LOAD_PREFIX = "load-"
PART = "table_part"
WHOLE = f"{PART}=load"


class SchemaConflict(ValueError):
    """A column exists on both sides of a merge with different types."""


def merged_schema(old: T.StructType, new: T.StructType) -> T.StructType:
    """Old columns in their order, then columns new in `new`; types must agree."""
    new_fields = {f.name: f for f in new.fields}
    for field in old.fields:
        other = new_fields.get(field.name)
        if other is not None and other.dataType != field.dataType:
            raise SchemaConflict(
                f"column {field.name!r} is {field.dataType.simpleString()} in the table "
                f"but {other.dataType.simpleString()} in the new rows"
            )
    old_names = {f.name for f in old.fields}
    return T.StructType(
        list(old.fields) + [f for f in new.fields if f.name not in old_names]
    )


def same_columns(old: T.StructType, new: T.StructType) -> T.StructType:
    """`old`, if rows of schema `new` can be added to a table that has it."""
    merged = merged_schema(old, new)
    if len(merged) > len(old):
        raise SchemaConflict(f"the table has no columns {merged.names[len(old):]}")
    return old


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project `df` onto `schema`: missing columns become typed NULLs."""
    present = set(df.columns)
    return df.select(
        *[
            F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all partitions of a load's folder."""
    return spark.read.parquet(folder).drop(PART)


def folder_schema(spark: SparkSession, folder: str) -> T.StructType:
    """The columns of a load's folder. Added partitions have those of the whole load, so only this one is listed."""
    try:
        return spark.read.parquet(f"{folder}/{WHOLE}").schema
    except AnalysisException:
        return read_folder(spark, folder).schema


def replace_parts(df: DataFrame, folder: str, part: Column) -> None:
    """Write `df` to the partitions of `folder` that `part` names; other partitions stay as they are."""
    writer = df.withColumn(PART, part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(PART).parquet(folder)


def add_batch(df: DataFrame, folder: str, key: str) -> None:
    """Add the rows of `df` to `folder` as the partition `key`, replacing those of an earlier try.

    Columns that `df` lacks become NULL; columns that the table lacks are an error. A batch
    that was added to an earlier load of the table, beside `folder`, is left out: the later
    load has replaced it.
    """
    spark, path = df.sparkSession, df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path
    siblings = path(path(folder).getParent(), f"*/{PART}={key}")
    fs = siblings.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    holders = {found.getPath().getParent().getName() for found in fs.globStatus(siblings) or []}
    if holders <= {path(folder).getName()}:
        replace_parts(align_to(df, same_columns(folder_schema(spark, folder), df.schema)), folder, F.lit(key))


class Warehouse:
    """A folder of Parquet tables, one sub-folder per table name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """True when the table folder holds readable Parquet data."""
        return self.schema_or_none(name) is not None

    def schema_or_none(self, name: str) -> T.StructType | None:
        try:
            return self.schema(name)
        except AnalysisException:
            return None

    def _loads(self, name: str) -> dict[int, bool]:
        """The numbers of all loads of a table, and whether each was completed."""
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path
        folder = path(self.path(name))
        fs = folder.getFileSystem(sc._jsc.hadoopConfiguration())
        loads = [status.getPath() for status in (fs.listStatus(folder) if fs.exists(folder) else [])]
        return {
            int(load.getName().removeprefix(LOAD_PREFIX)): any(fs.exists(path(load, done)) for done in ("_SUCCESS", f"{WHOLE}/_SUCCESS"))
            for load in loads
            if load.getName().startswith(LOAD_PREFIX)
        }

    def _load_path(self, name: str, number: int) -> str:
        return f"{self.path(name)}/{LOAD_PREFIX}{number:06d}"

    def data_path(self, name: str) -> str:
        """The folder that holds the table's present rows: that of the last completed load."""
        done = [number for number, complete in self._loads(name).items() if complete]
        return self._load_path(name, max(done)) if done else self.path(name)

    def read(self, name: str) -> DataFrame:
        """The rows of the last completed load, and those added since."""
        return read_folder(self.spark, self.data_path(name))

    def schema(self, name: str) -> T.StructType:
        return folder_schema(self.spark, self.data_path(name))

    def overwrite(self, df: DataFrame, name: str, part: Column | None = None) -> None:
        """Replace all rows of table `name` with `df`.

        With `part`, the rows are stored in the partitions that it names, which
        `replace_parts` can then replace one by one.
        """
        folder = self._load_path(name, max(self._loads(name), default=-1) + 1)
        if part is None:
            df.write.parquet(f"{folder}/{WHOLE}")
        else:
            df.withColumn(PART, part).write.partitionBy(PART).parquet(folder)

    def add(self, df: DataFrame, name: str, key: str) -> None:
        """Add the rows of `df` to table `name`, once for each `key` (see `add_batch`)."""
        if not self.exists(name):
            self.overwrite(df.limit(0), name)
        add_batch(df, self.data_path(name), key)

    def overwrite_merging_schema(self, df: DataFrame, name: str) -> None:
        """Replace the rows, keeping the old columns and adding the new ones.

        Only the old table's schema is read, never its rows, so the table can be
        replaced while nothing reads from it. A type change of an existing column is
        rejected rather than silently widened.
        """
        current = self.schema_or_none(name)
        if current is not None:
            df = align_to(df, merged_schema(current, df.schema))
        self.overwrite(df, name)

"""Careful loads of silver: a gate that refuses faulty ones, and a merge of deliveries by order line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.functions.convert import convert
from tierline.operators.joins import flag_matches, lookup_join
from tierline.plans.bronze import FIXED_LOAD_STAMP, with_stamp
from tierline.plans.gold import write_marts
from tierline.plans.quality import LINE_KEY, QUARANTINE_TABLE, bad_columns
from tierline.plans.silver import LENIENT, SILVER_TABLE, clean_orders, clean_people, clean_returns, silver_from_feeds, write_silver
from tierline.schemas import ORDER_COLUMNS, SILVER_COLUMNS
from tierline.session import new_work_dir
from tierline.sources.feeds import ORDER_LINES, ORDER_LINES_RELOAD, REGION_MANAGERS, RETURN_MARKS, read_feed
from tierline.sources.snapshots import VersionedTable
from tierline.sources.tables import Warehouse

LATEST_DELIVERIES = "latest_deliveries"


def load_checks(current: DataFrame, candidate: DataFrame, min_share: float = 0.5, max_rise: float = 0.05) -> DataFrame:
    """Whether `candidate` has enough rows, and no column in which the share of NULLs rose too far.

    Returns check_name, current_value, candidate_value and passed.
    """

    def measures(silver: DataFrame, name: str) -> DataFrame:
        share = lambda c: F.coalesce(F.try_divide(F.count_if(F.col(c).isNull()), F.count("*")), F.lit(0.0))
        found = silver.agg(F.count("*").cast("double").alias("rows"), *(share(c).alias(c) for c in ORDER_COLUMNS))
        checks = F.explode(F.array(*(F.struct(F.lit(c).alias("check_name"), F.col(c).alias(name)) for c in found.columns)))
        return found.select(checks.alias("found")).select("found.*")

    both = measures(current, "current_value").join(measures(candidate, "candidate_value"), "check_name")
    enough = F.col("candidate_value") >= min_share * F.col("current_value")
    steady = F.col("candidate_value") - F.col("current_value") <= max_rise
    return both.withColumn("passed", F.when(F.col("check_name") == "rows", enough).otherwise(steady))


def load_if_good(warehouse: Warehouse, candidate: DataFrame, min_share: float = 0.5, max_rise: float = 0.05) -> DataFrame:
    """Make `candidate` the current silver and rebuild the marts if all checks pass; returns the checks."""
    table, found = VersionedTable(warehouse.spark, warehouse.path(SILVER_TABLE)), []

    def accept(stored: DataFrame) -> bool:
        found.extend(load_checks(table.read(), stored, min_share, max_rise).collect())
        return all(row.passed for row in found)

    if table.write(candidate, accept=accept) is not None:
        write_marts(table.read(), warehouse)
    return warehouse.spark.createDataFrame(found, "check_name string, current_value double, candidate_value double, passed boolean")


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Of all `lines` with one row_id and order_id, the latest: order_id and `line`, which has all columns.

    The lines are shuffled once, by order, so that a join on order_id can follow without
    another shuffle. Each travels as one text, about half as large as its columns.
    """
    others = [c for c in ORDER_COLUMNS if c != "order_id"]
    number = convert("row_id", T.IntegerType()).alias("line_number")
    packed = lines.select("order_id", number, "file_time", F.to_json(F.array(*others)).alias("texts")).repartition("order_id")
    delivery = F.struct("file_time", F.from_json("texts", "array<string>").alias("texts")).alias("delivery")
    latest = packed.select("order_id", "line_number", delivery).groupBy("order_id", "line_number").agg(F.max("delivery").alias("delivery"))
    texts = {c: F.col("delivery.texts")[i].alias(c) for i, c in enumerate(others)}
    return latest.select("order_id", F.struct(F.col("delivery.file_time"), *(texts.get(c, F.col(c)) for c in ORDER_COLUMNS)).alias("line"))


def merge_deliveries(warehouse: Warehouse, name: str, lines: DataFrame, returns: DataFrame, people: DataFrame) -> int:
    """Merge a delivery of raw order lines, known by its `name`, into silver; returns the new version.

    Silver has one row for each row_id and order_id: that of the latest file_time, and among
    equal times the one with the greatest texts. Lines without these ids or with a value that
    does not convert go to the quarantine table. The order of merging does not matter, nor
    does merging a delivery again.
    """
    people = clean_people(people)
    tagged = bad_columns(lines.select(*ORDER_COLUMNS, "source_file", "file_time"))
    good = " AND ".join(["bad_columns = ''", *(f"{c} IS NOT NULL" for c in LINE_KEY)])
    warehouse.add(tagged.where(f"NOT ({good})"), QUARANTINE_TABLE, name)

    lines = tagged.where(good).select("file_time", *ORDER_COLUMNS)
    if warehouse.exists(LATEST_DELIVERIES):
        lines = lines.unionByName(warehouse.read(LATEST_DELIVERIES).select("line.*"))
    flagged = flag_matches(latest_deliveries(lines), clean_returns(returns), on="order_id", flag="is_returned")
    warehouse.overwrite(flagged.select("line", "is_returned"), LATEST_DELIVERIES)

    latest = with_stamp(warehouse.read(LATEST_DELIVERIES).select("line.*", "is_returned"), FIXED_LOAD_STAMP)
    silver = lookup_join(clean_orders(latest, LENIENT, keep=["is_returned"]), people, on="region").select(*SILVER_COLUMNS)
    return write_silver(VersionedTable(warehouse.spark, warehouse.path(SILVER_TABLE)), silver)


def gated_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The checks of the re-export against silver from the export."""
    warehouse = Warehouse(spark, new_work_dir(spark, "gate"))
    table = VersionedTable(spark, warehouse.path(SILVER_TABLE))
    write_silver(table, silver_from_feeds(spark, raw_dir, FIXED_LOAD_STAMP))
    write_marts(table.read(), warehouse)
    return load_if_good(warehouse, silver_from_feeds(spark, raw_dir, FIXED_LOAD_STAMP, orders_feed=ORDER_LINES_RELOAD))


def silver_merge_deliveries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver after the export and the re-export were merged by order line."""
    warehouse = Warehouse(spark, new_work_dir(spark, "merge"))
    lookups = [read_feed(spark, raw_dir, name) for name in (RETURN_MARKS, REGION_MANAGERS)]
    for feed in (ORDER_LINES, ORDER_LINES_RELOAD):
        merge_deliveries(warehouse, feed, read_feed(spark, raw_dir, feed), *lookups)
    return VersionedTable(spark, warehouse.path(SILVER_TABLE)).read()

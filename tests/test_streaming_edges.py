"""Stream jobs on made-up landed exports: watermark boundary and exactly-once ingest."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from tierline.operators.multiset import multiset_equal
from tierline.plans.bronze import BRONZE_ORDERS, ingest
from tierline.plans.gold import REGIONAL_PERFORMANCE, extend_marts, read_category_mart, regional_performance, sales_by_category, update_marts
from tierline.plans import silver as silver_plans
from tierline.plans.silver import SILVER_TABLE, silver_from_feeds
from tierline.schemas import ORDER_COLUMNS, RAW_ORDER_SCHEMA
from tierline.sources import tables
from tierline.sources.snapshots import VersionedTable
from tierline.sources.tables import SchemaConflict, Warehouse, read_folder, replace_parts
from tierline.streaming.orders import (
    monthly_sales_result,
    order_line_stream,
    start_bronze_stream,
    start_monthly_sales_stream,
    start_silver_stream,
)


def land(spark, landing, seq, file_time, lines):
    """Write one made-up export (order_date, sales) as its own file, arriving after the last."""
    rows = []
    for i, (order_date, sales) in enumerate(lines):
        values = {c: "x" for c in ORDER_COLUMNS}
        values.update(row_id=str(seq * 100 + i), order_date=order_date, sales=sales)
        rows.append(tuple(values[c] for c in ORDER_COLUMNS) + (f"export_{seq}.csv", file_time))
    folder = os.path.join(landing, f"{seq:03d}")
    spark.createDataFrame(rows, RAW_ORDER_SCHEMA).coalesce(1).write.parquet(folder)
    stamp = time.time() + seq
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        os.utime(path, (stamp, stamp))


def monthly_sales(spark, landing, scratch, files_per_batch):
    warehouse = Warehouse(spark, os.path.join(scratch, "wh"))
    stream = order_line_stream(spark, landing, files_per_batch)
    start_monthly_sales_stream(stream, warehouse, os.path.join(scratch, "ckpt")).awaitTermination()
    return {(r.order_year, r.order_month): tuple(r)[2:] for r in monthly_sales_result(warehouse, 30).collect()}


@pytest.mark.parametrize("files_per_batch", [1, 10])
def test_watermark_keeps_the_boundary_day_and_counts_drops(spark, scratch, files_per_batch):
    landing = os.path.join(scratch, "landing")
    t = dt.datetime(2021, 4, 1, 3, 0, tzinfo=dt.timezone.utc)
    land(spark, landing, 1, t, [("3/31/2021", "10.00"), ("2/15/2021", "1.00")])
    land(spark, landing, 2, t + dt.timedelta(days=30), [("3/1/2021", "5.00"), ("2/28/2021", "7.00"), ("bad", "1")])
    got = monthly_sales(spark, landing, scratch, files_per_batch)
    assert got == {(2021, 3): (15.0, 2, 0), (2021, 2): (1.0, 1, 1)}


@pytest.mark.parametrize("files_per_batch", [1, 10])
def test_files_of_one_export_do_not_make_each_other_late(spark, scratch, files_per_batch):
    landing = os.path.join(scratch, "landing")
    t = dt.datetime(2021, 4, 1, 3, 0, tzinfo=dt.timezone.utc)
    land(spark, landing, 1, t, [("3/31/2021", "10.00")])
    land(spark, landing, 2, t, [("2/15/2021", "1.00")])
    got = monthly_sales(spark, landing, scratch, files_per_batch)
    assert got == {(2021, 3): (10.0, 1, 0), (2021, 2): (1.0, 1, 0)}


def test_streamed_lines_join_the_batch_rows_once(spark, scratch):
    landing, checkpoint = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    warehouse = Warehouse(spark, os.path.join(scratch, "wh"))
    t = dt.datetime(2021, 4, 1, tzinfo=dt.timezone.utc)
    land(spark, os.path.join(scratch, "history"), 0, t, [("1/1/2020", "1")] * 4)
    history = spark.read.schema(RAW_ORDER_SCHEMA).parquet(os.path.join(scratch, "history", "000"))
    ingest(history, warehouse, BRONZE_ORDERS)
    land(spark, landing, 1, t, [("1/1/2021", "1"), ("1/1/2021", "1")])
    start_bronze_stream(order_line_stream(spark, landing), warehouse, checkpoint).awaitTermination()
    land(spark, landing, 2, t, [("1/2/2021", "2")])
    for _ in range(2):
        start_bronze_stream(order_line_stream(spark, landing), warehouse, checkpoint).awaitTermination()
    files = {r["source_file"]: r["n"] for r in warehouse.read(BRONZE_ORDERS).groupBy("source_file").agg(F.count("*").alias("n")).collect()}
    assert files == {"export_0.csv": 4, "export_1.csv": 2, "export_2.csv": 1}


def test_a_repeated_batch_replaces_its_first_try(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    warehouse.overwrite(spark.range(3), "t")
    warehouse.add(spark.range(10, 14), "t", "a-1")
    warehouse.add(spark.range(20, 22), "t", "a-1")
    assert sorted(r.id for r in warehouse.read("t").collect()) == [0, 1, 2, 20, 21]
    with pytest.raises(SchemaConflict):
        warehouse.add(spark.range(2).withColumn("more", F.lit(1)), "t", "a-2")


def test_only_months_with_new_lines_are_computed_again(spark, sf0001, scratch):
    silver, warehouse = silver_from_feeds(spark, sf0001), Warehouse(spark, scratch)
    part = "order_date >= '2023-03-01' AND order_date < '2023-04-01'"
    update_marts(silver.where(f"order_date IS NOT NULL AND NOT ({part})"), warehouse)
    # A wrong figure planted in a month without new lines must stay as it is.
    folder = warehouse.data_path(REGIONAL_PERFORMANCE)
    other = warehouse.read(REGIONAL_PERFORMANCE).where("order_year = 2022 AND order_month = 5").withColumn("total_orders", F.lit(-1).cast("long"))
    other.write.parquet(f"{scratch}/planted")
    replace_parts(spark.read.parquet(f"{scratch}/planted"), folder, F.lit("month-2022-5"))
    update_marts(silver, warehouse, [dt.date(2023, 3, 1), None])
    got, whole = warehouse.read(REGIONAL_PERFORMANCE), regional_performance(silver)
    planted = "order_year = 2022 AND order_month = 5"
    assert {r.total_orders for r in got.where(planted).collect()} == {-1}
    rest = f"NOT coalesce({planted}, false)"
    assert multiset_equal(got.where(rest), whole.where(rest), whole.columns)
    assert multiset_equal(read_category_mart(warehouse), sales_by_category(silver), read_category_mart(warehouse).columns)


def test_rows_of_one_key_are_added_once_and_replaced_by_the_next_load(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    for key in ("a-1", "a-1", "a-2"):
        warehouse.add(spark.range(2), "t", key)
    assert warehouse.read("t").count() == 4
    warehouse.overwrite(spark.range(3), "t")
    warehouse.add(spark.range(2), "t", "a-2")
    assert warehouse.read("t").count() == 3
    warehouse.add(spark.range(2), "t", "a-3")
    assert warehouse.read("t").count() == 5


def test_a_micro_batch_is_joined_with_its_own_returned_orders_only(spark, scratch, monkeypatch):
    landing = os.path.join(scratch, "landing")
    t = dt.datetime(2021, 4, 1, 3, 0, tzinfo=dt.timezone.utc)
    land(spark, landing, 1, t, [("3/31/2021", "10.00"), ("3/30/2021", "1.00")])
    # Made-up marks: the lines of the export all belong to order "x".
    marks = spark.createDataFrame([("Yes", "x"), *(("Yes", f"other-{i}") for i in range(100))], "returned string, order_id string")
    people = spark.createDataFrame([("Ann", "x")], "person string, region string")
    joined, flag_matches = [], silver_plans.flag_matches

    def counted(df, keys, on, flag):
        joined.append(keys.count())
        return flag_matches(df, keys, on=on, flag=flag)

    monkeypatch.setattr(silver_plans, "flag_matches", counted)
    warehouse = Warehouse(spark, os.path.join(scratch, "wh"))
    start_silver_stream(
        spark, order_line_stream(spark, landing), marks, people, warehouse, os.path.join(scratch, "ckpt"), os.path.join(scratch, "lookups")
    ).awaitTermination()
    rows = VersionedTable(spark, warehouse.path(SILVER_TABLE)).read().collect()
    assert joined == [1] and [(r.is_returned, r.regional_manager) for r in rows] == [(True, "Ann")] * 2


def test_adding_a_batch_lists_no_earlier_batches(spark, scratch, monkeypatch):
    warehouse = Warehouse(spark, scratch)
    for key in ("a-1", "a-2"):
        warehouse.add(spark.range(2), "t", key)
    whole_reads = []
    monkeypatch.setattr(tables, "read_folder", lambda spark, folder: whole_reads.append(folder) or read_folder(spark, folder))
    warehouse.add(spark.range(2), "t", "a-3")
    assert whole_reads == [] and warehouse.read("t").count() == 6


def test_marts_grow_by_the_new_lines_alone(spark, sf0001, scratch):
    silver, warehouse = silver_from_feeds(spark, sf0001).drop("_ingestion_timestamp"), Warehouse(spark, scratch)
    silver.write.parquet(f"{scratch}/silver")
    silver = spark.read.parquet(f"{scratch}/silver")
    # Dealt by line, so that most orders have lines in several parts.
    parts = [silver.where(F.pmod(F.xxhash64("row_id", "sales"), F.lit(3)).eqNullSafe(i)) for i in range(3)]
    extend_marts(warehouse, parts[0])
    extend_marts(warehouse, parts[1], parts[0])
    extend_marts(warehouse, parts[2], parts[0].unionByName(parts[1]))
    for got, whole in ((read_category_mart(warehouse), sales_by_category(silver)), (warehouse.read(REGIONAL_PERFORMANCE), regional_performance(silver))):
        assert got.columns == whole.columns and multiset_equal(got, whole, whole.columns)
    # Without new lines, earlier ones are not summed again: a made-up history changes nothing.
    before = warehouse.read(REGIONAL_PERFORMANCE)
    extend_marts(warehouse, silver.limit(0), silver.withColumn("sales", F.lit(1.0)))
    assert multiset_equal(warehouse.read(REGIONAL_PERFORMANCE), before, before.columns)

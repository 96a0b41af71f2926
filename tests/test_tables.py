"""Sinks, CSV round trips, snapshot versions, rollback and the full refresh."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql, duck
from tierline.operators.multiset import multiset_equal
from tierline.plans import gold, refresh, rollback, silver, storage
from tierline.plans.bronze import FIXED_LOAD_STAMP
from tierline.schemas import ORDER_COLUMNS, SILVER_COLUMNS
from tierline.sources.csv import read_csv, write_csv
from tierline.sources.feeds import read_feed
from tierline.sources.snapshots import UnknownVersion, VersionedTable
from tierline.sources.tables import SchemaConflict, Warehouse


def test_csv_roundtrip_keeps_every_field(spark, sf001):
    got = storage.csv_roundtrip(spark, sf001)
    assert_matches_sql(got, storage.CSV_ROUNDTRIP_SQL, sf001)


def test_csv_roundtrip_keeps_line_breaks_in_any_column(spark, sf0001, scratch):
    # Corrupted on purpose: every fifth line has a break in each text column.
    lines = read_feed(spark, sf0001, "order_lines_raw")
    broken = [F.when(F.col("row_id").cast("long") % 5 == 0, F.concat(F.lit('a "b",\n'), c, F.lit("\n"))).otherwise(F.col(c)).alias(c) for c in ORDER_COLUMNS if c != "row_id"]
    lines.select("row_id", *broken, "source_file", "file_time").write.parquet(f"{scratch}/order_lines_raw.parquet")
    assert_matches_sql(storage.csv_roundtrip(spark, scratch), f"SELECT {', '.join(ORDER_COLUMNS)} FROM read_parquet('{scratch}/order_lines_raw.parquet/*.parquet')", scratch + "/none")


def test_csv_edge_values(spark, scratch):
    # Made-up rows with quotes, commas, a line break, spaces and leading zeros.
    rows = [
        ('Box 5" x 8", red', "05408", "West ", " Home"),
        ("plain", "01234-5678", "east", "Café Ñandú"),
        ('say "hi"\nthen go', None, "", "x"),
    ]
    df = spark.createDataFrame(rows, "name string, postal string, region string, cat string")
    path = os.path.join(scratch, "csv")
    write_csv(df, path)
    back = read_csv(spark, path)
    assert back.schema == df.schema
    got = sorted((tuple(r) for r in back.collect()), key=str)
    want = sorted(rows, key=str)
    # An empty text may come back as NULL; nothing else may change.
    got = [tuple("" if v is None and w == "" else v for v, w in zip(g, e)) for g, e in zip(got, want)]
    assert got == want


def test_csv_inference_drops_leading_zeros(spark, scratch):
    df = spark.createDataFrame([("05408", "1.5")], "postal string, amount string")
    path = os.path.join(scratch, "csv")
    write_csv(df, path)
    inferred = read_csv(spark, path, infer_types=True)
    assert dict(inferred.dtypes)["amount"] == "double"
    assert inferred.collect()[0].postal == 5408


def test_sink_overwrite_never_accumulates(spark, sf001):
    assert_matches_sql(storage.sink_overwrite(spark, sf001), storage.SINK_OVERWRITE_SQL, sf001)


def test_sink_merge_schema(spark, sf001):
    got = storage.sink_merge_schema(spark, sf001)
    raw_cols = read_feed(spark, sf001, "order_lines_raw").columns
    assert got.columns == raw_cols + ["channel"]
    assert_matches_sql(got.select(*ORDER_COLUMNS, "source_file", "file_time", "channel"),
                       storage.SINK_MERGE_SCHEMA_SQL, sf001)


def test_merge_schema_rejects_type_change(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.overwrite(spark.createDataFrame([(1, "x")], "a int, b string"), "t")
    wh.overwrite_merging_schema(spark.createDataFrame([(2, "y")], "a int, c string"), "t")
    got = wh.read("t")
    assert got.columns == ["a", "b", "c"] and [tuple(r) for r in got.collect()] == [(2, None, "y")]
    with pytest.raises(SchemaConflict):
        wh.overwrite_merging_schema(spark.createDataFrame([("z",)], "a string"), "t")


def test_preview_and_count(spark, sf001):
    prev = storage.table_preview(spark, sf001)
    marks = read_feed(spark, sf001, "return_marks_raw")
    assert prev.count() == 10 and prev.columns == ["returned", "order_id"]
    assert prev.exceptAll(marks).count() == 0
    assert_matches_sql(storage.table_row_count(spark, sf001), storage.TABLE_ROW_COUNT_SQL, sf001)
    inspect = storage.silver_inspect_columns(spark, sf001)
    assert inspect.columns == storage.INSPECT_COLUMNS and inspect.count() == 20


def test_versions_write_read_restore(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "t"))
    v0 = table.write(spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string"))
    v1 = table.write(spark.createDataFrame([(2, "b", 3.0)], "k int, v string, w double"))
    assert (v0, v1) == (0, 1)
    assert table.read_version(1).columns == ["k", "v", "w"]
    v2 = table.restore(0)
    assert v2 == 2
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (1, "a")]
    assert table.read_version(1).count() == 1
    hist = [tuple(r)[:4] for r in table.history().collect()]
    assert hist == [(2, "RESTORE", 0, 2), (1, "WRITE", None, 1), (0, "WRITE", None, 2)]
    with pytest.raises(UnknownVersion):
        table.read_version(7)
    with pytest.raises(UnknownVersion):
        table.restore(7)
    assert table.current_version() == 2
    with pytest.raises(UnknownVersion):
        table.read_as_of(dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))
    empty = table.write(spark.createDataFrame([], "k int, v string"))
    assert table.read_version(empty).count() == 0


def test_failed_write_leaves_no_version(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "t"))
    table.write(spark.createDataFrame([(1,)], "k int"))
    bad = spark.range(3).select(F.raise_error(F.lit("boom")).cast("int").alias("k"))
    with pytest.raises(Exception):
        table.write(bad)
    assert table.current_version() == 0
    assert table.write(spark.createDataFrame([(5,)], "k int")) == 1


def test_snapshot_scenarios(spark, sf001):
    raw_rows = read_feed(spark, sf001, "order_lines_raw").count()
    reload_rows = read_feed(spark, sf001, "order_lines_reload").count()
    log = [tuple(r) for r in rollback.snapshot_write(spark, sf001).orderBy("version").collect()]
    assert log == [(0, "WRITE", None, raw_rows), (1, "WRITE", None, reload_rows)]

    hist = rollback.snapshot_history(spark, sf001).collect()
    assert [r.version for r in hist] == [2, 1, 0] and hist[0].restored_from == 0
    assert hist[0].written_at >= hist[1].written_at >= hist[2].written_at

    reload_silver = silver.silver_from_feeds(spark, sf001, FIXED_LOAD_STAMP, orders_feed="order_lines_reload")
    v1 = rollback.snapshot_as_of_version(spark, sf001)
    assert v1.columns == SILVER_COLUMNS
    assert multiset_equal(v1, reload_silver, SILVER_COLUMNS)

    export_silver = silver.silver_from_feeds(spark, sf001, FIXED_LOAD_STAMP)
    assert multiset_equal(rollback.snapshot_as_of_timestamp(spark, sf001), export_silver, SILVER_COLUMNS)
    assert multiset_equal(rollback.snapshot_restore(spark, sf001), export_silver, SILVER_COLUMNS)

    result = rollback.silver_rollback(spark, sf001).collect()[0]
    assert tuple(result) == (2, 0, raw_rows, True)

    rebuilt = rollback.gold_rebuild_after_restore(spark, sf001)
    assert_matches_sql(rebuilt, gold.SALES_BY_CATEGORY_SQL, sf001, ordered=True)


def test_snapshot_diff_matches_oracle(spark, sf001):
    assert_matches_sql(rollback.snapshot_diff(spark, sf001), rollback.SNAPSHOT_DIFF_SQL, sf001)


def test_full_refresh_and_reconciliation(spark, sf001):
    got = {r.table_name: r.row_count for r in refresh.full_refresh(spark, sf001).collect()}
    con = duck(sf001)
    count = lambda sql: con.sql(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]
    assert got == {
        "bronze_orders": count("SELECT * FROM order_lines_raw"),
        "bronze_returns": count("SELECT * FROM return_marks_raw"),
        "bronze_people": count("SELECT * FROM region_managers_raw"),
        "silver_orders_enriched": count(silver.SILVER_SQL),
        "gold_sales_by_category": count(gold.SALES_BY_CATEGORY_SQL),
        "gold_regional_performance": count(gold.REGIONAL_PERFORMANCE_SQL),
    }
    checks = {r.check_name: r.passed for r in refresh.refresh_reconciliation(spark, sf001).collect()}
    assert checks == {
        "silver_rows_match": True,
        "sales_totals_match": True,
        "returned_within_orders": True,
        "managers_unique": True,
    }


def test_refresh_stops_at_failing_layer(spark, odd, scratch):
    policy = refresh.RetryPolicy(retries=1, interval=0.0)
    with pytest.raises(refresh.LayerFailed) as failure:
        refresh.refresh(spark, odd, scratch, policy=policy)
    assert failure.value.layer == "silver"
    wh = Warehouse(spark, scratch)
    assert wh.exists("bronze_orders") and not wh.exists("gold_sales_by_category")


def test_refresh_retries_a_transient_failure(spark, sf0001, scratch):
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise OSError("storage hiccup")

    refresh.run_layer(spark, "bronze", flaky, refresh.RetryPolicy(retries=3, interval=0.0))
    assert len(calls) == 3
    with pytest.raises(refresh.LayerFailed):
        refresh.run_layer(spark, "bronze", lambda: 1 / 0, refresh.RetryPolicy(retries=1, interval=0.0))


def test_refresh_from_csv_exports_matches_parquet_refresh(spark, sf0001, scratch):
    feeds = os.path.join(scratch, "csv-feeds")
    for feed in ("order_lines_raw", "return_marks_raw", "region_managers_raw"):
        write_csv(read_feed(spark, sf0001, feed), os.path.join(feeds, f"{feed}.csv"))
    stamp = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    from_csv = refresh.refresh(spark, feeds, os.path.join(scratch, "a"), stamp, source_format="csv")
    from_parquet = refresh.refresh(spark, sf0001, os.path.join(scratch, "b"), stamp)
    assert sorted(from_csv.collect()) == sorted(from_parquet.collect())
    a = Warehouse(spark, os.path.join(scratch, "a")).read("gold_regional_performance")
    b = Warehouse(spark, os.path.join(scratch, "b")).read("gold_regional_performance")
    assert multiset_equal(a, b, b.columns)


def test_quarantine_load_sends_only_good_lines_to_silver(spark, sf001, scratch):
    from tierline.plans import quality

    wh = Warehouse(spark, scratch)
    bad = quality.quarantine_load(spark, sf001, wh)
    table = VersionedTable(spark, wh.path("silver_orders_enriched"))
    raw = read_feed(spark, sf001, "order_lines_raw").count()
    assert table.read().count() + bad.count() == raw
    assert bad.where("bad_columns = ''").count() == 0


def test_strict_silver_write_fails_without_a_version(spark, sf001, scratch):
    from tierline.plans.bronze import with_stamp

    table = VersionedTable(spark, os.path.join(scratch, "silver"))
    orders = with_stamp(read_feed(spark, sf001, "order_lines_raw"), FIXED_LOAD_STAMP)
    strict = silver.build_silver(
        orders, read_feed(spark, sf001, "return_marks_raw"), read_feed(spark, sf001, "region_managers_raw"),
        on_error="fail",
    )
    with pytest.raises(Exception, match="does not convert"):
        silver.write_silver(table, strict)
    assert table.current_version() is None


@pytest.mark.parametrize("jobs", [1, 1000])
def test_layer_is_stopped_at_its_time_limit_and_not_retried(spark, jobs):
    """One long job, and many short ones: neither can fail by itself."""
    import time

    attempts = []

    def endless():
        attempts.append(1)
        for _ in range(jobs):
            spark.range(0, 10**12 // jobs**2, numPartitions=64).where("hash(id) = id").count()
            time.sleep(0.2)

    start = time.perf_counter()
    with pytest.raises(refresh.LayerFailed) as failure:
        refresh.run_layer(spark, "gold", endless, refresh.RetryPolicy(retries=3, interval=0.0, timeout=3.0))
    assert failure.value.layer == "gold" and isinstance(failure.value.cause, TimeoutError)
    assert time.perf_counter() - start < 30 and len(attempts) == 1


def test_failed_overwrite_keeps_the_table(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    warehouse.overwrite(spark.range(5), "t")
    with pytest.raises(Exception, match="made up"):
        warehouse.overwrite(spark.range(9).selectExpr("if(id = 8, raise_error('made up'), id) AS id"), "t")
    assert warehouse.read("t").count() == 5
    warehouse.overwrite(spark.range(7), "t")
    assert warehouse.read("t").count() == 7


def test_large_csv_file_is_read_by_several_tasks(spark, scratch):
    path = os.path.join(scratch, "csv")
    write_csv(spark.range(200_000).coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        back = read_csv(spark, path, multi_line=False)
        assert back.rdd.getNumPartitions() > 3 and back.count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_refresh_with_current_time_keeps_one_stamp_per_load(spark, sf0001, scratch):
    refresh.refresh(spark, sf0001, scratch, policy=refresh.RetryPolicy(retries=0, interval=0.0))
    wh = Warehouse(spark, scratch)
    bronze_stamps = wh.read("bronze_orders").select("_ingestion_timestamp").distinct().collect()
    silver_rows = VersionedTable(spark, wh.path("silver_orders_enriched")).read()
    silver_stamps = silver_rows.select("_ingestion_timestamp").distinct().collect()
    assert len(bronze_stamps) == 1 and silver_stamps == bronze_stamps

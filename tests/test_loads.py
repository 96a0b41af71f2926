"""Gated loads and merged deliveries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from tierline.operators.joins import flag_matches
from tierline.operators.multiset import multiset_equal
from tierline.plans import loads, silver
from tierline.plans.quality import QUARANTINE_TABLE, _bad_sql
from tierline.schemas import CONVERTED_COLUMNS, ORDER_COLUMNS, SILVER_COLUMNS
from tierline.sources.feeds import ORDER_LINES, ORDER_LINES_RELOAD, read_feed
from tierline.sources.snapshots import VersionedTable
from tierline.sources.tables import Warehouse

COLUMNS = ", ".join(ORDER_COLUMNS)
BAD = " OR ".join(["row_id IS NULL", "order_id IS NULL", *map(_bad_sql, CONVERTED_COLUMNS)])
DELIVERIES = f"""
SELECT {COLUMNS}, file_time, {BAD} AS bad FROM order_lines_raw
UNION ALL SELECT {COLUMNS}, file_time, {BAD} FROM order_lines_reload
"""
LATEST = f"""
SELECT CAST(trim(row_id) AS INTEGER) AS row_id, order_id, customer_name, CAST(sales AS DOUBLE) AS sales
FROM ({DELIVERIES}) WHERE NOT bad
QUALIFY row_number() OVER (PARTITION BY CAST(trim(row_id) AS INTEGER), order_id
    ORDER BY file_time DESC, {", ".join(f"{c} DESC NULLS LAST" for c in ORDER_COLUMNS)}) = 1
"""


def test_a_faulty_load_is_refused_and_a_good_one_published(spark, sf0001, scratch):
    good = silver.silver_from_feeds(spark, sf0001)
    warehouse = Warehouse(spark, scratch)
    table = VersionedTable(spark, warehouse.path(silver.SILVER_TABLE))
    table.write(good)
    faulty = silver.silver_from_feeds(spark, sf0001, orders_feed=ORDER_LINES_RELOAD)
    checks = {r.check_name: r for r in loads.load_if_good(warehouse, faulty).collect()}
    assert len(checks) == 22 and not checks["rows"].passed and not checks["profit"].passed and checks["city"].passed
    assert table.current_version() == 0 and not warehouse.exists("gold_sales_by_category")
    assert loads.load_if_good(warehouse, good).where("NOT passed").count() == 0
    assert table.current_version() == 1 and warehouse.exists("gold_sales_by_category")


@pytest.mark.parametrize("order", [[ORDER_LINES, ORDER_LINES_RELOAD], [ORDER_LINES_RELOAD, ORDER_LINES, ORDER_LINES_RELOAD]])
def test_merged_silver_has_the_latest_good_delivery_of_each_line(spark, sf0001, scratch, order):
    warehouse = Warehouse(spark, scratch)
    lookups = [read_feed(spark, sf0001, name) for name in ("return_marks_raw", "region_managers_raw")]
    for feed in order:
        loads.merge_deliveries(warehouse, feed, read_feed(spark, sf0001, feed), *lookups)
    merged = VersionedTable(spark, warehouse.path(silver.SILVER_TABLE)).read()
    con = duck(sf0001)
    expected = spark.createDataFrame(con.sql(LATEST).fetchall(), "row_id int, order_id string, customer_name string, sales double")
    assert merged.columns == SILVER_COLUMNS
    assert multiset_equal(merged.select(*expected.columns), expected, expected.columns)
    assert warehouse.read(QUARANTINE_TABLE).count() == con.sql(f"SELECT count(*) FROM ({DELIVERIES}) WHERE bad").fetchall()[0][0]


def test_a_merge_shuffles_full_lines_once(spark, sf0001):
    """Also if too many orders were returned to send them to all tasks."""
    lines, returns = (read_feed(spark, sf0001, name) for name in (ORDER_LINES, "return_marks_raw"))
    returned = silver.clean_returns(returns).hint("merge")
    plan = flag_matches(loads.latest_deliveries(lines), returned, on="order_id", flag="is_returned")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    shuffles = [line for line in plan.splitlines() if "Exchange " in line]
    assert len([line for line in shuffles if "REPARTITION_BY_COL" in line]) == 1
    # The only other one brings the return marks together by order.
    assert len(shuffles) == 2


def test_merged_lines_keep_odd_texts(spark, scratch):
    """Made-up lines with quotes, control characters, empty texts and NULLs; the second delivery has greater texts."""
    odd = {"row_id": " 7", "order_id": 'a"\\,', "customer_name": '\t"[\x00\x01\n\u2028\U0001f600', "city": "", "quantity": "2"}
    schema = ", ".join(f"{c} string" for c in [*ORDER_COLUMNS, "source_file", "file_time"])
    rows = [[(odd | more | {"source_file": "f"}).get(c) for c in [*ORDER_COLUMNS, "source_file"]] + ["2024-01-01 00:00:00"] for more in ({"city": None}, {})]
    lines = spark.createDataFrame(rows, schema).withColumn("file_time", F.to_timestamp("file_time"))
    lookups = spark.createDataFrame([(odd["order_id"], "Yes")], "order_id string, returned string"), spark.createDataFrame([], "person string, region string")
    warehouse = Warehouse(spark, scratch)
    for i in (1, 0):
        loads.merge_deliveries(warehouse, f"part {i}", lines.where(F.col("city").isNull() if i else F.col("city").isNotNull()), *lookups)
    [row] = VersionedTable(spark, warehouse.path(silver.SILVER_TABLE)).read().collect()
    assert (row.row_id, row.order_id, row.customer_name, row.city, row.state, row.quantity) == (7, odd["order_id"], odd["customer_name"], "", None, 2)
    assert row.is_returned and row.regional_manager is None

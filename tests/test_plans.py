"""Physical plans: pruned scans, broadcast lookups, no row-doubling expand, no
Python evaluation, and the same results whatever the session's ANSI setting."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches_sql
from tierline.plans import gold, reports, silver


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and table in line]


def test_regional_mart_plan(spark, sf001):
    plan = executed_plan(gold.regional_performance(silver.silver_from_feeds(spark, sf001)))
    assert "Expand" not in plan
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan and "NestedLoopJoin" not in plan and "Cartesian" not in plan
    # The adaptive plan prints its final and its initial form; every scan must prune.
    found = scans(plan, "order_lines_raw")
    assert found
    for scan in found:
        read = scan.split("FileScan parquet [")[1].split("]")[0]
        assert sorted(c.split("#")[0] for c in read.split(",")) == sorted(
            ["order_id", "order_date", "region", "sales", "profit"]
        )


def test_category_mart_skips_unused_return_join(spark, sf001):
    plan = executed_plan(gold.sales_by_category(silver.silver_from_feeds(spark, sf001)))
    assert not scans(plan, "return_marks_raw")


def test_category_mart_groups_only_ids_by_order(spark, sf001):
    plan = executed_plan(gold.sales_by_category(silver.silver_from_feeds(spark, sf001)))
    by_order = [line for line in plan.splitlines() if "Aggregate(keys=[" in line and "order_id" in line.split("]")[0]]
    assert by_order and all("functions=[]" in line for line in by_order)


def test_return_filter_reaches_scan(spark, sf001):
    plan = executed_plan(silver.silver_clean_returns(spark, sf001))
    found = scans(plan, "return_marks_raw")
    assert found and all("IsNotNull(returned)" in scan for scan in found)


def test_top_k_does_not_sort_globally(spark, sf001):
    plan = executed_plan(reports.top_customers_by_sales_query(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_customer_totals_two_stage(spark, sf001):
    plan = executed_plan(reports.customer_sales_totals_query(spark, sf001))
    assert "Expand" not in plan
    assert "hashpartitioning(customer_id" in plan


@pytest.mark.parametrize("ansi", ["false", "true"])
def test_results_do_not_depend_on_ansi_mode(spark, sf001, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert_matches_sql(silver.silver_clean_orders(spark, sf001), silver.CLEAN_ORDERS_SQL, sf001)
        assert_matches_sql(
            gold.gold_regional_performance(spark, sf001), gold.REGIONAL_PERFORMANCE_SQL, sf001, ordered=True
        )
        assert_matches_sql(
            reports.manager_scorecard_query(spark, sf001), reports.MANAGER_SCORECARD_SQL, sf001
        )
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)

"""Reports and load-quality checks against DuckDB statements over the same feeds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql, duck
from tierline.plans import gold, growth, quality, reports, silver

CASES = [
    (reports.yearly_sales_by_category_query, reports.YEARLY_SALES_BY_CATEGORY_SQL, False),
    (reports.monthly_sales_totals_query, reports.MONTHLY_SALES_TOTALS_SQL, False),
    (reports.top_subcategories_by_profit_query, reports.TOP_SUBCATEGORIES_BY_PROFIT_SQL, True),
    (reports.loss_making_products_query, reports.LOSS_MAKING_PRODUCTS_SQL, False),
    (reports.discount_band_summary_query, reports.DISCOUNT_BAND_SUMMARY_SQL, False),
    (reports.ship_delay_by_mode_query, reports.SHIP_DELAY_BY_MODE_SQL, False),
    (
        reports.discount_profitability_by_category_query,
        reports.DISCOUNT_PROFITABILITY_BY_CATEGORY_SQL,
        False,
    ),
    (reports.sales_by_segment_region_query, reports.SALES_BY_SEGMENT_REGION_SQL, False),
    (reports.customer_sales_totals_query, reports.CUSTOMER_SALES_TOTALS_SQL, False),
    (reports.top_customers_by_sales_query, reports.TOP_CUSTOMERS_BY_SALES_SQL, True),
    (reports.product_sales_totals_query, reports.PRODUCT_SALES_TOTALS_SQL, False),
    (reports.order_totals_query, reports.ORDER_TOTALS_SQL, False),
    (reports.manager_scorecard_query, reports.MANAGER_SCORECARD_SQL, False),
    (reports.orders_spanning_categories_query, reports.ORDERS_SPANNING_CATEGORIES_SQL, False),
    (reports.return_rate_by_category_query, reports.RETURN_RATE_BY_CATEGORY_SQL, False),
    (reports.customer_first_last_order_query, reports.CUSTOMER_FIRST_LAST_ORDER_SQL, False),
    (growth.customer_cohort_retention, growth.CUSTOMER_COHORT_RETENTION_SQL, False),
    (growth.customer_rfm_scores, growth.CUSTOMER_RFM_SCORES_SQL, False),
    (growth.year_over_year, growth.SALES_YEAR_OVER_YEAR_SQL, False),
    (growth.product_pairs, growth.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    (quality.orders_bad_values, quality.ORDERS_BAD_VALUES_SQL, False),
    (quality.orders_quarantine, quality.ORDERS_QUARANTINE_SQL, False),
    (quality.column_null_profile_query, quality.COLUMN_NULL_PROFILE_SQL, False),
    (quality.duplicate_order_lines_query, quality.DUPLICATE_ORDER_LINES_SQL, False),
    (quality.late_arrivals_query, quality.LATE_ARRIVALS_SQL, False),
    (quality.export_file_summary_query, quality.EXPORT_FILE_SUMMARY_SQL, False),
    (quality.region_name_variants_query, quality.REGION_NAME_VARIANTS_SQL, False),
    (quality.manager_conflicts_query, quality.MANAGER_CONFLICTS_SQL, False),
    (quality.returns_without_orders_query, quality.RETURNS_WITHOUT_ORDERS_SQL, False),
    (quality.lines_without_manager_query, quality.LINES_WITHOUT_MANAGER_SQL, False),
    (quality.normalize_columns_query, quality.NORMALIZE_COLUMNS_SQL, False),
    (quality.reload_quality_comparison_query, quality.RELOAD_QUALITY_COMPARISON_SQL, False),
    (quality.restated_lines_query, quality.RESTATED_LINES_SQL, False),
]


@pytest.mark.parametrize("query, sql, ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_oracle(spark, sf001, query, sql, ordered):
    assert_matches_sql(query(spark, sf001), sql, sf001, ordered=ordered)


ODD_CASES = [
    (growth.customer_cohort_retention, growth.CUSTOMER_COHORT_RETENTION_SQL),
    (growth.customer_rfm_scores, growth.CUSTOMER_RFM_SCORES_SQL),
    (growth.year_over_year, growth.SALES_YEAR_OVER_YEAR_SQL),
    (growth.product_pairs, growth.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (silver.silver_orders_enriched_as_written, silver.SILVER_AS_WRITTEN_SQL),
    (gold.gold_sales_by_category_as_written, gold.SALES_BY_CATEGORY_AS_WRITTEN_SQL),
    (gold.gold_regional_performance_as_written, gold.REGIONAL_PERFORMANCE_AS_WRITTEN_SQL),
    (quality.restated_lines_query, quality.RESTATED_LINES_SQL),
    (quality.late_arrivals_query, quality.LATE_ARRIVALS_SQL),
    (quality.export_file_summary_query, quality.EXPORT_FILE_SUMMARY_SQL),
    (quality.normalize_columns_query, quality.NORMALIZE_COLUMNS_SQL),
    (quality.reload_quality_comparison_query, quality.RELOAD_QUALITY_COMPARISON_SQL),
    (quality.orders_bad_values, quality.ORDERS_BAD_VALUES_SQL),
    (quality.column_null_profile_query, quality.COLUMN_NULL_PROFILE_SQL),
    (quality.duplicate_order_lines_query, quality.DUPLICATE_ORDER_LINES_SQL),
    (quality.manager_conflicts_query, quality.MANAGER_CONFLICTS_SQL),
    (quality.region_name_variants_query, quality.REGION_NAME_VARIANTS_SQL),
    (quality.returns_without_orders_query, quality.RETURNS_WITHOUT_ORDERS_SQL),
]


@pytest.mark.parametrize("query, sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_quality_reports_on_odd_rows(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), sql, odd)


@pytest.mark.parametrize(
    "query, sql, key",
    [
        (reports.approx_distinct_orders_by_category_query, reports.EXACT_ORDERS_BY_CATEGORY_SQL, 2),
        (
            reports.approx_distinct_customers_by_region_month_query,
            reports.EXACT_CUSTOMERS_BY_REGION_MONTH_SQL,
            3,
        ),
    ],
)
def test_approximate_counts_within_five_percent(spark, sf001, query, sql, key):
    got = {tuple(r[:key]): r[key] for r in query(spark, sf001).collect()}
    exact = {tuple(r[:key]): r[key] for r in duck(sf001).sql(sql).fetchall()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_quarantine_splits_every_line(spark, sf001):
    from tierline.sources.feeds import read_feed

    raw = read_feed(spark, sf001, "order_lines_raw")
    good, bad = quality.split_quarantine(raw)
    assert good.count() + bad.count() == raw.count()


def test_top_customers_skips_nan(spark):
    totals = spark.createDataFrame(
        [("a", float("nan"), 1), ("b", 5.0, 2), ("c", None, 3), ("d", 5.0, 1), ("e", 9.0, 1)],
        "customer_id string, total_sales double, total_orders bigint",
    )
    got = [tuple(r) for r in reports.top_customers_by_sales(totals, 3).collect()]
    assert got == [(1, "e", 9.0, 1), (2, "b", 5.0, 2), (3, "d", 5.0, 1)]


def test_profile_has_one_row_per_column(spark, sf001):
    prof = quality.column_null_profile_query(spark, sf001)
    assert prof.count() == 21
    assert prof.where(F.col("column") == "region").collect()[0].bad == 0


def test_odd_feeds_through_bronze_and_typed_lines(spark, odd):
    from tierline.plans import bronze, silver, storage

    assert_matches_sql(bronze.bronze_ingest_orders(spark, odd), bronze.BRONZE_ORDERS_SQL, odd)
    assert_matches_sql(bronze.bronze_ingest_people(spark, odd), bronze.BRONZE_PEOPLE_SQL, odd)
    assert_matches_sql(silver.silver_clean_orders(spark, odd), silver.CLEAN_ORDERS_SQL, odd)
    assert_matches_sql(silver.silver_clean_returns(spark, odd), silver.RETURNED_ORDERS_SQL, odd)
    assert_matches_sql(storage.csv_roundtrip(spark, odd), storage.CSV_ROUNDTRIP_SQL, odd)


def test_odd_manager_conflict_stops_silver_reports(spark, odd):
    from tierline.operators.joins import DuplicateLookupKey

    with pytest.raises(DuplicateLookupKey):
        reports.monthly_sales_totals_query(spark, odd)
    got = {r.region: r.managers for r in quality.manager_conflicts_query(spark, odd).collect()}
    assert got == {"Pacific": 2}

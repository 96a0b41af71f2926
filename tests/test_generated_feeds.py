"""Generated dirty feeds: the core queries match their DuckDB statements and laws.

Feeds are made up for the test: order lines with NULLs, case and space variants of
regions, repeated lines, bad numbers and dates and NaN; return marks in mixed case
with spaces; a manager list with an exact repeat.
"""

from __future__ import annotations

import os
import tempfile

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tierline.plans import gold, quality, reports, silver
from tierline.plans.bronze import FIXED_LOAD_STAMP
from tierline.schemas import ORDER_COLUMNS

REGIONS = ["East", "West", "South", "east", "West ", None]
ORDER_IDS = ["SO-1", "SO-2", "SO-3", "SO-4", "SO-4 ", None]
CATEGORIES = ["Office", "Home", " Home", None]
MONEY = ["10.00", "2.5", "-3.25", "1,204.50", "abc", "NaN", "0.005", "7", None]
DISCOUNTS = ["0", "0.2", "0.15", "20", None]
DATES = ["1/3/2020", "01/15/2021", "12/31/2019", "2/30/2021", "1/3/19", "2021-05-08", None]
MARKERS = ["Yes", "yes", "YES", " yes", "No", "Y", None]

line = st.fixed_dictionaries(
    {
        "row_id": st.sampled_from(["1", "2", " 3", "4.0", None]),
        "order_id": st.sampled_from(ORDER_IDS),
        "order_date": st.sampled_from(DATES),
        "ship_date": st.sampled_from(DATES),
        "customer_id": st.sampled_from(["CU-1", "CU-2", None]),
        "region": st.sampled_from(REGIONS),
        "category": st.sampled_from(CATEGORIES),
        "sub_category": st.sampled_from(["Pens", "Rugs", None]),
        "product_id": st.sampled_from(["P-1", "P-2", None]),
        "sales": st.sampled_from(MONEY),
        "quantity": st.sampled_from(["1", "3", "3.0", None]),
        "discount": st.sampled_from(DISCOUNTS),
        "profit": st.sampled_from(MONEY),
    }
)
mark = st.tuples(st.sampled_from(MARKERS), st.sampled_from(ORDER_IDS + ["SO-9"]))


def write_feeds(spark, folder, lines, marks):
    rows = [tuple(l.get(c, "x") for c in ORDER_COLUMNS) + ("f1",) for l in lines]
    schema = ", ".join(f"{c} string" for c in ORDER_COLUMNS) + ", source_file string"
    (
        spark.createDataFrame(rows, schema)
        .withColumn("file_time", F.lit("2021-06-01 00:00:00").cast("timestamp"))
        .coalesce(1)
        .write.parquet(os.path.join(folder, "order_lines_raw.parquet"))
    )
    spark.createDataFrame(marks, "returned string, order_id string").coalesce(1).write.parquet(
        os.path.join(folder, "return_marks_raw.parquet")
    )
    people = [("Ann", "East"), ("Bo", "West"), ("Bo", "West"), ("Cy", "South")]
    spark.createDataFrame(people, "person string, region string").coalesce(1).write.parquet(
        os.path.join(folder, "region_managers_raw.parquet")
    )


@settings(
    max_examples=6,
    deadline=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(st.lists(line, min_size=1, max_size=25), st.lists(mark, max_size=8))
def test_core_queries_match_oracle_on_generated_feeds(spark, lines, marks):
    folder = tempfile.mkdtemp(prefix="tierline-feeds-")
    write_feeds(spark, folder, lines, marks)
    s = silver.silver_from_feeds(spark, folder, FIXED_LOAD_STAMP)
    assert s.count() == len(lines)
    assert_matches_sql(s, silver.SILVER_SQL, folder)
    assert_matches_sql(silver.silver_orders_enriched_as_written(spark, folder), silver.SILVER_AS_WRITTEN_SQL, folder)
    assert_matches_sql(gold.sales_by_category(s), gold.SALES_BY_CATEGORY_SQL, folder)
    regional = gold.regional_performance(s)
    assert_matches_sql(regional, gold.REGIONAL_PERFORMANCE_SQL, folder)
    assert regional.where(F.col("returned_orders") > F.col("total_orders")).count() == 0
    assert_matches_sql(reports.customer_sales_totals(s), reports.CUSTOMER_SALES_TOTALS_SQL, folder)
    assert_matches_sql(reports.return_rate_by_category(s), reports.RETURN_RATE_BY_CATEGORY_SQL, folder)
    assert_matches_sql(quality.orders_bad_values(spark, folder), quality.ORDERS_BAD_VALUES_SQL, folder)

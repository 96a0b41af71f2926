"""Silver and gold: oracle comparisons over the feeds, a hand-computed case, traps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql, duck
from tierline.functions.names import ColumnNameCollision, normalize_columns, normalized_names
from tierline.operators.joins import DuplicateLookupKey
from tierline.plans import gold, silver
from tierline.plans.bronze import with_stamp
from tierline.sources.feeds import read_feed


def test_silver_clean_orders_matches_oracle(spark, sf001):
    df = silver.silver_clean_orders(spark, sf001)
    assert_matches_sql(df, silver.CLEAN_ORDERS_SQL, sf001)


def test_silver_matches_oracle(spark, sf001):
    df = silver.silver_orders_enriched(spark, sf001)
    assert_matches_sql(df, silver.SILVER_SQL, sf001)
    assert df.count() == read_feed(spark, sf001, "order_lines_raw").count()


def test_silver_as_written_matches_oracle(spark, sf001):
    df = silver.silver_orders_enriched_as_written(spark, sf001)
    assert_matches_sql(df, silver.SILVER_AS_WRITTEN_SQL, sf001)


@pytest.mark.parametrize(
    "query, sql, ordered",
    [
        (gold.gold_sales_by_category, gold.SALES_BY_CATEGORY_SQL, True),
        (gold.gold_regional_performance, gold.REGIONAL_PERFORMANCE_SQL, True),
        (gold.gold_sales_by_category_as_written, gold.SALES_BY_CATEGORY_AS_WRITTEN_SQL, True),
        (
            gold.gold_regional_performance_as_written,
            gold.REGIONAL_PERFORMANCE_AS_WRITTEN_SQL,
            True,
        ),
        (gold.entry_category_profit, gold.ENTRY_CATEGORY_PROFIT_SQL, True),
    ],
    ids=["category", "regional", "category_as_written", "regional_as_written", "entry"],
)
def test_marts_match_oracle(spark, sf001, query, sql, ordered):
    assert_matches_sql(query(spark, sf001), sql, sf001, ordered=ordered)


def test_entry_equals_category_mart(spark, sf001):
    a = [tuple(r) for r in gold.entry_category_profit(spark, sf001).collect()]
    b = [tuple(r) for r in gold.gold_sales_by_category(spark, sf001).collect()]
    assert a == b


def test_returned_orders_within_orders(spark, sf001):
    mart = gold.gold_regional_performance(spark, sf001)
    assert mart.where(F.col("returned_orders") > F.col("total_orders")).count() == 0


# A hand-computed case: six order lines, five return marks, two managers.
GOLDEN_ORDERS = [
    ("1", "A-1", "1/3/2017", "East", "Furniture", "Chairs", "100.00", "0.0", "20.00"),
    ("2", "A-1", "1/3/2017", "East", "Furniture", "Chairs", "50.50", "0.2", "-5.25"),
    ("3", "A-1", "1/3/2017", "East", "Technology", "Phones", "200.00", "0.1", "40.00"),
    ("4", "A-2", "01/15/2017", "East", "Furniture", "Chairs", "25.25", "0.0", "5.00"),
    ("5", "A-3", "12/31/2016", "West", "Technology", "Phones", "300.00", "0.2", "60.00"),
    ("6", "A-4", "2/1/2017", "South", "Technology", "Phones", "10.00", None, "1.00"),
]
GOLDEN_RETURNS = [("Yes", "A-1"), ("Yes", "A-1"), ("No", "A-2"), ("yes", "A-3"), ("Yes", "A-9")]
GOLDEN_PEOPLE = [("Manager E", "East"), ("Manager W", "West")]
STAMP = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def golden_frames(spark):
    cols = "row_id,order_id,order_date,region,category,sub_category,sales,discount,profit"
    orders = spark.createDataFrame(GOLDEN_ORDERS, ",".join(f"{c} string" for c in cols.split(",")))
    for c in ["ship_date", "ship_mode", "customer_id", "customer_name", "segment", "country",
              "city", "state", "postal_code", "product_id", "product_name"]:
        orders = orders.withColumn(c, F.lit("x"))
    orders = orders.withColumn("ship_date", F.lit("1/10/2017")).withColumn("quantity", F.lit("1"))
    returns = spark.createDataFrame(GOLDEN_RETURNS, "returned string, order_id string")
    people = spark.createDataFrame(GOLDEN_PEOPLE, "person string, region string")
    return with_stamp(orders, STAMP), returns, people


def test_golden_case(spark):
    orders, returns, people = golden_frames(spark)
    s = silver.build_silver(orders, returns, people)
    assert s.count() == 6
    flagged = sorted(r.row_id for r in s.where("is_returned").collect())
    assert flagged == [1, 2, 3, 5]
    assert s.where("regional_manager is null").select("row_id").collect()[0].row_id == 6

    cat = [tuple(r) for r in gold.sales_by_category(s).collect()]
    assert cat == [
        ("Technology", "Phones", 510.0, 101.0, 0.15, 3),
        ("Furniture", "Chairs", 175.75, 19.75, 0.067, 2),
    ]
    reg = [tuple(r) for r in gold.regional_performance(s).collect()]
    assert reg == [
        ("South", None, 2017, 2, 10.0, 1.0, 1, 0, 0),
        ("East", "Manager E", 2017, 1, 375.75, 59.75, 2, 1, 3),
        ("West", "Manager W", 2016, 12, 300.0, 60.0, 1, 1, 1),
    ]
    written = silver.enrich_as_written(silver.clean_orders(orders, "null"), returns, people)
    assert sorted(r.row_id for r in written.where("is_returned").collect()) == [5]
    reg_aw = [tuple(r) for r in gold.regional_performance(written, as_written=True).collect()]
    assert [r[-1] for r in reg_aw] == [0, 0, 1]


def test_mixed_case_marks_do_not_double_lines(spark):
    orders, _, people = golden_frames(spark)
    returns = spark.createDataFrame([("Yes", "A-2"), ("yes", "A-2")], "returned string, order_id string")
    s = silver.build_silver(orders, returns, people)
    assert s.count() == 6
    written = silver.enrich_as_written(silver.clean_orders(orders, "null"), returns, people)
    assert written.where("order_id = 'A-2'").count() == 2


def test_marker_with_space_or_null_is_not_a_return(spark):
    returns = spark.createDataFrame(
        [(" yes", "A"), ("Yes ", "B"), (None, "C"), ("Y", "D"), ("YES", "E"), ("yes", None)],
        "returned string, order_id string",
    )
    ids = sorted((r.order_id or "") for r in silver.clean_returns(returns).collect())
    assert ids == ["", "E"]


def test_null_order_id_kept_and_not_flagged(spark):
    orders, _, people = golden_frames(spark)
    orders = orders.withColumn("order_id", F.when(F.col("row_id") == "6", None).otherwise(F.col("order_id")))
    returns = spark.createDataFrame([("yes", None)], "returned string, order_id string")
    s = silver.build_silver(orders, returns, people)
    assert s.count() == 6 and s.where("is_returned").count() == 0


def test_two_managers_for_a_region_fail(spark):
    people = spark.createDataFrame(
        [("A", "East"), ("B", "East"), ("C", "West"), ("C", "West")], "person string, region string"
    )
    with pytest.raises(DuplicateLookupKey):
        silver.clean_people(people)
    ok = spark.createDataFrame([("C", "West"), ("C", "West")], "person string, region string")
    assert silver.clean_people(ok).count() == 1


def test_odd_feed_with_conflicting_managers_fails(spark, odd):
    with pytest.raises(DuplicateLookupKey):
        silver.silver_clean_people(spark, odd)


def test_strict_mode_fails_and_lenient_nulls(spark):
    bad = spark.createDataFrame(
        [("1", "2/30/2017", "abc", "3.0"), ("2", "1/3/17", "1,204.50", "2")],
        "row_id string, order_date string, sales string, quantity string",
    )
    for c in ["order_id", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
              "country", "city", "state", "postal_code", "region", "product_id", "category",
              "sub_category", "product_name", "discount", "profit"]:
        bad = bad.withColumn(c, F.lit(None).cast("string"))
    bad = with_stamp(bad, STAMP)
    lenient = silver.clean_orders(bad, "null").collect()
    assert all(r.order_date is None and r.sales is None for r in lenient)
    assert [r.quantity for r in lenient] == [None, 2]
    with pytest.raises(Exception, match="does not convert"):
        silver.clean_orders(bad, "fail").collect()


def test_conversions(spark):
    from tierline.functions.convert import to_decimal, to_mdy_date, to_whole_number

    rows = [
        ("03/07/2021", " 12 ", "NaN"),
        ("3/4/2021 0:00", "3.0", "1,204.50"),
        ("2021-03-07", "99999999999", "#VALUE!"),
        ("2/29/2020", "-4", "-0.25"),
        ("2/29/2021", "+7", "-"),
    ]
    df = spark.createDataFrame(rows, "d string, i string, x string")
    got = df.select(to_mdy_date("d"), to_whole_number("i"), to_decimal("x")).collect()
    assert got[0][0] == dt.date(2021, 3, 7) and got[0][1] == 12 and got[0][2] != got[0][2]
    assert got[1] == (None, None, None)
    assert got[2] == (None, None, None)
    assert got[3] == (dt.date(2020, 2, 29), -4, -0.25)
    assert got[4] == (None, 7, None)


def test_name_normalisation(spark):
    assert normalized_names(["Order ID", "Sub-Category", "a.b"]) == ["order_id", "sub_category", "a.b"]
    with pytest.raises(ColumnNameCollision):
        normalized_names(["A B", "A-B"])
    df = spark.createDataFrame([(1, 2)], "`Order ID` int, `a.b` int")
    assert normalize_columns(df).columns == ["order_id", "a.b"]


def test_plan_prunes_columns_and_avoids_python(spark, sf001):
    plan = gold.sales_by_category(silver.silver_from_feeds(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    scan = [line for line in plan.splitlines() if "order_lines_raw" in line]
    assert scan and "file_time" not in " ".join(scan)


def test_duck_views_cover_feeds(sf001):
    con = duck(sf001)
    assert con.sql("select count(*) from order_lines_raw").fetchall()[0][0] > 0

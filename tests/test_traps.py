"""One test per data trap, and property tests of the conversions."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tierline.functions.convert import to_decimal, to_mdy_date, to_whole_number
from tierline.plans import gold, silver
from tierline.plans.bronze import ingest, with_stamp
from tierline.sources.tables import Warehouse

STAMP = dt.datetime(2024, 5, 1, 12, 0, tzinfo=dt.timezone.utc)

SILVER_ROW = {
    "region": "East", "order_id": "A", "row_id": 1, "order_date": dt.date(2020, 1, 2),
    "ship_date": dt.date(2020, 1, 3), "ship_mode": "m", "customer_id": "c", "customer_name": "n",
    "segment": "s", "country": "x", "city": "x", "state": "x", "postal_code": "00001",
    "product_id": "p", "category": "Cat", "sub_category": "Sub", "product_name": "x",
    "sales": 1.0, "quantity": 1, "discount": 0.0, "profit": 1.0,
    "_ingestion_timestamp": STAMP, "is_returned": False, "regional_manager": "M",
}


def silver_rows(spark, rows):
    from tierline.schemas import SILVER_SCHEMA

    full = [{**SILVER_ROW, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in SILVER_SCHEMA.fields) for r in full], SILVER_SCHEMA)


def test_equal_profit_ties_follow_group_keys(spark):
    s = silver_rows(spark, [
        {"category": "B", "sub_category": "y", "profit": 5.0},
        {"category": "A", "sub_category": "z", "profit": 5.0},
        {"category": "A", "sub_category": "y", "profit": 5.0},
        {"category": "C", "sub_category": "y", "profit": 9.0},
    ])
    got = [(r.category, r.sub_category) for r in gold.sales_by_category(s).collect()]
    assert got == [("C", "y"), ("A", "y"), ("A", "z"), ("B", "y")]


def test_null_order_date_forms_one_group_sorted_last(spark):
    s = silver_rows(spark, [
        {"order_date": None, "order_id": "A"},
        {"order_date": None, "order_id": "B"},
        {"order_date": dt.date(2019, 3, 1), "order_id": "C"},
    ])
    rows = gold.regional_performance(s).collect()
    assert [(r.order_year, r.order_month, r.total_orders) for r in rows] == [(2019, 3, 1), (None, None, 2)]


def test_fixed_stamp_on_every_row_and_headers_kept(spark, scratch):
    # Made-up raw rows with headers as a spreadsheet export writes them.
    df = spark.createDataFrame([("1", "x"), ("2", "y")], "`Order ID` string, `Sub-Category` string")
    out = ingest(df, Warehouse(spark, scratch), "bronze_orders", STAMP)
    assert out.columns == ["Order ID", "Sub-Category", "_ingestion_timestamp"]
    stamps = {r._ingestion_timestamp for r in out.collect()}
    assert len(stamps) == 1
    assert out.where(F.col("_ingestion_timestamp") == F.lit(STAMP)).count() == 2


def test_current_time_stamp_is_one_value_per_load(spark):
    df = with_stamp(spark.range(0, 2000, numPartitions=8))
    assert df.select("_ingestion_timestamp").distinct().count() == 1


def test_as_written_doubles_lines_of_a_listed_twice_region(spark):
    from tests.test_core import golden_frames

    orders, returns, _ = golden_frames(spark)
    people = spark.createDataFrame(
        [("Manager W", "West"), ("Manager W", "West"), ("Manager E", "East")],
        "person string, region string",
    )
    written = silver.enrich_as_written(silver.clean_orders(orders, "null"), returns, people)
    assert written.where("region = 'West'").count() == 2
    assert silver.build_silver(orders, returns, people).where("region = 'West'").count() == 1


# Plain-Python statements of the conversion rules, used as the brute-force reference.

def py_whole(text):
    if text is None or not re.fullmatch(r" *[+-]?[0-9]+ *", text):
        return None
    value = int(text.strip())
    return value if -(2**31) <= value < 2**31 else None


def py_decimal(text):
    if text is None:
        return None
    if text == "NaN":
        return "nan"
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
        return float(text)
    return None


def py_date(text):
    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    m, d, y = (int(p) for p in text.split("/"))
    try:
        return dt.date(y, m, d) if y >= 1 else None
    except ValueError:
        return None


number_text = st.one_of(
    st.none(),
    st.integers(-(2**33), 2**33).map(str),
    st.builds(lambda n, pad: " " * pad + str(n) + " " * pad, st.integers(-999, 999), st.integers(0, 2)),
    st.decimals(-10**6, 10**6, places=4, allow_nan=False).map(str),
    st.sampled_from(["3.0", "1,204.50", "abc", "n/a", "#VALUE!", "-", "NaN", "nan", ".5", "5.", "+7", "1e5", ""]),
)
date_text = st.one_of(
    st.none(),
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", st.integers(0, 13), st.integers(0, 32), st.integers(1900, 2100)),
    st.builds(lambda m, d, y: f"{m:02d}/{d:02d}/{y % 100:02d}", st.integers(1, 12), st.integers(1, 28), st.integers(2000, 2030)),
    st.sampled_from(["2019-05-08", "3/4/2021 0:00", "2/30/2021", "2/29/2020", "2/29/2021", "001/1/2020"]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(number_text, date_text), min_size=1, max_size=40))
def test_conversions_match_plain_rules(spark, rows):
    df = spark.createDataFrame(rows, "n string, d string")
    got = df.select(to_whole_number("n"), to_decimal("n"), to_mdy_date("d")).collect()
    for (n, d), (whole, dec, date) in zip(rows, got):
        assert whole == py_whole(n), n
        want = py_decimal(n)
        if want == "nan":
            assert dec != dec, n
        else:
            assert dec == want, n
        assert date == py_date(d), d


def test_ties_round_half_away_from_zero(spark):
    from tierline.functions.measures import rate, rounded_mean, rounded_sum

    df = spark.createDataFrame(
        [("a", 0.001, 0.1), ("a", 0.004, 0.147), ("b", -0.002, 0.1), ("b", -0.003, 0.2), ("c", float("nan"), None)],
        "k string, v double, d double",
    )
    got = {
        r.k: (r.s, r.m)
        for r in df.groupBy("k").agg(rounded_sum("v").alias("s"), rounded_mean("d").alias("m")).collect()
    }
    assert got["a"] == (0.01, 0.124)
    assert got["b"] == (-0.01, 0.15)
    assert got["c"][0] != got["c"][0] and got["c"][1] is None
    one = spark.range(1).select(rate(F.lit(1), F.lit(32)).alias("r"), rate(F.lit(1), F.lit(0)).alias("z")).collect()[0]
    assert one.r == 0.0313 and one.z is None

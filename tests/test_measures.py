"""Sums, means and conversions against values worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from tierline.functions.convert import to_decimal, to_mdy_date, to_whole_number
from tierline.functions.measures import merge_sum, partial_sum, rounded_mean, rounded_sum


def test_tiny_values_add_up(spark):
    df = spark.range(100_000).select(F.lit(0.0000004).alias("v"), (F.col("id") % 7).alias("k"))
    assert df.agg(rounded_sum("v")).first()[0] == 0.04
    assert df.groupBy("k").agg(*partial_sum("v", "v")).agg(merge_sum("v")).first()[0] == 0.04


def test_huge_value_does_not_fail_the_sum(spark):
    df = spark.createDataFrame([(1e33,), (1.25,), (None,)], "v double")
    total, mean = df.agg(rounded_sum("v"), rounded_mean("v")).first()
    assert total == 1e33 and mean == 5e32


def test_text_with_a_trailing_line_break_does_not_convert(spark):
    df = spark.createDataFrame([("5\n", "12.5\n", "1/2/2021\n"), ("5", "12.5", "1/2/2021")], "a string, b string, c string")
    rows = df.select(to_whole_number("a"), to_decimal("b"), to_mdy_date("c")).collect()
    assert list(rows[0]) == [None] * 3 and None not in rows[1]


def test_small_rise_of_a_rate_counts_as_worse(spark):
    from tierline.plans.quality import reload_quality_comparison
    from tierline.schemas import ORDER_COLUMNS

    def feed(nulls):
        own = F.when(F.col("id") >= nulls, F.lit("x"))
        return spark.range(100_000).select(*((own if c == "city" else F.lit("1")).alias(c) for c in ORDER_COLUMNS))

    found = reload_quality_comparison(feed(1), feed(4)).where("worse").collect()
    assert [r["column"] for r in found] == ["city"]

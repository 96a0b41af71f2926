"""The sales forecast against SQL, against last year's sales and in cases computed by hand."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import assert_matches_sql
from tierline.plans import forecast
from tierline.plans.silver import silver_clean_orders

SCHEMA = "sub_category string, order_date date, sales double, region string"
START = date(2025, 1, 1)


def forecasts(df) -> dict:
    return {(r.sub_category, r.month): r.forecast_sales for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_equals_sql_and_beats_last_year(spark, folder):
    raw = os.path.join(data_root(), folder)
    df = forecast.sales_forecast(spark, raw)
    assert_matches_sql(df, forecast.SALES_FORECAST_SQL, raw)
    off, naive = df.agg(*(F.sum(F.abs(F.col(c) - F.col("actual_sales"))) for c in ("forecast_sales", "naive_sales"))).first()
    assert 0 < off <= naive


def test_later_lines_change_no_forecast(spark, sf0001):
    lines = silver_clean_orders(spark, sf0001)
    later = lines.where("order_date >= '2025-01-01'")
    new = later.withColumn("sub_category", F.lit("Not sold before"))
    more = forecast.forecast_sales(lines.unionByName(later).unionByName(new), START)
    before = forecasts(forecast.forecast_sales(lines.where("order_date < '2025-01-01'"), START))
    assert forecasts(more) == pytest.approx(before)


def test_steady_growth_and_new_sub_category(spark):
    """Made-up lines: Desks sell 100 a month and then 144, Rugs began in the last year."""
    rows = [("Desks", date(year, month, 28), sales, "West") for year, sales in ((2023, 100.0), (2024, 144.0)) for month in range(1, 13)]
    rows += [("Desks", date(2025, 2, 1), 7.0, None), ("Desks", None, 9.0, None), (None, START, 9.0, None), ("Desks", START, float("nan"), None), ("Desks", START, None, None)]
    df = forecast.forecast_sales(spark.createDataFrame(rows, SCHEMA), START)
    found = {r.month.month: r for r in df.collect()}
    assert len(found) == 12
    assert all(r.forecast_sales == pytest.approx(144 * 1.2) and r.naive_sales == 144 for r in found.values())
    assert (found[1].actual_sales, found[2].actual_sales) == (0, 7)

    rugs = [("Rugs", date(2024, month, 1), 10.0, "East") for month in range(1, 13)]
    old = [("Lamps", date(2019, 5, 1), 50.0, "East")]
    year = forecasts(forecast.forecast_sales(spark.createDataFrame(rugs + old, SCHEMA), START))
    assert year["Rugs", START] == pytest.approx(10) and year["Lamps", START] == 0


def test_no_lines_and_a_start_within_a_month(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert forecast.forecast_sales(empty, START).count() == 0
    with pytest.raises(ValueError):
        forecast.forecast_sales(empty, date(2025, 1, 15))

"""Expected monthly sales of each sub-category for the year to come, beside what was then sold."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions.calendar import month_index
from tierline.functions.measures import EXACT, is_number, money_sql, rounded_sum
from tierline.plans.silver import CLEAN_ORDERS_SQL, silver_clean_orders
from tierline.session import shared_root

FORECAST_START = date(2025, 1, 1)


def forecast_sales(lines: DataFrame, start: date) -> DataFrame:
    """The sales expected in each of the 12 months from `start`, the first day of a month.

    `lines` are typed order lines. Those without an order date, a sub-category or sales don't count.
    Every sub-category sold before `start` gets 12 rows with the expected sales, the actual ones
    and, as a yardstick, those of the same month a year earlier.

    Only the two years before `start` are learnt from. A sub-category's yearly sales are the mean
    of both years, the first one raised by the growth of the whole business, and are expected to
    grow by the square root of that growth, since growth seldom lasts. They are dealt to months half by
    the seasons of the sub-category and half by those of the business, which are less noisy.
    """
    if start.day != 1:
        raise ValueError(f"{start} is not the first day of a month")
    shared_root(lines.sparkSession)
    months_on = (month_index(F.col("order_date")) - month_index(F.lit(start))).alias("months_on")
    sold = lines.where("order_date IS NOT NULL AND sub_category IS NOT NULL").where(is_number(F.col("sales")))
    months = sold.groupBy("sub_category", months_on).agg(rounded_sum("sales", EXACT.scale).alias("sales"))
    months = months.select("*", F.floor(F.col("months_on") / 12).alias("year"), F.pmod("months_on", F.lit(12)).alias("place"))
    # Stored, so that the lines are read once for all that follows.
    months = months.checkpoint()

    past = months.where("year < 0").groupBy("sub_category").agg(F.least(F.lit(2), -F.min("year")).alias("years"))
    of_year = lambda year: F.sum(F.when(F.col("year") == year, F.col("sales")))
    cells = months.where("year BETWEEN -2 AND 0").groupBy("sub_category", "place").agg(
        of_year(0).alias("actual"), of_year(-1).alias("last"), of_year(-2).alias("earlier")
    )
    places = past.select("*", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("place"))
    cells = places.join(cells, ["sub_category", "place"], "left").fillna(0.0)

    # Twelve rows, one for each month of the year.
    business = cells.groupBy("place").agg(F.sum("last").alias("all_last"), F.sum("earlier").alias("all_earlier"))
    year = Window.partitionBy(F.lit(0))
    growth = F.try_divide(F.sum("all_last").over(year), F.sum("all_earlier").over(year))
    business = business.select(
        "place",
        F.coalesce(F.when(growth > 0, F.least(growth, F.lit(2.0))), F.lit(1.0)).alias("growth"),
        F.try_divide(F.col("all_last") + F.col("all_earlier"), F.sum(F.col("all_last") + F.col("all_earlier")).over(year)).alias("season"),
    )

    own = Window.partitionBy("sub_category")
    both = F.col("last") + F.col("earlier")
    yearly = F.sum(F.col("last") + F.col("earlier") * F.col("growth")).over(own) / F.col("years")
    season = (F.coalesce("season", F.lit(1 / 12)) + F.coalesce(F.try_divide(both, F.sum(both).over(own)), F.lit(1 / 12))) / 2
    return cells.join(F.broadcast(business), "place").select(
        "sub_category",
        F.add_months(F.lit(start), F.col("place")).alias("month"),
        (yearly * F.sqrt("growth") * season).alias("forecast_sales"),
        F.col("actual").alias("actual_sales"),
        F.col("last").alias("naive_sales"),
    )


def sales_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales expected in 2025 by what was sold before, and how they turned out."""
    return forecast_sales(silver_clean_orders(spark, raw_dir), FORECAST_START)


SALES_FORECAST_SQL = f"""
WITH months AS (
  SELECT sub_category, date_trunc('month', order_date)::DATE AS month, {money_sql("sales", 18)} AS sales
  FROM ({CLEAN_ORDERS_SQL}) WHERE order_date IS NOT NULL AND sub_category IS NOT NULL AND sales IS NOT NULL AND NOT isnan(sales) GROUP BY ALL
),
cells AS (
  SELECT s.sub_category, c.month, s.years, coalesce(a.sales, 0) AS actual, coalesce(l.sales, 0) AS last, coalesce(e.sales, 0) AS earlier
  FROM (SELECT sub_category, if(min(month) < DATE '2024-01-01', 2, 1) AS years FROM months WHERE month < DATE '2025-01-01' GROUP BY ALL) s
  CROSS JOIN (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month) c
  LEFT JOIN months a ON a.sub_category = s.sub_category AND a.month = c.month
  LEFT JOIN months l ON l.sub_category = s.sub_category AND l.month = c.month - INTERVAL 1 YEAR
  LEFT JOIN months e ON e.sub_category = s.sub_category AND e.month = c.month - INTERVAL 2 YEAR
),
business AS (SELECT least(sum(last) / sum(earlier), 2) AS growth FROM cells)
SELECT sub_category, month,
  sum(last + earlier * growth) OVER own / years * sqrt(growth)
    * (sum(last + earlier) OVER (PARTITION BY month) / sum(last + earlier) OVER () + coalesce((last + earlier) / nullif(sum(last + earlier) OVER own, 0), 1 / 12)) / 2 AS forecast_sales,
  actual AS actual_sales, last AS naive_sales
FROM cells, business WINDOW own AS (PARTITION BY sub_category)
"""

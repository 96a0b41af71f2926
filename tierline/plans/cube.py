"""Sales at every level of region, segment, category and year."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.calendar import with_calendar_columns
from tierline.functions.measures import EXACT, merge_sum, money_sql, partial_sum
from tierline.plans.silver import CLEAN_ORDERS_SQL, silver_clean_orders

# Each dimension, and the flag of totals over all its values.
LEVELS = {"region": "all_regions", "segment": "all_segments", "category": "all_categories", "order_year": "all_years"}


def at_each_level(place: Column) -> Column:
    """The 16 groups that a combination of dimension values belongs to."""
    def group(totals: tuple[bool, ...]) -> Column:
        values = [F.when(F.lit(not total), place[d]).alias(d) for d, total in zip(LEVELS, totals, strict=True)]
        return F.struct(*values, *(F.lit(total).alias(flag) for flag, total in zip(LEVELS.values(), totals, strict=True)))

    return F.array(*map(group, product((False, True), repeat=len(LEVELS))))


def sales_cube(lines: DataFrame) -> DataFrame:
    """Lines, sales, profit, distinct orders and customers for each combination of values of each subset of the dimensions.

    Sums are taken at the finest level once and then added up. For distinct counts, the places of
    an order or customer are gathered (no more than there are combinations of values), so one shuffle by its id
    serves all 16 levels.
    """
    placed = with_calendar_columns(lines).withColumn("place", F.struct(*LEVELS))
    sums = placed.groupBy("place").agg(F.count("*").alias("lines"), *partial_sum("sales", "sales"), *partial_sum("profit", "profit"))
    parts = sums.select(F.explode(at_each_level(F.col("place"))).alias("group"), *sums.columns[1:])
    for key, name in (("order_id", "orders"), ("customer_id", "customers")):
        places = placed.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set("place").alias("places"))
        groups = F.array_distinct(F.flatten(F.transform("places", at_each_level)))
        counts = places.select(F.explode(groups).alias("group")).groupBy("group").agg(F.count("*").alias(name))
        parts = parts.unionByName(counts, allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return parts.groupBy("group").agg(
        F.sum("lines").alias("lines"),
        merge_sum("sales", EXACT.scale).alias("total_sales"), merge_sum("profit", EXACT.scale).alias("total_profit"),
        total("orders").alias("total_orders"), total("customers").alias("total_customers"),
    ).select("group.*", "lines", "total_sales", "total_profit", "total_orders", "total_customers")


def sales_cube_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The cube of all delivered order lines."""
    return sales_cube(silver_clean_orders(spark, raw_dir))


SALES_CUBE_SQL = f"""
WITH lines AS (SELECT *, year(order_date)::INT AS order_year FROM ({CLEAN_ORDERS_SQL}))
SELECT {", ".join(LEVELS)}, {", ".join(f"grouping({d}) = 1 AS {flag}" for d, flag in LEVELS.items())},
  count(*) AS lines, {money_sql("sales", 18)} AS total_sales, {money_sql("profit", 18)} AS total_profit,
  count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers
FROM lines GROUP BY CUBE ({", ".join(LEVELS)})
"""

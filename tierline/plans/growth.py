"""Growth reports: cohorts, customer scores, year over year, and products bought together.

Each report is a function of the typed order lines (`silver.clean_orders`) plus a query
entry point over the raw feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions.calendar import with_calendar_columns
from tierline.functions.measures import is_number, merge_sum, money_sql, partial_sum
from tierline.operators.ranking import with_rows_below
from tierline.plans.silver import CLEAN_ORDERS_SQL, silver_clean_orders
from tierline.session import shared_root


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers by the month of their first order: how many order in later months, and their sales."""
    months = (
        lines.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(*partial_sum("sales", "sales"))
    )
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    found = (
        months.join(first, "customer_id")
        .groupBy("cohort_month", since)
        .agg(F.count("*").alias("customers"), merge_sum("sales").alias("total_sales"))
    )
    # Everyone orders in the first month, so its count is the cohort's size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return found.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "total_sales",
    )


def rfm_scores(lines: DataFrame) -> DataFrame:
    """Recency, frequency and value of each customer's orders, with scores from 1 to 5 (best).

    A score says in which fifth of the customers a value lies, counted from the worst;
    equal values have equal scores. Customers without a dated line are left out.
    """
    shared_root(lines.sparkSession)
    customers = (
        lines.where("customer_id IS NOT NULL")
        .groupBy("customer_id", "order_id")
        .agg(F.max("order_date").alias("last"), *partial_sum("sales", "sales"))
        .groupBy("customer_id")
        .agg(F.max("last").alias("last"), F.count("order_id").alias("frequency"), merge_sum("sales").alias("monetary"))
        .where("last IS NOT NULL")
    )
    latest = lines.agg(F.max("order_date")).first()[0]
    value = F.when(is_number(F.col("monetary")), F.col("monetary")).otherwise(float("-inf"))
    customers = customers.select(
        "customer_id", F.datediff(F.lit(latest), "last").alias("recency_days"), "frequency", "monetary",
        (-F.datediff(F.lit(latest), "last")).alias("by_recency"), F.col("frequency").alias("by_frequency"), value.alias("by_monetary"),
    ).checkpoint()
    total = max(1, customers.count())
    for name in ("recency", "frequency", "monetary"):
        customers = with_rows_below(customers, f"by_{name}", "worse")
        score = F.expr(f"1 + 5 * worse DIV {total}").cast("int")
        customers = customers.withColumn(f"{name}_score", score).drop("worse", f"by_{name}")
    return customers


def sales_year_over_year(lines: DataFrame) -> DataFrame:
    """Sales by region and month, beside those of the same month a year earlier and of the year to date."""
    keys = ["region", "order_year", "order_month"]
    months = with_calendar_columns(lines.where("order_date IS NOT NULL")).groupBy(*keys).agg(*partial_sum("sales", "sales"))
    # Each month counts towards itself and the later months of its year.
    later = F.explode(F.sequence(F.col("order_month"), F.lit(12))).alias("to_month")
    own = F.col("order_month") == F.col("to_month")
    totals = (
        months.select("*", later)
        .groupBy("region", "order_year", "to_month")
        .agg(merge_sum("sales").alias("year_to_date_sales"), F.count_if(own).alias("months"))
        .where("months > 0")
        .withColumnRenamed("to_month", "order_month")
    )
    monthly = months.groupBy(*keys).agg(merge_sum("sales").alias("total_sales"))
    year_before = Window.partitionBy("region", "order_month").orderBy("order_year").rangeBetween(-1, -1)
    monthly = monthly.withColumn("prior_year_sales", F.max("total_sales").over(year_before))
    same = [monthly[key].eqNullSafe(totals[key]) for key in keys]
    growth = F.try_divide(F.col("total_sales") - F.col("prior_year_sales"), F.col("prior_year_sales"))
    return monthly.join(totals, same).select(
        *(monthly[key] for key in keys), "total_sales", "prior_year_sales", growth.alias("growth"), "year_to_date_sales"
    )


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products that an order holds: in how many orders, and how much more often than by chance."""
    baskets = lines.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    held = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    side = lambda df, letter: df.select(*(F.col(c).alias(f"{c}_{letter}".replace("product_id", "product")) if c != "order_id" else c for c in df.columns))
    pairs = (
        side(baskets, "a").join(side(baskets, "b"), "order_id").where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    )
    lift: Column = F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(side(held, "a"), "product_a").join(side(held, "b"), "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")
    )


def customer_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Retention by cohort from the raw order lines."""
    return cohort_retention(silver_clean_orders(spark, raw_dir))


def customer_rfm_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer scores from the raw order lines."""
    return rfm_scores(silver_clean_orders(spark, raw_dir))


def year_over_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly sales against the year before from the raw order lines."""
    return sales_year_over_year(silver_clean_orders(spark, raw_dir))


def product_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products bought together from the raw order lines."""
    return products_bought_together(silver_clean_orders(spark, raw_dir))


# DuckDB statements stating what each report returns.

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH o AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS m FROM ({CLEAN_ORDERS_SQL})
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort_month FROM o GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS customers, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) / any_value(cohort_size) AS retention, {money_sql('sales')} AS total_sales
FROM o JOIN c USING (customer_id) JOIN s USING (cohort_month) GROUP BY 1, 2
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH o AS ({CLEAN_ORDERS_SQL}),
c AS (SELECT customer_id, CAST((SELECT max(order_date) FROM o) - max(order_date) AS INTEGER) AS recency_days,
             count(DISTINCT order_id) AS frequency, {money_sql('sales')} AS monetary
      FROM o WHERE customer_id IS NOT NULL GROUP BY 1 HAVING max(order_date) IS NOT NULL),
v AS (SELECT *, CASE WHEN monetary IS NULL OR isnan(monetary) THEN '-inf'::DOUBLE ELSE monetary END AS v FROM c)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + (5 * (rank() OVER (ORDER BY recency_days DESC) - 1)) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY frequency) - 1)) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY v) - 1)) // count(*) OVER () AS INTEGER) AS monetary_score
FROM v
"""

SALES_YEAR_OVER_YEAR_SQL = f"""
WITH o AS (SELECT *, CAST(year(order_date) AS INTEGER) AS y, CAST(month(order_date) AS INTEGER) AS m
           FROM ({CLEAN_ORDERS_SQL}) WHERE order_date IS NOT NULL),
t AS (SELECT region, y, m, {money_sql('sales')} AS total_sales FROM o GROUP BY ALL),
d AS (SELECT t.region, t.y, t.m, {money_sql('sales')} AS year_to_date_sales
      FROM t JOIN o ON t.region IS NOT DISTINCT FROM o.region AND t.y = o.y AND o.m <= t.m GROUP BY ALL)
SELECT t.region, t.y AS order_year, t.m AS order_month, t.total_sales, p.total_sales AS prior_year_sales,
       CASE WHEN p.total_sales <> 0 THEN (t.total_sales - p.total_sales) / p.total_sales END AS growth, d.year_to_date_sales
FROM t JOIN d ON t.region IS NOT DISTINCT FROM d.region AND t.y = d.y AND t.m = d.m
LEFT JOIN t p ON t.region IS NOT DISTINCT FROM p.region AND t.y = p.y + 1 AND t.m = p.m
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines_raw WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
h AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
SELECT p.*, ha.n AS orders_a, hb.n AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM b) / (ha.n::DOUBLE * hb.n) AS lift
FROM (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
      FROM b a JOIN b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2) p
JOIN h ha ON ha.product_id = product_a JOIN h hb ON hb.product_id = product_b
"""

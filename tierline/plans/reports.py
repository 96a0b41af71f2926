"""Reports over silver: sales by period, product, customer, manager and segment.

Each report is a function of the silver DataFrame plus a query entry point that
builds silver from the raw feeds. Counts of distinct orders next to counts of
returned orders are computed in two stages: lines are rolled up per (group, order)
and those rows are counted per group, so no row-doubling expand is needed and
both stages combine map-side before they shuffle. The stage keyed by order also
spreads one very large customer over many tasks.

Top-k reports use Spark's take-ordered operator (see `operators.ranking`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.calendar import with_calendar_columns
from tierline.functions.measures import (
    exact,
    mean_sql,
    merge_sum,
    money_sql,
    partial_sum,
    rate,
    rounded_mean,
    rounded_sum,
)
from tierline.operators.ranking import top_k
from tierline.plans.bronze import FIXED_LOAD_STAMP
from tierline.plans.gold import CATEGORY_MART_SELECT, sales_by_category
from tierline.plans.silver import silver_from_feeds, with_silver


def _per_order(df: DataFrame, keys: list[str], flagged_sales: bool = False) -> DataFrame:
    """Lines rolled up per (keys, order_id): money partials, line and flag counts."""
    aggs = [
        *partial_sum("sales", "sales"),
        *partial_sum("profit", "profit"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_returned")).alias("flagged_lines"),
    ]
    if flagged_sales:
        flagged = F.when(F.col("is_returned"), F.col("sales"))
        aggs += partial_sum(flagged, "returned_sales")
    return df.groupBy(*keys, "order_id").agg(*aggs)


def _orders() -> list:
    returned = F.col("order_id").isNotNull() & (F.col("flagged_lines") > 0)
    return [
        F.count("order_id").alias("total_orders"),
        F.count_if(returned).alias("returned_orders"),
    ]


def yearly_sales_by_category(silver: DataFrame) -> DataFrame:
    """Sales, profit and distinct orders per category and order year."""
    return (
        with_calendar_columns(silver)
        .groupBy("category", "order_year")
        .agg(
            rounded_sum("sales").alias("total_sales"),
            rounded_sum("profit").alias("total_profit"),
            F.count_distinct("order_id").alias("total_orders"),
        )
    )


def monthly_sales_totals(silver: DataFrame) -> DataFrame:
    """Company-wide sales, profit, lines and orders per order month."""
    return (
        with_calendar_columns(silver)
        .groupBy("order_year", "order_month")
        .agg(
            rounded_sum("sales").alias("total_sales"),
            rounded_sum("profit").alias("total_profit"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_id").alias("total_orders"),
        )
    )


def top_subcategories_by_profit(category_mart: DataFrame, k: int = 10) -> DataFrame:
    """The `k` category pairs with the highest total profit, ranked."""
    ranked = category_mart.where(
        F.col("total_profit").isNotNull() & ~F.isnan("total_profit")
    )
    order = [F.col("total_profit").desc(), F.col("category").asc(), F.col("sub_category").asc()]
    return top_k(ranked, order, k).select(
        "rank", "category", "sub_category", "total_profit", "total_sales"
    )


def loss_making_products(silver: DataFrame) -> DataFrame:
    """Products whose profit sum is below zero (and not NaN)."""
    return (
        silver.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            rounded_sum("profit").alias("total_profit"),
            rounded_sum("sales").alias("total_sales"),
            rounded_mean("discount").alias("average_discount"),
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.try_sum(exact("profit")).cast("double"), F.sum("profit")).alias("exact_profit"),
            F.count_if(F.isnan("profit")).alias("profit_nans"),
        )
        .where((F.col("profit_nans") == 0) & (F.col("exact_profit") < 0))
        .drop("exact_profit", "profit_nans")
    )


def discount_band_summary(silver: DataFrame) -> DataFrame:
    """Lines, sales, profit and loss-making lines per discount value."""
    return silver.groupBy("discount").agg(
        F.count(F.lit(1)).alias("lines"),
        rounded_sum("sales").alias("total_sales"),
        rounded_sum("profit").alias("total_profit"),
        F.count_if(F.col("profit") < 0).alias("loss_lines"),
    )


def discount_profitability_by_category(silver: DataFrame) -> DataFrame:
    """Per category and discount value: lines, loss-making lines, their share and profit.

    Shows where discounting turns a category's lines into losses.
    """
    return (
        silver.groupBy("category", "discount")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("profit") < 0).alias("loss_lines"),
            rounded_sum("profit").alias("total_profit"),
        )
        .withColumn("loss_share", rate(F.col("loss_lines"), F.col("lines")))
        .select("category", "discount", "lines", "loss_lines", "loss_share", "total_profit")
    )


def ship_delay_by_mode(silver: DataFrame) -> DataFrame:
    """Days from order to shipment per ship mode, over lines with both dates."""
    delay = F.datediff("ship_date", "order_date")
    return (
        silver.where(F.col("ship_date").isNotNull() & F.col("order_date").isNotNull())
        .withColumn("delay", delay)
        .groupBy("ship_mode")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            rounded_mean("delay", 3).alias("avg_delay"),
            F.max("delay").alias("max_delay"),
            F.count_if(F.col("delay") < 0).alias("negative_lines"),
        )
    )


def sales_by_segment_region(silver: DataFrame) -> DataFrame:
    """Sales, profit, distinct customers and orders per segment and region.

    Customers and orders are each counted over one row for each of them, and the two counts are put together by group.
    """
    group = ["segment", "region"]
    customers = silver.groupBy(*group, "customer_id").agg(*partial_sum("sales", "sales"), *partial_sum("profit", "profit"))
    totals = customers.groupBy(*group).agg(
        merge_sum("sales").alias("total_sales"), merge_sum("profit").alias("total_profit"), F.count("customer_id").alias("customers")
    )
    orders = silver.select(*group, "order_id").distinct().groupBy(*group).agg(F.count("order_id").alias("total_orders"))
    columns = ["total_sales", "total_profit", "customers", "total_orders"]
    return totals.unionByName(orders, allowMissingColumns=True).groupBy(*group).agg(*(F.max(c).alias(c) for c in columns))


def customer_sales_totals(silver: DataFrame) -> DataFrame:
    """Lifetime sales, profit, orders, returned orders and lines per customer."""
    per_order = _per_order(silver.where(F.col("customer_id").isNotNull()), ["customer_id"])
    return per_order.groupBy("customer_id").agg(
        merge_sum("sales").alias("total_sales"),
        merge_sum("profit").alias("total_profit"),
        *_orders(),
        F.sum("lines").cast("long").alias("lines"),
    )


def top_customers_by_sales(customer_totals: DataFrame, k: int = 20) -> DataFrame:
    """The `k` customers with the highest total sales, ranked."""
    ranked = customer_totals.where(F.col("total_sales").isNotNull() & ~F.isnan("total_sales"))
    order = [F.col("total_sales").desc(), F.col("customer_id").asc()]
    return top_k(ranked, order, k).select("rank", "customer_id", "total_sales", "total_orders")


def product_sales_totals(silver: DataFrame) -> DataFrame:
    """Units, sales, profit, lines and returned lines per product."""
    return (
        silver.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("quantity").cast("long").alias("units"),
            rounded_sum("sales").alias("total_sales"),
            rounded_sum("profit").alias("total_profit"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("is_returned")).alias("returned_lines"),
        )
    )


def order_totals(silver: DataFrame) -> DataFrame:
    """One row per order: lines, sales, profit, first order date, return flag."""
    return (
        silver.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            rounded_sum("sales").alias("total_sales"),
            rounded_sum("profit").alias("total_profit"),
            F.min("order_date").alias("first_order_date"),
            F.bool_or("is_returned").alias("is_returned"),
        )
    )


def manager_scorecard(silver: DataFrame) -> DataFrame:
    """Totals per regional manager, with the share of orders returned."""
    per_order = _per_order(silver, ["regional_manager"])
    return (
        per_order.groupBy("regional_manager")
        .agg(
            merge_sum("sales").alias("total_sales"),
            merge_sum("profit").alias("total_profit"),
            *_orders(),
        )
        .withColumn("return_rate", rate(F.col("returned_orders"), F.col("total_orders")))
    )


def orders_spanning_categories(silver: DataFrame) -> DataFrame:
    """How many orders hold lines of one, two or more categories."""
    per_order = (
        silver.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count_distinct("category").cast("int").alias("n_categories"))
    )
    return per_order.groupBy("n_categories").agg(F.count(F.lit(1)).alias("orders"))


def return_rate_by_category(silver: DataFrame) -> DataFrame:
    """Share of orders returned and returned sales per category pair."""
    keys = ["category", "sub_category"]
    per_order = _per_order(silver, keys, flagged_sales=True)
    return (
        per_order.groupBy(*keys)
        .agg(*_orders(), merge_sum("returned_sales").alias("returned_sales"))
        .select(
            *keys,
            "total_orders",
            "returned_orders",
            rate(F.col("returned_orders"), F.col("total_orders")).alias("order_return_rate"),
            "returned_sales",
        )
    )


def customer_first_last_order(silver: DataFrame) -> DataFrame:
    """First and last order date, orders and active years per customer.

    Lines are rolled up by order first. Each order brings the set of its years, nearly always a
    single one, so a customer has no more different sets than there are years.
    """
    years = F.sort_array(F.collect_set(F.year("order_date")))
    return (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"), years.alias("years"))
        .groupBy("customer_id")
        .agg(
            F.min("first").alias("first_order_date"),
            F.max("last").alias("last_order_date"),
            F.count("order_id").alias("total_orders"),
            F.size(F.array_distinct(F.flatten(F.collect_set("years")))).cast("long").alias("active_years"),
        )
    )


# Log2 of the HLL sketch's register count. 2^14 registers give a relative standard
# error of about 0.8%, so an estimate 5% off is a six-sigma event; small groups are
# held as an exact list of hashed ids inside the sketch. A sketch takes at most a
# few kilobytes per group and merges map-side, so no ids are shuffled.
SKETCH_LG_K = 14


def approx_distinct(c: str, lg_k: int = SKETCH_LG_K):
    """Estimated distinct non-NULL values of `c` from a mergeable HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_distinct_orders_by_category(silver: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct orders per category pair."""
    return silver.groupBy("category", "sub_category").agg(
        approx_distinct("order_id", lg_k).alias("approx_orders")
    )


def approx_distinct_customers_by_region_month(
    silver: DataFrame, lg_k: int = SKETCH_LG_K
) -> DataFrame:
    """Estimated distinct customers per region and order month."""
    return (
        with_calendar_columns(silver)
        .groupBy("region", "order_year", "order_month")
        .agg(approx_distinct("customer_id", lg_k).alias("approx_customers"))
    )


def _on_silver(report):
    def query(spark: SparkSession, raw_dir: str) -> DataFrame:
        return report(silver_from_feeds(spark, raw_dir, FIXED_LOAD_STAMP))

    query.__name__ = report.__name__
    query.__doc__ = f"{report.__doc__.strip()} Built from the raw feeds."
    return query


yearly_sales_by_category_query = _on_silver(yearly_sales_by_category)
monthly_sales_totals_query = _on_silver(monthly_sales_totals)
loss_making_products_query = _on_silver(loss_making_products)
discount_band_summary_query = _on_silver(discount_band_summary)
ship_delay_by_mode_query = _on_silver(ship_delay_by_mode)
discount_profitability_by_category_query = _on_silver(discount_profitability_by_category)
sales_by_segment_region_query = _on_silver(sales_by_segment_region)
customer_sales_totals_query = _on_silver(customer_sales_totals)
product_sales_totals_query = _on_silver(product_sales_totals)
order_totals_query = _on_silver(order_totals)
manager_scorecard_query = _on_silver(manager_scorecard)
orders_spanning_categories_query = _on_silver(orders_spanning_categories)
return_rate_by_category_query = _on_silver(return_rate_by_category)
customer_first_last_order_query = _on_silver(customer_first_last_order)
approx_distinct_orders_by_category_query = _on_silver(approx_distinct_orders_by_category)
approx_distinct_customers_by_region_month_query = _on_silver(
    approx_distinct_customers_by_region_month
)


def top_subcategories_by_profit_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten most profitable category pairs of the category mart."""
    return top_subcategories_by_profit(sales_by_category(silver_from_feeds(spark, raw_dir, FIXED_LOAD_STAMP)))


def top_customers_by_sales_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The twenty customers with the highest total sales."""
    return top_customers_by_sales(customer_sales_totals(silver_from_feeds(spark, raw_dir, FIXED_LOAD_STAMP)))


# DuckDB statements stating what each report returns.

_YEAR = "CAST(year(order_date) AS INTEGER)"
_MONTH = "CAST(month(order_date) AS INTEGER)"

YEARLY_SALES_BY_CATEGORY_SQL = with_silver(f"""
SELECT category, {_YEAR} AS order_year, {money_sql('sales')} AS total_sales,
       {money_sql('profit')} AS total_profit, count(DISTINCT order_id) AS total_orders
FROM silver GROUP BY ALL
""")

MONTHLY_SALES_TOTALS_SQL = with_silver(f"""
SELECT {_YEAR} AS order_year, {_MONTH} AS order_month, {money_sql('sales')} AS total_sales,
       {money_sql('profit')} AS total_profit, count(*) AS lines,
       count(DISTINCT order_id) AS total_orders
FROM silver GROUP BY ALL
""")

TOP_SUBCATEGORIES_BY_PROFIT_SQL = with_silver(f"""
, mart AS ({CATEGORY_MART_SELECT})
SELECT CAST(row_number() OVER (ORDER BY total_profit DESC, category, sub_category) AS INTEGER) AS rank,
       category, sub_category, total_profit, total_sales
FROM mart WHERE total_profit IS NOT NULL AND NOT isnan(total_profit)
ORDER BY rank LIMIT 10
""")

LOSS_MAKING_PRODUCTS_SQL = with_silver(f"""
SELECT product_id, {money_sql('profit')} AS total_profit, {money_sql('sales')} AS total_sales,
       {mean_sql('discount')} AS average_discount, count(*) AS lines
FROM silver WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(*) FILTER (WHERE isnan(profit)) = 0
   AND sum(TRY_CAST(profit AS DECIMAL(38,6))) < 0
""")

DISCOUNT_BAND_SUMMARY_SQL = with_silver(f"""
SELECT discount, count(*) AS lines, {money_sql('sales')} AS total_sales,
       {money_sql('profit')} AS total_profit, count(*) FILTER (WHERE profit < 0) AS loss_lines
FROM silver GROUP BY discount
""")

DISCOUNT_PROFITABILITY_BY_CATEGORY_SQL = with_silver(f"""
SELECT category, discount, count(*) AS lines, count(*) FILTER (WHERE profit < 0) AS loss_lines,
       round(CAST(count(*) FILTER (WHERE profit < 0) AS DOUBLE) / count(*), 4) AS loss_share,
       {money_sql('profit')} AS total_profit
FROM silver GROUP BY category, discount
""")

SHIP_DELAY_BY_MODE_SQL = with_silver(f"""
SELECT ship_mode, count(*) AS lines,
       CAST(round(CAST(sum(ship_date - order_date) AS DECIMAL(38,6)) / count(*), 3) AS DOUBLE) AS avg_delay,
       CAST(max(ship_date - order_date) AS INTEGER) AS max_delay,
       count(*) FILTER (WHERE ship_date < order_date) AS negative_lines
FROM silver WHERE ship_date IS NOT NULL AND order_date IS NOT NULL GROUP BY ship_mode
""")

SALES_BY_SEGMENT_REGION_SQL = with_silver(f"""
SELECT segment, region, {money_sql('sales')} AS total_sales, {money_sql('profit')} AS total_profit,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS total_orders
FROM silver GROUP BY ALL
""")

_CUSTOMER_TOTALS_SELECT = f"""
SELECT customer_id, {money_sql('sales')} AS total_sales, {money_sql('profit')} AS total_profit,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (WHERE is_returned) AS returned_orders, count(*) AS lines
FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_SALES_TOTALS_SQL = with_silver(_CUSTOMER_TOTALS_SELECT)

TOP_CUSTOMERS_BY_SALES_SQL = with_silver(f"""
, totals AS ({_CUSTOMER_TOTALS_SELECT})
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, customer_id) AS INTEGER) AS rank,
       customer_id, total_sales, total_orders
FROM totals WHERE total_sales IS NOT NULL AND NOT isnan(total_sales)
ORDER BY rank LIMIT 20
""")

PRODUCT_SALES_TOTALS_SQL = with_silver(f"""
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, {money_sql('sales')} AS total_sales,
       {money_sql('profit')} AS total_profit, count(*) AS lines,
       count(*) FILTER (WHERE is_returned) AS returned_lines
FROM silver WHERE product_id IS NOT NULL GROUP BY product_id
""")

ORDER_TOTALS_SQL = with_silver(f"""
SELECT order_id, count(*) AS lines, {money_sql('sales')} AS total_sales,
       {money_sql('profit')} AS total_profit, min(order_date) AS first_order_date,
       bool_or(is_returned) AS is_returned
FROM silver WHERE order_id IS NOT NULL GROUP BY order_id
""")

MANAGER_SCORECARD_SQL = with_silver(f"""
SELECT regional_manager, {money_sql('sales')} AS total_sales, {money_sql('profit')} AS total_profit,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (WHERE is_returned) AS returned_orders,
       round(CASE WHEN count(DISTINCT order_id) > 0 THEN
             CAST(count(DISTINCT order_id) FILTER (WHERE is_returned) AS DOUBLE) / count(DISTINCT order_id) END, 4)
         AS return_rate
FROM silver GROUP BY regional_manager
""")

ORDERS_SPANNING_CATEGORIES_SQL = with_silver("""
SELECT n_categories, count(*) AS orders FROM (
  SELECT order_id, CAST(count(DISTINCT category) AS INTEGER) AS n_categories
  FROM silver WHERE order_id IS NOT NULL GROUP BY order_id)
GROUP BY n_categories
""")

RETURN_RATE_BY_CATEGORY_SQL = with_silver(f"""
SELECT category, sub_category, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (WHERE is_returned) AS returned_orders,
       round(CASE WHEN count(DISTINCT order_id) > 0 THEN
             CAST(count(DISTINCT order_id) FILTER (WHERE is_returned) AS DOUBLE) / count(DISTINCT order_id) END, 4)
         AS order_return_rate,
       {money_sql('sales', where='is_returned')} AS returned_sales
FROM silver GROUP BY ALL
""")

CUSTOMER_FIRST_LAST_ORDER_SQL = with_silver(f"""
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT {_YEAR}) AS active_years
FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id
""")

# Exact distinct counts that the approximate reports estimate (within 5%).
EXACT_ORDERS_BY_CATEGORY_SQL = with_silver("""
SELECT category, sub_category, CAST(count(DISTINCT order_id) AS DOUBLE) AS approx_orders
FROM silver GROUP BY ALL
""")

EXACT_CUSTOMERS_BY_REGION_MONTH_SQL = with_silver(f"""
SELECT region, {_YEAR} AS order_year, {_MONTH} AS order_month,
       CAST(count(DISTINCT customer_id) AS DOUBLE) AS approx_customers
FROM silver GROUP BY ALL
""")

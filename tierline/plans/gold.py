"""Gold: the category mart and the regional mart, aggregated from silver.

Sums skip NULLs (all NULL gives NULL, any NaN gives NaN) and are rounded after
aggregation. Order counts are exact distinct counts, so they do not add up across
categories: one order can span several.

The regional mart counts orders and returned orders per group. Instead of two
distinct aggregates (which Spark would plan with a row-doubling expand), it first
rolls lines up per (group, order) and then counts those per group; both steps
combine map-side before their shuffle.

Marts are stored sorted, with the group keys as tie-breakers so the order is total.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.calendar import with_calendar_columns
from tierline.functions.measures import add_partials, mean_sql, merge_mean, merge_sum, money_sql, partial_sum, rounded_mean, rounded_sum
from tierline.plans.bronze import FIXED_LOAD_STAMP
from tierline.plans.silver import CLEAN_ORDERS_SQL, silver_clean_orders, silver_from_feeds, with_silver
from tierline.session import new_work_dir
from tierline.sources.tables import Warehouse, replace_parts

SALES_BY_CATEGORY = "gold_sales_by_category"
REGIONAL_PERFORMANCE = "gold_regional_performance"

CATEGORY_KEYS = ["category", "sub_category"]
REGIONAL_KEYS = ["region", "regional_manager", "order_year", "order_month"]


def category_order() -> list[Column]:
    return [
        F.col("total_profit").desc_nulls_last(),
        F.col("category").asc(),
        F.col("sub_category").asc(),
    ]


def regional_order() -> list[Column]:
    return [
        F.col("order_year").desc_nulls_last(),
        F.col("order_month").desc_nulls_last(),
        F.col("total_profit").desc_nulls_last(),
        F.col("region").asc(),
        F.col("regional_manager").asc(),
    ]


def sales_by_category(silver: DataFrame) -> DataFrame:
    """Sales, profit, mean line discount and distinct orders per category pair.

    Orders are counted apart from the sums. Only order ids are then grouped and shuffled by
    order; the sums shrink to one row per category pair and task before their shuffle.
    """
    sums = silver.groupBy(*CATEGORY_KEYS).agg(
        rounded_sum("sales").alias("total_sales"),
        rounded_sum("profit").alias("total_profit"),
        rounded_mean("discount").alias("average_discount"),
    )
    ids = silver.select(*CATEGORY_KEYS, "order_id").distinct()
    orders = ids.groupBy(*CATEGORY_KEYS).agg(F.count("order_id").alias("total_orders"))
    same_group = reduce(and_, [F.col(f"sums.{key}").eqNullSafe(F.col(f"orders.{key}")) for key in CATEGORY_KEYS])
    mart = sums.alias("sums").join(orders.alias("orders"), same_group).select("sums.*", "total_orders")
    return mart.orderBy(*category_order())


def regional_performance(silver: DataFrame, as_written: bool = False) -> DataFrame:
    """Sales, profit, orders and returns per region, manager, order year and month.

    `returned_orders` counts distinct returned orders and `returned_lines` flagged
    lines. With `as_written`, `returned_orders` counts flagged lines instead and
    there is no `returned_lines`, as in the legacy job.
    """
    per_order = (
        with_calendar_columns(silver)
        .groupBy(*REGIONAL_KEYS, "order_id")
        .agg(
            *partial_sum("sales", "sales"),
            *partial_sum("profit", "profit"),
            F.count_if(F.col("is_returned")).alias("flagged_lines"),
        )
    )
    mart = per_order.groupBy(*REGIONAL_KEYS).agg(
        merge_sum("sales").alias("total_sales"),
        merge_sum("profit").alias("total_profit"),
        F.count("order_id").alias("total_orders"),
        F.count_if(F.col("order_id").isNotNull() & (F.col("flagged_lines") > 0)).alias(
            "returned_orders"
        ),
        F.sum("flagged_lines").cast("long").alias("returned_lines"),
    )
    if as_written:
        mart = mart.withColumn("returned_orders", F.col("returned_lines")).drop(
            "returned_lines"
        )
    return mart.orderBy(*regional_order())


def write_marts(silver: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Rewrite both marts from `silver`, each stored in its stated order."""
    warehouse.overwrite(sales_by_category(silver), SALES_BY_CATEGORY)
    warehouse.overwrite(regional_performance(silver), REGIONAL_PERFORMANCE)
    return {
        SALES_BY_CATEGORY: read_category_mart(warehouse),
        REGIONAL_PERFORMANCE: read_regional_mart(warehouse),
    }


def update_marts(silver: DataFrame, warehouse: Warehouse, months: list[date | None] | None = None) -> None:
    """Bring both marts up to date after lines were added to `silver`.

    `months` holds the first day of each month with new orders, and None for undated ones.
    Only these months of the regional mart are computed again and replaced. That needs a
    mart stored by month, so the first update, without `months`, stores all of it that way.
    The few rows of the category mart all change with any new lines, so it is rewritten.
    """
    warehouse.overwrite(sales_by_category(silver), SALES_BY_CATEGORY)
    part = F.concat_ws("-", F.lit("month"), "order_year", "order_month")
    if months is None:
        warehouse.overwrite(regional_performance(silver), REGIONAL_PERFORMANCE, part)
    elif months:
        day = F.col("order_date")
        changed = [day.between(F.lit(month), F.last_day(F.lit(month))) if month else day.isNull() for month in months]
        mart = regional_performance(silver.where(reduce(or_, changed)))
        replace_parts(mart, warehouse.data_path(REGIONAL_PERFORMANCE), part)


def _group_sums(partials: DataFrame, keys: list[str]) -> DataFrame:
    counts = ["discount_count", "orders", "returned_orders", "returned_lines"]
    sums = [column for name in ("sales", "profit", "discount") for column in add_partials(name)]
    return partials.groupBy(*keys).agg(*sums, *(F.sum(c).cast("long").alias(c) for c in counts))


def _new_sums(lines: DataFrame, keys: list[str]) -> DataFrame:
    """What the lines marked `added` add to each group; the others show which orders a group had before."""
    added, returned = F.col("added"), F.col("added") & F.col("is_returned")
    per_order = lines.groupBy(*keys, "order_id").agg(
        *(column for name in ("sales", "profit", "discount") for column in partial_sum(F.when(added, F.col(name)), name)),
        F.count(F.when(added, F.col("discount"))).alias("discount_count"),
        F.count_if(added).alias("lines"),
        F.count_if(returned).alias("returned_lines"),
        F.count_if(~added).alias("earlier"),
        F.count_if(~added & F.col("is_returned")).alias("earlier_returned"),
    )
    known = F.col("order_id").isNotNull()
    first = (known & (F.col("earlier") == 0)).cast("long")
    first_returned = (known & (F.col("returned_lines") > 0) & (F.col("earlier_returned") == 0)).cast("long")
    changed = per_order.where("lines > 0").withColumns({"orders": first, "returned_orders": first_returned})
    return _group_sums(changed, keys)


def extend_marts(warehouse: Warehouse, added: DataFrame, earlier: DataFrame | None = None) -> None:
    """Bring both marts up to date after the lines `added` joined the `earlier` ones in silver.

    The marts' exact sums and counts by group are kept in tables of their own, to which
    those of the new lines are added. Of the earlier lines, only those of orders that got new
    ones are grouped again, so that an order counts once. Without `earlier`, all is built anew.
    """
    lines = with_calendar_columns(added).withColumn("added", F.lit(True))
    if earlier is not None:
        orders = added.where("order_id IS NOT NULL").select(F.xxhash64("order_id").alias("order_hash")).distinct()
        hashed = with_calendar_columns(earlier.where("order_id IS NOT NULL")).withColumn("order_hash", F.xxhash64("order_id"))
        again = hashed.join(orders, "order_hash", "left_semi").drop("order_hash").withColumn("added", F.lit(False))
        values = ["order_id", "sales", "profit", "discount", "is_returned", "added"]
        lines = lines.unionByName(again).select(*CATEGORY_KEYS, *REGIONAL_KEYS, *values).persist()
    for mart, keys in ((SALES_BY_CATEGORY, CATEGORY_KEYS), (REGIONAL_PERFORMANCE, REGIONAL_KEYS)):
        sums = _new_sums(lines, keys)
        if earlier is not None:
            sums = _group_sums(sums.unionByName(warehouse.read(f"{mart}_sums")), keys)
        warehouse.overwrite(sums, f"{mart}_sums")
    if earlier is not None:
        lines.unpersist()

    money = [merge_sum("sales").alias("total_sales"), merge_sum("profit").alias("total_profit")]
    orders = F.sum("orders").alias("total_orders")
    returns = [F.sum(c).alias(c) for c in ("returned_orders", "returned_lines")]
    categories = warehouse.read(f"{SALES_BY_CATEGORY}_sums").groupBy(*CATEGORY_KEYS)
    categories = categories.agg(*money, merge_mean("discount").alias("average_discount"), orders)
    regions = warehouse.read(f"{REGIONAL_PERFORMANCE}_sums").groupBy(*REGIONAL_KEYS).agg(*money, orders, *returns)
    warehouse.overwrite(categories.orderBy(*category_order()), SALES_BY_CATEGORY)
    warehouse.overwrite(regions.orderBy(*regional_order()), REGIONAL_PERFORMANCE)


def read_category_mart(warehouse: Warehouse) -> DataFrame:
    """The stored category mart, sorted again (file order is not kept on read)."""
    return warehouse.read(SALES_BY_CATEGORY).orderBy(*category_order())


def read_regional_mart(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(REGIONAL_PERFORMANCE).orderBy(*regional_order())


def gold_sales_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Category mart from the feeds, written to its table and read back."""
    warehouse = Warehouse(spark, new_work_dir(spark, "gold"))
    warehouse.overwrite(sales_by_category(silver_from_feeds(spark, raw_dir, FIXED_LOAD_STAMP)), SALES_BY_CATEGORY)
    return read_category_mart(warehouse)


def gold_regional_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Regional mart from the feeds, written to its table and read back."""
    warehouse = Warehouse(spark, new_work_dir(spark, "gold"))
    warehouse.overwrite(
        regional_performance(silver_from_feeds(spark, raw_dir, FIXED_LOAD_STAMP)), REGIONAL_PERFORMANCE
    )
    return read_regional_mart(warehouse)


def gold_sales_by_category_as_written(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Category mart over the legacy job's silver, duplicated lines included."""
    return sales_by_category(silver_from_feeds(spark, raw_dir, FIXED_LOAD_STAMP, as_written=True))


def gold_regional_performance_as_written(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Regional mart as the legacy job computes it: flagged lines as returned orders."""
    silver = silver_from_feeds(spark, raw_dir, FIXED_LOAD_STAMP, as_written=True)
    return regional_performance(silver, as_written=True)


def entry_category_profit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which sub-categories make the most profit, straight from the order-line feed.

    Typed lines only, no joins and no storage; equal to the category mart because
    the silver joins neither add nor drop lines.
    """
    return sales_by_category(silver_clean_orders(spark, raw_dir))


CATEGORY_MART_SELECT = f"""
SELECT category, sub_category,
       {money_sql("sales")} AS total_sales,
       {money_sql("profit")} AS total_profit,
       {mean_sql("discount")} AS average_discount,
       count(DISTINCT order_id) AS total_orders
FROM silver
GROUP BY category, sub_category
ORDER BY total_profit DESC NULLS LAST, category, sub_category
"""

REGIONAL_MART_SELECT = f"""
SELECT region, regional_manager,
       CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       {money_sql("sales")} AS total_sales,
       {money_sql("profit")} AS total_profit,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (WHERE is_returned) AS returned_orders,
       count(*) FILTER (WHERE is_returned) AS returned_lines
FROM silver
GROUP BY ALL
ORDER BY order_year DESC NULLS LAST, order_month DESC NULLS LAST,
         total_profit DESC NULLS LAST, region, regional_manager
"""

REGIONAL_MART_AS_WRITTEN_SELECT = f"""
SELECT region, regional_manager,
       CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       {money_sql("sales")} AS total_sales,
       {money_sql("profit")} AS total_profit,
       count(DISTINCT order_id) AS total_orders,
       count(*) FILTER (WHERE is_returned) AS returned_orders
FROM silver
GROUP BY ALL
ORDER BY order_year DESC NULLS LAST, order_month DESC NULLS LAST,
         total_profit DESC NULLS LAST, region, regional_manager
"""

SALES_BY_CATEGORY_SQL = with_silver(CATEGORY_MART_SELECT)
SALES_BY_CATEGORY_AS_WRITTEN_SQL = with_silver(CATEGORY_MART_SELECT, as_written=True)
REGIONAL_PERFORMANCE_SQL = with_silver(REGIONAL_MART_SELECT)
REGIONAL_PERFORMANCE_AS_WRITTEN_SQL = with_silver(REGIONAL_MART_AS_WRITTEN_SELECT, as_written=True)
ENTRY_CATEGORY_PROFIT_SQL = f"WITH silver AS ({CLEAN_ORDERS_SQL})\n{CATEGORY_MART_SELECT}"

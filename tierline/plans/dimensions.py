"""Dimensions for reports: a star schema, and the history of what customers' lines say about them.

A customer's lines don't always agree: names are spelt differently, and people move. The star
schema settles on the most frequent value of each attribute. The history keeps every value
with the period in which it was true, so that a sale can be counted under the segment that the
customer belonged to at the time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.functions.calendar import with_calendar_columns
from tierline.functions.convert import convert
from tierline.functions.measures import EXACT, merge_sum, money_sql, partial_sum, rounded_sum
from tierline.functions.names import normalize_columns
from tierline.plans.bronze import FIXED_LOAD_STAMP
from tierline.plans.silver import CLEAN_ORDERS_SQL, SILVER_SQL, silver_clean_orders, silver_from_feeds
from tierline.session import new_work_dir
from tierline.sources.feeds import ORDER_LINES, ORDER_LINES_RELOAD, read_feed
from tierline.sources.tables import Warehouse

FACT_SALES = "fact_sales"
DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE = "dim_customer", "dim_product", "dim_date"
ATTRIBUTES = {
    DIM_CUSTOMER: ("customer_id", ["customer_name", "segment"]),
    DIM_PRODUCT: ("product_id", ["product_name", "category", "sub_category"]),
}
FACT_COLUMNS = [
    "order_id", "row_id", "order_date", "customer_id", "product_id", "region", "regional_manager",
    "sales", "quantity", "discount", "profit", "is_returned",
]

CUSTOMER_DAYS, DIM_CUSTOMER_HISTORY = "customer_days", "dim_customer_history"
TRACKED = ["segment", "city", "state", "postal_code"]


def most_frequent(rows: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One row for each non-NULL `key` with the most frequent non-NULL value of each attribute.

    Ties go to the smallest value; an attribute that is always NULL stays NULL. Values are
    counted for all attributes in one pass, combined before the shuffle.
    """
    values = F.explode(F.array(*(F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes)))
    counts = rows.where(F.col(key).isNotNull()).select(key, values.alias("v")).groupBy(key, "v.attribute", "v.value").agg(F.count("*").alias("n"))
    order = F.struct(-F.col("n"), F.col("value"))

    def best(attribute: str) -> Column:
        known = (F.col("attribute") == attribute) & F.col("value").isNotNull()
        return F.min_by("value", F.when(known, order)).alias(attribute)

    return counts.groupBy(key).agg(*map(best, attributes))


def build_star(warehouse: Warehouse, silver: DataFrame) -> None:
    """Stores the sales fact (one row per silver row) and its three dimensions."""
    warehouse.overwrite(silver.select(*FACT_COLUMNS), FACT_SALES)
    for table, (key, attributes) in ATTRIBUTES.items():
        warehouse.overwrite(most_frequent(silver, key, attributes), table)
    dates = silver.where("order_date IS NOT NULL").select("order_date").distinct()
    warehouse.overwrite(with_calendar_columns(dates), DIM_DATE)


def star_schema_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales by segment, category and year, read from a new star schema."""
    warehouse = Warehouse(spark, new_work_dir(spark, "star"))
    build_star(warehouse, silver_from_feeds(spark, raw_dir, FIXED_LOAD_STAMP))
    return (
        warehouse.read(FACT_SALES)
        .join(warehouse.read(DIM_CUSTOMER), "customer_id", "left")
        .join(warehouse.read(DIM_PRODUCT), "product_id", "left")
        .join(warehouse.read(DIM_DATE), "order_date", "left")
        .groupBy("segment", "category", "order_year")
        .agg(F.count("*").alias("lines"), rounded_sum("sales").alias("total_sales"), rounded_sum("profit").alias("total_profit"))
    )


def customer_days(lines: DataFrame) -> DataFrame:
    """For each customer and order date, what the lines of that day say: the latest delivered value of each attribute."""
    df = normalize_columns(lines)
    dated = df.select("customer_id", convert("order_date", T.DateType()).alias("order_date"), "file_time", *TRACKED)
    latest = [F.max(F.when(F.col(a).isNotNull(), F.struct("file_time", F.col(a).alias("value")))).alias(a) for a in TRACKED]
    return dated.where("customer_id IS NOT NULL AND order_date IS NOT NULL").groupBy("customer_id", "order_date").agg(*latest)


def periods(days: DataFrame) -> DataFrame:
    """The `customer_days` of each customer as periods of equal values: valid_from, and valid_to, which is the next one's start.

    A customer has at most one row for each date, so windows over customers stay small, however many lines one has.
    """
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    held = days.select("customer_id", "order_date", *(F.last(f"{a}.value", ignorenulls=True).over(by_date).alias(a) for a in TRACKED))
    now = F.struct(*TRACKED)
    runs = held.withColumn("before", F.lag(now).over(by_date)).where(~now.eqNullSafe(F.col("before")))
    return runs.select("customer_id", *TRACKED, F.col("order_date").alias("valid_from"), F.lead("order_date").over(by_date).alias("valid_to"))


def add_to_history(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Takes a further export into the stored history and returns the periods.

    Stored days hold when each value was delivered, so late lines, repeated exports and
    exports in any order lead to the same history as a rebuild from all lines.
    """
    days = customer_days(lines)
    if warehouse.exists(CUSTOMER_DAYS):
        both = days.unionByName(warehouse.read(CUSTOMER_DAYS))
        days = both.groupBy("customer_id", "order_date").agg(*(F.max(a).alias(a) for a in TRACKED))
    warehouse.overwrite(days, CUSTOMER_DAYS)
    warehouse.overwrite(periods(warehouse.read(CUSTOMER_DAYS)), DIM_CUSTOMER_HISTORY)
    return warehouse.read(DIM_CUSTOMER_HISTORY)


def customer_attribute_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each customer's segment and address over time, from the export and then the re-export."""
    warehouse = Warehouse(spark, new_work_dir(spark, "history"))
    add_to_history(warehouse, read_feed(spark, raw_dir, ORDER_LINES))
    return add_to_history(warehouse, read_feed(spark, raw_dir, ORDER_LINES_RELOAD))


def value_at(days: DataFrame, history: DataFrame, attribute: str) -> DataFrame:
    """`days` (customer_id, order_date), each once, with the value of `attribute` in the period that holds the date.

    Period starts and days are sorted together, so no day is compared with a range.
    """
    starts = history.select("customer_id", F.col("valid_from").alias("order_date"), F.struct(F.col(attribute).alias("value")).alias("held"), F.lit(0).alias("asked"))
    asked = days.select("customer_id", "order_date", F.lit(None).cast(starts.schema["held"].dataType).alias("held"), F.lit(1).alias("asked"))
    latest = F.last("held", ignorenulls=True).over(Window.partitionBy("customer_id").orderBy("order_date", "asked"))
    return starts.unionByName(asked).withColumn("held", latest).where("asked = 1").select("customer_id", "order_date", F.col("held.value").alias(attribute))


def sales_by_segment_then(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Typed order lines by year and the segment that the customer belonged to on the order date.

    Lines are added up by customer, day and own segment first, so the join moves days, not lines.
    """
    days = lines.groupBy("customer_id", "order_date", F.col("segment").alias("own")).agg(
        F.count("*").alias("n"), *partial_sum("sales", "sales"), *partial_sum("profit", "profit")
    )
    asked = lines.where("customer_id IS NOT NULL AND order_date IS NOT NULL").select("customer_id", "order_date").distinct()
    found = with_calendar_columns(days.join(value_at(asked, history, "segment"), ["customer_id", "order_date"], "left"))
    return found.groupBy("segment", "order_year").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("own").eqNullSafe(F.col("segment")), 0).otherwise(F.col("n"))).alias("corrected_lines"),
        merge_sum("sales", EXACT.scale).alias("total_sales"), merge_sum("profit", EXACT.scale).alias("total_profit"),
    )


def sales_by_segment_at_order_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales by year and the segment of the time, with the history from both exports."""
    return sales_by_segment_then(silver_clean_orders(spark, raw_dir), customer_attribute_history(spark, raw_dir))


def _most_frequent_sql(key: str, attribute: str) -> str:
    return f"""
  SELECT {key}, first({attribute} ORDER BY n DESC, {attribute}) AS {attribute}
  FROM (SELECT {key}, {attribute}, count(*) AS n FROM silver WHERE {attribute} IS NOT NULL GROUP BY ALL)
  WHERE {key} IS NOT NULL GROUP BY {key}"""


STAR_SCHEMA_SQL = f"""
WITH silver AS ({SILVER_SQL}),
segments AS ({_most_frequent_sql("customer_id", "segment")}),
categories AS ({_most_frequent_sql("product_id", "category")})
SELECT s.segment, c.category, year(order_date)::INT AS order_year, count(*) AS lines,
  {money_sql("sales")} AS total_sales, {money_sql("profit")} AS total_profit
FROM silver LEFT JOIN segments s USING (customer_id) LEFT JOIN categories c USING (product_id)
GROUP BY s.segment, c.category, order_year
"""

_BOTH = ", ".join(["customer_id", "order_date", "file_time", *TRACKED])
_DATED = CLEAN_ORDERS_SQL.replace("order_id,", "order_id, file_time,", 1)
CUSTOMER_ATTRIBUTE_HISTORY_SQL = f"""
WITH lines AS (
  SELECT {_BOTH} FROM ({_DATED}) UNION ALL SELECT {_BOTH} FROM ({_DATED.replace("order_lines_raw", "order_lines_reload")})
),
days AS (
  SELECT customer_id, order_date,
    {", ".join(f"first({a} ORDER BY file_time DESC, {a} DESC) FILTER (WHERE {a} IS NOT NULL) AS {a}" for a in TRACKED)}
  FROM lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
),
held AS (
  SELECT customer_id, order_date, {", ".join(f"last_value({a} IGNORE NULLS) OVER w AS {a}" for a in TRACKED)}
  FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
),
changes AS (
  SELECT *, row_number() OVER w = 1 OR {" OR ".join(f"{a} IS DISTINCT FROM lag({a}) OVER w" for a in TRACKED)} AS changed
  FROM held WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
)
SELECT customer_id, {", ".join(TRACKED)}, order_date AS valid_from,
  lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS valid_to
FROM changes WHERE changed
"""

SALES_BY_SEGMENT_AT_ORDER_TIME_SQL = f"""
WITH history AS ({CUSTOMER_ATTRIBUTE_HISTORY_SQL}), lines AS ({CLEAN_ORDERS_SQL})
SELECT h.segment, year(l.order_date)::INT AS order_year, count(*) AS lines,
  count(*) FILTER (WHERE l.segment IS DISTINCT FROM h.segment) AS corrected_lines,
  {money_sql("sales", 18)} AS total_sales, {money_sql("profit", 18)} AS total_profit
FROM lines l LEFT JOIN history h
  ON l.customer_id = h.customer_id AND l.order_date >= h.valid_from AND (h.valid_to IS NULL OR l.order_date < h.valid_to)
GROUP BY h.segment, order_year
"""

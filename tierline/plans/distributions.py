"""Values that are distributed differently from before, and values far from the usual ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.functions.convert import convert
from tierline.functions.measures import EXACT, is_number, merge_sum, money_sql, partial_sum
from tierline.functions.names import normalize_columns
from tierline.plans.bronze import FIXED_LOAD_STAMP, with_stamp
from tierline.plans.silver import CLEAN_ORDERS_SQL, LENIENT, clean_orders, silver_clean_orders
from tierline.session import shared_root
from tierline.sources.feeds import ORDER_LINES, ORDER_LINES_RELOAD, read_feed

COMPARED = ["sales", "quantity", "discount", "profit", "order_date", "ship_date"]


def distribution_drift(current: DataFrame, reload: DataFrame, ranges: int = 200) -> DataFrame:
    """The exact Kolmogorov-Smirnov distance between two loads of typed order lines, for each compared column.

    Equal values are counted before the shuffle. The distinct values of a column are then dealt into
    ranges, so that no task has to sort a whole column.
    """
    shared_root(current.sparkSession)

    def values(lines: DataFrame, load: str) -> DataFrame:
        number = lambda c: (F.unix_date(c) if c.endswith("_date") else F.col(c)).cast("double")
        cells = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), number(c).alias("value")) for c in COMPARED)))
        found = lines.select(cells.alias("cell")).select("cell.*").where(is_number(F.col("value")))
        return found.select("*", *(F.lit(int(load == name)).alias(name) for name in ("current", "reload")))

    both = values(current, "current").unionByName(values(reload, "reload"))
    counts = both.groupBy("column_name", "value").agg(F.sum("current").alias("current"), F.sum("reload").alias("reload")).checkpoint()
    limits = F.percentile_approx("value", [i / ranges for i in range(1, ranges)], 10 * ranges).alias("limits")
    # One row for each column.
    limits = F.broadcast(counts.groupBy("column_name").agg(limits))
    placed = counts.join(limits, "column_name").withColumn("range", F.size(F.filter("limits", lambda limit: limit < F.col("value")))).drop("limits")

    sizes = placed.groupBy("column_name", "range").agg(F.sum("current").alias("c"), F.sum("reload").alias("r"))
    column = Window.partitionBy("column_name")
    ahead = sizes.select(
        "column_name", "range",
        *((F.sum(c).over(column.orderBy("range")) - F.col(c)).alias(f"{c}_ahead") for c in "cr"),
        *(F.sum(c).over(column).alias(f"{c}_all") for c in "cr"),
    )
    up_to = Window.partitionBy("column_name", "range").orderBy("value")
    share = lambda name, c: F.try_divide(F.col(f"{c}_ahead") + F.sum(name).over(up_to), F.col(f"{c}_all"))
    apart = placed.join(ahead, ["column_name", "range"]).select("column_name", "c_all", "r_all", F.abs(share("current", "c") - share("reload", "r")).alias("apart"))
    found = apart.groupBy("column_name").agg(F.max("c_all").alias("c"), F.max("r_all").alias("r"), F.max("apart").alias("distance"))
    names = current.sparkSession.createDataFrame([(c,) for c in COMPARED], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("c", F.lit(0)).alias("current_values"), F.coalesce("r", F.lit(0)).alias("reload_values"), "distance"
    )


def reload_distribution_drift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How far the re-export's values are distributed differently from the export's."""
    reload = clean_orders(with_stamp(read_feed(spark, raw_dir, ORDER_LINES_RELOAD), FIXED_LOAD_STAMP), LENIENT)
    return distribution_drift(silver_clean_orders(spark, raw_dir), reload)


def prices_far_from_usual(raw_lines: DataFrame, most_deviations: float = 5, least_deviation: float = 0.01) -> DataFrame:
    """Raw order lines whose unit price before discount is far from the median price of the product.

    Far means more than `most_deviations` times the median deviation of the product's prices, or
    that part of its price given by `least_deviation` if that is more. Medians come from quantile
    sketches, whose rank is off by at most 0.1% of a product's lines; below 1,000 lines they are exact.
    """
    df = normalize_columns(raw_lines)
    lines = df.select(
        "product_id", convert("row_id", T.IntegerType()).alias("row_id"), "order_id", "source_file",
        *(convert(c, T.DoubleType()).alias(c) for c in ("sales", "discount")), convert("quantity", T.IntegerType()).alias("quantity"),
    ).where("product_id IS NOT NULL AND quantity <> 0 AND discount <> 1").where(is_number(F.col("sales")) & is_number(F.col("discount")))
    price = (F.col("sales") / (F.col("quantity") * (1 - F.col("discount")))).alias("price")
    priced = lines.select("product_id", "row_id", "order_id", "source_file", price)
    median = lambda value: F.percentile_approx(value, 0.5, 1000)
    typical = priced.groupBy("product_id").agg(median("price").alias("typical_price"))
    apart = F.abs(F.col("price") - F.col("typical_price"))
    usual = priced.join(typical, "product_id").groupBy("product_id", "typical_price").agg(median(apart).alias("deviation"))
    limit = most_deviations * F.greatest("deviation", least_deviation * F.abs("typical_price"))
    return priced.join(usual, "product_id").where(apart > limit).drop("deviation")


def unusual_prices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines of the export and the re-export that were sold at an unusual price."""
    lines, reload = (read_feed(spark, raw_dir, name) for name in (ORDER_LINES, ORDER_LINES_RELOAD))
    return prices_far_from_usual(lines.unionByName(reload, allowMissingColumns=True))


def sales_completeness(lines: DataFrame) -> DataFrame:
    """How much of each order month's final sales was known after each later month's deliveries.

    `lines` are typed and have the `file_time` of their export. Months are those of UTC.
    """
    delivered = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("file_time") / 86400).cast("int")), "month").alias("delivered")
    months = lines.where("order_date IS NOT NULL").groupBy(F.trunc("order_date", "month").alias("order_month"), delivered).agg(
        F.count("*").alias("lines"), *partial_sum("sales", "sales")
    )
    deliveries = months.groupBy("order_month").agg(F.collect_set("delivered").alias("deliveries"))
    # Each delivery counts towards itself and the later ones of its order month.
    later = F.explode(F.filter("deliveries", lambda month: month >= F.col("delivered"))).alias("known_at")
    known = months.join(deliveries, "order_month").select(*months.columns, later).groupBy("order_month", "known_at").agg(
        F.sum("lines").alias("known_lines"), merge_sum("sales", EXACT.scale).alias("known_sales")
    )
    final = months.groupBy("order_month").agg(merge_sum("sales", EXACT.scale).alias("final_sales"))
    number = lambda month: 12 * F.year(month) + F.month(month)
    return known.join(final, "order_month").select(
        "order_month", (number("known_at") - number("order_month")).alias("months_after"), "known_lines", "known_sales", "final_sales",
        F.try_divide("known_sales", "final_sales").alias("known_share"),
    )


def monthly_sales_completeness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How far fresh monthly sales can be trusted."""
    raw = normalize_columns(read_feed(spark, raw_dir, ORDER_LINES))
    return sales_completeness(raw.select("file_time", convert("order_date", T.DateType()).alias("order_date"), convert("sales", T.DoubleType()).alias("sales")))


_LOADS = f"SELECT 'current' AS load, * FROM ({CLEAN_ORDERS_SQL}) UNION ALL SELECT 'reload', * FROM ({CLEAN_ORDERS_SQL.replace('order_lines_raw', 'order_lines_reload')})"


def _drift_sql(column: str) -> str:
    number = f"{column} - DATE '1970-01-01'" if column.endswith("_date") else column
    return f"""
SELECT '{column}' AS column_name, max(c_all)::BIGINT AS current_values, max(r_all)::BIGINT AS reload_values, max(abs(c / nullif(c_all, 0) - r / nullif(r_all, 0))) AS distance
FROM (
  SELECT count(*) FILTER (WHERE load = 'current') OVER up_to AS c, count(*) FILTER (WHERE load = 'reload') OVER up_to AS r,
    count(*) FILTER (WHERE load = 'current') OVER () AS c_all, count(*) FILTER (WHERE load = 'reload') OVER () AS r_all
  FROM (SELECT load, ({number})::DOUBLE AS value FROM loads) WHERE value IS NOT NULL AND NOT isnan(value)
  WINDOW up_to AS (ORDER BY value)
)"""


RELOAD_DISTRIBUTION_DRIFT_SQL = f"WITH loads AS ({_LOADS}) {' UNION ALL '.join(map(_drift_sql, COMPARED))}"

MONTHLY_SALES_COMPLETENESS_SQL = f"""
WITH lines AS (
  SELECT date_trunc('month', order_date)::DATE AS order_month, date_trunc('month', file_time)::DATE AS delivered, sales
  FROM ({CLEAN_ORDERS_SQL.replace("order_id,", "order_id, file_time,", 1)}) WHERE order_date IS NOT NULL
),
final AS (SELECT order_month, {money_sql("sales", 18)} AS final_sales FROM lines GROUP BY order_month),
known AS (
  SELECT d.order_month, d.delivered, count(*) AS known_lines, {money_sql("sales", 18)} AS known_sales
  FROM (SELECT DISTINCT order_month, delivered FROM lines) d JOIN lines l ON l.order_month = d.order_month AND l.delivered <= d.delivered
  GROUP BY ALL
)
SELECT order_month, date_diff('month', order_month, delivered)::INT AS months_after, known_lines, known_sales, final_sales,
  known_sales / nullif(final_sales, 0) AS known_share
FROM known JOIN final USING (order_month)
"""

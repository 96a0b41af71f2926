"""Who the customers are, how many are active, and how long they stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.operators.components import connected_components
from tierline.plans.reports import SKETCH_LG_K
from tierline.plans.silver import CLEAN_ORDERS_SQL, silver_clean_orders
from tierline.session import shared_root

# Names up to this length are compared by what is left of them after deletions, longer ones by their parts.
LONG_NAME = 40


def _shorter_by(texts: Column, deletions: int) -> Column:
    """An array of texts, and all that deleting up to `deletions` characters makes of them."""
    for _ in range(deletions):
        cut = lambda text: F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1))),
            lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)),
        )
        texts = F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, cut))))
    return texts


def _parts(name: Column, max_edits: int) -> tuple[Column, Column]:
    """Keys of a long name as the one that is found, and as the one that searches.

    A name is cut into one part more than there may be edits, so one part is unchanged in any
    name that near, moved by no more than `max_edits` characters.
    """
    n = max_edits + 1
    length = F.char_length(name)

    def part(number: int, whole: Column, moved: int) -> Column:
        size = F.floor(whole / n).cast("int")
        start = F.lit(1 + moved) + number * size
        text = F.substr(name, F.greatest(start, F.lit(1)), size if number < max_edits else whole - max_edits * size)
        return F.concat_ws(":", F.lit(number), whole, text)

    found = F.array(*(part(i, length, 0) for i in range(n)))
    near = range(-max_edits, max_edits + 1)
    return found, F.array_distinct(F.array(*(part(i, length + change, moved) for i in range(n) for change in near for moved in near)))


def similar_names(names: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs (a, b) of ids in `names` (id, state, name) of one state whose names are at most `max_edits` apart.

    Names are only compared if they share a key: a text that both become by deletions, or for
    long names an unchanged part. Any names that near share one, so no pair is missed.
    """
    name = F.col("name")
    short = names.where(F.char_length(name) <= LONG_NAME).select("*", F.explode(_shorter_by(F.array(name), max_edits)).alias("key"))
    found, searching = _parts(name, max_edits)
    long = names.where(F.char_length(name) > LONG_NAME - max_edits)

    def pairs(left: DataFrame, right: DataFrame, each_once: Column | bool) -> DataFrame:
        hashed = F.xxhash64("state", "key").alias("key")
        left = left.select(hashed, F.col("id").alias("a"), F.col("state").alias("state_a"), F.col("name").alias("name_a"))
        right = right.select(hashed, F.col("id").alias("b"), F.col("state").alias("state_b"), F.col("name").alias("name_b"))
        near = F.levenshtein("name_a", "name_b", max_edits) >= 0
        return left.join(right, "key").where(each_once & (F.col("state_a") == F.col("state_b")) & near).select("a", "b")

    by_parts = pairs(long.select("*", F.explode(found).alias("key")), long.select("*", F.explode(searching).alias("key")), F.col("name_a") != F.col("name_b"))
    return pairs(short, short, F.col("name_a") < F.col("name_b")).unionByName(by_parts).distinct()


def identity_groups(lines: DataFrame, max_edits: int = 2) -> DataFrame:
    """Each customer with the group of customers who have nearly the same name in the same state.

    `group_id` is the smallest customer_id of the group. Customers with the very same name and state
    are tied to the smallest of them, and only distinct names are compared.
    """
    shared_root(lines.sparkSession)
    name = F.trim(F.regexp_replace(F.lower("customer_name"), " +", " ")).alias("name")
    named = lines.where("customer_id IS NOT NULL").select("customer_id", "state", name).distinct().checkpoint()
    usable = named.where("state IS NOT NULL AND name <> ''")
    names = usable.groupBy("state", "name").agg(F.min("customer_id").alias("id")).checkpoint()
    same = usable.join(names, ["state", "name"]).select(F.col("customer_id").alias("a"), F.col("id").alias("b"))
    groups = connected_components(same.unionByName(similar_names(names, max_edits)))
    customers = named.select("customer_id").distinct().join(groups.withColumnRenamed("id", "customer_id"), "customer_id", "left")
    found = customers.select("customer_id", F.coalesce("component", "customer_id").alias("group_id"))
    return found.join(found.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select("customer_id", "group_id", "group_size")


def customer_identity_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers who are probably registered more than once."""
    return identity_groups(silver_clean_orders(spark, raw_dir))


def active_customers(lines: DataFrame, months: int = 12) -> DataFrame:
    """Estimated distinct customers of the last `months` calendar months, for each region and month with lines.

    Customers are put into one sketch for each region and month; every sketch then counts towards
    the months after it. The estimate is usually within 1% of the exact count.
    """
    month = F.trunc("order_date", "month").alias("active")
    sketches = lines.where("order_date IS NOT NULL").groupBy("region", month).agg(F.hll_sketch_agg("customer_id", SKETCH_LG_K).alias("sketch"))
    later = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months("active", i))).alias("month")
    return (
        sketches.select("*", later)
        .groupBy("region", "month")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("active_customers"), F.bool_or(F.col("active") == F.col("month")).alias("has_lines"))
        .where("has_lines")
        .drop("has_lines")
    )


def rolling_active_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The size of the customer base: customers active within a year, by region and month."""
    return active_customers(silver_clean_orders(spark, raw_dir))


def survival(lines: DataFrame, gap_days: int = 365) -> DataFrame:
    """The share of customers still active so many days after their first order (Kaplan-Meier).

    A customer lapses with the first order that is followed by more than `gap_days` without one.
    Those who have not lapsed count as at risk up to their last order.
    """
    dated = lines.where("order_date IS NOT NULL")
    latest = F.lit(dated.agg(F.max("order_date")).first()[0]).cast("date")
    # Distinct days, so that even a customer with most of the lines is a small group.
    days = dated.where("customer_id IS NOT NULL").select("customer_id", "order_date").distinct()
    following = F.coalesce(F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date")), latest)
    last_before_gap = F.when(F.datediff(following, "order_date") > gap_days, F.col("order_date"))
    customers = days.withColumn("lapse", last_before_gap).groupBy("customer_id").agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last"), F.min("lapse").alias("lapse")
    )
    duration = F.datediff(F.coalesce("lapse", "last"), "first").alias("days")
    durations = customers.groupBy(duration).agg(F.count("*").alias("n"), F.count("lapse").alias("lapsed"))
    # One row for each duration in days, so a single task can order them.
    at_risk = F.sum("n").over(Window.orderBy(F.desc("days")))
    share = F.product(1 - F.col("lapsed") / F.col("at_risk")).over(Window.orderBy("days"))
    return durations.withColumn("at_risk", at_risk).withColumn("survival", share).where("lapsed > 0").select("days", "at_risk", "lapsed", "survival")


def customer_survival(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How long customers stay active after their first order."""
    return survival(silver_clean_orders(spark, raw_dir))


# Exact counts, which the estimates are compared with.
ROLLING_ACTIVE_CUSTOMERS_SQL = f"""
WITH lines AS (SELECT region, customer_id, date_trunc('month', order_date)::DATE AS month FROM ({CLEAN_ORDERS_SQL}) WHERE order_date IS NOT NULL),
months AS (SELECT DISTINCT region, month FROM lines)
SELECT m.region, m.month, count(DISTINCT l.customer_id)::DOUBLE AS active_customers
FROM months m JOIN lines l ON l.region IS NOT DISTINCT FROM m.region AND l.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
GROUP BY ALL
"""

CUSTOMER_SURVIVAL_SQL = f"""
WITH lines AS (SELECT DISTINCT customer_id, order_date FROM ({CLEAN_ORDERS_SQL}) WHERE order_date IS NOT NULL),
gaps AS (
  SELECT *, coalesce(lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), (SELECT max(order_date) FROM lines)) - order_date > 365 AS lapses
  FROM lines WHERE customer_id IS NOT NULL
),
customers AS (
  SELECT bool_or(lapses) AS lapsed, coalesce(min(order_date) FILTER (WHERE lapses), max(order_date)) - min(order_date) AS days
  FROM gaps GROUP BY customer_id
),
steps AS (
  SELECT d.days, (SELECT count(*) FROM customers c WHERE c.days >= d.days) AS at_risk, count(*) AS lapsed
  FROM customers d WHERE lapsed GROUP BY d.days
)
SELECT days::INT AS days, at_risk, lapsed, product(1 - lapsed / at_risk) OVER (ORDER BY days) AS survival FROM steps
"""

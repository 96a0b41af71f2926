"""Silver: typed, enriched order lines, one row per delivered line.

- `clean_orders` renames the columns to snake case and converts them with one
  fixed projection; extra columns are dropped, a missing one is an error.
- `clean_returns` reduces the return marks to the set of returned order ids.
- `clean_people` turns the manager list into a lookup with one row per region and
  refuses a region with two managers (it would multiply that region's lines).
- `enrich` flags every line of a returned order and attaches the region's manager.
  Neither join loses or multiplies a line.

`enrich_as_written` reproduces the legacy job's literal result, defects included, so
its reports can be compared during a migration: it keeps (order, marker) pairs as
distinct marks, compares the marker with `yes` case-sensitively after the join and
never dedupes the manager list.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.functions.convert import convert, convert_strict
from tierline.functions.names import normalize_columns, rename_columns
from tierline.operators.joins import flag_matches, lookup_join, require_unique_lookup
from tierline.plans.bronze import FIXED_LOAD_STAMP, STAMP_SQL, with_stamp
from tierline.schemas import ORDER_COLUMNS, ORDER_TYPES, SILVER_COLUMNS, STAMP
from tierline.session import new_work_dir
from tierline.sources.feeds import ORDER_LINES, REGION_MANAGERS, RETURN_MARKS, read_feed
from tierline.sources.snapshots import VersionedTable

SILVER_TABLE = "silver_orders_enriched"

STRICT = "fail"
LENIENT = "null"

RETURNED_MARKER = "yes"


def clean_orders(bronze_orders: DataFrame, on_error: str = STRICT, keep: Sequence[str] = ()) -> DataFrame:
    """The 21 typed business columns, the load stamp and the columns in `keep`; no filter, no dedupe.

    `on_error="fail"` makes the query fail on the first value that does not
    convert; `on_error="null"` turns such values into NULL.
    """
    if on_error not in (STRICT, LENIENT):
        raise ValueError(f"on_error must be {STRICT!r} or {LENIENT!r}")
    to_type = convert_strict if on_error == STRICT else convert
    df = normalize_columns(bronze_orders)
    return df.select(
        *[to_type(c, ORDER_TYPES.get(c, T.StringType())).alias(c) for c in ORDER_COLUMNS],
        F.col(STAMP),
        *keep,
    )


def _marks(bronze_returns: DataFrame) -> DataFrame:
    df = rename_columns(normalize_columns(bronze_returns), {"returned": "is_returned"})
    return df.select(
        F.col("order_id").cast("string"), F.col("is_returned").cast("string")
    ).where(F.lower(F.col("is_returned")) == RETURNED_MARKER)


def clean_returns(bronze_returns: DataFrame) -> DataFrame:
    """Distinct order ids with a mark reading `yes` in any case (no trimming)."""
    return _marks(bronze_returns).select("order_id").distinct()


def _people(bronze_people: DataFrame) -> DataFrame:
    df = rename_columns(normalize_columns(bronze_people), {"person": "regional_manager"})
    return df.select(
        F.col("regional_manager").cast("string"), F.col("region").cast("string")
    )


def clean_people(bronze_people: DataFrame) -> DataFrame:
    """One (regional_manager, region) row per region, with its only named manager or NULL.

    Rows without a region match no line and are kept, one per manager. Raises
    `DuplicateLookupKey` when a region has two different named managers.
    """
    people = _people(bronze_people)
    require_unique_lookup(people, "region", "regional_manager")
    unplaced = F.when(F.col("region").isNull(), F.col("regional_manager"))
    return people.groupBy("region", unplaced).agg(F.max("regional_manager").alias("regional_manager")).select("regional_manager", "region")


def enrich(orders: DataFrame, returns: DataFrame, people: DataFrame) -> DataFrame:
    """Flag returned lines and attach managers; as many rows as `orders`."""
    flagged = flag_matches(orders, returns, on="order_id", flag="is_returned")
    return lookup_join(flagged, people, on="region").select(*SILVER_COLUMNS)


def enrich_as_written(
    orders: DataFrame, bronze_returns: DataFrame, bronze_people: DataFrame
) -> DataFrame:
    """The legacy job's silver: one copy per distinct `yes`-like marker text of the
    line's order and per manager row of its region; flagged only for lower-case `yes`."""
    marks = _marks(bronze_returns).distinct()
    people = _people(bronze_people)
    joined = lookup_join(orders.join(marks, on="order_id", how="left"), people, on="region")
    return joined.withColumn(
        "is_returned",
        F.when(F.col("is_returned") == RETURNED_MARKER, F.lit(True)).otherwise(F.lit(False)),
    ).select(*SILVER_COLUMNS)


def build_silver(
    bronze_orders: DataFrame,
    bronze_returns: DataFrame,
    bronze_people: DataFrame,
    on_error: str = LENIENT,
) -> DataFrame:
    """Silver from the three bronze tables (checks the manager lookup first)."""
    people = clean_people(bronze_people)
    return enrich(clean_orders(bronze_orders, on_error), clean_returns(bronze_returns), people)


def silver_from_feeds(
    spark: SparkSession,
    raw_dir: str,
    ingested_at: datetime | None = None,
    orders_feed: str = ORDER_LINES,
    as_written: bool = False,
) -> DataFrame:
    """Silver computed straight from the raw feeds, without storing bronze.

    Lines are stamped with `ingested_at`, or with the current time when it is None.
    """
    orders = with_stamp(read_feed(spark, raw_dir, orders_feed), ingested_at)
    returns = read_feed(spark, raw_dir, RETURN_MARKS)
    people = read_feed(spark, raw_dir, REGION_MANAGERS)
    if as_written:
        return enrich_as_written(clean_orders(orders, LENIENT), returns, people)
    return build_silver(orders, returns, people)


def write_silver(table: VersionedTable, silver: DataFrame) -> int:
    """Store silver as a new version, merging new columns into the table schema."""
    return table.write(silver, merge_schema=True)


def silver_clean_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed order lines in lenient mode (unconvertible values become NULL)."""
    orders = with_stamp(read_feed(spark, raw_dir, ORDER_LINES), FIXED_LOAD_STAMP)
    return clean_orders(orders, LENIENT)


def silver_clean_returns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The set of returned order ids."""
    return clean_returns(read_feed(spark, raw_dir, RETURN_MARKS))


def silver_clean_people(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The region-to-manager lookup."""
    return clean_people(read_feed(spark, raw_dir, REGION_MANAGERS))


def silver_orders_enriched(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build silver from the feeds, store it as a new version and return that version."""
    table = VersionedTable(spark, f"{new_work_dir(spark, 'silver')}/{SILVER_TABLE}")
    version = write_silver(table, silver_from_feeds(spark, raw_dir, FIXED_LOAD_STAMP))
    return table.read_version(version)


def silver_orders_enriched_as_written(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver exactly as the legacy job computes it, duplicated lines included."""
    return silver_from_feeds(spark, raw_dir, FIXED_LOAD_STAMP, as_written=True)


# DuckDB statements over the raw feeds (registered as views under their names) that
# state what the queries above return.

CLEAN_ORDERS_SQL = f"""
SELECT
  CASE WHEN regexp_full_match(row_id, ' *[+-]?[0-9]+ *') THEN try_cast(trim(row_id) AS INTEGER) END AS row_id,
  order_id,
  CASE WHEN regexp_full_match(order_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
       THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END AS order_date,
  CASE WHEN regexp_full_match(ship_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
       THEN CAST(try_strptime(ship_date, '%m/%d/%Y') AS DATE) END AS ship_date,
  ship_mode, customer_id, customer_name, segment, country, city, state, postal_code,
  region, product_id, category, sub_category, product_name,
  CASE WHEN regexp_full_match(sales, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') OR sales = 'NaN'
       THEN try_cast(sales AS DOUBLE) END AS sales,
  CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+ *') THEN try_cast(trim(quantity) AS INTEGER) END AS quantity,
  CASE WHEN regexp_full_match(discount, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') OR discount = 'NaN'
       THEN try_cast(discount AS DOUBLE) END AS discount,
  CASE WHEN regexp_full_match(profit, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') OR profit = 'NaN'
       THEN try_cast(profit AS DOUBLE) END AS profit,
  {STAMP_SQL} AS _ingestion_timestamp
FROM order_lines_raw
"""

RETURNED_ORDERS_SQL = """
SELECT DISTINCT order_id FROM return_marks_raw WHERE lower(returned) = 'yes'
"""

MANAGER_LOOKUP_SQL = """
SELECT max(person) AS regional_manager, region FROM region_managers_raw
GROUP BY region, CASE WHEN region IS NULL THEN person END
"""

SILVER_SQL = f"""
WITH clean_orders AS ({CLEAN_ORDERS_SQL}),
returned AS ({RETURNED_ORDERS_SQL}),
people AS ({MANAGER_LOOKUP_SQL})
SELECT o.region, o.order_id, o.row_id, o.order_date, o.ship_date, o.ship_mode,
       o.customer_id, o.customer_name, o.segment, o.country, o.city, o.state,
       o.postal_code, o.product_id, o.category, o.sub_category, o.product_name,
       o.sales, o.quantity, o.discount, o.profit, o._ingestion_timestamp,
       r.order_id IS NOT NULL AS is_returned, p.regional_manager
FROM clean_orders o
LEFT JOIN returned r ON o.order_id = r.order_id
LEFT JOIN people p ON o.region = p.region
"""

SILVER_AS_WRITTEN_SQL = f"""
WITH clean_orders AS ({CLEAN_ORDERS_SQL}),
marks AS (SELECT DISTINCT order_id, returned FROM return_marks_raw WHERE lower(returned) = 'yes'),
people AS (SELECT person AS regional_manager, region FROM region_managers_raw)
SELECT o.region, o.order_id, o.row_id, o.order_date, o.ship_date, o.ship_mode,
       o.customer_id, o.customer_name, o.segment, o.country, o.city, o.state,
       o.postal_code, o.product_id, o.category, o.sub_category, o.product_name,
       o.sales, o.quantity, o.discount, o.profit, o._ingestion_timestamp,
       coalesce(m.returned = 'yes', false) AS is_returned, p.regional_manager
FROM clean_orders o
LEFT JOIN marks m ON o.order_id = m.order_id
LEFT JOIN people p ON o.region = p.region
"""


def with_silver(sql: str, as_written: bool = False) -> str:
    """Prefix a statement over a relation named `silver` with its definition."""
    return f"WITH silver AS ({SILVER_AS_WRITTEN_SQL if as_written else SILVER_SQL})\n{sql}"

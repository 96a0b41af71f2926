"""Load-quality reports over the raw order-line feed and its lookups.

All reports reuse the silver conversion rules (`functions.convert`), so a value
reported as bad is exactly one that silver would turn into NULL. Per-value reports
unpivot the converted columns inside one projection (an array of structs that is
filtered and exploded), which needs no shuffle. Profiles aggregate in two stages,
first per (column, value) and then per column, so a column with a single repeated
value still combines map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.functions.calendar import month_index, utc_date
from tierline.functions.convert import convert, fails_conversion
from tierline.functions.measures import money_sql, rounded_sum
from tierline.functions.names import normalized_names
from tierline.operators.joins import lookup_join
from tierline.plans.bronze import FIXED_LOAD_STAMP, with_stamp
from tierline.plans.silver import (
    CLEAN_ORDERS_SQL,
    LENIENT,
    RETURNED_ORDERS_SQL,
    build_silver,
    clean_orders,
    clean_returns,
    silver_from_feeds,
    with_silver,
    write_silver,
)
from tierline.schemas import CONVERTED_COLUMNS, ORDER_COLUMNS, ORDER_TYPES
from tierline.session import new_work_dir
from tierline.sources.feeds import (
    ORDER_LINES,
    ORDER_LINES_RELOAD,
    REGION_MANAGERS,
    RETURN_MARKS,
    read_feed,
)
from tierline.sources.snapshots import VersionedTable
from tierline.sources.tables import Warehouse

QUARANTINE_TABLE = "quarantine_order_lines"

# Text that counts as blank: empty or white space only.
BLANK_PATTERN = r"^[ \t\n\r\f]*$"


def _fails(c: str):
    return fails_conversion(c, ORDER_TYPES.get(c, T.StringType()))


def bad_values(raw_orders: DataFrame) -> DataFrame:
    """One row per non-NULL value that fails its column's conversion."""
    checks = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(c).alias("raw_value"),
                _fails(c).alias("bad"),
            )
            for c in CONVERTED_COLUMNS
        ]
    )
    return (
        raw_orders.select(
            F.col("row_id").alias("row_id_text"),
            F.col("source_file"),
            F.explode(F.filter(checks, lambda s: s["bad"])).alias("v"),
        )
        .select("row_id_text", "v.column", "v.raw_value", "source_file")
    )


def bad_columns(raw_orders: DataFrame) -> DataFrame:
    """`raw_orders` plus `bad_columns`: the failing column names, comma-joined, or ''."""
    names = [F.when(_fails(c), F.lit(c)) for c in CONVERTED_COLUMNS]
    return raw_orders.withColumn("bad_columns", F.concat_ws(",", *names))


def split_quarantine(raw_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good raw rows, bad raw rows with `bad_columns`); together they are the input."""
    tagged = bad_columns(raw_orders)
    good = tagged.where(F.col("bad_columns") == "").drop("bad_columns")
    bad = tagged.where(F.col("bad_columns") != "")
    return good, bad


def quarantine_load(
    spark: SparkSession, raw_dir: str, warehouse: Warehouse, ingested_at=FIXED_LOAD_STAMP
) -> DataFrame:
    """Write unconvertible lines to the quarantine table and only the good lines to
    a new silver version; return the quarantined rows."""
    raw = read_feed(spark, raw_dir, ORDER_LINES)
    good, bad = split_quarantine(raw)
    warehouse.overwrite(bad, QUARANTINE_TABLE)
    silver = build_silver(
        with_stamp(good, ingested_at),
        read_feed(spark, raw_dir, RETURN_MARKS),
        read_feed(spark, raw_dir, REGION_MANAGERS),
    )
    write_silver(VersionedTable(spark, warehouse.path("silver_orders_enriched")), silver)
    return warehouse.read(QUARANTINE_TABLE)


def column_null_profile(raw_orders: DataFrame) -> DataFrame:
    """Per business column: rows, NULLs, blanks, unconvertible values, distinct values.

    All but the distinct values are counted in one pass without a shuffle of rows. Distinct
    values are told apart by 128 bits of hash, so long texts are not shuffled.
    """
    found = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(c).alias("column"),
            F.count("*").alias("rows"),
            F.count_if(F.col(c).isNull()).alias("nulls"),
            F.count_if(F.col(c).rlike(BLANK_PATTERN)).alias("blank"),
            F.count_if(_fails(c) if c in CONVERTED_COLUMNS else F.lit(False)).alias("bad"),
        )
        for i, c in enumerate(ORDER_COLUMNS)
    ]
    counts = raw_orders.agg(F.array(*found).alias("found")).select(F.explode("found").alias("found")).select("found.*")
    hashes = [F.when(F.col(c).isNotNull(), F.struct(F.lit(i).alias("position"), F.xxhash64(c), F.xxhash64(F.lit(i), c))) for i, c in enumerate(ORDER_COLUMNS)]
    values = raw_orders.select(F.explode(F.array_compact(F.array(*hashes))).alias("value")).distinct()
    distinct = values.groupBy("value.position").agg(F.count("*").alias("distinct_values"))
    return counts.join(distinct, "position", "left").orderBy("position").select(
        "column", "rows", "nulls", "blank", "bad", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values")
    )


def duplicate_order_lines(raw_orders: DataFrame) -> DataFrame:
    """Groups of lines equal in all 21 business columns that arrived more than once.

    Lines are told apart by their ids and 128 bits of hash over all columns, so that only
    these are shuffled. The hash skips NULLs, so it also takes in which columns are NULL.
    """
    values = [part for c in ORDER_COLUMNS for part in (F.col(c).isNull(), F.col(c))]
    line = ["row_id", "order_id", "hash", "second_hash"]
    hashed = raw_orders.select(
        "row_id", "order_id", "source_file", F.xxhash64(*values).alias("hash"), F.xxhash64(F.lit(1), *values).alias("second_hash")
    )
    per_file = hashed.groupBy(*line, "source_file").agg(F.count("*").alias("n"))
    return (
        per_file.groupBy(*line)
        .agg(F.sum("n").cast("long").alias("copies"), F.count("source_file").alias("files"))
        .where(F.col("copies") > 1)
        .select(
            F.col("row_id").alias("row_id_text"),
            F.col("order_id").alias("order_id_text"),
            "copies",
            "files",
        )
    )


def late_arrivals(raw_orders: DataFrame, allowed_months: int = 1) -> DataFrame:
    """Per export file, the lines that arrived more than `allowed_months` after their
    order month (order dates converted as in silver; unparseable dates skipped)."""
    order_date = convert("order_date", T.DateType())
    months_late = month_index(utc_date("file_time")) - month_index(order_date)
    return (
        raw_orders.select("source_file", "file_time", months_late.alias("months_late"))
        .where(F.col("months_late") > allowed_months)
        .groupBy("source_file")
        .agg(
            F.min("file_time").alias("file_time"),
            F.count(F.lit(1)).alias("late_lines"),
            F.max("months_late").cast("int").alias("max_months_late"),
        )
    )


def export_file_summary(raw_orders: DataFrame) -> DataFrame:
    """Per export file: time, lines, distinct orders, order-date range, bad dates."""
    order_date = convert("order_date", T.DateType())
    return (
        raw_orders.select(
            "source_file",
            "file_time",
            "order_id",
            order_date.alias("converted_date"),
            _fails("order_date").alias("bad_date"),
        )
        .groupBy("source_file")
        .agg(
            F.min("file_time").alias("file_time"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            F.min("converted_date").alias("min_order_date"),
            F.max("converted_date").alias("max_order_date"),
            F.count_if("bad_date").alias("bad_dates"),
        )
    )


def _fold(c: str):
    return F.lower(F.trim(F.col(c)))


def region_name_variants(raw_orders: DataFrame, raw_people: DataFrame) -> DataFrame:
    """Line regions that miss a manager only by case or surrounding spaces."""
    line_regions = (
        raw_orders.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    manager_regions = raw_people.where(F.col("region").isNotNull()).select("region").distinct()
    canonical = manager_regions.groupBy(_fold("region").alias("folded")).agg(
        F.min("region").alias("canonical")
    )
    unmatched = line_regions.join(manager_regions, on="region", how="left_anti")
    return lookup_join(
        unmatched.withColumn("folded", _fold("region")), canonical, on="folded"
    ).where(F.col("canonical").isNotNull()).select("region", "canonical", "lines")


def manager_conflicts(raw_people: DataFrame) -> DataFrame:
    """Regions with two or more distinct named managers (the silver load would fail)."""
    return (
        raw_people.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.count_distinct("person").alias("managers"))
        .where(F.col("managers") >= 2)
    )


def returns_without_orders(clean_orders_df: DataFrame, raw_returns: DataFrame) -> DataFrame:
    """Returned order ids that match no order line, with their number of marks.

    The line ids are first reduced to those in the returned set (a semi-join with
    the returned set as its build side), so the full line table is never shuffled
    for the comparison.
    """
    returned = clean_returns(raw_returns).where(F.col("order_id").isNotNull())
    matched = (
        clean_orders_df.select("order_id").join(returned, on="order_id", how="left_semi").distinct()
    )
    orphans = returned.join(matched, on="order_id", how="left_anti")
    marks = raw_returns.groupBy("order_id").agg(F.count(F.lit(1)).alias("marks"))
    return orphans.join(marks, on="order_id", how="left")


def lines_without_manager(silver: DataFrame) -> DataFrame:
    """Silver lines without a regional manager, counted per region value."""
    return (
        silver.where(F.col("regional_manager").isNull())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("lines"), rounded_sum("sales").alias("sales"))
    )


def reload_quality_comparison(export_orders: DataFrame, reload_orders: DataFrame) -> DataFrame:
    """Per business column: NULL and bad-value rates of a re-export against the export.

    `worse` is true when the re-export has a higher NULL or bad-value rate for the
    column, the sign that it should not become the current silver version.
    """
    def rates(df: DataFrame, prefix: str) -> DataFrame:
        counts = df.agg(
            F.count("*").alias("rows"),
            *(F.struct(F.count_if(F.col(c).isNull()).alias("nulls"), F.count_if(_fails(c)).alias("bad")).alias(c) for c in ORDER_COLUMNS),
        )
        columns = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("found")) for c in ORDER_COLUMNS)))
        return counts.select("rows", columns.alias("of")).select(
            "of.column",
            F.try_divide(F.col("of.found.nulls"), F.col("rows")).alias(f"{prefix}_null_rate"),
            F.try_divide(F.col("of.found.bad"), F.col("rows")).alias(f"{prefix}_bad_rate"),
        )

    joined = rates(export_orders, "export").join(rates(reload_orders, "reload"), on="column")
    worse = (F.col("reload_null_rate") > F.col("export_null_rate")) | (
        F.col("reload_bad_rate") > F.col("export_bad_rate")
    )
    names = [f"{side}_{kind}_rate" for side in ("export", "reload") for kind in ("null", "bad")]
    return joined.select("column", *(F.round(name, 4).alias(name) for name in names), worse.alias("worse"))


LINE_KEY = ["row_id", "order_id"]


def restated_lines(export_orders: DataFrame, reload_orders: DataFrame) -> DataFrame:
    """Lines of a re-export whose key (row_id, order_id) the export holds but whose
    business values match none of the export's lines with that key.

    Both sides are dealt by key together, so that one shuffle serves to reduce them to distinct
    business rows and to compare these, and each table is read once. `export_variants` counts
    the export's distinct versions of the key; when there is exactly one, `changed_columns`
    names the columns that differ from it (in source order, comma-joined), else it is NULL.
    """
    sides = (df.select(*ORDER_COLUMNS, F.lit(mine).alias("exported")) for df, mine in ((export_orders, True), (reload_orders, False)))
    keyed = reduce(DataFrame.unionByName, sides).where(" AND ".join(f"{c} IS NOT NULL" for c in LINE_KEY))
    rows = keyed.repartition(*LINE_KEY).groupBy(*ORDER_COLUMNS).agg(F.max("exported").alias("exported"))
    others = [c for c in ORDER_COLUMNS if c not in LINE_KEY]
    of_key = Window.partitionBy(*LINE_KEY)
    versions = rows.select(
        "*",
        F.count_if("exported").over(of_key).alias("export_variants"),
        F.max(F.when(F.col("exported"), F.struct(*others))).over(of_key).alias("export"),
    )
    names = [F.when(~F.col(c).eqNullSafe(F.col(f"export.{c}")), F.lit(c)) for c in others]
    return versions.where("NOT exported AND export_variants > 0").select(
        *LINE_KEY,
        "export_variants",
        F.when(F.col("export_variants") == 1, F.concat_ws(",", *names)).alias("changed_columns"),
    )


def column_names_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and position: the header and its normalised name (raises on a collision)."""
    rows = []
    for table, df in tables.items():
        for position, (source, target) in enumerate(
            zip(df.columns, normalized_names(df.columns)), start=1
        ):
            rows.append((table, position, source, target))
    schema = "table_name string, position int, source_name string, normalized_name string"
    return spark.createDataFrame(rows, schema)


# Query entry points over the raw feeds.


def orders_bad_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every non-NULL raw order-line value that fails its column's conversion."""
    return bad_values(read_feed(spark, raw_dir, ORDER_LINES))


def orders_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarantine unconvertible lines; good lines go on to a silver version."""
    return quarantine_load(spark, raw_dir, Warehouse(spark, new_work_dir(spark, "quarantine")))


def column_null_profile_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing, blank and unconvertible values per raw column."""
    return column_null_profile(read_feed(spark, raw_dir, ORDER_LINES))


def duplicate_order_lines_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order lines delivered more than once."""
    return duplicate_order_lines(read_feed(spark, raw_dir, ORDER_LINES))


def late_arrivals_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late lines per export file."""
    return late_arrivals(read_feed(spark, raw_dir, ORDER_LINES))


def export_file_summary_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What each delivered export file brought."""
    return export_file_summary(read_feed(spark, raw_dir, ORDER_LINES))


def region_name_variants_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Region texts that miss a manager only by case or spaces."""
    return region_name_variants(
        read_feed(spark, raw_dir, ORDER_LINES), read_feed(spark, raw_dir, REGION_MANAGERS)
    )


def manager_conflicts_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Regions listing more than one manager."""
    return manager_conflicts(read_feed(spark, raw_dir, REGION_MANAGERS))


def returns_without_orders_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Returned order ids that no order line carries."""
    orders = clean_orders(with_stamp(read_feed(spark, raw_dir, ORDER_LINES), FIXED_LOAD_STAMP), LENIENT)
    return returns_without_orders(orders, read_feed(spark, raw_dir, RETURN_MARKS))


def lines_without_manager_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver lines without a manager, per region value."""
    return lines_without_manager(silver_from_feeds(spark, raw_dir, FIXED_LOAD_STAMP))


def reload_quality_comparison_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Column quality of the re-export against the original export."""
    return reload_quality_comparison(
        read_feed(spark, raw_dir, ORDER_LINES), read_feed(spark, raw_dir, ORDER_LINES_RELOAD)
    )


def restated_lines_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines the re-export restates with different values, and which columns changed."""
    return restated_lines(
        read_feed(spark, raw_dir, ORDER_LINES), read_feed(spark, raw_dir, ORDER_LINES_RELOAD)
    )


def normalize_columns_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Header-to-column-name mapping of the order-line export and its reload."""
    return column_names_report(
        spark,
        {
            ORDER_LINES: read_feed(spark, raw_dir, ORDER_LINES),
            ORDER_LINES_RELOAD: read_feed(spark, raw_dir, ORDER_LINES_RELOAD),
        },
    )


# DuckDB statements stating what the reports return.

_INT = "' *[+-]?[0-9]+ *'"
_DEC = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"
_MDY = "'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'"


def _bad_sql(c: str) -> str:
    if c in ("row_id", "quantity"):
        ok = f"regexp_full_match({c}, {_INT}) AND try_cast(trim({c}) AS INTEGER) IS NOT NULL"
    elif c in ("order_date", "ship_date"):
        ok = f"regexp_full_match({c}, {_MDY}) AND try_strptime({c}, '%m/%d/%Y') IS NOT NULL"
    else:
        ok = f"(regexp_full_match({c}, {_DEC}) OR {c} = 'NaN') AND try_cast({c} AS DOUBLE) IS NOT NULL"
    return f"({c} IS NOT NULL AND NOT coalesce({ok}, false))"


ORDERS_BAD_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT row_id AS row_id_text, '{c}' AS \"column\", {c} AS raw_value, source_file "
    f"FROM order_lines_raw WHERE {_bad_sql(c)}"
    for c in CONVERTED_COLUMNS
)

ORDERS_QUARANTINE_SQL = (
    "SELECT * FROM (SELECT *, concat_ws(',', "
    + ", ".join(f"CASE WHEN {_bad_sql(c)} THEN '{c}' END" for c in CONVERTED_COLUMNS)
    + ") AS bad_columns FROM order_lines_raw) WHERE bad_columns <> ''"
)

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE regexp_full_match({c}, '[ \\t\\n\\r\\f]*')) AS blank, "
    f"count(*) FILTER (WHERE {_bad_sql(c) if c in CONVERTED_COLUMNS else 'false'}) AS bad, "
    f"count(DISTINCT {c}) AS distinct_values FROM order_lines_raw"
    for c in ORDER_COLUMNS
)

_RATES = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", "
    f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_rate, "
    f"count(*) FILTER (WHERE {_bad_sql(c) if c in CONVERTED_COLUMNS else 'false'}) / count(*) AS bad_rate "
    f"FROM {{table}}"
    for c in ORDER_COLUMNS
)

RELOAD_QUALITY_COMPARISON_SQL = f"""
WITH e AS ({_RATES.replace("{table}", "order_lines_raw")}),
     r AS ({_RATES.replace("{table}", "order_lines_reload")})
SELECT e."column", round(e.null_rate, 4) AS export_null_rate, round(e.bad_rate, 4) AS export_bad_rate,
       round(r.null_rate, 4) AS reload_null_rate, round(r.bad_rate, 4) AS reload_bad_rate,
       r.null_rate > e.null_rate OR r.bad_rate > e.bad_rate AS worse
FROM e JOIN r USING ("column")
"""

_NON_KEY = [c for c in ORDER_COLUMNS if c not in ("row_id", "order_id")]

RESTATED_LINES_SQL = f"""
WITH e AS (SELECT DISTINCT {", ".join(ORDER_COLUMNS)} FROM order_lines_raw),
r AS (SELECT DISTINCT {", ".join(ORDER_COLUMNS)} FROM order_lines_reload),
v AS (SELECT row_id, order_id, count(*) AS export_variants FROM e GROUP BY row_id, order_id),
c AS (SELECT * FROM r WHERE NOT EXISTS (
        SELECT 1 FROM e WHERE {" AND ".join(f"e.{c} IS NOT DISTINCT FROM r.{c}" for c in ORDER_COLUMNS)}))
SELECT c.row_id, c.order_id, v.export_variants,
       CASE WHEN v.export_variants = 1 THEN concat_ws(',', {", ".join(f"CASE WHEN e1.{c} IS DISTINCT FROM c.{c} THEN '{c}' END" for c in _NON_KEY)}) END
         AS changed_columns
FROM c JOIN v ON c.row_id = v.row_id AND c.order_id = v.order_id
LEFT JOIN e AS e1 ON v.export_variants = 1 AND e1.row_id = c.row_id AND e1.order_id = c.order_id
"""

_ALL = ", ".join(ORDER_COLUMNS)
DUPLICATE_ORDER_LINES_SQL = f"""
SELECT row_id AS row_id_text, order_id AS order_id_text, count(*) AS copies,
       count(DISTINCT source_file) AS files
FROM order_lines_raw GROUP BY {_ALL} HAVING count(*) > 1
"""

_CLEAN_WITH_FILES = CLEAN_ORDERS_SQL.replace(
    "FROM order_lines_raw", ", order_date AS order_date_text, source_file, file_time FROM order_lines_raw"
)

LATE_ARRIVALS_SQL = f"""
WITH o AS ({_CLEAN_WITH_FILES}),
l AS (SELECT source_file, file_time,
             (year(file_time AT TIME ZONE 'UTC') * 12 + month(file_time AT TIME ZONE 'UTC'))
             - (year(order_date) * 12 + month(order_date)) AS months_late
      FROM o WHERE order_date IS NOT NULL)
SELECT source_file, min(file_time) AS file_time, count(*) AS late_lines,
       CAST(max(months_late) AS INTEGER) AS max_months_late
FROM l WHERE months_late > 1 GROUP BY source_file
"""

EXPORT_FILE_SUMMARY_SQL = f"""
WITH o AS ({_CLEAN_WITH_FILES})
SELECT source_file, min(file_time) AS file_time, count(*) AS lines,
       count(DISTINCT order_id) AS orders, min(order_date) AS min_order_date,
       max(order_date) AS max_order_date,
       count(*) FILTER (WHERE order_date_text IS NOT NULL AND order_date IS NULL) AS bad_dates
FROM o GROUP BY source_file
"""

REGION_NAME_VARIANTS_SQL = """
WITH m AS (SELECT DISTINCT region FROM region_managers_raw WHERE region IS NOT NULL),
c AS (SELECT lower(trim(region)) AS folded, min(region) AS canonical FROM m GROUP BY 1)
SELECT o.region, c.canonical, count(*) AS lines
FROM order_lines_raw o JOIN c ON lower(trim(o.region)) = c.folded
WHERE o.region IS NOT NULL AND o.region NOT IN (SELECT region FROM m)
GROUP BY o.region, c.canonical
"""

MANAGER_CONFLICTS_SQL = """
SELECT region, count(DISTINCT person) AS managers FROM region_managers_raw
WHERE region IS NOT NULL GROUP BY region HAVING count(DISTINCT person) >= 2
"""

RETURNS_WITHOUT_ORDERS_SQL = f"""
WITH r AS ({RETURNED_ORDERS_SQL})
SELECT r.order_id, (SELECT count(*) FROM return_marks_raw m WHERE m.order_id = r.order_id) AS marks
FROM r WHERE r.order_id IS NOT NULL
  AND r.order_id NOT IN (SELECT order_id FROM order_lines_raw WHERE order_id IS NOT NULL)
"""

LINES_WITHOUT_MANAGER_SQL = with_silver(f"""
SELECT region, count(*) AS lines, {money_sql('sales')} AS sales
FROM silver WHERE regional_manager IS NULL GROUP BY region
""")

NORMALIZE_COLUMNS_SQL = """
SELECT 'order_lines_raw' AS table_name, CAST(ordinal_position AS INTEGER) AS position,
       column_name AS source_name,
       replace(replace(lower(column_name), ' ', '_'), '-', '_') AS normalized_name
FROM (SELECT column_name, row_number() OVER () AS ordinal_position
      FROM (DESCRIBE SELECT * FROM order_lines_raw))
UNION ALL
SELECT 'order_lines_reload', CAST(ordinal_position AS INTEGER), column_name,
       replace(replace(lower(column_name), ' ', '_'), '-', '_')
FROM (SELECT column_name, row_number() OVER () AS ordinal_position
      FROM (DESCRIBE SELECT * FROM order_lines_reload))
"""

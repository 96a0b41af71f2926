"""Behaviour that matters at scale: skew splitting and the shared folder."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tierline.operators.joins import flag_matches
from tierline.plans import quality
from tierline.schemas import ORDER_COLUMNS, RAW_ORDER_SCHEMA
from tierline.session import shared_root

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def skew_session(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_order_key_is_split_and_results_stay_whole(skew_session):
    spark = skew_session
    # One order id holds a third of the lines; NULL ids hold another share.
    lines = spark.range(0, 30000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT"))
        .when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("O-"), (F.col("id") % 5000).cast("string")))
        .alias("order_id"),
        F.col("id"),
    )
    returned = spark.createDataFrame([("HOT",), ("O-1",), ("O-2",)], "order_id string")
    flagged = flag_matches(lines, returned, "order_id", "is_returned")
    got = flagged.groupBy("is_returned").count().collect()
    counts = {r.is_returned: r["count"] for r in got}
    expected_hits = lines.where(F.col("order_id").isin("HOT", "O-1", "O-2")).count()
    assert counts[True] == expected_hits and sum(counts.values()) == 30000
    flagged.collect()
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "skew" in plan.lower()


def test_shared_root_comes_from_the_session(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_silver_exact_without_broadcast(skew_session, sf001):
    from tests.oracle import assert_matches_sql
    from tierline.plans import gold, silver

    from tierline.plans.bronze import FIXED_LOAD_STAMP

    s = silver.silver_from_feeds(skew_session, sf001, FIXED_LOAD_STAMP)
    assert_matches_sql(s, silver.SILVER_SQL, sf001)
    assert_matches_sql(gold.regional_performance(s), gold.REGIONAL_PERFORMANCE_SQL, sf001, ordered=True)


def shuffles_with(df, column):
    """How many shuffles of the plan of `df` carry `column`."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return len(re.findall(rf"\) Exchange\nInput \[\d+\]: \[[^\n]*\b{column}#", plan))


def test_duplicate_lines_shuffle_no_full_lines(skew_session, sf0001):
    assert shuffles_with(quality.duplicate_order_lines_query(skew_session, sf0001), "product_name") == 0


def test_lines_that_differ_in_which_column_is_null_are_no_duplicates(spark):
    values = {**dict.fromkeys(RAW_ORDER_SCHEMA.names), "row_id": "1", "order_id": "A", "source_file": "x.csv"}
    lines = [{**values, c: "same"} for c in ORDER_COLUMNS if c not in ("row_id", "order_id")]
    found = quality.duplicate_order_lines(spark.createDataFrame([*lines, lines[0]], RAW_ORDER_SCHEMA))
    assert [tuple(row) for row in found.collect()] == [("1", "A", 2, 1)]


def test_restated_lines_shuffle_full_lines_once(skew_session, sf0001):
    assert shuffles_with(quality.restated_lines_query(skew_session, sf0001), "product_name") == 1

"""Layers as jobs of their own, and their tables in the catalog."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches_sql
from tierline.operators.multiset import multiset_equal
from tierline.plans import refresh
from tierline.plans.silver import SILVER_TABLE
from tierline.sources.feeds import ORDER_LINES_RELOAD
from tierline.sources.snapshots import VersionedTable


def test_each_layer_replaces_only_its_own_tables(spark, sf0001):
    assert_matches_sql(refresh.layer_jobs(spark, sf0001), refresh.LAYER_JOBS_SQL, sf0001)


def test_a_layer_without_its_input_fails(spark, scratch):
    with pytest.raises(refresh.MissingTable, match="bronze_orders"):
        refresh.load_silver(spark, scratch)
    with pytest.raises(LookupError):
        refresh.load_gold(spark, scratch)


def test_published_names_follow_loads_restores_and_additions(spark, sf0001, scratch):
    refresh.refresh(spark, sf0001, scratch)
    silver = VersionedTable(spark, f"{scratch}/{SILVER_TABLE}")
    refresh.publish(spark, scratch)
    first = silver.read()
    assert multiset_equal(spark.table(SILVER_TABLE), first, first.columns)
    refresh.load_bronze(spark, sf0001, scratch, orders_feed=ORDER_LINES_RELOAD)
    refresh.load_silver(spark, scratch)
    refresh.publish(spark, scratch)
    assert spark.table(SILVER_TABLE).count() == silver.read().count() != first.count()
    silver.restore(0)
    silver.add(first.limit(5), "made up")
    silver.add(first.limit(5), "made up")
    refresh.publish(spark, scratch)
    assert spark.table(SILVER_TABLE).count() == first.count() + 5

"""Star schema, customer history and the sales cube against DuckDB, and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tierline.plans import cube, dimensions
from tierline.sources.feeds import ORDER_LINES, ORDER_LINES_RELOAD, read_feed
from tierline.sources.tables import Warehouse


def test_star_schema_matches_sql(spark, sf001):
    assert_matches_sql(dimensions.star_schema_build(spark, sf001), dimensions.STAR_SCHEMA_SQL, sf001)


@pytest.mark.parametrize("query, sql", [
    (dimensions.customer_attribute_history, dimensions.CUSTOMER_ATTRIBUTE_HISTORY_SQL),
    (dimensions.sales_by_segment_at_order_time, dimensions.SALES_BY_SEGMENT_AT_ORDER_TIME_SQL),
    (cube.sales_cube_query, cube.SALES_CUBE_SQL),
])
def test_matches_sql(spark, sf001, odd, query, sql):
    for folder in (sf001, odd):
        assert_matches_sql(query(spark, folder), sql, folder)


def test_keys_of_the_fact_are_in_its_dimensions_once(spark, sf001, scratch):
    from tierline.plans.silver import silver_from_feeds

    warehouse = Warehouse(spark, scratch)
    dimensions.build_star(warehouse, silver_from_feeds(spark, sf001))
    fact = warehouse.read(dimensions.FACT_SALES)
    for table, key in ((dimensions.DIM_CUSTOMER, "customer_id"), (dimensions.DIM_PRODUCT, "product_id"), (dimensions.DIM_DATE, "order_date")):
        keys = warehouse.read(table).select(key)
        assert keys.count() == keys.distinct().count() == fact.where(F.col(key).isNotNull()).select(key).distinct().count()
        assert fact.where(F.col(key).isNotNull()).join(keys, key, "left_anti").isEmpty()


def test_history_does_not_depend_on_the_order_of_exports(spark, sf0001, scratch):
    lines, reload = (read_feed(spark, sf0001, name) for name in (ORDER_LINES, ORDER_LINES_RELOAD))
    early, late = lines.where("month(file_time) % 2 = 0"), lines.where("month(file_time) % 2 = 1")
    results = []
    for number, exports in enumerate([(early, late, reload), (reload, late, early, late)]):
        warehouse = Warehouse(spark, f"{scratch}/{number}")
        for export in exports:
            history = dimensions.add_to_history(warehouse, export)
        results.append({tuple(r) for r in history.collect()})
    assert results[0] == results[1]
    by_customer: dict = {}
    for customer, *_, start, end in results[0]:
        by_customer.setdefault(customer, []).append((start, end))
    for spans in by_customer.values():
        spans.sort(key=lambda x: x[0])
        assert [end for _, end in spans] == [start for start, _ in spans[1:]] + [None]

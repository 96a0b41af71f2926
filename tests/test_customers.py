"""Customer and distribution reports against DuckDB, brute force and hand-computed cases."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from tests.oracle import assert_matches_sql, duck
from tierline.plans import customers, distributions
from tierline.plans.silver import silver_clean_orders


@pytest.mark.parametrize("query, sql", [
    (customers.customer_survival, customers.CUSTOMER_SURVIVAL_SQL),
    (distributions.reload_distribution_drift, distributions.RELOAD_DISTRIBUTION_DRIFT_SQL),
    (distributions.monthly_sales_completeness, distributions.MONTHLY_SALES_COMPLETENESS_SQL),
])
def test_matches_sql(spark, sf001, odd, query, sql):
    for folder in (sf001, odd):
        assert_matches_sql(query(spark, folder), sql, folder)


def test_active_customers_are_near_the_exact_counts(spark, sf001, odd):
    for folder in (sf001, odd):
        exact = {row[:2]: row[2] for row in duck(folder).sql(customers.ROLLING_ACTIVE_CUSTOMERS_SQL).fetchall()}
        found = {(r.region, r.month): r.active_customers for r in customers.rolling_active_customers(spark, folder).collect()}
        assert found.keys() == exact.keys()
        assert all(abs(found[key] - n) <= 0.05 * n for key, n in exact.items())


def test_survival_counts_customers_who_have_not_lapsed(spark):
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(days=n)
    # a lapses after 10 days and comes back, b after 0 days, c is still active after 790 days.
    orders = {"a": [0, 10, 800], "b": [5], "c": [10, 300, 600, 800]}
    rows = [(customer, day(n)) for customer, days in orders.items() for n in days] * 2 + [(None, day(3)), ("d", None)]
    found = customers.survival(spark.createDataFrame(rows, "customer_id string, order_date date")).collect()
    assert [tuple(r) for r in found] == [(0, 3, 1, pytest.approx(2 / 3)), (10, 2, 1, pytest.approx(1 / 3))]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def groups_by_brute_force(rows) -> dict:
    names = sorted({(c, s, " ".join(filter(None, n.lower().split(" ")))) for c, s, n in rows if None not in (c, s, n)})
    group = {c: c for c, _, _ in rows if c is not None}
    for i, (a, state, name) in enumerate(names):
        for b, other_state, other in names[:i]:
            if name and other and state == other_state and abs(len(name) - len(other)) <= 2 and group[a] != group[b] and edits(name, other) <= 2:
                low, high = sorted((group[a], group[b]))
                group = {c: low if g == high else g for c, g in group.items()}
    return group


LONG = "Maria Antonia Josefa Johanna von Habsburg"
# Made up for the test: misspelt, very short, very long and missing names.
NAMES = [
    ("1", "Ohio", "Ann Lee"), ("2", "Ohio", " ann  leigh"), ("3", "Ohio", "Anne Lei"), ("4", "Utah", "Ann Lee"), ("5", "Ohio", None),
    ("6", "Ohio", ""), ("7", None, "Ann Lee"), (None, "Ohio", "Ann Lee"), ("8", "Utah", "x"), ("9", "Utah", "ab"), ("a", "Utah", "é"),
    ("b", "Iowa", LONG), ("c", "Iowa", LONG[2:]), ("d", "Iowa", "X" + LONG + "y"), ("e", "Iowa", LONG[:20] + LONG[23:]),
    ("f", "Iowa", LONG * 50), ("g", "Iowa", LONG * 49 + LONG[1:] + "s"), ("h", "Iowa", LONG * 51), ("i", "Ohio", "Zoë Ng"), ("4", "Texas", "Bob Ray"), ("j", "Texas", "Rob Rae"),
]


def test_identity_groups_equal_brute_force(spark, sf0001, odd):
    made_up = spark.createDataFrame(NAMES * 2, "customer_id string, state string, customer_name string")
    for lines in (made_up, silver_clean_orders(spark, sf0001), silver_clean_orders(spark, odd)):
        rows = [tuple(r) for r in lines.select("customer_id", "state", "customer_name").distinct().collect()]
        found = customers.identity_groups(lines).collect()
        expected = groups_by_brute_force(rows)
        assert len(found) == len(expected) and {r.customer_id: r.group_id for r in found} == expected
        assert all(r.group_size == list(expected.values()).count(r.group_id) for r in found)


def test_unusual_prices_equal_brute_force(spark, sf0001, odd):
    for folder in (sf0001, odd):
        line = distributions.CLEAN_ORDERS_SQL.replace("order_id,", "order_id, source_file,", 1)
        both = f"{line} UNION ALL {line.replace('order_lines_raw', 'order_lines_reload')}"
        rows = duck(folder).sql(f"""
            SELECT product_id, row_id, order_id, source_file, sales / (quantity * (1 - discount)) AS price FROM ({both})
            WHERE product_id IS NOT NULL AND NOT isnan(sales) AND NOT isnan(discount) AND quantity <> 0 AND discount <> 1""").fetchall()
        prices: dict = {}
        for row in rows:
            prices.setdefault(row[0], []).append(row[4])
        usual = {}
        for product, values in prices.items():
            typical = statistics.median_low(values)
            usual[product] = typical, statistics.median_low([abs(v - typical) for v in values])
        expected = [(*r, usual[r[0]][0]) for r in rows if abs(r[4] - usual[r[0]][0]) > 5 * max(usual[r[0]][1], 0.01 * abs(usual[r[0]][0]))]
        found = [tuple(r) for r in distributions.unusual_prices(spark, folder).collect()]
        assert sorted(map(repr, found)) == sorted(map(repr, expected))

"""Product sets, column profiles and spans of months against brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from ordermart.jobs import analytics
from ordermart.plans.assortment import product_bundles
from ordermart.plans.profile import column_profile
from ordermart.plans.sql import sql_text
from tests.oracle import duckdb_rows


def _closed_sets(rows, least):
    baskets = defaultdict(set)
    for order, product in rows:
        baskets[order].add(product)
    counts = Counter(s for b in baskets.values() for k in range(1, len(b) + 1) for s in combinations(sorted(b), k))
    frequent = {s: n for s, n in counts.items() if n >= least and len(s) > 1}
    n = len(baskets)
    return {
        s: (c, c / n / math.prod(counts[(p,)] / n for p in s)) for s, c in frequent.items()
        if not any(set(s) < set(t) and c == d for t, d in frequent.items())
    }


def _assert_bundles(found, expected):
    got = {tuple(r.product_ids): (r.orders, r.lift) for r in found.collect()}
    assert got.keys() == expected.keys()
    for key, (orders, lift) in expected.items():
        assert got[key] == (orders, pytest.approx(lift))


def test_bundles_equal_brute_force(spark, sf001):
    # Made-up orders: a set of four, a part of it bought more often, repeated rows.
    rows = [(o, p) for o in range(4) for p in "abcd"] + [(o, p) for o in (4, 5) for p in "ab"] + [(0, "a"), (6, "a"), (7, "z")]
    items = spark.createDataFrame([(str(o), p) for o, p in rows], "order_id string, product_id string")
    expected = _closed_sets(rows, 3)
    assert set(expected) == {("a", "b"), ("a", "b", "c", "d")}
    _assert_bundles(product_bundles(items), expected)
    _, real = duckdb_rows(sf001, "SELECT order_id, product_id FROM order_items")
    _assert_bundles(analytics.product_bundles(spark, sf001, min_orders=2), _closed_sets(real, 2))


def test_profile_of_odd_values(spark):
    # Made-up values: NULL, NaN, both zeros, text that differs in blanks only.
    rows = [(0.0, "a", None), (-0.0, "a ", None), (math.nan, None, None), (2.5, "é", None), (2.5, "", None)]
    table = spark.createDataFrame(rows, "x double, `t.t` string, gone timestamp_ntz")
    got = {r.column_name: tuple(r)[2:] for r in column_profile(table, "made").collect()}
    assert got["x"] == (5, 1, 2, 2, 0.0, 2.5, None, None, None, None)
    assert got["t.t"] == (5, 1, 4, 1, None, None, None, None, 0, 2)
    assert got["gone"] == (5, 5, 0, 0, None, None, None, None, None, None)


def test_profile_counts_match_the_inputs(spark, odd):
    for r in analytics.input_profile(spark, odd).collect():
        column = f'"{r.column_name}"'
        _, [(n, held, distinct)] = duckdb_rows(odd, f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {r.table_name}")
        assert (r.row_count, r.null_count, r.distinct_count) == (n, n - held, distinct), r


def test_spans_of_months_match_the_orders(spark, sf001):
    _, orders = duckdb_rows(sf001, _ORDERS)
    seen = {(r.state, r.first_month, r.last_month): r for r in analytics.buyers_and_delivery_any_period(spark, sf001).collect()}
    months = defaultdict(set)
    for _, _, state, month, _ in orders:
        months[state].add(month)
        months[None].add(month)
    assert len(seen) == sum(len(m) * (len(m) + 1) // 2 for m in months.values())
    for state, first, last in [(None, dt.date(2019, 1, 1), dt.date(2021, 12, 1)), *list(seen)[::97]]:
        own = [o for o in orders if state in (None, o[2]) and first <= o[3] <= last]
        days = sorted({o[0]: o[4] for o in own if o[4] is not None}.values())
        exact = len({o[1] for o in own} - {None})
        found = seen[state, first, last]
        assert abs(found.buyers_estimate - exact) <= max(1, 0.05 * exact)
        assert found.p90_delivery_days == (days[-(-9 * len(days) // 10) - 1] if days else None)


_ORDERS = sql_text("_clean_orders") + """
SELECT o.order_id, p.customer_unique_id, o.state, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE),
       date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE))
FROM order_state o LEFT JOIN people p USING (customer_id) WHERE o.order_purchase_timestamp IS NOT NULL
"""

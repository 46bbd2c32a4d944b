"""Category pairs and repeat-order intervals on small built rows, against a
brute-force count in plain Python.

The rows include one order holding most items (with repeated categories, an
unknown product and a product without a category) and one person with most
orders, several of them on the same day.
"""

from __future__ import annotations

import datetime as dt
import itertools
import statistics
from collections import Counter

from ordermart.plans import analytics as A


def test_pair_counts_match_brute_force(spark):
    products = [("p1", "Bed Bath"), ("p2", "toys"), ("p3", "garden"), ("p4", None), ("p5", "toys")]
    items = [("hot", f"p{1 + n % 5}") for n in range(300)] + [("hot", "p9")]
    items += [("a", "p1"), ("a", "p1"), ("b", "p2"), ("b", "p5"), ("c", "p3"), ("c", "p1"), ("d", "p9"), ("d", "p2")]
    category = {p: (c or "unknown").lower().replace(" ", "_") for p, c in products}
    baskets: dict[str, set[str]] = {}
    for order, product in items:
        baskets.setdefault(order, set()).add(category.get(product, "unknown"))
    expected = Counter(pair for b in baskets.values() for pair in itertools.combinations(sorted(b), 2))

    items_df = spark.createDataFrame(items, "order_id string, product_id string")
    products_df = spark.createDataFrame(products, "product_id string, product_category string")
    got = {(r.category_a, r.category_b): r.orders for r in A.category_pair_cooccurrence(items_df, products_df).collect()}
    assert got == dict(expected)

    per_category = Counter(c for b in baskets.values() for c in b)
    rates = A.category_basket_attach_rate(items_df, products_df).collect()
    assert len(rates) == 2 * len(expected)
    for r in rates:
        both = expected[tuple(sorted((r.category_a, r.category_b)))]
        assert (r.orders_with_both, r.orders_with_a) == (both, per_category[r.category_a])


def test_repeat_intervals_match_brute_force(spark):
    day = dt.datetime(2020, 1, 1, 10)
    orders = []
    # One person ("hot") with most orders over three customer ids: five a day
    # on every fourth day, plus one undated order.
    for n in range(40):
        orders.append((f"h{n}", f"hc{n % 3}", day + dt.timedelta(days=4 * (n // 5), minutes=n)))
    orders.append(("h-undated", "hc0", None))
    orders += [("x1", "xc", day), ("x2", "xc", day + dt.timedelta(days=10)), ("x3", "xc", day + dt.timedelta(days=11))]
    orders += [("y1", "yc", day)]
    orders += [("z1", "zc", day), ("z2", "zc", day + dt.timedelta(days=3))]
    customers = [
        ("hc0", "hot", "01000"), ("hc1", "hot", "02000"), ("hc2", "hot", None),
        ("xc", "x", "02000"), ("yc", "y", "01000"), ("zc", "z", "09999"),
    ]
    geolocation = [("01000", -23.5, -46.6, "sao paulo", "SP"), ("02000", -22.9, -43.2, "rio", "RJ")]
    state_of_zip = {"01000": "SP", "02000": "RJ"}
    person_of = {c: p for c, p, _ in customers}
    home = {}
    for _, p, z in customers:
        if z is not None:
            home[p] = min(home.get(p, z), z)

    dates: dict[str, list[dt.date]] = {}
    for _, c, ts in orders:
        if ts is not None:
            dates.setdefault(person_of[c], []).append(ts.date())
    by_state: dict[str, list[tuple[str, int]]] = {}
    for p, ds in dates.items():
        ds.sort()
        for a, b in zip(ds, ds[1:]):
            by_state.setdefault(state_of_zip.get(home.get(p), "UNKNOWN"), []).append((p, (b - a).days))

    got = A.customer_repeat_interval(
        spark.createDataFrame(orders, "order_id string, customer_id string, order_purchase_timestamp timestamp"),
        spark.createDataFrame(customers, "customer_id string, customer_unique_id string, customer_zip_code_prefix string"),
        spark.createDataFrame(
            geolocation,
            "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
            "geolocation_city string, geolocation_state string",
        ),
    ).collect()
    assert {r.state for r in got} == set(by_state)
    for r in got:
        gaps = [g for _, g in by_state[r.state]]
        assert r.repeat_buyers == len({p for p, _ in by_state[r.state]})
        assert r.intervals == len(gaps)
        assert float(r.median_days) == statistics.median(gaps)
        assert abs(r.mean_days - sum(gaps) / len(gaps)) < 5e-5

"""Totals kept from changes equal those of all rows, however loads split them."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ordermart.plans.changing_totals import SalesTotals
from ordermart.plans.sql import sql_text
from ordermart.schemas import RAW_SCHEMAS
from ordermart.sources.staging import staged_input
from tests.oracle import assert_same_rows

INPUTS = ("customer_orders", "order_items", "products", "product_updates")


@pytest.mark.parametrize("compact_after", [16, 2])
def test_totals_after_mixed_loads(spark, odd, compact_after):
    totals = SalesTotals(spark, tempfile.mkdtemp(prefix="totals-"), compact_after)
    inputs = [staged_input(spark, odd, name) for name in INPUTS]
    for part in (2, 0, 1, 0):  # one load comes twice
        totals.load(*[df.where(F.pmod(F.xxhash64(*df.columns, F.lit(n)), F.lit(3)) == part) for n, df in enumerate(inputs)])
    assert_same_rows(totals.read(), odd, sql_text("sales_totals_from_changes"))


def test_items_wait_move_and_leave(spark):
    # Made-up rows: an item before its order, then a new status, then a new category.
    orders = RAW_SCHEMAS["customer_orders"]
    items = "order_id string, order_item_id int, product_id string, price decimal(18,2)"
    sizes = "product_weight_g double, product_length_cm double, product_height_cm double, product_width_cm double"

    def rows(data, schema):
        text = [f.split(" ")[0] for f in schema.split(", ")]
        frame = spark.createDataFrame([tuple(map(str, r)) + (None,) * (len(text) - len(r)) for r in data], ", ".join(f"{c} string" for c in text))
        return frame.select(*[F.col(f.split(" ")[0]).cast(f.split(" ")[1]) for f in schema.split(", ")])

    totals = SalesTotals(spark, tempfile.mkdtemp(prefix="totals-"))

    def load(order=(), item=(), product=(), update=()):
        totals.load(
            rows(order, orders), rows(item, items), rows(product, f"product_id string, product_category string, {sizes}"),
            rows(update, f"product_id string, product_category string, extracted_at timestamp_ntz, {sizes}"),
        )
        return [(str(r.month), r.order_status, r.category, r["items"], float(r.revenue)) for r in totals.read().collect()]

    assert load(item=[("o", 1, "p", 5)]) == []
    assert load(order=[("o", "c", "shipped", "2020-02-03")]) == [("2020-02-01", "shipped", "unknown", 1, 5.0)]
    assert load(order=[("o", "c", "delivered", "2020-02-03")]) == [("2020-02-01", "delivered", "unknown", 1, 5.0)]
    assert load(product=[("p", "Garden Tools")]) == [("2020-02-01", "delivered", "garden_tools", 1, 5.0)]
    assert load(update=[("p", "toys", "2021-01-01")]) == [("2020-02-01", "delivered", "toys", 1, 5.0)]
    assert load(item=[("o", 1, "p", 5)]) == [("2020-02-01", "delivered", "toys", 1, 5.0)]
    untouched = totals.log.store(totals.loads()[-1]).read("totals")
    assert untouched.isEmpty()

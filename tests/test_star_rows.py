"""Rows of the dimensions and the payments fact, worked out by hand from a few invented inputs."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from ordermart.jobs import analytics, history
from ordermart.plans.warehouse import  Warehouse
from ordermart.schemas import RAW_SCHEMAS

DAY = dt.date(2021, 3, 4)
BOUGHT = dt.datetime(2020, 2, 29, 23, 59, 58)  # a Saturday

INPUTS = {
    "customers": [("c1", "p1", "1007", "x", "SP"), ("c1", "p1", "01007", "X", "SP"), ("c2", "p2", None, None, None)],
    "geolocation": [("1007", -23.5, None, None, "SP"), ("01007", -23.5, None, None, "SP"), ("01007", -23.5, 0.0, "a", None)],
    "products": [("a", None, 1, 1, 1, None, 2.0, 3.0, None), ("a", None, 9, 9, 9, None, 2.0, 3.0, None), ("b", "toys", 1, 1, 1, 5.0, 1.0, 1.0, 1.0)],
    "sellers": [("s1", None, "x", "SP"), ("s1", "123456", "x", "SP"), ("s1", "123456", "y", "SP")],
    "customer_orders": [
        ("o1", "c1", "shipped", BOUGHT, None, None, None), ("o1", "c1", "delivered", BOUGHT, None, None, None),
        ("o2", "c2", None, None, None, None, None),
    ],
    "order_items": [],
    "payments": [
        ("o1", 1, None, None, None), ("o2", 1, "voucher", 1, Decimal("1.00")), ("lost", 1, "voucher", 1, Decimal("1.00")),
        ("o1", 2, "voucher", 3, Decimal("7.50")), ("o1", 2, "voucher", 3, Decimal("7.50")),
    ],
    "product_updates": [],
}


@pytest.fixture(scope="module")
def inputs(spark, scratch) -> str:
    folder = os.path.join(scratch, "few-inputs")
    for name, rows in INPUTS.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_merging_the_same_files_again_stores_nothing(spark, inputs):
    root = Warehouse.for_source(spark, inputs).root
    for job, table in ((analytics.orders_current_state_upsert, "orders_current"), (history.scd2_products_merge, "history/product_observations")):
        first = job(spark, inputs).collect()
        stored = spark.read.parquet(f"{root}/{table}/_published").count()
        assert sorted(job(spark, inputs).collect(), key=repr) == sorted(first, key=repr)
        assert spark.read.parquet(f"{root}/{table}/_published").count() == stored == 1

"""Merged tables after stops, repeats and compaction equal one merge of everything."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ordermart.plans.history import ProductHistoryTable
from ordermart.plans.orders import CurrentOrdersTable
from ordermart.sources.merged import MergedTable
from ordermart.sources.staging import staged_input


def _sums(df):
    return df.groupBy("k").agg(F.max("v").alias("v"))


def _files(folder: str) -> set[tuple[str, float]]:
    paths = [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    return {(p, os.path.getmtime(p)) for p in paths}


def test_batches_are_added_and_compacted(spark):
    root = tempfile.mkdtemp(prefix="merged-")
    table = MergedTable(spark, root, "t", _sums, compact_after=2)
    assert not table.exists()
    expected = {}
    for i in range(5):
        before = _files(root)
        table.merge(spark.createDataFrame([(i % 3, i), (i % 3, i - 1), (9, -i)], "k int, v int"))
        assert before <= _files(root)
        for k, v in ((i % 3, i), (9, -i)):
            expected[k] = max(v, expected.get(k, v))
        assert {r.k: r.v for r in table.read().collect()} == expected
        assert len(table.batches()) <= 2


def test_a_stopped_history_merge_is_not_seen_and_can_be_repeated(spark, sf0001, monkeypatch):
    root = tempfile.mkdtemp(prefix="merged-")
    products, updates = staged_input(spark, sf0001, "products"), staged_input(spark, sf0001, "product_updates")
    whole = ProductHistoryTable(spark, f"{root}/whole")
    whole.merge(products, updates)
    expected = sorted(map(str, whole.read().collect()))
    table = ProductHistoryTable(spark, f"{root}/stopped")

    def stop(*args):
        raise KeyboardInterrupt

    for part in ({"products": products}, {"updates": updates}):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(table.table.log, "publish", stop)
            table.merge(**part)
        assert table.initialized() == ("updates" in part)
        table.merge(**part)
    assert sorted(map(str, table.read().collect())) == expected
    table.merge(updates=updates)
    assert sorted(map(str, table.read().collect())) == expected


def test_history_starts_when_the_reader_says(spark, sf0001):
    root = tempfile.mkdtemp(prefix="merged-")
    ProductHistoryTable(spark, root).merge(staged_input(spark, sf0001, "products"))
    for start in ("2000-01-01 00:00:00", "2010-05-01 00:00:00"):
        first = ProductHistoryTable(spark, root, start=start).read().agg(F.min("valid_from").cast("string")).first()[0]
        assert first == start


def test_orders_merged_in_parts_equal_one_merge(spark, odd):
    root = tempfile.mkdtemp(prefix="merged-")
    orders = staged_input(spark, odd, "customer_orders")
    whole, parts = CurrentOrdersTable(spark, f"{root}/whole"), CurrentOrdersTable(spark, f"{root}/parts")
    whole.merge(orders)
    early = F.coalesce(F.hour("order_purchase_timestamp") < 12, F.lit(False))
    parts.merge(orders.where(~early))
    parts.merge(orders.where(early))
    assert sorted(map(str, parts.read().collect())) == sorted(map(str, whole.read().collect()))

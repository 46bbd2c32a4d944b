"""Streams stopped and restarted part-way end equal to the batch jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ordermart.plans.history import ProductHistoryTable
from ordermart.plans.orders import CurrentOrdersTable
from ordermart.plans.sql import sql_text
from ordermart.sources.staging import staged_input
from ordermart.streaming import jobs as streams
from tests.oracle import assert_same_rows


def _split_feed(spark, source_dir: str, name: str, folder: str, parts: int, order_col: str, descending: bool):
    """Write input ``name`` as ``parts`` files, newest rows first when ``descending``."""
    df = spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))
    ordered = df.orderBy(F.col(order_col).desc() if descending else F.col(order_col))
    rows = ordered.withColumn("__part", F.floor(F.monotonically_increasing_id() % parts)).cache()
    paths = []
    for p in range(parts):
        out = os.path.join(folder, f"stage-{p}")
        rows.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(out)
        paths.append(out)
    rows.unpersist()
    return paths


def _move_files(src: str, dest: str, name: str, index: int) -> None:
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.rename(os.path.join(src, f), os.path.join(dest, f"{name}-{index:03d}.parquet"))


def test_order_stream_survives_restart(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-orders-")
    feed_dir = os.path.join(work, "feed")
    os.makedirs(feed_dir)
    parts = _split_feed(spark, sf0001, "customer_orders", work, 4, "order_purchase_timestamp", True)
    root = os.path.join(work, "target")
    for i in (0, 1):
        _move_files(parts[i], feed_dir, "customer_orders", i)
    streams.stream_orders_upsert(spark, feed_dir, root, max_files_per_trigger=1)
    for i in (2, 3):
        _move_files(parts[i], feed_dir, "customer_orders", i)
    got = streams.stream_orders_upsert(spark, feed_dir, root, max_files_per_trigger=1)
    batch_root = os.path.join(work, "batch")
    table = CurrentOrdersTable(spark, batch_root)
    table.merge(staged_input(spark, sf0001, "customer_orders"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, table.read().collect()))


def test_product_stream_places_late_extracts(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-products-")
    feed_dir = os.path.join(work, "feed")
    os.makedirs(feed_dir)
    parts = _split_feed(spark, sf0001, "product_updates", work, 3, "extracted_at", True)
    products = staged_input(spark, sf0001, "products")
    root = os.path.join(work, "target")
    _move_files(parts[0], feed_dir, "product_updates", 0)
    streams.stream_product_history(spark, feed_dir, products, root, max_files_per_trigger=1)
    for i in (1, 2):
        _move_files(parts[i], feed_dir, "product_updates", i)
    got = streams.stream_product_history(spark, feed_dir, products, root, max_files_per_trigger=1)
    table = ProductHistoryTable(spark, os.path.join(work, "batch"))
    table.merge(products=products, updates=staged_input(spark, sf0001, "product_updates"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, table.read().collect()))


def test_items_wait_for_orders_that_come_in_a_later_run(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-items-")
    feed_dir = os.path.join(work, "feed")
    os.makedirs(feed_dir)
    parts = _split_feed(spark, sf0001, "order_items", work, 3, "order_id", False)
    orders = staged_input(spark, sf0001, "customer_orders")
    root = os.path.join(work, "target")
    for i, known in enumerate((orders.limit(0), orders.where("order_id < '8'"), orders)):
        _move_files(parts[i], feed_dir, "order_items", i)
        got = streams.stream_daily_revenue(spark, feed_dir, known, root, max_files_per_trigger=1)
    assert_same_rows(got, sf0001, sql_text("stream_daily_revenue"))

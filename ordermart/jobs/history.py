"""Jobs for product history and the streaming feeds.

Batch and streaming versions share their table logic, so a stream that has
consumed a whole feed ends in the same table as the batch job over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.plans.history import DEFAULT_START, ProductHistoryTable, version_at_purchase
from ordermart.plans.warehouse import Warehouse
from ordermart.sources.raw import inputs_fingerprint
from ordermart.sources.staging import staged_input
from ordermart.streaming import jobs as streams


def _root(spark: SparkSession, source_dir: str, area: str) -> str:
    return f"{Warehouse.for_source(spark, source_dir).root}/{area}"


def scd2_products_merge(spark: SparkSession, source_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Merge all product extracts into the type 2 product history and return it.

    The history starts from the product file (valid from ``start``); merging
    the same files again stores nothing.
    """
    table = ProductHistoryTable(spark, _root(spark, source_dir, "history"), start=start)
    table.merge(
        products=staged_input(spark, source_dir, "products"),
        updates=staged_input(spark, source_dir, "product_updates"),
        source=inputs_fingerprint(spark, source_dir, ("products", "product_updates")),
    )
    return table.read()


def product_version_as_of_purchase(spark: SparkSession, source_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Each order item with the product version valid when its order was placed."""
    history = scd2_products_merge(spark, source_dir, start)
    return version_at_purchase(
        staged_input(spark, source_dir, "order_items"), staged_input(spark, source_dir, "customer_orders"), history
    )


def stream_orders_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order feed into the current-order table (restartable)."""
    return streams.stream_orders_upsert(spark, source_dir, _root(spark, source_dir, "streams/orders"))


def stream_product_updates_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream product extracts into the product history, late ones included."""
    return streams.stream_product_history(
        spark, source_dir, staged_input(spark, source_dir, "products"), _root(spark, source_dir, "streams/products")
    )


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream order items into item revenue per purchase day."""
    return streams.stream_daily_revenue(
        spark, source_dir, staged_input(spark, source_dir, "customer_orders"), _root(spark, source_dir, "streams/daily")
    )


def stream_payment_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream payments into distinct payments and value per normalised type."""
    return streams.stream_payment_type_counts(spark, source_dir, _root(spark, source_dir, "streams/payments"))

"""Streams read an input whatever files it is made of, and end equal to batch jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ordermart.models.fits import two_feature_least_squares
from ordermart.plans.history import ProductHistoryTable
from ordermart.plans.orders import CurrentOrdersTable
from ordermart.sources.staging import staged_input
from ordermart.streaming import jobs as streams


def _as_folder(spark, source_dir: str, name: str, folder: str, **renamed: str) -> None:
    """Write input ``name`` the way Spark does, as a folder of part files."""
    df = spark.read.parquet(os.path.join(source_dir, f"{name}.parquet")).withColumnsRenamed(renamed)
    df.repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_order_stream_reads_a_folder_of_part_files(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-folder-")
    _as_folder(spark, sf0001, "customer_orders", work)
    got = streams.stream_orders_upsert(spark, work, f"{work}/target")
    table = CurrentOrdersTable(spark, f"{work}/batch")
    table.merge(staged_input(spark, sf0001, "customer_orders"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, table.read().collect()))


@pytest.mark.parametrize("header", ["product_category_name", "product category"])
def test_product_stream_takes_each_known_header(spark, sf0001, header):
    work = tempfile.mkdtemp(prefix="stream-header-")
    _as_folder(spark, sf0001, "product_updates", work, product_category_name=header)
    products = staged_input(spark, sf0001, "products")
    got = streams.stream_product_history(spark, work, products, f"{work}/target")
    table = ProductHistoryTable(spark, f"{work}/batch")
    table.merge(products=products)
    table.merge(updates=staged_input(spark, sf0001, "product_updates"))
    assert sorted(map(str, got.collect())) == sorted(map(str, table.read().collect()))


def test_payment_stream_keeps_a_blank_type(spark):
    work = tempfile.mkdtemp(prefix="stream-payments-")
    # Made-up payments: one type is blank, one missing.
    rows = [("a", 1, "card", 1, 5.0), ("b", 1, " ", 1, 2.0), ("c", 1, None, 1, 3.0)]
    schema = "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double"
    payments = spark.createDataFrame(rows, schema).withColumn("payment_value", F.col("payment_value").cast("decimal(18,2)"))
    payments.write.parquet(f"{work}/payments.parquet")
    got = {row.payment_type: row.payments for row in streams.stream_payment_type_counts(spark, work, f"{work}/target").collect()}
    assert sum(got.values()) == 3 and None not in got and got["card"] == 1


def test_an_input_without_files_is_an_error(spark):
    with pytest.raises(AnalysisException):
        streams.stream_orders_upsert(spark, tempfile.mkdtemp(prefix="stream-empty-"), tempfile.mkdtemp(prefix="stream-target-"))


def test_fit_with_a_constant_feature_has_no_coefficients(spark):
    fit = two_feature_least_squares(spark.range(5).select(F.col("id").alias("y"), F.lit(1.0).alias("a"), F.col("id").alias("b")), "y", "a", "b")
    assert tuple(fit.first()) == (None, None, None, 5)

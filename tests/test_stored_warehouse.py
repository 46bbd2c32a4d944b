"""Reports come from the stored warehouse, whichever session and file format built it."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F
from ordermart.plans.warehouse import SALES_FOREIGN_KEYS, key_resolution_report
from ordermart.schemas import STAGING_TABLES


def _copy(source_dir: str) -> str:
    root = tempfile.mkdtemp(prefix="inputs-")
    for name in STAGING_TABLES:
        shutil.copyfile(os.path.join(source_dir, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    return root


def test_key_resolution_counts_rows_not_keys(spark):
    fact = spark.createDataFrame([(1,), (7,), (7,), (None,), (None,), (None,)], "k long")
    dim = spark.createDataFrame([(1,), (2,)], "k long")
    fact = fact.select(*[F.col("k").alias(column) for column, _, _ in SALES_FOREIGN_KEYS])
    dims = {name: dim.withColumnRenamed("k", key) for _, name, key in SALES_FOREIGN_KEYS}
    for row in key_resolution_report(fact, dims).collect():
        assert (row["null_rows"], row["unresolved_rows"]) == (3, 2)

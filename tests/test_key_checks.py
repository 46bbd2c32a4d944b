"""Surrogate keys are checked by bitmaps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordermart.plans.warehouse import key_violations


@pytest.mark.parametrize("extra, bad", [([], 0), ([None], 1), ([0], 1), ([(1 << 33) + 69_999], 1), ([(1 << 33) + 70_000], 0)])
def test_a_missing_or_repeated_key_is_found(spark, extra, bad):
    # Keys as two tasks give them: each counts up from a multiple of 2^33.
    keys = spark.range(70_000).union(spark.range(1 << 33, (1 << 33) + 70_000)).select(F.col("id").alias("key"))
    assert key_violations(keys.union(spark.createDataFrame([(k,) for k in extra], "key bigint")), "key") == bad

"""Surrogate keys.

A key comes from ``monotonically_increasing_id``: unique within one job by
construction (partition index in the upper bits, row position in the lower),
computed without a shuffle, and never colliding the way a 64-bit hash does
once a table passes a billion rows.  The values depend on partitioning, so a
keyed table is written before anything joins on its keys; the write fixes
them.  New rows of a growing dimension are shifted past the largest key
already in use, so existing keys never change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def new_keys(offset: int | Column = 0) -> Column:
    key = F.monotonically_increasing_id()
    if isinstance(offset, int) and offset == 0:
        return key
    return key + offset


def with_surrogate_key(df: DataFrame, name: str, offset: int | Column = 0) -> DataFrame:
    """Append (or replace) column ``name`` with fresh unique bigint keys."""
    return df.withColumn(name, new_keys(offset))


def next_key_offset(existing: DataFrame, key: str) -> int:
    """First key value above every key of an existing table (0 if empty)."""
    row = existing.agg(F.max(key).alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"]) + 1

"""A join for lookups where one key matches many rows, such as the points of a zip.

The many-side is first gathered to one row per key, so the join itself moves
and matches one row for each row of the left side.  Adaptive execution sees the
true sizes of both inputs: it broadcasts a small one and splits a hot key of the
left side over several tasks.  Only then do rows multiply, where they stand.
The rows of one key have to fit a task; the left side may hold any number of
rows of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fan_out_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "left") -> DataFrame:
    """Equi-join ``left.left_key = right.right_key`` where a key may match many rows.

    Returns ``left``'s columns followed by ``right``'s (the right key kept).
    NULL keys never match; with ``how='left'`` they keep one row of NULLs.
    """
    matches = (
        right.where(F.col(right_key).isNotNull())
        .groupBy(F.col(right_key).alias("__key"))
        .agg(F.collect_list(F.struct(*right.columns)).alias("__matches"))
    )
    spread = F.explode_outer if how == "left" else F.explode
    return (
        left.join(matches, left[left_key] == matches["__key"], how)
        .select(*(left[c] for c in left.columns), spread("__matches").alias("__match"))
        .select(*left.columns, *(F.col(f"__match.{c}").alias(c) for c in right.columns))
    )

"""Previous and next row of the same key without ordering a whole key in one task.

``Window.partitionBy(key).orderBy(t)`` with ``lag``/``lead`` sorts every row
of a key in a single task, so one key holding a third of the table becomes one
task holding a third of the table.  ``with_neighbours`` gives the same answer
in three bounded steps:

1. The ordering column is cut into ranges at approximate quantiles of the
   whole table, taken once (:func:`time_cuts`).  A hot key's rows fall into
   many ranges, each at most about ``1 / ranges`` of the table.
2. ``lag``/``lead`` run within (key, range).
3. The first and last row of every (key, range) form a table of at most two
   rows per (key, range); a window over a key there sees at most ``ranges``
   rows and hands each range the last row of the key's previous non-empty
   range and the first row of its next one.  Only the rows that open or close
   a range take their neighbour from that table.

The ordering column must be unique within a key (rows tied on it have no
defined neighbour order).  NULL orders first, as in an ascending window.

:func:`carry_forward` fills a column from earlier rows of the key in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _as_double(df: DataFrame, order_col: str):
    """``order_col`` as a double: microseconds for timestamps, the value otherwise."""
    c = F.col(order_col)
    if dict(df.dtypes)[order_col].startswith("timestamp"):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    return c.cast("double")


# Ranges into which a column's values are cut: the tasks that share a key holding all rows.
RANGES = 256


def time_cuts(df: DataFrame, order_col: str, ranges: int = RANGES) -> list[float]:
    """Inner cut points of ``order_col`` at quantiles of ``df``."""
    probs = [i / ranges for i in range(1, ranges)]
    if not probs:
        return []
    found = df.agg(F.percentile_approx(_as_double(df, order_col), probs, 10_000)).first()[0]
    return sorted({x for x in (found or []) if x is not None and math.isfinite(x)})


def _in_ranges(df: DataFrame, order_col: str, cuts: Sequence[float]) -> DataFrame:
    """``df`` with the number of each row's range in ``__r``; NULL comes first."""
    ranged = Bucketizer(
        splits=[-math.inf, *(sorted(set(cuts)) or [0.0]), math.inf], inputCol="__d", outputCol="__b", handleInvalid="keep"
    ).transform(df.withColumn("__d", _as_double(df, order_col)))
    number = F.when(F.col(order_col).isNull(), F.lit(-1)).otherwise(F.col("__b").cast("int"))
    return ranged.withColumn("__r", number).drop("__d", "__b")


def carry_forward(
    df: DataFrame, keys: Sequence[str], order_col: str, value: str, then: Sequence[str] = (),
    cuts: Sequence[float] | None = None,
) -> DataFrame:
    """``df`` with ``value`` from the last row of the same key, up to and
    including the row itself, where it is not NULL.  Rows are in order of
    ``order_col``, NULL first, and of ``then`` where they tie."""
    if cuts is None:
        cuts = time_cuts(df, order_col)
    ranged = _in_ranges(df, order_col, cuts)
    local = Window.partitionBy(*keys, "__r").orderBy(F.col(order_col).asc_nulls_first(), *then)
    filled = ranged.withColumn(
        "__own", F.last(value, ignorenulls=True).over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    place = F.when(F.col(value).isNotNull(), F.struct(order_col, *then))
    before = Window.partitionBy(*keys).orderBy("__r").rowsBetween(Window.unboundedPreceding, -1)
    ends = ranged.groupBy(*keys, "__r").agg(F.max_by(value, place).alias("__end")).select(
        *[F.col(k).alias(f"__ek{i}") for i, k in enumerate(keys)],
        F.col("__r").alias("__er"),
        F.last("__end", ignorenulls=True).over(before).alias("__earlier"),
    )
    same = [F.col(k).eqNullSafe(F.col(f"__ek{i}")) for i, k in enumerate(keys)]
    return filled.join(ends, [*same, F.col("__r") == F.col("__er")]).select(
        *[F.coalesce("__own", "__earlier").alias(c) if c == value else F.col(c) for c in df.columns]
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    prev: Sequence[str] = (),
    nxt: Sequence[str] = (),
    cuts: Sequence[float] | None = None,
    prefix: tuple[str, str] = ("prev_", "next_"),
) -> DataFrame:
    """``df`` plus ``prev_<c>`` for each ``c`` in ``prev`` and ``next_<c>`` for
    each ``c`` in ``nxt``: the value on the previous / next row of the same key
    by ``order_col`` (NULL where there is none).

    ``cuts`` are the range boundaries from :func:`time_cuts`; pass the same
    cuts to several calls over related tables to scan for them once.
    """
    keys = list(keys)
    p_name, n_name = prefix
    if cuts is None:
        cuts = time_cuts(df, order_col)
    if not cuts:
        whole = Window.partitionBy(*keys).orderBy(F.col(order_col).asc_nulls_first())
        return df.select(
            *df.columns,
            *[F.lag(c).over(whole).alias(p_name + c) for c in prev],
            *[F.lead(c).over(whole).alias(n_name + c) for c in nxt],
        )
    ranged = _in_ranges(df, order_col, cuts)
    local = Window.partitionBy(*keys, "__r").orderBy(F.col(order_col).asc_nulls_first())
    ranged = ranged.withColumn("__first", F.lag(F.lit(1)).over(local).isNull()).withColumn(
        "__last", F.lead(F.lit(1)).over(local).isNull()
    )
    for c in prev:
        ranged = ranged.withColumn(f"__lp_{c}", F.lag(c).over(local))
    for c in nxt:
        ranged = ranged.withColumn(f"__ln_{c}", F.lead(c).over(local))

    first_vals = F.struct(*[F.col(c).alias(c) for c in nxt]) if nxt else F.lit(None)
    last_vals = F.struct(*[F.col(c).alias(c) for c in prev]) if prev else F.lit(None)
    ends = (
        ranged.where(F.col("__first") | F.col("__last"))
        .groupBy(*keys, "__r")
        .agg(
            F.first(F.when(F.col("__first"), first_vals), ignorenulls=True).alias("__head"),
            F.first(F.when(F.col("__last"), last_vals), ignorenulls=True).alias("__tail"),
        )
    )
    across = Window.partitionBy(*keys).orderBy("__r")
    ends = ends.select(
        *[F.col(k).alias(f"__ek{i}") for i, k in enumerate(keys)],
        F.col("__r").alias("__er"),
        F.lag("__tail").over(across).alias("__before"),
        F.lead("__head").over(across).alias("__after"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"__ek{i}")) for i, k in enumerate(keys)]
    joined = ranged.join(ends, [*cond, F.col("__r") == F.col("__er")])
    out = [F.col(c) for c in df.columns]
    for c in prev:
        out.append(F.when(F.col("__first"), F.col("__before")[c]).otherwise(F.col(f"__lp_{c}")).alias(p_name + c))
    for c in nxt:
        out.append(F.when(F.col("__last"), F.col("__after")[c]).otherwise(F.col(f"__ln_{c}")).alias(n_name + c))
    return joined.select(*out)

"""Top-k, best-row-per-key and global ranks without funnelling data into one task.

* ``top_k`` orders and limits; Spark plans it as a per-partition top-k merged
  on the driver side of the exchange (``TakeOrderedAndProject``), never a
  full sort.
* ``top_k_per_group`` keeps the k best rows of every group in two rounds: first
  within (group, sub-group) so a hot group is ranked by many tasks, then within
  the group over at most ``k * salts`` survivors.
* ``best_row_per_key`` picks one row per key by a total order using a
  ``max`` over a struct.  That is an ordinary aggregate with a map-side
  partial step, so a hot key is reduced before the shuffle.
* ``value_ranks`` gives every value its rank (1 + number of
  rows strictly before it, so ties share the lowest rank) over the whole
  table.  Distinct values are cut into ranges at quantiles fixed up front,
  ranked locally, and shifted by the row counts of the earlier ranges; no
  step sees more than one range.
* ``running_totals`` gives every row the sums of all rows before it in the same
  way, over ranges of the whole sort order, so equal values don't meet in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.config import ensure_checkpoint_dir
from ordermart.operators.sequence import RANGES


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_cols: Sequence[str] | None = None,
    salts: int = 16,
) -> DataFrame:
    """The ``k`` first rows of each group by ``order``, numbered 1..k in ``rank_col``.

    ``salt_cols`` spread one group over ``salts`` sub-groups for the first
    round (defaults to every non-group column).
    """
    spread = list(salt_cols) if salt_cols else [c for c in df.columns if c not in group_cols]
    salted = df.withColumn("__sub", F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(salts)))
    first = Window.partitionBy(*group_cols, "__sub").orderBy(*order)
    survivors = salted.withColumn("__r", F.row_number().over(first)).where(F.col("__r") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        survivors.drop("__r", "__sub")
        .withColumn(rank_col, F.row_number().over(final))
        .where(F.col(rank_col) <= k)
    )


def best_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is largest.

    Ties on ``order`` are broken by the remaining columns, so the pick is
    deterministic.  NULL ranks lowest within each ordering field.
    """
    payload = [c for c in df.columns if c not in keys]
    ranked = F.struct(
        *[o.alias(f"__o{i}") for i, o in enumerate(order)],
        *[F.col(c).alias(c) for c in payload],
    )
    picked = df.groupBy(*keys).agg(F.max(ranked).alias("__best"))
    return picked.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in payload])


def value_ranks(
    df: DataFrame,
    value_col: str,
    ascending: bool = True,
    rank_col: str = "rank",
    ranges: int = RANGES,
) -> DataFrame:
    """One row per distinct value of ``value_col`` with ``rank_col`` = 1 + rows
    of ``df`` whose value comes strictly earlier (ties share the lowest rank).

    NULL ranks as the lowest value.  Distinct values are cut into ``ranges``
    value ranges at approximate quantiles taken once, so every value's range is fixed before any rank is
    computed.  Each range is ranked by its own task and shifted by the row
    counts of the earlier ranges, a table of one row per range.
    """
    counts = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("__n"))
    as_double = F.col(value_col).cast("double")
    probs = [i / ranges for i in range(1, ranges)]
    found = counts.agg(F.percentile_approx(as_double, probs, 10_000)).first()[0] if probs else None
    inner = sorted({x for x in (found or []) if x is not None and math.isfinite(x)})
    bucketed = Bucketizer(
        splits=[-math.inf, *(inner or [0.0]), math.inf], inputCol="__d", outputCol="__b", handleInvalid="keep"
    ).transform(counts.withColumn("__d", as_double))
    part = F.when(F.col(value_col).isNull(), F.lit(-1)).otherwise(F.col("__b").cast("int"))
    ranged = bucketed.withColumn("__part", part).drop("__d", "__b")
    key = F.col(value_col).asc_nulls_first() if ascending else F.col(value_col).desc_nulls_last()
    part_key = F.col("__part").asc() if ascending else F.col("__part").desc()
    local = Window.partitionBy("__part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("__before", F.coalesce(F.sum("__n").over(local), F.lit(0)))
    totals = ranged.groupBy("__part").agg(F.sum("__n").alias("__part_n"))
    earlier = Window.orderBy(part_key).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__offset", F.coalesce(F.sum("__part_n").over(earlier), F.lit(0)))
    return ranged.join(F.broadcast(offsets.select("__part", "__offset")), "__part").select(
        F.col(value_col),
        (F.col("__offset") + F.col("__before") + 1).alias(rank_col),
    )


def running_totals(df: DataFrame, order: Sequence[Column], sums: Sequence[str]) -> DataFrame:
    """``df`` plus ``<c>_before`` and ``<c>_total`` for each ``c`` in ``sums``: its
    sum over all earlier rows by ``order``, and over the whole table.

    ``order`` must tell all rows apart.  Rows are sorted into ranges once and
    kept there by a checkpoint; only one row per range meets in one task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()).checkpoint()
    parts = ranged.groupBy("__part").agg(*[F.sum(c).alias(c) for c in sums])
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "__part",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"__offset_{c}") for c in sums],
        *[F.sum(c).over(Window.partitionBy()).alias(f"{c}_total") for c in sums],
    )
    local = Window.partitionBy("__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.select("*", *[F.coalesce(F.sum(c).over(local), F.lit(0)).alias(f"__local_{c}") for c in sums])
    return before.join(F.broadcast(offsets), "__part").select(
        *df.columns,
        *[(F.col(f"__offset_{c}") + F.col(f"__local_{c}")).alias(f"{c}_before") for c in sums],
        *[f"{c}_total" for c in sums],
    )

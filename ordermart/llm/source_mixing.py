"""Mixing document sources to target sizes by thresholds on a hash.

Each source takes whole copies of all its documents plus one more copy of
those whose hash lies below a threshold.  The threshold comes from histograms
of the words per source and hash bucket: the bucket in which the budget runs
out is the only one looked into again, by the next bits of the hash.  No
document is sorted, and a larger budget takes every document that a smaller one
takes.  All of it is DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.storage import stored

BITS = 14  # of the hash, for each histogram
LEVELS = 4
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def row_hash() -> Column:
    """What decides on a document's place in the mix; also tells rows without an id apart."""
    return F.xxhash64("doc_id", "text")


def source_targets(sources: DataFrame, share: float, cap: float, weights: tuple[float, ...]) -> DataFrame:
    """Target size of each source; ``sources`` has ``source`` and ``source_size``, a row each.

    All sources together get ``share`` times their size, by ``weights`` that
    repeat in order of the sources' code points, NULL last.  No target exceeds
    ``cap`` times its source; the others share what that leaves, by weight.
    The window holds one short row for each source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    limited = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(cap)))
    # Sources reach their caps in order of cap over weight.  The level at which the
    # rest of the budget fits the rest of the weights is the same for all that stay below.
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    budget = F.least(F.sum("source_size").over(everything) * F.lit(float(share)), F.sum("most").over(everything))
    left = budget - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    capped = F.col("most") * F.col("open_weight") <= F.col("weight") * F.col("left")
    levels = limited.withColumn("left", left).withColumn("open_weight", open_weight)
    level = F.max(F.when(~capped, F.col("left") / F.col("open_weight"))).over(everything)
    return levels.withColumn("level", level).select(
        "source", "source_size",
        F.when(F.col("level").isNull(), F.col("most")).otherwise(F.least("most", F.col("weight") * F.col("level"))).alias("target"),
    )


def _bucket(level: int) -> Column:
    """The bits of the hash that tell the buckets of one level apart."""
    return F.shiftrightunsigned("hash", 64 - BITS * (level + 1)).bitwiseAND(F.lit((1 << BITS) - 1)).cast("int")


def take_by_hash(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Documents to take so that each source comes nearest to its budget.

    ``sizes`` has ``source``, ``size`` and ``hash``; ``budgets`` has ``source``
    and ``budget``.  Returns ``sizes`` with the other columns of ``budgets`` and
    a boolean ``more``.  Documents whose hashes agree in ``BITS * LEVELS`` bits go together.
    """
    of_source = [c for c in budgets.columns if c not in ("source", "budget")]
    decided, open_rows = [], sizes
    for level in range(LEVELS):
        open_rows = open_rows.withColumn("bucket", _bucket(level))
        sums = open_rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        before = F.col("upto") - F.col("words")
        if level < LEVELS - 1:
            more = F.when(F.col("upto") <= F.col("budget"), True).when(before >= F.col("budget"), False)
        else:
            more = F.col("upto") - F.col("budget") <= F.col("budget") - before
        buckets = stored(
            sums.withColumn("upto", upto).alias("s")
            .join(budgets.alias("b"), F.col("s.source").eqNullSafe(F.col("b.source")))
            .select("s.source", "bucket", *of_source, more.alias("more"), (F.col("budget") - before).alias("rest")),
            "mix-buckets",
        )
        marked = open_rows.alias("d").join(
            buckets.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.bucket") == F.col("b.bucket"))
        )
        decided.append(marked.where("more is not null").select(*(f"d.{c}" for c in sizes.columns), *of_source, "more"))
        open_rows = marked.where("more is null").select(*(f"d.{c}" for c in sizes.columns))
        budgets = buckets.where("more is null").select("source", F.col("rest").alias("budget"), *of_source)
    return reduce(DataFrame.unionByName, decided)


def mix_sources(
    documents: DataFrame, share: float = 1.5, cap: float = 2.0, weights: tuple[float, ...] = (5, 2, 1)
) -> DataFrame:
    """How much of each document a mix of all sources takes.

    Returns ``doc_id``, ``hash`` (``row_hash`` of the document), ``source``,
    ``size`` (words), ``source_size``, ``target`` of the source, ``copies`` and
    ``taken`` (words, repeats counted).  A NULL text has no words; NULL is a source of its own.  Which documents a mix takes depends on
    their id and text alone, so equal rows are taken alike and reruns agree.
    """
    sizes = stored(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), row_hash().alias("hash")),
        "mix-sizes",
    )
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), share, cap, weights)
    whole = F.coalesce(F.floor(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size"))), F.lit(0))
    budget = F.col("target") - F.col("whole") * F.col("source_size")
    copies = F.col("whole") + F.col("more").cast("long")
    return take_by_hash(sizes, targets.withColumn("whole", whole).withColumn("budget", budget)).select(
        "doc_id", "hash", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )

"""Which products matter: revenue classes, and sets that are bought together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.config import ensure_checkpoint_dir
from ordermart.functions.numeric import exact_sum
from ordermart.operators.ranking import running_totals
from ordermart.plans.lookups import distinct_items


def product_abc_classes(current: DataFrame, items: DataFrame) -> DataFrame:
    """Products by revenue: A up to 80% of the total, B up to 95%, C the rest.

    A product's class depends on what the products ranked before it hold, so the
    one that crosses a limit still belongs to the better class.  Products
    without positive revenue are C.
    """
    known = distinct_items(items).join(current.select("order_id"), "order_id", "left_semi")
    revenue = known.groupBy("product_id").agg(exact_sum("price").alias("revenue")).select(
        "product_id", "revenue", F.greatest("revenue", F.lit(0)).cast("decimal(28,2)").alias("gain"), F.lit(1).alias("one")
    )
    ranked = running_totals(revenue, [F.desc("revenue"), F.asc("product_id")], ["gain", "one"])
    before, total = F.col("gain_before"), F.col("gain_total")
    share = (before + F.col("gain")).cast("double") / total.cast("double")
    abc = F.when(F.col("revenue") <= 0, "C").when(before * 100 < total * 80, "A").when(before * 100 < total * 95, "B")
    return ranked.select(
        "product_id", "revenue", (F.col("one_before") + 1).alias("revenue_rank"),
        F.when(total > 0, share).alias("cumulative_share"), abc.otherwise("C").alias("abc_class"),
    )


def product_bundles(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Sets of two or more products that at least ``min_orders`` orders contain.

    A set that is part of a larger one found in just as many orders is left out,
    since the larger one says the same.  Sets grow by one product at a time: two
    sets of an order that differ in their last product make the next one, and only sets
    that enough orders contain go on.  The work therefore follows the
    number of frequent sets per order, not the number of possible ones.
    """
    ensure_checkpoint_dir(items.sparkSession)
    baskets = items.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()

    def frequent(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The frequent sets with their numbers of orders, and the rows of ``sets`` that hold one."""
        counts = sets.groupBy("product_ids").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders).checkpoint()
        return counts, sets.join(counts, "product_ids", "left_semi")

    counts, sets = frequent(baskets.select("order_id", F.array("product_id").alias("product_ids")))
    levels = [counts]
    while not levels[-1].isEmpty():
        parts = sets.select(
            "order_id", F.slice("product_ids", 1, F.size("product_ids") - 1).alias("head"), F.element_at("product_ids", -1).alias("last")
        ).checkpoint()
        longer = parts.join(parts.withColumnRenamed("last", "next"), ["order_id", "head"]).where("last < next")
        counts, sets = frequent(longer.select("order_id", F.concat("head", F.array("last", "next")).alias("product_ids")))
        levels.append(counts)

    closed = []
    for own, larger in zip(levels[1:], levels[2:]):
        # Each larger set with one of its products left out.
        inside = larger.select("orders", F.explode("product_ids").alias("without"), "product_ids").select(
            F.array_remove("product_ids", F.col("without")).alias("product_ids"), "orders"
        )
        closed.append(own.join(inside, ["product_ids", "orders"], "left_anti").select("product_ids", "orders"))
    found = reduce(DataFrame.unionByName, closed, levels[-1])  # the last level is empty
    alone = levels[0].select(F.col("product_ids")[0].alias("product_id"), F.col("orders").alias("alone"))
    total = baskets.agg(F.count_distinct("order_id").alias("total"))
    return (
        found.select("product_ids", "orders", F.explode("product_ids").alias("product_id"))
        .join(alone, "product_id")
        .join(F.broadcast(total))  # one row
        .groupBy("product_ids", "orders")
        .agg((F.first("orders") / F.first("total") / F.product(F.col("alone") / F.col("total"))).alias("lift"))
    )

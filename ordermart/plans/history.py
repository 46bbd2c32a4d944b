"""Type 2 history of product attributes.

A product's history is a pure function of its *observations*: the initial
attributes (valid from ``start``) and every later extract.  Per instant the
smallest of rival attribute tuples wins and exact repeats count once; walking
the observations in time order, a version opens wherever the tuple differs
from the previous one, and closes when the next version opens.

Because the history is recomputed from observations, an extract that arrives
late is placed at its own ``extracted_at``: it splits or closes versions
exactly as if it had arrived in order.  Only observations are stored, as merged
batches (see :mod:`ordermart.sources.merged`), so merging the same extracts
again changes nothing.  Initial attributes are stored without a time and take
the ``start`` that the reader asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.config import ensure_checkpoint_dir
from ordermart.functions.normalize import text_or_unknown, zero_if_null
from ordermart.operators.sequence import carry_forward, time_cuts, with_neighbours
from ordermart.sources.merged import MergedTable

DEFAULT_START = "2000-01-01 00:00:00"
ATTRIBUTES = (
    "product_category", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
)
HISTORY_COLUMNS = ("product_id", *ATTRIBUTES, "valid_from", "valid_to", "is_current")


def _attributes() -> list:
    return [
        text_or_unknown("product_category").alias("product_category"),
        *[zero_if_null(c, "double").alias(c) for c in ATTRIBUTES[1:]],
    ]


def observations(products: DataFrame | None, updates: DataFrame | None, start: str | None = DEFAULT_START) -> DataFrame:
    """(product_id, at, attrs) with one row per product and instant (smallest tuple wins)."""
    parts = []
    if products is not None:
        parts.append(
            products.select("product_id", F.lit(start).cast("timestamp_ntz").alias("at"), *_attributes())
        )
    if updates is not None:
        parts.append(updates.select("product_id", F.col("extracted_at").alias("at"), *_attributes()))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return reduce_observations(rows)


def reduce_observations(rows: DataFrame) -> DataFrame:
    """Keep the smallest attribute tuple per (product, instant)."""
    best = F.min(F.struct(*[F.col(c) for c in ATTRIBUTES])).alias("attrs")
    return rows.groupBy("product_id", "at").agg(best)


def validity_ranges(obs: DataFrame, key: str, value: str, cuts: list[float] | None = None) -> DataFrame:
    """(key, value, valid_from, valid_to) for each run of equal values in time order.

    ``obs`` holds one non-null value per key and time ``at``.  Timelines are
    split at ``cuts`` (quantiles of ``at`` over all observations by default), so
    a key with very many observations is walked by many tasks.
    """
    # The walks read their input several times; checkpoints keep that to one computation.
    ensure_checkpoint_dir(obs.sparkSession)
    obs = obs.checkpoint()
    if cuts is None:
        cuts = time_cuts(obs, "at")
    changed = with_neighbours(obs, [key], "at", prev=[value], cuts=cuts).where(
        F.col(f"prev_{value}").isNull() | (F.col(f"prev_{value}") != F.col(value))
    ).checkpoint()
    return with_neighbours(changed.drop(f"prev_{value}"), [key], "at", nxt=["at"], cuts=cuts).select(
        key, value, F.col("at").alias("valid_from"), F.col("next_at").alias("valid_to")
    )


def versions(obs: DataFrame, cuts: list[float] | None = None) -> DataFrame:
    """The versions that time-ordered observations of products make."""
    return validity_ranges(obs, "product_id", "attrs", cuts).select(
        "product_id", "attrs.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def address_history(current: DataFrame, customers: DataFrame) -> DataFrame:
    """Where each person lived over time, by the home zips of their orders."""
    homes = customers.where("customer_zip_code_prefix IS NOT NULL").groupBy("customer_id", "customer_unique_id").agg(
        F.min("customer_zip_code_prefix").alias("zip_code_prefix")
    )
    seen = current.where("order_purchase_timestamp IS NOT NULL").join(homes, "customer_id")
    obs = seen.groupBy("customer_unique_id", F.col("order_purchase_timestamp").alias("at")).agg(
        F.min("zip_code_prefix").alias("zip_code_prefix")
    )
    return validity_ranges(obs, "customer_unique_id", "zip_code_prefix").withColumn("is_current", F.col("valid_to").isNull())


def product_history(products: DataFrame, updates: DataFrame, start: str = DEFAULT_START) -> DataFrame:
    """The full history from the initial products and all extracts (lazy)."""
    return versions(observations(products, updates, start))


def _smallest_attributes(obs: DataFrame) -> DataFrame:
    return obs.groupBy("product_id", "at").agg(F.min("attrs").alias("attrs"))


class ProductHistoryTable:
    """Stored observations of products, and the history that follows from them."""

    def __init__(self, spark: SparkSession, root: str, start: str = DEFAULT_START):
        self.table = MergedTable(spark, root, "product_observations", _smallest_attributes)
        self.start = start

    def read(self) -> DataFrame:
        start = F.lit(self.start).cast("timestamp_ntz")
        obs = self.table.read().withColumn("at", F.coalesce("at", start))
        return versions(_smallest_attributes(obs)).select(*HISTORY_COLUMNS)

    def initialized(self) -> bool:
        return self.table.exists()

    def merge(self, products: DataFrame | None = None, updates: DataFrame | None = None, source: str = "") -> None:
        """Add initial products and/or extracts, unless ``source`` was merged before."""
        self.table.merge(observations(products, updates, start=None), source)


def purchase_times(orders: DataFrame) -> DataFrame:
    """Per order id, the smallest non-null purchase timestamp."""
    return orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("purchase_time"))


def version_at_purchase(items: DataFrame, orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each distinct item with the product version valid when its order was placed.

    Purchases and version starts of a product share one timeline, on which each
    purchase takes the last version started by then.  The work grows with items
    plus versions, also for a product that has very many of both.
    """
    rows = items.select("order_id", "order_item_id", "product_id").distinct().join(purchase_times(orders), "order_id", "left")
    purchases = rows.select(
        "product_id", F.col("purchase_time").alias("at"), F.lit(1).alias("turn"), F.struct("order_id", "order_item_id").alias("item")
    )
    starts = history.select(
        "product_id", F.col("valid_from").alias("at"), F.lit(0).alias("turn"),
        F.struct("product_category", "product_weight_g").alias("version"),
    )
    timeline = purchases.unionByName(starts, allowMissingColumns=True)
    return carry_forward(timeline, ["product_id"], "at", "version", then=["turn"]).where("item IS NOT NULL").select(
        "item.order_id", "item.order_item_id", "product_id", F.col("at").alias("purchase_time"),
        "version.product_category", "version.product_weight_g",
    )

"""Sales totals that are kept current from the rows that each load brings.

A load may bring orders again with a new status, products with a new category,
or items before their order.  Each load stores its rows and, for the items whose
order or product it touches, the difference between their totals after and
before it.  The totals are the sum of all differences, so an item moves from one
group to another when its order or product changes, and an item whose order is
unknown counts for nothing until the order comes.

The rows of a load and its differences are published together with one line
in a log.  A load that stops before that line leaves nothing that readers see, and a
load that comes twice makes no difference.  There is one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.ids import pack_ids
from ordermart.functions.normalize import UNKNOWN, label_normal_form, month_start
from ordermart.plans.history import DEFAULT_START, observations
from ordermart.plans.orders import current_orders
from ordermart.sources.tables import RunLog

GROUP = ("month", "order_status", "category")
_COMPACTED = "compacted"


def _one_row_per_item(items: DataFrame) -> DataFrame:
    """The same row whichever load brings which copy; the items of an order stay together for its joins."""
    rows = items.repartition("order_id").groupBy("order_id", "order_item_id").agg(F.min(F.struct("product_id", "price")).alias("item"))
    return rows.select("order_id", "order_item_id", "item.*")


def _smallest_per_instant(seen: DataFrame) -> DataFrame:
    return seen.groupBy("product_id", "at").agg(F.min("attrs").alias("attrs"))


def _summed(totals: DataFrame) -> DataFrame:
    sums = totals.groupBy(*GROUP).agg(F.sum("items").alias("items"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    return sums.where("items <> 0 OR revenue <> 0")


#: How the rows of several loads become one table.
_COMBINE = {"orders": current_orders, "items": _one_row_per_item, "observations": _smallest_per_instant, "totals": _summed}


def sales_totals(
    orders: DataFrame, items: DataFrame, seen: DataFrame, touched_orders: DataFrame, touched_products: DataFrame
) -> DataFrame:
    """Items and revenue per purchase month, order status and current product category, of items whose order or product is touched.

    All that depends on the order is looked up before all that depends on the product, so items move once for each.
    """
    dated = orders.where("order_purchase_timestamp IS NOT NULL").select(
        "order_id", month_start("order_purchase_timestamp").alias("month"), F.coalesce("order_status", F.lit(UNKNOWN)).alias("order_status")
    )
    started = seen.withColumn("at", F.coalesce("at", F.lit(DEFAULT_START).cast("timestamp_ntz")))
    latest = _smallest_per_instant(started).groupBy("product_id").agg(F.max_by("attrs", "at").alias("attrs"))
    categories = latest.select("product_id", label_normal_form("attrs.product_category").alias("category"))
    return (
        items.join(touched_orders.withColumn("by_order", F.lit(True)), "order_id", "left")
        .join(dated, "order_id")
        .select("product_id", "price", "month", "order_status", "by_order")
        .join(touched_products.withColumn("by_product", F.lit(True)), "product_id", "left")
        .where("by_order OR by_product")
        .join(categories, "product_id", "left")
        .groupBy("month", "order_status", F.coalesce("category", F.lit("unknown")).alias("category"))
        .agg(F.count("*").alias("items"), F.sum(F.coalesce("price", F.lit(0))).cast("decimal(38,2)").alias("revenue"))
    )


class SalesTotals:
    """Stored totals under ``root``, and the rows that later loads compare with."""

    def __init__(self, spark: SparkSession, root: str, compact_after: int = 16):
        self.spark = spark
        self.log = RunLog(spark, f"{root.rstrip('/')}/sales_totals")
        self.compact_after = compact_after

    def loads(self) -> list[str]:
        """The published loads that make up the totals, oldest first."""
        log = self.log.entries()
        if log is None:
            return []
        runs = sorted({(row["run_id"], row["note"]) for row in log.select("run_id", "note").collect()})
        start = max((i for i, (_, note) in enumerate(runs) if note == _COMPACTED), default=0)
        return [run for run, _ in runs[start:]]

    def read(self) -> DataFrame:
        """``month``, ``order_status``, ``category``, ``items`` and ``revenue`` of all loads so far."""
        return self._table("totals", self.loads()).where("items > 0").select(*GROUP, "items", "revenue")

    def _table(self, name: str, loads: list[str]) -> DataFrame:
        return _COMBINE[name](self.spark.read.parquet(*[self.log.store(run).path(name) for run in loads]))

    def load(self, orders: DataFrame, items: DataFrame, products: DataFrame, updates: DataFrame) -> None:
        """Take in new rows of the four inputs; any of them may be empty."""
        orders, items = pack_ids(orders, "order_id"), pack_ids(items, "order_id", "product_id")
        products, updates = pack_ids(products, "product_id"), pack_ids(updates, "product_id")
        earlier = self.loads()
        run = self._next(earlier)
        store = self.log.store(run)
        new = {
            "orders": store.overwrite(current_orders(orders), "orders"),
            "items": store.overwrite(_one_row_per_item(items), "items"),
            "observations": store.overwrite(observations(products, updates, start=None), "observations"),
        }
        touched_orders = new["orders"].select("order_id").union(new["items"].select("order_id")).distinct()
        touched_products = new["observations"].select("product_id").distinct()

        def totals_of(loads: list[str]) -> DataFrame:
            stored = (self._table(name, loads) for name in ("orders", "items", "observations"))
            return sales_totals(*stored, touched_orders, touched_products)

        change = totals_of([*earlier, run])
        if earlier:
            before = totals_of(earlier).withColumns({"items": -F.col("items"), "revenue": -F.col("revenue")})
            change = change.unionByName(before)
        store.overwrite(_summed(change), "totals")
        self._publish(run)
        if len(earlier) + 1 > self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Store the rows of all loads as one that stands for them; their folders stay."""
        loads = self.loads()
        run = self._next(loads)
        for name in _COMBINE:
            self.log.store(run).overwrite(self._table(name, loads), name)
        self._publish(run, _COMPACTED)

    @staticmethod
    def _next(loads: list[str]) -> str:
        number = int(loads[-1].split("-")[0]) + 1 if loads else 0
        return f"{number:012d}-{uuid.uuid4().hex[:8]}"

    def _publish(self, run: str, note: str = "") -> None:
        store = self.log.store(run)
        self.log.publish(run, {name: store.read(name).count() for name in _COMBINE}, note)

"""The current state of every order, and the upsert that maintains it.

The order feed repeats rows and re-sends orders as they progress.  The current
row of an order is the one furthest along its lifecycle (see
``STATUS_RANK``); ties go to the row with more timestamps filled, then the
later delivered, carrier, estimated and purchase times, then the larger
customer id.  Choosing "the largest row" under a fixed total order is
associative, commutative and idempotent, so merging batches in any order, any
number of times, gives the same table.

The stored table keeps the reduced batches and combines them when it is read
(see :mod:`ordermart.sources.merged`), so a small batch rewrites nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.normalize import status_normal_form, status_rank
from ordermart.operators.ranking import best_row_per_key
from ordermart.sources.merged import MergedTable

ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
)
_TIMES = ORDER_COLUMNS[3:]


def current_orders(orders: DataFrame) -> DataFrame:
    """One current row per ``order_id``, status in normal form (NULL stays NULL)."""
    rows = orders.select(
        "order_id",
        "customer_id",
        status_normal_form("order_status").alias("order_status"),
        *_TIMES,
    )
    filled = sum((F.col(c).isNotNull().cast("int") for c in _TIMES), F.lit(0))
    order = [
        status_rank("order_status"),
        filled,
        F.col("order_delivered_customer_date"),
        F.col("order_delivered_carrier_date"),
        F.col("order_estimated_delivery_date"),
        F.col("order_purchase_timestamp"),
        F.col("customer_id"),
        F.col("order_status"),
    ]
    return best_row_per_key(rows, ["order_id"], order).select(*ORDER_COLUMNS)


class CurrentOrdersTable:
    """The ``orders_current`` table: one current row per order."""

    def __init__(self, spark: SparkSession, root: str, name: str = "orders_current"):
        self.table = MergedTable(spark, root, name, current_orders)

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, batch: DataFrame, source: str = "") -> None:
        """Insert new orders and replace rows that a better row supersedes, unless ``source`` was merged before."""
        self.table.merge(batch, source)

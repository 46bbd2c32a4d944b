"""Structured Streaming jobs over the raw feeds.

Each job reads a feed folder as a file stream, keeps its progress in a
checkpoint on shared storage, and writes with ``foreachBatch`` into a table
whose update is idempotent, so a batch replayed after a failure changes
nothing (at-least-once delivery, exactly-once effect):

* order feed -> current-order upsert (largest row per order wins);
* product extracts -> product history (recomputed per touched product, so
  late extracts land at their own time);
* order items -> revenue per purchase day, as a stateful aggregation with no
  watermark (its state is one row per day and waiting order), so late items still update their
  day; each batch replaces the partitions of the days it changed with their
  full new totals; purchase times are written once and joined per batch, and items
  whose order is unknown wait, summed per order, until a later run knows it;
* payments -> distinct payments per normalised type; re-sent rows are
  dropped by streaming de-duplication whose seen keys live in the checkpoint.

``trigger(availableNow=True)`` processes everything present and stops, in as
many micro-batches as ``max_files_per_trigger`` implies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.normalize import label_normal_form
from ordermart.plans.history import ProductHistoryTable, purchase_times
from ordermart.plans.orders import CurrentOrdersTable
from ordermart.schemas import raw_schema
from ordermart.sources.raw import bind_by_name
from ordermart.sources.staging import stage
from ordermart.sources.tables import TableStore

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def feed(spark: SparkSession, folder: str, name: str, file_glob: str | None = None,
         max_files_per_trigger: int | None = None) -> DataFrame:
    """Input ``name`` in ``folder`` as a stream of typed rows.

    The input is a file, several files whose names begin with ``name``, or a
    folder of part files.  Columns are bound by the headers that these have, and an
    input without any file is an error.
    """
    path = f"{folder.rstrip('/')}/{file_glob or f'{name}*.parquet'}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return stage(bind_by_name(reader.parquet(path), raw_schema(name)), name)


def _run(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_orders_upsert(spark: SparkSession, folder: str, root: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``<root>/orders_current`` up to date from the order feed."""
    table = CurrentOrdersTable(spark, root)
    stream = feed(spark, folder, "customer_orders", file_glob, max_files_per_trigger)
    _run(stream, f"{root}/_checkpoints/orders", lambda batch, _id: table.merge(batch))
    return table.read()


def stream_product_history(spark: SparkSession, folder: str, products: DataFrame, root: str,
                           file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain ``<root>/product_history`` from the product extract feed."""
    table = ProductHistoryTable(spark, root)
    if not table.initialized():
        table.merge(products=products)
    stream = feed(spark, folder, "product_updates", file_glob, max_files_per_trigger)
    _run(stream, f"{root}/_checkpoints/product_updates", lambda batch, _id: table.merge(updates=batch))
    return table.read()


def _replace_partitions(store: TableStore, name: str, key: str) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, _batch_id: int) -> None:
        (
            batch.hint("rebalance", key)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(key)
            .parquet(store.path(name))
        )

    return sink


def stream_daily_revenue(spark: SparkSession, folder: str, orders: DataFrame, root: str,
                         file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Item revenue per purchase day, updated as (late) items arrive.

    An item may come before its order.  It waits, and counts from the first run whose
    ``orders`` know the order's purchase time.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    store = TableStore(spark, root)
    # The purchase time of every order is written once before the stream
    # starts, so each micro-batch joins a compact stored table instead of
    # aggregating all orders again.
    purchased = store.overwrite(
        purchase_times(orders).where(F.col("purchase_time").isNotNull()), "order_purchase_times"
    )
    items = feed(spark, folder, "order_items", file_glob, max_files_per_trigger)
    day = F.to_date("purchase_time")
    sums = (
        items.join(purchased, "order_id", "left")
        .groupBy(day.alias("purchase_date"), F.when(day.isNull(), F.col("order_id")).alias("waiting_order"))
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum(F.coalesce("price", F.lit(0))).cast("decimal(38,2)").alias("revenue"),
        )
    )
    replace_days = _replace_partitions(store, "daily_revenue", "purchase_date")
    replace_batch = _replace_partitions(store, "waiting_items", "batch")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        replace_days(batch.where("purchase_date IS NOT NULL").drop("waiting_order"), batch_id)
        waiting = batch.where("purchase_date IS NULL").select(
            F.col("waiting_order").alias("order_id"), "items", "revenue", F.lit(batch_id).cast("long").alias("batch")
        )
        replace_batch(waiting, batch_id)
        batch.unpersist()

    _run(sums, f"{root}/_checkpoints/daily_and_waiting", sink, "update")

    days = store.read("daily_revenue", "items bigint, revenue decimal(38,2), purchase_date date")
    waiting = store.read("waiting_items", "order_id string, items bigint, revenue decimal(38,2), batch bigint")
    # An order's newest row has the sums of all its items that had to wait.
    newest = waiting.groupBy("order_id").agg(F.max_by(F.struct("items", "revenue"), "batch").alias("sums"))
    known_now = newest.join(purchased, "order_id").select(F.to_date("purchase_time").alias("purchase_date"), "sums.*")
    return days.unionByName(known_now).groupBy("purchase_date").agg(
        F.sum("items").alias("items"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    )


def stream_payment_type_counts(spark: SparkSession, folder: str, root: str, file_glob: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct payments and their value per normalised payment type."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    store = TableStore(spark, root)
    payments = feed(spark, folder, "payments", file_glob, max_files_per_trigger)
    counts = (
        payments.dropDuplicates(["order_id", "payment_sequential"])
        .groupBy(label_normal_form("payment_type").alias("payment_type"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum(F.coalesce("payment_value", F.lit(0))).cast("decimal(38,2)").alias("total_value"),
        )
    )
    # A folder can't be named after a blank type, so partitions go by its letters' codes.
    counts = counts.withColumn("type_code", F.concat(F.lit("t"), F.hex("payment_type")))
    _run(counts, f"{root}/_checkpoints/payment_types", _replace_partitions(store, "payment_type_counts", "type_code"), "update")
    return store.read("payment_type_counts").select(
        "payment_type", F.col("payments").cast("bigint"), "total_value"
    )

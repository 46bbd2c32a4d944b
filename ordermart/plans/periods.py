"""Buyers and delivery times of any span of months, from monthly summaries.

A summary holds a HyperLogLog sketch of the persons who bought and the number of
orders per delivery time in days.  Both can be merged, so a span needs the
summaries of its months and none of the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.normalize import calendar_days, month_start
from ordermart.plans.lookups import order_customer_state, person_orders

#: Base-2 logarithm of a sketch's registers: a standard error of 0.8%, in at most 16 KB.
SKETCH_LOG = 14


def monthly_summaries(current: DataFrame, customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """``state``, ``month``, ``buyers`` (sketch, NULL without known persons), ``delivered`` (days to orders)."""
    dated = current.where(F.col("order_purchase_timestamp").isNotNull())
    orders = order_customer_state(dated, customers, geolocation).select(
        "order_id", "state", month_start("order_purchase_timestamp").alias("month"),
        calendar_days("order_purchase_timestamp", "order_delivered_customer_date").alias("days"),
    )
    people = person_orders(dated, customers).select("order_id", "customer_unique_id")
    buyers = orders.join(people, "order_id").groupBy("state", "month").agg(
        F.hll_sketch_agg("customer_unique_id", SKETCH_LOG).alias("buyers")
    )
    counts = orders.groupBy("state", "month", "days").agg(F.count("*").alias("orders"))
    delivered = counts.groupBy("state", "month").agg(
        F.collect_list(F.when(F.col("days").isNotNull(), F.struct("days", "orders"))).alias("delivered")
    )
    return delivered.join(buyers, ["state", "month"], "left").select("state", "month", "buyers", "delivered")


def any_period(summaries: DataFrame) -> DataFrame:
    """Every span between two months with orders, per state and for all states (NULL).

    Counts of orders are summed over months and days up front, so a span's
    count for "at most so many days" is one difference.  The work depends on
    the number of states and months only.
    """
    everywhere = summaries.groupBy("month").agg(
        F.hll_union_agg("buyers").alias("buyers"), F.flatten(F.collect_list("delivered")).alias("delivered")
    )
    months = summaries.unionByName(everywhere.withColumn("state", F.lit(None).cast("string")))
    months = months.withColumn("place", F.struct("state"))  # never NULL, so it joins

    counts = months.select("place", "month", F.inline("delivered")).groupBy("place", "month", "days").agg(F.sum("orders").alias("orders"))
    grid = months.select("place", "month").join(counts.select("place", "days").distinct(), "place")
    filled = grid.join(counts, ["place", "month", "days"], "left").select(
        "place", "month", "days",
        F.sum(F.coalesce("orders", F.lit(0))).over(Window.partitionBy("place", "month").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)).alias("own"),
    )
    summed = filled.withColumn(
        "upto", F.sum("own").over(Window.partitionBy("place", "days").orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    )
    steps = summed.groupBy("place", "month").agg(
        F.array_sort(F.collect_list(F.struct("days", "upto", (F.col("upto") - F.col("own")).alias("before")))).alias("steps")
    )
    months = months.select("place", "month", "buyers").join(steps, ["place", "month"], "left")

    first = months.select("place", F.col("month").alias("first_month"), F.col("steps").alias("from"))
    last = months.select("place", F.col("month").alias("last_month"), F.col("steps").alias("to"), "buyers")
    running = Window.partitionBy("place", "first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    within = F.zip_with("to", "from", lambda to, start: F.struct(to["days"].alias("days"), (to["upto"] - start["before"]).alias("orders")))
    spans = first.join(last, "place").where("first_month <= last_month").select(
        "place", "first_month", "last_month", F.hll_union_agg("buyers").over(running).alias("buyers"), within.alias("within")
    )
    needed = F.ceil(F.element_at("within", -1)["orders"] * 9 / F.lit(10))
    reached = F.filter("within", lambda step: (step["orders"] >= needed) & (step["orders"] > 0))
    return spans.select(
        "place.state", "first_month", "last_month",
        F.coalesce(F.hll_sketch_estimate("buyers"), F.lit(0)).alias("buyers_estimate"),
        F.get(reached, F.lit(0))["days"].cast("int").alias("p90_delivery_days"),
    )

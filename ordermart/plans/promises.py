"""Delivery dates that can be promised at the moment of purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.normalize import calendar_days, month_start
from ordermart.plans.lookups import order_customer_state


def quantile_of_earlier(values: DataFrame, periods: DataFrame, place: str, share: float) -> DataFrame:
    """Per ``place`` and ``period``: the smallest ``days`` that ``share`` of all values of earlier periods don't exceed.

    ``values`` has ``place``, ``period`` and ``days``; ``periods`` the places and
    periods to answer for.  Returns also ``known``, the number of earlier values.
    Rows are counted first, so the work follows places, periods and different days.
    """
    counts = values.groupBy(place, "period", "days").agg(F.count("*").alias("n"))
    every = periods.select(place, "period").union(counts.select(place, "period")).distinct()
    grid = every.join(counts.select(place, "days").distinct(), place).join(counts, [place, "period", "days"], "left")
    by_days = Window.partitionBy(place, "period").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(place, "days").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    summed = grid.withColumn("upto", F.sum(F.coalesce("n", F.lit(0))).over(by_days)).withColumn("upto", F.sum("upto").over(earlier))
    whole = summed.withColumn("known", F.max("upto").over(Window.partitionBy(place, "period"))).where("known > 0")
    return whole.where(F.col("upto") >= F.col("known") * share).groupBy(place, "period").agg(
        F.min("days").alias("days"), F.first("known").alias("known")
    )


def delivery_date_promise(
    current: DataFrame, customers: DataFrame, geolocation: DataFrame, share: float = 0.95, least: int = 1000
) -> DataFrame:
    """``order_id``, ``promised_date`` and whether it was ``kept``, for every order with a purchase time.

    The promise allows as many days as ``share`` of the deliveries seen so far
    took: those of the customer's state up to the last month, if they are
    ``least`` or more, otherwise those of all states up to the day before.  On the first
    day of deliveries there is no such history, and the estimated date is
    promised, or 30 days.  An order before any delivery gets no promise.
    """
    orders = order_customer_state(current.where("order_purchase_timestamp IS NOT NULL"), customers, geolocation).select(
        "order_id", "state", F.lit("all").alias("place"),
        F.col("order_purchase_timestamp").alias("bought"), F.to_date("order_purchase_timestamp").alias("day"),
        month_start("order_purchase_timestamp").alias("month"), F.col("order_delivered_customer_date").alias("delivered"),
        calendar_days("order_purchase_timestamp", "order_delivered_customer_date").alias("took"),
        F.to_date("order_estimated_delivery_date").alias("estimated"),
    )
    seen = orders.where("took >= 0")  # a delivery before its purchase is an error of the records
    daily = quantile_of_earlier(
        seen.select("place", F.to_date("delivered").alias("period"), F.col("took").alias("days")),
        orders.select("place", F.col("day").alias("period")), "place", share,
    ).select("place", F.col("period").alias("day"), F.col("days").alias("days_all"))
    monthly = quantile_of_earlier(
        seen.select("state", month_start("delivered").alias("period"), F.col("took").alias("days")),
        orders.select("state", F.col("month").alias("period")), "state", share,
    ).where(F.col("known") >= least).select("state", F.col("period").alias("month"), F.col("days").alias("days_state"))

    # The first two deliveries tell whether any other order was delivered before a purchase.
    first = orders.where("delivered IS NOT NULL").orderBy("delivered", "order_id").limit(2).agg(
        F.array_sort(F.collect_list(F.struct("delivered", "order_id"))).alias("first")
    )
    other = F.filter("first", lambda one: (one["order_id"] != F.col("order_id")) & (one["delivered"] < F.col("bought")))
    allowed = F.date_add("day", F.coalesce("days_state", "days_all").cast("int"))
    promised = F.when(F.size(other) > 0, F.coalesce(allowed, "estimated", F.date_add("day", 30)))
    return (
        orders.join(daily, ["place", "day"], "left")
        .join(monthly, ["state", "month"], "left")
        .join(F.broadcast(first))  # one row
        .select("order_id", promised.alias("promised_date"), "delivered")
        .select("order_id", "promised_date", (F.to_date("delivered") <= F.col("promised_date")).alias("kept"))
    )

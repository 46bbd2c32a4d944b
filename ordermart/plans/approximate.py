"""Approximate answers with stated error bounds.

* Distinct buyers per state use HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard deviation, well inside a 5% bound.
* Delivery-day quantiles use Spark's Greenwald-Khanna sketch
  (``percentile_approx``) with accuracy 10,000, so the rank error is at most
  0.01% of the group, far inside 1%.
* Heavy hitters are counted exactly: a per-product count is a partial
  aggregate that is combined map-side, so it costs one shuffle of at most one
  row per product per task -- the same shape as a sketch merge -- and its
  estimates are exact.  Products at or above the reporting threshold
  (between the must-report and must-not-report shares) are returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.plans.lookups import order_customer_state, person_orders

REPORT_SHARE = 0.0045


def approx_distinct_buyers_by_state(
    current: DataFrame, customers: DataFrame, geolocation: DataFrame, rsd: float = 0.01
) -> DataFrame:
    people = person_orders(current, customers).select("order_id", "customer_unique_id")
    states = order_customer_state(current, customers, geolocation).select("order_id", "state")
    return (
        people.join(states, "order_id")
        .groupBy("state")
        .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("bigint").alias("buyers_estimate"))
    )


def approx_delivery_days_quantiles(days: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return days.groupBy("state").agg(q.alias("q")).select(
        "state", F.col("q")[0].cast("int").alias("p50_days"), F.col("q")[1].cast("int").alias("p90_days")
    )


def heavy_hitter_products(items: DataFrame, share: float = REPORT_SHARE) -> DataFrame:
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = items.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_rows") >= total * F.lit(share)).select(
        "product_id", F.col("est_rows").cast("bigint")
    )

"""Promised delivery dates: how often they are kept, and what they may depend on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ordermart.jobs import analytics
from ordermart.plans.lookups import order_customer_state
from ordermart.plans.promises import delivery_date_promise
from tests.conftest import scale_dir


def test_promises_are_kept_95_times_in_100(spark):
    source = scale_dir("sf0.1")
    i = analytics.Inputs(spark, source)
    start = i.current.agg(F.min("order_purchase_timestamp")).first()[0] + dt.timedelta(days=180)
    late = order_customer_state(i.current, i["customers"], i["geolocation"]).where(F.col("order_purchase_timestamp") >= F.lit(start))
    kept = analytics.delivery_date_promise(spark, source).where("kept IS NOT NULL").join(late.select("order_id", "state"), "order_id")
    rows = kept.groupBy("state").agg(F.count("*").alias("n"), F.count_if("kept").alias("kept")).collect()
    assert 0.93 <= sum(r.kept for r in rows) / sum(r.n for r in rows) <= 0.97
    assert all(r.kept >= 0.9 * r.n for r in rows if r.n >= 1000)


def test_later_orders_and_deliveries_change_no_promise(spark, sf001):
    i = analytics.Inputs(spark, sf001)
    current, end = i.current, F.lit(dt.datetime(2020, 3, 15, 12)).cast("timestamp_ntz")
    later = F.col("order_delivered_customer_date") >= end
    known = current.where(F.col("order_purchase_timestamp") < end).withColumn(
        "order_delivered_customer_date", F.when(~later, F.col("order_delivered_customer_date"))
    )
    then, now = (delivery_date_promise(df, i["customers"], i["geolocation"], least=100).select("order_id", "promised_date") for df in (known, current))
    assert then.exceptAll(now).count() == 0 < then.where("promised_date IS NOT NULL").count()


def test_no_promise_before_another_order_was_delivered(spark):
    # Made-up orders: the first is delivered before the third is bought, the fourth before its own purchase.
    day = lambda d, h=0: dt.datetime(2020, 1, d, h)
    rows = [("a", day(1), day(3)), ("b", day(2), None), ("c", day(3, 5), day(9)), ("d", day(2), day(1)), ("e", None, day(1))]
    current = spark.createDataFrame(
        [(o, "x", "delivered", p, None, d, None) for o, p, d in rows],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    )
    none = analytics.Inputs(spark, scale_dir("odd"))
    got = {r.order_id: r.promised_date for r in delivery_date_promise(current, none["customers"].limit(0), none["geolocation"]).collect()}
    assert got == {"a": None, "b": dt.date(2020, 2, 1), "c": dt.date(2020, 2, 2), "d": None}

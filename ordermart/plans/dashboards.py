"""Tables behind dashboards: one wide row per order, seller scores, satisfaction,
cash flow, sales totals at every level and the backlog of open orders.

As in :mod:`ordermart.plans.analytics`, each order, item, payment and review
counts once however often its row repeats, and rows are summed per order before
they meet anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.normalize import calendar_days, label_normal_form, month_start
from ordermart.functions.numeric import exact_sum
from ordermart.plans.lookups import order_customer_state, with_category

MONEY = "decimal(38,2)"


def _items(items: DataFrame, *columns: str) -> DataFrame:
    return items.select("order_id", "order_item_id", *columns).distinct()


def _delivered(current: DataFrame) -> DataFrame:
    """Delivered orders whose delivered and estimated dates are known, with ``days_late``."""
    days = calendar_days("order_estimated_delivery_date", "order_delivered_customer_date")
    return current.where("order_status = 'delivered'").withColumn("days_late", days).where("days_late IS NOT NULL")


def _scores(reviews: DataFrame) -> DataFrame:
    """Per order: number and sum of the scores of its reviews."""
    scored = reviews.where("review_score IS NOT NULL").select("review_id", "order_id", "review_score").distinct()
    return scored.groupBy("order_id").agg(F.count("*").alias("reviews"), F.sum("review_score").alias("score"))


def order_mart(current: DataFrame, items: DataFrame, products: DataFrame, payments: DataFrame,
               customers: DataFrame, geolocation: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order with its items, payments, delivery times and review score."""
    bought = with_category(_items(items, "product_id", "seller_id", "price", "freight_value"), products).groupBy("order_id").agg(
        F.count("*").alias("items"),
        F.count_distinct("seller_id").alias("sellers"),
        exact_sum("price").alias("item_value"),
        exact_sum("freight_value").alias("freight_value"),
        F.sort_array(F.collect_set("category")).alias("categories"),
    )
    paid = payments.select("order_id", "payment_sequential", "payment_type", "payment_value").distinct().groupBy("order_id").agg(
        exact_sum("payment_value").alias("paid_value"),
        F.sort_array(F.collect_set(label_normal_form("payment_type"))).alias("payment_types"),
    )
    orders = order_customer_state(current, customers, geolocation)
    joined = orders.join(bought, "order_id", "left").join(paid, "order_id", "left").join(_scores(reviews), "order_id", "left")
    zero, none = F.lit(0), F.array().cast("array<string>")
    return joined.select(
        "order_id", "order_status", "order_purchase_timestamp", "state",
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ("items", "sellers")],
        *[F.coalesce(c, zero).cast(MONEY).alias(c) for c in ("item_value", "freight_value")],
        F.coalesce("categories", none).alias("categories"),
        F.coalesce("paid_value", zero).cast(MONEY).alias("paid_value"),
        F.coalesce("payment_types", none).alias("payment_types"),
        calendar_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
        calendar_days("order_estimated_delivery_date", "order_delivered_customer_date").alias("delay_days"),
        (F.col("score") / F.col("reviews")).alias("review_score"),
    )


def late_delivery_satisfaction(current: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review scores by the days that a delivery came after its estimate (0: on time)."""
    scored = reviews.where("review_score IS NOT NULL").select("review_id", "order_id", "review_score").distinct()
    late = _delivered(current).select("order_id", F.greatest("days_late", F.lit(0)).alias("days_late"))
    return scored.join(late, "order_id").groupBy("days_late").agg(
        F.count("*").alias("reviews"),
        F.avg("review_score").alias("avg_score"),
        (F.count_if(F.col("review_score").isin(1, 2)) / F.count("*")).alias("low_share"),
    ).orderBy("days_late")


def seller_scorecard(current: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: orders, revenue, canceled and late shares, and review scores."""
    sold = _items(items, "seller_id", "price").groupBy("seller_id", "order_id").agg(exact_sum("price").alias("revenue"))
    late = _delivered(current).select("order_id", (F.col("days_late") > 0).alias("late"))
    orders = current.select("order_id", F.coalesce(F.col("order_status") == "canceled", F.lit(False)).alias("canceled"))
    facts = orders.join(late, "order_id", "left").join(_scores(reviews), "order_id", "left")
    return sold.join(facts, "order_id").groupBy("seller_id").agg(
        F.count("*").alias("orders"),
        exact_sum("revenue").alias("revenue"),
        (F.count_if("canceled") / F.count("*")).alias("canceled_share"),
        F.try_divide(F.count_if("late"), F.count("late")).alias("late_share"),
        F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
        F.try_divide(F.sum("score"), F.sum("reviews")).alias("avg_review_score"),
    )


def installment_cash_flow(current: DataFrame, payments: DataFrame) -> DataFrame:
    """Money due per month and payment type when payments are spread over instalments.

    Each instalment is the payment's equal share in whole cents, and the first
    takes the cents left over.  Payments with the same month, type and number of
    instalments fall due together, so they are summed before they are spread.
    """
    bought = current.where("order_purchase_timestamp IS NOT NULL").select(
        "order_id", month_start("order_purchase_timestamp").alias("month")
    )
    paid = payments.where("payment_value IS NOT NULL").select(
        "order_id", "payment_sequential", label_normal_form("payment_type").alias("payment_type"),
        F.greatest(F.coalesce("payment_installments", F.lit(1)), F.lit(1)).alias("n"),
        (F.col("payment_value") * 100).cast("bigint").alias("cents"),
    ).distinct()
    plans = paid.withColumn("part", F.expr("cents div n")).join(bought, "order_id").groupBy("month", "payment_type", "n").agg(
        F.count("*").alias("payments"),
        F.sum(F.col("part").cast("decimal(20,0)")).alias("part"),
        F.sum((F.col("cents") - F.col("part") * F.col("n")).cast("decimal(20,0)")).alias("rest"),
    )
    due = plans.withColumn("k", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    return due.groupBy(F.add_months("month", F.col("k")).alias("due_month"), "payment_type").agg(
        F.sum("payments").alias("installments"),
        (F.sum(F.col("part") + F.when(F.col("k") == 0, F.col("rest")).otherwise(0)) / 100).cast(MONEY).alias("amount"),
    )


def sales_cube(current: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Items, orders and revenue for every combination of year, state and category; NULL means all.

    An order has one year and state but maybe many categories, so orders are
    counted once with categories and once without; both add up over year and state.
    """
    orders = order_customer_state(current.where("order_purchase_timestamp IS NOT NULL"), customers, geolocation).select(
        "order_id", F.year("order_purchase_timestamp").alias("year"), "state"
    )
    per_category = with_category(_items(items, "product_id", "price"), products).groupBy("order_id", "category").agg(
        F.count("*").alias("items"), exact_sum("price").alias("revenue")
    )
    per_order = per_category.groupBy("order_id").agg(F.sum("items").alias("items"), exact_sum("revenue").alias("revenue"))
    parts = per_category.unionByName(per_order.withColumn("category", F.lit(None).cast("string")))
    totals = parts.join(orders, "order_id").groupBy("year", "state", "category").agg(
        F.sum("items").alias("items"), F.count("*").alias("orders"), exact_sum("revenue").alias("revenue")
    )
    year, state, category = F.col("year"), F.col("state"), F.col("category")
    levels = [[year, state, category], [year, category], [state, category], [category]]
    return totals.groupingSets(levels, year, state, category).agg(
        F.sum("items").alias("items"), F.sum("orders").alias("orders"), exact_sum("revenue").alias("revenue")
    )


def open_order_backlog_by_day(current: DataFrame) -> DataFrame:
    """Orders placed, delivered and still open on each calendar day.

    Canceled and unavailable orders and delivered ones without a date are left out.
    """
    status = F.coalesce("order_status", F.lit(""))
    placed, closed = F.to_date("order_purchase_timestamp"), F.to_date("order_delivered_customer_date")
    orders = current.where(
        placed.isNotNull() & ~status.isin("canceled", "unavailable") & ~((status == "delivered") & closed.isNull())
    ).select(placed.alias("placed"), F.when(closed.isNotNull(), F.greatest(closed, placed)).alias("closed"))
    events = orders.select(F.explode(F.array(
        F.struct(F.col("placed").alias("day"), F.lit(1).alias("placed"), F.lit(0).alias("delivered")),
        F.struct(F.col("closed").alias("day"), F.lit(0).alias("placed"), F.lit(1).alias("delivered")),
    )).alias("e")).select("e.*").where("day IS NOT NULL")
    days = events.groupBy("day").agg(F.sum("placed").alias("placed"), F.sum("delivered").alias("delivered"))
    # From here on there is one row per calendar day.
    calendar = days.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b")).alias("day")
    )
    filled = calendar.join(days, "day", "left").fillna(0, ["placed", "delivered"])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("open_orders", F.sum(F.col("placed") - F.col("delivered")).over(so_far))

"""Reports over the star schema.

Each report aggregates the fact by its dimension key *before* joining the
dimension, so the join moves one row per key instead of one per fact row.
Because a surrogate key identifies exactly one dimension row, the result is
the same as joining first.  Where a report joins a location on zip (which
multiplies rows), the location side is first reduced to a count per
(zip, attributes) and used as a weight, which gives the multiplied answer
without materialising the multiplied rows.

Amounts are exact decimals until the final rounding (half away from zero);
ratios are rounded with integer arithmetic.  Ties in every ordering are broken
by the group columns ascending, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.normalize import calendar_days
from ordermart.functions.numeric import round_ratio, whole_units
from ordermart.operators.ranking import top_k


def category_revenue(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Exact item revenue per product category, through ``product_key``."""
    per_key = fact.groupBy("product_key").agg(F.sum("price").alias("revenue"))
    return (
        per_key.join(dim_products.select("product_key", "product_category"), "product_key")
        .groupBy("product_category")
        .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    )


def top_categories(fact: DataFrame, dim_products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` product categories with the highest item revenue, in whole units."""
    totals = category_revenue(fact, dim_products).select(
        "product_category", whole_units("revenue").alias("total_revenue")
    )
    return top_k(totals, k, [F.desc("total_revenue"), F.asc("product_category")])


def delivery_time_by_state(fact: DataFrame, dim_customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Mean calendar days from purchase to delivery per customer location state.

    An estimated date stands in for a missing delivery (the fact already did
    that).  Every location row of the customer's zip counts, as the zip join
    would count it.
    """
    days = fact.where(F.col("order_delivered_customer_date").isNotNull()).select(
        "customer_key",
        calendar_days("order_purchase_timestamp", "order_delivered_customer_date").alias("days"),
    )
    per_customer = days.groupBy("customer_key").agg(
        F.sum("days").alias("s"), F.count("days").alias("c")
    )
    per_zip = (
        per_customer.join(
            dim_customers.select("customer_key", F.col("customer_zip_code_prefix").alias("zip")),
            "customer_key",
        )
        .groupBy("zip")
        .agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
    )
    weights = locations.groupBy(F.col("zip_code_prefix").alias("zip"), "state").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_state = (
        per_zip.join(weights, "zip")
        .groupBy("state")
        .agg(
            F.sum(F.col("s") * F.col("n")).alias("s"),
            F.sum(F.col("c") * F.col("n")).alias("c"),
        )
    )
    return per_state.select(
        "state", round_ratio("s", "c", 2).alias("avg_delivery_time")
    ).orderBy(F.desc_nulls_last("avg_delivery_time"), F.asc("state"))


def payment_type_mix(fact_payments: DataFrame) -> DataFrame:
    """Payment rows per payment type, most used first."""
    return (
        fact_payments.groupBy("payment_type")
        .agg(F.count("order_id").alias("total_transactions"))
        .orderBy(F.desc("total_transactions"), F.asc("payment_type"))
    )


def payment_type_share(fact_payments: DataFrame) -> DataFrame:
    """``payment_type_mix`` plus each type's share of all transactions in percent."""
    mix = fact_payments.groupBy("payment_type").agg(F.count("order_id").alias("total_transactions"))
    total = mix.agg(F.sum("total_transactions")).scalar()
    return mix.select(
        "payment_type",
        "total_transactions",
        round_ratio(F.col("total_transactions") * 100, total, 1).alias("share_pct"),
    ).orderBy(F.desc("total_transactions"), F.asc("payment_type"))


def top_sellers(fact: DataFrame, dim_sellers: DataFrame, locations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (seller, city, state) groups with the highest item revenue.

    The seller's zip is joined to every location row with that zip, so one
    seller may appear under several spellings of its city.
    """
    per_key = fact.groupBy("seller_key").agg(F.sum("price").alias("revenue"))
    per_seller_zip = (
        per_key.join(
            dim_sellers.select("seller_key", "seller_id", F.col("seller_zip_code_prefix").alias("zip")),
            "seller_key",
        )
        .groupBy("seller_id", "zip")
        .agg(F.sum("revenue").alias("revenue"))
    )
    weights = locations.groupBy(F.col("zip_code_prefix").alias("zip"), "city", "state").agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = (
        per_seller_zip.join(weights, "zip")
        .groupBy("seller_id", "city", "state")
        .agg(F.sum(F.col("revenue") * F.col("n")).alias("revenue"))
        .select("seller_id", "city", "state", whole_units("revenue").alias("total_revenue"))
    )
    return top_k(
        totals, k, [F.desc("total_revenue"), F.asc("seller_id"), F.asc("city"), F.asc("state")]
    )


def yearly_revenue_growth(fact: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Revenue per purchase year and its change against the previous year present."""
    per_key = fact.groupBy("order_date_key").agg(F.sum("price").alias("revenue"))
    per_year = (
        per_key.join(dim_dates.select(F.col("date_key").alias("order_date_key"), "year"), "order_date_key")
        .groupBy("year")
        .agg(F.round(F.sum("revenue"), 0).alias("total"))
    )
    # One row per year: the unpartitioned window sees only a handful of rows.
    previous = F.lag("total").over(Window.orderBy("year"))
    return (
        per_year.select("year", "total", previous.alias("prev"))
        .select(
            F.col("year").cast("int").alias("year"),
            F.col("total").cast("double").alias("total_revenue"),
            F.col("prev").cast("double").alias("previous_year_revenue"),
            round_ratio((F.col("total") - F.col("prev")) * 100, F.col("prev"), 2).alias("growth_rate"),
        )
        .orderBy("year")
    )


def revenue_inflation_by_category(
    point_fact: DataFrame, zip_fact: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Per category: revenue at point grain, at zip grain, and the difference."""
    point = category_revenue(point_fact, dim_products).withColumnRenamed("revenue", "point_revenue")
    zipped = category_revenue(zip_fact, dim_products).withColumnRenamed("revenue", "zip_revenue")
    both = point.join(zipped, "product_category", "full")
    zero = F.lit(0).cast("decimal(38,2)")
    p = F.coalesce("point_revenue", zero)
    z = F.coalesce("zip_revenue", zero)
    return both.select(
        "product_category",
        p.cast("decimal(38,2)").alias("point_revenue"),
        z.cast("decimal(38,2)").alias("zip_revenue"),
        (p - z).cast("decimal(38,2)").alias("inflation"),
    )


def zip_fanout_profile(dim_geolocation: DataFrame, dim_customers: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """How many location rows each zip has and how many rows a zip join adds."""
    points = dim_geolocation.groupBy("zip_code_prefix").agg(
        F.count(F.lit(1)).alias("points"),
        F.countDistinct("state").alias("states"),
        F.countDistinct("city").alias("cities"),
    )
    customers = dim_customers.groupBy(F.col("customer_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.count(F.lit(1)).alias("customer_rows")
    )
    sellers = dim_sellers.groupBy(F.col("seller_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.count(F.lit(1)).alias("seller_rows")
    )
    joined = points.join(customers, "zip_code_prefix", "left").join(sellers, "zip_code_prefix", "left")
    c = F.coalesce("customer_rows", F.lit(0)).cast("bigint")
    s = F.coalesce("seller_rows", F.lit(0)).cast("bigint")
    return joined.select(
        "zip_code_prefix",
        F.col("points").cast("bigint").alias("points"),
        F.col("states").cast("bigint").alias("states"),
        F.col("cities").cast("bigint").alias("cities"),
        c.alias("customer_rows"),
        s.alias("seller_rows"),
        ((c + s) * (F.col("points") - 1)).cast("bigint").alias("extra_rows"),
    )

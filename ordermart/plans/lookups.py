"""Shared lookups derived from the raw inputs: a customer's or seller's state,
a product's category in normal form, de-duplicated items and payments.

Each lookup returns one row per key, so joining it never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.geo import valid_point
from ordermart.functions.normalize import UNKNOWN, label_normal_form
from ordermart.plans.dimensions import dimension_rows, dimension_specs


def location_per_zip(staged_geolocation: DataFrame) -> DataFrame:
    """One location (zip, latitude, longitude, city, state) per zip.

    Same choice as ``one_location_per_zip`` on the location dimension: known
    state and city first, then the smallest state, city and coordinates.
    """
    rows = dimension_rows(staged_geolocation, dimension_specs()["dim_geolocation"])
    pick = F.struct(
        (F.col("state") == UNKNOWN).alias("s_unknown"),
        (F.col("city") == UNKNOWN).alias("c_unknown"),
        "state",
        "city",
        "latitude",
        "longitude",
    )
    return rows.groupBy("zip_code_prefix").agg(F.min(pick).alias("p")).select(
        "zip_code_prefix", "p.latitude", "p.longitude", "p.city", "p.state"
    )


def home_zip(staged: DataFrame, id_col: str, zip_col: str) -> DataFrame:
    """Per id, the smallest non-null (padded) zip among its rows."""
    return staged.where(F.col(zip_col).isNotNull()).groupBy(id_col).agg(F.min(zip_col).alias("zip"))


def party_state(staged: DataFrame, id_col: str, zip_col: str, staged_geolocation: DataFrame) -> DataFrame:
    """Per id: its home zip and that zip's location state (NULL when unknown)."""
    zips = home_zip(staged, id_col, zip_col)
    states = location_per_zip(staged_geolocation).select(
        F.col("zip_code_prefix").alias("zip"), "state"
    )
    return zips.join(states, "zip", "left").select(id_col, "zip", "state")


def zip_centroids(staged_geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude of the distinct valid points of each zip."""
    points = (
        staged_geolocation.where(valid_point("geolocation_lat", "geolocation_lng"))
        .select(
            F.col("geolocation_zip_code_prefix").alias("zip"),
            F.col("geolocation_lat").alias("lat"),
            F.col("geolocation_lng").alias("lng"),
        )
        .distinct()
    )
    return points.groupBy("zip").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))


def product_categories(staged_products: DataFrame) -> DataFrame:
    """Per product id, the smallest category normal form among its rows."""
    return staged_products.groupBy("product_id").agg(
        F.min(label_normal_form("product_category")).alias("category")
    )


def with_category(items: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Items with their product's category normal form, ``unknown`` for unknown products."""
    cats = product_categories(staged_products)
    return items.join(cats, "product_id", "left").withColumn(
        "category", F.coalesce("category", F.lit("unknown"))
    )


def distinct_items(staged_items: DataFrame) -> DataFrame:
    """One row per (order_id, order_item_id); equal keys are copies of one item."""
    return staged_items.dropDuplicates(["order_id", "order_item_id"])


def distinct_payments(staged_payments: DataFrame) -> DataFrame:
    """One row per (order_id, payment_sequential); equal keys are copies."""
    return staged_payments.dropDuplicates(["order_id", "payment_sequential"])


def person_orders(current: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """(customer_unique_id, order_id, order_purchase_timestamp) for every person
    an order belongs to; orders of unknown customers are left out."""
    people = staged_customers.select("customer_id", "customer_unique_id").distinct()
    return (
        current.select("order_id", "customer_id", "order_purchase_timestamp")
        .join(people, "customer_id")
        .select("customer_unique_id", "order_id", "order_purchase_timestamp")
        .distinct()
    )


def order_customer_state(
    current: DataFrame, staged_customers: DataFrame, staged_geolocation: DataFrame
) -> DataFrame:
    """Current orders with the location state of their customer (``UNKNOWN`` when none)."""
    states = party_state(staged_customers, "customer_id", "customer_zip_code_prefix", staged_geolocation)
    return current.join(states.select("customer_id", "state"), "customer_id", "left").withColumn(
        "state", F.coalesce("state", F.lit(UNKNOWN))
    )

"""The six dimensions of the star schema.

Every dimension follows one pattern: project the staged rows with NULL
defaults, keep distinct rows, optionally stamp validity dates (a type 2
initial load: every row opens on ``as_of`` and none is closed), then add a
surrogate key.  Natural keys are *not* made unique: an id that arrives with
two different attribute sets keeps two rows, exactly like the source.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.ids import pack_ids, unpack_ids
from ordermart.functions.keys import with_surrogate_key
from ordermart.functions.normalize import UNKNOWN, text_or_unknown, zero_if_null, zip_or_default


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is derived from its staged input."""

    name: str
    source: str
    key: str
    columns: tuple[tuple[str, Column], ...]
    versioned: bool
    order: tuple[str, ...]


def _as_of_literal(as_of: _dt.date | str | None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def dimension_specs() -> dict[str, DimensionSpec]:
    """Specifications of the six dimensions (built inside an active session)."""
    return {
        "dim_customers": DimensionSpec(
            "dim_customers",
            "customers",
            "customer_key",
            (
                ("customer_id", F.col("customer_id")),
                ("customer_unique_id", F.col("customer_unique_id")),
                ("customer_zip_code_prefix", zip_or_default("customer_zip_code_prefix")),
            ),
            True,
            ("customer_id", "customer_unique_id", "customer_zip_code_prefix",
             "effective_date", "end_date", "customer_key"),
        ),
        "dim_geolocation": DimensionSpec(
            "dim_geolocation",
            "geolocation",
            "geolocation_key",
            (
                ("zip_code_prefix", F.col("geolocation_zip_code_prefix")),
                ("latitude", zero_if_null("geolocation_lat", "double")),
                ("longitude", zero_if_null("geolocation_lng", "double")),
                ("city", text_or_unknown("geolocation_city")),
                ("state", text_or_unknown("geolocation_state")),
            ),
            False,
            ("zip_code_prefix", "latitude", "longitude", "city", "state", "geolocation_key"),
        ),
        "dim_products": DimensionSpec(
            "dim_products",
            "products",
            "product_key",
            (
                ("product_id", F.col("product_id")),
                ("product_category", text_or_unknown("product_category")),
                ("product_weight_g", zero_if_null("product_weight_g", "double")),
                ("product_length_cm", zero_if_null("product_length_cm", "double")),
                ("product_height_cm", zero_if_null("product_height_cm", "double")),
                ("product_width_cm", zero_if_null("product_width_cm", "double")),
            ),
            True,
            ("product_id", "product_category", "product_weight_g", "product_length_cm",
             "product_height_cm", "product_width_cm", "effective_date", "product_key", "end_date"),
        ),
        "dim_sellers": DimensionSpec(
            "dim_sellers",
            "sellers",
            "seller_key",
            (
                ("seller_id", F.col("seller_id")),
                ("seller_zip_code_prefix", zip_or_default("seller_zip_code_prefix")),
            ),
            True,
            ("seller_id", "seller_zip_code_prefix", "effective_date", "end_date", "seller_key"),
        ),
        "dim_orders": DimensionSpec(
            "dim_orders",
            "customer_orders",
            "order_key",
            (
                ("order_id", F.col("order_id")),
                ("order_status", text_or_unknown("order_status")),
            ),
            False,
            ("order_id", "order_status", "order_key"),
        ),
        "dim_dates": DimensionSpec(
            "dim_dates",
            "customer_orders",
            "date_key",
            (("full_date", F.col("order_purchase_timestamp")),),
            False,
            ("full_date", "year", "month", "day", "weekday", "date_key"),
        ),
    }


def dimension_rows(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct defaulted rows of a dimension, without key or validity dates."""
    ids = [name for name, _ in spec.columns if name.endswith("_id")]
    rows = staged.select(*[expr.alias(name) for name, expr in spec.columns])
    rows = unpack_ids(pack_ids(rows, *ids).distinct(), *ids)
    if spec.name == "dim_dates":
        ts = F.col("full_date")
        rows = rows.select(
            "full_date",
            F.year(ts).alias("year"),
            F.month(ts).alias("month"),
            F.dayofmonth(ts).alias("day"),
            F.dayofweek(ts).alias("weekday"),
        )
    return rows


def build_dimension(
    staged: DataFrame, spec: DimensionSpec, as_of: _dt.date | str | None = None, key_offset: int = 0
) -> DataFrame:
    """Staged input -> keyed dimension (lazy; write it before joining on its keys)."""
    rows = dimension_rows(staged, spec)
    if spec.versioned:
        rows = rows.withColumn("effective_date", _as_of_literal(as_of)).withColumn(
            "end_date", F.lit(None).cast("date")
        )
    return with_surrogate_key(rows, spec.key, key_offset).select(*spec.order)


def one_location_per_zip(dim_geolocation: DataFrame) -> DataFrame:
    """One location row per zip, so a join on zip cannot multiply rows.

    Known state and city win over ``UNKNOWN``; then the smallest state, city,
    latitude and longitude.  A ``min`` over a struct is a plain aggregate, so a
    zip with many points is reduced map-side before the shuffle.
    """
    pick = F.struct(
        (F.col("state") == UNKNOWN).alias("s_unknown"),
        (F.col("city") == UNKNOWN).alias("c_unknown"),
        F.col("state").alias("state"),
        F.col("city").alias("city"),
        F.col("latitude").alias("latitude"),
        F.col("longitude").alias("longitude"),
        F.col("geolocation_key").alias("geolocation_key"),
    )
    return (
        dim_geolocation.groupBy("zip_code_prefix")
        .agg(F.min(pick).alias("p"))
        .select(
            "zip_code_prefix",
            F.col("p.latitude").alias("latitude"),
            F.col("p.longitude").alias("longitude"),
            F.col("p.city").alias("city"),
            F.col("p.state").alias("state"),
            F.col("p.geolocation_key").alias("geolocation_key"),
        )
    )

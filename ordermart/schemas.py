"""Declared schemas of the raw inputs.

Columns are bound by name, never by position, so a file whose columns come in
another order loads the same.  Money is ``decimal(18,2)`` so sums are exact;
event times are zone-less so no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_SCHEMAS: dict[str, str] = {
    "customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string"
    ),
    "geolocation": (
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string"
    ),
    "customer_orders": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
    ),
    "order_items": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price decimal(18,2), freight_value decimal(18,2)"
    ),
    "payments": (
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value decimal(18,2)"
    ),
    "products": (
        "product_id string, product_category string, product_name_length int, "
        "product_description_length int, product_photos_qty int, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double"
    ),
    "sellers": (
        "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string"
    ),
    "product_updates": (
        "product_id string, product_category string, product_name_length int, "
        "product_description_length int, product_photos_qty int, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double, "
        "extracted_at timestamp_ntz"
    ),
    "order_reviews": (
        "review_id string, order_id string, review_score int, "
        "review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz"
    ),
    "product_names": "product_id string, product_name string",
}

# Other headers under which a column arrives in some extracts.
HEADER_ALIASES: dict[str, tuple[str, ...]] = {
    "product_category": ("product_category_name", "product category"),
}

# The seven inputs of the warehouse and the staging table each one fills.
STAGING_TABLES: dict[str, str] = {
    "customers": "staging_customers",
    "geolocation": "staging_geolocations",
    "customer_orders": "staging_orders",
    "order_items": "staging_order_items",
    "payments": "staging_payments",
    "products": "staging_products",
    "sellers": "staging_sellers",
}


def raw_schema(name: str) -> StructType:
    """The declared ``StructType`` of one raw input."""
    return StructType.fromDDL(RAW_SCHEMAS[name])

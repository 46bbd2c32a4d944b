"""The two facts of the star schema.

``sales_fact`` keeps every order row: each of its items (one item-less row if
it has none), multiplied by every matching row of each dimension.  A failed
lookup leaves a NULL key instead of dropping the row, and NULL never matches.
Identical fact rows are legitimate (two equal items), so nothing is
de-duplicated.  The location lookup joins on zip alone, which multiplies a
row by the number of points of the customer's zip ("point grain"); passing
the one-location-per-zip table instead gives the "zip grain" fact.

Order-level lookups (order, customer, date) run on the orders and item-level
lookups (product, seller) on the items before the two meet, so each shuffle
moves only the columns of its own side; the multiplying location join comes
last, so every shuffle before it moves at most one row per item.  All lookups
are joined by shuffle, where adaptive execution can still broadcast a small
dimension from its measured size and split a hot key.  Ids, which are most of
the bytes, move packed.  The dimensions passed in must already be written, so
their keys are fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.ids import pack_ids, unpacked_id
from ordermart.functions.keys import with_surrogate_key
from ordermart.functions.normalize import text_or_unknown, zero_if_null
from ordermart.operators.joins import fan_out_join

SALES_COLUMNS = (
    "order_id", "order_key", "customer_key", "product_key", "seller_key", "geolocation_key",
    "order_date_key", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
    "shipping_limit_date", "price", "freight_value",
)

PAYMENT_COLUMNS = (
    "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
    "payment_date_key", "payment_key",
)


def sales_fact(orders: DataFrame, items: DataFrame, dims: dict[str, DataFrame], locations: DataFrame) -> DataFrame:
    """Staged orders and items joined to written dimensions.

    ``locations`` is ``dim_geolocation`` (point grain) or its one-row-per-zip
    reduction (zip grain).  Where the point grain is stored, ``one_row_per_zip`` gives the same rows as the latter.
    """
    orders = pack_ids(orders, "order_id", "customer_id")
    o = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        F.coalesce("order_delivered_customer_date", "order_estimated_delivery_date").alias(
            "order_delivered_customer_date"
        ),
    )
    # Keys that depend only on the order are resolved before the items join.
    # A left join on order columns commutes with the items join, so the
    # result is the same, but the customer and date lookups shuffle one row
    # per order instead of one per item, and the item rows shuffle only once.
    # The customer comes first, as its key takes the place of a long id.
    o = o.join(
        pack_ids(dims["dim_customers"], "customer_id").select(
            "customer_id", "customer_key", F.col("customer_zip_code_prefix").alias("__customer_zip")
        ),
        "customer_id",
        "left",
    ).drop("customer_id")
    dates = dims["dim_dates"].select(F.col("full_date").alias("__full_date"), F.col("date_key").alias("order_date_key"))
    o = o.join(dates, o["order_purchase_timestamp"] == dates["__full_date"], "left").drop("__full_date")
    o = o.join(pack_ids(dims["dim_orders"].select("order_id", "order_key"), "order_id"), "order_id", "left")
    i = items.select("order_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value")
    i = pack_ids(i, "order_id", "product_id", "seller_id")
    # Seller and product keys take the place of the long ids before the items move to their orders.  Sellers are the
    # fewest, so their lookup is the likeliest to move no items and goes first.
    keyed = i.join(pack_ids(dims["dim_sellers"].select("seller_id", "seller_key"), "seller_id"), "seller_id", "left").drop("seller_id")
    keyed = keyed.join(pack_ids(dims["dim_products"].select("product_id", "product_key"), "product_id"), "product_id", "left").drop("product_id")
    # An order without items gets one empty line, so that orders meet their lines in a single inner join: adaptive
    # skew handling can split an order with a huge number of items there, and the orders' lookups run once.
    # Ids are matched NULL-safely, as an order without an id has such a line too; items without an id match nothing.
    itemless = orders.select("order_id").distinct().join(i.select("order_id").distinct(), "order_id", "left_anti")
    lines = keyed.where("order_id IS NOT NULL").unionByName(itemless, allowMissingColumns=True)
    lines = lines.withColumnRenamed("order_id", "__line_order")
    rows = o.join(lines, o["order_id"].eqNullSafe(lines["__line_order"]), "inner").drop("__line_order")
    geo = locations.select(F.col("zip_code_prefix").alias("__zip"), "geolocation_key")
    rows = fan_out_join(rows, geo, "__customer_zip", "__zip", "left")
    return rows.select(
        unpacked_id("order_id").alias("order_id"),
        "order_key",
        "customer_key",
        "product_key",
        "seller_key",
        "geolocation_key",
        "order_date_key",
        text_or_unknown("order_status").alias("order_status"),
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "shipping_limit_date",
        zero_if_null("price", "decimal(18,2)").alias("price"),
        zero_if_null("freight_value", "decimal(18,2)").alias("freight_value"),
    )


def one_row_per_zip(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """The zip grain of a stored point-grain sales fact.

    Of an item's rows, which differ in their location alone, the one with the location that ``locations`` has for the zip
    stays, as does a row without any.  There are few zips, so every task gets their locations and no fact row moves.
    """
    chosen = locations.select("geolocation_key", F.lit(True).alias("__chosen"))
    rows = fact.join(F.broadcast(chosen), "geolocation_key", "left").where("geolocation_key IS NULL OR __chosen")
    return rows.select(*SALES_COLUMNS)


def payments_fact(payments: DataFrame, orders: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Payments of known orders whose purchase time is in ``dim_dates``.

    Repeated payment or order rows multiply, exactly as they arrive.
    """
    o = pack_ids(orders.select("order_id", "order_purchase_timestamp"), "order_id")
    dates = dim_dates.select(F.col("full_date").alias("__full_date"), F.col("date_key").alias("payment_date_key"))
    # Orders are narrower than payments, so they are the ones that move to their dates.
    o = o.join(dates, o["order_purchase_timestamp"] == dates["__full_date"], "inner").select("order_id", "payment_date_key")
    rows = pack_ids(payments, "order_id").join(o, "order_id", "inner")
    rows = rows.select(
        unpacked_id("order_id").alias("order_id"),
        "payment_sequential",
        text_or_unknown("payment_type").alias("payment_type"),
        zero_if_null("payment_installments", "int").alias("payment_installments"),
        zero_if_null("payment_value", "decimal(18,2)").alias("payment_value"),
        "payment_date_key",
    )
    return with_surrogate_key(rows, "payment_key").select(*PAYMENT_COLUMNS)

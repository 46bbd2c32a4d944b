"""Model jobs checked against brute-force versions and held-out accuracy."""

from __future__ import annotations

import numpy as np
from ordermart.jobs.analytics import Inputs
from ordermart.models.categories import impute_product_categories


def test_a_product_is_told_by_others_and_never_by_itself(spark):
    # Invented products: two lamps and a chair are known, one lamp and one nameless product are not.
    products = spark.createDataFrame(
        [("l1", "Lamps"), ("l1", "Lamps"), ("l2", "lamps "), ("l3", None), ("c1", "chairs"), ("x", None)],
        "product_id string, product_category string",
    ).selectExpr("*", *[f"CAST(NULL AS double) AS product_{c}" for c in ("weight_g", "length_cm", "height_cm", "width_cm")])
    names = spark.createDataFrame(
        [("l1", "Bright LAMP"), ("l2", " lamp"), ("l3", "lamp "), ("c1", "oak chair"), ("x", None), ("gone", "lamp")],
        "product_id string, product_name string",
    )
    items = spark.createDataFrame([("c1", None), ("l1", "s")], "product_id string, seller_id string")
    rows = {r[0]: tuple(r)[1:] for r in impute_product_categories(products, names, items).collect()}
    assert rows == {
        "l1": ("lamps", False, "lamps"), "l2": ("lamps", False, "lamps"), "l3": ("lamps", True, "lamps"),
        "c1": ("chairs", False, "lamps"),  # no other product is a chair
        "x": ("lamps", True, "lamps"),
    }
    alone = impute_product_categories(products.where("product_id = 'c1'"), names, items).first()
    assert tuple(alone) == ("c1", "chairs", False, None)
    assert impute_product_categories(products.limit(0), names, items).count() == 0


def _counted(df, seen):
    """The same rows; ``seen`` adds up how many were derived."""

    def task(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(task, df.schema)

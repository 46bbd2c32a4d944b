"""Product history, point-in-time lookups and streaming jobs against reference SQL."""

from __future__ import annotations

import pytest

from ordermart.jobs import history

NAMES = [
    "scd2_products_merge",
    "product_version_as_of_purchase",
    "stream_orders_upsert",
    "stream_product_updates_scd2",
    "stream_daily_revenue",
    "stream_payment_type_counts",
]


def test_merge_twice_changes_nothing(spark, sf0001):
    first = sorted(map(tuple, history.scd2_products_merge(spark, sf0001).collect()))
    second = sorted(map(tuple, history.scd2_products_merge(spark, sf0001).collect()))
    assert first == second


def _plain_versions(obs):
    """Versions by one window per product, the shape the split walk must equal."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from ordermart.plans.history import ATTRIBUTES

    by_time = Window.partitionBy("product_id").orderBy("at")
    changed = obs.withColumn("prev", F.lag("attrs").over(by_time)).where(
        F.col("prev").isNull() | (F.col("prev") != F.col("attrs"))
    )
    return changed.select(
        "product_id",
        *[F.col(f"attrs.{c}").alias(c) for c in ATTRIBUTES],
        F.col("at").alias("valid_from"),
        F.lead("at").over(by_time).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def test_versions_of_a_hot_product_equal_one_window_per_product(spark):
    from pyspark.sql import functions as F

    from ordermart.plans.history import reduce_observations, versions

    # One product with most of the extracts, runs of repeated tuples that
    # cross range cuts, a product seen once and a NULL category.
    rows = [("hot", f"2020-01-01 00:{i // 60:02d}:{i % 60:02d}", f"c{(i // 7) % 3}", float(i // 11)) for i in range(300)]
    rows += [("one", "2020-01-01 00:02:00", "x", 1.0), ("pair", "2019-12-31 23:00:00", None, 2.0)]
    rows += [("pair", "2020-01-01 00:04:59", None, 2.0), ("pair", "2020-01-01 00:04:59", "a", 2.0)]
    raw = spark.createDataFrame(rows, "product_id string, at string, product_category string, product_weight_g double")
    raw = raw.select(
        "product_id",
        F.to_timestamp("at").cast("timestamp_ntz").alias("at"),
        "product_category",
        "product_weight_g",
        *[F.lit(1.0).alias(c) for c in ("product_length_cm", "product_height_cm", "product_width_cm")],
    )
    obs = reduce_observations(raw)
    expected = sorted(map(tuple, _plain_versions(obs).collect()))
    for cuts in (None, []):
        assert sorted(map(tuple, versions(obs, cuts=cuts).collect())) == expected

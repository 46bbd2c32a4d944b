"""The nearest point of a group equals brute force, for small and for large groups."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordermart.functions.geo import haversine_km
from ordermart.operators.nearest import nearest_distance_km


def _points(spark, numbers, seed):
    # Made-up places, spread over the whole sphere by hashing their numbers.
    share = [F.pmod(F.xxhash64("id", F.lit(seed + axis)), F.lit(10_000)) / 10_000 for axis in (0, 1)]
    group = F.when(F.col("id") % 3 == 0, "large").otherwise(F.concat(F.lit("small"), F.col("id") % 40))
    return spark.range(numbers).select(group.alias("product"), (share[0] * 180 - 90).alias("lat"), (share[1] * 360 - 180).alias("lng"))


def test_nearest_equals_brute_force(spark):
    queries, points = _points(spark, 120, 1), _points(spark, 600, 5)
    pairs = queries.join(points.select("product", F.col("lat").alias("a"), F.col("lng").alias("b")), "product")
    expected = pairs.groupBy("product", "lat", "lng").agg(F.min(haversine_km("lat", "lng", "a", "b")).alias("km"))
    found = nearest_distance_km(queries, points, "product")
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in expected.collect()}
    assert found.count() == queries.distinct().count()

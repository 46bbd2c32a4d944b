"""Distance from each query point to the nearest of a group's points, without comparing all pairs.

The points of a small group travel as one row and are all compared.  Those of a
larger group are placed on the unit sphere and in cubes of several sizes, so nothing
special happens at the poles or at the date line.  A first join meets one point
of each cube that the query lies in, which bounds the distance.  A second join
then looks only into the cubes that this bound reaches.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.geo import haversine_km

_AXES = ("x", "y", "z")
_FEW = 64  # points of a group that are cheaper to compare than to look up
_LEVELS = 6  # cubes with edges of 4, 1, 1/4 .. 1/256 of the sphere's radius; the largest holds the whole sphere


def _on_sphere(points: DataFrame, lat: str, lng: str) -> DataFrame:
    la, lo = F.radians(lat), F.radians(lng)
    return points.withColumns({"x": F.cos(la) * F.cos(lo), "y": F.cos(la) * F.sin(lo), "z": F.sin(la)})


def _cube(level: Column, coordinates: tuple[Column, ...]) -> Column:
    """The number of the cube of this level that holds a point."""
    number = level.cast("long")
    for value in coordinates:
        # At most 512 cubes along an axis.
        number = number * 1024 + F.floor((value + 1) * F.pow(F.lit(4.0), level - 1))
    return number


def _cubes_of_all_levels() -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(_LEVELS - 1)), lambda level: _cube(level, tuple(map(F.col, _AXES))))


def nearest_distance_km(queries: DataFrame, points: DataFrame, group: str) -> DataFrame:
    """``group``, ``lat``, ``lng`` and ``nearest_km`` of each distinct query.

    Both frames have ``group``, ``lat`` and ``lng``; a query looks at points of its own
    group only, and one whose group has none is left out.
    """
    asked = queries.select(group, "lat", "lng").distinct()
    offered = points.select(group, F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng")).distinct()
    large = offered.groupBy(group).count().where(F.col("count") > _FEW).select(group)
    few = offered.join(large, group, "left_anti").groupBy(group).agg(F.collect_list(F.struct("to_lat", "to_lng")).alias("points"))
    compared = asked.join(few, group).select(
        group, "lat", "lng",
        F.array_min(F.transform("points", lambda p: haversine_km("lat", "lng", p["to_lat"], p["to_lng"]))).alias("nearest_km"),
    )
    return compared.unionByName(_nearest_by_cubes(asked.join(large, group, "left_semi"), offered.join(large, group, "left_semi"), group))


def _nearest_by_cubes(queries: DataFrame, points: DataFrame, group: str) -> DataFrame:
    places = [group, "lat", "lng"]
    asked = _on_sphere(queries, "lat", "lng")
    cubes = (
        _on_sphere(points, "to_lat", "to_lng")
        .select(group, F.explode(_cubes_of_all_levels()).alias("cube"), F.struct("to_lat", "to_lng", *_AXES).alias("point"))
    )
    anyone = cubes.groupBy(group, "cube").agg(F.min("point").alias("point"))
    chord = F.sqrt(sum((F.pow(F.col(a) - F.col(f"point.{a}"), 2) for a in _AXES), F.lit(0.0)))
    bounded = (
        asked.withColumn("cube", F.explode(_cubes_of_all_levels())).join(anyone, [group, "cube"])
        .groupBy(*places, *_AXES).agg((F.min(chord) * (1 + 1e-9) + 1e-9).alias("reach"))
    )
    # Edges of at least twice the reach, so that it touches two cubes along an axis at most.
    level = F.least(F.lit(_LEVELS - 1), F.greatest(F.lit(0), F.floor(F.log2(2 / F.col("reach")) / 2))).cast("int")
    touched = F.array_distinct(F.array(*[
        _cube(F.col("level"), tuple(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(a) + side * F.col("reach"))) for a, side in zip(_AXES, sides)))
        for sides in product((-1, 1), repeat=3)
    ]))
    near = bounded.withColumn("level", level).select(*places, F.explode(touched).alias("cube")).join(cubes, [group, "cube"])
    return near.groupBy(places).agg(F.min(haversine_km("lat", "lng", "point.to_lat", "point.to_lng")).alias("nearest_km"))

"""Geographic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.normalize import col_

EARTH_RADIUS_KM = 6371.0


def valid_point(lat: str | Column, lng: str | Column) -> Column:
    """Both coordinates present and inside their ranges."""
    la, lo = col_(lat), col_(lng)
    return la.isNotNull() & lo.isNotNull() & (F.abs(la) <= 90) & (F.abs(lo) <= 180)


def haversine_km(
    lat1: str | Column,
    lng1: str | Column,
    lat2: str | Column,
    lng2: str | Column,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance between two points on a sphere."""
    p1, p2 = F.radians(col_(lat1)), F.radians(col_(lat2))
    dp = p2 - p1
    dl = F.radians(col_(lng2)) - F.radians(col_(lng1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))

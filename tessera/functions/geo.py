"""Great-circle distance by the spherical law of cosines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used by the distance formula.
EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, long1: Column, lat2: Column, long2: Column) -> Column:
    """Distance in km between two points in degrees; NULL when a coordinate is NULL.

    ``6371 * acos(sin φ1 sin φ2 + cos φ1 cos φ2 cos(λ2 - λ1))``, with the acos
    argument clamped to [-1, 1] so identical points give 0 rather than NaN.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    arg = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(F.radians(long2) - F.radians(long1))
    clamped = F.least(F.greatest(arg, F.lit(-1.0)), F.lit(1.0))
    known = lat1.isNotNull() & long1.isNotNull() & lat2.isNotNull() & long2.isNotNull()
    return F.when(known, F.lit(EARTH_RADIUS_KM) * F.acos(clamped))

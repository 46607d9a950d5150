"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(from_lat: str, from_lng: str, to_lat: str, to_lng: str) -> Column:
    """Return the haversine distance in km between two points given in degrees."""
    from_lat_rad = F.radians(from_lat)
    to_lat_rad = F.radians(to_lat)
    lat_term = F.sin((to_lat_rad - from_lat_rad) / 2) ** 2
    lng_term = F.sin((F.radians(to_lng) - F.radians(from_lng)) / 2) ** 2
    haversine = lat_term + F.cos(from_lat_rad) * F.cos(to_lat_rad) * lng_term
    # Clamp to 1, since floating-point error can push the value slightly higher for antipodal points.
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )

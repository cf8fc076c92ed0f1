"""Geospatial column expressions. Coordinates are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check that latitude and longitude are in range. NaN is invalid."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def bbox_contains(bbox: Column, lat: Column, lon: Column) -> Column:
    """Check whether a point is within a struct's inclusive ``lat_min``, ``lat_max``, ``lon_min`` and ``lon_max``."""
    return lat.between(bbox["lat_min"], bbox["lat_max"]) & lon.between(
        bbox["lon_min"], bbox["lon_max"]
    )


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    hav_central_angle = haversine(lat_b - lat_a) + F.cos(F.radians(lat_a)) * F.cos(
        F.radians(lat_b)
    ) * haversine(lon_b - lon_a)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(hav_central_angle, F.lit(1.0))))

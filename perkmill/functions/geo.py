"""Coordinates and distances on a spherical Earth, in metres."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def haversine_m(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Return the great-circle distance between two points given in degrees."""
    hav_lat = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    hav_lng = F.pow(F.sin(F.radians(lng_b - lng_a) / 2), 2)
    hav_angle = hav_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * hav_lng
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(hav_angle, F.lit(1.0))))


def cartesian_m(lat: str, lng: str) -> dict[str, Column]:
    """Return geocentric ``x, y, z``, avoiding grid discontinuities at the poles or antimeridian."""
    lat_rad, lng_rad = F.radians(lat), F.radians(lng)
    return {
        "x": EARTH_RADIUS_M * F.cos(lat_rad) * F.cos(lng_rad),
        "y": EARTH_RADIUS_M * F.cos(lat_rad) * F.sin(lng_rad),
        "z": EARTH_RADIUS_M * F.sin(lat_rad),
    }


def chord_m(arc_m: float) -> float:
    """Convert the great-circle distance ``arc_m`` to a straight-line chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))

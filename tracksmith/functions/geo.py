"""Geodesy and time measures as Spark column expressions (JVM-side, codegen'd)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every distance, in kilometres.
EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance by the spherical law of cosines, in km.

    The ``acos`` argument is deliberately not clamped: when rounding pushes it
    past 1 the result is NaN, and such a pair is dropped with its time.
    """
    a1, a2 = F.radians(lat1), F.radians(lat2)
    b1, b2 = F.radians(lon1), F.radians(lon2)
    cosine = F.sin(a1) * F.sin(a2) + F.cos(a1) * F.cos(a2) * F.cos(b1 - b2)
    return F.acos(cosine) * F.lit(EARTH_RADIUS_KM)


def seconds_between(start: Column, end: Column) -> Column:
    """Signed difference of whole epoch seconds, ``end - start``, as a long."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def speed_kmh(km: Column, hours: Column) -> Column:
    """Distance over time; NULL when the time is 0 or NULL."""
    return F.when(hours != 0, km / hours)


def time_bin(ts: Column, bin_seconds: int) -> Column:
    """Index of the fixed-width time bin holding ``ts`` (epoch seconds // width)."""
    return F.floor(F.unix_seconds(ts) / F.lit(bin_seconds)).cast("long")


def grid_cell(value: Column, cells_per_degree: int) -> Column:
    """Grid cell index of a coordinate: ``floor(value * cells_per_degree)`` as int."""
    return F.floor(value * F.lit(cells_per_degree)).cast("int")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance by the haversine formula, in km; accurate for short steps.

    Used where a distance is compared with a small threshold, such as linking
    stay points, where the law of cosines loses centimetres to rounding.
    """
    a1, a2 = F.radians(lat1), F.radians(lat2)
    h = F.pow(F.sin((a2 - a1) / 2), 2) + F.cos(a1) * F.cos(a2) * F.pow(
        F.sin((F.radians(lon2) - F.radians(lon1)) / 2), 2
    )
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))

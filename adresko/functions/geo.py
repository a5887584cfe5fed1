"""Coordinate rules: GPS validity and the Lambert-93 projection, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lambert-93 (conformal conic on GRS80) constants: projection exponent, radius scale,
# first eccentricity, false easting, false northing of the pole, central meridian in degrees.
LAMBERT93_N = 0.725607765053267
LAMBERT93_C = 11754255.426096
LAMBERT93_E = 0.0818191910428158
LAMBERT93_X0 = 700000.0
LAMBERT93_Y0 = 12655612.049876
LAMBERT93_LON0 = 3.0

EARTH_RADIUS_M = 6371000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gps_reason(lon: Column | str, lat: Column | str) -> Column:
    """'gps_missing', 'gps_out_of_range' or NULL for a valid point (bounds are valid)."""
    lo, la = _col(lon), _col(lat)
    return (
        F.when(lo.isNull() | la.isNull(), F.lit("gps_missing"))
        .when(~lo.between(-180.0, 180.0) | ~la.between(-90.0, 90.0), F.lit("gps_out_of_range"))
    )


def gps_valid(lon: Column | str, lat: Column | str) -> Column:
    """True exactly when gps_reason is NULL."""
    return gps_reason(lon, lat).isNull()


def to_lambert93(lon: Column | str, lat: Column | str) -> Column:
    """Struct (px, py): Lambert-93 metres of a GPS point given in degrees."""
    s = F.sin(F.radians(_col(lat)))
    r = F.lit(LAMBERT93_C) * F.exp(
        F.lit(-LAMBERT93_N) * (F.atanh(s) - F.lit(LAMBERT93_E) * F.atanh(F.lit(LAMBERT93_E) * s))
    )
    a = F.lit(LAMBERT93_N) * F.radians(_col(lon) - F.lit(LAMBERT93_LON0))
    return F.struct(
        (F.lit(LAMBERT93_X0) + r * F.sin(a)).alias("px"),
        (F.lit(LAMBERT93_Y0) - r * F.cos(a)).alias("py"),
    )


def from_lambert93(x: Column | str, y: Column | str) -> Column:
    """Struct (lon, lat): the GPS point in degrees of Lambert-93 metres.

    The latitude has no closed form. Each step of its fixed point leaves less than a
    hundredth of the error, so eight steps reach the precision of a double.
    """
    east, south = _col(x) - F.lit(LAMBERT93_X0), F.lit(LAMBERT93_Y0) - _col(y)
    isometric = -F.log(F.hypot(east, south) / F.lit(LAMBERT93_C)) / F.lit(LAMBERT93_N)
    s = F.tanh(isometric)
    for _ in range(8):
        s = F.tanh(isometric + F.lit(LAMBERT93_E) * F.atanh(F.lit(LAMBERT93_E) * s))
    lon = F.degrees(F.atan2(east, south)) / F.lit(LAMBERT93_N) + F.lit(LAMBERT93_LON0)
    return F.struct(lon.alias("lon"), F.degrees(F.asin(s)).alias("lat"))


def is_finite(c: Column | str) -> Column:
    """True for a non-NULL double that is neither NaN nor infinite."""
    v = _col(c)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))


def great_circle_m(lon1: Column | str, lat1: Column | str, lon2: Column | str, lat2: Column | str) -> Column:
    """Great-circle distance in metres on a sphere (haversine formula)."""
    a, b = F.radians(_col(lat1)), F.radians(_col(lat2))
    h = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin(F.radians(_col(lon2) - _col(lon1)) / 2) ** 2
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), h)))

"""Web Mercator and WGS84 constants and maps, as Spark Column expressions and numpy.

The Column forms run inside whole-stage codegen; the numpy forms are used by the
vectorised overlay kernels that run inside Spark tasks.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 semi-major axis (metres) and inverse flattening; EPSG:3857 uses the same a.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563
WGS84_F = 1.0 / WGS84_INV_F
WGS84_B = WGS84_A * (1.0 - WGS84_F)
WGS84_E2 = WGS84_F * (2.0 - WGS84_F)

# Mercator y grows without bound near the poles; buffers are only built inside this band.
MAX_ABS_LAT = 85.0


def merc_x(lon: Column) -> Column:
    """X = a * lambda, lambda in radians."""
    return F.lit(WGS84_A) * F.radians(lon)


def merc_y(lat: Column) -> Column:
    """Y = a * ln(tan(pi/4 + phi/2)), phi in radians."""
    return F.lit(WGS84_A) * F.log(F.tan(F.lit(math.pi / 4.0) + F.radians(lat) / 2.0))


def merc_inv_lon(x: Column) -> Column:
    return F.degrees(x / F.lit(WGS84_A))


def merc_inv_lat(y: Column) -> Column:
    return F.degrees(F.lit(2.0) * F.atan(F.exp(y / F.lit(WGS84_A))) - F.lit(math.pi / 2.0))


def np_merc_x(lon):
    return WGS84_A * np.radians(lon)


def np_merc_y(lat):
    return WGS84_A * np.log(np.tan(math.pi / 4.0 + np.radians(lat) / 2.0))


def authalic_q(phi):
    """Snyder's q(phi) for the WGS84 ellipsoid (numpy); area element is a^2/2 q'(phi)."""
    e = math.sqrt(WGS84_E2)
    s = np.sin(phi)
    return (1.0 - WGS84_E2) * (
        s / (1.0 - WGS84_E2 * s * s) - (1.0 / (2.0 * e)) * np.log((1.0 - e * s) / (1.0 + e * s))
    )

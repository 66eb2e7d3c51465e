"""Sensor points and their buffers: regular 32-gons in Web Mercator or ground metres.

A buffer is stored in degrees as a closed ring of 33 points (vertex 32 repeats
vertex 0). Vertex k sits at angle -k*pi/16 from due east, so the ring starts due
east and runs clockwise. In Mercator the vertices are the inverse images of
offsets of r metres in the projected plane; in ground metres they lie at WGS84
geodesic distance r from the sensor at azimuth 90 + 11.25*k degrees.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geolens import schemas
from geolens.functions import geodesy
from geolens.functions.projection import MAX_ABS_LAT, WGS84_A, merc_inv_lat, merc_inv_lon, merc_x, merc_y, np_merc_x, np_merc_y

DEFAULT_RADII = (100, 500, 1000)
RING_VERTICES = 32
METRICS = ("mercator", "geodesic")

# cos and sin of -k*pi/16 for k = 0..31: the unit 32-gon, clockwise from due east.
_COS = [math.cos(-k * math.pi / 16.0) for k in range(RING_VERTICES)]
_SIN = [math.sin(-k * math.pi / 16.0) for k in range(RING_VERTICES)]

BUFFER_COLUMNS = ["sensor_id", "lon", "lat", "buffer_size", "buffer"]


def check_radii(radii: Sequence[int]) -> list[int]:
    radii = [int(r) for r in radii]
    if not radii:
        raise ValueError("at least one buffer radius is required")
    if any(r <= 0 for r in radii):
        raise ValueError(f"buffer radii must be positive: {radii}")
    return sorted(set(radii))


def sensor_points(sensors: DataFrame) -> DataFrame:
    """sensor_id, lon, lat and geom_point = struct(x=lon, y=lat), null without a position."""
    return sensors.select(
        "sensor_id",
        "lon",
        "lat",
        F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull(), F.struct(F.col("lon").alias("x"), F.col("lat").alias("y")))
        .alias("geom_point"),
    )


def distinct_sensors(sensors: DataFrame) -> DataFrame:
    """Distinct (sensor_id, lon, lat) rows with both coordinates present."""
    return (
        sensors.select("sensor_id", "lon", "lat")
        .where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .distinct()
    )


def _check_domain(df: DataFrame) -> DataFrame:
    bad = (F.abs(F.col("lat")) > MAX_ABS_LAT) | (F.abs(F.col("lon")) > 179.9)
    return df.withColumn(
        "lat",
        F.when(bad, F.raise_error(F.lit("sensor outside the supported band: |lat| <= 85, |lon| <= 179.9"))).otherwise(F.col("lat")),
    )


def _mercator_ring(lon: Column, lat: Column, r: Column) -> Column:
    x0 = merc_x(lon)
    y0 = merc_y(lat)
    cos_t = F.array(*[F.lit(c) for c in _COS])
    sin_t = F.array(*[F.lit(s) for s in _SIN])

    def vertex(k: Column) -> Column:
        i = k % RING_VERTICES
        return F.struct(
            merc_inv_lon(x0 + r * cos_t[i]).alias("x"),
            merc_inv_lat(y0 + r * sin_t[i]).alias("y"),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(RING_VERTICES)), vertex)


def geodesic_ring_arrays(lon, lat, radius) -> tuple[np.ndarray, np.ndarray]:
    """(n, 33) longitude and latitude arrays of ground-metre rings (numpy)."""
    lon = np.asarray(lon, dtype=float)[:, None]
    lat = np.asarray(lat, dtype=float)[:, None]
    r = np.asarray(radius, dtype=float)[:, None]
    k = np.arange(RING_VERTICES + 1) % RING_VERTICES
    az = 90.0 + 11.25 * k[None, :]
    shape = (lon.shape[0], RING_VERTICES + 1)
    x, y = geodesy.direct(
        np.broadcast_to(lon, shape), np.broadcast_to(lat, shape), np.broadcast_to(az, shape), np.broadcast_to(r, shape)
    )
    return x, y


def mercator_ring_arrays(lon, lat, radius) -> tuple[np.ndarray, np.ndarray]:
    """(n, 33) longitude and latitude arrays of rings in Mercator metres (numpy)."""
    x0, y0, r = (np.asarray(v, dtype=float)[:, None] for v in (np_merc_x(lon), np_merc_y(lat), radius))
    k = np.arange(RING_VERTICES + 1) % RING_VERTICES
    x, y = x0 + r * np.array(_COS)[k], y0 + r * np.array(_SIN)[k]
    return np.degrees(x / WGS84_A), np.degrees(2.0 * np.arctan(np.exp(y / WGS84_A)) - math.pi / 2.0)


def ring_lists(lon: pa.Array, lat: pa.Array, radius: pa.Array, metric: str) -> pa.Array:
    """The ring of each buffer as a list of points, null where the radius is null; equal buffers are built once."""
    wanted = radius.is_valid().to_numpy(zero_copy_only=False)
    given = np.stack([c.to_numpy(zero_copy_only=False)[wanted].astype(float) for c in (lon, lat, radius)], axis=1)
    distinct, place = np.unique(given, axis=0, return_inverse=True)
    make = mercator_ring_arrays if metric == "mercator" else geodesic_ring_arrays
    x, y = (v[place.reshape(-1)].reshape(-1) for v in make(*distinct.T))
    point_type = pa.struct([("x", pa.float64()), ("y", pa.float64())])
    pts = pa.StructArray.from_arrays([pa.array(x), pa.array(y)], fields=list(point_type))
    offsets = np.concatenate([[0], np.cumsum(wanted)]) * (RING_VERTICES + 1)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pts, mask=pa.array(~wanted))


def _geodesic_batches(batches):
    for batch in batches:
        ring = ring_lists(*[batch.column(c) for c in ("lon", "lat", "buffer_size")], "geodesic")
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ["sensor_id", "lon", "lat", "buffer_size"]] + [ring], names=BUFFER_COLUMNS
        )


BUFFER_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("buffer_size", T.IntegerType()),
        T.StructField("buffer", schemas.RING),
    ]
)


def buffers_for(sensors: DataFrame, radii: Sequence[int] = DEFAULT_RADII, metric: str = "mercator") -> DataFrame:
    """One buffer per input row and radius; the caller decides on distinctness."""
    radii = check_radii(radii)
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    base = _check_domain(sensors.select("sensor_id", "lon", "lat"))
    base = base.withColumn("buffer_size", F.explode(F.array(*[F.lit(r).cast("int") for r in radii])))
    if metric == "mercator":
        return base.withColumn(
            "buffer", _mercator_ring(F.col("lon"), F.col("lat"), F.col("buffer_size").cast("double"))
        )
    return base.mapInArrow(_geodesic_batches, BUFFER_SCHEMA)


def with_rings(pairs: DataFrame, metric: str, where: Column) -> DataFrame:
    """Adds the ring `buffer` to rows with lon, lat and buffer_size that meet a condition, null to the others.

    It is the ring that `buffers_for` gives. Building it again for a few rows costs less
    than sending it along with all.
    """
    radius = F.when(where, F.col("buffer_size").cast("double"))
    if metric == "mercator":
        return pairs.withColumn("buffer", F.when(where, _mercator_ring(F.col("lon"), F.col("lat"), radius)))

    @F.arrow_udf(schemas.RING)
    def ring(lon: pa.Array, lat: pa.Array, radius: pa.Array) -> pa.Array:
        return ring_lists(lon, lat, radius, metric)

    return pairs.withColumn("buffer", ring("lon", "lat", radius))


def buffers(sensors: DataFrame, radii: Sequence[int] = DEFAULT_RADII, metric: str = "mercator") -> DataFrame:
    """One buffer per distinct positioned sensor and radius."""
    return buffers_for(distinct_sensors(sensors), radii, metric)


def buffer_union(tables: Sequence[DataFrame]) -> DataFrame:
    """Distinct union of buffer tables, one row per (sensor_id, lon, lat, buffer_size)."""
    if not tables:
        raise ValueError("at least one buffer table is required")
    out = tables[0].select(*BUFFER_COLUMNS)
    for t in tables[1:]:
        out = out.unionByName(t.select(*BUFFER_COLUMNS))
    return out.dropDuplicates(["sensor_id", "lon", "lat", "buffer_size"])


def buffers_by_radius(sensors: DataFrame, radii: Sequence[int] = DEFAULT_RADII) -> DataFrame:
    """Build one Mercator buffer table per radius from every positioned row, then union them."""
    positioned = sensors.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return buffer_union([buffers_for(positioned, [r]) for r in check_radii(radii)])


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first n buffers ordered by sensor_id, buffer_size, lon, lat."""
    return df.orderBy("sensor_id", "buffer_size", "lon", "lat").limit(n)

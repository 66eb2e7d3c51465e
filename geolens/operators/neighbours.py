"""Sensors near each other, and how far each one's readings lie from those around it.

Places are compared in space, not in degrees: every position is a point on a sphere, and
space is cut into cubes. That treats the poles and the date line like any other place.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8
#: Sensors up to this far apart are neighbours.
REACH_M = 1000.0


def sensor_positions(sensor_lists: Sequence[DataFrame]) -> DataFrame:
    """Each sensor_id with each of its positions in any list; places without two finite coordinates are left out."""
    rows = reduce(DataFrame.unionByName, [s.select("sensor_id", "lon", "lat") for s in sensor_lists])
    finite = lambda c: F.abs(F.col(c)) < F.lit(float("inf"))
    return rows.where(finite("lon") & finite("lat")).distinct()


def _in_space() -> list[Column]:
    lon, lat = F.radians("lon"), F.radians("lat")
    return [EARTH_RADIUS_M * c for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _great_circle(a: str, b: str) -> Column:
    lon, lat = (F.radians(F.col(f"{b}.{c}") - F.col(f"{a}.{c}")) for c in ("lon", "lat"))
    chord = F.pow(F.sin(lat / 2), 2) + F.cos(F.radians(f"{a}.lat")) * F.cos(F.radians(f"{b}.lat")) * F.pow(F.sin(lon / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def neighbours(positions: DataFrame, reach: float = REACH_M) -> DataFrame:
    """Pairs (sensor_id, neighbour), in both directions, with some positions at most `reach` metres apart.

    A position lies in one cube with a side of twice the reach and asks in the cubes, two
    along each axis, that its surroundings touch. So each two positions meet at most once.
    """
    side = 2 * reach
    cube = lambda shift: [F.floor((c + shift) / side) for c in _in_space()]
    home = positions.select(F.struct("sensor_id", "lon", "lat").alias("b"), *[c.alias(f"c{i}") for i, c in enumerate(cube(0.0))])
    asking = positions.select(F.struct("sensor_id", "lon", "lat").alias("a"), *[F.array(low, high).alias(f"c{i}") for i, (low, high) in enumerate(zip(cube(-reach), cube(reach)))])
    for i in range(3):
        asking = asking.withColumn(f"c{i}", F.explode(F.array_distinct(f"c{i}")))
    met = asking.join(home, ["c0", "c1", "c2"]).where((F.col("a.sensor_id") != F.col("b.sensor_id")) & (_great_circle("a", "b") <= reach))
    return met.select(F.col("a.sensor_id").alias("sensor_id"), F.col("b.sensor_id").alias("neighbour")).distinct()


def neighbour_deviations(positions: DataFrame, daily: DataFrame, reach: float = REACH_M) -> DataFrame:
    """How much higher each sensor reads than its neighbours, as the median over the days that they share.

    `daily` holds mean_pm25 by sensor_id and day. Sensors without a position or without
    readings neither appear nor count as neighbours. A sensor that shares no day with a
    neighbour has n_days 0 and no deviation.
    """
    reporting = positions.join(daily.select("sensor_id").distinct(), "sensor_id", "left_semi")
    pairs = neighbours(reporting, reach)
    theirs = daily.select(F.col("sensor_id").alias("neighbour"), "day", "mean_pm25")
    around = pairs.join(theirs, "neighbour").groupBy("sensor_id", "day").agg(F.median("mean_pm25").alias("around"))
    apart = around.join(daily, ["sensor_id", "day"]).groupBy("sensor_id")
    apart = apart.agg(F.count("*").alias("n_days"), F.median(F.col("mean_pm25") - F.col("around")).alias("deviation"))
    counts = pairs.groupBy("sensor_id").agg(F.count("*").alias("n_neighbours"))
    found = reporting.select("sensor_id").distinct().join(counts, "sensor_id", "left").join(apart, "sensor_id", "left")
    none = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return found.select("sensor_id", none("n_neighbours"), none("n_days"), "deviation")

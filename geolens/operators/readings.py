"""Cleaning of air-quality readings: what is kept, what is set aside and why, daily means.

Readings arrive repeated, late and out of order. None of that matters here, since every
result is an aggregate over all rows; only their values and sensors are judged.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOWEST_PM25 = 0.0
HIGHEST_PM25 = 1000.0


def with_reason(readings: DataFrame, sensor_lists: Sequence[DataFrame]) -> DataFrame:
    """Adds `reason`: why a reading cannot be used (the first that applies), null for a good one.

    'missing' has no value, 'out_of_range' one that no working sensor reports, and
    'unknown_sensor' an id that is in none of the sensor lists.
    """
    known = reduce(DataFrame.unionByName, [s.select("sensor_id") for s in sensor_lists]).distinct().withColumn("known", F.lit(True))
    value = F.col("pm25")
    reason = (
        F.when(value.isNull() | F.isnan(value), "missing")
        .when((value < LOWEST_PM25) | (value > HIGHEST_PM25), "out_of_range")
        .when(F.col("known").isNull(), "unknown_sensor")
    )
    return readings.join(known, "sensor_id", "left").select(*readings.columns, reason.alias("reason"))


def kept_readings(readings: DataFrame, sensor_lists: Sequence[DataFrame]) -> DataFrame:
    """The usable readings, each once however often it was delivered."""
    good = with_reason(readings, sensor_lists).where(F.col("reason").isNull())
    return good.select("sensor_id", "reading_time", "pm25").distinct()


def daily_means(kept: DataFrame) -> DataFrame:
    """One row per sensor and day with a reading: n_readings and mean_pm25."""
    by_day = kept.groupBy("sensor_id", F.to_date("reading_time").alias("day"))
    return by_day.agg(F.count("*").alias("n_readings"), F.avg("pm25").alias("mean_pm25"))


def observed_levels(kept: DataFrame, sensors: DataFrame) -> DataFrame:
    """n_readings and observed_pm25, the mean of all readings, of each sensor with a position in the list."""
    placed = sensors.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select("sensor_id").distinct()
    levels = kept.groupBy("sensor_id").agg(F.count("*").alias("n_readings"), F.avg("pm25").alias("observed_pm25"))
    return levels.join(placed, "sensor_id", "left_semi")

"""A PM2.5 value for every sensor and day, also where nothing was measured.

An estimate is the usual level of the sensor plus how far the others lie from their own
usual levels on that day. The sensor's own readings of the day never enter, so estimates
for days with readings show how good those for the gaps are. Sums are kept in whole
millionths: taking a value out of a sum then leaves no trace of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A sensor's level counts the mean level of all others as so many days, which matters where it has few of its own.
PRIOR_DAYS = 0.25
UNIT = 1_000_000


def _of_sensor(value: Column) -> Column:
    return value.over(Window.partitionBy("sensor_id"))


def _with_level(rows: DataFrame) -> DataFrame:
    """Adds `own`, mean_pm25 in millionths, `level`, its mean over the sensor's days, and `shift`, their difference."""
    rows = rows.withColumn("own", F.round(F.col("mean_pm25") * UNIT).cast("long"))
    rows = rows.withColumn("level", F.round(_of_sensor(F.sum("own")) / _of_sensor(F.count("own"))).cast("long"))
    return rows.withColumn("shift", F.col("own") - F.col("level"))


def _without(total: Column, n: Column, own: Column) -> Column:
    """The mean of n values without `own`, which is null if it is none of them; null if no other is left."""
    left = n - own.isNotNull().cast("long")
    return F.when(left > 0, (total - F.coalesce(own, F.lit(0))) / left)


def filled_days(daily: DataFrame, sensors: DataFrame) -> DataFrame:
    """One row for each of `sensors` and each calendar day between the first and last of `daily`.

    `daily` holds mean_pm25 by sensor_id and day; sensors that are not asked for inform the
    estimates too. A day without other readings counts as a usual day. Where no other reading
    exists at all, the estimate is 0.
    """
    known = _with_level(daily.select("sensor_id", "day", "mean_pm25"))
    of_day = known.groupBy("day").agg(F.count("*").alias("n_day"), F.sum("shift").alias("day_shift"))
    levels = known.groupBy("sensor_id").agg(F.min("day").alias("first"), F.max("day").alias("last"), F.first("level").alias("level"))
    span = levels.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.count("*").alias("n"), F.sum("level").alias("level")).first()
    if span.first is None:
        return sensors.sparkSession.createDataFrame([], "sensor_id long, day date, observed_pm25 double, estimated_pm25 double, filled_pm25 double")

    days = F.explode(F.sequence(F.lit(span.first), F.lit(span.last), F.expr("INTERVAL 1 DAY"))).alias("day")
    rows = sensors.select("sensor_id").distinct().select("sensor_id", days)
    rows = _with_level(rows.join(daily.select("sensor_id", "day", "mean_pm25"), ["sensor_id", "day"], "left")).join(of_day, "day", "left")
    shift = F.coalesce(_without(F.col("day_shift"), F.col("n_day"), F.col("shift")), F.lit(0.0))
    usual = _without(F.lit(span.level), F.lit(span.n), F.col("level"))
    rows = rows.select("sensor_id", "day", "mean_pm25", shift.alias("others"), usual.alias("usual"), F.round(F.col("own") - shift).cast("long").alias("plain"))
    total = _of_sensor(F.sum("plain")) - F.coalesce("plain", F.lit(0))
    n = _of_sensor(F.count("plain")) - F.col("plain").isNotNull().cast("long")
    prior = F.when(F.col("usual").isNotNull(), PRIOR_DAYS).otherwise(0.0)
    level = F.when(n + prior > 0, (F.coalesce(total, F.lit(0)) + prior * F.coalesce("usual", F.lit(0.0))) / (n + prior))
    estimate = F.coalesce(F.greatest((level + F.col("others")) / UNIT, F.lit(0.0)), F.lit(0.0))
    rows = rows.select("sensor_id", "day", F.col("mean_pm25").alias("observed_pm25"), estimate.alias("estimated_pm25"))
    return rows.withColumn("filled_pm25", F.coalesce("observed_pm25", "estimated_pm25"))

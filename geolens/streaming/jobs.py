"""Streaming jobs: results kept current while rows arrive, restartable from a checkpoint.

Each job is a Structured Streaming query whose state (rows already seen, running
counts) lives in the checkpoint. `foreachBatch` merges each micro-batch into a table
with one row per key, or logs the new totals of the keys it changed. Both are written
under the number of the batch, so a batch replayed after a restart replaces itself
instead of counting twice. No watermark is set: late rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geolens import schemas
from geolens.operators import buffers as buf
from geolens.operators.curation import unpivot_tags
from geolens.operators.readings import with_reason
from geolens.plans import features as feats
from geolens.sources.keyed_table import KeyedTable

#: Mean PM2.5 of a day in µg/m³ above which its air is unhealthy.
DAILY_GUIDELINE = 15.0
#: New sensors in a batch up to which their buffers may be sent to all features.
FEW_SENSORS = 5000
DAYS = T.StructType([T.StructField("sensor_id", T.LongType()), T.StructField("day", T.DateType()), T.StructField("n_readings", T.LongType()), T.StructField("total", T.DoubleType())])
EPISODES = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("first_day", T.DateType()),
        T.StructField("last_day", T.DateType()),
        T.StructField("n_days", T.IntegerType()),
        T.StructField("peak_pm25", T.DoubleType()),
    ]
)


def stream_table(spark: SparkSession, path: str, schema, batch_bytes: int = 2**30) -> DataFrame:
    """A Parquet table as a stream of its files; the table is one file or a folder of part files.

    Each batch takes files up to `batch_bytes`, one at least. A batch has a cost of its own, as
    all partitions of the state take part in it, so small files are not taken one by one.
    """
    # Only a pattern may name a single file, so the last character is given as one.
    path = path.rstrip("/")
    pattern = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(pattern)


def _run(query_writer, checkpoint: str, available_now: bool):
    w = query_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def sensor_features_stream(
    sensors: DataFrame,
    features: Mapping[str, DataFrame],
    table: KeyedTable,
    checkpoint: str,
    radii: Sequence[int] = buf.DEFAULT_RADII,
    available_now: bool = True,
):
    """Add the buffer pairs of each newly seen (sensor_id, lon, lat) row to the result table.

    `features` maps layer names to decoded curated features (static tables).
    """
    new_rows = (
        sensors.select("sensor_id", "lon", "lat")
        .where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .dropDuplicates(["sensor_id", "lon", "lat"])
    )

    def add(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.unionByName(new).groupBy(*schemas.RESULT_KEY).agg(F.sum("value").alias("value"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # each layer joins it
        b = buf.buffers_for(batch, radii, "mercator")
        few = batch.count() <= FEW_SENSORS
        frames = [feats.layer_features(feats.layer_pairs(b, f, layer, "mercator", few_buffers=few), layer) for layer, f in features.items()]
        delta = feats.union_features(frames).persist()
        table.update(batch_id, delta, add)
        delta.unpersist()
        batch.unpersist()

    return _run(new_rows.writeStream.foreachBatch(apply), checkpoint, available_now)


def sensor_features_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, schemas.RESULT, by="sensor_id")


def episodes(days: DataFrame, limit: float) -> DataFrame:
    """Longest runs of consecutive days whose mean is above the limit, per sensor."""
    polluted = days.withColumn("mean", F.col("total") / F.col("n_readings")).where(F.col("mean") > limit + 1e-6)
    # Days of one run keep their distance from their rank.
    rank = F.row_number().over(Window.partitionBy("sensor_id").orderBy("day"))
    runs = polluted.withColumn("run", F.date_sub("day", rank)).groupBy("sensor_id", "run")
    found = runs.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").cast("int").alias("n_days"), F.max("mean").alias("peak_pm25"))
    return found.select(*EPISODES.fieldNames())


def pollution_episodes_stream(readings: DataFrame, sensor_lists: Sequence[DataFrame], days: KeyedTable, found: KeyedTable, checkpoint: str, limit: float = DAILY_GUIDELINE, available_now: bool = True):
    """Keep each sensor's pollution episodes current while its readings arrive, in any order.

    `days` holds the readings and their total per sensor and day. After each batch the
    episodes of the sensors that it touched are found anew from their days.
    """
    good = with_reason(readings, sensor_lists).where(F.col("reason").isNull()).select("sensor_id", "reading_time", "pm25")
    new = good.dropDuplicates(["sensor_id", "reading_time", "pm25"])

    def add(old: DataFrame, changes: DataFrame) -> DataFrame:
        return old.unionByName(changes).groupBy("sensor_id", "day").agg(F.sum("n_readings").alias("n_readings"), F.sum("total").alias("total"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        changes = batch.groupBy("sensor_id", F.to_date("reading_time").alias("day")).agg(F.count("*").alias("n_readings"), F.sum("pm25").alias("total")).persist()
        days.update(batch_id, changes, add)
        sensors = changes.select("sensor_id").distinct()
        now = episodes(days.rows().join(sensors, "sensor_id", "left_semi"), limit)
        found.update(batch_id, sensors, lambda old, _: old.join(sensors, "sensor_id", "left_anti").unionByName(now))
        changes.unpersist()

    return _run(new.writeStream.foreachBatch(apply), checkpoint, available_now)


def tag_value_counts_stream(raw_points: DataFrame, keys: Sequence[str], log_path: str, checkpoint: str, available_now: bool = True):
    """Running counts per point tag value; each batch logs the new totals of the keys it changed."""
    counts = (
        unpivot_tags(raw_points, "point", keys, with_geometry=False)
        .where(F.col("feature_type").isNotNull())
        .groupBy("layer", "geo_feature", "feature_type")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")

    return _run(counts.writeStream.outputMode("update").foreachBatch(apply), checkpoint, available_now)


def current_tag_counts(spark: SparkSession, log_path: str) -> DataFrame:
    """Latest total per key across the log."""
    log = spark.read.schema("layer string, geo_feature string, feature_type string, n_rows long, batch_id long").parquet(log_path)
    return log.groupBy("layer", "geo_feature", "feature_type").agg(
        F.max_by("n_rows", "batch_id").alias("n_rows")
    )

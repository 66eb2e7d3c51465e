"""Readers of the input tables, always with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geolens import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Parquet scan with a fixed schema; filters and projections push into the scan."""
    return spark.read.schema(schema).parquet(path)


def read_sensors(spark: SparkSession, base: str, name: str = "sensors_main") -> DataFrame:
    return read_parquet(spark, table_path(base, name), schemas.SENSORS)


def read_readings(spark: SparkSession, base: str) -> DataFrame:
    """PM2.5 readings; their times carry no zone, so days are as written."""
    return read_parquet(spark, table_path(base, "sensor_readings"), schemas.SENSOR_READINGS)


def read_raw_layer(spark: SparkSession, base: str, layer: str) -> DataFrame:
    """The raw map table of a layer ('point', 'line' or 'polygon')."""
    if layer not in schemas.LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {sorted(schemas.LAYERS)}")
    raw_table, schema = schemas.LAYERS[layer]
    return read_parquet(spark, table_path(base, raw_table), schema)


def read_tag_keys(spark: SparkSession, base: str) -> DataFrame:
    return read_parquet(spark, table_path(base, "layer_tag_keys"), schemas.LAYER_TAG_KEYS)


def read_raw_layers(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {layer: read_raw_layer(spark, base, layer) for layer in schemas.LAYERS}

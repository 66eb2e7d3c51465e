"""Explicit schemas of every table the library reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)
GEOMETRY = T.ArrayType(T.ArrayType(RING))

SENSORS = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("name", T.StringType()),
        T.StructField("location_type", T.StringType()),
        T.StructField("date_created", T.TimestampType()),
    ]
)

SENSOR_READINGS = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("reading_time", T.TimestampNTZType()),
        T.StructField("pm25", T.DoubleType()),
    ]
)

# Headered sensor CSV files carry only these three columns.
SENSOR_CSV = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]
)


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


_TAIL = [
    T.StructField("other_tags", T.StringType()),
    T.StructField("osm_version", T.IntegerType()),
    T.StructField("osm_timestamp", T.TimestampType()),
    T.StructField("wkb_geometry", T.BinaryType()),
]

RAW_POINTS = T.StructType(_strings("osm_id", "name", "highway", "barrier", "man_made") + _TAIL)
RAW_LINES = T.StructType(
    _strings("osm_id", "name", "highway", "waterway", "aerialway", "barrier", "man_made")
    + [T.StructField("z_order", T.IntegerType())]
    + _TAIL
)
RAW_MULTIPOLYGONS = T.StructType(
    _strings(
        "osm_id", "osm_way_id", "name", "type", "aeroway", "amenity", "building",
        "landuse", "natural", "tourism", "leisure",
    )
    + _TAIL
)

LAYER_TAG_KEYS = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("raw_table", T.StringType()),
        T.StructField("geometry_kind", T.StringType()),
        T.StructField("geo_feature", T.StringType()),
        T.StructField("key_order", T.IntegerType()),
    ]
)

# Raw table and schema of each layer name.
LAYERS = {
    "point": ("osm_points", RAW_POINTS),
    "line": ("osm_lines", RAW_LINES),
    "polygon": ("osm_multipolygons", RAW_MULTIPOLYGONS),
}

FEATURE = T.StructType(
    [
        T.StructField("gid", T.LongType()),
        T.StructField("osm_id", T.StringType()),
        T.StructField("geo_feature", T.StringType()),
        T.StructField("feature_type", T.StringType()),
        T.StructField("wkb_geometry", T.BinaryType()),
    ]
)

RESULT = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("geom_type", T.StringType()),
        T.StructField("geo_feature", T.StringType()),
        T.StructField("feature_type", T.StringType()),
        T.StructField("buffer_size", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ]
)

RESULT_KEY = ["sensor_id", "geom_type", "geo_feature", "feature_type", "buffer_size"]
LAYER_KEY = ["sensor_id", "geo_feature", "feature_type", "buffer_size"]

"""Read a curated feature layer from a database table in parallel gid ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEATURE_TABLES = ("point_features", "line_features", "polygon_features")


def gid_bounds_query(table: str) -> str:
    if table not in FEATURE_TABLES:
        raise ValueError(f"unknown feature table {table!r}; expected one of {FEATURE_TABLES}")
    return f"SELECT MIN(gid) AS lo, MAX(gid) AS hi FROM {table}"


def read_layer_jdbc(spark: SparkSession, url: str, table: str, partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """geo_feature, feature_type, wkb_geometry of one layer, split into gid ranges.

    The table name is checked before any statement is sent. Spark's range reads
    cover every row exactly once: the first and last ranges are open-ended.
    """
    if table not in FEATURE_TABLES:
        raise ValueError(f"unknown feature table {table!r}; expected one of {FEATURE_TABLES}")
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"({gid_bounds_query(table)}) b", properties=props).collect()[0]
    if bounds.lo is None:
        return spark.read.jdbc(url, table, properties=props).select("geo_feature", "feature_type", "wkb_geometry")
    return spark.read.jdbc(
        url,
        table,
        column="gid",
        lowerBound=int(bounds.lo),
        upperBound=int(bounds.hi) + 1,
        numPartitions=max(1, partitions),
        properties=props,
    ).select("geo_feature", "feature_type", "wkb_geometry")

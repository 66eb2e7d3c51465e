"""Data-quality jobs over the inputs: constraints, duplicates, co-located sensors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolens.operators.geometry import decode_layer, geometry_problem

RAW_TABLE_OF = {"point": "osm_points", "line": "osm_lines", "polygon": "osm_multipolygons"}


def _osm_way_id(df: DataFrame) -> F.Column:
    return F.col("osm_way_id") if "osm_way_id" in df.columns else F.lit(None).cast("string")


def sensor_violations(df: DataFrame, table_name: str) -> DataFrame:
    """Rows per rule for a sensor list; all counts come from one aggregation pass."""
    s = df.agg(
        F.count_if(F.col("sensor_id").isNull()).alias("id_null"),
        F.count("sensor_id").alias("id_present"),
        F.count_distinct("sensor_id").alias("d"),
        F.count_if(F.col("lon").isNull()).alias("lon_null"),
        F.count_if(F.col("lat").isNull()).alias("lat_null"),
    )
    rules = F.array(
        F.struct(F.lit("sensor_id_not_null").alias("rule"), F.col("id_null").alias("violations")),
        F.struct(F.lit("sensor_id_unique").alias("rule"), (F.col("id_present") - F.col("d")).alias("violations")),
        F.struct(F.lit("lon_not_null").alias("rule"), F.col("lon_null").alias("violations")),
        F.struct(F.lit("lat_not_null").alias("rule"), F.col("lat_null").alias("violations")),
    )
    return s.select(F.explode(rules).alias("r")).select(
        F.lit(table_name).alias("table_name"), F.col("r.rule").alias("rule"), F.col("r.violations").cast("long").alias("violations")
    )


def layer_violations(df: DataFrame, layer: str) -> DataFrame:
    decoded = decode_layer(df.select("wkb_geometry"), layer, keep=[])
    stats = decoded.agg(
        F.count_if(F.col("parts").isNull() & F.col("error").isNull()).alias("null_geom"),
        F.count_if(F.col("error").isNotNull()).alias("bad_kind"),
    )
    rules = F.array(
        F.struct(F.lit("geometry_not_null").alias("rule"), F.col("null_geom").alias("violations")),
        F.struct(F.lit("geometry_kind").alias("rule"), F.col("bad_kind").alias("violations")),
    )
    return stats.select(F.explode(rules).alias("r")).select(
        F.lit(RAW_TABLE_OF[layer]).alias("table_name"), F.col("r.rule").alias("rule"), F.col("r.violations").cast("long").alias("violations")
    )


def constraint_violations(sensor_lists: Mapping[str, DataFrame], raws: Mapping[str, DataFrame]) -> DataFrame:
    frames = [sensor_violations(df, name) for name, df in sensor_lists.items()]
    frames += [layer_violations(df, layer) for layer, df in raws.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def decoded_raw(raws: Mapping[str, DataFrame]) -> DataFrame:
    """Every raw row of every layer with its decoded geometry and problem."""
    out = None
    for layer, df in raws.items():
        src = df.select(F.lit(layer).alias("layer"), "osm_id", _osm_way_id(df).alias("osm_way_id"), "wkb_geometry")
        d = decode_layer(src, layer, keep=["layer", "osm_id", "osm_way_id", "wkb_geometry"]).withColumn(
            "problem", geometry_problem()
        )
        out = d if out is None else out.unionByName(d)
    return out


def valid_rows(raws: Mapping[str, DataFrame]) -> DataFrame:
    return decoded_raw(raws).where(F.col("problem").isNull()).select("layer", "osm_id", "osm_way_id", "wkb_geometry")


def invalid_rows(raws: Mapping[str, DataFrame]) -> DataFrame:
    return decoded_raw(raws).where(F.col("problem").isNotNull()).select("layer", "osm_id", "osm_way_id", "problem")


def geometry_table(raws: Mapping[str, DataFrame]) -> DataFrame:
    return decoded_raw(raws).select("layer", "osm_id", "osm_way_id", "parts", "xmin", "ymin", "xmax", "ymax", "error")


def duplicate_rows(raws: Mapping[str, DataFrame]) -> DataFrame:
    """Raw rows occurring more than once, compared on all columns (nulls equal)."""
    out = None
    for layer, df in raws.items():
        g = (
            df.groupBy(*df.columns)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(layer).alias("layer"), "osm_id", _osm_way_id(df).alias("osm_way_id"), "copies")
        )
        out = g if out is None else out.unionByName(g)
    return out


def sensor_duplicates(lists: Mapping[str, DataFrame]) -> DataFrame:
    """Sensor ids listed in two or more rows of the given lists."""
    rows = None
    for name, df in lists.items():
        r = df.select("sensor_id", "lon", "lat", F.lit(name).alias("list"))
        rows = r if rows is None else rows.unionByName(r)
    positioned = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    return (
        rows.groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("list").alias("n_lists"),
            F.count_distinct(F.when(positioned, F.struct("lon", "lat"))).alias("n_positions"),
            F.count_if(~positioned).alias("n_null_positions"),
        )
        .where(F.col("n_rows") >= 2)
        .select(
            "sensor_id",
            F.col("n_rows").cast("long"),
            F.col("n_lists").cast("long"),
            F.col("n_positions").cast("long"),
            F.col("n_null_positions").cast("long"),
        )
    )


def colocated(sensors: DataFrame) -> DataFrame:
    """Positions held by two or more distinct sensor ids."""
    ids = sensors.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select("lon", "lat", "sensor_id").distinct()
    return (
        ids.groupBy("lon", "lat")
        .agg(F.sort_array(F.collect_list("sensor_id")).alias("sensor_ids"), F.count(F.lit(1)).alias("n_ids"))
        .where(F.col("n_ids") >= 2)
        .select("lon", "lat", "sensor_ids", F.col("n_ids").cast("long"))
    )


def load_sensor_table(sensors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded, quarantine): one row per id with a single position; the rest with a reason."""
    rows = sensors.select("sensor_id", "lon", "lat")
    positioned = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    positions = (
        rows.where(positioned & F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(F.count_distinct(F.struct("lon", "lat")).alias("n_pos"), F.min(F.struct("lon", "lat")).alias("pos"))
    )
    loaded = positions.where(F.col("n_pos") == 1).select("sensor_id", F.col("pos.lon").alias("lon"), F.col("pos.lat").alias("lat"))
    tagged = rows.join(positions.select("sensor_id", "n_pos"), "sensor_id", "left")
    reason = F.when(~positioned, F.lit("null_coordinate")).when(F.col("n_pos") >= 2, F.lit("conflicting_position")).when(
        F.col("sensor_id").isNull(), F.lit("null_id")
    )
    quarantine = tagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select("sensor_id", "lon", "lat", "reason")
    return loaded, quarantine

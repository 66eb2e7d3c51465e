"""Geographic features: per sensor, radius and map category, a count, length or area.

The pure functions build lazy plans; the `*_job` functions add the table writes a
production run makes, through a `Workspace`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolens import schemas
from geolens.operators import buffers as buf
from geolens.operators.curation import curate_decoded, frequent_layer_values, with_gid
from geolens.operators.geometry import decode_layer
from geolens.operators.overlay import PAIR_KEYS, measure_pairs, with_stretches
from geolens.operators.spatial_join import Grid, candidate_pairs, classify, point_hits, with_heights, with_scale
from geolens.sources.workspace import Workspace

LAYER_TABLES = {"point": "point_features", "line": "line_features", "polygon": "polygon_features"}
TABLE_LAYERS = {v: k for k, v in LAYER_TABLES.items()}
FEATURE_KEEP = ["osm_id", "geo_feature", "feature_type"]
CURATED_COLUMNS = ["layer", "gid", "osm_id", "geo_feature", "feature_type", "wkb_geometry"]


def layer_of(name: str) -> str:
    """Accept 'point' or 'point_features' (and so on); reject anything else."""
    if name in LAYER_TABLES:
        return name
    if name in TABLE_LAYERS:
        return TABLE_LAYERS[name]
    raise ValueError(f"unknown layer {name!r}; expected one of {sorted(TABLE_LAYERS)}")


def feature_geometry(features: DataFrame, layer: str) -> DataFrame:
    """Decode a curated feature table for joining: ids, category, parts, box and measures."""
    return decode_layer(features.select(*FEATURE_KEEP, "wkb_geometry"), layer, keep=FEATURE_KEEP)


def layer_pairs(
    buffers: DataFrame, features: DataFrame, layer: str, metric: str = "mercator", grid: Grid = Grid(), few_buffers: bool = False
) -> DataFrame:
    """One row per intersecting (buffer, feature row) pair with its value.

    `features` is the decoded form (`feature_geometry`). Points have value 1;
    lines and polygons the clipped length or area in the metric's metres.
    `few_buffers` tells that the buffers fit into memory (see `candidate_pairs`).
    """
    layer = layer_of(layer)
    scaled = with_scale(buffers.select(*buf.BUFFER_COLUMNS), metric)
    if layer != "point":
        features = with_stretches(features, layer)
    cls = classify(candidate_pairs(scaled, with_heights(features, metric), grid, few_buffers))
    if layer == "point":
        return point_hits(buf.with_rings(cls, metric, F.col("zone") == "edge")).select(*PAIR_KEYS, F.lit(1.0).alias("value"))
    return measure_pairs(cls, layer, metric)


def pair_rows(pairs: DataFrame, layer: str) -> DataFrame:
    """Per-pair rows in result form: sensor_id, geom_type, buffer_size, osm_id, category, value."""
    return pairs.select(
        "sensor_id", F.lit(layer).alias("geom_type"), "buffer_size", "osm_id", "geo_feature", "feature_type", "value"
    )


def layer_features(pairs: DataFrame, layer: str) -> DataFrame:
    """Sum pairs per (sensor_id, geo_feature, feature_type, buffer_size); points count as bigint."""
    value = F.count(F.lit(1)) if layer == "point" else F.sum("value")
    return (
        pairs.groupBy("sensor_id", "geo_feature", "feature_type", "buffer_size")
        .agg(value.alias("value"))
        .select("sensor_id", F.lit(layer).alias("geom_type"), "geo_feature", "feature_type", "buffer_size", "value")
    )


def union_features(frames: Sequence[DataFrame]) -> DataFrame:
    """Distinct union of per-layer results with values widened to double."""
    cols = [F.col(c) for c in schemas.RESULT_KEY] + [F.col("value").cast("double").alias("value")]
    out = frames[0].select(*cols)
    for f in frames[1:]:
        out = out.unionByName(f.select(*cols))
    return out.distinct()


def geographic_features(
    sensors: DataFrame,
    features: Mapping[str, DataFrame],
    radii: Sequence[int] = buf.DEFAULT_RADII,
    metric: str = "mercator",
    grid: Grid = Grid(),
    decoded: bool = False,
) -> DataFrame:
    """The long result table for the given layers of curated features.

    `features` are curated tables with raw WKB, or already decoded rows when
    `decoded` is set.
    """
    b = buf.buffers(sensors, radii, metric)
    frames = []
    for name, table in features.items():
        layer = layer_of(name)
        geom = table if decoded else feature_geometry(table, layer)
        frames.append(layer_features(layer_pairs(b, geom, layer, metric, grid), layer))
    return union_features(frames)


# ---------------------------------------------------------------- jobs with table writes


def curate_job(ws: Workspace, raws: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> dict[str, DataFrame]:
    """Curate the raw layers once and replace point_features, line_features, polygon_features.

    Ids are assigned over the union of the layers so they are unique across the
    three tables. The union is staged once with its decoded geometry, so the
    spatial join reads it back without decoding again; the layer tables hold
    the raw bytes. Returns the staged decoded rows of each layer.
    """
    frequent = ws.replace_table(frequent_layer_values(raws, keys), "frequent_tag_values")
    staged = ws.replace_table(with_gid(curate_decoded(raws, keys, frequent=frequent)), "curated_decoded")
    out = {}
    for layer, table in LAYER_TABLES.items():
        if layer in keys:
            rows = staged.where(F.col("layer") == layer)
            ws.replace_table(rows.select(*CURATED_COLUMNS[1:]), table)
            out[layer] = rows
    return out


def sensor_union(*lists: DataFrame) -> DataFrame:
    """Distinct (sensor_id, lon, lat) rows over all lists; rows with null coordinates stay."""
    out = lists[0].select("sensor_id", "lon", "lat")
    for df in lists[1:]:
        out = out.unionByName(df.select("sensor_id", "lon", "lat"))
    return out.distinct()


def geographic_features_job(
    ws: Workspace,
    sensors: DataFrame,
    raws: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]],
    layers: Sequence[str] = ("point_features", "line_features", "polygon_features"),
    radii: Sequence[int] = buf.DEFAULT_RADII,
    table: str = "geographic_features",
) -> DataFrame:
    """Mercator flagship: curate, join, measure, and replace `table` with a gid per row."""
    wanted = [layer_of(name) for name in layers]
    curated = curate_job(ws, raws, keys)
    result = geographic_features(sensors, {lyr: curated[lyr] for lyr in wanted}, radii, "mercator", decoded=True)
    written = ws.replace_table(with_gid(result), table)
    return written.select(*schemas.RESULT.fieldNames())


def geodesic_job(
    ws: Workspace,
    sensor_lists: Sequence[DataFrame],
    raws: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]],
    layers: Sequence[str] = ("point", "line", "polygon"),
    radii: Sequence[int] = buf.DEFAULT_RADII,
) -> DataFrame:
    """Ground-metre result over the union of sensor lists, in the staged form.

    Writes sample_locations, the buffer table with gids, the per-pair tables
    <layer>_before_agg, the summed <layer>_geographic_features and their union.
    """
    wanted = [layer_of(name) for name in layers]
    locations = ws.replace_table(sensor_union(*sensor_lists), "sample_locations")
    b = ws.replace_table(with_gid(buf.buffers(locations, radii, "geodesic")), "sample_location_buffers_geodesic")
    curated = curate_job(ws, raws, keys)
    summed = []
    for layer in wanted:
        pairs = layer_pairs(b, curated[layer], layer, "geodesic")
        staged = ws.replace_table(pair_rows(pairs, layer), f"{layer}_before_agg")
        agg = (
            staged.groupBy("sensor_id", "geom_type", "geo_feature", "feature_type", "buffer_size")
            .agg(F.sum("value").alias("value"))
        )
        if layer == "point":
            agg = agg.withColumn("value", F.col("value").cast("long"))
        summed.append(ws.replace_table(agg.select(*schemas.RESULT.fieldNames()), f"{layer}_geographic_features"))
    union = ws.replace_table(with_gid(union_features(summed)), "geographic_features_geodesic")
    return union.select(*schemas.RESULT.fieldNames())

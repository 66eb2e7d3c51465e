"""Runnable jobs over a folder of input tables: each takes (spark, base) and returns a DataFrame.

`base` holds the Parquet tables osm_points, osm_lines, osm_multipolygons,
sensors_main, sensors_extra and layer_tag_keys. Jobs that write tables or
folders do so in the session's `Workspace`, under its checkpoint folder.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolens import schemas
from geolens.operators import buffers as buf
from geolens.operators import checks
from geolens.operators import curation as cur
from geolens.operators.curation import tag_keys_by_layer
from geolens.plans import features as feats
from geolens.sources import files
from geolens.sources import tables as src
from geolens.sources.keyed_table import KeyedTable
from geolens.sources.workspace import Workspace
from geolens.streaming import jobs as streams

RADII = buf.DEFAULT_RADII


def _tag(base: str) -> str:
    """A folder name tied to the input folder, so streams over other inputs never share state."""
    return "in_" + hashlib.sha1(base.encode()).hexdigest()[:12]


def _keys(spark: SparkSession, base: str, layers=None) -> dict[str, list[str]]:
    keys = tag_keys_by_layer(src.read_tag_keys(spark, base))
    return {k: v for k, v in keys.items() if layers is None or k in layers}


def _raws(spark: SparkSession, base: str, layers) -> dict:
    return {layer: src.read_raw_layer(spark, base, layer) for layer in layers}


def _both_lists(spark: SparkSession, base: str) -> list[DataFrame]:
    return [src.read_sensors(spark, base, "sensors_main"), src.read_sensors(spark, base, "sensors_extra")]


def _curated(spark: SparkSession, base: str, layer: str) -> DataFrame:
    """Decoded curated features of one layer, straight from the raw layer."""
    return cur.curate_decoded(_raws(spark, base, [layer]), _keys(spark, base, [layer]))


def _pairs(spark: SparkSession, base: str, layer: str, metric: str, sensors: DataFrame | None = None) -> DataFrame:
    if sensors is None:
        sensors = src.read_sensors(spark, base) if metric == "mercator" else feats.sensor_union(*_both_lists(spark, base))
    b = buf.buffers(sensors, RADII, metric)
    return feats.layer_pairs(b, _curated(spark, base, layer), layer, metric)


def _flagship(spark: SparkSession, base: str) -> DataFrame:
    """The Mercator result without table writes, for the reports built on it."""
    sensors = src.read_sensors(spark, base)
    b = buf.buffers(sensors, RADII, "mercator")
    frames = [feats.layer_features(feats.layer_pairs(b, _curated(spark, base, lyr), lyr, "mercator"), lyr) for lyr in schemas.LAYERS]
    return feats.union_features(frames)


# ---------------------------------------------------------------- per-layer results


def point_counts_mercator(spark, base):
    return feats.layer_features(_pairs(spark, base, "point", "mercator"), "point")


def line_lengths_mercator(spark, base):
    return feats.layer_features(_pairs(spark, base, "line", "mercator"), "line")


def polygon_areas_mercator(spark, base):
    return feats.layer_features(_pairs(spark, base, "polygon", "mercator"), "polygon")


def _geodesic_layer(spark, base, layer):
    ws = Workspace(spark)
    staged = ws.replace_table(feats.pair_rows(_pairs(spark, base, layer, "geodesic"), layer), f"{layer}_before_agg")
    agg = staged.groupBy("sensor_id", "geom_type", "geo_feature", "feature_type", "buffer_size").agg(F.sum("value").alias("value"))
    if layer == "point":
        agg = agg.withColumn("value", F.col("value").cast("long"))
    return ws.replace_table(agg.select(*schemas.RESULT.fieldNames()), f"{layer}_geographic_features")


def point_counts_geodesic(spark, base):
    return _geodesic_layer(spark, base, "point")


def line_lengths_geodesic(spark, base):
    return _geodesic_layer(spark, base, "line")


def polygon_areas_geodesic(spark, base):
    return _geodesic_layer(spark, base, "polygon")


def point_buffer_join(spark, base):
    return _pairs(spark, base, "point", "mercator").select(*feats.PAIR_KEYS)


def line_buffer_join(spark, base):
    return _pairs(spark, base, "line", "mercator").select(*feats.PAIR_KEYS)


def polygon_buffer_join(spark, base):
    return _pairs(spark, base, "polygon", "mercator").select(*feats.PAIR_KEYS)


def line_clip_measure(spark, base):
    return feats.pair_rows(_pairs(spark, base, "line", "mercator"), "line")


def polygon_clip_measure(spark, base):
    return feats.pair_rows(_pairs(spark, base, "polygon", "mercator"), "polygon")


def line_clip_measure_geodesic(spark, base):
    ws = Workspace(spark)
    return ws.replace_table(feats.pair_rows(_pairs(spark, base, "line", "geodesic"), "line"), "line_before_agg")


def polygon_clip_measure_geodesic(spark, base):
    ws = Workspace(spark)
    return ws.replace_table(feats.pair_rows(_pairs(spark, base, "polygon", "geodesic"), "polygon"), "polygon_before_agg")


# ---------------------------------------------------------------- whole pipelines


def geographic_features_mercator(spark, base):
    ws = Workspace(spark)
    layers = list(schemas.LAYERS)
    return feats.geographic_features_job(ws, src.read_sensors(spark, base), _raws(spark, base, layers), _keys(spark, base))


def geographic_features_union_mercator(spark, base):
    ws = Workspace(spark)
    locations = ws.replace_table(feats.sensor_union(*_both_lists(spark, base)), "sample_locations")
    layers = list(schemas.LAYERS)
    return feats.geographic_features_job(ws, locations, _raws(spark, base, layers), _keys(spark, base))


def geographic_features_geodesic(spark, base):
    ws = Workspace(spark)
    layers = list(schemas.LAYERS)
    return feats.geodesic_job(ws, _both_lists(spark, base), _raws(spark, base, layers), _keys(spark, base))


def feature_union(spark, base):
    ws = Workspace(spark)
    frames = [point_counts_mercator(spark, base), line_lengths_mercator(spark, base), polygon_areas_mercator(spark, base)]
    written = ws.replace_table(cur.with_gid(feats.union_features(frames)), "geographic_features")
    return written.select(*schemas.RESULT.fieldNames())


def _layer_run(spark, base, layer_table: str, run_id: str = "1", single_file: bool = False):
    layer = feats.layer_of(layer_table)
    ws = Workspace(spark)
    result = feats.layer_features(_pairs(spark, base, layer, "mercator"), layer)
    out = files.write_features(result, ws.folder("results"), feats.LAYER_TABLES[layer], run_id, single_file, "overwrite")
    schema = result.schema
    return files.read_csv(spark, out, schema)


def point_features_run(spark, base):
    return _layer_run(spark, base, "point_features")


def line_features_run(spark, base):
    return _layer_run(spark, base, "line_features")


def polygon_features_run(spark, base):
    return _layer_run(spark, base, "polygon_features")


def result_folder_merge(spark, base):
    ws = Workspace(spark)
    run_id = "merge1"
    tables = list(feats.LAYER_TABLES.values())
    for t in tables:
        _layer_run(spark, base, t, run_id)
    return files.merge_results(spark, ws.folder("results"), run_id, tables)


def feature_csv_sink(spark, base):
    ws = Workspace(spark)
    rows = point_counts_mercator(spark, base)
    out = files.write_features(rows, ws.folder("sink"), "point_features", "1", mode="overwrite")
    return files.read_csv(spark, out, rows.schema)


# ---------------------------------------------------------------- curation


def tag_unpivot(spark, base):
    layers = list(schemas.LAYERS)
    return cur.unpivot_layers(_raws(spark, base, layers), _keys(spark, base))


def tag_value_filter(spark, base):
    return cur.drop_tag_values(tag_unpivot(spark, base))


def frequent_tag_join(spark, base):
    return cur.keep_frequent(tag_unpivot(spark, base))


def tag_value_counts(spark, base):
    layers = list(schemas.LAYERS)
    return cur.tag_counts(cur.unpivot_layers(_raws(spark, base, layers), _keys(spark, base), with_geometry=False))


def valid_geometry_filter(spark, base):
    return checks.valid_rows(_raws(spark, base, list(schemas.LAYERS)))


def invalid_geometry_report(spark, base):
    return checks.invalid_rows(_raws(spark, base, list(schemas.LAYERS)))


def geometry_decode(spark, base):
    return checks.geometry_table(_raws(spark, base, list(schemas.LAYERS)))


def curate_layers(spark, base):
    ws = Workspace(spark)
    layers = list(schemas.LAYERS)
    curated = feats.curate_job(ws, _raws(spark, base, layers), _keys(spark, base))
    rows = [features.select(*feats.CURATED_COLUMNS) for features in curated.values()]
    return ws.replace_table(reduce(DataFrame.unionByName, rows), "curated_features")


def row_id_assign(spark, base):
    layers = list(schemas.LAYERS)
    rows = cur.curate_decoded(_raws(spark, base, layers), _keys(spark, base)).select(*cur.TAG_COLUMNS)
    return cur.with_gid(rows).select("layer", "gid", "osm_id", "geo_feature", "feature_type", "wkb_geometry")


def _curate_one(spark, base, layer):
    ws = Workspace(spark)
    rows = cur.curate_layers(_raws(spark, base, [layer]), _keys(spark, base, [layer])).drop("layer")
    return ws.replace_table(rows, feats.LAYER_TABLES[layer])


def curate_point_layer(spark, base):
    return _curate_one(spark, base, "point")


def curate_line_layer(spark, base):
    return _curate_one(spark, base, "line")


def curate_polygon_layer(spark, base):
    return _curate_one(spark, base, "polygon")


def curation_rejects(spark, base):
    ws = Workspace(spark)
    layers = list(schemas.LAYERS)
    dropped = ws.replace_table(cur.rejects(_raws(spark, base, layers), _keys(spark, base)), "curation_quarantine")
    return dropped.groupBy("layer", "geo_feature", "feature_type", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def layer_tag_profile(spark, base):
    layers = list(schemas.LAYERS)
    raws = _raws(spark, base, layers)
    keys = _keys(spark, base)
    tags = cur.unpivot_layers(raws, keys, with_geometry=False)
    counts = cur.tag_counts(tags)
    per_value = counts.groupBy("layer", "geo_feature").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if((F.col("n_rows") > cur.DEFAULT_THRESHOLD) & (F.col("feature_type") != "yes")).alias("n_frequent"),
    )
    per_key = tags.groupBy("layer", "geo_feature").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("feature_type").isNull()).alias("n_null"),
        F.count_if(F.col("feature_type") == "yes").alias("n_yes"),
    )
    kept = cur.curate_decoded(raws, keys).groupBy("layer", "geo_feature").agg(F.count(F.lit(1)).alias("n_kept"))
    conf = src.read_tag_keys(spark, base).select("layer", "geo_feature").distinct()
    out = conf.join(per_key, ["layer", "geo_feature"], "left").join(per_value, ["layer", "geo_feature"], "left").join(
        kept, ["layer", "geo_feature"], "left"
    )
    cols = ["n_rows", "n_null", "n_yes", "n_distinct", "n_frequent", "n_kept"]
    return out.select("layer", "geo_feature", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def tag_value_variants(spark, base):
    from geolens.functions.text import normal_form

    layers = list(schemas.LAYERS)
    counts = cur.tag_counts(cur.unpivot_layers(_raws(spark, base, layers), _keys(spark, base), with_geometry=False))
    normed = counts.withColumn("normal_form", normal_form(F.col("feature_type")))
    return (
        normed.groupBy("layer", "geo_feature", "normal_form")
        .agg(F.sort_array(F.collect_list("feature_type")).alias("spellings"), F.sum("n_rows").alias("n_rows"))
        .where(F.size("spellings") >= 2)
        .select("layer", "geo_feature", "normal_form", "spellings", F.col("n_rows").cast("long"))
    )


def tag_value_distinct_approx(spark, base):
    layers = list(schemas.LAYERS)
    tags = cur.unpivot_layers(_raws(spark, base, layers), _keys(spark, base), with_geometry=False)
    est = tags.groupBy("layer", "geo_feature").agg(F.approx_count_distinct("feature_type", 0.01).cast("double").alias("approx_distinct"))
    conf = src.read_tag_keys(spark, base).select("layer", "geo_feature").distinct()
    return conf.join(est, ["layer", "geo_feature"], "left").select(
        "layer", "geo_feature", F.coalesce("approx_distinct", F.lit(0.0)).alias("approx_distinct")
    )


def raw_duplicate_rows(spark, base):
    return checks.duplicate_rows(_raws(spark, base, list(schemas.LAYERS)))


# ---------------------------------------------------------------- sensors and buffers


def sensor_union(spark, base):
    return feats.sensor_union(*_both_lists(spark, base))


def table_replace(spark, base):
    ws = Workspace(spark)
    return ws.replace_table(feats.sensor_union(*_both_lists(spark, base)), "sample_locations")


def table_append(spark, base):
    ws = Workspace(spark)
    ws.replace_table(spark.createDataFrame([], schemas.SENSOR_CSV), "sensor_positions")
    for df in _both_lists(spark, base):
        ws.append_table(df, "sensor_positions")
    return ws.table("sensor_positions")


def sensor_points(spark, base):
    return buf.sensor_points(src.read_sensors(spark, base))


def layer_reproject(spark, base):
    from geolens.functions.projection import merc_inv_lat, merc_inv_lon, merc_x, merc_y

    s = src.read_sensors(spark, base).select("sensor_id", "lon", "lat")
    placed = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    s = s.withColumn("x", F.when(placed, merc_x(F.col("lon")))).withColumn("y", F.when(placed, merc_y(F.col("lat"))))
    return s.withColumn("back_lon", merc_inv_lon(F.col("x"))).withColumn("back_lat", merc_inv_lat(F.col("y")))


def buffers_mercator(spark, base):
    return buf.buffers(src.read_sensors(spark, base), RADII, "mercator")


def buffers_geodesic(spark, base):
    ws = Workspace(spark)
    b = buf.buffers(feats.sensor_union(*_both_lists(spark, base)), RADII, "geodesic")
    written = ws.replace_table(cur.with_gid(b), "sample_location_buffers_geodesic")
    return written.select(*buf.BUFFER_COLUMNS)


def buffer_union(spark, base):
    return buf.buffers_by_radius(src.read_sensors(spark, base), RADII)


def buffer_preview(spark, base):
    return buf.preview(buffers_mercator(spark, base))


def build_sensor_buffers(spark, base):
    b = buf.buffers(src.read_sensors(spark, base), RADII, "mercator")
    buf.preview(b).show(20, truncate=60)
    return b


def constraint_check(spark, base):
    lists = dict(zip(["sensors_main", "sensors_extra"], _both_lists(spark, base)))
    return checks.constraint_violations(lists, _raws(spark, base, list(schemas.LAYERS)))


def sensor_table_load(spark, base):
    ws = Workspace(spark)
    loaded, quarantine = checks.load_sensor_table(src.read_sensors(spark, base))
    table = ws.replace_table(loaded, "sensor_sites")
    q = ws.replace_table(quarantine, "sensor_sites_quarantine")
    counts = q.groupBy("reason").count().collect()
    print(f"sensor_sites: {table.count()} loaded ids; quarantined rows: {dict((r.reason, r['count']) for r in counts)}")
    return table


def sensor_duplicates_report(spark, base):
    return checks.sensor_duplicates(dict(zip(["main", "extra"], _both_lists(spark, base))))


def colocated_sensors(spark, base):
    return checks.colocated(src.read_sensors(spark, base))


# ---------------------------------------------------------------- reports on the result


def isolated_sensors(spark, base):
    ids = buf.distinct_sensors(src.read_sensors(spark, base)).select("sensor_id").distinct()
    grid = ids.withColumn("buffer_size", F.explode(F.array(*[F.lit(r).cast("int") for r in RADII])))
    seen = _flagship(spark, base).select("sensor_id", "buffer_size").distinct()
    return grid.join(seen, ["sensor_id", "buffer_size"], "left_anti")


# ---------------------------------------------------------------- streams


def _fixed_features(spark, base, path):
    """Decoded curated layers that a stream joins, written when it first starts."""
    ws = Workspace(spark)
    if not ws.exists(f"{path}/_SUCCESS"):
        raws, keys = _raws(spark, base, list(schemas.LAYERS)), _keys(spark, base)
        frequent = ws.replace_table(cur.frequent_layer_values(raws, keys), "frequent_tag_values")
        cur.curate_decoded(raws, keys, frequent=frequent).drop("wkb_geometry").write.mode("overwrite").partitionBy("layer").parquet(path)
    rows = spark.read.parquet(path)
    return {layer: rows.where(F.col("layer") == layer) for layer in schemas.LAYERS}


def sensor_features_stream(spark, base):
    run = Workspace(spark).folder("streams", "sensor_features", _tag(base))
    sensors = streams.stream_table(spark, src.table_path(base, "sensors_main"), schemas.SENSORS)
    table = streams.sensor_features_table(spark, f"{run}/table")
    streams.sensor_features_stream(sensors, _fixed_features(spark, base, f"{run}/features"), table, f"{run}/checkpoint")
    return table.rows()


def pollution_episodes_stream(spark, base):
    """Runs of days with unhealthy air per sensor, kept current while readings arrive."""
    run = Workspace(spark).folder("streams", "pollution_episodes", _tag(base))
    readings = streams.stream_table(spark, src.table_path(base, "sensor_readings"), schemas.SENSOR_READINGS)
    days = KeyedTable(spark, f"{run}/days", streams.DAYS, by="sensor_id")
    found = KeyedTable(spark, f"{run}/episodes", streams.EPISODES, by="sensor_id")
    streams.pollution_episodes_stream(readings, _both_lists(spark, base), days, found, f"{run}/checkpoint")
    return found.rows()


def tag_value_counts_stream(spark, base):
    ws = Workspace(spark)
    run = ws.folder("streams", "tag_value_counts", _tag(base))
    raw = streams.stream_table(spark, src.table_path(base, "osm_points"), schemas.RAW_POINTS)
    streams.tag_value_counts_stream(raw, _keys(spark, base, ["point"])["point"], f"{run}/log", f"{run}/checkpoint")
    return streams.current_tag_counts(spark, f"{run}/log")

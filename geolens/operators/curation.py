"""Curation of raw map layers into feature layers: one row per raw row and kept tag key.

The order of the steps matters: tag values are counted over the whole raw layer,
repeats and broken geometry included, before any row is dropped. A value is kept
when it is not null, not an excluded value (exactly 'yes' by default) and held by
more than `threshold` rows of its layer and key; the row is kept when its
geometry is valid for the layer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolens import schemas
from geolens.operators.geometry import decode_layer, geometry_problem

DEFAULT_THRESHOLD = 30
DEFAULT_EXCLUDED = ("yes",)
TAG_COLUMNS = ["layer", "osm_id", "geo_feature", "feature_type", "wkb_geometry"]


def tag_keys_by_layer(tag_keys: DataFrame) -> dict[str, list[str]]:
    """The configured tag keys of each layer in key order.

    The configuration table is a handful of rows that fixes column names of the
    plan, so it is read on the driver.
    """
    rows = tag_keys.select("layer", "geo_feature", "key_order").distinct().orderBy("layer", "key_order").collect()
    out: dict[str, list[str]] = {}
    for r in rows:
        if r.layer not in schemas.LAYERS:
            raise ValueError(f"unknown layer {r.layer!r} in the tag key configuration")
        keys = out.setdefault(r.layer, [])
        if r.geo_feature not in keys:
            keys.append(r.geo_feature)
    return out


def unpivot_tags(raw: DataFrame, layer: str, keys: Sequence[str], ids: Sequence[str] = ("osm_id",), with_geometry: bool = True) -> DataFrame:
    """One row per raw row and tag key: layer, ids, geo_feature (key), feature_type (value)."""
    missing = [k for k in keys if k not in raw.columns]
    if missing:
        raise ValueError(f"layer {layer!r} lacks configured tag key columns {missing}")
    if not keys:
        raise ValueError(f"layer {layer!r} has no configured tag keys")
    id_cols = list(ids) + (["wkb_geometry"] if with_geometry else [])
    out = raw.select(*id_cols, *[F.col(k).cast("string").alias(k) for k in keys]).unpivot(
        id_cols, list(keys), "geo_feature", "feature_type"
    )
    return out.select(F.lit(layer).alias("layer"), *ids, "geo_feature", "feature_type", *(["wkb_geometry"] if with_geometry else []))


def unpivot_layers(raws: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]], with_geometry: bool = True, ids: Sequence[str] = ("osm_id",)) -> DataFrame:
    parts = [unpivot_tags(raws[layer], layer, keys[layer], ids, with_geometry) for layer in schemas.LAYERS if layer in keys]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drop_tag_values(tags: DataFrame, excluded: Sequence[str] = DEFAULT_EXCLUDED) -> DataFrame:
    """Keep rows whose value is not null and not exactly an excluded value."""
    return tags.where(F.col("feature_type").isNotNull() & ~F.col("feature_type").isin(list(excluded)))


def tag_counts(tags: DataFrame) -> DataFrame:
    """Rows per (layer, geo_feature, non-null feature_type); map-side combined, so hot values are cheap."""
    return (
        tags.where(F.col("feature_type").isNotNull())
        .groupBy("layer", "geo_feature", "feature_type")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def frequent_values(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    return counts.where(F.col("n_rows") > threshold).select("layer", "geo_feature", "feature_type")


def keep_frequent(tags: DataFrame, threshold: int = DEFAULT_THRESHOLD, counts: DataFrame | None = None) -> DataFrame:
    """Keep rows whose value is held by more than `threshold` rows of the same layer and key.

    The counts come from all of `tags` (or the given counts); the semi-join ships
    only the small list of frequent values, and adaptive execution broadcasts it
    when it is small enough.
    """
    counts = tag_counts(tags) if counts is None else counts
    kept = tags.join(frequent_values(counts, threshold), ["layer", "geo_feature", "feature_type"], "left_semi")
    return kept.select(*tags.columns)


def kept_tags(tags: DataFrame, frequent: DataFrame, excluded: Sequence[str]) -> DataFrame:
    """Rows passing the value rules, before the geometry check."""
    kept = drop_tag_values(tags, excluded).join(frequent, ["layer", "geo_feature", "feature_type"], "left_semi")
    return kept.select(*tags.columns)


def frequent_layer_values(
    raws: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]],
    threshold: int = DEFAULT_THRESHOLD,
    excluded: Sequence[str] = DEFAULT_EXCLUDED,
) -> DataFrame:
    """The tag values of each layer and key that curation keeps."""
    counts = tag_counts(unpivot_layers(raws, keys, with_geometry=False))
    return frequent_values(counts, threshold).where(~F.col("feature_type").isin(list(excluded)))


def curate_decoded(
    raws: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]],
    threshold: int = DEFAULT_THRESHOLD,
    excluded: Sequence[str] = DEFAULT_EXCLUDED,
    frequent: DataFrame | None = None,
) -> DataFrame:
    """Curated rows of all configured layers with decoded geometry, before ids.

    Counting reads only the tag columns; the geometry is decoded only for rows
    whose value survived, and each layer is decoded with its own type rules.
    `frequent` is the result of `frequent_layer_values` if a job has written it:
    the planner then knows its size and can send it to the rows, so that no
    geometry is shuffled.
    """
    if frequent is None:
        frequent = frequent_layer_values(raws, keys, threshold, excluded)
    tags = unpivot_layers(raws, keys, with_geometry=True)
    kept = kept_tags(tags, frequent, excluded)
    decoded = None
    for layer in schemas.LAYERS:
        if layer not in keys:
            continue
        d = decode_layer(kept.where(F.col("layer") == layer), layer, keep=TAG_COLUMNS)
        d = d.where(F.col("valid"))
        decoded = d if decoded is None else decoded.unionByName(d)
    return decoded


def with_gid(df: DataFrame, name: str = "gid") -> DataFrame:
    """A unique 64-bit surrogate id per row, without a global sort or single-task window."""
    return df.withColumn(name, F.monotonically_increasing_id())


def curate_layers(
    raws: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]],
    threshold: int = DEFAULT_THRESHOLD,
    excluded: Sequence[str] = DEFAULT_EXCLUDED,
) -> DataFrame:
    """layer, gid, osm_id, geo_feature, feature_type, wkb_geometry; gid unique across layers."""
    curated = curate_decoded(raws, keys, threshold, excluded).select(*TAG_COLUMNS)
    return with_gid(curated).select("layer", "gid", "osm_id", "geo_feature", "feature_type", "wkb_geometry")


def rejects(
    raws: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]],
    threshold: int = DEFAULT_THRESHOLD,
    excluded: Sequence[str] = DEFAULT_EXCLUDED,
) -> DataFrame:
    """Every dropped tag row with the first reason that applies.

    Reasons, in order: 'excluded_value', 'rare' (held by `threshold` rows or
    fewer), 'invalid_geometry' (null, undecodable or invalid).
    """
    counts = tag_counts(unpivot_layers(raws, keys, with_geometry=False))
    tags = unpivot_layers(raws, keys, with_geometry=True).where(F.col("feature_type").isNotNull())
    frequent = frequent_values(counts, threshold).withColumn("frequent", F.lit(True))
    marked = tags.join(frequent, ["layer", "geo_feature", "feature_type"], "left")
    excluded_rows = marked.where(F.col("feature_type").isin(list(excluded))).withColumn("reason", F.lit("excluded_value"))
    rare_rows = marked.where(~F.col("feature_type").isin(list(excluded)) & F.col("frequent").isNull()).withColumn(
        "reason", F.lit("rare")
    )
    survivors = marked.where(~F.col("feature_type").isin(list(excluded)) & F.col("frequent"))
    bad_geometry = None
    for layer in schemas.LAYERS:
        if layer not in keys:
            continue
        d = decode_layer(survivors.where(F.col("layer") == layer), layer, keep=TAG_COLUMNS)
        d = d.where(geometry_problem().isNotNull()).select(*TAG_COLUMNS).withColumn("reason", F.lit("invalid_geometry"))
        bad_geometry = d if bad_geometry is None else bad_geometry.unionByName(d)
    cols = TAG_COLUMNS + ["reason"]
    return excluded_rows.select(*cols).unionByName(rare_rows.select(*cols)).unionByName(bad_geometry.select(*cols))

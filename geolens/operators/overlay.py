"""Per-pair clipped measures: the length or area of each feature inside each buffer.

Pairs in the 'in' zone are wholly inside their buffer and take the feature's own
measure, computed once per feature at decode time; only 'edge' pairs ship their
coordinates to the vectorised clip kernel (`geolens.functions.overlay`), which also
drops pairs that do not intersect. The buffers' rings are built beside it.

A river or a boundary of thousands of points meets many buffers, each with a few of its
points. So lines and rings are cut into short stretches with a box each (`with_stretches`),
and a pair ships only those that its buffer's box meets. For a ring to stay closed, one
straight edge stands for each other stretch. It lies in the stretch's box like the stretch
itself, so no point of the buffer changes between inside and outside.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geolens.functions import overlay as kernel
from geolens.operators.buffers import ring_lists

PAIR_KEYS = ["sensor_id", "lon", "lat", "buffer_size", "osm_id", "geo_feature", "feature_type"]
MEASURE_OF = {"mercator": "merc_measure", "geodesic": "geo_measure"}
#: Edges in a stretch of a line or ring.
STRETCH_EDGES = 16
#: Degrees. Boxes closer than this count as meeting, so that rounding loses no stretch.
BOX_MARGIN = 1e-9


def _anticlockwise(ring: Column) -> Column:
    def twice_area(i: Column) -> Column:
        o, a, b = ring[0], ring[i], ring[i + 1]
        return (a["x"] - o["x"]) * (b["y"] - o["y"]) - (b["x"] - o["x"]) * (a["y"] - o["y"])

    edges = F.sequence(F.lit(0), F.greatest(F.size(ring) - 2, F.lit(0)))
    signed = F.aggregate(edges, F.lit(0.0), lambda total, i: total + F.coalesce(twice_area(i), F.lit(0.0)))
    return F.when(signed < 0, F.reverse(ring)).otherwise(ring)


def _stretches(ring: Column) -> Column:
    """Runs of up to STRETCH_EDGES edges with their boxes; neighbours share a point."""

    def boxed(points: Column) -> Column:
        x, y = F.transform(points, lambda p: p["x"]), F.transform(points, lambda p: p["y"])
        ends = {"xmin": F.array_min(x), "xmax": F.array_max(x), "ymin": F.array_min(y), "ymax": F.array_max(y)}
        return F.struct(points.alias("points"), *[end.alias(name) for name, end in ends.items()])

    starts = F.sequence(F.lit(1), F.greatest(F.size(ring) - 1, F.lit(1)), F.lit(STRETCH_EDGES))
    return F.transform(F.transform(starts, lambda i: F.slice(ring, i, STRETCH_EDGES + 1)), boxed)


def with_stretches(features: DataFrame, layer: str) -> DataFrame:
    """Replaces `parts` by `stretches`, the same lines or rings in boxed runs; rings then run anticlockwise."""
    turned = F.col("parts")
    if layer == "polygon":
        turned = F.transform(turned, lambda part: F.transform(part, _anticlockwise))
    return features.withColumn("stretches", F.transform(turned, lambda part: F.transform(part, _stretches))).drop("parts")


def parts_near(layer: str) -> Column:
    """The parts of a pair's feature, with full detail only where they can meet its buffer."""

    def near(s: Column) -> Column:
        margin = F.lit(BOX_MARGIN)
        meets = (s["xmin"] <= F.col("b_xmax") + margin) & (s["xmax"] >= F.col("b_xmin") - margin)
        return meets & (s["ymin"] <= F.col("b_ymax") + margin) & (s["ymax"] >= F.col("b_ymin") - margin)

    def line(stretches: Column) -> Column:
        return F.transform(F.filter(stretches, near), lambda s: s["points"])

    def ring(stretches: Column) -> Column:
        starts = F.transform(stretches, lambda s: F.slice(s["points"], 1, F.when(near(s), F.greatest(F.size(s["points"]) - 1, F.lit(1))).otherwise(1)))
        return F.concat(F.flatten(starts), F.slice(F.element_at(stretches, -1)["points"], -1, 1))

    if layer == "line":
        return F.transform("stretches", lambda part: F.flatten(F.transform(part, line)))
    return F.transform("stretches", lambda part: F.transform(part, ring))


def _run(batches, layer: str, metric: str, keys: list[str]):
    for batch in batches:
        parts = batch.column("parts")
        edge = pc.is_valid(parts)
        full = batch.column("full")
        hit = pc.is_valid(full).to_numpy(zero_copy_only=False).copy()
        value = pc.fill_null(full, 0.0).to_numpy(zero_copy_only=False).astype(np.float64).copy()
        edge_np = edge.to_numpy(zero_copy_only=False)
        if edge_np.any():
            sub = batch.filter(edge)
            rings = ring_lists(sub.column("lon"), sub.column("lat"), sub.column("buffer_size"), metric)
            if layer == "line":
                h, v = kernel.lines_overlay(sub.column("parts"), rings, metric)
            else:
                h, v = kernel.polygons_overlay(
                    sub.column("parts"),
                    rings,
                    sub.column("lon").to_numpy(zero_copy_only=False),
                    sub.column("lat").to_numpy(zero_copy_only=False),
                    metric,
                    anticlockwise=True,
                )
            idx = np.nonzero(edge_np)[0]
            hit[idx] = h
            value[idx] = v
        keep = pa.array(hit)
        cols = [batch.column(k).filter(keep) for k in keys]
        cols.append(pa.array(value[hit], pa.float64()))
        yield pa.RecordBatch.from_arrays(cols, names=keys + ["value"])


def measure_pairs(pairs: DataFrame, layer: str, metric: str) -> DataFrame:
    """Intersecting pairs with their clipped measure; `pairs` come from `spatial_join.classify`, their features from `with_stretches`."""
    if layer not in ("line", "polygon"):
        raise ValueError(f"clipped measures apply to lines and polygons, not {layer!r}")
    keys = [k for k in pairs.columns if k in PAIR_KEYS]
    edge = F.col("zone") == "edge"
    src = pairs.select(
        *keys,
        F.when(edge, parts_near(layer)).alias("parts"),
        F.when(~edge, F.col(MEASURE_OF[metric])).alias("full"),
    )
    schema = T.StructType([src.schema[k] for k in keys] + [T.StructField("value", T.DoubleType())])
    return src.mapInArrow(lambda it: _run(it, layer, metric, keys), schema)

"""Decode WKB layers into queryable geometry columns, once per row, inside tasks.

`decode_layer` is a `mapInArrow` stage: each Arrow batch of rows is parsed with
numpy and returned with nested coordinates, a bounding box, an error text for
undecodable bytes, OGC validity and whole-feature measures. Everything after it
is ordinary Spark SQL over those columns.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geolens import schemas
from geolens.functions import wkb
from geolens.functions.overlay import distinct_stretches

DECODED_FIELDS = [
    T.StructField("parts", schemas.GEOMETRY),
    T.StructField("xmin", T.DoubleType()),
    T.StructField("ymin", T.DoubleType()),
    T.StructField("xmax", T.DoubleType()),
    T.StructField("ymax", T.DoubleType()),
    T.StructField("error", T.StringType()),
    T.StructField("valid", T.BooleanType()),
    T.StructField("merc_measure", T.DoubleType()),
    T.StructField("geo_measure", T.DoubleType()),
]

_POINT_TYPE = pa.struct([("x", pa.float64()), ("y", pa.float64())])


def _simple_ring(parts) -> bool:
    """One shell, no hole, 4 to 65 points, closed, with no repeated neighbouring points."""
    if len(parts) != 1 or len(parts[0]) != 1:
        return False
    r = parts[0][0]
    if not 4 <= len(r) <= 65 or np.isnan(r).any() or np.any(r[0] != r[-1]):
        return False
    return bool(np.all(np.any(r[1:] != r[:-1], axis=1)))


def _decode_batch(batch: pa.RecordBatch, layer: str, wkb_col: str, keep: Sequence[str]) -> pa.RecordBatch:
    code = wkb.WKB_CODE_OF_KIND[layer]
    blobs = batch.column(wkb_col).to_pylist()
    n = len(blobs)
    geom_off = [0]
    part_off = [0]
    ring_off = [0]
    coords: list[np.ndarray] = []
    present = np.zeros(n, dtype=bool)
    bounds = np.full((n, 4), np.nan)
    errors: list[str | None] = [None] * n
    valid = [None] * n
    merc = geo = pa.nulls(n, pa.float64())
    simple_idx: list[int] = []
    simple_rings: list[np.ndarray] = []
    for i, blob in enumerate(blobs):
        if blob is None:
            geom_off.append(len(part_off) - 1)
            continue
        try:
            parts = wkb.parse(blob, code)
        except (wkb.WkbError, ValueError, IndexError) as exc:
            errors[i] = f"undecodable WKB: {exc}"
            geom_off.append(len(part_off) - 1)
            continue
        present[i] = True
        allpts = []
        for part in parts:
            for ring in part:
                coords.append(ring)
                allpts.append(ring)
                ring_off.append(ring_off[-1] + len(ring))
            part_off.append(len(ring_off) - 1)
        geom_off.append(len(part_off) - 1)
        if allpts:
            stacked = np.vstack(allpts) if len(allpts) > 1 else allpts[0]
            if len(stacked):
                bounds[i] = (stacked[:, 0].min(), stacked[:, 1].min(), stacked[:, 0].max(), stacked[:, 1].max())
        if layer == "point":
            valid[i] = True
        elif layer == "line":
            valid[i] = wkb.line_is_valid(parts)
        elif _simple_ring(parts):
            simple_idx.append(i)
            simple_rings.append(parts[0][0])
        else:
            valid[i] = wkb.polygon_is_valid(parts)
    if simple_idx:
        for i, ok in zip(simple_idx, wkb.simple_rings_valid(simple_rings)):
            valid[i] = bool(ok)
    xy = np.vstack(coords) if coords else np.zeros((0, 2))
    if layer != "point":
        merc, geo = _batch_measures(layer, xy, ring_off, part_off, geom_off, present)
    pts = pa.StructArray.from_arrays([pa.array(xy[:, 0]), pa.array(xy[:, 1])], fields=list(_POINT_TYPE))
    rings = pa.ListArray.from_arrays(pa.array(ring_off, pa.int32()), pts)
    parts_arr = pa.ListArray.from_arrays(pa.array(part_off, pa.int32()), rings)
    geoms = pa.ListArray.from_arrays(pa.array(geom_off, pa.int32()), parts_arr, mask=pa.array(~present))
    cols = [batch.column(c) for c in keep]
    names = list(keep)
    cols += [
        geoms,
        pa.array(bounds[:, 0], mask=np.isnan(bounds[:, 0])),
        pa.array(bounds[:, 1], mask=np.isnan(bounds[:, 1])),
        pa.array(bounds[:, 2], mask=np.isnan(bounds[:, 2])),
        pa.array(bounds[:, 3], mask=np.isnan(bounds[:, 3])),
        pa.array(errors, pa.string()),
        pa.array(valid, pa.bool_()),
        merc,
        geo,
    ]
    names += [f.name for f in DECODED_FIELDS]
    return pa.RecordBatch.from_arrays(cols, names=names)


def _batch_measures(layer, xy, ring_off, part_off, geom_off, present):
    """Whole-feature Mercator and geodesic measures of every row of a batch at once."""
    n = len(geom_off) - 1
    ring_off = np.asarray(ring_off)
    part_off = np.asarray(part_off)
    geom_off = np.asarray(geom_off)
    ring_len = np.diff(ring_off)
    ring_part = np.repeat(np.arange(len(part_off) - 1), np.diff(part_off))
    part_row = np.repeat(np.arange(n), np.diff(geom_off))
    ring_row = part_row[ring_part] if len(ring_part) else np.zeros(0, np.int64)
    pt_ring = np.repeat(np.arange(len(ring_len)), ring_len)
    same = pt_ring[:-1] == pt_ring[1:] if len(pt_ring) > 1 else np.zeros(0, bool)
    ax, ay = xy[:-1, 0][same], xy[:-1, 1][same]
    bx, by = xy[1:, 0][same], xy[1:, 1][same]
    eg = pt_ring[:-1][same]
    if layer == "line":
        row = ring_row[eg]
        segs = np.stack([ax, ay, bx, by], axis=1)
        row, segs = distinct_stretches(row, segs)
        m = np.bincount(row, weights=wkb.merc_piece_length(*segs.T), minlength=n)
        g = np.bincount(row, weights=wkb.geo_piece_length(*segs.T), minlength=n)
    else:
        first = ring_off[:-1][eg]
        ox, oy = xy[first, 0], xy[first, 1]
        n_rings = len(ring_len)
        ring_index = np.arange(n_rings) - np.repeat(part_off[:-1], np.diff(part_off))
        sign = np.where(ring_index == 0, 1.0, -1.0)
        out = []
        for f in (wkb.merc_piece_area, wkb.geo_piece_area):
            per_ring = np.abs(np.bincount(eg, weights=f(ax, ay, bx, by, ox, oy), minlength=n_rings))
            per_ring = np.where(ring_len >= 4, per_ring, 0.0)
            out.append(np.bincount(ring_row, weights=sign * per_ring, minlength=n))
        m, g = out
    mask = ~present
    return pa.array(m, pa.float64(), mask=mask), pa.array(g, pa.float64(), mask=mask)


#: Session setting: the number of tasks that decode a layer. Without it, tasks follow the splits of the input.
DECODE_TASKS = "geolens.decode.tasks"


def decode_layer(df: DataFrame, layer: str, wkb_col: str = "wkb_geometry", keep: Sequence[str] | None = None) -> DataFrame:
    """Add parts, bounds, error, valid and measures decoded from a WKB column.

    `keep` lists the columns passed through (default: all input columns). Null WKB
    gives null parts, bounds, error and validity; bytes that are not complete WKB
    of the layer's Multi type give null parts and bounds and an error text.

    Rows are decoded where they are read. Decoding is bound by CPU, so for tables of few
    large splits a session can ask for more tasks (`DECODE_TASKS`), which deals rows out.
    """
    if layer not in wkb.WKB_CODE_OF_KIND:
        raise ValueError(f"unknown layer {layer!r}")
    keep = list(df.columns if keep is None else keep)
    if wkb_col not in keep:
        keep_in = keep + [wkb_col]
    else:
        keep_in = keep
    src = df.select(*keep_in)
    tasks = int(df.sparkSession.conf.get(DECODE_TASKS, "0"))
    if tasks:
        src = src.repartition(tasks)
    out_schema = T.StructType([src.schema[c] for c in keep] + DECODED_FIELDS)

    def run(batches):
        for batch in batches:
            yield _decode_batch(batch, layer, wkb_col, keep)

    return src.mapInArrow(run, out_schema)


def geometry_problem() -> F.Column:
    """'null', 'undecodable' or 'invalid' for rows that fail validity, else null."""
    return (
        F.when(F.col("error").isNotNull(), F.lit("undecodable"))
        .when(F.col("parts").isNull(), F.lit("null"))
        .when(~F.col("valid"), F.lit("invalid"))
    )

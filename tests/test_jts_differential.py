"""Pairs and clipped Mercator measures against JTS (shipped with PySpark), test use only.

Every buffer is tested against every curated feature with JTS's intersects and
intersection; the JTS result's vertices are projected and measured here.
"""

import re

import numpy as np
import pandas as pd
import pytest

from geolens.functions.projection import np_merc_x, np_merc_y
from geolens.operators import buffers as buf
from geolens.operators.curation import curate_layers, tag_keys_by_layer
from geolens.plans import features as feats
from geolens.sources import tables

NUM = re.compile(r"-?\d+\.?\d*(?:[eE][-+]?\d+)?")


def coords(geom):
    return np.array([float(v) for v in NUM.findall(geom.toText())]).reshape(-1, 2)


def merc_length(g):
    total = 0.0
    for i in range(g.getNumGeometries()):
        c = g.getGeometryN(i)
        if c.getGeometryType() in ("LineString", "LinearRing"):
            xy = coords(c)
            total += np.hypot(np.diff(np_merc_x(xy[:, 0])), np.diff(np_merc_y(xy[:, 1]))).sum()
    return total


def ring_area(xy, ox, oy):
    x = np_merc_x(xy[:, 0]) - np_merc_x(ox)
    y = np_merc_y(xy[:, 1]) - np_merc_y(oy)
    return abs(0.5 * np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]))


def merc_area(g, ox, oy):
    total = 0.0
    for i in range(g.getNumGeometries()):
        c = g.getGeometryN(i)
        if c.getGeometryType() == "Polygon":
            total += ring_area(coords(c.getExteriorRing()), ox, oy)
            for h in range(c.getNumInteriorRing()):
                total -= ring_area(coords(c.getInteriorRingN(h)), ox, oy)
    return total


@pytest.mark.parametrize("layer", ["line", "polygon"])
def test_pairs_and_values_match_jts(spark, data_dir, layer):
    base = f"{data_dir}/sf0.001"
    keys = tag_keys_by_layer(tables.read_tag_keys(spark, base))
    cur = curate_layers(tables.read_raw_layers(spark, base), keys).where(f"layer = '{layer}'").drop("layer").cache()
    b = buf.buffers(tables.read_sensors(spark, base), metric="mercator").cache()
    mine = feats.layer_pairs(b, feats.feature_geometry(cur, layer), layer, "mercator").toPandas()
    jvm = spark.sparkContext._jvm
    gf = jvm.org.locationtech.jts.geom.GeometryFactory()
    reader = jvm.org.locationtech.jts.io.WKBReader(gf)
    wkt = jvm.org.locationtech.jts.io.WKTReader(gf)
    bufs, fe = b.toPandas(), cur.toPandas()
    geoms = [reader.read(bytearray(w)) for w in fe.wkb_geometry]
    ref = []
    for _, r in bufs.iterrows():
        poly = wkt.read("POLYGON((" + ",".join(f"{p['x']!r} {p['y']!r}" for p in r.buffer) + "))")
        env = poly.getEnvelopeInternal()
        for gi, g in enumerate(geoms):
            if env.intersects(g.getEnvelopeInternal()) and poly.intersects(g):
                inter = poly.intersection(g)
                v = merc_length(inter) if layer == "line" else merc_area(inter, r.lon, r.lat)
                ref.append((r.sensor_id, r.buffer_size, fe.gid[gi], v))
    ref = pd.DataFrame(ref, columns=["sensor_id", "buffer_size", "gid", "ref"])
    key = ["sensor_id", "buffer_size", "osm_id", "geo_feature", "feature_type"]
    ref = ref.merge(fe[["gid", "osm_id", "geo_feature", "feature_type"]], on="gid")
    a = mine.groupby(key, dropna=False).agg(n=("value", "size"), v=("value", "sum")).reset_index()
    r = ref.groupby(key, dropna=False).agg(n=("ref", "size"), v=("ref", "sum")).reset_index()
    m = a.merge(r, on=key, how="outer", indicator=True)
    assert (m._merge == "both").all()
    assert (m.n_x == m.n_y).all()
    assert np.allclose(m.v_x, m.v_y, rtol=1e-9, atol=1e-6)

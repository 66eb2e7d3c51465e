"""Buffers, the grid join and the point predicate, checked against brute force."""

import math
import struct

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from geolens import schemas
from geolens.functions import geodesy
from geolens.functions.overlay import lines_overlay, polygons_overlay
from geolens.functions.projection import np_merc_x, np_merc_y
from geolens.operators import buffers as buf
from geolens.operators.geometry import decode_layer
from geolens.operators.overlay import parts_near, with_stretches
from geolens.operators.spatial_join import Grid, candidate_pairs
from geolens.plans import features as feats


def sensors_df(spark, rows):
    return spark.createDataFrame([(i, x, y, None, None, None) for i, x, y in rows], schemas.SENSORS)


def test_mercator_buffer_ring_and_area(spark):
    b = buf.buffers(sensors_df(spark, [(1, -122.0, 37.0), (1, -122.0, 37.0), (2, -118.0, 34.0)]), [100, 500]).collect()
    assert len(b) == 4
    for row in b:
        ring = np.array([(p.x, p.y) for p in row.buffer])
        assert len(ring) == 33 and (ring[0] == ring[-1]).all()
        x, y = np_merc_x(ring[:, 0]) - np_merc_x(row.lon), np_merc_y(ring[:, 1]) - np_merc_y(row.lat)
        area = 0.5 * np.sum(x[:-1] * y[1:] - x[1:] * y[:-1])
        # Clockwise ring, so the signed area is negative.
        assert -area == pytest.approx(16 * row.buffer_size**2 * math.sin(math.pi / 16), rel=1e-9)
        assert ring[0, 0] > row.lon and ring[8, 1] < row.lat


def test_empty_radius_list_is_rejected(spark):
    with pytest.raises(ValueError):
        buf.buffers(sensors_df(spark, [(1, -122.0, 37.0)]), [])


def test_geodesic_vertices_lie_at_ground_distance(spark):
    s = sensors_df(spark, [(1, -122.0, 37.0), (2, -116.0, 41.0)])
    g = {(r.sensor_id, r.buffer_size): r.buffer for r in buf.buffers(s, [100, 1000], "geodesic").collect()}
    m = {(r.sensor_id, r.buffer_size): r.buffer for r in buf.buffers(s, [100, 1000], "mercator").collect()}
    centre = {1: (-122.0, 37.0), 2: (-116.0, 41.0)}
    for (sid, r), ring in g.items():
        xy = np.array([(p.x, p.y) for p in ring])
        d = geodesy.inverse(np.full(33, centre[sid][0]), np.full(33, centre[sid][1]), xy[:, 0], xy[:, 1])
        assert np.allclose(d, r, rtol=1e-6)
        mx = np.array([(p.x, p.y) for p in m[(sid, r)]])
        # Mercator metres are shorter on the ground at these latitudes: its ring lies inside.
        dm = geodesy.inverse(np.full(33, centre[sid][0]), np.full(33, centre[sid][1]), mx[:, 0], mx[:, 1])
        assert (dm < d).all()


def point_wkb(points):
    out = struct.pack("<BII", 1, 4, len(points))
    for x, y in points:
        out += struct.pack("<BIdd", 1, 1, x, y)
    return out


def feature_df(spark, rows):
    df = spark.createDataFrame(rows, "osm_id string, geo_feature string, feature_type string, wkb_geometry binary")
    return decode_layer(df, "point", keep=["osm_id", "geo_feature", "feature_type"])


def brute_point_pairs(buffers, points):
    """Every buffer against every point, with the same half-plane rule."""
    out = set()
    for b in buffers:
        ring = np.array([(p.x, p.y) for p in b.buffer])
        ex, ey = np.diff(ring[:, 0]), np.diff(ring[:, 1])
        for pid, members in points:
            for x, y in members:
                h = -(ex * (y - ring[:-1, 1]) - ey * (x - ring[:-1, 0]))
                if (h >= 0).all():
                    out.add((b.sensor_id, b.buffer_size, pid))
                    break
    return out


@pytest.mark.parametrize("grid", [Grid(), Grid(base_deg=0.001, max_cells=4), Grid(base_deg=0.05, levels=2)])
def test_grid_join_equals_brute_force(spark, grid):
    rng = np.random.default_rng(11)
    sensors = [(i, -122.0 + rng.random() * 0.05, 37.0 + rng.random() * 0.05) for i in range(12)]
    pts = []
    for k in range(400):
        n = 1 if k % 10 else 3
        members = [(-122.0 + rng.random() * 0.06, 37.0 + rng.random() * 0.06) for _ in range(n)]
        pts.append((f"n{k}", members))
    b = buf.buffers(sensors_df(spark, sensors), [100, 500, 1000])
    f = feature_df(spark, [(pid, "highway", "stop", point_wkb(m)) for pid, m in pts])
    got = feats.layer_pairs(b, f, "point", "mercator", grid).select("sensor_id", "buffer_size", "osm_id").collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute_point_pairs(b.collect(), pts)


def test_vertex_and_edge_midpoint_points(spark):
    lon, lat = -122.0, 37.0
    x0, y0 = np_merc_x(lon), np_merc_y(lat)
    a = 6378137.0

    def at(r, theta):
        x, y = x0 + r * math.cos(theta), y0 + r * math.sin(theta)
        return math.degrees(x / a), math.degrees(2 * math.atan(math.exp(y / a)) - math.pi / 2)

    toward_vertex = at(99.8, 0.0)
    toward_edge = at(99.8, -math.pi / 32)
    two_inside = [at(10, 0.3), at(20, 1.0)]
    f = feature_df(
        spark,
        [("v", "highway", "stop", point_wkb([toward_vertex])), ("e", "highway", "stop", point_wkb([toward_edge])),
         ("m", "highway", "stop", point_wkb(two_inside)), ("m", "highway", "stop", point_wkb(two_inside))],
    )
    b = buf.buffers(sensors_df(spark, [(1, lon, lat)]), [100])
    pairs = feats.layer_pairs(b, f, "point", "mercator")
    counts = {r.feature_type: r.value for r in feats.layer_features(pairs, "point").collect()}
    ids = sorted(r.osm_id for r in pairs.collect())
    assert ids == ["m", "m", "v"]
    assert counts == {"stop": 3}


def test_join_plan_has_no_nested_loop_or_cartesian(spark):
    b = buf.buffers(sensors_df(spark, [(1, -122.0, 37.0)]), [100])
    f = feature_df(spark, [("a", "highway", "stop", point_wkb([(-122.0, 37.0)]))])
    plan = feats.layer_pairs(b, f, "point", "mercator")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize("metric", ["mercator", "geodesic"])
@pytest.mark.parametrize("layer", ["point", "line", "polygon"])
def test_join_gathers_neither_side_on_the_driver_nor_shuffles_rings(spark, layer, metric):
    b = buf.buffers(sensors_df(spark, [(1, -122.0, 37.0)]), [100], metric)
    f = spark.createDataFrame([], "osm_id string, geo_feature string, feature_type string, wkb_geometry binary")
    pairs = feats.layer_pairs(b, feats.feature_geometry(f, layer), layer, metric)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    join = plan[plan.index("SortMergeJoin") :]
    assert "Broadcast" not in plan
    sides = [line for line in join.splitlines() if "Generate explode" in line and "_cy" in line]
    assert len(sides) == 2 and not any("buffer#" in line for line in sides)


def test_rings_of_pairs_are_those_of_the_buffers(spark):
    for metric in buf.METRICS:
        b = buf.buffers(sensors_df(spark, [(1, -122.0, 37.0), (2, 10.5, -60.0)]), [100, 1000], metric)
        again = buf.with_rings(b.withColumnRenamed("buffer", "given"), metric, F.col("buffer_size") == 100).collect()
        want = [np.array(r.given) if r.buffer_size == 100 else None for r in again]
        batch = pa.RecordBatch.from_pylist([{"lon": r.lon, "lat": r.lat, "r": r.buffer_size if w is not None else None} for r, w in zip(again, want)])
        for rings in ([r.buffer for r in again], [r and [(p["x"], p["y"]) for p in r] for r in buf.ring_lists(*batch.columns, metric).to_pylist()]):
            assert [r is None for r in rings] == [w is None for w in want]
            assert all(np.allclose(np.array(r), w, rtol=0, atol=1e-12) for r, w in zip(rings, want) if w is not None)


def test_point_90_ground_metres_east_is_inside_geodesic_only(spark):
    lon, lat = -122.0, 37.0
    x, y = geodesy.direct([lon], [lat], [90.0], [90.0])
    f = feature_df(spark, [("p", "highway", "stop", point_wkb([(float(x[0]), float(y[0]))]))])
    s = sensors_df(spark, [(1, lon, lat)])
    merc = feats.layer_pairs(buf.buffers(s, [100], "mercator"), f, "point", "mercator").count()
    geo = feats.layer_pairs(buf.buffers(s, [100], "geodesic"), f, "point", "geodesic").count()
    assert (merc, geo) == (0, 1)


def multi_wkb(kind, xy):
    """One line (kind 2) or one ring (kind 3) as a Multi* geometry."""
    rings = struct.pack("<I", 1) if kind == 3 else b""
    return struct.pack("<BIIBI", 1, kind + 3, 1, 1, kind) + rings + struct.pack("<I", len(xy)) + np.array(xy, "<f8").tobytes()


def test_ground_lengths_and_areas(spark):
    """A line through the centre measures 2 r, a polygon around the buffer the area of a 32-gon, at every radius."""
    lon, lat, radii = -120.0, 37.0, [100, 500, 1000]
    b = buf.buffers(sensors_df(spark, [(1, lon, lat)]), radii, "geodesic")
    shapes = {
        "line": (2, [(lon, lat - 0.1), (lon, lat + 0.1)], lambda r: 2 * r, 1e-6),
        "polygon": (3, [(lon + x, lat + y) for x, y in ((-0.1, -0.1), (0.1, -0.1), (0.1, 0.1), (-0.1, 0.1), (-0.1, -0.1))], lambda r: 16 * r**2 * math.sin(math.pi / 16), 1e-5),
    }
    for layer, (kind, xy, want, tolerance) in shapes.items():
        rows = [("1", "highway", "made up", bytearray(multi_wkb(kind, xy)))]
        features = spark.createDataFrame(rows, "osm_id string, geo_feature string, feature_type string, wkb_geometry binary")
        pairs = feats.layer_pairs(b, feats.feature_geometry(features, layer), layer, "geodesic")
        got = {r.buffer_size: r.value for r in feats.layer_features(pairs, layer).collect()}
        assert got == {r: pytest.approx(want(r), rel=tolerance) for r in radii}


@pytest.mark.parametrize("turn", [1, -1])
@pytest.mark.parametrize("layer", ["line", "polygon"])
def test_pairs_take_few_points_of_long_features_and_measure_the_same(spark, layer, turn):
    lon, lat, radii = -120.0, 37.0, [100, 500, 1000]
    t = np.linspace(0, 2 * math.pi, 1601)[::turn]
    r = 0.05 * (1 + 0.3 * np.sin(9 * t))
    xy = np.stack([lon + r * np.cos(t), lat + r * np.sin(t)], axis=1)
    xy[-1] = xy[0]
    # On the boundary, near it, in the middle, and outside but in the feature's box.
    places = [(1, *xy[100]), (2, xy[700][0] + 0.004, xy[700][1]), (3, lon, lat), (4, lon + 0.06, lat + 0.06)]
    b = buf.buffers(sensors_df(spark, [(i, float(x), float(y)) for i, x, y in places]), radii)
    rows = [("1", "highway", "made up", bytearray(multi_wkb(2 if layer == "line" else 3, xy)))]
    features = feats.feature_geometry(spark.createDataFrame(rows, "osm_id string, geo_feature string, feature_type string, wkb_geometry binary"), layer)

    near = candidate_pairs(b, with_stretches(features, layer)).select(F.size(F.flatten(F.flatten(parts_near(layer)))).alias("n")).collect()
    assert len(near) == len(places) * len(radii) and max(x.n for x in near) < 300

    given = b.collect()
    whole = pa.array([[[[{"x": x, "y": y} for x, y in xy]]]] * len(given))
    columns = [pa.array([x[c] for x in given]) for c in ("lon", "lat", "buffer_size")]
    rings = buf.ring_lists(*columns, "mercator")
    hit, value = lines_overlay(whole, rings, "mercator") if layer == "line" else polygons_overlay(whole, rings, *map(np.array, columns[:2]), "mercator")
    want = {(x.sensor_id, x.buffer_size): v for x, h, v in zip(given, hit, value) if h}
    got = {(x.sensor_id, x.buffer_size): x.value for x in feats.layer_pairs(b, features, layer).collect()}
    assert want and got == {k: pytest.approx(v, rel=1e-9, abs=1e-6) for k, v in want.items()}

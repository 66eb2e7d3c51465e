"""Geometry kernels on hand-made shapes, without Spark."""

import math
import struct

import numpy as np
import pyarrow as pa
import pytest

from geolens.functions import geodesy, wkb
from geolens.functions.overlay import distinct_stretches, lines_overlay, polygons_overlay
from geolens.functions.projection import WGS84_A, np_merc_x, np_merc_y

PT = pa.struct([("x", pa.float64()), ("y", pa.float64())])
GEOM = pa.list_(pa.list_(pa.list_(PT)))
LON, LAT = -122.0, 37.0
AREA_100 = 16 * 100**2 * math.sin(math.pi / 16)


def ring(lon, lat, r):
    x0, y0 = np_merc_x(lon), np_merc_y(lat)
    th = -(np.arange(33) % 32) * math.pi / 16
    x = np.degrees((x0 + r * np.cos(th)) / WGS84_A)
    y = np.degrees(2 * np.arctan(np.exp((y0 + r * np.sin(th)) / WGS84_A)) - math.pi / 2)
    return list(zip(x, y))


def rings(n, r=100):
    rr = ring(LON, LAT, r)
    return pa.array([[{"x": a, "y": b} for a, b in rr]] * n, pa.list_(PT))


def geoms(shapes):
    return pa.array([[[[{"x": a, "y": b} for a, b in rg] for rg in part] for part in g] for g in shapes], GEOM)


def square(x0, y0, x1, y1, cw=False):
    pts = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return pts[::-1] if cw else pts


def poly(shapes):
    h, v = polygons_overlay(geoms(shapes), rings(len(shapes)), [LON] * len(shapes), [LAT] * len(shapes), "mercator")
    return h, v


def test_polygon_covering_buffer_gives_32gon_area_either_direction():
    h, v = poly([[[square(-122.1, 36.9, -121.9, 37.1)]], [[square(-122.1, 36.9, -121.9, 37.1, cw=True)]]])
    assert h.all()
    assert v == pytest.approx([AREA_100, AREA_100], rel=1e-9)


def test_half_cover_and_vertex_triangle():
    r = ring(LON, LAT, 100)
    tri = [r[0], r[8], r[16], r[0]]
    h, v = poly([[[square(LON, 36.9, -121.9, 37.1)]], [[square(-122.1, 36.9, LON, 37.1)]], [[tri]]])
    assert h.all()
    assert v[:2] == pytest.approx([AREA_100 / 2] * 2, rel=1e-9)
    assert v[2] == pytest.approx(100 * 100, rel=1e-9)


def test_buffer_inside_hole_and_concave_ring_around_give_no_pair():
    outer = square(-122.1, 36.9, -121.9, 37.1)
    hole = square(-122.01, 36.99, -121.99, 37.01)
    # A U-shaped ring whose notch holds the buffer without touching it.
    u = [(-122.02, 36.98), (-121.98, 36.98), (-121.98, 37.02), (-121.99, 37.02), (-121.99, 36.99),
         (-122.01, 36.99), (-122.01, 37.02), (-122.02, 37.02), (-122.02, 36.98)]
    h, v = poly([[[outer, hole]], [[u]]])
    assert not h.any()
    assert (v == 0).all()


def test_two_overlapping_polygons_add_up():
    big = [square(-122.1, 36.9, -121.9, 37.1)]
    h, v = poly([[big, big]])
    assert h.all() and v[0] == pytest.approx(2 * AREA_100, rel=1e-9)


def test_polygon_touching_at_a_vertex_pairs_with_zero_area():
    r = ring(LON, LAT, 100)
    x, y = r[0]
    touch = [(x, y), (x + 0.01, y - 0.01), (x + 0.01, y + 0.01), (x, y)]
    h, v = poly([[[touch]]])
    assert h.all() and abs(v[0]) < 1e-6


def lines(shapes):
    return lines_overlay(geoms([[[p] for p in g] for g in shapes]), rings(len(shapes)), "mercator")


def test_line_through_centre_and_retraced_segment():
    h, v = lines([[[(-122.1, LAT), (-121.9, LAT)]], [[(-122.1, LAT), (-121.9, LAT), (-122.1, LAT)]]])
    assert h.all()
    assert v == pytest.approx([200.0, 200.0], rel=1e-9)


def test_line_leaving_from_a_vertex_pairs_with_zero():
    r = ring(LON, LAT, 100)
    x, y = r[3]
    h, v = lines([[[(x, y), (x + 0.01, y - 0.004)]], [[(-121.5, LAT), (-121.4, LAT)]]])
    assert h.tolist() == [True, False]
    assert v[0] == 0.0


def test_line_inside_gives_full_length():
    seg = [(LON - 0.0002, LAT), (LON + 0.0002, LAT + 0.0001)]
    h, v = lines([[seg]])
    full = math.hypot(np_merc_x(seg[1][0]) - np_merc_x(seg[0][0]), np_merc_y(seg[1][1]) - np_merc_y(seg[0][1]))
    assert h.all() and v[0] == pytest.approx(full, rel=1e-12)


def P(*rs):
    return [np.array(r, dtype=float) for r in rs]


@pytest.mark.parametrize(
    "parts, valid",
    [
        ([P([(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)])], False),
        ([P([(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(5, 5), (6, 5), (6, 6), (5, 5)])], False),
        ([P([(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(0, 2), (1, 1), (1, 3), (0, 2)])], True),
        ([P([(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(0, 2), (2, 1), (4, 2), (2, 3), (0, 2)])], False),
        ([P([(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)]), P([(2, 0), (4, 0), (4, 2), (2, 2), (2, 0)])], False),
        ([P([(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)]), P([(2, 2), (4, 2), (4, 4), (2, 4), (2, 2)])], True),
        ([], True),
    ],
)
def test_polygon_validity(parts, valid):
    assert wkb.polygon_is_valid(parts) is valid


def test_simple_ring_fast_path_agrees_with_general_rule():
    rng = np.random.default_rng(5)
    rs = []
    for _ in range(300):
        k = rng.integers(3, 9)
        pts = np.round(rng.random((k, 2)) * 4) / 2
        rr = np.vstack([pts, pts[:1]])
        keep = np.ones(len(rr), bool)
        keep[1:] = np.any(rr[1:] != rr[:-1], axis=1)
        rr = rr[keep]
        if len(rr) >= 4 and np.all(rr[0] == rr[-1]):
            rs.append(rr)
    fast = wkb.simple_rings_valid(rs)
    slow = [wkb.polygon_is_valid([[r]]) for r in rs]
    assert fast.tolist() == slow


def test_line_validity():
    assert wkb.line_is_valid([[np.array([(0, 0), (2, 2), (2, 0), (0, 2)], float)]])
    assert not wkb.line_is_valid([[np.array([(1, 1), (1, 1)], float)]])


def multipoint_wkb(points):
    out = struct.pack("<BII", 1, 4, len(points))
    for x, y in points:
        out += struct.pack("<BIdd", 1, 1, x, y)
    return out


def test_wkb_parse_and_errors():
    blob = multipoint_wkb([(1.5, 2.5), (3.0, 4.0)])
    parts = wkb.parse(blob, wkb.WKB_MULTIPOINT)
    assert [p[0].tolist() for p in parts] == [[[1.5, 2.5]], [[3.0, 4.0]]]
    with pytest.raises(wkb.WkbError):
        wkb.parse(blob[:-3], wkb.WKB_MULTIPOINT)
    with pytest.raises(wkb.WkbError):
        wkb.parse(blob, wkb.WKB_MULTIPOLYGON)
    with pytest.raises(wkb.WkbError):
        wkb.parse(blob + b"\x00", wkb.WKB_MULTIPOINT)


def test_geodesic_direct_inverse_round_trip():
    lon, lat = np.full(32, LON), np.full(32, LAT)
    az = 90 + 11.25 * np.arange(32)
    x, y = geodesy.direct(lon, lat, az, np.full(32, 1000.0))
    d = geodesy.inverse(lon, lat, x, y)
    assert np.allclose(d, 1000.0, rtol=1e-9)
    # One degree of latitude near 37 N is about 111 km on WGS84.
    assert geodesy.inverse([0.0], [36.5], [0.0], [37.5])[0] == pytest.approx(110_996, rel=1e-3)


def test_rings_may_meet_at_one_point():
    shell = np.array([[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]], float)
    low, high = np.array([[0, 0], [4, 1], [4, 2], [0, 0]], float), np.array([[0, 0], [1, 4], [2, 4], [0, 0]], float)
    assert wkb.polygon_is_valid([[shell, low, high]])
    # The two holes also touch far from the corner, which cuts off the part between them.
    closed = np.array([[0, 0], [4, 2], [1, 4], [0, 0]], float)
    assert not wkb.polygon_is_valid([[shell, low, closed]])


@pytest.mark.parametrize("slope", [0.0, 0.7, -3.0])
def test_partly_retraced_stretch_counts_once(slope):
    def at(t):
        return (-120.0 + t, 36.0 + slope * t)

    there_and_half_back = [at(0.0), at(0.003), at(0.0015), at(0.002)]
    beside = [(-120.0, 36.1), (-119.9, 36.1)]
    xy = np.array([[*a, *b] for line in (there_and_half_back, beside) for a, b in zip(line[:-1], line[1:])])
    row = np.zeros(len(xy), np.int64)
    # The same segments in another row stay apart.
    row, segs = distinct_stretches(np.concatenate([row, row + 1]), np.concatenate([xy, xy]))
    length = np.hypot(segs[:, 2] - segs[:, 0], segs[:, 3] - segs[:, 1])
    want = 0.003 * np.hypot(1, slope) + 0.1
    assert np.bincount(row, weights=length) == pytest.approx([want, want], rel=1e-9)


def test_overlapping_stretches_join_into_their_union():
    draw = np.random.default_rng(5)
    for _ in range(50):
        ends = draw.integers(0, 40, (12, 2))
        segs = np.column_stack([ends[:, 0], np.zeros(12), ends[:, 1], np.zeros(12)]).astype(float)
        covered = {x for a, b in ends for x in range(min(a, b), max(a, b))}
        _, kept = distinct_stretches(np.zeros(12, np.int64), segs)
        assert (kept[:, 2] - kept[:, 0]).sum() == pytest.approx(len(covered))

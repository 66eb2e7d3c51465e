"""Vectorised overlay of line and polygon features with convex buffer rings.

Each input row is one (buffer, feature) pair. The buffer ring is convex and runs
clockwise; everything is clipped in degree coordinates and only then measured:

* Lines: Cyrus-Beck clipping of every segment against the ring's 32 half-planes
  gives a parameter interval [t0, t1]; a pair intersects when some interval is
  non-empty, touching included. Each clipped piece is measured between its two
  end points (Mercator straight length, or WGS84 geodesic). Repeated undirected
  segments of one feature are counted once.
* Polygons: by Green's theorem the area of ring R inside buffer B is the sum of
  boundary terms over the pieces of R inside B plus the pieces of B inside R.
  Ring pieces come from the same Cyrus-Beck clip; buffer-edge pieces come from
  the crossings of each buffer edge with R, ordered along the edge. Holes are
  subtracted from shells. A pair intersects when some ring edge meets B or the
  buffer lies inside a part.

All pairs of an Arrow batch are processed together as flat numpy arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geolens.functions.wkb import PIECE_AREA, PIECE_LENGTH

RING_EDGES = 32
#: Degrees, about a micrometre.
LINE_TOLERANCE = 1e-11
#: Segments clipped at once, so that the arrays stay in the processor's cache.
_CHUNK = 512


def _lengths(arr: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(arr), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def flatten_geometries(parts: pa.Array):
    """Flatten list<list<list<struct<x,y>>>> into numpy arrays with ownership indices.

    Returns (x, y, pt_ring, ring_part, ring_index, part_row, n_rings_total).
    """
    if isinstance(parts, pa.ChunkedArray):
        parts = parts.combine_chunks()
    n_parts = _lengths(parts)
    part_arr = parts.flatten()
    n_rings = _lengths(part_arr)
    ring_arr = part_arr.flatten()
    n_pts = _lengths(ring_arr)
    pts = ring_arr.flatten()
    x = pts.field("x").to_numpy(zero_copy_only=False).astype(np.float64)
    y = pts.field("y").to_numpy(zero_copy_only=False).astype(np.float64)
    part_row = np.repeat(np.arange(len(n_parts)), n_parts)
    ring_part = np.repeat(np.arange(len(n_rings)), n_rings)
    ring_start = np.concatenate([[0], np.cumsum(n_rings)[:-1]]) if len(n_rings) else np.zeros(0, np.int64)
    ring_index = np.arange(len(ring_part)) - np.repeat(ring_start, n_rings)
    pt_ring = np.repeat(np.arange(len(n_pts)), n_pts)
    return x, y, pt_ring, ring_part, ring_index, part_row


def ring_vertices(rings: pa.Array) -> np.ndarray:
    """(P, 33, 2) array of buffer rings."""
    if isinstance(rings, pa.ChunkedArray):
        rings = rings.combine_chunks()
    flat = rings.flatten()
    x = flat.field("x").to_numpy(zero_copy_only=False).astype(np.float64)
    y = flat.field("y").to_numpy(zero_copy_only=False).astype(np.float64)
    return np.stack([x, y], axis=1).reshape(len(rings), RING_EDGES + 1, 2)


def _edges(ring_pts: np.ndarray):
    vx = ring_pts[:, :-1, 0]
    vy = ring_pts[:, :-1, 1]
    ex = ring_pts[:, 1:, 0] - vx
    ey = ring_pts[:, 1:, 1] - vy
    return vx, vy, ex, ey


def clip_segments(x0, y0, x1, y1, pidx, ring_pts):
    """Cyrus-Beck clip of segments against their pair's convex clockwise ring.

    Returns (hit, t0, t1); hit includes touching (t0 == t1).
    """
    s = len(x0)
    hit = np.zeros(s, dtype=bool)
    t0 = np.zeros(s)
    t1 = np.ones(s)
    if s == 0:
        return hit, t0, t1
    vx_all, vy_all, ex_all, ey_all = _edges(ring_pts)
    for a in range(0, s, _CHUNK):
        b = min(s, a + _CHUNK)
        p = pidx[a:b]
        vx, vy, ex, ey = vx_all[p], vy_all[p], ex_all[p], ey_all[p]
        px, py = x0[a:b, None], y0[a:b, None]
        dx, dy = (x1[a:b] - x0[a:b])[:, None], (y1[a:b] - y0[a:b])[:, None]
        # Inside the ring: h(p) = -cross(e, p - v) >= 0 for every edge.
        aa = -(ex * (py - vy) - ey * (px - vx))
        bb = -(ex * dy - ey * dx)
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = -aa / bb
        enter = np.where(bb > 0, ratio, -np.inf).max(axis=1)
        leave = np.where(bb < 0, ratio, np.inf).min(axis=1)
        parallel_out = np.any((bb == 0) & (aa < 0), axis=1)
        lo = np.maximum(0.0, enter)
        hi = np.minimum(1.0, leave)
        hit[a:b] = (lo <= hi) & ~parallel_out
        t0[a:b] = lo
        t1[a:b] = hi
    return hit, t0, t1


def distinct_stretches(row: np.ndarray, segs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segments (x0, y0, x1, y1) without the stretches that another segment of the same row covers already.

    Segments lie on one line when their directions differ by less than 1e-9 and their
    offsets by less than LINE_TOLERANCE. Along each line they are walked in order, and
    each keeps only what lies beyond those before it.
    """
    some = np.any(segs[:, :2] != segs[:, 2:], axis=1)
    row, segs = row[some], segs[some]
    if len(row) < 2:
        return row, segs
    swap = (segs[:, 0] > segs[:, 2]) | ((segs[:, 0] == segs[:, 2]) & (segs[:, 1] > segs[:, 3]))
    segs = np.where(swap[:, None], segs[:, [2, 3, 0, 1]], segs)
    angle = np.arctan2(segs[:, 3] - segs[:, 1], segs[:, 2] - segs[:, 0])
    order = np.lexsort((angle, row))
    row, segs, angle = row[order], segs[order], angle[order]

    def runs(*breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each element's run and the run's first element."""
        new = np.concatenate([[True], np.logical_or.reduce(breaks)])
        number = np.cumsum(new) - 1
        return number, np.flatnonzero(new)[number]

    parallel, first = runs(np.diff(row) != 0, np.diff(angle) > 1e-9)
    ux, uy = np.cos(angle[first]), np.sin(angle[first])
    offset = ux * (segs[:, 1] - segs[first, 1]) - uy * (segs[:, 0] - segs[first, 0])
    order = np.lexsort((offset, parallel))
    row, segs, parallel, offset, ux, uy = (a[order] for a in (row, segs, parallel, offset, ux, uy))
    line, first = runs(np.diff(parallel) != 0, np.diff(offset) > LINE_TOLERANCE)
    start = ux * (segs[:, 0] - segs[first, 0]) + uy * (segs[:, 1] - segs[first, 1])
    end = ux * (segs[:, 2] - segs[first, 0]) + uy * (segs[:, 3] - segs[first, 1])
    order = np.lexsort((end, start, line))
    row, segs, line, start, end = (a[order] for a in (row, segs, line, start, end))

    by_end = np.lexsort((end, line))
    rank = np.empty(len(line), np.int64)
    rank[by_end] = np.arange(len(line))
    before = np.concatenate([[0], by_end[np.maximum.accumulate(rank)[:-1]]])  # reaches farthest of those before
    same = line[before] == line
    same[0] = False
    covered = same & (end <= end[before] + LINE_TOLERANCE)
    partly = same & ~covered & (start < end[before] - LINE_TOLERANCE)
    reach = segs[before, 2:]
    segs[partly, :2] = reach[partly]
    return row[~covered], segs[~covered]


def lines_overlay(parts: pa.Array, rings: pa.Array, metric: str):
    """(hit, value) per pair for MultiLineString features."""
    n = len(parts)
    x, y, pt_ring, ring_part, _ri, part_row = flatten_geometries(parts)
    hit = np.zeros(n, dtype=bool)
    value = np.zeros(n)
    if len(x) < 2:
        return hit, value
    same = pt_ring[:-1] == pt_ring[1:]
    row = part_row[ring_part[pt_ring[:-1]]][same] if len(ring_part) else np.zeros(0, np.int64)
    segs = np.stack([x[:-1][same], y[:-1][same], x[1:][same], y[1:][same]], axis=1)
    # Segments whose box misses the buffer's box cannot meet it; drop them first.
    ring_pts = ring_vertices(rings)
    bx0, bx1 = ring_pts[:, :, 0].min(axis=1), ring_pts[:, :, 0].max(axis=1)
    by0, by1 = ring_pts[:, :, 1].min(axis=1), ring_pts[:, :, 1].max(axis=1)
    near = (
        (np.minimum(segs[:, 0], segs[:, 2]) <= bx1[row]) & (np.maximum(segs[:, 0], segs[:, 2]) >= bx0[row])
        & (np.minimum(segs[:, 1], segs[:, 3]) <= by1[row]) & (np.maximum(segs[:, 1], segs[:, 3]) >= by0[row])
    )
    row, segs = distinct_stretches(row[near], segs[near])
    h, t0, t1 = clip_segments(segs[:, 0], segs[:, 1], segs[:, 2], segs[:, 3], row, ring_pts)
    dx, dy = segs[:, 2] - segs[:, 0], segs[:, 3] - segs[:, 1]
    qx0, qy0 = segs[:, 0] + t0 * dx, segs[:, 1] + t0 * dy
    qx1, qy1 = segs[:, 0] + t1 * dx, segs[:, 1] + t1 * dy
    qx0 = np.where(t0 == 0.0, segs[:, 0], qx0)
    qy0 = np.where(t0 == 0.0, segs[:, 1], qy0)
    qx1 = np.where(t1 == 1.0, segs[:, 2], qx1)
    qy1 = np.where(t1 == 1.0, segs[:, 3], qy1)
    live = h & (t1 > t0)
    length = np.zeros(len(h))
    if np.any(live):
        length[live] = PIECE_LENGTH[metric](qx0[live], qy0[live], qx1[live], qy1[live])
    value = np.bincount(row, weights=length, minlength=n)
    hit = np.bincount(row, weights=h.astype(np.float64), minlength=n) > 0
    return hit, value


def polygons_overlay(parts: pa.Array, rings: pa.Array, origin_x, origin_y, metric: str, anticlockwise: bool = False):
    """(hit, value) per pair for MultiPolygon features, holes removed.

    `anticlockwise` tells that all rings run that way, which matters where edges far from
    the buffer are left out and the rest no longer shows it.
    """
    n = len(parts)
    x, y, pt_ring, ring_part, ring_index, part_row = flatten_geometries(parts)
    hit = np.zeros(n, dtype=bool)
    value = np.zeros(n)
    n_rings = len(ring_part)
    if n_rings == 0 or len(x) < 2:
        return hit, value
    ring_row = part_row[ring_part]
    same = pt_ring[:-1] == pt_ring[1:]
    eg = pt_ring[:-1][same]  # ring of each edge
    ax, ay, bx, by = x[:-1][same], y[:-1][same], x[1:][same], y[1:][same]
    erow = ring_row[eg]
    ring_pts = ring_vertices(rings)
    area = PIECE_AREA[metric]
    ox, oy = np.asarray(origin_x, dtype=np.float64), np.asarray(origin_y, dtype=np.float64)

    # Orientation of each ring, from its signed area in degrees about its first vertex.
    first = np.minimum(np.searchsorted(pt_ring, np.arange(n_rings)), len(pt_ring) - 1)
    fx, fy = x[first[eg]], y[first[eg]]
    signed = np.bincount(eg, weights=(ax - fx) * (by - fy) - (bx - fx) * (ay - fy), minlength=n_rings)
    orient = np.where(anticlockwise | (signed >= 0), 1.0, -1.0)

    # Only edges whose box meets the buffer's box can touch the buffer. A ring with
    # no such edge has the buffer wholly inside or wholly outside it.
    bx0, bx1 = ring_pts[:, :, 0].min(axis=1), ring_pts[:, :, 0].max(axis=1)
    by0, by1 = ring_pts[:, :, 1].min(axis=1), ring_pts[:, :, 1].max(axis=1)
    near = (
        (np.minimum(ax, bx) <= bx1[erow]) & (np.maximum(ax, bx) >= bx0[erow])
        & (np.minimum(ay, by) <= by1[erow]) & (np.maximum(ay, by) >= by0[erow])
    )
    ring_near = np.bincount(eg, weights=near.astype(np.float64), minlength=n_rings) > 0

    # Ring pieces inside the buffer.
    h = np.zeros(len(ax), dtype=bool)
    t0 = np.zeros(len(ax))
    t1 = np.ones(len(ax))
    ni = np.nonzero(near)[0]
    h[ni], t0[ni], t1[ni] = clip_segments(ax[ni], ay[ni], bx[ni], by[ni], erow[ni], ring_pts)
    dx, dy = bx - ax, by - ay
    qx0 = np.where(t0 == 0.0, ax, ax + t0 * dx)
    qy0 = np.where(t0 == 0.0, ay, ay + t0 * dy)
    qx1 = np.where(t1 == 1.0, bx, ax + t1 * dx)
    qy1 = np.where(t1 == 1.0, by, ay + t1 * dy)
    live = h & (t1 > t0)
    term1 = np.zeros(len(ax))
    if np.any(live):
        term1[live] = area(qx0[live], qy0[live], qx1[live], qy1[live], ox[erow[live]], oy[erow[live]])
    ring_term = np.bincount(eg, weights=term1, minlength=n_rings) * orient
    edge_hit = np.bincount(erow, weights=h.astype(np.float64), minlength=n) > 0

    # Buffer-edge pieces inside each ring. The ring is crossed along the ray that
    # starts at buffer vertex a_k and runs through a_k + e_k; the parity of the
    # crossings beyond a parameter u says whether the edge is inside R just after u.
    # Using one crossing predicate for both keeps degenerate contacts consistent.
    vx_all, vy_all, ex_all, ey_all = _edges(ring_pts)
    beyond = np.zeros(n_rings * RING_EDGES, dtype=np.int64)
    ev_g, ev_k, ev_u = [], [], []
    sel = np.nonzero(ring_near[eg])[0]
    m = len(sel)
    for a in range(0, m, _CHUNK):
        idx = sel[a:min(m, a + _CHUNK)]
        p = erow[idx]
        vx, vy, ex, ey = vx_all[p], vy_all[p], ex_all[p], ey_all[p]
        pax, pay = ax[idx, None], ay[idx, None]
        pbx, pby = bx[idx, None], by[idx, None]
        sa = (ex * (pay - vy) - ey * (pax - vx)) > 0
        sb = (ex * (pby - vy) - ey * (pbx - vx)) > 0
        rx, ry = pbx - pax, pby - pay
        den = ex * ry - ey * rx
        with np.errstate(divide="ignore", invalid="ignore"):
            u = ((pax - vx) * ry - (pay - vy) * rx) / den
        on_ray = (sa != sb) & (den != 0) & (u > 0.0)
        ii, kk = np.nonzero(on_ray)
        if len(ii):
            g = eg[idx][ii]
            np.add.at(beyond, g * RING_EDGES + kk, 1)
            uk = u[ii, kk]
            inner = uk < 1.0
            ev_g.append(g[inner])
            ev_k.append(kk[inner])
            ev_u.append(uk[inner])
    # Far rings: the parity of one ray from buffer vertex 0 along edge 0 decides.
    far = np.nonzero(~ring_near[eg])[0]
    far_inside = np.zeros(n_rings, dtype=bool)
    if len(far):
        p = erow[far]
        vx, vy, ex, ey = vx_all[p, 0], vy_all[p, 0], ex_all[p, 0], ey_all[p, 0]
        sa = (ex * (ay[far] - vy) - ey * (ax[far] - vx)) > 0
        sb = (ex * (by[far] - vy) - ey * (bx[far] - vx)) > 0
        rx, ry = bx[far] - ax[far], by[far] - ay[far]
        den = ex * ry - ey * rx
        with np.errstate(divide="ignore", invalid="ignore"):
            u = ((ax[far] - vx) * ry - (ay[far] - vy) * rx) / den
        hits = (sa != sb) & (den != 0) & (u > 0.0)
        far_inside = np.bincount(eg[far], weights=hits.astype(np.float64), minlength=n_rings) % 2 == 1
        far_inside &= ~ring_near
    total = beyond.reshape(n_rings, RING_EDGES)
    inside0 = (total % 2 == 1) | far_inside[:, None]
    near_rings = np.nonzero(ring_near)[0]
    gk_all = (near_rings[:, None] * RING_EDGES + np.arange(RING_EDGES)[None, :]).reshape(-1)
    if ev_g:
        cg = np.concatenate(ev_g)
        ck = np.concatenate(ev_k)
        cu = np.concatenate(ev_u)
    else:
        cg = ck = np.zeros(0, np.int64)
        cu = np.zeros(0)
    # Events: edge start (u=0), crossings, edge end (u=1), per (ring, buffer edge).
    gk = np.concatenate([gk_all, cg * RING_EDGES + ck, gk_all])
    uu = np.concatenate([np.zeros(len(gk_all)), cu, np.ones(len(gk_all))])
    kind = np.concatenate([np.zeros(len(gk_all)), np.ones(len(cu)), np.full(len(gk_all), 2.0)])
    order = np.lexsort((kind, uu, gk))
    gk, uu, kind = gk[order], uu[order], kind[order]
    csum = np.cumsum(kind == 1.0)
    start_pos = np.searchsorted(gk, gk, side="left")
    passed = csum - np.where(start_pos > 0, csum[start_pos - 1], 0)
    state = (beyond[gk] - passed) % 2 == 1
    nxt_same = np.zeros(len(gk), dtype=bool)
    nxt_same[:-1] = gk[1:] == gk[:-1]
    take = np.nonzero(state & nxt_same)[0]
    term2 = np.zeros(n_rings)
    if len(take):
        g = gk[take] // RING_EDGES
        k = gk[take] % RING_EDGES
        prow = ring_row[g]
        u0, u1 = uu[take], uu[take + 1]
        vx, vy, ex, ey = vx_all[prow, k], vy_all[prow, k], ex_all[prow, k], ey_all[prow, k]
        end_x = ring_pts[prow, k + 1, 0]
        end_y = ring_pts[prow, k + 1, 1]
        sx = np.where(u0 == 0.0, vx, vx + u0 * ex)
        sy = np.where(u0 == 0.0, vy, vy + u0 * ey)
        tx = np.where(u1 == 1.0, end_x, vx + u1 * ex)
        ty = np.where(u1 == 1.0, end_y, vy + u1 * ey)
        contrib = area(sx, sy, tx, ty, ox[prow], oy[prow])
        term2 = np.bincount(g, weights=contrib, minlength=n_rings)
    if np.any(far_inside):
        fr = np.nonzero(far_inside)[0]
        prow = ring_row[fr]
        whole = area(
            ring_pts[prow, :-1, 0].reshape(-1), ring_pts[prow, :-1, 1].reshape(-1),
            ring_pts[prow, 1:, 0].reshape(-1), ring_pts[prow, 1:, 1].reshape(-1),
            np.repeat(ox[prow], RING_EDGES), np.repeat(oy[prow], RING_EDGES),
        ).reshape(-1, RING_EDGES).sum(axis=1)
        term2[fr] += whole
    # The buffer runs clockwise, so its pieces enter the anticlockwise sum negated.
    ring_area = ring_term - term2
    sign = np.where(ring_index == 0, 1.0, -1.0)
    value = np.bincount(ring_row, weights=sign * ring_area, minlength=n)

    # The buffer lies inside a part when vertex 0 is inside its shell and no hole.
    v0_in = inside0[:, 0]
    shell_in = np.zeros(len(part_row), dtype=bool)
    hole_in = np.zeros(len(part_row), dtype=bool)
    is_shell = ring_index == 0
    shell_in[ring_part[is_shell & v0_in]] = True
    hole_in[ring_part[~is_shell & v0_in]] = True
    part_cover = shell_in & ~hole_in
    covered = np.bincount(part_row, weights=part_cover.astype(np.float64), minlength=n) > 0
    hit = edge_hit | covered
    value = np.where(hit, value, 0.0)
    return hit, value

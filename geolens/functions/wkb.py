"""Task-side WKB parsing, simple-feature validity and whole-feature measures.

These helpers run inside `mapInArrow` tasks (see `geolens.operators.geometry`). A
geometry is held as a list of parts, each a list of rings, each an (n, 2) float
array of (x = longitude, y = latitude) in stored order.
"""

from __future__ import annotations

import struct

import numpy as np

from geolens.functions import geodesy
from geolens.functions.projection import WGS84_A, authalic_q, np_merc_x, np_merc_y

# ISO WKB type codes of the three layer kinds (2-D only).
WKB_MULTIPOINT = 4
WKB_MULTILINESTRING = 5
WKB_MULTIPOLYGON = 6
WKB_CODE_OF_KIND = {"point": WKB_MULTIPOINT, "line": WKB_MULTILINESTRING, "polygon": WKB_MULTIPOLYGON}
MEMBER_CODE = {WKB_MULTIPOINT: 1, WKB_MULTILINESTRING: 2, WKB_MULTIPOLYGON: 3}


class WkbError(ValueError):
    pass


class _Reader:
    __slots__ = ("buf", "off", "n")

    def __init__(self, buf: bytes):
        self.buf = buf
        self.off = 0
        self.n = len(buf)

    def header(self) -> tuple[str, int]:
        if self.off + 5 > self.n:
            raise WkbError("truncated header")
        bo = self.buf[self.off]
        if bo not in (0, 1):
            raise WkbError(f"bad byte order {bo}")
        fmt = "<" if bo == 1 else ">"
        (code,) = struct.unpack_from(fmt + "I", self.buf, self.off + 1)
        self.off += 5
        return fmt, code

    def count(self, fmt: str) -> int:
        if self.off + 4 > self.n:
            raise WkbError("truncated count")
        (k,) = struct.unpack_from(fmt + "I", self.buf, self.off)
        self.off += 4
        return k

    def coords(self, fmt: str, k: int) -> np.ndarray:
        end = self.off + 16 * k
        if end > self.n:
            raise WkbError("truncated coordinates")
        arr = np.frombuffer(self.buf, dtype=fmt + "f8", count=2 * k, offset=self.off).reshape(k, 2)
        self.off = end
        return arr.astype(np.float64, copy=False)


def parse(buf: bytes, expected_code: int) -> list[list[np.ndarray]]:
    """Parse complete 2-D ISO WKB of the expected Multi type, or raise WkbError."""
    r = _Reader(buf)
    fmt, code = r.header()
    if code != expected_code:
        raise WkbError(f"geometry type {code}, expected {expected_code}")
    member = MEMBER_CODE[expected_code]
    parts: list[list[np.ndarray]] = []
    for _ in range(r.count(fmt)):
        mfmt, mcode = r.header()
        if mcode != member:
            raise WkbError(f"member type {mcode}, expected {member}")
        if member == 1:
            pt = r.coords(mfmt, 1)
            parts.append([pt[:0] if np.isnan(pt).all() else pt])
        elif member == 2:
            parts.append([r.coords(mfmt, r.count(mfmt))])
        else:
            parts.append([r.coords(mfmt, r.count(mfmt)) for _ in range(r.count(mfmt))])
    if r.off != r.n:
        raise WkbError("trailing bytes")
    return parts


# ---------------------------------------------------------------- validity


def _dedupe_consecutive(ring: np.ndarray) -> np.ndarray:
    if len(ring) < 2:
        return ring
    keep = np.ones(len(ring), dtype=bool)
    keep[1:] = np.any(ring[1:] != ring[:-1], axis=1)
    return ring[keep]


def line_is_valid(parts) -> bool:
    """Every non-empty part needs two distinct points; crossings are allowed."""
    for part in parts:
        pts = part[0]
        if len(pts) == 0:
            continue
        if len(pts) < 2 or not np.any(pts != pts[0]):
            return False
    return True


def _orient(ax, ay, bx, by, cx, cy):
    """Sign of the turn a->b->c as -1, 0, 1, with a relative tolerance for zero."""
    ux, uy = bx - ax, by - ay
    vx, vy = cx - ax, cy - ay
    d = ux * vy - uy * vx
    tol = 1e-12 * (np.abs(ux) + np.abs(uy)) * (np.abs(vx) + np.abs(vy))
    return np.where(np.abs(d) <= tol, 0, np.sign(d)).astype(np.int8)


def _on_segment(ax, ay, bx, by, px, py):
    """For p collinear with a-b: does p lie within the closed segment's box."""
    return (
        (np.minimum(ax, bx) <= px) & (px <= np.maximum(ax, bx))
        & (np.minimum(ay, by) <= py) & (py <= np.maximum(ay, by))
    )


def point_in_ring(px: float, py: float, ring: np.ndarray) -> int:
    """1 inside, -1 outside, 0 on the boundary of a closed ring (even-odd rule)."""
    ax, ay = ring[:-1, 0], ring[:-1, 1]
    bx, by = ring[1:, 0], ring[1:, 1]
    o = _orient(ax, ay, bx, by, np.full_like(ax, px), np.full_like(ay, py))
    if np.any((o == 0) & _on_segment(ax, ay, bx, by, px, py)):
        return 0
    cross = (ay > py) != (by > py)
    with np.errstate(divide="ignore", invalid="ignore"):
        xint = ax + (py - ay) * (bx - ax) / (by - ay)
    inside = np.count_nonzero(cross & (px < xint)) % 2 == 1
    return 1 if inside else -1


def _ring_relation(inner: np.ndarray, outer: np.ndarray) -> int:
    """Locate ring `inner` against ring `outer` by its first vertex off the boundary."""
    for px, py in inner[:-1]:
        loc = point_in_ring(px, py, outer)
        if loc != 0:
            return loc
    return 0


def polygon_is_valid(parts) -> bool:
    """OGC simple-feature validity of a MultiPolygon given as parts of rings."""
    rings = []  # (part, ring index, deduped coords)
    for pi, part in enumerate(parts):
        for ri, ring in enumerate(part):
            if len(ring) == 0:
                if ri == 0 and len(part) == 1:
                    break
                return False
            if np.any(np.isnan(ring)):
                return False
            if len(ring) < 4 or np.any(ring[0] != ring[-1]):
                return False
            r = _dedupe_consecutive(ring)
            if len(r) < 4:
                return False
            rings.append((pi, ri, r))
    if not rings:
        return True

    # Flatten all edges with their ring, part and position.
    ax_l, ay_l, bx_l, by_l, rid_l, pid_l, sid_l, m_l = [], [], [], [], [], [], [], []
    for k, (pi, _ri, r) in enumerate(rings):
        m = len(r) - 1
        ax_l.append(r[:-1, 0]); ay_l.append(r[:-1, 1]); bx_l.append(r[1:, 0]); by_l.append(r[1:, 1])
        rid_l.append(np.full(m, k)); pid_l.append(np.full(m, pi)); sid_l.append(np.arange(m)); m_l.append(np.full(m, m))
    ax, ay = np.concatenate(ax_l), np.concatenate(ay_l)
    bx, by = np.concatenate(bx_l), np.concatenate(by_l)
    rid, pid = np.concatenate(rid_l), np.concatenate(pid_l)
    sid, mm = np.concatenate(sid_l), np.concatenate(m_l)
    n = len(ax)
    touches: set[tuple[int, int, float, float]] = set()

    xlo, xhi = np.minimum(ax, bx), np.maximum(ax, bx)
    ylo, yhi = np.minimum(ay, by), np.maximum(ay, by)
    chunk = max(1, 2_000_000 // max(n, 1))
    for start in range(0, n, chunk):
        i = np.arange(start, min(n, start + chunk))[:, None]
        j = np.arange(n)[None, :]
        cand = (j > i) & (xlo[i] <= xhi[j]) & (xlo[j] <= xhi[i]) & (ylo[i] <= yhi[j]) & (ylo[j] <= yhi[i])
        ii, jj = np.nonzero(cand)
        if len(ii) == 0:
            continue
        ii = ii + start
        o1 = _orient(ax[ii], ay[ii], bx[ii], by[ii], ax[jj], ay[jj])
        o2 = _orient(ax[ii], ay[ii], bx[ii], by[ii], bx[jj], by[jj])
        o3 = _orient(ax[jj], ay[jj], bx[jj], by[jj], ax[ii], ay[ii])
        o4 = _orient(ax[jj], ay[jj], bx[jj], by[jj], bx[ii], by[ii])
        proper = (o1 * o2 < 0) & (o3 * o4 < 0)
        same_ring = rid[ii] == rid[jj]
        adjacent = same_ring & (((sid[ii] + 1) % mm[ii] == sid[jj]) | ((sid[jj] + 1) % mm[jj] == sid[ii]))
        if np.any(proper):
            return False
        # Non-proper contacts: an endpoint of one segment on the other.
        on_aj = (o1 == 0) & _on_segment(ax[ii], ay[ii], bx[ii], by[ii], ax[jj], ay[jj])
        on_bj = (o2 == 0) & _on_segment(ax[ii], ay[ii], bx[ii], by[ii], bx[jj], by[jj])
        on_ai = (o3 == 0) & _on_segment(ax[jj], ay[jj], bx[jj], by[jj], ax[ii], ay[ii])
        on_bi = (o4 == 0) & _on_segment(ax[jj], ay[jj], bx[jj], by[jj], bx[ii], by[ii])
        contact = on_aj | on_bj | on_ai | on_bi
        # Collinear pieces overlapping with positive length: spikes, shared edges.
        collinear = (o1 == 0) & (o2 == 0)
        use_x = np.abs(bx[ii] - ax[ii]) >= np.abs(by[ii] - ay[ii])
        i_lo = np.where(use_x, xlo[ii], ylo[ii])
        i_hi = np.where(use_x, xhi[ii], yhi[ii])
        j_lo = np.where(use_x, xlo[jj], ylo[jj])
        j_hi = np.where(use_x, xhi[jj], yhi[jj])
        if np.any(collinear & (np.minimum(i_hi, j_hi) > np.maximum(i_lo, j_lo))):
            return False
        # Adjacent edges of a ring may meet only at their shared vertex.
        fwd = adjacent & (bx[ii] == ax[jj]) & (by[ii] == ay[jj])
        bwd = adjacent & (bx[jj] == ax[ii]) & (by[jj] == ay[ii])
        if np.any(fwd & (on_bj | on_ai)) or np.any(bwd & (on_bi | on_aj)):
            return False
        if np.any(adjacent & ~fwd & ~bwd):
            return False
        if np.any(same_ring & ~adjacent & contact):
            return False
        other = ~same_ring & contact
        for e in np.nonzero(other)[0]:
            a_i, a_j = ii[e], jj[e]
            if on_aj[e]:
                pt = (ax[a_j], ay[a_j])
            elif on_bj[e]:
                pt = (bx[a_j], by[a_j])
            elif on_ai[e]:
                pt = (ax[a_i], ay[a_i])
            else:
                pt = (bx[a_i], by[a_i])
            r1, r2 = sorted((int(rid[a_i]), int(rid[a_j])))
            touches.add((r1, r2, float(pt[0]), float(pt[1])))

    # Interior connectivity: within a part, rings and the points where they touch must form a forest.
    # Several rings may meet at one point; a closed chain of touches cuts the interior in two.
    parent: dict = {}

    def find(k):
        parent.setdefault(k, k)
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    contacts = {(r, rings[r1][0], x, y) for r1, r2, x, y in touches if rings[r1][0] == rings[r2][0] for r in (r1, r2)}
    for ring, part, x, y in sorted(contacts):
        ring_root, point_root = find(ring), find((part, x, y))
        if ring_root == point_root:
            return False
        parent[ring_root] = point_root

    by_part: dict[int, list[int]] = {}
    for k, (pi, ri, _r) in enumerate(rings):
        by_part.setdefault(pi, []).append(k)
    for _pi, ks in by_part.items():
        shell_k = [k for k in ks if rings[k][1] == 0]
        if not shell_k:
            return False
        shell = rings[shell_k[0]][2]
        holes = [k for k in ks if rings[k][1] != 0]
        for h in holes:
            if _ring_relation(rings[h][2], shell) < 0:
                return False
        for h1 in holes:
            for h2 in holes:
                if h1 != h2 and _ring_relation(rings[h1][2], rings[h2][2]) > 0:
                    return False
    # Distinct parts must not overlap: a shell inside another part's area is invalid.
    part_ids = sorted(by_part)
    for p in part_ids:
        sp = next(rings[k][2] for k in by_part[p] if rings[k][1] == 0)
        for q in part_ids:
            if p == q:
                continue
            q_shell = next(rings[k][2] for k in by_part[q] if rings[k][1] == 0)
            if _ring_relation(sp, q_shell) > 0:
                in_hole = any(
                    _ring_relation(sp, rings[k][2]) > 0 for k in by_part[q] if rings[k][1] != 0
                )
                if not in_hole:
                    return False
    return True


# ---------------------------------------------------------------- measures


def merc_piece_length(x0, y0, x1, y1):
    """Web Mercator length of straight pieces between projected endpoints (degrees in)."""
    dx = np_merc_x(x1) - np_merc_x(x0)
    dy = np_merc_y(y1) - np_merc_y(y0)
    return np.hypot(dx, dy)


def geo_piece_length(x0, y0, x1, y1):
    """WGS84 geodesic length between endpoints (degrees in)."""
    return geodesy.inverse(x0, y0, x1, y1)


def merc_piece_area(x0, y0, x1, y1, ox, oy):
    """Shoelace term 1/2 * cross(P', Q') of projected endpoints about projected origin."""
    oX, oY = np_merc_x(ox), np_merc_y(oy)
    px, py = np_merc_x(x0) - oX, np_merc_y(y0) - oY
    qx, qy = np_merc_x(x1) - oX, np_merc_y(y1) - oY
    return 0.5 * (px * qy - py * qx)


def _authalic_y(lat):
    return 0.5 * WGS84_A * authalic_q(np.radians(lat))


def geo_piece_area(x0, y0, x1, y1, ox, oy):
    """Green's term -integral (Y - Y_o) dX of a piece straight in degrees, on the ellipsoid.

    X = a * lambda and Y = a/2 * q(phi) form an equal-area map; Simpson's rule along
    the piece integrates the curved image of the straight degree segment.
    """
    y_o = _authalic_y(oy)
    ym = _authalic_y(0.5 * (y0 + y1))
    yint = (_authalic_y(y0) + 4.0 * ym + _authalic_y(y1)) / 6.0 - y_o
    return -WGS84_A * np.radians(x1 - x0) * yint


PIECE_LENGTH = {"mercator": merc_piece_length, "geodesic": geo_piece_length}
PIECE_AREA = {"mercator": merc_piece_area, "geodesic": geo_piece_area}


def simple_rings_valid(rings: list[np.ndarray]) -> np.ndarray:
    """Validity of many single-ring polygons at once (closed rings, no repeated neighbours).

    Rings of equal length are stacked and every pair of their edges is tested in
    one pass: crossing, collinear overlap or any contact of non-adjacent edges,
    and contacts of adjacent edges beyond their shared vertex, make a ring invalid.
    """
    out = np.ones(len(rings), dtype=bool)
    by_len: dict[int, list[int]] = {}
    for idx, r in enumerate(rings):
        by_len.setdefault(len(r), []).append(idx)
    for n, idxs in by_len.items():
        rr = np.stack([rings[i] for i in idxs])
        m = n - 1
        ii, jj = np.triu_indices(m, 1)
        ax, ay = rr[:, ii, 0], rr[:, ii, 1]
        bx, by = rr[:, ii + 1, 0], rr[:, ii + 1, 1]
        cx, cy = rr[:, jj, 0], rr[:, jj, 1]
        dx, dy = rr[:, jj + 1, 0], rr[:, jj + 1, 1]
        o1 = _orient(ax, ay, bx, by, cx, cy)
        o2 = _orient(ax, ay, bx, by, dx, dy)
        o3 = _orient(cx, cy, dx, dy, ax, ay)
        o4 = _orient(cx, cy, dx, dy, bx, by)
        proper = (o1 * o2 < 0) & (o3 * o4 < 0)
        on_c = (o1 == 0) & _on_segment(ax, ay, bx, by, cx, cy)
        on_d = (o2 == 0) & _on_segment(ax, ay, bx, by, dx, dy)
        on_a = (o3 == 0) & _on_segment(cx, cy, dx, dy, ax, ay)
        on_b = (o4 == 0) & _on_segment(cx, cy, dx, dy, bx, by)
        use_x = np.abs(bx - ax) >= np.abs(by - ay)
        i_lo = np.where(use_x, np.minimum(ax, bx), np.minimum(ay, by))
        i_hi = np.where(use_x, np.maximum(ax, bx), np.maximum(ay, by))
        j_lo = np.where(use_x, np.minimum(cx, dx), np.minimum(cy, dy))
        j_hi = np.where(use_x, np.maximum(cx, dx), np.maximum(cy, dy))
        overlap = (o1 == 0) & (o2 == 0) & (np.minimum(i_hi, j_hi) > np.maximum(i_lo, j_lo))
        nxt = (jj == ii + 1)[None, :]
        wrap = ((ii == 0) & (jj == m - 1))[None, :]
        bad = proper | overlap
        bad |= nxt & (on_d | on_a)
        bad |= wrap & (on_c | on_b)
        bad |= ~nxt & ~wrap & (on_a | on_b | on_c | on_d)
        out[idxs] = ~np.any(bad, axis=1)
    return out

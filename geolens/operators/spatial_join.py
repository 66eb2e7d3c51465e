"""Spatial join of buffers with features as an equi-join on grid cells.

A bare intersects predicate would plan as a nested-loop join. Instead both sides
are exploded into the cells of a multi-level grid that their bounding boxes
cover, and joined on (level, cx, cy), which Spark runs as a sort-merge join and
can split when a cell is hot. A feature goes to the finest level at
which its box spans at most `max_cells` cells, so large areas do not replicate;
buffers are small and are exploded at every level. A pair that shares several
cells is kept only in the cell holding the lower-left corner of the two boxes'
overlap, which removes duplicates without another shuffle.

After the join, scalar tests in the buffer's own metric settle most pairs inside
whole-stage code: a box farther than the circumscribed circle cannot meet the
buffer, and a box inside the inscribed circle lies wholly inside it. Only pairs
in the thin band between those circles need an exact test.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geolens.functions.projection import WGS84_A, WGS84_E2, merc_y

RING_EDGES = 32
# Relative safety margin of the scalar fast paths; edges bow by far less (below 1e-6 r).
FAST_PATH_MARGIN = 1e-3


@dataclass(frozen=True)
class Grid:
    """Multi-level grid: level L has square cells of base_deg * factor**L degrees."""

    base_deg: float = 0.01
    factor: int = 4
    levels: int = 6
    max_cells: int = 16

    def size(self, level: int) -> float:
        return self.base_deg * self.factor**level


def _cell(v: Column, size: Column) -> Column:
    return F.floor(v / size).cast("long")


def _level_sizes(grid: Grid) -> Column:
    return F.array(*[F.lit(grid.size(level)) for level in range(grid.levels)])


def explode_all_levels(df: DataFrame, grid: Grid, prefix: str) -> DataFrame:
    """Explode each row into every cell its box covers, at every grid level."""
    xmin, ymin, xmax, ymax = (F.col(f"{prefix}{c}") for c in ("xmin", "ymin", "xmax", "ymax"))
    lv = df.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(grid.levels - 1))))
    size = _level_sizes(grid)[F.col("_level")]
    return (
        lv.withColumn("_cx", F.explode(F.sequence(_cell(xmin, size), _cell(xmax, size))))
        .withColumn("_cy", F.explode(F.sequence(_cell(ymin, size), _cell(ymax, size))))
    )


def explode_own_level(df: DataFrame, grid: Grid, prefix: str) -> DataFrame:
    """Explode each row into the cells of the finest level where it spans at most max_cells."""
    xmin, ymin, xmax, ymax = (F.col(f"{prefix}{c}") for c in ("xmin", "ymin", "xmax", "ymax"))
    level = F.lit(grid.levels - 1)
    for lvl in reversed(range(grid.levels - 1)):
        s = F.lit(grid.size(lvl))
        span = (_cell(xmax, s) - _cell(xmin, s) + 1) * (_cell(ymax, s) - _cell(ymin, s) + 1)
        level = F.when(span <= grid.max_cells, F.lit(lvl)).otherwise(level)
    lv = df.withColumn("_level", level)
    size = _level_sizes(grid)[F.col("_level")]
    return (
        lv.withColumn("_cx", F.explode(F.sequence(_cell(xmin, size), _cell(xmax, size))))
        .withColumn("_cy", F.explode(F.sequence(_cell(ymin, size), _cell(ymax, size))))
    )


def with_ring_bounds(buffers: DataFrame, ring: str = "buffer") -> DataFrame:
    def bounds(r: Column) -> Column:
        x, y = F.transform(r, lambda p: p["x"]), F.transform(r, lambda p: p["y"])
        ends = {"b_xmin": F.array_min(x), "b_xmax": F.array_max(x), "b_ymin": F.array_min(y), "b_ymax": F.array_max(y)}
        return F.struct(*[end.alias(name) for name, end in ends.items()])

    # As the row of a generator, so that the ring is built once and not for each of its ends.
    return buffers.select("*", F.inline(F.transform(F.array(ring), bounds)))


def candidate_pairs(buffers: DataFrame, features: DataFrame, grid: Grid = Grid(), few_buffers: bool = False) -> DataFrame:
    """Buffer and feature rows whose boxes overlap, each pair once, with the buffers' boxes instead of their rings.

    `buffers` needs sensor_id, lon, lat, buffer_size, buffer; `features` needs
    xmin, ymin, xmax, ymax. Features without a box (empty geometry) never pair.

    Both sides are shuffled by cell. The planner takes the buffers for as small as the
    sensor list, though each fills dozens of cells, and would gather them all on the
    driver. With `few_buffers` it may do so, which saves shuffling the features.
    """
    b = explode_all_levels(with_ring_bounds(buffers).drop("buffer"), grid, "b_")
    f = explode_own_level(features.where(F.col("xmin").isNotNull()), grid, "")
    if not few_buffers:
        b = b.hint("merge")
    j = b.join(f, ["_level", "_cx", "_cy"], "inner")
    overlap = (
        (F.col("b_xmin") <= F.col("xmax")) & (F.col("xmin") <= F.col("b_xmax"))
        & (F.col("b_ymin") <= F.col("ymax")) & (F.col("ymin") <= F.col("b_ymax"))
    )
    size = _level_sizes(grid)[F.col("_level")]
    ref_here = (_cell(F.greatest(F.col("b_xmin"), F.col("xmin")), size) == F.col("_cx")) & (
        _cell(F.greatest(F.col("b_ymin"), F.col("ymin")), size) == F.col("_cy")
    )
    return j.where(overlap & ref_here).drop("_level", "_cx", "_cy")


# ---------------------------------------------------------------- metric fast paths


def with_scale(buffers: DataFrame, metric: str) -> DataFrame:
    """Adds what turns places into metres from the buffer's centre: scale_x, scale_y and the centre's height."""
    if metric == "mercator":
        scale_x, scale_y, height = F.lit(WGS84_A * math.pi / 180.0), F.lit(1.0), merc_y(F.col("lat"))
    else:
        phi0 = F.radians(F.col("lat"))
        flat = F.lit(1.0) - F.lit(WGS84_E2) * F.pow(F.sin(phi0), 2)
        scale_x = F.radians(F.lit(WGS84_A) / F.sqrt(flat) * F.cos(phi0))
        scale_y, height = F.radians(F.lit(WGS84_A * (1.0 - WGS84_E2)) / F.pow(flat, 1.5)), F.col("lat")
    return buffers.withColumns({"scale_x": scale_x, "scale_y": scale_y, "height": height})


def with_heights(features: DataFrame, metric: str) -> DataFrame:
    """Adds the heights of the box, in the unit of the buffers' own: Mercator metres, or degrees on the ground."""
    height = merc_y if metric == "mercator" else lambda lat: lat
    return features.withColumns({"bottom": height(F.col("ymin")), "top": height(F.col("ymax"))})


def box_distances() -> tuple[Column, Column]:
    """(nearest, farthest) distance in metres from the buffer centre to the feature box."""
    x_lo, x_hi = (F.col("scale_x") * (F.col(c) - F.col("lon")) for c in ("xmin", "xmax"))
    y_lo, y_hi = (F.col("scale_y") * (F.col(c) - F.col("height")) for c in ("bottom", "top"))
    zero = F.lit(0.0)
    across, up = F.greatest(x_lo, zero, -x_hi), F.greatest(y_lo, zero, -y_hi)
    wide, high = F.greatest(F.abs(x_lo), F.abs(x_hi)), F.greatest(F.abs(y_lo), F.abs(y_hi))
    return F.sqrt(across * across + up * up), F.sqrt(wide * wide + high * high)


def inner_radius(r: Column) -> Column:
    return r * F.lit(math.cos(math.pi / RING_EDGES) * (1.0 - FAST_PATH_MARGIN))


def outer_radius(r: Column) -> Column:
    return r * F.lit(1.0 + FAST_PATH_MARGIN)


def inside_ring(ring: Column, px: Column, py: Column) -> Column:
    """Point inside or on a convex clockwise ring: on the right of, or on, every edge."""
    cond = None
    for k in range(RING_EDGES):
        a, b = ring[k], ring[k + 1]
        ex, ey = b["x"] - a["x"], b["y"] - a["y"]
        h = -(ex * (py - a["y"]) - ey * (px - a["x"]))
        term = h >= 0
        cond = term if cond is None else cond & term
    return cond


def classify(pairs: DataFrame) -> DataFrame:
    """Add `zone`: 'in' (wholly inside) or 'edge' (needs an exact test); pairs that cannot meet are left out.

    The buffers come from `with_scale` and the features from `with_heights`, so that no
    pair needs trigonometry.
    """
    near, far = box_distances()
    r = F.col("buffer_size").cast("double")
    zone = F.when(near > outer_radius(r), F.lit("out")).when(far <= inner_radius(r), F.lit("in")).otherwise(F.lit("edge"))
    return pairs.withColumn("zone", zone).where(F.col("zone") != "out")


def point_hits(pairs: DataFrame) -> DataFrame:
    """Keep pairs where some MultiPoint member lies inside or on the buffer ring."""
    members = F.flatten(F.flatten(F.col("parts")))
    # The ring is named once, in an array of its own, so that it is built once for all edges and members.
    exact = F.exists(F.array("buffer"), lambda ring: F.exists(members, lambda p: inside_ring(ring, p["x"], p["y"])))
    return pairs.where((F.col("zone") == "in") | ((F.col("zone") == "edge") & exact))

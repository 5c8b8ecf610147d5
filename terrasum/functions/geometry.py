"""Geometry as column expressions.

Polygons are ``array<array<array<double>>>`` columns: rings of ``[x, y]`` vertices,
shell first, exactly as GeoJSON writes them.  Everything here builds Spark SQL
expressions (higher-order functions over the ring arrays), so the work stays in
the JVM and is planned by Catalyst like any other projection.

Grids map a coordinate to fractional cell units ``u`` (east) and ``v`` (south):

    u = (x - ox) * kx / den + shift        v = (oy - y) * ky / den + shift

so cell ``(i, j)`` is the unit square ``[i, i+1] x [j, j+1]`` in ``(u, v)``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, functions as F, types as T
from pyspark.sql.functions import arrow_udf

# Web Mercator sphere radius (metres) and half-width of the projected world square.
EARTH_RADIUS = 6378137.0
WORLD_HALF = 20037508.342789244

# Pairs of edges compared at once, so that memory stays bounded for outlines with many vertices.
_EDGE_PAIRS = 1 << 20


def _d(v: float) -> str:
    """A double literal for Spark SQL."""
    return f"{float(v)!r}D"


@dataclass(frozen=True)
class Grid:
    """An axis-aligned grid of square cells, rows counted from the north."""

    ox: float
    oy: float
    kx: float
    ky: float
    shift: float = 0.0
    den: float = 1.0

    def u(self, x: str) -> str:
        return f"((({x}) - {_d(self.ox)}) * {_d(self.kx)} / {_d(self.den)} + {_d(self.shift)})"

    def v(self, y: str) -> str:
        return f"(({_d(self.oy)} - ({y})) * {_d(self.ky)} / {_d(self.den)} + {_d(self.shift)})"

    def u_col(self, x: Column) -> Column:
        return (x - F.lit(self.ox)) * F.lit(self.kx) / F.lit(self.den) + F.lit(self.shift)

    def v_col(self, y: Column) -> Column:
        return (F.lit(self.oy) - y) * F.lit(self.ky) / F.lit(self.den) + F.lit(self.shift)


def terrain_tile_grid() -> Grid:
    """1-degree terrain tiles: column ``lon + 180``, row ``89 - south latitude``."""
    return Grid(ox=-180.0, oy=90.0, kx=1.0, ky=1.0)


def terrain_cell_grid(n: int) -> Grid:
    """Sample squares of ``n x n`` terrain tiles sharing their edge samples.

    Sample ``(gx, gy)`` sits at ``lon = gx/(n-1) - 180``, ``lat = 90 - gy/(n-1)``
    and owns the square of side ``1/(n-1)`` centred on it.
    """
    return Grid(ox=-180.0, oy=90.0, kx=float(n - 1), ky=float(n - 1), shift=0.5)


def zoom_grid(zoom: int) -> Grid:
    """Web Mercator tiles at ``zoom``: ``2^zoom`` columns from the west, rows from the north.

    ``u = (x + H) * 2^zoom / (2H)``: scaling by a power of two is exact, so a
    coordinate on a tile edge lands exactly on its integer.
    """
    return Grid(ox=-WORLD_HALF, oy=WORLD_HALF, kx=2.0**zoom, ky=2.0**zoom, den=2.0 * WORLD_HALF)


def tile_width(zoom: int) -> float:
    return 2.0 * WORLD_HALF / (2.0**zoom)


# --------------------------------------------------------------------------- shapes


def envelope(rings: Column) -> Column:
    """Bounding box ``struct<xmin, ymin, xmax, ymax>`` of all vertices."""
    pts = F.flatten(rings)
    xs = F.transform(pts, lambda p: p[0])
    ys = F.transform(pts, lambda p: p[1])
    return F.struct(
        F.array_min(xs).alias("xmin"),
        F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"),
        F.array_max(ys).alias("ymax"),
    )


def total(values: Column) -> Column:
    """Sum of an array of numbers as a double, 0 for an empty one."""
    return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)


def shared_area(rings: Column, west: Column, south: Column, width: Column, height: Column) -> Column:
    """Area that a valid polygon shares with the box whose lower left corner is ``(west, south)``.

    An edge sweeps the area between itself and the box's lower side, limited to the box.  Edges that run east
    count against those that run west, which leaves the part of the box inside the ring; holes are taken off.
    Nothing is clipped to new vertices, so neither winding nor concave or touching shapes matter.
    """

    def swept(ring: Column) -> Column:
        edges = F.transform(
            F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))),
            lambda q, k: F.struct(
                (F.get(ring, k)[0] - west).alias("ax"), (F.get(ring, k)[1] - south).alias("ay"),
                (q[0] - west).alias("bx"), (q[1] - south).alias("by"),
            ),
        )
        crossing = F.filter(edges, lambda e: (F.greatest(e["ax"], e["bx"]) > 0) & (F.least(e["ax"], e["bx"]) < width) & (e["ax"] != e["bx"]))
        height_at = lambda e, x: e["ay"] + (x - e["ax"]) * ((e["by"] - e["ay"]) / (e["bx"] - e["ax"]))
        spans = F.transform(
            crossing,
            lambda e: F.struct(
                (F.greatest(F.least(e["bx"], width), F.lit(0.0)) - F.greatest(F.least(e["ax"], width), F.lit(0.0))).alias("run"),
                height_at(e, F.greatest(F.least(e["ax"], width), F.lit(0.0))).alias("a"),
                height_at(e, F.greatest(F.least(e["bx"], width), F.lit(0.0))).alias("b"),
            ),
        )
        spans = F.transform(spans, lambda s: F.struct(s["run"], F.least(s["a"], s["b"]).alias("low"), F.greatest(s["a"], s["b"]).alias("high")))

        def mean_height(s: Column) -> Column:
            low, high = F.greatest(s["low"], F.lit(0.0)), F.least(s["high"], height)
            inside = F.greatest(high - low, F.lit(0.0)) * (high + low) / 2
            above = F.greatest(s["high"] - F.greatest(s["low"], height), F.lit(0.0)) * height
            level = F.greatest(F.least(s["low"], height), F.lit(0.0))
            return F.when(s["high"] > s["low"], (inside + above) / (s["high"] - s["low"])).otherwise(level)

        return F.abs(total(F.transform(spans, lambda s: s["run"] * mean_height(s))))

    areas = F.transform(rings, swept)
    return F.greatest(2 * F.get(areas, F.lit(0)) - total(areas), F.lit(0.0))


@arrow_udf(T.ArrayType(T.DoubleType()))
def _shared_areas(xs: pa.Array, ys: pa.Array, sizes: pa.Array, boxes: pa.Array) -> pa.Array:
    count = lambda lists: pc.fill_null(lists.value_lengths(), 0).to_numpy(zero_copy_only=False).astype(int)
    flat = lambda array: array.to_numpy(zero_copy_only=False)
    starts = lambda n: np.cumsum(n) - n
    x, y, ring_sizes = flat(xs.flatten()), flat(ys.flatten()), flat(sizes.flatten()).astype(int)
    n_rings, n_boxes = count(sizes), count(boxes)
    west, south, width, height = (flat(boxes.flatten().field(c)) for c in ("west", "south", "width", "height"))
    row = np.repeat(np.arange(len(n_rings)), n_rings)  # of each ring
    ring = np.repeat(np.arange(len(row)), ring_sizes)  # of each vertex
    p = np.flatnonzero(ring[1:] == ring[:-1])  # where each edge begins
    ring = ring[p]
    n_edges = np.bincount(row[ring], minlength=len(n_rings)).astype(int)
    owner = np.repeat(np.arange(len(n_boxes)), n_boxes)  # of each box
    partners, first_edge, rings = n_edges[owner], starts(n_edges)[owner], n_rings[owner]
    first_ring, first_area = starts(n_rings)[owner], starts(rings)
    areas, upto = np.zeros(rings.sum()), np.cumsum(partners)
    at = 0
    while at < len(owner):
        end = max(at + 1, int(np.searchsorted(upto, upto[at] - partners[at] + _EDGE_PAIRS)))
        n = partners[at:end]
        b = np.repeat(np.arange(at, end), n)
        e = np.arange(len(b)) - np.repeat(starts(n), n) + first_edge[b]
        ax, bx, w = x[p[e]] - west[b], x[p[e] + 1] - west[b], width[b]
        meet = (np.maximum(ax, bx) > 0) & (np.minimum(ax, bx) < w) & (ax != bx)
        b, e, ax, bx, w = b[meet], e[meet], ax[meet], bx[meet], w[meet]
        ay, by, h = y[p[e]] - south[b], y[p[e] + 1] - south[b], height[b]
        x0, x1 = (np.maximum(np.minimum(v, w), 0.0) for v in (ax, bx))
        y0, y1 = (ay + (v - ax) * ((by - ay) / (bx - ax)) for v in (x0, x1))
        low, high = np.minimum(y0, y1), np.maximum(y0, y1)
        bottom, top = np.maximum(low, 0.0), np.minimum(high, h)
        swept = np.maximum(top - bottom, 0.0) * (top + bottom) / 2 + np.maximum(high - np.maximum(low, h), 0.0) * h
        mean = np.where(high > low, swept / np.where(high > low, high - low, 1.0), np.maximum(np.minimum(low, h), 0.0))
        start = first_area[at]
        stop = first_area[end - 1] + rings[end - 1]
        areas[start:stop] = np.abs(np.bincount(first_area[b] - start + ring[e] - first_ring[b], (x1 - x0) * mean, stop - start))
        at = end
    whole = np.bincount(np.repeat(np.arange(len(owner)), rings), areas, len(owner))
    shell = np.zeros(len(owner))
    shell[rings > 0] = areas[first_area[rings > 0]]
    ends = np.r_[0, np.cumsum(n_boxes)].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.maximum(2 * shell - whole, 0.0)))


def shared_areas(rings: Column, boxes: Column) -> Column:
    """``shared_area`` of a polygon with each of ``boxes``, an array of ``struct<west, south, width, height>`` (doubles)."""
    flat = lambda k: F.flatten(F.transform(rings, lambda r: F.transform(r, lambda p: p[k])))
    return _shared_areas(flat(0), flat(1), F.transform(rings, F.size), boxes)


def area_edges(rings: Column) -> Column:
    """Edges ``struct<x0, y0, x1, y1, s>`` of a valid polygon, from west to east, for ``common_area``.

    ``s`` is 1 where the polygon lies below the edge and -1 where it lies above.  Upright edges bound no area.
    """

    def directed(ring: Column, hole: Column) -> Column:
        first = F.get(ring, F.lit(0))
        steps = F.transform(
            F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))),
            lambda q, k: F.struct(F.get(ring, k)[0].alias("ax"), F.get(ring, k)[1].alias("ay"), q[0].alias("bx"), q[1].alias("by")),
        )
        turn = total(F.transform(steps, lambda e: (e["bx"] - e["ax"]) * ((e["ay"] - first[1]) + (e["by"] - first[1]))))
        return F.struct(steps.alias("steps"), (F.signum(turn) * F.when(hole, -1.0).otherwise(1.0)).alias("inside"))

    def upper(e: Column, inside: Column) -> Column:
        east = e["ax"] < e["bx"]
        return F.struct(
            F.least(e["ax"], e["bx"]).alias("x0"), F.when(east, e["ay"]).otherwise(e["by"]).alias("y0"),
            F.greatest(e["ax"], e["bx"]).alias("x1"), F.when(east, e["by"]).otherwise(e["ay"]).alias("y1"),
            F.when(east, inside).otherwise(-inside).alias("s"),
        )

    sloped = lambda r: F.filter(r["steps"], lambda e: e["ax"] != e["bx"])
    directions = F.transform(rings, lambda r, k: directed(r, k > 0))
    return F.flatten(F.transform(directions, lambda r: F.transform(sloped(r), lambda e: upper(e, r["inside"]))))


def edges_area(edges: Column) -> Column:
    """Area of the polygon with these ``area_edges``."""
    base = F.get(edges, F.lit(0))["y0"]
    return total(F.transform(edges, lambda e: e["s"] * (e["x1"] - e["x0"]) * ((e["y0"] - base) + (e["y1"] - base)) / 2))


def common_area(a: Column, b: Column) -> Column:
    """Area that two valid polygons share, each given by its ``area_edges``.

    A polygon is the sum of the strips below its edges, taken with their signs; so what two polygons share is the sum over
    all pairs of strips.  Two strips share what lies below the lower of both edges.  Nothing is cut into new vertices.
    """
    base = F.get(a, F.lit(0))["y0"]

    def below_both(e: Column, f: Column) -> Column:
        west, east = F.greatest(e["x0"], f["x0"]), F.least(e["x1"], f["x1"])
        at = lambda g, x: (g["y0"] - base) + (x - g["x0"]) * ((g["y1"] - g["y0"]) / (g["x1"] - g["x0"]))
        ends = F.struct((east - west).alias("run"), at(e, west).alias("e0"), at(e, east).alias("e1"), at(f, west).alias("f0"), at(f, east).alias("f1"))

        def lower(v: Column) -> Column:
            d0, d1 = v["e0"] - v["f0"], v["e1"] - v["f1"]
            apart = F.when(d0 * d1 >= 0, F.abs(d0 + d1) / 2).otherwise((d0 * d0 + d1 * d1) / (2 * (F.abs(d0) + F.abs(d1))))
            return v["run"] * ((v["e0"] + v["e1"] + v["f0"] + v["f1"]) / 4 - apart / 2)

        return e["s"] * f["s"] * total(F.transform(F.array(ends), lower))

    meets = lambda e: lambda f: (f["x0"] < e["x1"]) & (f["x1"] > e["x0"])
    per_edge = F.transform(a, lambda e: total(F.transform(F.filter(b, meets(e)), lambda f: below_both(e, f))))
    return F.greatest(total(per_edge), F.lit(0.0))


@arrow_udf(T.DoubleType())
def _common_area(a: pa.Array, b: pa.Array) -> pa.Array:
    count = lambda edges: pc.fill_null(edges.value_lengths(), 0).to_numpy(zero_copy_only=False).astype(int)
    ends = lambda edges: (edges.flatten().field(c).to_numpy(zero_copy_only=False) for c in ("x0", "y0", "x1", "y1", "s"))
    n_a, n_b = count(a), count(b)
    (ax0, ay0, ax1, ay1, a_sign), (bx0, by0, bx1, by1, b_sign) = ends(a), ends(b)
    row = np.repeat(np.arange(len(n_a)), n_a)  # of each edge of a
    first_a, first_b, partners = (np.cumsum(n_a) - n_a)[row], (np.cumsum(n_b) - n_b)[row], n_b[row]
    per_edge, upto = np.zeros(len(row)), np.cumsum(partners)
    at = 0
    while at < len(row):
        end = max(at + 1, int(np.searchsorted(upto, upto[at] - partners[at] + _EDGE_PAIRS)))
        n = partners[at:end]
        e = np.repeat(np.arange(at, end), n)
        f = np.arange(len(e)) - np.repeat(np.cumsum(n) - n, n) + first_b[e]
        meet = (bx0[f] < ax1[e]) & (bx1[f] > ax0[e])
        e, f = e[meet], f[meet]
        west, east, base = np.maximum(ax0[e], bx0[f]), np.minimum(ax1[e], bx1[f]), ay0[first_a[e]]
        slope_a, slope_b = (ay1[e] - ay0[e]) / (ax1[e] - ax0[e]), (by1[f] - by0[f]) / (bx1[f] - bx0[f])
        e0, e1 = ((ay0[e] - base) + (x - ax0[e]) * slope_a for x in (west, east))
        f0, f1 = ((by0[f] - base) + (x - bx0[f]) * slope_b for x in (west, east))
        d0, d1 = e0 - f0, e1 - f1
        cross = d0 * d1 < 0
        size = np.where(cross, 2 * (np.abs(d0) + np.abs(d1)), 1.0)
        apart = np.where(cross, (d0 * d0 + d1 * d1) / size, np.abs(d0 + d1) / 2)
        lower = (east - west) * ((e0 + e1 + f0 + f1) / 4 - apart / 2)
        per_edge[at:end] = np.bincount(e - at, a_sign[e] * b_sign[f] * lower, end - at)
        at = end
    return pa.array(np.maximum(np.bincount(row, per_edge, len(n_a)), 0.0))


def stored_common_area(a: str, b: str) -> Column:
    """``common_area`` of two columns that hold ``area_edges``, found for many pairs at once."""
    return _common_area(F.col(a), F.col(b))


def each(df, array: Column, name: str):
    """``df`` with a row for every element ``name`` of an array, rows without any dropped.

    A plain ``explode`` makes the optimizer test the array in a filter of its own first, which computes it twice or more.
    """
    return df.withColumn(name, F.explode_outer(array)).where(F.col(name).isNotNull())


def mercator_x(lon: Column) -> Column:
    return F.lit(EARTH_RADIUS) * F.radians(lon)


def mercator_y(lat: Column) -> Column:
    return F.lit(EARTH_RADIUS) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))


def reproject_rings(rings: Column) -> Column:
    """Longitude/latitude rings to Web Mercator metres, ring and vertex order kept."""
    return F.transform(
        rings, lambda r: F.transform(r, lambda p: F.array(mercator_x(p[0]), mercator_y(p[1])))
    )


# --------------------------------------------------------------------------- cover

_CROSS = (
    "(least(e.x1, e.x2) < c.i + 1 AND greatest(e.x1, e.x2) > c.i"
    " AND least(e.y1, e.y2) < c.j + 1 AND greatest(e.y1, e.y2) > c.j"
    " AND greatest({d00}, {d10}, {d01}, {d11}) > 0 AND least({d00}, {d10}, {d01}, {d11}) < 0)"
)


def _side(dx: int, dy: int) -> str:
    return f"((e.x2 - e.x1) * ((c.j + {dy}) - e.y1) - (e.y2 - e.y1) * ((c.i + {dx}) - e.x1))"


_EDGE_CROSSES_CELL = _CROSS.format(d00=_side(0, 0), d10=_side(1, 0), d01=_side(0, 1), d11=_side(1, 1))

# even-odd test of the cell centre (c.i + 0.5, c.j + 0.5) against one edge
_CENTRE_RAY = (
    "((e.y1 > c.j + 0.5D) <> (e.y2 > c.j + 0.5D)"
    " AND ((c.i + 0.5D - e.x1) * (e.y2 - e.y1) - (c.j + 0.5D - e.y1) * (e.x2 - e.x1)) * (e.y2 - e.y1) < 0)"
)

_COVERED = (
    f"(exists(_cv_edges, e -> {_EDGE_CROSSES_CELL})"
    f" OR aggregate(_cv_edges, 0, (acc, e) -> acc + IF({_CENTRE_RAY}, 1, 0)) % 2 = 1)"
)


def _covered_by(edges: str, var: str) -> str:
    """The cover test of ``_COVERED`` for cell variable ``var`` against the ``edges`` array."""
    return _COVERED.replace("_cv_edges", edges).replace("c.i", f"{var}.i").replace("c.j", f"{var}.j")


def _crossed_by(edges: str, var: str) -> str:
    return f"exists({edges}, e -> {_EDGE_CROSSES_CELL})".replace("c.i", f"{var}.i").replace("c.j", f"{var}.j")


def _centre_inside(edges: str, var: str) -> str:
    ray = _CENTRE_RAY.replace("c.i", f"{var}.i").replace("c.j", f"{var}.j")
    return f"aggregate({edges}, 0, (acc, e) -> acc + IF({ray}, 1, 0)) % 2 = 1"


# Envelopes with more candidate cells than this are covered block by block.
BLOCK_CELLS = 256
BLOCK = 16


def with_polygon_cover(df, rings_col: str, grid: Grid, out_col: str, within: str | None = None, box: Column | None = None):
    """Add ``out_col``: the cells ``array<struct<i bigint, j bigint>>`` a polygon shares positive area with.

    A cell is covered when a polygon edge crosses its open interior, or when its
    centre is inside the polygon by the even-odd rule (so holes are honoured).
    Touching an edge or a corner does not cover a cell.  Candidates are the cells
    of the envelope; a polygon whose envelope lies in one cell covers it without
    any test.  Large envelopes are first split into blocks of 16 x 16 cells: a
    block no edge crosses is wholly inside or outside (one centre test decides),
    and only blocks an edge crosses are tested cell by cell, which bounds the
    work of big polygons by their boundary rather than their area.

    ``within`` names a column ``struct<i0, i1, j0, j1>``; only cells in that range are returned.  ``box`` is the polygon's
    envelope where it is known already.
    """
    # edges are listed only where the envelope alone does not decide
    uv = (
        f"IF(_cv_one, NULL, transform({rings_col}, r -> transform(r, p -> named_struct("
        f"'u', {grid.u('p[0]')}, 'v', {grid.v('p[1]')}))))"
    )
    edges = (
        "flatten(transform(_cv_uv, r -> IF(size(r) < 2, array(), transform(sequence(0, size(r) - 2), k -> named_struct("
        "'x1', r[k].u, 'y1', r[k].v, 'x2', r[k + 1].u, 'y2', r[k + 1].v)))))"
    )
    block_edges = (
        f"transform(_cv_edges, e -> named_struct('x1', e.x1 / {BLOCK}D, 'y1', e.y1 / {BLOCK}D, "
        f"'x2', e.x2 / {BLOCK}D, 'y2', e.y2 / {BLOCK}D))"
    )
    staged = (
        df.withColumn("_cv_box", envelope(F.col(rings_col)) if box is None else box)
        .withColumns(dict(zip(("_cv_i0", "_cv_i1", "_cv_j0", "_cv_j1"), envelope_cells("_cv_box", grid), strict=True)))
        .withColumn("_cv_one", F.expr("_cv_i0 = _cv_i1 AND _cv_j0 = _cv_j1"))
        .withColumn("_cv_uv", F.expr(uv))
        .withColumn("_cv_edges", F.expr(edges))
    )
    if within:
        staged = staged.withColumns(
            {
                f"_cv_{k}": F.expr(f"{'greatest' if k[1] == '0' else 'least'}(_cv_{k}, {within}.{k})")
                for k in ("i0", "i1", "j0", "j1")
            }
        )
    all_cells = (
        "filter(flatten(transform(sequence(_cv_i0, _cv_i1), i -> transform(sequence(_cv_j0, _cv_j1), "
        f"j -> named_struct('i', i, 'j', j)))), c -> {_covered_by('_cv_edges', 'c')})"
    )
    b = BLOCK
    blocks = (
        f"flatten(transform(sequence(CAST(floor(_cv_i0 / {b}D) AS BIGINT), CAST(floor(_cv_i1 / {b}D) AS BIGINT)), bi -> "
        f"transform(sequence(CAST(floor(_cv_j0 / {b}D) AS BIGINT), CAST(floor(_cv_j1 / {b}D) AS BIGINT)), "
        f"bj -> named_struct('i', bi, 'j', bj))))"
    )
    cells_of_block = (
        f"flatten(transform(sequence(greatest(b.i * {b}, _cv_i0), least(b.i * {b} + {b - 1}, _cv_i1)), i -> "
        f"transform(sequence(greatest(b.j * {b}, _cv_j0), least(b.j * {b} + {b - 1}, _cv_j1)), "
        f"j -> named_struct('i', i, 'j', j))))"
    )
    block_cells = (
        f"flatten(transform({blocks}, b -> CASE "
        f"WHEN {_crossed_by('_cv_bedges', 'b')} THEN filter({cells_of_block}, c -> {_covered_by('_cv_edges', 'c')}) "
        f"WHEN {_centre_inside('_cv_bedges', 'b')} THEN {cells_of_block} "
        f"ELSE array() END))"
    )
    cells = (
        "CASE WHEN _cv_i0 > _cv_i1 OR _cv_j0 > _cv_j1 THEN array() "
        "WHEN _cv_one THEN array(named_struct('i', _cv_i0, 'j', _cv_j0)) "
        f"WHEN (_cv_i1 - _cv_i0 + 1) * (_cv_j1 - _cv_j0 + 1) > {BLOCK_CELLS} THEN {block_cells} "
        f"ELSE {all_cells} END"
    )
    return (
        staged.withColumn("_cv_bedges", F.expr(block_edges))
        .withColumn(out_col, F.expr(cells))
        .drop("_cv_uv", "_cv_edges", "_cv_bedges", "_cv_box", "_cv_one", "_cv_i0", "_cv_j0", "_cv_i1", "_cv_j1")
    )


# Sides of the squares that large covers are split into, level by level, in cells.
SQUARES = (4096, 256, 16, 1)


def _split_squares(df, rings_col: str, grid: Grid, keys, sizes, within: str | None = None, keep_whole: bool = False):
    """Squares that polygons share area with, split as rows through ``sizes``: ``*keys, side, b, whole, edges``.

    A square is kept if an edge crosses it or if it lies inside, and takes along only the edges that can decide about its
    parts.  Squares without edges are inside as a whole and are not tested again; with ``keep_whole`` they are not split either.
    Squares are dealt out on the way, so one polygon can keep many tasks busy.
    """
    unit = float(sizes[0])
    points = f"transform({rings_col}, r -> transform(r, p -> named_struct('u', {grid.u('p[0]')} / {_d(unit)}, 'v', {grid.v('p[1]')} / {_d(unit)})))"
    edges = (
        "flatten(transform(uv, r -> IF(size(r) < 2, array(), transform(sequence(0, size(r) - 2), k -> named_struct("
        "'x1', r[k].u, 'y1', r[k].v, 'x2', r[k + 1].u, 'y2', r[k + 1].v)))))"
    )
    ends = {"i": ("x1", "x2"), "j": ("y1", "y2")}
    low = {f"{k}0": f"CAST(floor(array_min(transform(edges, e -> least(e.{a}, e.{b}))) * {_d(unit)}) AS BIGINT)" for k, (a, b) in ends.items()}
    high = {f"{k}1": f"CAST(ceil(array_max(transform(edges, e -> greatest(e.{a}, e.{b}))) * {_d(unit)}) AS BIGINT) - 1" for k, (a, b) in ends.items()}
    window = [F.col(within).alias("_within")] if within else []
    rows = df.select(*keys, *window, F.expr(points).alias("uv"))
    rows = rows.select(*keys, *["_within" for _ in window], F.expr(edges).alias("edges")).where("size(edges) > 0")
    rows = rows.select("*", *[F.expr(e).alias(k) for k, e in (low | high).items()])
    rows = rows.withColumns({"i1": F.greatest("i0", "i1"), "j1": F.greatest("j0", "j1"), "whole": F.lit(False), "side": F.lit(sizes[0])})
    if within:
        limits = {k: (F.greatest if k[1] == "0" else F.least)(k, f"_within.{k}") for k in ("i0", "i1", "j0", "j1")}
        rows = rows.withColumns(limits).where("i0 <= i1 AND j0 <= j1")
    before = None
    for size in sizes:
        bounds = []
        for k in ("i", "j"):
            first, last = f"CAST(floor({k}0 / {size}D) AS BIGINT)", f"CAST(floor({k}1 / {size}D) AS BIGINT)"
            if before:
                n = before // size
                first, last = f"greatest({first}, b.{k} * {n})", f"least({last}, b.{k} * {n} + {n - 1})"
            bounds.append(f"sequence({first}, {last})")
        parts = f"flatten(transform({bounds[0]}, i -> transform({bounds[1]}, j -> named_struct('i', i, 'j', j))))"
        side = F.lit(size)
        if before and keep_whole:
            parts = f"IF(whole, array(b), {parts})"
            side = F.when(F.col("whole"), F.col("side")).otherwise(size)
        n = before // size if before else 1
        finer = ", ".join(f"'{c}', e.{c} * {_d(n)}" for c in ("x1", "y1", "x2", "y2"))
        rows = rows.withColumns({"edges": F.expr(f"transform(edges, e -> named_struct({finer}))"), "part": F.expr(parts), "side": side})
        rows = each(rows, F.col("part"), "b").drop("part")
        # the even-odd rule looks from a square towards greater x
        near = "greatest(e.y1, e.y2) >= b.j AND least(e.y1, e.y2) <= b.j + 1 AND greatest(e.x1, e.x2) >= b.i"
        rows = rows.withColumn("edges", F.expr(f"IF(whole, array(), filter(edges, e -> {near}))"))
        # whether the square is whole, null if it lies outside
        rows = rows.withColumn("held", F.expr(f"CASE WHEN whole THEN true WHEN {_crossed_by('edges', 'b')} THEN false WHEN {_centre_inside('edges', 'b')} THEN true END"))
        rows = each(rows, F.array("held"), "kept").withColumn("whole", F.col("kept")).drop("held", "kept")
        if size == sizes[1]:
            # a stated number of partitions is kept, however few bytes they hold
            rows = rows.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys, "b")
        before = size
    return rows.select(*keys, "side", "b", "whole", "edges")


def covered_cells(df, rings_col: str, grid: Grid, *keys: str):
    """One row ``*keys, i, j`` for every cell a polygon shares positive area with, for polygons of any extent.

    The same cells as in ``with_polygon_cover``, but found by splitting squares as rows.
    """
    return _split_squares(df, rings_col, grid, keys, SQUARES).select(*keys, "b.i", "b.j")


def covered_squares(df, rings_col: str, grid: Grid, sizes: tuple[int, ...], *keys: str, within: str | None = None):
    """The area of polygons as few squares: ``*keys, side, i, j, whole, edges``.

    ``sizes`` are the sides of squares in cells, each a multiple of the next.  Squares inside a polygon (``whole``) are as large as
    they can be; squares that its edge crosses have the smallest side.  Square ``(i, j)`` starts at cell ``(i * side, j * side)``.
    ``edges`` are what ``cells_of_square`` needs.  ``within`` names a column ``struct<i0, i1, j0, j1>`` that limits the cells.
    """
    squares = _split_squares(df, rings_col, grid, keys, sizes, within, keep_whole=True)
    return squares.select(*keys, "side", "b.i", "b.j", "whole", "edges")


_CELLS = T.ArrayType(T.StructType([T.StructField("i", T.LongType()), T.StructField("j", T.LongType())]))


@arrow_udf(_CELLS)
def _cells_near(edges: pa.Array, i: pa.Array, j: pa.Array, side: pa.Array, last: pa.Array) -> pa.Array:
    """Cells of squares that their edges cover, by the test of ``with_polygon_cover``; edges are in cells."""
    size, last = side[0].as_py() if len(side) else 1, last[0].as_py() if len(last) else 0
    n = edges.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    owner = np.repeat(np.arange(len(n)), n)
    x1, y1, x2, y2 = (edges.flatten().field(c).to_numpy(zero_copy_only=False)[:, None] for c in ("x1", "y1", "x2", "y2"))
    across, down = np.divmod(np.arange(size * size), size)
    west, north = (k.to_numpy(zero_copy_only=False).astype(np.int64)[:, None] * size for k in (i, j))
    crossed, inside = (np.zeros((len(n), size * size), bool) for _ in range(2))
    for at in range(0, len(owner), 256):
        part = slice(at, at + 256)
        ax, ay, bx, by, own = x1[part], y1[part], x2[part], y2[part], owner[part]
        x, y = (west[own] + across).astype(float), (north[own] + down).astype(float)
        sides = [(bx - ax) * (y + dy - ay) - (by - ay) * (x + dx - ax) for dx in (0, 1) for dy in (0, 1)]
        cross = (np.minimum(ax, bx) < x + 1) & (np.maximum(ax, bx) > x) & (np.minimum(ay, by) < y + 1) & (np.maximum(ay, by) > y)
        cross &= (np.max(sides, 0) > 0) & (np.min(sides, 0) < 0)
        x, y = x + 0.5, y + 0.5
        ray = ((ay > y) != (by > y)) & (((x - ax) * (by - ay) - (y - ay) * (bx - ax)) * (by - ay) < 0)
        rows, first = np.unique(own, return_index=True)
        crossed[rows] |= np.logical_or.reduceat(cross, first)
        inside[rows] ^= np.logical_xor.reduceat(ray, first)
    row, cell = np.nonzero((crossed | inside) & (west + across <= last) & (north + down <= last))
    ends = np.searchsorted(row, np.arange(len(n) + 1)).astype(np.int32)
    cells = pa.StructArray.from_arrays([pa.array(west[row, 0] + across[cell]), pa.array(north[row, 0] + down[cell])], names=["i", "j"])
    return pa.ListArray.from_arrays(pa.array(ends), cells)


def cells_of_square(side: int, last: int) -> Column:
    """Cells ``array<struct<i, j>>`` up to index ``last`` that a polygon covers in a crossed row of ``covered_squares``."""
    ends = ", ".join(f"'{c}', e.{c} * {_d(side)}" for c in ("x1", "y1", "x2", "y2"))
    return _cells_near(F.expr(f"transform(edges, e -> named_struct({ends}))"), F.col("i"), F.col("j"), F.lit(side), F.lit(last))


def envelope_cells(bbox_col: str, grid: Grid) -> tuple[Column, Column, Column, Column]:
    """Index range ``(i0, i1, j0, j1)`` of the cells sharing positive area with a box."""
    u0 = F.expr(grid.u(f"{bbox_col}.xmin"))
    u1 = F.expr(grid.u(f"{bbox_col}.xmax"))
    v0, v1 = (F.expr(grid.v(f"{bbox_col}.{end}")) for end in (("ymax", "ymin") if grid.ky > 0 else ("ymin", "ymax")))
    i0 = F.floor(u0).cast("long")
    j0 = F.floor(v0).cast("long")
    i1 = F.greatest(i0, F.ceil(u1).cast("long") - 1)
    j1 = F.greatest(j0, F.ceil(v1).cast("long") - 1)
    return i0, i1, j0, j1

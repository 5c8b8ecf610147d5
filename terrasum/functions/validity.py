"""OGC-style polygon validity, without repair.

A polygon is valid when every coordinate is finite with latitude of magnitude
below 90, every ring is closed with at least four points, no ring touches or
crosses itself, rings meet each other only at single points, holes lie inside the
shell and not inside each other, and the interior is connected.  Winding and
repeated consecutive vertices do not matter.

Range checks are column expressions.  The topology test takes all polygons of an
Arrow batch at once: their edges are sorted by where they begin along one axis, and
each meets only those that begin before it ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, functions as F, types as T
from pyspark.sql.functions import arrow_udf

OUT_OF_RANGE = "out_of_range"
INVALID = "invalid"

# Edge pairs tested at once, so that memory stays bounded for rings with many vertices.
_PAIRS = 1 << 20


def _orient(ax, ay, bx, by, cx, cy):
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _on_segment(px, py, ax, ay, bx, by):
    """Point lies within the closed box of the segment (collinearity tested apart)."""
    return (
        (np.minimum(ax, bx) <= px)
        & (px <= np.maximum(ax, bx))
        & (np.minimum(ay, by) <= py)
        & (py <= np.maximum(ay, by))
    )


def _point_in_ring(px: float, py: float, ring: np.ndarray) -> bool:
    x1, y1 = ring[:-1, 0], ring[:-1, 1]
    x2, y2 = ring[1:, 0], ring[1:, 1]
    straddle = (y1 > py) != (y2 > py)
    side = ((px - x1) * (y2 - y1) - (py - y1) * (x2 - x1)) * (y2 - y1) < 0
    return bool(np.count_nonzero(straddle & side) % 2)


def _on_ring(px: float, py: float, ring: np.ndarray) -> bool:
    ax, ay, bx, by = ring[:-1, 0], ring[:-1, 1], ring[1:, 0], ring[1:, 1]
    col = _orient(ax, ay, bx, by, px, py) == 0
    return bool(np.any(col & _on_segment(px, py, ax, ay, bx, by)))


def _probe_point(ring: np.ndarray, other: np.ndarray) -> tuple[float, float] | None:
    """A point of ``ring`` that is not on ``other``'s boundary."""
    for x, y in ring[:-1]:
        if not _on_ring(x, y, other):
            return x, y
    mids = (ring[:-1] + ring[1:]) / 2.0
    for x, y in mids:
        if not _on_ring(x, y, other):
            return x, y
    return None


def _overlapping(owner: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A sweep over ranges ``low..high`` of each owner: their order, where each one's partners begin and how many follow."""
    order = np.lexsort((low, owner))
    # complex numbers compare by owner first, then by place
    starts = owner[order] + 1j * low[order]
    after = np.arange(1, len(order) + 1)
    return order, after, np.searchsorted(starts, owner[order] + 1j * high[order], "right") - after


def _edge_pairs(owner: np.ndarray, x: np.ndarray, y: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of edges of one polygon whose boxes meet, the earlier edge first; ``x`` and ``y`` hold both ends.

    Each polygon is swept along the axis on which fewer edges lie beside each other.
    """
    sweeps = [_overlapping(owner, v.min(0), v.max(0)) for v in (x, y)]
    work = [np.bincount(owner[order], partners, owner.max() + 1) for order, _, partners in sweeps]
    for (order, after, partners), mine in zip(sweeps, (work[0] <= work[1], work[0] > work[1]), strict=True):
        partners = np.where(mine[owner[order]], partners, 0)
        ends = np.cumsum(partners)
        at = 0
        while at < len(order):
            end = max(at + 1, int(np.searchsorted(ends, ends[at] - partners[at] + _PAIRS)))
            n = partners[at:end]
            one = np.repeat(np.arange(at, end), n)
            other = np.repeat(after[at:end] - np.cumsum(n) + n, n) + np.arange(n.sum())
            one, other = order[one], order[other]
            meet = np.ones(len(one), bool)
            for v in (x, y):
                meet &= (v[:, one].min(0) <= v[:, other].max(0)) & (v[:, other].min(0) <= v[:, one].max(0))
            yield np.minimum(one, other)[meet], np.maximum(one, other)[meet]
            at = end


def _convex(xs: np.ndarray, ys: np.ndarray, ring_of: np.ndarray, n_rings: int) -> np.ndarray:
    """Rings that surely are convex and go round once, so that no two of their edges can meet; edges stand ring by ring."""
    following = np.arange(1, len(ring_of) + 1)
    starts = np.flatnonzero(np.r_[True, ring_of[1:] != ring_of[:-1]])
    following[np.r_[starts[1:], len(ring_of)] - 1] = starts
    ex, ey = xs[1] - xs[0], ys[1] - ys[0]
    a, b = ex * ey[following], ey * ex[following]
    # a turn counts only where rounding cannot have changed its direction
    sure = np.abs(a - b) > 1e-12 * (np.abs(a) + np.abs(b))
    upwards = (ey > 0) | ((ey == 0) & (ex > 0))
    count = lambda which: np.bincount(ring_of[which], minlength=n_rings)
    edges, left = count(slice(None)), count(sure & (a > b))
    return (count(sure) == edges) & ((left == 0) | (left == edges)) & (count(upwards != upwards[following]) == 2)


def _connected(touches: set[tuple[int, int, float, float]]) -> bool:
    """Whether the interior stays whole: a cycle of rings and the points where they meet cuts it apart."""
    met = sorted({(ring, point) for ra, rb, *point in touches for ring in (ra, rb) for point in [tuple(point)]})
    parent = {node: node for pair in met for node in pair}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    for ring, point in met:
        fa, fb = find(ring), find(point)
        if fa == fb:
            return False
        parent[fa] = fb
    return True


def _holes_in_place(rings: list[np.ndarray]) -> bool:
    """Every hole lies inside the shell and in no other hole, for rings that do not cross."""
    shell, holes = rings[0], rings[1:]
    low, high = (np.stack([f(h, 0) for h in holes]) for f in (np.min, np.max))
    for i, hole in enumerate(holes):
        probe = _probe_point(hole, shell)
        if probe is None or not _point_in_ring(*probe, shell):
            return False
        around = np.all((low <= low[i]) & (high >= high[i]), 1)
        around[i] = False
        for j in np.flatnonzero(around):
            probe = _probe_point(hole, holes[j])
            if probe is None or _point_in_ring(*probe, holes[j]):
                return False
    return True


def valid_polygons(x: np.ndarray, y: np.ndarray, ring_sizes: np.ndarray, n_rings: np.ndarray) -> np.ndarray:
    """Which polygons are valid, shells before holes.

    ``x`` and ``y`` are the vertices of all rings one after the other, ``ring_sizes`` their numbers by ring and ``n_rings``
    the rings of each polygon.
    """
    ok = n_rings > 0
    polygon = np.repeat(np.arange(len(n_rings)), n_rings)  # of each ring
    ring = np.repeat(np.arange(len(ring_sizes)), ring_sizes)  # of each vertex
    first = np.cumsum(ring_sizes) - ring_sizes
    new = np.ones(len(x), bool)
    new[1:] = (ring[1:] != ring[:-1]) | (x[1:] != x[:-1]) | (y[1:] != y[:-1])
    fit = np.bincount(ring, new & np.isfinite(x) & np.isfinite(y), len(ring_sizes)) == np.bincount(ring, new, len(ring_sizes))
    fit &= np.bincount(ring, new, len(ring_sizes)) >= 4
    at = np.flatnonzero(fit)
    last = first[at] + ring_sizes[at] - 1
    fit[at] = (x[first[at]] == x[last]) & (y[first[at]] == y[last])
    ok[polygon[~fit]] = False

    new &= ok[polygon[ring]] if len(ring) else new
    x, y, ring = x[new], y[new], ring[new]
    begin = np.flatnonzero(ring[1:] == ring[:-1]) if len(ring) else np.zeros(0, int)
    if not len(begin):
        return ok
    xs, ys, ring_of = np.stack([x[begin], x[begin + 1]]), np.stack([y[begin], y[begin + 1]]), ring[begin]
    size = np.bincount(ring_of, minlength=len(ring_sizes))
    pos = np.arange(len(begin)) - np.searchsorted(ring_of, ring_of)
    touches: dict[int, set] = {}
    # one convex ring needs no further test
    open_ends = ~(_convex(xs, ys, ring_of, len(ring_sizes)) & (n_rings[polygon] == 1))[ring_of]
    xs, ys, ring_of, pos = xs[:, open_ends], ys[:, open_ends], ring_of[open_ends], pos[open_ends]
    for i, j in _edge_pairs(polygon[ring_of], xs, ys) if len(ring_of) else ():
        (ax, bx), (ay, by), (cx, dx), (cy, dy) = xs[:, i], ys[:, i], xs[:, j], ys[:, j]
        o1, o2 = (np.sign(_orient(ax, ay, bx, by, px, py)) for px, py in ((cx, cy), (dx, dy)))
        o3, o4 = (np.sign(_orient(cx, cy, dx, dy, px, py)) for px, py in ((ax, ay), (bx, by)))
        same = ring_of[i] == ring_of[j]
        apart = pos[j] - pos[i]
        adjacent = same & ((apart == 1) | (apart == size[ring_of[i]] - 1))
        proper = (o1 * o2 < 0) & (o3 * o4 < 0)
        ends = [
            ((o1 == 0) & _on_segment(cx, cy, ax, ay, bx, by), cx, cy),
            ((o2 == 0) & _on_segment(dx, dy, ax, ay, bx, by), dx, dy),
            ((o3 == 0) & _on_segment(ax, ay, cx, cy, dx, dy), ax, ay),
            ((o4 == 0) & _on_segment(bx, by, cx, cy, dx, dy), bx, by),
        ]
        touch = np.any([e[0] for e in ends], axis=0)
        # overlap of positive length between two collinear edges
        ex, ey = bx - ax, by - ay
        t_c, t_d = (cx - ax) * ex + (cy - ay) * ey, (dx - ax) * ex + (dy - ay) * ey
        overlap = (o1 == 0) & (o2 == 0) & (np.maximum(np.minimum(t_c, t_d), 0) < np.minimum(np.maximum(t_c, t_d), ex * ex + ey * ey))
        bad = np.where(same & ~adjacent, proper | touch, overlap | (proper & ~same))
        ok[polygon[ring_of[i[bad]]]] = False
        for on, px, py in ends:
            for k in np.flatnonzero(on & ~same & ~bad):
                touches.setdefault(int(polygon[ring_of[i[k]]]), set()).add((int(ring_of[i[k]]), int(ring_of[j[k]]), float(px[k]), float(py[k])))

    for k, met in touches.items():
        ok[k] = ok[k] and _connected(met)
    bounds = np.searchsorted(ring, np.arange(len(ring_sizes) + 1))
    first_ring = np.cumsum(n_rings) - n_rings
    for k in np.flatnonzero(ok & (n_rings > 1)):
        own = range(first_ring[k], first_ring[k] + n_rings[k])
        ok[k] = _holes_in_place([np.column_stack([x[bounds[r] : bounds[r + 1]], y[bounds[r] : bounds[r + 1]]]) for r in own])
    return ok


def polygon_is_valid(rings: list[list[list[float]]]) -> bool:
    """True when ``rings`` (shell first, then holes; ``[x, y]`` pairs) form a valid polygon."""
    x, y = np.array([p for r in rings for p in r], float).reshape(-1, 2).T
    return bool(valid_polygons(x, y, np.array([len(r) for r in rings], int), np.array([len(rings)]))[0])


@arrow_udf(T.BooleanType())
def _topology_ok(xs: pa.Array, ys: pa.Array, sizes: pa.Array) -> pa.Array:
    there = pc.and_(pc.is_valid(xs), pc.is_valid(sizes))
    join = lambda column, kind: column.filter(there).flatten().to_numpy(zero_copy_only=False).astype(kind)
    out = there.to_numpy(zero_copy_only=False).copy()
    n_rings = sizes.filter(there).value_lengths().to_numpy(zero_copy_only=False).astype(int)
    out[out] = valid_polygons(join(xs, float), join(ys, float), join(sizes, int), n_rings)
    return pa.array(out)


def _flat_coordinate(rings: Column, k: int) -> Column:
    """Coordinate ``k`` (1-based) of every vertex, rings concatenated; null where missing."""
    return F.flatten(F.transform(rings, lambda r: F.transform(r, lambda p: F.try_element_at(p, F.lit(k)))))


def topology_ok(rings: Column) -> Column:
    """Topology test of polygons on Arrow batches of flat coordinate arrays."""
    return _topology_ok(_flat_coordinate(rings, 1), _flat_coordinate(rings, 2), F.transform(rings, F.size))


def latitude_in_range(rings: Column) -> Column:
    """Every vertex has a latitude of magnitude below 90."""
    return F.forall(
        F.flatten(rings),
        lambda p: F.coalesce(F.abs(F.try_element_at(p, F.lit(2))) < 90, F.lit(True)),
    )


def validity_reason(rings: Column) -> Column:
    """Null for a valid polygon, else ``out_of_range`` or ``invalid``."""
    return (
        F.when(rings.isNull(), F.lit(INVALID))
        .when(~F.coalesce(latitude_in_range(rings), F.lit(False)), F.lit(OUT_OF_RANGE))
        .when(F.coalesce(topology_ok(rings), F.lit(False)), F.lit(None).cast("string"))
        .otherwise(F.lit(INVALID))
    )

"""Exact-area covers for checking grid covers: clip each ring to each cell (Sutherland-Hodgman)."""

import math


def _clip(poly, x0, y0, x1, y1):
    def step(pts, inside, cut):
        out = []
        for k in range(len(pts)):
            p, q = pts[k], pts[(k + 1) % len(pts)]
            if inside(q):
                if not inside(p):
                    out.append(cut(p, q))
                out.append(q)
            elif inside(p):
                out.append(cut(p, q))
        return out

    pts = list(poly)
    for inside, cut in (
        (lambda p: p[0] >= x0, lambda p, q: (x0, p[1] + (q[1] - p[1]) * (x0 - p[0]) / (q[0] - p[0]))),
        (lambda p: p[0] <= x1, lambda p, q: (x1, p[1] + (q[1] - p[1]) * (x1 - p[0]) / (q[0] - p[0]))),
        (lambda p: p[1] >= y0, lambda p, q: (p[0] + (q[0] - p[0]) * (y0 - p[1]) / (q[1] - p[1]), y0)),
        (lambda p: p[1] <= y1, lambda p, q: (p[0] + (q[0] - p[0]) * (y1 - p[1]) / (q[1] - p[1]), y1)),
    ):
        if not pts:
            return 0.0
        pts = step(pts, inside, cut)
    if len(pts) < 3:
        return 0.0
    return abs(sum(pts[k][0] * pts[(k + 1) % len(pts)][1] - pts[(k + 1) % len(pts)][0] * pts[k][1] for k in range(len(pts)))) / 2


def cover(rings, to_uv):
    """Cells ``(i, j)`` of unit squares in ``(u, v)`` sharing positive area with the polygon."""
    rs = [[to_uv(p[0], p[1]) for p in r[:-1]] for r in rings]
    us = [p[0] for p in rs[0]]
    vs = [p[1] for p in rs[0]]
    out = set()
    for i in range(math.floor(min(us)), math.ceil(max(us))):
        for j in range(math.floor(min(vs)), math.ceil(max(vs))):
            local = [[(p[0] - i, p[1] - j) for p in r] for r in rs]
            a = _clip(local[0], 0, 0, 1, 1) - sum(_clip(h, 0, 0, 1, 1) for h in local[1:])
            if a > 1e-15:
                out.add((i, j))
    return out

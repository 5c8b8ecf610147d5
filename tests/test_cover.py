import math
import random

import pytest
from pyspark.sql import functions as F

from clipping import cover as exact_cover
from terrasum.functions.geometry import Grid, covered_cells, with_polygon_cover
from terrasum.functions.validity import polygon_is_valid

# 4 x 4 raster over (0, 0, 4, 4), north row first, cell (1, 1) is NoData
VALUES = [[1, 2, 3, 4], [5, None, 7, 8], [9, 10, 11, 12], [13, 14, 15, 16]]
GRID = Grid(ox=0.0, oy=4.0, kx=1.0, ky=1.0)


def box(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


CASES = [
    ("inside one cell", [box(0.125, 0.125, 0.25, 0.25)], {13}),
    ("over a corner", [box(1.75, 1.75, 2.25, 2.25)], {7, 10, 11}),
    ("aligned with edges", [box(2, 0, 4, 1)], {15, 16}),
    ("triangle", [[[0.25, 0.25], [3.5, 0.25], [0.25, 3.5], [0.25, 0.25]]], {1, 5, 9, 10, 11, 13, 14, 15, 16}),
    ("with a hole", [box(0.5, 0.5, 3.5, 3.5), box(0.75, 0.75, 3.25, 3.25)], {1, 2, 3, 4, 5, 8, 9, 12, 13, 14, 15, 16}),
    (
        "concave",
        [[[0.5, 0.5], [3.5, 0.5], [3.5, 0.75], [0.75, 0.75], [0.75, 3.5], [0.5, 3.5], [0.5, 0.5]]],
        {1, 5, 9, 13, 14, 15, 16},
    ),
    ("containing the raster", [box(-1, -1, 5, 5)], {v for r in VALUES for v in r if v}),
    ("only nodata", [box(1.25, 2.25, 1.75, 2.75)], set()),
    ("outside", [box(5, 5, 6, 6)], set()),
]


def _covers(spark, polygons):
    rows = [(k, [[[float(x), float(y)] for x, y in r] for r in p]) for k, p in enumerate(polygons)]
    df = spark.createDataFrame(rows, "k int, rings array<array<array<double>>>")
    rows = with_polygon_cover(df, "rings", GRID, "cells").select("k", "cells").collect()
    return {r.k: {(c.i, c.j) for c in r.cells} for r in rows}


def test_small_raster_cases(spark):
    got = _covers(spark, [c[1] for c in CASES])
    for k, (name, _, expected) in enumerate(CASES):
        values = {VALUES[j][i] for i, j in got[k] if 0 <= i < 4 and 0 <= j < 4 and VALUES[j][i] is not None}
        assert values == expected, name


def _star(rng, cx, cy, r_max, n):
    angles = sorted(rng.uniform(0, 2 * math.pi) for _ in range(n))
    pts = [[cx + rng.uniform(0.2, 1) * r_max * math.cos(a), cy + rng.uniform(0.2, 1) * r_max * math.sin(a)] for a in angles]
    return pts + [pts[0]]


@pytest.mark.parametrize("seed", [1, 2])
def test_cover_equals_exact_clipping(spark, seed):
    rng = random.Random(seed)
    polys = []
    for _ in range(60):
        cx, cy = rng.uniform(0, 6), rng.uniform(0, 6)
        shell = _star(rng, cx, cy, rng.uniform(0.3, 2.5), rng.randint(3, 9))
        rings = [shell]
        if rng.random() < 0.4:
            rings.append(box(cx - 0.02, cy - 0.02, cx + 0.02, cy + 0.02))
        if polygon_is_valid(rings):
            polys.append(rings)
    got = _covers(spark, polys)
    for k, rings in enumerate(polys):
        expected = exact_cover(rings, lambda x, y: (x, 4.0 - y))
        assert got[k] == expected, k


def test_large_polygons_cover_block_by_block(spark):
    rng = random.Random(7)
    fine = Grid(ox=0.0, oy=4.0, kx=16.0, ky=16.0)
    polys = []
    while len(polys) < 8:
        cx, cy = rng.uniform(1, 5), rng.uniform(1, 5)
        shell = _star(rng, cx, cy, rng.uniform(1.5, 2.5), rng.randint(5, 12))
        rings = [shell, box(cx - 0.03, cy - 0.03, cx + 0.03, cy + 0.03)]
        if polygon_is_valid(rings):
            polys.append(rings)
    rows = [(k, [[[float(x), float(y)] for x, y in r] for r in p]) for k, p in enumerate(polys)]
    df = spark.createDataFrame(rows, "k int, rings array<array<array<double>>>")
    got = {r.k: {(c.i, c.j) for c in r.cells} for r in with_polygon_cover(df, "rings", fine, "cells").collect()}
    for k, rings in enumerate(polys):
        expected = exact_cover(rings, lambda x, y: (x * 16.0, (4.0 - y) * 16.0))
        xs = [p[0] * 16.0 for p in rings[0]]
        ys = [p[1] * 16.0 for p in rings[0]]
        assert (max(xs) - min(xs)) * (max(ys) - min(ys)) > 1024  # large enough to be split into blocks
        assert got[k] == expected, k


def test_cells_found_as_rows_are_the_same(spark):
    rng = random.Random(8)
    polys = []
    while len(polys) < 40:
        cx, cy, r = rng.uniform(0, 6), rng.uniform(0, 6), rng.choice([0.01, 0.3, 2.5])
        rings = [_star(rng, cx, cy, r, rng.randint(3, 9)), box(cx - r / 99, cy - r / 99, cx + r / 99, cy + r / 99)]
        if polygon_is_valid(rings):
            polys.append(rings)
    polys += [[box(-1, -1, 5, 5), box(0, 0, 4, 4)], [box(1, 1, 2, 2)]]
    rows = [(k, [[[float(x), float(y)] for x, y in r] for r in p]) for k, p in enumerate(polys)]
    df = spark.createDataFrame(rows, "k int, rings array<array<array<double>>>")
    fine = Grid(ox=0.0, oy=4.0, kx=30.0, ky=30.0)
    expected = with_polygon_cover(df, "rings", fine, "cells").selectExpr("k", "inline(cells)")
    found = covered_cells(df, "rings", fine, "k")
    assert found.count() == expected.count() > 10_000 and found.exceptAll(expected).isEmpty()


def test_one_large_polygon_keeps_many_tasks_busy(spark):
    shape = [[[0.0, 0.0], [16.0, 2.0], [14.0, 16.0], [0.0, 0.0]]]
    df = spark.createDataFrame([(1, shape)], "k int, rings array<array<array<double>>>")
    grid = Grid(ox=-180.0, oy=90.0, kx=91.0, ky=91.0)  # as fine as map tiles of zoom 15
    found = covered_cells(df, "rings", grid, "k").withColumn("task", F.spark_partition_id())
    row = found.agg(F.count("*").alias("n"), F.countDistinct("i", "j").alias("cells"), F.countDistinct("task").alias("tasks")).first()
    area = (16 * 16 - 14 * 2) / 2 * 91**2
    assert row.n == row.cells and area < row.n < area * 1.01 and row.tasks >= 4

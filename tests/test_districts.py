"""Summaries of large areas against single cells and single buildings, and matching buildings against exact clipping."""

import gzip
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipping import _clip
from terrasum.functions.geometry import Grid, area_edges, common_area, covered_squares, edges_area, envelope
from terrasum.operators.buildings import matching_buildings

SHAPE = "file string, idx long, rings array<array<array<double>>>"


def _star(rng, x, y, radius, n=9):
    ring = []
    for k in range(n):
        turn, r = (k + 0.8 * rng.random()) / n * 2 * math.pi, radius * (0.4 + 0.6 * rng.random())
        ring.append([x + math.cos(turn) * r, y + math.sin(turn) * r])
    return [*ring, ring[0]]


def _diamond(x, y, r):
    return [[x - r, y], [x, y - r], [x + r, y], [x, y + r], [x - r, y]]


def _in_diamond(ring, x, y, r):
    """Area of a ring within a diamond: with x + y and x - y as axes, a diamond is a box, and areas double."""
    turned = [((px - x) + (py - y), (px - x) - (py - y)) for px, py in ring[:-1]]
    return _clip(turned, -r, -r, r, r) / 2


def _shapes(spark, rows):
    return spark.createDataFrame(rows, SHAPE).withColumn("bbox", envelope(F.col("rings")))


def test_common_area_equals_clipping(spark):
    rng = random.Random(5)
    rows = []
    for k in range(80):
        hole = _diamond(0.0, 0.0, 0.2)
        rows.append((k, [_star(rng, 0.0, 0.0, 2.0), hole if k % 2 else hole[::-1]], rng.uniform(-2, 2), rng.uniform(-2, 2), rng.choice([0.1, 0.7, 3.0])))
    df = spark.createDataFrame([(k, rings, [_diamond(x, y, r)]) for k, rings, x, y, r in rows], "k int, a array<array<array<double>>>, b array<array<array<double>>>")
    a, b = area_edges(F.col("a")), area_edges(F.transform("b", F.reverse))
    found = df.select("k", common_area(a, b).alias("ab"), common_area(b, a).alias("ba"), edges_area(b).alias("whole")).collect()
    for row in found:
        _, rings, x, y, r = rows[row.k]
        want = _in_diamond(rings[0], x, y, r) - _in_diamond(rings[1], x, y, r)
        assert math.isclose(row.ab, want, abs_tol=1e-12) and math.isclose(row.ba, want, abs_tol=1e-12)
        assert math.isclose(row.whole, 2 * r * r)


@pytest.fixture(scope="module")
def terrain_files(spark):
    """Four tiles of 257 samples around one corner, with gaps, seams that disagree, and one file cut short."""
    rng = np.random.default_rng(2)
    rows = []
    for name in ("N00E000", "N00E001", "N01E000", "N01E001"):
        grid = rng.integers(-50, 3000, (257, 257)).astype(">i2")
        grid[rng.random(grid.shape) < 0.1] = -32768
        content = gzip.compress(grid.tobytes())
        rows.append((f"{name[:3]}/{name}.hgt.gz", content[: 100 if name == "N01E001" else None]))
    return spark.createDataFrame(rows, "path string, content binary")


def test_matching_buildings(spark):
    box = lambda x, y, w, h: [[[x, y], [x + w, y], [x + w, y + h], [x, y + h], [x, y]]]
    rng = random.Random(4)
    boxes = [(rng.uniform(0, 0.004), rng.uniform(0, 0.004), rng.uniform(0.0003, 0.001), rng.uniform(0.0003, 0.001)) for _ in range(300)]
    boxes += [boxes[0], (0.0, 0.0, 0.004, 0.004), (-0.0001, 0.0, 0.004, 0.004), (-3.0, -3.0, 6.0, 6.0)]
    got = {(r.idx_a, r.idx_b): r.overlap for r in matching_buildings(_shapes(spark, [("f", k, box(*b)) for k, b in enumerate(boxes)])).collect()}
    want = {}
    for i, (x, y, w, h) in enumerate(boxes):
        for j, (p, q, v, g) in enumerate(boxes[i + 1 :], i + 1):
            shared = max(min(x + w, p + v) - max(x, p), 0) * max(min(y + h, q + g) - max(y, q), 0)
            if shared / (w * h + v * g - shared) >= 0.5:
                want[i, j] = shared / (w * h + v * g - shared)
    assert got == pytest.approx(want, rel=1e-6) and got[0, 300] == pytest.approx(1) and (301, 302) in got


def test_squares_are_tested_once(spark):
    area = spark.createDataFrame([(1, [[[0.5, 0.5], [40.5, 0.5], [0.5, 40.5], [0.5, 0.5]]])], "k int, rings array<array<array<double>>>")
    squares = covered_squares(area, "rings", Grid(ox=0.0, oy=0.0, kx=1.0, ky=-1.0), (16, 4, 1), "k")
    assert squares._jdf.queryExecution().optimizedPlan().toString().count("exists(") <= 3
    assert squares.where("whole").count() > 0

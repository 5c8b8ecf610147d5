"""Rasters of mixed sizes against a plain comparison of every footprint with every cell."""

import gzip
import random

import numpy as np
from pyspark.sql import functions as F

from clipping import cover
from terrasum.functions.geometry import envelope
from terrasum.operators.rasters import elevations_from_rasters, load_rasters


def test_every_overlapping_raster_counts(spark):
    rng = random.Random(5)
    rasters, grids = [], {}
    for k in range(6):
        n, side = rng.choice([3, 40, 70]), rng.choice([0.01, 0.03, 0.125])
        west, north = rng.uniform(-1.5, 0.5), rng.uniform(0.5, 2)
        grid = np.random.default_rng(k).integers(-5, 900, (n, n)).astype(">i2")
        grid[0, : n // 2] = -32768
        grids[f"r{k}"] = (west, north, side, grid)
        rasters.append((f"r{k}", west, north, side, gzip.compress(grid.tobytes())))
    rasters.append(("cut", 0.0, 1.0, 0.01, rasters[0][4][:20]))  # deliberately cut short
    touching = grids["r0"][0] + grids["r0"][3].shape[0] * grids["r0"][2]
    shapes = [(rng.uniform(-2, 2), rng.uniform(-1, 2), rng.choice([0.001, 0.02, 0.3])) for _ in range(60)] + [(touching, grids["r0"][1] - 0.02, 0.01)]
    rings = [[[[x, y], [x + s, y + s / 3], [x + s / 2, y + s], [x, y]]] for x, y, s in shapes]
    footprints = spark.createDataFrame([("f", k, r) for k, r in enumerate(rings)], "file string, idx long, rings array<array<array<double>>>")
    footprints = footprints.withColumn("bbox", envelope(F.col("rings")))
    pieces = load_rasters(spark.createDataFrame(rasters, "raster_id string, west double, north double, side double, content binary"))
    found = {r.idx: (r.n_rasters, r.n_cells, r.elevation_min, r.elevation_max) for r in elevations_from_rasters(footprints, pieces).collect()}
    expected = {}
    for k, ring in enumerate(rings):
        xs, ys = zip(*ring[0])
        met, z = 0, []
        for west, north, side, grid in grids.values():
            n = len(grid)
            if min(xs) <= west + n * side and max(xs) >= west and min(ys) <= north and max(ys) >= north - n * side:
                met += 1
                cells = cover(ring, lambda x, y: ((x - west) / side, (north - y) / side))
                z += [int(grid[j, i]) for i, j in cells if 0 <= i < n and 0 <= j < n and grid[j, i] != -32768]
        if met:
            expected[k] = (met, len(z), min(z, default=None), max(z, default=None))
    assert found == expected and any(m > 1 for m, *_ in expected.values()) and 60 in expected

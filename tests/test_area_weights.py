"""Area-weighted terrain summaries against exact clipping of every footprint to every cell."""

import math
import random
import time

from pyspark.sql import functions as F

from clipping import _clip, cover
from terrasum.functions.geometry import shared_area, shared_areas
from terrasum.plans import jobs
from terrasum.sources.terrain import chunk_samples, load_terrain


def _star(rng, n, radius):
    turns = [(k + 0.8 * rng.random()) / n * 2 * math.pi for k in range(n)]
    ring = [[math.cos(t) * r, math.sin(t) * r] for t in turns for r in [radius * (0.4 + 0.6 * rng.random())]]
    return [*ring, ring[0]]


def test_shared_area_equals_clipping(spark):
    rng = random.Random(3)
    square = [[-0.2, -0.2], [-0.2, 0.2], [0.2, 0.2], [0.2, -0.2], [-0.2, -0.2]]
    shapes = [[_star(rng, rng.randint(7, 12), 2.0), square] for _ in range(60)]
    boxes = [(rng.uniform(-2, 1), rng.uniform(-2, 1), rng.choice([0.1, 0.7, 3.0]), rng.choice([0.1, 1.0])) for _ in shapes]
    df = spark.createDataFrame([(k, s, *b) for k, (s, b) in enumerate(zip(shapes, boxes))], "k int, rings array<array<array<double>>>, x double, y double, w double, h double")
    turned = F.transform("rings", lambda r: F.reverse(r))
    area = lambda rings: shared_area(rings, F.col("x"), F.col("y"), F.col("w"), F.col("h"))
    for row in df.select("k", area(F.col("rings")).alias("a"), area(turned).alias("b")).collect():
        x, y, w, h = boxes[row.k]
        parts = [_clip([tuple(p) for p in ring[:-1]], x, y, x + w, y + h) for ring in shapes[row.k]]
        assert math.isclose(row.a, parts[0] - parts[1], abs_tol=1e-12) and math.isclose(row.a, row.b, abs_tol=1e-12)


def test_many_boxes_are_measured_fast(spark):
    rng = random.Random(4)
    box = lambda: (rng.uniform(-2, 1), rng.uniform(-2, 1), rng.choice([0.1, 3.0]), rng.choice([0.1, 1.0]))
    rows = [([_star(rng, 400, 2.0)], [box() for _ in range(500)]) for _ in range(20)] + [([_star(rng, 9, 2.0)], [])]
    df = spark.createDataFrame(rows, "rings array<array<array<double>>>, boxes array<struct<west double, south double, width double, height double>>")
    first = F.get("boxes", F.lit(0))
    one = shared_area(F.col("rings"), first["west"], first["south"], first["width"], first["height"]).alias("one")
    df.limit(1).select(shared_areas(F.col("rings"), F.col("boxes"))).collect()
    start = time.time()
    found = df.select("boxes", one, shared_areas(F.col("rings"), F.col("boxes")).alias("all")).collect()
    assert time.time() - start < 5
    for row in found:
        assert len(row["all"]) == len(row.boxes)
        assert not row.boxes or math.isclose(row["all"][0], row.one, abs_tol=1e-12)


def test_means_equal_exact_weights(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    release = jobs.Release(spark, folder)
    got = {(r.file, r.idx): r for r in jobs.area_weighted_elevation(spark, folder).collect()}
    ranges = {(r.file, r.idx): r for r in jobs.building_elevations(spark, folder).collect()}
    footprints = release.footprints.select("file", "idx", "rings", "tiles").collect()
    index, chunks = load_terrain(release.inputs.terrain_files)
    n1 = index.agg(F.max("n")).first()[0] - 1
    place = lambda x, y: ((x + 180) * n1 + 0.5, (90 - y) * n1 + 0.5)
    wanted = {c for f in footprints for c in cover(f.rings, place)}
    cells = spark.createDataFrame(sorted(wanted), "gx long, gy long")
    z = {}
    for r in chunk_samples(chunks).join(F.broadcast(cells), ["gx", "gy"]).collect():
        z.setdefault((r.gx, r.gy), {})[r.col, r.row] = r.z
    assert len(got) == len(footprints) > 0
    for f in footprints:
        row, tiles = got[f.file, f.idx], {(t.col, t.row) for t in f.tiles}
        x0, y0 = f.rings[0][0]
        local = [[((x - x0) * n1, (y - y0) * n1) for x, y in ring[:-1]] for ring in f.rings]
        area = lambda *box: _clip(local[0], *box) - sum(_clip(hole, *box) for hole in local[1:])
        weights = []
        for i, j in cover(f.rings, place):
            value = next((v for t, v in z.get((i, j), {}).items() if t in tiles), None)
            if value is not None:
                west, north = (i - 0.5 - (x0 + 180) * n1), ((90 - y0) * n1 - j + 0.5)
                weights.append((area(west, north - 1, west + 1, north), value))
        whole = area(-1e6, -1e6, 1e6, 1e6)
        assert math.isclose(row.covered_share, sum(w for w, _ in weights) / whole, abs_tol=1e-6)
        if weights:
            mean = sum(w * v for w, v in weights) / sum(w for w, _ in weights)
            assert math.isclose(row.elevation_mean, mean, rel_tol=1e-6)
            assert ranges[f.file, f.idx].elevation_min <= row.elevation_mean <= ranges[f.file, f.idx].elevation_max
        else:
            assert row.elevation_mean is None and row.covered_share == 0

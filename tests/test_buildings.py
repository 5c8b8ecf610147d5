import math
import random
import time

from pyspark.sql import functions as F

from terrasum.functions.geometry import area_edges, common_area, stored_common_area
from terrasum.operators.buildings import distinct_buildings


def _rewritten(rng, rings):
    """The same polygon written another way."""
    out = []
    for ring in rings:
        ring = ring[:-1]
        k = rng.randrange(len(ring))
        ring = ring[k:] + ring[:k]
        if rng.random() < 0.5:
            ring = ring[::-1]
        at = rng.randrange(len(ring))
        ring = ring[:at] + [ring[at]] * rng.randint(1, 3) + ring[at + 1 :]  # repeated vertices
        out.append([[-0.0 if v == 0 else v for v in p] for p in [*ring, ring[0]]])
    holes = out[1:]
    rng.shuffle(holes)
    return [out[0], *holes]


def _box(x, y, size):
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]


def test_however_written_a_building_is_one(spark):
    rng = random.Random(7)
    shapes = [[_box(0.0, 0.0, 9.0), _box(1.0, 1.0, 1.0), _box(4.0, 4.0, 2.0)], [_box(0.0, 0.0, 9.0)], [_box(0.0, 0.0, 9.0), _box(1.0, 1.0, 1.0)], [_box(0.0, 0.0, 9.000001)]]
    rows = [(rng.choice("abc"), k, k % len(shapes), _rewritten(rng, shapes[k % len(shapes)])) for k in range(80)]
    df = spark.createDataFrame(rows, "file string, idx long, shape int, rings array<array<array<double>>>").repartition(5)
    buildings, copies = distinct_buildings(df)
    got = {r.shape: (r.file, r.idx, r.n_copies, r.n_files) for r in buildings.collect()}
    own = {s: sorted((f, i) for f, i, shape, _ in rows if shape == s) for s in range(len(shapes))}
    assert got == {s: (*own[s][0], 20, len({f for f, _ in own[s]})) for s in own}
    repeats = {(r.file, r.idx): (r.kept_file, r.kept_idx) for r in copies.collect()}
    assert repeats == {pair: own[s][0] for s in own for pair in own[s][1:]}


def test_detailed_outlines_are_compared_fast(spark):
    n = 1500
    circle = [[math.cos(2 * math.pi * k / n), math.sin(2 * math.pi * k / n)] for k in range(n)]
    df = spark.createDataFrame([([[*circle, circle[0]]],)] * 20, "rings array<array<array<double>>>").select(area_edges(F.col("rings")).alias("e"))
    df = df.select("e", F.slice("e", 1, 9).alias("part"))
    few = df.select(stored_common_area("part", "e").alias("got"), common_area(F.col("part"), F.col("e")).alias("want")).first()
    assert math.isclose(few.got, few.want, rel_tol=1e-12)
    start = time.time()
    areas = [r[0] for r in df.select(stored_common_area("e", "e")).collect()]
    assert time.time() - start < 8
    assert all(abs(a - n / 2 * math.sin(2 * math.pi / n)) < 1e-9 for a in areas)

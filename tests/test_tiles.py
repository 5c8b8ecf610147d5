import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from terrasum.functions.geometry import mercator_x, mercator_y, terrain_tile_grid, zoom_grid
from terrasum.functions.mvt import decode_tile
from terrasum.operators.tiles import _encode_building_tiles, bundle_tiles, morton, pyramid_counts, pyramid_up, quantized, tile_extent, with_mercator, with_zoom_tiles, zoom_pairs
from terrasum.sources.terrain import tile_name, tile_path

POINTS = [
    (-79.9998879185631, 40.44117188556086, 100, 49, "N40W080", -8905546.787, 4930260.817, (9102, 12352), (71, 96)),
    (-80.0001, 40.44, 99, 49, "N40W081", -8905570.395, 4930089.411, (9102, 12352), (71, 96)),
    (0.5, 0.5, 180, 89, "N00E000", 55659.745, 55660.452, (16429, 16338), (128, 127)),
    (-0.5, -0.5, 179, 90, "S01W001", -55659.745, -55660.452, (16338, 16429), (127, 128)),
    (151.2, -33.9, 331, 123, "S34E151", 16831507.008, -4015382.360, (30146, 19667), (235, 153)),
    (-179.5, 89.5, 0, 0, "N89W180", -19981848.597, 34662081.071, None, None),
]


def test_grid_keys(spark):
    df = spark.createDataFrame([(p[0], p[1]) for p in POINTS], "lon double, lat double")
    t = terrain_tile_grid()
    z = zoom_grid(15)
    df = df.select(
        F.floor(F.expr(t.u("lon"))).cast("int").alias("col"),
        F.floor(F.expr(t.v("lat"))).cast("int").alias("row"),
        mercator_x(F.col("lon")).alias("x"),
        mercator_y(F.col("lat")).alias("y"),
    )
    df = df.select(
        "*",
        tile_name(F.col("col"), F.col("row")).alias("name"),
        F.floor(F.expr(z.u("x"))).cast("long").alias("zc"),
        F.floor(F.expr(z.v("y"))).cast("long").alias("zr"),
    )
    for p, r in zip(POINTS, df.collect()):
        assert (r.col, r.row, r.name) == (p[2], p[3], p[4])
        assert r.x == pytest.approx(p[5], abs=1e-3) and r.y == pytest.approx(p[6], abs=1e-3)
        if p[7] is None:
            assert not (0 <= r.zc < 2**15 and 0 <= r.zr < 2**15)
        else:
            assert (r.zc, r.zr) == p[7]
            assert (r.zc >> 7, r.zr >> 7) == p[8]


def test_tile_path_and_extent(spark):
    df = spark.createDataFrame([(15, 9102, 12352)], "zoom int, col int, row int")
    ext = tile_extent(F.col("zoom"), F.col("col"), F.col("row"))
    r = df.select(*[v.alias(k) for k, v in ext.items()], tile_path(F.lit(100), F.lit(49)).alias("path")).first()
    assert (r.xmin, r.ymin, r.xmax, r.ymax) == pytest.approx((-8905831.040, 4929882.576, -8904608.047, 4931105.569), abs=1e-3)
    assert r.path == "N40/N40W080.hgt.gz"


def test_quantisation_of_demo_point(spark):
    df = spark.createDataFrame([(-79.9998879185631, 40.44117188556086)], "lon double, lat double")
    df = df.select(F.array(F.array(F.array(mercator_x(F.col("lon")), mercator_y(F.col("lat"))))).alias("merc"))
    q = df.select(quantized("merc", F.lit(15), F.lit(9102), F.lit(12352)).alias("q")).first().q
    assert list(q[0][0]) == [952, 2829]


def test_morton_and_bundles(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (0, 1), (1, 1), (3, 5), (9102, 12352)], "col int, row int")
    got = [r.m for r in df.select(morton(F.col("col"), F.col("row")).alias("m")).collect()]
    assert got == [0, 1, 2, 3, 39, 235233364]
    tiles = spark.createDataFrame([(15, 9102, 12352), (15, 9103, 12352), (15, 9102, 12353)], "zoom int, col int, row int")
    b = {(r.col, r.row): (r.bundle_zoom, r.bundle_col, r.bundle_row, r.pos) for r in bundle_tiles(tiles).collect()}
    assert b[(9102, 12352)] == (8, 71, 96, 0)
    assert b[(9103, 12352)][3] == 1 and b[(9102, 12353)][3] == 2


def test_pyramid(spark):
    pairs = spark.createDataFrame([("f", 1, 3, 4, 6), ("f", 1, 3, 5, 6)], "file string, idx long, zoom int, col int, row int")
    up = pyramid_up(pairs).collect()
    assert len(up) == 2 and {(r.zoom, r.col, r.row) for r in up} == {(2, 2, 3)}
    assert pyramid_up(pairs, distinct=True).count() == 1
    buildings = spark.createDataFrame(
        [("f", 1, [(4, 6), (5, 6)])], "file string, idx long, ztiles array<struct<col:int,row:int>>"
    )
    counts = {(r.zoom, r.col, r.row): r.n_features for r in pyramid_counts(buildings, 3, 0).collect()}
    assert counts == {(3, 4, 6): 1, (3, 5, 6): 1, (2, 2, 3): 1, (1, 1, 1): 1, (0, 0, 0): 1}


def test_collapsed_buildings_are_not_counted():
    rings = ["[[[0,0],[0,9],[9,9],[9,0],[0,0]]]", "[[[5,5],[5,5],[5,5],[5,5]]]"]
    rows = pa.RecordBatch.from_pylist(
        [{"zoom": 15, "col": 1, "row": 2, "q": q, "errors": None, "elevation_min": 1.0, "elevation_max": 2.0} for q in rings]
    )
    (tile,) = (r for b in _encode_building_tiles(iter([rows])) for r in b.to_pylist())
    assert tile["n_features"] == 1 and len(decode_tile(tile["mvt"])["buildings"]["features"]) == 1


def test_buildings_are_projected_once(spark):
    square = [[[0.0, 0.0], [0.1, 0.0], [0.1, 0.1], [0.0, 0.0]]]
    buildings = spark.createDataFrame([("a", 1, square)], "file string, idx long, rings array<array<array<double>>>")
    pairs = zoom_pairs(with_zoom_tiles(with_mercator(buildings)))
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("TAN(") == 1
    assert pairs.count() > 1

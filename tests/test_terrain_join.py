"""Terrain under footprints on two neighbouring tiles of 3 x 3 samples, with answers worked out by hand."""

import gzip
import struct

import pytest
from pyspark.sql import functions as F

from terrasum.functions.geometry import envelope
from terrasum.operators.zonal import TerrainJoin, with_terrain_tiles
from terrasum.sources.terrain import load_terrain

NODATA = -32768


def _tile(*values):
    return gzip.compress(struct.pack(">9h", *values))


def _box(west, east, south, north):
    return [[[west, south], [east, south], [east, north], [west, north], [west, south]]]


@pytest.fixture(scope="module")
def terrain(spark):
    files = [
        ("N00/N00E000.hgt.gz", _tile(1, 1, 1, 5, NODATA, 7, 1, 1, 1)),
        ("N00/N00E001.hgt.gz", _tile(1, 1, 1, 7, 9, 1, 1, 1, 1)),
        ("N00/N00E002.hgt.gz", _tile(*[3] * 9)[:20]),  # deliberately cut short
    ]
    boxes = [("f", 1, _box(0.9, 1.1, 0.4, 0.6)), ("f", 2, _box(0.1, 1.4, 0.4, 0.6)), ("f", 3, _box(2.3, 2.4, 0.4, 0.6))]
    footprints = spark.createDataFrame(boxes, "file string, idx long, rings array<array<array<double>>>")
    footprints = with_terrain_tiles(footprints.withColumn("bbox", envelope(F.col("rings"))))
    return TerrainJoin(footprints, *load_terrain(spark.createDataFrame(files, "path string, content binary")))


def test_samples_on_a_seam_count_once(terrain):
    got = {r.idx: (r.n_cells, r.elevation_min, r.elevation_max, r.errors) for r in terrain.summaries().collect()}
    assert got == {
        1: (1, 7.0, 7.0, []),
        2: (3, 5.0, 9.0, []),
        3: (0, None, None, ["Raster unavailable: N00E002"]),
    }


def test_histogram_leaves_nodata_out(terrain):
    assert sorted((r.idx, r.z, r.n) for r in terrain.histogram().collect()) == [(1, 7.0, 1), (2, 5.0, 1), (2, 7.0, 1), (2, 9.0, 1)]


def test_callers_choose_aggregates(terrain):
    assert {r.idx: r.total for r in terrain.stats(total=F.sum("z")).collect()} == {1: 7.0, 2: 21.0, 3: None}


def test_windows_are_read_per_tile(terrain):
    got = sorted((r.idx, r.col, r.n_window, r.n_data, r.z_min, r.z_max) for r in terrain.windows().collect())
    assert got == [(1, 180, 1, 1, 7.0, 7.0), (1, 181, 1, 1, 7.0, 7.0), (2, 180, 3, 2, 5.0, 7.0), (2, 181, 2, 2, 7.0, 9.0)]


def test_ranges_are_kept_per_tile(terrain):
    got = sorted((r.idx, r.col, r.z_min, r.z_max) for r in terrain.per_tile_ranges().collect())
    assert got == [(1, 180, 7.0, 7.0), (1, 181, 7.0, 7.0), (2, 180, 5.0, 7.0), (2, 181, 7.0, 9.0)]

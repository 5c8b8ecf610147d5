"""Shared terrain edges of a few tiles of 3 x 3 samples, with answers worked out by hand."""

import gzip
import struct

from pyspark.sql import functions as F

from terrasum.functions.geometry import envelope
from terrasum.operators.seams import seam_report, tiles_around
from terrasum.sources.terrain import tile_edges

NODATA = -32768


def _tile(*values):
    return gzip.compress(struct.pack(">9h", *values))


def _box(west, east, south, north):
    return [[[west, south], [east, south], [east, north], [west, north], [west, south]]]


def test_copies_of_edge_samples_are_compared(spark):
    # the tiles of N00 meet at longitude 1; their middle samples differ, and so do data and NoData at the south
    files = [
        ("N00/N00E000.hgt.gz", _tile(1, 1, 4, 1, 1, 5, 1, 1, NODATA)),
        ("N00/N00E001.hgt.gz", _tile(4, 1, 1, 6, 1, 1, 8, 1, 1)),
        ("N01/N01E000.hgt.gz", _tile(1, 1, 2, 1, 1, 2, 1, 1, 4)),
        ("N00/N00E002.hgt.gz", _tile(*[3] * 9)[:20]),  # deliberately cut short
    ]
    boxes = {
        1: _box(0.80, 0.90, 0.40, 0.60),  # in the western tile alone, on the middle sample
        2: _box(0.99, 1.01, 0.10, 0.90),  # all three samples of the edge
        3: _box(0.76, 0.80, 0.90, 0.95),  # on the corner of three readable tiles
        4: _box(0.30, 0.70, 0.30, 0.70),  # on no edge
        5: _box(1.99, 2.01, 0.10, 0.90),  # on the edge of an unreadable tile
        6: _box(0.25, 0.75, 0.30, 0.75),  # touches the edge's cells from below and beside
    }
    footprints = spark.createDataFrame([("f", k, b) for k, b in boxes.items()], "file string, idx long, rings array<array<array<double>>>")
    footprints = footprints.withColumn("bbox", envelope(F.col("rings")))
    edges = tile_edges(spark.createDataFrame(files, "path string, content binary"))
    found = {(r.col, r.row, r.side, r.idx): (r.n_samples, r.n_differ, r.agree) for r in seam_report(footprints, edges).collect()}
    assert found == {
        (180, 89, "east", 1): (1, 1, False),
        (180, 89, "east", 2): (3, 2, False),
        (180, 88, "south", 2): (1, 0, True),
        (180, 89, "east", 3): (1, 0, True),
        (180, 88, "south", 3): (1, 0, True),
    }


def test_neighbours_of_tiles(spark):
    tiles = spark.createDataFrame([(5, 5), (6, 5)], "col int, row int")
    assert {(r.col, r.row) for r in tiles_around(tiles).collect()} == {(c, r) for c in range(4, 8) for r in range(4, 7)}

"""Terrain under footprints from any set of rasters, whatever their extents, cell sizes and overlaps.

Footprints and rasters meet in buckets of a world grid.  Boxes that reach over several buckets are copied to each, and a
pair that shares more than one counts only in the bucket with the lower left corner of what both boxes share.  First,
whole rasters are matched; then pieces of their samples, so that no task needs a whole raster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from terrasum.functions.geometry import Grid, with_polygon_cover
from terrasum.session import materialize
from terrasum.sources.terrain import DEFAULT_CHUNK, chunks_of, decode_hgt

#: Sides of the buckets in degrees, for whole rasters and for pieces of them.
RASTER_BUCKET, PIECE_BUCKET = 1.0, 0.05

_PIECES = "raster_id string, west double, north double, side double, n int, cx int, cy int, cells array<smallint>"


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = batch.select(["raster_id", "west", "north", "side"]).to_pylist()
        for place, content in zip(places, batch.column("content"), strict=True):
            grid, _ = decode_hgt(content.as_py())
            if grid is not None:
                parts = chunks_of(grid, DEFAULT_CHUNK)
                size = len(parts["cx"])
                columns = [pa.array([v] * size) for v in place.values()] + [pa.array(np.full(size, len(grid), np.int32)), *parts.values()]
                yield pa.RecordBatch.from_arrays(columns, names=[*place, "n", *parts])


def load_rasters(rasters: DataFrame) -> DataFrame:
    """Samples of all readable rasters in square pieces, written as a table.

    ``rasters`` has ``raster_id`` (text), the ``west`` and ``north`` edges of the extent and the cells' ``side`` in degrees, and
    ``content`` in the format of elevation tiles.
    """
    listed = rasters.select("raster_id", "west", "north", "side", "content")
    return materialize(listed.repartition(max(1, listed.count()), "raster_id").mapInArrow(_pieces, _PIECES), "raster-pieces")


def meeting_boxes(left: DataFrame, right: DataFrame, bucket: float) -> DataFrame:
    """Pairs of rows whose boxes overlap or touch, each pair once.

    Both sides have a column ``struct<xmin, ymin, xmax, ymax>``, named ``box`` on the left and ``other`` on the right.
    """

    def placed(df: DataFrame, box: str) -> DataFrame:
        for k in ("x", "y"):
            ends = [F.floor(F.col(f"{box}.{k}{end}") / bucket) for end in ("min", "max")]
            df = df.withColumn(f"_{k}", F.explode(F.sequence(*ends)))
        return df

    corner = lambda k: F.floor(F.greatest(f"box.{k}min", f"other.{k}min") / bucket)
    meet = [F.col(f"{a}.{k}min") <= F.col(f"{b}.{k}max") for k in ("x", "y") for a, b in (("box", "other"), ("other", "box"))]
    pairs = placed(left, "box").join(placed(right, "other"), ["_x", "_y"])
    return pairs.where(meet[0] & meet[1] & meet[2] & meet[3] & (F.col("_x") == corner("x")) & (F.col("_y") == corner("y"))).drop("_x", "_y")


def _box(west: Column, north: Column, width: Column, height: Column) -> Column:
    return F.struct(west.alias("xmin"), (north - height).alias("ymin"), (west + width).alias("xmax"), north.alias("ymax"))


def elevations_from_rasters(footprints: DataFrame, pieces: DataFrame) -> DataFrame:
    """``file, idx, n_rasters, n_cells, elevation_min, elevation_max`` of footprints that any raster's extent meets.

    ``pieces`` comes from ``load_rasters``.  A footprint counts the data cells that it shares positive area with, of every
    raster for itself, also where rasters overlap.
    """
    side = F.col("side")
    extents = pieces.where("cx = 0 AND cy = 0").select("raster_id", _box(F.col("west"), F.col("north"), F.col("n") * side, F.col("n") * side).alias("other"))
    own = footprints.select("file", "idx", F.col("bbox").alias("box"))
    matched = meeting_boxes(own, extents, RASTER_BUCKET).groupBy("file", "idx").agg(F.count("*").alias("n_rasters"))

    c = DEFAULT_CHUNK
    place = _box(F.col("west") + F.col("cx") * c * side, F.col("north") - F.col("cy") * c * side, c * side, c * side)
    pairs = meeting_boxes(footprints.select("file", "idx", "rings", F.col("bbox").alias("box")), pieces.withColumn("other", place), PIECE_BUCKET)
    # in units of the raster's own cells, counted from its north-western corner
    local = F.transform("rings", lambda r: F.transform(r, lambda p: F.array((p[0] - F.col("west")) / side, (F.col("north") - p[1]) / side)))
    window = F.struct(
        *[(F.col(at) * c).cast("long").alias(f"{k}0") for k, at in (("i", "cx"), ("j", "cy"))],
        *[F.least(F.col(at) * c + c - 1, F.col("n") - 1).cast("long").alias(f"{k}1") for k, at in (("i", "cx"), ("j", "cy"))],
    )
    pairs = pairs.select("file", "idx", local.alias("local"), window.alias("window"), "cells")
    covered = with_polygon_cover(pairs, "local", Grid(ox=0.0, oy=0.0, kx=1.0, ky=-1.0), "under", within="window")
    z = F.array_compact(F.transform("under", lambda p: F.get("cells", ((p["j"] % c) * c + p["i"] % c).cast("int"))))
    found = covered.select("file", "idx", z.alias("z")).groupBy("file", "idx").agg(
        F.sum(F.size("z")).alias("n_cells"), F.min(F.array_min("z")).cast("double").alias("elevation_min"), F.max(F.array_max("z")).cast("double").alias("elevation_max")
    )
    return matched.join(found, ["file", "idx"], "left").select(
        "file", "idx", "n_rasters", F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"), "elevation_min", "elevation_max"
    )

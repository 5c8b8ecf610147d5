"""Raster/vector joins and zonal statistics of terrain under footprints.

The footprint side is exploded, never the raster: each footprint is copied to the
terrain chunks its envelope meets, and every copy carries the cells that the
footprint shares positive area with (exact cover, holes honoured) as one array.
An equi-join on the chunk key fetches the samples, and the values are looked up
inside the row, so that no table of single cells is written or shuffled.
Summaries combine values before they shuffle.  Only samples on the seam of two
tiles can be stored twice; these alone are matched by their place.
The raster index is joined by broadcast: it has at most one row per 1-degree tile
of the globe (360 x 180 keys), a proven bound.  The chunk join is a shuffle join on
``(col, row, cx, cy)``; adaptive execution splits chunks that dense cities make hot.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from terrasum.functions.geometry import (
    each,
    envelope_cells,
    shared_areas,
    terrain_cell_grid,
    terrain_tile_grid,
    total,
    with_polygon_cover,
)
from terrasum.session import materialize
from terrasum.sources.terrain import DEFAULT_CHUNK, tile_name

RASTER_UNAVAILABLE = "Raster unavailable: "
ENVELOPE_MISS = "Envelope not in RasterSource extent"


def with_terrain_tiles(footprints: DataFrame) -> DataFrame:
    """Footprints with ``tiles``: the 1-degree tiles they share positive area with."""
    box = F.col("bbox") if "bbox" in footprints.columns else None
    covered = with_polygon_cover(footprints, "rings", terrain_tile_grid(), "_t", box=box)
    return covered.withColumn(
        "tiles",
        F.transform("_t", lambda t: F.struct(t["i"].cast("int").alias("col"), t["j"].cast("int").alias("row"))),
    ).drop("_t")


class Summary(NamedTuple):
    """A summary of terrain under footprints that its caller defines.

    ``measure(cells, rings, side)`` turns some of a footprint's counted cells into columns by name.  ``cells`` is an
    array of ``struct<i, j, z>``: the cell's place in the grid and its value.  ``rings`` is the whole footprint and
    ``side`` the cells' side in degrees; ``cell_corner`` gives their place.  ``merge`` holds aggregate expressions over
    these columns, which combine the parts of a footprint that spreads over several pieces of terrain.
    """

    measure: Callable[[Column, Column, float], dict[str, Column]]
    merge: dict[str, Column]


def cell_corner(cell: Column, side: float) -> tuple[Column, Column]:
    """Longitude and latitude of a cell's south-west corner."""
    per_degree = round(1 / side)
    return (cell["i"] - 0.5) / per_degree - 180, F.lit(90.0) - (cell["j"] + 0.5) / per_degree


def elevation_range() -> Summary:
    """``n_cells, elevation_min, elevation_max`` of the counted cells."""
    return Summary(
        lambda cells, rings, side: {"n": F.size(cells), "low": F.array_min(cells["z"]), "high": F.array_max(cells["z"])},
        {"n_cells": F.sum("n"), "elevation_min": F.min("low").cast("double"), "elevation_max": F.max("high").cast("double")},
    )


def area_weighted_mean() -> Summary:
    """``area`` that the counted cells share with the footprint and ``elevation_mean``, weighted by it."""

    def measure(cells: Column, rings: Column, side: float) -> dict[str, Column]:
        def square(c: Column) -> Column:
            west, south = cell_corner(c, side)
            return F.struct(west.alias("west"), south.alias("south"), F.lit(side).alias("width"), F.lit(side).alias("height"))

        areas = shared_areas(rings, F.transform(cells, square))
        weighed = F.zip_with(areas, cells, lambda w, c: F.struct(w.alias("w"), c["z"].cast("double").alias("z")))
        start = F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("wz"))
        add = lambda acc, c: F.struct((acc["w"] + c["w"]).alias("w"), (acc["wz"] + c["w"] * c["z"]).alias("wz"))
        return {"sums": F.aggregate(weighed, start, add), "low": F.array_min(cells["z"]), "high": F.array_max(cells["z"])}

    mean = F.try_divide(F.sum("sums.wz"), F.sum("sums.w"))
    # rounding must not carry a mean beyond the values
    return Summary(measure, {"area": F.sum("sums.w"), "elevation_mean": F.when(mean.isNotNull(), F.least(F.greatest(mean, F.min("low")), F.max("high")))})


class TerrainJoin:
    """Footprints ``(file, idx, rings, bbox, tiles)`` joined to terrain.

    ``index`` is the raster index (``col, row, path, n, n_nodata, error``) and
    ``chunks`` the chunk table; outputs that need neither or only the index work
    without them.  Every output is a lazily built DataFrame.
    """

    def __init__(
        self,
        footprints: DataFrame,
        index: DataFrame | None = None,
        chunks: DataFrame | None = None,
        chunk: int = DEFAULT_CHUNK,
    ):
        self.footprints = footprints
        self.index = None if index is None else index.withColumn("readable", F.col("error").isNull())
        self.chunks = chunks
        self.chunk = chunk

    # ------------------------------------------------------------------ index

    @cached_property
    def n(self) -> int | None:
        """Samples per side shared by the readable files (None when none is readable)."""
        ends = [F.min("n").alias("lo"), F.max("n").alias("hi"), F.min_by("path", "n").alias("a"), F.max_by("path", "n").alias("b")]
        row = self.index.filter("readable").agg(*ends).collect()[0]
        if row.lo is None:
            return None
        if row.lo != row.hi:
            raise ValueError(f"terrain files mix resolutions: {row.a} has n = {row.lo}, {row.b} has n = {row.hi}")
        return int(row.lo)

    # ------------------------------------------------------------------ tiles

    @cached_property
    def pairs(self) -> DataFrame:
        """``file, idx, col, row, n_tiles``: one row per footprint and tile it overlaps."""
        return self.footprints.select(
            "file", "idx", F.size("tiles").alias("n_tiles"), F.explode("tiles").alias("t")
        ).select("file", "idx", "t.col", "t.row", "n_tiles")

    def needed_tiles(self) -> DataFrame:
        """``col, row, n_footprints`` of every tile some footprint needs."""
        return self.pairs.groupBy("col", "row").agg(F.count("*").alias("n_footprints"))

    def joined_pairs(self) -> DataFrame:
        """Pairs left-joined to the index: ``file, idx, col, row, n_tiles, path, readable``."""
        index = F.broadcast(self.index.select("col", "row", "path", "readable"))
        return self.pairs.join(index, ["col", "row"], "left").select(
            "file",
            "idx",
            "col",
            "row",
            "n_tiles",
            "path",
            F.coalesce(F.col("readable"), F.lit(False)).alias("readable"),
        )

    def lookup_errors(self) -> DataFrame:
        """``file, idx, col, row, error`` for every pair whose terrain lookup fails."""
        joined = self.joined_pairs().join(self.footprints.select("file", "idx", "bbox"), ["file", "idx"])
        n = self.n
        if n is None:
            miss = F.lit(False)
        else:
            half = 0.5 / (n - 1)
            west = F.col("col") - 180 - half
            east = F.col("col") - 179 + half
            south = F.lit(89) - F.col("row") - half
            north = F.lit(90) - F.col("row") + half
            miss = (
                (F.col("bbox.xmax") < west)
                | (F.col("bbox.xmin") > east)
                | (F.col("bbox.ymax") < south)
                | (F.col("bbox.ymin") > north)
            )
        error = (
            F.when(~F.col("readable"), F.concat(F.lit(RASTER_UNAVAILABLE), tile_name(F.col("col"), F.col("row"))))
            .when(miss, F.lit(ENVELOPE_MISS))
        )
        return joined.select("file", "idx", "col", "row", error.alias("error")).filter(F.col("error").isNotNull())

    def footprint_errors(self) -> DataFrame:
        """``file, idx, errors``: sorted distinct unavailable-raster messages of footprints with any."""
        unreadable = self.joined_pairs().filter(~F.col("readable"))
        msg = F.concat(F.lit(RASTER_UNAVAILABLE), tile_name(F.col("col"), F.col("row")))
        return unreadable.groupBy("file", "idx").agg(F.array_sort(F.collect_set(msg)).alias("errors"))

    # ------------------------------------------------------------------ cells

    def _placed(self) -> DataFrame:
        """Footprints copied to the chunks of readable tiles that their envelope meets.

        ``file, idx, rings, bbox, col, row, cx, cy, x0, y0, window``; ``x0, y0`` is the tile's first cell and
        ``window`` (``i0, i1, j0, j1``) the cells of the envelope that the chunk stores.
        """
        n1, c = self.n - 1, self.chunk
        i0, i1, j0, j1 = envelope_cells("bbox", terrain_cell_grid(self.n))
        tiles = self.footprints.select(
            "file", "idx", "rings", "bbox", i0.alias("i0"), i1.alias("i1"), j0.alias("j0"), j1.alias("j1"), F.explode("tiles").alias("t")
        ).select("*", "t.col", "t.row").drop("t")
        readable = F.broadcast(self.index.filter("readable").select("col", "row"))
        tiles = (
            tiles.join(readable, ["col", "row"], "left_semi")
            .withColumns({"x0": F.col("col").cast("long") * n1, "y0": F.col("row").cast("long") * n1})
            .withColumns(
                {
                    "i0": F.greatest("i0", "x0"),
                    "i1": F.least("i1", F.col("x0") + n1),
                    "j0": F.greatest("j0", "y0"),
                    "j1": F.least("j1", F.col("y0") + n1),
                }
            )
            .filter("i0 <= i1 AND j0 <= j1")
        )
        part = lambda at, start: F.floor((F.col(at) - F.col(start)) / c).cast("int")
        window = F.struct(
            F.greatest("i0", F.col("x0") + F.col("cx") * c).alias("i0"),
            F.least("i1", F.col("x0") + F.col("cx") * c + (c - 1)).alias("i1"),
            F.greatest("j0", F.col("y0") + F.col("cy") * c).alias("j0"),
            F.least("j1", F.col("y0") + F.col("cy") * c + (c - 1)).alias("j1"),
        )
        return (
            tiles.withColumn("cx", F.explode(F.sequence(part("i0", "x0"), part("i1", "x0"))))
            .withColumn("cy", F.explode(F.sequence(part("j0", "y0"), part("j1", "y0"))))
            .select("file", "idx", "rings", "bbox", "col", "row", "cx", "cy", "x0", "y0", window.alias("window"))
        )

    def _with_chunks(self, keyed: DataFrame) -> DataFrame:
        """Join rows keyed by ``col, row, cx, cy`` to the samples ``cells`` of their chunk."""
        return keyed.join(self.chunks.select("col", "row", "cx", "cy", "cells"), ["col", "row", "cx", "cy"])

    def cells(self) -> DataFrame:
        """``file, idx, gx, gy``: every terrain cell a footprint shares positive area with."""
        n = self.n
        if n is None:
            raise ValueError("no readable terrain file fixes the cell grid")
        covered = with_polygon_cover(self.footprints, "rings", terrain_cell_grid(n), "_c", box=F.col("bbox"))
        return each(covered, F.col("_c"), "c").select(
            "file", "idx", F.col("c.i").alias("gx"), F.col("c.j").alias("gy")
        )

    def _pieces(self) -> DataFrame:
        """Data samples under each footprint, a row per chunk: ``file, idx, rings, col, row, inner, seam``.

        ``inner`` holds the samples that one tile stores, ``seam`` those on tile edges, as ``struct<i, j, z>``.
        """
        if self.n is None:
            nothing = F.array().cast("array<struct<i: bigint, j: bigint, z: smallint>>")
            none = F.lit(None).cast("int")
            return self.footprints.where("false").select("file", "idx", "rings", none.alias("col"), none.alias("row"), nothing.alias("inner"), nothing.alias("seam"))
        n1, c = self.n - 1, self.chunk
        covered = with_polygon_cover(self._placed(), "rings", terrain_cell_grid(self.n), "under", within="window", box=F.col("bbox"))
        joined = self._with_chunks(covered.drop("window", "bbox"))
        on_seam = f"(p.i % {n1} = 0 OR p.j % {n1} = 0)"
        value = f"cells[CAST((p.j - y0) % {c} * {c} + (p.i - x0) % {c} AS INT)]"
        data = lambda which: F.expr(
            f"filter(transform(filter(under, p -> {which}), p -> named_struct('i', p.i, 'j', p.j, 'z', {value})), s -> s.z IS NOT NULL)"
        )
        return joined.select("file", "idx", "rings", "col", "row", data(f"NOT {on_seam}").alias("inner"), data(on_seam).alias("seam"))

    def summarise(self, summary: Summary) -> DataFrame:
        """``file, idx`` and the columns of ``summary`` for footprints over readable terrain.

        Only measures are stored and merged, never single cells.  Cells on a seam may be stored by two tiles or more;
        they are gathered per footprint first, so that each is measured once.
        """
        side = 1.0 if self.n is None else 1.0 / (self.n - 1)
        measured = lambda cells: F.struct(*[c.alias(name) for name, c in summary.measure(F.col(cells), F.col("rings"), side).items()]).alias("part")
        kept = F.when(F.size("seam") > 0, F.col("rings")).alias("rings")
        parts = materialize(self._pieces().select("file", "idx", measured("inner"), "seam", kept), "summary-parts")
        shared = parts.where(F.size("seam") > 0).groupBy("file", "idx").agg(
            F.array_sort(F.flatten(F.collect_list("seam"))).alias("all"), F.first("rings").alias("rings")
        )
        place = lambda cell: F.struct(cell["i"], cell["j"])
        last = lambda cell, k: ~F.coalesce(place(F.get("all", k + 1)) == place(cell), F.lit(False))
        shared = shared.withColumn("once", F.filter("all", last))
        both = parts.select("file", "idx", "part").union(shared.select("file", "idx", measured("once"))).select("file", "idx", "part.*")
        return both.groupBy("file", "idx").agg(*[c.alias(name) for name, c in summary.merge.items()])

    @cached_property
    def _samples(self) -> DataFrame:
        """The pieces with the values of ``inner`` alone.  Written once, because both parts are read."""
        return materialize(self._pieces().select("file", "idx", "col", "row", F.col("inner.z").alias("inner"), "seam"), "footprint-samples")

    @cached_property
    def counted(self) -> DataFrame:
        """``file, idx, z``: the value of every counted cell, once even when tiles share its sample."""
        inner = self._samples.select("file", "idx", F.explode(F.col("inner").cast("array<double>")).alias("z"))
        seam = self._samples.select("file", "idx", F.explode("seam").alias("s")).groupBy("file", "idx", "s.i", "s.j")
        return inner.union(seam.agg(F.max("s.z").cast("double").alias("z")).select("file", "idx", "z"))

    def per_tile_ranges(self) -> DataFrame:
        """``file, idx, col, row, z_min, z_max`` of counted cells stored in each readable tile."""
        values = F.concat("inner", F.col("seam.z"))
        return self._samples.groupBy("file", "idx", "col", "row").agg(
            F.min(F.array_min(values)).cast("double").alias("z_min"), F.max(F.array_max(values)).cast("double").alias("z_max")
        )

    # ------------------------------------------------------------------ summaries

    def summaries(self) -> DataFrame:
        """One row per footprint: ``file, idx, n_cells, elevation_min, elevation_max, errors``."""
        stats = self.summarise(elevation_range())
        keys = self.footprints.select("file", "idx")
        out = keys.join(stats, ["file", "idx"], "left").join(self.footprint_errors(), ["file", "idx"], "left")
        return out.select(
            "file",
            "idx",
            F.coalesce(F.col("n_cells"), F.lit(0)).cast("long").alias("n_cells"),
            "elevation_min",
            "elevation_max",
            F.coalesce(F.col("errors"), F.array().cast("array<string>")).alias("errors"),
        )

    def histogram(self) -> DataFrame:
        """``file, idx, z, n``: exact histogram of counted cells per footprint."""
        return self.counted.groupBy("file", "idx", "z").agg(F.count("*").alias("n"))

    def stats(self, **aggregates: Column) -> DataFrame:
        """Summary of the counted cells of each footprint: ``file, idx, n_cells`` and the given columns.

        ``aggregates`` are aggregate expressions over ``z``, the cell's value, by column name; by default
        mean, population standard deviation and range.
        """
        aggregates = aggregates or {
            "z_mean": F.avg("z"),
            "z_std": F.stddev_pop("z"),
            "z_min": F.min("z"),
            "z_max": F.max("z"),
        }
        agg = self.counted.groupBy("file", "idx").agg(
            F.count("*").alias("n_cells"), *[c.alias(name) for name, c in aggregates.items()]
        )
        keys = self.footprints.select("file", "idx")
        return keys.join(agg, ["file", "idx"], "left").select(
            "file",
            "idx",
            F.coalesce(F.col("n_cells"), F.lit(0)).cast("long").alias("n_cells"),
            *aggregates,
        )

    # ------------------------------------------------------------------ windows

    def windows(self) -> DataFrame:
        """Terrain window under each footprint's envelope, per readable tile.

        ``file, idx, col, row, n_window, n_data, z_min, z_max`` for pairs whose
        window (stored samples whose squares share positive area with the
        envelope) is not empty.
        """
        n = self.n
        if n is None:
            spark = self.footprints.sparkSession
            return spark.createDataFrame(
                [], "file string, idx long, col int, row int, n_window long, n_data long, z_min double, z_max double"
            )
        c = self.chunk
        w = "window"
        line = f"slice(cells, CAST((j - y0) % {c} * {c} + ({w}.i0 - x0) % {c} + 1 AS INT), CAST({w}.i1 - {w}.i0 + 1 AS INT))"
        values = F.expr(f"flatten(transform(sequence({w}.j0, {w}.j1), j -> {line}))")
        joined = self._with_chunks(self._placed().drop("rings", "bbox")).select("file", "idx", "col", "row", values.alias("z"))
        return joined.groupBy("file", "idx", "col", "row").agg(
            F.sum(F.size("z")).alias("n_window"),
            F.sum(F.size(F.array_compact("z"))).alias("n_data"),
            F.min(F.array_min("z")).cast("double").alias("z_min"),
            F.max(F.array_max("z")).cast("double").alias("z_max"),
        )

    def envelope_matches(self) -> DataFrame:
        """``file, idx, paths``: readable rasters whose extent meets the footprint's envelope (closed boxes)."""
        index = self.index.filter("readable").select("col", "row", "path", "n")
        fp = self.footprints.select("file", "idx", "bbox")
        # any raster extent overhangs its tile by at most half a degree
        c0 = F.floor(F.col("bbox.xmin") + 180 - 0.5).cast("int")
        c1 = F.floor(F.col("bbox.xmax") + 180 + 0.5).cast("int")
        r0 = F.floor(F.lit(89.5) - F.col("bbox.ymax")).cast("int")
        r1 = F.floor(F.lit(90.5) - F.col("bbox.ymin")).cast("int")
        cand = (
            fp.withColumn("col", F.explode(F.sequence(c0, F.greatest(c0, c1))))
            .withColumn("row", F.explode(F.sequence(r0, F.greatest(r0, r1))))
        )
        joined = cand.join(F.broadcast(index), ["col", "row"])
        half = F.lit(0.5) / (F.col("n") - 1)
        west = F.col("col") - 180 - half
        east = F.col("col") - 179 + half
        south = F.lit(89) - F.col("row") - half
        north = F.lit(90) - F.col("row") + half
        hit = (
            (F.col("bbox.xmin") <= east)
            & (F.col("bbox.xmax") >= west)
            & (F.col("bbox.ymin") <= north)
            & (F.col("bbox.ymax") >= south)
        )
        return (
            joined.filter(hit)
            .groupBy("file", "idx")
            .agg(F.array_sort(F.collect_set("path")).alias("paths"))
        )


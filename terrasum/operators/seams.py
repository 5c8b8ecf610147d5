"""Terrain along the edges that two tiles share.

Both tiles store the samples of a shared edge.  Deliveries of different age can disagree there, and a building on the
edge then depends on which tile is asked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from terrasum.functions.geometry import envelope_cells, terrain_cell_grid, with_polygon_cover


def tiles_around(tiles: DataFrame) -> DataFrame:
    """``col, row`` of the given tiles and their eight neighbours."""
    step = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    across = tiles.select("row", F.explode(F.transform(step, lambda k: F.col("col") + k)).alias("col"))
    return across.select("col", F.explode(F.transform(step, lambda k: F.col("row") + k)).alias("row")).distinct()


def seam_report(footprints: DataFrame, edges: DataFrame) -> DataFrame:
    """Footprints over shared samples: ``col, row, side, file, idx, n_samples, n_differ, agree``.

    ``edges`` holds the sides of all readable tiles (``tile_edges``).  An edge belongs to its western or northern tile, as
    that tile's ``east`` or ``south`` side; its corner samples are part of up to four edges.  A footprint is listed for
    an edge if it covers the cell of one of its samples, from whichever side.
    """
    sizes = edges.agg(F.min("n"), F.max("n")).first()
    if sizes[0] != sizes[1]:
        raise ValueError(f"terrain files mix resolutions: n = {sizes[0]} and n = {sizes[1]}")
    n1 = (sizes[0] or 2) - 1
    first = edges.where("side IN ('east', 'south')").select("col", "row", "side", F.col("samples").alias("one"))
    second = edges.where("side IN ('west', 'north')").select(
        F.when(F.col("side") == "west", F.col("col") - 1).otherwise(F.col("col")).alias("col"),
        F.when(F.col("side") == "north", F.col("row") - 1).otherwise(F.col("row")).alias("row"),
        F.when(F.col("side") == "west", "east").otherwise("south").alias("side"),
        F.col("samples").alias("other"),
    )
    shared = first.join(second, ["col", "row", "side"])

    # only footprints whose envelope meets a seam are covered, and only along it
    i0, i1, j0, j1 = envelope_cells("bbox", terrain_cell_grid(n1 + 1))
    placed = footprints.select("file", "idx", "rings", i0.alias("i0"), i1.alias("i1"), j0.alias("j0"), j1.alias("j1"))

    def lines(low: str, high: str, side: str, window: dict[str, str]) -> DataFrame:
        at = f"transform(filter(sequence(ceil({low} / {n1}), greatest(ceil({low} / {n1}), floor({high} / {n1}))), k -> k * {n1} BETWEEN {low} AND {high}), k -> k * {n1})"
        line = placed.withColumn("at", F.explode(F.expr(at)))
        return line.select("file", "idx", "rings", F.lit(side).alias("side"), F.struct(*[F.col(c).alias(k) for k, c in window.items()]).alias("window"))

    on_lines = lines("i0", "i1", "east", {"i0": "at", "i1": "at", "j0": "j0", "j1": "j1"}).union(lines("j0", "j1", "south", {"i0": "i0", "i1": "i1", "j0": "at", "j1": "at"}))
    covered = with_polygon_cover(on_lines, "rings", terrain_cell_grid(n1 + 1), "under", within="window")
    cells = covered.select("file", "idx", "side", F.explode("under").alias("c"))
    across, along = (F.when(F.col("side") == "east", F.col(a)).otherwise(F.col(b)) for a, b in (("c.i", "c.j"), ("c.j", "c.i")))
    # a corner sample ends one edge and begins the next
    part = F.floor(along / n1)
    parts = F.when(along % n1 == 0, F.array(part - 1, part)).otherwise(F.array(part)).cast("array<int>")
    cells = cells.select("file", "idx", "side", (across / n1 - 1).cast("int").alias("line"), along.alias("along"), F.explode(parts).alias("part"))
    samples = cells.select(
        F.when(F.col("side") == "east", F.col("line")).otherwise(F.col("part")).alias("col"),
        F.when(F.col("side") == "east", F.col("part")).otherwise(F.col("line")).alias("row"),
        "side", "file", "idx", (F.col("along") - F.col("part") * n1).cast("int").alias("k"),
    ).groupBy("col", "row", "side", "file", "idx").agg(F.collect_list("k").alias("under"))
    differ = F.filter("under", lambda k: ~F.get("one", k).eqNullSafe(F.get("other", k)))
    found = samples.join(shared, ["col", "row", "side"]).withColumn("n_differ", F.size(differ).cast("bigint"))
    return found.select("col", "row", "side", "file", "idx", F.size("under").cast("bigint").alias("n_samples"), "n_differ", (F.col("n_differ") == 0).alias("agree"))

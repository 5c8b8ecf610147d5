"""Applying newly delivered terrain to a published tile tree.

Only buildings over delivered tiles are summarised again.  Those whose elevation range or errors change lead to the map
tiles that hold them, and only these are encoded and written again.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, functions as F

from terrasum.operators.tiles import build_vector_tiles, with_zoom_tiles, with_mercator, zoom_pairs
from terrasum.operators.zonal import TerrainJoin
from terrasum.plans.release import Release, tile_attributes
from terrasum.session import materialize
from terrasum.sinks.tiles import write_tiles
from terrasum.sources.terrain import load_terrain, of_tiles, scan_deliveries, with_deliveries


class AppliedUpdates(NamedTuple):
    """``tiles`` written again, the ``summaries`` now published, and all ``deliveries`` with their errors and use."""

    tiles: DataFrame
    summaries: DataFrame
    deliveries: DataFrame


def apply_terrain_updates(release: Release, updates: DataFrame, published: DataFrame, tree: str) -> AppliedUpdates:
    """Bring the tile tree at ``tree`` up to date with the terrain in ``updates``.

    ``published`` holds the summaries that the tree shows (``file, idx, n_cells, elevation_min, elevation_max, errors``).
    Pass the returned ``summaries`` the next time: a run without new deliveries then writes no tile.  A run that
    was stopped can be repeated with the same ``published``.  ``tiles`` has ``zoom, col, row, path, n_features`` and
    ``n_changed``, the changed buildings of each tile.
    """
    deliveries = materialize(scan_deliveries(updates), "terrain-deliveries")
    files = with_deliveries(release.inputs.terrain_files, updates, deliveries)

    delivered = F.broadcast(deliveries.where("used").select("col", "row"))  # at most 360 * 180 tiles
    over = release.grid.pairs.join(delivered, ["col", "row"], "left_semi").select("file", "idx").distinct()
    touched = materialize(release.footprints.join(over, ["file", "idx"], "left_semi"), "touched-footprints")
    terrain = TerrainJoin(touched, *load_terrain(of_tiles(files, TerrainJoin(touched).needed_tiles())))
    fresh = materialize(terrain.summaries(), "fresh-summaries")

    shown = ["elevation_min", "elevation_max", "errors"]
    before = published.select("file", "idx", F.struct(*shown).alias("before"))
    compared = fresh.join(before, ["file", "idx"], "left")
    changed = materialize(compared.where(~F.struct(*shown).eqNullSafe(F.col("before"))).select("file", "idx"), "changed-buildings")
    summaries = published.join(fresh.select("file", "idx"), ["file", "idx"], "left_anti").select(fresh.columns).union(fresh)
    summaries = materialize(summaries, "summaries")

    moved = touched.select("file", "idx", "rings").join(changed, ["file", "idx"], "left_semi")
    moved = zoom_pairs(with_zoom_tiles(with_mercator(moved), release.zoom), release.zoom)
    tiles = materialize(moved.groupBy("zoom", "col", "row").agg(F.count("*").alias("n_changed")), "changed-tiles")
    wanted = tiles.select(F.struct("col", "row").alias("t"))
    inside = release.projected.select("file", "idx", "merc", F.explode("ztiles").alias("t")).join(wanted, "t", "left_semi")
    features = inside.select("file", "idx", "merc", F.array("t").alias("ztiles")).join(tile_attributes(summaries), ["file", "idx"])
    written = write_tiles(build_vector_tiles(features, release.zoom), tree, compress=True)
    written = written.join(tiles, ["zoom", "col", "row"]).select("zoom", "col", "row", "path", "n_features", "n_changed")
    return AppliedUpdates(written, summaries, deliveries)

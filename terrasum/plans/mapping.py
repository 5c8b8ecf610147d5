"""Generic map-feature tiling jobs over the ``map_features`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from terrasum.operators.feature_terrain import feature_elevations, tiles_of_features, with_reason
from terrasum.operators.features import build_feature_tiles, cover_features, parsed_features, project
from terrasum.operators.zonal import TerrainJoin
from terrasum.session import materialize, scratch_path
from terrasum.sinks.tiles import write_tiles
from terrasum.sources.tables import MAP_FEATURES, TERRAIN_FILES, read_table
from terrasum.sources.terrain import load_terrain, of_tiles

DEFAULT_ZOOM = 15


def _projected(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parsed_features(read_table(spark, folder, MAP_FEATURES))
    return project(parsed.filter("parsable"))


def cover_layout_bounded(spark: SparkSession, folder: str, zoom: int = DEFAULT_ZOOM) -> DataFrame:
    """Keys of every parsable feature at ``zoom``: ``feature_id, zoom, col, row, in_bounds``."""
    return cover_features(_projected(spark, folder), zoom)


def group_by_tile_mixed(spark: SparkSession, folder: str, zoom: int = DEFAULT_ZOOM) -> DataFrame:
    """Per in-bounds tile and geometry kind: ``zoom, col, row, kind, n_features, feature_ids``."""
    projected = materialize(_projected(spark, folder), "map-features")
    keys = cover_features(projected, zoom).filter("in_bounds")
    keyed = keys.join(projected.select("feature_id", "kind"), "feature_id")
    return keyed.groupBy("zoom", "col", "row", "kind").agg(
        F.array_sort(F.collect_set("feature_id")).alias("feature_ids")
    ).select("zoom", "col", "row", "kind", F.size("feature_ids").cast("long").alias("n_features"), "feature_ids")


def map_feature_tiles(spark: SparkSession, folder: str, zoom: int = DEFAULT_ZOOM, out: str | None = None) -> DataFrame:
    """Tile map features per layer and write one gzipped tile per key.

    Returns ``zoom, col, row, layer, n_features``.  Features dropped because
    they are unparsable or wholly out of bounds are counted in a report table
    written next to the tiles (``reason, n_features``).
    """
    parsed = materialize(parsed_features(read_table(spark, folder, MAP_FEATURES)), "map-features-parsed")
    projected = project(parsed.filter("parsable"))
    keys = materialize(cover_features(projected, zoom), "map-feature-keys")
    target = out or scratch_path(spark, "map-tiles")
    tiles = build_feature_tiles(projected, keys)
    write_tiles(tiles, target, compress=True)
    kept = keys.filter("in_bounds").select("feature_id").distinct()
    dropped_oob = keys.select("feature_id").distinct().join(kept, "feature_id", "left_anti")
    report = (
        parsed.filter(~F.col("parsable"))
        .select(F.lit("unparsable").alias("reason"))
        .unionByName(dropped_oob.select(F.lit("out_of_bounds").alias("reason")))
        .groupBy("reason")
        .agg(F.count("*").alias("n_features"))
    )
    report.write.mode("error").parquet(f"{target}/_dropped")
    layered = keys.filter("in_bounds").join(projected.select("feature_id", "layer"), "feature_id")
    return layered.groupBy("zoom", "col", "row", "layer").agg(F.countDistinct("feature_id").alias("n_features"))


def map_feature_elevations(spark: SparkSession, folder: str) -> DataFrame:
    """Elevation range under every map feature: ``feature_id, layer, n_cells, elevation_min, elevation_max, errors``.

    Writes this table and another one of the features left out: ``feature_id, layer, reason``.
    """
    checked = materialize(with_reason(parsed_features(read_table(spark, folder, MAP_FEATURES))), "map-features-checked")
    materialize(checked.where("reason IS NOT NULL").select("feature_id", "layer", "reason"), "map-features-left-out")
    features = checked.where("reason IS NULL")
    tiles = TerrainJoin(materialize(tiles_of_features(features), "map-feature-terrain"))
    files = of_tiles(read_table(spark, folder, TERRAIN_FILES), tiles.needed_tiles())
    return materialize(feature_elevations(features, TerrainJoin(tiles.footprints, *load_terrain(files))), "map-feature-elevations")

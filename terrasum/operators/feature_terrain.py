"""Terrain under map features of any kind: points, lines and polygons.

Polygons count the cells and terrain tiles they share area with, points and lines those they touch.  Cells are gathered per
feature and terrain chunk before samples are fetched, and multi kinds count a cell once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from terrasum.functions.geometry import terrain_cell_grid, terrain_tile_grid
from terrasum.functions.validity import validity_reason
from terrasum.operators.districts import sample_measures
from terrasum.operators.features import touched_cells
from terrasum.operators.zonal import TerrainJoin
from terrasum.sources.terrain import DEFAULT_CHUNK


def with_reason(parsed: DataFrame) -> DataFrame:
    """Parsed features with ``reason``, why terrain cannot be looked up: ``unparsable``, ``out_of_range``, ``invalid`` or null.

    Features that reach a pole or the 180th meridian are out of range.  A vertex without two numbers makes its feature unparsable.
    """
    vertices = F.concat("points", F.flatten("paths"), F.flatten(F.flatten("polygons")))
    whole = F.forall(vertices, lambda p: p.isNotNull() & (F.size(p) >= 2) & F.get(p, F.lit(0)).isNotNull() & F.get(p, F.lit(1)).isNotNull())
    beyond = F.exists(vertices, lambda p: (F.abs(F.get(p, F.lit(0))) >= 180) | (F.abs(F.get(p, F.lit(1))) >= 90))
    reason = F.when(~(F.col("parsable") & F.coalesce(whole, F.lit(False))), "unparsable").when(beyond, "out_of_range")
    checked = parsed.withColumn("reason", reason)
    polygons = checked.where("reason IS NULL").select("feature_id", F.explode("polygons").alias("rings"))
    invalid = polygons.where(validity_reason(F.col("rings")).isNotNull()).select("feature_id").distinct().withColumn("_invalid", F.lit("invalid"))
    return checked.join(invalid, "feature_id", "left").withColumn("reason", F.coalesce("reason", "_invalid")).drop("_invalid")


def tiles_of_features(features: DataFrame) -> DataFrame:
    """``file, idx, tiles`` as a terrain join takes them: the feature's number and the 1-degree tiles below it."""
    tiles = touched_cells(features, terrain_tile_grid())
    tile = F.struct(F.col("i").cast("int").alias("col"), F.col("j").cast("int").alias("row"))
    return tiles.groupBy(F.lit("").alias("file"), F.col("feature_id").alias("idx")).agg(F.collect_set(tile).alias("tiles"))


def feature_elevations(features: DataFrame, terrain: TerrainJoin) -> DataFrame:
    """One row per feature: ``feature_id, layer, n_cells, elevation_min, elevation_max, errors``.

    ``features`` are parsed features that ``with_reason`` gives no reason, and ``terrain`` joins their ``tiles_of_features``.
    """
    rows = features.select(F.lit("").alias("file"), F.col("feature_id").alias("idx"), "layer")
    if terrain.n is None:
        found = rows.where("false").select("file", "idx", *[F.lit(None).cast("bigint").alias(k) for k in ("n", "low", "high")])
    else:
        n1, c = terrain.n - 1, DEFAULT_CHUNK
        # a sample on the edge of a tile is the last one of the tile before, too
        stored = lambda k: F.expr(
            f"explode(IF({k} % {n1} = 0, array(named_struct('t', {k} DIV {n1}, 'at', 0L), named_struct('t', {k} DIV {n1} - 1, 'at', {n1}L)), "
            f"array(named_struct('t', {k} DIV {n1}, 'at', {k} % {n1}))))"
        )
        cells = touched_cells(features, terrain_cell_grid(terrain.n)).withColumn("x", stored("i")).withColumn("y", stored("j"))
        cells = cells.select(F.lit("").alias("file"), F.col("feature_id").alias("idx"), F.col("x.t").alias("col"), F.col("y.t").alias("row"), F.struct(F.col("x.at").alias("i"), F.col("y.at").alias("j")).alias("s"))
        chunk = [F.floor(F.col(f"s.{k}") / c).alias(name) for k, name in (("i", "cx"), ("j", "cy"))]
        under = cells.groupBy("file", "idx", "col", "row", *chunk).agg(F.collect_list("s").alias("under"))  # at most one chunk of samples
        readable = terrain.joined_pairs().where("readable").select("file", "idx", "col", "row")
        parts = sample_measures(under.join(readable, ["file", "idx", "col", "row"], "left_semi"), terrain)
        found = parts.groupBy("file", "idx").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    joined = rows.join(found, ["file", "idx"], "left").join(terrain.footprint_errors(), ["file", "idx"], "left")
    return joined.select(
        F.col("idx").alias("feature_id"), "layer", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_cells"), F.col("low").cast("double").alias("elevation_min"),
        F.col("high").cast("double").alias("elevation_max"), F.coalesce("errors", F.array().cast("array<string>")).alias("errors"),
    )

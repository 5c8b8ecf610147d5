"""Derived tables and reports over footprints, terrain and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from terrasum.operators.zonal import RASTER_UNAVAILABLE, TerrainJoin
from terrasum.sources.terrain import tile_name, tile_path

CLEAN, FAILED, NO_DATA = "clean", "failed", "no_data"


# ----------------------------------------------------------------------------- terrain


def data_cells_per_tile(index: DataFrame, values: DataFrame) -> DataFrame:
    """``col, row, n_cells, z_min, z_max`` for every readable tile (edge samples counted per tile)."""
    readable = index.filter(F.col("error").isNull()).select("col", "row")
    stats = values.groupBy("col", "row").agg(
        F.sum("n").alias("n_cells"), F.min("z").alias("z_min"), F.max("z").alias("z_max")
    )
    out = readable.join(stats, ["col", "row"], "left")
    return out.select(
        "col", "row", F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells"), "z_min", "z_max"
    )


def terrain_summary(index: DataFrame, values: DataFrame) -> DataFrame:
    """Per terrain file: ``path, col, row, readable, n_samples, n_data, z_min, z_max``."""
    stats = values.groupBy("col", "row").agg(F.min("z").alias("z_min"), F.max("z").alias("z_max"))
    readable = F.col("error").isNull()
    joined = index.join(stats, ["col", "row"], "left")
    n2 = F.col("n").cast("long") * F.col("n")
    return joined.select(
        "path",
        "col",
        "row",
        readable.alias("readable"),
        F.when(readable, n2).alias("n_samples"),
        F.when(readable, n2 - F.col("n_nodata")).alias("n_data"),
        F.when(readable, F.col("z_min")).alias("z_min"),
        F.when(readable, F.col("z_max")).alias("z_max"),
    )


def terrain_manifest(needed: DataFrame) -> DataFrame:
    """``col, row, path, n_footprints`` of the needed tiles."""
    return needed.select("col", "row", tile_path(F.col("col"), F.col("row")).alias("path"), "n_footprints")


def missing_terrain(needed: DataFrame, index: DataFrame) -> DataFrame:
    """Needed tiles that are absent or unreadable: ``name, col, row, status, n_footprints``."""
    joined = needed.join(F.broadcast(index.select("col", "row", "readable")), ["col", "row"], "left")
    status = F.when(F.col("readable").isNull(), "absent").when(~F.col("readable"), "unreadable")
    return joined.select(
        tile_name(F.col("col"), F.col("row")).alias("name"), "col", "row", status.alias("status"), "n_footprints"
    ).filter(F.col("status").isNotNull())


def multi_tile(joined_pairs: DataFrame) -> DataFrame:
    """Footprints over two or more tiles: ``file, idx, n_tiles, names, all_readable``."""
    multi = joined_pairs.filter(F.col("n_tiles") > 1)
    return multi.groupBy("file", "idx").agg(
        F.count("*").cast("int").alias("n_tiles"),
        F.array_sort(F.collect_list(tile_name(F.col("col"), F.col("row")))).alias("names"),
        F.bool_and("readable").alias("all_readable"),
    )


# ----------------------------------------------------------------------------- zonal


def merged_histograms(footprints: DataFrame, terrain: TerrainJoin) -> DataFrame:
    """``file, idx, hist map<double, bigint>, errors``: partials merged, absent partials as identity."""
    hist = terrain.histogram().groupBy("file", "idx").agg(
        F.map_from_entries(F.collect_list(F.struct("z", "n"))).alias("hist")
    )
    keys = footprints.select("file", "idx")
    out = keys.join(hist, ["file", "idx"], "left").join(terrain.footprint_errors(), ["file", "idx"], "left")
    return out.select(
        "file",
        "idx",
        F.coalesce("hist", F.create_map().cast("map<double,bigint>")).alias("hist"),
        F.coalesce("errors", F.array().cast("array<string>")).alias("errors"),
    )


def merged_ranges(terrain: TerrainJoin) -> DataFrame:
    """Merge per-tile partial ranges (NaN where a tile has no counted cell), NaN skipped either side."""
    windows = terrain.windows().select("file", "idx", "col", "row")
    ranges = terrain.per_tile_ranges()
    partials = windows.join(ranges, ["file", "idx", "col", "row"], "left").select(
        "file",
        "idx",
        F.coalesce("z_min", F.lit(float("nan"))).alias("lo"),
        F.coalesce("z_max", F.lit(float("nan"))).alias("hi"),
    )
    return merge_partial_ranges(partials)


def merge_partial_ranges(partials: DataFrame) -> DataFrame:
    """Merge ``file, idx, lo, hi`` partial ranges; NaN is skipped on either side, so order never matters."""
    null = F.lit(None).cast("double")
    return partials.groupBy("file", "idx").agg(
        F.min(F.nanvl("lo", null)).alias("elevation_min"), F.max(F.nanvl("hi", null)).alias("elevation_max")
    )


def bounded_histogram(histogram: DataFrame, max_bins: int = 80) -> DataFrame:
    """At most ``max_bins`` bins per footprint from an exact ``file, idx, z, n`` histogram.

    Footprints with at most ``max_bins`` distinct values keep their exact bins.
    Otherwise the minimum and the maximum keep bins of their own, and the values
    between fall into ``max_bins - 2`` equal-width bins centred on their mean, so
    counts sum exactly, extreme centres are exact and bins stay in value order.
    """
    inner = max_bins - 2
    per = histogram.groupBy("file", "idx").agg(
        F.count("*").alias("_k"), F.min("z").alias("_lo"), F.max("z").alias("_hi")
    )
    h = histogram.join(per, ["file", "idx"])
    frac = (F.col("z") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
    middle = F.least(F.greatest(F.floor(frac * inner).cast("long") + 1, F.lit(1)), F.lit(inner))
    bin_id = (
        F.when(F.col("_k") <= max_bins, F.col("z"))
        .when(F.col("z") == F.col("_lo"), F.lit(-1.0))
        .when(F.col("z") == F.col("_hi"), F.lit(float(max_bins)))
        .otherwise(middle.cast("double"))
    )
    return (
        h.withColumn("_bin", bin_id)
        .groupBy("file", "idx", "_bin")
        .agg((F.sum(F.col("z") * F.col("n")) / F.sum("n")).alias("centre"), F.sum("n").alias("n"))
        .select("file", "idx", "centre", F.col("n").cast("long").alias("n"))
    )


# ----------------------------------------------------------------------------- status


def status(attributes: DataFrame) -> DataFrame:
    """``file, idx, status, label`` as a map viewer colours and labels buildings."""
    st = (
        F.when(F.col("errors") != "", F.lit(FAILED))
        .when(F.col("elevation_min").isNull(), F.lit(NO_DATA))
        .otherwise(F.lit(CLEAN))
    )
    label = (
        F.when(st == FAILED, F.col("errors"))
        .when(st == NO_DATA, F.lit(""))
        .otherwise(
            F.concat(F.col("elevation_min").cast("string"), F.lit(" - "), F.col("elevation_max").cast("string"))
        )
    )
    return attributes.select("file", "idx", st.alias("status"), label.alias("label"))


def coverage(statuses: DataFrame) -> DataFrame:
    """Per file: ``n_buildings, n_clean, n_failed, n_no_data, clean_share``."""
    agg = statuses.groupBy("file").agg(
        F.count("*").alias("n_buildings"),
        F.count(F.when(F.col("status") == CLEAN, 1)).alias("n_clean"),
        F.count(F.when(F.col("status") == FAILED, 1)).alias("n_failed"),
        F.count(F.when(F.col("status") == NO_DATA, 1)).alias("n_no_data"),
    )
    return agg.withColumn("clean_share", F.col("n_clean").cast("double") / F.col("n_buildings"))


def elevation_quartiles(summaries: DataFrame, footprints: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of ``elevation_min`` per terrain tile of the envelope's south-west corner.

    ``percentile_approx`` keeps a bounded sketch per tile (rank error about
    ``1/accuracy`` of the tile's count) instead of sorting each tile's values.
    """
    keyed = summaries.filter(F.col("elevation_min").isNotNull()).join(
        footprints.select("file", "idx", "bbox"), ["file", "idx"]
    )
    keyed = keyed.select(
        (F.floor(F.col("bbox.xmin")) + 180).cast("int").alias("col"),
        (F.lit(89) - F.floor(F.col("bbox.ymin"))).cast("int").alias("row"),
        "elevation_min",
    )
    q = F.percentile_approx("elevation_min", [0.25, 0.5, 0.75], accuracy)
    return keyed.groupBy("col", "row").agg(F.count("*").alias("n_buildings"), q.alias("_q")).select(
        "col", "row", "n_buildings", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


__all__ = [
    "RASTER_UNAVAILABLE",
    "bounded_histogram",
    "coverage",
    "data_cells_per_tile",
    "elevation_quartiles",
    "merged_histograms",
    "merged_ranges",
    "missing_terrain",
    "multi_tile",
    "status",
    "terrain_manifest",
    "terrain_summary",
]

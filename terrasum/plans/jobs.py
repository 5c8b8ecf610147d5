"""The library's jobs, each a function of ``(spark, folder)`` returning a DataFrame.

``folder`` holds the raw tables as ``{name}.parquet``: ``footprint_sources``,
``footprint_lines``, ``terrain_files`` and ``map_features``.  Jobs that write
(footprint and terrain tables, tile trees, bundles) write below
``spark.checkpoint.dir`` and return the manifest of what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from terrasum.functions.geometry import each, envelope, shared_areas
from terrasum.operators import reports
from terrasum.operators.buildings import distinct_buildings, matching_buildings
from terrasum.operators.districts import summarise_districts
from terrasum.operators.rasters import elevations_from_rasters, load_rasters
from terrasum.operators.seams import seam_report, tiles_around
from terrasum.operators.tiles import (
    ancestor_tiles,
    bundle_tiles as bundle_keys,
    group_by_tile as group_tiles,
    pyramid_counts,
    pyramid_up as move_up,
    top_tiles,
    with_tile_extent as tile_extents,
)
from terrasum.operators.zonal import TerrainJoin, area_weighted_mean, with_terrain_tiles
from terrasum.plans.footprints import FootprintIngest
from terrasum.plans.release import Release
from terrasum.session import materialize, scratch_path
from terrasum.sinks.geojson import read_features, write_features
from terrasum.sinks.tiles import read_bundle_entries, write_tile_bundles as write_bundles, write_tiles as write_tree
from terrasum.sources.features import candidate_lines, stripped_text
from terrasum.sources.files import below, list_footprint_files, read_footprint_lines, read_terrain_files
from terrasum.sources.lines import scan_geojson as read_text_lines, scan_geojson_zip as read_zip_lines
from terrasum.sources.manifest import scan_manifest as resolve_manifest
from terrasum.sources.terrain import (
    chunk_samples,
    load_terrain,
    of_tiles,
    scan_deliveries,
    scan_terrain as terrain_index,
    terrain_values,
    tile_edges,
    tile_path,
    with_deliveries,
)

# ----------------------------------------------------------------------------- sources


def scan_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct listed file: ``uri, file, format, error, last_listed_at``."""
    return resolve_manifest(Release(spark, folder).inputs.footprint_sources)


def scan_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of plain GeoJSON files in file order: ``file, offset, line_no, line``."""
    r = Release(spark, folder)
    return read_text_lines(r.inputs.footprint_sources, r.lines)


def scan_geojson_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the first entry of each zip: ``file, entry, offset, line_no, line``."""
    r = Release(spark, folder)
    return read_zip_lines(r.inputs.footprint_sources, r.lines)


def extract_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature candidates and their kind: ``file, offset, kind, n_rings, n_points``."""
    r = Release(spark, folder)
    return candidate_lines(r.inputs.footprint_sources, r.lines).select(
        "file", "offset", "kind", "n_rings", "n_points"
    )


def number_features(spark: SparkSession, folder: str) -> DataFrame:
    """Stable feature numbers from 1 in file order: ``file, offset, idx``."""
    r = Release(spark, folder)
    return candidate_lines(r.inputs.footprint_sources, r.lines).select("file", "offset", "idx")


def filter_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Validity of every polygon that has its line to itself: ``file, idx, valid, reason``."""
    r = Release(spark, folder)
    return FootprintIngest(r.inputs.footprint_sources, r.lines, keep_candidates=True, list_items=False).validity()


def ingest_footprints(spark: SparkSession, folder: str) -> DataFrame:
    """Write the footprints and rejects tables; return ``file, idx, geom_wkt`` of valid footprints."""
    r = Release(spark, folder, keep_text=True)
    materialize(r.ingest.rejects(), "rejects")
    return materialize(r.footprints, "footprints").select("file", "idx", "geom_wkt")


def reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines per file and reason: ``file, reason, n_rejects, first_idx``."""
    rejects = Release(spark, folder).ingest.rejects()
    return rejects.groupBy("file", "reason").agg(
        F.count("*").alias("n_rejects"), F.min("idx").alias("first_idx")
    )


def scan_terrain(spark: SparkSession, folder: str) -> DataFrame:
    """Raster index: ``col, row, path, n, n_nodata, error`` per terrain file."""
    return terrain_index(Release(spark, folder).inputs.terrain_files)


def ingest_terrain(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raster index and chunk table; return one row per data sample ``col, row, gx, gy, z``."""
    _, chunks = load_terrain(Release(spark, folder).inputs.terrain_files)
    return chunk_samples(chunks).select("col", "row", "gx", "gy", "z")


def filter_data_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Data samples per readable tile: ``col, row, n_cells, z_min, z_max``."""
    files = Release(spark, folder).inputs.terrain_files
    return reports.data_cells_per_tile(terrain_index(files), terrain_values(files))


def raster_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of data samples of each readable tile: ``col, row, z, n``."""
    files = Release(spark, folder).inputs.terrain_files
    return terrain_values(files).groupBy("col", "row", "z").agg(F.sum("n").alias("n"))


def terrain_tile_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Readability, data share and range of every terrain file."""
    files = Release(spark, folder).inputs.terrain_files
    return reports.terrain_summary(terrain_index(files), terrain_values(files))


def load_footprint_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the footprint files below ``root``: ``file, entry_no, offset, line``, written as a table.

    Also writes a table of the files whose format is not supported (``uri, file, error``).  ``file`` is the path below
    ``root``, with a leading slash.
    """
    unsupported = resolve_manifest(list_footprint_files(spark, root)).where("error IS NOT NULL")
    materialize(unsupported.select("uri", "file", "error"), "unsupported-files")
    lines = materialize(read_footprint_lines(spark, root), "footprint-lines")
    return lines.select(F.concat(F.lit("/"), below(root, F.col("uri"))).alias("file"), "entry_no", "offset", "line")


def load_needed_terrain(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load the elevation tiles that the footprints in ``folder`` need from the file tree at ``root``.

    No other file is opened.  Writes their samples as a table and returns, per needed tile, ``col, row, path, status``
    (``read``, ``unreadable`` or ``absent``)``, n, n_data, elevation_min, elevation_max``.
    """
    needed = Release(spark, folder).grid.needed_tiles().select("col", "row")
    needed = materialize(needed.withColumn("path", tile_path(F.col("col"), F.col("row"))), "needed-terrain")
    index, chunks = load_terrain(read_terrain_files(spark, root, needed), spread=False)
    ranges = chunks.groupBy("col", "row").agg(
        F.min(F.array_min("cells")).cast("double").alias("elevation_min"), F.max(F.array_max("cells")).cast("double").alias("elevation_max")
    )
    status = F.when(F.col("n").isNotNull(), "read").when(F.col("error").isNotNull(), "unreadable").otherwise("absent")
    found = needed.join(index.drop("path"), ["col", "row"], "left").join(ranges, ["col", "row"], "left")
    n_data = F.col("n").cast("bigint") * F.col("n") - F.col("n_nodata")
    return found.select("col", "row", "path", status.alias("status"), "n", n_data.alias("n_data"), "elevation_min", "elevation_max")


# ----------------------------------------------------------------------------- footprints


def with_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box of each valid footprint: ``file, idx, xmin, ymin, xmax, ymax``."""
    fp = Release(spark, folder).footprints
    return fp.select("file", "idx", "bbox.xmin", "bbox.ymin", "bbox.xmax", "bbox.ymax")


def reproject_web_mercator(spark: SparkSession, folder: str) -> DataFrame:
    """Web Mercator footprints summarised: ``file, idx, n_points, xmin, ymin, xmax, ymax``."""
    merc = Release(spark, folder).projected
    box = envelope(F.col("merc"))
    return merc.select(
        "file",
        "idx",
        F.size(F.flatten("merc")).cast("int").alias("n_points"),
        box["xmin"].alias("xmin"),
        box["ymin"].alias("ymin"),
        box["xmax"].alias("xmax"),
        box["ymax"].alias("ymax"),
    )


def cover_terrain_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Footprint copies per overlapped 1-degree tile: ``file, idx, col, row``."""
    return Release(spark, folder).grid.pairs.select("file", "idx", "col", "row")


def terrain_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Needed terrain tiles with their paths: ``col, row, path, n_footprints``."""
    return reports.terrain_manifest(Release(spark, folder).grid.needed_tiles())


def terrain_tile_load(spark: SparkSession, folder: str) -> DataFrame:
    """Footprints per terrain tile and how many also touch another tile."""
    pairs = Release(spark, folder).grid.pairs
    return pairs.groupBy("col", "row").agg(
        F.count("*").alias("n_footprints"),
        F.count(F.when(F.col("n_tiles") > 1, 1)).alias("n_shared"),
    )


def join_terrain_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Footprint-tile pairs with their raster file: ``file, idx, col, row, path, readable``."""
    return Release(spark, folder).indexed.joined_pairs().select("file", "idx", "col", "row", "path", "readable")


def missing_terrain_report(spark: SparkSession, folder: str) -> DataFrame:
    """Needed tiles that are absent or unreadable, with the buildings they affect."""
    t = Release(spark, folder).indexed
    return reports.missing_terrain(t.needed_tiles(), t.index)


def multi_tile_footprints(spark: SparkSession, folder: str) -> DataFrame:
    """Footprints over two or more terrain tiles: ``file, idx, n_tiles, names, all_readable``."""
    return reports.multi_tile(Release(spark, folder).indexed.joined_pairs())


def tag_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Failed terrain lookups kept as data: ``file, idx, col, row, error``."""
    return Release(spark, folder).indexed.lookup_errors()


def cover_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Terrain cells each footprint overlaps: ``file, idx, gx, gy``."""
    r = Release(spark, folder)
    # where no overlapped tile is readable, the other files still fix the grid
    return (r.all_terrain if r.indexed.n is None else r.indexed).cells()


def read_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Terrain window under each footprint's envelope per readable tile."""
    return Release(spark, folder).terrain.windows()


def join_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Readable rasters whose extent meets each footprint's envelope: ``file, idx, paths``."""
    return Release(spark, folder).all_terrain.envelope_matches()


def distinct_footprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all files into one release that holds each building once: ``file, idx, n_copies, n_files``.

    Writes the merged footprints and the dropped copies, each with the footprint that it repeats.
    """
    r = Release(spark, folder, keep_text=True)
    buildings, copies = distinct_buildings(r.footprints.select("file", "idx", "rings", "geom_wkt"))
    materialize(copies, "repeated-footprints")
    return materialize(buildings, "distinct-footprints").select("file", "idx", "n_copies", "n_files")


def match_footprints(spark: SparkSession, folder: str, min_overlap: float = 0.5) -> DataFrame:
    """Buildings drawn twice with slightly different outlines: ``file_a, idx_a, file_b, idx_b, overlap``."""
    return matching_buildings(Release(spark, folder).footprints, min_overlap)


# ----------------------------------------------------------------------------- zonal


def building_elevations(spark: SparkSession, folder: str) -> DataFrame:
    """Elevation range and lookup errors under every valid footprint (writes the summaries table)."""
    return Release(spark, folder).summaries


def zonal_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """``file, idx, elevation_min, elevation_max, errors`` per valid footprint."""
    return Release(spark, folder).summaries.select("file", "idx", "elevation_min", "elevation_max", "errors")


def zonal_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Exact histogram of counted cells: ``file, idx, z, n``."""
    return Release(spark, folder).terrain.histogram()


def zonal_stats(spark: SparkSession, folder: str) -> DataFrame:
    """``file, idx, n_cells, z_mean, z_std, z_min, z_max`` of counted cells."""
    return Release(spark, folder).terrain.stats()


def area_weighted_elevation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean elevation by covered area and the share of the footprint it rests on.

    ``file, idx, covered_share, elevation_mean`` per valid footprint.
    """
    r = Release(spark, folder)
    box = F.col("bbox")
    sides = {"west": box["xmin"], "south": box["ymin"], "width": box["xmax"] - box["xmin"], "height": box["ymax"] - box["ymin"]}
    whole = F.get(shared_areas(F.col("rings"), F.array(F.struct(*[c.alias(k) for k, c in sides.items()]))), F.lit(0))
    found = r.terrain.summarise(area_weighted_mean())
    share = F.coalesce(F.try_divide("area", whole), F.lit(0.0))
    return r.footprints.join(found, ["file", "idx"], "left").select("file", "idx", share.alias("covered_share"), "elevation_mean")


def district_elevations(spark: SparkSession, folder: str, districts: DataFrame) -> DataFrame:
    """Terrain and number of buildings of large areas that may overlap.

    ``districts`` are valid polygons ``district_id, rings``.  One row each: ``district_id, n_buildings, n_cells, elevation_min,
    elevation_max, elevation_mean, errors``.  Only terrain that a district touches is opened.
    """
    r = Release(spark, folder)
    areas = districts.select(F.lit("").alias("file"), F.col("district_id").alias("idx"), "rings", envelope(F.col("rings")).alias("bbox"))
    areas = materialize(with_terrain_tiles(areas), "districts")
    files = of_tiles(r.inputs.terrain_files, TerrainJoin(areas).needed_tiles())
    return summarise_districts(areas, r.footprints, TerrainJoin(areas, *load_terrain(files))).drop("file").withColumnRenamed("idx", "district_id")


def terrain_seam_report(spark: SparkSession, folder: str) -> DataFrame:
    """Buildings on samples that two terrain tiles store, and whether both copies agree, newest deliveries in place.

    ``col, row, side, file, idx, n_samples, n_differ, agree`` per shared edge and building.
    """
    r = Release(spark, folder)
    updates = r.inputs.terrain_updates
    files = with_deliveries(r.inputs.terrain_files, updates, scan_deliveries(updates))
    return seam_report(r.footprints, tile_edges(of_tiles(files, tiles_around(r.grid.needed_tiles()))))


def raster_set_elevations(spark: SparkSession, folder: str, rasters: DataFrame) -> DataFrame:
    """Lowest and highest elevation under the footprints in ``folder`` from any set of ``rasters`` (see ``load_rasters``)."""
    return elevations_from_rasters(Release(spark, folder).footprints, load_rasters(rasters))


def tile_size_report(spark: SparkSession, folder: str, budget: int = 500_000) -> DataFrame:
    """Sizes of the gzipped tiles and of the zip bundles that the tile jobs write, and tiles over ``budget`` bytes.

    ``kind`` (``tile`` or ``bundle``)``, zoom, col, row, n_tiles, n_features, n_bytes, raw_bytes, n_over``.
    """
    tiles = materialize(Release(spark, folder).vector_tiles(), "vector-tiles")
    written = write_tree(tiles, scratch_path(spark, "sized-tiles"), compress=True)
    keys = bundle_keys(tiles.select("zoom", "col", "row"))
    bundles = write_bundles(tiles, keys, scratch_path(spark, "sized-bundles"))
    over = (F.col("n_bytes") > budget).cast("bigint").alias("n_over")
    sizes = written.select("zoom", "col", "row", F.lit(1).cast("bigint").alias("n_tiles"), "n_features", "n_bytes", "raw_bytes", over)
    bundle = ["bundle_zoom", "bundle_col", "bundle_row"]
    inside = sizes.join(keys, ["zoom", "col", "row"]).groupBy(bundle).agg(*[F.sum(c).alias(c) for c in ("n_tiles", "n_features", "raw_bytes", "n_over")])
    stored = inside.join(bundles.select(*bundle, "n_bytes"), bundle).select(
        F.lit("bundle").alias("kind"), *[F.col(c).alias(c.removeprefix("bundle_")) for c in bundle], "n_tiles", "n_features", "n_bytes", "raw_bytes", "n_over"
    )
    return sizes.select(F.lit("tile").alias("kind"), "*").union(stored)


def merge_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Per footprint, the merged histogram map and the sorted distinct errors."""
    r = Release(spark, folder)
    return reports.merged_histograms(r.footprints, r.terrain)


def merge_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per footprint, the merged range of per-tile partial ranges, NaN skipped on both sides."""
    return reports.merged_ranges(Release(spark, folder).terrain)


def approx_zonal_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """At most 80 bins of terrain per footprint with exact extremes: ``file, idx, centre, n``."""
    return reports.bounded_histogram(Release(spark, folder).terrain.histogram(), max_bins=80)


def feature_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """``file, idx, errors, elevation_min, elevation_max`` as tiles carry them."""
    return Release(spark, folder).attributes


def footprint_status(spark: SparkSession, folder: str) -> DataFrame:
    """Status ``clean``/``failed``/``no_data`` and viewer label per building."""
    return reports.status(Release(spark, folder).attributes)


def footprint_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Buildings per file and status: ``file, status, n_buildings``."""
    st = reports.status(Release(spark, folder).attributes)
    return st.groupBy("file", "status").agg(F.count("*").alias("n_buildings"))


def file_elevation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, buildings clean, failed and on NoData, and the clean share."""
    return reports.coverage(reports.status(Release(spark, folder).attributes))


def approx_building_elevation_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of building minimum elevation per terrain tile."""
    r = Release(spark, folder)
    return reports.elevation_quartiles(r.summaries, r.footprints)


# ----------------------------------------------------------------------------- tiles


def cover_zoom_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Footprint copies per overlapped zoom-15 tile: ``file, idx, zoom, col, row``."""
    return Release(spark, folder).zoom_pairs()


def with_tile_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Extent in metres of every zoom-15 tile holding a building."""
    return tile_extents(Release(spark, folder).zoom_pairs().select("zoom", "col", "row").distinct())


def group_by_tile(spark: SparkSession, folder: str) -> DataFrame:
    """Buildings of each non-empty zoom-15 tile: ``zoom, col, row, n_features, members``."""
    return group_tiles(Release(spark, folder).zoom_pairs())


def pyramid_up(spark: SparkSession, folder: str) -> DataFrame:
    """Zoom-15 pairs moved to their zoom-14 parents, with the number of child pairs per parent key."""
    up = move_up(Release(spark, folder).zoom_pairs())
    return up.groupBy("file", "idx", "zoom", "col", "row").agg(F.count("*").alias("n_copies"))


def tile_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buildings per tile at every zoom from 15 to 0."""
    r = Release(spark, folder)
    return pyramid_counts(r.projected, r.zoom, 0)


def approx_buildings_per_zoom(spark: SparkSession, folder: str, zoom: int = 10) -> DataFrame:
    """Buildings per zoom-10 tile (each building once per tile): ``zoom, col, row, approx_buildings``."""
    r = Release(spark, folder)
    keys = each(r.projected, ancestor_tiles("ztiles", r.zoom, zoom), "k")
    return keys.groupBy("k.zoom", "k.col", "k.row").agg(F.count("*").alias("approx_buildings"))


def tile_density(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` densest zoom-15 tiles: ``zoom, col, row, n_features, rank``."""
    pairs = Release(spark, folder).zoom_pairs()
    counts = pairs.groupBy("zoom", "col", "row").agg(F.count("*").alias("n_features"))
    return top_tiles(counts, k).select("zoom", "col", "row", "n_features", "rank")


def tile_elevation_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per zoom-15 tile: buildings, failures and the elevation range of its buildings."""
    r = Release(spark, folder)
    keyed = r.zoom_pairs().join(r.summaries, ["file", "idx"])
    return keyed.groupBy("zoom", "col", "row").agg(
        F.count("*").alias("n_features"),
        F.count(F.when(F.size("errors") > 0, 1)).alias("n_failed"),
        F.min("elevation_min").alias("elevation_min"),
        F.max("elevation_max").alias("elevation_max"),
    )


def bundle_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Ancestor bundle and Morton position of every non-empty zoom-15 tile."""
    tiles = Release(spark, folder).zoom_pairs().select("zoom", "col", "row").distinct()
    return bundle_keys(tiles)


def build_vector_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """One encoded vector tile per non-empty zoom-15 tile: ``zoom, col, row, n_features, mvt``."""
    return Release(spark, folder).vector_tiles()


def write_tiles(spark: SparkSession, folder: str, uri: str | None = None) -> DataFrame:
    """Write the uncompressed tile tree; return ``zoom, col, row, path, n_bytes``."""
    r = Release(spark, folder)
    out = uri or scratch_path(spark, "tiles")
    return write_tree(r.vector_tiles(), out).select("zoom", "col", "row", "path", "n_bytes")


def write_tiles_gzip(spark: SparkSession, folder: str, prefix: str | None = None, public: bool = False) -> DataFrame:
    """Write gzipped tiles; return ``zoom, col, row, path, n_bytes, content_encoding, acl``."""
    r = Release(spark, folder)
    out = prefix or scratch_path(spark, "tiles-gz")
    manifest = write_tree(r.vector_tiles(), out, compress=True, public=public)
    return manifest.select("zoom", "col", "row", "path", "n_bytes", "content_encoding", "acl")


def write_tile_bundles(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    """Write one zip per zoom-8 bundle; return ``bundle_zoom, bundle_col, bundle_row, path, n_entries``."""
    r = Release(spark, folder)
    tiles = materialize(r.vector_tiles(), "vector-tiles")
    out = prefix or scratch_path(spark, "bundles")
    return write_bundles(tiles, bundle_keys(tiles.select("zoom", "col", "row")), out).drop("n_bytes")


def elevation_tiles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole job: footprint files and terrain in, gzipped zoom-15 tile tree out.

    Returns one row per written tile: ``zoom, col, row, path, n_features``.
    """
    r = Release(spark, folder)
    materialize(r.ingest.rejects(), "rejects")
    manifest = write_tree(r.vector_tiles(), out or scratch_path(spark, "elevation-tiles"), compress=True)
    return manifest.select("zoom", "col", "row", "path", "n_features")


def resume_elevation_tiles(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Finish a tile tree left by a stopped run without rewriting finished tiles.

    Returns ``zoom, col, row, path, n_features, rewritten``.
    """
    manifest = write_tree(Release(spark, folder).vector_tiles(), out, compress=True, keep_finished=True)
    return manifest.select("zoom", "col", "row", "path", "n_features", "rewritten")


def elevation_tile_bundles(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    """The tile job with the bundle sink; returns one row per zip entry.

    ``bundle_col, bundle_row, col, row, entry_pos, n_features``.
    """
    r = Release(spark, folder)
    tiles = materialize(r.vector_tiles(), "vector-tiles")
    out = prefix or scratch_path(spark, "elevation-bundles")
    manifest = write_bundles(tiles, bundle_keys(tiles.select("zoom", "col", "row")), out)
    entries = read_bundle_entries(spark, manifest)
    return entries.join(tiles.select("zoom", "col", "row", "n_features"), ["zoom", "col", "row"]).select(
        "bundle_col", "bundle_row", "col", "row", "entry_pos", "n_features"
    )


def elevation_geojson(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the release again as GeoJSON, each building with its own properties, its elevation range and errors.

    Returns the features read back from the files: ``file, idx, property_names, properties, elevation_min, elevation_max, errors``.
    """
    r = Release(spark, folder)
    out = out or scratch_path(spark, "geojson")
    source = candidate_lines(r.inputs.footprint_sources, r.lines).select("file", "idx", stripped_text(F.col("line")).alias("source"))
    features = r.footprints.select("file", "idx", "rings").join(r.attributes, ["file", "idx"]).join(source, ["file", "idx"])
    return read_features(write_features(features, out), out)


def validate_tile_tree(spark: SparkSession, folder: str, tree: str | None = None) -> DataFrame:
    """Check a gzipped tile tree against its inputs; writes the tree first when none is given.

    Returns ``zoom, col, row, n_expected, n_found, status`` per tile.
    """
    from terrasum.plans.validation import read_tile_tree, validate_tile_tree as compare

    r = Release(spark, folder)
    if tree is None:
        tree = scratch_path(spark, "validated-tiles")
        write_tree(r.vector_tiles(), tree, compress=True)
    return compare(r.zoom_pairs(), r.attributes, read_tile_tree(spark, tree))

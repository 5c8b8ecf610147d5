"""Web Mercator tiling of footprints: keys, extents, pyramids, bundles and vector tiles.

Footprints are projected once (``merc`` rings in metres) and covered exactly on the
zoom grid, so each building carries the array of tiles it shares positive area
with.  Keeping that array on the building row makes per-building de-duplication
free: moving tiles up the pyramid is an ``array_distinct`` of shifted keys inside
the row, and only the final per-tile count shuffles (with map-side partial
aggregation).  Tiles are encoded by streaming rows partitioned by tile key and
sorted within partitions (``mapInArrow``); a tile's features must meet in one
task because the tile is one blob, and its size is bounded by the density of
buildings in ~1.2 km at zoom 15, not by the size of the data.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from terrasum.functions.geometry import WORLD_HALF, each, reproject_rings, tile_width, with_polygon_cover, zoom_grid
from terrasum.functions.mvt import POLYGON, LayerBuilder, encode_tile, polygon_geometry
from terrasum.session import deal_out

DEFAULT_ZOOM = 15
EXTENT = 4096
BUILDINGS_LAYER = "buildings"


def with_mercator(df: DataFrame, rings_col: str = "rings", out_col: str = "merc") -> DataFrame:
    return df.withColumn(out_col, reproject_rings(F.col(rings_col)))


def with_zoom_tiles(df: DataFrame, zoom: int = DEFAULT_ZOOM, merc_col: str = "merc", out_col: str = "ztiles") -> DataFrame:
    """Add ``out_col``: in-bounds zoom tiles ``array<struct<col int, row int>>`` a projected polygon overlaps."""
    covered = with_polygon_cover(df, merc_col, zoom_grid(zoom), "_z")
    last = 2**zoom - 1
    return covered.withColumn(
        out_col,
        F.transform(
            F.filter("_z", lambda t: (t["i"] >= 0) & (t["i"] <= last) & (t["j"] >= 0) & (t["j"] <= last)),
            lambda t: F.struct(t["i"].cast("int").alias("col"), t["j"].cast("int").alias("row")),
        ),
    ).drop("_z")


def zoom_pairs(df: DataFrame, zoom: int = DEFAULT_ZOOM, tiles_col: str = "ztiles") -> DataFrame:
    """``file, idx, zoom, col, row``: one row per building and tile."""
    return each(df, F.col(tiles_col), "t").select(
        "file", "idx", F.lit(zoom).alias("zoom"), F.col("t.col").alias("col"), F.col("t.row").alias("row")
    )


def tile_extent(zoom: Column, col: Column, row: Column) -> dict[str, Column]:
    """Extent columns of tile keys in Web Mercator metres."""
    w = F.lit(2 * WORLD_HALF) / F.pow(F.lit(2.0), zoom)
    xmin = F.lit(-WORLD_HALF) + col * w
    ymax = F.lit(WORLD_HALF) - row * w
    return {"xmin": xmin, "ymin": ymax - w, "xmax": xmin + w, "ymax": ymax}


def with_tile_extent(tiles: DataFrame) -> DataFrame:
    ext = tile_extent(F.col("zoom"), F.col("col"), F.col("row"))
    return tiles.select("zoom", "col", "row", *[v.alias(k) for k, v in ext.items()])


def group_by_tile(pairs: DataFrame) -> DataFrame:
    """``zoom, col, row, n_features, members``: non-empty tiles with sorted distinct members."""
    return pairs.groupBy("zoom", "col", "row").agg(
        F.array_sort(F.collect_set(F.struct("file", "idx"))).alias("members")
    ).withColumn("n_features", F.size("members").cast("long")).select("zoom", "col", "row", "n_features", "members")


def pyramid_up(pairs: DataFrame, distinct: bool = False) -> DataFrame:
    """Move keyed rows one zoom level up to ``(col >> 1, row >> 1)``; duplicates kept unless ``distinct``."""
    up = pairs.withColumn("zoom", F.col("zoom") - 1).withColumn("col", F.shiftright("col", 1)).withColumn(
        "row", F.shiftright("row", 1)
    )
    return up.dropDuplicates() if distinct else up


def ancestor_tiles(tiles_col: str, from_zoom: int, to_zoom: int) -> Column:
    """Distinct ancestors at ``to_zoom`` of a building's tiles at ``from_zoom``."""
    k = from_zoom - to_zoom
    return F.array_distinct(
        F.transform(
            tiles_col,
            lambda t: F.struct(
                F.lit(to_zoom).alias("zoom"),
                F.shiftright(t["col"], k).alias("col"),
                F.shiftright(t["row"], k).alias("row"),
            ),
        )
    )


def pyramid_counts(buildings: DataFrame, zoom: int = DEFAULT_ZOOM, min_zoom: int = 0, tiles_col: str = "ztiles") -> DataFrame:
    """``zoom, col, row, n_features`` for every level from ``zoom`` down to ``min_zoom``.

    Each building contributes its distinct ancestor keys per level, so it is
    counted once per tile however many of its child tiles fall under it.
    """
    levels = F.flatten(F.array(*[ancestor_tiles(tiles_col, zoom, z) for z in range(zoom, min_zoom - 1, -1)]))
    keys = each(buildings, levels, "k").select("k.zoom", "k.col", "k.row")
    return keys.groupBy("zoom", "col", "row").agg(F.count("*").alias("n_features"))


def _spread_bits(c: Column) -> Column:
    x = c.cast("long")
    for shift, mask in (
        (16, 0x0000FFFF0000FFFF),
        (8, 0x00FF00FF00FF00FF),
        (4, 0x0F0F0F0F0F0F0F0F),
        (2, 0x3333333333333333),
        (1, 0x5555555555555555),
    ):
        x = (x.bitwiseOR(F.shiftleft(x, shift))).bitwiseAND(F.lit(mask))
    return x


def morton(col: Column, row: Column) -> Column:
    """Z-order code interleaving ``col`` (even bits) and ``row`` (odd bits)."""
    return _spread_bits(col).bitwiseOR(F.shiftleft(_spread_bits(row), 1))


def bundle_tiles(tiles: DataFrame) -> DataFrame:
    """Ancestor bundle ``zoom % 8`` levels up and Morton position of each tile within it."""
    offset = F.col("zoom") % 8
    out = (
        tiles.select("zoom", "col", "row")
        .withColumn("bundle_zoom", (F.col("zoom") - offset).cast("int"))
        .withColumn("bundle_col", F.expr("shiftright(col, zoom % 8)").cast("int"))
        .withColumn("bundle_row", F.expr("shiftright(row, zoom % 8)").cast("int"))
        .withColumn("morton", morton(F.col("col"), F.col("row")))
    )
    w = Window.partitionBy("bundle_zoom", "bundle_col", "bundle_row").orderBy("morton")
    return out.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))


def top_tiles(tiles: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` tiles with most features, ranked; ties by smaller col, then row."""
    top = tiles.orderBy(F.desc("n_features"), "col", "row").limit(k)
    w = Window.orderBy(F.desc("n_features"), "col", "row")
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


# --------------------------------------------------------------------------- encoding

TILE_SCHEMA = T.StructType(
    [
        T.StructField("zoom", T.IntegerType()),
        T.StructField("col", T.IntegerType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("n_features", T.LongType()),
        T.StructField("mvt", T.BinaryType()),
    ]
)


def quantized(merc_col: str, zoom: Column, col: Column, row: Column, extent: int = EXTENT) -> Column:
    """Rings in integer tile coordinates, y measured down from the tile's top."""
    ext = tile_extent(zoom, col, row)
    w = ext["xmax"] - ext["xmin"]
    return F.transform(
        merc_col,
        lambda r: F.transform(
            r,
            lambda p: F.array(
                F.bround((p[0] - ext["xmin"]) / w * extent).cast("long"),
                F.bround((ext["ymax"] - p[1]) / w * extent).cast("long"),
            ),
        ),
    )


def _attrs(errors, lo, hi) -> dict:
    return {
        "errors": "" if errors is None else str(errors),
        "elevation_min": None if lo is None else float(lo),
        "elevation_max": None if hi is None else float(hi),
    }


def _encode_building_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream rows sorted by tile, then ``(file, idx)``; emit one encoded tile per key.

    A tile may span Arrow batches; only the current tile's features are held. Buildings that collapse in
    tile coordinates are no features, so they are not counted either.
    """
    out = {"zoom": [], "col": [], "row": [], "n_features": [], "mvt": []}
    key = None
    layer = None

    def flush():
        out["zoom"].append(key[0])
        out["col"].append(key[1])
        out["row"].append(key[2])
        out["n_features"].append(len(layer.features))
        out["mvt"].append(encode_tile([layer]))

    for batch in batches:
        d = batch.to_pydict()
        for k in range(batch.num_rows):
            this = (d["zoom"][k], d["col"][k], d["row"][k])
            if this != key:
                if key is not None:
                    flush()
                key, layer = this, LayerBuilder(BUILDINGS_LAYER, EXTENT)
            layer.add(
                POLYGON,
                polygon_geometry(json.loads(d["q"][k])),
                _attrs(d["errors"][k], d["elevation_min"][k], d["elevation_max"][k]),
            )
        if len(out["zoom"]) >= 256:
            yield pa.RecordBatch.from_pydict(out, schema=_TILE_ARROW)
            out = {k: [] for k in out}
    if key is not None:
        flush()
    if out["zoom"]:
        yield pa.RecordBatch.from_pydict(out, schema=_TILE_ARROW)


_TILE_ARROW = pa.schema(
    [
        ("zoom", pa.int32()),
        ("col", pa.int32()),
        ("row", pa.int32()),
        ("n_features", pa.int64()),
        ("mvt", pa.binary()),
    ]
)


def build_vector_tiles(features: DataFrame, zoom: int = DEFAULT_ZOOM) -> DataFrame:
    """Encode buildings into one vector tile per non-empty key.

    ``features`` has ``file, idx, merc, ztiles, errors (string), elevation_min,
    elevation_max``.  Returns ``zoom, col, row, n_features, mvt``.
    """
    keyed = each(features, F.col("ztiles"), "t").select(
        F.lit(zoom).alias("zoom"),
        F.col("t.col").alias("col"),
        F.col("t.row").alias("row"),
        "file",
        "idx",
        "errors",
        "elevation_min",
        "elevation_max",
        F.to_json(quantized("merc", F.lit(zoom), F.col("t.col"), F.col("t.row"))).alias("q"),
    )
    ordered = deal_out(keyed, "zoom", "col", "row").sortWithinPartitions("zoom", "col", "row", "file", "idx")
    return ordered.mapInArrow(_encode_building_tiles, TILE_SCHEMA)

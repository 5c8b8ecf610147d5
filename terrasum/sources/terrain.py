"""Gzipped elevation tiles: the raster index and the chunk table.

A terrain file holds an ``n x n`` grid of big-endian int16 metres, north row
first, gzipped; NoData is -32768.  Its key comes from the path of its south-west
corner (``N51/N51W120.hgt.gz``): ``col = lon + 180``, ``row = 89 - lat``.
Neighbouring tiles share their edge samples, so sample ``(i, j)`` of tile
``(col, row)`` has the global index ``gx = col*(n-1) + i``, ``gy = row*(n-1) + j``.

Decoding is the one step that needs Python: each file is gunzipped once on an
executor (``mapInArrow``) and cut into square chunks of ``chunk x chunk`` samples
stored as ``array<smallint>`` (NoData as null).  Lookups join footprint cells to
the chunks they need and index into the array, so the raster is never exploded
to one row per sample on the hot path.
"""

from __future__ import annotations

import gzip
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from terrasum.session import materialize

NODATA = -32768
DEFAULT_CHUNK = 32
_PATH_RX = r"([NS])(\d{2})([EW])(\d{3})\.hgt\.gz$"

INDEX_SCHEMA = "path string, n int, n_nodata bigint, error string"
TERRAIN_SCHEMA = f"{INDEX_SCHEMA}, cx int, cy int, cells array<smallint>"
_INDEX_FIELDS = pa.schema([("path", pa.string()), ("n", pa.int32()), ("n_nodata", pa.int64()), ("error", pa.string())])
_TERRAIN_FIELDS = pa.schema([*_INDEX_FIELDS, ("cx", pa.int32()), ("cy", pa.int32()), ("cells", pa.list_(pa.int16()))])


def tile_col(path: Column) -> Column:
    lon = F.regexp_extract(path, _PATH_RX, 4).try_cast("int")
    sign = F.when(F.regexp_extract(path, _PATH_RX, 3) == "W", -1).otherwise(1)
    return (sign * lon + 180).cast("int")


def tile_row(path: Column) -> Column:
    lat = F.regexp_extract(path, _PATH_RX, 2).try_cast("int")
    sign = F.when(F.regexp_extract(path, _PATH_RX, 1) == "S", -1).otherwise(1)
    return (F.lit(89) - sign * lat).cast("int")


def tile_name(col: Column, row: Column) -> Column:
    """``N51W120``-style name of the tile whose south-west corner is ``(col-180, 89-row)``."""
    lat = F.lit(89) - row
    lon = col - F.lit(180)
    return F.format_string(
        "%s%02d%s%03d",
        F.when(lat >= 0, "N").otherwise("S"),
        F.abs(lat),
        F.when(lon >= 0, "E").otherwise("W"),
        F.abs(lon),
    )


def tile_path(col: Column, row: Column) -> Column:
    """``{N|S}dd/{N|S}dd{E|W}ddd.hgt.gz`` for a tile key."""
    name = tile_name(col, row)
    return F.concat(F.substring(name, 1, 3), F.lit("/"), name, F.lit(".hgt.gz"))


def decode_hgt(content: bytes) -> tuple[np.ndarray | None, str | None]:
    """Gunzip one terrain file into an ``n x n`` int16 grid, or an error message."""
    try:
        raw = gzip.decompress(content)
    except (EOFError, OSError, zlib.error) as exc:
        return None, f"unreadable: {exc}"
    half = len(raw) // 2
    n = math.isqrt(half)
    if len(raw) == 0 or len(raw) % 2 or n * n != half:
        return None, f"unreadable: {len(raw)} bytes is not an n x n int16 grid"
    return np.frombuffer(raw, dtype=">i2").reshape(n, n), None


def _decoded(chunk: int | None):
    """An index row for every file, followed by its chunks if ``chunk`` gives their size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _INDEX_FIELDS if chunk is None else _TERRAIN_FIELDS
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                grid, err = decode_hgt(content.as_py())
                row = {"path": path, "error": err}
                if grid is not None:
                    row |= {"n": int(grid.shape[0]), "n_nodata": int(np.count_nonzero(grid == NODATA))}
                yield pa.RecordBatch.from_pylist([row], schema)
                if grid is not None and chunk is not None:
                    chunks = chunks_of(grid, chunk)
                    size = len(chunks["cx"])
                    chunks |= {"path": pa.array([path] * size, pa.string()), "n": pa.array(np.full(size, grid.shape[0], np.int32))}
                    yield pa.RecordBatch.from_arrays([chunks.get(f.name, pa.nulls(size, f.type)) for f in schema], schema=schema)

    return run


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            grid, _ = decode_hgt(content.as_py())
            if grid is not None:
                z, n = np.unique(grid[grid != NODATA], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(z), pa.string()), pa.array(z.astype(np.float64)), pa.array(n.astype(np.int64))],
                    names=["path", "z", "n"],
                )


def chunks_of(grid: np.ndarray, chunk: int) -> dict[str, pa.Array]:
    n = grid.shape[0]
    m = -(-n // chunk)
    padded = np.full((m * chunk, m * chunk), NODATA, dtype=np.int16)
    padded[:n, :n] = grid
    # (cy, y, cx, x) -> (cy, cx, y, x): one row-major block per chunk
    blocks = padded.reshape(m, chunk, m, chunk).transpose(0, 2, 1, 3).reshape(m * m, chunk * chunk)
    values = blocks.reshape(-1)
    mask = values == NODATA
    offsets = np.arange(0, m * m * chunk * chunk + 1, chunk * chunk, dtype=np.int32)
    cells = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, mask=mask, type=pa.int16()))
    cy, cx = np.divmod(np.arange(m * m, dtype=np.int32), m)
    return {"cx": pa.array(cx), "cy": pa.array(cy), "cells": cells}


def one_file_per_task(terrain_files: DataFrame, n_files: int | None = None) -> DataFrame:
    """Spread terrain files so each Python task receives about one file per Arrow batch.

    A file is tens of megabytes, so batches of many rows would hold gigabytes.
    The row count of a Parquet table comes from its footers, so sizing the
    shuffle costs no scan.
    """
    n = terrain_files.count() if n_files is None else n_files
    return terrain_files.repartition(max(1, n), "path")


def _keyed(decoded: DataFrame) -> DataFrame:
    key = {"col": tile_col(F.col("path")), "row": tile_row(F.col("path"))}
    return decoded.select(*[c.alias(k) for k, c in key.items()], *decoded.columns)


def scan_terrain(terrain_files: DataFrame) -> DataFrame:
    """The raster index: ``col, row, path, n, n_nodata, error`` per terrain file.

    A file that does not gunzip completely, or whose size is not ``2*n*n``, gets
    a non-empty ``error`` and null measures instead of failing the job.
    """
    files = one_file_per_task(terrain_files.select("path", "content"))
    return _keyed(files.mapInArrow(_decoded(None), INDEX_SCHEMA))


def _delivered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        errors = [decode_hgt(content.as_py())[1] for content in batch.column("content")]
        kept = batch.drop_columns(["content"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(errors, pa.string())], names=[*kept.schema.names, "error"])


def scan_deliveries(updates: DataFrame) -> DataFrame:
    """Every delivery of a terrain file: ``update_id, col, row, path, published_at, error, used``.

    ``used`` marks the newest readable delivery of each path, equal times going to the larger ``update_id``.
    """
    listed = one_file_per_task(updates.select("update_id", "path", "published_at", "content"))
    scanned = materialize(_keyed(listed.mapInArrow(_delivered, "update_id bigint, path string, published_at timestamp, error string")), "deliveries")
    newest = scanned.where("error IS NULL").groupBy("path").agg(F.max(F.struct("published_at", "update_id"))["update_id"].alias("newest"))
    used = F.coalesce(F.col("update_id") == F.col("newest"), F.lit(False)).alias("used")
    return scanned.join(F.broadcast(newest), "path", "left").select("update_id", "col", "row", "path", "published_at", "error", used)  # at most 360 * 180 paths


def with_deliveries(terrain_files: DataFrame, updates: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``path, content`` of all terrain, used deliveries in place of earlier files or added to them."""
    used = F.broadcast(deliveries.where("used").select("path", "update_id"))  # at most 360 * 180 paths
    kept = terrain_files.select("path", "content").join(used, "path", "left_anti")
    return kept.union(updates.join(used, ["path", "update_id"], "left_semi").select("path", "content"))


def of_tiles(terrain_files: DataFrame, tiles: DataFrame) -> DataFrame:
    """The files of the given tiles (``col, row``)."""
    keyed = terrain_files.withColumns({"col": tile_col(F.col("path")), "row": tile_row(F.col("path"))})
    wanted = F.broadcast(tiles.select("col", "row").distinct())  # at most 360 * 180 tiles
    return keyed.join(wanted, ["col", "row"], "left_semi").select(terrain_files.columns)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            grid, _ = decode_hgt(content.as_py())
            if grid is not None:
                sides = {"west": grid[:, 0], "east": grid[:, -1], "north": grid[0], "south": grid[-1]}
                samples = pa.array([np.where(s == NODATA, None, s.astype(object)).tolist() for s in sides.values()], pa.list_(pa.int16()))
                yield pa.RecordBatch.from_arrays([pa.array([path] * 4), pa.array([len(grid)] * 4, pa.int32()), pa.array(list(sides)), samples], names=["path", "n", "side", "samples"])


def tile_edges(terrain_files: DataFrame) -> DataFrame:
    """``col, row, path, n, side, samples``: the samples along each side of every readable file, NoData as null.

    Sides are ``west``, ``east``, ``north`` and ``south``; samples run southwards or eastwards, corners included.
    """
    files = one_file_per_task(terrain_files.select("path", "content"))
    return _keyed(files.mapInArrow(_edges, "path string, n int, side string, samples array<smallint>"))


def load_terrain(terrain_files: DataFrame, chunk: int = DEFAULT_CHUNK, spread: bool = True) -> tuple[DataFrame, DataFrame]:
    """The raster index and the chunk table, from files decoded once and written as one table.

    Chunks are ``col, row, n, cx, cy, cells``.  ``cells`` is row-major, ``chunk x chunk``, padded with
    nulls past the tile edge; sample ``(i, j)`` is element ``(j % chunk) * chunk + i % chunk`` of chunk
    ``(i // chunk, j // chunk)``.  ``spread`` deals the files out over tasks; without it they stay where they are.
    """
    files = terrain_files.select("path", "content")
    files = one_file_per_task(files) if spread else files
    stored = materialize(_keyed(files.mapInArrow(_decoded(chunk), TERRAIN_SCHEMA)), "terrain")
    index = stored.filter("cx IS NULL").select("col", "row", "path", "n", "n_nodata", "error")
    return index, stored.filter("cx IS NOT NULL").select("col", "row", "n", "cx", "cy", "cells")


def terrain_values(terrain_files: DataFrame) -> DataFrame:
    """``col, row, path, z, n``: how often each value occurs in a readable file, counted where it is decoded."""
    files = one_file_per_task(terrain_files.select("path", "content"))
    return _keyed(files.mapInArrow(_values, "path string, z double, n bigint"))


def chunk_samples(chunks: DataFrame, chunk: int = DEFAULT_CHUNK, keep_nodata: bool = False) -> DataFrame:
    """Explode chunks to samples ``col, row, n, i, j, gx, gy, z`` (NoData dropped unless kept)."""
    exploded = chunks.select("col", "row", "n", "cx", "cy", F.posexplode("cells").alias("pos", "v"))
    i = F.col("cx") * chunk + F.col("pos") % chunk
    j = F.col("cy") * chunk + (F.col("pos") / chunk).cast("int")
    out = exploded.select(
        "col",
        "row",
        "n",
        i.cast("int").alias("i"),
        j.cast("int").alias("j"),
        F.col("v").cast("double").alias("z"),
    ).filter((F.col("i") < F.col("n")) & (F.col("j") < F.col("n")))
    if not keep_nodata:
        out = out.filter(F.col("z").isNotNull())
    n1 = F.col("n") - 1
    return out.select(
        "col",
        "row",
        "n",
        "i",
        "j",
        (F.col("col").cast("long") * n1 + F.col("i")).alias("gx"),
        (F.col("row").cast("long") * n1 + F.col("j")).alias("gy"),
        "z",
    )

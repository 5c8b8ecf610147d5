"""Reading the lines of listed footprint files in file order.

Lines arrive as a landed table ``(uri, entry, entry_no, offset, line)``.  A plain
``.geojson``/``.json`` file contributes all its lines; a ``.zip`` contributes only
its first entry.  Rows landed twice collapse to one.  ``line_no`` is the rank by
offset within the file, computed per block of the file and offset by the counts of
the earlier blocks, so no file has to sit in one task however large it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from terrasum.session import deal_out
from terrasum.sources.manifest import scan_manifest

# Offsets per numbering block: one window partition holds one block of one file.
DEFAULT_BLOCK_BYTES = 1 << 20


def listed_lines(manifest: DataFrame, lines: DataFrame, formats=("text", "zip")) -> DataFrame:
    """Lines of listed files of the given formats, first zip entry only, copies dropped.

    Returns ``uri, file, format, entry, offset, line`` with one row per
    ``(uri, offset)``.  The manifest has one row per listed file, so the join
    stays a lookup; adaptive execution broadcasts it when it is small and splits
    the partitions of a hot file when it is not.
    """
    files = manifest.filter(F.col("format").isin(*formats)).select("uri", "file", "format")
    joined = lines.join(files, "uri")
    joined = joined.filter((F.col("format") != "zip") | (F.col("entry_no") == 0))
    return joined.select("uri", "file", "format", "entry", "offset", "line")


def rank_in_file(
    df: DataFrame,
    file_col: str = "file",
    order_col: str = "offset",
    out_col: str = "line_no",
    block_bytes: int = DEFAULT_BLOCK_BYTES,
) -> DataFrame:
    """Rank rows from 1 by ``order_col`` within ``file_col``, dropping exact copies.

    Rows equal in ``(file, offset)`` are copies and are kept once.  The rank is
    the same for any input split or partitioning: it is the number of distinct
    offsets before the row in its file, assembled from block-local ranks plus a
    running sum of block sizes.
    """
    block = F.floor(F.col(order_col) / F.lit(block_bytes)).cast("long")
    staged = deal_out(df.withColumn("_block", block), file_col, "_block")
    in_block = Window.partitionBy(file_col, "_block").orderBy(order_col)
    copies = Window.partitionBy(file_col, "_block", order_col).orderBy(F.lit(0))
    staged = (
        staged.withColumn("_local", F.dense_rank().over(in_block))
        .withColumn("_copy", F.row_number().over(copies))
        .filter("_copy = 1")
        .drop("_copy")
    )
    sizes = staged.groupBy(file_col, "_block").agg(F.max("_local").alias("_size"))
    before = Window.partitionBy(file_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.withColumn("_base", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    return (
        staged.join(bases, [file_col, "_block"])
        .withColumn(out_col, (F.col("_base") + F.col("_local")).cast("long"))
        .drop("_block", "_local", "_base")
    )


def scan_geojson(sources: DataFrame, lines: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Lines of plain ``.geojson``/``.json`` files: ``file, offset, line_no, line``."""
    manifest = scan_manifest(sources)
    picked = listed_lines(manifest, lines, formats=("text",))
    ranked = rank_in_file(picked, block_bytes=block_bytes)
    return ranked.select("file", "offset", "line_no", "line")


def scan_geojson_zip(sources: DataFrame, lines: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Lines of the first entry of each ``.zip``: ``file, entry, offset, line_no, line``."""
    manifest = scan_manifest(sources)
    picked = listed_lines(manifest, lines, formats=("zip",))
    ranked = rank_in_file(picked, block_bytes=block_bytes)
    return ranked.select("file", "entry", "offset", "line_no", "line")


# DuckDB statements of the line scans over the raw tables.
TEXT_LINES_SQL = r"""
WITH listed AS (
  SELECT DISTINCT uri FROM footprint_sources WHERE uri LIKE '%.geojson' OR uri LIKE '%.json'
), picked AS (
  SELECT DISTINCT l.uri, l."offset", l.line FROM footprint_lines l JOIN listed USING (uri)
)
SELECT regexp_replace(uri, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*', '') AS file,
       "offset",
       row_number() OVER (PARTITION BY uri ORDER BY "offset") AS line_no,
       line
FROM picked
"""

ZIP_LINES_SQL = r"""
WITH listed AS (
  SELECT DISTINCT uri FROM footprint_sources WHERE uri LIKE '%.zip'
), picked AS (
  SELECT DISTINCT l.uri, l.entry, l."offset", l.line
  FROM footprint_lines l JOIN listed USING (uri) WHERE l.entry_no = 0
)
SELECT regexp_replace(uri, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*', '') AS file,
       entry,
       "offset",
       row_number() OVER (PARTITION BY uri ORDER BY "offset") AS line_no,
       line
FROM picked
"""

"""Picking GeoJSON Feature lines out of footprint text and parsing their polygon.

A line is a *candidate* when, ignoring a leading byte-order mark and surrounding
white space, it contains the Feature type text (``"type"``, optional spaces, ``:``,
optional spaces, ``"Feature"``).  Each candidate gets an ``idx`` from 1 in file
order before any check, so rejected lines leave gaps in the numbering.  A
candidate is classified as

* ``several_features`` - the line holds more than one Feature object,
* ``bad_json``         - the line is not one complete JSON object,
* ``not_polygon``      - its geometry is not a Polygon,
* ``polygon``          - otherwise; the rings are parsed as ``[lon, lat]`` pairs.

In a collection that is written one feature to a line, all but the last line end with
the comma between list items. ``list_items`` accepts that comma as no part of the object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from terrasum.sources.lines import DEFAULT_BLOCK_BYTES, listed_lines, rank_in_file
from terrasum.sources.manifest import scan_manifest

FEATURE_TEXT = r'"type" *: *"Feature"'
RINGS_TYPE = "array<array<array<double>>>"
# A coordinate array: numbers, signs, commas, brackets.
_COORDS_TEXT = r'"coordinates"\s*:\s*(\[[-+0-9.eE,\s\[\]]*\])'


def stripped_text(line: F.Column) -> F.Column:
    """The line without a leading byte-order mark and surrounding white space."""
    space = " \t\n\x0b\f\r"
    return F.rtrim(F.ltrim(line, F.lit("\ufeff" + space)), F.lit(space))


def is_candidate(text: F.Column) -> F.Column:
    return text.rlike(FEATURE_TEXT)


def polygon_wkt_from_text(coords_text: F.Column) -> F.Column:
    """WKT of a GeoJSON polygon coordinate array, numbers kept exactly as written."""
    s = F.when(coords_text.rlike(r"\s"), F.regexp_replace(coords_text, r"\s+", "")).otherwise(coords_text)
    s = F.substring(s, F.lit(4), F.length(s) - 6)  # without the outer brackets
    for old, new in ((",", " "), ("]] [[", "), ("), ("] [", ", ")):
        s = F.replace(s, F.lit(old), F.lit(new))
    return F.concat(F.lit("POLYGON (("), s, F.lit("))"))


def polygon_wkt_from_rings(rings: F.Column) -> F.Column:
    """WKT of parsed rings, numbers printed from the doubles."""
    ring_text = F.transform(
        rings,
        lambda r: F.concat(
            F.lit("("),
            F.array_join(F.transform(r, lambda p: F.concat_ws(" ", p.cast("array<string>"))), ", "),
            F.lit(")"),
        ),
    )
    return F.concat(F.lit("POLYGON ("), F.array_join(ring_text, ", "), F.lit(")"))


def classify_candidates(cands: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``kind``, ``rings``, ``n_rings``, ``n_points`` and ``geom_wkt`` to candidate lines."""
    text = F.col(text_col)
    # in brackets, anything before or behind the object breaks the list or adds to it
    whole = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<geometry string>>")
    df = cands.withColumn("_whole", whole)
    complete = text.startswith("{") & F.coalesce(F.size("_whole") == 1, F.lit(False))
    geometry = F.from_json(F.get("_whole", F.lit(0))["geometry"], "type string, coordinates string")
    df = df.withColumn("_geometry", geometry)
    several = F.regexp_count(text, F.lit(FEATURE_TEXT)) > 1
    is_polygon = F.coalesce(F.col("_geometry.type") == "Polygon", F.lit(False))
    kind = (
        F.when(several, "several_features")
        .when(~complete, "bad_json")
        .when(~is_polygon, "not_polygon")
        .otherwise("polygon")
    )
    df = df.withColumn("kind", kind)
    rings = F.when(
        F.col("kind") == "polygon", F.from_json(F.col("_geometry.coordinates"), RINGS_TYPE)
    )
    df = df.withColumn("rings", rings)
    # counted as text, so that a coordinate that is no number does not hide the others
    written = F.when(F.col("kind") == "polygon", F.from_json(F.col("_geometry.coordinates"), "array<array<string>>"))
    df = df.withColumn("_written", written)
    n_points = F.aggregate(F.col("_written"), F.lit(0), lambda acc, r: acc + F.coalesce(F.size(r), F.lit(0)))
    # parsing may rewrite numbers, so the text comes from the line: the array that holds these rings
    # where the key occurs once and nothing is escaped, that is the only array there
    only = (F.regexp_count(text, F.lit("coordinates")) == 1) & ~F.contains(text, F.lit("\\"))
    single = F.regexp_extract(text, _COORDS_TEXT, 1)
    arrays = F.regexp_extract_all(text, F.lit(_COORDS_TEXT), F.lit(1))
    found = F.get(F.filter(arrays, lambda a: F.from_json(a, RINGS_TYPE) == F.col("rings")), F.lit(0))
    parsed = F.col("_geometry.coordinates")
    written_so = F.contains(text, F.concat(F.lit('"coordinates":'), parsed))
    df = df.withColumn("_text", F.when(only, single).when(written_so, parsed).otherwise(found))
    coords_text = F.col("_text")
    wkt = F.when(
        F.col("rings").isNotNull(),
        F.when(coords_text != "", polygon_wkt_from_text(coords_text)).otherwise(
            polygon_wkt_from_rings(F.col("rings"))
        ),
    )
    return (
        df.withColumn("n_rings", F.when(F.col("kind") == "polygon", F.coalesce(F.size("_written"), F.lit(0))).cast("int"))
        .withColumn("n_points", F.when(F.col("kind") == "polygon", F.coalesce(n_points, F.lit(0))).cast("int"))
        .withColumn("geom_wkt", wkt)
        .drop("_whole", "_geometry", "_written", "_text")
    )


def candidate_lines(
    sources: DataFrame, lines: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES, list_items: bool = False
) -> DataFrame:
    """Numbered, classified candidates of every listed, readable file.

    Columns: ``file, offset, idx, line, kind, rings, n_rings, n_points, geom_wkt``.
    """
    manifest = scan_manifest(sources)
    picked = listed_lines(manifest, lines).filter(is_candidate(F.col("line")))
    numbered = rank_in_file(picked, out_col="idx", block_bytes=block_bytes)
    text = stripped_text(F.col("line"))
    if list_items:
        text = F.when(text.endswith(","), F.left(text, F.length(text) - 1)).otherwise(text)
    return classify_candidates(numbered.withColumn("text", text)).select(
        "file", "offset", "idx", "line", "kind", "rings", "n_rings", "n_points", "geom_wkt"
    )


def extract_features(sources: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per candidate: ``file, offset, kind, n_rings, n_points``."""
    return candidate_lines(sources, lines).select("file", "offset", "kind", "n_rings", "n_points")


def number_features(
    sources: DataFrame, lines: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES
) -> DataFrame:
    """One row per candidate with its stable number: ``file, offset, idx``."""
    manifest = scan_manifest(sources)
    picked = listed_lines(manifest, lines)
    picked = picked.filter(is_candidate(F.col("line")))
    return rank_in_file(picked, out_col="idx", block_bytes=block_bytes).select("file", "offset", "idx")


# DuckDB statement numbering Feature candidates over the raw tables.
FEATURE_NUMBERS_SQL = r"""
WITH listed AS (
  SELECT DISTINCT uri,
         CASE WHEN uri LIKE '%.zip' THEN 'zip' ELSE 'text' END AS format
  FROM footprint_sources
  WHERE uri LIKE '%.zip' OR uri LIKE '%.geojson' OR uri LIKE '%.json'
), picked AS (
  SELECT DISTINCT l.uri, l."offset"
  FROM footprint_lines l JOIN listed USING (uri)
  WHERE (format = 'text' OR l.entry_no = 0)
    AND regexp_matches(l.line, '"type" *: *"Feature"')
)
SELECT regexp_replace(uri, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*', '') AS file,
       "offset",
       row_number() OVER (PARTITION BY uri ORDER BY "offset") AS idx
FROM picked
"""

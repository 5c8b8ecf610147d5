"""Footprint file listing: one row per distinct file with its format."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

UNSUPPORTED = "unsupported_format"


def uri_path(uri: F.Column) -> F.Column:
    """The path of a URI, without scheme and host (``https://h/a/b.zip`` -> ``/a/b.zip``)."""
    return F.regexp_replace(uri, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*", "")


def file_format(uri: F.Column) -> F.Column:
    """Format chosen by the case-sensitive suffix: ``zip``, ``text`` or null."""
    return (
        F.when(uri.endswith(".zip"), F.lit("zip"))
        .when(uri.endswith(".geojson") | uri.endswith(".json"), F.lit("text"))
        .otherwise(F.lit(None).cast("string"))
    )


def scan_manifest(sources: DataFrame, check_collisions: bool = True) -> DataFrame:
    """Resolve a file listing into ``uri, file, format, error, last_listed_at``.

    Repeated and re-listed rows collapse to one row per uri.  Two distinct uris
    that share a path would make ``file`` ambiguous, so that is an error for the
    whole job (checked with a one-row aggregate, not a collect of the listing).
    """
    manifest = (
        sources.groupBy("uri")
        .agg(F.max("listed_at").alias("last_listed_at"))
        .select(
            "uri",
            uri_path(F.col("uri")).alias("file"),
            file_format(F.col("uri")).alias("format"),
            "last_listed_at",
        )
        .withColumn(
            "error",
            F.when(F.col("format").isNull(), F.lit(UNSUPPORTED)).otherwise(F.lit(None).cast("string")),
        )
        .select("uri", "file", "format", "error", "last_listed_at")
    )
    if check_collisions:
        clash = (
            manifest.groupBy("file")
            .agg(F.count("*").alias("n"), F.min("uri").alias("a"), F.max("uri").alias("b"))
            .filter("n > 1")
            .limit(1)
            .collect()
        )
        if clash:
            row = clash[0]
            raise ValueError(f"two listed files share the path {row.file!r}: {row.a!r} and {row.b!r}")
    return manifest


# DuckDB statement of the resolved listing over the raw ``footprint_sources`` table.
MANIFEST_SQL = r"""
SELECT uri,
       regexp_replace(uri, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*', '') AS file,
       CASE WHEN uri LIKE '%.zip' THEN 'zip'
            WHEN uri LIKE '%.geojson' OR uri LIKE '%.json' THEN 'text' END AS format,
       CASE WHEN NOT (uri LIKE '%.zip' OR uri LIKE '%.geojson' OR uri LIKE '%.json')
            THEN 'unsupported_format' END AS error,
       max(listed_at) AS last_listed_at
FROM footprint_sources
GROUP BY uri
"""

"""Footprint ingest: listed files in, valid polygons and quarantined rejects out."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from terrasum.functions.geometry import envelope
from terrasum.functions.validity import validity_reason
from terrasum.operators.zonal import with_terrain_tiles
from terrasum.session import materialize
from terrasum.sources.features import candidate_lines
from terrasum.sources.lines import DEFAULT_BLOCK_BYTES
from terrasum.sources.manifest import UNSUPPORTED, scan_manifest


class FootprintIngest:
    """Candidates, valid footprints and rejects of one footprint release.

    ``candidates`` is shared by both outputs; with ``keep_candidates`` it is
    written once, so a job that writes footprints and rejects parses every line
    and checks every polygon once, and footprints are read from there.  ``list_items`` accepts features that end with
    the comma of a list, as in collection files.  ``keep_text`` keeps the polygons as text (``geom_wkt``) too.
    """

    def __init__(
        self,
        sources: DataFrame,
        lines: DataFrame,
        block_bytes: int = DEFAULT_BLOCK_BYTES,
        keep_candidates: bool = False,
        list_items: bool = True,
        keep_text: bool = True,
    ):
        self.sources = sources
        self.lines = lines
        cands = candidate_lines(sources, lines, block_bytes=block_bytes, list_items=list_items)
        cands = cands.withColumn(
            "reason",
            F.when(F.col("kind") == "polygon", validity_reason(F.col("rings"))).otherwise(F.col("kind")),
        )
        # only rejects show their line, and only valid polygons have a place
        cands = cands.withColumns(
            {"line": F.when(F.col("reason").isNotNull(), F.col("line")), "rings": F.when(F.col("reason").isNull(), F.col("rings"))}
        ).drop("offset", "n_rings", "n_points")
        cands = cands if keep_text else cands.drop("geom_wkt")
        cands = with_terrain_tiles(cands.withColumn("bbox", envelope(F.col("rings"))))
        # written once when both footprints and rejects are needed, so lines are
        # parsed and polygons checked a single time
        self.candidates = materialize(cands, "candidates") if keep_candidates else cands

    def validity(self) -> DataFrame:
        """Every polygon candidate: ``file, idx, valid, reason``."""
        return self.candidates.filter(F.col("kind") == "polygon").select(
            "file", "idx", F.col("reason").isNull().alias("valid"), "reason"
        )

    def footprints(self) -> DataFrame:
        """Valid polygons: ``file, idx, rings, geom_wkt, bbox`` and ``tiles``, the terrain tiles they overlap."""
        return self.candidates.filter(F.col("reason").isNull()).drop("line", "kind", "reason")

    def rejects(self) -> DataFrame:
        """Quarantined lines ``file, idx, reason, raw``, plus one row per unsupported file."""
        bad = self.candidates.filter(F.col("reason").isNotNull()).select(
            "file", "idx", "reason", F.col("line").alias("raw")
        )
        unsupported = (
            scan_manifest(self.sources, check_collisions=False)
            .filter(F.col("error") == UNSUPPORTED)
            .select(
                "file",
                F.lit(None).cast("long").alias("idx"),
                F.lit(UNSUPPORTED).alias("reason"),
                F.lit(None).cast("string").alias("raw"),
            )
        )
        return bad.unionByName(unsupported)

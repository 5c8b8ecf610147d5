"""One footprint release and its terrain: the shared, lazily built stages of every job.

``Release`` wires the sources, the footprint ingest, the terrain join and the
tiling stages together.  Stages that several branches of one job read (the valid
footprints, the raster index, the per-building summaries) are written once below
``spark.checkpoint.dir`` and read back, which cuts their lineage: a lost executor
then re-reads a table instead of re-parsing the release.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from terrasum.operators.tiles import DEFAULT_ZOOM, build_vector_tiles, with_mercator, with_zoom_tiles, zoom_pairs
from terrasum.operators.zonal import TerrainJoin
from terrasum.plans.footprints import FootprintIngest
from terrasum.session import materialize
from terrasum.sources.lines import DEFAULT_BLOCK_BYTES
from terrasum.sources.tables import Inputs
from terrasum.sources.terrain import load_terrain, of_tiles, scan_terrain


def tile_attributes(summaries: DataFrame) -> DataFrame:
    """Summaries as tiles carry them: ``file, idx, errors`` (joined text)``, elevation_min, elevation_max``."""
    return summaries.select("file", "idx", F.array_join("errors", ", ").alias("errors"), "elevation_min", "elevation_max")


class Release:
    """Stages of the footprint-and-terrain job over the tables in ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        zoom: int = DEFAULT_ZOOM,
        block_bytes: int = DEFAULT_BLOCK_BYTES,
        lines: DataFrame | None = None,
        keep_text: bool = False,
    ):
        self.spark = spark
        self.inputs = Inputs(spark, folder)
        self.zoom = zoom
        self.block_bytes = block_bytes
        self._lines = lines
        self._keep_text = keep_text

    @property
    def lines(self) -> DataFrame:
        return self._lines if self._lines is not None else self.inputs.footprint_lines

    @cached_property
    def ingest(self) -> FootprintIngest:
        return FootprintIngest(
            self.inputs.footprint_sources, self.lines, block_bytes=self.block_bytes, keep_candidates=True, keep_text=self._keep_text
        )

    @cached_property
    def footprints(self) -> DataFrame:
        """Valid footprints ``file, idx, rings, bbox, tiles``, and ``geom_wkt`` if asked for, read from the written candidates."""
        return self.ingest.footprints()

    @cached_property
    def grid(self) -> TerrainJoin:
        """Footprints keyed to terrain tiles; no terrain file is read for that."""
        return TerrainJoin(self.footprints)

    def _needed_files(self) -> DataFrame:
        """Terrain files of the tiles that footprints overlap."""
        return of_tiles(self.inputs.terrain_files, self.grid.needed_tiles())

    @cached_property
    def indexed(self) -> TerrainJoin:
        """Footprints and the index of the terrain they overlap, for lookups that need no samples."""
        return TerrainJoin(self.footprints, materialize(scan_terrain(self._needed_files()), "raster-index"))

    @cached_property
    def terrain(self) -> TerrainJoin:
        """Footprints and the samples of the terrain they overlap; no other file is decoded."""
        return TerrainJoin(self.footprints, *load_terrain(self._needed_files()))

    @cached_property
    def all_terrain(self) -> TerrainJoin:
        """Footprints and the index of all terrain, for lookups that go beyond the tiles they overlap."""
        return TerrainJoin(self.footprints, materialize(scan_terrain(self.inputs.terrain_files), "raster-index"))

    @cached_property
    def summaries(self) -> DataFrame:
        """``file, idx, n_cells, elevation_min, elevation_max, errors`` per valid footprint."""
        return materialize(self.terrain.summaries(), "summaries")

    @cached_property
    def attributes(self) -> DataFrame:
        """Tile attributes: ``file, idx, errors`` (joined text) and the elevation range."""
        return tile_attributes(self.summaries)

    @cached_property
    def projected(self) -> DataFrame:
        """Valid footprints with Web Mercator rings ``merc`` and their zoom tiles ``ztiles``."""
        merc = with_mercator(self.footprints.select("file", "idx", "rings"))
        return with_zoom_tiles(merc, self.zoom)

    def zoom_pairs(self) -> DataFrame:
        return zoom_pairs(self.projected, self.zoom)

    def vector_tiles(self) -> DataFrame:
        """One encoded vector tile per non-empty key: ``zoom, col, row, n_features, mvt``."""
        return build_vector_tiles(self.projected.join(self.attributes, ["file", "idx"]), self.zoom)

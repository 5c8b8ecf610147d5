"""Loading the raw input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FOOTPRINT_SOURCES = "footprint_sources"
FOOTPRINT_LINES = "footprint_lines"
TERRAIN_FILES = "terrain_files"
TERRAIN_UPDATES = "terrain_updates"
MAP_FEATURES = "map_features"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Inputs:
    """The raw tables of a footprint-and-terrain job, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def footprint_sources(self) -> DataFrame:
        return read_table(self.spark, self.folder, FOOTPRINT_SOURCES)

    @property
    def footprint_lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, FOOTPRINT_LINES)

    @property
    def terrain_files(self) -> DataFrame:
        return read_table(self.spark, self.folder, TERRAIN_FILES)

    @property
    def terrain_updates(self) -> DataFrame:
        return read_table(self.spark, self.folder, TERRAIN_UPDATES)

    @property
    def map_features(self) -> DataFrame:
        return read_table(self.spark, self.folder, MAP_FEATURES)

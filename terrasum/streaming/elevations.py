"""Incremental building summaries and tile trees over a stream of footprint files.

Footprint lines arrive as new Parquet files in a folder (one or more listed
footprint files each).  A Structured Streaming query reads the folder with a
checkpoint, so progress survives restarts, and ``foreachBatch`` processes each
micro-batch idempotently:

1. the batch's lines are stored under ``lines/batch=<id>/run=<attempt>``; a replayed
   batch adds a newer attempt, and readers keep the latest attempt;
2. every footprint file touched by the batch is recomputed from all lines stored
   so far, so a file split over batches or landed twice gets the same numbering
   as a batch run;
3. its summaries are stored under ``summaries/batch=<id>``; the current table keeps,
   per file, the rows of the latest batch that recomputed it.

The tile variant stores each recomputed file's buildings with their zoom tiles
under ``buildings/batch=<id>`` and rewrites, after each batch, exactly the tiles
that hold a building of a recomputed file, from all current buildings in them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from terrasum.operators.tiles import build_vector_tiles, with_mercator, with_zoom_tiles
from terrasum.operators.zonal import TerrainJoin
from terrasum.plans.footprints import FootprintIngest
from terrasum.sinks.tiles import write_tiles
from terrasum.sources.terrain import load_terrain

LINES_SCHEMA = "uri string, entry string, entry_no int, offset bigint, line string"


def _latest(df: DataFrame) -> DataFrame:
    """Rows of the latest batch (and latest attempt of it) per file.

    A per-file aggregate joined back, so no file sits in one task.
    """
    last = df.groupBy("file").agg(F.max(F.struct("batch", "run")).alias("_k")).select(
        "file", F.col("_k.batch").alias("batch"), F.col("_k.run").alias("run")
    )
    return df.join(last, ["file", "batch", "run"], "left_semi")


def _attempt(state: str, table: str, batch_id: int) -> str:
    """A fresh folder for one attempt of one batch; replays add a newer attempt instead of deleting."""
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{state}/{table}/batch={batch_id}/run={run}"


def current_table(spark: SparkSession, path: str) -> DataFrame:
    return _latest(spark.read.parquet(path))


def _recompute(
    spark: SparkSession, state: str, batch_df: DataFrame, batch_id: int, sources: DataFrame, terrain: tuple[DataFrame, DataFrame]
) -> DataFrame:
    """Store the batch's lines, recompute every file it touches; return the footprints of these files."""
    batch_df.write.parquet(_attempt(state, "lines", batch_id))
    touched = batch_df.select("uri").distinct()
    lines = spark.read.schema(LINES_SCHEMA).parquet(f"{state}/lines").join(touched, "uri", "left_semi")
    ingest = FootprintIngest(sources, lines, keep_candidates=True, keep_text=False)
    fp = ingest.footprints()
    TerrainJoin(fp, *terrain).summaries().write.parquet(_attempt(state, "summaries", batch_id))
    return fp


def stream_building_elevations(
    spark: SparkSession,
    lines_folder: str,
    sources: DataFrame,
    terrain_files: DataFrame,
    state: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the stream over all files now in ``lines_folder`` and return the current summaries.

    ``state`` holds the stream checkpoint and the stored tables; running again
    with the same ``state`` resumes after the last committed batch.
    """

    terrain = load_terrain(terrain_files)  # decoded once for all batches

    def each(batch_df: DataFrame, batch_id: int) -> None:
        _recompute(spark, state, batch_df, batch_id, sources, terrain)

    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(lines_folder)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_table(spark, f"{state}/summaries").drop("batch", "run")


def stream_elevation_tiles(
    spark: SparkSession,
    lines_folder: str,
    sources: DataFrame,
    terrain_files: DataFrame,
    state: str,
    out: str,
    zoom: int = 15,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep a gzipped tile tree current as footprint files arrive; return the tile manifest.

    After each batch only the tiles holding a building of a recomputed file are
    re-encoded (from all current buildings in them) and rewritten.  Returns
    ``zoom, col, row, path, n_features`` of the current tree.
    """

    terrain = load_terrain(terrain_files)  # decoded once for all batches

    def each(batch_df: DataFrame, batch_id: int) -> None:
        fresh = _recompute(spark, state, batch_df, batch_id, sources, terrain)
        path = _attempt(state, "buildings", batch_id)
        with_zoom_tiles(with_mercator(fresh), zoom).select("file", "idx", "merc", "ztiles").write.parquet(path)
        buildings = current_table(spark, f"{state}/buildings")
        sums = current_table(spark, f"{state}/summaries").drop("batch", "run")
        keys = spark.read.parquet(path).select(F.explode("ztiles").alias("t")).select("t.col", "t.row").distinct()
        touched = buildings.select("file", "idx", "merc", F.explode("ztiles").alias("t")).join(
            keys, (F.col("t.col") == keys.col) & (F.col("t.row") == keys.row), "left_semi"
        )
        feats = touched.select("file", "idx", "merc", F.array("t").alias("ztiles")).join(
            sums.select(
                "file", "idx", F.array_join("errors", ", ").alias("errors"), "elevation_min", "elevation_max"
            ),
            ["file", "idx"],
        )
        tiles = build_vector_tiles(feats, zoom)
        write_tiles(
            tiles, out, compress=True, manifest_path=_attempt(state, "tiles", batch_id)
        )

    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(lines_folder)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    written = spark.read.parquet(f"{state}/tiles")
    latest = F.max_by("n_features", F.struct("batch", "run")).alias("n_features")
    return written.groupBy("zoom", "col", "row", "path").agg(latest)

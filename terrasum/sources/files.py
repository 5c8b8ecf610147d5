"""Loading footprint files and elevation tiles from a folder into the tables that the jobs read.

Footprint files are a data source of their own::

    spark.dataSource.register(FootprintLines)
    spark.read.format("footprint_lines").load("s3://bucket/footprints")

It splits large plain files into byte ranges and gives every archive a task.  Elevation tiles are listed by Spark and
opened only where they are needed.  Any location that both Spark and pyarrow can open will do.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RANGE_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
PLAIN, ARCHIVE = (".geojson", ".json"), ".zip"

LINES_SCHEMA = "uri string, entry string, entry_no int, offset bigint, line string"


def _place(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def below(folder: str, uri: Column) -> Column:
    """The path of a file below ``folder``, without a leading slash."""
    path = re.sub(r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?", "", folder).strip("/")
    return F.regexp_replace(uri, r"^[^/]*:/*?(//[^/]*)?/+\Q" + path + r"\E/+", "")


def _listing(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
    uri = F.regexp_replace("path", "^file:/+", "file:///")
    return reader.load(folder).select(uri.alias("uri"), F.col("modificationTime").alias("listed_at"), F.col("length").alias("size_bytes"))


def list_footprint_files(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``footprint_sources`` of all files below ``folder`` but empty ones, whatever their format; regions are unknown."""
    return _listing(spark, folder).select(
        F.xxhash64("uri").alias("source_id"), "uri", "listed_at", "size_bytes", F.lit(None).cast("string").alias("region")
    )


class FootprintLines(DataSource):
    """The text lines of all footprint files below a folder, as the table ``footprint_lines``.

    Plain files are read in ranges of the option ``rangeBytes``, a line belonging to the range it begins in.  Of an
    archive, the first file is read, by one task.  Byte-order marks, carriage returns and white space stay; bytes
    that are not UTF-8 become replacement characters.  Files with other suffixes are left out; case matters.
    """

    @classmethod
    def name(cls) -> str:
        return "footprint_lines"

    def schema(self) -> str:
        return LINES_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _LineReader(self.options["path"], int(self.options.get("rangeBytes", RANGE_BYTES)))


class _LineReader(DataSourceReader):
    def __init__(self, folder: str, range_bytes: int):
        self.folder, self.range_bytes = folder, range_bytes

    def partitions(self) -> list[InputPartition]:
        fs, root = _place(self.folder)
        start = self.folder.rstrip("/")
        if ":" not in start.split("/")[0]:
            start = f"file://{start}"
        start = re.sub("^file:/+", "file:///", start)
        parts = []
        for info in fs.get_file_info(pafs.FileSelector(root, recursive=True)):
            uri = start + "/" + info.path[len(root.rstrip("/")) :].lstrip("/")
            if info.type == pafs.FileType.File and info.size:
                if uri.endswith(ARCHIVE):
                    parts.append((uri, 0, None))
                elif uri.endswith(PLAIN):
                    parts += [(uri, at, at + self.range_bytes) for at in range(0, info.size, self.range_bytes)]
        return [InputPartition(p) for p in parts] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        uri, start, end = partition.value
        fs, path = _place(uri)
        with io.BufferedReader(fs.open_input_file(path), 1 << 20) as file:
            if not uri.endswith(ARCHIVE):
                yield from _line_batches(uri, None, None, _lines(file, start, end))
                return
            with zipfile.ZipFile(file) as archive:
                for entry in [e for e in archive.infolist() if not e.is_dir()][:1]:
                    with archive.open(entry) as stream:
                        yield from _line_batches(uri, entry.filename, 0, _lines(stream, 0, None))


def _lines(stream, start: int, end: int | None) -> Iterator[tuple[int, bytes]]:
    """(offset, line) of the lines that begin from ``start`` up to ``end``, without their newlines."""
    at = start
    if start:
        stream.seek(start - 1)
        at += len(stream.readline()) - 1
    while end is None or at < end:
        line = stream.readline()
        if not line:
            return
        yield at, line.removesuffix(b"\n")
        at += len(line)


def _line_batches(uri: str, entry: str | None, number: int | None, lines: Iterator[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
    names = ["uri", "entry", "entry_no", "offset", "line"]

    def batch() -> pa.RecordBatch:
        n = len(offsets)
        columns = [pa.array([uri] * n), pa.array([entry] * n, pa.string()), pa.array([number] * n, pa.int32()), pa.array(offsets, pa.int64()), pa.array(texts, pa.string())]
        return pa.RecordBatch.from_arrays(columns, names=names)

    offsets, texts, size = [], [], 0
    for offset, line in lines:
        offsets.append(offset)
        texts.append(line.decode("utf-8", "replace"))
        size += len(line) + 64
        if size >= BATCH_BYTES:
            yield batch()
            offsets, texts, size = [], [], 0
    if offsets:
        yield batch()


def read_footprint_lines(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The table ``footprint_lines`` of the files below ``folder``."""
    spark.dataSource.register(FootprintLines)
    return spark.read.format("footprint_lines").option("rangeBytes", range_bytes).load(folder)


def read_terrain_files(spark: SparkSession, folder: str, needed: DataFrame | None = None) -> DataFrame:
    """The table ``terrain_files`` of the tiles below ``folder``, a file to a task.

    With ``needed`` (column ``path``, such as ``N51/N51W120.hgt.gz``), only those tiles are opened.
    """
    tiles = _listing(spark, folder, "*.hgt.gz").select("uri", below(folder, F.col("uri")).alias("path"))
    if needed is not None:
        tiles = tiles.join(needed.select("path"), "path", "left_semi").select("uri", "path")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, path in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                fs, place = _place(uri)
                with fs.open_input_file(place) as file:
                    yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([file.read()], pa.binary())], names=["path", "content"])

    return tiles.repartition(max(1, tiles.count()), "path").mapInArrow(run, "path string, content binary")

"""Loading files that the tests write themselves; their content is made up."""

import gzip
import struct
import zipfile

import pytest

from terrasum.plans import jobs
from terrasum.sources.files import list_footprint_files, read_footprint_lines, read_terrain_files
from terrasum.sources.lines import scan_geojson, scan_geojson_zip

TEXT = '{"a":1}\r\n\n{"name":"é"}\n{"b":"' + "x" * 50 + '"}\nlast'


@pytest.mark.parametrize("range_bytes", [7, 1 << 20])
def test_plain_files_give_every_line_once(spark, tmp_path, range_bytes):
    (tmp_path / "two words").mkdir()
    (tmp_path / "two words" / "a.geojson").write_bytes(TEXT.encode())
    (tmp_path / "empty.json").write_bytes(b"")
    (tmp_path / "notes.csv").write_bytes(b"1,2")
    sources = list_footprint_files(spark, str(tmp_path))
    assert sources.count() == 2
    found = read_footprint_lines(spark, str(tmp_path), range_bytes).orderBy("offset").collect()
    assert [r.line for r in found] == TEXT.split("\n")
    assert all(TEXT.encode()[r.offset :].startswith(r.line.encode()) for r in found)
    assert scan_geojson(sources, read_footprint_lines(spark, str(tmp_path), range_bytes)).count() == 5


def test_archives_give_their_first_entry(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "b.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("first.geojson", TEXT)
        archive.writestr("second.txt", "other")
    lines = read_footprint_lines(spark, f"file://{tmp_path}/", 10)
    assert {(r.entry, r.entry_no) for r in lines.collect()} == {("first.geojson", 0)}
    sources = list_footprint_files(spark, str(tmp_path))
    assert [r.line for r in scan_geojson_zip(sources, lines).orderBy("line_no").collect()] == TEXT.split("\n")


def test_a_folder_of_files_becomes_a_table(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_bytes(b"x\n\ny")
    (tmp_path / "B.ZIP").write_bytes(b"not read")
    found = [tuple(r) for r in jobs.load_footprint_files(spark, str(tmp_path)).orderBy("offset").collect()]
    assert found == [("/in/a.json", None, 0, "x"), ("/in/a.json", None, 2, ""), ("/in/a.json", None, 3, "y")]


def test_terrain_is_opened_only_under_footprints(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    needed = {r.path: (r.col, r.row) for r in jobs.terrain_manifest(spark, folder).collect()}
    tile = struct.pack(">9h", -32768, 5, 6, 7, 8, 9, 1, 2, 3)
    kinds = {path: k % 3 for k, path in enumerate(sorted(needed))}
    for path, kind in [*kinds.items(), ("S89/S89E179.hgt.gz", 1)]:  # the last is deliberately damaged and under no footprint
        if kind < 2:
            (tmp_path / path).parent.mkdir(exist_ok=True)
            (tmp_path / path).write_bytes(gzip.compress(tile)[: 99 if kind == 0 else 12])
    found = {r.path: (r.status, r.n, r.n_data, r.elevation_min, r.elevation_max) for r in jobs.load_needed_terrain(spark, folder, str(tmp_path)).collect()}
    answers = [("read", 3, 8, 1.0, 9.0), ("unreadable", None, None, None, None), ("absent", None, None, None, None)]
    assert len(needed) > 2 and found == {path: answers[kind] for path, kind in kinds.items()}


def test_only_needed_tiles_are_read(spark, tmp_path):
    for name in ("N51/N51W120.hgt.gz", "S01/S01E003.hgt.gz"):
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(gzip.compress(name.encode()))
    assert read_terrain_files(spark, str(tmp_path)).count() == 2
    needed = spark.createDataFrame([("S01/S01E003.hgt.gz",), ("S09/S09E009.hgt.gz",)], "path string")
    (row,) = read_terrain_files(spark, str(tmp_path), needed).collect()
    assert row.path == "S01/S01E003.hgt.gz" and gzip.decompress(row.content) == b"S01/S01E003.hgt.gz"

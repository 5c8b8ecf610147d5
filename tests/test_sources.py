import datetime as dt

from pyspark.sql import functions as F

from terrasum.plans.footprints import FootprintIngest
from terrasum.sources.features import candidate_lines
from terrasum.sources.manifest import scan_manifest
from terrasum.sources.tables import Inputs

SQUARE = '{"type":"Feature","geometry":{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,1],[0,0]]]},"properties":{}}'
BOWTIE = '{"type":"Feature","geometry":{"type":"Polygon","coordinates":[[[0,0],[1,1],[1,0],[0,1],[0,0]]]},"properties":{}}'
TRIANGLE = '{"type":"Feature","geometry":{"type":"Polygon","coordinates":[[[2,2],[3,2],[2,3],[2,2]]]},"properties":{}}'
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _tables(spark, files):
    """``files`` maps uri -> list of (entry_no, line); offsets grow by line length."""
    src, lines = [], []
    for k, (uri, content) in enumerate(files.items()):
        src.append((k, uri, T0, None, None))
        off = {}
        for entry_no, line in content:
            o = off.get(entry_no, 0)
            lines.append((uri, None if entry_no is None else f"e{entry_no}.geojson", entry_no, o, line))
            off[entry_no] = o + len(line.encode()) + 1
    s = spark.createDataFrame(src, "source_id long, uri string, listed_at timestamp, size_bytes long, region string")
    lines_df = spark.createDataFrame(lines, "uri string, entry string, entry_no int, offset long, line string")
    return s, lines_df


def _collection(entry_no=None, features=(SQUARE, BOWTIE, TRIANGLE)):
    body = [(entry_no, '{"type":"FeatureCollection","features":[')]
    body += [(entry_no, f + ("," if k < len(features) - 1 else "")) for k, f in enumerate(features)]
    return body + [(entry_no, "]}")]


def test_footprint_file_and_variants(spark):
    spaced = SQUARE.replace('":', '": ')
    files = {
        "https://h/r/plain.geojson": _collection(),
        "https://h/r/zipped.zip": _collection(0) + [(1, SQUARE)],
        "https://h/r/listing.csv": [(None, "a,b,c")],
        "https://h/r/spaced.json": [(None, "﻿" + spaced + "\r")],
        "https://h/r/oneline.json": [(None, '{"type":"FeatureCollection","features":[' + SQUARE + "," + TRIANGLE + "]}")],
        "https://h/r/mixed.json": [
            (None, '{"type":"Feature","geometry":{"type":"MultiPolygon","coordinates":[]},"properties":{}}'),
            (None, SQUARE[:40]),
            (None, TRIANGLE),
            (None, SQUARE + " , "),
            (None, SQUARE + ",,"),
        ],
    }
    sources, lines = _tables(spark, files)
    ing = FootprintIngest(sources, lines)
    fps = {(r.file, r.idx) for r in ing.footprints().collect()}
    rejects = {(r.file, r.idx, r.reason) for r in ing.rejects().collect()}
    # in a collection file, features end with the comma between list items
    assert {("/r/plain.geojson", 1), ("/r/plain.geojson", 3)} <= fps
    assert ("/r/plain.geojson", 2, "invalid") in rejects
    assert ("/r/zipped.zip", 3) in fps and ("/r/zipped.zip", 4) not in fps
    assert ("/r/listing.csv", None, "unsupported_format") in rejects
    assert ("/r/spaced.json", 1) in fps
    assert ("/r/oneline.json", 1, "several_features") in rejects
    assert ("/r/mixed.json", 1, "not_polygon") in rejects
    assert ("/r/mixed.json", 2, "bad_json") in rejects
    assert ("/r/mixed.json", 3) in fps
    assert ("/r/mixed.json", 4) in fps
    assert ("/r/mixed.json", 5, "bad_json") in rejects
    kinds = {(r.file, r.idx): r.kind for r in candidate_lines(sources, lines).collect()}
    assert kinds["/r/plain.geojson", 1] == kinds["/r/plain.geojson", 2] == "bad_json"  # taken alone, the line is no object


def test_bowtie_is_rejected_as_invalid(spark):
    files = {"https://h/r/lines.geojson": [(None, SQUARE), (None, BOWTIE), (None, TRIANGLE), (None, SQUARE)]}
    sources, lines = _tables(spark, files)
    lines = lines.unionByName(lines.limit(2))  # rows landed twice
    ing = FootprintIngest(sources, lines)
    assert sorted(r.idx for r in ing.footprints().collect()) == [1, 3, 4]
    assert [(r.idx, r.reason) for r in ing.rejects().collect()] == [(2, "invalid")]
    wkt = {r.idx: r.geom_wkt for r in ing.footprints().collect()}
    assert wkt[3] == "POLYGON ((2 2, 3 2, 2 3, 2 2))"


def test_numbering_does_not_depend_on_split_size(spark, data_dir):
    inp = Inputs(spark, f"{data_dir}/sf0.001")
    big = candidate_lines(inp.footprint_sources, inp.footprint_lines)
    small = candidate_lines(inp.footprint_sources, inp.footprint_lines.repartition(7), block_bytes=997)
    a = {(r.file, r.offset, r.idx) for r in big.select("file", "offset", "idx").collect()}
    b = {(r.file, r.offset, r.idx) for r in small.select("file", "offset", "idx").collect()}
    assert a == b and len(a) > 0


def test_manifest_collapses_relistings(spark, data_dir):
    inp = Inputs(spark, f"{data_dir}/sf0.01")
    m = scan_manifest(inp.footprint_sources)
    assert m.count() == inp.footprint_sources.select("uri").distinct().count()
    assert m.filter(F.col("uri").endswith(".ZIP")).first().error == "unsupported_format"


def test_two_uris_with_one_path_stop_the_job(spark):
    import pytest

    files = {"https://a.example/r/x.zip": [(0, SQUARE)], "https://b.example/r/x.zip": [(0, SQUARE)]}
    sources, _ = _tables(spark, files)
    with pytest.raises(ValueError):
        scan_manifest(sources)

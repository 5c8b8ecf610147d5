"""Footprints written as GeoJSON keep what their source said about them."""

import json

from terrasum.plans import jobs

RINGS = "[[[0.0,0.0],[1.5,0.0],[1.5,1.0],[0.0,0.0]]]"


def _source(properties):
    return f'{{"type": "Feature", "properties": {properties}, "geometry": {{"type": "Polygon", "coordinates": [[[0,0], [1.50,0],[1.5,1],[0,0]]]}}}},'


def test_release_is_written_once(spark, data_dir, tmp_path):
    folder, out = f"{data_dir}/sf0.001", str(tmp_path / "out")
    first = jobs.elevation_geojson(spark, folder, out).collect()
    second = jobs.elevation_geojson(spark, folder, out).collect()
    assert sorted(map(str, first)) == sorted(map(str, second))
    values = {(r.file, r.idx): (r.errors, r.elevation_min, r.elevation_max) for r in jobs.feature_attributes(spark, folder).collect()}
    assert {(r.file, r.idx): (r.errors, r.elevation_min, r.elevation_max) for r in first} == values and len(first) == len(values)
    files = list(tmp_path.rglob("*.*json"))
    lines = [line for f in tmp_path.rglob("part-*") for line in f.read_text().strip("\n").split("\n")]
    assert files and len(lines) == len(first) and all(json.loads(line)["type"] == "Feature" for line in lines)
    assert {str(f.parent.relative_to(tmp_path / "out")) for f in tmp_path.rglob("part-*")} == {r.file.lstrip("/") for r in first}

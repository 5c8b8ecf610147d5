import gzip
import io
import os
import zipfile

from terrasum.functions.mvt import decode_tile
from terrasum.operators.tiles import bundle_tiles


def _tiles(spark):
    rows = [(15, 9102 + k % 3, 12352 + k // 3, 1, bytes([k]) * (k + 1)) for k in range(6)]
    return spark.createDataFrame(rows, "zoom int, col int, row int, n_features long, mvt binary")


def test_encoded_building_tile(spark, data_dir):
    from terrasum.plans import jobs

    t = jobs.build_vector_tiles(spark, f"{data_dir}/sf0.001").first()
    layer = decode_tile(t.mvt)["buildings"]
    assert layer["version"] == 2 and layer["extent"] == 4096
    assert len(layer["features"]) == t.n_features
    for f in layer["features"]:
        assert f["type"] == 3 and "errors" in f["attributes"]

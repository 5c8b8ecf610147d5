"""Building elevations against an exact brute-force computation on the smallest tables."""

import gzip
import math
import re

import pyarrow.parquet as pq

from clipping import cover
from terrasum.plans import jobs


def _grids(folder):
    t = pq.read_table(f"{folder}/terrain_files.parquet").to_pylist()
    grids = {}
    for row in t:
        m = re.search(r"([NS])(\d\d)([EW])(\d\d\d)", row["path"])
        lat = int(m[2]) * (1 if m[1] == "N" else -1)
        lon = int(m[4]) * (1 if m[3] == "E" else -1)
        try:
            raw = gzip.decompress(row["content"])
        except (EOFError, OSError):
            continue
        n = math.isqrt(len(raw) // 2)
        if n * n * 2 != len(raw):
            continue
        grids[(lon + 180, 89 - lat)] = (n, [int.from_bytes(raw[k : k + 2], "big", signed=True) for k in range(0, len(raw), 2)])
    return grids


def _name(c, r):
    lat, lon = 89 - r, c - 180
    return f"{'N' if lat >= 0 else 'S'}{abs(lat):02d}{'E' if lon >= 0 else 'W'}{abs(lon):03d}"


def test_building_elevations_match_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = {(r.file, r.idx): r for r in jobs.building_elevations(spark, folder).collect()}
    fps = jobs.Release(spark, folder).footprints.select("file", "idx", "rings").collect()
    grids = _grids(folder)
    n = next(iter(grids.values()))[0]
    n1 = n - 1
    assert len(got) == len(fps) > 0
    for fp in fps:
        rings = [[tuple(p) for p in r] for r in fp.rings]
        tiles = cover(rings, lambda x, y: (x + 180, 90 - y))
        errors = sorted({f"Raster unavailable: {_name(c, r)}" for c, r in tiles if (c, r) not in grids})
        zs = []
        for gx, gy in cover(rings, lambda x, y: ((x + 180) * n1 + 0.5, (90 - y) * n1 + 0.5)):
            vals = []
            for c, r in tiles:
                if (c, r) in grids and c * n1 <= gx <= c * n1 + n1 and r * n1 <= gy <= r * n1 + n1:
                    v = grids[(c, r)][1][(gy - r * n1) * n + (gx - c * n1)]
                    if v != -32768:
                        vals.append(float(v))
            if vals:
                zs.append(vals[0])
        row = got[(fp.file, fp.idx)]
        assert row.n_cells == len(zs)
        assert row.elevation_min == (min(zs) if zs else None)
        assert row.elevation_max == (max(zs) if zs else None)
        assert list(row.errors) == errors

import math

from terrasum.operators.reports import bounded_histogram, merge_partial_ranges, status


def test_bounded_histogram_properties(spark):
    rows = [("a", 1, float(z), 1 + z % 3) for z in range(200)] + [("b", 2, 5.0, 4), ("b", 2, 7.0, 1)]
    h = spark.createDataFrame(rows, "file string, idx long, z double, n long")
    out = bounded_histogram(h, 80).collect()
    a = sorted((r.centre, r.n) for r in out if r.file == "a")
    b = sorted((r.centre, r.n) for r in out if r.file == "b")
    assert b == [(5.0, 4), (7.0, 1)]
    assert len(a) <= 80
    assert sum(n for _, n in a) == sum(r[3] for r in rows if r[0] == "a")
    assert a[0][0] == 0.0 and a[-1][0] == 199.0
    centres = [c for c, _ in a]
    for z in range(200):
        own = min(range(len(centres)), key=lambda k: abs(centres[k] - z))
        dist = abs(centres[own] - z)
        assert all(abs(centres[k] - z) >= dist for k in range(len(centres)) if abs(k - own) > 1)


def test_status_labels(spark):
    attrs = spark.createDataFrame(
        [("f", 1, "", 607.0, 616.5), ("f", 2, "Raster unavailable: N51W119", None, None), ("f", 3, "", None, None)],
        "file string, idx long, errors string, elevation_min double, elevation_max double",
    )
    got = {r.idx: (r.status, r.label) for r in status(attrs).collect()}
    assert got == {
        1: ("clean", "607.0 - 616.5"),
        2: ("failed", "Raster unavailable: N51W119"),
        3: ("no_data", ""),
    }


def test_nan_ranges_merge_either_order(spark):
    parts = spark.createDataFrame(
        [("f", 1, math.nan, math.nan), ("f", 1, 1.0, 5.0), ("g", 2, 1.0, 5.0), ("g", 2, math.nan, math.nan)],
        "file string, idx long, lo double, hi double",
    )
    out = merge_partial_ranges(parts)
    assert {(r.elevation_min, r.elevation_max) for r in out.collect()} == {(1.0, 5.0)}

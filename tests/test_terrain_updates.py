import datetime as dt
import gzip
import os

from terrasum.plans.release import Release
from terrasum.sources.terrain import scan_deliveries

SHOWN = ["file", "idx", "elevation_min", "elevation_max", "errors"]


def _times(tree):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, files in os.walk(tree) for f in files if f.endswith(".mvt")}


def test_the_newest_readable_delivery_counts(spark):
    good, cut = gzip.compress(b"\0\1" * 4), gzip.compress(b"\0\1" * 4)[:9]  # the second is deliberately cut short
    day = lambda n: dt.datetime(2026, 1, n, tzinfo=dt.timezone.utc)
    rows = [(1, "N00/N00E000.hgt.gz", good, day(2)), (2, "N00/N00E000.hgt.gz", cut, day(4)), (3, "N00/N00E000.hgt.gz", good, day(3)), (0, "N00/N00E000.hgt.gz", good, day(3)), (9, "N00/N00E001.hgt.gz", cut, day(1))]
    updates = spark.createDataFrame(rows, "update_id long, path string, content binary, published_at timestamp")
    found = {r.update_id: (r.col, r.used, r.error is None) for r in scan_deliveries(updates).collect()}
    assert found == {1: (180, False, True), 2: (180, False, False), 3: (180, True, True), 0: (180, False, True), 9: (181, False, False)}

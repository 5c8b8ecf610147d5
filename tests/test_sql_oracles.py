import duckdb
import pytest

from terrasum.plans import jobs
from terrasum.sources.features import FEATURE_NUMBERS_SQL
from terrasum.sources.lines import TEXT_LINES_SQL, ZIP_LINES_SQL
from terrasum.sources.manifest import MANIFEST_SQL

CASES = {
    "scan_manifest": (jobs.scan_manifest, MANIFEST_SQL),
    "scan_geojson": (jobs.scan_geojson, TEXT_LINES_SQL),
    "scan_geojson_zip": (jobs.scan_geojson_zip, ZIP_LINES_SQL),
    "number_features": (jobs.number_features, FEATURE_NUMBERS_SQL),
}


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("footprint_sources", "footprint_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    fn, sql = CASES[name]
    cols, expected = _duck(folder, sql)
    got = fn(spark, folder).select(*cols).collect()

    def norm(rows):
        out = []
        for r in rows:
            out.append(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r))
        return sorted(out, key=repr)

    assert norm(got) == norm(expected)

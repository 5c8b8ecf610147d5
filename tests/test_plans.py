import pytest
from pyspark.sql import functions as F

from terrasum.plans import jobs, mapping

JOBS = [
    jobs.building_elevations,
    jobs.zonal_histogram,
    jobs.read_windows,
    jobs.join_envelopes,
    jobs.tile_elevation_ranges,
    jobs.group_by_tile,
    mapping.cover_layout_bounded,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_joins(spark, data_dir, job):
    df = job(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_cells_are_listed_where_only_other_tiles_are_readable(spark, data_dir, tmp_path):
    for name in ("footprint_sources", "footprint_lines"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir}/sf0.001/{name}.parquet")
    far = spark.read.parquet(f"{data_dir}/sf0.001/terrain_files.parquet").limit(1).withColumn("path", F.lit("N10/N10E010.hgt.gz"))
    far.write.parquet(f"{tmp_path}/terrain_files.parquet")
    found, expected = (jobs.cover_cells(spark, folder).cache() for folder in (str(tmp_path), f"{data_dir}/sf0.001"))
    assert found.count() == expected.count() > 0 and found.exceptAll(expected).isEmpty()

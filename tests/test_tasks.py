"""Steps that take long for the size of their rows are dealt out over many tasks."""

from pyspark.sql import functions as F

from terrasum.operators.tiles import build_vector_tiles
from terrasum.session import deal_out


def _tasks(df):
    return len(df.select(F.spark_partition_id()).toPandas().iloc[:, 0].unique())


def test_small_rows_spread(spark):
    assert _tasks(deal_out(spark.range(400), "id")) == 8


def test_few_map_tiles_spread(spark):
    corners = F.array(*[F.array(F.lit(x), F.lit(y)) for x, y in ((0.0, 0.0), (9.0, 0.0), (9.0, 9.0), (0.0, 0.0))])
    tile = F.struct(F.col("id").cast("int").alias("col"), F.lit(16383).alias("row"))
    none = F.lit(None).cast("double")
    buildings = spark.range(16384, 16584).select(
        F.lit("a").alias("file"), F.col("id").alias("idx"), F.array(corners).alias("merc"), F.array(tile).alias("ztiles"),
        F.lit("").alias("errors"), none.alias("elevation_min"), none.alias("elevation_max"),
    )
    assert _tasks(build_vector_tiles(buildings)) == 8

"""Comparing buildings by their shape."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from terrasum.functions.geometry import area_edges, edges_area, stored_common_area
from terrasum.session import materialize


def canonical_rings(rings: Column) -> Column:
    """The same rings however a valid polygon was written down.

    Vertices count as numbers, without repeats and without the closing one.  Each ring starts at its smallest vertex and
    runs towards the smaller of that vertex's neighbours; holes are sorted.  A valid ring visits no place twice, so that
    the smallest vertex is only one.
    """
    number = lambda v: F.when(v == 0, F.lit(0.0)).otherwise(v)  # 0 and -0 are one number
    numbers = F.transform(rings, lambda r: F.transform(r, lambda p: F.array(number(p[0]), number(p[1]))))
    vertices = F.transform(numbers, lambda r: F.filter(r, lambda p, k: (k > 0) & (p != F.get(r, k - 1))))
    placed = F.transform(vertices, lambda v: F.struct(v.alias("v"), F.array_position(v, F.array_min(v)).cast("int").alias("at")))
    turned = F.transform(placed, lambda r: F.concat(F.slice(r["v"], r["at"], F.size(r["v"])), F.slice(r["v"], F.lit(1), r["at"] - 1)))
    backwards = lambda r: F.concat(F.slice(r, 1, 1), F.reverse(F.slice(r, F.lit(2), F.size(r))))
    directed = F.transform(turned, lambda r: F.when(F.get(r, F.size(r) - 1) < F.get(r, F.lit(1)), backwards(r)).otherwise(r))
    return F.concat(F.slice(directed, 1, 1), F.array_sort(F.slice(directed, F.lit(2), F.size(directed))))


def distinct_buildings(footprints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each building once, and the copies left out.

    ``footprints`` are valid polygons ``file, idx, rings`` with any further columns.  The first result has these columns of
    the copy that is kept, by the smallest ``file`` and then ``idx``, with ``n_copies`` and ``n_files``.  The second has
    ``file, idx, kept_file, kept_idx`` of every other copy.  Shapes are compared by their SHA-256 digests, and copies are
    counted before they are shuffled, so that one building may be repeated any number of times.
    """
    shape = F.sha2(canonical_rings(F.col("rings")).cast("string"), 256)
    shapes = materialize(footprints.select("file", "idx", shape.alias("shape")), "footprint-shapes")
    by_file = shapes.groupBy("shape", "file").agg(F.min("idx").alias("idx"), F.count("*").alias("n"))
    kept = by_file.groupBy("shape").agg(F.min(F.struct("file", "idx")).alias("kept"), F.sum("n").alias("n_copies"), F.count("*").alias("n_files"))
    kept = materialize(kept.select("shape", "kept.file", "kept.idx", "n_copies", "n_files"), "distinct-shapes")
    repeated = kept.where("n_copies > 1").select("shape", F.col("file").alias("kept_file"), F.col("idx").alias("kept_idx"))
    copies = shapes.join(repeated, "shape").where("file <> kept_file OR idx <> kept_idx").drop("shape")
    return footprints.join(kept.drop("shape"), ["file", "idx"]), copies


def matching_buildings(footprints: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Pairs of buildings that nearly coincide: ``file_a, idx_a, file_b, idx_b, overlap``.

    ``footprints`` are valid polygons ``file, idx, rings, bbox``.  ``overlap`` is the area that both share, divided by the area
    that either covers; pairs of at least ``min_overlap`` (over 0, at most 1) are returned, each once and smaller key first.

    Buildings that match are of similar size.  So they meet in buckets by size class and place, with larger buckets for larger
    classes; a district-sized outline never meets the houses inside it.  Boxes and areas rule out most other pairs before
    any shape is fetched.
    """
    if not 0 < min_overlap <= 1:
        raise ValueError("min_overlap must be over 0 and at most 1")
    shapes = footprints.select("file", "idx", F.col("bbox").alias("box"), area_edges(F.col("rings")).alias("edges"))
    shapes = materialize(shapes.withColumn("area", edges_area(F.col("edges"))), "building-shapes")

    # matching areas differ by a factor of 1 / min_overlap at most, so by one class
    step = max(-math.log(min_overlap) * 1.001, math.log(2))
    own = F.floor(F.log("area") / step)

    def placed(df: DataFrame) -> DataFrame:
        side = 4 * F.exp((F.col("class") + 1) * step / 2)
        df = df.withColumn("side", side)
        for k in ("x", "y"):
            df = df.withColumn(f"_{k}", F.explode(F.sequence(*[F.floor(F.col(f"box.{k}{end}") / F.col("side")) for end in ("min", "max")])))
        return df

    keys = shapes.select("file", "idx", "box", "area").where("area > 0")
    a = placed(keys.withColumn("class", own)).select("class", "_x", "_y", "side", *[F.col(c).alias(f"{c}_a") for c in keys.columns])
    b = placed(keys.withColumn("class", F.explode(F.sequence(own - 1, own + 1)))).select("class", "_x", "_y", *[F.col(c).alias(f"{c}_b") for c in keys.columns])
    low = lambda k: F.greatest(f"box_a.{k}min", f"box_b.{k}min")
    shared = lambda k: F.greatest(F.least(f"box_a.{k}max", f"box_b.{k}max") - low(k), F.lit(0.0))
    enough = (F.col("area_a") + F.col("area_b")) * (min_overlap / (1 + min_overlap) * (1 - 1e-9))
    pairs = a.join(b, ["class", "_x", "_y"]).where(
        (F.struct("file_a", "idx_a") < F.struct("file_b", "idx_b"))
        & (shared("x") * shared("y") >= enough)
        # boxes that share several buckets count in the one with the lower left corner of what they share
        & (F.floor(low("x") / F.col("side")) == F.col("_x"))
        & (F.floor(low("y") / F.col("side")) == F.col("_y"))
    )
    pairs = pairs.select("file_a", "idx_a", "area_a", "file_b", "idx_b", "area_b")
    for k in ("a", "b"):
        pairs = pairs.join(shapes.select(*[F.col(c).alias(f"{c}_{k}") for c in ("file", "idx", "edges")]), [f"file_{k}", f"idx_{k}"])
    common = pairs.withColumn("common", stored_common_area("edges_a", "edges_b"))
    overlap = F.col("common") / (F.col("area_a") + F.col("area_b") - F.col("common"))
    return common.select("file_a", "idx_a", "file_b", "idx_b", overlap.alias("overlap")).where(F.col("overlap") >= min_overlap)

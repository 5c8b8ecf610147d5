"""Compact codes for vectors: each part of a vector becomes the number of the nearest entry in that part's codebook.

Codebooks are refined by rounds of assigning all vectors and taking means; tasks add up their own vectors, so only
one row of sums per entry and task is shuffled. The nearest entry is found with a GNAT (geometric near-neighbour
access tree) over the entries: a few of them split the others by closeness, and each split point knows the range of
its distances to every group. By the triangle inequality, a group whose range lies farther from the query's own
distance than the best entry so far holds nothing as near, and is left out whole. Groups are left out only if that is
strictly so after rounding against it; the others are compared in whole numbers, ties going to the lower entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasum.session import materialize

SPLITS = 8
#: Room for the rounding of square roots when distances are compared.
SLACK = 1e-9


class Tree(NamedTuple):
    """``splits``: entries; ``low`` and ``high``: distances from each of them to each group; ``groups``: trees or entries."""

    splits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    groups: list


def squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries, in whole numbers."""
    return sum((np.square(points[:, None, i] - entries[None, :, i]) for i in range(points.shape[1])), np.zeros((len(points), len(entries)), np.int64))


def grow(entries: np.ndarray, members: np.ndarray) -> Tree | np.ndarray:
    """A tree over ``members``, numbers of ``entries``; few or equal ones stay a plain list."""
    if len(members) <= SPLITS:
        return members
    chosen, nearest = [0], squares(entries[members], entries[members[:1]])[:, 0]
    while len(chosen) < SPLITS and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squares(entries[members], entries[members[chosen[-1:]]])[:, 0])
    if len(chosen) == 1:
        return members
    splits, others = members[chosen], np.delete(members, chosen)
    away = squares(entries[others], entries[splits])
    groups = [others[away.argmin(1) == g] for g in range(len(splits))]
    ranges = [np.sqrt(squares(entries[splits], entries[g])) if len(g) else np.full((len(splits), 1), np.inf) for g in groups]
    return Tree(splits, np.stack([r.min(1) for r in ranges], 1), np.stack([r.max(1) for r in ranges], 1), [grow(entries, g) for g in groups])


def nearest_entries(points: np.ndarray, entries: np.ndarray, tree: Tree | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every point, the lower one of equals, and its squared distance."""
    nearest, number = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)

    def compare(rows: np.ndarray, members: np.ndarray) -> np.ndarray:
        members = np.sort(members)
        away = squares(points[rows], entries[members])
        first = away.argmin(1)
        least, found = away[np.arange(len(rows)), first], members[first]
        closer = (least < nearest[rows]) | (least == nearest[rows]) & (found < number[rows])
        nearest[rows[closer]], number[rows[closer]] = least[closer], found[closer]
        return away

    def visit(rows: np.ndarray, node: Tree | np.ndarray) -> None:
        if not len(rows) or isinstance(node, np.ndarray):
            if len(rows) and len(node):
                compare(rows, node)
            return
        order = np.argsort(node.splits)
        away = np.sqrt(compare(rows, node.splits))
        for g, group in enumerate(node.groups):
            best = np.sqrt(nearest[rows])[:, None]
            low, high = node.low[order, g], node.high[order, g]
            apart = np.maximum(low - away, away - high)
            visit(rows[~(apart > best + SLACK * (1 + away + best)).any(1)], group)

    visit(np.arange(len(points)), tree)
    return number, nearest


def _parts(column: pa.Array, n_parts: int) -> np.ndarray:
    """(part, vector, component) of a column of equally long vectors."""
    return column.flatten().to_numpy().reshape(len(column), n_parts, -1).transpose(1, 0, 2).astype(np.int64)


def vector_codes(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", scale: float = 256.0, n_parts: int = 16, n_entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """The codes of all vectors, and the codebooks as an array (part, entry, component).

    Components x count as floor(scale * x), which must stay below 2 ** 29. Every vector is cut into ``n_parts`` equal
    parts. Codebooks start as the parts of the ``n_entries`` smallest ids. Each round assigns every part to its nearest entry
    and replaces entries by the floor of their parts' means; entries without parts stay. Returns the id, the label,
    ``code`` (an entry's number per part, two hexadecimal digits each) and ``error``, the sum of squared distances.

    Vectors that are null or empty, lack an id, or hold a null, NaN or infinite component are left out, and so are those
    not as long as the one with the smallest id. Repeated rows count each. Other columns are not read. Without vectors
    the result is empty and there are no codebooks.
    """
    spark = vectors.sparkSession
    if not 0 < n_entries <= 256:
        raise ValueError("an entry's number must fit two hexadecimal digits")
    x = F.col(vector_col).cast("array<double>")
    good = F.col(id_col).isNotNull() & (F.size(x) > 0) & F.forall(x, lambda c: F.coalesce((F.abs(c) < float("inf")) & ~F.isnan(c), F.lit(False)))
    whole = F.transform(x, lambda c: F.floor(c * scale).cast("int")).alias("x")
    kept = materialize(vectors.where(good).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), whole), "whole-vectors")
    kinds = {name: kept.schema[name].dataType.simpleString() for name in ("id", "label")}
    columns = [F.col("id").alias(id_col), F.col("label").alias(label_col), "code", "error"]
    first = kept.orderBy("id", "x").limit(n_entries).collect()
    if not first:
        return spark.createDataFrame([], f"id {kinds['id']}, label {kinds['label']}, code string, error bigint").select(*columns), np.zeros((n_parts, 0, 0), np.int64)
    size = len(first[0].x)
    if size % n_parts:
        raise ValueError(f"vectors of {size} components have no {n_parts} equal parts")
    kept = kept.where(F.size("x") == size)
    if any(len(r.x) != size for r in first):
        first = kept.orderBy("id", "x").limit(n_entries).collect()
    books = np.array([r.x for r in first], np.int64).reshape(len(first), n_parts, -1).transpose(1, 0, 2)

    for _ in range(rounds):
        shared = spark.sparkContext.broadcast((books, [grow(b, np.arange(len(b))) for b in books]))

        def add(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            books, trees = shared.value
            sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for part, points in enumerate(_parts(batch.column(0), n_parts)):
                    number, _ = nearest_entries(points, books[part], trees[part])
                    np.add.at(sums[part], number, points)
                    counts[part] += np.bincount(number, minlength=books.shape[1])
            part, entry = np.nonzero(counts)
            arrays = [part, entry, counts[part, entry], *sums[part, entry].T]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["part", "entry", "n", *added])

        added = [f"s{i}" for i in range(books.shape[2])]
        sums = kept.select("x").mapInArrow(add, ", ".join(f"{c} bigint" for c in ("part", "entry", "n", *added)))
        books = books.copy()
        for row in sums.groupBy("part", "entry").agg(*[F.sum(c) for c in ("n", *added)]).collect():  # a row per entry of the codebooks
            books[row[0], row[1]] = [s // row[2] for s in row[3:]]

    shared = spark.sparkContext.broadcast((books, [grow(b, np.arange(len(b))) for b in books]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, trees = shared.value
        for batch in batches:
            codes, error = np.zeros((batch.num_rows, n_parts), np.uint8), np.zeros(batch.num_rows, np.int64)
            for part, points in enumerate(_parts(batch.column(2), n_parts)):
                codes[:, part], away = nearest_entries(points, books[part], trees[part])
                error += away
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error)], names=["id", "label", "code", "error"])

    return kept.mapInArrow(encode, f"id {kinds['id']}, label {kinds['label']}, code string, error bigint").select(*columns), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of ``embeddings`` with their errors, each label's total error and a digest of the codebooks."""
    codes, books = vector_codes(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label"))
    codes = materialize(codes, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    totals = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("same"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

"""Exact inner-product search with a table of distances to pivots.

For whole-numbered vectors q and x and a pivot p, the triangle inequality gives
|q - x| >= |d(q, p) - d(x, p)|, and q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2, so the largest difference over
all pivots bounds the score from above. Queries and candidates meet in blocks; candidates are scored in
the order of their bounds until no bound reaches the k-th best score. A first look at the pivots' sample
gives every query a score to beat before it meets any block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasum.session import materialize

PIVOTS = 16
#: Rows that pivots are chosen from, and whose scores start the search.
SAMPLE = 2048
BLOCK = 4096


def choose_pivots(vectors: np.ndarray) -> np.ndarray:
    """Rows far from each other: each next pivot is the one farthest from those before it."""
    chosen, nearest = [0], np.full(len(vectors), np.inf)
    while len(chosen) < min(PIVOTS, len(vectors)):
        nearest = np.minimum(nearest, np.square(vectors - vectors[chosen[-1]]).sum(1))
        chosen.append(int(nearest.argmax()))
    return vectors[chosen]


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(np.square(vectors).sum(1)[:, None] + np.square(pivots).sum(1) - 2 * vectors @ pivots.T, 0))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search_block(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, rows: np.ndarray, ids: np.ndarray, pivots: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The up to ``k`` best (query id, id, score) of each query among ``rows``, at or above its floor."""
    table, norms = _distances(rows, pivots), np.square(rows).sum(1)
    out = []
    for q, own, floor, near in zip(queries, query_ids, floors, _distances(queries, pivots), strict=True):
        gap = np.abs(table - near).max(1)
        bounds = (q @ q + norms - gap * gap) / 2 * (1 + 1e-9) + 0.5
        left = np.flatnonzero((bounds >= floor) & (ids != own))
        left = left[np.argsort(-bounds[left])]
        scores, found = np.zeros(0), np.zeros(0, ids.dtype)
        step = 256
        while len(left) and bounds[left[0]] >= floor:
            now, left = left[:step], left[step:]
            step *= 4
            scores, found = _best(np.concatenate([scores, rows[now] @ q]), np.concatenate([found, ids[now]]), k)
            if len(scores) == k:
                floor = max(floor, scores[-1])
        out.append((np.full(len(found), own), found, scores))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (query_ids[:0], ids[:0], np.zeros(0))


def top_inner_products(vectors: DataFrame, queries: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20, scale: float = 64.0) -> DataFrame:
    """For each query row, the ``k`` other rows with the largest inner product, ties to smaller ids.

    Components x count as floor(scale * x), and scores are exact as long as they stay below 2 ** 53.
    Returns ``query_id``, ``rank`` (from 1), the id and ``score``; fewer than ``k`` rows if there are no
    more. Vectors that are null, empty, without an id or hold a null, NaN or infinite component take no
    part; all others must have one length. Rows with a query's id count as the query itself, and repeated
    queries give one result. Other columns are not read.
    """
    spark = vectors.sparkSession

    def whole(df: DataFrame) -> DataFrame:
        x = F.col(vector_col).cast("array<double>")
        good = F.col(id_col).isNotNull() & (F.size(x) > 0) & F.forall(x, lambda c: F.coalesce((F.abs(c) < float("inf")) & ~F.isnan(c), F.lit(False)))
        return df.where(good).select(F.col(id_col).alias("id"), F.transform(x, lambda c: F.floor(c * scale).cast("double")).alias("x"))

    def blocks(df: DataFrame, label: str) -> DataFrame:
        df = df.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(1, -(-df.count() // BLOCK)))))

        def join(frame: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"ids": [frame["id"].to_numpy(np.int64).tobytes()], "vectors": [np.stack(frame["x"]).astype(np.float64).tobytes()]})

        return materialize(df.groupBy("block").applyInPandas(join, "ids binary, vectors binary"), label)

    rows, asked = whole(vectors), whole(queries).dropDuplicates(["id"])
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    if sample.empty:
        return spark.createDataFrame([], f"query_id bigint, rank int, {id_col} bigint, score bigint")
    first = np.stack(sample["x"])
    shared = spark.sparkContext.broadcast((sample["id"].to_numpy(np.int64), first, choose_pivots(first)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample_ids, sample_rows, pivots = shared.value
        for batch in batches:
            for q_ids, q, ids, x in zip(*(batch.column(i) for i in range(4)), strict=True):
                q_ids, ids = np.frombuffer(q_ids.as_buffer(), np.int64), np.frombuffer(ids.as_buffer(), np.int64)
                q, x = np.frombuffer(q.as_buffer()).reshape(len(q_ids), -1), np.frombuffer(x.as_buffer()).reshape(len(ids), -1)
                known = np.where(sample_ids == q_ids[:, None], -np.inf, q @ sample_rows.T)
                floors = np.partition(known, -k, 1)[:, -k] if known.shape[1] >= k else np.full(len(q), -np.inf)
                a, b, score = search_block(q, q_ids, floors, x, ids, pivots, k)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(score.astype(np.int64))], names=["query_id", id_col, "score"])

    # the stated queries against all rows, block by block
    pairs = blocks(asked, "query-blocks").toDF("query_ids", "queries").crossJoin(blocks(rows, "vector-blocks"))
    found = materialize(pairs.mapInArrow(search, f"query_id bigint, {id_col} bigint, score bigint"), "matches")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches in ``embeddings`` of every row whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return top_inner_products(vectors, vectors.where("vec_id % 20 = 0"))

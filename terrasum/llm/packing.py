"""Packing of tokenised documents into training sequences by vector best-fit.

Documents become pieces of at most ``capacity`` tokens. Pieces are dealt at random into groups of about
``GROUP`` pieces, which all have the same mix of lengths, and every group is packed by itself: longest
piece first, each into the sequence that fits it best. A sequence has three capacities, tokens, documents
and attention cost (sum of squared piece lengths); a piece must fit all, and among those that take it the
sequence with the smallest weighted residual norm wins. Each group wastes about one sequence.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasum.llm import tokens
from terrasum.session import materialize

GROUP = 5000
WEIGHTS = (1.0, 1e-3, 1e-3)


def _pieces(definition, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, ids, bounds in tokens.token_rows(batch.column(1), definition.value):
                source, number, start, length, parts = [], [], [], [], []
                for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                    for piece, (x, y) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        source.append(row + k)
                        number.append(piece)
                        start.append(x)
                        length.append(y - x)
                        parts.append(own[x:y].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(source, pa.int64())), pa.array(number, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array([zlib.crc32(x) for x in parts], pa.int64()), pa.array(parts, pa.binary())],
                    names=["id", "piece", "start", "length", "ids_crc32", "ids"],
                )

    return run


def best_fit(lengths: np.ndarray, capacity: int, max_pieces: int, max_attention: float, weights: tuple[float, float, float] = WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece; lengths are at most ``capacity``."""
    limits = np.array([capacity, max_pieces, max_attention], float)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left, number, opened, made = np.zeros((256, 3)), np.zeros(256, np.int64), 0, 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2])
        rest = left[:opened] - need
        fits = np.flatnonzero((rest >= 0).all(1))
        if len(fits):
            best = fits[np.argmin((np.square(rest[fits] / limits) * weights).sum(1))]
        else:
            if opened == len(left):
                left, number = np.concatenate([left, np.zeros_like(left)]), np.concatenate([number, np.zeros_like(number)])
            best, opened = opened, opened + 1
            left[best], number[best], made = limits, made, made + 1
        sequence[i], offset[i] = number[best], capacity - left[best, 0]
        left[best] -= need
        if left[best, 0] < 1 or left[best, 1] < 1 or left[best, 2] < 1:  # full: the last open one takes its place
            opened -= 1
            left[best], number[best] = left[opened], number[opened]
    return sequence, offset


def pack_documents(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    end_id: int = 2,
    capacity: int = 1024,
    max_pieces: int | None = None,
    max_attention: float | None = None,
    keep_ids: bool = True,
) -> DataFrame:
    """Every document's token ids, closed by ``end_id``, placed in sequences of ``capacity`` tokens.

    ``tokenizer`` is a tokenizer definition file (default: byte_bpe_50k.json in the folder TOKENIZER_DIR);
    the driver reads it and hands it to the tasks. Longer documents are cut into full pieces with the
    shorter one first. ``max_pieces`` and ``max_attention`` limit a sequence further; by default only
    tokens do, and a limit that a single piece breaks is an error.

    Returns one row per piece: the id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset`` and with ``keep_ids`` the ``ids`` as little-endian 32-bit numbers. Null and empty texts are
    one piece of one token. Repeated rows are packed as often as they occur. Other columns are not read.
    """
    max_attention = float(capacity) ** 2 if max_attention is None else max_attention
    if max_attention < float(capacity) ** 2:
        raise ValueError("max_attention must allow one full piece")
    max_pieces = capacity if max_pieces is None else max_pieces
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    pieces = texts.mapInArrow(_pieces(definition, end_id, capacity), f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary")
    pieces = materialize(pieces if keep_ids else pieces.drop("ids"), "pieces")
    groups = max(1, round(pieces.count() / GROUP))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["id", "piece", "ids_crc32"], ignore_index=True)
        sequence, offset = best_fit(frame["length"].to_numpy(), capacity, max_pieces, max_attention)
        return frame.assign(sequence_id=frame["group"] * (1 << 32) + sequence, offset=offset).drop(columns="group")

    fields = f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, " + "ids binary, " * keep_ids + "sequence_id bigint, offset bigint"
    return dealt.groupBy("group").applyInPandas(pack, fields).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all ``documents`` in sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), keep_ids=False)

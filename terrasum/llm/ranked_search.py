"""Ranked search of documents by shared words, with the Best Position Algorithm.

1. Every task turns its documents into shards: for each document its length and how often it holds the words
   that are asked for. Their totals give each word its weight.
2. In a shard, each word has its documents in the order of their impact on the score. For an item, the lists of
   its words are read side by side from the top. A document met in one list is looked up in all of them, and
   its places there count as seen. A list's best position is where its unbroken run of seen places ends.
3. No unseen document can score more than the impacts at the best positions together. Once that sum is strictly
   below the k-th best score so far, the rest of the shard cannot matter, not even for ties.

A task carries the best documents of every item from shard to shard and returns them once, so that only ``k``
rows per item and task meet at the end. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasum.llm import words
from terrasum.session import materialize

#: Text in one shard; a longer document has its own.
SHARD_BYTES = 8 << 20
#: Words of items that are searched for at once, about; more items take further passes over the documents.
PASS_WORDS = 1 << 20
#: Places read from the top of each list at first; every further look doubles them.
FIRST_PLACES = 32
_GAPS = np.zeros(256, bool)
_GAPS[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True

_SHARD = {"n_docs": pa.int64(), "n_words": pa.int64(), "ids": pa.binary(), "lengths": pa.binary(), "docs": pa.binary(), "terms": pa.binary(), "times": pa.binary()}


def _word_hashes(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, hashes of all words, index of each row's first word) of slices of a text column."""
    for first, end, data, offsets in words.text_slices(column):
        starts, ends, rows = words.word_bounds(data, offsets, _GAPS)
        yield first, end, words.span_hashes(words.LOWER[data], starts, ends), rows


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = [np.unique(hashes[a:b]).view(np.int64) for _, _, hashes, rows in _word_hashes(batch.column(1)) for a, b in zip(rows[:-1], rows[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.list_(pa.int64()))], names=["item", "terms"])


def _shards(terms: np.ndarray):
    """Shards of (id, text) rows, holding the places of ``terms`` (sorted hashes) among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple] = []
        size = n_rows = 0

        def shard() -> pa.RecordBatch:
            ids, lengths, docs, found, times = (np.concatenate(x) for x in zip(*parts, strict=True))
            values = [int((lengths > 0).sum()), int(lengths.sum()), *(x.tobytes() for x in (ids, lengths, docs, found, times))]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, _SHARD.values(), strict=True)], names=list(_SHARD))

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, end, hashes, rows in _word_hashes(batch.column(1)):
                at = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
                held = np.flatnonzero(terms[at] == hashes) if len(terms) else at[:0]
                doc = np.searchsorted(rows, held, "right") - 1
                pairs, times = np.unique(doc * len(terms) + at[held], return_counts=True)
                doc, term = np.divmod(pairs, max(len(terms), 1))
                parts.append((ids[first:end], np.diff(rows), (doc + n_rows).astype(np.int32), term.astype(np.int32), times))
                n_rows += end - first
                size += len(hashes) * 6
                if size >= SHARD_BYTES:
                    yield shard()
                    parts, size, n_rows = [], 0, 0
        if parts:
            yield shard()

    return run


class Shard:
    """Postings of some documents, by document and, for every term, by falling impact."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        order = np.lexsort((ids[docs], -impacts, terms))
        self.ids, self.terms, self.impacts = ids, terms, impacts
        self.of_doc = np.searchsorted(docs, np.arange(len(ids) + 1))
        self.of_term = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.listed, self.falling = docs[order], impacts[order]
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.asked, self.seen, self.met = np.zeros(n_terms, bool), np.zeros(len(order), bool), np.zeros(len(ids), bool)

    def _look_up(self, docs: np.ndarray) -> np.ndarray:
        """Whole scores of ``docs``, whose places in all lists count as seen."""
        sizes = self.of_doc[docs + 1] - self.of_doc[docs]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.of_doc[docs] - ends + sizes, sizes)
        own = self.asked[self.terms[at]]
        at = at[own]
        self.seen[self.place[at]] = True
        return np.bincount(np.repeat(np.arange(len(docs)), sizes)[own], self.impacts[at], len(docs)).astype(np.int64)

    def search(self, terms: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of the scored ``ids`` so far and this shard's documents, best first, ties by id."""
        lists = [(int(a), int(b)) for a, b in zip(self.of_term[terms], self.of_term[terms + 1], strict=True) if a < b]
        best, ends = [a for a, _ in lists], [b for _, b in lists]
        self.asked[terms] = True
        met, count = [], FIRST_PLACES
        while True:
            highest = sum(int(self.falling[at]) for at, end in zip(best, ends, strict=True) if at < end)
            if highest == 0 or len(scores) == k and highest < scores[-1]:
                break
            docs = np.unique(np.concatenate([self.listed[at : min(at + count, end)] for at, end in zip(best, ends, strict=True)]))
            docs = docs[~self.met[docs]]
            self.met[docs] = True
            met.append(docs)
            found = self._look_up(docs)
            scores, ids = np.concatenate([scores, found]), np.concatenate([ids, self.ids[docs]])
            order = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[order], ids[order]
            for i, (at, end) in enumerate(zip(best, ends, strict=True)):
                if at < end:
                    gap = int(self.seen[at:end].argmin())
                    best[i] = end if self.seen[at + gap] else at + gap
            count *= 2
        self.asked[terms] = False
        for a, b in lists:
            self.seen[a:b] = False
        for docs in met:
            self.met[docs] = False
        return scores, ids


def ranked_documents(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", k: int = 50, b: int = 50) -> DataFrame:
    """For each item, the ``k`` documents that score highest for its words: item, ``rank`` (from 1), id and ``score``.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as a-z. With N
    documents that have words, ``df`` of them holding a word, and a document of n words against L words in all, a
    word found ``tf`` times adds ``floor(1000 * ln((2N + 2) / (2df + 1))) * (10**9 * tf // (1000 * tf + 20 * m))``,
    where ``m = 100 - b + b * n * N // L``. All documents count, whole; only scores above 0 are returned, equal ones by
    ascending id.

    Ids are whole numbers. Documents and items without an id take no part, null texts have no words, items of equal
    id are one item with the words of all, and each repeated document is ranked for itself. Other columns are not
    read. Empty tables give an empty result.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    asked = items.where(F.col(item_col).isNotNull()).select(F.col(item_col).cast("bigint").alias("item"), F.col(text_col).alias("text"))
    asked = asked.mapInArrow(_item_words, "item bigint, terms array<bigint>").groupBy("item").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    asked = materialize(asked, "item-words")
    n_passes = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // PASS_WORDS)
    results = [_search_pass(texts, asked.where(F.pmod(F.xxhash64("item"), F.lit(n_passes)) == i), k, b) for i in range(n_passes)]
    found = spark.createDataFrame([], "item bigint, id bigint, score bigint")
    for part in results:
        found = found.union(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _search_pass(texts: DataFrame, asked: DataFrame, k: int, b: int) -> DataFrame:
    """``item, id, score`` with at least the ``k`` best documents of each of the ``asked`` items."""
    context = texts.sparkSession.sparkContext
    items = asked.toPandas()  # about PASS_WORDS words
    terms, places = np.unique(np.array([x for own in items["terms"] for x in own], np.int64).view(np.uint64), return_inverse=True)
    bounds = np.cumsum([0, *map(len, items["terms"])])
    own = [places[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    schema = ", ".join(f"{name} {'bigint' if kind == pa.int64() else 'binary'}" for name, kind in _SHARD.items())
    shards = materialize(texts.mapInArrow(_shards(terms), schema), "search-shards")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(terms), np.int64)
        for batch in batches:
            for found in batch.column(0):
                held += np.bincount(np.frombuffer(found.as_buffer(), np.int32), minlength=len(terms))
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "df"])

    totals = shards.agg(F.sum("n_docs"), F.sum("n_words")).first()
    n_docs, n_words = (int(x or 0) for x in totals)
    held = shards.select("terms").mapInArrow(count, "term bigint, df bigint").groupBy("term").agg(F.sum("df").alias("df")).toPandas()
    weights = np.zeros(len(terms), np.int64)
    weights[held["term"].to_numpy(np.int64)] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held["df"].tolist()]
    shared = context.broadcast((items["item"].to_numpy(np.int64), own, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, own, weights = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(own)
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                kinds = (np.int64, np.int64, np.int32, np.int32, np.int64)
                ids, lengths, docs, found, times = (np.frombuffer(x.as_buffer(), kind) for x, kind in zip(row, kinds, strict=True))
                longer = 100 - b + b * lengths * n_docs // max(n_words, 1)
                impacts = weights[found] * (10**9 * times // (1000 * times + 20 * longer[docs]))
                some = impacts > 0
                shard = Shard(ids, docs[some], found[some], impacts[some], len(weights))
                best = [shard.search(terms, k, *top) for terms, top in zip(own, best, strict=True)]
        for item, (scores, ids) in zip(item_ids, best, strict=True):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], names=["item", "id", "score"])

    return materialize(shards.select(*list(_SHARD)[2:]).mapInArrow(search, "item bigint, id bigint, score bigint"), "search-results")


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents closest in wording to each item of ``benchmark``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return ranked_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text"))

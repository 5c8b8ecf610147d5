"""Text quality from a generalised additive model with pairwise interactions.

Every text is measured by a few figures, such as its share of capitals or of distinct words, each cut into bins. The
model's log odds are a sum of lookup tables: one per figure and one per pair of figures that act together. They are
learned by boosting: in turn, each table gets a shallow tree over its bins that corrects what all tables together
still get wrong. A score is then a few additions per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasum.llm import words

FIGURES = ("words", "word length", "distinct words", "repeated neighbours", "capitals", "digits", "marks", "symbols", "capitalised words", "repeated lines", "words a line")
BINS = 32
PAIRS = 8
ROUNDS, RATE, DEPTH = 150, 0.1, 2
#: Added to every leaf's weight, and the least weight (sum of p * (1 - p)) that a leaf may have.
PRIOR, LEAST_WEIGHT = 1.0, 2.0


def _is(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_CAPITALS, _DIGITS, _MARKS = _is("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _is("0123456789"), _is(".,;:!?'\"()-")
_SYMBOLS = _is("".join(map(chr, range(0x21, 0x7F)))) & ~_is("abcdefghijklmnopqrstuvwxyz") & ~_CAPITALS & ~_DIGITS & ~_MARKS
_BREAK = _is("\n")
_SHOWN = ~words.IS_SPACE & ((np.arange(256) & 0xC0) != 0x80)  # one byte of every character but white space


def _firsts(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many different values each row has; ``rows`` are the bounds of rows."""
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    _, first = np.unique(words.mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    return np.bincount(row[first], minlength=len(rows) - 1)


def measure(column: pa.Array) -> np.ndarray:
    """One row of ``FIGURES`` per text; null and empty texts have zeros."""
    out = [np.zeros((0, len(FIGURES)))]
    for _, _, data, offsets in words.text_slices(column):
        starts, ends, rows = words.word_bounds(data, offsets)
        line_starts, line_ends, line_rows = words.word_bounds(data, offsets, _BREAK)
        hashes = words.span_hashes(words.LOWER[data], starts, ends)
        n_words, n_lines = np.diff(rows), np.diff(line_rows)

        def count(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

        again = np.zeros(len(hashes), bool)
        again[1:] = hashes[1:] == hashes[:-1]
        again[rows[:-1][n_words > 0]] = False
        shown = count(_SHOWN[data], offsets)
        a_word, a_sign, a_line = np.maximum(n_words, 1), np.maximum(shown, 1), np.maximum(n_lines, 1)
        distinct_lines = _firsts(words.span_hashes(data, line_starts, line_ends), line_rows)
        figures = [np.log1p(n_words), shown / a_word, _firsts(hashes, rows) / a_word, count(again, rows) / a_word]
        figures += [count(kind[data], offsets) / a_sign for kind in (_CAPITALS, _DIGITS, _MARKS, _SYMBOLS)]
        figures += [count(_CAPITALS[data[starts]], rows) / a_word, (n_lines - distinct_lines) / a_line, np.log1p(n_words / a_line)]
        out.append(np.stack(figures, 1))
    return np.concatenate(out)


class Model(NamedTuple):
    """Upper bounds of each figure's bins, the common log odds, and tables by figure and by pair of figures."""

    cuts: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]


def _bins(figures: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(c, f) for c, f in zip(cuts, figures.T, strict=True)])


def tree(slope: np.ndarray, weight: np.ndarray, depth: int = DEPTH) -> tuple[np.ndarray, float]:
    """A shallow tree over a table of summed slopes and weights: its leaves' values by bin, and what it gains."""
    total, mass = slope.sum(), weight.sum()
    own = total**2 / (mass + PRIOR)
    best = None
    for axis in range(slope.ndim):
        other = tuple(a for a in range(slope.ndim) if a != axis)
        s, w = slope.sum(other).cumsum()[:-1], weight.sum(other).cumsum()[:-1]
        gain = np.where((w >= LEAST_WEIGHT) & (mass - w >= LEAST_WEIGHT), s**2 / (w + PRIOR) + (total - s) ** 2 / (mass - w + PRIOR) - own, 0)
        if len(gain) and gain.max() > (best[0] if best else 1e-9):
            best = gain.max(), axis, int(gain.argmax()) + 1
    if not depth or best is None:
        return np.full(slope.shape, total / (mass + PRIOR)), own
    _, axis, cut = best
    sides = [tree(*(np.take(x, range(*ends), axis) for x in (slope, weight)), depth - 1) for ends in ((0, cut), (cut, slope.shape[axis]))]
    return np.concatenate([s[0] for s in sides], axis), sides[0][1] + sides[1][1]


def fit_tables(figures: np.ndarray, good: np.ndarray) -> Model:
    """Tables for the log odds of ``good`` (0 or 1); one kind of label alone, or none, gives constant tables."""
    steps = np.linspace(0, 1, BINS + 1)[1:-1]
    cuts = [np.unique(np.quantile(f, steps)) if len(f) else np.zeros(0) for f in figures.T]
    start = float(np.log((good.sum() + 0.5) / (len(good) - good.sum() + 0.5)))
    binned, odds = _bins(figures, cuts), np.full(len(good), start)
    sizes = [len(c) + 1 for c in cuts]

    def summed(places: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-odds))
        return tuple(np.bincount(places, x, int(np.prod(shape))).reshape(shape) for x in (good - chance, chance * (1 - chance)))

    def boost(places: list[np.ndarray], shapes: list[tuple[int, ...]]) -> list[np.ndarray]:
        nonlocal odds
        tables = [np.zeros(s) for s in shapes]
        for _ in range(ROUNDS if len(good) else 0):
            for table, at, shape in zip(tables, places, shapes, strict=True):
                step = RATE * tree(*summed(at, shape))[0]
                table += step
                odds = odds + step.ravel()[at]
        return tables

    tables = boost(list(binned), [(s,) for s in sizes])
    both = {(i, j): binned[i] * sizes[j] + binned[j] for i, j in combinations(range(len(sizes)), 2)}
    # pairs that would correct most of what single figures leave
    gains = {p: tree(*summed(at, (sizes[p[0]], sizes[p[1]])))[1] for p, at in both.items()}
    pairs = sorted(gains, key=lambda p: (-gains[p], p))[:PAIRS]
    return Model(cuts, start, tables, pairs, boost([both[p] for p in pairs], [(sizes[i], sizes[j]) for i, j in pairs]))


def scores(figures: np.ndarray, model: Model) -> np.ndarray:
    """The chance that each text is good."""
    binned = _bins(figures, model.cuts)
    odds = model.start + sum(t[b] for t, b in zip(model.tables, binned, strict=True))
    odds = odds + sum(t[binned[i], binned[j]] for t, (i, j) in zip(model.pair_tables, model.pairs, strict=True))
    return 1 / (1 + np.exp(-odds))


def fit(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_docs: int = 20_000) -> Model:
    """Learn from at most ``max_docs`` labelled rows, taken by the order of their ids' hashes.

    Labels other than 0 and 1, and labels without a document, teach nothing.
    """
    sample = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("good"))
    sample = sample.orderBy(F.xxhash64("id"), "id").limit(max_docs)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id").select("text", "good")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(list(measure(batch.column(0))), pa.list_(pa.float64()))], names=["good", "figures"])

    rows = texts.mapInArrow(run, "good int, figures array<double>").toPandas()
    figures = np.stack(rows["figures"]) if len(rows) else np.zeros((0, len(FIGURES)))
    order = np.lexsort(figures.T)  # sums must not depend on the order in which tasks end
    return fit_tables(figures[order], rows["good"].to_numpy(float)[order])


def quality_scores(docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and ``score``, the chance from 0 to 1 that the text is good.

    Texts count whole. Null texts score like empty ones, repeated rows each for themselves; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores(measure(batch.column(1)), shared.value))], names=["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels by the ids' CRC-32."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit(docs, labels.where(~held_out))
    return quality_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))

"""Toxic spans and document scores from a linear-chain conditional random field.

1. Word and word-beginning features are counted per class over the labelled documents; those far commoner
   in toxic ones form the lexicon. A token is observed as the strength of its strongest feature, 0 for none.
2. Tokens are labelled toxic where a toxic document shows a lexicon feature, and the field (an emission
   weight per strength and a transition weight per pair of tags) is fitted to them by gradient ascent.
3. Forward and backward sums give every token's probability of being toxic. Stretches without features only
   multiply by one matrix again and again, so its powers stand for them.
4. A logistic curve, fitted on the same documents, turns the expected number of toxic tokens into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasum.llm import words
from terrasum.session import materialize

PREFIXES = (4, 5, 6)
STRENGTHS = 6
LEXICON = 4096
#: Log odds of a feature in toxic against clean documents, at least, and how many standard errors they
#: must lie above 0: among millions of features, many are common in a few toxic documents by chance.
LEAST_ODDS, LEAST_ERRORS = 2.0, 3.5
#: Tokens on either side of an observed one that the field is fitted on.
AROUND = 4
_LETTERS = np.ones(256, bool)
_LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


class Model(NamedTuple):
    """Sorted feature hashes with their strengths, the field's weights and the score's curve."""

    features: np.ndarray
    strengths: np.ndarray
    emission: np.ndarray
    transition: np.ndarray
    curve: tuple[float, float]


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word bounds, row bounds, and a column of feature hashes per kind (whole word, then beginnings)."""
    starts, ends, rows = words.word_bounds(data, offsets, _LETTERS)
    lower = words.LOWER[data]
    columns = [words.span_hashes(lower, starts, ends)]
    for k in PREFIXES:
        columns.append(np.where(ends - starts > k, words.span_hashes(lower, starts, np.minimum(ends, starts + k)) + np.uint64(k), np.uint64(0)))
    return starts, ends, rows, np.stack(columns)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(feature, toxic documents, clean documents) of each slice of (text, toxic) rows."""
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        for first, end, data, offsets in words.text_slices(batch.column(0)):
            _, _, rows, columns = _features(data, offsets)
            own = [np.unique(columns[:, a:b]) for a, b in zip(rows[:-1], rows[1:], strict=True)]
            which = np.repeat(toxic[first:end] == 1, [len(x) for x in own])
            hashes, place = np.unique(np.concatenate(own), return_inverse=True)
            bad = np.bincount(place, which, len(hashes)).astype(np.int64)
            good = np.bincount(place, ~which, len(hashes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(bad), pa.array(good)], names=["feature", "bad", "good"])


def observe(columns: np.ndarray, features: np.ndarray, strengths: np.ndarray) -> np.ndarray:
    """Strength of each token's strongest feature."""
    out = np.zeros(columns.shape[1], np.int64)
    if len(features):
        for column in columns:
            at = np.minimum(np.searchsorted(features, column), len(features) - 1)
            out = np.maximum(out, np.where(features[at] == column, strengths[at], 0))
    return out


def marginals(observed: np.ndarray, emission: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of tokens with an observation and their probabilities of being toxic, over the whole sequence."""
    places = np.flatnonzero(observed)
    if not len(places):
        return places, np.zeros(0)
    between = np.exp(transition)
    plain = between * np.exp(emission[0])  # one step onto a token without observation
    values, vectors = np.linalg.eig(plain)
    inverse = np.linalg.inv(vectors)
    scale = np.abs(values).max()
    walk = lambda n: ((vectors * (values / scale) ** n) @ inverse).real
    shown = np.exp(emission[observed[places]])
    gaps = np.diff(places) - 1
    steps = {int(n): walk(int(n)) for n in {*gaps.tolist(), int(places[0]), len(observed) - 1 - int(places[-1])}}
    # a sequence starts as if from a clean token before it
    forward, ahead = np.zeros((len(places), 2)), np.array([1.0, 0.0]) @ steps[int(places[0])] @ between
    for i in range(len(places)):
        forward[i] = ahead * shown[i]
        forward[i] /= forward[i].sum()
        if i < len(gaps):
            ahead = forward[i] @ steps[int(gaps[i])] @ between
    backward, behind = np.zeros((len(places), 2)), steps[len(observed) - 1 - int(places[-1])] @ np.ones(2)
    for i in reversed(range(len(places))):
        backward[i] = behind / behind.sum()
        if i:
            behind = steps[int(gaps[i - 1])] @ between @ (shown[i] * backward[i])
    both = forward * backward
    return places, both[:, 1] / both.sum(1)


def piece_codes(n: int, places: np.ndarray, strengths: np.ndarray) -> np.ndarray:
    """A number for each observed token of a text of ``n``: the strengths around it as digits."""
    row = np.zeros(n + 2 * AROUND, np.int64)
    row[places + AROUND] = strengths
    return sum((row[places + k] * (STRENGTHS + 1) ** k for k in range(2 * AROUND + 1)), np.zeros(len(places), np.int64))


def fit_field(observed: np.ndarray, tags: np.ndarray, amounts: np.ndarray, rounds: int = 300, rate: float = 0.5, decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Emission (strength, tag) and transition (tag, tag) weights from equally long tagged sequences, each found ``amounts`` times."""
    emission, transition = np.zeros((STRENGTHS + 1, 2)), np.zeros((2, 2))
    n, length = observed.shape
    seen_e, seen_t = np.zeros_like(emission), np.zeros_like(transition)
    np.add.at(seen_e, (observed.ravel(), tags.ravel()), np.repeat(amounts, length))
    np.add.at(seen_t, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), np.repeat(amounts, length - 1))
    for _ in range(rounds):
        shown, between = np.exp(emission)[observed], np.exp(transition)
        forward, backward = np.empty((length, n, 2)), np.ones((length, n, 2))
        for t in range(length):
            x = shown[:, t] * (forward[t - 1] @ between if t else 1)
            forward[t] = x / x.sum(1, keepdims=True)
        for t in reversed(range(length - 1)):
            x = (shown[:, t + 1] * backward[t + 1]) @ between.T
            backward[t] = x / x.sum(1, keepdims=True)
        node = forward * backward
        node /= node.sum(2, keepdims=True)
        expect_e = np.zeros_like(emission)
        for tag in (0, 1):
            expect_e[:, tag] = np.bincount(observed.T.ravel(), (node[:, :, tag] * amounts).ravel(), STRENGTHS + 1)
        edge = forward[:-1, :, :, None] * between * (shown.transpose(1, 0, 2)[1:] * backward[1:])[:, :, None, :]
        expect_t = (edge / edge.sum((2, 3), keepdims=True) * amounts[:, None, None]).sum((0, 1))
        emission += rate * ((seen_e - expect_e) / (seen_e.sum(1, keepdims=True) + 1) - decay * emission)
        transition += rate * ((seen_t - expect_t) / (seen_t.sum(1, keepdims=True) + 1) - decay * transition)
    return emission, transition


def fit_curve(amounts: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of the logistic curve from log(1 + amount) to the label, by Newton steps."""
    x, w = np.column_stack([np.ones(len(amounts)), np.log1p(amounts)]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (toxic - p) - 0.1 * w)
    return float(w[0]), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_docs: int = 10_000) -> Model:
    """Learn from at most ``max_docs`` labelled rows, taken by the order of their ids' hashes.

    Labels other than 0 and 1, and labels without a document, teach nothing.
    """
    sample = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("id"), "id").limit(max_docs)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id").select("text", "toxic")
    texts = materialize(texts, "labelled-texts")
    n_bad, n_all = (int(x or 0) for x in texts.agg(F.sum("toxic"), F.count("*")).first())

    counts = texts.mapInArrow(_count, "feature bigint, bad bigint, good bigint").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    odds = F.log((F.col("bad") + 0.5) / (n_bad + 1)) - F.log((F.col("good") + 0.5) / (n_all - n_bad + 1))
    error = F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    strong = counts.where("feature <> 0").withColumn("odds", odds).where((F.col("odds") >= LEAST_ODDS) & (F.col("odds") >= LEAST_ERRORS * error))
    chosen = strong.orderBy(F.desc(F.col("odds") * F.col("bad")), "feature").limit(LEXICON).toPandas()
    features = chosen["feature"].to_numpy(np.int64).view(np.uint64)
    strengths = np.clip(np.ceil((chosen["odds"].to_numpy(float) - LEAST_ODDS) + 0.5), 1, STRENGTHS).astype(np.int64)
    order = np.argsort(features)
    features, strengths = features[order], strengths[order]

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_pylist()
            for first, end, data, offsets in words.text_slices(batch.column(0)):
                _, _, rows, columns = _features(data, offsets)
                observed = observe(columns, features, strengths)
                found = [np.flatnonzero(observed[a:b]) for a, b in zip(rows[:-1], rows[1:], strict=True)]
                strength = [observed[a:b][x] for x, a, b in zip(found, rows[:-1], rows[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(toxic[first:end], pa.int32()), pa.array(np.diff(rows), pa.int64()), pa.array(found, pa.list_(pa.int64())), pa.array(strength, pa.list_(pa.int64()))], names=["toxic", "n", "places", "strengths"])

    observed = texts.mapInArrow(sequences, "toxic int, n bigint, places array<bigint>, strengths array<bigint>").toPandas()
    observed["places"], observed["strengths"] = ([np.asarray(x, np.int64) for x in observed[c]] for c in ("places", "strengths"))
    # equal pieces count as one with a weight; a piece without observations is there once in any case
    codes = [np.zeros(1, np.int64)]
    for toxic, n, places, strength in zip(observed["toxic"], observed["n"], observed["places"], observed["strengths"], strict=True):
        codes.append(piece_codes(n, places, strength) * 2 + toxic)
    codes, found = np.unique(np.concatenate(codes), return_counts=True)
    pieces = codes[:, None] // 2 // (STRENGTHS + 1) ** np.arange(2 * AROUND + 1) % (STRENGTHS + 1)
    emission, transition = fit_field(pieces, (pieces > 0) * (codes[:, None] % 2), found)
    amounts = np.zeros(len(observed))
    for i, (n, places, strength) in enumerate(zip(observed["n"], observed["places"], observed["strengths"], strict=True)):
        if len(places):
            row = np.zeros(n, np.int64)
            row[places] = strength
            amounts[i] = marginals(row, emission, transition)[1].sum()
    return Model(features, strengths, emission, transition, fit_curve(amounts, observed["toxic"].to_numpy(float)))


def toxic_spans(docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``score`` from 0 to 1 and ``spans``, the toxic words.

    A span is a run of words each more likely toxic than not, as characters (``start``, ``end`` exclusive).
    Null and empty texts get the score of a text without toxic words. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, strengths, emission, transition, (a, b) = shared.value
        for batch in batches:
            amounts = np.zeros(batch.num_rows)
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for first, _, data, offsets in words.text_slices(batch.column(1)):
                starts, ends, rows, columns = _features(data, offsets)
                observed = observe(columns, features, strengths)
                hits = np.searchsorted(np.flatnonzero(observed), rows)
                for k in np.flatnonzero(np.diff(hits)).tolist():
                    places, chance = marginals(observed[rows[k] : rows[k + 1]], emission, transition)
                    amounts[first + k] = chance.sum()
                    last = -2
                    for place in places[chance > 0.5].tolist():
                        word = rows[k] + place
                        at, end = (int(((data[offsets[k] : x] & 0xC0) != 0x80).sum()) for x in (starts[word], ends[word]))
                        if place == last + 1:
                            spans[first + k][-1]["end"] = end
                        else:
                            spans[first + k].append({"start": at, "end": end})
                        last = place
            score = 1 / (1 + np.exp(-np.clip(a + b * np.log1p(amounts), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], names=["id", "score", "spans"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, score double, spans array<struct<start bigint, end bigint>>").withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels by the ids' CRC-32."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit(docs, labels.where(~held_out))
    return toxic_spans(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

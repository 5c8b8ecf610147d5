"""Removal of passages of ``length`` bytes or more that occur more than once in a corpus.

Sorting all suffixes would move many times the corpus. Only suffixes at anchors are sorted: in every
stretch of ``WINDOW`` positions the one whose next bytes hash lowest. Equal passages have equal anchors,
and every string of ``length`` bytes holds one near its start together with the bytes up to a fixed
distance behind it, its core.

1. Anchors whose core hash is unique in the corpus cannot lie in a repeated passage and go.
2. Of the others, the surroundings are cut out. Equal surroundings are counted and kept once, so a group of
   copies of any size weighs as much as one of them.
3. They are sorted across the cluster as suffixes from the anchor: front-coded runs are exchanged by ranges
   of the core hash and merged by a loser tree that never compares known common prefixes again.
4. Neighbours in this order bound how far an anchor's suffix repeats. Strings that this allows are compared
   by hashes of all their ``length`` bytes among suffixes with the same core.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasum.llm import words
from terrasum.llm.suffix_runs import merge_runs, write_run
from terrasum.session import materialize

#: Positions among which an anchor is chosen, as a share of the passage length.
WINDOW_SHARE = 0.5
SEED_BYTES = 16
CHUNK = 1 << 19
#: Surroundings that are sorted into one run.
RUN_ROWS = 10_000
#: Bytes of surroundings that one merging task takes.
MERGE_BYTES = 16 << 20
_PLACE = np.uint64((1 << 21) - 1)


def _window(length: int) -> int:
    return int(length * WINDOW_SHARE)


def _sliding_least(values: np.ndarray, window: int) -> np.ndarray:
    """Smallest of each ``window`` neighbouring values, from the running minima of blocks."""
    blocks = np.full(-(-len(values) // window) * window, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - window + 1], ahead[window - 1 : len(values)])


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first, last): each anchor and the starts of the strings that it stands for."""
    window = _window(length)
    closed = np.zeros(len(data) + 1, np.int64)  # starts too near to their text's end
    np.add.at(closed, np.maximum(offsets[:-1], offsets[1:] - length + 1), 1)
    np.add.at(closed, offsets[1:], -1)
    closed = np.cumsum(closed)[:-1] > 0
    out = []
    for c in range(0, max(0, len(data) - length + 1), CHUNK):
        part = data[c : c + CHUNK + length - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * words._power(words._BASE, len(part)), out=sums[1:])
        seeds = (sums[SEED_BYTES:] - sums[:-SEED_BYTES]) * words._power(pow(words._BASE, -1, 1 << 64), len(part) + 1)[: len(part) + 1 - SEED_BYTES]
        seeds = (words.mix(seeds) & ~_PLACE) | np.arange(len(seeds), dtype=np.uint64)
        least = (_sliding_least(seeds, window) & _PLACE).astype(np.int64)
        starts = np.flatnonzero(~closed[c : c + len(part) - length + 1])
        if len(starts):
            anchor = least[starts]
            new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(starts) != 1)]))
            out.append(np.stack([anchor[new], starts[new], starts[np.append(new[1:], len(starts)) - 1]]) + c)
    return tuple(np.concatenate(out, 1)) if out else (np.zeros(0, np.int64),) * 3


def _anchors(length: int):
    core = length - _window(length) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in words.text_slices(batch.column(1)):
                at, first, last = find_anchors(data, offsets, length)
                order = np.searchsorted(offsets, at, "right") - 1
                before, more = at - first, last - first
                around = words.mix(words.span_hashes(data, first, last + length) + before.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(order + row)),
                        pa.array(first - offsets[order]),
                        pa.array(before.astype(np.int32)),
                        pa.array(more.astype(np.int32)),
                        pa.array(words.span_hashes(data, at, at + core).view(np.int64)),
                        pa.array(around.view(np.int64)),
                    ],
                    names=["print", "first", "before", "more", "core", "key"],
                )

    return run


def _surroundings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[list[tuple[int, int, int, bytes, int]]]:
    """(key, core, bytes before the anchor, bytes around it, times) of wanted anchors, in lists of about ``RUN_ROWS``.

    Copies of a text answer once.
    """
    done, rows = set(), []
    for batch in batches:
        for mark, text, wanted in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3), strict=True):
            if mark not in done:
                done.add(mark)
                text = text.as_py().encode()
                rows += [(w["key"], w["core"], w["before"], text[w["first"] : w["first"] + w["more"] + length], w["times"]) for w in wanted.as_py()]
                if len(rows) >= RUN_ROWS:
                    yield rows
                    rows = []
    yield rows


_HEAD = ">Q"
_TAIL = "<qqI"


def _sorted_runs(length: int, parts: int):
    """Front-coded runs of (core hash, suffix from the anchor, then the rest of the row), by core range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _surroundings(batches, length):
            groups: dict[int, list[bytes]] = {}
            for key, core, before, around, times in rows:
                head = core & ((1 << 64) - 1)
                suffix = around[before:]
                groups.setdefault(head * parts >> 64, []).append(struct.pack(_HEAD, head) + suffix + around[:before] + struct.pack(_TAIL, key, times, len(suffix)))
            yield pa.RecordBatch.from_arrays([pa.array(list(groups), pa.int64()), pa.array([write_run(sorted(x)) for x in groups.values()], pa.binary())], names=["part", "run"])

    return run


def _repeats_of_core(members: list[tuple[int, int, bytes, bytes, int]], length: int) -> Iterator[tuple[int, list[int]]]:
    """(key, bounds of repeated bytes from the first string's start) for suffixes with one core.

    Members are (key, times, bytes before the anchor, suffix, length the suffix shares with a neighbour).
    """
    starts, owners, reach, size = [], [], [], 0
    for k, (_, times, before, suffix, shared) in enumerate(members):
        count = len(before) + len(suffix) - length + 1
        back = len(before) - np.arange(count)  # bytes before the anchor
        at = np.arange(count)[(length - back <= shared) | (times > 1)]
        starts.append(at + size)
        reach.append(back[at])
        owners.append(np.full(len(at), k))
        size += len(before) + len(suffix)
    data = np.frombuffer(b"".join(before + suffix for _, _, before, suffix, _ in members), np.uint8)
    begin = np.cumsum([0] + [len(b) + len(s) for _, _, b, s, _ in members])
    starts, owners, reach = np.concatenate(starts), np.concatenate(owners), np.concatenate(reach)
    hashes = words.mix(words.span_hashes(data, starts, starts + length) + reach.astype(np.uint64))
    _, which = np.unique(hashes, return_inverse=True)
    times = np.array([m[1] for m in members])
    again = np.bincount(which, times[owners])[which] > 1 if len(which) else np.zeros(0, bool)
    starts, owners = starts[again], owners[again]
    cuts = np.flatnonzero((np.diff(owners) != 0) | (np.diff(starts) > length)) + 1
    spans: dict[int, list[int]] = {}
    for part in np.split(np.arange(len(starts)), cuts) if len(starts) else []:
        k = int(owners[part[0]])
        spans.setdefault(k, []).extend([int(starts[part[0]] - begin[k]), int(starts[part[-1]] - begin[k]) + length])
    for k, found in spans.items():
        yield members[k][0], found


def _merged(length: int):
    core = length - _window(length) + 1

    def run(table: pa.Table) -> pa.Table:
        keys, spans, members = [], [], []

        def close() -> None:
            for key, found in _repeats_of_core(members, length) if len(members) > 1 or members and members[0][1] > 1 else ():
                keys.append(key)
                spans.append(found)
            members.clear()

        head, tail = struct.calcsize(_HEAD), struct.calcsize(_TAIL)
        for string, shared in merge_runs(table.column("run").to_pylist()):
            key, times, size = struct.unpack(_TAIL, string[-tail:])
            suffix, before = string[head : head + size], string[head + size : -tail]
            if members and shared >= head + core:
                last = members[-1]
                both = min(shared - head, size, len(last[3]))
                members[-1] = (*last[:4], max(last[4], both))
            else:
                close()
                both = 0
            members.append((key, times, before, suffix, both))
        close()
        return pa.table({"key": pa.array(keys, pa.int64()), "spans": pa.array(spans, pa.list_(pa.int64()))})

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated bytes; the bounds come as (first, spans from there)."""
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, found in zip(batch.column(2), batch.column(3), strict=True):
            text = (text.as_py() or "").encode()
            bounds = sorted((x["first"] + a, x["first"] + b) for x in found.as_py() or [] for a, b in zip(x["spans"][::2], x["spans"][1::2], strict=True))
            parts, end, n = [], 0, 0
            begin = None
            for a, b in bounds:
                if begin is None or a > end:
                    parts.append(text[end:a])
                    begin, n = a, n + 1
                end = max(end, b)
            parts.append(text[end:])
            kept.append(b"".join(parts))
            removed.append(len(text) - len(kept[-1]))
            runs.append(n)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], names=["id", "kept", "n_removed", "n_spans"])


def drop_repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts more than once.

    Texts are UTF-8 bytes; strings never cross texts and are judged on the input. Returns one row per input
    row: the id, ``kept`` (the remaining bytes, which may cut a character), ``n_removed`` and ``n_spans``
    (maximal removed runs). Null and empty texts keep nothing and lose nothing. A repeated row repeats its
    text, so both lose all strings long enough. Other columns are not read.
    """
    if length < 4 * SEED_BYTES:
        raise ValueError(f"length must be at least {4 * SEED_BYTES}")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    fields = "print bigint, first bigint, before int, more int, core bigint, key bigint"
    anchors = materialize(texts.select("print", "text").mapInArrow(_anchors(length), fields), "anchors")
    cores = anchors.groupBy("core").agg(F.count("*").alias("times"), (F.min("key") != F.max("key")).alias("mixed")).where("times > 1")
    repeated = materialize(anchors.join(cores.drop("times"), "core"), "repeated-anchors")

    # one place stands for all equal surroundings; only where a core has several are their bytes compared
    once = repeated.where("mixed").groupBy("key").agg(F.min(F.struct("print", "first", "before", "more", "core")).alias("at"), F.count("*").alias("times"))
    once = materialize(once.select("at.*", "key", "times"), "suffixes")
    size = once.agg(F.sum(F.col("more") + length)).first()[0] or 0
    wanted = once.groupBy("print").agg(F.collect_list(F.struct("first", "before", "more", "core", "key", "times")).alias("wanted"))
    # both joins of texts below shuffle them alike, so Spark does it once
    runs = texts.join(wanted, "print").select("id", "print", "text", "wanted").mapInArrow(_sorted_runs(length, 1 + size // MERGE_BYTES), "part bigint, run binary")
    spans = runs.groupBy("part").applyInArrow(_merged(length), "key bigint, spans array<bigint>")

    whole = repeated.where("not mixed").select("print", "first", F.array(F.lit(0).cast("bigint"), (F.col("more") + length).cast("bigint")).alias("spans"))
    removed = repeated.where("mixed").select("print", "first", "key").distinct().join(spans, "key").select("print", "first", "spans").union(whole)
    removed = removed.groupBy("print").agg(F.collect_set(F.struct("first", "spans")).alias("removed"))
    out = texts.join(removed, "print", "left").select("id", "print", "text", "removed")
    return out.mapInArrow(_cut, f"id {kind}, kept binary, n_removed bigint, n_spans bigint").withColumnRenamed("id", id_col)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Byte counts of every document and the hash of what is left without repeated 400-byte strings."""
    found = drop_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", (F.length("kept") + F.col("n_removed")).cast("bigint").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

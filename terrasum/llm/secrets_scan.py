"""Secrets in texts, found by one automaton for all rules.

A rule's trigger is a short text that every match holds, so few states tell how far each rule has come.
All triggers are compiled into one
deterministic automaton that reads every byte once. Where a trigger ends, the rule's full pattern gives the
match's exact bounds, which continue behind the trigger.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasum.llm import words
from terrasum.llm.automata import BREAK, Automaton


class Rule(NamedTuple):
    """``pattern`` in full; group 1 (or the whole match) must have ``least`` characters to count."""

    kind: str
    trigger: str
    pattern: str
    least: int


_KEYWORDS = "(?:password|passwd|secret|token|api_?key)"
_EITHER_CASE = re.sub("[a-z]", lambda c: f"[{c[0]}{c[0].upper()}]", _KEYWORDS)
_ASSIGN = _EITHER_CASE + r"""["']?\x20*[:=]\x20*["']?"""
RULES = [
    Rule("assign", _ASSIGN + "[A-Za-z0-9+/_.=-]", _ASSIGN + "([A-Za-z0-9+/_.=-]+)", 8),
    Rule("access", "AKIA[A-Z0-9]", "AKIA[A-Z0-9]+", 16),
    Rule("hex", "[0-9a-f]{32}", "[0-9a-f]{32,}", 32),
    Rule("github", "gh[opsu]_[A-Za-z0-9]", "gh[opsu]_[A-Za-z0-9]+", 40),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
    Rule("web_token", r"\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 1),
]

_ready: dict[tuple[Rule, ...], tuple[Automaton, list[re.Pattern]]] = {}


def _compiled(rules: tuple[Rule, ...]) -> tuple[Automaton, list[re.Pattern]]:
    if rules not in _ready:
        _ready[rules] = Automaton([r.trigger for r in rules]), [re.compile(r.pattern.encode()) for r in rules]
    return _ready[rules]


def find_secrets(data: np.ndarray, offsets: np.ndarray, rules: tuple[Rule, ...]) -> dict[int, list[tuple[int, int, int]]]:
    """(start, rule number, end) in characters, sorted, of every row that holds secrets."""
    automaton, patterns = _compiled(rules)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    joined = np.full(len(data) + len(offsets), BREAK, np.uint8)
    joined[np.arange(len(data)) + rows] = data
    at, which = automaton.scan(joined)
    row_of = np.searchsorted(offsets[1:] + np.arange(1, len(offsets)), at, "right")
    found: dict[int, list[tuple[int, int, int]]] = {}
    done: dict[tuple[int, int], int] = {}
    texts: dict[int, bytes] = {}
    for place, row, bits in zip((at - row_of).tolist(), row_of.tolist(), which.tolist(), strict=True):
        begin = int(offsets[row])
        for k, rule in enumerate(rules):
            if bits >> k & 1 and place - begin >= done.get((row, k), 0):
                if row not in texts:
                    texts = {row: data[begin : offsets[row + 1]].tobytes()}
                match = patterns[k].search(texts[row], done.get((row, k), 0))
                if match is None or match.start() > place - begin:
                    continue
                done[row, k] = match.end()
                if match.end() - match.start(patterns[k].groups) >= rule.least:
                    characters = lambda n, text=texts[row]: len(text[:n].decode())
                    found.setdefault(row, []).append((characters(match.start()), k, characters(match.end())))
    return {row: sorted(spans) for row, spans in found.items()}


def secret_spans(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """One row per input row: the id and ``spans``, an array of (``kind``, ``start``, ``end``).

    Spans are sorted by start, then in the order of the rules; bounds are characters, the end exclusive.
    Matches of one rule are leftmost and do not overlap; too short ones are dropped after they took their
    place. Null and empty texts have no spans. Other columns are not read.
    """
    rules = tuple(RULES if rules is None else rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for first, _, data, offsets in words.text_slices(batch.column(1)):
                for row, found in find_secrets(data, offsets, rules).items():
                    spans[first + row] = [{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["id", "spans"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, spans array<struct<kind string, start bigint, end bigint>>")
    return found.withColumnRenamed("id", id_col)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = secret_spans(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    n = lambda spans: F.size(spans).cast("bigint")
    column: Column = F.sha2(joined(of("assign", "access", "hex")), 256)
    return found.select("doc_id", n(of("assign")).alias("n_assign"), n(of("access")).alias("n_access"), n(of("hex")).alias("n_hex"), column.alias("base_sha256"), joined("spans").alias("spans"))

"""Token ids of text columns: each distinct word is tokenised once per worker.

Byte-level BPE never merges across the pieces of its split pattern, so the ids of a text are those of
its pieces in order. Piece bounds come from character classes, vectorised over many texts.
"""

from __future__ import annotations

import os
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from terrasum.llm import words

OTHER, LETTER, NUMBER, SPACE, NONE, UNKNOWN = range(6)
_SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Distinct pieces whose ids a worker remembers before it starts afresh.
REMEMBERED = 700_000


def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}  # unassigned here may be a letter in the tokenizer's Unicode version
    out = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    out[[c for c in range(0x110000) if unicodedata.category(chr(c)) == "Cn"]] = UNKNOWN
    out[_SPACES] = SPACE
    return out


def piece_starts(points: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Marks the characters that begin a piece of the split pattern
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``."""
    n = len(points)
    kind = classes[points]
    before, after = np.full(n, NONE, np.uint8), np.full(n, NONE, np.uint8)
    before[1:], after[:-1] = kind[:-1], kind[1:]
    firsts = rows[:-1][np.diff(rows) > 0]
    before[firsts] = NONE
    after[rows[1:][np.diff(rows) > 0] - 1] = NONE
    after_blank = np.zeros(n, bool)
    after_blank[1:] = points[:-1] == 0x20
    after_blank[firsts] = False
    space = kind == SPACE
    start = np.where(space, (before != SPACE) | ((after != SPACE) & (after != NONE)), (kind != before) & ~after_blank)
    marks = np.flatnonzero((points == 0x27) & start & (after == LETTER))
    if len(marks):
        row_end = rows[np.searchsorted(rows, marks, "right")]
        at = lambda k: np.where(marks + k < row_end, points[np.minimum(marks + k, n - 1)], 0)
        one, two = at(1), at(2)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(marks), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        start[marks[short | long] + 1] = False
        start[marks[long] + 2] = False
        nexts = np.concatenate([marks[short] + 2, marks[long] + 3])
        ends = np.concatenate([row_end[short], row_end[long]])
        start[nexts[nexts < ends]] = True
    return start


class Encoder:
    """Ids of many texts at once, equal to those of the tokenizer itself."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.classes = _classes()
        self.known: dict[int, bytes] = {}

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows (UTF-8 ``data`` cut at ``offsets``), and the bounds of each row in them."""
        raw = data.tobytes()
        points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        if any(s in raw for s in self.special) or (self.classes[points] == UNKNOWN).any():
            ids = [np.array(self.tokenizer.encode(raw[a:b].decode(), add_special_tokens=False).ids, np.uint32) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            return np.concatenate(ids), np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        rows = np.searchsorted(at, offsets)
        starts = at[piece_starts(points, rows, self.classes)]
        ends = np.append(starts[1:], len(data))
        hashes, first, which = np.unique(words.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        keys = hashes.tolist()
        new = [i for i, h in enumerate(keys) if h not in self.known]
        if new:
            texts = [raw[starts[k] : ends[k]].decode() for k in first[new]]
            for i, e in zip(new, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
                self.known[keys[i]] = array("I", e.ids).tobytes()
        ids = [self.known[h] for h in keys]
        sizes = np.array([len(x) for x in ids]) // 4
        flat, begin = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(sizes) - sizes
        counts = sizes[which]
        total = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat(begin[which] - total[:-1], counts) + np.arange(total[-1])
        return flat[places], total[np.searchsorted(starts, offsets)]


_encoders: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """This worker's encoder for a tokenizer definition (JSON text)."""
    key = hash(definition)
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses all cores
        _encoders.clear()
        _encoders[key] = Encoder(definition)
    return _encoders[key]


def token_rows(column: pa.Array, definition: str):
    """(first row, ids, bounds) for consecutive slices of a text column."""
    for row, _, data, offsets in words.text_slices(column, 1 << 20):
        yield row, *encoder(definition).encode(data, offsets)

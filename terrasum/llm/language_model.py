"""Code lengths of documents under prediction by partial matching, trained on the corpus.

A text is coded as its words in lower case, each closed by a space, and an end mark. Four models stand
behind one another, each left for the next by an escape:

* the document so far: what followed the last word before, then all its words. It adapts as the text goes on;
* contexts across spaces: the last word and the word so far, as they stand in all training texts. The counts of
  word pairs hold those of every such context, as a beginning's count is the sum over the words that share it;
* a trie of all training words, byte by byte: the context of a byte is its word so far. What an escape costs
  is estimated from the training words, each left out in turn: how often would it have been new to a node so
  often visited, with so many different bytes behind it;
* the last three bytes, two, one, none, and at last an even chance, where a byte never followed its path.
  The bytes that did follow are excluded.

The trie's code length of a word does not depend on its neighbours, so each distinct word is scored once:

1. documents are dealt into blocks, and each block lists its distinct words;
2. the lists add up to the corpus' word counts, which are range-partitioned in dictionary order. Each range
   holds whole branches of the trie but for the paths to its first and last word, whose counts are shared;
3. each block also lists its distinct word pairs as short codes, dealt into parts by their first bits. A part
   adds up all blocks' counts and answers each block in the order of its own list, without the codes;
4. scores and pair counts go back to the blocks that asked, where the documents adapt them and are summed up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasum.llm import words
from terrasum.session import materialize

BLOCK_BYTES = 48 << 20
#: Text whose words are hashed and scored at a time.
SLICE_BYTES = 2 << 20
#: Distinct words that one task scores.
RANGE_WORDS = 300_000
#: Bytes of a word that the trie holds.
DEPTH = 16
ESCAPE_CLASSES = 64 * 16
END = b"\n"
#: Contexts of three bytes fall into so many classes, which bounds their table at any corpus size.
CONTEXT_CLASSES = 1 << 16
#: Part of each count that low orders leave to the next one.
DISCOUNT = 0.75
#: Weight of an escape from the document's words, for each distinct one, and from what followed the last word.
WORD_ESCAPE, PAIR_ESCAPE = 8.0, 16.0
#: Weight of an escape from what followed the last word in training texts: a factor and a power of its count, as
#: the number of different followers grows with it.
CONTEXT_ESCAPE, CONTEXT_GROWTH = 4.0, 0.7
#: Bits of a word pair's code that choose its part; 32 more tell it from others there. Among two thousand million
#: pairs, a new one is taken for a known one once in two thousand times.
PART_BITS = 10


def _tokens(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Lower-case bytes, starts, ends and hashes of all words, and the rows' bounds in them, per slice."""
    for _, _, data, offsets in words.text_slices(column, SLICE_BYTES):
        starts, ends, rows = words.word_bounds(data, offsets)
        lower = words.LOWER[data]
        yield lower, starts, ends, words.span_hashes(lower, starts, ends), rows


def _end_hash() -> int:
    return int(words.span_hashes(np.frombuffer(END, np.uint8), np.array([0]), np.array([1]))[0])


def _with_ends(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and an end mark for each row, and the rows' bounds in them."""
    return np.insert(hashes, rows[1:], np.uint64(_end_hash())), rows + np.arange(len(rows))


def pair_codes(tokens: np.ndarray) -> np.ndarray:
    """A code for each token and the one before it; a document's first one follows an end mark."""
    code = words.mix(words.mix(np.roll(tokens, 1)) + tokens)
    return code >> np.uint64(64 - PART_BITS) << np.uint64(32) | code & np.uint64(0xFFFFFFFF)


def _add_counts(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct codes and the sums of their counts."""
    own, which = np.unique(np.concatenate(codes), return_inverse=True)
    return own, np.bincount(which, np.concatenate(counts), len(own)).astype(np.int64)


def _add_pairs(table: pa.Table) -> pa.Table:
    """For each block's list of one part, the pairs' counts in all training texts, in the list's order."""
    codes, counts = ([np.frombuffer(x, "<u4") for x in table.column(c).to_pylist()] for c in ("pairs", "counts"))
    own, total = _add_counts(codes, counts)
    found = [total[np.searchsorted(own, x)].astype("<i8").tobytes() for x in codes]
    return pa.table({"block": table.column("block"), "hash": table.column("hash"), "counts": pa.array(found, pa.binary())})


def _block_words(table: pa.Table) -> pa.Table:
    """Distinct words of one block with their counts in training texts, and its word pairs, a row for each part."""
    train = table.column("train").to_numpy()
    pairs, pair_counts = [], []
    hashes, counts, texts, row = [np.array([_end_hash()], np.uint64)], [np.array([int(train.sum())])], [np.array([END], object)], 0
    for data, starts, ends, found, rows in _tokens(table.column("text")):
        n = len(rows) - 1
        weights = np.repeat(train[row : row + n], np.diff(rows)).astype(float)
        tokens, bounds = _with_ends(found, rows)
        codes, own = _add_counts([pair_codes(tokens)], [np.repeat(train[row : row + n], np.diff(bounds))])
        pairs.append(codes)
        pair_counts.append(own)
        row += n
        own, first, which = np.unique(found, return_index=True, return_inverse=True)
        raw = data.tobytes()
        hashes.append(own)
        counts.append(np.bincount(which, weights, len(own)).astype(np.int64))
        texts.append(np.array([raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)], object))
    every = np.concatenate(hashes)
    own, first, which = np.unique(every, return_index=True, return_inverse=True)
    total = np.bincount(which, np.concatenate(counts).astype(float), len(own)).astype(np.int64)
    codes, counts_of = _add_counts(pairs, pair_counts)
    part = (codes >> np.uint64(32)).astype(np.int64)
    parts, begin = np.unique(part, return_index=True)
    lists = [[x[a:b].astype("<u4").tobytes() for a, b in zip(begin, [*begin[1:], len(codes)], strict=True)] for x in (codes & np.uint64(0xFFFFFFFF), counts_of)]
    n, none = len(own), [None] * len(parts)
    return pa.table(
        {
            "block": pa.array(np.full(n + len(parts), table.column("block")[0].as_py()), pa.int64()),
            "hash": pa.array(np.concatenate([own.view(np.int64), parts])),
            "word": pa.array([*np.concatenate(texts)[first], *none], pa.binary()),
            "n": pa.array([*total.tolist(), *none], pa.int64()),
            "pairs": pa.array([None] * n + lists[0], pa.binary()),
            "counts": pa.array([None] * n + lists[1], pa.binary()),
        }
    )


def escape_class(visits: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Nodes visited about as often, with as many different next bytes, share their escape estimate."""
    return np.log2(np.maximum(visits, 1)).astype(np.int64) * 16 + np.minimum(kinds, 15)


class Trie:
    """The branch of the trie that a sorted range of words spans, as one row of symbols per word.

    Symbols are bytes + 1, a space closing each word, and 0 behind it.
    """

    def __init__(self, texts: list[bytes], counts: np.ndarray):
        self.counts = counts
        self.lengths = np.array([len(t) for t in texts]) + 1
        self.begin = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        at = self.begin[:, None] + np.arange(DEPTH)
        self.symbols = np.where(np.arange(DEPTH) < self.lengths[:, None], self.data[np.minimum(at, len(self.data) - 1)].astype(np.int16) + 1, 0)
        same = np.logical_and.accumulate(self.symbols[1:] == self.symbols[:-1], 1)
        self.shared = np.concatenate([[-1], same.sum(1)])  # symbols in common with the word before

    def starts(self, depth: int) -> np.ndarray:
        """First words of the nodes at a depth."""
        return np.flatnonzero(self.shared < depth)

    def escapes(self) -> tuple[np.ndarray, np.ndarray]:
        """New and all next bytes by escape class, when each training word is left out in turn."""
        new, every = np.zeros(ESCAPE_CLASSES), np.zeros(ESCAPE_CLASSES)
        starts = self.starts(0)
        for depth in range(min(DEPTH, int(self.lengths.max()))):
            below = self.starts(depth + 1)
            counts, first = np.add.reduceat(self.counts, below), np.searchsorted(below, starts)
            visits, kinds, once = (np.add.reduceat(x.astype(np.int64), first) for x in (counts, counts > 0, counts == 1))
            some = visits > 1
            visits, kinds, once = visits[some], kinds[some], once[some]
            fewer, same = escape_class(visits - 1, kinds - 1), escape_class(visits - 1, kinds)
            new += np.bincount(fewer, once, ESCAPE_CLASSES)
            every += np.bincount(fewer, once, ESCAPE_CLASSES) + np.bincount(same, visits - once, ESCAPE_CLASSES)
            starts = below
        return new, every

    def edges(self) -> Iterator[tuple[bytes, int, int]]:
        """(path, next symbol, training count) along the first and the last word."""
        seen = set()
        for word in (0, len(self.lengths) - 1):
            for depth in range(min(DEPTH, int(self.lengths[word]))):
                path = self.data[self.begin[word] : self.begin[word] + depth].tobytes()
                if path not in seen:
                    seen.add(path)
                    starts = self.starts(depth)
                    k = int(np.searchsorted(starts, word, "right")) - 1
                    a, b = starts[k], starts[k + 1] if k + 1 < len(starts) else len(self.lengths)
                    follow = np.bincount(self.symbols[a:b, depth], self.counts[a:b], 257)
                    yield from ((path, int(s), int(follow[s])) for s in np.flatnonzero(follow))


class LowOrders:
    """Chances of a byte after the last three bytes of a word, itself opened by three spaces.

    ``wide`` and ``narrow`` hold (sorted codes, counts), a code being a context's number and the next byte.
    """

    def __init__(self, wide: tuple[np.ndarray, np.ndarray], narrow: tuple[np.ndarray, np.ndarray]):
        codes, counts = narrow
        self.orders = []
        for own, n in ((codes & 255, counts), (codes & 0xFFFF, counts), narrow, wide):
            own, which = np.unique(own, return_inverse=True)
            n = np.bincount(which, n, len(own))
            contexts, which = np.unique(own >> 8, return_inverse=True)
            self.orders.append((own, n, contexts, np.bincount(which, n, len(contexts)), np.bincount(which, minlength=len(contexts))))

    def chances(self, wide: np.ndarray, narrow: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """Each order's discounted share, and what it leaves over by the next lower one."""
        out = np.full(len(byte), 1 / 256)
        for context, (codes, counts, contexts, totals, kinds) in zip((0 * narrow, narrow & 255, narrow, wide), self.orders, strict=True):
            if len(codes):
                row, at = (np.minimum(np.searchsorted(x, y), len(x) - 1) for x, y in ((contexts, context), (codes, context << 8 | byte)))
                seen = np.where(codes[at] == context << 8 | byte, counts[at] - DISCOUNT, 0)
                out = np.where(contexts[row] == context, (seen + DISCOUNT * kinds[row] * out) / totals[row], out)
        return out

    def after_escape(self, wide: np.ndarray, narrow: np.ndarray, byte: np.ndarray, node: np.ndarray, excluded: np.ndarray) -> np.ndarray:
        """Chances when the bytes that ``excluded`` marks for each one's ``node`` cannot come."""
        first = np.unique(node, return_index=True)[1]
        row, gone = np.nonzero(excluded)
        rest = 1 - np.bincount(row, self.chances(wide[first[row]], narrow[first[row]], gone), len(excluded))
        chance = self.chances(wide, narrow, byte)
        return chance / np.maximum(rest[node], chance)


def _contexts(trie: Trie) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of all words, the class of the three before it, and the two before it as a number."""
    padded = np.concatenate([[32, 32, 32], trie.data]).astype(np.int64)
    place = np.arange(len(trie.data)) - np.repeat(trie.begin, trie.lengths)
    one, two, three = (np.where(place < k, 32, padded[3 - k : len(padded) - k]) for k in (1, 2, 3))
    narrow = two << 8 | one
    return (words.mix((three << 16 | narrow).astype(np.uint64)) % np.uint64(CONTEXT_CLASSES)).astype(np.int64), narrow


def word_scores(trie: Trie, edges: dict[bytes, dict[int, int]], low: LowOrders, new: np.ndarray, every: np.ndarray) -> np.ndarray:
    """log10 chance of each word of a range, its closing space included."""

    def escape(visits: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        at = escape_class(visits, kinds)
        return (new[at] + kinds / (visits + kinds)) / (every[at] + 1)

    n = len(trie.lengths)
    score, left = np.zeros(n), np.full(n, -1)  # where a word left the trie
    first, last = (trie.data[trie.begin[w] : trie.begin[w] + trie.lengths[w]].tobytes() for w in (0, n - 1))

    def level(depth: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of the nodes and their training counts, completed for shared paths."""
        starts = trie.starts(depth)
        totals = np.add.reduceat(trie.counts, starts)
        for word, text in ((0, first), (n - 1, last)):
            if depth < len(text) and text[:depth] in edges:
                totals[np.searchsorted(starts, word, "right") - 1] = sum(edges[text[:depth]].values())
        return starts, totals

    wide, narrow = _contexts(trie)
    data = trie.data.astype(np.int64)
    starts, totals = level(0)
    for depth in range(min(DEPTH, int(trie.lengths.max()))):
        here = np.searchsorted(starts, np.arange(n), "right") - 1
        below, counts = level(depth + 1) if depth + 1 < DEPTH else (trie.starts(depth + 1), np.add.reduceat(trie.counts, trie.starts(depth + 1)))
        # a path that ends here has no edges of its own, but its last edge may be shared
        for word, text in ((0, first), (n - 1, last)):
            if depth < len(text):
                counts[np.searchsorted(below, word, "right") - 1] = edges.get(text[:depth], {}).get(text[depth] + 1, 0)
        kinds = np.add.reduceat((counts > 0).astype(np.int64), np.searchsorted(below, starts))
        for word, text in ((0, first), (n - 1, last)):
            if depth < len(text):
                kinds[np.searchsorted(starts, word, "right") - 1] = len(edges.get(text[:depth], {}))
        ahead = counts[np.searchsorted(below, np.arange(n), "right") - 1]
        total, kind = totals[here], kinds[here]
        on = (left < 0) & (trie.lengths > depth)
        known = on & (ahead > 0)
        score[known] += np.log10((1 - escape(total[known], kind[known])) * ahead[known] / total[known])
        lost = np.flatnonzero(on & (ahead == 0))
        left[lost] = depth + 1
        escaped = lost[total[lost] > 0]
        score[escaped] += np.log10(escape(total[escaped], kind[escaped]))
        plain = lost[total[lost] == 0]
        at = trie.begin[plain] + depth
        score[plain] += np.log10(low.chances(wide[at], narrow[at], data[at]))
        for part in np.array_split(escaped, 1 + len(escaped) // 4096) if len(escaped) else []:
            nodes, which = np.unique(here[part], return_inverse=True)
            excluded = np.zeros((len(nodes), 257), bool)
            for k, node in enumerate(nodes.tolist()):
                a, b = starts[node], starts[node + 1] if node + 1 < len(starts) else n
                excluded[k, trie.symbols[a:b, depth][trie.counts[a:b] > 0]] = True
                for word, text in ((0, first), (n - 1, last)):
                    if a <= word < b and depth < len(text):
                        excluded[k, list(edges.get(text[:depth], {}))] = True
            at = trie.begin[part] + depth
            score[part] += np.log10(low.after_escape(wide[at], narrow[at], data[at], which, excluded[:, 1:]))
        starts, totals = below, counts
    # what follows an escape or lies deeper than the trie
    left = np.where(left < 0, np.minimum(DEPTH, trie.lengths), left)
    size = trie.lengths - left
    if size.sum():
        at = np.repeat(trie.begin + left - (np.cumsum(size) - size), size) + np.arange(size.sum())
        chance = np.log10(low.chances(wide[at], narrow[at], data[at]))
        score += np.bincount(np.repeat(np.arange(n), size), chance, n)
    return score


def _earlier(keys: np.ndarray) -> np.ndarray:
    """How often each key stands further ahead."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]])[: len(keys)])
    out = np.empty(len(keys), np.int64)
    out[order] = np.arange(len(keys)) - np.repeat(first, np.diff(np.append(first, len(keys))))
    return out


def _blend(score: np.ndarray, seen: np.ndarray, total: np.ndarray, escape: np.ndarray | float) -> np.ndarray:
    """log10 of a share ``seen / total`` with an escape to the chance behind ``score``."""
    left = np.where(total > 0, escape, 1)
    known = np.log10(np.maximum(seen, 1) + left * 10**score)
    return np.where(seen > 0, known, score + np.log10(left)) - np.log10(total + left)


def adapted_scores(score: np.ndarray, tokens: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """log10 chances of tokens (hashes) given those before them in their document.

    ``score`` has their chances without any context; ``rows`` bounds the documents.
    """
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    place = np.arange(len(tokens)) - rows[row]
    own = words.mix(tokens + words.mix(row.astype(np.uint64) + np.uint64(1)))
    seen = _earlier(own)
    kinds = np.concatenate([[0], np.cumsum(seen == 0)])
    score = _blend(score, seen, place, WORD_ESCAPE * (kinds[:-1] - kinds[rows[row]]))
    before = np.roll(own, 1)
    pairs = np.where(place > 0, _earlier(words.mix(before) + tokens), 0)
    return _blend(score, pairs, np.where(place > 0, np.roll(seen, 1), 0), PAIR_ESCAPE)


def _trie(table: pa.Table) -> Trie:
    table = table.sort_by("word")
    return Trie(table.column("word").to_pylist(), table.column("n").to_numpy())


def score_documents(docs: DataFrame, train: Column, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 chance of every document under a model of those for which ``train`` holds.

    Returns one row per input row: the id, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens`` (all training tokens), ``base_score`` (each token by its smoothed share of
    the training tokens alone) and ``score`` (prediction by partial matching). Null and empty texts are
    one end. Without training texts all bytes are equally likely. Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    kind = texts.schema["id"].dataType.simpleString()
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("id", F.length("text")), F.lit(1 + size // BLOCK_BYTES)))

    lists = materialize(dealt.groupBy("block").applyInArrow(_block_words, "block bigint, hash bigint, word binary, n bigint, pairs binary, counts binary"), "block-words")
    asked = lists.where("word is not null").select("block", "hash", "word", "n")
    pairs = lists.where("word is null").select("block", "hash", "pairs", "counts").groupBy("hash").applyInArrow(_add_pairs, "block bigint, hash bigint, counts binary")
    types = materialize(asked.groupBy("hash").agg(F.first("word").alias("word"), F.sum("n").alias("n")), "word-counts")
    n_types, n_known, n_all = (int(x or 0) for x in types.agg(F.count("*"), F.count_if(F.col("n") > 0), F.sum("n")).first())
    ranges = 1 + n_types // RANGE_WORDS
    types = materialize(types.repartitionByRange(ranges, "word").withColumn("range", F.spark_partition_id()), "word-ranges")

    def outline(table: pa.Table) -> pa.Table:
        """The range's shared paths and, without a path, its counts of escapes."""
        trie = _trie(table)
        paths, symbols, counts = zip(*trie.edges(), strict=True) if trie.counts.any() else ((), (), ())
        escapes = np.concatenate(trie.escapes()).astype(np.int64)
        codes = np.flatnonzero(escapes)
        return pa.table({"path": pa.array([*paths, *[None] * len(codes)], pa.binary()), "code": pa.array([*symbols, *codes.tolist()], pa.int64()), "n": pa.array([*counts, *escapes[codes].tolist()], pa.int64())})

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many distinct training words of a task hold each byte after each context."""
        total: tuple[dict[int, int], dict[int, int]] = {}, {}
        for batch in batches:
            trie = Trie(batch.column(0).to_pylist(), batch.column(1).to_numpy())
            for sums, context in zip(total, _contexts(trie), strict=True):
                codes, counts = np.unique((context << 8 | trie.data)[np.repeat(trie.counts > 0, trie.lengths)], return_counts=True)
                for code, n in zip(codes.tolist(), counts.tolist(), strict=True):
                    sums[code] = sums.get(code, 0) + n
        for wide, sums in zip((True, False), total, strict=True):
            yield pa.RecordBatch.from_arrays([pa.array([wide] * len(sums), pa.bool_()), pa.array(list(sums), pa.int64()), pa.array(list(sums.values()), pa.int64())], names=["wide", "code", "n"])

    # at most 2 ** 24 codes of each kind, and 2 * DEPTH * 257 edges for each range
    low = types.select("word", "n").mapInArrow(contexts, "wide boolean, code bigint, n bigint").groupBy("wide", "code").agg(F.sum("n").alias("n")).toPandas()
    low = [(own["code"].to_numpy(np.int64), own["n"].to_numpy(float)) for own in (low[low["wide"] == wide] for wide in (True, False))]
    found = types.groupBy("range").applyInArrow(outline, "path binary, code bigint, n bigint").groupBy("path", "code").agg(F.sum("n").alias("n")).toPandas()
    edges: dict[bytes, dict[int, int]] = {}
    shared = found[found["path"].notna()]
    for path, code, n in zip(shared["path"], shared["code"], shared["n"], strict=True):
        edges.setdefault(bytes(path), {})[int(code)] = int(n)
    escapes = found[found["path"].isna()]
    new, every = np.bincount(escapes["code"].to_numpy(np.int64), escapes["n"].to_numpy(float), 2 * ESCAPE_CLASSES).reshape(2, -1)
    model = spark.sparkContext.broadcast((edges, low, new, every))

    def score(table: pa.Table) -> pa.Table:
        table = table.sort_by("word")
        edges, low, new, every = model.value
        return pa.table({"hash": table.column("hash"), "n": table.column("n"), "score": pa.array(word_scores(_trie(table), edges, LowOrders(*low), new, every).astype(np.float32))})

    scored = types.groupBy("range").applyInArrow(score, "hash bigint, n bigint, score float")
    answers = asked.select("block", "hash").join(scored, "hash").select("block", "hash", "n", "score").unionByName(pairs, allowMissingColumns=True)

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        followed = answers.filter(pc.is_valid(answers.column("counts"))).sort_by("hash").column("counts").to_pylist()
        followed = np.frombuffer(b"".join(followed), "<i8")
        answers = answers.filter(pc.is_null(answers.column("counts")))
        slices = [_with_ends(found, rows) for _, _, _, found, rows in _tokens(texts.column("text"))]
        pairs = np.unique(np.concatenate([np.unique(pair_codes(tokens)) for tokens, _ in slices])) if slices else None
        order = np.argsort(known := answers.column("hash").to_numpy().view(np.uint64))
        known, n, score = known[order], answers.column("n").to_numpy()[order], answers.column("score").to_numpy()[order]
        base = np.log10((n + 0.1) / (n_all + 0.1 * (n_known + 1)))
        values = np.stack([np.ones(len(n)), n > 0, base, score])
        out = []
        for hashes, rows in slices:
            at = np.searchsorted(known, hashes)
            own = values[:, at]
            # a word is followed as often as it occurs, and an end mark by the first word of a text
            before = np.roll(n[at], 1)
            own[3] = _blend(own[3], followed[np.searchsorted(pairs, pair_codes(hashes))], before, CONTEXT_ESCAPE * before**CONTEXT_GROWTH)
            own[3] = adapted_scores(own[3], hashes, rows)
            out.append(np.add.reduceat(own, rows[:-1], axis=1))
        tokens, seen, base, score = np.concatenate(out, 1) if out else np.zeros((4, 0))
        return pa.table({"id": texts.column("id"), "n_tokens": tokens.astype(np.int64), "n_known": seen.astype(np.int64), "train_tokens": np.full(len(tokens), n_all, np.int64), "base_score": base, "score": score})

    fields = f"id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return dealt.select("block", "id", "text").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(add_up, fields).withColumnRenamed("id", id_col)


def document_code_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document, learned from nine tenths of them by the ids' CRC-32."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_documents(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

"""Near-duplicate groups of documents, found with SetSketch registers.

Each document is the set of its distinct word shingles. A SetSketch keeps, for
each of ``REGISTERS`` hash functions, the smallest exponentially distributed
value of the set on a logarithmic scale, cut to 16 bits. Two sketches merge by
taking the larger register, and registers agree with about the probability of
the sets' Jaccard similarity, so

1. equal sets collapse into one node;
2. nodes sharing a band of registers are candidates. Each bucket links to its
   best connected member only, so a bucket of any size gives linearly many pairs;
3. the similarity of a pair is estimated by maximum likelihood from how many
   registers are larger, equal and smaller; clearly different pairs go;
4. the rest is confirmed on the full shingle sets;
5. where a bucket still holds several groups, members outside its largest group
   are compared with all others in blocks, so that no link is lost to step 2.

A pair at similarity 0.8 shares no band with probability 3e-6, and less above.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasum.llm import words
from terrasum.session import materialize

REGISTERS = 160
BAND = 5
SCALE = 1.001
RATE = 20.0
#: An estimate this far below the threshold is over four standard errors away.
MARGIN = 0.15
#: Shingles in one block of documents that are compared with another block.
BLOCK_SHINGLES = 500_000

_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, REGISTERS, dtype=np.uint64) | np.uint64(1)


def _sets(column: pa.Array, shingle_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct sorted shingle hashes row after row, and each row's bounds within them."""
    for _, _, data, offsets in words.text_slices(column):
        starts, ends, rows = words.word_bounds(data, offsets)
        hashes = words.span_hashes(words.LOWER[data], starts, ends)
        hashes, bounds = words.shingle_hashes(hashes, rows, shingle_words)
        sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield (np.concatenate(sets) if sets else hashes), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def _registers(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of 16-bit registers for each non-empty set."""
    out = np.empty((len(bounds), REGISTERS), np.uint16)
    for i, seed in enumerate(_SEEDS):
        least = np.minimum.reduceat((hashes * seed) ^ (hashes >> np.uint64(29)), bounds)
        value = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
        out[:, i] = np.clip(np.floor(1 - np.log(np.maximum(value, 1e-300)) / np.log(SCALE)), 0, 65535)
    return out


def _sketch(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            done = 0
            for hashes, bounds in _sets(batch.column(1), shingle_words):
                sizes = np.diff(bounds)
                full = sizes > 0
                prints = np.zeros((2, len(sizes)), np.uint64)
                registers = np.array([b""] * len(sizes), object)
                if full.any():
                    at = bounds[:-1][full]
                    prints[0, full] = np.add.reduceat(words.mix(hashes), at)
                    prints[1, full] = np.add.reduceat(words.mix(hashes + np.uint64(77)), at)
                    registers[full] = [r.tobytes() for r in _registers(hashes, at)]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(done, len(sizes)),
                        pa.array(sizes, pa.int64()),
                        pa.array(prints[0].view(np.int64)),
                        pa.array(prints[1].view(np.int64)),
                        pa.array(registers.tolist(), pa.binary()),
                    ],
                    names=["id", "n", "print_a", "print_b", "registers"],
                )
                done += len(sizes)

    return run


def _full_sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [hashes[a:b].tobytes() for hashes, bounds in _sets(batch.column(1), shingle_words) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], names=["id", "shingles"])

    return run


def estimate_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of sketch pairs whose set sizes are known."""
    more, less = (left > right).sum(1), (left < right).sum(1)
    same = left.shape[1] - more - less
    u = n_left / (n_left + n_right)
    v = 1 - u
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (SCALE - 1) / SCALE) / np.log(SCALE)

    def likelihood(j: np.ndarray) -> np.ndarray:
        p, q = chance(u - v * j), chance(v - u * j)
        return more * np.log(p) + less * np.log(q) + same * np.log(np.maximum(1 - p - q, 1e-9))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(24):
        a, b = low + (high - low) / 3, high - (high - low) / 3
        rising = likelihood(a) < likelihood(b)
        low, high = np.where(rising, a, low), np.where(rising, high, b)
    return (low + high) / 2


def _estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, REGISTERS) for k in (2, 3))
            n, m = (batch.column(k).to_numpy(zero_copy_only=False).astype(float) for k in (4, 5))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(estimate_similarity(a, b, n, m))], names=["a", "b", "estimate"])


def _confirm(threshold: float):
    percent = round(threshold * 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); the component is its smallest node.

    Alternates two star steps: link larger neighbours to a node's smallest one, then smaller ones
    likewise. Both are a minimum per node (combined before the shuffle) and a join.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        small = edges.join(least, "a")
        edges = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        edges = materialize(edges, "links")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = now


def _linked(links: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` whose two nodes are still in different components."""
    groups = connected_components(links)
    one = groups.select(F.col("node").alias("a"), F.col("component").alias("group_a"))
    two = groups.select(F.col("node").alias("b"), F.col("component").alias("group_b"))
    apart = pairs.join(one, "a", "left").join(two, "b", "left")
    return apart.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select(pairs.columns)


def _across_groups(placed: DataFrame, sets: DataFrame, id_type: str, threshold: float) -> DataFrame:
    """Links between different components among the nodes that share a ``main`` component's buckets.

    Nodes outside the main component are compared with all. Both sides are cut into blocks of about
    ``BLOCK_SHINGLES``, and only links leave a pair of blocks.
    """
    blocks = placed.groupBy("main").agg((1 + F.floor(F.sum("n") / BLOCK_SHINGLES)).alias("blocks"))
    full = placed.join(blocks, "main").join(sets, F.col("node") == F.col("id"))
    full = full.withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).withColumn("one", F.struct("node", F.xxhash64("component").alias("component"), "shingles"))
    side = lambda df, name: df.groupBy("main", "block").agg(F.collect_list("one").alias(name)).drop("block")
    pairs = side(full.where("component <> main"), "few").join(side(full, "others"), "main").select("few", "others")
    percent = round(threshold * 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for few, others in zip(batch.column(0), batch.column(1), strict=True):
                few, others = few.values, others.values
                sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in others.field("shingles")]
                sizes = np.array([len(x) for x in sets])
                hashes, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
                order = np.argsort(hashes, kind="stable")
                hashes, owners = hashes[order], owners[order]
                groups = others.field("component").to_numpy()
                a, b = [], []
                for i, (group, shingles) in enumerate(zip(few.field("component").to_pylist(), few.field("shingles"), strict=True)):
                    own = np.frombuffer(shingles.as_buffer(), np.uint64)
                    low, high = np.searchsorted(hashes, own), np.searchsorted(hashes, own, "right")
                    span = high - low
                    at = np.repeat(high - np.cumsum(span), span) + np.arange(span.sum())
                    both = np.bincount(owners[at], minlength=len(sets))
                    linked = np.flatnonzero((groups != group) & (100 * both >= percent * (len(own) + sizes - both)))
                    linked = linked[np.unique(groups[linked], return_index=True)[1]]  # one link joins two groups
                    a += [i] * len(linked)
                    b += linked.tolist()
                yield pa.RecordBatch.from_arrays([few.field("node").take(pa.array(a, pa.int64())), others.field("node").take(pa.array(b, pa.int64()))], names=["a", "b"])

    return pairs.mapInArrow(run, f"a {id_type}, b {id_type}")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``threshold`` or more.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the smallest id reachable
    over links, its own included) and ``kept`` (the row whose id that is). Null and blank texts have no
    shingles and stand alone. Rows repeating an id share its component; a row without an id takes the
    component of equal texts, if any, and is kept only without one. Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = materialize(texts.mapInArrow(_sketch(shingle_words), f"id {id_type}, n bigint, print_a bigint, print_b bigint, registers binary"), "sketches")
    same_set = ["n", "print_a", "print_b"]
    nodes = materialize(sketches.where("n > 0 and id is not null").groupBy(same_set).agg(F.min("id").alias("node"), F.min_by("registers", "id").alias("registers")), "sketch-classes")

    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.xxhash64(i, F.substring("registers", i * (2 * BAND) + 1, F.lit(2 * BAND))))
    members = nodes.select("node", F.explode(bands).alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(members.join(crowded, "bucket"), "buckets")
    degree = members.groupBy("node").agg(F.sum("size").alias("degree"))
    hubs = members.join(degree, "node").groupBy("bucket").agg(F.max_by("node", F.struct("degree", "node")).alias("hub"))
    # a member comes first and its hub second: the most likely hub of each member then settles most links at once
    pairs = members.join(hubs, "bucket").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()

    def likely(pairs: DataFrame) -> DataFrame:
        side = lambda k: nodes.select(F.col("node").alias(k), F.col("registers").alias(f"registers_{k}"), F.col("n").alias(f"n_{k}"))
        both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "registers_a", "registers_b", "n_a", "n_b")
        return both.mapInArrow(_estimate, f"a {id_type}, b {id_type}, estimate double").where(F.col("estimate") >= threshold - MARGIN)

    def sets_of(pairs: DataFrame) -> DataFrame:
        # written first: its size is then known before the join, and whole texts are shuffled only if it is large
        needed = materialize(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "compared")
        return materialize(texts.join(needed, "id").dropDuplicates(["id"]).mapInArrow(_full_sets(shingle_words), f"id {id_type}, shingles binary"), "shingles")

    def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        side = lambda k: sets.select(F.col("id").alias(k), F.col("shingles").alias(f"shingles_{k}"))
        both = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").select("a", "b", "shingles_a", "shingles_b")
        return materialize(both.mapInArrow(_confirm(threshold), f"a {id_type}, b {id_type}"), "confirmed")

    starred = materialize(likely(pairs), "pairs")
    sets = sets_of(starred)
    best = starred.groupBy("a").agg(F.max_by("b", "estimate").alias("b"))
    links = confirmed(best, sets)
    rest = _linked(links, starred.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = links.union(confirmed(rest.join(best, ["a", "b"], "left_anti").join(best.toDF("b", "a"), ["a", "b"], "left_anti"), sets))

    # a bucket still holding several groups: whoever is outside its largest one meets all others, in blocks
    groups = connected_components(links)
    placed = members.where("size > 2").join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    counts = placed.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    main = counts.groupBy("bucket").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    placed = placed.join(main, "bucket").select("main", "node", "component").distinct().join(nodes.select("node", "n"), "node")
    placed = materialize(placed, "open-groups")
    if not placed.isEmpty():
        sets = sets_of(placed.select(F.col("node").alias("a"), F.col("node").alias("b")))
        links = links.union(materialize(_across_groups(placed, sets, id_type, threshold), "late-links"))
        groups = connected_components(links)

    found = nodes.join(groups, "node", "left").select(*same_set, F.coalesce("component", "node").alias("component"))
    out = sketches.select("id", *same_set).join(found, same_set, "left")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return out.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` by their two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), shingle_words=2)

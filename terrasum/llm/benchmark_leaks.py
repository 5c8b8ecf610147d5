"""Documents that contain items of an evaluation benchmark.

Texts are compared as sets of word shingles, each weighted by its length in characters.

1. Of every item, the heaviest shingles are indexed until they hold over ``1 - threshold`` of its weight.
   A passage as similar as the threshold must share one of them, so wherever one occurs in a document,
   the window of the item's size around it is taken, and no other window can match.
2. Windows and items get 64-bit SimHash fingerprints. Fingerprints are cut into ``RADIUS + 1`` blocks;
   two that differ in at most ``RADIUS`` bits agree in a block, so a join on (size, block) finds them all.
3. Pairs within the radius are confirmed by their exact weighted similarity.

At similarity 0.8 fingerprints differ in about 10 bits; 20 lies over three standard deviations above.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasum.llm.text_columns import fold_case, split_words
from terrasum.session import materialize

RADIUS = 20


def _shingles(words: Column, length: int) -> Column:
    """(hash, weight) of every run of ``length`` words, in order."""
    run = lambda i: [F.get(words, i + k) for k in range(length)]
    count = F.size(words) - length
    one = lambda i: F.struct(F.xxhash64(*run(i)).alias("hash"), sum((F.length(w) for w in run(i)), F.lit(0)).alias("weight"))
    return F.when(count >= 0, F.transform(F.sequence(F.lit(0), count), one))


def _fingerprint(shingles: Column) -> Column:
    """SimHash: each bit is the weighted majority of the shingles' hash bits."""
    vote = lambda bit: F.aggregate(shingles, F.lit(0).cast("bigint"), lambda n, s: n + F.when(F.getbit(s["hash"], bit) == 1, s["weight"]).otherwise(-s["weight"]))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), lambda x, bit: F.when(vote(bit) > 0, x.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))).otherwise(x))


def _blocks(fingerprint: Column) -> Column:
    """(block number, its bits) of a fingerprint cut into RADIUS + 1 blocks."""
    edges = [round(64 * i / (RADIUS + 1)) for i in range(RADIUS + 2)]
    cut = lambda a, b: F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1))
    return F.array(*[F.struct(F.lit(i).alias("block"), cut(a, b).alias("bits")) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))])


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Passages of ``docs`` that match a benchmark item with weighted similarity ``threshold`` or more.

    Returns one row per document and item: both ids, ``start_word`` and ``n_words`` of the most similar
    passage and its ``similarity``. Items of fewer than ``shingle_words`` words match nothing, as any text
    may hold them by chance. Null, empty and short texts match nothing. Repeated rows give one result, and
    other columns are not read.
    """
    words_of = lambda text: split_words(fold_case(text))
    items = benchmark.select(F.col(item_id_col).alias("item"), words_of(F.col(item_text_col)).alias("words"))
    items = items.where(F.size("words") >= shingle_words).select("item", F.size("words").alias("size"), _shingles(F.col("words"), shingle_words).alias("shingles"))
    items = materialize(items.withColumn("fingerprint", _fingerprint(F.col("shingles"))), "benchmark-items")

    placed = F.array_sort(F.transform("shingles", lambda s, i: F.struct((-s["weight"]).alias("order"), i.alias("place"), s["hash"].alias("hash"))))
    total = F.aggregate("shingles", F.lit(0).cast("bigint"), lambda n, s: n + s["weight"])
    heavier = F.aggregate("placed", F.struct(F.lit(0).cast("bigint").alias("sum"), F.lit(0).alias("n")), lambda x, s: F.when(x["sum"] > total * (1 - threshold) + 1e-6, x).otherwise(F.struct((x["sum"] - s["order"]).alias("sum"), (x["n"] + 1).alias("n"))))
    anchors = items.withColumn("placed", placed).select("size", F.explode(F.slice("placed", F.lit(1), heavier["n"])).alias("s"))
    anchors = materialize(anchors.select(F.col("s.hash").alias("hash"), F.col("s.place").alias("place"), "size").distinct(), "benchmark-anchors")

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    hashes = F.transform(_shingles(F.col("words"), shingle_words), lambda s: s["hash"])
    seen = texts.select("id", words_of(F.col("text")).alias("words")).select("id", F.posexplode(hashes).alias("at", "hash"))
    windows = seen.join(anchors, "hash").select("id", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start"), "size").distinct()
    windows = materialize(windows.groupBy("id").agg(F.collect_list(F.struct("start", "size")).alias("windows")), "benchmark-windows")

    cut = texts.alias("t").join(windows.alias("w"), F.col("t.id").eqNullSafe(F.col("w.id"))).select("t.id", words_of(F.col("text")).alias("words"), "windows")
    cut = cut.select("id", F.explode(F.transform("windows", lambda w: F.struct(w["start"].alias("start"), w["size"].alias("size"), F.slice("words", w["start"] + 1, w["size"]).alias("words")))).alias("w"))
    cut = cut.select("id", "w.start", "w.size", _shingles(F.col("w.words"), shingle_words).alias("shingles")).where("shingles is not null")
    cut = materialize(cut.withColumn("fingerprint", _fingerprint(F.col("shingles"))), "benchmark-fingerprints")

    keyed = lambda df: df.withColumn("key", F.explode(_blocks(F.col("fingerprint")))).select("*", "key.block", "key.bits").drop("key")
    near = F.bit_count(F.col("w.fingerprint").bitwiseXOR(F.col("i.fingerprint"))) <= RADIUS
    same = (F.col("w.size") == F.col("i.size")) & (F.col("w.block") == F.col("i.block")) & (F.col("w.bits") == F.col("i.bits"))
    pairs = keyed(cut.select("id", "start", "size", "fingerprint")).alias("w").join(keyed(items.select("item", "size", "fingerprint")).alias("i"), same & near)
    pairs = pairs.select("w.id", "w.start", "w.size", "i.item").distinct()

    pairs = pairs.alias("p").join(cut.alias("w"), F.col("p.id").eqNullSafe(F.col("w.id")) & (F.col("p.start") == F.col("w.start")) & (F.col("p.size") == F.col("w.size")))
    pairs = pairs.join(items.alias("i"), F.col("p.item").eqNullSafe(F.col("i.item")))
    weigh = lambda shingles: F.aggregate(shingles, F.lit(0).cast("bigint"), lambda n, s: n + s["weight"])
    a, b = F.col("w.shingles"), F.col("i.shingles")
    similarity = weigh(F.array_intersect(a, b)) / weigh(F.array_union(a, b))
    found = pairs.select("p.id", "p.item", "p.start", "p.size", similarity.alias("similarity")).where(F.col("similarity") >= threshold)
    best = found.groupBy("id", "item").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), "size")).alias("x"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias("item_id"), (-F.col("x.back")).alias("start_word"), F.col("x.size").alias("n_words"), "x.similarity")


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` that contains an item of ``benchmark``, with the passage's place."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return benchmark_leaks(read("documents").select("doc_id", "text"), read("benchmark").select("item_id", "text"))

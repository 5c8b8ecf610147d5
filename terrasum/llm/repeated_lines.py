"""Removal of lines that repeat across documents, by bitmaps instead of rewritten text.

Line keys travel as hashes. They are partitioned by ranges of (hash, document), so a line that
every document carries spreads over many partitions, and sorted by document and position; each
partition streams the first occurrence per document, and only counts per hash are shuffled again.
The result is a sparse bitmap per document: 64 lines to a number, numbers without a dropped line
left out. Text is touched once more, where the caller applies the bitmaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasum.llm.text_columns import SPACE, fold_case
from terrasum.session import materialize


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _with_print(docs: DataFrame, text_col: str) -> DataFrame:
    """Rows are told apart by id and text, so a repeated id with another text is another document."""
    return docs.withColumn("_print", F.xxhash64(text_col))


def repeated_line_bitmaps(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10, min_length: int = 1, keep_first: bool = False, distinct_texts: bool = False) -> DataFrame:
    """Lines to drop, as (``id``, ``_print``, ``dropped`` map of position / 64 to bits), for rows that lose any.

    A line's key is the line without surrounding white space, A-Z in lower case. Keys of at least
    ``min_length`` characters found in ``min_docs`` documents or more lose all their lines, or with
    ``keep_first`` all but the first line of the smallest id. Identical rows count as one document, and with
    ``distinct_texts`` so do all documents of one text, whose lines repeat only because the whole text does.
    """
    key = lambda line: fold_case(F.trim(line, F.lit(SPACE)))
    hashed = lambda line: F.when(F.length(F.trim(line, F.lit(SPACE))) >= min_length, F.struct(F.xxhash64(key(line)).alias("hash"), F.hash(key(line)).alias("check")))
    lines = _with_print(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text")
    lines = lines.select("id", "_print", F.posexplode(F.transform(_lines(F.col("text")), hashed)).alias("position", "line")).where("line is not null")
    lines = materialize(lines.select("line.hash", "line.check", "id", "_print", "position"), "lines")

    ranged = lines.repartitionByRange("hash", "check", "id", "_print").sortWithinPartitions("hash", "check", "id", "_print", "position")
    firsts = ranged.groupBy("hash", "check", "id", "_print").agg(F.min("position").alias("position"))
    docs_of = F.count_distinct("_print") if distinct_texts else F.count("*")
    repeated = firsts.groupBy("hash", "check").agg(docs_of.alias("docs"), F.min(F.struct("id", "_print", "position")).alias("first"))
    repeated = materialize(repeated.where(F.col("docs") >= min_docs).drop("docs"), "repeated-lines")

    dropped = lines.join(repeated, ["hash", "check"])
    if keep_first:
        dropped = dropped.where(~F.struct("id", "_print", "position").eqNullSafe(F.col("first")))
    bit = F.expr("shiftleft(1L, position % 64)")
    numbers = dropped.groupBy("id", "_print", F.expr("position div 64").cast("int").alias("number")).agg(F.bit_or(bit).alias("bits"))
    return numbers.groupBy("id", "_print").agg(F.map_from_entries(F.collect_list(F.struct("number", "bits"))).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with repeated lines removed from the text, plus ``n_lines`` (before) and ``n_dropped``.

    Takes the options of :func:`repeated_line_bitmaps`. Every row stays; a null or empty text is one
    empty line and comes back empty. Columns of ``docs`` named like the two counts give way to them.
    """
    bitmaps = repeated_line_bitmaps(docs, id_col=id_col, text_col=text_col, **options)
    joined = _with_print(docs, text_col).alias("d").join(bitmaps.alias("b"), F.col(f"d.{id_col}").eqNullSafe(F.col("b.id")) & (F.col("d._print") == F.col("b._print")), "left")
    lines = _lines(F.col(f"d.{text_col}"))
    bits = F.transform(F.sequence(F.lit(0), F.expr("array_max(map_keys(b.dropped))")), lambda i: F.coalesce(F.try_element_at("b.dropped", i), F.lit(0).cast("bigint")))
    joined = joined.withColumn("_bits", bits)
    stays = lambda _, i: F.coalesce(F.getbit(F.get("_bits", (i / 64).cast("int")), i % 64), F.lit(0)) == 0
    kept = F.when(F.col("_bits").isNull(), F.coalesce(F.col(f"d.{text_col}"), F.lit(""))).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    n_dropped = F.coalesce(F.aggregate("_bits", F.lit(0), lambda n, x: n + F.bit_count(x)), F.lit(0))
    columns = [kept.alias(c) if c == text_col else F.col(f"d.{c}") for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*columns, F.size(lines).cast("bigint").alias("n_lines"), n_dropped.cast("bigint").alias("n_dropped"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document and the hash of the text left after dropping repeated lines."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

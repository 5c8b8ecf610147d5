"""Corpus preparation in five stages, from raw documents to packed training sequences.

Every stage takes the documents that its predecessor kept; its result is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasum.llm.benchmark_leaks import benchmark_leaks
from terrasum.llm.near_duplicates import near_duplicates
from terrasum.llm.packing import pack_documents
from terrasum.llm.repeated_lines import drop_repeated_lines
from terrasum.llm.toxicity import fit, toxic_spans
from terrasum.session import materialize

#: Documents at least so likely to be toxic go.
TOXIC_SCORE = 0.3


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` whose id is not among ``rejected`` (one column, doc_id); rows without an id stay."""
    return docs.join(rejected.distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, as learned from the table ``labels``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    scores = toxic_spans(docs, fit(docs, labels))
    return _without(docs, scores.where(F.col("score") >= TOXIC_SCORE).select("doc_id"))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines found in ten different texts or more but for their first occurrence, and correct the length column.

    Copies of one text count once: they keep their lines, and the next stage keeps one of them.
    """
    return drop_repeated_lines(docs, keep_first=True, distinct_texts=True).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 in five-word shingles."""
    return _without(docs, near_duplicates(docs).where("not kept").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain items of the table ``benchmark``."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet").select("item_id", "text")
    return _without(docs, benchmark_leaks(docs, benchmark).select("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents left, placed in sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

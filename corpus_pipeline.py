"""Prepare a document corpus for training: filter, de-duplicate, decontaminate, tokenize.

``STAGES`` lists the steps in order. Each takes the documents that the one before it kept and
returns documents with the same columns; the last returns their tokens. Documents are told apart by
``doc_id``: rows that share one are dropped together, rows without one are never dropped, and an
empty table stays empty. Null texts count as empty. ``run`` writes every
stage's result under the session's shared folder and reads it again for the next, so a failure
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import line_windows, shingle_join, spaced_seeds, token_trie, weak_quality
from quarry.session import cut_lineage, run_folder

#: Up to so many ids (16 MB) are broadcast, which leaves the texts where they are; more are joined.
BROADCAST_IDS = 1_000_000


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less those whose ``doc_id`` is in ``ids``."""
    ids = cut_lineage(ids.select("doc_id").distinct())
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that mostly repeat themselves or that the weighted quality rules find bad.

    Short documents are judged like all others: few words alone do not make a text bad.
    """
    return _without(docs, weak_quality.judge_quality(docs).where("not good"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of three lines or more that occurred before; ``n_chars`` follows the text."""
    return line_windows.drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    return _without(docs, shingle_join.link_similar(docs).where("component_id != doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, spaced_seeds.find_leaks(docs, benchmark))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return token_trie.encode_texts(docs, token_trie.read_vocabulary(), decode=True).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids", "decoded"
    )


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

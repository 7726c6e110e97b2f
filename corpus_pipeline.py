"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before it kept, stored as Parquet in between.  All but the last
return the columns of ``documents``.  Documents whose text is null, empty or blank are never copies
of each other; a null text counts as empty.  Long texts are worked on whole.  Rows that repeat a
doc_id are judged alike and stay, and columns beyond those of ``documents`` are dropped once a stage
changes texts.  Without documents the result has no rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import jaccard_join, packing, perplexity, quality, repeated_text, secret_scan
from wattline.llm.frames import join_by_size, read_table, small_batches
from wattline.session import shared_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts and whose perplexity is that of good text."""
    labels = read_table(spark, sf_dir, "labels")
    judged = [perplexity.judge_quality(docs, labels), quality.classify(docs, labels)]
    odd, bad = (j.where("not keep").select("doc_id") for j in judged)
    rejected = odd.union(bad).distinct().checkpoint()
    return join_by_size(docs, rejected, "doc_id", "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies; the one with the smallest doc_id stays."""
    copies = jaccard_join.similar_documents(docs).where("doc_id != component_id").select("doc_id").distinct().checkpoint()
    return join_by_size(docs, copies, "doc_id", "left_anti")


def _with_text(docs: DataFrame, text) -> DataFrame:
    """The documents' columns with a new text and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(
        "doc_id", "text", "lang", "source", "n_chars")


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand earlier in the corpus."""
    return repeated_text.without_repeats(docs).transform(lambda d: _with_text(d, F.col("text")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their secrets replaced."""
    return secret_scan.redacted(docs).transform(lambda d: _with_text(d, F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in the training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeated_text),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packing."""
    docs, folder = read_table(spark, sf_dir, "documents"), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    with small_batches(spark):
        for number, (_, stage) in enumerate(STAGES):
            path = f"{folder}/{number}"
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs

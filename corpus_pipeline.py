"""Turns a table of documents into tokens for training, stage by stage.

Every stage works on what the one before it kept, and its result is written to
the shared checkpoint folder, so a stage never repeats the work of another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadedits.llm import bpe, contamination, neardup, quality, secrets
from roadedits.llm.jobs import quality_model, table
from roadedits.session import written


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; NULL and empty texts count as the average document."""
    return quality.keep_good(docs, quality_model(docs, table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, the first of the table.

    Every row is judged by its own text, also where a doc_id repeats or is
    NULL.  Documents without a word have no duplicates.
    """
    # written, so that every later step sees the same numbers
    docs = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    classes = neardup.near_duplicate_classes(docs.select(F.col("_row").alias("doc_id"), "text"))
    others = classes.where("doc_id <> class_id").select(F.col("doc_id").alias("_row"))
    return docs.join(others, "_row", "left_anti").drop("_row")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark; rows that share a doc_id go together."""
    exact, _ = contamination.search(docs, table(spark, sf_dir, "benchmark"))
    return docs.join(exact.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count the characters anew if the table counts them."""
    clean = secrets.redact(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts with the multilingual byte-level vocabulary; NULL and empty texts have no tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.encode(docs, ranks).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

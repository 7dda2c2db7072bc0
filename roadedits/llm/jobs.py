"""Ready-made jobs on text tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadedits.llm import bpe, collocations, contamination, langmix, lines, neardup, quality, repeats, rules, secrets
from roadedits.session import written


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicate documents that each document is in."""
    return neardup.near_duplicate_classes(table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary of $TOKENIZER_DIR and decode it again."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.token_digests(table(spark, folder, "documents"), ranks)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language mixture of each document, learned without the quarter of the documents that tests it."""
    documents = table(spark, folder, "documents")
    learned = langmix.learn(documents.where(~quality.held_out(4, 2)))
    return langmix.predict(documents, learned).select(
        "doc_id", F.coalesce(quality.held_out(4, 2), F.lit(False)).alias("held_out"), "lang_pred", "score", "mixture")


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.Model:
    """The quality classifier, trained without the fifth of the documents that tests it."""
    marks = labels.where(~quality.held_out(5, 0)).select("doc_id", F.col("quality").alias("label"))
    return quality.fit(documents, marks)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely it is that each document is of good quality."""
    documents = table(spark, folder, "documents")
    scores = quality.score(documents, quality_model(documents, table(spark, folder, "labels")))
    return scores.select("doc_id", F.coalesce(quality.held_out(5, 0), F.lit(False)).alias("held_out"), "score", "predicted")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass quality rules whose limits follow from their language and source."""
    return rules.judge(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document are passages of the benchmark."""
    return contamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document has secrets."""
    return secrets.find_secrets(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages cut out of each document because an earlier one has them too.

    ``rest_sha256`` is the digest of the document's text without all of them;
    documents that are not listed stay as they are.
    """
    documents = table(spark, folder, "documents")
    passages = written(repeats.repeated_passages(documents), "passages")
    changed = documents.select("doc_id", "text").join(passages, "doc_id", "left_semi")
    rest = repeats.cut_passages(changed, passages).select("doc_id", F.sha2("text", 256).alias("rest_sha256")).distinct()
    return passages.join(rest, "doc_id")


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than by chance."""
    return collocations.collocations(table(spark, folder, "documents"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because many others have them, and a digest of the rest."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    rest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return lines.keep_lines(documents, lines.line_bitmaps(documents)).select("doc_id", "n_lines", "n_dropped", rest.alias("kept_sha256"))

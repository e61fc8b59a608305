"""Standard runs of the corpus operators over a folder of tables.

Each function takes the session and a folder holding ``documents``, ``pages``,
``benchmark`` and ``labels`` as Parquet, and applies one operator to the whole
table. The SentencePiece model is read from the folder in ``TOKENIZER_DIR``.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from gantry.llm import decontamination, exact_dedup, language_model, near_dedup, page_text, pieces, repeats, secret_scan, sharding, toxicity
from gantry.sources.tables import read_table

SHARDS = 8


def model_file() -> str:
    """The SentencePiece model of the standard runs."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of equal texts and the document of each that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, "documents", base_dir))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return repeats.repeated_passages(read_table(spark, "documents", base_dir))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes of nearly equal texts."""
    return near_dedup.near_duplicates(read_table(spark, "documents", base_dir))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is benchmark text."""
    return decontamination.contamination(read_table(spark, "documents", base_dir), read_table(spark, "benchmark", base_dir))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every text, checked by decoding them."""
    return pieces.encode_documents(read_table(spark, "documents", base_dir), model_file())


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every text, plain and encoded."""
    return secret_scan.secret_spans(read_table(spark, "documents", base_dir))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.page_texts(read_table(spark, "pages", base_dir))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every text."""
    return toxicity.toxicity_scores(read_table(spark, "documents", base_dir), read_table(spark, "labels", base_dir))


def text_log_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every text under models of the corpus."""
    return language_model.text_log_probabilities(read_table(spark, "documents", base_dir))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in eight shards of equal weight."""
    return sharding.assign_shards(read_table(spark, "documents", base_dir), [1.0] * SHARDS)

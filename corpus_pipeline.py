"""Cleaning of a document corpus for language-model training, stage by stage.

Each stage is a function of the session, the documents so far and the folder
of the other tables. ``run`` writes every stage's result to the shared folder
and hands the stored table to the next one, so that a failure costs one stage.

Null texts count as empty and null ids as ids of their own. Documents may have
any further columns; all stages but the last keep them. Rows that share a doc_id
but not their text are judged one by one, except for contamination, which
drops them together. Without documents every stage gives an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.llm import decontamination, exact_dedup, near_dedup, pieces, selection, toxicity
from gantry.llm.queries import model_file
from gantry.session import new_run_dir
from gantry.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents under the toxicity threshold of their language."""
    return toxicity.without_toxic(docs, read_table(spark, "labels", base_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of equal texts; a row delivered twice stays once."""
    kept = exact_dedup.exact_duplicates(docs).filter("kept").select("doc_id", F.unhex("text_sha256").alias("digest"))
    return selection.keep_texts(docs, kept, exact_dedup.text_digest())


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each class of nearly equal texts."""
    kept = near_dedup.near_duplicates(docs).filter("kept").select("doc_id", F.col("text_key").alias("digest"))
    return selection.keep_texts(docs, kept, near_dedup.text_key())


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    found = decontamination.contamination(docs, read_table(spark, "benchmark", base_dir))
    return selection.drop(docs, found.filter("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """SentencePiece ids of the documents that are left."""
    return pieces.encode_documents(docs, model_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark contamination", drop_contaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs, run_dir = read_table(spark, "documents", base_dir), new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{run_dir}/{number}")
        docs = spark.read.parquet(f"{run_dir}/{number}")
    return docs

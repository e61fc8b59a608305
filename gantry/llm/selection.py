"""Applying per-document decisions to a table of documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _match(docs: DataFrame, decided: DataFrame, how: str) -> DataFrame:
    same = F.col("rows.doc_id").eqNullSafe(F.col("decided.doc_id"))
    return docs.alias("rows").join(decided.select("doc_id").alias("decided"), same, how)


def keep(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``decided``, with all their columns."""
    return _match(docs, decided, "left_semi")


def drop(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``decided``, with all their columns."""
    return _match(docs, decided, "left_anti")


def keep_texts(docs: DataFrame, decided: DataFrame, digest: Column) -> DataFrame:
    """One row of ``docs`` for each doc_id and text in ``decided``, with all its columns.

    ``decided`` has ``doc_id`` and ``digest``, which is what the expression
    ``digest`` gives for the row's text. A row delivered several times
    stays once; rows that share a doc_id but not the text are decided each for
    itself, also where the doc_id is null.
    """
    rows = docs.select(F.struct(F.col("doc_id").alias("id"), digest.alias("digest")).alias("key"), F.struct("*").alias("doc"))
    wanted = decided.select(F.struct(F.col("doc_id").alias("id"), F.col("digest")).alias("key"))
    # Both steps need the rows of a key together, so one shuffle serves them.
    return rows.join(wanted.hint("merge"), "key", "left_semi").groupBy("key").agg(F.first("doc").alias("doc")).select("doc.*")

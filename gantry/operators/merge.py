"""Merging newly arrived passes into the pass history, each pass kept once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.schemas import PASS_COLUMNS

#: What makes two rows the same pass; nulls are equal to nulls.
PASS_IDENTITY = tuple(c for c in PASS_COLUMNS if c != "date")


def counted_passes(history: DataFrame, arrived: DataFrame) -> DataFrame:
    """Every distinct pass of two inputs, with the earliest ``date`` of its copies.

    ``in_history`` and ``in_arrived`` say how many copies each input has.
    Copies are counted before they are shuffled.
    """
    both = history.select(*PASS_COLUMNS, F.lit(1).alias("_h")).unionByName(arrived.select(*PASS_COLUMNS, F.lit(0).alias("_h")))
    return both.groupBy(*PASS_IDENTITY).agg(
        F.min("date").alias("date"), F.sum("_h").alias("in_history"), F.sum(1 - F.col("_h")).alias("in_arrived")).select(*PASS_COLUMNS, "in_history", "in_arrived")


def merge_passes(history: DataFrame, arrived: DataFrame) -> DataFrame:
    """The distinct passes of both inputs; merging the same rows again changes nothing."""
    return counted_passes(history, arrived).select(*PASS_COLUMNS)


def merge_report(counted: DataFrame) -> DataFrame:
    """Per input (``history``, ``feed``): its ``rows``, the passes ``kept`` from it and the ``repeats`` dropped.

    A pass that both inputs hold counts as kept from the history. Takes the
    result of :func:`counted_passes`.
    """
    rows = F.struct(
        F.lit("history").alias("input"), F.col("in_history").alias("rows"), (F.col("in_history") > 0).cast("long").alias("kept"))
    new = F.struct(F.lit("feed").alias("input"), F.col("in_arrived").alias("rows"), (F.col("in_history") == 0).cast("long").alias("kept"))
    totals = counted.select(F.explode(F.array(rows, new)).alias("x")).groupBy("x.input").agg(F.sum("x.rows").alias("rows"), F.sum("x.kept").alias("kept"))
    return totals.select("input", "rows", "kept", (F.col("rows") - F.col("kept")).alias("repeats"))

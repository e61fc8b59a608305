"""Tab-separated text: reading raw pass lines, exporting passes, loading the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.functions.parsing import accepted_rows, pass_line, rejected_rows, with_parsed_line
from gantry.operators.filters import passes_in_range
from gantry.schemas import PASS_COLUMNS, PASSES, ROSTER
from gantry.sources.sinks import save_result


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Headerless UTF-8 text, one ``line`` per row, split on ``\\n`` only.

    A carriage return stays on its line so the parser can remove exactly one.
    """
    return (
        spark.read.option("lineSep", "\n")
        .option("encoding", "UTF-8")
        .text(paths)
        .withColumnRenamed("value", "line")
    )


def _roster_fields(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    fields = F.split(F.regexp_replace("line", "\r\\z", ""), "\t", -1)
    sound = (F.size("fields") == 2) & ~F.array_contains("fields", "")
    return read_lines(spark, paths).select("line", fields.alias("fields")).withColumn("sound", sound)


def read_roster_tsv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Roster rows (monitor, camera) from headerless tab-separated text: the lines with two filled fields."""
    return _roster_fields(spark, paths).where("sound").select(*(F.get("fields", i).alias(c) for i, c in enumerate(ROSTER.names)))


def roster_rejects(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The lines that :func:`read_roster_tsv` leaves out, with ``reason``."""
    return _roster_fields(spark, paths).where("not sound").select("line", F.lit("fields").alias("reason"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed pass fields and ``reason`` to a frame with a ``line`` column."""
    return with_parsed_line(lines, "line")


def export_passes_tsv(passes: DataFrame, start=None, end=None) -> DataFrame:
    """One tab-separated ``line`` per pass (nulls as empty fields) that the loader reads back."""
    return passes_in_range(passes, start, end).select(pass_line().alias("line"))


def export_roster_tsv(roster: DataFrame) -> DataFrame:
    """One ``monitor<TAB>camera`` line per roster row, readable by ``read_roster_tsv``."""
    return roster.select(F.concat_ws("\t", F.col("monitor_id"), F.col("camera_id")).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a ``line`` column as headerless UTF-8 text files into folder ``path``."""
    lines.select("line").write.mode("overwrite").option("lineSep", "\n").text(path)


def load_warehouse(
    spark: SparkSession,
    pass_paths: str | list[str],
    table_path: str,
    quarantine_path: str,
    roster_paths: str | list[str] | None = None,
    roster_table_path: str | None = None,
) -> DataFrame:
    """Replace the pass table with the accepted lines of the given files.

    Lines are parsed with the feed rules; rejected lines go to the quarantine
    folder with their reason, those of the roster to one beside it whose name ends in ``-roster``. ``table_path`` (and ``roster_table_path``) is a
    folder, or a catalog table name when it contains no ``/``. The table is Parquet partitioned by ``date`` and
    is overwritten, so loading the same files twice leaves the same table.
    Returns the loaded table.
    """
    # Two scans of the input instead of caching it: each write can be retried
    # from the files alone when executors are lost.
    parsed = parse_lines(read_lines(spark, pass_paths))
    rejected_rows(parsed, ["line"]).write.mode("overwrite").parquet(quarantine_path)
    save_result(accepted_rows(parsed, [], PASS_COLUMNS).hint("rebalance", F.col("date")), table_path, ["date"])
    if roster_paths is not None and roster_table_path is not None:
        save_result(read_roster_tsv(spark, roster_paths), roster_table_path)
        roster_rejects(spark, roster_paths).write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}-roster")
    if "/" not in table_path:
        return spark.table(table_path).select(*PASS_COLUMNS)
    return read_pass_table(spark, table_path)


def read_pass_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a date-partitioned pass table back in table column order."""
    return spark.read.schema(PASSES).parquet(table_path).select(*PASS_COLUMNS)

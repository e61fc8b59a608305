"""Reading the input tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gantry.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, name: str, base_dir: str | None = None, database: str | None = None) -> DataFrame:
    """Read a table: ``<base_dir>/<name>.parquet`` when a folder is given, else from the catalog.

    With a catalog, ``database`` qualifies the name; without one the name may
    be a temporary view.
    """
    if base_dir is not None:
        return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return spark.table(f"{database}.{name}" if database else name)


def register_views(spark: SparkSession, base_dir: str, names=tuple(TABLE_SCHEMAS)) -> None:
    """Register each named Parquet table of ``base_dir`` as a temporary view."""
    for n in names:
        read_table(spark, n, base_dir).createOrReplaceTempView(n)

"""JDBC tables: the area dimension and task-stamped result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a database table, such as the area dimension, through Spark's JDBC source."""
    return spark.read.jdbc(url, table, properties=properties or {})


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    batchsize: int = 1000,
    num_partitions: int = 8,
    column_types: str | None = None,
    replace: bool = False,
) -> None:
    """Write rows to a database table in batches, with at most ``num_partitions`` connections.

    Rows are appended; with ``replace`` the table is emptied first and keeps its definition.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batchsize))
    props.setdefault("numPartitions", str(num_partitions))
    if column_types:
        props.setdefault("createTableColumnTypes", column_types)
    df.write.option("truncate", replace).jdbc(url, table, mode="overwrite" if replace else "append", properties=props)

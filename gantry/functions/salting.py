"""Composite and salted grouping keys for two-phase aggregation of hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_composite_key(df: DataFrame, a: str, b: str, out: str, sep: str = "_") -> DataFrame:
    """``a + sep + b`` as text; a null part is written as ``null`` rather than skipped."""
    def part(c: str):
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))

    return df.withColumn(out, F.concat(part(a), F.lit(sep), part(b)))


def salt_key(df: DataFrame, key: str, buckets: int, seed: int, out: str) -> DataFrame:
    """Prefix ``key`` with ``<bucket>_`` where the bucket hashes the whole row.

    A hash rather than a random draw keeps the salt stable when a task is retried.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), F.lit(buckets))
    return df.withColumn(out, F.concat(bucket.cast("string"), F.lit("_"), F.col(key)))


def unsalt_key(df: DataFrame, salted: str, out: str) -> DataFrame:
    """Drop the ``<bucket>_`` prefix, keeping the whole rest of the key (even if it holds ``_``)."""
    return df.withColumn(out, F.get(F.split(F.col(salted), "_", 2), 1))

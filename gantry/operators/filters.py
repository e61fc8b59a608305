"""Scans and filters of the pass table.

Every batch job starts by selecting the passes *loaded* on the days of a date
range: the ``date`` column, not ``action_time``, so a row that arrived late
belongs to its load date. The predicates are plain column comparisons, which
Catalyst pushes into the Parquet scan (and prunes partitions of a
date-partitioned table).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.schemas import DETAIL_COLUMNS
from gantry.session import broadcast_if_small


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def passes_in_range(passes: DataFrame, start=None, end=None) -> DataFrame:
    """Rows whose load ``date`` lies in ``[start, end]``; either bound may be open (None)."""
    s, e = as_date(start), as_date(end)
    out = passes
    if s is not None:
        out = out.where(F.col("date") >= F.lit(s))
    if e is not None:
        out = out.where(F.col("date") <= F.lit(e))
    return out


def area_passes(passes: DataFrame, area_id: str, start=None, end=None) -> DataFrame:
    """All passes of one area id (exact text) in the range."""
    return passes_in_range(passes, start, end).where(F.col("area_id") == F.lit(area_id))


def monitor_group_passes(passes: DataFrame, monitor_ids: Iterable[str], start=None, end=None) -> DataFrame:
    """All passes at the listed monitors in the range; a repeated id does not repeat rows."""
    ids = sorted(set(monitor_ids))
    return passes_in_range(passes, start, end).where(F.col("monitor_id").isin(ids))


def cars_passes_in_range(passes: DataFrame, cars: Iterable[str] | DataFrame, start=None, end=None) -> DataFrame:
    """All passes of the given plates (a list, or a frame with a ``car`` column) in the range."""
    scoped = passes_in_range(passes, start, end)
    if isinstance(cars, DataFrame):
        keys = broadcast_if_small(cars.select("car").where(F.col("car").isNotNull()).distinct())
        return scoped.join(keys, "car", "left_semi").select(*scoped.columns)
    return scoped.where(F.col("car").isin(sorted(set(cars))))


def watchlist_history(passes: DataFrame, watchlist: DataFrame, start=None, end=None) -> DataFrame:
    """Stored passes whose plate equals a listed plate exactly, whenever it was listed."""
    plates = watchlist.select(F.col("plate").alias("car")).distinct()
    return passes_in_range(passes, start, end).join(broadcast_if_small(plates), "car", "left_semi").select(
        *passes.columns
    )


def to_detail(passes: DataFrame, task_id: int | None = None) -> DataFrame:
    """Project passes to the stored detail layout (no area), optionally stamped with ``task_id``."""
    cols = [F.col(c) for c in DETAIL_COLUMNS]
    if task_id is not None:
        cols = [F.lit(int(task_id)).cast("long").alias("task_id"), *cols]
    return passes.select(*cols)

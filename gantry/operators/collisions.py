"""Plate collisions: plates seen in two places (a set intersection, not a crash).

Each collision is one aggregation per plate with membership flags, instead
of two scans, two distincts and a join. Partial aggregation keeps a plate
seen thousands of times from flooding one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.operators.filters import passes_in_range


def area_collision(passes: DataFrame, area_a: str = "01", area_b: str = "02", start=None, end=None) -> DataFrame:
    """Distinct plates with passes in both areas, in either order and at any time in the range."""
    area = F.col("area_id")
    return (
        passes_in_range(passes, start, end)
        .where(F.col("car").isNotNull() & area.isin(area_a, area_b))
        .groupBy("car")
        .agg(F.max(area == area_a).alias("_a"), F.max(area == area_b).alias("_b"))
        .where(F.col("_a") & F.col("_b"))
        .select("car")
    )


def _groups(group_a: Iterable[str], group_b: Iterable[str]):
    a, b = sorted(set(group_a)), sorted(set(group_b))
    return a, b, sorted(set(a) | set(b))


def monitor_collision(passes: DataFrame, group_a: Iterable[str], group_b: Iterable[str], start=None, end=None) -> DataFrame:
    """Distinct plates seen by at least one monitor of each group (groups may overlap)."""
    a, b, both = _groups(group_a, group_b)
    m = F.col("monitor_id")
    return (
        passes_in_range(passes, start, end)
        .where(F.col("car").isNotNull() & m.isin(both))
        .groupBy("car")
        .agg(F.max(m.isin(a)).alias("_a"), F.max(m.isin(b)).alias("_b"))
        .where(F.col("_a") & F.col("_b"))
        .select("car")
    )


def collision_evidence(passes: DataFrame, group_a: Iterable[str], group_b: Iterable[str], start=None, end=None) -> DataFrame:
    """For each plate of ``monitor_collision``: the monitor of every pass in each group, ascending.

    Passes are first counted per (plate, monitor), so each plate collects at
    most one entry per listed monitor; the per-pass lists are expanded from
    those counts.
    """
    a, b, both = _groups(group_a, group_b)
    m = F.col("monitor_id")
    per_monitor = (
        passes_in_range(passes, start, end)
        .where(F.col("car").isNotNull() & m.isin(both))
        .groupBy("car", "monitor_id")
        .agg(F.count(F.lit(1)).cast("int").alias("_n"))
    )

    def expand(entries):
        return F.flatten(F.transform(F.array_sort(entries), lambda e: F.array_repeat(e["monitor_id"], e["_n"])))

    return (
        per_monitor.groupBy("car")
        .agg(
            F.collect_list(F.when(m.isin(a), F.struct("monitor_id", "_n"))).alias("_ea"),
            F.collect_list(F.when(m.isin(b), F.struct("monitor_id", "_n"))).alias("_eb"),
        )
        .where((F.size("_ea") > 0) & (F.size("_eb") > 0))
        .select("car", expand(F.col("_ea")).alias("monitors_a"), expand(F.col("_eb")).alias("monitors_b"))
    )


def area_pair_collisions(passes: DataFrame, start=None, end=None) -> DataFrame:
    """For every pair of area ids (``area_a < area_b``): distinct plates seen in both.

    Each plate's distinct areas are collected once (bounded by the number of
    area ids), expanded into its area pairs, and counted per pair.
    """
    per_car = (
        passes_in_range(passes, start, end)
        .where(F.col("car").isNotNull() & F.col("area_id").isNotNull())
        .groupBy("car")
        .agg(F.array_sort(F.collect_set("area_id")).alias("_areas"))
        .where(F.size("_areas") >= 2)
    )
    pairs = per_car.select(F.posexplode("_areas").alias("_i", "area_a"), "_areas").select(
        "area_a", F.explode(F.slice("_areas", F.col("_i") + 2, F.size("_areas"))).alias("area_b")
    )
    return pairs.groupBy("area_a", "area_b").agg(F.count(F.lit(1)).alias("cars"))


def collisions_by_plate(passes: DataFrame, area_a: str, area_b: str, group_a: Iterable[str], group_b: Iterable[str],
                        start=None, end=None) -> DataFrame:
    """Both collisions in one aggregation: per plate, whether it is in the area and in the monitor collision.

    ``in_areas`` equals membership in ``area_collision`` and ``in_groups``
    membership in ``monitor_collision``; plates in neither are dropped.
    """
    a, b, both = _groups(group_a, group_b)
    area, m = F.col("area_id"), F.col("monitor_id")
    flags = (
        passes_in_range(passes, start, end)
        .where(F.col("car").isNotNull() & (area.isin(area_a, area_b) | m.isin(both)))
        .groupBy("car")
        .agg(
            F.max(F.coalesce(area == area_a, F.lit(False))).alias("_aa"),
            F.max(F.coalesce(area == area_b, F.lit(False))).alias("_ab"),
            F.max(m.isin(a)).alias("_ga"),
            F.max(m.isin(b)).alias("_gb"),
        )
    )
    return flags.select(
        "car", (F.col("_aa") & F.col("_ab")).alias("in_areas"), (F.col("_ga") & F.col("_gb")).alias("in_groups")
    ).where(F.col("in_areas") | F.col("in_groups"))

"""Road traffic per named area: road flow histograms, top roads and flow levels.

Plan: scan (date filter pushed down) -> join the area dimension (broadcast
after a size check) -> count per (area_name, road_id, monitor_id) with
map-side partial aggregation -> fold the monitor counts into a histogram per
road -> rank roads per area with a window that Spark turns into a per-group
limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gantry.functions.numeric import flow_level
from gantry.functions.salting import salt_key, unsalt_key, with_composite_key
from gantry.functions.timekeys import hour_start
from gantry.operators.filters import passes_in_range
from gantry.session import broadcast_if_small

NAMED_COLUMNS = ["area_id", "area_name", "road_id", "monitor_id", "car"]


def with_area_name(passes: DataFrame, areas: DataFrame) -> DataFrame:
    """Passes joined to their area by exact ``area_id``; null and unknown areas drop out."""
    dim = broadcast_if_small(areas.select("area_id", "area_name"))
    return passes.join(dim, "area_id", "inner").select(*NAMED_COLUMNS)


def passes_with_area_name(passes: DataFrame, areas: DataFrame, start=None, end=None) -> DataFrame:
    return with_area_name(passes_in_range(passes, start, end), areas)


def group_histogram(df: DataFrame, keys: list[str], value: str, weight: str | None = None,
                    total: str = "car_count", histogram: str = "monitor_infos") -> DataFrame:
    """Per group of ``keys``: the total weight and a ``MAP<value, BIGINT>`` of weight per value.

    Each row weighs 1, or its ``weight`` column, so the output can be
    aggregated again. Counts are summed per (keys, value) first, so only
    one row per distinct value reaches the collect.
    """
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    per_value = df.groupBy(*keys, value).agg(F.sum(w).alias("_n"))
    return per_value.groupBy(*keys).agg(
        F.sum("_n").alias(total),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(value), F.col("_n"))))).alias(histogram),
    )


def regroup_histogram(df: DataFrame, keys: list[str], histogram: str = "monitor_infos",
                      total: str = "car_count") -> DataFrame:
    """Aggregate histograms again: per group of ``keys``, add up the counts of each value.

    Accepts ``group_histogram`` output (or stored histograms unpacked with
    ``unpack_histogram``), so partial results can be combined.
    """
    entries = df.select(*keys, F.explode(histogram).alias("_value", "_n"))
    return group_histogram(entries, keys, "_value", weight="_n", total=total, histogram=histogram)


def area_road_flow(named: DataFrame) -> DataFrame:
    """Per (area_name, road_id): pass count and per-monitor histogram; shared names merge."""
    return group_histogram(
        named.where(F.col("road_id").isNotNull()), ["area_name", "road_id"], "monitor_id"
    ).select("area_name", "road_id", "car_count", "monitor_infos")


def area_road_flow_salted(named: DataFrame, buckets: int = 10, seed: int = 17) -> DataFrame:
    """``area_road_flow`` in two phases for a hot (area, road) key: salt, count, unsalt, count.

    Equal to ``area_road_flow``. The salt is a hash of the row, so a retried
    task assigns the same buckets.
    """
    rows = named.where(F.col("road_id").isNotNull())
    keyed = with_composite_key(rows, "area_name", "road_id", "_key", sep="\u0001")
    salted = salt_key(keyed, "_key", buckets, seed, "_salted")
    phase1 = salted.groupBy("_salted", "area_name", "road_id", "monitor_id").agg(F.count(F.lit(1)).alias("_n"))
    phase2 = unsalt_key(phase1, "_salted", "_key").groupBy("area_name", "road_id", "monitor_id").agg(
        F.sum("_n").alias("_n")
    )
    return group_histogram(phase2, ["area_name", "road_id"], "monitor_id", weight="_n").select(
        "area_name", "road_id", "car_count", "monitor_infos"
    )


def area_top_roads(road_flow: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest roads per area name: car_count descending, then road_id as text."""
    w = Window.partitionBy("area_name").orderBy(F.desc("car_count"), F.asc("road_id"))
    return (
        road_flow.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k)
        .drop("_rn")
    )


def with_flow_level(df: DataFrame) -> DataFrame:
    return df.withColumn("flow_level", flow_level("car_count"))


def road_flow_levels(road_flow: DataFrame) -> DataFrame:
    return with_flow_level(road_flow).select("area_name", "road_id", "car_count", "flow_level")


def area_hourly_flow(passes: DataFrame, areas: DataFrame, start=None, end=None) -> DataFrame:
    """Per named area and hour of action time: passes and distinct plates (areas sharing a name merge)."""
    scoped = passes_in_range(passes, start, end)
    dim = broadcast_if_small(areas.select("area_id", "area_name"))
    return (
        scoped.join(dim, "area_id")
        .groupBy("area_name", hour_start("action_time").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("passes"), F.count_distinct("car").alias("cars"))
    )

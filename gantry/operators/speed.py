"""Speed profiles: band counts, the most speeding monitors, their fastest passes, percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gantry.functions.numeric import speed_band_counts
from gantry.operators.filters import passes_in_range


def speed_bands(passes: DataFrame, start=None, end=None) -> DataFrame:
    """Per monitor: passes in the low [0,60), normal [60,90), medium [90,120) and high (120+) bands."""
    return passes_in_range(passes, start, end).groupBy("monitor_id").agg(*speed_band_counts("speed"))


def top_speeding_monitors(bands: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` monitors ranked by high, medium, normal, then low counts (all descending), then id.

    The global limit runs as a take-ordered; ``rank`` is numbered over those ``n`` rows only.
    """
    order = [F.desc("high"), F.desc("medium"), F.desc("normal"), F.desc("low"), F.asc("monitor_id")]
    top = bands.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "monitor_id",
        "high",
        "medium",
        "normal",
        "low",
    )


def fastest_passes(passes: DataFrame, n: int = 5, k: int = 10, start=None, end=None,
                   top: DataFrame | None = None) -> DataFrame:
    """The ``k`` fastest passes at each of the ``n`` top speeding monitors.

    Ties order by action_time, car, camera_id, road_id, date (nulls last).
    The monitor list has at most ``n`` rows and is broadcast; the per-monitor
    rank with a literal bound becomes a group limit applied before the shuffle.
    """
    scoped = passes_in_range(passes, start, end)
    top = (top if top is not None else top_speeding_monitors(speed_bands(scoped), n)).select("monitor_id")
    w = Window.partitionBy("monitor_id").orderBy(
        F.desc("speed"),
        F.asc_nulls_last("action_time"),
        F.asc_nulls_last("car"),
        F.asc_nulls_last("camera_id"),
        F.asc_nulls_last("road_id"),
        F.asc_nulls_last("date"),
    )
    return (
        scoped.where(F.col("speed").isNotNull())
        .join(F.broadcast(top), "monitor_id", "left_semi")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("monitor_id", "rank", "date", "camera_id", "car", "action_time", "speed", "road_id")
    )


def speed_percentiles(passes: DataFrame, start=None, end=None, accuracy: int = 10_000) -> DataFrame:
    """Per monitor: count of valid speeds (0 or more), approximate median and 85th percentile.

    ``percentile_approx`` keeps a bounded sketch per group, with rank error
    at most ``n / accuracy``.
    """
    q = F.percentile_approx("speed", [0.5, 0.85], accuracy)
    return (
        passes_in_range(passes, start, end)
        .where(F.col("speed") >= 0)
        .groupBy("monitor_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("monitor_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p85"))
    )


def repeat_speeders(passes: DataFrame, min_speed: int = 120, min_days: int = 2, start=None, end=None) -> DataFrame:
    """Plates caught at ``min_speed`` or more on at least ``min_days`` calendar days.

    An offence is one monitor at one moment, however many rows report it.
    """
    offences = (
        passes_in_range(passes, start, end)
        .where(F.col("car").isNotNull() & (F.col("speed") >= min_speed))
        .groupBy("car", "monitor_id", "action_time")
        .agg(F.max("speed").alias("speed"))
    )
    return (
        offences.groupBy("car")
        .agg(
            F.count(F.lit(1)).alias("offences"),
            F.count_distinct(F.to_date("action_time")).alias("days"),
            F.count_distinct("monitor_id").alias("monitors"),
            F.max("speed").alias("max_speed"),
            F.max("action_time").alias("last_offence"),
        )
        .where(F.col("days") >= min_days)
    )

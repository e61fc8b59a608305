"""Validation and traffic reports over the pass table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.functions.numeric import speed_band_counts
from gantry.functions.timekeys import hour_start
from gantry.operators.filters import passes_in_range
from gantry.schemas import PASS_COLUMNS


def late_pass_report(passes: DataFrame) -> DataFrame:
    """Passes loaded on another day than they happened, per (load date, pass day)."""
    action_day = F.to_date("action_time")
    return (
        passes.where(F.col("date") != action_day)
        .groupBy("date", action_day.alias("action_day"))
        .agg(F.count(F.lit(1)).alias("passes"))
    )


def duplicate_passes(passes: DataFrame) -> DataFrame:
    """Rows occurring two or more times (all eight columns equal, null equal to null), with ``copies``."""
    return (
        passes.groupBy(*PASS_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def daily_monitor_flow(passes: DataFrame, start=None, end=None) -> DataFrame:
    """Per load date and monitor: passes, distinct plates and speed band counts."""
    return (
        passes_in_range(passes, start, end)
        .groupBy("date", "monitor_id")
        .agg(
            F.count(F.lit(1)).alias("passes"),
            F.count_distinct("car").alias("cars"),
            *speed_band_counts("speed"),
        )
    )


def hourly_monitor_flow(passes: DataFrame, start=None, end=None) -> DataFrame:
    """Per monitor and hour of action time: passes, distinct plates and mean of valid speeds."""
    return (
        passes_in_range(passes, start, end)
        .groupBy("monitor_id", hour_start("action_time").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("passes"),
            F.count_distinct("car").alias("cars"),
            F.avg(F.when(F.col("speed") >= 0, F.col("speed"))).alias("mean_speed"),
        )
    )


def approx_monitor_daily_cars(passes: DataFrame, start=None, end=None, sketch_bits: int = 14) -> DataFrame:
    """Sketched estimate of distinct plates per load date and monitor; exact for small counts."""
    return (
        passes_in_range(passes, start, end)
        .where(F.col("car").isNotNull())
        .groupBy("date", "monitor_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("car", sketch_bits)).cast("double").alias("est_cars"))
    )

"""How slow roads are now, compared with their usual speed at that hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.functions.timekeys import epoch_micros, from_epoch_micros
from gantry.operators.feed import accepted_messages

WINDOW_SECONDS = 300
CONGESTION_COLUMNS = ["road_id", "window_start", "passes", "mean_speed", "usual_speed", "speed_ratio"]


def usual_speeds(passes: DataFrame) -> DataFrame:
    """The baseline: ``usual_speed`` per ``road_id`` and ``hour`` of day, over speeds of 0 or more."""
    measured = passes.where((F.col("speed") >= 0) & F.col("road_id").isNotNull())
    return measured.groupBy("road_id", F.hour("action_time").alias("hour")).agg(F.avg("speed").alias("usual_speed"))


def road_speeds(feed: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Passes and summed speeds per road and window of arrival time, over the accepted messages of a table or batch.

    The parts of several batches add up to those of the whole.
    """
    size = window_seconds * 1_000_000
    micros = epoch_micros("arrived")
    rows = accepted_messages(feed).where((F.col("speed") >= 0) & F.col("road_id").isNotNull())
    return rows.groupBy("road_id", from_epoch_micros(micros - F.pmod(micros, F.lit(size))).alias("window_start")).agg(
        F.count(F.lit(1)).alias("passes"), F.sum(F.col("speed").cast("long")).alias("speed_sum"))


def congestion(parts: DataFrame, baseline: DataFrame) -> DataFrame:
    """Mean speed per road and window beside the usual one of that hour; a ratio under 1 means slower than usual.

    ``parts`` holds results of :func:`road_speeds`. Roads that the baseline
    does not know have a null ``usual_speed``.
    """
    totals = parts.groupBy("road_id", "window_start").agg(F.sum("passes").alias("passes"), F.sum("speed_sum").alias("speed_sum"))
    known = totals.withColumn("hour", F.hour("window_start")).join(baseline, ["road_id", "hour"], "left")
    mean = F.col("speed_sum") / F.col("passes")
    return known.select(
        "road_id", "window_start", "passes", mean.alias("mean_speed"), "usual_speed",
        F.when(F.col("usual_speed") > 0, mean / F.col("usual_speed")).alias("speed_ratio"))

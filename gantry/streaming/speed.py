"""Sliding-window speed per monitor, on arrival time or on event time.

The same function serves tables and the batches of a stream. Counts and sums
of separate batches add up to those of the whole, so windows on arrival time
need neither state nor a watermark, and no message can come too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.operators.feed import accepted_messages
from gantry.streaming.sources import instant_to_ntz, ntz_to_instant

SPEED_COLUMNS = ["window_start", "window_end", "monitor_id", "passes", "speed_sum", "mean_speed"]


def sliding_speed(
    passes: DataFrame,
    window: str = "60 seconds",
    slide: str = "10 seconds",
    time_col: str = "arrived",
    watermark: str | None = None,
) -> DataFrame:
    """Per monitor and sliding window of ``time_col``: passes, speed sum and truncated mean speed.

    Windows are ``[start, start + window)`` with starts at multiples of
    ``slide``; empty windows give no row. ``mean_speed`` is the sum divided
    by the count, truncated toward zero.
    """
    t = ntz_to_instant(F.col(time_col)).alias("_t")
    rows = passes.select(t, "monitor_id", "speed")
    if watermark:
        rows = rows.withWatermark("_t", watermark)
    agg = rows.groupBy(F.window("_t", window, slide).alias("_w"), "monitor_id").agg(
        F.count(F.lit(1)).alias("passes"), F.sum(F.col("speed").cast("long")).alias("speed_sum")
    )
    return agg.select(
        instant_to_ntz(F.col("_w.start")).alias("window_start"),
        instant_to_ntz(F.col("_w.end")).alias("window_end"),
        "monitor_id",
        "passes",
        "speed_sum",
        F.expr("speed_sum div passes").alias("mean_speed"),
    )


def feed_sliding_speed(feed: DataFrame, window: str = "60 seconds", slide: str = "10 seconds") -> DataFrame:
    """Sliding speed over the accepted messages of a table or batch, on arrival time; rejected lines take no part."""
    return sliding_speed(accepted_messages(feed), window, slide, "arrived")


def event_time_speed(feed: DataFrame, window: str = "60 seconds", slide: str = "10 seconds",
                     watermark: str = "10 minutes") -> DataFrame:
    """Sliding speed on ``action_time``; passes arriving later than the watermark are dropped."""
    accepted = accepted_messages(feed)
    return sliding_speed(accepted, window, slide, "action_time", watermark if feed.isStreaming else None)


def total_speeds(parts: DataFrame) -> DataFrame:
    """Add up the counts and sums that several batches hold for the same window and monitor."""
    totals = parts.groupBy("window_start", "window_end", "monitor_id").agg(
        F.sum("passes").alias("passes"), F.sum("speed_sum").alias("speed_sum"))
    return totals.withColumn("mean_speed", F.expr("speed_sum div passes")).select(*SPEED_COLUMNS)

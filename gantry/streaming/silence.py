"""Cameras that have gone silent in the live feed, and when they were back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gantry.functions.timekeys import epoch_micros, from_epoch_micros
from gantry.operators.feed import accepted_messages

LIMIT_SECONDS = 7_200
CAMERA = ["monitor_id", "camera_id"]
#: What is known of each camera after a batch; times are microseconds.
WATCH = "monitor_id string, camera_id string, last long, heard long, raised long, alarm boolean"


def _micros(time: dt.datetime) -> Column:
    return epoch_micros(F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz"))


def signs_of_life(feed: DataFrame, start: dt.datetime, limit_seconds: int = LIMIT_SECONDS) -> DataFrame:
    """The ``first`` and ``last`` arrival per camera and ``slot`` of accepted messages from ``start`` on.

    Slots are as long as the limit, so a longer silence always lies between the last sign
    of one slot and the first of a later one. One row without a camera tells when the feed itself was last
    heard. The parts of several batches add up to those of the whole.
    """
    at = epoch_micros("arrived")
    signs = accepted_messages(feed).select(*CAMERA, at.alias("at")).where((F.col("at") >= _micros(start)) & F.col("monitor_id").isNotNull() & F.col("camera_id").isNotNull())
    slot = F.floor(F.col("at") / F.lit(limit_seconds * 1_000_000))
    none = F.lit(None).cast("string")
    return signs.groupBy(*CAMERA, slot.alias("slot")).agg(F.min("at").alias("first"), F.max("at").alias("last")).unionByName(
        feed.agg(F.max(at).alias("last")).select(none.alias("monitor_id"), none.alias("camera_id"), F.lit(None).cast("long").alias("slot"), F.col("last").alias("first"), "last"))


def _heard(signs: DataFrame) -> Column:
    return F.lit(signs.where(F.col("monitor_id").isNull()).agg(F.max("last")).first()[0]).cast("long")


def watch_cameras(before: DataFrame, signs: DataFrame, roster: DataFrame, start: dt.datetime, limit_seconds: int = LIMIT_SECONDS) -> DataFrame:
    """One row per roster camera after a batch: its last sign of life, and whether an alarm is due now.

    ``before`` is the result of the previous batch, ``signs`` the signs of this
    one. A silence raises one alarm, in the first batch by which it exceeds the limit.
    """
    known = before.select(*CAMERA, F.col("last").alias("known"), "raised")
    latest = signs.groupBy(*CAMERA).agg(F.max("last").alias("latest"))
    heard = F.greatest(_heard(signs), F.lit(before.agg(F.max("heard")).first()[0]).cast("long"))
    last, silent = F.greatest("known", "latest", _micros(start)), F.coalesce(F.col("heard") - F.col("last") > limit_seconds * 1_000_000, F.lit(False))
    return (
        roster.select(*CAMERA).distinct().join(known, CAMERA, "left").join(latest, CAMERA, "left")
        .select(*CAMERA, last.alias("last"), heard.alias("heard"), "raised")
        .withColumn("alarm", silent & ~F.col("raised").eqNullSafe(F.col("last")))
        .withColumn("raised", F.when(silent, F.col("last")).otherwise(F.col("raised")))
    )


def camera_silences(signs: DataFrame, roster: DataFrame, start: dt.datetime, limit_seconds: int = LIMIT_SECONDS) -> DataFrame:
    """Every silence of a roster camera longer than the limit: ``silent_since`` and ``back_at``, null while it lasts.

    ``signs`` holds the signs of all batches so far. Counting begins at
    ``start``; the silence of a camera that is not back lasts until the feed was last heard.
    """
    cameras = roster.select(*CAMERA).distinct()
    slots = signs.groupBy(*CAMERA, "slot").agg(F.min("first").alias("first"), F.max("last").alias("last")).join(cameras, CAMERA, "left_semi")
    begin = cameras.select(*CAMERA, F.lit(None).cast("long").alias("slot"), _micros(start).alias("first"), _micros(start).alias("last"))
    following = F.lead("first").over(Window.partitionBy(*CAMERA).orderBy("first", "last"))
    return (
        slots.unionByName(begin).withColumn("back", following)
        .where(F.coalesce("back", _heard(signs)) - F.col("last") > limit_seconds * 1_000_000)
        .select(*CAMERA, from_epoch_micros("last").alias("silent_since"), from_epoch_micros("back").alias("back_at"))
    )

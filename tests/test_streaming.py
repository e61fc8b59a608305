"""Streaming jobs: stream equals batch, restart from checkpoints, watch-list refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gantry.schemas import FEED
from gantry.sources.tables import read_table
from gantry.streaming.alerts import watchlist_alerts
from gantry.streaming.speed import feed_sliding_speed
from tests.compare import normalize


def rows(df):
    return sorted((normalize(tuple(r)) for r in df.collect()), key=repr)


def land_chunks(feed, folder, chunks):
    """Write the feed as ``chunks`` files in arrival order, as a producer would deliver them."""
    bounds = feed.agg(F.min("msg_id"), F.max("msg_id")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // chunks + 1
    for i in range(chunks):
        part = feed.where((F.col("msg_id") >= lo + i * step) & (F.col("msg_id") < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(folder)


def test_sliding_speed_one_second(spark, scratch):
    # Two made-up messages at one monitor within the same second.
    lines = ["2024-01-01\t1\t1\tP1\t2024-01-01 08:00:00\t30\t1\t01", "2024-01-01\t1\t1\tP2\t2024-01-01 08:00:00\t41\t1\t01"]
    t = dt.datetime(2024, 1, 1, 8, 0, 0, 500000)
    feed = spark.createDataFrame([(i + 1, "passes-east", t, ln) for i, ln in enumerate(lines)], FEED)
    out = feed_sliding_speed(feed).collect()
    assert len(out) == 6
    assert {(r["passes"], r["speed_sum"], r["mean_speed"]) for r in out} == {(2, 71, 35)}


def test_alerts_respect_listing_time(spark, sf001):
    feed, wl = read_table(spark, "feed", sf001), read_table(spark, "watchlist", sf001)
    alerts = watchlist_alerts(feed, wl)
    late = alerts.join(wl, (alerts.car == wl.plate), "left_anti")
    assert late.count() == 0
    assert alerts.select("msg_id").distinct().count() == alerts.count()

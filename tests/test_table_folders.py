"""Live queries read a feed table that is stored as a folder of several files."""

from __future__ import annotations

import datetime as dt

import pytest

from gantry.plans import standard
from gantry.schemas import FEED, PASSES, ROSTER, WATCHLIST

#: Live queries and how many rows they give for the made-up messages below.
LIVE_QUERIES = {
    "live_camera_silence_job": 1,
    "live_following_cars_job": 1,
    "realtime_road_job": 18,
    "road_congestion_job": 2,
    "stream_event_time_speed": 12,
    "stream_ingest_feed": 3,
    "stream_sliding_speed": 18,
    "stream_watchlist_alerts": 2,
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, start = str(tmp_path_factory.mktemp("tables")), standard.LIVE_START
    # Made-up messages, one per file: two cars pass a monitor a minute apart; twenty hours later one passes another monitor.
    made = [(1, "P1", 0), (1, "P2", 1), (2, "P1", 1200)]
    times = [start + dt.timedelta(minutes=minutes) for _, _, minutes in made]
    feed = [(i, "passes-east", t, f"{t:%Y-%m-%d}\t{monitor}\t1\t{car}\t{t:%Y-%m-%d %H:%M:%S}\t50\t1\t01")
            for i, ((monitor, car, _), t) in enumerate(zip(made, times, strict=True))]
    for message in feed:
        spark.createDataFrame([message], FEED).coalesce(1).write.mode("append").parquet(f"{folder}/feed.parquet")
    spark.createDataFrame([("000001", "00001")], ROSTER).write.parquet(f"{folder}/roster.parquet")
    spark.createDataFrame([("P1", start)], WATCHLIST).write.parquet(f"{folder}/watchlist.parquet")
    spark.createDataFrame([(start.date(), "000001", "00001", "P1", start, 60, "1", "01")], PASSES).write.parquet(f"{folder}/passes.parquet")
    return folder


@pytest.mark.parametrize("name", LIVE_QUERIES)
def test_live_query_reads_every_file_of_the_feed(spark, tables, name):
    assert getattr(standard, name)(spark, tables).count() == LIVE_QUERIES[name]

"""The nightly merge and the live congestion job."""

from __future__ import annotations

import datetime as dt

import pytest
from gantry.operators.merge import merge_passes
from gantry.plans import jobs
from gantry.schemas import FEED, PASSES
from gantry.sources.tables import read_table
from gantry.streaming.congestion import congestion, road_speeds, usual_speeds

AT = dt.datetime(2024, 5, 6, 8, 0, 1)


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_nulls_are_equal_and_the_earliest_date_stays(spark):
    # Made-up passes: three copies of one with nulls, and one that differs in its camera only.
    days = [dt.date(2024, 5, d) for d in (7, 6, 8)]
    history = spark.createDataFrame([(d, "1", None, None, AT, None, None, None) for d in days[:2]], PASSES)
    arrived = spark.createDataFrame([(days[2], "1", None, None, AT, None, None, None), (days[2], "1", "", None, AT, None, None, None)], PASSES)
    assert sorted((r.camera_id is None, r.date) for r in merge_passes(history, arrived).collect()) == [(False, days[2]), (True, days[1])]


def test_the_history_that_is_read_is_never_overwritten(spark, sf0001, scratch):
    feed = read_table(spark, "feed", sf0001)
    merged = jobs.run_merge_feed_job(read_table(spark, "passes", sf0001), feed, scratch)
    with pytest.raises(ValueError, match="another folder"):
        jobs.run_merge_feed_job(merged, feed, scratch)


def test_roads_without_a_usual_speed_have_no_ratio(spark):
    lines = [(i, "passes-west", AT, f"2024-05-06\t1\t1\tP1\t2024-05-06 08:00:00\t{speed}\t{road}\t01") for i, (speed, road) in enumerate(
        [(30, "7"), (50, "7"), (-1, "7"), (20, "8"), (10, "9"), (10, "")])]
    history = spark.createDataFrame([(AT.date(), "1", "1", "P", AT, speed, road, "01") for speed, road in [(80, "7"), (None, "7"), (-1, "7"), (0, "8")]], PASSES)
    got = {r.road_id: tuple(r)[1:] for r in congestion(road_speeds(spark.createDataFrame(lines, FEED)), usual_speeds(history)).collect()}
    start = dt.datetime(2024, 5, 6, 8)
    assert got == {"7": (start, 2, 40.0, 80.0, 0.5), "8": (start, 1, 20.0, 0.0, None), "9": (start, 1, 10.0, None, None)}

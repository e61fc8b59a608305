"""The task-driven jobs: what they write, that they fail before writing, and re-runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gantry.operators import  tracks
from gantry.plans import jobs
from gantry.sources.tables import read_table
from tests.compare import normalize

GROUP_A, GROUP_B = jobs.COLLISION_GROUP_A, jobs.COLLISION_GROUP_B


def rows(df):
    return sorted((normalize(tuple(r)) for r in df.collect()), key=repr)


def tables(spark, base, *names):
    return [read_table(spark, n, base) for n in names]


def test_following_cars_rerun_is_stable(spark, odd, scratch):
    t, p, idx = tables(spark, odd, "tasks", "passes", "range_time_cars")
    first = rows(jobs.run_following_cars_job(t, p, idx, 10, f"{scratch}/one"))
    stored = spark.read.parquet(f"{scratch}/one/range_time_cars")
    second = rows(jobs.run_following_cars_job(t, p, stored, 10, f"{scratch}/two"))
    assert first == second
    others = stored.where("task_id <> 10")
    assert rows(others) == rows(idx.where("task_id <> 10"))
    keys = spark.read.parquet(f"{scratch}/two/range_time_cars").groupBy("task_id", "monitor_id", "range_time").count()
    assert keys.where("count > 1 and task_id = 10").count() == 0
    assert spark.read.parquet(f"{scratch}/one/car_track").where("task_id <> 10").count() == 0


def test_timed_tracks_pack_round_trip(spark, sf0001):
    p = read_table(spark, "passes", sf0001)
    from gantry.functions.packed import pack_timed_track, packed_map

    tt = tracks.timed_tracks(p, "2026-03-30")
    packed = tt.select("car", "track", pack_timed_track("track").alias("t"))
    one = packed.where(F.size("track") == 1).first()
    assert one["t"] == f"{one['track'][0]['monitor_id']}={one['track'][0]['action_time']:%Y-%m-%d %H:%M:%S}"
    assert packed.select(packed_map("t")).count() == tt.count()

"""The task-driven batch jobs.

Each job has a pure form, which returns the job's result DataFrame (empty
for an unknown task or unusable parameters), and a ``run_`` form, which
reads the task's parameters first, fails before writing anything when they
are unusable, and then writes the job's result tables under ``out_dir``
(one Parquet folder per table) or to catalog tables when ``out_dir`` is
``None``. Every written row carries the task id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.functions.packed import pack_timed_track, pack_track
from gantry.operators.collisions import collisions_by_plate
from gantry.operators.cotravel import merge_slot_index, monitor_time_index
from gantry.operators.feed import feed_rejects, normalize_feed
from gantry.operators.filters import passes_in_range
from gantry.operators.forecast import fit_flow_model, forecast_errors, forecast_flow, hourly_counts, with_actual
from gantry.operators.funnel import route_funnel
from gantry.operators.merge import counted_passes, merge_report
from gantry.operators.monitors import (
    health_from_profile,
    monitor_health,
    monitor_profile,
    network_state,
    network_state_text,
    top_monitor_passes,
    top_monitors,
)
from gantry.operators.reach import HORIZON_SECONDS, drive_segments, last_sightings, watchlist_intercepts
from gantry.operators.roads import area_road_flow, area_top_roads, with_area_name, with_flow_level
from gantry.operators.sampling import sample_cars, sample_rows, sampled_car_passes
from gantry.operators.speed import fastest_passes, top_speeding_monitors
from gantry.operators.tasks import TaskError, task_settings
from gantry.operators.tracks import car_tracks, timed_tracks
from gantry.operators.trips import trip_matrix, trips
from gantry.schemas import DETAIL_COLUMNS, PASS_COLUMNS
from gantry.session import new_run_dir
from gantry.sources.sinks import read_result, replace_task_rows, save_result
from gantry.sources.text import read_pass_table

#: The fixed monitor groups compared for plate collisions: the first four and the next four sites.
COLLISION_GROUP_A = ("000000", "000001", "000002", "000003")
COLLISION_GROUP_B = ("000004", "000005", "000006", "000007")
#: The fixed area pair compared for plate collisions.
COLLISION_AREAS = ("01", "02")


def _table(out_dir: str | None, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else name


def _stamp(df: DataFrame, task_id: int) -> DataFrame:
    return df.select(F.lit(int(task_id)).cast("long").alias("task_id"), *df.columns)


def _settings_or_none(tasks: DataFrame, task_id: int):
    try:
        return task_settings(tasks, task_id)
    except TaskError:
        return None


# ---------------------------------------------------------------- area top roads

AREA_TOP_ROADS_COLUMNS = ["area_name", "road_id", "car_count", "monitor_infos", "flow_level"]


def area_top_roads_for_task(tasks: DataFrame, passes: DataFrame, areas: DataFrame, task_id: int, k: int = 3) -> DataFrame:
    """The ``k`` busiest roads of each named area over the task's range, with flow levels."""
    s = _settings_or_none(tasks, task_id)
    scoped = passes.limit(0) if s is None else passes_in_range(passes, s.start_date, s.end_date)
    named = with_area_name(scoped, areas)
    return with_flow_level(area_top_roads(area_road_flow(named), k)).select(*AREA_TOP_ROADS_COLUMNS)


def run_area_top_roads_job(tasks: DataFrame, passes: DataFrame, areas: DataFrame, task_id: int,
                           out_dir: str | None, k: int = 3) -> DataFrame:
    """Overwrite the ``area_top_roads`` result table for one task and return its rows."""
    task_settings(tasks, task_id)
    result = area_top_roads_for_task(tasks, passes, areas, task_id, k)
    target = _table(out_dir, "area_top_roads")
    save_result(result, target)
    spark = passes.sparkSession
    return spark.read.parquet(target) if out_dir else spark.table(target)


# ---------------------------------------------------------------- monitor flow

STATE_COLUMNS = [
    "task_id",
    "normal_monitor_count",
    "normal_camera_count",
    "abnormal_monitor_count",
    "abnormal_camera_count",
    "abnormal_monitor_camera_infos",
]


def monitor_flow_state(tasks: DataFrame, passes: DataFrame, roster: DataFrame, task_id: int) -> DataFrame:
    """The network-state row of one task (no row for an unknown or unusable task)."""
    s = _settings_or_none(tasks, task_id)
    if s is None:
        return _stamp(network_state_text(network_state(monitor_health(passes.limit(0), roster))), task_id).limit(0)
    health = monitor_health(passes, roster, s.start_date, s.end_date)
    return _stamp(network_state_text(network_state(health)), task_id).select(*STATE_COLUMNS)


def run_monitor_flow_job(tasks: DataFrame, passes: DataFrame, roster: DataFrame, task_id: int,
                         out_dir: str | None, group_a: Sequence[str] = COLLISION_GROUP_A,
                         group_b: Sequence[str] = COLLISION_GROUP_B,
                         collision_areas: Sequence[str] = COLLISION_AREAS) -> DataFrame:
    """Camera health, busiest and speeding monitors with their passes, and plate collisions.

    Writes ``monitor_state``, ``topn_monitor_car_count``,
    ``topn_monitor_detail_info``, ``top10_speed_detail``,
    ``area_collision_cars`` and ``monitor_collision_cars``; returns the state row.

    The facts are read four times: one per-monitor profile (kept; one row
    per monitor) feeds health, the busiest list and the speeding ranking;
    two semi-joins against those bounded lists fetch the ranked monitors'
    passes (not cached, as a busy site can hold a large share of all rows);
    one per-plate aggregation (kept; one row per colliding plate) answers
    both collisions.
    """
    s = task_settings(tasks, task_id)
    if s.top_num is None:
        raise TaskError(f"task {task_id} has no topNum")
    top_n = s.top_num
    start, end = s.start_date, s.end_date
    profile = monitor_profile(passes, start, end).persist()
    try:
        state = _stamp(network_state_text(network_state(health_from_profile(profile, roster))), task_id)
        stored = replace_task_rows(state.select(*STATE_COLUMNS), _table(out_dir, "monitor_state"), task_id)
        counts = profile.select("monitor_id", F.col("seen_passes").alias("car_count"))
        top = top_monitors(passes, roster, top_n, counts=counts)
        replace_task_rows(_stamp(top, task_id), _table(out_dir, "topn_monitor_car_count"), task_id)
        speeding = top_speeding_monitors(profile.select("monitor_id", "low", "normal", "medium", "high"), 5)
        busy = top_monitor_passes(passes, roster, top_n, start, end, top=top)
        replace_task_rows(_stamp(busy, task_id), _table(out_dir, "topn_monitor_detail_info"), task_id)
        fastest = fastest_passes(passes, 5, 10, start, end, top=speeding).select(*DETAIL_COLUMNS)
        replace_task_rows(_stamp(fastest, task_id), _table(out_dir, "top10_speed_detail"), task_id)
        both = collisions_by_plate(passes, collision_areas[0], collision_areas[1], group_a, group_b, start, end).persist()
        try:
            replace_task_rows(_stamp(both.where("in_areas").select("car"), task_id), _table(out_dir, "area_collision_cars"), task_id)
            replace_task_rows(_stamp(both.where("in_groups").select("car"), task_id), _table(out_dir, "monitor_collision_cars"), task_id)
        finally:
            both.unpersist()
        return stored
    finally:
        profile.unpersist()


# ---------------------------------------------------------------- car sampling

def car_sample_for_task(tasks: DataFrame, passes: DataFrame, task_id: int, seed: int | None = None) -> DataFrame:
    """The traffic-shaped sample of one task: ``task_id, car, date, date_hour``."""
    s = _settings_or_none(tasks, task_id)
    if s is None or s.extract_num is None:
        empty = sample_cars(passes.limit(0), 0)
        return sample_rows(empty, task_id)
    seed = int(task_id) if seed is None else seed
    return sample_rows(sample_cars(passes, s.extract_num, seed, s.start_date, s.end_date), task_id)


def run_car_sampling_job(tasks: DataFrame, passes: DataFrame, task_id: int, out_dir: str | None,
                         seed: int | None = None) -> DataFrame:
    """Store the sample, every in-range pass of the sampled cars once, and their tracks."""
    s = task_settings(tasks, task_id)
    if s.extract_num is None:
        raise TaskError(f"task {task_id} has no extractNum")
    sample = car_sample_for_task(tasks, passes, task_id, seed)
    stored = replace_task_rows(sample, _table(out_dir, "random_extract_car"), task_id)
    detail = sampled_car_passes(passes, stored, s.start_date, s.end_date)
    replace_task_rows(_stamp(detail.select(*DETAIL_COLUMNS), task_id), _table(out_dir, "random_extract_car_detail_info"), task_id)
    tracks = car_tracks(detail)
    replace_task_rows(
        _stamp(tracks.select(F.date_format("date", "yyyy-MM-dd").alias("date"), "car", pack_track("track").alias("track")), task_id),
        _table(out_dir, "car_track"), task_id,
    )
    return stored


# ---------------------------------------------------------------- trip matrix

def run_trip_matrix_job(passes: DataFrame, areas: DataFrame, out_dir: str | None, start=None, end=None) -> DataFrame:
    """Replace the tables ``trips`` (one row per trip) and ``trip_matrix`` (trips from area to area); return the latter."""
    spark, stored = passes.sparkSession, []
    for name, build in (("trips", lambda: trips(passes, start, end)), ("trip_matrix", lambda: trip_matrix(stored[0], areas))):
        target = _table(out_dir, name)
        save_result(build(), target)
        stored.append(spark.read.parquet(target) if out_dir else spark.table(target))
    return stored[1]


# ---------------------------------------------------------------- patrols

def run_watchlist_intercept_job(passes: DataFrame, watchlist: DataFrame, out_dir: str | None,
                                horizon_seconds: int = HORIZON_SECONDS, start=None, end=None) -> DataFrame:
    """Where every listed plate can be within the horizon of its last sighting, and how soon.

    Replaces the tables ``drive_segments`` (usual drive times, of use to other
    jobs, too) and ``watchlist_intercept``; returns the latter.
    """
    spark = passes.sparkSession
    segments_table, target = _table(out_dir, "drive_segments"), _table(out_dir, "watchlist_intercept")
    save_result(drive_segments(passes, start, end), segments_table)
    segments = read_result(spark, segments_table)
    save_result(watchlist_intercepts(last_sightings(passes, watchlist, start, end), segments, horizon_seconds), target)
    return read_result(spark, target)


# ---------------------------------------------------------------- traffic forecast

def run_flow_forecast_job(passes: DataFrame, first_day, out_dir: str | None) -> DataFrame:
    """Fit the hourly traffic of every monitor before ``first_day`` and forecast the week from then on.

    Replaces three tables: ``monitor_flow_model``, from which
    :func:`~gantry.operators.forecast.forecast_flow` makes later forecasts;
    ``monitor_flow_forecast``, the predicted beside the actual passes; and
    ``monitor_flow_error``, the mean squared errors of the forecast and of
    last week's counts. Returns the forecast.
    """
    spark, run_dir = passes.sparkSession, new_run_dir(passes.sparkSession, "hourly-counts")
    hourly_counts(passes).write.parquet(run_dir)
    counts = spark.read.parquet(run_dir)
    model, forecast, error = (_table(out_dir, f"monitor_flow_{name}") for name in ("model", "forecast", "error"))
    save_result(fit_flow_model(counts, first_day), model)
    save_result(with_actual(forecast_flow(read_result(spark, model), first_day), counts), forecast)
    save_result(forecast_errors(read_result(spark, forecast)), error)
    return read_result(spark, forecast).select("monitor_id", "hour_start", "actual", "predicted")


# ---------------------------------------------------------------- nightly merge

def run_merge_feed_job(history: DataFrame, feed: DataFrame, out_dir: str) -> DataFrame:
    """Merge the accepted messages of a feed into the pass history and return the merged passes.

    Writes under ``out_dir``, which must not hold the history that is read:
    ``passes``, partitioned by ``date``, ``merge_report`` with the repeats
    dropped from each input, and ``rejected`` messages with their reason.
    """
    spark, run_dir, target = history.sparkSession, new_run_dir(history.sparkSession, "merge-feed"), f"{out_dir.rstrip('/')}/passes"
    read = {unquote(urlparse(f).path) for f in history.inputFiles()}
    if any(f.startswith(f"{urlparse(target).path}/") for f in read):
        raise ValueError(f"{target} holds the history that is read; name another folder")
    feed_rejects(feed).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/rejected")
    counted_passes(history, normalize_feed(feed)).write.parquet(run_dir)
    counted = spark.read.parquet(run_dir)
    save_result(counted.select(*PASS_COLUMNS).hint("rebalance", F.col("date")), target, ["date"])
    save_result(merge_report(counted), f"{out_dir.rstrip('/')}/merge_report")
    return read_pass_table(spark, target)


# ---------------------------------------------------------------- route funnel

def route_funnel_for_task(tasks: DataFrame, passes: DataFrame, task_id: int) -> DataFrame:
    """``step, prefix, count, rate`` for the task's route over its range."""
    s = _settings_or_none(tasks, task_id)
    if s is None or not s.road_flow:
        return route_funnel(passes.limit(0), ["_"]).limit(0)
    return route_funnel(passes, s.road_flow, s.start_date, s.end_date)


def run_route_funnel_job(tasks: DataFrame, passes: DataFrame, task_id: int, out_dir: str | None) -> DataFrame:
    """Store the task's funnel in ``route_funnel`` and return it."""
    s = task_settings(tasks, task_id)
    if not s.road_flow:
        raise TaskError(f"task {task_id} names no route")
    result = _stamp(route_funnel_for_task(tasks, passes, task_id), task_id)
    return replace_task_rows(result, _table(out_dir, "route_funnel"), task_id).drop("task_id")


# ---------------------------------------------------------------- following cars

def following_cars_index(tasks: DataFrame, passes: DataFrame, stored_index: DataFrame, task_id: int) -> DataFrame:
    """The task's stored five-minute index after merging in the index of its range."""
    s = _settings_or_none(tasks, task_id)
    mine = stored_index.where(F.col("task_id") == F.lit(int(task_id)))
    if s is None:
        return merge_slot_index(mine.limit(0), monitor_time_index(passes.limit(0)), task_id)
    fresh = monitor_time_index(passes, "last", s.start_date, s.end_date)
    return merge_slot_index(mine, fresh, task_id).select("task_id", "monitor_id", "range_time", "cars")


def run_following_cars_job(tasks: DataFrame, passes: DataFrame, stored_index: DataFrame, task_id: int,
                           out_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Write timed tracks to ``car_track`` and the upserted index to ``range_time_cars``.

    The merged index is written to a new folder under ``out_dir``, never over
    the stored index being read; other tasks' rows are carried over unchanged.
    Returns this task's rows of the new index.
    """
    s = task_settings(tasks, task_id)
    run_date = run_date or dt.date.today()
    tracks = timed_tracks(passes, run_date, s.start_date, s.end_date)
    replace_task_rows(
        _stamp(tracks.select(F.date_format("date", "yyyy-MM-dd").alias("date"), "car", pack_timed_track("track").alias("track")), task_id),
        _table(out_dir, "car_track"), task_id,
    )
    merged = following_cars_index(tasks, passes, stored_index, task_id)
    others = stored_index.where(F.col("task_id") != F.lit(int(task_id))).select(*merged.columns)
    spark, target, run_dir = passes.sparkSession, _table(out_dir, "range_time_cars"), new_run_dir(passes.sparkSession, "range-time-cars")
    others.unionByName(merged).write.parquet(run_dir)  # the target may be the table that is read
    save_result(spark.read.parquet(run_dir), target)
    stored = spark.read.parquet(target) if out_dir else spark.table(target)
    return stored.where(F.col("task_id") == F.lit(int(task_id)))


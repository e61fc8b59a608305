"""Every query run over a folder of input tables with its standard parameters.

Each function takes ``(spark, base_dir)``, reads the Parquet tables it needs
from ``base_dir`` (``<base_dir>/<table>.parquet``) and returns the query's
DataFrame over the whole tables. Queries on passes also take ``start`` and
``end``, the first and last load date (default: all), and named parameters.
Jobs that write result tables write them to a fresh folder under the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.functions.packed import pack_track
from gantry.operators import (
    collisions,
    cotravel,
    feed,
    filters,
    funnel,
    monitors,
    reports,
    roads,
    sampling,
    speed,
    tasks,
    through_traffic,
    tracks,
    trips,
)
from gantry.plans import jobs
from gantry.schemas import PASS_COLUMNS
from gantry.session import new_run_dir
from gantry.sources.sinks import replace_task_rows, save_result
from gantry.sources.tables import read_table
from gantry.sources.text import export_passes_tsv as _export_passes_tsv
from gantry.sources.text import read_lines, write_lines
from gantry.streaming import jobs as sjobs
from gantry.streaming.sources import read_feed_stream
from gantry.streaming.speed import SPEED_COLUMNS

#: Standard parameters of the runs below.
AREA_A, AREA_B = "01", "02"
GROUP_A = jobs.COLLISION_GROUP_A
GROUP_B = jobs.COLLISION_GROUP_B
ONE_AREA = "01"
ONE_MONITOR = "000001"
AREA_NAME = "Riverbend"
PLATES = ("赣J00146", "鲁M00081", "辽Q00016")
ROUTE = ("000002", "000015", "000017", "000019", "000007")
SAMPLE_SIZE = 3000
SAMPLE_SEED = 42
RUN_DATE = dt.date(2026, 3, 30)
LIVE_START = dt.datetime(2026, 3, 30)
EXPORT_TASK_ID = 1
MERGE_TASK_ID = 5
MERGE_RANGE = (dt.date(2026, 3, 6), dt.date(2026, 3, 15))
#: Task ids of the standard job runs, one per job type.
AREA_TOP_ROADS_TASK = 7
MONITOR_FLOW_TASK = 1
CAR_SAMPLING_TASK = 3
ROUTE_FUNNEL_TASK = 19
FOLLOWING_CARS_TASK = 5
#: First day of the standard traffic forecast.
FORECAST_DAY = dt.date(2026, 3, 23)


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, name, base_dir)


def _passes(spark, base_dir, start=None, end=None):
    return filters.passes_in_range(_t(spark, base_dir, "passes"), start, end)


# ------------------------------------------------------------------ scans and filters

def passes_in_range(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return filters.passes_in_range(_passes(spark, base_dir, **dates))


def area_passes(spark: SparkSession, base_dir: str, area: str = ONE_AREA, **dates) -> DataFrame:
    return filters.area_passes(_passes(spark, base_dir, **dates), area)


def monitor_group_passes(spark: SparkSession, base_dir: str, monitors: Sequence[str] = GROUP_A, **dates) -> DataFrame:
    return filters.monitor_group_passes(_passes(spark, base_dir, **dates), monitors)


def cars_passes_in_range(spark: SparkSession, base_dir: str, cars: Sequence[str] = PLATES, **dates) -> DataFrame:
    return filters.cars_passes_in_range(_passes(spark, base_dir, **dates), cars)


def watchlist_history(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return filters.watchlist_history(_passes(spark, base_dir, **dates), _t(spark, base_dir, "watchlist"))


# ------------------------------------------------------------------ roads

def passes_with_area_name(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return roads.passes_with_area_name(_passes(spark, base_dir, **dates), _t(spark, base_dir, "areas"))


def area_road_flow(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return roads.area_road_flow(passes_with_area_name(spark, base_dir, **dates))


def area_road_flow_salted(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return roads.area_road_flow_salted(passes_with_area_name(spark, base_dir, **dates))


def area_top_roads(spark: SparkSession, base_dir: str, n: int = 3, **dates) -> DataFrame:
    return roads.area_top_roads(area_road_flow(spark, base_dir, **dates), n)


def area_hourly_flow(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return roads.area_hourly_flow(_passes(spark, base_dir, **dates), _t(spark, base_dir, "areas"))


def road_flow_levels(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return roads.road_flow_levels(area_road_flow(spark, base_dir, **dates))


# ------------------------------------------------------------------ collisions

def area_collision(spark: SparkSession, base_dir: str, area_a: str = AREA_A, area_b: str = AREA_B, **dates) -> DataFrame:
    return collisions.area_collision(_passes(spark, base_dir, **dates), area_a, area_b)


def monitor_collision(spark: SparkSession, base_dir: str, group_a: Sequence[str] = GROUP_A, group_b: Sequence[str] = GROUP_B, **dates) -> DataFrame:
    return collisions.monitor_collision(_passes(spark, base_dir, **dates), group_a, group_b)


def collision_evidence(spark: SparkSession, base_dir: str, group_a: Sequence[str] = GROUP_A, group_b: Sequence[str] = GROUP_B, **dates) -> DataFrame:
    return collisions.collision_evidence(_passes(spark, base_dir, **dates), group_a, group_b)


def area_pair_collisions(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return collisions.area_pair_collisions(_passes(spark, base_dir, **dates))


# ------------------------------------------------------------------ monitors and health

def monitor_summary(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return monitors.monitor_summary(_passes(spark, base_dir, **dates))


def roster_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitors.roster_summary(_t(spark, base_dir, "roster"))


def monitor_health(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return monitors.monitor_health(_passes(spark, base_dir, **dates), _t(spark, base_dir, "roster"))


def network_state(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return monitors.network_state(monitor_health(spark, base_dir, **dates))


def camera_outages(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return monitors.camera_outages(_passes(spark, base_dir, **dates), _t(spark, base_dir, "roster"))


def daily_monitor_health(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return monitors.daily_monitor_health(_passes(spark, base_dir, **dates), _t(spark, base_dir, "roster"))


def top_monitors(spark: SparkSession, base_dir: str, n: int = 5, **dates) -> DataFrame:
    return monitors.top_monitors(_passes(spark, base_dir, **dates), _t(spark, base_dir, "roster"), n)


def top_monitor_passes(spark: SparkSession, base_dir: str, n: int = 5, **dates) -> DataFrame:
    return monitors.top_monitor_passes(_passes(spark, base_dir, **dates), _t(spark, base_dir, "roster"), n)


def observed_roster(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return monitors.observed_roster(_passes(spark, base_dir, **dates))


def monitor_summary_with_area(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return monitors.monitor_summary_with_area(monitor_summary(spark, base_dir, **dates), _t(spark, base_dir, "areas"))


def area_name_summary(spark: SparkSession, base_dir: str, area_name: str = AREA_NAME, **dates) -> DataFrame:
    return monitors.area_name_summary(monitor_summary_with_area(spark, base_dir, **dates), area_name)


# ------------------------------------------------------------------ speed

def speed_bands(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return speed.speed_bands(_passes(spark, base_dir, **dates))


def top_speeding_monitors(spark: SparkSession, base_dir: str, n: int = 5, **dates) -> DataFrame:
    return speed.top_speeding_monitors(speed_bands(spark, base_dir, **dates), n)


def fastest_passes(spark: SparkSession, base_dir: str, n: int = 5, k: int = 10, **dates) -> DataFrame:
    return speed.fastest_passes(_passes(spark, base_dir, **dates), n, k)


def repeat_speeders(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return speed.repeat_speeders(_passes(spark, base_dir, **dates))


def speed_percentiles(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return speed.speed_percentiles(_passes(spark, base_dir, **dates))


# ------------------------------------------------------------------ reports

def late_pass_report(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return reports.late_pass_report(_passes(spark, base_dir, **dates))


def duplicate_passes(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return reports.duplicate_passes(_passes(spark, base_dir, **dates))


def daily_monitor_flow(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return reports.daily_monitor_flow(_passes(spark, base_dir, **dates))


def hourly_monitor_flow(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return reports.hourly_monitor_flow(_passes(spark, base_dir, **dates))


def approx_hourly_distinct_cars(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return sampling.approx_hourly_distinct_cars(_passes(spark, base_dir, **dates))


def approx_monitor_daily_cars(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return reports.approx_monitor_daily_cars(_passes(spark, base_dir, **dates))


# ------------------------------------------------------------------ tracks and funnels

def car_tracks(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return tracks.car_tracks(_passes(spark, base_dir, **dates))


def timed_tracks(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return tracks.timed_tracks(_passes(spark, base_dir, **dates), RUN_DATE)


def cars_at_monitor(spark: SparkSession, base_dir: str, monitor: str = ONE_MONITOR, **dates) -> DataFrame:
    return tracks.cars_at_monitor(_passes(spark, base_dir, **dates), monitor)


def tracks_through_monitor(spark: SparkSession, base_dir: str, monitor: str = ONE_MONITOR, **dates) -> DataFrame:
    return tracks.tracks_through_monitor(_passes(spark, base_dir, **dates), monitor)


def pass_gaps(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return tracks.pass_gaps(_passes(spark, base_dir, **dates))


def plate_presence(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return tracks.plate_presence(_passes(spark, base_dir, **dates))


def cloned_plate_suspects(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return tracks.cloned_plate_suspects(_passes(spark, base_dir, **dates))


def segment_travel_times(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return tracks.segment_travel_times(_passes(spark, base_dir, **dates), max_gap_seconds=3600)


def driven_routes(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return trips.driven_routes(_passes(spark, base_dir, **dates))


def monitor_capture_rate(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return trips.monitor_capture_rate(_passes(spark, base_dir, **dates))


def through_traffic_rank(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return through_traffic.through_traffic_rank(through_traffic.drives_between(_passes(spark, base_dir, **dates)))


def export_car_tracks(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    t = tracks.car_tracks(_passes(spark, base_dir, **dates))
    rows = t.select(
        F.lit(EXPORT_TASK_ID).cast("long").alias("task_id"),
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "car",
        pack_track("track").alias("track"),
    )
    return replace_task_rows(rows, f"{new_run_dir(spark, 'export_car_tracks')}/car_track", EXPORT_TASK_ID)


def route_prefix_counts(spark: SparkSession, base_dir: str, route: Sequence[str] = ROUTE, **dates) -> DataFrame:
    return funnel.route_prefix_counts(_passes(spark, base_dir, **dates), route)


def route_conversion(spark: SparkSession, base_dir: str, route: Sequence[str] = ROUTE, **dates) -> DataFrame:
    return funnel.route_conversion(route_prefix_counts(spark, base_dir, route, **dates))


def pass_time_keys(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return tracks.with_time_keys(_passes(spark, base_dir, **dates))


# ------------------------------------------------------------------ sampling

def hourly_distinct_cars(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return sampling.hourly_distinct_cars(_passes(spark, base_dir, **dates))


def sample_quotas(spark: SparkSession, base_dir: str, size: int = SAMPLE_SIZE, **dates) -> DataFrame:
    return sampling.sample_quotas(hourly_distinct_cars(spark, base_dir, **dates), size)


def sample_cars(spark: SparkSession, base_dir: str, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED, **dates) -> DataFrame:
    return sampling.sample_cars(_passes(spark, base_dir, **dates), size, seed)


# ------------------------------------------------------------------ co-travel and the slot index

def monitor_time_index(spark: SparkSession, base_dir: str, **dates) -> DataFrame:
    return cotravel.monitor_time_index(_passes(spark, base_dir, **dates), "last")


def co_travel_pairs(spark: SparkSession, base_dir: str, seconds: int = 300, min_monitors: int = 1, **dates) -> DataFrame:
    return cotravel.co_travel_pairs(_passes(spark, base_dir, **dates), seconds, min_monitors)


def convoy_groups(spark: SparkSession, base_dir: str, seconds: int = 300, min_monitors: int = 2, **dates) -> DataFrame:
    return cotravel.convoy_groups(_passes(spark, base_dir, **dates), seconds, min_monitors)


def unpack_slot_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return cotravel.unpack_slot_index(_t(spark, base_dir, "range_time_cars"))


def merge_slot_index(spark: SparkSession, base_dir: str) -> DataFrame:
    fresh = cotravel.monitor_time_index(_passes(spark, base_dir), "last", *MERGE_RANGE)
    merged, target = cotravel.merge_slot_index(_t(spark, base_dir, "range_time_cars"), fresh, MERGE_TASK_ID), new_run_dir(spark, "merge_slot_index")
    save_result(merged, target)
    return spark.read.parquet(target)


# ------------------------------------------------------------------ tasks

def task_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    return tasks.task_parameters(_t(spark, base_dir, "tasks"))


def task_passes(spark: SparkSession, base_dir: str) -> DataFrame:
    return tasks.task_passes(_t(spark, base_dir, "tasks"), _passes(spark, base_dir))


def task_top_monitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return tasks.task_top_monitors(_t(spark, base_dir, "tasks"), _passes(spark, base_dir), _t(spark, base_dir, "roster"))


def task_route_funnels(spark: SparkSession, base_dir: str) -> DataFrame:
    return tasks.task_route_funnels(_t(spark, base_dir, "tasks"), _passes(spark, base_dir))


# ------------------------------------------------------------------ feed

def normalize_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.normalize_feed(_t(spark, base_dir, "feed"))


def feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.feed_rejects(_t(spark, base_dir, "feed"))


def export_passes_tsv(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "export_passes_tsv")
    write_lines(_export_passes_tsv(_passes(spark, base_dir)), folder)
    return read_lines(spark, folder)


# ------------------------------------------------------------------ jobs

def area_top_roads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.run_area_top_roads_job(
        _t(spark, base_dir, "tasks"), _passes(spark, base_dir), _t(spark, base_dir, "areas"),
        AREA_TOP_ROADS_TASK, new_run_dir(spark, "area_top_roads_job"),
    )


def monitor_flow_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.run_monitor_flow_job(
        _t(spark, base_dir, "tasks"), _passes(spark, base_dir), _t(spark, base_dir, "roster"),
        MONITOR_FLOW_TASK, new_run_dir(spark, "monitor_flow_job"),
    )


def car_sampling_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.run_car_sampling_job(
        _t(spark, base_dir, "tasks"), _passes(spark, base_dir), CAR_SAMPLING_TASK,
        new_run_dir(spark, "car_sampling_job"),
    )


def trip_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.run_trip_matrix_job(_passes(spark, base_dir), _t(spark, base_dir, "areas"), new_run_dir(spark, "trip_matrix_job"))


def watchlist_intercept_job(spark: SparkSession, base_dir: str, horizon_seconds: int = jobs.HORIZON_SECONDS, **dates) -> DataFrame:
    return jobs.run_watchlist_intercept_job(
        _passes(spark, base_dir, **dates), _t(spark, base_dir, "watchlist"), new_run_dir(spark, "watchlist_intercept_job"), horizon_seconds)


def monitor_flow_forecast_job(spark: SparkSession, base_dir: str, first_day: str = FORECAST_DAY.isoformat()) -> DataFrame:
    return jobs.run_flow_forecast_job(_passes(spark, base_dir), first_day, new_run_dir(spark, "monitor_flow_forecast_job"))


def merge_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.run_merge_feed_job(_passes(spark, base_dir), _t(spark, base_dir, "feed"), new_run_dir(spark, "merge_feed_job"))


def route_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.run_route_funnel_job(
        _t(spark, base_dir, "tasks"), _passes(spark, base_dir), ROUTE_FUNNEL_TASK,
        new_run_dir(spark, "route_funnel_job"),
    )


def following_cars_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.run_following_cars_job(
        _t(spark, base_dir, "tasks"), _passes(spark, base_dir), _t(spark, base_dir, "range_time_cars"),
        FOLLOWING_CARS_TASK, new_run_dir(spark, "following_cars_job"), RUN_DATE,
    )


# ------------------------------------------------------------------ streams over the feed table

def _feed_stream(spark: SparkSession, base_dir: str):
    # A pattern that fits this name alone: streams take a single file only by pattern, and a table may be a file or a folder of files.
    return read_feed_stream(spark, f"{base_dir}/{{feed.parquet}}")


def stream_sliding_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_sliding_speed")
    sjobs.start_sliding_speed(_feed_stream(spark, base_dir), f"{run}/out", f"{run}/checkpoint", None).awaitTermination()
    return sjobs.read_speeds(spark, f"{run}/out")


def stream_watchlist_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_watchlist_alerts")
    sjobs.start_watchlist_alerts(
        _feed_stream(spark, base_dir), f"{base_dir}/watchlist.parquet", f"{run}/out", f"{run}/checkpoint", None
    ).awaitTermination()
    return sjobs.read_alerts(spark, f"{run}/out")


def stream_ingest_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_ingest_feed")
    for q in sjobs.start_feed_ingest(_feed_stream(spark, base_dir), f"{run}/passes", f"{run}/quarantine", f"{run}/checkpoint", None):
        q.awaitTermination()
    return spark.read.parquet(f"{run}/passes").select("msg_id", *PASS_COLUMNS)


def stream_event_time_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_event_time_speed")
    sjobs.start_event_time_speed(_feed_stream(spark, base_dir), f"{run}/out", f"{run}/checkpoint", None).awaitTermination()
    return spark.read.parquet(f"{run}/out").select(*SPEED_COLUMNS)


def realtime_road_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "realtime_road_job")
    job = sjobs.start_realtime(_feed_stream(spark, base_dir), f"{base_dir}/watchlist.parquet", f"{run}/out", f"{run}/checkpoint", None)
    job.await_all()
    return sjobs.read_speeds(spark, job.speed_out)


def road_congestion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "road_congestion_job")
    sjobs.store_usual_speeds(_passes(spark, base_dir), f"{run}/usual_speeds")
    job = sjobs.start_road_congestion(_feed_stream(spark, base_dir), f"{run}/usual_speeds", f"{run}/out", f"{run}/checkpoint", None)
    job.await_all()
    return sjobs.read_congestion(spark, job)


def live_following_cars_job(spark: SparkSession, base_dir: str, min_monitors: int = 1) -> DataFrame:
    run = new_run_dir(spark, "live_following_cars_job")
    job = sjobs.start_following_cars(_feed_stream(spark, base_dir), f"{run}/out", f"{run}/checkpoint", None)
    job.await_all()
    return sjobs.read_following_cars(spark, job, min_monitors)


def live_camera_silence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run, roster = new_run_dir(spark, "live_camera_silence_job"), _t(spark, base_dir, "roster")
    sjobs.start_camera_silence(_feed_stream(spark, base_dir), roster, LIVE_START, f"{run}/out", f"{run}/checkpoint", trigger=None).awaitTermination()
    return sjobs.read_camera_silences(spark, roster, LIVE_START, f"{run}/out")

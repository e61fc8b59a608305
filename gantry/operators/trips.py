"""Trips: a plate's passes without a long pause between them, and what they tell about travel.

A pass more than half an hour after the plate's previous one starts a new
trip. A plate that never pauses has one trip of any length, so no trip is held
as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gantry.functions.timekeys import epoch_micros
from gantry.operators.filters import passes_in_range
from gantry.operators.tracks import track_neighbours
from gantry.session import broadcast_if_small, new_run_dir, spread, tasks_for

#: The longest pause within a trip.
TRIP_PAUSE_MINUTES = 30
TRIP_PAUSE = f"{TRIP_PAUSE_MINUTES} minutes"
#: How many successive steps of a plate are sorted together.
STEPS_AT_ONCE = 1000


def _by_trip(passes: DataFrame, start, end):
    scoped = passes_in_range(passes, start, end).where(F.col("car").isNotNull())
    return scoped.groupBy("car", F.session_window("action_time", TRIP_PAUSE))


def trips(passes: DataFrame, start=None, end=None) -> DataFrame:
    """One row per trip that touched at least two monitors: its plate, and time, monitor and area of both ends.

    Passes at the same moment are ordered by monitor, then area (nulls last).
    """
    step = F.struct("action_time", "monitor_id", F.col("area_id").isNull().alias("no_area"), "area_id")
    return (
        _by_trip(passes, start, end)
        .agg(
            F.min(step).alias("_first"),
            F.max(step).alias("_last"),
            (F.min("monitor_id") != F.max("monitor_id")).alias("_moved"),
        )
        .where("_moved")
        .select(
            "car",
            F.col("_first.action_time").alias("start_time"),
            F.col("_last.action_time").alias("end_time"),
            F.col("_first.monitor_id").alias("first_monitor_id"),
            F.col("_last.monitor_id").alias("last_monitor_id"),
            F.col("_first.area_id").alias("first_area_id"),
            F.col("_last.area_id").alias("last_area_id"),
        )
    )


def trip_matrix(trip_rows: DataFrame, areas: DataFrame) -> DataFrame:
    """Trips, distinct plates and mean minutes per area of origin, area of destination and starting hour of day.

    Trips that begin or end outside the named areas are left out.
    """
    origin = areas.select(F.col("area_id").alias("first_area_id"), F.col("area_name").alias("origin_area"))
    destination = areas.select(F.col("area_id").alias("last_area_id"), F.col("area_name").alias("destination_area"))
    minutes = (epoch_micros("end_time") - epoch_micros("start_time")) / F.lit(60_000_000)
    return (
        trip_rows.join(broadcast_if_small(origin), "first_area_id")
        .join(broadcast_if_small(destination), "last_area_id")
        .groupBy("origin_area", "destination_area", F.hour("start_time").alias("start_hour"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_distinct("car").alias("cars"),
            F.avg(minutes).alias("mean_minutes"),
        )
    )


def _tracked(passes: DataFrame, start, end) -> DataFrame:
    return passes_in_range(passes, start, end).where(F.col("car").isNotNull() & F.col("action_time").isNotNull())


def steps_ahead(passes: DataFrame, longest: int, start=None, end=None, tasks: int | None = None) -> DataFrame:
    """For each step of each trip, the monitors of up to ``longest`` steps from it on: ``car``, ``action_time``, ``path``.

    Repeated reads at one monitor are one step, at the time of the first.

    Steps are numbered along each plate's track and dealt out in blocks, each
    with the first steps of the next one, so that a plate seen very often
    spreads over many tasks. ``tasks`` is their number, if known from ``tasks_for``.
    """
    columns = ("car", "action_time", "monitor_id", "camera_id")
    scoped = _tracked(passes, start, end)
    tasks = tasks_for(scoped) if tasks is None else tasks
    pause = epoch_micros("action_time") - epoch_micros("prev_time")
    begins = F.col("prev_time").isNull() | (pause > TRIP_PAUSE_MINUTES * 60_000_000)
    read = track_neighbours(scoped.select(*columns), behind=True, tasks=tasks).withColumn("_begins", begins)
    moves = read.where(F.col("_begins") | (F.col("monitor_id") != F.col("prev_monitor_id"))).select(*columns, "_begins")

    size = max(STEPS_AT_ONCE, longest)
    place = F.col("position") - 1
    own_block = F.floor(place / size)
    blocks = F.when((place >= size) & (place % size < longest - 1), F.array(own_block - 1, own_block)).otherwise(F.array(own_block))
    ahead = Window.partitionBy("car", "_block").orderBy("position").rowsBetween(0, longest - 1)
    next_trip = F.array_position(F.slice("_ahead._begins", 2, longest), True).cast("int")
    length = F.when(next_trip > 0, next_trip).otherwise(F.size("_ahead"))
    dealt = track_neighbours(moves, positions=True, tasks=tasks).withColumn("_block", F.explode(blocks))
    return (
        spread(dealt, tasks, "car", "_block")
        .withColumn("_ahead", F.collect_list(F.struct("monitor_id", "_begins")).over(ahead))
        .where(F.col("_block") == own_block)
        .select("car", "action_time", F.slice("_ahead.monitor_id", F.lit(1), length).alias("path"))
    )


def driven_routes(passes: DataFrame, min_cars: int = 10, shortest: int = 3, longest: int = 6,
                  start=None, end=None) -> DataFrame:
    """Sequences of ``shortest`` to ``longest`` monitors that at least ``min_cars`` plates drove within a trip.

    Repeated reads at one monitor are one step. ``route`` has the form of a
    funnel task's route; ``runs`` counts every time it was driven.
    """
    tasks = tasks_for(_tracked(passes, start, end))
    paths = steps_ahead(passes, longest, start, end, tasks).where(F.size("path") >= shortest)
    runs = paths.select("car", "path", F.explode(F.sequence(F.lit(shortest), F.size("path"))).alias("steps")).select(
        "car", "steps", F.array_join(F.slice("path", F.lit(1), F.col("steps")), ",").alias("route"))
    if tasks:
        runs = spread(runs, tasks, "route", "steps", "car")
    return (
        runs.groupBy("route", "steps", "car")
        .agg(F.count(F.lit(1)).alias("_runs"))
        .groupBy("route", "steps")
        .agg(F.count(F.lit(1)).alias("cars"), F.sum("_runs").alias("runs"))
        .where(F.col("cars") >= min_cars)
    )


def monitor_capture_rate(passes: DataFrame, min_drives: int = 10, start=None, end=None) -> DataFrame:
    """Per monitor and day, how many of the cars that must have passed it were read there.

    A monitor lies between two others if most drives from one to the other,
    and at least ``min_drives``, lead over it. Cars seen at the two in
    succession, but not between them, were missed: ``monitor_id``, ``day``,
    ``caught``, ``missed`` and ``capture_rate``. Cameras that work but read badly
    show a falling rate, while their number of passes may still look usual.
    """
    first, second, third = (F.get("path", F.lit(i)) for i in range(3))
    straight = F.struct(second.alias("to"), F.lit(None).cast("string").alias("over"))
    over_one = F.when(third != first, F.struct(third.alias("to"), second.alias("over")))
    drives = (
        steps_ahead(passes, 3, start, end).where(F.size("path") >= 2)
        .select(first.alias("from"), F.to_date("action_time").alias("day"), F.explode(F.array(straight, over_one)).alias("drive"))
        .where(F.col("drive").isNotNull())
        .groupBy("from", "drive.to", "drive.over", "day").agg(F.count(F.lit(1)).alias("n"))
    )
    run_dir = new_run_dir(passes.sparkSession, "capture-rate")
    drives.write.parquet(run_dir)
    drives = passes.sparkSession.read.parquet(run_dir)
    between = (
        drives.groupBy("from", "to", "over").agg(F.sum("n").alias("n"))
        .groupBy("from", "to").agg(F.sum("n").alias("all"), F.max(F.when(F.col("over").isNotNull(), F.struct("n", "over"))).alias("most"))
        .where((F.col("most.n") >= min_drives) & (2 * F.col("most.n") > F.col("all")))
        .select("from", "to", F.col("most.over").alias("monitor_id"))
    )
    caught, missed = F.col("over") == F.col("monitor_id"), F.col("over").isNull()
    return (
        drives.join(between, ["from", "to"]).where(caught | missed)
        .groupBy("monitor_id", "day")
        .agg(F.sum(F.when(caught, F.col("n")).otherwise(0)).alias("caught"), F.sum(F.when(missed, F.col("n")).otherwise(0)).alias("missed"))
        .withColumn("capture_rate", F.col("caught") / (F.col("caught") + F.col("missed")))
    )

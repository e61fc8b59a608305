"""Vehicle tracks: each plate's passes in track order, and gaps between consecutive passes.

*Track order* sorts a plate's passes by action_time, then monitor_id, then
camera_id with nulls last. A track is one array per plate, so its size grows
with the plate's passes in the range: bound the range for plates seen very
often. Analyses that need only neighbouring passes (gaps, route funnels,
segment times) work from rows with ``track_neighbours`` instead, which never
sorts a whole plate's history in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gantry.functions.timekeys import (
    date_hour,
    date_key,
    day_text,
    epoch_seconds,
    minute_key,
    second_text,
    slot_label,
    whole_seconds_between,
)
from gantry.operators.filters import as_date, passes_in_range
from gantry.session import broadcast_if_small, spread, tasks_for

#: Tracks are cut into buckets of this many seconds of action time (an hour) for
#: position and neighbour lookups; smaller buckets split very busy plates further.
TRACK_BUCKET_SECONDS = 3_600


def track_order() -> list[Column]:
    return [F.asc("action_time"), F.asc("monitor_id"), F.asc_nulls_last("camera_id")]


def _step(*extra: str) -> Column:
    # Struct sort keys in track order; the null flag puts null cameras last.
    return F.struct(
        F.col("action_time"),
        F.col("monitor_id"),
        F.col("camera_id").isNull().alias("_cam_null"),
        F.col("camera_id"),
        *[F.col(c) for c in extra],
    )


def _tracks(passes: DataFrame, start, end) -> DataFrame:
    return (
        passes_in_range(passes, start, end)
        .where(F.col("car").isNotNull())
        .groupBy("car")
        .agg(F.array_sort(F.collect_list(_step("date"))).alias("_steps"))
    )


def car_tracks(passes: DataFrame, start=None, end=None) -> DataFrame:
    """Per plate: monitor ids in track order (repeats kept) and the load date of the last pass."""
    return _tracks(passes, start, end).select(
        "car",
        F.element_at("_steps", -1)["date"].alias("date"),
        F.transform("_steps", lambda s: s["monitor_id"]).alias("track"),
    )


def timed_tracks(passes: DataFrame, run_date, start=None, end=None) -> DataFrame:
    """Per plate: (action_time, monitor_id) of every pass in track order, stamped with ``run_date``."""
    return _tracks(passes, start, end).select(
        "car",
        F.lit(as_date(run_date)).alias("date"),
        F.transform(
            "_steps", lambda s: F.struct(s["action_time"].alias("action_time"), s["monitor_id"].alias("monitor_id"))
        ).alias("track"),
    )


def cars_at_monitor(passes: DataFrame, monitor_id: str, start=None, end=None) -> DataFrame:
    """Distinct plates seen at one monitor (whole-id match)."""
    return (
        passes_in_range(passes, start, end)
        .where((F.col("monitor_id") == F.lit(monitor_id)) & F.col("car").isNotNull())
        .select("car")
        .distinct()
    )


def tracks_through_monitor(passes: DataFrame, monitor_id: str, start=None, end=None, detail: bool = False) -> DataFrame:
    """Whole tracks of every plate that passed ``monitor_id``.

    The plates are found first, by a filter that reaches the scan, so that only
    their passes are shuffled and collected. With ``detail=True`` each step
    also carries its camera and time.
    """
    cars = broadcast_if_small(cars_at_monitor(passes, monitor_id, start, end))

    def step(s):
        if detail:
            return F.struct(
                s["monitor_id"].alias("monitor_id"), s["camera_id"].alias("camera_id"), s["action_time"].alias("action_time")
            )
        return s["monitor_id"]

    return (
        _tracks(passes.join(cars, "car", "left_semi"), start, end)
        .select(
            "car",
            F.element_at("_steps", -1)["date"].alias("date"),
            F.transform("_steps", step).alias("track"),
        )
    )


def with_time_keys(passes: DataFrame, start=None, end=None) -> DataFrame:
    """Passes (car, monitor, time) with the time grouping keys the jobs use.

    ``date_hour`` ``yyyy-MM-dd_HH``, ``day``, ``second`` (fractions dropped),
    ``date_key`` ``yyyyMMdd``, ``minute_key`` ``yyyyMMddHHmm`` and the
    five-minute slot label ``range_time``.
    """
    t = F.col("action_time")
    return passes_in_range(passes, start, end).select(
        "car",
        "monitor_id",
        "action_time",
        date_hour(t).alias("date_hour"),
        day_text(t).alias("day"),
        second_text(t).alias("second"),
        date_key(t).alias("date_key"),
        minute_key(t).alias("minute_key"),
        slot_label(t).alias("range_time"),
    )


def track_neighbours(
    rows: DataFrame,
    keys: tuple[str, ...] = ("car",),
    behind: bool = False,
    positions: bool = False,
    bucket_seconds: int = TRACK_BUCKET_SECONDS,
    tasks: int = 0,
) -> DataFrame:
    """Add each pass's place along its track (the rows sharing ``keys``, in track order).

    With ``positions`` adds the 1-based ``position`` in the track; with
    ``behind`` adds ``prev_monitor_id`` and ``prev_time`` of the previous pass.

    A plate seen very often must not be sorted in one task, so tracks are
    cut into buckets of ``bucket_seconds`` of action time and the window runs
    per bucket. What a bucket needs from earlier ones (how many passes came
    before it, and the last of them) comes from a plain aggregate per
    (track, bucket) - partial sums and maxima, combined map-side - whose
    running totals are taken over one row per bucket. ``tasks``, from
    ``tasks_for``, is the number of tasks that sort the buckets of a large table.
    """
    keys = list(keys)
    part = [*keys, "_bucket"]
    base = rows.withColumn("_bucket", F.floor(epoch_seconds("action_time") / F.lit(bucket_seconds)))
    w = Window.partitionBy(*part).orderBy(*track_order())
    cols = [F.row_number().over(w).alias("_rn")]
    if behind:
        cols += [F.lag("monitor_id").over(w).alias("_pm"), F.lag("action_time").over(w).alias("_pt")]
    ranked = spread(base, tasks, *part).select("*", *cols)

    aggs = [F.count(F.lit(1)).alias("_size")]
    if behind:
        aggs.append(F.max(_step()).alias("_last"))
    sizes = base.groupBy(*part).agg(*aggs)
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    summary_cols = [
        F.coalesce(F.sum("_size").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset")
    ]
    if behind:
        summary_cols.append(F.lag("_last").over(wb).alias("_prev_last"))
    summary = sizes.select(*part, *summary_cols)
    # The summary grows with the facts: shuffle it to the ranked rows' partitioning rather than broadcast it.
    out = ranked.join(summary.hint("merge"), part, "left")
    extra = []
    if behind:
        extra += [
            F.when(F.col("_rn") > 1, F.col("_pm")).otherwise(F.col("_prev_last.monitor_id")).alias("prev_monitor_id"),
            F.when(F.col("_rn") > 1, F.col("_pt")).otherwise(F.col("_prev_last.action_time")).alias("prev_time"),
        ]
    if positions:
        extra.append((F.col("_offset") + F.col("_rn")).alias("position"))
    return out.select(*rows.columns, *extra)


def pass_gaps(passes: DataFrame, start=None, end=None, bucket_seconds: int = TRACK_BUCKET_SECONDS) -> DataFrame:
    """Each pass with its plate's previous monitor and whole seconds since the previous pass."""
    scoped = (
        passes_in_range(passes, start, end)
        .where(F.col("car").isNotNull())
        .select("car", "action_time", "monitor_id", "camera_id")
    )
    return track_neighbours(scoped, behind=True, bucket_seconds=bucket_seconds, tasks=tasks_for(scoped)).select(
        "car",
        "action_time",
        "monitor_id",
        "camera_id",
        "prev_monitor_id",
        whole_seconds_between("prev_time", "action_time").alias("gap_seconds"),
    )


def plate_presence(passes: DataFrame, start=None, end=None) -> DataFrame:
    """Per plate: first and last sighting (time and monitor, in track order), passes and distinct monitors.

    One aggregation per plate; the first and last steps are struct minima and
    maxima, so no pass list is collected.
    """
    step = _step()
    agg = (
        passes_in_range(passes, start, end)
        .where(F.col("car").isNotNull())
        .groupBy("car")
        .agg(
            F.min(step).alias("_first"),
            F.max(step).alias("_last"),
            F.count(F.lit(1)).alias("passes"),
            F.count_distinct("monitor_id").alias("monitors"),
        )
    )
    return agg.select(
        "car",
        F.col("_first.action_time").alias("first_seen"),
        F.col("_first.monitor_id").alias("first_monitor_id"),
        F.col("_last.action_time").alias("last_seen"),
        F.col("_last.monitor_id").alias("last_monitor_id"),
        "passes",
        "monitors",
    )


def segment_travel_times(passes: DataFrame, start=None, end=None, max_gap_seconds: int = 3600) -> DataFrame:
    """Travel times between consecutive monitors of plate tracks.

    Per (from_monitor_id, to_monitor_id) over consecutive passes of one plate
    at two different monitors at most ``max_gap_seconds`` apart: ``trips``,
    and the mean, smallest and largest whole seconds between them.
    """
    gaps = pass_gaps(passes, start, end).where(
        F.col("prev_monitor_id").isNotNull()
        & (F.col("prev_monitor_id") != F.col("monitor_id"))
        & (F.col("gap_seconds") <= max_gap_seconds)
    )
    return gaps.groupBy(F.col("prev_monitor_id").alias("from_monitor_id"), F.col("monitor_id").alias("to_monitor_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("gap_seconds").alias("mean_seconds"),
        F.min("gap_seconds").alias("min_seconds"),
        F.max("gap_seconds").alias("max_seconds"),
    )


def cloned_plate_suspects(
    passes: DataFrame,
    start=None,
    end=None,
    ratio: float = 0.2,
    min_trips: int = 20,
    max_gap_seconds: int = 3600,
) -> DataFrame:
    """Consecutive sightings of one plate at two monitors much faster than the segment allows.

    A segment's typical time is the approximate median of its travel times
    (consecutive passes at different monitors at most ``max_gap_seconds``
    apart). A step is suspect when its segment has at least ``min_trips``
    trips and the step took less than ``ratio`` times the typical time: the
    same plate on two vehicles, or a misread.
    """
    gaps = pass_gaps(passes, start, end).where(
        F.col("prev_monitor_id").isNotNull()
        & (F.col("prev_monitor_id") != F.col("monitor_id"))
        & (F.col("gap_seconds") <= max_gap_seconds)
    ).select(
        "car",
        F.col("prev_monitor_id").alias("from_monitor_id"),
        F.col("monitor_id").alias("to_monitor_id"),
        F.col("action_time").alias("arrived_at"),
        "gap_seconds",
    )
    typical = (
        gaps.groupBy("from_monitor_id", "to_monitor_id")
        .agg(F.count(F.lit(1)).alias("_trips"), F.percentile_approx("gap_seconds", 0.5, 10_000).alias("typical_seconds"))
        .where(F.col("_trips") >= min_trips)
        .drop("_trips")
    )
    return gaps.join(typical, ["from_monitor_id", "to_monitor_id"]).where(
        F.col("gap_seconds") < F.lit(float(ratio)) * F.col("typical_seconds")
    ).select("car", "from_monitor_id", "to_monitor_id", "arrived_at", "gap_seconds", "typical_seconds")

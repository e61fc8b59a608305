"""Monitor (camera site) summaries, camera health against the roster, and the busiest sites.

The fact table is reduced once per monitor with partial aggregation; health,
totals and rankings are then computed on that small per-monitor table and
joined back to the facts only through semi-joins against a bounded key list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.functions.numeric import speed_band_counts
from gantry.functions.packed import pack_missing
from gantry.operators.filters import passes_in_range
from gantry.schemas import DETAIL_COLUMNS
from gantry.session import broadcast_if_small


def monitor_summary(passes: DataFrame, start=None, end=None) -> DataFrame:
    """Per monitor with traffic: current area, distinct cameras seen, and pass count.

    The area is that of the latest pass with an area (ties to the greatest
    id); ``car_count`` counts passes, not distinct cars.
    """
    latest = F.max(F.when(F.col("area_id").isNotNull(), F.struct("action_time", "area_id")))
    return (
        passes_in_range(passes, start, end)
        .groupBy("monitor_id", "camera_id")
        .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("_n"))
        .groupBy("monitor_id")
        .agg(
            F.max("_latest")["area_id"].alias("area_id"),
            F.array_sort(F.collect_list("camera_id")).alias("camera_ids"),
            F.sum("_n").alias("car_count"),
        )
        .select(
            "monitor_id",
            "area_id",
            "camera_ids",
            F.size("camera_ids").cast("long").alias("camera_count"),
            "car_count",
        )
    )


def roster_summary(roster: DataFrame) -> DataFrame:
    """Per roster monitor: listed camera ids (repeats kept, ascending) and the number of roster rows."""
    return roster.groupBy("monitor_id").agg(
        F.array_sort(F.collect_list("camera_id")).alias("camera_ids"),
        F.count(F.lit(1)).alias("camera_count"),
    )


def observed_roster(passes: DataFrame, start=None, end=None) -> DataFrame:
    """The distinct (monitor, camera) pairs seen in traffic."""
    return (
        passes_in_range(passes, start, end)
        .where(F.col("camera_id").isNotNull())
        .select("monitor_id", "camera_id")
        .distinct()
    )


def camera_outages(passes: DataFrame, roster: DataFrame, start=None, end=None) -> DataFrame:
    """From when to when each roster camera saw nothing: one row per longest run of dark days.

    Only days on which any camera loaded passes count. ``ongoing`` marks an
    outage that reaches the latest of them. Sightings are first reduced to one
    row per camera and day; what is collected per camera is bounded by the
    number of days.
    """
    scoped = passes_in_range(passes, start, end)
    loaded = scoped.agg(F.array_sort(F.collect_set("date")).alias("_days"))
    numbered = loaded.select(F.posexplode("_days").alias("_day", "date"))
    seen = scoped.select("monitor_id", "camera_id", "date").distinct().join(F.broadcast(numbered), "date")
    cameras = (
        roster.select("monitor_id", "camera_id").distinct()
        .join(seen, ["monitor_id", "camera_id"], "left")
        .groupBy("monitor_id", "camera_id")
        .agg(F.array_sort(F.collect_list("_day")).alias("_seen"))
        .withColumn("_days", loaded.scalar())
    )
    marks = F.concat(F.array(F.lit(-1)), F.col("_seen"), F.array(F.size("_days")))
    between = F.transform(
        F.slice("_marks", 2, F.size("_marks")),
        lambda mark, i: F.struct((F.get("_marks", i) + 1).alias("first"), (mark - 1).alias("last")),
    )
    return (
        cameras.withColumn("_marks", marks)
        .select("monitor_id", "camera_id", "_days", F.explode(between).alias("_dark"))
        .where("_dark.first <= _dark.last")
        .select(
            "monitor_id",
            "camera_id",
            F.get("_days", F.col("_dark.first")).alias("first_day"),
            F.get("_days", F.col("_dark.last")).alias("last_day"),
            (F.col("_dark.last") - F.col("_dark.first") + 1).cast("long").alias("days"),
            (F.col("_dark.last") == F.size("_days") - 1).alias("ongoing"),
        )
    )


def _classify(j: DataFrame, keys: list[str], compare: str) -> DataFrame:
    """Classify listed monitors joined to what was seen.

    ``j`` holds the roster side (``camera_ids``, ``camera_count``) and the
    traffic side (``seen_ids``, ``seen_passes``), the latter null for a
    monitor without passes.
    """
    if compare not in ("count", "set"):
        raise ValueError("compare must be 'count' or 'set'")
    listed_ids, n_listed = F.col("camera_ids"), F.col("camera_count")
    seen_ids = F.col("seen_ids")
    has_passes = seen_ids.isNotNull()
    hit = F.filter(listed_ids, lambda c: F.array_contains(seen_ids, c))
    missing_all = F.array_sort(F.array_distinct(listed_ids))
    missing_some = F.array_sort(F.array_distinct(F.filter(listed_ids, lambda c: ~F.array_contains(seen_ids, c))))
    if compare == "count":
        normal = has_passes & (F.size(seen_ids) == n_listed)
    else:
        normal = has_passes & (F.size(missing_some) == 0)
    normal_cams = (
        F.when(~has_passes, F.lit(0)).when(normal, n_listed).otherwise(F.size(hit)).cast("long")
    )
    missing = (
        F.when(~has_passes, missing_all)
        .when(normal, F.array().cast("array<string>"))
        .otherwise(missing_some)
    )
    return j.select(
        *keys,
        "monitor_id",
        F.when(normal, F.lit("normal")).otherwise(F.lit("abnormal")).alias("status"),
        normal_cams.alias("normal_camera_count"),
        (n_listed - normal_cams).alias("abnormal_camera_count"),
        missing.alias("missing_camera_ids"),
        F.coalesce(F.col("seen_passes"), F.lit(0).cast("long")).alias("car_count"),
    )


def _seen(passes: DataFrame, keys: list[str]) -> DataFrame:
    per_camera = passes.groupBy(*keys, "monitor_id", "camera_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_camera.groupBy(*keys, "monitor_id").agg(
        F.collect_list("camera_id").alias("seen_ids"), F.sum("_n").alias("seen_passes")
    )


def monitor_profile(passes: DataFrame, start=None, end=None) -> DataFrame:
    """One row per monitor with traffic: cameras seen, pass count and speed band counts.

    A single pass over the facts that health, the busiest monitors and the
    speeding ranking can all be derived from; it has one row per monitor, so
    it is cheap to keep.
    """
    per_camera = passes_in_range(passes, start, end).groupBy("monitor_id", "camera_id").agg(
        F.count(F.lit(1)).alias("seen_passes"), *speed_band_counts("speed"))
    counts = [c for c in per_camera.columns if c not in ("monitor_id", "camera_id")]
    return (
        per_camera.groupBy("monitor_id")
        .agg(F.collect_list("camera_id").alias("seen_ids"), *(F.sum(c).alias(c) for c in counts))
    )


def health_from_profile(profile: DataFrame, roster: DataFrame, compare: str = "count") -> DataFrame:
    """``monitor_health`` from a ``monitor_profile``."""
    seen = profile.select("monitor_id", "seen_ids", "seen_passes")
    return _classify(roster_summary(roster).join(seen, "monitor_id", "left"), [], compare)


def monitor_health(passes: DataFrame, roster: DataFrame, start=None, end=None, compare: str = "count") -> DataFrame:
    """Per roster monitor: status, working and missing camera counts, missing ids and pass count.

    ``compare='count'`` calls a monitor normal when it saw as many distinct
    cameras as it has roster rows, even if the ids differ; ``'set'`` only
    when no listed camera is missing. A monitor without passes is abnormal
    with every listed camera missing. Monitors off the roster get no row.
    """
    seen = _seen(passes_in_range(passes, start, end), [])
    return _classify(roster_summary(roster).join(seen, "monitor_id", "left"), [], compare)


def _state_totals() -> list:
    normal = F.col("status") == "normal"
    return [
        F.count_if(normal).alias("normal_monitor_count"),
        F.coalesce(F.sum("normal_camera_count"), F.lit(0)).cast("long").alias("normal_camera_count"),
        F.count_if(~normal).alias("abnormal_monitor_count"),
        F.coalesce(F.sum("abnormal_camera_count"), F.lit(0)).cast("long").alias("abnormal_camera_count"),
    ]


def network_state(health: DataFrame) -> DataFrame:
    """One row of health totals, with the missing cameras of each abnormal monitor.

    The map is bounded by the roster's monitors.
    """
    abnormal = F.col("status") != "normal"
    return health.agg(
        *_state_totals(),
        F.map_from_entries(
            F.array_sort(F.collect_list(F.when(abnormal, F.struct("monitor_id", "missing_camera_ids"))))
        ).alias("missing"),
    )


def network_state_text(state: DataFrame) -> DataFrame:
    """The network state with the missing cameras packed as ``monitor:cam,cam~monitor:...``."""
    return state.select(
        "normal_monitor_count",
        "normal_camera_count",
        "abnormal_monitor_count",
        "abnormal_camera_count",
        pack_missing("missing").alias("abnormal_monitor_camera_infos"),
    )


def daily_monitor_health(passes: DataFrame, roster: DataFrame) -> DataFrame:
    """Network health totals for each load date, as if the range were that single day.

    Only (date, monitor) pairs with traffic are classified from the facts;
    roster monitors silent on a date add their roster rows to the abnormal
    totals through two roster-wide scalars, so no date x roster grid is built.
    """
    listed = roster_summary(roster)
    present = _seen(passes, ["date"]).join(broadcast_if_small(listed), "monitor_id", "inner")
    health = _classify(present, ["date"], "count")
    # A monitor's normal and abnormal cameras add up to its roster rows.
    per_day = health.groupBy("date").agg(
        *_state_totals(),
        F.count(F.lit(1)).alias("_present"),
        F.sum(F.col("normal_camera_count") + F.col("abnormal_camera_count")).alias("_present_rows"),
    )
    roster_monitors = listed.select(F.count(F.lit(1))).scalar()
    roster_rows = listed.select(F.coalesce(F.sum("camera_count"), F.lit(0))).scalar()
    days = passes.select("date").distinct()
    return days.join(per_day, "date", "left").select(
        "date",
        F.coalesce("normal_monitor_count", F.lit(0)).cast("long").alias("normal_monitor_count"),
        F.coalesce("normal_camera_count", F.lit(0)).cast("long").alias("normal_camera_count"),
        (F.coalesce("abnormal_monitor_count", F.lit(0)) + roster_monitors - F.coalesce("_present", F.lit(0)))
        .cast("long")
        .alias("abnormal_monitor_count"),
        (F.coalesce("abnormal_camera_count", F.lit(0)) + roster_rows - F.coalesce("_present_rows", F.lit(0)))
        .cast("long")
        .alias("abnormal_camera_count"),
    )


def monitor_counts(passes: DataFrame, start=None, end=None) -> DataFrame:
    return passes_in_range(passes, start, end).groupBy("monitor_id").agg(F.count(F.lit(1)).alias("car_count"))


def top_monitors(passes: DataFrame, roster: DataFrame | None = None, n: int = 5, start=None, end=None,
                 counts: DataFrame | None = None) -> DataFrame:
    """The ``n`` monitors with most passes (ties to the smaller id), among roster monitors if given.

    ``counts`` (``monitor_id, car_count``) may be passed when already computed.
    """
    if counts is None:
        counts = monitor_counts(passes, start, end)
    if roster is not None:
        counts = counts.join(roster.select("monitor_id").distinct(), "monitor_id", "left_semi")
    return counts.orderBy(F.desc("car_count"), F.asc("monitor_id")).limit(n)


def top_monitor_passes(passes: DataFrame, roster: DataFrame | None = None, n: int = 5, start=None, end=None,
                       top: DataFrame | None = None) -> DataFrame:
    """Every pass in range at the ``top_monitors`` sites, in the detail layout.

    The top list has at most ``n`` rows, so broadcasting it is bounded.
    """
    top = (top if top is not None else top_monitors(passes, roster, n, start, end)).select("monitor_id")
    return (
        passes_in_range(passes, start, end)
        .join(F.broadcast(top), "monitor_id", "left_semi")
        .select(*DETAIL_COLUMNS)
    )


def monitor_summary_with_area(summary: DataFrame, areas: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``area_name`` to a monitor summary by exact area id (``how='left'`` keeps the rest)."""
    dim = broadcast_if_small(areas.select("area_id", "area_name"))
    return summary.join(dim, "area_id", how).select(
        "monitor_id", "area_id", "area_name", "camera_count", "car_count"
    )


def area_name_summary(summary_with_area: DataFrame, area_name: str) -> DataFrame:
    """Monitor summaries whose area name equals ``area_name`` exactly."""
    return summary_with_area.where(F.col("area_name") == F.lit(area_name))

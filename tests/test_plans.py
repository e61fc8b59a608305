"""Physical plans stay in the JVM and never pair whole tables."""

from __future__ import annotations

import contextlib
import io

import pytest

from gantry.plans import standard

BATCH_QUERIES = [
    "area_collision", "area_pair_collisions", "area_road_flow", "area_top_roads", "car_tracks", "co_travel_pairs",
    "collision_evidence", "daily_monitor_flow", "daily_monitor_health", "fastest_passes", "hourly_distinct_cars",
    "monitor_health", "monitor_time_index", "network_state", "normalize_feed", "pass_gaps", "route_prefix_counts",
    "sample_cars", "sample_quotas", "task_passes", "task_route_funnels", "task_top_monitors", "top_monitor_passes",
    "tracks_through_monitor", "watchlist_history", "merge_slot_index", "unpack_slot_index", "speed_percentiles",
    "plate_presence", "segment_travel_times", "area_hourly_flow", "cloned_plate_suspects", "convoy_groups",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_has_no_python_or_cartesian(spark, sf0001, name):
    text = plan_text(getattr(standard, name)(spark, sf0001))
    for word in FORBIDDEN:
        assert word not in text, f"{name} plan contains {word}"


def test_date_filter_reaches_the_scan(spark, sf0001):
    from gantry.operators.filters import passes_in_range
    from gantry.sources.tables import read_table

    text = plan_text(passes_in_range(read_table(spark, "passes", sf0001), "2026-03-05", "2026-03-06").select("car"))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2026-03-05), LessThanOrEqual(date,2026-03-06)]" in text
    assert "ReadSchema: struct<date:date,car:string>" in text


def test_top_list_is_broadcast_not_shuffled(spark, sf0001):
    text = plan_text(standard.top_monitor_passes(spark, sf0001))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text

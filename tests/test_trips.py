"""Trips, driven routes, outages and repeat speeders on small rows built by hand."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from gantry.operators import trips as trip_module
from gantry.operators.monitors import camera_outages
from gantry.operators.speed import repeat_speeders
from gantry.operators.trips import driven_routes, trip_matrix, trips
from gantry.schemas import PASS_COLUMNS

START = dt.datetime(2026, 3, 8, 1, 45)
SCHEMA = "date date, monitor_id string, camera_id string, car string, action_time timestamp_ntz, speed int, road_id string, area_id string"


def passes(spark, rows):
    """Passes from (plate, seconds after START, monitor, area, speed)."""
    out = []
    for car, seconds, monitor, area, speed in rows:
        t = START + dt.timedelta(seconds=seconds)
        out.append((t.date(), monitor, "c1", car, t, speed, "1", area))
    return spark.createDataFrame(out, SCHEMA).select(*PASS_COLUMNS)


def test_a_pause_of_exactly_half_an_hour_stays_in_the_trip(spark):
    rows = [("A", 0, "1", "01", 50), ("A", 1800, "2", "02", 50), ("A", 3601, "3", "02", 50), ("A", 3700, "4", None, 50)]
    got = {(r.first_monitor_id, r.last_monitor_id) for r in trips(passes(spark, rows), None, None).collect()}
    assert got == {("1", "2"), ("3", "4")}


def test_trip_matrix_merges_areas_of_one_name_and_drops_unknown_ends(spark):
    rows = [("A", 0, "1", "01", 50), ("A", 90, "2", "02", 50), ("B", 0, "1", "03", 50), ("B", 30, "2", "02", 50),
            ("C", 0, "1", "01", 50), ("C", 60, "2", "99", 50), (None, 0, "1", "01", 50), ("D", 0, "1", "01", 50)]
    areas = spark.createDataFrame([("01", "North"), ("02", "South"), ("03", "North")], "area_id string, area_name string")
    twice = passes(spark, rows).unionByName(passes(spark, rows))
    assert [tuple(r) for r in trip_matrix(trips(twice), areas).collect()] == [("North", "South", 1, 2, 2, 1.0)]


def test_driven_routes_keep_direction_and_skip_repeated_reads(spark):
    there = [(car, 60 * i, m, "01", 50) for car in "AB" for i, m in enumerate(["1", "1", "2", "3", "1"])]
    back = [("C", 60 * i, m, "01", 50) for i, m in enumerate(["3", "2", "1"])]
    got = {tuple(r) for r in driven_routes(passes(spark, there + back), min_cars=2).collect()}
    assert got == {("1,2,3", 3, 2, 2), ("2,3,1", 3, 2, 2), ("1,2,3,1", 4, 2, 2)}


def test_driven_routes_of_a_plate_that_never_pauses(spark, monkeypatch):
    monkeypatch.setattr(trip_module, "STEPS_AT_ONCE", 7, raising=False)
    draw = random.Random(1)
    seen = [draw.choice("1234") for _ in range(400)]
    seconds, at = [], 0
    for i in range(len(seen)):
        at += 1801 if i == 150 else 600
        seconds.append(at)
    expected: Counter = Counter()
    for a, b in ((0, 150), (150, 400)):
        path = [m for i, m in enumerate(seen[a:b]) if i == 0 or m != seen[a + i - 1]]
        expected.update(",".join(path[i : i + n]) for n in range(3, 7) for i in range(len(path) - n + 1))
    found = driven_routes(passes(spark, [("A", t, m, "01", 50) for t, m in zip(seconds, seen, strict=True)]), min_cars=1)
    assert {r.route: r.runs for r in found.collect()} == expected
    # A trip has no bound, so none may be gathered into one row.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "collect_list" in line]


def test_outages_skip_days_without_passes(spark):
    day = 86_400
    seen = passes(spark, [("A", n * day, "1", "01", 50) for n in (0, 2, 5)] + [("A", n * day, "2", "01", 50) for n in (2, 3)])
    roster = spark.createDataFrame([("1", "c1"), ("2", "c1"), ("2", "c1"), ("3", "c1")], "monitor_id string, camera_id string")
    got = {(r.monitor_id, r.first_day.day, r.last_day.day, r.days, r.ongoing) for r in camera_outages(seen, roster).collect()}
    assert got == {("1", 11, 11, 1, False), ("2", 8, 8, 1, False), ("2", 13, 13, 1, True), ("3", 8, 13, 4, True)}
    assert camera_outages(seen.limit(0), roster).count() == 0


def test_repeat_speeders_need_two_days(spark):
    rows = [("A", 0, "1", "01", 130), ("A", 0, "1", "01", 140), ("A", 86_400, "2", "01", 120), ("B", 0, "1", "01", 200), ("B", 9, "1", "01", 200)]
    assert [tuple(r)[:5] for r in repeat_speeders(passes(spark, rows)).collect()] == [("A", 2, 2, 2, 140)]

"""Hand-worked cases for the operators' exact semantics, on small rows built here."""

from __future__ import annotations

import datetime as dt
from gantry.functions.packed import pack_histogram, packed_field, packed_map, set_packed_field, trim_comma, unpack_histogram
from gantry.functions.timekeys import slot_label
from gantry.operators.monitors import monitor_health, top_monitors
from gantry.operators.roads import group_histogram
from gantry.operators.sampling import sample_quotas, sampled_car_passes
from gantry.operators.speed import fastest_passes, speed_bands
from gantry.schemas import FEED, PASSES

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def passes(spark, rows):
    """Passes from (car, monitor, seconds after 08:00[, camera, speed]) tuples."""
    out = []
    for r in rows:
        car, mon, sec = r[0], r[1], r[2]
        cam = r[3] if len(r) > 3 else "c1"
        speed = r[4] if len(r) > 4 else 50
        out.append((dt.date(2024, 1, 1), mon, cam, car, T0 + dt.timedelta(seconds=sec), speed, "1", "01"))
    return spark.createDataFrame(out, PASSES)


def track(spark, monitors, car="A"):
    return passes(spark, [(car, m, i * 60) for i, m in enumerate(monitors)])


def counts(df):
    return [r["count"] for r in df.orderBy("step").collect()]


def test_histogram_counts_each_value(spark):
    rows = [("r", "0001")] * 20 + [("r", "0002")] * 30 + [("r", "0003")] * 50
    h = group_histogram(spark.createDataFrame(rows, "road string, monitor_id string"), ["road"], "monitor_id")
    r = h.select("car_count", pack_histogram("monitor_infos").alias("t")).first()
    assert (r["car_count"], r["t"]) == (100, "0001=20|0002=30|0003=50")


def test_unpack_histogram_weights_bare_ids_one(spark):
    df = spark.createDataFrame([("0001=20|0002|0001=5|x=y=z",)], "t string")
    assert df.select(unpack_histogram("t")).first()[0] == {"0001": 25, "0002": 1}


def test_quota_half_of_day(spark):
    h = spark.createDataFrame([(dt.date(2024, 1, 1), 8, 50), (dt.date(2024, 1, 1), 9, 50)], "day date, hour int, cars long")
    assert [r["quota"] for r in sample_quotas(h, 100).orderBy("hour").collect()] == [50, 50]


def test_quota_floating_point_order(spark):
    h = spark.createDataFrame([(dt.date(2024, 1, 1), 8, 29), (dt.date(2024, 1, 1), 9, 71)], "day date, hour int, cars long")
    assert [r["quota"] for r in sample_quotas(h, 100).orderBy("hour").collect()] == [28, 71]


def test_sampled_car_passes_once(spark):
    p = passes(spark, [("A", "1", 0), ("A", "2", 3600), ("A", "3", 7200), ("B", "1", 0)])
    sample = spark.createDataFrame([("A",), ("A",)], "car string")
    assert sampled_car_passes(p, sample).count() == 3


def health(spark, listed, seen, compare="count"):
    roster = spark.createDataFrame([("m", c) for c in listed], "monitor_id string, camera_id string")
    p = passes(spark, [("X", "m", i, c) for i, c in enumerate(seen)]) if seen else spark.createDataFrame([], PASSES)
    return monitor_health(p, roster, compare=compare).first()


def test_health_all_seen(spark):
    r = health(spark, ["a", "b"], ["a", "b"])
    assert (r["status"], r["normal_camera_count"], r["missing_camera_ids"]) == ("normal", 2, [])


def test_health_one_missing(spark):
    r = health(spark, ["a", "b"], ["a"])
    assert (r["status"], r["normal_camera_count"], r["abnormal_camera_count"], r["missing_camera_ids"]) == (
        "abnormal", 1, 1, ["b"])


def test_health_silent_monitor(spark):
    r = health(spark, ["a", "b"], [])
    assert (r["status"], r["missing_camera_ids"], r["car_count"]) == ("abnormal", ["a", "b"], 0)
    roster = spark.createDataFrame([("m", "a"), ("m", "b")], "monitor_id string, camera_id string")
    assert top_monitors(spark.createDataFrame([], PASSES), roster).count() == 0


def test_health_count_versus_set(spark):
    assert health(spark, ["a", "b"], ["a", "c"])["status"] == "normal"
    assert health(spark, ["a", "b"], ["a", "c"], "set")["status"] == "abnormal"


def test_health_extra_camera(spark):
    r = health(spark, ["a"], ["a", "b"])
    assert (r["status"], r["normal_camera_count"], r["missing_camera_ids"]) == ("abnormal", 1, [])


def test_speed_bands_edges(spark):
    rows = [("X", "m", i, "c", s) for i, s in enumerate([-1, 0, 59, 60, 89, 90, 119, 120, None])]
    r = speed_bands(passes(spark, rows)).first()
    assert (r["low"], r["normal"], r["medium"], r["high"]) == (2, 2, 2, 1)


def test_fastest_passes_short_group(spark):
    p = passes(spark, [("A", "m", 0, "c", 9), ("B", "m", 1, "c", 100), ("C", "m", 2, "c", 80)])
    assert [r["speed"] for r in fastest_passes(p).orderBy("rank").collect()] == [100, 80, 9]


def feed(spark, lines):
    rows = [(i + 1, "passes-east", dt.datetime(2024, 1, 2, 0, 0, i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, FEED)


def test_slot_label_last_slot_of_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 57),)], "t timestamp_ntz")
    assert df.select(slot_label("t")).first()[0] == "2024-01-01 23:55~2024-01-01 24:00"


def test_packed_field_first_and_map_last(spark):
    df = spark.createDataFrame([("a=1|a=2|b=|c=1=2",)], "t string")
    r = df.select(packed_field("t", "a"), packed_map("t"), set_packed_field("t", "a", "9")).first()
    assert r[0] == "1"
    assert r[1] == {"a": "2", "b": ""}
    assert r[2] == "a=9|a=2|b=|c=1=2"


def test_trim_comma_once_each_end(spark):
    df = spark.createDataFrame([(",,a,b,,",)], "t string")
    assert df.select(trim_comma("t")).first()[0] == ",a,b,"


def test_unpack_tracks(spark):
    from gantry.functions.packed import unpack_timed_track, unpack_track

    df = spark.createDataFrame([(",0001,0002,", "0001=2024-01-01 08:00:00|bad|0002=2024-01-01 08:05:00")], "t string, tt string")
    r = df.select(unpack_track("t"), unpack_timed_track("tt")).first()
    assert r[0] == ["0001", "0002"]
    assert [(s["monitor_id"], s["action_time"].minute) for s in r[1]] == [("0001", 0), ("0002", 5)]


def test_regroup_histogram_adds_counts(spark):
    from gantry.operators.roads import regroup_histogram

    parts = spark.createDataFrame(
        [("r", {"0001": 2, "0002": 3}), ("r", {"0001": 5}), ("s", {"0003": 1})], "road string, monitor_infos map<string,bigint>"
    )
    got = {r["road"]: (r["car_count"], r["monitor_infos"]) for r in regroup_histogram(parts, ["road"]).collect()}
    assert got == {"r": (10, {"0001": 7, "0002": 3}), "s": (1, {"0003": 1})}


def test_empty_roster_gives_zero_state(spark):
    from gantry.operators.monitors import daily_monitor_health, network_state

    p = passes(spark, [("A", "m", 0)])
    roster = spark.createDataFrame([], "monitor_id string, camera_id string")
    r = network_state(monitor_health(p, roster)).first()
    assert (r["normal_monitor_count"], r["normal_camera_count"], r["abnormal_monitor_count"], r["abnormal_camera_count"]) == (0, 0, 0, 0)
    assert r["missing"] == {}
    d = daily_monitor_health(p, roster).first()
    assert tuple(d)[1:] == (0, 0, 0, 0)


def test_cloned_plate_suspects_flag_impossible_trips(spark):
    from gantry.operators.tracks import cloned_plate_suspects

    # Made-up traffic: 25 cars take 600 s from m1 to m2; car Z does it in 30 s.
    rows = []
    for i in range(25):
        rows += [(f"C{i:02d}", "m1", i * 1000), (f"C{i:02d}", "m2", i * 1000 + 600)]
    rows += [("Z", "m1", 50_000), ("Z", "m2", 50_030), ("Z", "m2", 50_031)]
    got = cloned_plate_suspects(passes(spark, rows)).collect()
    assert [(r["car"], r["from_monitor_id"], r["to_monitor_id"], r["gap_seconds"], r["typical_seconds"]) for r in got] == [
        ("Z", "m1", "m2", 30, 600)]
    assert cloned_plate_suspects(passes(spark, rows), min_trips=30).count() == 0

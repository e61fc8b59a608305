"""Operators against plain-Python brute force on generated inputs."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from gantry.schemas import PASSES

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def brute_route_counts(tracks: dict[str, list[str]], route: list[str]) -> list[int]:
    out = []
    for i in range(1, len(route) + 1):
        prefix = route[:i]
        out.append(sum(1 for t in tracks.values() for p in range(len(t)) if t[p:p + i] == prefix))
    return out


def brute_parse(line: str):
    """The parsing rules for one raw pass line, written out in plain Python."""
    body = line[:-1] if line.endswith("\r") else line
    f = body.split("\t")
    if len(f) != 8:
        return "fields"
    date_s, mon, cam, car, time_s, speed_s, road, area = f

    def valid_day(s):
        try:
            return re.fullmatch(r"\d{4}-\d{2}-\d{2}", s, re.ASCII) and dt.date.fromisoformat(s)
        except ValueError:
            return None

    day = valid_day(date_s)
    if not day:
        return "date"
    if not re.fullmatch(r"[0-9]+", mon):
        return "monitor"
    if not re.fullmatch(r"[0-9]+", cam):
        return "camera"
    if car == "":
        return "car"
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2}) ([01][0-9]|2[0-4]):([0-5][0-9]):([0-5][0-9])", time_s, re.ASCII)
    if not m or not valid_day(m.group(1)):
        return "time"
    if not re.fullmatch(r"-?[0-9]+", speed_s) or not (-(2**31) <= int(speed_s) < 2**31):
        return "speed"
    t = dt.datetime.combine(valid_day(m.group(1)), dt.time()) + dt.timedelta(
        hours=int(m.group(2)), minutes=int(m.group(3)), seconds=int(m.group(4)))
    area_v = None if area == "" else (area.zfill(2) if re.fullmatch(r"[0-9]+", area) else area)
    return (day, mon.zfill(6), cam.zfill(5), car, t, int(speed_s), road or None, area_v)


field = st.sampled_from(["", "x", "7", "0012", "2024-01-01", "2024-02-30", "2024-01-01 24:05:09", "2024-01-01 23:60:00",
                         "2024-1-01 10:00:00", "-5", "99999999999", "渝J14595", "Ａ1", " 1", "2024-01-31 00:00:00"])


def brute_health(listed: dict[str, list[str]], seen: dict[str, list[str | None]], compare: str):
    out = {}
    for mon, cams in listed.items():
        passes = seen.get(mon)
        if not passes:
            out[mon] = ("abnormal", 0, len(cams), sorted(set(cams)), 0)
            continue
        seen_ids = {c for c in passes if c is not None}
        missing = sorted({c for c in cams if c not in seen_ids})
        normal = len(seen_ids) == len(cams) if compare == "count" else not missing
        if normal:
            out[mon] = ("normal", len(cams), 0, [], len(passes))
        else:
            ok = sum(1 for c in cams if c in seen_ids)
            out[mon] = ("abnormal", ok, len(cams) - ok, missing, len(passes))
    return out


@SETTINGS
@given(
    listed=st.dictionaries(st.sampled_from(["m1", "m2", "m3"]), st.lists(st.sampled_from(["a", "b", "c"]), min_size=1, max_size=4),
                           min_size=1, max_size=3),
    seen=st.dictionaries(st.sampled_from(["m1", "m2", "m4"]), st.lists(st.sampled_from(["a", "b", "c", "d", None]), min_size=1,
                                                                        max_size=5), max_size=3),
    compare=st.sampled_from(["count", "set"]),
)
def test_monitor_health_matches_rules(spark, listed, seen, compare):
    from gantry.operators.monitors import monitor_health

    roster = spark.createDataFrame([(m, c) for m, cs in listed.items() for c in cs], "monitor_id string, camera_id string")
    rows = [(dt.date(2024, 1, 1), m, c, "P", T0, 1, "1", "01") for m, cs in seen.items() for c in cs]
    p = spark.createDataFrame(rows, PASSES)
    got = {r["monitor_id"]: (r["status"], r["normal_camera_count"], r["abnormal_camera_count"], r["missing_camera_ids"],
                             r["car_count"]) for r in monitor_health(p, roster, compare=compare).collect()}
    assert got == brute_health(listed, seen, compare)


@SETTINGS
@given(
    hours=st.dictionaries(st.tuples(st.integers(1, 3), st.integers(0, 23)), st.integers(1, 500), min_size=1, max_size=12),
    n=st.integers(0, 5000),
)
def test_sample_quotas_match_formula(spark, hours, n):
    from gantry.operators.sampling import sample_quotas

    rows = [(dt.date(2024, 1, d), h, c) for (d, h), c in hours.items()]
    hourly = spark.createDataFrame(rows, "day date, hour int, cars long")
    days = {d for d, _ in hours}
    per_day = n // len(days)
    day_sum = {d: sum(c for (dd, _), c in hours.items() if dd == d) for d in days}
    expected = {(dt.date(2024, 1, d), h): min(c, int((c / day_sum[d]) * per_day)) for (d, h), c in hours.items()}
    got = {(r["day"], r["hour"]): r["quota"] for r in sample_quotas(hourly, n).collect()}
    assert got == expected

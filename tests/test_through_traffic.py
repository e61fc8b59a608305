"""Ranks of monitors against the solution of the linear system, and capture rates of built drives."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from gantry.operators.through_traffic import drives_between, through_traffic_rank
from gantry.operators.trips import monitor_capture_rate
from gantry.schemas import PASSES

DRIVES = "from_monitor_id string, to_monitor_id string, drives long"


def exact_ranks(drives: list[tuple[str, str, int]]) -> dict[str, float]:
    names = sorted({m for a, b, _ in drives for m in (a, b)})
    at, n = {m: i for i, m in enumerate(names)}, len(names)
    moves = np.zeros((n, n))
    for a, b, count in drives:
        moves[at[b], at[a]] += count
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n)), strict=True))


@pytest.mark.parametrize("seed", [1, 2])
def test_ranks_solve_the_linear_system(spark, seed):
    # Some monitors are only driven to, some only driven from; one draws most traffic.
    draw = random.Random(seed)
    pairs = {(draw.randrange(30), draw.choice([39, draw.randrange(10, 40)])) for _ in range(150)}
    drives = [(f"m{a}", f"m{b}", draw.choice([1, 2, 50])) for a, b in pairs if a != b]
    got = {r.monitor_id: r for r in through_traffic_rank(spark.createDataFrame(drives, DRIVES)).collect()}
    want = exact_ranks(drives)
    assert got.keys() == want.keys() and sum(r["rank"] for r in got.values()) == pytest.approx(1)
    for m, r in got.items():
        assert r["rank"] == pytest.approx(want[m], rel=2e-4)
        assert (r.drives_in, r.drives_out) == (sum(n for _, b, n in drives if b == m), sum(n for a, _, n in drives if a == m))


def test_no_drives_give_no_ranks(spark):
    assert through_traffic_rank(spark.createDataFrame([], DRIVES)).count() == 0


def passes(spark, rows):
    """Made-up passes: (plate, monitor, seconds after 08:00)."""
    at = dt.datetime(2024, 5, 6, 8)
    return spark.createDataFrame([(at.date(), m, "1", car, at + dt.timedelta(seconds=s), 50, "1", "01") for car, m, s in rows], PASSES)


def test_drives_take_a_second_to_an_hour(spark):
    rows = [("A", "a", 0), ("A", "b", 0), ("A", "c", 3600), ("A", "d", 7201), ("A", "d", 7300), (None, "a", 0), (None, "b", 9)]
    assert [tuple(r) for r in drives_between(passes(spark, rows + rows)).collect()] == [("b", "c", 1)]


def test_capture_rate_counts_cars_that_skipped_the_monitor_between(spark):
    rows = []
    for i in range(15):
        # Twelve cars are read at b, three are not; one more drives there and back, which leads nowhere.
        rows += [(f"car{i}", "a", 0), (f"car{i}", "a", 5), *([(f"car{i}", "b", 60)] if i < 12 else []), (f"car{i}", "c", 120)]
    rows += [("back", "a", 0), ("back", "b", 60), ("back", "a", 120), ("late", "a", 0), ("late", "c", 5000)]
    got = monitor_capture_rate(passes(spark, rows + rows)).collect()
    assert [tuple(r) for r in got] == [("b", dt.date(2024, 5, 6), 12, 3, 0.8)]

"""Work on tracks and routes is dealt out by the size of the tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from gantry import session
from gantry.operators import trips
from gantry.schemas import PASSES

START = dt.datetime(2026, 3, 1, 8)


def passes(spark, n_cars):
    rows = [(START.date(), f"00000{step}", "00001", f"P{car}", START + dt.timedelta(minutes=step), 50, "1", "01")
            for car in range(n_cars) for step in range(1, 5)]
    return spark.createDataFrame(rows, PASSES)


@pytest.fixture()
def shuffled_joins(spark):
    """Plans as for tables that are too large to broadcast, with one set of figures for a whole run."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def rows_shuffled(plan) -> int:
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    return (metric.get().value() if metric.isDefined() else 0) + sum(rows_shuffled(children.apply(i)) for i in range(children.size()))


def test_larger_tables_are_sorted_by_more_tasks(spark, monkeypatch):
    seen = passes(spark, 50)
    expected = sorted(trips.driven_routes(seen).collect())
    monkeypatch.setattr(session, "ROWS_PER_TASK", 5)
    assert trips.steps_ahead(seen, 6).rdd.getNumPartitions() == 40
    assert sorted(trips.driven_routes(seen).collect()) == expected
    assert [tuple(row) for row in expected] == [
        ("000001,000002,000003", 3, 50, 50), ("000001,000002,000003,000004", 4, 50, 50), ("000002,000003,000004", 3, 50, 50)]

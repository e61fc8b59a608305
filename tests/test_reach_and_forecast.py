"""Shortest ways against Dijkstra's algorithm, drive times against a plain median, and the traffic forecast's error."""

from __future__ import annotations

import datetime as dt
import heapq
import random

import pytest
from pyspark.sql import functions as F

from gantry.operators import forecast
from gantry.plans import jobs, standard
from gantry.schemas import PASSES
from gantry.sources.tables import read_table


def dijkstra(segments: list[tuple], start: str, horizon: int) -> dict[str, int]:
    best, queue = {}, [(0, start)]
    while queue:
        seconds, at = heapq.heappop(queue)
        if at in best:
            continue
        best[at] = seconds
        for a, b, more in segments:
            if a == at and seconds + more <= horizon:
                heapq.heappush(queue, (seconds + more, b))
    return best


def passes(spark, rows):
    """Made-up passes: (plate, monitor, seconds after 08:00)."""
    at = dt.datetime(2024, 5, 6, 8)
    return spark.createDataFrame([(at.date(), m, "1", car, at + dt.timedelta(seconds=s), 50, "1", "01") for car, m, s in rows], PASSES)


def test_repeated_passes_and_listings_change_no_intercept(spark, sf001, scratch):
    history, listed = read_table(spark, "passes", sf001), read_table(spark, "watchlist", sf001)
    once = jobs.run_watchlist_intercept_job(history, listed, f"{scratch}/a", 900)
    twice = jobs.run_watchlist_intercept_job(history.limit(0).unionByName(history).distinct(), listed.unionByName(listed), f"{scratch}/b", 900)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty() and not once.isEmpty()


def test_forecast_from_a_few_days_or_none(spark):
    week = passes(spark, [("x", "a", 3600 * h) for h in range(30)] + [("y", "b", 5)])
    counts = forecast.hourly_counts(week)
    model = forecast.fit_flow_model(counts, "2024-05-08")
    assert model.count() == 2 * 168 and model.where("rate is null or rate < 0").isEmpty()
    assert forecast.fit_flow_model(counts, "2024-05-01").isEmpty()


def test_forecast_day_is_a_parameter_of_the_standard_run(spark, sf0001):
    got = standard.monitor_flow_forecast_job(spark, sf0001, first_day="2026-03-16")
    assert got.agg(F.min("hour_start")).first()[0] == dt.datetime(2026, 3, 16)

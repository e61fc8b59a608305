"""Late topics, restarts, repeated runs and malformed input lose, double or admit nothing."""

from __future__ import annotations

import pytest
from gantry.operators.reports import approx_monitor_daily_cars
from gantry.plans import jobs
from gantry.sources.tables import read_table
from gantry.sources.text import read_roster_tsv, roster_rejects


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_malformed_roster_lines_are_set_aside(spark, scratch):
    lines = ["000001\t00001", "000001", "000001\t00002\tx", "\t00003", "000002\t00004\r"]
    spark.createDataFrame([(x,) for x in lines], "line string").write.text(f"{scratch}/roster")
    assert rows(read_roster_tsv(spark, f"{scratch}/roster")) == [("000001", "00001"), ("000002", "00004")]
    assert roster_rejects(spark, f"{scratch}/roster").count() == 3


def test_small_groups_are_counted_exactly(spark):
    passes = spark.range(30_000).selectExpr("date'2026-03-02' as date", "cast(id % 2000 as string) as monitor_id", "concat('P', id) as car")
    assert approx_monitor_daily_cars(passes).where("abs(est_cars - 15) > 0.01").count() == 0


@pytest.mark.parametrize("catalog", [False, True])
def test_a_second_run_replaces_the_first(spark, sf0001, scratch, catalog):
    tasks, passes, roster = (read_table(spark, n, sf0001) for n in ("tasks", "passes", "roster"))
    out = scratch
    if catalog:
        name = f"runs_{scratch.rsplit('-', 1)[-1].lower()}"
        spark.sql(f"create database {name} location '{scratch}/db'")
        spark.catalog.setCurrentDatabase(name)
        out = None
    try:
        runs = [
            lambda: jobs.run_monitor_flow_job(tasks, passes, roster, 1, out),
            lambda: jobs.run_route_funnel_job(tasks, passes, 19, out),
            lambda: jobs.run_car_sampling_job(tasks, passes, 3, out),
            lambda: jobs.run_following_cars_job(tasks, passes, read_table(spark, "range_time_cars", sf0001), 5, out),
        ]
        for run in runs:
            first = run()
            before, types = rows(first), first.dtypes
            again = run()
            assert rows(again) == before and again.dtypes == types
    finally:
        spark.catalog.setCurrentDatabase("default")

"""Properties that hold for any input: equivalences, bounds, idempotence and round trips."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from gantry.functions.packed import pack_histogram, unpack_histogram
from gantry.operators import collisions, monitors, reports, roads, sampling, speed
from gantry.schemas import PASS_COLUMNS
from gantry.sources.tables import read_table
from gantry.sources.text import export_passes_tsv, load_warehouse, write_lines
from tests.compare import normalize


def rows(df):
    return sorted((normalize(tuple(r)) for r in df.collect()), key=repr)


def test_salted_road_flow_equals_plain(spark, odd):
    named = roads.passes_with_area_name(read_table(spark, "passes", odd), read_table(spark, "areas", odd))
    assert rows(roads.area_road_flow_salted(named, buckets=7)) == rows(roads.area_road_flow(named))


def test_histograms_sum_to_car_count(spark, sf001):
    named = roads.passes_with_area_name(read_table(spark, "passes", sf001), read_table(spark, "areas", sf001))
    flow = roads.area_road_flow(named)
    bad = flow.where(F.aggregate(F.map_values("monitor_infos"), F.lit(0).cast("long"), lambda a, v: a + v) != F.col("car_count"))
    assert bad.count() == 0


def test_histogram_text_round_trip(spark, sf001):
    named = roads.passes_with_area_name(read_table(spark, "passes", sf001), read_table(spark, "areas", sf001))
    flow = roads.area_road_flow(named)
    back = flow.select(unpack_histogram(pack_histogram("monitor_infos")).alias("m"), "monitor_infos")
    assert back.where(F.to_json("m") != F.to_json("monitor_infos")).count() == 0


def test_results_survive_repartitioning(spark, odd):
    p = read_table(spark, "passes", odd)
    shuffled = p.repartition(13, F.rand(7))
    for op in (monitors.monitor_summary, speed.speed_bands, reports.duplicate_passes):
        assert rows(op(p)) == rows(op(shuffled))
    assert rows(collisions.area_pair_collisions(p)) == rows(collisions.area_pair_collisions(shuffled))


def test_sample_follows_quotas_odd_rows(spark, odd):
    test_sample_follows_quotas(spark, odd)


def test_sample_follows_quotas(spark, sf001):
    p = read_table(spark, "passes", sf001)
    quotas = sampling.sample_quotas(sampling.hourly_distinct_cars(p), 3000)
    sample = sampling.sample_cars(p, 3000, seed=5)
    per_hour = sample.groupBy("day", "hour").agg(F.count("*").alias("n"), F.count_distinct("car").alias("d"))
    joined = quotas.where("quota > 0").join(per_hour, ["day", "hour"], "full")
    assert joined.where((F.col("n") != F.col("quota")) | F.col("n").isNull() | (F.col("d") != F.col("n"))).count() == 0
    seen = p.where(F.col("car").isNotNull()).select(F.to_date("action_time").alias("day"), F.hour("action_time").alias("hour"), "car")
    assert sample.join(seen, ["day", "hour", "car"], "left_anti").count() == 0
    assert rows(sample) == rows(sampling.sample_cars(p, 3000, seed=5))
    assert rows(sample) != rows(sampling.sample_cars(p, 3000, seed=6))


def test_approximate_counts_within_five_percent(spark, sf001):
    p = read_table(spark, "passes", sf001)
    exact = sampling.hourly_distinct_cars(p)
    est = sampling.approx_hourly_distinct_cars(p)
    off = exact.join(est, ["day", "hour"], "full").where(
        F.col("est_cars").isNull() | F.col("cars").isNull() | (F.abs(F.col("est_cars") - F.col("cars")) > 0.05 * F.col("cars"))
    )
    assert off.count() == 0
    exact2 = p.where("car is not null").groupBy("date", "monitor_id").agg(F.count_distinct("car").alias("cars"))
    est2 = reports.approx_monitor_daily_cars(p)
    off2 = exact2.join(est2, ["date", "monitor_id"], "full").where(
        F.col("est_cars").isNull() | (F.abs(F.col("est_cars") - F.col("cars")) > 0.05 * F.col("cars"))
    )
    assert off2.count() == 0


def test_percentiles_within_rank_tolerance(spark, odd):
    p = read_table(spark, "passes", odd)
    got = {r["monitor_id"]: r for r in speed.speed_percentiles(p).collect()}
    path = os.path.join(odd, "passes.parquet")
    con = duckdb.connect()
    speeds = con.execute(
        f"SELECT monitor_id, list(speed ORDER BY speed) FROM read_parquet('{path}') WHERE speed >= 0 GROUP BY 1"
    ).fetchall()
    assert set(got) == {m for m, _ in speeds}
    for m, s in speeds:
        n = len(s)
        assert got[m]["n"] == n
        for q, col in ((0.5, "p50"), (0.85, "p85")):
            target = -(-q * n // 1)
            v = got[m][col]
            first = s.index(v) + 1
            last = n - s[::-1].index(v)
            assert first - 0.01 * n <= target <= last + 0.01 * n


def test_export_parses_back(spark, odd, scratch):
    p = read_table(spark, "passes", odd)
    write_lines(export_passes_tsv(p), f"{scratch}/lines")
    loaded = load_warehouse(spark, f"{scratch}/lines", f"{scratch}/table", f"{scratch}/quarantine")
    full = p.dropna()
    assert rows(loaded.join(full.select(*PASS_COLUMNS).distinct(), PASS_COLUMNS, "left_semi").select(*PASS_COLUMNS)) == rows(full)

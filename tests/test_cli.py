"""The command line runs jobs and queries end to end."""

from __future__ import annotations

import pytest

from gantry.plans.cli import build_parser, main, query_parameters


def test_parser_knows_every_job():
    p = build_parser()
    for cmd in ("area-top-roads", "monitor-flow", "car-sampling", "route-funnel", "following-cars"):
        args = p.parse_args([cmd, "--tables", "t", "--task-id", "1"])
        assert args.task_id == 1


def test_job_and_query_from_the_command_line(spark, sf0001, scratch):
    main(["area-top-roads", "--tables", sf0001, "--task-id", "7", "--out", scratch])
    assert spark.read.parquet(f"{scratch}/area_top_roads").count() > 0
    main(["query", "monitor_health", "--tables", sf0001, "--out", f"{scratch}/health"])
    assert spark.read.parquet(f"{scratch}/health").count() > 0


def test_job_reads_catalog_tables(spark, sf0001, scratch):
    from gantry.sources.tables import register_views

    register_views(spark, sf0001, ("tasks", "passes", "areas"))
    main(["area-top-roads", "--task-id", "7", "--out", scratch])
    assert spark.read.parquet(f"{scratch}/area_top_roads").count() > 0


def test_query_takes_parameters_and_dates(spark, sf0001, scratch):
    main(["query", "top_monitors", "--tables", sf0001, "--out", f"{scratch}/top", "--set", "n=3", "--start", "2026-03-05", "--end", "2026-03-05"])
    passes, roster = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("passes", "roster"))
    counts = passes.where("date = DATE'2026-03-05'").join(roster, "monitor_id", "left_semi").groupBy("monitor_id").count().collect()
    busiest = sorted((-count, monitor) for monitor, count in counts)[:3]
    assert sorted((-r["car_count"], r["monitor_id"]) for r in spark.read.parquet(f"{scratch}/top").collect()) == busiest


def test_parameters_take_the_type_of_their_defaults():
    assert query_parameters("route_prefix_counts", ["route=1,2"]) == {"route": ["1", "2"]}
    assert query_parameters("fastest_passes", ["k=4"]) == {"k": 4}
    for wrong in ("nothing=1", "spark=1", "dates=1"):
        with pytest.raises(ValueError):
            query_parameters("top_monitors", [wrong])


def test_results_go_to_and_tasks_come_from_a_database(spark, sf0001, scratch):
    url = f"jdbc:derby:{scratch}/db;create=true"
    for _ in range(2):
        main(["deliver", "--result", f"{sf0001}/tasks.parquet", "--url", url, "--table", "tasks"])
    assert spark.read.jdbc(url, "tasks").count() == spark.read.parquet(f"{sf0001}/tasks.parquet").count()
    main(["area-top-roads", "--tables", sf0001, "--tasks-url", url, "--task-id", "7", "--out", scratch])
    assert spark.read.parquet(f"{scratch}/area_top_roads").count() > 0

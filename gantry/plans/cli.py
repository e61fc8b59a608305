"""Command line for the batch jobs, the live jobs and single queries.

Run with ``spark-submit`` (shipping the package with ``--py-files``) or
``python -m gantry``, for example::

    spark-submit --py-files gantry.zip gantry/__main__.py area-top-roads \
        --tables /data/traffic --task-id 7 --out /warehouse/results
    python -m gantry realtime --feed /landing/feed --watchlist /ref/watchlist \
        --out /live/out --checkpoint /live/ckpt
    python -m gantry query top_monitors --tables /data/traffic --out /reports/busiest \
        --start 2026-03-05 --end 2026-03-11 --set n=10
    python -m gantry deliver --result /warehouse/results/route_funnel \
        --url jdbc:mysql://db/traffic --table route_funnel

Tables are read as ``<tables>/<name>.parquet``, or by jobs from the catalog. The session comes from
``spark-submit`` configuration; ``spark.checkpoint.dir`` must name a folder
all executors share.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import DataFrame, SparkSession

from gantry.plans import jobs, standard
from gantry.session import configure_for_scale
from gantry.sources.jdbc import read_jdbc, write_jdbc
from gantry.sources.sinks import save_result
from gantry.sources.tables import read_table
from gantry.sources.text import load_warehouse
from gantry.streaming import jobs as live
from gantry.streaming.sources import read_feed_stream, read_kafka_feed


def _queries() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(standard, inspect.isfunction)
        if f.__module__ == standard.__name__ and not n.startswith("_")
    )


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="gantry", description="Road-camera traffic analytics on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("area-top-roads", "monitor-flow", "car-sampling", "route-funnel", "following-cars"):
        j = sub.add_parser(name, help=f"run the {name} job for one task")
        j.add_argument("--tables", help="folder of input Parquet tables (default: catalog tables)")
        j.add_argument("--database", help="catalog database of the input tables")
        j.add_argument("--tasks-url", help="JDBC address of a database to read the tasks table from")
        j.add_argument("--task-id", type=int, required=True)
        j.add_argument("--out", help="folder for result tables (default: catalog tables)")
        if name == "car-sampling":
            j.add_argument("--seed", type=int, default=None)
        if name == "following-cars":
            j.add_argument("--index", help="stored five-minute index (default: <tables>/range_time_cars.parquet)")
            j.add_argument("--run-date", type=dt.date.fromisoformat, default=None)
    for name, does in (
        ("watchlist-intercept", "where listed plates can be within half an hour of their last sighting"),
        ("flow-forecast", "forecast a week of hourly traffic per monitor"),
        ("merge-feed", "merge feed messages into the pass history, each pass kept once"),
    ):
        j = sub.add_parser(name, help=does)
        j.add_argument("--tables", help="folder of input Parquet tables (default: catalog tables)")
        j.add_argument("--database", help="catalog database of the input tables")
        j.add_argument("--out", required=name == "merge-feed", help="folder for result tables" + " (default: catalog tables)" * (name != "merge-feed"))
        if name == "watchlist-intercept":
            j.add_argument("--horizon", type=int, default=jobs.HORIZON_SECONDS, help="seconds since the last sighting")
        if name == "flow-forecast":
            j.add_argument("--first-day", type=dt.date.fromisoformat, required=True)
    c = sub.add_parser("congestion", help="run the live job that compares road speeds with usual ones")
    _add_feed(c)
    c.add_argument("--tables", help="folder with the passes that usual speeds come from (default: the stored baseline)")
    c.add_argument("--baseline", required=True, help="folder of the stored usual speeds")
    c.add_argument("--out", required=True)
    c.add_argument("--checkpoint", required=True)
    c.add_argument("--trigger", default=live.DEFAULT_TRIGGER, help="micro-batch interval, or 'available-now' to drain and stop")
    r = sub.add_parser("realtime", help="run the live sliding-speed and watch-list job")
    _add_feed(r)
    r.add_argument("--watchlist", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--checkpoint", required=True)
    r.add_argument("--trigger", default=live.DEFAULT_TRIGGER, help="micro-batch interval, or 'available-now' to drain and stop")
    i = sub.add_parser("ingest", help="append parsed feed messages to the pass table, exactly once")
    _add_feed(i)
    i.add_argument("--table", required=True)
    i.add_argument("--quarantine", required=True)
    i.add_argument("--checkpoint", required=True)
    i.add_argument("--trigger", default=live.DEFAULT_TRIGGER, help="micro-batch interval, or 'available-now' to drain and stop")
    w = sub.add_parser("load-warehouse", help="replace the pass table with tab-separated files")
    w.add_argument("--lines", required=True, nargs="+")
    w.add_argument("--table", required=True)
    w.add_argument("--quarantine", required=True)
    w.add_argument("--roster-lines", nargs="*")
    w.add_argument("--roster-table")
    q = sub.add_parser("query", help="run one query and save the result")
    q.add_argument("name", choices=_queries())
    q.add_argument("--tables", required=True)
    q.add_argument("--out", required=True)
    q.add_argument("--start", type=dt.date.fromisoformat, help="first load date of the passes (default: all)")
    q.add_argument("--end", type=dt.date.fromisoformat, help="last load date of the passes (default: all)")
    q.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                   help="a parameter of the query, such as n=10 or route=000002,000015")
    d = sub.add_parser("deliver", help="copy a stored result table to a database table, replacing its rows")
    d.add_argument("--result", required=True, help="folder or catalog table of the result")
    d.add_argument("--url", required=True, help="JDBC address of the database")
    d.add_argument("--table", required=True)
    return p


def query_parameters(name: str, settings: list[str], start: dt.date | None = None, end: dt.date | None = None) -> dict:
    """Keyword arguments of the query ``name`` from ``NAME=VALUE`` texts and a date range.

    Values take the type of the parameter's default; lists are separated by commas.
    """
    known, found = inspect.signature(getattr(standard, name)).parameters, {}
    for setting in settings:
        key, _, value = setting.partition("=")
        if key not in known or known[key].default is inspect.Parameter.empty:
            raise ValueError(f"{name} has no parameter {key!r}")
        default = known[key].default
        found[key] = value.split(",") if isinstance(default, tuple) else type(default)(value)
    dates = {k: v for k, v in (("start", start), ("end", end)) if v is not None}
    if dates and "dates" not in known:
        raise ValueError(f"{name} takes no date range")
    return found | dates


def _add_feed(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--feed", help="folder where feed message files land")
    source.add_argument("--kafka", help="Kafka servers to read the feed's topics from")


def _feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_kafka_feed(spark, args.kafka) if args.kafka else read_feed_stream(spark, args.feed)


def _trigger(value: str) -> str | None:
    return None if value == "available-now" else value


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"gantry {args.command}").getOrCreate()
    configure_for_scale(spark)

    def t(name: str):
        if name == "tasks" and getattr(args, "tasks_url", None):
            return read_jdbc(spark, args.tasks_url, name)
        return read_table(spark, name, args.tables, args.database)

    if args.command == "area-top-roads":
        jobs.run_area_top_roads_job(t("tasks"), t("passes"), t("areas"), args.task_id, args.out)
    elif args.command == "monitor-flow":
        jobs.run_monitor_flow_job(t("tasks"), t("passes"), t("roster"), args.task_id, args.out)
    elif args.command == "car-sampling":
        jobs.run_car_sampling_job(t("tasks"), t("passes"), args.task_id, args.out, args.seed)
    elif args.command == "route-funnel":
        jobs.run_route_funnel_job(t("tasks"), t("passes"), args.task_id, args.out)
    elif args.command == "following-cars":
        index = spark.read.parquet(args.index) if args.index else t("range_time_cars")
        jobs.run_following_cars_job(t("tasks"), t("passes"), index, args.task_id, args.out, args.run_date)
    elif args.command == "watchlist-intercept":
        jobs.run_watchlist_intercept_job(t("passes"), t("watchlist"), args.out, args.horizon)
    elif args.command == "flow-forecast":
        jobs.run_flow_forecast_job(t("passes"), args.first_day, args.out)
    elif args.command == "merge-feed":
        jobs.run_merge_feed_job(t("passes"), t("feed"), args.out)
    elif args.command == "congestion":
        if args.tables:
            live.store_usual_speeds(read_table(spark, "passes", args.tables), args.baseline)
        live.start_road_congestion(_feed(spark, args), args.baseline, args.out, args.checkpoint, _trigger(args.trigger)).await_all()
    elif args.command == "realtime":
        run = live.start_realtime(_feed(spark, args), args.watchlist, args.out, args.checkpoint,
                                  _trigger(args.trigger))
        run.await_all()
    elif args.command == "ingest":
        for q in live.start_feed_ingest(_feed(spark, args), args.table, args.quarantine,
                                        args.checkpoint, _trigger(args.trigger)):
            q.awaitTermination()
    elif args.command == "load-warehouse":
        load_warehouse(spark, args.lines, args.table, args.quarantine, args.roster_lines, args.roster_table)
    elif args.command == "query":
        chosen = query_parameters(args.name, args.set, args.start, args.end)
        save_result(getattr(standard, args.name)(spark, args.tables, **chosen), args.out)
    elif args.command == "deliver":
        result = spark.read.parquet(args.result) if "/" in args.result else spark.table(args.result)
        write_jdbc(result, args.url, args.table, replace=True)


if __name__ == "__main__":
    main()

"""Hourly traffic forecasts per monitor from a fitted weekly profile."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantry.functions.timekeys import hour_start
from gantry.operators.filters import as_date

#: Candidate weights of the network's profile against a monitor's own counts, in weeks of observation.
WEIGHTS = (0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0)


def hourly_counts(passes: DataFrame) -> DataFrame:
    """``monitor_id, hour_start, actual``: the passes of each monitor by hour of action time, hours without any left out."""
    return passes.groupBy("monitor_id", hour_start("action_time").alias("hour_start")).agg(F.count(F.lit(1)).alias("actual"))


def _slot(ts: str) -> list[Column]:
    return [F.weekday(ts).alias("weekday"), F.hour(ts).alias("hour")]


def _midnight(day: dt.date) -> Column:
    return F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")


def profile_parts(counts: DataFrame, before: dt.date) -> DataFrame:
    """What a forecast from ``before`` on is made of: per monitor and hour of the week, ``own`` passes, ``days`` observed and ``usual``.

    ``usual`` is what the monitor would have in that hour if its traffic
    followed the profile of the whole network. A weekday that was never
    observed takes the network's average day.
    """
    past = counts.where(F.col("hour_start") < _midnight(before)).select("monitor_id", "actual", F.to_date("hour_start").alias("day"), *_slot("hour_start"))
    first, all_passes = past.agg(F.min("day"), F.sum("actual")).first()
    all_days = (before - first).days if first else 1
    # How often each weekday was observed, Monday first.
    observed = [len(range((day - first.weekday()) % 7, all_days, 7)) if first else 0 for day in range(7)]
    days = F.element_at(F.array(*map(F.lit, observed)), F.col("weekday") + 1)
    # Network totals have a row per hour of the week at most.
    by_slot = past.groupBy("weekday", "hour").agg(F.sum("actual").alias("slot_passes"))
    by_hour = past.groupBy("hour").agg(F.sum("actual").alias("hour_passes"))
    own = past.groupBy("monitor_id", "weekday", "hour").agg(F.sum("actual").alias("own"))
    slots = (
        past.groupBy("monitor_id").agg(F.sum("actual").alias("passes")).withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(167))))
        .select("monitor_id", "passes", F.floor(F.col("slot") / 24).cast("int").alias("weekday"), (F.col("slot") % 24).alias("hour"))
    )
    a_day = F.when(days > 0, F.coalesce("slot_passes", F.lit(0)) / days).otherwise(F.coalesce("hour_passes", F.lit(0)) / all_days)
    return (
        slots.join(F.broadcast(by_slot), ["weekday", "hour"], "left").join(F.broadcast(by_hour), "hour", "left")
        .join(own, ["monitor_id", "weekday", "hour"], "left")
        .select("monitor_id", "weekday", "hour", F.coalesce("own", F.lit(0)).alias("own"), days.alias("days"),
                (F.col("passes") / F.lit(all_passes or 1) * a_day).alias("usual"))
    )


def _rate(weight: float | Column) -> Column:
    weight = F.lit(weight) if isinstance(weight, float) else weight
    return (F.col("own") + weight * F.col("usual")) / (F.col("days") + weight)


def best_weight(counts: DataFrame, before: dt.date, weights: tuple[float, ...] = WEIGHTS) -> float:
    """The weight that would have forecast the week before ``before`` best from what came earlier."""
    week = before - dt.timedelta(days=7)
    earlier = profile_parts(counts, week)
    seen = counts.where((F.col("hour_start") >= _midnight(week)) & (F.col("hour_start") < _midnight(before))).select("monitor_id", *_slot("hour_start"), "actual")
    rows = earlier.join(seen, ["monitor_id", "weekday", "hour"], "left").withColumn("actual", F.coalesce("actual", F.lit(0)))
    errors = rows.agg(*(F.avg((_rate(w) - F.col("actual")) ** 2).alias(str(i)) for i, w in enumerate(weights))).first()
    known = [(error, w) for error, w in zip(errors, weights, strict=True) if error is not None]
    return min(known)[1] if known else weights[len(weights) // 2]


def fit_flow_model(counts: DataFrame, before) -> DataFrame:
    """The expected passes of each monitor for every hour of the week, from hours before the day ``before`` alone.

    A monitor's own average of an hour is drawn towards the network's weekly
    profile at the monitor's level, the more so the fewer weeks there are. How
    much is fitted on the last week. Columns: ``monitor_id, weekday`` (Monday
    is 0), ``hour`` and ``rate``; 168 rows per monitor with traffic.
    """
    before = as_date(before)
    return profile_parts(counts, before).select("monitor_id", "weekday", "hour", _rate(best_weight(counts, before)).alias("rate"))


def forecast_flow(model: DataFrame, first_day, days: int = 7) -> DataFrame:
    """``monitor_id, hour_start, predicted`` for every hour of the given days, from a fitted or stored model."""
    start = _midnight(as_date(first_day))
    hours = model.sparkSession.range(24 * days).select(F.timestamp_add("HOUR", F.col("id").cast("int"), start).alias("hour_start"))
    slots = hours.select("hour_start", *_slot("hour_start"))
    return model.join(F.broadcast(slots), ["weekday", "hour"]).select("monitor_id", "hour_start", F.col("rate").alias("predicted"))


def with_actual(forecast: DataFrame, counts: DataFrame) -> DataFrame:
    """The forecast beside what passed (``actual``) and what passed a week earlier (``naive``), 0 where nothing did."""
    week_on = counts.select("monitor_id", F.timestamp_add("DAY", F.lit(7), F.col("hour_start")).alias("hour_start"), F.col("actual").alias("naive"))
    keys = ["monitor_id", "hour_start"]
    return forecast.join(counts, keys, "left").join(week_on, keys, "left").select(
        *keys, F.coalesce("actual", F.lit(0)).alias("actual"), "predicted", F.coalesce("naive", F.lit(0)).alias("naive"))


def forecast_errors(compared: DataFrame) -> DataFrame:
    """One row: ``hours``, and the mean squared error of the forecast (``model_error``) and of last week's counts (``naive_error``)."""
    return compared.agg(
        F.count(F.lit(1)).alias("hours"), F.avg((F.col("predicted") - F.col("actual")) ** 2).alias("model_error"),
        F.avg((F.col("naive") - F.col("actual")).cast("double") ** 2).alias("naive_error"))

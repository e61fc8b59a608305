"""Traffic-shaped car sampling.

A sample of ``n`` cars is split equally over the days with traffic, then over
each day's hours in proportion to the hour's distinct plates, and each hour's
quota is drawn without replacement by a seeded hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gantry.functions.timekeys import date_hour
from gantry.operators.filters import passes_in_range
from gantry.session import broadcast_if_small, cut_lineage

#: An hour's plates are drawn in two to the power of this many slices.
SLICE_BITS = 8


def _hour_keys():
    return F.to_date("action_time").alias("day"), F.hour("action_time").alias("hour")


def hourly_distinct_cars(passes: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct non-null plates per day and hour of ``action_time`` (rows chosen by load date)."""
    return (
        passes_in_range(passes, start, end)
        .where(F.col("car").isNotNull())
        .groupBy(*_hour_keys())
        .agg(F.count_distinct("car").alias("cars"))
    )


def approx_hourly_distinct_cars(passes: DataFrame, start=None, end=None, sketch_bits: int = 14) -> DataFrame:
    """Sketched estimate of distinct plates per day and hour; exact for small counts, within 2 % for large ones."""
    return (
        passes_in_range(passes, start, end)
        .where(F.col("car").isNotNull())
        .groupBy(*_hour_keys())
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("car", sketch_bits)).cast("double").alias("est_cars"))
    )


def sample_quotas(hourly: DataFrame, n: int) -> DataFrame:
    """Per hour: ``quota = min(h, trunc((h / d) * (n div D)))`` in double precision.

    ``h`` is the hour's distinct plates, ``d`` the sum of ``h`` over its day
    and ``D`` the number of days. Remainders are dropped.
    """
    days = hourly.select(F.count_distinct("day")).scalar()
    per_day = F.floor(F.lit(int(n)).cast("double") / days).cast("long")
    d = hourly.groupBy("day").agg(F.sum("cars").alias("_d"))
    share = F.col("cars").cast("double") / F.col("_d").cast("double")
    quota = F.least(F.col("cars"), (share * per_day.cast("double")).cast("long"))
    return hourly.join(d, "day").select("day", "hour", "cars", quota.cast("long").alias("quota"))


def sample_cars(passes: DataFrame, n: int, seed: int = 0, start=None, end=None) -> DataFrame:
    """Exactly each hour's quota of distinct plates, drawn without replacement.

    Every plate of an hour has the same chance: plates are ranked by a hash
    of (seed, day, hour, plate), so the same seed and input give the same
    sample. An hour is cut into slices of that hash, whose sizes tell how many
    plates each slice gives, so that no task sorts a whole hour.
    """
    scoped = passes_in_range(passes, start, end).where(F.col("car").isNotNull())
    candidates = (
        scoped.select(*_hour_keys(), "car").distinct()
        .withColumn("_rank", F.xxhash64(F.lit(int(seed)), F.col("day"), F.col("hour"), F.col("car")))
        .withColumn("_slice", F.shiftright("_rank", 64 - SLICE_BITS))
    )
    slices = cut_lineage(candidates.groupBy("day", "hour", "_slice").agg(F.count(F.lit(1)).alias("_n")))
    quotas = sample_quotas(slices.groupBy("day", "hour").agg(F.sum("_n").alias("cars")), n)
    earlier = Window.partitionBy("day", "hour").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    left = (
        slices.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .join(quotas.select("day", "hour", "quota"), ["day", "hour"])
        .select("day", "hour", "_slice", (F.col("quota") - F.col("_before")).alias("_left"))
        .where(F.col("_left") > 0)
    )
    w = Window.partitionBy("day", "hour", "_slice").orderBy("_rank", "car")
    return (
        candidates.join(left, ["day", "hour", "_slice"])
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= F.col("_left"))
        .select("day", "hour", "car")
    )


def sample_rows(sample: DataFrame, task_id: int) -> DataFrame:
    """The stored sample layout: ``task_id, car, date, date_hour``."""
    hour_ts = F.make_timestamp_ntz(
        F.year("day"), F.month("day"), F.dayofmonth("day"), F.col("hour"), F.lit(0), F.lit(0)
    )
    return sample.select(
        F.lit(int(task_id)).cast("long").alias("task_id"),
        "car",
        F.col("day").alias("date"),
        date_hour(hour_ts).alias("date_hour"),
    )


def sampled_car_passes(passes: DataFrame, sample: DataFrame, start=None, end=None) -> DataFrame:
    """Every in-range pass of each sampled plate, once, even if the plate was drawn in several hours."""
    plates = sample.select("car").distinct()
    return passes_in_range(passes, start, end).join(broadcast_if_small(plates), "car", "left_semi")

"""How much of the network's driving leads through each monitor, as a PageRank over direct drives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.operators.tracks import pass_gaps
from gantry.session import new_run_dir

#: Share of the rank that follows the drives; the rest is spread evenly.
DAMPING = 0.85
#: Rounds between two stored results.
ROUNDS_AT_ONCE = 8


def drives_between(passes: DataFrame, start=None, end=None, max_gap_seconds: int = 3_600) -> DataFrame:
    """How often cars drove from one monitor straight to another: ``from_monitor_id, to_monitor_id, drives``.

    A drive is a plate's step between two monitors within 1 to ``max_gap_seconds`` whole seconds.
    """
    return (
        pass_gaps(passes, start, end)
        .where((F.col("prev_monitor_id") != F.col("monitor_id")) & F.col("gap_seconds").between(1, max_gap_seconds))
        .groupBy(F.col("prev_monitor_id").alias("from_monitor_id"), F.col("monitor_id").alias("to_monitor_id"))
        .agg(F.count(F.lit(1)).alias("drives"))
    )


def through_traffic_rank(drives: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Per monitor, drives to and from it and its rank; ranks sum to 1.

    ``drives`` comes from :func:`drives_between`. A monitor's rank is an even
    share plus what the monitors before it pass on, in proportion to their
    drives; monitors that no car leaves pass theirs on to all. Every rank is
    within ``tolerance`` of the exact one, relative to it.

    Ranks start at the even share and grow every round towards the solution of
    ``x = 1 + DAMPING * passed on``. What all monitors share alike only scales
    that solution, so it is left to the division by the sum. Once no
    monitor gains more than ``tolerance`` of the even share in a round, none is
    further than that from its end. Each few rounds are stored in the shared folder.
    """
    spark, run_dir = drives.sparkSession, new_run_dir(drives.sparkSession, "through-traffic")
    drives.write.parquet(f"{run_dir}/drives")
    drives = spark.read.parquet(f"{run_dir}/drives")
    ends = drives.select(F.col("to_monitor_id").alias("monitor_id"), F.col("drives").alias("drives_in"), F.lit(0).alias("drives_out")).unionAll(
        drives.select("from_monitor_id", F.lit(0), "drives"))
    ends.groupBy("monitor_id").agg(F.sum("drives_in").alias("drives_in"), F.sum("drives_out").alias("drives_out")).write.parquet(f"{run_dir}/monitors")
    monitors = spark.read.parquet(f"{run_dir}/monitors")

    onward = drives.withColumnRenamed("from_monitor_id", "monitor_id").join(monitors, "monitor_id").select(
        "monitor_id", "to_monitor_id", (F.lit(DAMPING) * F.col("drives") / F.col("drives_out")).alias("share"))
    # A row without a share from each monitor to itself keeps those that no car drives to, and brings along the rank before.
    onward.unionAll(monitors.select("monitor_id", "monitor_id", F.lit(0.0))).write.parquet(f"{run_dir}/onward")
    onward = spark.read.parquet(f"{run_dir}/onward")

    ranks, rounds, gain = monitors.select("monitor_id", F.lit(1.0).alias("x")), 0, 1.0
    while gain > tolerance:
        for _ in range(ROUNDS_AT_ONCE):
            ranks = ranks.select("monitor_id", "x").join(onward, "monitor_id").groupBy(F.col("to_monitor_id").alias("monitor_id")).agg(
                (F.sum(F.col("share") * F.col("x")) + 1).alias("x"), F.sum(F.when(F.col("share") == 0, F.col("x"))).alias("before"))
        rounds += ROUNDS_AT_ONCE
        ranks.write.parquet(f"{run_dir}/ranks-{rounds}")
        ranks = spark.read.parquet(f"{run_dir}/ranks-{rounds}")
        gain, total = ranks.agg(F.max(F.col("x") - F.col("before")), F.sum("x")).first()
        if gain is None:
            gain, total = 0.0, 1.0
    return monitors.join(ranks, "monitor_id").select("monitor_id", "drives_in", "drives_out", (F.col("x") / total).alias("rank"))

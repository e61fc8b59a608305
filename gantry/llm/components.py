"""Connected components of a graph of any size, as joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.session import new_run_dir


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node around it."""
    around = edges if large else edges.filter("b < a")
    if large:
        around = around.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = around.join(least, "a")
    moved = moved.filter("b > a") if large else moved
    linked = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not large:
        linked = linked.unionByName(least.select("a", F.col("m").alias("b")))
    return linked.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all but the roots.

    ``links`` has two columns of one orderable type. Each round hangs every
    node under smaller ones until each component is a star; rounds grow with
    the logarithm of the number of nodes. Each round is written to the shared
    folder, so that a lost executor costs one round at most.
    """
    spark, run_dir = links.sparkSession, new_run_dir(links.sparkSession, "components")
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b").distinct()
    before, turn = None, 0
    while True:
        edges.write.parquet(f"{run_dir}/{turn}")
        edges = spark.read.parquet(f"{run_dir}/{turn}")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, turn = state, turn + 1
        edges = _star(_star(edges, large=True), large=False)

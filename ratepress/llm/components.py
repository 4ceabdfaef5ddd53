"""Connected components of a graph of 64-bit nodes, by alternating star contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratepress.llm.common import stage


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger neighbours, or else its smaller ones and itself, on the smallest node it knows."""
    if larger:
        edges = edges.union(edges.select("low", "high"))
    # Here `high` is the centre; the smallest node is among its neighbours or itself.
    least = edges.groupBy("high").agg(F.min("low").alias("least")).select(
        F.col("high").alias("centre"), F.least("high", "least").alias("least"))
    spokes = edges.join(least, F.col("high") == F.col("centre"))
    if larger:
        hung = spokes.filter("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        hung = spokes.select(F.col("low").alias("high"), F.col("least").alias("low")).union(
            least.select("centre", "least").toDF("high", "low"))
    return hung.filter("high != low").distinct()


def components(edges: DataFrame) -> DataFrame:
    """node, root (smallest node of its component) for every node of edges (a, b) but the roots themselves.

    Repeated edges, loops and an empty table are fine.
    """
    edges = stage(edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                  .filter("high != low").distinct(), "edges")
    known = None
    while True:
        edges = stage(_stars(_stars(edges, larger=True), larger=False), "stars")
        state = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if state == known:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        known = state

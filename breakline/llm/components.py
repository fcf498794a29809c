"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breakline.session import materialize


ROWS_PER_TASK = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); the smallest node names a component.

    Alternates two steps until nothing changes. The large star links every
    larger neighbour of a node to the smallest one, the small star the node
    and its smaller neighbours. Both keep components whole, never add links and
    need a number of passes that grows with the logarithm of the graph. Each
    pass is written to the checkpoint folder, so a lost executor costs one pass,
    and is read by as many tasks as its rows need.
    """
    high, low = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    edges = materialize(links.where("a <> b").select(high, low).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        edges = edges.coalesce(1 + state[0] // ROWS_PER_TASK)
        if state == before:
            break
        before = state
        ways = F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))
        both = edges.select(F.explode(ways).alias("e")).select("e.u", "e.v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        other = F.when(F.col("v") > F.col("m"), F.col("v")).otherwise(F.col("u"))
        moved = large.join(least, "u").select(F.explode(F.array("u", other)).alias("u"), F.col("m").alias("v"))
        edges = materialize(moved.distinct())
    names = F.array(F.struct(F.col("u").alias("node"), "v"), F.struct(F.col("v").alias("node"), "v"))
    return edges.select(F.explode(names).alias("n")).select("n.node", F.col("n.v").alias("component")).distinct()

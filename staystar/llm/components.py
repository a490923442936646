"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staystar.llm.tables import checkpointed


def _state(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest member of each node's component, as (node, component).

    ``edges`` has two columns of one orderable type; direction, repeats, loops
    and nulls don't matter.  Nodes without an edge to another node get no row.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours likewise.  Both
    keep the components and shorten paths, so a chain of n nodes takes about
    log n rounds.  Minima are combined before the shuffle, and a hub only ever
    meets its neighbours in a join, never in one group.
    """
    a, b = edges.columns
    start = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct()
    current = checkpointed(start)
    before = _state(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        low = both.groupBy("node").agg(F.min("parent").alias("low"))
        large = (both.join(low, "node").where(F.col("parent") > F.col("node"))
                 .select(F.col("parent").alias("node"), F.least("node", "low").alias("parent")).distinct())
        low = large.groupBy("node").agg(F.min("parent").alias("low"))
        small = (large.join(low, "node").where(F.col("parent") != F.col("low"))
                 .select(F.col("parent").alias("node"), F.col("low").alias("parent"))
                 .unionByName(low.select("node", F.col("low").alias("parent"))).distinct())
        current = checkpointed(small)
        after = _state(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return current.select("node", F.col("parent").alias("component")).unionByName(roots)

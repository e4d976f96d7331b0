"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortlens.llm.words import stored


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to its smallest neighbour (or itself).

    With `larger_only` only larger neighbours move, else only smaller ones. Smallest
    neighbours come from an aggregation, so no node's neighbours meet in one task.
    """
    both = links.union(links.select("b", "a")) if larger_only else links.select(F.greatest("a", "b"), F.least("a", "b"))
    both = both.toDF("node", "next")
    low = both.groupBy(F.col("node").alias("of")).agg(F.least(F.min("next"), F.col("of")).alias("low"))
    joined = both.join(low, F.col("node") == F.col("of"))
    if larger_only:
        moved = joined.filter(F.col("next") > F.col("node")).select(F.col("next").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("next").alias("a"), F.col("low").alias("b")).union(joined.select("node", "low"))
    return moved.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) links; component is its smallest node.

    Alternates the two star steps until nothing changes. Each round is stored, and the
    number of rounds grows with the logarithm of the longest chain.
    """
    now = stored(links.select("a", "b"), "components")
    state = None
    while True:
        now = stored(_star(_star(now, larger_only=True), larger_only=False), "components")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b")).distinct()
        state = seen

"""Connected components of a graph of links, as rounds of joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage

# Links that one task handles; small graphs take few tasks.
LINKS_PER_TASK = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """``component``, the smallest node it is linked with, for every ``node`` of ``links``.

    ``links`` has two columns of node numbers. Links to itself and repeated or turned links
    change nothing; nulls are left out. Every round hangs all neighbours of a node on the
    smallest of them, first the larger ones and then the smaller ones, which takes about
    as many rounds as the logarithm of the longest chain. No neighbourhood is ever
    gathered in one row, and every round is stored in the shared checkpoint folder.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    pairs = cut_lineage(pairs.where(f"high > low AND `{a}` IS NOT NULL AND `{b}` IS NOT NULL").distinct())
    tasks = 1 + pairs.count() // LINKS_PER_TASK
    pairs = pairs.coalesce(tasks)
    while not _hang_on_roots(pairs):
        pairs = cut_lineage(_hang_lower(_hang_higher(pairs, tasks), tasks))
    inner = pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return inner.union(roots).distinct()


def _hang_on_roots(pairs: DataFrame) -> bool:
    """Whether every node hangs on one other, which hangs on none."""
    ends = pairs.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        pairs.select("low", F.lit(0), F.lit(1))
    )
    seen = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.where("up > 1 OR (up > 0 AND down > 0)").isEmpty()


def _hang_higher(pairs: DataFrame, tasks: int) -> DataFrame:
    """Link every node's larger neighbours with its smallest neighbour or itself."""
    smallest = pairs.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")).coalesce(tasks)
    moved = pairs.join(smallest, pairs.low == smallest.node, "left")
    return moved.select("high", F.coalesce("least", "low").alias("low")).distinct().coalesce(tasks)


def _hang_lower(pairs: DataFrame, tasks: int) -> DataFrame:
    """Link every node and its smaller neighbours with the smallest of them."""
    smallest = pairs.groupBy("high").agg(F.min("low").alias("least")).coalesce(tasks)
    joined = pairs.join(smallest, "high")
    neighbours = joined.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return neighbours.union(smallest.select("high", F.col("least").alias("low"))).distinct().coalesce(tasks)

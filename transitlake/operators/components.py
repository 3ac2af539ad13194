"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.session import work_root


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of an undirected edge list, where
    ``component`` is the smallest node reachable.

    Alternating star steps: every node first hands its larger neighbours to its
    smallest neighbour, then its smaller ones.  The edges turn into stars around
    the component minima in a few rounds, however long the chains are.  A round
    is two aggregates and two joins, so a hub with very many neighbours is
    split like any skewed join key.  Rounds run until nothing changes.

    Null ends, self-loops and repeated edges are ignored; a node that occurs
    only in self-loops is not returned; no edges give no rows.
    """
    work_root(edges.sparkSession)  # sets a checkpoint folder where the session has none
    e = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
         .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
         .distinct().checkpoint())
    before = _fingerprint(e)
    while before[0]:
        e = _small_star(_large_star(e)).checkpoint()
        after = _fingerprint(e)
        if after == before:
            break
        before = after
    return e.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        e.select("v", "v").distinct())


def _fingerprint(e: DataFrame) -> tuple:
    return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select("u", "v").union(e.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(e: DataFrame) -> DataFrame:
    e = e.distinct()
    least = e.groupBy("u").agg(F.min("v").alias("m"))
    moved = e.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", "m")).distinct()

"""The stop network observed in trip predictions, and graph analytics on it.

The graph has one node per stop, so it is bounded by the size of the transit
network, not by history; the iterative algorithms below still run as
DataFrame jobs (joins and aggregates per iteration), with lineage cut by
``checkpoint()`` into the session's checkpoint folder every few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.columns import non_empty
from transitlake.operators.components import connected_components
from transitlake.operators.delays import consecutive_stop_pairs
from transitlake.session import work_root


def stop_network_edges(stops: DataFrame) -> DataFrame:
    """Directed stop-to-stop edges from consecutive sequences of each trip
    row, with the number of observations."""
    s = stops.where(non_empty("stop_id"))
    p = consecutive_stop_pairs(s, ["stop_id"]).where(F.col("a_stop_id") != F.col("b_stop_id"))
    return (p.groupBy(F.col("a_stop_id").alias("from_stop"), F.col("b_stop_id").alias("to_stop"))
            .agg(F.count(F.lit(1)).alias("n_observations")))


STEPS = 8
"""Steps of the walk in one job; after each job the ranks are compared with those before."""

SHORTCUTS = 5_000_000
"""The walk takes 2, 4, 8 ... steps at once while there are at most so many paths to add
up; this changes the time only."""


def _walk(edges: DataFrame, share: DataFrame, x: DataFrame, shrink: float, tol: float) -> DataFrame:
    """The solution of ``x = share + edges * x`` as ``src, x``, starting from ``x``.

    A step shrinks the error by ``shrink``, so the change over several steps bounds
    what is left of it, wherever the walk began."""
    left = shrink ** STEPS / (1 - shrink ** STEPS)
    while True:
        before = x
        for _ in range(STEPS):
            sent = edges.join(x, "src").select(F.col("dst").alias("src"), (F.col("p") * F.col("x")).alias("x"))
            x = share.union(sent).groupBy("src").agg(F.sum("x").alias("x"))
        x = x.checkpoint()
        change = x.join(before.withColumnRenamed("x", "y"), "src").agg(F.sum(F.abs(F.col("x") - F.col("y")))).first()[0]
        if change * left <= tol:
            return x


def stop_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9, start: DataFrame | None = None) -> DataFrame:
    """Weighted PageRank of stops; ranks sum to 1.

    Each stop passes ``damping`` of its rank along its out-edges in proportion to
    weight; a stop without out-edges spreads it evenly; every stop also receives
    ``(1 - damping) / N``.  ``start`` may hold ranks (``stop_id, rank``) of a similar
    network; they save steps and don't change the result.

    A stop without out-edges spreads its rank like the constant share that every stop
    gets, so the ranks solve ``x = 1/N + damping * P^T x``, scaled to sum 1.
    """
    work_root(edges.sparkSession)
    e = edges.select(F.col("from_stop").alias("src"), F.col("to_stop").alias("dst"), F.col("n_observations").cast("double").alias("w"))
    e = e.join(e.groupBy("src").agg(F.sum("w").alias("all")), "src").select(
        "src", "dst", (damping * F.col("w") / F.col("all")).alias("p")).checkpoint()
    nodes = e.select("src").union(e.select("dst")).distinct().checkpoint()
    n = nodes.count()
    if not n:
        return nodes.select(F.col("src").alias("stop_id"), F.lit(0.0).alias("rank"))

    share = nodes.withColumn("x", F.lit(1 / n))
    x = share
    if start is not None:
        x = share.join(start.select(F.col("stop_id").alias("src"), "rank"), "src", "left").select("src", F.coalesce("rank", "x").alias("x"))
    # Ranks sum to 1; the solution's sum follows from how much of them gets lost at dead ends.
    x = x.join(e.select("src", F.lit(damping).alias("passed")).distinct(), "src", "left").checkpoint()
    kept = x.agg((F.sum("x") - F.sum(F.col("x") * F.coalesce("passed", F.lit(0.0))))).first()[0]
    x = x.select("src", (F.col("x") / kept).alias("x"))
    shrink = damping
    while shrink > tol:
        onward = e.select(F.col("src").alias("dst"), F.col("dst").alias("end"), F.col("p").alias("q"))
        paths = e.groupBy("dst").count().join(onward.groupBy("dst").agg(F.count("*").alias("out")), "dst").agg(F.sum(F.col("count") * F.col("out"))).first()[0]
        if (paths or 0) > SHORTCUTS:
            break
        share = share.union(e.join(share, "src").select("dst", F.col("p") * F.col("x"))).groupBy("src").agg(F.sum("x").alias("x")).checkpoint()
        e = e.join(onward, "dst").groupBy("src", F.col("end").alias("dst")).agg(F.sum(F.col("p") * F.col("q")).alias("p")).checkpoint()
        shrink **= 2
    x = _walk(e, share, x, shrink, tol)
    total = x.agg(F.sum("x")).first()[0]
    return x.select(F.col("src").alias("stop_id"), (F.col("x") / total).alias("rank"))


def stop_components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected stop network: ``component`` is the
    component's smallest stop id, ``component_size`` its number of stops."""
    label = connected_components(edges, "from_stop", "to_stop")
    sizes = label.groupBy("component").agg(F.count("*").alias("component_size"))
    return label.join(sizes, "component").select(F.col("node").alias("stop_id"), "component", "component_size")


STOP_NETWORK_EDGES_SQL = """
WITH s AS (SELECT DISTINCT * FROM stop_history WHERE stop_id <> '')
SELECT a.stop_id AS from_stop, b.stop_id AS to_stop, count(*) AS n_observations
FROM s a JOIN s b ON a.trip_update_id = b.trip_update_id AND b.stop_sequence = a.stop_sequence + 1 AND a.stop_id <> b.stop_id
GROUP BY 1, 2
"""

"""Ranks of stops, day by day, kept as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.operators.network import stop_network_edges, stop_pagerank
from transitlake.plans.storage import DAY, read_stored

RANKS_SCHEMA = "stop_id string, rank double, day int"


def update_daily_ranks(stops: DataFrame, store: str) -> DataFrame:
    """Ranks the stops of each day that ``store`` lacks and returns all stored days as
    ``day, stop_id, rank``.

    Every day has its own network, from the predictions of its cycles alone.  The
    network changes slowly, so a day's walk starts from the ranks of the latest earlier
    day.  Days that are stored are neither read nor written again; a day without
    edges stores nothing."""
    spark = stops.sparkSession
    done = [r.day for r in read_stored(spark, store, RANKS_SCHEMA).select("day").distinct().collect()]
    for (day,) in stops.select(F.expr(DAY).alias("day")).distinct().where(~F.col("day").isin(done)).orderBy("day").collect():
        stored = read_stored(spark, store, RANKS_SCHEMA)
        latest = stored.where(F.col("day") < day).agg(F.max("day")).first()[0]
        edges = stop_network_edges(stops.where(F.col("cycle_id").between(day * 1_000_000, day * 1_000_000 + 999_999)))
        ranks = stop_pagerank(edges, start=None if latest is None else stored.where(F.col("day") == latest))
        ranks.withColumn("day", F.lit(day)).coalesce(1).write.mode("append").partitionBy("day").parquet(store)
    return read_stored(spark, store, RANKS_SCHEMA).select(F.to_date(F.col("day").cast("string"), "yyyyMMdd").alias("day"), "stop_id", "rank")

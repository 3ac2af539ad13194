"""Readers for the loaded history tables and the loader's run logs.

Each table is read with a fixed schema (no inference), so a later file with
drifting types fails loudly instead of silently widening a column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HISTORY_SCHEMAS = {
    "trip_history": (
        "oid BIGINT, id_entity INT, trip_id STRING, route_id STRING, trip_start_time STRING, "
        "trip_start_date STRING, schedule_relationship STRING, vehicle_id STRING, "
        "vehicle_label STRING, vehicle_license_plate STRING, timestamp TIMESTAMP_NTZ, cycle_id BIGINT"),
    "stop_history": (
        "oid BIGINT, stop_sequence BIGINT, stop_id STRING, arrival_delay INT, arrival_time BIGINT, "
        "arrival_uncertainty INT, departure_delay INT, departure_time BIGINT, "
        "departure_uncertainty INT, schedule_relationship STRING, trip_update_id BIGINT, cycle_id BIGINT"),
    "position_history": (
        "oid BIGINT, id_entity INT, trip_id STRING, route_id STRING, trip_start_time STRING, "
        "trip_start_date STRING, vehicle_id STRING, vehicle_label STRING, vehicle_license_plate STRING, "
        "position_latitude DOUBLE, position_longitude DOUBLE, position_bearing DOUBLE, "
        "position_speed DOUBLE, timestamp TIMESTAMP_NTZ, cycle_id BIGINT"),
    "alert_history": (
        "oid BIGINT, id_entity INT, start BIGINT, `end` BIGINT, cause STRING, effect STRING, "
        "url STRING, header_text STRING, description_text STRING, timestamp TIMESTAMP_NTZ, cycle_id BIGINT"),
    "selector_history": (
        "oid BIGINT, agency_id STRING, route_id STRING, route_type INT, stop_id STRING, trip_id STRING, "
        "trip_route_id STRING, trip_start_time STRING, trip_start_date STRING, alert_id BIGINT, "
        "cycle_id BIGINT"),
    "load_audit": (
        "audit_id BIGINT, cycle_id BIGINT, status STRING, loaded_at TIMESTAMP, n_trips INT, n_alerts INT, "
        "n_vehicles INT, warnings INT, errors INT"),
    "load_logs": "line_id BIGINT, log_name STRING, line_no INT, line STRING",
}


def read_table(spark: SparkSession, folder: str | Mapping[str, DataFrame], name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its fixed schema, or take the table from a
    mapping of tables, such as those a load has just written."""
    if isinstance(folder, Mapping):
        return folder[name]
    return spark.read.schema(HISTORY_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


ROWS_A_TASK = 500_000
"""A task that sorts and deduplicates so many stop rows needs about 250 MB."""


def tasks_for(df: DataFrame) -> int | None:
    """How many tasks should share the rows of ``df``; None where they are so few that
    Spark may choose."""
    rows = df.count()
    if rows <= ROWS_A_TASK:
        return None
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_A_TASK + 1)


def distinct_rows(df: DataFrame, key: str = "oid", cluster_by: str | None = None) -> DataFrame:
    """One row per ``key``, for tables where rows sharing a key are identical
    copies (retried appends).

    With ``cluster_by``, rows are first hash-partitioned on that column and
    deduplicated within the partition; a following join or aggregate on
    ``cluster_by`` then reuses the partitioning instead of shuffling again.
    The number of partitions follows the number of rows: Spark would choose it by
    compressed size, and short rows then come to millions a task.
    """
    if cluster_by is None:
        return df.dropDuplicates([key])
    tasks = tasks_for(df)
    dealt = df.repartition(tasks, cluster_by) if tasks else df.repartition(cluster_by)
    return dealt.dropDuplicates([cluster_by, key])


def stop_rows(spark: SparkSession, folder: str, arrivals_only: bool = False) -> DataFrame:
    """Stop history, one row per distinct oid, optionally arrival rows only
    (``arrival_time <> 0`` and a non-NULL delay).  The filter is applied before
    deduplication so it reaches the Parquet scan."""
    s = read_table(spark, folder, "stop_history")
    if arrivals_only:
        s = s.where((F.col("arrival_time") != 0) & F.col("arrival_delay").isNotNull())
    return s


def arrivals_with_trip(spark: SparkSession, folder: str, trip_cols: list[str]) -> DataFrame:
    """Arrival rows (one per distinct stop oid) joined to their trip row.

    Stop rows are clustered on ``trip_update_id`` and deduplicated inside that
    clustering, so the join to the trip rows (on ``oid``) needs no second
    shuffle of the large side.  Orphan stop rows are dropped by the inner join.
    Trip columns are returned with a ``t_`` prefix.
    """
    s = distinct_rows(stop_rows(spark, folder, arrivals_only=True), cluster_by="trip_update_id")
    t = read_table(spark, folder, "trip_history").select(
        F.col("oid").alias("trip_update_id"), *[F.col(c).alias(f"t_{c}") for c in trip_cols])
    return s.join(t, "trip_update_id")

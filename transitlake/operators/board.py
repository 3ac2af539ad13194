"""What all running trips are doing now, from the current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.columns import cycle_epoch


def live_trip_board(trips: DataFrame, stops: DataFrame, vehicles: DataFrame, alerts: DataFrame, selectors: DataFrame) -> DataFrame:
    """One row per trip row of the current cycle that names a trip and isn't canceled
    or deleted: its next stop with time and delay, its vehicle's position, and how many
    active alerts concern the trip or its route.

    A stop counts by its arrival, or by its departure where it has no arrival.  What
    isn't known is NULL.
    """
    now = cycle_epoch("cycle_id")
    running = trips.where((F.col("trip_id") != "") & ~F.col("schedule_relationship").isin("CANCELED", "DELETED"))
    arrives = F.col("arrival_time") != 0
    at = F.when(arrives, F.col("arrival_time")).otherwise(F.col("departure_time"))
    delay = F.when(arrives, F.col("arrival_delay")).otherwise(F.col("departure_delay"))
    ahead = stops.withColumns({"next_time": at, "delay_s": delay}).where(F.col("next_time") >= now).groupBy("entity_pos").agg(
        F.min_by(F.struct(F.col("stop_id").alias("next_stop_id"), "next_time", "delay_s"), F.struct("next_time", "stop_pos")).alias("next"))

    seen = vehicles.where("position_latitude != 0 or position_longitude != 0").groupBy("trip_id", "trip_start_date").agg(
        F.max_by(F.struct(F.col("position_latitude").alias("latitude"), F.col("position_longitude").alias("longitude")), "entity_pos").alias("position"))

    active = alerts.where((F.col("start") <= now) & ((F.col("end") == 0) | (F.col("end") > now))).select(F.col("oid").alias("alert_id"))
    informed = selectors.join(active, "alert_id").select("alert_id", "trip_id", "route_id")
    concerns = lambda key: running.where(F.col(key) != "").select("entity_pos", key).join(informed.select("alert_id", key), key).select("entity_pos", "alert_id")
    n_alerts = concerns("trip_id").union(concerns("route_id")).distinct().groupBy("entity_pos").agg(F.count("*").alias("n_alerts"))

    return running.join(ahead, "entity_pos", "left").join(seen, ["trip_id", "trip_start_date"], "left").join(n_alerts, "entity_pos", "left").select(
        "entity_pos", "cycle_id", "trip_id", "trip_start_date", "route_id", "next.*", "position.*", F.coalesce("n_alerts", F.lit(0)).alias("n_alerts"))

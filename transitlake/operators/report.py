"""Trips, cancellations, punctuality and vehicles per route and service date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARLY_S, LATE_S = -60, 300
"""A visit is on time from one minute early to five minutes late."""


def service_facts(trips: DataFrame, stops: DataFrame, vehicles: DataFrame) -> DataFrame:
    """What :func:`route_report` needs of loaded rows: one row per trip row with its
    arrivals, and one per vehicle seen in a cycle.  Rows without date or route are left
    out, as are trip rows that name no trip.  The inputs also have
    ``load_id`` and hold each cycle by one load only."""
    placed = "trip_start_date != '' and route_id != ''"
    arrivals = stops.where("arrival_time != 0").groupBy(F.col("trip_update_id").alias("oid")).agg(
        F.collect_list(F.struct(F.col("stop_sequence").cast("bigint").alias("stop_sequence"), "stop_pos", "arrival_delay")).alias("visits"))
    of_trips = trips.where(placed).where("trip_id != ''").join(arrivals, "oid", "left").select(
        "load_id", "cycle_id", "trip_start_date", "route_id", "trip_id", "entity_pos", (F.col("schedule_relationship") == "CANCELED").alias("canceled"), "visits")
    of_vehicles = vehicles.where(placed).where("vehicle_id != ''").select("load_id", "cycle_id", "trip_start_date", "route_id", "vehicle_id").distinct()
    return of_trips.unionByName(of_vehicles, allowMissingColumns=True)


def route_report(facts: DataFrame) -> DataFrame:
    """One row per service date and route that has trips.

    A visit is a trip's call at one stop sequence; the last prediction of its arrival
    decides whether it was on time.  ``on_time_share`` is NULL without visits."""
    route = ["trip_start_date", "route_id"]
    trips = facts.where("trip_id is not null")
    counts = trips.groupBy(*route, "trip_id").agg(F.max("canceled").alias("canceled")).groupBy(*route).agg(
        F.count("*").alias("n_trips"), F.count_if("canceled").alias("n_canceled"))
    final = trips.select(*route, "trip_id", "cycle_id", "entity_pos", F.inline("visits")).groupBy(*route, "trip_id", "stop_sequence").agg(
        F.max_by("arrival_delay", F.struct("cycle_id", "entity_pos", "stop_pos")).alias("delay"))
    punctual = final.groupBy(*route).agg(
        F.count("*").alias("n_visits"), F.avg(F.col("delay").between(EARLY_S, LATE_S).cast("int")).alias("on_time_share"))
    seen = facts.where("vehicle_id is not null").groupBy(*route).agg(F.count_distinct("vehicle_id").alias("n_vehicles"))
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return counts.join(punctual, route, "left").join(seen, route, "left").select(
        *route, "n_trips", "n_canceled", none("n_visits"), "on_time_share", none("n_vehicles"))

"""Planned times recovered from predictions, the transfers they promise, and how
far a passenger gets."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.columns import cycle_epoch, non_empty
from transitlake.session import job_folder, stored

CALL = ["trip_id", "trip_start_date", "stop_sequence"]


def calls(stops: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per call of a trip at a stop, from its latest predictions.

    ``arrival`` and ``departure`` (time, delay, stop_id, route_id) come from the
    newest row that predicts them, NULL if none does; ``stop_id`` and ``route_id``
    from the newest rows that name them.  Copies of a row change nothing, so they
    need no removal first.
    """
    t = trips.select(F.col("oid").alias("trip_update_id"), "trip_id", "trip_start_date", "route_id")
    rows = stops.join(t, "trip_update_id").dropna(subset=CALL)
    order = F.struct("cycle_id", "oid")

    def last(kind):
        time, delay = F.col(f"{kind}_time"), F.col(f"{kind}_delay")
        known = (time != 0) & delay.isNotNull()
        row = F.struct(time.alias("time"), delay.alias("delay"), "stop_id", "route_id")
        return F.max_by(F.when(known, row), F.when(known, order)).alias(kind)

    named = lambda c: F.max_by(c, F.when(non_empty(c), order)).alias(c)
    return rows.groupBy(*CALL).agg(last("arrival"), last("departure"), named("stop_id"), named("route_id"))


def timetable_from_predictions(stops: DataFrame, trips: DataFrame) -> DataFrame:
    """Planned arrival and departure (predicted time less delay) of each scheduled
    trip at each stop; added trips have no plan."""
    planned = trips.where("schedule_relationship is distinct from 'ADDED' and trip_id <> ''")
    return calls(stops, planned).select(
        *CALL, F.when(non_empty("route_id"), F.col("route_id")).alias("route_id"), F.when(non_empty("stop_id"), F.col("stop_id")).alias("stop_id"),
        (F.col("arrival.time") - F.col("arrival.delay")).alias("planned_arrival"),
        (F.col("departure.time") - F.col("departure.delay")).alias("planned_departure"),
    ).where("planned_arrival is not null or planned_departure is not null")


def transfer_reliability(stops: DataFrame, trips: DataFrame, longest_s: int = 600) -> DataFrame:
    """How often a planned change between routes at a stop is missed.

    A change has up to ``longest_s`` seconds between planned arrival and planned
    departure.  Both sides are dealt into slots of that length, and an arrival looks
    at its own slot and the next, so a busy stop is joined slot by slot.  The calls
    are stored first: each side reads other columns of them, and Spark would shuffle the
    whole stop history once for either.
    """
    c = stored(calls(stops, trips).select("arrival", "departure"), f"{job_folder(stops.sparkSession, 'transfers')}/calls")

    def side(kind, route):
        return c.select(f"{kind}.stop_id", F.col(f"{kind}.route_id").alias(route), F.col(f"{kind}.time").alias(f"{kind}_time"),
                        (F.col(f"{kind}.time") - F.col(f"{kind}.delay")).alias(f"planned_{kind}")).where(non_empty("stop_id") & non_empty(route))

    slot = lambda c: F.floor(F.col(c) / longest_s)
    arrivals = side("arrival", "from_route").withColumn("slot", F.explode(F.array(slot("planned_arrival"), slot("planned_arrival") + 1)))
    departures = side("departure", "to_route").withColumn("slot", slot("planned_departure"))
    changes = arrivals.join(departures, ["stop_id", "slot"]).where(
        (F.col("from_route") != F.col("to_route")) & (F.col("planned_departure") - F.col("planned_arrival")).between(0, longest_s))
    return changes.groupBy("stop_id", "from_route", "to_route").agg(
        F.count("*").alias("n_transfers"), F.count(F.when(F.col("departure_time") < F.col("arrival_time"), 1)).alias("n_missed"),
    ).withColumn("missed_share", F.col("n_missed") / F.col("n_transfers"))


TIMETABLE_SQL = """
WITH j AS (SELECT s.*, t.trip_id, t.trip_start_date, t.route_id FROM stop_history s JOIN trip_history t ON s.trip_update_id = t.oid
           WHERE t.schedule_relationship IS DISTINCT FROM 'ADDED' AND trip_id <> '' AND trip_start_date IS NOT NULL AND stop_sequence IS NOT NULL)
SELECT trip_id, trip_start_date, stop_sequence,
       max_by(route_id, (cycle_id, s_oid)) FILTER (WHERE route_id <> '') AS route_id,
       max_by(stop_id, (cycle_id, s_oid)) FILTER (WHERE stop_id <> '') AS stop_id,
       max_by(arrival_time - arrival_delay, (cycle_id, s_oid)) FILTER (WHERE arrival_time <> 0 AND arrival_delay IS NOT NULL) AS planned_arrival,
       max_by(departure_time - departure_delay, (cycle_id, s_oid)) FILTER (WHERE departure_time <> 0 AND departure_delay IS NOT NULL) AS planned_departure
FROM (SELECT *, oid AS s_oid FROM j) GROUP BY 1, 2, 3
HAVING planned_arrival IS NOT NULL OR planned_departure IS NOT NULL
"""

TRANSFER_RELIABILITY_SQL = """
WITH j AS (SELECT s.*, t.trip_id, t.trip_start_date, t.route_id FROM stop_history s JOIN trip_history t ON s.trip_update_id = t.oid
           WHERE trip_id IS NOT NULL AND trip_start_date IS NOT NULL AND stop_sequence IS NOT NULL),
a AS (SELECT * FROM (SELECT DISTINCT * FROM j WHERE arrival_time <> 0 AND arrival_delay IS NOT NULL)
      QUALIFY row_number() OVER (PARTITION BY trip_id, trip_start_date, stop_sequence ORDER BY cycle_id DESC, oid DESC) = 1),
d AS (SELECT * FROM (SELECT DISTINCT * FROM j WHERE departure_time <> 0 AND departure_delay IS NOT NULL)
      QUALIFY row_number() OVER (PARTITION BY trip_id, trip_start_date, stop_sequence ORDER BY cycle_id DESC, oid DESC) = 1)
SELECT a.stop_id, a.route_id AS from_route, d.route_id AS to_route, count(*) AS n_transfers,
       count(*) FILTER (WHERE d.departure_time < a.arrival_time) AS n_missed,
       count(*) FILTER (WHERE d.departure_time < a.arrival_time) / count(*) AS missed_share
FROM a JOIN d ON a.stop_id = d.stop_id AND a.route_id <> d.route_id
     AND (d.departure_time - d.departure_delay) - (a.arrival_time - a.arrival_delay) BETWEEN 0 AND 600
WHERE a.stop_id <> '' AND a.route_id <> '' AND d.route_id <> ''
GROUP BY 1, 2, 3
"""


def reachable_stops(stops: DataFrame, origin: str = "80001") -> DataFrame:
    """Earliest arrival at every stop for a passenger at ``origin`` at the cycle's
    time, by that cycle's predictions, with any number of rides.

    A cycle is one snapshot of the city's running trips and its own group, so
    groups don't grow with the history.  Within it, all trips are relaxed at once
    until no arrival gets earlier; that takes as many rounds as the best journeys
    have rides.
    """
    rows = stops.where(non_empty("stop_id") & F.coalesce(~F.col("schedule_relationship").isin("CANCELED", "DELETED"), F.lit(True))
                       & F.col("trip_update_id").isNotNull() & F.col("stop_sequence").isNotNull())

    def journeys(t: pd.DataFrame) -> pd.DataFrame:
        t = t.sort_values(["trip_update_id", "stop_sequence"])
        start, never = int(t["start"].iloc[0]), np.iinfo(np.int64).max
        stop, names = pd.factorize(t["stop_id"])
        trip = pd.factorize(t["trip_update_id"])[0]
        place = (t[["trip_update_id", "stop_sequence"]].diff().fillna(1) != 0).any(axis=1).cumsum().to_numpy() - 1  # equal for equal sequences
        departure, arrival = (t[c].fillna(0).to_numpy(np.int64) for c in ("departure_time", "arrival_time"))
        best = np.where(names == origin, start, never)
        while True:
            open_ = (departure != 0) & (best[stop] <= departure)
            boarded = np.full(place[-1] + 1, never)
            np.minimum.at(boarded, place[open_], departure[open_])  # earliest boarding at each place of a trip
            of_trip = np.zeros(place[-1] + 1, np.int64)
            of_trip[place] = trip
            before = pd.Series(boarded).groupby(of_trip).cummin().groupby(of_trip).shift(1, fill_value=never).to_numpy()[place]
            ride = (arrival != 0) & (before <= arrival)
            new = best.copy()
            np.minimum.at(new, stop[ride], arrival[ride])
            if (new == best).all():
                break
            best = new
        found = (best < never) & (names != origin)
        return pd.DataFrame({"cycle_id": t["cycle_id"].iloc[0], "stop_id": names[found], "earliest_arrival": best[found], "travel_s": best[found] - start})

    return rows.select("cycle_id", "trip_update_id", "stop_sequence", "stop_id", "departure_time", "arrival_time",
                       cycle_epoch("cycle_id").alias("start")).groupBy("cycle_id").applyInPandas(
        journeys, "cycle_id bigint, stop_id string, earliest_arrival bigint, travel_s bigint")

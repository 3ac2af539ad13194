"""Jobs over the loaded history, each callable as ``job(spark, folder)``.

``folder`` holds the history tables (``trip_history``, ``stop_history``,
``position_history``, ``alert_history``, ``selector_history``) and the run
logs (``load_logs``) as Parquet.  Stop and position history can hold
identical copies of a row (retried appends); jobs read them one row per oid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import alerts as A
from transitlake.operators import audits as AU
from transitlake.operators import delays as D
from transitlake.operators import logs as L
from transitlake.operators import network as N
from transitlake.operators import timetable as TT
from transitlake.operators import trips as TR
from transitlake.operators import vehicles as V
from transitlake.plans import upkeep as U
from transitlake.plans.daily_ranks import update_daily_ranks
from transitlake.session import job_folder
from transitlake.sources.history import arrivals_with_trip, distinct_rows, read_table, stop_rows, tasks_for

ARRIVAL_TRIP_COLS = ["trip_id", "trip_start_date", "route_id", "timestamp"]


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def _stops(spark, folder):
    return distinct_rows(_t(spark, folder, "stop_history"))


def _positions(spark, folder):
    return distinct_rows(_t(spark, folder, "position_history"))


def _arrivals(spark, folder):
    return arrivals_with_trip(spark, folder, ARRIVAL_TRIP_COLS)


# --- delays -----------------------------------------------------------------

def route_delay_daily(spark: SparkSession, folder: str) -> DataFrame:
    return D.route_delay_daily(_arrivals(spark, folder))


def stop_delay_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return D.stop_delay_hourly(_arrivals(spark, folder))


def on_time_performance(spark: SparkSession, folder: str) -> DataFrame:
    return D.on_time_performance(_arrivals(spark, folder))


def delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return D.delay_percentiles(_arrivals(spark, folder))


def delay_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return D.delay_quantiles_approx(_arrivals(spark, folder))


def delay_zscore_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return D.delay_zscore_anomalies(_arrivals(spark, folder))


def prediction_error_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    tasks = tasks_for(stop_rows(spark, folder, arrivals_only=True))
    return D.prediction_error_by_horizon(_arrivals(spark, folder), tasks=tasks)


def trip_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    return D.trip_delay_trend(_arrivals(spark, folder))


def headways_at_stop(spark: SparkSession, folder: str) -> DataFrame:
    return D.headways_at_stop(_arrivals(spark, folder))


def bunching_events(spark: SparkSession, folder: str) -> DataFrame:
    return D.bunching_events(D.headways_at_stop(_arrivals(spark, folder)))


def dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    return D.dwell_times(_stops(spark, folder))


def segment_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    s = _t(spark, folder, "stop_history").where(
        (F.col("arrival_time") != 0) & F.col("arrival_time").isNotNull())
    return D.segment_travel_times(distinct_rows(s))


# --- trips, joins, quality --------------------------------------------------

def trip_stops_join(spark: SparkSession, folder: str) -> DataFrame:
    return TR.trip_stops_join(_t(spark, folder, "trip_history"), _stops(spark, folder))


def alert_targets_join(spark: SparkSession, folder: str) -> DataFrame:
    return TR.alert_targets_join(_t(spark, folder, "alert_history"), _t(spark, folder, "selector_history"))


def latest_trip_state(spark: SparkSession, folder: str) -> DataFrame:
    return TR.latest_trip_state(_t(spark, folder, "trip_history"), _stops(spark, folder))


def trip_relationship_daily(spark: SparkSession, folder: str) -> DataFrame:
    return TR.trip_relationship_daily(_t(spark, folder, "trip_history"))


def service_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    return TR.service_day_summary(_t(spark, folder, "trip_history"), _stops(spark, folder))


def busiest_stops_topk(spark: SparkSession, folder: str) -> DataFrame:
    return TR.busiest_stops_topk(_t(spark, folder, "trip_history"), _stops(spark, folder))


def route_hour_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return TR.route_hour_rollup(_t(spark, folder, "trip_history"))


def stop_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return TR.stop_sequence_gaps(_stops(spark, folder))


def orphan_children(spark: SparkSession, folder: str) -> DataFrame:
    return TR.orphan_children(_t(spark, folder, "trip_history"), _t(spark, folder, "stop_history"),
                              _t(spark, folder, "alert_history"), _t(spark, folder, "selector_history"))


def stale_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return TR.stale_snapshots({n: _t(spark, folder, n)
                               for n in ("trip_history", "alert_history", "position_history")})


def trip_vehicle_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return TR.trip_vehicle_consistency(_t(spark, folder, "trip_history"), _positions(spark, folder))


def trip_vehicle_asof(spark: SparkSession, folder: str) -> DataFrame:
    return TR.trip_vehicle_asof(_t(spark, folder, "trip_history"), _positions(spark, folder))


# --- vehicles -----------------------------------------------------------------

def latest_vehicle_position(spark: SparkSession, folder: str) -> DataFrame:
    return V.latest_vehicle_position(_positions(spark, folder))


def vehicle_speed_segments(spark: SparkSession, folder: str) -> DataFrame:
    return V.vehicle_speed_segments(_positions(spark, folder)).drop("timestamp")


def gps_glitches(spark: SparkSession, folder: str) -> DataFrame:
    p = _positions(spark, folder)
    return V.gps_glitches(p, V.vehicle_speed_segments(p))


def vehicle_distance_daily(spark: SparkSession, folder: str) -> DataFrame:
    return V.vehicle_distance_daily(V.vehicle_speed_segments(_positions(spark, folder)))


def vehicle_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return V.vehicle_sessions(_positions(spark, folder))


def vehicle_assignment_scd2(spark: SparkSession, folder: str) -> DataFrame:
    return V.vehicle_assignment_scd2(_positions(spark, folder))


def distinct_vehicles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return V.distinct_vehicles_approx(_t(spark, folder, "position_history"))


def position_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    return V.position_grid_density(_positions(spark, folder))


def position_sample_per_route(spark: SparkSession, folder: str) -> DataFrame:
    return V.position_sample_per_route(_positions(spark, folder))


# --- alerts -------------------------------------------------------------------

def alert_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return A.alert_lifecycle(_t(spark, folder, "alert_history"))


ALERT_MERGES = (20240304000000, 20240308000000, 99999999999999)
"""The stored table is merged with the cycles up to each of these in turn."""


def alerts_current_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a stored table of current alerts by merging newer cycles into it, part
    by part; the last part is merged again, which changes nothing."""
    root = job_folder(spark, "current-alerts")
    rows = _t(spark, folder, "alert_history")
    table = A.alerts_current_state(rows.limit(0))
    for i, end in enumerate((*ALERT_MERGES, ALERT_MERGES[-1])):
        A.merge_alerts(table, rows.where(F.col("cycle_id") < end)).write.parquet(f"{root}/version={i}")
        table = spark.read.parquet(f"{root}/version={i}")
    return table


def alert_active_trips(spark: SparkSession, folder: str) -> DataFrame:
    return A.alert_active_trips(_t(spark, folder, "trip_history"), _t(spark, folder, "alert_history"),
                                _t(spark, folder, "selector_history"))


def alert_route_minutes_daily(spark: SparkSession, folder: str) -> DataFrame:
    return A.alert_route_minutes_daily(_t(spark, folder, "alert_history"), _t(spark, folder, "selector_history"))


def alert_cause_effect_cube(spark: SparkSession, folder: str) -> DataFrame:
    return A.alert_cause_effect_cube(_t(spark, folder, "alert_history"))


def alert_text_search(spark: SparkSession, folder: str) -> DataFrame:
    return A.alert_text_search(_t(spark, folder, "alert_history"))


def alert_text_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return A.alert_text_near_duplicates(_t(spark, folder, "alert_history"))


# --- network ------------------------------------------------------------------

def stop_network_edges(spark: SparkSession, folder: str) -> DataFrame:
    return N.stop_network_edges(_stops(spark, folder))


def stop_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return N.stop_pagerank(N.stop_network_edges(_stops(spark, folder)))


def stop_pagerank_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks of each day's stop network, every day starting from the one before.

    Copies of a row share its cycle.  With the cycle in the key, Spark picks a day's rows
    before it looks for copies, and so doesn't go through the whole history every day."""
    return update_daily_ranks(_t(spark, folder, "stop_history").dropDuplicates(["cycle_id", "oid"]), job_folder(spark, "daily-ranks"))


def stop_components(spark: SparkSession, folder: str) -> DataFrame:
    return N.stop_components(N.stop_network_edges(_stops(spark, folder)))


# --- timetable and journeys ---------------------------------------------------

def timetable_from_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return TT.timetable_from_predictions(_t(spark, folder, "stop_history"), _t(spark, folder, "trip_history"))


def transfer_reliability(spark: SparkSession, folder: str) -> DataFrame:
    return TT.transfer_reliability(_t(spark, folder, "stop_history"), _t(spark, folder, "trip_history"))


def reachable_stops(spark: SparkSession, folder: str) -> DataFrame:
    return TT.reachable_stops(_t(spark, folder, "stop_history"))


# --- logs and upkeep ------------------------------------------------------------

def load_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    return L.load_log_summary(_t(spark, folder, "load_logs"))


def cycle_load_latency(spark: SparkSession, folder: str) -> DataFrame:
    return AU.cycle_load_latency(_t(spark, folder, "load_audit"))


def history_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return AU.history_reconciliation(*(_t(spark, folder, n) for n in ("load_audit", "trip_history", "alert_history", "position_history")))


HISTORY_NAMES = ("trip_history", "stop_history", "alert_history", "selector_history", "position_history")
RETENTION_AS_OF = dt.datetime(2024, 3, 11)


def retention_expire(spark: SparkSession, folder: str) -> DataFrame:
    """Expire rows older than 7 days before 2024-03-11 00:00, rewrite the
    kept tables (empty cycles vanish) and report kept and expired rows."""
    tables = {n: _t(spark, folder, n) for n in HISTORY_NAMES}
    out = job_folder(spark, "retention")
    U.write_tables(U.retention(tables, RETENTION_AS_OF), out)
    tagged = None
    for n in HISTORY_NAMES:
        t = (tables[n].select(F.lit(n).alias("table_name"), F.lit(1).alias("_in"), F.lit(0).alias("_kept"))
             .unionByName(spark.read.parquet(f"{out}/{n}")
                          .select(F.lit(n).alias("table_name"), F.lit(0).alias("_in"), F.lit(1).alias("_kept"))))
        tagged = t if tagged is None else tagged.unionByName(t)
    return (tagged.groupBy("table_name")
            .agg(F.sum("_kept").cast("bigint").alias("kept_rows"),
                 (F.sum("_in") - F.sum("_kept")).cast("bigint").alias("expired_rows")))


def history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the five history tables into one piece per day, twice (the second
    run must find nothing to do), and report the days."""
    out = job_folder(spark, "compaction")
    tables = {n: _t(spark, folder, n) for n in HISTORY_NAMES}
    for _ in range(2):
        U.compact(tables, out)
    return U.compacted_days(spark, out)


def stop_history_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stop history back with one row per oid, and read it back."""
    out = job_folder(spark, "stop_dedupe")
    stops = _t(spark, folder, "stop_history")
    U.dedupe_stop_history(stops).write.mode("overwrite").parquet(out)
    return spark.read.schema(stops.schema).parquet(out)


# --- models -------------------------------------------------------------------

def route_delay_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from transitlake.operators import models as M

    return M.route_delay_clusters(_arrivals(spark, folder))


def arrival_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on service dates before 2024-03-07, save the model and its test
    and baseline errors, and return predictions for the later dates."""
    from transitlake.operators import models as M

    out = job_folder(spark, "delay-model")
    pred, report = M.arrival_delay_model(_arrivals(spark, folder), model_path=f"{out}/model")
    spark.createDataFrame([report]).write.mode("overwrite").json(f"{out}/report")
    return pred


# --- passengers ---------------------------------------------------------------

def vanished_trips(spark: SparkSession, folder: str) -> DataFrame:
    return TR.vanished_trips(_t(spark, folder, "trip_history"), _t(spark, folder, "stop_history"))


def excess_waiting_time(spark: SparkSession, folder: str) -> DataFrame:
    return D.excess_waiting_time(_arrivals(spark, folder))


def alert_delay_impact(spark: SparkSession, folder: str) -> DataFrame:
    arrivals = distinct_rows(stop_rows(spark, folder, arrivals_only=True))
    return A.alert_delay_impact(arrivals, *(_t(spark, folder, f"{n}_history") for n in ("trip", "alert", "selector")))


def stop_locations(spark: SparkSession, folder: str) -> DataFrame:
    return V.stop_locations(_stops(spark, folder), _t(spark, folder, "trip_history"), _positions(spark, folder))

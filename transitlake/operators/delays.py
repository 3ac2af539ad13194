"""Delay analytics over the loaded history.

Most start from *arrival rows*: stop predictions (one per distinct oid) with
``arrival_time <> 0`` and a non-NULL delay, joined to their trip row; see
:func:`transitlake.sources.history.arrivals_with_trip`, whose output columns
are the stop columns plus ``t_<trip column>``.  Every prediction counts,
including an unchanged snapshot loaded under two cycles.

A *stop visit* is ``(trip_id, trip_start_date, stop_sequence)``; its final
prediction is its arrival row with the largest ``cycle_id`` (ties: largest
``oid``).  Finals are found with ``max_by`` in a grouped aggregate, which
combines map-side, so a busy stop or route never collects in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.columns import from_2000, local_hour, non_empty, ntz_epoch
from transitlake.operators.sequences import with_previous

VISIT = ["t_trip_id", "t_trip_start_date", "stop_sequence"]


def route_delay_daily(arr: DataFrame) -> DataFrame:
    """Per service date and route: predictions, mean and max delay, trips."""
    return (arr.where(non_empty("t_trip_start_date") & non_empty("t_route_id"))
            .groupBy(F.col("t_trip_start_date").alias("trip_start_date"), F.col("t_route_id").alias("route_id"))
            .agg(F.count(F.lit(1)).alias("n_predictions"),
                 F.avg("arrival_delay").alias("mean_arrival_delay"),
                 F.max("arrival_delay").alias("max_arrival_delay"),
                 F.countDistinct("t_trip_id").alias("n_trips")))


def stop_delay_hourly(arr: DataFrame) -> DataFrame:
    """Per stop and local hour of predicted arrival: count and mean delay."""
    return (arr.where(non_empty("stop_id"))
            .groupBy("stop_id", local_hour("arrival_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_predictions"),
                 F.avg("arrival_delay").alias("mean_arrival_delay")))


def final_predictions(arr: DataFrame, extra: list[str]) -> DataFrame:
    """One row per stop visit: the columns ``extra`` of its final prediction."""
    cols = list(dict.fromkeys(["cycle_id", "oid", *extra]))
    return (arr.where(F.col("t_trip_id").isNotNull() & F.col("t_trip_start_date").isNotNull())
            .groupBy(*VISIT)
            .agg(F.max_by(F.struct(*cols), F.struct("cycle_id", "oid")).alias("f"))
            .select(*VISIT, *[F.col(f"f.{c}").alias(c) for c in cols]))


def on_time_performance(arr: DataFrame, early_s: int = 60, late_s: int = 300) -> DataFrame:
    """Share of visits whose final prediction is within ``-early_s..late_s``
    seconds, per route and service date of the final row's trip."""
    fin = final_predictions(arr, ["arrival_delay", "t_route_id"])
    on_time = F.col("arrival_delay").between(-early_s, late_s)
    return (fin.where(F.col("t_route_id").isNotNull())
            .groupBy(F.col("t_trip_start_date").alias("trip_start_date"), F.col("t_route_id").alias("route_id"))
            .agg(F.count(F.lit(1)).alias("n_visits"),
                 F.sum(on_time.cast("long")).alias("n_on_time"))
            .withColumn("on_time_share", F.col("n_on_time") / F.col("n_visits")))


def _delay_distribution(arr: DataFrame) -> DataFrame:
    """``(route_id, arrival_delay, cnt)``: a route's delays pre-aggregated to
    distinct values, so a hot route shrinks to its value range before any
    ordering happens."""
    return (arr.where(F.col("t_route_id").isNotNull())
            .groupBy(F.col("t_route_id").alias("route_id"), "arrival_delay")
            .agg(F.count(F.lit(1)).alias("cnt")))


def delay_percentiles(arr: DataFrame, percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Exact nearest-rank percentiles of arrival delay per route.

    The p-th percentile is the smallest delay ``v`` with at least ``p/100 * n``
    rows ``<= v``, i.e. the value at rank ``ceil(p * n / 100)`` (computed in
    integers).  Ranks are found on the per-route distribution of distinct
    values with a running sum, not by sorting every row.
    """
    d = _delay_distribution(arr)
    w = Window.partitionBy("route_id").orderBy("arrival_delay").rowsBetween(Window.unboundedPreceding, 0)
    wn = Window.partitionBy("route_id")
    cum = d.select("route_id", "arrival_delay", F.sum("cnt").over(w).alias("cum"),
                   F.sum("cnt").over(wn).alias("n"))
    aggs = [F.first("n").alias("n_predictions")]
    for p in percents:
        rank = F.floor((F.col("n") * p + 99) / 100)
        aggs.append(F.min(F.when(F.col("cum") >= rank, F.col("arrival_delay"))).alias(f"p{p}"))
    return cum.groupBy("route_id").agg(*aggs)


def delay_quantiles_approx(arr: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 per route (Greenwald-Khanna sketches, merged
    map-side; rank error at most ``n / accuracy``) with exact counts."""
    q = F.percentile_approx("arrival_delay", [0.5, 0.9, 0.99], accuracy)
    return (arr.where(F.col("t_route_id").isNotNull())
            .groupBy(F.col("t_route_id").alias("route_id"))
            .agg(F.count(F.lit(1)).alias("n_predictions"), q.alias("q"))
            .select("route_id", "n_predictions", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def delay_zscore_anomalies(arr: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Arrival rows more than ``threshold`` population standard deviations
    from the mean of their (route, local hour) group.

    Group statistics, 24 rows a route at any length of the history, are sent to
    all tasks, so that the rows stay where they are and a hot route-hour never
    comes to one task.
    """
    rows = (arr.where(F.col("t_route_id").isNotNull())
            .select("oid", F.col("t_route_id").alias("route_id"),
                    local_hour("arrival_time").alias("hour"), "arrival_delay"))
    stats = rows.groupBy("route_id", "hour").agg(F.avg("arrival_delay").alias("mu"),
                                                 F.stddev_pop("arrival_delay").alias("sd"))
    z = (F.col("arrival_delay") - F.col("mu")) / F.col("sd")
    return (rows.join(F.broadcast(stats.where(F.col("sd") > 0)), ["route_id", "hour"])
            .where(F.abs(F.col("arrival_delay") - F.col("mu")) > F.lit(threshold) * F.col("sd"))
            .select("oid", "route_id", "hour", "arrival_delay", z.alias("zscore")))


def prediction_error_by_horizon(arr: DataFrame, bin_s: int = 300, tasks: int | None = None) -> DataFrame:
    """Error of each non-final prediction against its visit's final one, by
    how far ahead (5-minute bins) it was made.

    Predictions are dealt out by visit once, to ``tasks`` tasks, or as many as
    Spark chooses.  A visit has one prediction a cycle while its trip runs, so it is
    short at any length of the history.
    """
    rows = (arr.where(F.col("t_trip_id").isNotNull() & F.col("t_trip_start_date").isNotNull())
            .select(*VISIT, "cycle_id", "oid", "arrival_time", "t_timestamp"))
    rows = rows.repartition(tasks, *VISIT) if tasks else rows
    final = F.max(F.struct("cycle_id", "oid", "arrival_time")).over(Window.partitionBy(*VISIT))
    j = (rows.withColumn("f", final).where(from_2000("t_timestamp") & (F.col("oid") != F.col("f.oid")))
         .withColumn("f_time", F.col("f.arrival_time")))
    horizon = F.col("f_time") - ntz_epoch("t_timestamp")
    err = F.col("arrival_time") - F.col("f_time")
    return (j.select(horizon.alias("h"), err.alias("err")).where(F.col("h") >= 0)
            .groupBy((F.floor(F.col("h") / bin_s) * (bin_s // 60)).cast("int").alias("horizon_min"))
            .agg(F.count(F.lit(1)).alias("n_predictions"),
                 F.avg(F.abs("err")).alias("mean_abs_error"),
                 F.avg("err").alias("mean_error")))


def trip_delay_trend(arr: DataFrame) -> DataFrame:
    """Each trip's current delay per cycle (delay at its first predicted
    stop) and the change since the trip's previous cycle."""
    cur = (arr.where(F.col("t_trip_id").isNotNull() & F.col("t_trip_start_date").isNotNull())
           .groupBy(F.col("t_trip_id").alias("trip_id"), F.col("t_trip_start_date").alias("trip_start_date"),
                    "cycle_id")
           .agg(F.min_by("arrival_delay", F.struct(F.col("stop_sequence").isNull(), "stop_sequence", "oid"))
                .alias("current_delay")))
    keys = ["trip_id", "trip_start_date"]
    out = with_previous(cur, keys, ["cycle_id"], F.floor(F.col("cycle_id") / 10000), ["current_delay"])
    return out.select(*keys, "cycle_id", "current_delay",
                      (F.col("current_delay") - F.col("prev_current_delay")).alias("change"))


def headways_at_stop(arr: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Time between consecutive visits of a route at a stop, from each
    visit's final arrival prediction (first visit of a group has none)."""
    fin = final_predictions(arr, ["stop_id", "t_route_id", "arrival_time"])
    rows = (fin.where(non_empty("stop_id") & non_empty("t_route_id") & F.col("stop_sequence").isNotNull())
            .select("stop_id", F.col("t_route_id").alias("route_id"), F.col("t_trip_id").alias("trip_id"),
                    F.col("t_trip_start_date").alias("trip_start_date"), "stop_sequence", "arrival_time"))
    order = ["arrival_time", "trip_id", "trip_start_date", "stop_sequence"]
    out = with_previous(rows, ["stop_id", "route_id"], order,
                        F.floor(F.col("arrival_time") / bucket_s), ["arrival_time"])
    return (out.where(F.col("prev_arrival_time").isNotNull())
            .select("stop_id", "route_id", "trip_id", "trip_start_date", "stop_sequence", "arrival_time",
                    (F.col("arrival_time") - F.col("prev_arrival_time")).alias("headway_s")))


def excess_waiting_time(arr: DataFrame) -> DataFrame:
    """How much longer passengers who come at random wait than planned, per route and
    service date, because vehicles run irregularly.

    The mean wait is the sum of squared gaps between vehicles over twice their sum,
    over all stops of the route.  A group is one day's visits of a route at a stop,
    so its sorted times are few at any length of the history.
    """
    fin = final_predictions(arr, ["stop_id", "t_route_id", "arrival_time", "arrival_delay"])
    series = (fin.where(non_empty("stop_id") & non_empty("t_route_id") & F.col("stop_sequence").isNotNull())
              .groupBy(F.col("t_trip_start_date").alias("trip_start_date"), F.col("t_route_id").alias("route_id"), "stop_id")
              .agg(F.sort_array(F.collect_list("arrival_time")).alias("actual"),
                   F.sort_array(F.collect_list(F.col("arrival_time") - F.col("arrival_delay"))).alias("planned")).where(F.size("actual") > 1))

    def squares(times: str):
        gaps = F.zip_with(F.slice(times, 2, F.size(times)), times, lambda later, earlier: later - earlier)
        return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + F.coalesce(gap.cast("double") * gap, F.lit(0.0)))

    wait = lambda times: F.sum(squares(times)) / F.nullif(2 * F.sum(F.get(times, F.size(times) - 1) - F.get(times, F.lit(0))), F.lit(0))
    return (series.groupBy("trip_start_date", "route_id")
            .agg(F.sum(F.size("actual") - 1).alias("n_gaps"), wait("actual").alias("actual_wait_s"), wait("planned").alias("planned_wait_s"))
            .withColumn("excess_wait_s", F.col("actual_wait_s") - F.col("planned_wait_s")))


def bunching_events(headways: DataFrame, gap_s: int = 60) -> DataFrame:
    """Per route and service date: headways, bunched ones (< ``gap_s``), share."""
    return (headways.groupBy("route_id", "trip_start_date")
            .agg(F.count(F.lit(1)).alias("n_headways"),
                 F.sum((F.col("headway_s") < gap_s).cast("long")).alias("n_bunched"))
            .withColumn("bunched_share", F.col("n_bunched") / F.col("n_headways")))


def dwell_times(stops: DataFrame) -> DataFrame:
    """Predicted dwell (departure minus arrival) per stop, where a
    prediction has both times; negative values are kept."""
    ok = (F.col("arrival_time").isNotNull() & (F.col("arrival_time") != 0)
          & F.col("departure_time").isNotNull() & (F.col("departure_time") != 0) & non_empty("stop_id"))
    d = F.col("departure_time") - F.col("arrival_time")
    return (stops.where(ok).groupBy("stop_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(d).alias("mean_dwell"), F.max(d).alias("max_dwell")))


def consecutive_stop_pairs(stops: DataFrame, cols: list[str]) -> DataFrame:
    """Pairs of rows of one trip row whose sequences are ``s`` and ``s + 1``
    (an equi-join on the trip key and sequence, so no window and no all-pairs
    blow-up).  Returns ``a_<c>`` and ``b_<c>`` for each column."""
    keep = list(dict.fromkeys(["trip_update_id", "stop_sequence", *cols]))
    a = stops.select(*[F.col(c).alias(f"a_{c}") for c in keep])
    b = stops.select(*[F.col(c).alias(f"b_{c}") for c in keep])
    return a.join(b, (F.col("a_trip_update_id") == F.col("b_trip_update_id"))
                  & (F.col("b_stop_sequence") == F.col("a_stop_sequence") + 1))


def segment_travel_times(arrival_stops: DataFrame) -> DataFrame:
    """Predicted running time between consecutive stops per ordered pair."""
    s = arrival_stops.where(non_empty("stop_id"))
    p = consecutive_stop_pairs(s, ["stop_id", "arrival_time"])
    t = F.col("b_arrival_time") - F.col("a_arrival_time")
    return (p.groupBy(F.col("a_stop_id").alias("from_stop"), F.col("b_stop_id").alias("to_stop"))
            .agg(F.count(F.lit(1)).alias("n_segments"), F.avg(t).alias("mean_travel_s"),
                 F.min(t).alias("min_travel_s")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the history tables registered under their own
# names) stating what the jobs above return; the tests compare against it.
# ---------------------------------------------------------------------------

ARRIVAL_ROWS_SQL = """
WITH s AS (SELECT DISTINCT * FROM stop_history WHERE arrival_time <> 0 AND arrival_delay IS NOT NULL),
a AS (SELECT s.*, t.trip_id AS t_trip_id, t.trip_start_date AS t_trip_start_date,
             t.route_id AS t_route_id, t.timestamp AS t_timestamp
      FROM s JOIN trip_history t ON s.trip_update_id = t.oid),
f AS (SELECT * FROM (SELECT a.*, row_number() OVER (PARTITION BY t_trip_id, t_trip_start_date, stop_sequence
                                                    ORDER BY cycle_id DESC, oid DESC) AS rn_final
                     FROM a WHERE t_trip_id IS NOT NULL AND t_trip_start_date IS NOT NULL) WHERE rn_final = 1)
"""

ROUTE_DELAY_DAILY_SQL = ARRIVAL_ROWS_SQL + """
SELECT t_trip_start_date AS trip_start_date, t_route_id AS route_id, count(*) AS n_predictions,
       avg(arrival_delay) AS mean_arrival_delay, max(arrival_delay) AS max_arrival_delay,
       count(DISTINCT t_trip_id) AS n_trips
FROM a WHERE t_trip_start_date <> '' AND t_route_id <> '' GROUP BY 1, 2
"""

STOP_DELAY_HOURLY_SQL = ARRIVAL_ROWS_SQL + """
SELECT stop_id, CAST(floor(((arrival_time + 3600) % 86400 + 86400) % 86400 / 3600) AS INTEGER) AS hour,
       count(*) AS n_predictions, avg(arrival_delay) AS mean_arrival_delay
FROM a WHERE stop_id <> '' GROUP BY 1, 2
"""

ON_TIME_PERFORMANCE_SQL = ARRIVAL_ROWS_SQL + """
SELECT t_trip_start_date AS trip_start_date, t_route_id AS route_id, count(*) AS n_visits,
       sum(CASE WHEN arrival_delay BETWEEN -60 AND 300 THEN 1 ELSE 0 END) AS n_on_time,
       sum(CASE WHEN arrival_delay BETWEEN -60 AND 300 THEN 1 ELSE 0 END) / count(*) AS on_time_share
FROM f WHERE t_route_id IS NOT NULL GROUP BY 1, 2
"""

PREDICTION_ERROR_BY_HORIZON_SQL = ARRIVAL_ROWS_SQL + """,
e AS (SELECT a.arrival_time - f.arrival_time AS error, f.arrival_time - epoch(a.t_timestamp) AS horizon
      FROM a JOIN f ON a.t_trip_id = f.t_trip_id AND a.t_trip_start_date = f.t_trip_start_date
                   AND a.stop_sequence IS NOT DISTINCT FROM f.stop_sequence
      WHERE a.oid <> f.oid AND a.t_timestamp >= TIMESTAMP '2000-01-01')
SELECT CAST(5 * floor(horizon / 300) AS INTEGER) AS horizon_min, count(*) AS n_predictions,
       avg(abs(error)) AS mean_abs_error, avg(error) AS mean_error
FROM e WHERE horizon >= 0 GROUP BY 1
"""

DELAY_PERCENTILES_SQL = ARRIVAL_ROWS_SQL + """,
r AS (SELECT t_route_id AS route_id, arrival_delay,
             row_number() OVER (PARTITION BY t_route_id ORDER BY arrival_delay) AS rk,
             count(*) OVER (PARTITION BY t_route_id) AS n
      FROM a WHERE t_route_id IS NOT NULL)
SELECT route_id, max(n) AS n_predictions,
       min(arrival_delay) FILTER (WHERE rk >= (n * 50 + 99) // 100) AS p50,
       min(arrival_delay) FILTER (WHERE rk >= (n * 90 + 99) // 100) AS p90,
       min(arrival_delay) FILTER (WHERE rk >= (n * 99 + 99) // 100) AS p99
FROM r GROUP BY 1
"""

HEADWAYS_AT_STOP_SQL = ARRIVAL_ROWS_SQL + """,
h AS (SELECT stop_id, t_route_id AS route_id, t_trip_id AS trip_id, t_trip_start_date AS trip_start_date,
             stop_sequence, arrival_time,
             arrival_time - lag(arrival_time) OVER (PARTITION BY stop_id, t_route_id
                 ORDER BY arrival_time, t_trip_id, t_trip_start_date, stop_sequence) AS headway_s
      FROM f WHERE stop_id <> '' AND t_route_id <> '' AND stop_sequence IS NOT NULL)
SELECT * FROM h WHERE headway_s IS NOT NULL
"""

TRIP_DELAY_TREND_SQL = ARRIVAL_ROWS_SQL + """,
c AS (SELECT trip_id, trip_start_date, cycle_id, current_delay
      FROM (SELECT t_trip_id AS trip_id, t_trip_start_date AS trip_start_date, cycle_id,
                   arrival_delay AS current_delay,
                   row_number() OVER (PARTITION BY t_trip_id, t_trip_start_date, cycle_id
                                      ORDER BY stop_sequence NULLS LAST, oid) AS rn
            FROM a WHERE t_trip_id IS NOT NULL AND t_trip_start_date IS NOT NULL) WHERE rn = 1)
SELECT trip_id, trip_start_date, cycle_id, current_delay,
       current_delay - lag(current_delay) OVER (PARTITION BY trip_id, trip_start_date ORDER BY cycle_id) AS change
FROM c
"""

DWELL_TIMES_SQL = """
WITH s AS (SELECT DISTINCT * FROM stop_history)
SELECT stop_id, count(*) AS n_rows, avg(departure_time - arrival_time) AS mean_dwell,
       max(departure_time - arrival_time) AS max_dwell
FROM s WHERE arrival_time <> 0 AND departure_time <> 0 AND stop_id <> '' GROUP BY 1
"""

SEGMENT_TRAVEL_TIMES_SQL = """
WITH s AS (SELECT DISTINCT * FROM stop_history WHERE arrival_time <> 0 AND stop_id <> '')
SELECT a.stop_id AS from_stop, b.stop_id AS to_stop, count(*) AS n_segments,
       avg(b.arrival_time - a.arrival_time) AS mean_travel_s, min(b.arrival_time - a.arrival_time) AS min_travel_s
FROM s a JOIN s b ON a.trip_update_id = b.trip_update_id AND b.stop_sequence = a.stop_sequence + 1
GROUP BY 1, 2
"""

DELAY_ZSCORE_ANOMALIES_SQL = ARRIVAL_ROWS_SQL + """,
r AS (SELECT oid, t_route_id AS route_id, arrival_delay,
             CAST(floor(((arrival_time + 3600) % 86400 + 86400) % 86400 / 3600) AS INTEGER) AS hour FROM a WHERE t_route_id IS NOT NULL),
g AS (SELECT route_id, hour, avg(arrival_delay) AS mu, stddev_pop(arrival_delay) AS sd FROM r GROUP BY 1, 2)
SELECT oid, route_id, hour, arrival_delay, (arrival_delay - mu) / sd AS zscore
FROM r JOIN g USING (route_id, hour) WHERE sd > 0 AND abs(arrival_delay - mu) > 3 * sd
"""

BUNCHING_EVENTS_SQL = f"""
SELECT route_id, trip_start_date, count(*) AS n_headways, count(*) FILTER (WHERE headway_s < 60) AS n_bunched,
       count(*) FILTER (WHERE headway_s < 60) / count(*) AS bunched_share
FROM ({HEADWAYS_AT_STOP_SQL}) GROUP BY 1, 2
"""

EXCESS_WAITING_TIME_SQL = ARRIVAL_ROWS_SQL + """,
v AS (SELECT t_trip_start_date AS trip_start_date, t_route_id AS route_id, stop_id, arrival_time AS a, arrival_time - arrival_delay AS p
      FROM f WHERE stop_id <> '' AND t_route_id <> '' AND stop_sequence IS NOT NULL),
g AS (SELECT trip_start_date, route_id, a - lag(a) OVER (PARTITION BY trip_start_date, route_id, stop_id ORDER BY a) AS ga,
             p - lag(p) OVER (PARTITION BY trip_start_date, route_id, stop_id ORDER BY p) AS gp FROM v),
w AS (SELECT trip_start_date, route_id, count(ga) AS n_gaps, sum(ga * ga) / nullif(2 * sum(ga), 0) AS actual_wait_s,
             sum(gp * gp) / nullif(2 * sum(gp), 0) AS planned_wait_s FROM g GROUP BY 1, 2)
SELECT *, actual_wait_s - planned_wait_s AS excess_wait_s FROM w WHERE n_gaps > 0
"""

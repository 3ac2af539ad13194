"""Trip-level views, parent-child joins and data-quality checks over the
loaded history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.columns import cycle_epoch, from_2000, local_hour, non_empty, ntz_epoch
from transitlake.operators.sequences import fill_forward, with_previous
from transitlake.sources.history import distinct_rows


def trip_stops_join(trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Each trip row with its stop predictions; trips without stops keep one
    row with NULL stop columns; orphan stops do not appear."""
    t = trips.select(F.col("oid").alias("trip_oid"), "trip_id", "route_id", "cycle_id")
    s = stops.select(F.col("trip_update_id").alias("trip_oid"), F.col("oid").alias("stop_oid"),
                     "stop_sequence", "stop_id", "arrival_delay", "arrival_time")
    return t.join(s, "trip_oid", "left")


def alert_targets_join(alerts: DataFrame, selectors: DataFrame) -> DataFrame:
    """Each alert row with the agencies, routes, stops and trips it informs;
    alerts without selectors keep one row with NULL selector columns."""
    a = alerts.select(F.col("oid").alias("alert_oid"), "id_entity", "cause", "effect", "cycle_id")
    s = selectors.select(F.col("alert_id").alias("alert_oid"), F.col("oid").alias("selector_oid"),
                         "agency_id", "route_id", "stop_id", "trip_id")
    return a.join(s, "alert_oid", "left")


def latest_trip_state(trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Per trip (trip_id, start date): its most recently loaded row (largest
    cycle, then oid; not the latest header time, which can be stale) and
    how many stop predictions that row carries."""
    cols = ["oid", "cycle_id", "route_id", "schedule_relationship", "vehicle_id"]
    latest = (trips.where(F.col("trip_id").isNotNull() & F.col("trip_start_date").isNotNull())
              .groupBy("trip_id", "trip_start_date")
              .agg(F.max_by(F.struct(*cols), F.struct("cycle_id", "oid")).alias("r"))
              .select("trip_id", "trip_start_date", *[F.col(f"r.{c}").alias(c) for c in cols]))
    n = stops.groupBy(F.col("trip_update_id").alias("oid")).agg(F.count(F.lit(1)).alias("n_stops"))
    return (latest.join(n, "oid", "left")
            .select("trip_id", "trip_start_date", "oid", "cycle_id", "route_id", "schedule_relationship",
                    "vehicle_id", F.coalesce(F.col("n_stops"), F.lit(0)).alias("n_stops")))


def trip_relationship_daily(trips: DataFrame) -> DataFrame:
    """Distinct trips per service date, route and schedule relationship."""
    return (trips.where(F.col("trip_id").isNotNull() & F.col("trip_start_date").isNotNull()
                        & F.col("route_id").isNotNull() & F.col("schedule_relationship").isNotNull())
            .groupBy("trip_start_date", "route_id", "schedule_relationship")
            .agg(F.countDistinct("trip_id").alias("n_trips")))


def service_day_summary(trips: DataFrame, stops: DataFrame) -> DataFrame:
    """One line per service date: trips, routes, vehicles, stop rows and
    canceled trips."""
    t = trips.where(F.col("trip_start_date").isNotNull())
    per_date = t.groupBy("trip_start_date").agg(
        F.countDistinct("trip_id").alias("n_trips"),
        F.countDistinct(F.when(non_empty("route_id"), F.col("route_id"))).alias("n_routes"),
        F.countDistinct(F.when(non_empty("vehicle_id"), F.col("vehicle_id"))).alias("n_vehicles"),
        F.countDistinct(F.when(F.col("schedule_relationship") == "CANCELED", F.col("trip_id")))
        .alias("n_canceled"))
    per_trip_row = stops.groupBy("trip_update_id").agg(F.count(F.lit(1)).alias("n"))
    stop_rows = (t.select(F.col("oid").alias("trip_update_id"), "trip_start_date")
                 .join(per_trip_row, "trip_update_id")
                 .groupBy("trip_start_date").agg(F.sum("n").alias("n_stop_rows")))
    return (per_date.join(stop_rows, "trip_start_date", "left")
            .select("trip_start_date", "n_trips", "n_routes", "n_vehicles",
                    F.coalesce(F.col("n_stop_rows"), F.lit(0)).cast("bigint").alias("n_stop_rows"),
                    "n_canceled"))


def busiest_stops_topk(trips: DataFrame, stops: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` stops per service date by distinct trips predicted to call.

    The ``row_number() <= k`` filter lets Spark cut each date to ``k`` rows
    before the final shuffle (window group limit).
    """
    t = trips.select(F.col("oid").alias("trip_update_id"), "trip_id", "trip_start_date")
    s = stops.select("trip_update_id", "stop_id").where(non_empty("stop_id"))
    counts = (s.join(t, "trip_update_id")
              .where(F.col("trip_id").isNotNull() & F.col("trip_start_date").isNotNull())
              .groupBy("trip_start_date", "stop_id").agg(F.countDistinct("trip_id").alias("n_trips")))
    w = Window.partitionBy("trip_start_date").orderBy(F.col("n_trips").desc(), F.col("stop_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("trip_start_date", "rank", "stop_id", "n_trips"))


def route_hour_rollup(trips: DataFrame) -> DataFrame:
    """Trip rows and distinct trips by service date, route and local hour,
    with subtotals per (date, route), per date and overall."""
    t = (trips.where(from_2000("timestamp"))
         .select("trip_start_date", "route_id", local_hour(ntz_epoch("timestamp")).alias("hour"), "trip_id"))
    r = t.rollup("trip_start_date", "route_id", "hour").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("trip_id").alias("n_trips"))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)
    return r.select(level.cast("int").alias("level"), "trip_start_date", "route_id", "hour", "n_rows", "n_trips")


def stop_sequence_gaps(stops: DataFrame) -> DataFrame:
    """Trip rows whose stop sequences repeat or skip numbers."""
    s = stops.where(F.col("stop_sequence").isNotNull() & F.col("trip_update_id").isNotNull())
    g = s.groupBy("trip_update_id").agg(
        F.count(F.lit(1)).alias("n_stops"), F.min("stop_sequence").alias("min_seq"),
        F.max("stop_sequence").alias("max_seq"), F.countDistinct("stop_sequence").alias("n_distinct"))
    return (g.select("trip_update_id", "n_stops", "min_seq", "max_seq",
                     (F.col("n_distinct") < F.col("n_stops")).alias("repeated"),
                     (F.col("max_seq") - F.col("min_seq") + 1 > F.col("n_distinct")).alias("gapped"))
            .where(F.col("repeated") | F.col("gapped")))


def orphan_children(trips: DataFrame, stops: DataFrame, alerts: DataFrame, selectors: DataFrame) -> DataFrame:
    """Stop rows without their trip row and selectors without their alert.

    ``stops`` may hold copies of a row.  Only orphans are looked through for copies, which
    are few, not the whole history."""
    def orphans(child, fk, parent, name):
        p = parent.select(F.col("oid").alias(fk))
        return (child.join(p, fk, "left_anti")
                .select(F.lit(name).alias("table_name"), "oid", F.col(fk).alias("parent_id"), "cycle_id"))
    return (distinct_rows(orphans(stops, "trip_update_id", trips, "stop_history"))
            .unionByName(orphans(selectors, "alert_id", alerts, "selector_history")))


def stale_snapshots(tables: dict[str, DataFrame], max_lag_s: int = 300) -> DataFrame:
    """Cycles whose snapshot header time lags the fetch minute by more than
    ``max_lag_s`` (headers without time read as 1970 and are included)."""
    out = None
    for name, df in tables.items():
        g = (df.where(F.col("timestamp").isNotNull()).groupBy("cycle_id")
             .agg(F.min("timestamp").alias("timestamp"))
             .select(F.lit(name).alias("table_name"), "cycle_id", "timestamp",
                     (cycle_epoch("cycle_id") - ntz_epoch("timestamp")).alias("lag_seconds"))
             .where(F.col("lag_seconds") > max_lag_s))
        out = g if out is None else out.unionByName(g)
    return out


def vanished_trips(trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Trips that the feed stopped reporting while stops still lay ahead, unless they
    were canceled or deleted: how many stops were left after the first cycle without
    them, and when the last of these was due.  A trip that returns hasn't vanished."""
    cycles = with_previous(trips.select("cycle_id").distinct(), [], ["cycle_id"], F.floor(F.col("cycle_id") / 1_000_000), ["cycle_id"])
    following = cycles.where("prev_cycle_id is not null").select(F.col("prev_cycle_id").alias("last_cycle"), F.col("cycle_id").alias("next_cycle"))
    ended = F.coalesce(F.col("schedule_relationship").isin("CANCELED", "DELETED"), F.lit(False))
    last = (trips.where(non_empty("trip_id") & non_empty("trip_start_date"))
            .groupBy("trip_id", "trip_start_date", "cycle_id").agg(F.collect_list("oid").alias("rows"), F.max(ended).alias("ended"))
            .groupBy("trip_id", "trip_start_date").agg(F.max_by(F.struct(F.col("cycle_id").alias("last_cycle"), "rows", "ended"), "cycle_id").alias("r"))
            .select("trip_id", "trip_start_date", "r.*").where(~F.col("ended")))
    ahead = last.join(following, "last_cycle").withColumn("trip_update_id", F.explode("rows")).drop("rows", "ended").join(
        stops.select("trip_update_id", "stop_sequence", "arrival_time"), "trip_update_id").where(F.col("arrival_time") > cycle_epoch("next_cycle"))
    return ahead.groupBy("trip_id", "trip_start_date", "last_cycle", "next_cycle").agg(
        F.countDistinct("stop_sequence").alias("stops_left"), F.max("arrival_time").alias("last_arrival"))


def trip_vehicle_consistency(trips: DataFrame, positions: DataFrame) -> DataFrame:
    """Per cycle and trip: trip rows without a position report
    (``no_position``, canceled trips excluded), reports without a trip row
    (``no_trip``), and disagreeing vehicle sets (``vehicle_mismatch``)."""
    key = ["cycle_id", "trip_id", "trip_start_date"]
    veh = F.when(non_empty("vehicle_id"), F.col("vehicle_id"))
    t = (trips.where(non_empty("trip_id")).groupBy(*key)
         .agg(F.max((F.coalesce(F.col("schedule_relationship"), F.lit("")) != "CANCELED").cast("int"))
              .alias("live"),
              F.array_sort(F.collect_set(veh)).alias("tv")))
    p = (positions.where(non_empty("trip_id")).groupBy(*key)
         .agg(F.array_sort(F.collect_set(veh)).alias("pv")))
    # Grouping, unlike a join, takes a missing start date for equal to another.
    none = F.lit(None).cast("array<string>")
    j = (t.withColumn("pv", none).unionByName(p.withColumns({"live": F.lit(None).cast("int"), "tv": none}))
         .groupBy(*key).agg(F.max("live").alias("live"), F.max("tv").alias("tv"), F.max("pv").alias("pv")))
    issue = (F.when(F.col("pv").isNull() & (F.col("live") == 1), "no_position")
             .when(F.col("tv").isNull(), "no_trip")
             .when(F.col("pv").isNotNull() & (F.col("tv") != F.col("pv")), "vehicle_mismatch"))
    return j.select(*key, issue.alias("issue")).where(F.col("issue").isNotNull())


def trip_vehicle_asof(trips: DataFrame, positions: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Each trip row with its vehicle's latest position at or before the trip
    snapshot time (ties: larger oid); NULL position when there is none.

    An as-of join as one ordered pass: trip and position rows are unioned
    per vehicle and the last position is carried forward in time order.  The
    pass is split into hour buckets stitched exactly (see ``sequences``), so a
    busy vehicle id does not serialise the job.
    """
    trip_key, key = (df.schema["oid"].dataType.simpleString() for df in (trips, positions))
    t = (trips.where(non_empty("vehicle_id") & from_2000("timestamp"))
         .select("vehicle_id", F.col("timestamp").alias("ts"), F.lit(1).alias("kind"),
                 F.col("oid").alias("trip_oid"), F.lit(None).cast(key).alias("oid"),
                 F.lit(None).cast(f"struct<oid:{key},ts:timestamp_ntz,lat:double,lon:double>").alias("pos")))
    p = (positions.where(non_empty("vehicle_id") & F.col("timestamp").isNotNull()
                         & ~((F.col("position_latitude") == 0) & (F.col("position_longitude") == 0)))
         .select("vehicle_id", F.col("timestamp").alias("ts"), F.lit(0).alias("kind"),
                 F.lit(None).cast(trip_key).alias("trip_oid"), "oid",
                 F.struct(F.col("oid"), F.col("timestamp").alias("ts"),
                          F.col("position_latitude").alias("lat"),
                          F.col("position_longitude").alias("lon")).alias("pos")))
    u = t.unionByName(p)
    bucket = F.floor(ntz_epoch("ts") / bucket_s)
    f = fill_forward(u, ["vehicle_id"], ["ts", "kind", "oid"], bucket, "pos", "last_pos")
    return (f.where(F.col("kind") == 1)
            .select("trip_oid", F.col("last_pos.oid").alias("position_oid"),
                    (ntz_epoch("ts") - ntz_epoch(F.col("last_pos.ts"))).alias("lag_s"),
                    F.col("last_pos.lat").alias("position_latitude"),
                    F.col("last_pos.lon").alias("position_longitude")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above; the tests compare against it.
# ---------------------------------------------------------------------------

TRIP_STOPS_JOIN_SQL = """
SELECT t.oid AS trip_oid, t.trip_id, t.route_id, t.cycle_id, s.oid AS stop_oid, s.stop_sequence, s.stop_id,
       s.arrival_delay, s.arrival_time
FROM trip_history t LEFT JOIN (SELECT DISTINCT * FROM stop_history) s ON s.trip_update_id = t.oid
"""

ALERT_TARGETS_JOIN_SQL = """
SELECT a.oid AS alert_oid, a.id_entity, a.cause, a.effect, a.cycle_id, s.oid AS selector_oid, s.agency_id,
       s.route_id, s.stop_id, s.trip_id
FROM alert_history a LEFT JOIN selector_history s ON s.alert_id = a.oid
"""

LATEST_TRIP_STATE_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, trip_start_date
                                                       ORDER BY cycle_id DESC, oid DESC) AS rn
                          FROM trip_history WHERE trip_id IS NOT NULL AND trip_start_date IS NOT NULL)
           WHERE rn = 1),
n AS (SELECT trip_update_id, count(*) AS n FROM (SELECT DISTINCT * FROM stop_history) GROUP BY 1)
SELECT l.trip_id, l.trip_start_date, l.oid, l.cycle_id, l.route_id, l.schedule_relationship, l.vehicle_id,
       coalesce(n.n, 0) AS n_stops
FROM l LEFT JOIN n ON n.trip_update_id = l.oid
"""

TRIP_RELATIONSHIP_DAILY_SQL = """
SELECT trip_start_date, route_id, schedule_relationship, count(DISTINCT trip_id) AS n_trips
FROM trip_history
WHERE trip_id IS NOT NULL AND trip_start_date IS NOT NULL AND route_id IS NOT NULL
  AND schedule_relationship IS NOT NULL
GROUP BY 1, 2, 3
"""

SERVICE_DAY_SUMMARY_SQL = """
WITH t AS (SELECT * FROM trip_history WHERE trip_start_date IS NOT NULL),
n AS (SELECT trip_update_id, count(*) AS n FROM (SELECT DISTINCT * FROM stop_history) GROUP BY 1),
sr AS (SELECT t.trip_start_date, sum(n.n) AS n_stop_rows FROM t JOIN n ON n.trip_update_id = t.oid GROUP BY 1)
SELECT t.trip_start_date, count(DISTINCT trip_id) AS n_trips,
       count(DISTINCT CASE WHEN route_id <> '' THEN route_id END) AS n_routes,
       count(DISTINCT CASE WHEN vehicle_id <> '' THEN vehicle_id END) AS n_vehicles,
       coalesce(max(sr.n_stop_rows), 0) AS n_stop_rows,
       count(DISTINCT CASE WHEN schedule_relationship = 'CANCELED' THEN trip_id END) AS n_canceled
FROM t LEFT JOIN sr ON sr.trip_start_date = t.trip_start_date GROUP BY 1
"""

BUSIEST_STOPS_TOPK_SQL = """
WITH c AS (SELECT t.trip_start_date, s.stop_id, count(DISTINCT t.trip_id) AS n_trips
           FROM (SELECT DISTINCT * FROM stop_history) s JOIN trip_history t ON s.trip_update_id = t.oid
           WHERE s.stop_id <> '' AND t.trip_id IS NOT NULL AND t.trip_start_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY trip_start_date ORDER BY n_trips DESC, stop_id ASC) AS rank
      FROM c)
SELECT trip_start_date, CAST(rank AS INTEGER) AS rank, stop_id, n_trips FROM r WHERE rank <= 10
"""

STOP_SEQUENCE_GAPS_SQL = """
WITH g AS (SELECT trip_update_id, count(*) AS n_stops, min(stop_sequence) AS min_seq, max(stop_sequence) AS max_seq,
                  count(DISTINCT stop_sequence) AS nd
           FROM (SELECT DISTINCT * FROM stop_history)
           WHERE stop_sequence IS NOT NULL AND trip_update_id IS NOT NULL GROUP BY 1)
SELECT trip_update_id, n_stops, min_seq, max_seq, nd < n_stops AS repeated, max_seq - min_seq + 1 > nd AS gapped
FROM g WHERE nd < n_stops OR max_seq - min_seq + 1 > nd
"""

ORPHAN_CHILDREN_SQL = """
SELECT 'stop_history' AS table_name, oid, trip_update_id AS parent_id, cycle_id
FROM (SELECT DISTINCT * FROM stop_history) s
WHERE trip_update_id IS NULL OR trip_update_id NOT IN (SELECT oid FROM trip_history)
UNION ALL
SELECT 'selector_history', oid, alert_id, cycle_id FROM selector_history
WHERE alert_id IS NULL OR alert_id NOT IN (SELECT oid FROM alert_history)
"""

STALE_SNAPSHOTS_SQL = """
WITH u AS (SELECT 'trip_history' AS table_name, cycle_id, timestamp FROM trip_history
           UNION ALL SELECT 'alert_history', cycle_id, timestamp FROM alert_history
           UNION ALL SELECT 'position_history', cycle_id, timestamp FROM position_history),
m AS (SELECT table_name, cycle_id, min(timestamp) AS timestamp FROM u WHERE timestamp IS NOT NULL GROUP BY 1, 2)
SELECT table_name, cycle_id, timestamp,
       CAST(epoch(strptime(CAST(cycle_id AS VARCHAR), '%Y%m%d%H%M%S')) - epoch(timestamp) AS BIGINT) AS lag_seconds
FROM m WHERE epoch(strptime(CAST(cycle_id AS VARCHAR), '%Y%m%d%H%M%S')) - epoch(timestamp) > 300
"""

ROUTE_HOUR_ROLLUP_SQL = """
WITH t AS (SELECT trip_start_date, route_id,
                  CAST(floor(((epoch(timestamp) + 3600) % 86400) / 3600) AS INTEGER) AS hour, trip_id
           FROM trip_history WHERE timestamp >= TIMESTAMP '2000-01-01')
SELECT CAST(CASE grouping(trip_start_date, route_id, hour) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
            AS INTEGER) AS level,
       trip_start_date, route_id, hour, count(*) AS n_rows, count(DISTINCT trip_id) AS n_trips
FROM t GROUP BY ROLLUP (trip_start_date, route_id, hour)
"""

TRIP_VEHICLE_CONSISTENCY_SQL = """
WITH t AS (SELECT cycle_id, trip_id, coalesce(trip_start_date, '-') AS d, bool_or(schedule_relationship IS DISTINCT FROM 'CANCELED') AS live,
                  list_sort(list(DISTINCT vehicle_id) FILTER (WHERE vehicle_id <> '')) AS v
           FROM trip_history WHERE trip_id <> '' GROUP BY 1, 2, 3),
p AS (SELECT cycle_id, trip_id, coalesce(trip_start_date, '-') AS d, list_sort(list(DISTINCT vehicle_id) FILTER (WHERE vehicle_id <> '')) AS v
      FROM position_history WHERE trip_id <> '' GROUP BY 1, 2, 3)
SELECT cycle_id, trip_id, nullif(d, '-') AS trip_start_date,
       CASE WHEN p.c IS NULL THEN 'no_position' WHEN t.c IS NULL THEN 'no_trip' ELSE 'vehicle_mismatch' END AS issue
FROM (SELECT *, cycle_id AS c FROM t) t FULL JOIN (SELECT *, cycle_id AS c FROM p) p USING (cycle_id, trip_id, d)
WHERE p.c IS NULL AND live OR t.c IS NULL OR p.c IS NOT NULL AND t.c IS NOT NULL AND t.v IS DISTINCT FROM p.v
"""

TRIP_VEHICLE_ASOF_SQL = """
WITH p AS (SELECT DISTINCT oid, vehicle_id, timestamp, position_latitude, position_longitude FROM position_history
           WHERE vehicle_id <> '' AND timestamp IS NOT NULL AND NOT (position_latitude = 0 AND position_longitude = 0)),
l AS (SELECT vehicle_id, timestamp, max_by(p, oid) AS p FROM p GROUP BY 1, 2)
SELECT t.oid AS trip_oid, l.p.oid AS position_oid, epoch(t.timestamp) - epoch(l.p.timestamp) AS lag_s,
       l.p.position_latitude AS position_latitude, l.p.position_longitude AS position_longitude
FROM trip_history t ASOF LEFT JOIN l ON t.vehicle_id = l.vehicle_id AND t.timestamp >= l.timestamp
WHERE t.vehicle_id <> '' AND t.timestamp >= TIMESTAMP '2000-01-01'
"""

VANISHED_TRIPS_SQL = """
WITH t AS (SELECT * FROM trip_history WHERE trip_id <> '' AND trip_start_date <> ''),
l AS (SELECT trip_id, trip_start_date, max(cycle_id) AS last_cycle FROM t GROUP BY 1, 2),
n AS (SELECT l.*, (SELECT min(cycle_id) FROM trip_history h WHERE h.cycle_id > l.last_cycle) AS next_cycle FROM l),
r AS (SELECT n.*, t.oid, bool_or(coalesce(t.schedule_relationship IN ('CANCELED', 'DELETED'), false)) OVER (PARTITION BY trip_id, trip_start_date) AS ended
      FROM n JOIN t USING (trip_id, trip_start_date) WHERE t.cycle_id = n.last_cycle)
SELECT trip_id, trip_start_date, last_cycle, next_cycle, count(DISTINCT stop_sequence) AS stops_left, max(arrival_time) AS last_arrival
FROM r JOIN stop_history s ON s.trip_update_id = r.oid
WHERE NOT ended AND next_cycle IS NOT NULL AND arrival_time > epoch(strptime(CAST(next_cycle AS VARCHAR), '%Y%m%d%H%M%S'))
GROUP BY 1, 2, 3, 4
"""

"""Service-alert analytics over alert and selector history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.columns import from_2000, non_empty, ntz_epoch
from transitlake.functions.text import normalize, shingles, tokens
from transitlake.operators.sequences import running_count

CONTENT = ["start", "end", "cause", "effect", "url", "header_text", "description_text"]
MERGE_COLS = ["start", "end", "cause", "effect", "header_text"]


def latest_alert_rows(alerts: DataFrame, cols: list[str]) -> DataFrame:
    """Per alert (id_entity): its row with the largest cycle, then oid."""
    keep = list(dict.fromkeys(["cycle_id", "oid", *cols]))
    return (alerts.where(F.col("id_entity").isNotNull()).groupBy("id_entity")
            .agg(F.max_by(F.struct(*keep), F.struct("cycle_id", "oid")).alias("r"))
            .select("id_entity", *[F.col(f"r.{c}").alias(c) for c in keep]))


def alert_lifecycle(alerts: DataFrame) -> DataFrame:
    """Per alert: first and last cycle, cycles present, distinct contents
    (NULLs equal), and the header of its latest row."""
    a = alerts.where(F.col("id_entity").isNotNull())
    life = a.groupBy("id_entity").agg(
        F.min("cycle_id").alias("first_cycle"), F.max("cycle_id").alias("last_cycle"),
        F.countDistinct("cycle_id").alias("n_cycles"),
        F.countDistinct(F.struct(*CONTENT)).alias("n_versions"))
    latest = latest_alert_rows(a, ["header_text"]).select("id_entity", "header_text")
    return life.join(latest, "id_entity")


def cycle_ranks(cycles: DataFrame) -> DataFrame:
    """``(cycle_id, rank)``: 1-based rank of each distinct cycle, computed as
    per-day row numbers plus per-day offsets (no single-partition window over
    all cycles)."""
    d = cycles.select("cycle_id").distinct().withColumn("_one", F.lit(True))
    r = running_count(d, [], ["cycle_id"], F.floor(F.col("cycle_id") / 1000000), "_one", "rank")
    return r.select("cycle_id", "rank")


def alerts_current_state(alerts: DataFrame) -> DataFrame:
    """The current-alerts table after merging every cycle in order.

    Equivalent to merging cycle by cycle, computed in one
    pass: the final table holds the alerts of the newest cycle with that
    cycle's values; ``first_cycle`` is where the alert's latest unbroken run
    of cycles began (an alert missing from one cycle was deleted and
    re-entered).  Runs are found as gaps-and-islands on cycle ranks.
    """
    a = alerts.where(F.col("id_entity").isNotNull())
    ranks = cycle_ranks(a)
    last = a.agg(F.max("cycle_id").alias("cycle_id"))
    present = (a.select("id_entity", "cycle_id").distinct().join(ranks, "cycle_id")
               .withColumn("_one", F.lit(True)))
    numbered = running_count(present, ["id_entity"], ["cycle_id"],
                             F.floor(F.col("cycle_id") / 1000000), "_one", "_n")
    island = numbered.withColumn("_island", F.col("rank") - F.col("_n"))
    final_island = island.join(last, "cycle_id", "left_semi").select("id_entity", "_island")
    first = (island.join(final_island, ["id_entity", "_island"])
             .groupBy("id_entity").agg(F.min("cycle_id").alias("first_cycle")))
    vals = (a.join(last, "cycle_id", "left_semi").groupBy("id_entity", "cycle_id")
            .agg(F.max_by(F.struct(*MERGE_COLS), F.col("oid")).alias("r"))
            .select("id_entity", *[F.col(f"r.{c}").alias(c) for c in MERGE_COLS],
                    F.col("cycle_id").alias("updated_cycle")))
    return vals.join(first, "id_entity").select("id_entity", *MERGE_COLS, "first_cycle", "updated_cycle")


def merge_alerts(current: DataFrame, rows: DataFrame) -> DataFrame:
    """The current-alerts table after merging the alert rows of newer cycles.

    Works like merging cycle by cycle: new alerts are inserted, present ones take
    their new values, those missing from a cycle are deleted, and one that comes
    back starts anew.  Cycles that the table has seen change nothing.  ``current``
    has the columns of :func:`alerts_current_state` and may be empty.
    """
    seen = current.agg(F.max("updated_cycle")).first()[0]
    newer = rows if seen is None else rows.where(F.col("cycle_id") > seen)
    begin = newer.agg(F.min("cycle_id")).first()[0]
    if begin is None:
        return current
    # An alert that was there all along since the first newer cycle keeps its start.
    before = current.select("id_entity", F.col("first_cycle").alias("_since"))
    return alerts_current_state(newer).join(before, "id_entity", "left").select(
        "id_entity", *MERGE_COLS, F.when(F.col("first_cycle") == begin, F.coalesce("_since", "first_cycle"))
        .otherwise(F.col("first_cycle")).alias("first_cycle"), "updated_cycle")


def alert_active_trips(trips: DataFrame, alerts: DataFrame, selectors: DataFrame) -> DataFrame:
    """Trip rows running on a route under an active alert for that route at
    snapshot time (same cycle); one row per (trip row, alert row)."""
    t = (trips.where(non_empty("route_id") & from_2000("timestamp"))
         .select(F.col("oid").alias("trip_oid"), "cycle_id", "route_id", ntz_epoch("timestamp").alias("t")))
    s = (selectors.where(non_empty("route_id"))
         .select(F.col("alert_id").alias("alert_oid"), "route_id").distinct())
    a = alerts.select(F.col("oid").alias("alert_oid"), "cycle_id", "start", "end", "cause", "effect")
    targets = a.join(s, "alert_oid")
    active = (F.col("start") <= F.col("t")) & ((F.col("end") == 0) | (F.col("t") < F.col("end")))
    return (t.join(targets, ["cycle_id", "route_id"]).where(active)
            .select("trip_oid", "alert_oid", "route_id", "cause", "effect"))


def alert_delay_impact(arrivals: DataFrame, trips: DataFrame, alerts: DataFrame, selectors: DataFrame) -> DataFrame:
    """Mean arrival delay per route and alert effect, beside that of the route's trip
    rows without any alert.  ``arrivals`` are stop rows with an arrival and its delay.
    Each row counts once for an effect, however many alerts have it."""
    effects = alert_active_trips(trips, alerts, selectors).groupBy("trip_oid").agg(F.collect_set("effect").alias("effects"))
    sums = arrivals.groupBy(F.col("trip_update_id").alias("trip_oid")).agg(F.count("*").alias("n"), F.sum("arrival_delay").alias("total"))
    rows = (trips.where(non_empty("route_id") & from_2000("timestamp")).select(F.col("oid").alias("trip_oid"), "route_id")
            .join(sums, "trip_oid").join(effects, "trip_oid", "left"))
    # A clear row has no effects at all, so it stands apart from one whose alerts name none.
    states = F.when(F.col("effects").isNull(), F.array(F.struct(F.lit(True).alias("clear"), F.lit(None).cast("string").alias("effect")))).otherwise(
        F.transform("effects", lambda e: F.struct(F.lit(False).alias("clear"), e.alias("effect"))))
    means = rows.select("route_id", "n", "total", F.inline(states)).groupBy("route_id", "clear", "effect").agg(
        F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean"))
    under = means.where("not clear").select("route_id", "effect", F.col("n").alias("n_under"), F.col("mean").alias("mean_delay_under"))
    clear = means.where("clear").select("route_id", F.col("n").alias("n_clear"), F.col("mean").alias("mean_delay_clear"))
    return under.join(clear, "route_id", "left").fillna(0, ["n_clear"])


def alert_route_minutes_daily(alerts: DataFrame, selectors: DataFrame,
                              first_day: dt.date = dt.date(2024, 2, 26),
                              last_day: dt.date = dt.date(2024, 3, 10),
                              offset_s: int = 3600) -> DataFrame:
    """Minutes per local day (UTC+1) each route was under at least one active
    alert; overlapping alerts are merged first, so time is never counted
    twice.  An ``end`` of 0 means open-ended."""
    lo_epoch = int(dt.datetime(first_day.year, first_day.month, first_day.day,
                               tzinfo=dt.timezone.utc).timestamp()) - offset_s
    hi_epoch = lo_epoch + ((last_day - first_day).days + 1) * 86400
    iv = (alerts.join(selectors.where(non_empty("route_id")).select(F.col("alert_id").alias("oid"), "route_id"),
                      "oid")
          .where(F.col("start").isNotNull())
          .select("route_id", F.greatest("start", F.lit(lo_epoch)).alias("s"),
                  F.least(F.when(F.col("end") == 0, F.lit(hi_epoch)).otherwise(F.col("end")),
                          F.lit(hi_epoch)).alias("e"))
          .where(F.col("e") > F.col("s")).distinct())
    w = Window.partitionBy("route_id").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    flagged = iv.withColumn("_reach", F.max("e").over(w)).withColumn(
        "_new", F.col("_reach").isNull() | (F.col("s") > F.col("_reach")))
    wg = Window.partitionBy("route_id").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, 0)
    merged = (flagged.withColumn("_g", F.sum(F.col("_new").cast("int")).over(wg))
              .groupBy("route_id", "_g").agg(F.min("s").alias("s"), F.max("e").alias("e")))

    def day_start(i):
        return F.lit(lo_epoch) + i * 86400

    first_i = F.floor((F.col("s") - lo_epoch) / 86400)
    last_i = F.floor((F.col("e") - 1 - lo_epoch) / 86400)
    days = merged.select("route_id", "s", "e", F.explode(F.sequence(first_i, last_i)).alias("i"))
    overlap = (F.least(F.col("e"), day_start(F.col("i") + 1)) - F.greatest(F.col("s"), day_start(F.col("i"))))
    return (days.select("route_id", F.date_add(F.lit(first_day), F.col("i").cast("int")).alias("day"),
                        overlap.alias("sec"))
            .groupBy("route_id", "day").agg((F.sum("sec") / 60.0).alias("minutes"))
            .where(F.col("minutes") > 0))


def alert_cause_effect_cube(alerts: DataFrame) -> DataFrame:
    """Distinct alerts per cause, per effect, per pair and overall."""
    a = alerts.where(F.col("id_entity").isNotNull() & F.col("cause").isNotNull() & F.col("effect").isNotNull())
    return (a.cube("cause", "effect")
            .agg(F.grouping_id().cast("int").alias("grouping_id"), F.countDistinct("id_entity").alias("n_alerts"))
            .select("grouping_id", "cause", "effect", "n_alerts"))


SEARCH_TERMS = ("lavori", "sciopero", "deviazione", "fermata")


def alert_text_search(alerts: DataFrame, terms: tuple[str, ...] = SEARCH_TERMS) -> DataFrame:
    """Whole-token hits of each search term in an alert's current header and
    description, ignoring case and accents."""
    latest = latest_alert_rows(alerts, ["header_text", "description_text"])
    norm = latest.select("id_entity", normalize("header_text", True).alias("h"),
                         normalize("description_text", True).alias("d"))
    toks = norm.select("id_entity", F.concat(tokens("h"), tokens("d")).alias("tok"))
    t = F.array(*[F.lit(x) for x in terms])
    return (toks.select("id_entity", F.explode(F.filter("tok", lambda x: F.array_contains(t, x))).alias("term"))
            .groupBy("id_entity", "term").agg(F.count(F.lit(1)).cast("int").alias("hits")))


def alert_text_near_duplicates(alerts: DataFrame, min_jaccard: float = 0.8, num_hashes: int = 256,
                               band_rows: int = 8, seed: int = 7) -> DataFrame:
    """Pairs of distinct alerts whose current descriptions are near copies.

    Shingle sets (3 tokens) are compared with MinHash LSH: ``num_hashes``
    hash minima split into bands of ``band_rows``; alerts sharing a band
    become candidates, which are verified with their exact Jaccard similarity
    (pairs at or above ``min_jaccard`` are kept).  Identical shingle sets are
    grouped first, so exact copies collapse to one candidate text.  With 32
    bands of 8 hashes a pair at 0.9 is missed about once in 10^8, and 12 % of
    pairs at 0.5 become candidates.
    """
    latest = latest_alert_rows(alerts, ["description_text"]).where(F.col("description_text").isNotNull())
    norm = latest.select("id_entity", normalize("description_text").alias("t"))
    sh = norm.select("id_entity", F.array_sort(shingles(tokens("t"))).alias("sh"))
    sh = sh.withColumn("text_key", F.sha2(F.array_join("sh", "\u0001"), 256))
    texts = sh.groupBy("text_key").agg(F.first("sh").alias("sh"))
    hashed = texts.select("text_key", "sh", F.transform("sh", lambda x: F.xxhash64(x)).alias("h"))
    seeds = F.array(*[F.lit((seed * 1000003 + i) * 2654435761 % (2 ** 31)) for i in range(num_hashes)])
    sig = hashed.select("text_key", "sh", F.transform(
        seeds, lambda s: F.array_min(F.transform("h", lambda h: F.xxhash64(h, s)))).alias("sig"))
    n_bands = num_hashes // band_rows
    bands = sig.select("text_key", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(n_bands - 1)),
        lambda b: F.xxhash64(F.slice("sig", b * band_rows + 1, band_rows)))).alias("band", "bucket"))
    a, b = bands.alias("a"), bands.alias("b")
    cand = (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
                   & (F.col("a.text_key") < F.col("b.text_key")))
            .select(F.col("a.text_key").alias("ka"), F.col("b.text_key").alias("kb")).distinct())
    s1 = texts.select(F.col("text_key").alias("ka"), F.col("sh").alias("sa"))
    s2 = texts.select(F.col("text_key").alias("kb"), F.col("sh").alias("sb"))
    jac = (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).cast("double")
    similar = (cand.join(s1, "ka").join(s2, "kb").select("ka", "kb", jac.alias("jaccard"))
               .where(F.col("jaccard") >= min_jaccard))
    # pairs of texts, both orders, plus identical texts (jaccard 1)
    text_pairs = (similar.unionByName(similar.select(F.col("kb").alias("ka"), F.col("ka").alias("kb"), "jaccard"))
                  .unionByName(texts.select(F.col("text_key").alias("ka"), F.col("text_key").alias("kb"),
                                            F.lit(1.0).alias("jaccard"))))
    ida = sh.select(F.col("id_entity").alias("id_a"), F.col("text_key").alias("ka"))
    idb = sh.select(F.col("id_entity").alias("id_b"), F.col("text_key").alias("kb"))
    return (text_pairs.join(ida, "ka").join(idb, "kb").where(F.col("id_a") < F.col("id_b"))
            .select("id_a", "id_b", "jaccard"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above; the tests compare against it.
# ---------------------------------------------------------------------------

ALERT_LIFECYCLE_SQL = """
WITH a AS (SELECT * FROM alert_history WHERE id_entity IS NOT NULL),
l AS (SELECT id_entity, header_text FROM (SELECT *, row_number() OVER (PARTITION BY id_entity
                                                   ORDER BY cycle_id DESC, oid DESC) AS rn FROM a) WHERE rn = 1),
v AS (SELECT id_entity, count(*) AS n_versions
      FROM (SELECT DISTINCT id_entity, start, "end", cause, effect, url, header_text, description_text FROM a)
      GROUP BY 1)
SELECT a.id_entity, min(cycle_id) AS first_cycle, max(cycle_id) AS last_cycle,
       count(DISTINCT cycle_id) AS n_cycles, max(v.n_versions) AS n_versions, max(l.header_text) AS header_text
FROM a JOIN v USING (id_entity) JOIN l USING (id_entity) GROUP BY 1
"""

ALERT_CAUSE_EFFECT_CUBE_SQL = """
SELECT CAST(grouping(cause, effect) AS INTEGER) AS grouping_id, cause, effect, count(DISTINCT id_entity) AS n_alerts
FROM alert_history WHERE id_entity IS NOT NULL AND cause IS NOT NULL AND effect IS NOT NULL
GROUP BY CUBE (cause, effect)
"""

ALERT_ACTIVE_TRIPS_SQL = """
SELECT DISTINCT t.oid AS trip_oid, a.oid AS alert_oid, t.route_id, a.cause, a.effect
FROM trip_history t
JOIN alert_history a ON a.cycle_id = t.cycle_id
JOIN selector_history s ON s.alert_id = a.oid AND s.route_id = t.route_id
WHERE t.route_id <> '' AND t.timestamp >= TIMESTAMP '2000-01-01'
  AND a.start <= epoch(t.timestamp) AND (a."end" = 0 OR epoch(t.timestamp) < a."end")
"""

ALERTS_CURRENT_SQL = """
WITH a AS (SELECT * FROM alert_history WHERE id_entity IS NOT NULL),
c AS (SELECT cycle_id, row_number() OVER (ORDER BY cycle_id) AS rank FROM (SELECT DISTINCT cycle_id FROM a)),
i AS (SELECT id_entity, cycle_id, rank - row_number() OVER (PARTITION BY id_entity ORDER BY cycle_id) AS island
      FROM (SELECT DISTINCT id_entity, cycle_id FROM a) JOIN c USING (cycle_id)),
f AS (SELECT id_entity, min(cycle_id) AS first_cycle, max(cycle_id) AS updated_cycle FROM i GROUP BY id_entity, island)
SELECT a.id_entity, start, "end", cause, effect, header_text, first_cycle, updated_cycle
FROM a JOIN f ON a.id_entity = f.id_entity AND a.cycle_id = f.updated_cycle
WHERE updated_cycle = (SELECT max(cycle_id) FROM a)
QUALIFY row_number() OVER (PARTITION BY a.id_entity ORDER BY oid DESC) = 1
"""

ALERT_DELAY_IMPACT_SQL = f"""
WITH p AS ({ALERT_ACTIVE_TRIPS_SQL}),
r AS (SELECT t.oid, t.route_id, s.arrival_delay AS d
      FROM (SELECT DISTINCT oid, trip_update_id, arrival_delay FROM stop_history WHERE arrival_time <> 0 AND arrival_delay IS NOT NULL) s
      JOIN trip_history t ON s.trip_update_id = t.oid WHERE t.route_id <> '' AND t.timestamp >= TIMESTAMP '2000-01-01'),
c AS (SELECT route_id, count(*) AS n_clear, avg(d) AS mean_delay_clear FROM r WHERE oid NOT IN (SELECT trip_oid FROM p) GROUP BY 1),
u AS (SELECT r.route_id, e.effect, count(*) AS n_under, avg(d) AS mean_delay_under
      FROM r JOIN (SELECT DISTINCT trip_oid, effect FROM p WHERE effect IS NOT NULL) e ON e.trip_oid = r.oid GROUP BY 1, 2)
SELECT u.*, coalesce(n_clear, 0) AS n_clear, mean_delay_clear FROM u LEFT JOIN c USING (route_id)
"""

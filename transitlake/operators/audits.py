"""Questions to the loader's audit: how long loads take, and whether the stored
history still holds what was loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.columns import cycle_epoch, cycle_time


def cycle_load_latency(audit: DataFrame, late_s: int = 60) -> DataFrame:
    """Seconds from a cycle's fetch minute to its first audit row, per hour of the
    fetch minute.  Cycles without a load time count in ``n_cycles`` only."""
    cycles = audit.groupBy("cycle_id").agg(F.min("loaded_at").alias("loaded_at"))
    latency = (F.unix_micros("loaded_at") - cycle_epoch("cycle_id") * 1_000_000) / 1_000_000
    hour = F.date_trunc("hour", cycle_time("cycle_id")).cast("timestamp_ntz")
    return cycles.select(hour.alias("hour"), latency.alias("s")).groupBy("hour").agg(
        F.count("*").alias("n_cycles"), F.avg("s").alias("mean_latency_s"), F.max("s").alias("max_latency_s"),
        F.count(F.when(F.col("s") > late_s, 1)).alias("n_late"))


CYCLE_LOAD_LATENCY_SQL = """
WITH c AS (SELECT cycle_id, min(loaded_at) AS first FROM load_audit GROUP BY 1),
l AS (SELECT strptime(CAST(cycle_id AS VARCHAR), '%Y%m%d%H%M%S') AS fetched, epoch_us(first) AS us FROM c),
s AS (SELECT date_trunc('hour', fetched) AS hour, (us - epoch_us(fetched)) / 1e6 AS s FROM l)
SELECT hour, count(*) AS n_cycles, avg(s) AS mean_latency_s, max(s) AS max_latency_s,
       count(*) FILTER (WHERE s > 60) AS n_late
FROM s GROUP BY 1
"""


def history_reconciliation(audit: DataFrame, trips: DataFrame, alerts: DataFrame, positions: DataFrame) -> DataFrame:
    """Cycles whose stored rows (distinct keys) differ from what their newest audit
    row says was committed: ``lost``, ``surplus``, or ``unaudited`` where rows are
    stored that no committed load accounts for."""
    newest = audit.groupBy("cycle_id").agg(
        F.max_by(F.struct("status", "n_trips", "n_alerts", "n_vehicles"), "audit_id").alias("a"))
    kinds = {"trips": trips, "alerts": alerts, "vehicles": positions}
    audited = newest.where("a.status = 'committed'").select("cycle_id", F.explode(F.array(*[
        F.struct(F.lit(k).alias("feed_kind"), F.col(f"a.n_{k}").alias("audited_rows")) for k in kinds])).alias("k")).select("cycle_id", "k.*")
    stored = reduce(DataFrame.union, (
        t.groupBy("cycle_id").agg(F.countDistinct("oid").alias("stored_rows")).select("cycle_id", F.lit(k).alias("feed_kind"), "stored_rows")
        for k, t in kinds.items()))
    both = audited.join(stored, ["cycle_id", "feed_kind"], "full").fillna(0, ["stored_rows"])
    finding = (F.when(F.col("audited_rows").isNull(), F.when(F.col("stored_rows") > 0, "unaudited"))
               .when(F.col("stored_rows") < F.col("audited_rows"), "lost").when(F.col("stored_rows") > F.col("audited_rows"), "surplus"))
    return both.select("cycle_id", "feed_kind", "audited_rows", "stored_rows", finding.alias("finding")).where("finding is not null")


HISTORY_RECONCILIATION_SQL = """
WITH a AS (SELECT * FROM load_audit QUALIFY row_number() OVER (PARTITION BY cycle_id ORDER BY audit_id DESC) = 1),
s AS (SELECT cycle_id, 'trips' AS feed_kind, count(DISTINCT oid) AS n FROM trip_history GROUP BY 1
      UNION ALL SELECT cycle_id, 'alerts', count(DISTINCT oid) FROM alert_history GROUP BY 1
      UNION ALL SELECT cycle_id, 'vehicles', count(DISTINCT oid) FROM position_history GROUP BY 1),
c AS (SELECT cycle_id, feed_kind FROM (SELECT cycle_id FROM a UNION SELECT cycle_id FROM s)
      CROSS JOIN (VALUES ('trips'), ('alerts'), ('vehicles')) k(feed_kind)),
b AS (SELECT c.cycle_id, c.feed_kind, coalesce(s.n, 0) AS stored_rows,
             CASE WHEN a.status = 'committed' THEN CASE c.feed_kind
                  WHEN 'trips' THEN n_trips WHEN 'alerts' THEN n_alerts ELSE n_vehicles END END AS audited_rows
      FROM c LEFT JOIN s USING (cycle_id, feed_kind) LEFT JOIN a ON a.cycle_id = c.cycle_id)
SELECT cycle_id, feed_kind, audited_rows, stored_rows,
       CASE WHEN audited_rows IS NULL THEN 'unaudited' WHEN stored_rows < audited_rows THEN 'lost' ELSE 'surplus' END AS finding
FROM b WHERE audited_rows IS NULL AND stored_rows > 0 OR stored_rows <> audited_rows
"""

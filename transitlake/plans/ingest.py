"""The load job: landed snapshots -> archive -> decode -> validate -> five
tables -> audit.

Storage layout below a warehouse folder (all Parquet):

``archive/year=/month=/day=/hour=/``   raw bytes of every landed snapshot
``tables/<table>/day=/load_id=/``      the five tables, see :mod:`transitlake.plans.storage`
``violations/day=/load_id=/``          constraint violations that a load found
``log/filed=/load_id=/``               what a load did, as text, by hour
``audit/day=/``                        one row per judged cycle, written last

Every write appends; no stored row is changed.  The newest audit row of a cycle
names the load that judged it and the file copies that it judged.  Readers go
through :func:`published`, a semi-join with the committed audit rows, so an
interrupted load, a rejected cycle and a replaced load stay invisible, and the
earlier state stays visible until the new audit row is there.

A cycle is loaded when its archived copies differ from those last judged.  This
one rule covers new cycles, files that arrive later, newer copies of a file, and
loads that stopped after any step; what is unchanged is not touched again.

After each load, partitions that no reader needs any more are dropped: those whose
cycles were all loaded anew, and with ``keep_days`` those whose snapshots are older.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake import schema as S
from transitlake.functions.columns import archive_path, cycle_time, header_time
from transitlake.operators import checks, flatten
from transitlake.operators.nested import may_break_rules
from transitlake.plans import storage
from transitlake.plans.storage import DAY, filesystem, read_stored
from transitlake.plans.run_log import write_log
from transitlake.sources.landing import decode_feeds, snapshot_files, spread_files

log = logging.getLogger(__name__)

AUDIT_BYTES = 64 << 20
"""Up to this size, the audit is sent to all tasks that read a table."""

ARCHIVE_FOLDER = "%Y/%m/%d/%H/"

ARCHIVE_SCHEMA = (
    "cycle_id bigint, feed_kind string, path string, fetched_at timestamp, file_id bigint, length bigint, copies int, "
    "archive_path string, content binary, year string, month string, day string, hour string")
AUDIT_SCHEMA = (
    "cycle_id bigint, status string, n_trips int, n_alerts int, n_vehicles int, warnings int, errors int, "
    "n_stops bigint, n_selectors bigint, trips_time timestamp_ntz, alerts_time timestamp_ntz, vehicles_time timestamp_ntz, "
    "judged string, load_id string, loaded_at timestamp, day int")
VIOLATION_SCHEMA = (
    "cycle_id bigint, feed_kind string, table_name string, entity_pos int, child_pos int, column_name string, rule string")
COUNTED = ["n_stops", "n_selectors", "trips_time", "alerts_time", "vehicles_time"]
AUDIT_COLUMNS = ["cycle_id", "status", "n_trips", "n_alerts", "n_vehicles", "warnings", "errors"]

_HOUR = "concat(year, month, day, hour)"

# Where the audit has each table's number of rows.
ROWS = {"trip_updates": "n_trips", "stop_time_updates": "n_stops", "alerts": "n_alerts", "entity_selectors": "n_selectors", "vehicle_positions": "n_vehicles"}


# ---------------------------------------------------------------------------
# Judging cycles (pure: no writes)
# ---------------------------------------------------------------------------

def cycle_audit(feeds: DataFrame, violations: DataFrame) -> DataFrame:
    """One audit row per landed cycle.

    ``status``: ``incomplete`` when a kind is missing or zero bytes; else
    ``rejected`` when a snapshot fails to decode or any violation names the
    cycle; else ``committed``.  Counts are entities per kind (NULL when the
    kind is missing or undecodable); ``warnings`` counts snapshots whose
    header version is not 1.0 and ``errors`` the violations.  Beside
    these stand the number of stop and selector rows and each snapshot's header time.
    """
    children = lambda of: F.aggregate("entity", F.lit(0).cast("bigint"), lambda n, e: n + F.coalesce(F.size(of(e)), F.lit(0)))
    of_kind = lambda kind, value: F.max(F.when((F.col("feed_kind") == kind) & F.col("decoded"), value))
    per_cycle = feeds.groupBy("cycle_id").agg(
        F.sum(F.when(F.col("length") > 0, 1).otherwise(0)).alias("_present"),
        F.sum(F.when(F.col("decoded"), 0).otherwise(1)).alias("_bad"),
        F.sum(F.when(F.col("decoded") & (F.coalesce(F.col("header.gtfs_realtime_version"), F.lit(""))
                                         != F.lit("1.0")), 1).otherwise(0)).cast("int").alias("warnings"),
        *[of_kind(k, F.size("entity")).cast("int").alias(f"n_{k}") for k in S.FEED_KINDS],
        of_kind("trips", children(lambda e: e["trip_update"]["stop_time_update"])).alias("n_stops"),
        of_kind("alerts", children(lambda e: e["alert"]["informed_entity"])).alias("n_selectors"),
        *[of_kind(k, header_time("header.timestamp")).alias(f"{k}_time") for k in S.FEED_KINDS])
    errs = violations.groupBy("cycle_id").agg(F.count(F.lit(1)).cast("int").alias("errors"))
    j = per_cycle.join(errs, "cycle_id", "left").fillna(0, ["errors"])
    status = (F.when(F.col("_present") < len(S.FEED_KINDS), "incomplete")
              .when((F.col("_bad") > 0) | (F.col("errors") > 0), "rejected")
              .otherwise("committed"))
    return j.select("cycle_id", status.alias("status"), "n_trips", "n_alerts", "n_vehicles",
                    "warnings", F.col("errors").cast("int").alias("errors"), *COUNTED)


# ---------------------------------------------------------------------------
# The archive
# ---------------------------------------------------------------------------

def _hours(snapshots: DataFrame) -> Column:
    """A filter for the archive folders that the snapshots belong to; one value
    per hour comes to the driver."""
    hours = [r[0] for r in snapshots.select(F.expr("cast(cycle_id div 10000 as string)")).distinct().collect()]
    return F.expr(_HOUR).isin(hours) if hours else F.lit(False)


def read_archive(spark: SparkSession, warehouse: str) -> DataFrame:
    """The raw archive; one row per archived snapshot copy."""
    return read_stored(spark, f"{warehouse}/archive", ARCHIVE_SCHEMA)


def archive_snapshots(spark: SparkSession, snapshots: DataFrame, warehouse: str, hours: Column | None = None, archive_folder: str = ARCHIVE_FOLDER) -> None:
    """Append the original bytes of snapshot copies not yet archived.

    Files are filed under the hour of their cycle time (UTC, from the cycle id,
    so replays are stable) with a stamped name ``<stem>_yyyyMMdd_HHmmss.pb``;
    ``archive_folder`` is the folder in that name (see
    :func:`transitlake.functions.columns.folder_path`).
    Archiving happens before validation, so failed cycles are kept too.  Only the
    folders of the snapshots' hours are compared, and an hour's bytes are written
    by as many tasks as their size asks for.
    """
    t = cycle_time("cycle_id")
    key = ["path", "fetched_at", "file_id"]
    have = read_archive(spark, warehouse).where(_hours(snapshots) if hours is None else hours).select(*key)
    rows = snapshots.join(have, key, "left_anti").select(
        "cycle_id", "feed_kind", "path", "fetched_at", "file_id", "length", "copies",
        archive_path("path", t, archive_folder).alias("archive_path"), "content",
        F.date_format(t, "yyyy").alias("year"), F.date_format(t, "MM").alias("month"),
        F.date_format(t, "dd").alias("day"), F.date_format(t, "HH").alias("hour"))
    (rows.hint("rebalance", "year", "month", "day", "hour")
     .write.mode("append").partitionBy("year", "month", "day", "hour").parquet(f"{warehouse}/archive"))


def current_archive(spark: SparkSession, warehouse: str, hours: Column | None = None) -> DataFrame:
    """Per (cycle, kind) the latest archived copy: the snapshots to load."""
    a = read_archive(spark, warehouse)
    a = a if hours is None else a.where(hours)
    latest = a.groupBy("cycle_id", "feed_kind").agg(F.max(F.struct("fetched_at", "file_id")).alias("c")).select(
        "cycle_id", "feed_kind", "c.*")
    return a.join(latest, ["cycle_id", "feed_kind", "fetched_at", "file_id"], "left_semi")


# ---------------------------------------------------------------------------
# Loading
# ---------------------------------------------------------------------------

def _newest(a: DataFrame) -> DataFrame:
    return a.groupBy("day", "cycle_id").agg(F.max_by(F.struct(*[c for c in a.columns if c not in ("day", "cycle_id")]), "load_id").alias("r")).select(
        "cycle_id", "r.*", "day")


def read_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """The newest verdict on each cycle."""
    return _newest(read_stored(spark, f"{warehouse}/audit", AUDIT_SCHEMA))


def _append(df: DataFrame, path: str, load_id: str) -> None:
    """One folder per day and load, cut into files by size."""
    (df.withColumn("day", F.expr(DAY)).withColumn("load_id", F.lit(load_id)).hint("rebalance", "day")
     .write.mode("append").partitionBy("day", "load_id").parquet(path))


def load_cycles(spark: SparkSession, warehouse: str, hours: Column, cycles: Column | DataFrame, force: bool = False,
                lang: str = "it", after_load: Callable[[SparkSession, DataFrame], None] | None = None, keep_days: int | None = None) -> None:
    """Load archived cycles whose current copies were not judged yet.

    ``hours`` selects archive folders, ``cycles`` (a condition or a table of
    ``cycle_id``) the cycles in them; ``force`` also loads those judged before.
    """
    load_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"  # sorts by time
    current = current_archive(spark, warehouse, hours)
    current = current.where(cycles) if isinstance(cycles, Column) else current.join(cycles, "cycle_id", "left_semi")
    copy = F.concat_ws("/", "feed_kind", F.unix_micros("fetched_at"), "file_id")
    todo = current.groupBy("cycle_id").agg(F.array_join(F.array_sort(F.collect_list(copy)), " ").alias("judged"))  # three at most
    if not force:
        todo = todo.join(read_audit(spark, warehouse).select("cycle_id", "judged"), ["cycle_id", "judged"], "left_anti")

    staging = f"{warehouse}/staging/{load_id}"
    try:
        todo.write.parquet(f"{staging}/cycles")
        todo = spark.read.parquet(f"{staging}/cycles")
        if todo.isEmpty():
            return
        snapshots = current.join(todo, "cycle_id", "left_semi").select(
            "cycle_id", "feed_kind", "path", "fetched_at", "length", "copies", "content")
        decode_feeds(spread_files(snapshots)).withColumn("suspect", may_break_rules()).write.parquet(f"{staging}/feeds")
        feeds = spark.read.parquet(f"{staging}/feeds")

        tables = flatten.flatten_all(feeds, lang)
        clean = feeds.where("suspect").isEmpty()  # as nearly always: then no row needs a look
        (checks.file_violations(feeds) if clean else checks.constraint_violations(feeds)).write.parquet(f"{staging}/violations")
        violations = spark.read.schema(VIOLATION_SCHEMA).parquet(f"{staging}/violations")
        _append(violations, f"{warehouse}/violations", load_id)
        write_log(feeds, violations, warehouse, load_id)
        cycle_audit(feeds, violations).join(todo, "cycle_id").write.parquet(f"{staging}/audit")
        audit = spark.read.parquet(f"{staging}/audit")
        ok = audit.where("status = 'committed'").select("cycle_id")
        storage.declare_tables(spark, warehouse)
        with ThreadPoolExecutor(len(tables)) as pool:  # small loads wait for the driver, not for tasks
            list(pool.map(lambda t: storage.append(t[1].join(ok, "cycle_id", "left_semi"), warehouse, t[0], load_id), tables.items()))

        # The audit is written last: only now do these cycles become visible.
        (audit.select(*AUDIT_COLUMNS, *COUNTED, "judged", F.lit(load_id).alias("load_id"), F.current_timestamp().alias("loaded_at"), F.expr(DAY).alias("day"))
         .coalesce(1).write.mode("append").partitionBy("day").parquet(f"{warehouse}/audit"))
        try:
            if after_load is not None:
                after_load(spark, ok)
            drop_unused(spark, warehouse, load_id, keep_days)
        except Exception:  # the load is already committed; the next one drops what this one didn't
            log.exception("post-load step failed; the load stays committed")
    finally:
        fs, p = filesystem(spark, staging)
        fs.delete(p, True)  # made above, in this run


def ingest(spark: SparkSession, listing: DataFrame, warehouse: str, lang: str = "it", force: bool = False,
           after_load: Callable[[SparkSession, DataFrame], None] | None = None, keep_days: int | None = None,
           archive_folder: str = ARCHIVE_FOLDER) -> DataFrame:
    """Load every landed cycle of ``listing`` into ``warehouse`` and return the
    audit rows of its cycles.

    Steps: archive raw bytes; find the cycles with copies not judged yet; decode
    them from the archive; validate; write the five tables for valid cycles; write
    the audit last.  Cycles are judged from all their archived files, so it doesn't
    matter over how many runs these arrive.  ``after_load`` and then dropping old
    partitions (``keep_days``) follow once the audit is written.  If ``after_load`` fails,
    that is logged, the load stays committed, and nothing is dropped that it has yet to read.
    """
    snaps = snapshot_files(listing)
    cycles = snaps.select("cycle_id").distinct()
    hours = _hours(cycles)
    archive_snapshots(spark, snaps, warehouse, hours, archive_folder)
    load_cycles(spark, warehouse, hours, cycles, force, lang, after_load, keep_days)
    return read_audit(spark, warehouse).join(cycles, "cycle_id", "left_semi").select(*AUDIT_COLUMNS)


def backfill(spark: SparkSession, warehouse: str, first: int, last: int, lang: str = "it") -> None:
    """Load the archived cycles from ``first`` to ``last`` anew; others stay."""
    load_cycles(spark, warehouse, F.expr(_HOUR).between(str(first // 10_000), str(last // 10_000)),
                F.col("cycle_id").between(first, last), force=True, lang=lang)


# ---------------------------------------------------------------------------
# Reading what is published
# ---------------------------------------------------------------------------

def committed_loads(spark: SparkSession, warehouse: str) -> DataFrame:
    """``(day, cycle_id, load_id)`` of every committed cycle."""
    return read_audit(spark, warehouse).where("status = 'committed'").select("day", "cycle_id", "load_id")


def _with_loads(rows: DataFrame, loads: DataFrame, warehouse: str) -> DataFrame:
    """The rows of the given loads.  The audit has one row a cycle; while it is small,
    rows are filtered where they lie and keep their buckets."""
    fs, p = filesystem(rows.sparkSession, f"{warehouse}/audit")
    small = not fs.exists(p) or fs.getContentSummary(p).getLength() < AUDIT_BYTES
    return rows.join(F.broadcast(loads) if small else loads, ["day", "cycle_id", "load_id"], "left_semi")


def published(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A table as readers should see it: committed loads only."""
    loads = committed_loads(spark, warehouse)
    return _with_loads(storage.stored_table(spark, warehouse, name), loads, warehouse).select(*storage.table_schemas(spark)[name].names)


def loaded_history(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The published tables under the names that the history jobs know them by: any
    ``job(spark, folder)`` of :mod:`transitlake.plans.history_jobs` over these tables
    takes this in place of the folder."""
    return {history: published(spark, warehouse, name) for name, history in S.HISTORY_TABLES.items()}


def _since(keep_days: int, newest: int) -> Column:
    return F.timestamp_add("DAY", F.lit(-keep_days), cycle_time(F.lit(newest)))


def retained(spark: SparkSession, warehouse: str, name: str, keep_days: int = 7) -> DataFrame:
    """A published table without rows that expired: those of snapshots whose header time
    is over ``keep_days`` before the newest committed cycle.  All rows of a snapshot
    share that time, so the audit tells which cycles to read."""
    rows = published(spark, warehouse, name)
    audit = read_audit(spark, warehouse).where("status = 'committed'")
    newest = audit.agg(F.max("cycle_id")).first()[0]
    if newest is None:
        return rows
    return rows.join(audit.where(F.col(f"{S.KINDS[name]}_time") >= _since(keep_days, newest)).select("cycle_id"), "cycle_id", "left_semi")


def drop_unused(spark: SparkSession, warehouse: str, load_id: str, keep_days: int | None = None) -> list[str]:
    """After load ``load_id``, drops partitions without a row that is still published
    and, with ``keep_days``, retained.  Returns folders that are left to the store.

    Queries that began before this load may still read what it replaced; that goes
    with the next load.  Loads that are still running are left alone."""
    verdicts = read_stored(spark, f"{warehouse}/audit", AUDIT_SCHEMA)
    current, before = _newest(verdicts), _newest(verdicts.where(F.col("load_id") != load_id))
    since = F.lit(None)
    if keep_days is not None:
        since = _since(keep_days, current.where("status = 'committed'").agg(F.max("cycle_id")).first()[0])
    used = current.unionByName(before).where("status = 'committed'")
    kept = [F.max(F.when(since.isNull() | (F.col(f"{k}_time") >= since), F.lit(True))).alias(k) for k in S.FEED_KINDS]
    # One row a load: what it judged, and whether its snapshots of each kind are still needed.
    loads = {(r.day, r.load_id): r for r in verdicts.select("day", "load_id").distinct().join(
        used.groupBy("day", "load_id").agg(*kept), ["day", "load_id"], "left").collect()}
    left = []
    for name in S.TABLE_NAMES:
        stored = storage.partitions(spark, warehouse, name)
        left += storage.drop_partitions(spark, warehouse, name, {x for x in stored if x in loads and not loads[x][S.KINDS[name]]})
    if left:
        log.info("folders that are no longer read: %s", ", ".join(left))
    return left


def audited_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """``(cycle_id, table_name, row_count)`` of committed cycles as they were loaded, also
    of those that expired since."""
    counts = F.create_map(*[x for name, column in ROWS.items() for x in (F.lit(name), F.col(column).cast("bigint"))])
    return read_audit(spark, warehouse).where("status = 'committed'").select("cycle_id", F.explode(counts).alias("table_name", "row_count"))


def table_counts(spark: SparkSession, warehouse: str, cycles: DataFrame,
                 read: Callable[[SparkSession, str, str], DataFrame] = published) -> DataFrame:
    """``(cycle_id, table_name, row_count)`` for the given committed cycles and
    all five tables, 0 where a valid feed gave no rows."""
    grid = cycles.select("cycle_id", F.explode(F.array(*[F.lit(t) for t in S.TABLE_NAMES])).alias("table_name"))
    counts = reduce(DataFrame.union, (
        read(spark, warehouse, name).groupBy("cycle_id").agg(F.count("*").alias("row_count")).select("cycle_id", F.lit(name).alias("table_name"), "row_count")
        for name in S.TABLE_NAMES))
    return grid.join(counts, ["cycle_id", "table_name"], "left").select(
        "cycle_id", "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def current_cycle_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Replace mode: each table's rows in the newest committed cycle, taken
    from the audit (never from the largest cycle of a data table)."""
    newest = committed_loads(spark, warehouse).agg(F.max("cycle_id").alias("cycle_id")).where("cycle_id is not null")
    return table_counts(spark, warehouse, newest).select("table_name", "cycle_id", "row_count")

"""Jobs over the landing area, each callable as ``job(spark, folder)``.

``folder`` holds ``feed_files.parquet``: a stored binary-file listing of the
landing area (``file_id, path, modification_time, length, content``).  For a
live landing folder use :func:`transitlake.sources.landing.read_landing` and
the DataFrame functions these jobs wrap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import checks, flatten
from transitlake.operators.board import live_trip_board as board
from transitlake.operators.nested import field_presence
from transitlake.plans import ingest as I
from transitlake.plans.run_log import read_log
from transitlake.plans.service_report import read_service_report, update_service_report
from transitlake.plans.storage import create_current_views
from transitlake.sources.landing import decode_feeds, read_feed_files, snapshot_files
from transitlake.session import job_folder, work_root


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed_files(spark, f"{folder}/feed_files.parquet")


def _decoded(spark: SparkSession, folder: str, *kinds: str) -> DataFrame:
    """Decoded current copies of the given feed kinds, or of all."""
    files = snapshot_files(_listing(spark, folder))
    return decode_feeds(files.where(F.col("feed_kind").isin(*kinds)) if kinds else files)


def _feeds(spark: SparkSession, folder: str) -> DataFrame:
    """All decoded snapshots, written once to the checkpoint folder, for jobs that
    read them along several branches: the decoder (Python) runs once per snapshot."""
    work_root(spark)
    return _decoded(spark, folder).checkpoint(eager=True)


def feed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot files with cycle and kind, from folder and file name only."""
    return snapshot_files(_listing(spark, folder), with_content=False).select(
        "cycle_id", "feed_kind", "path", "fetched_at", "length")


def feed_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot's header and entity count; empty or corrupt files marked."""
    return checks.feed_decode_report(_decoded(spark, folder))


def trip_updates_flat(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.trip_updates(_decoded(spark, folder, "trips"))


def stop_time_updates_flat(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.stop_time_updates(_decoded(spark, folder, "trips"))


def alerts_flat(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.alerts(_decoded(spark, folder, "alerts"))


def entity_selectors_flat(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.entity_selectors(_decoded(spark, folder, "alerts"))


def vehicle_positions_flat(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.vehicle_positions(_decoded(spark, folder, "vehicles"))


def stop_time_updates_nullable(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.stop_time_updates_nullable(_decoded(spark, folder, "trips"))


def skipped_stop_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.skipped_stop_predictions(_decoded(spark, folder, "trips"))


def entity_counts(spark: SparkSession, folder: str) -> DataFrame:
    return checks.entity_counts(_decoded(spark, folder))


def version_check(spark: SparkSession, folder: str) -> DataFrame:
    return checks.version_check(_decoded(spark, folder))


def cycle_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return checks.cycle_completeness(_feeds(spark, folder))


def constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    return checks.constraint_violations(_feeds(spark, folder))


def feed_field_presence(spark: SparkSession, folder: str) -> DataFrame:
    return field_presence(_decoded(spark, folder))


def repeated_entity_ids(spark: SparkSession, folder: str) -> DataFrame:
    return checks.repeated_entity_ids(_decoded(spark, folder))


def duplicate_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    return checks.duplicate_snapshot_files(snapshot_files(_listing(spark, folder)))


def late_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return checks.late_landing_files(snapshot_files(_listing(spark, folder), with_content=False))


def snapshot_size_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return checks.snapshot_size_hourly(_decoded(spark, folder))


def route_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean predicted arrival delay per route over committed cycles, with a
    missing delay not counted as on time (stop values kept NULL)."""
    feeds = _feeds(spark, folder)
    audit = I.cycle_audit(feeds, checks.constraint_violations(feeds))
    ok = audit.where(F.col("status") == "committed").select("cycle_id")
    stops = flatten.stop_time_updates_nullable(feeds).join(ok, "cycle_id", "left_semi")
    trips = flatten.trip_updates(feeds).select("cycle_id", "entity_pos", "route_id")
    return (stops.join(trips, ["cycle_id", "entity_pos"])
            .groupBy("route_id")
            .agg(F.count("arrival_delay").alias("n_predictions"),
                 F.avg("arrival_delay").alias("mean_arrival_delay")))


def _loaded(spark: SparkSession, folder: str, name: str, table: str = "feed_files", **how) -> str:
    """A fresh warehouse with every landed cycle loaded."""
    warehouse = job_folder(spark, name)
    I.ingest(spark, read_feed_files(spark, f"{folder}/{table}.parquet"), warehouse, **how)
    return warehouse


def ingest_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """The whole load job into a fresh warehouse; returns one audit row per cycle."""
    return I.ingest(spark, _listing(spark, folder), job_folder(spark, "ingest"))


def load_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append mode: rows per committed cycle and table after loading twice
    (the retry must add nothing)."""
    wh = _loaded(spark, folder, "append")
    I.ingest(spark, _listing(spark, folder), wh, force=True)
    return I.table_counts(spark, wh, I.committed_loads(spark, wh))


def load_replace_current(spark: SparkSession, folder: str) -> DataFrame:
    """Replace mode: each table's rows in the newest committed cycle."""
    return I.current_cycle_counts(spark, _loaded(spark, folder, "replace"))


def publish_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Visible rows per cycle and table after a load: only committed cycles
    appear, each in all five tables (0 rows for a valid empty feed)."""
    wh = _loaded(spark, folder, "publish")
    return I.table_counts(spark, wh, I.committed_loads(spark, wh))


def raw_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every snapshot's bytes in hourly folders; list what was archived."""
    wh = job_folder(spark, "archive")
    I.archive_snapshots(spark, snapshot_files(_listing(spark, folder)), wh)
    return I.current_archive(spark, wh).select("cycle_id", "feed_kind", "archive_path", "length")


HISTORY_BACKFILL_RANGE = (20240311000000, 20240311235959)


def history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild one day of cycles from the archive, twice (the second run must
    give the same rows); report rows per committed cycle and table."""
    wh = job_folder(spark, "backfill")
    I.archive_snapshots(spark, snapshot_files(_listing(spark, folder)), wh)
    for _ in range(2):
        I.backfill(spark, wh, *HISTORY_BACKFILL_RANGE)
    return I.table_counts(spark, wh, I.committed_loads(spark, wh).where(F.col("cycle_id").between(*HISTORY_BACKFILL_RANGE)))


def load_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load days of landed files and read the log of every cycle."""
    wh = _loaded(spark, folder, "log", "landing_days")
    return read_log(spark, wh, I.read_audit(spark, wh))


def live_trip_board(spark: SparkSession, folder: str) -> DataFrame:
    """Load days of landed files, then answer from the views of the current cycle
    what every running trip is doing."""
    wh = _loaded(spark, folder, "board", "landing_days", keep_days=7)
    database = f"current_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{wh}/{database}'")
    create_current_views(spark, wh, database)
    view = lambda name: spark.table(f"{database}.{name}")
    return board(view("trip_updates"), view("stop_time_updates"), view("vehicle_positions"), view("alerts"), view("entity_selectors"))


def daily_service_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load days of landed files and, as a step of that load, bring the report per
    route and service date up to date."""
    wh = job_folder(spark, "report")
    I.ingest(spark, read_feed_files(spark, f"{folder}/landing_days.parquet"), wh, keep_days=7,
             after_load=lambda *_: update_service_report(spark, wh))
    return read_service_report(spark, wh)


def load_on_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Load days of landed files, then report per committed cycle and table the
    rows loaded and those not expired after 7 days."""
    wh = _loaded(spark, folder, "interval", "landing_days", keep_days=7)
    loaded = I.audited_counts(spark, wh).withColumnRenamed("row_count", "loaded_rows")
    kept = I.table_counts(spark, wh, I.committed_loads(spark, wh), I.retained).withColumnRenamed("row_count", "kept_rows")
    return loaded.join(kept, ["cycle_id", "table_name"])

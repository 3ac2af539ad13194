"""A report per route and service date, kept up to date by the load job.

Storage layout below ``<warehouse>/report/`` (all Parquet):

``facts/service_day=/load_id=/``   what the report needs of each trip and vehicle row
``routes/service_day=/version=/``  the report of one service date, as of one update
``log/``                           which loads and which dates an update covered, written last

Facts outlive the rows they come from, so the report still covers cycles that expired.
A service date is redone only if an update brings or replaces facts of it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake import schema as S
from transitlake.operators.report import route_report, service_facts
from transitlake.plans import ingest, storage
from transitlake.plans.storage import read_stored
from transitlake.session import work_root

FACTS_SCHEMA = (
    "load_id string, cycle_id bigint, trip_start_date string, route_id string, trip_id string, entity_pos int, canceled boolean, "
    "visits array<struct<stop_sequence:bigint,stop_pos:int,arrival_delay:int>>, vehicle_id string, service_day int")
REPORT_SCHEMA = (
    "trip_start_date string, route_id string, n_trips bigint, n_canceled bigint, n_visits bigint, on_time_share double, "
    "n_vehicles bigint, service_day int, version string")
LOG_SCHEMA = "version string, cycle_id bigint, load_id string, service_day int"


def _service_day() -> Column:
    """Dates that aren't eight digits share one partition."""
    return F.coalesce(F.col("trip_start_date").try_cast("int"), F.lit(0))


def update_service_report(spark: SparkSession, warehouse: str) -> None:
    """Brings the report up to date with all committed loads.

    Runs after each load (``after_load`` of :func:`transitlake.plans.ingest.ingest`).  An
    update that failed or was skipped is made up for by the next one: what is new is told
    from the report's own log, not from the load that has just ended.  Facts that a stopped
    update wrote twice change nothing, since all figures are of distinct trips, visits
    and vehicles."""
    root, version = f"{warehouse}/report", f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    work_root(spark)
    known = read_stored(spark, f"{root}/log", LOG_SCHEMA).where("cycle_id is not null").groupBy("cycle_id").agg(F.max_by("load_id", "version").alias("known"))
    # One row a cycle, fixed here, as another load may end meanwhile.
    cycles = ingest.committed_loads(spark, warehouse).join(known, "cycle_id", "full").checkpoint()
    changed = cycles.where(~F.col("load_id").eqNullSafe(F.col("known")))
    loads = {x for r in changed.select("load_id", "known").distinct().collect() for x in r if x}
    if not loads:
        return

    new = changed.where("load_id is not null").select("day", "cycle_id", "load_id")
    rows = {name: storage.stored_table(spark, warehouse, name).where(F.col("load_id").isin(loads)).join(new, ["day", "cycle_id", "load_id"], "left_semi")
            for name in ("trip_updates", "stop_time_updates", "vehicle_positions")}
    (service_facts(*rows.values()).withColumn("service_day", _service_day()).hint("rebalance", "service_day", "load_id")
     .write.mode("append").partitionBy("service_day", "load_id").parquet(f"{root}/facts"))

    facts = read_stored(spark, f"{root}/facts", FACTS_SCHEMA)
    touched = changed.select("cycle_id", F.explode(F.array("load_id", "known")).alias("load_id"))
    days = [r[0] for r in facts.where(F.col("load_id").isin(loads)).join(touched, ["cycle_id", "load_id"], "left_semi").select("service_day").distinct().collect()]
    valid = facts.where(F.col("service_day").isin(days)).join(cycles.select("cycle_id", "load_id"), ["cycle_id", "load_id"], "left_semi")
    (route_report(valid).withColumns({"service_day": _service_day(), "version": F.lit(version)}).hint("rebalance", "service_day")
     .write.mode("append").partitionBy("service_day", "version").parquet(f"{root}/routes"))

    # Only now do readers see the new figures, those of all dates at once.
    redone = spark.createDataFrame([(day,) for day in days], "service_day int").select(F.lit(None).alias("cycle_id"), F.lit(None).alias("load_id"), "service_day")
    (changed.select("cycle_id", "load_id", F.lit(None).alias("service_day")).union(redone).select(F.lit(version).alias("version"), "*")
     .coalesce(1).write.mode("append").parquet(f"{root}/log"))


def read_service_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """The newest report of every service date."""
    newest = read_stored(spark, f"{warehouse}/report/log", LOG_SCHEMA).where("service_day is not null").groupBy("service_day").agg(F.max("version").alias("version"))
    return read_stored(spark, f"{warehouse}/report/routes", REPORT_SCHEMA).join(newest, ["service_day", "version"], "left_semi").drop("service_day", "version")

"""What each load did, as text that an operator can read: a few lines a cycle, filed by
hour, also for cycles that were not published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake import schema as S
from transitlake.functions.columns import cycle_time
from transitlake.plans.storage import read_stored

LOG_SCHEMA = "cycle_id bigint, line_no int, level string, message string, filed int, load_id string"

# What a snapshot's entities are called in the log.
ENTITIES = {"trips": "trip updates", "alerts": "alerts", "vehicles": "vehicle"}


def log_lines(feeds: DataFrame, violations: DataFrame) -> DataFrame:
    """``cycle_id, line_no, level, message``: per decoded snapshot a warning if its
    version is not 1.0 and its number of entities, then the cycle's violations, then
    the end of the session."""
    line = lambda part, place, level, message: F.struct(
        F.lit(part).alias("part"), F.lit(place).alias("place"), F.lit(level).alias("level"), message.alias("message"))
    version = F.coalesce("header.gtfs_realtime_version", F.lit(""))
    warning = F.concat(F.lit("Warning: feed version has changed: found "), version, F.lit(", expected 1.0"))
    snapshots = [
        F.when(F.col("feed_kind") == kind, F.array(
            F.when(version != "1.0", line(0, 2 * i, "INFO", warning)),
            line(0, 2 * i + 1, "INFO", F.concat(F.lit("Adding "), F.size("entity.id"), F.lit(f" {ENTITIES[kind]}")))))
        for i, kind in enumerate(S.FEED_KINDS)]
    adding = feeds.where("decoded").select("cycle_id", F.explode(F.array_compact(F.coalesce(*snapshots))).alias("l"))
    errors = violations.select("cycle_id", line(1, 0, "ERROR", F.concat_ws(" ", "feed_kind", "rule", "column_name")).alias("l"))
    closing = feeds.select("cycle_id").distinct().select("cycle_id", line(2, 0, "INFO", F.lit("Closing session . . .")).alias("l"))
    in_order = Window.partitionBy("cycle_id").orderBy("l.part", "l.place", "l.message")
    return adding.union(errors).union(closing).select(
        "cycle_id", F.row_number().over(in_order).alias("line_no"), "l.level", "l.message")


def write_log(feeds: DataFrame, violations: DataFrame, warehouse: str, load_id: str) -> None:
    """Files the lines of a load under ``log/filed=<yyyyMMddHH>/load_id=``."""
    (log_lines(feeds, violations).withColumns({"filed": F.expr("cast(cycle_id div 10000 as int)"), "load_id": F.lit(load_id)})
     .hint("rebalance", "filed").write.mode("append").partitionBy("filed", "load_id").parquet(f"{warehouse}/log"))


def read_log(spark: SparkSession, warehouse: str, audit: DataFrame) -> DataFrame:
    """The log of each cycle's newest load in ``audit``."""
    lines = read_stored(spark, f"{warehouse}/log", LOG_SCHEMA).join(audit.select("cycle_id", "load_id"), ["cycle_id", "load_id"], "left_semi")
    return lines.select("cycle_id", "line_no", F.date_trunc("hour", cycle_time("cycle_id")).cast("timestamp_ntz").alias("hour"), "level", "message")

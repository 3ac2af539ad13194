"""Table upkeep: expiring old history, removing retried copies, and
delivering tables to a relational database."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.plans.storage import read_stored, table_schemas
from transitlake.sources.history import distinct_rows

PARENTS = {"stop_history": ("trip_history", "trip_update_id"),
           "selector_history": ("alert_history", "alert_id")}


def retention(tables: dict[str, DataFrame], as_of: dt.datetime,
              keep: dt.timedelta = dt.timedelta(days=7)) -> dict[str, DataFrame]:
    """Kept rows of each history table.

    Parents (trips, alerts, positions) are kept when ``timestamp >= as_of -
    keep`` (a row exactly ``keep`` old is kept); NULL or older timestamps
    expire.  Stop and selector rows are kept exactly when their parent row is
    kept, so no child outlives its parent (orphans expire).
    """
    cutoff = F.lit((as_of - keep).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    kept = {n: df.where(F.col("timestamp") >= cutoff)
            for n, df in tables.items() if n not in PARENTS}
    for child, (parent, fk) in PARENTS.items():
        if child in tables:
            keys = kept[parent].select(F.col("oid").alias(fk)).distinct()
            kept[child] = tables[child].join(keys, fk, "left_semi")
    return kept


def write_tables(tables: dict[str, DataFrame], root: str) -> None:
    """Write tables partitioned by cycle; a cycle with no rows left gets no
    partition, so fully expired cycles disappear."""
    for name, df in tables.items():
        df.repartition("cycle_id").write.mode("overwrite").partitionBy("cycle_id").parquet(f"{root}/{name}")


def dedupe_stop_history(stops: DataFrame) -> DataFrame:
    """One row per distinct oid; rows sharing an oid are identical copies, so
    which copy survives does not matter.  Rows with different oids stay."""
    return distinct_rows(stops, "oid")


DAYS_SCHEMA = "table_name string, day int, row_count bigint, cycle_count bigint, version string"


def _compacted(spark: SparkSession, root: str) -> DataFrame:
    days = read_stored(spark, f"{root}/days", DAYS_SCHEMA)
    return days.groupBy("table_name", "day").agg(F.max_by(F.struct("version", "row_count", "cycle_count"), "version").alias("d")).select(
        "table_name", "day", "d.*")


def compact(tables: dict[str, DataFrame], root: str) -> None:
    """Rewrite history that loads left in one small piece per cycle as one piece
    per UTC day, one row per oid.

    Only days that gained or lost rows since the last run are written, as a new
    version beside the old; the list of days, written last, tells readers which
    version holds, so they never see half a day and a stopped run changes nothing.
    """
    version = f"{time.time_ns():020d}"
    day = F.expr("cast(cycle_id div 1000000 as int)").alias("day")
    for name, table in tables.items():
        spark = table.sparkSession
        size = [F.countDistinct("oid").alias("row_count"), F.countDistinct("cycle_id").alias("cycle_count")]
        now = table.select("oid", "cycle_id", day).groupBy("day").agg(*size)
        done = _compacted(spark, root).where(F.col("table_name") == name).select("day", "row_count", "cycle_count")
        changed = [r.day for r in now.join(done, ["day", "row_count", "cycle_count"], "left_anti").collect()]  # one value a day
        if changed:
            (distinct_rows(table.withColumn("day", day).where(F.col("day").isin(changed))).hint("rebalance", "day").withColumn("version", F.lit(version))
             .write.mode("append").partitionBy("day", "version").parquet(f"{root}/tables/{name}"))
            written = compacted_table(spark, root, name, table.schema, version)
            (written.groupBy("day").agg(*size).select(F.lit(name).alias("table_name"), "day", "row_count", "cycle_count", F.lit(version).alias("version"))
             .coalesce(1).write.mode("append").parquet(f"{root}/days"))


def compacted_table(spark: SparkSession, root: str, name: str, schema: T.StructType, version: str | None = None) -> DataFrame:
    """A compacted table as readers should see it, or one version of it."""
    rows = read_stored(spark, f"{root}/tables/{name}", T.StructType([
        *schema.fields, T.StructField("day", T.IntegerType()), T.StructField("version", T.StringType())]))
    if version:
        return rows.where(F.col("version") == version)
    return rows.join(_compacted(spark, root).where(F.col("table_name") == name).select("day", "version"), ["day", "version"], "left_semi")


def compacted_days(spark: SparkSession, root: str) -> DataFrame:
    """``table_name, day, row_count, cycle_count`` of all compacted days."""
    return _compacted(spark, root).select("table_name", F.to_date(F.col("day").cast("string"), "yyyyMMdd").alias("day"), "row_count", "cycle_count")


class MissingTable(RuntimeError):
    """A table of the load doesn't exist and may not be created."""


def ensure_tables(spark: SparkSession, database: str, create: bool = True) -> list[str]:
    """Create those of the five tables that ``database`` lacks and return their
    names.  A table exists by its name alone and stays as it is.  With ``create``
    off, a missing table raises :class:`MissingTable` and nothing is created."""
    schemas = table_schemas(spark)
    missing = [n for n in schemas if not spark.catalog.tableExists(f"{database}.{n}")]
    if missing and not create:
        raise MissingTable(f"{database} lacks {', '.join(missing)}, and creating tables is switched off")
    for name in missing:
        spark.createDataFrame([], schemas[name]).write.format("parquet").saveAsTable(f"{database}.{name}")
    return missing


JDBC_ORDER = [("trip_updates", "trip_history"), ("alerts", "alert_history"),
              ("vehicle_positions", "position_history"), ("stop_time_updates", "stop_history"),
              ("entity_selectors", "selector_history")]


def deliver_jdbc(spark: SparkSession, tables: dict[str, DataFrame], url: str, schema: str | None = None,
                 mode: str = "overwrite", batchsize: int = 10000, properties: dict | None = None) -> None:
    """Write the five tables to a relational database, parents before
    children, with batched inserts.  ``tables`` is keyed by history table
    name; target tables are named as the loader's relational tables.

    Each partition commits on its own, so a failed delivery can leave some
    rows behind; rerun with ``mode="overwrite"`` to replace them.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batchsize))
    for target, source in JDBC_ORDER:
        if source not in tables:
            continue
        name = f"{schema}.{target}" if schema else target
        distinct_rows(tables[source]).write.jdbc(url, name, mode=mode, properties=props)


RETENTION_SQL = """
WITH t AS (SELECT oid, timestamp >= TIMESTAMP '2024-03-04' AS k FROM trip_history),
a AS (SELECT oid, timestamp >= TIMESTAMP '2024-03-04' AS k FROM alert_history),
r AS (SELECT 'trip_history' AS table_name, k FROM t UNION ALL SELECT 'alert_history', k FROM a
      UNION ALL SELECT 'position_history', timestamp >= TIMESTAMP '2024-03-04' FROM position_history
      UNION ALL SELECT 'stop_history', trip_update_id IN (SELECT oid FROM t WHERE k) FROM stop_history
      UNION ALL SELECT 'selector_history', alert_id IN (SELECT oid FROM a WHERE k) FROM selector_history)
SELECT table_name, count(*) FILTER (WHERE k) AS kept_rows, count(*) - count(*) FILTER (WHERE k) AS expired_rows FROM r GROUP BY 1
"""

HISTORY_COMPACTION_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, CAST(strptime(CAST(cycle_id // 1000000 AS VARCHAR), '%Y%m%d') AS DATE) AS day,
       count(DISTINCT oid) AS row_count, count(DISTINCT cycle_id) AS cycle_count FROM {table} GROUP BY 1, 2
""" for table in ("trip_history", "stop_history", "position_history", "alert_history", "selector_history"))

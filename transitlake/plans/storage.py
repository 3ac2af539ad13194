"""The five loaded tables in Spark's catalog.

A table has one partition per day and load.  Rows are bucketed by the key that links
parents and children, so trips join their stops, and alerts their selectors, where
they lie.  Old partitions leave the catalog as a whole; no row is read for it.
"""

from __future__ import annotations

import hashlib
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake import schema as S
from transitlake.operators import flatten

BUCKETS = 8
"""Buckets of a new warehouse; a join of loaded tables runs in so many tasks."""

LINKS = {"trip_updates": "oid", "stop_time_updates": "trip_update_id", "alerts": "oid", "entity_selectors": "alert_id", "vehicle_positions": "oid"}

DAY = "cast(cycle_id div 1000000 as int)"

_made_here: set[str] = set()
"""Loads that this process wrote.  Only their files are ever deleted."""


def filesystem(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A stored table with its declared schema; no rows while it has no folder."""
    fs, p = filesystem(spark, path)
    return spark.read.schema(schema).parquet(path) if fs.exists(p) else spark.createDataFrame([], schema)


@cache
def table_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    """The declared schemas of the five tables, as flattening defines them."""
    feeds = spark.createDataFrame([], T.StructType([
        T.StructField("cycle_id", T.LongType()), T.StructField("feed_kind", T.StringType()), *S.DECODED_FIELDS]))
    return {name: t.schema for name, t in flatten.flatten_all(feeds).items()}


@cache
def bucket_count(spark: SparkSession, warehouse: str) -> int:
    """Set when the warehouse is first used, and kept with it."""
    layout = f"{warehouse}/layout"
    found = read_stored(spark, layout, "buckets int").first()
    if found is None:
        spark.createDataFrame([(BUCKETS,)], "buckets int").coalesce(1).write.parquet(layout)
    return found["buckets"] if found else BUCKETS


def database_of(warehouse: str) -> str:
    return f"transit_{hashlib.sha256(warehouse.encode()).hexdigest()[:12]}"


def declare_tables(spark: SparkSession, warehouse: str) -> str:
    """Makes the catalog know the stored tables and returns their database.

    With a metastore this happens once.  A catalog that lives in the session also
    learns here which partitions other sessions have written since."""
    database = database_of(warehouse)
    new = not spark.catalog.tableExists(f"{database}.{S.TABLE_NAMES[-1]}")
    if new:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{warehouse}/database'")
        for name, schema in table_schemas(spark).items():
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            spark.sql(f"""CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}, day int, load_id string) USING parquet
                          PARTITIONED BY (day, load_id) CLUSTERED BY ({LINKS[name]}) SORTED BY ({LINKS[name]})
                          INTO {bucket_count(spark, warehouse)} BUCKETS LOCATION '{warehouse}/tables/{name}'""")
    return database


def stored_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """All stored rows of a table, with ``day`` and ``load_id``."""
    table = f"{declare_tables(spark, warehouse)}.{name}"
    fs, p = filesystem(spark, f"{warehouse}/tables/{name}")
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory" and fs.exists(p):
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table)


def append(rows: DataFrame, warehouse: str, name: str, load_id: str) -> None:
    """Adds a load's rows: one file per day and bucket, more where one would be large."""
    spark = rows.sparkSession
    table = f"{declare_tables(spark, warehouse)}.{name}"
    _made_here.add(load_id)
    bucket = F.pmod(F.hash(LINKS[name]), F.lit(bucket_count(spark, warehouse)))
    rows = rows.withColumns({"day": F.expr(DAY), "load_id": F.lit(load_id), "bucket": bucket}).hint("rebalance", "day", "bucket")
    rows.select(*spark.table(table).columns).write.insertInto(table)


def partitions(spark: SparkSession, warehouse: str, name: str) -> set[tuple[int, str]]:
    """Day and load of a table's partitions, from the catalog."""
    found = spark.sql(f"SHOW PARTITIONS {declare_tables(spark, warehouse)}.{name}").collect()
    return {(int(day.partition("=")[2]), load.partition("=")[2]) for day, load in (r[0].split("/") for r in found)}


def drop_partitions(spark: SparkSession, warehouse: str, name: str, old: set[tuple[int, str]]) -> list[str]:
    """Takes partitions out of a table.

    Files that this process wrote are deleted.  The folders of all others are
    returned: they are no longer read, and the store's own lifecycle rules remove them."""
    if not old:
        return []
    dropped = ", ".join(f"PARTITION (day={day}, load_id='{load}')" for day, load in sorted(old))
    spark.sql(f"ALTER TABLE {declare_tables(spark, warehouse)}.{name} DROP IF EXISTS {dropped}")
    left = []
    for day, load in sorted(old):
        folder = f"{warehouse}/tables/{name}/day={day}/load_id={load}"
        if load in _made_here:
            fs, p = filesystem(spark, folder)
            fs.delete(p, True)
        else:
            left.append(folder)
    return left


def create_current_views(spark: SparkSession, warehouse: str, database: str) -> None:
    """Creates ``<database>.<table>`` for all five tables: views of the newest committed
    cycle, after a first load.

    The audit decides which cycle that is each time a view is read, so a load changes
    all five at once, and a valid feed without entities empties its view.  Only that
    cycle's partition is read.  Views last as long as the catalog does: for good in a
    metastore, else until the application ends."""
    stored = declare_tables(spark, warehouse)
    for name, schema in table_schemas(spark).items():
        spark.sql(f"""
            CREATE OR REPLACE VIEW {database}.{name} AS
            WITH verdict AS (SELECT cycle_id, max(load_id) AS load_id, max_by(status, load_id) AS status FROM parquet.`{warehouse}/audit` GROUP BY cycle_id),
            newest AS (SELECT max(struct(cycle_id, load_id)) AS n FROM verdict WHERE status = 'committed')
            SELECT {', '.join(f'`{c}`' for c in schema.names)} FROM {stored}.{name}
            WHERE day = (SELECT cast(n.cycle_id div 1000000 as int) FROM newest) AND load_id = (SELECT n.load_id FROM newest)
              AND cycle_id = (SELECT n.cycle_id FROM newest)""")

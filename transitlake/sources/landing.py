"""Landing area: list snapshot files, pick each path's current copy, decode.

A load cycle is a landing folder ``.../cycle_id=<yyyyMMddHHmmss>/`` holding
``trip_updates.pb``, ``service_alerts.pb`` and ``vehicle_positions.pb``.  Other
names (``_SUCCESS``, ``*.tmp``, hidden files) are not snapshots.  A path can land
more than once; the copy with the latest modification time (ties: the later
landing sequence) is the file's current copy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake import schema as S
from transitlake.session import ship_package

FEED_FILES_SCHEMA = "file_id bigint, path string, modification_time timestamp, length bigint, content binary"
_CYCLE_RE = r"/cycle_id=([0-9]{14})/([^/]+)$"


def read_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read a landing folder as a binary-file listing with a fixed schema.

    The columns are renamed to the listing shape the rest of the library uses
    (``path, modification_time, length, content``).  Only ``*.pb`` files are
    listed; name checks happen in :func:`snapshot_files`.
    """
    df = (spark.read.format("binaryFile")
          .option("pathGlobFilter", "*.pb")
          .option("recursiveFileLookup", "true")
          .load(landing_path))
    return df.select(
        F.col("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length"),
        F.col("content"),
    )


def _kind_of(name: Column) -> Column:
    expr = F.lit(None).cast("string")
    for fname, kind in S.SNAPSHOT_NAMES.items():
        expr = F.when(name == F.lit(fname), F.lit(kind)).otherwise(expr)
    return expr


def spread_files(files: DataFrame) -> DataFrame:
    """Deals files out by path with an explicit count, so that decoding gets many
    tasks instead of what adaptive coalescing leaves for a few large rows; joins
    and aggregates on the path reuse it."""
    spark = files.sparkSession
    return files.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism), "path")


def snapshot_copies(listing: DataFrame, with_content: bool = True) -> DataFrame:
    """Every landed copy of a snapshot file, with the cycle and kind that its path names.

    ``listing`` has ``path, modification_time, length, content`` and optionally
    ``file_id`` (landing sequence; 0 without)."""
    file_id = F.col("file_id") if "file_id" in listing.columns else F.lit(0).cast("bigint")
    return listing.select(
        F.col("path"), F.col("modification_time"), F.col("length"),
        file_id.alias("file_id"),
        F.regexp_extract("path", _CYCLE_RE, 1).alias("_cycle"),
        F.regexp_extract("path", _CYCLE_RE, 2).alias("_name"),
        *([F.col("content")] if with_content else []),
    ).withColumn("feed_kind", _kind_of(F.col("_name"))).where(
        (F.col("_cycle") != "") & F.col("feed_kind").isNotNull()).withColumn("cycle_id", F.col("_cycle").cast("bigint")).drop("_cycle", "_name")


def snapshot_files(listing: DataFrame, with_content: bool = True) -> DataFrame:
    """Snapshot current copies: one row per snapshot path.

    Returns ``cycle_id, feed_kind, path, fetched_at, file_id, length[, content]`` plus
    ``copies`` (landed rows of the path).  File contents are shuffled once.
    """
    parsed = snapshot_copies(listing, with_content)
    if with_content:
        parsed = spread_files(parsed)

    winners = (parsed.groupBy("path")
               .agg(F.max(F.struct("modification_time", "file_id")).alias("_w"),
                    F.count(F.lit(1)).cast("int").alias("copies"))
               .select("path", F.col("_w.modification_time").alias("_wm"),
                       F.col("_w.file_id").alias("_wf"), "copies"))
    cur = parsed.join(winners, "path").where(
        (F.col("modification_time") == F.col("_wm")) & (F.col("file_id") == F.col("_wf")))
    cols = ["cycle_id", "feed_kind", "path",
            F.col("modification_time").alias("fetched_at"), "file_id", "length", "copies"]
    if with_content:
        cols.append("content")
    return cur.select(*cols)


def feed_scan(listing: DataFrame) -> DataFrame:
    """List snapshot current copies: cycle, kind, path, landing time and size."""
    return snapshot_files(listing, with_content=False).select(
        "cycle_id", "feed_kind", "path", "fetched_at", "length")


# ---------------------------------------------------------------------------
# Decoding
# ---------------------------------------------------------------------------

def _decode_batches(batches, out_schema: pa.Schema, keep: list[str]):
    from transitlake.sources import protobuf_codec as codec

    header, entity = out_schema.field("header").type, out_schema.field("entity").type
    for rb in batches:
        errors, headers, entities = [], [], []
        for c in rb.column("content"):
            h, e, error = pa.nulls(1, header), pa.nulls(0, entity.value_type), "zero_bytes"
            if c.is_valid and len(c.as_buffer()):
                try:
                    h, e = codec.to_arrow(codec.parse(c.as_py()), header, entity.value_type)
                    error = None
                except Exception as exc:  # a malformed snapshot is reported, not fatal
                    error = f"{type(exc).__name__}: {exc}"
            errors.append(error)
            headers.append(h)
            entities.append(e)
        failed = pa.array([e is not None for e in errors], pa.bool_())
        ends = pa.array(np.cumsum([0, *map(len, entities)], dtype=np.int32))
        arrays = [rb.column(k) for k in keep] + [
            pc.invert(failed),
            pa.array(errors, out_schema.field("decode_error").type),
            pa.concat_arrays(headers) if headers else pa.nulls(0, header),
            pa.ListArray.from_arrays(ends, pa.concat_arrays(entities) if entities else pa.nulls(0, entity.value_type), type=entity, mask=failed),
        ]
        yield pa.RecordBatch.from_arrays(arrays, schema=out_schema)


def decode_feeds(snapshots: DataFrame) -> DataFrame:
    """Decode each snapshot's bytes into ``header`` and ``entity``.

    Runs the protobuf parser in Arrow batches on the executors (``mapInArrow``);
    one snapshot is one record, so the work spreads across snapshots.  A zero-
    byte or malformed file gives ``decoded = false`` and a ``decode_error``; it
    never fails the job.  All non-content input columns are passed through.
    """
    ship_package(snapshots.sparkSession)
    keep = [c for c in snapshots.columns if c != "content"]
    in_fields = {f.name: f for f in snapshots.schema.fields}
    out_struct = T.StructType([in_fields[k] for k in keep] + S.DECODED_FIELDS)
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(out_struct)

    def run(batches):
        yield from _decode_batches(batches, arrow_schema, keep)

    return snapshots.mapInArrow(run, out_struct)


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored binary-file listing with its fixed schema."""
    return spark.read.schema(FEED_FILES_SCHEMA).parquet(path)

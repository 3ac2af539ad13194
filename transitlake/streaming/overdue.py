"""An alarm for cycles that stay incomplete while files keep landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitlake import schema as S
from transitlake.plans.storage import DAY, read_stored
from transitlake.session import job_folder
from transitlake.sources.landing import FEED_FILES_SCHEMA, snapshot_copies
from transitlake.streaming.jobs import run, stream_table

WAITING_SCHEMA = "cycle_id bigint, feed_kind string, modification_time timestamp, file_id bigint, length bigint"
MISSING = [f"{kind}_missing" for kind in S.FEED_KINDS]
SETTLED_SCHEMA = f"cycle_id bigint, first_landed timestamp, {', '.join(f'{m} boolean' for m in MISSING)}, day int, batch_id bigint"


def watch_cycles(landing: DataFrame, out: str, checkpoint: str, minutes: int = 5, interval: str | None = None) -> StreamingQuery:
    """Settles every cycle of a stream of landed files ``minutes`` after its first file:
    which kinds were missing or empty then?  :func:`overdue_cycles` reads the answer.

    Files are expected in the order of their modification times, which also serve as the
    clock: a cycle is settled once any file is newer than its deadline.  Until then its
    files (names and sizes, not contents) wait in a small table below ``out``, of which
    each batch writes its own version; so nothing is lost by a restart, a batch
    that runs again replaces what it wrote, and how files are cut into batches doesn't
    matter.  Files of settled cycles change nothing."""

    def settle(df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        landed = snapshot_copies(df, with_content=False).select("cycle_id", "feed_kind", "modification_time", "file_id", "length").persist()
        try:
            seen = landed.agg(F.max(F.unix_micros("modification_time")), F.collect_set(F.expr(DAY))).first()
            clock, days = seen[0] or 0, seen[1]  # one value a day
            settled = read_stored(spark, f"{out}/settled", SETTLED_SCHEMA).where(F.col("day").isin(days) & (F.col("batch_id") < epoch))
            files = read_stored(spark, f"{out}/waiting/{epoch - 1}", WAITING_SCHEMA).union(landed.join(settled, "cycle_id", "left_anti"))
            first = files.groupBy("cycle_id").agg(F.min("modification_time").alias("first_landed"))
            deadline = F.timestamp_add("MINUTE", F.lit(minutes), F.col("first_landed"))
            files = files.join(first, "cycle_id").withColumn("due", F.unix_micros(deadline) < clock)

            in_time = lambda kind: F.max_by("length", F.when(
                (F.col("feed_kind") == kind) & (F.col("modification_time") <= deadline), F.struct("modification_time", "file_id")))
            (files.where("due").groupBy("cycle_id", "first_landed")
             .agg(*[(F.coalesce(in_time(k), F.lit(0)) == 0).alias(m) for k, m in zip(S.FEED_KINDS, MISSING)])
             .withColumns({"day": F.expr(DAY), "batch_id": F.lit(epoch)}).coalesce(1)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(f"{out}/settled"))
            files.where("not due").select(*landed.columns).coalesce(1).write.mode("overwrite").parquet(f"{out}/waiting/{epoch}")
        finally:
            landed.unpersist()

    return run(landing, settle, checkpoint, interval)


def overdue_cycles(spark: SparkSession, out: str) -> DataFrame:
    """The alarms so far: one row for each cycle that lacked a usable snapshot."""
    return read_stored(spark, f"{out}/settled", SETTLED_SCHEMA).where(" or ".join(MISSING)).select("cycle_id", "first_landed", *MISSING)


def stream_overdue_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Watch the stored listing of ``landing_days`` as a stream, with a restart."""
    root = job_folder(spark, "overdue-stream")
    for _ in range(2):
        watch_cycles(stream_table(spark, folder, "landing_days", FEED_FILES_SCHEMA), f"{root}/out", f"{root}/checkpoint")
    return overdue_cycles(spark, f"{root}/out")

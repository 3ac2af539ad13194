"""Checks on landed and decoded snapshots: what loaded, what is missing or
corrupt, and what would make a cycle fail to load.

All of these work on one row per snapshot (a few per cycle), so they are
cheap; the heavy part, decoding, happens once upstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake import schema as S
from transitlake.functions.columns import cycle_epoch, cycle_time, outside_int32, rtrim_length
from transitlake.operators import flatten
from transitlake.operators.nested import may_break_rules


def feed_decode_report(feeds: DataFrame) -> DataFrame:
    """One row per snapshot: whether it decoded, its header version and time,
    and its entity count (NULL fields when it did not decode)."""
    ok = F.col("decoded")
    return feeds.select(
        "cycle_id", "feed_kind", "decoded",
        F.when(ok, F.coalesce(F.col("header.gtfs_realtime_version"), F.lit(""))).alias("version"),
        F.when(ok, F.col("header.timestamp")).cast("bigint").alias("header_time"),
        F.when(ok, F.size("entity")).cast("int").alias("n_entities"),
    )


def entity_counts(feeds: DataFrame) -> DataFrame:
    """Entities per cycle and kind: 0 for a valid empty feed, NULL when the
    kind is missing, zero bytes or undecodable."""
    n = F.when(F.col("decoded"), F.size("entity"))
    return feeds.groupBy("cycle_id").agg(*[
        F.max(F.when(F.col("feed_kind") == k, n)).cast("int").alias(f"n_{k}")
        for k in S.FEED_KINDS])


def version_check(feeds: DataFrame, expected: str = "1.0") -> DataFrame:
    """Decoded snapshots whose header version is not exactly ``expected``
    (an absent version is ''); they still load."""
    v = F.coalesce(F.col("header.gtfs_realtime_version"), F.lit(""))
    return (feeds.where(F.col("decoded") & (v != F.lit(expected)))
            .select("cycle_id", "feed_kind", v.alias("version")))


def _cycle_kinds(snapshots: DataFrame) -> DataFrame:
    """Every landed cycle crossed with the three kinds (a literal array, not a join)."""
    return (snapshots.select("cycle_id").distinct()
            .select("cycle_id", F.explode(F.array(*[F.lit(k) for k in S.FEED_KINDS])).alias("feed_kind")))


def cycle_completeness(feeds: DataFrame) -> DataFrame:
    """Per landed cycle and kind: ok, missing, zero_bytes or corrupt, and how
    many copies of the path landed."""
    snap = feeds.select("cycle_id", "feed_kind", "length", "decoded", "copies")
    state = (F.when(F.col("length").isNull(), "missing")
             .when(F.col("length") == 0, "zero_bytes")
             .when(~F.col("decoded"), "corrupt").otherwise("ok"))
    return (_cycle_kinds(snap).join(snap, ["cycle_id", "feed_kind"], "left")
            .select("cycle_id", "feed_kind", state.alias("state"),
                    F.coalesce(F.col("copies"), F.lit(0)).cast("int").alias("copies")))


def _violation(table: str, entity_pos: Column, child_pos: Column, rules: list[tuple[str, str, Column]]):
    """Turn per-row rule predicates into violation rows with one explode."""
    hits = F.array(*[F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
                     for col, rule, cond in rules])
    return (F.lit(table).alias("table_name"), entity_pos.cast("int").alias("entity_pos"),
            child_pos.cast("int").alias("child_pos"),
            F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("v"))


def _too_long(table: str) -> list[tuple[str, str, Column]]:
    return [(c, "too_long", rtrim_length(c) > F.lit(n)) for c, n in S.LENGTH_LIMITS[table].items()]


def _overflow(table: str) -> list[tuple[str, str, Column]]:
    return [(c, "int32_overflow", outside_int32(c)) for c in S.INT32_COLUMNS.get(table, [])]


def file_violations(feeds: DataFrame) -> DataFrame:
    """The violations of whole snapshots: ``missing_file`` (a kind absent or zero bytes)
    and ``decode_error``."""
    snap = feeds.select("cycle_id", "feed_kind", "length", "decoded")
    file_rule = (F.when(F.col("length").isNull() | (F.col("length") == 0), "missing_file")
                 .when(~F.col("decoded"), "decode_error"))
    return (_cycle_kinds(snap).join(snap, ["cycle_id", "feed_kind"], "left")
            .select("cycle_id", "feed_kind", F.lit(None).cast("string").alias("table_name"),
                     F.lit(None).cast("int").alias("entity_pos"), F.lit(None).cast("int").alias("child_pos"),
                     F.lit(None).cast("string").alias("column_name"), file_rule.alias("rule"))
             .where(F.col("rule").isNotNull()))


def row_violations(feeds: DataFrame) -> DataFrame:
    """The violations of rows in the flattened tables: ``no_active_period``,
    ``bad_entity_id`` (id not a 32-bit integer), ``too_long`` (beyond the column's
    length limit, trailing spaces ignored) and ``int32_overflow``."""
    t = flatten.flatten_all(feeds)
    null_int = F.lit(None).cast("int")

    def rows(table, kind, df, child, rules):
        return (df.select("cycle_id", F.lit(kind).alias("feed_kind"),
                          *_violation(table, F.col("entity_pos"), child, rules))
                .select("cycle_id", "feed_kind", "table_name", "entity_pos", "child_pos",
                        "v.column_name", "v.rule"))

    # id_entity is NULL in the flat tables exactly when the id is not a 32-bit integer
    bad_id = ("id_entity", "bad_entity_id", F.col("id_entity").isNull())
    trips, al, veh = t["trip_updates"], t["alerts"], t["vehicle_positions"]
    parts = [
        rows("trip_updates", "trips", trips, null_int,
             [bad_id] + _too_long("trip_updates")),
        rows("stop_time_updates", "trips", t["stop_time_updates"], F.col("stop_pos"),
             _too_long("stop_time_updates") + _overflow("stop_time_updates")),
        rows("alerts", "alerts", al, null_int,
             [("start", "no_active_period", F.col("start").isNull()),
              bad_id]
             + _too_long("alerts") + _overflow("alerts")),
        rows("entity_selectors", "alerts", t["entity_selectors"], F.col("sel_pos"),
             _too_long("entity_selectors")),
        rows("vehicle_positions", "vehicles", veh, null_int,
             [bad_id] + _too_long("vehicle_positions")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraint_violations(feeds: DataFrame, strict_lengths: bool = True) -> DataFrame:
    """Everything that makes a cycle fail to load, one row per violation: of files, then
    of rows.  Without ``strict_lengths``, for stores that have no such limits, values
    may have any length.

    Only snapshots that may break a row rule are flattened for it; a column ``suspect``
    can tell which they are (see :func:`may_break_rules`).
    """
    suspect = F.col("suspect") if "suspect" in feeds.columns else may_break_rules()
    out = file_violations(feeds).unionByName(row_violations(feeds.where(F.col("decoded") & suspect)))
    return out if strict_lengths else out.where("rule != 'too_long'")


def repeated_entity_ids(feeds: DataFrame) -> DataFrame:
    """Entity ids occurring more than once within one decoded snapshot
    (exact string comparison)."""
    return (feeds.where(F.col("decoded"))
            .select("cycle_id", "feed_kind", F.explode("entity.id").alias("entity_id"))
            .groupBy("cycle_id", "feed_kind", "entity_id")
            .agg(F.count(F.lit(1)).cast("int").alias("occurrences"))
            .where(F.col("occurrences") >= 2))


def duplicate_snapshot_files(snapshots: DataFrame) -> DataFrame:
    """Snapshots byte-identical to a snapshot of the same kind in an earlier
    cycle: an unchanged feed fetched again.

    Contents are compared through a SHA-256 digest and confirmed byte for
    byte against the earliest cycle holding that digest, so only small rows
    are shuffled and a hash collision cannot produce a false match.
    """
    s = (snapshots.where(F.col("length") > 0)
         .select("cycle_id", "feed_kind", "content", F.sha2("content", 256).alias("digest")))
    first = (s.groupBy("feed_kind", "digest").agg(F.min("cycle_id").alias("first_cycle_id")))
    cand = (s.select("cycle_id", "feed_kind", "digest")
            .join(first, ["feed_kind", "digest"])
            .where(F.col("cycle_id") > F.col("first_cycle_id")))
    a = s.alias("a")
    b = s.select(F.col("cycle_id").alias("first_cycle_id"), "feed_kind",
                 F.col("content").alias("first_content"))
    return (cand.join(a.select("cycle_id", "feed_kind", "content"), ["cycle_id", "feed_kind"])
            .join(b, ["first_cycle_id", "feed_kind"])
            .where(F.col("content") == F.col("first_content"))
            .select("cycle_id", "feed_kind", "first_cycle_id"))


def late_landing_files(snapshots: DataFrame, max_lag_s: int = 600) -> DataFrame:
    """Snapshots that landed more than ``max_lag_s`` seconds after their cycle time."""
    lag = F.floor((F.unix_micros("fetched_at") - cycle_epoch("cycle_id") * F.lit(1_000_000))
                  / F.lit(1_000_000)).cast("bigint")
    return (snapshots.select("cycle_id", "feed_kind", "fetched_at", lag.alias("lag_seconds"))
            .where(F.col("lag_seconds") > max_lag_s))


def snapshot_size_hourly(feeds: DataFrame) -> DataFrame:
    """Snapshot bytes and entity counts per feed kind and cycle hour."""
    return (feeds.groupBy("feed_kind", F.date_trunc("hour", cycle_time("cycle_id")).cast("timestamp_ntz").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_snapshots"),
                 F.sum("length").cast("bigint").alias("total_bytes"),
                 F.max("length").cast("bigint").alias("max_bytes"),
                 F.coalesce(F.sum(F.when(F.col("decoded"), F.size("entity"))), F.lit(0))
                 .cast("bigint").alias("n_entities")))

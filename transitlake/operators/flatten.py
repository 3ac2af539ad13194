"""Flatten decoded snapshots into the five tables.

Each function takes the decoded snapshots (``landing.decode_feeds``) and
returns one table.  Rows are keyed deterministically from the cycle and the
entity's (and child's) position in the snapshot, ``<cycle>:<entity>[:<child>]``,
so child rows carry their parent's key without a join and a replayed cycle
produces the same keys.  Flattening is a narrow transformation: no shuffle.

``absent="default"`` gives absent fields their protobuf default (0, '' or the
enum default), which is what the relational tables hold; ``absent="null"``
keeps them NULL so that, e.g., a missing delay is not read as on time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake import schema as S
from transitlake.functions.columns import enum_name, header_time, translation, try_int32


def _d(c: Column, default, absent: str) -> Column:
    return F.coalesce(c, F.lit(default)) if absent == "default" else c


def _time(absent: str) -> Column:
    return header_time("_htime") if absent == "default" else F.when(F.col("_htime").isNotNull(), header_time("_htime"))


def _entities(feeds: DataFrame, kind: str) -> DataFrame:
    return (feeds.where((F.col("feed_kind") == kind) & F.col("decoded"))
            .select("cycle_id", F.col("header.timestamp").alias("_htime"),
                    F.posexplode("entity").alias("entity_pos", "e")))


def _key(*parts) -> Column:
    """Positions are padded, so that keys sort in the order of the snapshot."""
    texts = [F.col(p).cast("string") for p in parts]
    return F.concat_ws(":", texts[0], *[F.lpad(t, F.greatest(F.lit(7), F.length(t)), F.lit("0")) for t in texts[1:]])


def trip_updates(feeds: DataFrame, absent: str = "default") -> DataFrame:
    """One row per entity of each trips snapshot, with its trip and vehicle
    descriptors and the snapshot header time.  Repeated ids and entities
    without a trip update still give a row."""
    e = _entities(feeds, "trips")
    trip, veh = F.col("e.trip_update.trip"), F.col("e.trip_update.vehicle")
    rel_default = S.TRIP_RELATIONSHIP_DEFAULT if absent == "default" else None
    return e.select(
        _key("cycle_id", "entity_pos").alias("oid"), "cycle_id", "entity_pos",
        try_int32(F.col("e.id")).alias("id_entity"),
        _d(trip["trip_id"], "", absent).alias("trip_id"),
        _d(trip["route_id"], "", absent).alias("route_id"),
        _d(trip["start_time"], "", absent).alias("trip_start_time"),
        _d(trip["start_date"], "", absent).alias("trip_start_date"),
        enum_name(trip["schedule_relationship"], S.TRIP_RELATIONSHIP, rel_default).alias("schedule_relationship"),
        _d(veh["id"], "", absent).alias("vehicle_id"),
        _d(veh["label"], "", absent).alias("vehicle_label"),
        _d(veh["license_plate"], "", absent).alias("vehicle_license_plate"),
        _time(absent).alias("timestamp"),
    )


def _stop_rows(feeds: DataFrame) -> DataFrame:
    e = _entities(feeds, "trips")
    return e.select(
        "cycle_id", "entity_pos", F.col("e.trip_update.trip").alias("trip"),
        F.posexplode(F.col("e.trip_update.stop_time_update")).alias("stop_pos", "s"))


def stop_time_updates(feeds: DataFrame) -> DataFrame:
    """One row per stop time update, with protobuf defaults.

    An absent arrival or departure gives 0 for its delay, time and
    uncertainty.  ``schedule_relationship`` is the trip's, not the stop's own.
    ``trip_update_id`` is the parent trip row's key.
    """
    s = _stop_rows(feeds)
    arr, dep = F.col("s.arrival"), F.col("s.departure")
    return s.select(
        _key("cycle_id", "entity_pos", "stop_pos").alias("oid"), "cycle_id", "entity_pos", "stop_pos",
        F.coalesce(F.col("s.stop_sequence"), F.lit(0)).cast("bigint").alias("stop_sequence"),
        F.coalesce(F.col("s.stop_id"), F.lit("")).alias("stop_id"),
        F.coalesce(arr["delay"], F.lit(0)).alias("arrival_delay"),
        F.coalesce(arr["time"], F.lit(0)).cast("bigint").alias("arrival_time"),
        F.coalesce(arr["uncertainty"], F.lit(0)).alias("arrival_uncertainty"),
        F.coalesce(dep["delay"], F.lit(0)).alias("departure_delay"),
        F.coalesce(dep["time"], F.lit(0)).cast("bigint").alias("departure_time"),
        F.coalesce(dep["uncertainty"], F.lit(0)).alias("departure_uncertainty"),
        enum_name(F.col("trip.schedule_relationship"), S.TRIP_RELATIONSHIP,
                  S.TRIP_RELATIONSHIP_DEFAULT).alias("schedule_relationship"),
        _key("cycle_id", "entity_pos").alias("trip_update_id"),
    )


def stop_time_updates_nullable(feeds: DataFrame) -> DataFrame:
    """Stop time updates with absent fields kept NULL.

    An absent arrival or departure gives NULL for all three of its values; a
    field present with value 0 stays 0.  Both the stop's own relationship and
    the trip's are reported, NULL when absent.
    """
    s = _stop_rows(feeds)
    arr, dep = F.col("s.arrival"), F.col("s.departure")
    return s.select(
        "cycle_id", "entity_pos", "stop_pos",
        F.col("s.stop_sequence").cast("bigint").alias("stop_sequence"),
        F.col("s.stop_id").alias("stop_id"),
        arr["delay"].alias("arrival_delay"), arr["time"].cast("bigint").alias("arrival_time"),
        arr["uncertainty"].alias("arrival_uncertainty"),
        dep["delay"].alias("departure_delay"), dep["time"].cast("bigint").alias("departure_time"),
        dep["uncertainty"].alias("departure_uncertainty"),
        enum_name(F.col("s.schedule_relationship"), S.STOP_RELATIONSHIP, None).alias("stop_relationship"),
        enum_name(F.col("trip.schedule_relationship"), S.TRIP_RELATIONSHIP, None).alias("trip_relationship"),
    )


def skipped_stop_predictions(feeds: DataFrame) -> DataFrame:
    """Stop time updates whose own relationship is SKIPPED or NO_DATA
    (an absent relationship means SCHEDULED)."""
    s = _stop_rows(feeds)
    rel = enum_name(F.col("s.schedule_relationship"), S.STOP_RELATIONSHIP, S.STOP_RELATIONSHIP_DEFAULT)
    return (s.select("cycle_id", "entity_pos", "stop_pos",
                     F.coalesce(F.col("trip.trip_id"), F.lit("")).alias("trip_id"),
                     F.coalesce(F.col("trip.route_id"), F.lit("")).alias("route_id"),
                     F.coalesce(F.col("s.stop_id"), F.lit("")).alias("stop_id"),
                     rel.alias("stop_relationship"))
            .where(F.col("stop_relationship").isin("SKIPPED", "NO_DATA")))


def alerts(feeds: DataFrame, lang: str = "it", absent: str = "default", fallback: bool = False) -> DataFrame:
    """One row per alert entity: first active period (NULL bounds when there
    is none, 0 for an absent bound), cause and effect names (their enum
    defaults when absent) and the chosen ``lang`` texts, kept byte for byte; with
    ``fallback``, an untagged text stands in where no other is chosen."""
    e = _entities(feeds, "alerts")
    a = F.col("e.alert")
    first = F.get(a["active_period"], 0)
    return e.select(
        _key("cycle_id", "entity_pos").alias("oid"), "cycle_id", "entity_pos",
        try_int32(F.col("e.id")).alias("id_entity"),
        F.when(first.isNotNull(), _d(first["start"], 0, absent)).cast("bigint").alias("start"),
        F.when(first.isNotNull(), _d(first["end"], 0, absent)).cast("bigint").alias("end"),
        enum_name(a["cause"], S.CAUSE, S.CAUSE_DEFAULT if absent == "default" else None).alias("cause"),
        enum_name(a["effect"], S.EFFECT, S.EFFECT_DEFAULT if absent == "default" else None).alias("effect"),
        translation(a["url"]["translation"], lang, fallback).alias("url"),
        translation(a["header_text"]["translation"], lang, fallback).alias("header_text"),
        translation(a["description_text"]["translation"], lang, fallback).alias("description_text"),
        _time(absent).alias("timestamp"),
    )


def entity_selectors(feeds: DataFrame, absent: str = "default") -> DataFrame:
    """One row per informed entity of each alert; ``alert_id`` is the parent
    alert row's key.  Absent strings are '' and an absent route type 0."""
    e = _entities(feeds, "alerts")
    s = e.select("cycle_id", "entity_pos",
                 F.posexplode(F.col("e.alert.informed_entity")).alias("sel_pos", "x"))
    x, trip = F.col("x"), F.col("x.trip")
    return s.select(
        _key("cycle_id", "entity_pos", "sel_pos").alias("oid"), "cycle_id", "entity_pos", "sel_pos",
        _d(x["agency_id"], "", absent).alias("agency_id"),
        _d(x["route_id"], "", absent).alias("route_id"),
        _d(x["route_type"], 0, absent).alias("route_type"),
        _d(x["stop_id"], "", absent).alias("stop_id"),
        _d(trip["trip_id"], "", absent).alias("trip_id"),
        _d(trip["route_id"], "", absent).alias("trip_route_id"),
        _d(trip["start_time"], "", absent).alias("trip_start_time"),
        _d(trip["start_date"], "", absent).alias("trip_start_date"),
        _key("cycle_id", "entity_pos").alias("alert_id"),
    )


def vehicle_positions(feeds: DataFrame, absent: str = "default") -> DataFrame:
    """One row per vehicle entity with trip, vehicle descriptor and position.

    Positions are float32 on the wire and are widened exactly to double; an
    absent position gives 0.0 for all four values.
    """
    e = _entities(feeds, "vehicles")
    v = F.col("e.vehicle")
    trip, veh, pos = v["trip"], v["vehicle"], v["position"]

    def p(name):
        return _d(pos[name].cast("double"), 0.0, absent).alias(f"position_{name}")

    return e.select(
        _key("cycle_id", "entity_pos").alias("oid"), "cycle_id", "entity_pos",
        try_int32(F.col("e.id")).alias("id_entity"),
        _d(trip["trip_id"], "", absent).alias("trip_id"),
        _d(trip["route_id"], "", absent).alias("route_id"),
        _d(trip["start_time"], "", absent).alias("trip_start_time"),
        _d(trip["start_date"], "", absent).alias("trip_start_date"),
        _d(veh["id"], "", absent).alias("vehicle_id"),
        _d(veh["label"], "", absent).alias("vehicle_label"),
        _d(veh["license_plate"], "", absent).alias("vehicle_license_plate"),
        p("latitude"), p("longitude"), p("bearing"), p("speed"),
        _time(absent).alias("timestamp"),
    )


def flatten_all(feeds: DataFrame, lang: str = "it") -> dict[str, DataFrame]:
    """All five tables from one decoded input, keyed by table name."""
    return {
        "trip_updates": trip_updates(feeds),
        "stop_time_updates": stop_time_updates(feeds),
        "alerts": alerts(feeds, lang),
        "entity_selectors": entity_selectors(feeds),
        "vehicle_positions": vehicle_positions(feeds),
    }

"""Schemas: the GTFS-realtime messages the loader reads, the decoded shape
Spark works with, and the five output tables.

The protobuf side is described field by field with the public GTFS-realtime
field numbers, so the decoder needs no generated bindings.  Only the fields
the tables use are declared; everything else in a feed is kept by protobuf as
unknown fields and ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

FEED_KINDS = ("trips", "alerts", "vehicles")

# Snapshot file name -> feed kind.  Names are matched exactly.
SNAPSHOT_NAMES = {
    "trip_updates.pb": "trips",
    "service_alerts.pb": "alerts",
    "vehicle_positions.pb": "vehicles",
}

# Enum names by number, from the public GTFS-realtime schema.
TRIP_RELATIONSHIP = {0: "SCHEDULED", 1: "ADDED", 2: "UNSCHEDULED", 3: "CANCELED",
                     5: "REPLACEMENT", 6: "DUPLICATED", 7: "DELETED", 8: "NEW"}
STOP_RELATIONSHIP = {0: "SCHEDULED", 1: "SKIPPED", 2: "NO_DATA", 3: "UNSCHEDULED"}
CAUSE = {1: "UNKNOWN_CAUSE", 2: "OTHER_CAUSE", 3: "TECHNICAL_PROBLEM", 4: "STRIKE",
         5: "DEMONSTRATION", 6: "ACCIDENT", 7: "HOLIDAY", 8: "WEATHER", 9: "MAINTENANCE",
         10: "CONSTRUCTION", 11: "POLICE_ACTIVITY", 12: "MEDICAL_EMERGENCY"}
EFFECT = {1: "NO_SERVICE", 2: "REDUCED_SERVICE", 3: "SIGNIFICANT_DELAYS", 4: "DETOUR",
          5: "ADDITIONAL_SERVICE", 6: "MODIFIED_SERVICE", 7: "OTHER_EFFECT",
          8: "UNKNOWN_EFFECT", 9: "STOP_MOVED", 10: "NO_EFFECT", 11: "ACCESSIBILITY_ISSUE"}

# Protobuf defaults of the enums (the value an absent field reads as).
TRIP_RELATIONSHIP_DEFAULT = 0
STOP_RELATIONSHIP_DEFAULT = 0
CAUSE_DEFAULT = 1
EFFECT_DEFAULT = 8

# --------------------------------------------------------------------------
# Protobuf messages: (name, [(number, field name, type, label, message type)])
# type is a protobuf scalar name or "message"/"enum"; label "opt" or "rep".
# All fields are declared optional so that a feed missing a field the public
# schema marks as required still parses; absence is reported as NULL.
# --------------------------------------------------------------------------
PROTO_MESSAGES = [
    ("FeedMessage", [(1, "header", "message", "opt", "FeedHeader"),
                     (2, "entity", "message", "rep", "FeedEntity")]),
    ("FeedHeader", [(1, "gtfs_realtime_version", "string", "opt", None),
                    (2, "incrementality", "int32", "opt", None),
                    (3, "timestamp", "uint64", "opt", None)]),
    ("FeedEntity", [(1, "id", "string", "opt", None),
                    (2, "is_deleted", "bool", "opt", None),
                    (3, "trip_update", "message", "opt", "TripUpdate"),
                    (4, "vehicle", "message", "opt", "VehiclePosition"),
                    (5, "alert", "message", "opt", "Alert")]),
    ("TripUpdate", [(1, "trip", "message", "opt", "TripDescriptor"),
                    (2, "stop_time_update", "message", "rep", "StopTimeUpdate"),
                    (3, "vehicle", "message", "opt", "VehicleDescriptor")]),
    ("StopTimeEvent", [(1, "delay", "int32", "opt", None),
                       (2, "time", "int64", "opt", None),
                       (3, "uncertainty", "int32", "opt", None)]),
    ("StopTimeUpdate", [(1, "stop_sequence", "uint32", "opt", None),
                        (2, "arrival", "message", "opt", "StopTimeEvent"),
                        (3, "departure", "message", "opt", "StopTimeEvent"),
                        (4, "stop_id", "string", "opt", None),
                        (5, "schedule_relationship", "int32", "opt", None)]),
    ("TripDescriptor", [(1, "trip_id", "string", "opt", None),
                        (2, "start_time", "string", "opt", None),
                        (3, "start_date", "string", "opt", None),
                        (4, "schedule_relationship", "int32", "opt", None),
                        (5, "route_id", "string", "opt", None)]),
    ("VehicleDescriptor", [(1, "id", "string", "opt", None),
                           (2, "label", "string", "opt", None),
                           (3, "license_plate", "string", "opt", None)]),
    ("VehiclePosition", [(1, "trip", "message", "opt", "TripDescriptor"),
                         (2, "position", "message", "opt", "Position"),
                         (8, "vehicle", "message", "opt", "VehicleDescriptor")]),
    ("Position", [(1, "latitude", "float", "opt", None),
                  (2, "longitude", "float", "opt", None),
                  (3, "bearing", "float", "opt", None),
                  (5, "speed", "float", "opt", None)]),
    ("Alert", [(1, "active_period", "message", "rep", "TimeRange"),
               (5, "informed_entity", "message", "rep", "EntitySelector"),
               (6, "cause", "int32", "opt", None),
               (7, "effect", "int32", "opt", None),
               (8, "url", "message", "opt", "TranslatedString"),
               (10, "header_text", "message", "opt", "TranslatedString"),
               (11, "description_text", "message", "opt", "TranslatedString")]),
    ("TimeRange", [(1, "start", "uint64", "opt", None),
                   (2, "end", "uint64", "opt", None)]),
    ("EntitySelector", [(1, "agency_id", "string", "opt", None),
                        (2, "route_id", "string", "opt", None),
                        (3, "route_type", "int32", "opt", None),
                        (4, "trip", "message", "opt", "TripDescriptor"),
                        (5, "stop_id", "string", "opt", None)]),
    ("TranslatedString", [(1, "translation", "message", "rep", "Translation")]),
    ("Translation", [(1, "text", "string", "opt", None),
                     (2, "language", "string", "opt", None)]),
]
# Enums are declared as int32 on the wire (same varint encoding), so an enum
# number unknown to this schema is still read rather than dropped.

_SCALAR = {
    "string": T.StringType(), "bool": T.BooleanType(), "int32": T.IntegerType(),
    "uint32": T.LongType(), "int64": T.LongType(), "uint64": T.LongType(),
    "float": T.FloatType(), "double": T.DoubleType(),
}


def _spark_type(msg_name: str) -> T.StructType:
    fields = dict(PROTO_MESSAGES)[msg_name]
    out = []
    for _num, name, typ, label, sub in fields:
        st = _spark_type(sub) if typ == "message" else _SCALAR[typ]
        if label == "rep":
            st = T.ArrayType(st, containsNull=False)
        out.append(T.StructField(name, st, True))
    return T.StructType(out)


HEADER_TYPE = _spark_type("FeedHeader")
ENTITY_TYPE = _spark_type("FeedEntity")

# One row per snapshot file, as the landing scan lists it.
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("cycle_id", T.LongType(), False),
    T.StructField("feed_kind", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("length", T.LongType(), True),
    T.StructField("content", T.BinaryType(), True),
])

# What a binary-file listing of the landing area gives.
LANDING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])

# Decoded snapshot: the snapshot columns (without content) plus the message.
DECODED_FIELDS = [
    T.StructField("decoded", T.BooleanType(), False),
    T.StructField("decode_error", T.StringType(), True),
    T.StructField("header", HEADER_TYPE, True),
    T.StructField("entity", T.ArrayType(ENTITY_TYPE, containsNull=False), True),
]

# The five history tables as stored (keys are the loader's row keys).
HISTORY_TABLES = {
    "trip_updates": "trip_history",
    "stop_time_updates": "stop_history",
    "alerts": "alert_history",
    "entity_selectors": "selector_history",
    "vehicle_positions": "position_history",
}
TABLE_NAMES = tuple(HISTORY_TABLES)

# Column length limits of the relational tables the loader fills.
LENGTH_LIMITS = {
    "trip_updates": {"trip_id": 100, "route_id": 10, "trip_start_time": 8,
                     "trip_start_date": 10, "schedule_relationship": 9, "vehicle_id": 20,
                     "vehicle_label": 15, "vehicle_license_plate": 10},
    "stop_time_updates": {"stop_id": 10, "schedule_relationship": 9},
    "alerts": {"cause": 20, "effect": 20, "url": 300, "header_text": 1000,
               "description_text": 4000},
    "entity_selectors": {"agency_id": 15, "route_id": 10, "stop_id": 10, "trip_id": 100,
                         "trip_route_id": 10, "trip_start_time": 8, "trip_start_date": 10},
    "vehicle_positions": {"trip_id": 100, "route_id": 10, "trip_start_time": 8,
                          "trip_start_date": 10, "vehicle_id": 20, "vehicle_label": 15,
                          "vehicle_license_plate": 10},
}

# Integer columns stored as 32-bit in the relational tables.
INT32_COLUMNS = {
    "stop_time_updates": ["stop_sequence", "arrival_time", "departure_time"],
    "alerts": ["start", "end"],
}

# Where tables with several rows an entity have these rows, within the entity.
CHILDREN = {"stop_time_updates": "trip_update.stop_time_update", "entity_selectors": "alert.informed_entity"}

# Where the columns come from: within the entity, or within the snapshot's header, the
# table's own row (see CHILDREN) or the alert's first active period.
_TRIP = {"trip_id": "trip.trip_id", "route_id": "trip.route_id", "trip_start_time": "trip.start_time", "trip_start_date": "trip.start_date"}
_VEHICLE = {"vehicle_id": "vehicle.id", "vehicle_label": "vehicle.label", "vehicle_license_plate": "vehicle.license_plate"}
SOURCES = {
    "trip_updates": {c: f"trip_update.{p}" for c, p in {**_TRIP, "schedule_relationship": "trip.schedule_relationship", **_VEHICLE}.items()} | {
        "timestamp": "header.timestamp"},
    "stop_time_updates": {
        "stop_sequence": "row.stop_sequence", "stop_id": "row.stop_id",
        **{f"{e}_{f}": f"row.{e}.{f}" for e in ("arrival", "departure") for f in ("delay", "time", "uncertainty")},
        "schedule_relationship": "trip_update.trip.schedule_relationship"},
    "alerts": {
        "start": "period.start", "end": "period.end", "cause": "alert.cause", "effect": "alert.effect", "url": "alert.url.translation",
        "header_text": "alert.header_text.translation", "description_text": "alert.description_text.translation", "timestamp": "header.timestamp"},
    "entity_selectors": {
        "agency_id": "row.agency_id", "route_id": "row.route_id", "route_type": "row.route_type", "stop_id": "row.stop_id", "trip_id": "row.trip.trip_id",
        "trip_route_id": "row.trip.route_id", "trip_start_time": "row.trip.start_time", "trip_start_date": "row.trip.start_date"},
    "vehicle_positions": {c: f"vehicle.{p}" for c, p in {**_TRIP, **_VEHICLE}.items()} | {
        f"position_{f}": f"vehicle.position.{f}" for f in ("latitude", "longitude", "bearing", "speed")} | {"timestamp": "header.timestamp"},
}
TEXTS = ("url", "header_text", "description_text")
ENUMS = {"schedule_relationship": TRIP_RELATIONSHIP, "cause": CAUSE, "effect": EFFECT}
KINDS = {"trip_updates": "trips", "stop_time_updates": "trips", "alerts": "alerts", "entity_selectors": "alerts", "vehicle_positions": "vehicles"}

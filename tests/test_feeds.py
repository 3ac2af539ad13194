"""Decoding and flattening of snapshots built by the test itself.

The feeds below are made up for the test: each entity exercises one edge of
the loading rules (absent fields, translations, periods, ids, overflow).
"""

import os

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from transitlake import schema as S
from transitlake.functions import columns
from transitlake.operators import checks, flatten, nested
from transitlake.plans import ingest as I
from transitlake.sources import protobuf_codec as codec
from transitlake.sources.landing import decode_feeds, read_feed_files, snapshot_files

CYCLE = 20240102030400


def tr(*pairs):
    return {"translation": [{"text": t, "language": lang} for t, lang in pairs]}


ALERTS = [
    {"id": "1", "alert": {"active_period": [{"start": 100, "end": 200}, {"start": 300}],
                          "informed_entity": [{"route_id": "R1", "route_type": 3},
                                              {"stop_id": "S9", "trip": {"trip_id": "T1"}}],
                          "header_text": tr(("only english", "en")),
                          "description_text": tr(("a", "en"), ("b", "it"), ("c", "it")),
                          "url": tr(("x", "IT"), ("y", "it-IT"))}},
    {"id": "2", "alert": {"active_period": [{"start": 5}],
                          "header_text": tr(("untagged", None), ("english", "en"))}},
    {"id": "A1", "alert": {"active_period": []}},
]

TRIPS = [
    {"id": "007", "trip_update": {"trip": {"trip_id": "T7", "route_id": "R1", "schedule_relationship": 3},
                                  "stop_time_update": [
                                      {"stop_sequence": 1, "stop_id": "S1", "departure": {"delay": 5, "time": 10}},
                                      {"stop_sequence": 2, "stop_id": "S2", "schedule_relationship": 1,
                                       "arrival": {"delay": 0, "time": 2 ** 31}}]}},
    {"id": "8"},
    {"id": "9", "trip_update": {"trip": {"trip_id": "T9", "route_id": "ROUTE_TOO_LONG",
                                         "schedule_relationship": 2}}},
]

VEHICLES = [
    {"id": "5", "vehicle": {"position": {"latitude": 41.9028, "longitude": 12.4964}, "vehicle": {"id": "V5"}}},
    {"id": "6", "vehicle": {"vehicle": {"id": "V6"}}},
]


@pytest.fixture(scope="module")
def feeds(spark):
    rows = [
        (CYCLE, "trips", "p/trips", 1, codec.encode({"gtfs_realtime_version": "2.0", "timestamp": 1704164640}, TRIPS)),
        (CYCLE, "alerts", "p/alerts", 1, codec.encode({"gtfs_realtime_version": "1.0"}, ALERTS)),
        (CYCLE, "vehicles", "p/vehicles", 1, codec.encode({"gtfs_realtime_version": "1.0"}, VEHICLES)),
        (CYCLE + 100, "trips", "p/t2", 1, codec.encode({"gtfs_realtime_version": "1.0"}, TRIPS)[:-3]),
        (CYCLE + 100, "alerts", "p/a2", 1, b""),
    ]
    df = spark.createDataFrame(rows, "cycle_id bigint, feed_kind string, path string, copies int, content binary")
    return decode_feeds(df.withColumn("length", F.length("content").cast("bigint"))).cache()


def test_round_trip():
    header, entity = (to_arrow_type(t) for t in (S.HEADER_TYPE, S.ENTITY_TYPE))
    message = codec.parse(codec.encode({"gtfs_realtime_version": "1.0", "timestamp": 2 ** 64 - 5}, TRIPS))
    (h,), e = (a.to_pylist() for a in codec.to_arrow(message, header, entity))
    assert h == {"gtfs_realtime_version": "1.0", "incrementality": None, "timestamp": -5}
    assert e[0]["trip_update"]["stop_time_update"][1]["arrival"]["time"] == 2 ** 31
    assert e[0]["trip_update"]["stop_time_update"][1]["arrival"]["delay"] == 0
    assert e[0]["trip_update"]["stop_time_update"][0]["arrival"] is None
    assert e[1]["trip_update"] is None
    assert [len(a) for a in codec.to_arrow(codec.parse(b""), header, entity)] == [1, 0]


def test_corrupt_and_empty_are_reported(feeds):
    rep = {(r.cycle_id, r.feed_kind): r for r in checks.feed_decode_report(feeds).collect()}
    assert rep[(CYCLE, "trips")].decoded and rep[(CYCLE, "trips")].version == "2.0"
    assert rep[(CYCLE, "alerts")].header_time is None
    assert not rep[(CYCLE + 100, "trips")].decoded
    assert not rep[(CYCLE + 100, "alerts")].decoded


def test_trip_rows(feeds):
    rows = {r.entity_pos: r for r in flatten.trip_updates(feeds).collect()}
    assert rows[0].id_entity == 7 and rows[0].schedule_relationship == "CANCELED"
    assert rows[1].trip_id == "" and rows[1].schedule_relationship == "SCHEDULED"
    assert str(rows[0].timestamp) == "2024-01-02 03:04:00"
    stops = {r.stop_pos: r for r in flatten.stop_time_updates(feeds).collect()}
    assert stops[0].arrival_time == 0 and stops[0].departure_delay == 5
    assert stops[1].schedule_relationship == "CANCELED" and stops[1].arrival_time == 2 ** 31
    assert stops[0].trip_update_id == rows[0].oid
    nullable = {r.stop_pos: r for r in flatten.stop_time_updates_nullable(feeds).collect()}
    assert nullable[0].arrival_delay is None and nullable[1].arrival_delay == 0
    assert nullable[1].stop_relationship == "SKIPPED"


def test_alert_rows_and_translations(feeds):
    rows = {r.entity_pos: r for r in flatten.alerts(feeds).collect()}
    assert (rows[0].start, rows[0].end) == (100, 200)
    assert rows[0].header_text == "only english"
    assert rows[0].description_text == "b"
    assert rows[0].url is None
    assert rows[1].header_text is None and rows[1].end == 0
    assert rows[2].start is None and rows[2].id_entity is None
    assert rows[0].cause == "UNKNOWN_CAUSE" and rows[0].effect == "UNKNOWN_EFFECT"
    sel = flatten.entity_selectors(feeds).collect()
    assert len(sel) == 2 and {s.alert_id for s in sel} == {rows[0].oid}


def test_vehicle_rows(feeds):
    rows = {r.entity_pos: r for r in flatten.vehicle_positions(feeds).collect()}
    assert rows[0].position_latitude == 41.902801513671875
    assert rows[1].position_latitude == 0.0 and rows[1].position_speed == 0.0


def test_constraints_reject_the_cycle(feeds):
    v = checks.constraint_violations(feeds).where(F.col("cycle_id") == CYCLE).collect()
    rules = {(r.table_name, r.column_name, r.rule) for r in v}
    assert ("alerts", "start", "no_active_period") in rules
    assert ("alerts", "id_entity", "bad_entity_id") in rules
    assert ("trip_updates", "route_id", "too_long") in rules
    assert ("trip_updates", "schedule_relationship", "too_long") in rules
    assert ("stop_time_updates", "arrival_time", "int32_overflow") in rules
    audit = {r.cycle_id: r for r in I.cycle_audit(feeds, checks.constraint_violations(feeds)).collect()}
    assert audit[CYCLE].status == "rejected" and audit[CYCLE].warnings == 1
    assert audit[CYCLE + 100].status == "incomplete"


def test_rows_are_checked_only_where_a_rule_may_break(spark, feeds):
    """The quick test within nested snapshots leaves no violation out, and clears clean ones."""
    key = lambda r: str(tuple(r))
    every = [*checks.file_violations(feeds).collect(), *checks.row_violations(feeds).collect()]
    assert sorted(map(key, checks.constraint_violations(feeds).collect())) == sorted(map(key, every))
    assert {r.rule for r in checks.constraint_violations(feeds, strict_lengths=False).collect()} == {r.rule for r in every} - {"too_long"}
    assert [r.feed_kind for r in feeds.where(F.col("decoded") & ~nested.may_break_rules()).collect()] == ["vehicles"]


def test_absent_fields(feeds):
    found = {(r.table_name, r.column_name): (r.n_rows, r.n_absent) for r in nested.field_presence(feeds).collect()}
    assert found["trip_updates", "trip_id"] == (3, 1) and found["trip_updates", "timestamp"] == (3, 0)
    assert found["stop_time_updates", "arrival_delay"] == (2, 1) and found["stop_time_updates", "schedule_relationship"] == (2, 0)
    assert found["alerts", "start"] == (3, 1) and found["alerts", "end"] == (3, 2) and found["alerts", "timestamp"] == (3, 3)
    assert found["alerts", "url"] == (3, 2) and found["alerts", "header_text"] == (3, 1)
    assert found["entity_selectors", "route_type"] == (2, 1) and found["entity_selectors", "trip_id"] == (2, 1)
    assert found["vehicle_positions", "position_latitude"] == (2, 1) and found["vehicle_positions", "position_speed"] == (2, 2)
    assert len(found) == sum(len(c) for c in S.SOURCES.values())


@pytest.mark.parametrize("table", ["trip_updates", "alerts", "entity_selectors", "vehicle_positions"])
def test_absent_as_null_agrees_with_presence(feeds, table):
    """Every column has as many NULLs as the feed has absent values."""
    rows = getattr(flatten, table)(feeds, absent="null")
    nulls = rows.select([F.count_if(F.col(c).isNull()).alias(c) for c in S.SOURCES[table] if c not in S.TEXTS]).first().asDict()
    found = {r.column_name: r.n_absent for r in nested.field_presence(feeds).where(F.col("table_name") == table).collect()}
    assert nulls == {c: found[c] for c in nulls}


def test_untagged_text_as_fallback(feeds):
    rows = {r.entity_pos: r for r in flatten.alerts(feeds, fallback=True).collect()}
    assert rows[1].header_text == "untagged" and rows[0].description_text == "b" and rows[0].url is None


def test_versions_and_counts(spark):
    content = [codec.encode({}, []), codec.encode({"gtfs_realtime_version": "1.0"}, VEHICLES), codec.encode({"gtfs_realtime_version": "1"}, ALERTS), b""]
    rows = [(CYCLE, "trips", content[0]), (CYCLE, "vehicles", content[1]), (CYCLE, "alerts", content[2]), (CYCLE + 100, "trips", content[3])]
    feeds = decode_feeds(spark.createDataFrame(rows, "cycle_id bigint, feed_kind string, content binary"))
    assert sorted(map(tuple, checks.version_check(feeds).collect())) == [(CYCLE, "alerts", "1"), (CYCLE, "trips", "")]
    assert sorted(map(tuple, checks.entity_counts(feeds).collect())) == [(CYCLE, 0, 3, 2), (CYCLE + 100, None, None, None)]


def test_archive_folders(spark):
    row = spark.sql("SELECT TIMESTAMP_NTZ'2024-01-02 03:04:05.000678' AS t, 'file:/x/a.b.pb' AS path")
    made = lambda template: row.select(columns.archive_path("path", F.col("t"), template)).first()[0]
    assert made("%Y/%m/%d/%H/") == "2024/01/02/03/a_20240102_030405.pb"
    assert made("kept/%Y-%m-%d/%H%M/") == "kept/2024-01-02/0304/a_20240102_030405.pb"
    assert made("%S%f%%/%x") == "05678%%/%xa_20240102_030405.pb" and made("") == "a_20240102_030405.pb"


def test_landing_counts_match_python_decoder(spark):
    """Entity counts per snapshot equal a direct protobuf decode of the same
    current copies."""
    folder = os.path.join(data_dir(), "sf0.01")
    listing = read_feed_files(spark, f"{folder}/feed_files.parquet")
    snaps = snapshot_files(listing).collect()
    expected = {}
    for s in snaps:
        try:
            n = len(codec.parse(bytes(s.content)).entity) if s.length else None
        except Exception:
            n = None
        expected[(s.cycle_id, s.feed_kind)] = n
    got = {(r.cycle_id, r.feed_kind): r.n_entities
           for r in checks.feed_decode_report(decode_feeds(snapshot_files(listing))).collect()}
    assert got == expected

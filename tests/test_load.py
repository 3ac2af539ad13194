"""The load job over snapshots made up here: split arrivals, interruptions,
newer copies, reruns, and a live landing folder."""

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest

from transitlake.operators import alerts
from transitlake.plans import history_jobs as H
from transitlake.plans import ingest as I
from transitlake.plans import storage, upkeep
from transitlake.sources import protobuf_codec as codec
from transitlake.sources.landing import FEED_FILES_SCHEMA
from transitlake.plans.run_log import read_log
from transitlake.streaming.overdue import overdue_cycles, stream_overdue_cycles, watch_cycles

HEADER = {"gtfs_realtime_version": "1.0", "timestamp": 1704164640}
NAMES = {"trips": "trip_updates.pb", "alerts": "service_alerts.pb", "vehicles": "vehicle_positions.pb"}
LANDED = dt.datetime(2024, 1, 2, 3, 5, tzinfo=dt.timezone.utc)


def trips(n):
    stops = [{"stop_sequence": k, "stop_id": f"S{k}", "arrival": {"delay": 5, "time": 100 + k}} for k in (1, 2)]
    return [{"id": str(i), "trip_update": {"trip": {"trip_id": f"T{i}"}, "stop_time_update": stops}} for i in range(n)]


def content(kind, n=3):
    entities = {"trips": trips(n), "alerts": [], "vehicles": [{"id": str(i), "vehicle": {"vehicle": {"id": f"V{i}"}}} for i in range(n)]}
    return codec.encode(HEADER, entities[kind])


def landed(cycle, kind, file_id, data=None, minutes=0):
    data = content(kind) if data is None else data
    return (file_id, f"file:/landing/cycle_id={cycle}/{NAMES[kind]}", LANDED + dt.timedelta(minutes=minutes), len(data), data)


@pytest.fixture
def load(spark, tmp_path):
    warehouse = f"{tmp_path}/warehouse"

    def run(*files, **how):
        I.ingest(spark, spark.createDataFrame(list(files), FEED_FILES_SCHEMA), warehouse, **how)
        return state()

    def state():
        verdicts = {r.cycle_id: (r.status, r.errors) for r in I.read_audit(spark, warehouse).collect()}
        counts = {(r.cycle_id, r.table_name): r.row_count for r in I.table_counts(spark, warehouse, I.committed_loads(spark, warehouse)).collect()}
        return verdicts, counts

    run.state, run.warehouse = state, warehouse
    return run


def full(cycle, n=3):
    return {(cycle, "trip_updates"): n, (cycle, "stop_time_updates"): 2 * n, (cycle, "alerts"): 0,
            (cycle, "entity_selectors"): 0, (cycle, "vehicle_positions"): 3}


CYCLE = 20240102030400


def test_first_load_of_clean_feeds(load):
    assert load(*(landed(CYCLE, k, i) for i, k in enumerate(NAMES))) == ({CYCLE: ("committed", 0)}, full(CYCLE))


def test_nothing_landed(load):
    assert load() == ({}, {})


def test_files_of_a_cycle_arrive_one_by_one(load):
    order = ["vehicles", "trips", "alerts"]
    for i, kind in enumerate(order[:2]):
        assert load(landed(CYCLE, kind, i)) == ({CYCLE: ("incomplete", 2 - i)}, {})
    assert load(landed(CYCLE, order[2], 2)) == ({CYCLE: ("committed", 0)}, full(CYCLE))


def test_newer_copies_replace_older_ones(load):
    files = [landed(CYCLE, k, i) for i, k in enumerate(NAMES)]
    load(*files)
    assert load(landed(CYCLE, "trips", 7, content("trips", 5), minutes=9))[1] == full(CYCLE, 5)
    assert load(landed(CYCLE, "trips", 8, content("trips", 6), minutes=9))[1] == full(CYCLE, 6)  # equal times: the later file
    assert load(*files)[1] == full(CYCLE, 6)
    assert load(landed(CYCLE, "trips", 9, b"\x00bad", minutes=10)) == ({CYCLE: ("rejected", 1)}, {})


def files_below(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_a_rerun_writes_nothing(load):
    files = [landed(CYCLE, k, i) for i, k in enumerate(NAMES)] + [landed(CYCLE + 100, "trips", 5, b""), landed(CYCLE + 200, "alerts", 6)]
    before, stored = load(*files), files_below(load.warehouse)
    assert load(*files) == before and files_below(load.warehouse) == stored


def test_a_stopped_load_is_taken_up_again(load, monkeypatch):
    """The load stops after archiving, then between two tables, then before the audit.
    The earlier state stays each time until a retry gets through."""
    from pyspark.sql.readwriter import DataFrameWriter

    before = load(*(landed(CYCLE, k, i) for i, k in enumerate(NAMES)))
    files = [landed(CYCLE, "trips", 10, content("trips", 4), minutes=5), *(landed(CYCLE + 100, k, 20 + i) for i, k in enumerate(NAMES))]
    for step in (1, 4, 7):
        seen = []

        def stopping(write):
            def run(self, target, *args, **kwargs):
                if "/staging/" not in target:
                    seen.append(target)
                    if len(seen) == step + 1:
                        raise InterruptedError(target)
                return write(self, target, *args, **kwargs)

            return run

        with monkeypatch.context() as m:
            for name in ("parquet", "insertInto"):
                m.setattr(DataFrameWriter, name, stopping(getattr(DataFrameWriter, name)))
            with pytest.raises(InterruptedError):
                load(*files)
        assert load.state() == before
    assert load(*files) == ({CYCLE: ("committed", 0), CYCLE + 100: ("committed", 0)}, full(CYCLE, 4) | full(CYCLE + 100))


def test_only_touched_hours_of_the_archive_are_read(spark, load):
    load(*(landed(c, k, i) for i, k in enumerate(NAMES) for c in (CYCLE, 20240105120000)))
    plan = I.current_archive(spark, load.warehouse, I._hours(spark.createDataFrame([(CYCLE,)], "cycle_id bigint")))._jdf.queryExecution().toString()
    assert plan.count("PartitionFilters: [(concat(year") == plan.count("PartitionFilters: [") > 0


def test_failed_post_load_step_leaves_the_load(load):
    def fail(spark, cycles):
        raise ValueError("made up")

    assert load(*(landed(CYCLE, k, i) for i, k in enumerate(NAMES)), after_load=fail)[1] == full(CYCLE)


def test_backfill_replaces_its_range_only(spark, load):
    files = [landed(c, k, i) for i, k in enumerate(NAMES) for c in (CYCLE, CYCLE + 100)]
    before = load(*files)
    loads = {r.cycle_id: r.load_id for r in I.committed_loads(spark, load.warehouse).collect()}
    I.backfill(spark, load.warehouse, CYCLE, CYCLE)
    after = {r.cycle_id: r.load_id for r in I.committed_loads(spark, load.warehouse).collect()}
    assert load.state() == before
    assert after[CYCLE] > loads[CYCLE] and after[CYCLE + 100] == loads[CYCLE + 100]


def test_old_rows_expire_with_their_children(spark, load):
    old = codec.encode(HEADER | {"timestamp": 1704164640 - 8 * 86400}, trips(2))
    load(landed(CYCLE, "trips", 0, old), landed(CYCLE, "alerts", 1), landed(CYCLE, "vehicles", 2))
    kept = {n: I.retained(spark, load.warehouse, n).count() for n in storage.table_schemas(spark)}
    assert kept == {"trip_updates": 0, "stop_time_updates": 0, "alerts": 0, "entity_selectors": 0, "vehicle_positions": 3}


def at(cycle, first_id, n=3, shift=0, **feeds):
    """A cycle's three files; the header time is the cycle's, ``shift`` days later."""
    when = dt.datetime.strptime(str(cycle), "%Y%m%d%H%M%S").replace(tzinfo=dt.timezone.utc) + dt.timedelta(days=shift)
    entities = {"trips": trips(n), "alerts": [], "vehicles": []} | feeds
    return [landed(cycle, k, first_id + i, codec.encode(HEADER | {"timestamp": int(when.timestamp())}, entities[k]), minutes=first_id) for i, k in enumerate(NAMES)]


def stored_days(warehouse, table="trip_updates"):
    return sorted(int(f.split("/day=")[1][:8]) for f in files_below(f"{warehouse}/tables/{table}"))


def test_expired_days_leave_storage(spark, load):
    old, stale, new = 20240102030400, 20240103030400, 20240110120000
    load(*at(old, 0), *at(stale, 3, shift=6))
    assert set(stored_days(load.warehouse)) == {20240102, 20240103}
    assert load(*at(new, 6), keep_days=7)[1].keys() == {(c, t) for c in (old, stale, new) for t in storage.LINKS}
    # The older day's snapshots are past seven days; the other's header says that it isn't.
    assert set(stored_days(load.warehouse)) == set(stored_days(load.warehouse, "stop_time_updates")) == {20240103, 20240110}
    loaded = {(r.cycle_id, r.table_name): r.row_count for r in I.audited_counts(spark, load.warehouse).collect()}
    assert loaded[old, "trip_updates"] == 3 and loaded[old, "stop_time_updates"] == 6 and loaded[old, "entity_selectors"] == 0


def test_failed_expiry_leaves_the_load(load, monkeypatch):
    def fail(*_):
        raise OSError("made up")

    monkeypatch.setattr(storage, "drop_partitions", fail)
    load(*at(20240102030400, 0))
    assert load(*at(20240110120000, 3), keep_days=7)[0] == {20240102030400: ("committed", 0), 20240110120000: ("committed", 0)}


def test_files_of_other_processes_are_left(spark, load, monkeypatch):
    load(*at(20240102030400, 0))
    monkeypatch.setattr(storage, "_made_here", set())
    load(*at(20240110120000, 3), keep_days=7)
    assert set(stored_days(load.warehouse)) == {20240102, 20240110}
    assert I.retained(spark, load.warehouse, "trip_updates").count() == 3


def test_replaced_loads_do_not_pile_up(load):
    sizes = []
    for i in range(4):
        load(*at(CYCLE, 10 * i, n=4))
        sizes.append(len({f.split("load_id=")[1].split("/")[0] for f in files_below(f"{load.warehouse}/tables/trip_updates")}))
    assert sizes == [1, 2, 2, 2]  # the last one replaced stays for queries that still read it


def test_loaded_tables_join_where_they_lie(spark, load):
    from transitlake.operators.trips import trip_stops_join

    load(*at(CYCLE, 0, n=5), *at(CYCLE + 100, 5))
    joined = trip_stops_join(*(I.published(spark, load.warehouse, t) for t in ("trip_updates", "stop_time_updates")))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "hashpartitioning(oid" not in plan and "hashpartitioning(trip_" not in plan
        assert joined.count() == 16
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_current_views(spark, load, tmp_path):
    alert = [{"id": "1", "alert": {"active_period": [{"start": 5}], "informed_entity": [{"route_id": "R"}, {"route_id": "Q"}]}}]
    load(*at(CYCLE, 0, n=5, alerts=alert))
    spark.sql(f"CREATE DATABASE now LOCATION '{tmp_path}/now'")
    storage.create_current_views(spark, load.warehouse, "now")
    counts = lambda: [spark.table(f"now.{t}").count() for t in storage.LINKS]
    try:
        assert counts() == [5, 10, 1, 2, 0]
        load(*at(CYCLE + 100, 5, n=2))  # a valid feed without alerts
        assert counts() == [2, 4, 0, 0, 0]
        load(*at(CYCLE - 100, 10, n=7), landed(CYCLE + 200, "trips", 20))  # an older cycle, and one that lacks feeds
        assert counts() == [2, 4, 0, 0, 0]
    finally:
        spark.sql("DROP DATABASE now CASCADE")


def test_missing_tables(spark, tmp_path):
    spark.sql(f"CREATE DATABASE gaps LOCATION '{tmp_path}/gaps'")
    spark.sql("CREATE TABLE gaps.alerts AS SELECT 1 AS x")
    with pytest.raises(upkeep.MissingTable, match="trip_updates"):
        upkeep.ensure_tables(spark, "gaps", create=False)
    assert [t.name for t in spark.catalog.listTables("gaps")] == ["alerts"]
    assert sorted(upkeep.ensure_tables(spark, "gaps")) == ["entity_selectors", "stop_time_updates", "trip_updates", "vehicle_positions"]
    assert upkeep.ensure_tables(spark, "gaps", create=False) == []
    assert spark.table("gaps.trip_updates").count() == 0 and spark.table("gaps.alerts").columns == ["x"]
    spark.sql("DROP DATABASE gaps CASCADE")


def test_load_writes_a_log(spark, load):
    """A cycle with an old version and a bad id, and one with a corrupt file only."""
    old = codec.encode({"gtfs_realtime_version": "0.9"}, [{"id": "x", "vehicle": {}}, {"id": "y", "vehicle": {}}])
    load(landed(CYCLE, "trips", 1), landed(CYCLE, "alerts", 2), landed(CYCLE, "vehicles", 3, old), landed(CYCLE + 10_000, "trips", 4, b"\xff"))
    lines = read_log(spark, load.warehouse, I.read_audit(spark, load.warehouse)).orderBy("cycle_id", "line_no").collect()
    first, second = ([(r.line_no, r.level, r.message) for r in lines if r.cycle_id == c] for c in (CYCLE, CYCLE + 10_000))
    assert first == [
        (1, "INFO", "Adding 3 trip updates"), (2, "INFO", "Adding 0 alerts"),
        (3, "INFO", "Warning: feed version has changed: found 0.9, expected 1.0"), (4, "INFO", "Adding 2 vehicle"),
        (5, "ERROR", "vehicles bad_entity_id id_entity"), (6, "ERROR", "vehicles bad_entity_id id_entity"), (7, "INFO", "Closing session . . .")]
    assert [m for _, _, m in second] == ["alerts missing_file", "trips decode_error", "vehicles missing_file", "Closing session . . ."]
    assert {r.hour for r in lines} == {dt.datetime(2024, 1, 2, 3), dt.datetime(2024, 1, 2, 4)}


@pytest.mark.parametrize("cuts", [[], [1, 2, 3, 4, 5, 6, 7], [3, 6]])
def test_overdue_cycles_however_files_are_batched(spark, tmp_path, cuts):
    """One cycle is complete in time, one gets an empty file and a late copy, the last is still waiting."""
    a, b, c = CYCLE, CYCLE + 100, CYCLE + 200
    files = [landed(a, "trips", 1), landed(b, "trips", 2), landed(b, "alerts", 3, b"", minutes=1), landed(a, "alerts", 4, minutes=2),
             landed(a, "vehicles", 5, minutes=5), landed(b, "vehicles", 6, minutes=6), landed(b, "alerts", 7, minutes=7), landed(c, "trips", 8, minutes=8)]
    source, out = f"{tmp_path}/source", f"{tmp_path}/out"
    for lo, hi in zip([0, *cuts], [*cuts, len(files)]):
        spark.createDataFrame(files[lo:hi], FEED_FILES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        watch_cycles(spark.readStream.schema(FEED_FILES_SCHEMA).parquet(source), out, f"{tmp_path}/checkpoint")  # each time a restart
    assert [tuple(r)[:1] + tuple(r)[2:] for r in overdue_cycles(spark, out).collect()] == [(b, False, True, True)]

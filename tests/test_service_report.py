"""The report per route and service date, over snapshots made up here."""

import datetime as dt

from transitlake.plans import ingest as I
from transitlake.plans import service_report as R
from transitlake.sources import protobuf_codec as codec
from transitlake.sources.landing import FEED_FILES_SCHEMA

LANDED = dt.datetime(2024, 1, 2, 3, 5, tzinfo=dt.timezone.utc)


def trip(trip_id, delays, date="20240102", route="R", state=0):
    stops = [{"stop_sequence": k, "arrival": {"delay": d, "time": 100 + k}} if d is not None else {"stop_sequence": k} for k, d in delays]
    return {"id": "1", "trip_update": {"trip": {"trip_id": trip_id, "route_id": route, "start_date": date, "schedule_relationship": state}, "stop_time_update": stops}}


def vehicle(name, date="20240102", route="R"):
    return {"id": "1", "vehicle": {"trip": {"route_id": route, "start_date": date}, "vehicle": {"id": name}}}


def files(cycle, first_id, trips, vehicles=()):
    when = dt.datetime.strptime(str(cycle), "%Y%m%d%H%M%S").replace(tzinfo=dt.timezone.utc)
    header = {"gtfs_realtime_version": "1.0", "timestamp": int(when.timestamp())}
    feeds = {"trip_updates": trips, "service_alerts": [], "vehicle_positions": list(vehicles)}
    contents = {name: codec.encode(header, entities) for name, entities in feeds.items()}
    return [(first_id + i, f"file:/landing/cycle_id={cycle}/{n}.pb", LANDED + dt.timedelta(minutes=first_id), len(c), c) for i, (n, c) in enumerate(contents.items())]


A, B, LATE = 20240102030400, 20240102030500, 20240112030400
FIRST = files(A, 0, [trip("T1", [(1, 0), (2, 400)]), trip("T2", [(1, None)], state=3), trip("T3", [(1, 0)], route="")], [vehicle("V1"), vehicle("")])
SECOND = files(B, 10, [trip("T1", [(2, 300), (3, -61)])], [vehicle("V1"), vehicle("V2"), vehicle("V3", route="none")])
THIRD = files(LATE, 20, [trip("T1", [(3, 0)]), trip("T9", [], date="20240112")])


def report(spark, warehouse, *runs, update=R.update_service_report):
    for run in runs:
        I.ingest(spark, spark.createDataFrame(run, FEED_FILES_SCHEMA), warehouse, keep_days=7, after_load=lambda *_: update(spark, warehouse))
    return {tuple(r) for r in R.read_service_report(spark, warehouse).collect()}


def test_report_grows_with_each_load(spark, tmp_path):
    """Late news of an old date meets facts whose rows have expired; one load or three give the same."""
    wh = f"{tmp_path}/steps"
    assert report(spark, wh, FIRST) == {("20240102", "R", 2, 1, 2, 0.5, 1)}
    assert report(spark, wh, SECOND) == {("20240102", "R", 2, 1, 3, 2 / 3, 2)}
    after = {("20240102", "R", 2, 1, 3, 1.0, 2), ("20240112", "R", 1, 0, 0, None, 0)}
    assert report(spark, wh, THIRD) == after
    assert I.retained(spark, wh, "trip_updates").count() == 2
    assert report(spark, f"{tmp_path}/once", FIRST + SECOND + THIRD) == after


def test_replaced_and_rejected_cycles(spark, tmp_path):
    """A newer copy takes the place of the old one; a date that loses all its cycles leaves the report."""
    wh = f"{tmp_path}/wh"
    report(spark, wh, FIRST)
    assert report(spark, wh, files(A, 30, [trip("T5", [(1, 9)], date="20240103")])) == {("20240103", "R", 1, 0, 1, 1.0, 0)}
    assert report(spark, wh, [(40, FIRST[0][1], LANDED + dt.timedelta(days=1), 1, b"\xff")]) == set()


def test_failed_report_is_made_up_for(spark, tmp_path):
    def fail(*_):
        raise OSError("made up")

    wh = f"{tmp_path}/wh"
    assert report(spark, wh, FIRST, THIRD, update=fail) == set()
    assert I.committed_loads(spark, wh).count() == 2  # nothing dropped that the report still needs
    assert report(spark, wh, SECOND) == {("20240102", "R", 2, 1, 3, 1.0, 2), ("20240112", "R", 1, 0, 0, None, 0)}

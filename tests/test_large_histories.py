"""Jobs over the history must not gather many rows in one task or go through the
whole history for each part of it.  All rows are made up here."""

import re

import pytest
from pyspark.sql import functions as F

from transitlake.operators import models as M
from transitlake.plans import history_jobs as H
from transitlake.sources import history
from transitlake.sources.history import HISTORY_SCHEMAS


def _store(spark, folder, name, rows):
    df = spark.createDataFrame([], HISTORY_SCHEMAS[name])
    spark.createDataFrame([tuple(r.get(c) for c in df.columns) for r in rows], df.schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """40 trip rows with 10 stop rows each; every tenth stop row is stored twice, and 3 have no trip row."""
    path = str(tmp_path_factory.mktemp("history"))
    cycle = lambda i: (20240301 + i % 4) * 1_000_000
    _store(spark, path, "trip_history", [{"oid": i, "trip_id": f"t{i}", "trip_start_date": "20240301", "route_id": f"r{i % 3}", "cycle_id": cycle(i)} for i in range(40)])
    stops = [{"oid": i, "trip_update_id": i // 10, "stop_sequence": i % 10, "stop_id": f"s{i % 10}", "arrival_time": 1709280000 + i,
              "arrival_delay": i % 7, "cycle_id": cycle(i // 10)} for i in range(403)]
    _store(spark, path, "stop_history", stops + stops[::10])
    for name in ("alert_history", "selector_history"):
        _store(spark, path, name, [])
    return path


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


OVER_ARRIVALS = {
    "on_time_performance": H.on_time_performance,
    "trip_delay_trend": H.trip_delay_trend,
    "prediction_error_by_horizon": H.prediction_error_by_horizon,
    "arrival_delay_model": lambda spark, folder: M.delay_examples(H._arrivals(spark, folder)),
    "delay_quantiles_approx": H.delay_quantiles_approx,
    "delay_zscore_anomalies": H.delay_zscore_anomalies,
    "route_delay_clusters": H.route_delay_clusters,
    "delay_percentiles": H.delay_percentiles,
    "route_delay_daily": H.route_delay_daily,
    "stop_delay_hourly": H.stop_delay_hourly,
}


@pytest.mark.parametrize("name", OVER_ARRIVALS)
def test_tasks_grow_with_the_stop_rows(spark, folder, monkeypatch, capsys, name):
    monkeypatch.setattr(history, "ROWS_A_TASK", 20)
    dealt = re.findall(r"hashpartitioning\(trip_update_id#\d+L?, (\d+)\), REPARTITION_BY_NUM", _plan(OVER_ARRIVALS[name](spark, folder), capsys))
    assert dealt and all(int(n) > 400 // 20 for n in dealt)


def test_anomalies_are_sought_where_the_rows_lie(spark, folder, monkeypatch, capsys):
    """No task gathers the rows of a route and hour, whatever Spark thinks of the statistics' size."""
    monkeypatch.setattr(history, "ROWS_A_TASK", 20)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(H.delay_zscore_anomalies(spark, folder), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"hashpartitioning\(route_id#\d+, hour#\d+", plan)) == 1  # of the statistics


def test_visits_are_dealt_to_tasks_by_the_number_of_rows(spark, folder, monkeypatch, capsys):
    monkeypatch.setattr(history, "ROWS_A_TASK", 20)
    plan = _plan(H.prediction_error_by_horizon(spark, folder), capsys)
    dealt = re.findall(r"hashpartitioning\(t_trip_id#\d+, [^)]*stop_sequence#\d+L?, (\d+)\)", plan)
    assert dealt and all(int(n) > 400 // 20 for n in dealt)


def test_arrivals_are_the_same_in_more_tasks(spark, folder, monkeypatch):
    few = sorted(H._arrivals(spark, folder).select("oid", "t_trip_id").collect())
    monkeypatch.setattr(history, "ROWS_A_TASK", 20)
    assert sorted(H._arrivals(spark, folder).select("oid", "t_trip_id").collect()) == few and len(few) == 400


def test_a_day_is_picked_before_copies_are_sought(spark, folder, monkeypatch, capsys):
    monkeypatch.setattr(H, "update_daily_ranks", lambda stops, store: stops)
    stops = H.stop_pagerank_incremental(spark, folder)
    assert stops.count() == 403
    day = stops.where(F.col("cycle_id").between(20240302000000, 20240302999999))
    assert "GreaterThanOrEqual(cycle_id,20240302000000)" in _plan(day, capsys)


def test_only_orphans_are_looked_through_for_copies(spark, folder, capsys):
    found = H.orphan_children(spark, folder)
    assert sorted(r.oid for r in found.collect()) == [400, 401, 402]
    plan = _plan(H.orphan_children(spark, folder), capsys)
    assert plan.rindex("Aggregate") < plan.index("Join")  # what is done last stands first


def test_transfers_go_through_the_stop_history_once(spark, folder):
    """Both sides of a change read the stored calls."""
    assert not [f for f in H.transfer_reliability(spark, folder).inputFiles() if "stop_history" in f]

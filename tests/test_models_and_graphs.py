"""Iterative and approximate jobs against brute force on small inputs the
test builds."""

import itertools
import random

from transitlake.operators.board import live_trip_board
from transitlake.functions.text import normalize_value
from transitlake.operators import alerts as A
from transitlake.operators import models as M
from transitlake.operators import network as N
from transitlake.operators.timetable import reachable_stops
from transitlake.plans.daily_ranks import update_daily_ranks

EDGES = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("b", "d", 1), ("e", "f", 5), ("d", "x", 1)]


def test_components_match_union_find(spark):
    e = spark.createDataFrame(EDGES, "from_stop string, to_stop string, n_observations long")
    got = {row.stop_id: (row.component, row.component_size) for row in N.stop_components(e).collect()}
    assert got["a"] == ("a", 5) and got["x"] == ("a", 5)
    assert got["e"] == ("e", 2) and got["f"] == ("e", 2)


def _jaccard_brute(texts):
    def sh(t):
        toks = [x for x in __import__("regex").findall(r"[\p{L}\p{Nd}]+", normalize_value(t))]
        if len(toks) < 3:
            return {" ".join(toks)}
        return {" ".join(toks[i:i + 3]) for i in range(len(toks) - 2)}
    s = {k: sh(v) for k, v in texts.items()}
    return {(a, b): len(s[a] & s[b]) / len(s[a] | s[b]) for a, b in itertools.combinations(sorted(s), 2)}


def test_near_duplicates_against_brute_force(spark):
    rnd = random.Random(5)
    words = ["linea", "fermata", "deviazione", "lavori", "via", "roma", "corse", "garantite", "sciopero"]
    base = [" ".join(rnd.choice(words) for _ in range(40)) for _ in range(6)]
    texts = {}
    for i, b in enumerate(base):
        texts[10 * i] = b
        texts[10 * i + 1] = b.replace("linea", "LINEA  ", 1)  # case and spacing only
        tail = b.split()
        tail[-1] = "zzz"
        texts[10 * i + 2] = " ".join(tail)  # one word changed at the end
        texts[10 * i + 3] = " ".join(rnd.choice(words) for _ in range(40))
    # made-up alert rows for the test: one row per alert in one cycle
    rows = [(i, i, 1, t) for i, t in texts.items()]
    df = spark.createDataFrame(rows, "oid long, id_entity int, cycle_id long, description_text string")
    got = {(r.id_a, r.id_b): r.jaccard for r in A.alert_text_near_duplicates(df).collect()}
    exp = _jaccard_brute(texts)
    for pair, j in exp.items():
        if j >= 0.9:
            assert pair in got and abs(got[pair] - j) < 1e-12
    for pair, j in got.items():
        assert exp[pair] >= 0.7 and abs(exp[pair] - j) < 1e-12


def test_delay_model_learns_the_drift(spark):
    """Made-up trips whose delay grows by two seconds a stop: predicting no change
    is off by that much."""
    rnd, rows = random.Random(3), []
    for trip in range(400):
        date, delay = f"2024030{trip % 9 + 1}", rnd.randint(-100, 300)
        for seq in range(1, 15):
            rows.append((len(rows), trip, seq, "S", delay + 2 * seq + rnd.randint(-5, 5), date, None))
    arr = spark.createDataFrame(rows, "oid long, trip_update_id long, stop_sequence long, stop_id string, arrival_delay int, "
                                      "t_trip_start_date string, t_timestamp timestamp_ntz")
    pred, report = M.arrival_delay_model(arr)
    expected = {r[0]: r[4] for r in rows if r[5] >= "20240307" and r[2] > 1}
    got = {r.oid: r.predicted_delay for r in pred.collect()}
    assert got.keys() == expected.keys()
    error = sum(abs(got[k] - expected[k]) for k in got) / len(got)
    assert abs(error - report["test_mae"]) < 1e-6 and error < 0.5 * report["baseline_mae"]


def _ranks(edges, nodes, damping=0.85):
    """Dense power iteration, with dangling ranks spread evenly."""
    rank = {n: 1 / len(nodes) for n in nodes}
    out = {n: sum(w for a, _, w in edges if a == n) for n in nodes}
    for _ in range(300):
        dangling = sum(rank[n] for n in nodes if not out[n])
        new = {n: (1 - damping + damping * dangling) / len(nodes) for n in nodes}
        for a, b, w in edges:
            new[b] += damping * rank[a] * w / out[a]
        rank = new
    return rank


def test_pagerank_matches_power_iteration(spark):
    e = spark.createDataFrame(EDGES, "from_stop string, to_stop string, n_observations long")
    expected = _ranks(EDGES, {x for a, b, _ in EDGES for x in (a, b)})
    got = {r.stop_id: r["rank"] for r in N.stop_pagerank(e).collect()}
    assert got.keys() == expected.keys() and all(abs(got[k] - expected[k]) < 1e-8 for k in got)
    assert N.stop_pagerank(e.limit(0)).collect() == []


def test_daily_ranks_continue_from_stored_days(spark, tmp_path):
    """Three made-up days: each day's ranks are those of its own network, and a later
    run leaves stored days as they are."""
    rnd, rows, edges = random.Random(8), [], {}
    for day in (20240301, 20240302, 20240305):
        for trip in range(30):
            stops = [rnd.choice("abcdefgh") for _ in range(6)]
            rows += [(day * 1_000_000 + trip, f"{day}-{trip}", seq, stop) for seq, stop in enumerate(stops)]
            edges.setdefault(day, []).extend((a, b, 1) for a, b in zip(stops, stops[1:]) if a != b)
    frame = lambda rows: spark.createDataFrame(rows, "cycle_id long, trip_update_id string, stop_sequence long, stop_id string")
    early = [r for r in rows if r[0] < 20240303000000]
    assert update_daily_ranks(frame(early), f"{tmp_path}/ranks").select("day").distinct().count() == 2
    changed = [(c, t, s, "z" if c < 20240302000000 else stop) for c, t, s, stop in rows]  # the first day is stored and isn't read again
    got = {(int(f"{r.day:%Y%m%d}"), r.stop_id): r["rank"] for r in update_daily_ranks(frame(changed), f"{tmp_path}/ranks").collect()}
    expected = {(day, k): v for day, e in edges.items() for k, v in _ranks(e, {x for a, b, _ in e for x in (a, b)}).items()}
    assert got.keys() == expected.keys() and all(abs(got[k] - expected[k]) < 1e-8 for k in got)


def test_journeys(spark):
    """A made-up cycle: C by two rides beats the slow direct one; D's only ride is
    canceled, E's leaves too early."""
    start = 1704164640
    at = lambda s: start + s
    rows = [(1, 1, "80001", 0, at(10), None), (1, 2, "B", at(100), at(110), None), (2, 1, "B", 0, at(105), None), (2, 2, "C", at(200), 0, None),
            (3, 1, "80001", 0, at(20), None), (3, 2, "C", at(900), 0, None), (4, 1, "B", 0, at(300), "CANCELED"), (4, 2, "D", at(400), 0, "CANCELED"),
            (5, 1, "B", 0, at(90), None), (5, 2, "E", at(500), 0, None), (6, None, "C", 0, at(950), None)]
    stops = spark.createDataFrame([(20240102030400, *r) for r in rows + rows[:2]], "cycle_id long, trip_update_id long, stop_sequence long, stop_id string, "
                                  "arrival_time long, departure_time long, schedule_relationship string")
    assert {r.stop_id: (r.earliest_arrival - start, r.travel_s) for r in reachable_stops(stops).collect()} == {"B": (100, 100), "C": (200, 200)}


def test_live_trip_board(spark):
    """Made-up current tables: a trip under way, one without anything known, one canceled."""
    cycle, now = 20240102030400, 1704164640
    trips = [(0, "A", "20240102", "R", "SCHEDULED"), (1, "B", "20240102", "", "ADDED"), (2, "C", "20240102", "R", "CANCELED"), (3, "", "20240102", "R", "SCHEDULED")]
    stops = [(0, 0, "S0", now - 5, 9, 0, 0), (0, 1, "S1", 0, 0, now, 7), (0, 2, "S2", now + 5, 3, now + 9, 4), (1, 0, "S0", now - 1, 1, now + 50, 1)]
    vehicles = [(0, "A", "20240102", 1.0, 2.0), (1, "A", "20240102", 3.0, 4.0), (2, "A", "20240102", 0.0, 0.0), (3, "A", "20240101", 5.0, 6.0), (4, "B", "20240102", 0.0, 0.0)]
    alerts = [("a", now - 9, 0), ("b", now, now + 1), ("c", 0, now), ("d", now + 1, 0)]
    selectors = [("a", "A", ""), ("a", "", "R"), ("b", "", "R"), ("c", "A", ""), ("d", "A", ""), ("b", "", "")]
    got = live_trip_board(
        spark.createDataFrame([(cycle, *r) for r in trips], "cycle_id long, entity_pos int, trip_id string, trip_start_date string, route_id string, schedule_relationship string"),
        spark.createDataFrame([(cycle, *r) for r in stops], "cycle_id long, entity_pos int, stop_pos int, stop_id string, arrival_time long, arrival_delay int, departure_time long, departure_delay int"),
        spark.createDataFrame(vehicles, "entity_pos int, trip_id string, trip_start_date string, position_latitude double, position_longitude double"),
        spark.createDataFrame([(cycle, *r) for r in alerts], "cycle_id long, oid string, start long, end long"),
        spark.createDataFrame(selectors, "alert_id string, trip_id string, route_id string")).collect()
    assert sorted(tuple(r) for r in got) == [
        (0, cycle, "A", "20240102", "R", "S1", now, 7, 3.0, 4.0, 2), (1, cycle, "B", "20240102", "", None, None, None, None, None, 0)]

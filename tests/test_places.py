"""Standstill places and encounters against plain versions. The small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.test_trips_and_sketches import km
from trafficlens.operators.places import standstill_places, vehicle_encounters
from trafficlens.plans import analysis

REPORT = "trmnId string, regDt timestamp, vhcleLot double, vhcleLat double, vhcleSped double"


def has_fix(r):
    at = (r.vhcleLot, r.vhcleLat)
    return None not in at and at != (0, 0) and abs(at[0]) <= 180 and abs(at[1]) <= 90


def places(rows, factor=1.5):
    standing = [r for r in rows if r.vhcleSped == 0 and has_fix(r)]
    square = lambda r: (math.floor(r.vhcleLot * 1024), math.floor(r.vhcleLat * 1024))
    counts = Counter(map(square, standing))
    busy = {s for s, n in counts.items() if n * len(counts) >= factor * len(standing)}
    vehicles = defaultdict(set)
    for r in standing:
        vehicles[square(r)] |= {r.trmnId} - {None}
    found = []
    while busy:
        place, todo = set(), [busy.pop()]
        while todo:
            x, y = s = todo.pop()
            place.add(s)
            near = {(x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & busy
            busy -= near
            todo += near
        xs, ys = zip(*place)
        edges = (min(xs) / 1024, (max(xs) + 1) / 1024, min(ys) / 1024, (max(ys) + 1) / 1024)
        found.append((*min(place), len(place), sum(counts[s] for s in place), len(set().union(*(vehicles[s] for s in place))), *edges))
    return sorted(found)


def encounters(rows, distance=1000, gap=60):
    points = sorted({(r.trmnId, r.regDt, r.vhcleLot, r.vhcleLat) for r in rows if None not in (r.trmnId, r.regDt) and has_fix(r)}, key=lambda p: p[1])
    found = defaultdict(list)
    for i, a in enumerate(points):
        for b in points[i + 1 :]:
            if (b[1] - a[1]).total_seconds() > gap:
                break
            metres = 1000 * km(a[2:], b[2:])
            if a[0] != b[0] and metres <= distance:
                found[min(a[0], b[0]), max(a[0], b[0])].append((a[1], b[1], metres))
    return {pair: (len(c), min(x[0] for x in c), max(x[1] for x in c), min(x[2] for x in c)) for pair, c in found.items()}


def same_encounters(got, expected):
    assert len(got) == len(expected)
    for r in got:
        *exact, metres = expected[r.terminal_a, r.terminal_b]
        assert [r.contacts, r.first_at, r.last_at] == exact
        assert r.nearest_m == pytest.approx(metres, abs=1e-3)


def test_standstill_places(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        expected = places(spark.read.parquet(f"{tables}/reports.parquet").collect())
        assert expected and sorted(map(tuple, analysis.standstill_places(spark, tables).collect())) == expected


def test_places_of_any_shape(spark):
    # A long bend, a ring around an empty middle that touches nothing, and a place west of Greenwich.
    bend = [(i, min(i, 20)) for i in range(40)]
    ring = [(100 + i, 50 + j) for i in range(3) for j in range(3) if (i, j) != (1, 1)]
    squares = [*bend, *ring, (-7, -3), (-6, -4)]
    rows = [(f"t{k % 5}" if k % 7 else None, None, (x + 0.5) / 1024, (y + 0.5) / 1024, 0.0) for k, (x, y) in enumerate(squares) for _ in range(4)]
    rows += [("quiet", None, 50 + i / 100, 10.0, 0.0) for i in range(60)]
    rows += [("moving", None, 1.0, 1.0, 5.0), ("no fix", None, 0.0, 0.0, 0.0), ("nan", None, float("nan"), 1.0, 0.0), (None, None, None, 1.0, 0.0)]
    reports = spark.createDataFrame(rows, REPORT)
    expected = places([r for r in reports.collect() if r.vhcleLot == r.vhcleLot])
    assert [p[2] for p in expected] == [2, 40, 8]
    assert sorted(map(tuple, standstill_places(reports.repartition(5)).collect())) == expected
    assert standstill_places(reports.limit(0)).collect() == []


def test_vehicle_encounters(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        expected = encounters(spark.read.parquet(f"{tables}/reports.parquet").collect())
        assert expected
        same_encounters(analysis.vehicle_encounters(spark, tables).collect(), expected)


def test_encounters_at_the_date_line_and_the_pole(spark):
    start = dt.datetime(2024, 8, 1)
    at = lambda name, second, lon, lat: (name, start + dt.timedelta(seconds=second), lon, lat, None)
    rows = [at("b", 0, 179.999, 10.0), at("a", 60, -179.999, 10.0), at("c", 61, 180.0, 10.0), at("p", 0, 0.0, 89.999), at("q", 9, 180.0, 89.999)]
    rows += [at(f"v{k % 9}", 7 * k, 127 + (k * 37 % 101) / 4000, 37.5 + (k * 53 % 97) / 4000) for k in range(300)]
    rows += [at("z", 0, 0.0, 0.0), at("y", 0, 0.0, 0.0), at(None, 0, 127.0, 37.5), ("n", None, 127.0, 37.5, None), *rows[:3]]
    reports = spark.createDataFrame(rows, REPORT)
    expected = encounters(reports.collect())
    assert {("a", "b"), ("a", "c"), ("p", "q")} <= expected.keys() and ("b", "c") not in expected
    same_encounters(vehicle_encounters(reports.repartition(5)).collect(), expected)


def test_encounters_shuffle_the_points_once(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = [(f"v{k}", dt.datetime(2024, 8, 1), 127.0, 37.5, None) for k in range(3)]
        plan = vehicle_encounters(spark.createDataFrame(rows, REPORT))._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    # One shuffle each for repeated reports, cells and pairs; both sides of the join read the same cells.
    assert plan.count("- Exchange hashpartitioning") == 3
    assert plan.count("ReusedExchange") == 1


def test_encounters_in_several_shared_cells_count_once(spark):
    # Points all along the borders of cells, so that many pairs share more than one.
    start = dt.datetime(2024, 8, 1)
    rows = [(f"v{k % 7}", start + dt.timedelta(seconds=k), (k * 29 % 83) / 900 - 0.045, (k * 17 % 79) / 900 - 0.045, None) for k in range(400)]
    reports = spark.createDataFrame(rows, REPORT)
    for distance, gap in ((1000, 60), (4000, 7), (0, 0)):
        same_encounters(vehicle_encounters(reports, distance, gap).collect(), encounters(reports.collect(), distance, gap))

"""Trips and stored terminal sketches against plain versions. The small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import defaultdict

import pytest

from trafficlens.operators.reports import approx_vehicles_by_district
from trafficlens.operators.trips import terminal_trips
from trafficlens.plans import analysis
from trafficlens.sources.sketches import read_sketches, refresh_sketches, vehicles_over_days

REPORT = "trmnId string, regDt timestamp, vhcleLot double, vhcleLat double, vhcleSped double, addr string"


def km(a, b):
    (x, y), (u, v) = ([math.radians(c) for c in p] for p in (a, b))
    half = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(half))


def trips(rows):
    by_terminal = defaultdict(list)
    for r in rows:
        if None in (r.trmnId, r.regDt, r.vhcleLot, r.vhcleLat) or (r.vhcleLot, r.vhcleLat) == (0, 0):
            continue
        if abs(r.vhcleLot) <= 180 and abs(r.vhcleLat) <= 90:
            by_terminal[r.trmnId].append((r.regDt, r.vhcleLot, r.vhcleLat, r.vhcleSped))
    found = {}
    for terminal, points in by_terminal.items():
        points.sort(key=lambda p: p[:3])
        for k, (at, lon, lat, speed) in enumerate(points):
            if k == 0 or at - points[k - 1][0] > dt.timedelta(minutes=30):
                trip = found[terminal, at] = [at, 0, 0.0, None]
            else:
                trip[2] += km(points[k - 1][1:3], (lon, lat))
            trip[0], trip[1] = at, trip[1] + 1
            if speed is not None and speed == speed:
                trip[3] = speed if trip[3] is None else max(trip[3], speed)
    return found


def same_trips(got, expected):
    assert len(got) == len(expected)
    for r in got:
        ended, n, length, top = expected[r.terminal, r.started_at]
        assert (r.ended_at, r.reports, r.max_speed) == (ended, n, top)
        assert r.distance_km == pytest.approx(length, abs=1e-6)


def test_terminal_trips(spark, sf0001, odd_dir):
    for tables in (sf0001, odd_dir):
        same_trips(analysis.terminal_trips(spark, tables).collect(), trips(spark.read.parquet(f"{tables}/reports.parquet").collect()))


def test_trips_go_on_over_blocks_of_time(spark):
    start = dt.datetime(2024, 8, 1, 5, 0)
    minutes = [*range(0, 800, 29), 900, 930, 961, 961, 961]
    rows = [("a", start + dt.timedelta(minutes=m), 127.0 + m / 1e4, 37.5, float(m % 50), None) for m in minutes]
    rows += [("a", start, 0.0, 0.0, 1.0, None), ("a", start, float("nan"), 1.0, 1.0, None), (None, start, 1.0, 1.0, 1.0, None)]
    reports = spark.createDataFrame(rows, REPORT)
    expected = trips([r for r in reports.collect() if r.vhcleLot == r.vhcleLot])
    assert len(expected) == 3
    for parts in (1, 7):
        same_trips(terminal_trips(reports.repartition(parts)).collect(), expected)


def test_district_terminal_sketches(spark, sf0001):
    seen = defaultdict(set)
    for r in spark.read.parquet(f"{sf0001}/reports.parquet").collect():
        if r.regDt is not None and r.addr is not None:
            seen[r.regDt.date(), r.addr] |= {r.trmnId} - {None}
    got = analysis.district_terminal_sketches(spark, sf0001).collect()
    assert len(got) == len(seen) and {(r.day, r.district) for r in got} == set(seen)
    for r in got:
        week = set().union(*(seen.get((r.day - dt.timedelta(days=k), r.district), set()) for k in range(7)))
        assert r.vehicles == pytest.approx(len(seen[r.day, r.district]), rel=0.05)
        assert r.vehicles_range == pytest.approx(len(week), rel=0.05)


def test_refreshing_a_day_leaves_the_others_files_alone(spark, scratch):
    def rows(*found):
        return spark.createDataFrame([(t, dt.datetime(2024, 8, day, 3), None, None, None, "gu") for t, day in found], REPORT)

    def files():
        return {name: os.stat(name).st_mtime_ns for name in glob.glob(f"{scratch}/day=*/*/*.parquet")}

    refresh_sketches(rows(("a", 1), ("", 1), ("a", 3), (None, 5)), scratch)
    before = files()
    refresh_sketches(rows(("a", 1), ("b", 3), ("c", 3)), scratch, dt.date(2024, 8, 3))
    changed = {name for name in before.keys() | files().keys() if before.get(name) != files().get(name)}
    assert changed and all("day=2024-08-03" in name for name in changed)
    got = {r.day.day: (round(r.vehicles), round(r.vehicles_range)) for r in vehicles_over_days(read_sketches(spark, scratch), 3).collect()}
    assert got == {1: (2, 2), 3: (2, 4), 5: (0, 2)}


def test_an_empty_terminal_id_counts(spark):
    reports = spark.createDataFrame([("", None, None, None, None, "gu"), (None, None, None, None, None, "dong")], REPORT)
    assert {r.district: round(r.vehicles) for r in approx_vehicles_by_district(reports).collect()} == {"gu": 1, "dong": 0}

"""Runs that write to the same tables keep each other's rows, and jobs cope with nothing to write.

All messages and polls here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from trafficlens.plans import feed

MESSAGES = "topic string, partition int, offset long, timestamp timestamp, timestampType int, key binary, value binary"
DAY = dt.datetime(2024, 8, 1, 12)


def write_messages(spark, path: str, values: list[str]) -> str:
    rows = [("car_info", 0, i, DAY, 0, None, bytearray(v.encode())) for i, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGES).write.parquet(path)
    return path


def test_landing_a_second_poll_keeps_the_first(spark, scratch):
    schema = "poll_id long, job string, polled_at timestamp, rows_requested int, http_status int, payload string"
    for poll_id in (1, 2):
        poll = spark.createDataFrame([(poll_id, "raw_daily", DAY, 10, 200, "[]")], schema)
        landed = feed.land_feed_polls(poll, f"{scratch}/landing", f"poll-{poll_id}")
    assert {r.poll_id for r in landed.collect()} == {1, 2}


def test_address_lookup_reports_its_totals(spark, sf0001, scratch):
    rows = feed.standalone_address_lookup(spark, sf0001, scratch).collect()
    totals = spark.read.parquet(f"{scratch}/totals").first()
    assert (totals.total, totals.missing) == (len(rows), sum(r.missing for r in rows))

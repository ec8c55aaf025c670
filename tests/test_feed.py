"""Polling the feed and looking up coordinates through a retrying client."""

from __future__ import annotations

import json
import os
import threading
import time

from pyspark.sql import functions as F

from trafficlens.operators import lookup as L
from trafficlens.operators.publish import with_addr_key
from trafficlens.sources import feed as S
from trafficlens.sources.client import live_feed, recorded


GOOD = '{"documents": [{"address_name": "A"}]}'


def geocode(spark, points, send, **how):
    frame = spark.createDataFrame(points, "vhcleLot double, vhcleLat double").coalesce(1)
    return L.service_geocode(L.geocode_requests(frame, "http://g.invalid"), send, **{"pause": 0.0} | how)


def test_poll_is_tried_again_until_its_answer_is_an_array(spark):
    # Made-up answers of a feed: status and body of each attempt.
    script = {
        1: [(500, "oops"), (200, "[]")],
        2: [(200, '[{"dataId"'), (200, '[{"dataId": "x"}]')],
        3: [(200, '{"error": 1}'), (503, None)],
        4: [(None, "lost"), (200, "[NaN]")],
        5: [(200, "[]"), (500, None)],
    }

    def flaky(request, attempt):
        return script[request["request_id"]][attempt - 1]

    due = spark.createDataFrame([(k, "raw_daily", 10) for k in script], "request_id long, job string, rows_requested int")
    got = S.fetch_polls(due, flaky, pause=lambda request: 0.0).orderBy("request_id").collect()
    assert [(r.attempts, r.http_status, r.verdict, r.payload) for r in got] == [
        (2, 200, "ok", "[]"), (2, 200, "ok", '[{"dataId": "x"}]'), (2, 503, "http_error", None), (2, 200, "malformed", "[NaN]"), (1, 200, "ok", "[]")
    ]
    assert [S.pause_of({"job": job}) for job in ("enriched_15m", "raw_daily")] == [60.0, 300.0]


def test_the_key_is_in_no_row_and_no_error(spark, capfd):
    # The invented key stands in the address, which network errors name.
    due = spark.createDataFrame([(1, "raw_daily", 10)], "request_id long, job string, rows_requested int")
    rows = S.fetch_polls(due, live_feed("http://feed.invalid/reports", "made-up-key"), pause=lambda request: 0.0).collect()
    assert [(r.attempts, r.http_status, r.verdict) for r in rows] == [(2, None, "no_response")]
    assert "made-up-key" not in str(rows) + "".join(capfd.readouterr())


def test_lookup_retries_then_falls_back(spark):
    script = {1.0: [429, 500, 200], 2.0: [500, 500, 500], 3.0: ["timeout"] * 3}

    def send(request, attempt):
        code = script[request["vhcleLot"]][attempt - 1]
        if code == "timeout":
            raise TimeoutError("no answer")
        return code, GOOD if code == 200 else None

    points = [(1.0, 9.0), (2.0, 9.0), (3.0, 9.0), (1.0, 9.0), (float("nan"), 9.0), (None, 9.0)]
    got = {r.vhcleLot: r for r in geocode(spark, points, send).collect()}
    assert len(got) == 3 and got[1.0].n_reports == 2
    assert got[1.0].attempts == 3 and got[1.0].resolved and got[1.0].documents[0].address_name == "A"
    assert got[2.0].documents == [] and got[3.0].documents == [] and not got[2.0].resolved


def test_recorded_answers_follow_the_retry_rule(spark):
    # Made-up answers, one body cut short on purpose.
    script = [[(429, None), (None, None), (200, GOOD)], [(500, None)] * 3 + [(200, GOOD)], [(200, GOOD[:9]), (200, GOOD)], None]
    rows = [(k, float(k), 9.0, answers) for k, answers in enumerate(script)] + [(9, 0.0, 9.0, [(200, GOOD)])]
    answers = spark.createDataFrame(
        rows, "request_id long, lon double, lat double, responses array<struct<http_status: int, body: string>>"
    )
    points = spark.createDataFrame([(float(k), 9.0) for k in (0, 0, 1, 2, 3, 4)], "vhcleLot double, vhcleLat double")
    requests = L.with_recorded(L.geocode_requests(points, "http://g.invalid"), answers)
    got = L.service_geocode(requests, recorded, pause=0.0, in_flight=None).orderBy("vhcleLot").collect()
    assert [(r.n_reports, r.attempts, r.resolved, len(r.documents)) for r in got] == [
        (2, 3, True, 1), (1, 3, False, 0), (1, 2, True, 1), (1, 3, False, 0), (1, 3, False, 0)
    ]


def test_answers_at_hand_are_taken_without_threads_or_pauses(spark):
    def send(request, attempt):
        in_task = threading.current_thread() is threading.main_thread()
        return (200, json.dumps({"documents": [{"address_name": str(in_task)}]})) if attempt == 3 else (500, None)

    got = geocode(spark, [(1.0, 1.0), (2.0, 1.0)], send, in_flight=None).collect()
    assert [(r.attempts, r.documents[0].address_name) for r in got] == [(3, "True")] * 2


def test_every_row_gets_one_reply(spark):
    for n in (0, 1, 99, 250):
        assert geocode(spark, [(float(i), 1.0) for i in range(n)], lambda request, attempt: (200, "{}")).count() == n


def test_concurrent_lookups_beat_sequential(spark):
    def slow(request, attempt):
        time.sleep(0.02)
        return 200, "{}"

    points, seconds = [(float(i), 1.0) for i in range(200)], []
    for in_flight in (1, 50):
        started = time.time()
        geocode(spark, points, slow, in_flight=in_flight).count()
        seconds.append(time.time() - started)
    assert seconds[1] < seconds[0]


def test_addr_key_is_appended_to_the_original_json(spark):
    df = spark.createDataFrame(
        [('{"dataId": "a", "k": null, "v": 1.50}', "구"), ("{}", "x"), ('{"a": {"b": "}"}}  ', None)], "element string, addr string"
    )
    vals = [json.loads(r.v) for r in df.select(with_addr_key("element", "addr").alias("v")).collect()]
    assert vals == [{"dataId": "a", "k": None, "v": 1.5, "addr": "구"}, {"addr": "x"}, {"a": {"b": "}"}, "addr": None}]


def test_a_bad_poll_fails_its_publishing_job(spark, sf0001):
    import pytest

    from trafficlens.plans.feed import run_daily_poll, run_enriched_poll
    from trafficlens.plans.geocoding import cell_index

    polls = spark.read.parquet(f"{sf0001}/feed_polls.parquet")
    published = []
    bad = polls.where(F.col("payload").startswith("{"))
    with pytest.raises(Exception, match="failed: not_array"):
        run_daily_poll(bad, published.append)
    with pytest.raises(Exception, match="failed"):
        run_enriched_poll(bad, cell_index(spark, sf0001), published.append)
    assert published == []
    good = polls.where(F.col("job") == "raw_daily")
    out = run_daily_poll(good, published.append)
    assert len(published) == 1 and out.count() == published[0].count()


def test_calls_in_flight_stay_under_the_cap(spark, scratch):
    def counted(request, attempt):
        # Every open call has a file of its own.
        name = os.path.join(scratch, str(request["vhcleLot"]))
        open(name, "w").close()
        open_calls = len(os.listdir(scratch))
        time.sleep(0.005)
        os.remove(name)
        return 200, json.dumps({"documents": [{"address_name": str(open_calls)}]})

    got = geocode(spark, [(float(i), 1.0) for i in range(200)], counted, in_flight=7).collect()
    assert len(got) == 200 and max(int(r.documents[0].address_name) for r in got) <= 7

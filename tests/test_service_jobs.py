"""Jobs that ask the feed and the geocoder, against plain versions of their rules."""

from __future__ import annotations

import json
from collections import Counter
from functools import partial

import pytest

from tests.brute import _fit
from trafficlens.operators.lookup import service_geocode
from trafficlens.plans import service
from trafficlens.schemas import SEOUL
from trafficlens.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def parsed(text):
    try:
        return json.loads(text or "")
    except ValueError:
        return None


def last_attempt(responses, attempts, kind):
    """(attempts made, status, body, usable) of recorded answers."""
    answers = [(r.http_status, r.body) if r else (None, None) for r in responses or []]
    for n in range(1, attempts + 1):
        status, body = answers[n - 1] if n <= len(answers) else (None, None)
        if status == 200 and isinstance(parsed(body), kind):
            return n, status, body, True
    return attempts, status, None if status is None else body, False


def number(element, name):
    return _fit(name, element.get(name))[1] if isinstance(element, dict) else None


def elements(spark, tables):
    for poll in read_table(spark, tables, "feed_polls").collect():
        array = parsed(poll.payload) if poll.http_status == 200 else None
        for position, element in enumerate(array if isinstance(array, list) else []):
            yield poll, position, element, (number(element, "vhcleLot"), number(element, "vhcleLat"))


@pytest.fixture(scope="module")
def answers(spark, tables):
    found = {}
    for row in sorted(read_table(spark, tables, "geocoder_responses").collect(), key=lambda r: r.request_id):
        found.setdefault((row.lon, row.lat), row.responses)
    return found


def reply(answers, point):
    n, _, body, good = last_attempt(answers.get(point), 3, dict)
    documents = parsed(body).get("documents") if good else None
    keys = ("address_name", "region_1depth_name", "region_2depth_name")
    return n, good, tuple(tuple(d.get(k) for k in keys) for d in documents or [])


def test_feed_poll_fetch(spark, tables):
    expected = Counter()
    for r in read_table(spark, tables, "feed_responses").collect():
        n, status, body, good = last_attempt(r.responses, 2, list)
        text = "ok" if good else "no_response" if status is None else "http_error" if status != 200 else "not_array" if parsed(body) is not None else "malformed"
        expected[(r.request_id, r.job, r.due_at, n, status, text, body)] += 1
    assert Counter(map(tuple, service.feed_poll_fetch(spark, tables).collect())) == expected


def test_service_geocode(spark, tables, answers):
    points = {(r.vhcleLot, r.vhcleLat) for r in read_table(spark, tables, "reports").collect()}
    points |= {point for *_, point in elements(spark, tables)}
    expected = {p: reply(answers, p) for p in points if None not in p and p[0] == p[0] and p[1] == p[1]}
    got = service.service_geocode(spark, tables).collect()
    assert len(got) == len(expected)
    assert {(r.lon, r.lat): (r.attempts, r.resolved, tuple(map(tuple, r.documents))) for r in got} == expected


def test_service_poll_enrichment(spark, tables, answers, scratch):
    expected = Counter()
    for poll, position, element, point in elements(spark, tables):
        if poll.job != "enriched_15m":
            continue
        _, good, documents = reply(answers, point)
        inside = len(documents) > 1 and documents[1][1] == SEOUL
        outcome = "dropped" if None in point else "failed" if not good else "published" if inside else "dropped"
        addr = (documents[1][2] if documents[1][2] is not None else "주소 없음") if outcome == "published" else None
        data_id = element.get("dataId") if isinstance(element, dict) else None
        expected[(poll.poll_id, position, data_id if isinstance(data_id, str) else None, outcome, addr)] += 1
    assert Counter(map(tuple, service.service_poll_enrichment(spark, tables, scratch).collect())) == expected
    sent = [json.loads(bytes(r.value)) for r in spark.read.parquet(f"{scratch}/topic").collect()]
    assert Counter(m["addr"] for m in sent) == Counter(addr for *_, outcome, addr in expected.elements() if outcome == "published")
    assert service.parked_reports(spark, f"{scratch}/parked").count() == sum(key[3] == "failed" for key in expected.elements())


def test_a_later_run_enriches_parked_reports(spark, scratch):
    # Made-up reports at two places; the service is down at first.
    payload = json.dumps([{"dataId": "a", "vhcleLot": 127.0, "vhcleLat": 37.5}, {"dataId": "b", "vhcleLot": 1.0, "vhcleLat": 2.0}, {"dataId": "c"}])
    polls = spark.createDataFrame([(1, "enriched_15m", 200, payload)], "poll_id long, job string, http_status int, payload string")
    documents = [{}, {"region_1depth_name": SEOUL, "region_2depth_name": "Made-up-gu"}]

    def run(reports, send, parked):
        published = []
        outcomes = service.enrich_reports(reports, partial(service_geocode, send=send, pause=0.0), lambda m: published.extend(m.collect()), f"{scratch}/{parked}")
        return {r.data_id: r.outcome for r in outcomes.collect()}, [json.loads(m.value) for m in published]

    first, sent = run(service.polled_reports(polls), lambda request, attempt: (503, None), "first")
    assert first == {"a": "failed", "b": "failed", "c": "dropped"} and sent == []

    def up(request, attempt):
        return 200, json.dumps({"documents": documents if request["vhcleLot"] > 100 else []})

    second, sent = run(service.parked_reports(spark, f"{scratch}/first"), up, "second")
    assert second == {"a": "published", "b": "dropped"}
    assert [(m["dataId"], m["addr"]) for m in sent] == [("a", "Made-up-gu")]
    assert service.parked_reports(spark, f"{scratch}/second").isEmpty()

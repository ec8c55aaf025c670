"""Feed jobs checked against plain-Python versions of their rules."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from tests.brute import _fit
from trafficlens.plans import feed as FD
from trafficlens.schemas import FEED_FIELDS, SEOUL
from trafficlens.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def brute(spark, tables):
    polls = read_table(spark, tables, "feed_polls").collect()
    cells = read_table(spark, tables, "region_cells").collect()

    def reply(e):
        if not isinstance(e, dict):
            return []
        ok_x, x = _fit("vhcleLot", e.get("vhcleLot"))
        ok_y, y = _fit("vhcleLat", e.get("vhcleLat"))
        if x is None or y is None:
            return []
        for c in cells:
            if c.min_lon <= x < c.max_lon and c.min_lat <= y < c.max_lat:
                return [d.asDict() for d in (c.documents or [])]
        return []

    out = []
    for p in polls:
        if p.http_status != 200 or p.payload is None:
            continue
        try:
            arr = json.loads(p.payload)
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for i, e in enumerate(arr):
            docs = reply(e)
            kept = len(docs) >= 2 and docs[1]["region_1depth_name"] == SEOUL
            addr = (docs[1]["region_2depth_name"] if docs[1]["region_2depth_name"] is not None else "주소 없음") if kept else None
            did = e.get("dataId") if isinstance(e, dict) and isinstance(e.get("dataId"), str) else None
            out.append({"poll": p, "position": i, "element": e, "kept": kept, "addr": addr, "data_id": did})
    return out


def test_payload_rows(spark, tables, brute):
    got = {(r.poll_id, r.position): (r.data_id, json.loads(r.element)) for r in FD.payload_rows(spark, tables).collect()}
    assert got == {(b["poll"].poll_id, b["position"]): (b["data_id"], b["element"]) for b in brute}


def test_daily_publish_sends_every_element_unchanged(spark, tables, brute):
    got = {(r.poll_id, r.position): (r.data_id, json.loads(r.value)) for r in FD.daily_poll_publish(spark, tables).collect()}
    want = {(b["poll"].poll_id, b["position"]): (b["data_id"], b["element"]) for b in brute if b["poll"].job == "raw_daily"}
    assert got == want


def test_enriched_publish_keeps_seoul_reports_with_their_district(spark, tables, brute):
    got = {(r.poll_id, r.position): (r.data_id, r.addr, json.loads(r.value)) for r in FD.enriched_poll_publish(spark, tables).collect()}
    want = {
        (b["poll"].poll_id, b["position"]): (b["data_id"], b["addr"], {**b["element"], "addr": b["addr"]})
        for b in brute
        if b["poll"].job == "enriched_15m" and b["kept"]
    }
    assert got == want


def test_replay_rebuilds_what_both_jobs_delivered(spark, tables, brute):
    rows = FD.poll_replay_to_archive(spark, tables).collect()
    got = Counter()
    for r in rows:
        got[(r.poll_id, r.position) + tuple("NaN" if isinstance(v, float) and v != v else v for v in (getattr(r, f) for f in FEED_FIELDS)) + (r.addr,)] += 1
    want = Counter()
    for b in brute:
        job = b["poll"].job
        if job == "enriched_15m" and not b["kept"]:
            continue
        e = b["element"] if isinstance(b["element"], dict) else {}
        fields = tuple(_fit(f, e.get(f))[1] for f in FEED_FIELDS)
        want[(b["poll"].poll_id, b["position"]) + fields + (b["addr"] if job == "enriched_15m" else None,)] += 1
    assert got == want

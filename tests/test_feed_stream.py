"""The feed stream source: one poll per job and slot, landed before use."""

from __future__ import annotations

import json
import os

from trafficlens.sources.feed_stream import FeedStreamSource


def fake_feed(request, attempt):
    # Invented feed answers, made up for the test. The "url" is a folder
    # where each call leaves a marker, so the test can count the polls.
    open(os.path.join(request["url"], f"call-{request['rows_requested']}-{attempt}"), "x").close()
    if request["rows_requested"] == 10:
        return 500, None
    if attempt == 1:
        raise ConnectionError
    return 200, json.dumps([{"dataId": "x1", "vhcleLot": 127.0, "vhcleLat": 37.5}])


def test_stream_polls_each_job_once_per_slot_and_lands_the_answers(spark, scratch):
    calls = os.path.join(scratch, "calls")
    os.makedirs(calls)
    spark.dataSource.register(FeedStreamSource)
    stream = (
        spark.readStream.format("trafficlens_feed")
        .option("landing", os.path.join(scratch, "landing"))
        .option("url", calls)
        .option("interval_s", "3600")
        .option("pause_s", "0")
        .option("transport", "tests.test_feed_stream:fake_feed")
        .load()
    )
    q = (
        stream.writeStream.format("parquet")
        .option("path", os.path.join(scratch, "out"))
        .option("checkpointLocation", os.path.join(scratch, "ckpt"))
        .trigger(processingTime="1 second")
        .start()
    )
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    rows = sorted((r.job, r.http_status, r.rows_requested) for r in spark.read.parquet(os.path.join(scratch, "out")).collect())
    assert rows == [("enriched_15m", 200, 1000), ("raw_daily", 500, 10)]
    landed = sorted(os.listdir(os.path.join(scratch, "landing", os.listdir(os.path.join(scratch, "landing"))[0])))
    assert landed == ["enriched_15m.json", "raw_daily.json"]
    # Each job was asked again after its first attempt failed, and not after that.
    assert len(os.listdir(calls)) == 4


def test_a_replayed_slot_reads_the_landed_answer(scratch):
    from trafficlens.sources.feed_stream import FeedStreamReader

    calls = os.path.join(scratch, "calls")
    os.makedirs(calls)
    reader = FeedStreamReader(
        {"landing": os.path.join(scratch, "landing"), "url": calls, "transport": "tests.test_feed_stream:fake_feed",
         "jobs": "enriched_15m:1000", "pause_s": "0"}
    )
    start, end = {"slot": 41}, {"slot": 42}
    (part,) = reader.partitions(start, end)
    first = list(reader.read(part))
    again = list(reader.read(part))
    assert first == again and len(os.listdir(calls)) == 2
    assert reader.partitions(end, end) == []
    # Slots missed while down are not polled later: only the newest slot is.
    assert [p.slot for p in reader.partitions({"slot": 10}, {"slot": 15})] == [15]

"""The feed as a stream: a Python data source that polls once per slot.

Offsets are poll slots (wall-clock time divided by the poll interval). Each
micro-batch polls every configured job once for the newest slot only, like
a schedule without catch-up: slots missed while the job was down are not
polled later, since the feed cannot answer for the past anyway.

The polls run on the executors. Each answer is landed as a file
(``<landing>/slot=<n>/<job>.json``) before its row is emitted, after the same attempts as a batch of polls makes, and a slot
that already has a landed answer is read from it instead of polled again,
so a replayed micro-batch or a retried task yields the same rows even
though the feed itself cannot be replayed.

Options: ``url``, ``apikey``, ``landing`` (a shared folder), ``jobs``
(``job:rows`` pairs, default ``enriched_15m:1000,raw_daily:10``),
``interval_s`` (default 900), ``pause_s`` (before a second attempt; by default
each job's own pause) and ``transport`` (``module:function``, a ``send`` of
``trafficlens.sources.client``; by default the live feed).
"""

from __future__ import annotations

import datetime as _dt
import importlib
import json
import time

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from trafficlens.sources.client import Send, ask, live_feed
from trafficlens.sources.feed import ATTEMPTS, pause_of

POLL_DDL = "poll_id bigint, job string, polled_at timestamp, rows_requested int, http_status int, payload string"
DEFAULT_JOBS = "enriched_15m:1000,raw_daily:10"


class PollPartition(InputPartition):
    """One poll: a job in a slot."""

    def __init__(self, slot: int, job: str, rows: int, index: int):
        super().__init__(f"{slot}/{job}")
        self.slot, self.job, self.rows, self.index = slot, job, rows, index


def _fs(path: str):
    import pyarrow.fs as pafs

    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path.removeprefix("file:")


class FeedStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.url = options.get("url", "")
        self.apikey = options.get("apikey", "")
        self.landing = options["landing"]
        self.interval = float(options.get("interval_s", "900"))
        self.transport = options.get("transport")
        self.pause = options.get("pause_s")
        self.jobs = [(j, int(n)) for j, n in (p.split(":") for p in options.get("jobs", DEFAULT_JOBS).split(","))]

    def _send(self) -> Send:
        if not self.transport:
            return live_feed(self.url, self.apikey)
        module, _, function = self.transport.partition(":")
        return getattr(importlib.import_module(module), function)

    def _slot(self) -> int:
        return int(time.time() // self.interval)

    def initialOffset(self) -> dict:
        return {"slot": self._slot() - 1}

    def latestOffset(self) -> dict:
        return {"slot": self._slot()}

    def partitions(self, start: dict, end: dict) -> list[PollPartition]:
        if end["slot"] <= start["slot"]:
            return []
        return [PollPartition(end["slot"], job, rows, i) for i, (job, rows) in enumerate(self.jobs)]

    def read(self, partition: PollPartition):
        fs, base = _fs(self.landing)
        folder = f"{base}/slot={partition.slot}"
        target = f"{folder}/{partition.job}.json"
        if fs.get_file_info(target).type.name == "NotFound":
            request = {"url": self.url, "job": partition.job, "rows_requested": partition.rows}
            pause = pause_of(request) if self.pause is None else float(self.pause)
            answer = ask(self._send(), request, list, ATTEMPTS, pause)
            polled_at = _dt.datetime.now(_dt.timezone.utc).isoformat()
            # Landed polls have a status; 0 stands for no response at all.
            record = {"polled_at": polled_at, "http_status": answer["http_status"] or 0, "payload": answer["body"]}
            fs.create_dir(folder, recursive=True)
            tmp = f"{folder}/.{partition.job}.{time.time_ns()}.tmp"
            with fs.open_output_stream(tmp) as out:
                out.write(json.dumps(record).encode("utf-8"))
            if fs.get_file_info(target).type.name == "NotFound":
                fs.move(tmp, target)
            else:
                fs.delete_file(tmp)
        with fs.open_input_stream(target) as f:
            record = json.loads(f.read().decode("utf-8"))
        polled_at = _dt.datetime.fromisoformat(record["polled_at"])
        poll_id = partition.slot * 100 + partition.index
        yield (poll_id, partition.job, polled_at, partition.rows, record["http_status"], record["payload"])

    def commit(self, end: dict) -> None:
        return None


class FeedStreamSource(DataSource):
    """Register with ``spark.dataSource.register(FeedStreamSource)`` and read
    with ``spark.readStream.format("trafficlens_feed")``."""

    @classmethod
    def name(cls) -> str:
        return "trafficlens_feed"

    def schema(self) -> str:
        return POLL_DDL

    def streamReader(self, schema):
        return FeedStreamReader(self.options)

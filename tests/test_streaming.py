"""Streaming jobs: restarts, replays and failures."""

from __future__ import annotations

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from tests.brute import decode
from trafficlens.schemas import MESSAGE_SCHEMA
from trafficlens.sources.archive import read_archive, write_archive
from trafficlens.sources.key_index import KeyIndex
from trafficlens.sources.tables import read_table


def _write_messages(spark, folder, name, start, values, day="2024-08-01 23:59:00"):
    rows = [
        (None, bytearray(json.dumps(v).encode()) if v is not None else None, "car_info", 0, start + i,
         __import__("datetime").datetime.fromisoformat(day), 0)
        for i, v in enumerate(values)
    ]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_rewriting_a_batch_replaces_it(spark, scratch):
    from trafficlens.schemas import REPORT_FIELDS

    df = spark.createDataFrame([("x", "240801")], "dataId string, dt string")
    rows = df.select(*[F.col(c) if c == "dataId" else F.lit(None).alias(c) for c in REPORT_FIELDS], "dt")
    for _ in range(3):
        write_archive(rows, f"{scratch}/arch", "b000000000007")
    write_archive(rows, f"{scratch}/arch", "b000000000008")
    assert read_archive(spark, f"{scratch}/arch").count() == 2


def test_a_micro_batch_reads_only_the_buckets_of_its_ids(spark, scratch):
    index = KeyIndex(spark, f"{scratch}/index", buckets=64)
    index.build(spark.range(5000).selectExpr("CAST(id AS STRING) AS data_id"))
    ids = spark.createDataFrame([("17",), ("new",)], "data_id string")
    held = index.held(ids, "b1")
    plan = held._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*bucket#\d+ IN \(\d+,\d+\)", plan)
    assert held.where("data_id = '17'").count() == 1 and held.count() < 500
    index.add(ids.selectExpr("data_id", "0 AS partition", "7L AS offset"), "b1")
    # A load that is repeated ignores what it added itself.
    assert held.where("data_id = 'new'").count() == 0 and index.held(ids, "b2").where("data_id = 'new'").count() == 1


def _decoded(spark, tables):
    for m in read_table(spark, tables, "messages").collect():
        fields, _, reason = decode(m.value)
        if reason is None:
            yield m, fields

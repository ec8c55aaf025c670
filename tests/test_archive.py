"""The day-partitioned archive: range reads and compaction."""

from __future__ import annotations

import glob
from collections import Counter

from pyspark.sql import functions as F

from trafficlens.functions.labels import date_bucket, utc_date
from trafficlens.plans.archive import archive_range_scan
from trafficlens.schemas import REPORT_FIELDS
from trafficlens.sources.archive import compact_archive, read_archive, write_archive
from trafficlens.sources.tables import read_table


def _archive(spark, tables, root):
    reports = read_table(spark, tables, "reports").withColumn("dt", date_bucket(utc_date("regDt")))
    write_archive(reports, root, "backfill")
    return reports


def _bag(rows):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in rows)


def test_range_scan_reads_only_its_days(spark, sf001, scratch):
    reports = _archive(spark, sf001, f"{scratch}/a")
    got = archive_range_scan(spark, f"{scratch}/a", "2024-08-01", "2024-08-07")
    want = reports.where(utc_date("regDt").between("2024-08-01", "2024-08-07")).select(*REPORT_FIELDS)
    assert _bag(got.collect()) == _bag(want.collect())
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "240801" in plan


def test_compaction_keeps_every_row_in_fewer_files(spark, odd_dir, scratch):
    reports = read_table(spark, odd_dir, "reports").withColumn("dt", date_bucket(utc_date("regDt")))
    part = F.pmod(F.xxhash64(*REPORT_FIELDS), F.lit(4))
    for i in range(4):
        write_archive(reports.where(part == i), f"{scratch}/src", f"b{i:012d}")
    before = read_archive(spark, f"{scratch}/src").collect()
    after = compact_archive(spark, f"{scratch}/src", f"{scratch}/dst").collect()
    assert _bag(before) == _bag(after)
    n_src = len(glob.glob(f"{scratch}/src/dt=*/*/*.parquet"))
    n_dst = len(glob.glob(f"{scratch}/dst/dt=*/*/*.parquet"))
    assert n_dst < n_src
    per_day = read_archive(spark, f"{scratch}/dst").groupBy("dt").agg(F.count(F.lit(1)).alias("n"))
    assert per_day.where(F.col("dt").isNull()).count() == 1

"""Reading CSV exports by header name."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import pytest

from trafficlens.plans.exports import speed_analysis
from trafficlens.sources.exports import scan_exports


def _write(folder, name, header, rows):
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(header)
    w.writerows(rows)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(buf.getvalue())


def test_files_align_by_header_name(spark, scratch):
    # Two invented exports with different column order; one lacks vhcleEvt.
    _write(scratch, "a.csv", ["dataId", "vhcleSped", "vhcleTypeCd", "addr", "regDt", "vhcleEvt"],
           [["1", "2.5", "9228", "  구", "2024-08-01 10:00:00", "7"], ["1", "NA", "9217", "", "", ""]])
    _write(scratch, "b.csv", ["addr", "regDt", "vhcleTypeCd", "vhcleSped", "dataId"],
           [["x,y", "2024-08-02 00:00:00", "9201", "NaN", "2"], ["x,y", "2024-08-02 00:00:00", "9201", "", "2"]])
    with open(os.path.join(scratch, "notes.txt"), "w") as f:
        f.write("not an export\n")
    rows = sorted(map(tuple, scan_exports(spark, scratch).select(
        "file_name", "line_no", "dataId", "vhcleSped", "vhcleTypeCd", "addr", "regDt", "vhcleEvt", "trmnId").collect()))
    assert rows == [
        ("a.csv", 1, "1", 2.5, "9228", "  구", dt.datetime(2024, 8, 1, 10), 7.0, None),
        ("a.csv", 2, "1", None, "9217", None, None, None, None),
        ("b.csv", 1, "2", None, "9201", "x,y", dt.datetime(2024, 8, 2), None, None),
        ("b.csv", 2, "2", None, "9201", "x,y", dt.datetime(2024, 8, 2), None, None),
    ]


def test_line_numbers_hold_across_file_splits(spark, scratch):
    n = 20000
    _write(scratch, "big.csv", ["dataId", "vhcleSped"], [[f"id{i}", str(i)] for i in range(n)])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = scan_exports(spark, scratch).select("line_no", "dataId").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == n
    assert all(r.dataId == f"id{r.line_no - 1}" for r in rows)


def test_empty_folder_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        scan_exports(spark, scratch)


def test_analysis_reports(spark, scratch):
    _write(scratch, "a.csv", ["vhcleTypeCd", "vhcleSped", "addr"],
           [["9228", "10", "A"], ["9228", "20", "B"], ["9217", "NA", "B"], ["", "5", "C"]])
    got = sorted(map(tuple, speed_analysis(scan_exports(spark, scratch)).collect()))
    assert got == [
        ("avg_speed", 1, "버스", 15.0), ("avg_speed", 2, "기타", None),
        ("max_speed", 1, "버스", 20.0), ("max_speed", 2, "기타", None),
        ("top_districts", 1, "B", 2.0), ("top_districts", 2, "A", 1.0), ("top_districts", 3, "C", 0.0),
    ]


def test_quoted_fields_and_wide_files_match_the_csv_module(spark, scratch):
    # Invented values with everything that needs quoting on one line.
    values = ['say "hi", you', "b\\", '"', ",", "a\\,b", "plain", '""x', "'"]
    extra = [f"x{i}" for i in range(70)]
    _write(scratch, "a.csv", [*extra, "dataId", "addr"], [[*extra, str(i), v] for i, v in enumerate(values)])
    got = {r.dataId: r.addr for r in scan_exports(spark, scratch).collect()}
    assert got == {str(i): v for i, v in enumerate(values)}


def test_analysis_reads_its_input_once(spark, sf0001):
    plan = speed_analysis(spark.read.parquet(f"{sf0001}/reports.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1

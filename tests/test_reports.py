"""Speed and district reports: nulls, labels, ties."""

from __future__ import annotations

from trafficlens.operators import reports as R


def _df(spark, rows):
    return spark.createDataFrame(rows, "trmnId string, vhcleTypeCd string, vhcleSped double, addr string")


def test_speed_reports_skip_null_codes_and_unusable_speeds(spark):
    rows = [
        ("t", "9217", 10.0, "x"), ("t", "9217", float("nan"), "x"), ("t", "9228", 0.0, "x"),
        ("t", "9228", None, "x"), ("t", "9201", None, "x"), ("t", None, 99.0, "x"), ("t", "9228 ", 1e12, "x"),
    ]
    avg = [tuple(r) for r in R.avg_speed_by_type(_df(spark, rows)).collect()]
    assert avg == [("9228 ", 1e12), ("기타", 10.0), ("버스", 0.0), ("9201", None)]
    mx = [tuple(r) for r in R.max_speed_by_type(_df(spark, rows)).collect()]
    assert mx == [("9228 ", 1e12), ("기타", 10.0), ("버스", 0.0), ("9201", None)]


def test_district_counts_count_reports_with_a_type(spark):
    rows = [("t1", "9228", 1.0, "A")] * 3 + [("t2", None, 1.0, "B"), ("t3", "9228", 1.0, None), ("t4", "1", 1.0, " A"), ("t4", "1", 1.0, "")]
    got = [tuple(r) for r in R.reports_by_district(_df(spark, rows)).collect()]
    assert got == [("A", 3), ("", 1), (" A", 1), ("B", 0)]


def test_top_k_tie_goes_to_the_lower_name(spark):
    rows = [(f"t{i}", "1", 1.0, name) for i, name in enumerate(["b", "a", "c", "c"])]
    got = [tuple(r) for r in R.top_districts(_df(spark, rows), 2).collect()]
    assert got == [("c", 2), ("a", 1)]
    assert len(R.top_districts(_df(spark, rows), 8).collect()) == 3


def test_top_k_is_planned_without_a_full_sort(spark):
    rows = [("t", "1", 1.0, "a")]
    plan = R.top_districts(_df(spark, rows), 8)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_vehicles_are_distinct_terminals(spark):
    rows = [("t1", "1", 1.0, "A"), ("t1", "1", 1.0, "A"), ("t2", "1", 1.0, "A"), (None, "1", 1.0, "B")]
    got = sorted(tuple(r) for r in R.vehicles_by_district(_df(spark, rows)).collect())
    assert got == [("A", 2, 3), ("B", 0, 1)]


def test_approximate_vehicles_stay_within_five_percent(spark, sf001):
    from trafficlens.sources.tables import read_table

    reports = read_table(spark, sf001, "reports")
    exact = {r.district: r.vehicles for r in R.vehicles_by_district(reports).collect()}
    approx = {r.district: r.vehicles for r in R.approx_vehicles_by_district(reports).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert (v == 0 and approx[k] == 0) or abs(approx[k] - v) <= 0.05 * v


def test_report_columns_in_korean(spark):
    rows = [("t", "9228", 3.0, "A")]
    ko = R.report_columns(R.avg_speed_by_type(_df(spark, rows)), "ko")
    assert ko.columns == ["vhcleTypeCd", "평균 속도"]
    assert R.report_columns(R.top_districts(_df(spark, rows)), "ko").columns == ["행정구", "차량 대수"]
    assert R.report_columns(R.top_districts(_df(spark, rows))).columns == ["district", "report_count"]


def test_union_batches_aligns_by_name(spark):
    a = spark.createDataFrame([("1", 2.0)], "dataId string, vhcleSped double")
    b = spark.createDataFrame([(3.0, "2", "x"), (3.0, "2", "x")], "vhcleSped double, dataId string, addr string")
    got = sorted(map(tuple, R.union_batches(a, b).collect()), key=str)
    assert got == [("1", 2.0, None), ("2", 3.0, "x"), ("2", 3.0, "x")]


def test_command_line_runs_a_job(spark, sf001, scratch, capsys):
    from trafficlens.__main__ import main, resolve

    assert resolve("analysis.top_districts").__name__ == "top_districts"
    main(["analysis.top_districts", sf001, "--output", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() == 8


def test_scale_settings_size_partitions_from_the_input():
    from trafficlens.config import scale_settings, stream_settings

    small = scale_settings(10 * 1024 * 1024, 8)
    big = scale_settings(100 * 1024**4, 4000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert big["spark.sql.shuffle.partitions"] == "50000"
    assert scale_settings(1024**4, 100)["spark.sql.shuffle.partitions"] == "4096"
    assert stream_settings()["spark.sql.shuffle.partitions"] == "32"
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"

"""Jobs against reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from tests.compare import diff
from trafficlens.plans import analysis as A


def test_sorted_reports_come_in_rank_order(spark, sf001):
    rows = A.reports_by_district(spark, sf001).collect()
    keys = [(-r.report_count, r.district) for r in rows]
    assert keys == sorted(keys)
    speeds = A.avg_speed_by_type(spark, sf001).collect()
    present = [r.avg_speed for r in speeds if r.avg_speed is not None]
    assert present == sorted(present, reverse=True)
    assert all(r.avg_speed is not None for r in speeds[: len(present)])

"""Physical plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from trafficlens.plans import analysis as A
from trafficlens.plans import geocoding as G
from trafficlens.streaming.slowdowns import hourly_speeds


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*?>)(?:,|$|\n)", plan)


@pytest.mark.parametrize(
    "job",
    [A.top_districts, A.avg_speed_by_type, A.vehicles_by_district, A.terminal_activity],
)
def test_aggregates_combine_before_the_shuffle(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "partial_" in plan and "Exchange hashpartitioning" in plan
    assert "Python" not in plan


def test_scans_read_only_the_columns_they_use(spark, sf001):
    plan = _plan(A.top_districts(spark, sf001))
    schema = _read_schemas(plan)[0]
    assert schema == "struct<vhcleTypeCd:string,addr:string>"
    assert "PushedFilters: [IsNotNull(addr)]" in plan


def test_filters_on_fields_parse_no_message_again(spark, sf001):
    plan = hourly_speeds(spark.read.parquet(f"{sf001}/messages.parquet"))._jdf.queryExecution().optimizedPlan().toString()
    # One for the fields and two for the verdict on the whole text.
    assert plan.count("from_json(") == 3


def test_geocoding_never_plans_a_nested_loop(spark, sf001):
    for job in (G.reverse_geocode, G.district_enrichment, G.address_enrichment, G.address_audit):
        plan = _plan(job(spark, sf001))
        assert "NestedLoop" not in plan and "CartesianProduct" not in plan
        assert "BroadcastHashJoin" in plan

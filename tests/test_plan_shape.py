"""Physical plans of the marts and reports stay in the JVM and never pair every row with every row."""

from __future__ import annotations

import re

import pytest

from conftest import data_dir
from peerlens import jobs
from peerlens.tables import read_raw_tables

JOBS = [
    "view_peering_summary", "view_ix_traffic_summary", "top_networks", "kpi_regions",
    "executive_summary", "country_network_share", "asn_exchange_membership", "network_footprint",
    "organization_portfolio", "shared_exchange_pairs",
    "approx_exchange_members", "approx_geographic_counts", "approx_speed_quantiles",
    "orphan_report", "blank_value_profile", "invalid_port_addresses", "read_api_pages",
    "exchange_outage_impact", "port_address_conflicts",
]
# peering_partner_candidates is left out on purpose: it compares blocks of networks
# with numpy inside tasks, which is faster than shuffling network pairs.
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_cartesian_join_or_python(spark, name):
    df = getattr(jobs, name)(spark, f"{data_dir()}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


@pytest.mark.parametrize("name", ["network_mart", "ix_mart", "ix_mart_linked", "geo_mart", "geo_mart_linked", "facility_mart"])
def test_plan_of_marts_has_no_cartesian_join_or_python(spark, name):
    df = getattr(jobs, name)(read_raw_tables(spark, f"{data_dir()}/sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in FORBIDDEN if node in plan]


def test_scans_read_only_needed_columns(spark):
    df = jobs.top_networks(spark, f"{data_dir()}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<net_id:bigint,ixlan_id:bigint,speed:int,operational:boolean>" in plan
    assert "notes" not in plan and "ipaddr" not in plan


@pytest.mark.parametrize("name", ["ix_mart_linked", "geo_mart_linked", "network_mart", "facility_mart"])
def test_marts_scan_connections_once(spark, name):
    df = getattr(jobs, name)(read_raw_tables(spark, f"{data_dir()}/sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("/network_ixlan_connections.parquet") == 1


def test_view_scans_connections_once(spark):
    df = jobs.view_ix_traffic_summary(spark, f"{data_dir()}/sf0.001")
    assert df._jdf.queryExecution().executedPlan().toString().count("/network_ixlan_connections.parquet") == 1


def test_partner_search_sends_members_as_lists(spark):
    plan = jobs.peering_partner_candidates(spark, f"{data_dir()}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "collect_list(network_id" in plan and "FlatMapGroupsInPandas" not in plan


def test_exchange_pairs_are_counted_where_their_exchange_is(spark):
    plan = jobs.shared_exchange_pairs(spark, f"{data_dir()}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(ix_a" in plan and not re.search(r"hashpartitioning\(ix_a#\w+, ix_b", plan)


@pytest.mark.parametrize("name", ["ix_mart_linked", "view_ix_traffic_summary"])
def test_exchange_marts_shuffle_connections_once(spark, name):
    source = f"{data_dir()}/sf0.001"
    df = jobs.ix_mart_linked(read_raw_tables(spark, source)) if name == "ix_mart_linked" else jobs.view_ix_traffic_summary(spark, source)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\((ixlan_id|net_id)#", plan)

"""A small hand-made registry whose mart results were worked out by hand.

It holds one owner, four networks (one with a blank name and no owner), two
exchanges, two LANs, three facilities and four ports that cover: no connection,
all connections down, unknown operational state, NULL speed, and the id
coincidences of the stored exchange and market marts.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from peerlens import schemas
from peerlens.operators import market_counts, marts
from peerlens.tables import RawTables

TS = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def world(spark):
    def df(name, rows):
        return spark.createDataFrame(rows, schemas.RAW_SCHEMAS[name])

    return {
        "organizations": df("organizations", [(1, "Org One", "", "", "US", "North America", "", "", "", "", "", "", TS, TS)]),
        "networks": df(
            "networks",
            [
                (1, "Net One", 100, "US", "", 1, TS, TS),
                (2, "", 70000, "", "", None, TS, TS),
                (3, "Net Three", 300, "US", "", 1, TS, TS),
                (4, "Net Four", 400, "US", "", 1, TS, TS),
            ],
        ),
        "internet_exchanges": df(
            "internet_exchanges",
            [(1, "IX One", "City", "US", "North America", "", "", "", TS, TS), (9, "IX Nine", "City", "DE", "Europe", "", "", "", TS, TS)],
        ),
        "ix_lans": df(
            "ix_lans",
            [(10, 9, "LAN 10", "", 1500, 1, False, 0, False, TS, TS), (11, 9, "LAN 11", "", 1500, 2, False, 0, False, TS, TS)],
        ),
        "asset_facilities": df(
            "asset_facilities",
            [(1, "Fac One", "City", "US", "", TS, TS), (7, "Fac Seven", "City", "US", "", TS, TS), (8, "Fac Eight", "City", "US", "", TS, TS)],
        ),
        "facility_network_map": df(
            "facility_network_map", [(70, 7, 1, TS), (71, 7, 2, TS), (72, 7, 3, TS), (80, 8, 3, TS)]
        ),
        "network_ixlan_connections": df(
            "network_ixlan_connections",
            [
                (100, 1, 10, "192.0.2.1", "2001:db8::1", 100000, 0, True, "", True, TS, TS),
                (101, 1, 11, "192.0.2.2", None, None, 0, False, "", True, TS, TS),
                (102, 3, 10, None, None, 1000, 0, False, "", False, TS, TS),
                (103, 4, 10, None, "2001:db8::4", 10000, 0, False, "", None, TS, TS),
            ],
        ),
    }


def _by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_view_peering_summary(world):
    rows = marts.view_peering_summary(world["networks"], world["organizations"], world["network_ixlan_connections"]).collect()
    assert [tuple(r) for r in rows] == [(100, "Net One", "Org One", 2, 2, 100000)]


def test_view_ix_traffic_summary(world):
    got = _by(marts.view_ix_traffic_summary(world["internet_exchanges"], world["ix_lans"], world["network_ixlan_connections"]), "ix_id")
    assert (got[9]["connected_networks"], got[9]["total_connections"], got[9]["total_bandwidth_mbps"]) == (2, 3, 110000)
    assert got[9]["avg_connection_speed_mbps"] == 55000.0
    assert (got[1]["total_connections"], got[1]["total_bandwidth_mbps"], got[1]["avg_connection_speed_mbps"]) == (0, None, None)


def test_network_mart(world):
    got = _by(marts.mart_network_peering_summary(world["networks"], world["organizations"], world["network_ixlan_connections"]), "network_id")
    assert set(got) == {1, 2}
    one, two = got[1], got[2]
    assert (one["total_peering_connections"], one["total_bandwidth_mbps"], one["avg_connection_speed_mbps"]) == (2, 100000, 50000.0)
    assert (one["peering_tier"], one["bandwidth_tier"], one["ix_presence_tier"]) == ("Light Peer", "100G+", "Single-IX")
    assert (two["network_name"], two["org_name"], two["total_bandwidth_mbps"]) == ("AS70000", None, None)
    assert (two["peering_tier"], two["bandwidth_tier"], two["ix_presence_tier"]) == ("No Peering", "Sub-100M", "No IX")


def test_exchange_marts(world):
    stored = _by(marts.mart_ix_traffic_summary(world["internet_exchanges"], world["network_ixlan_connections"]), "ix_id")
    assert (stored[1]["total_connections"], stored[1]["connections_100g_plus"], stored[1]["connections_10g_plus"]) == (2, 1, 0)
    assert stored[9]["total_connections"] == 0
    linked = _by(marts.mart_ix_traffic_linked(world["internet_exchanges"], world["ix_lans"], world["network_ixlan_connections"]), "ix_id")
    assert linked[9]["total_connections"] == 2 and linked[1]["total_connections"] == 0


def test_market_marts(world):
    w = world
    stored = _by(
        marts.mart_geographic_analytics(w["networks"], w["organizations"], w["network_ixlan_connections"], w["internet_exchanges"], w["asset_facilities"]),
        "country",
    )
    assert (stored["US"]["total_networks"], stored["US"]["total_ixs"], stored["US"]["total_facilities"]) == (1, 1, 1)
    assert (stored["Unknown"]["region"], stored["Unknown"]["total_networks"], stored["Unknown"]["total_ixs"], stored["Unknown"]["total_facilities"]) == ("Unknown", 1, 0, 0)
    linked = _by(market_counts.market_mart(market_counts.market_keys(RawTables(**w))), "country")
    assert (linked["US"]["total_networks"], linked["US"]["total_ixs"], linked["US"]["total_facilities"]) == (1, 1, 1)
    assert (linked["Unknown"]["total_ixs"], linked["Unknown"]["total_facilities"]) == (0, 1)


def test_facility_mart(world):
    w = world
    got = _by(marts.mart_facility_analytics(w["asset_facilities"], w["facility_network_map"], w["networks"], w["network_ixlan_connections"]), "facility_id")
    assert set(got) == {1, 7}
    seven = got[7]
    assert (seven["networks_present"], seven["organizations_present"], seven["peering_connections"]) == (2, 1, 2)
    assert (seven["total_bandwidth_mbps"], seven["avg_networks_per_org"], seven["avg_connections_per_network"]) == (100000, 2.0, 1.0)
    one = got[1]
    assert (one["networks_present"], one["avg_networks_per_org"], one["avg_connections_per_network"]) == (0, 0.0, 0.0)


def test_exchange_members_with_odd_rows(spark):
    """A network on two LANs counts once, unknown ones together as one; a LAN without ports keeps its exchange."""
    lans = [(11, 1), (12, 1), (21, 2), (31, 3), (32, 3), (None, 4), (41, 4), (99, None)]
    ports = [(11, 5, True), (12, 5, True), (12, None, True), (11, None, True), (11, 6, False), (21, 5, False), (31, 5, None), (41, 5, False), (99, 7, True), (None, 7, True)]
    found = marts.per_exchange(
        spark.createDataFrame(lans, "ixlan_id long, ix_id long"),
        spark.createDataFrame(ports, "ixlan_id long, net_id long, live boolean"),
        F.col("live"),
        [F.count_if("live").alias("ports")],
    )
    rows = {r.lan_ix_id: (r.members, r.ports, r.empty_lans) for r in found.collect()}
    assert rows == {1: (2, 4, 0), 2: (0, 0, 0), 3: (0, 0, 1), 4: (0, 0, 1)}

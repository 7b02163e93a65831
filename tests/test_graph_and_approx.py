"""Graph jobs against a plain breadth-first search; approximate jobs within their error bounds."""

from __future__ import annotations

from collections import defaultdict, deque

import pandas as pd
import pytest

from conftest import data_dir, run_sql
from peerlens import jobs
from peerlens.tables import read_raw_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{data_dir()}/{request.param}"


def _edges(folder):
    conns = pd.read_parquet(f"{folder}/network_ixlan_connections.parquet")
    nets = set(pd.read_parquet(f"{folder}/networks.parquet")["network_id"])
    lans = set(pd.read_parquet(f"{folder}/ix_lans.parquet")["ixlan_id"])
    live = conns[conns["operational"].eq(True) & conns["net_id"].isin(nets) & conns["ixlan_id"].isin(lans)]
    by_lan, by_net = defaultdict(set), defaultdict(set)
    for n, lan in zip(live["net_id"], live["ixlan_id"]):
        by_lan[lan].add(n)
        by_net[n].add(lan)
    return by_net, by_lan, live


def _bfs(start, by_net, by_lan):
    dist = {start: 0}
    queue = deque([start])
    while queue:
        n = queue.popleft()
        for lan in by_net[n]:
            for m in by_lan[lan]:
                if m not in dist:
                    dist[m] = dist[n] + 1
                    queue.append(m)
    return dist


def test_components_match_search(spark, folder):
    by_net, by_lan, _ = _edges(folder)
    expected = {}
    for n in by_net:
        if n not in expected:
            comp = _bfs(n, by_net, by_lan)
            cid, size = min(comp), len(comp)
            for m in comp:
                expected[m] = (cid, size)
    got = {r.network_id: (r.component_id, r.component_size) for r in jobs.peering_graph_components(spark, folder).collect()}
    assert got == expected


def test_hop_distance_matches_search(spark, folder):
    by_net, by_lan, live = _edges(folder)
    ports = live.groupby("net_id").size().reset_index(name="n").sort_values(["n", "net_id"], ascending=[False, True])
    source = int(ports.iloc[0]["net_id"])
    expected = _bfs(source, by_net, by_lan)
    got = {r.network_id: r.hops for r in jobs.network_hop_distance(spark, folder).collect()}
    assert got == expected


def test_approx_exchange_members_within_two_percent(spark, folder):
    exact = run_sql(
        folder,
        """SELECT l.ix_id, count(*) AS live_connections, count(DISTINCT c.net_id) AS networks
           FROM network_ixlan_connections c JOIN ix_lans l ON l.ixlan_id = c.ixlan_id
           JOIN internet_exchanges x ON x.ix_id = l.ix_id WHERE c.operational = true GROUP BY l.ix_id""",
    ).set_index("ix_id")
    got = jobs.approx_exchange_members(spark, folder).toPandas().set_index("ix_id")
    assert set(got.index) == set(exact.index)
    for ix, row in got.iterrows():
        assert row.live_connections == exact.loc[ix, "live_connections"]
        assert abs(row.approx_networks - exact.loc[ix, "networks"]) <= 0.02 * exact.loc[ix, "networks"]


def test_approx_geographic_counts_within_five_percent(spark, folder):
    exact = jobs.mart_geographic_linked(spark, folder).toPandas().set_index(["country", "region"])
    got = jobs.approx_geographic_counts(spark, folder).toPandas().set_index(["country", "region"])
    assert set(got.index) == set(exact.index)
    pairs_ = [("approx_networks", "total_networks"), ("approx_organizations", "total_organizations"),
              ("approx_ixs", "total_ixs"), ("approx_facilities", "total_facilities"),
              ("approx_connections", "total_peering_connections")]
    for key, row in got.iterrows():
        for a, e in pairs_:
            want = exact.loc[key, e]
            assert abs(row[a] - want) <= 0.05 * want, (key, a)


def test_invalid_port_addresses_match_python_parser(spark, folder):
    import brute_loads

    conns = pd.read_parquet(f"{folder}/network_ixlan_connections.parquet")
    expected = set()
    for key, v4, v6 in zip(conns["netixlan_id"], conns["ipaddr4"], conns["ipaddr6"]):
        if v4 is not None and v4 != "" and not brute_loads.valid_ipv4(v4):
            expected.add((key, "ipaddr4", v4))
        if v6 is not None and v6 != "" and not brute_loads.valid_ipv6(v6):
            expected.add((key, "ipaddr6", v6))
    got = {tuple(r) for r in jobs.invalid_port_addresses(spark, folder).collect()}
    assert got == expected

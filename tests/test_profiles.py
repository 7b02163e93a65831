"""Network documents against plain Python lookups."""

from __future__ import annotations

import pandas as pd
import pytest

from conftest import data_dir
from peerlens import jobs


def rows(folder: str, name: str) -> list[dict]:
    table = pd.read_parquet(f"{folder}/{name}.parquet", dtype_backend="pyarrow")
    return [{k: None if v is pd.NA else v for k, v in r.items()} for r in table.to_dict("records")]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_network_documents(spark, name):
    folder = f"{data_dir()}/{name}"
    owners = {o["org_id"]: (o["org_id"], o["name"] or "Unknown", o["country"] or "Unknown") for o in rows(folder, "organizations")}
    exchanges = {x["ix_id"]: x["name"] or "Unknown IX" for x in rows(folder, "internet_exchanges")}
    lans = {lan["ixlan_id"]: lan["ix_id"] for lan in rows(folder, "ix_lans") if lan["ix_id"] in exchanges}
    sites = {f["facility_id"]: (f["facility_id"], f["name"] or "Unknown Facility", f["city"], f["country"] or "Unknown") for f in rows(folder, "asset_facilities")}
    ports: dict[int, list] = {}
    for c in rows(folder, "network_ixlan_connections"):
        if c["operational"] and c["ixlan_id"] in lans:
            ix = lans[c["ixlan_id"]]
            port = (c["netixlan_id"], c["ixlan_id"], ix, exchanges[ix], c["speed"], c["ipaddr4"], c["ipaddr6"], c["is_rs_peer"])
            ports.setdefault(c["net_id"], []).append(port)
    places: dict[int, set] = {}
    for m in rows(folder, "facility_network_map"):
        if m["facility_id"] in sites:
            places.setdefault(m["network_id"], set()).add(sites[m["facility_id"]])
    expected = {
        n["network_id"]: (
            n["asn"], n["name"] or f"AS{n['asn']}", owners.get(n["org_id"]),
            sorted(ports.get(n["network_id"], []), key=lambda p: p[0]), sorted(places.get(n["network_id"], []), key=lambda p: p[0]),
        )
        for n in rows(folder, "networks")
    }
    found = jobs.network_profiles(spark, folder).collect()
    assert len(found) == len(expected)
    for r in found:
        got = (r.asn, r.network_name, r.owner and tuple(r.owner), [tuple(p) for p in r.ports], [tuple(f) for f in r.facilities])
        assert got == expected[r.network_id]

"""The seven loaders, the fetch-log reader and the quarantine against the plain-Python rules."""

from __future__ import annotations

import json

import pandas as pd
import pytest

import brute_loads as brute
from conftest import assert_same_rows, data_dir
from peerlens import jobs
from peerlens.plans import load_reports

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def run(request, spark):
    folder = f"{data_dir()}/{request.param}"
    loaded, store, stored = jobs._refresh_run(spark, folder)
    pages = pd.read_parquet(f"{folder}/api_pages.parquet")
    raw = {n: pd.read_parquet(f"{folder}/{n}.parquet") for n in stored.as_dict()}
    return {
        "folder": folder,
        "loaded": loaded,
        "store": store,
        "recs": brute.records(pages),
        "load_ts": pages["fetched_at"].max(),
        "raw": raw,
    }


def _expected(run):
    recs, ts, raw = run["recs"], run["load_ts"], run["raw"]
    orgs, r_org = brute.load_organizations(recs, raw["organizations"], ts)
    ixs, r_ix = brute.load_exchanges(recs, raw["internet_exchanges"], ts)
    facs, r_fac = brute.load_facilities(recs, raw["asset_facilities"], ts)
    nets, r_net = brute.load_networks(recs, raw["networks"], orgs, ts)
    lans, r_lan = brute.load_lans(recs, raw["ix_lans"], ixs, ts)
    pairs, r_link = brute.load_facility_links(recs, raw["facility_network_map"], facs, nets, ts)
    conns, r_conn = brute.load_connections(recs, raw["network_ixlan_connections"], nets, lans, ts)
    tables = {
        "organizations": orgs,
        "internet_exchanges": ixs,
        "asset_facilities": facs,
        "networks": nets,
        "ix_lans": lans,
        "network_ixlan_connections": conns,
    }
    rejects = {"org": r_org, "ix": r_ix, "fac": r_fac, "net": r_net, "ixlan": r_lan, "netfac": r_link, "netixlan": r_conn}
    return tables, pairs, rejects


def test_read_api_pages_round_trip(spark, run):
    got = jobs.read_api_pages(spark, run["folder"]).toPandas()
    got_map = {(r.endpoint, r.seq): (r.fetch_id, r.record_id, json.loads(r.record)) for r in got.itertuples()}
    exp_map = {(r["endpoint"], r["seq"]): (r["fetch_id"], r["record_id"], r["rec"]) for r in run["recs"]}
    assert set(got_map) == set(exp_map)
    for k, (fid, rid, rec) in exp_map.items():
        g = got_map[k]
        assert g[0] == fid and (g[1] if g[1] == g[1] else None) == rid and g[2] == rec, k


@pytest.mark.parametrize(
    "table", ["organizations", "internet_exchanges", "asset_facilities", "networks", "ix_lans", "network_ixlan_connections"]
)
def test_loaded_tables_match(run, table):
    tables, _, _ = _expected(run)
    assert_same_rows(run["loaded"].tables[table], tables[table])


def test_facility_links_add_each_new_pair_once(run):
    _, pairs, _ = _expected(run)
    got = run["loaded"].tables["facility_network_map"].toPandas()
    stored = run["raw"]["facility_network_map"]
    assert len(got) == len(stored) + len(pairs)
    assert got["id"].is_unique
    new = got[~got["id"].isin(stored["id"])]
    assert set(zip(new["facility_id"], new["network_id"])) == pairs
    assert (new["created_at"] == run["load_ts"]).all()


def test_quarantine_reasons_match(run):
    _, _, rejects = _expected(run)
    got = load_reports.quarantine_bad_records(run["loaded"].rejects).toPandas()
    got_set = {(r.endpoint, r.seq, r.reason) for r in got.itertuples()}
    exp_set = {(ep, seq, reason) for ep, items in rejects.items() for seq, reason in items}
    assert got_set == exp_set
    assert len(got) == len(got_set)


def test_change_report_matches_record_by_record_counts(run):
    tables, pairs, rejects = _expected(run)
    got = {
        r.table_name: r
        for r in load_reports.upsert_change_report(
            {n: df for n, df in jobs.read_raw_tables(run["loaded"].tables["organizations"].sparkSession, run["folder"]).as_dict().items()},
            run["loaded"].tables,
            run["loaded"].winners,
            run["loaded"].rejects,
        ).collect()
    }
    keys = {
        "organizations": "org_id", "internet_exchanges": "ix_id", "asset_facilities": "facility_id",
        "networks": "network_id", "ix_lans": "ixlan_id", "network_ixlan_connections": "netixlan_id",
    }
    endpoints = {"organizations": "org", "internet_exchanges": "ix", "asset_facilities": "fac", "networks": "net",
                 "ix_lans": "ixlan", "network_ixlan_connections": "netixlan"}
    for table, key in keys.items():
        want = brute.CHANGES[key]
        row = got[table]
        assert (row.inserted, row.updated, row.unchanged, row.untouched) == (
            want["inserted"], want["updated"], want["unchanged"], want["untouched"]), table
        assert row.rejected == len(rejects[endpoints[table]]), table
    stored_pairs = set(zip(run["raw"]["facility_network_map"]["facility_id"], run["raw"]["facility_network_map"]["network_id"]))
    links = got["facility_network_map"]
    assert links.inserted == len(pairs) and links.updated == 0
    assert links.unchanged + links.untouched == len(stored_pairs)

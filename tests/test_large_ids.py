"""Refreshes of a small made-up registry whose facility and network ids need more than 32 bits."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from peerlens import jobs, schemas
from peerlens.sinks.versions import VersionedTables
from peerlens.tables import new_run_folder

TS = dt.datetime(2024, 1, 1)
LARGE = 2**40


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("large-ids"))
    nets, facs = [LARGE + i for i in range(3)], [LARGE + 10, LARGE + 11]
    rows = {
        "organizations": [(1, "Org One", "", "", "US", "North America", "", "", "", "", "", "", TS, TS)],
        "networks": [(n, f"Net {n}", i + 1, "US", "", 1, TS, TS) for i, n in enumerate(nets)],
        "internet_exchanges": [(1, "IX One", "City", "US", "North America", "", "", "", TS, TS)],
        "ix_lans": [(10, 1, "LAN 10", "", 1500, 1, False, 0, False, TS, TS)],
        "asset_facilities": [(f, f"Fac {f}", "City", "US", "", TS, TS) for f in facs],
        "facility_network_map": [(LARGE * 4, facs[0], nets[0], TS)],
        "network_ixlan_connections": [(i, n, 10, None, None, 10000, 0, False, "", True, TS, TS) for i, n in enumerate(nets, 1)],
    }
    links = [{"id": i, "fac_id": f, "net_id": n} for i, (f, n) in enumerate([(f, n) for f in facs for n in nets] * 2)]
    links.append({"id": 99, "fac_id": 5, "net_id": nets[0]})
    rows["api_pages"] = [(1, "netfac", 0, 250, TS, 200, json.dumps({"data": links}))]
    for name, values in rows.items():
        spark.createDataFrame(values, schemas.ALL_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def test_each_new_link_gets_an_id_of_its_own(spark, folder):
    found = jobs.load_facility_links(spark, folder).toPandas()
    assert len(found) == 6 and found["id"].is_unique and found["id"].min() == LARGE * 4
    assert not found.duplicated(["facility_id", "network_id"]).any()


def test_incremental_market_mart(spark, folder):
    found = jobs.incremental_market_mart(spark, folder).select("country", "total_networks", "total_facilities").collect()
    assert [tuple(r) for r in found] == [("US", 3, 2)]


def test_quarantine_bad_records(spark, folder):
    found = jobs.quarantine_bad_records(spark, folder).select("endpoint", "seq", "reason").collect()
    assert [tuple(r) for r in found] == [("netfac", 12, "no_parent")]


def test_refresh_all(spark, folder):
    found = jobs.refresh_all(spark, folder, namespace="large_ids").select("table_name", "row_count").collect()
    counts = dict(map(tuple, found))
    assert counts["facility_network_map"] == 6 and counts["networks"] == 3 and len(counts) == 11


def test_refresh_change_feed(spark, folder):
    found = jobs.refresh_change_feed(spark, folder).select("table_name", "column_name", "change", "new_value").collect()
    new = [(str(v), c) for f in (LARGE + 10, LARGE + 11) for n in range(3) for v, c in ((f, "facility_id"), (LARGE + n, "network_id"))]
    assert sorted((r.new_value, r.column_name) for r in found) == sorted(new[2:])


def test_refresh_health(spark, folder):
    found = jobs.refresh_health(spark, folder).select("endpoint", "records", "refused").collect()
    assert [tuple(r) for r in found] == [("netfac", 13, 1)]


def test_both_versions_of_the_tables_can_be_kept(spark, folder):
    loaded, _, stored = jobs._refresh_run(spark, folder)
    tables = VersionedTables(spark, new_run_folder(spark, "versions"))
    for version in (stored.as_dict(), loaded.tables):
        tables.write("facility_network_map", version["facility_network_map"])
    tables.clean_up()
    assert [r.row_count for r in tables.census().collect()] == [6]


def test_stream_reject_counts(spark, folder):
    found = jobs.stream_reject_counts(spark, folder).select("endpoint", "reason", "records").collect()
    assert [tuple(r) for r in found] == [("netfac", "no_parent", 1)]


def test_upsert_change_report(spark, folder):
    found = jobs.upsert_change_report(spark, folder).select("table_name", "inserted", "unchanged", "rejected").collect()
    assert ("facility_network_map", 5, 1, 1) in [tuple(r) for r in found]

"""Refresh, change reports, version history and the incremental network mart."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from conftest import assert_same_rows, data_dir
from peerlens import jobs
from peerlens.operators import marts
from peerlens.plans import load_reports, models, refresh
from peerlens.sinks.tables import TableStore
from peerlens.tables import RawTables, new_run_folder, read_api_log, read_raw_tables


@pytest.fixture(scope="module")
def folder():
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="module")
def run(spark, folder):
    return jobs._refresh_run(spark, folder)


def test_incremental_network_mart_equals_full_rebuild(spark, folder, run):
    loaded, store, stored = run
    previous = marts.mart_network_peering_summary(stored.networks, stored.organizations, stored.network_ixlan_connections)
    updated = models.incremental_network_mart(previous, stored, loaded)
    full = marts.mart_network_peering_summary(
        loaded.tables["networks"], loaded.tables["organizations"], loaded.tables["network_ixlan_connections"]
    )
    assert_same_rows(updated, full.toPandas())


def test_change_report_accounts_for_every_key(run):
    loaded, _, stored = run
    report = load_reports.upsert_change_report(stored.as_dict(), loaded.tables, loaded.winners, loaded.rejects).toPandas()
    assert len(report) == 7
    for row in report.itertuples():
        new = loaded.tables[row.table_name]
        if row.table_name == "facility_network_map":
            keys = new.select("facility_id", "network_id").distinct().count()
        else:
            keys = new.count()
        assert row.inserted + row.updated + row.unchanged + row.untouched == keys, row.table_name
        assert row.rejected == loaded.rejects[row.table_name].count()


def test_history_current_versions_equal_loaded_connections(spark, run):
    loaded, store, stored = run
    history = load_reports.connection_change_history(
        stored.network_ixlan_connections, store.read("api_records"), loaded.tables["networks"], loaded.tables["ix_lans"]
    )
    current = history.filter("is_current").select("netixlan_id", "net_id", "ixlan_id", "speed", "operational")
    expected = loaded.tables["network_ixlan_connections"].select("netixlan_id", "net_id", "ixlan_id", "speed", "operational")
    assert_same_rows(current, expected.toPandas())
    versions = history.toPandas()
    assert (versions.groupby("netixlan_id")["version"].agg(lambda v: sorted(v) == list(range(len(v))))).all()


def test_refresh_resumes_without_loading_twice(spark, folder):
    stored = read_raw_tables(spark, folder)
    pages = read_api_log(spark, folder)
    store = TableStore(spark, new_run_folder(spark, "refresh-test"))
    ts = refresh.default_load_ts(pages)
    _, first = models.refresh_all(store, pages, stored, ts)
    first_rows = sorted(first.collect())
    version = store.location("network_ixlan_connections")
    _, second = models.refresh_all(store, pages, stored, ts)
    assert sorted(second.collect()) == first_rows
    assert store.location("network_ixlan_connections") == version


def test_refresh_twice_on_its_own_output_is_stable(spark, folder):
    stored = read_raw_tables(spark, folder)
    pages = read_api_log(spark, folder)
    ts = refresh.default_load_ts(pages)
    first_store = TableStore(spark, new_run_folder(spark, "refresh-test"))
    loaded, first = models.refresh_all(first_store, pages, stored, ts)
    again = RawTables(**loaded.tables)
    second_store = TableStore(spark, new_run_folder(spark, "refresh-test"))
    _, second = models.refresh_all(second_store, pages, again, ts)
    assert sorted(first.collect()) == sorted(second.collect())
    for name in refresh.LOAD_ORDER:
        assert_same_rows(second_store.read(name), first_store.read(name).toPandas())


def test_stale_report_only_old_records_of_stored_keys(spark, folder, run):
    loaded, store, stored = run
    report = load_reports.stale_update_report(stored.as_dict(), loaded.winners, store.read("api_records")).toPandas()
    assert (report["record_updated"] < report["stored_updated_at"]).all()
    conns = pd.read_parquet(f"{folder}/network_ixlan_connections.parquet")
    stale_conns = report[report["endpoint"] == "netixlan"]
    assert stale_conns["record_id"].isin(conns["netixlan_id"]).all()


def test_stopped_refresh_goes_on_in_its_run_folder(spark, folder):
    run_folder = new_run_folder(spark, "refresh-test")
    store = TableStore(spark, f"{run_folder}/tables")
    pages = read_api_log(spark, folder)
    # Stopped after the networks and what they depend on.
    refresh.load_tables(store, pages, read_raw_tables(spark, folder), refresh.default_load_ts(pages), ["networks"])
    done = {name: store.location(name) for name in ("organizations", "networks")}
    counts = {r.table_name: r.row_count for r in jobs.refresh_all(spark, folder, "resumed", run_folder).collect()}
    assert {name: store.location(name) for name in done} == done
    whole = {r.table_name: r.row_count for r in jobs.refresh_all(spark, folder, "whole").collect()}
    assert counts == whole and len(whole) == 11


def test_network_changes_name_every_difference_between_the_marts(spark, folder, run):
    loaded, _, stored = run
    tiers = ["peering_tier", "bandwidth_tier", "ix_presence_tier"]
    old, new = [
        {r.network_id: [r[t] for t in tiers] for r in jobs.network_mart(t).collect()} for t in (stored, RawTables(**loaded.tables))
    ]
    want = {
        n: "entered" if n not in old else "left" if n not in new else "moved"
        for n in old.keys() | new.keys()
        if old.get(n) != new.get(n)
    }
    rows = jobs.refresh_network_changes(spark, folder).collect()
    assert {r.network_id: r.change for r in rows} == want and len(rows) == len(want) > 0
    assert all([r["new_" + t] for t in tiers] == new.get(r.network_id, [None] * 3) for r in rows)


def test_ports_reported_down_are_closed(spark, folder, run):
    loaded, store, _ = run
    newest = {}
    for r in jobs.read_api_pages(spark, folder).where("endpoint = 'netixlan' and record_id is not null").collect():
        newest[r.record_id] = max(newest.get(r.record_id, (-1, "")), (r.seq, r.record))
    connections = loaded.tables["network_ixlan_connections"]
    live = {r.netixlan_id for r in connections.where("operational").collect()}
    want = {(i, seq) for i, (seq, record) in newest.items() if i in live and json.loads(record).get("operational") is False}
    closed = load_reports.ports_reported_down(connections, loaded.records)
    assert {(r.netixlan_id, r.seq) for r in closed.collect()} == want and want
    corrected = load_reports.with_ports_closed(connections, closed)
    assert corrected.columns == connections.columns and corrected.count() == connections.count()
    assert {r.netixlan_id for r in corrected.where("operational").collect()} == live - {i for i, _ in want}

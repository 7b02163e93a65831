"""Streams over the fetch log end equal to the batch jobs, however the log is cut and restarted."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pandas as pd
import pytest

from conftest import assert_same_rows, data_dir
from peerlens import jobs, schemas
from peerlens.operators import marts
from peerlens.plans import load_reports, refresh
from peerlens.streaming import page_stream
from peerlens.tables import new_run_folder


@pytest.fixture(scope="module")
def folder():
    return f"{data_dir()}/sf0.01"


def _write_parts(pages: pd.DataFrame, target: str, start: int, parts: list[pd.DataFrame]) -> None:
    for i, part in enumerate(parts):
        part.to_parquet(f"{target}/api_pages_{start + i:03d}.parquet", index=False)


@pytest.fixture(scope="module")
def shuffled_parts(folder):
    """The fetch log in four parts, rows in a scrambled order so that re-fetches arrive late or early."""
    pages = pd.read_parquet(f"{folder}/api_pages.parquet")
    scrambled = pages.sample(frac=1.0, random_state=7).reset_index(drop=True)
    # Repeat a few rows in a later part, as a log replay would.
    parts = [scrambled.iloc[i::4] for i in range(4)]
    parts[3] = pd.concat([parts[3], scrambled.iloc[:5]])
    return parts


def _stream(spark, stream_folder, state_root, process_factory):
    state = page_stream.BatchState(spark, f"{state_root}/state")
    page_stream.run_stream(
        page_stream.api_page_stream(spark, stream_folder, max_files_per_trigger=1),
        process_factory(state),
        f"{state_root}/checkpoint",
    )
    return state


def test_connection_stream_with_restart_equals_batch(spark, folder, shuffled_parts):
    stored, load_ts, parents = jobs._stream_inputs(spark, folder, new_run_folder(spark, "stream-test"))
    cfg = page_stream.ConnectionStreamConfig(
        stored.network_ixlan_connections, parents.tables["networks"], parents.tables["ix_lans"], load_ts,
        internet_exchanges=stored.internet_exchanges, mart_lans=stored.ix_lans,
    )
    incoming = tempfile.mkdtemp(prefix="pages-in-")
    state_root = tempfile.mkdtemp(prefix="stream-state-")

    def factory(state):
        return page_stream.connection_batch_function(state, cfg, with_mart=True)

    _write_parts(None, incoming, 0, shuffled_parts[:2])
    _stream(spark, incoming, state_root, factory)
    _write_parts(None, incoming, 2, shuffled_parts[2:])
    state = _stream(spark, incoming, state_root, factory)
    assert len(state.committed_ids()) == 4

    expected = jobs.load_connections(spark, folder)
    got = page_stream.final_table(state, "connections", stored.network_ixlan_connections)
    assert_same_rows(got, expected.toPandas())

    mart = page_stream.final_table(state, "mart", stored.network_ixlan_connections)
    full = marts.mart_ix_traffic_linked(stored.internet_exchanges, stored.ix_lans, expected)
    assert_same_rows(mart, full.toPandas())


def test_reject_count_stream_equals_quarantine(spark, folder, shuffled_parts):
    stored, load_ts, _ = jobs._stream_inputs(spark, folder, new_run_folder(spark, "stream-test"))
    incoming = tempfile.mkdtemp(prefix="pages-in-")
    state_root = tempfile.mkdtemp(prefix="stream-state-")
    _write_parts(None, incoming, 0, shuffled_parts)
    state = _stream(spark, incoming, state_root, lambda st: page_stream.reject_counts_batch_function(st, stored, load_ts))
    got = page_stream.final_table(state, "reject_counts", None)
    loaded, _, _ = jobs._refresh_run(spark, folder)
    expected = (
        load_reports.quarantine_bad_records(loaded.rejects).groupBy("endpoint", "reason").count().toPandas()
    )
    expected = expected.rename(columns={"count": "records"})
    assert_same_rows(got, expected[["endpoint", "reason", "records"]])


def test_a_page_reruns_only_the_loads_that_depend_on_it(spark, folder):
    stored, load_ts, _ = jobs._stream_inputs(spark, folder, new_run_folder(spark, "stream-test"))
    pages = pd.read_parquet(f"{folder}/api_pages.parquet")
    last = pages[(pages["endpoint"] == "ixlan") & (pages["http_status"] == 200)].iloc[[-1]]
    incoming, state_root = tempfile.mkdtemp(prefix="pages-in-"), tempfile.mkdtemp(prefix="stream-state-")
    _write_parts(None, incoming, 0, [pages.drop(last.index), last.assign(fetch_id=10**9, fetched_at=pages["fetched_at"].max())])
    state = _stream(spark, incoming, state_root, lambda st: page_stream.reject_counts_batch_function(st, stored, load_ts))
    loaded = [{name for name in refresh.LOAD_ORDER if state.store(batch).has(f"new_{name}")} for batch in (0, 1)]
    assert loaded == [set(refresh.LOAD_ORDER), {"ix_lans", "network_ixlan_connections"}]


def test_connection_stream_quarantine_equals_batch_rejects(spark, folder, shuffled_parts):
    stored, load_ts, parents = jobs._stream_inputs(spark, folder, new_run_folder(spark, "stream-test"))
    cfg = page_stream.ConnectionStreamConfig(
        stored.network_ixlan_connections, parents.tables["networks"], parents.tables["ix_lans"], load_ts
    )
    incoming = tempfile.mkdtemp(prefix="pages-in-")
    state_root = tempfile.mkdtemp(prefix="stream-state-")
    _write_parts(None, incoming, 0, shuffled_parts)
    state = _stream(spark, incoming, state_root, lambda st: page_stream.connection_batch_function(st, cfg))
    got = page_stream.final_table(state, "rejects", None).select("seq", "reason")
    loaded, _, _ = jobs._refresh_run(spark, folder, ["network_ixlan_connections"])
    expected = loaded.rejects["network_ixlan_connections"].select("seq", "reason").toPandas()
    assert_same_rows(got, expected)


def test_a_withdrawn_record_gives_the_stored_connection_back(spark, tmp_path):
    time = dt.datetime(2024, 1, 1)
    ports = [(1, 5, 11, "198.18.0.1", None, 1000, 0, False, "", True, time, time), (2, 6, 12, None, None, 1000, 0, False, "", True, time, time)]
    stored = spark.createDataFrame(ports, schemas.NETWORK_IXLAN_CONNECTIONS)
    lans = spark.createDataFrame([(11, 1), (12, 2)], "ixlan_id long, ix_id long")
    exchanges = spark.createDataFrame([(i, f"IX {i}", "", "DE", "Europe", "", "", "", time, time) for i in (1, 2)], schemas.INTERNET_EXCHANGES)
    networks = spark.createDataFrame([(5,), (6,)], "network_id long")
    cfg = page_stream.ConnectionStreamConfig(stored, networks, lans, time, internet_exchanges=exchanges, mart_lans=lans)
    state = page_stream.BatchState(spark, f"{tmp_path}/state")
    process = page_stream.connection_batch_function(state, cfg, with_mart=True)

    def batch(number: int, *records: dict) -> list[tuple]:
        page = (number, "netixlan", 0, 50, time + dt.timedelta(hours=number), 200, json.dumps({"data": records}))
        process(spark.createDataFrame([page], schemas.API_PAGES), number)
        connections = page_stream.final_table(state, "connections", stored)
        mart = page_stream.final_table(state, "mart", stored)
        assert_same_rows(mart, marts.mart_ix_traffic_linked(exchanges, lans, connections).toPandas())
        return sorted((r.netixlan_id, r.ixlan_id, r.speed) for r in connections.collect())

    moved = {"id": 1, "net_id": 5, "ixlan_id": 12, "speed": 10000}
    assert batch(1, moved, {**moved, "id": 3}) == [(1, 12, 10000), (2, 12, 1000), (3, 12, 10000)]
    assert "mart" not in page_stream.BatchState(spark, f"{state.root}/seed").tables(0)  # made once, by the first batch
    assert batch(2, {**moved, "id": 2, "speed": 5}) == [(1, 11, 1000), (2, 12, 1000)]

"""Fetching a paged API: asking again after throttling and failures, giving up single pages, the end of the data."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from peerlens.sinks.tables import TableStore
from peerlens.sources.api_pages import read_api_pages
from peerlens.sources.paged_api import HttpApi, fetch_endpoint, page_ledger


@pytest.fixture
def api(spark):
    spark.sparkContext.addPyFile(os.path.join(os.path.dirname(__file__), "fake_registry_api.py"))
    import fake_registry_api

    return HttpApi(f"http://registry.invalid{tempfile.mkdtemp(prefix='calls-')}", connections=2, pause=0, fetch=fake_registry_api.fetch)


@pytest.fixture
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="fetch-"))


def test_pages_until_one_has_no_records(store, api):
    log = fetch_endpoint(store, "ix", 3, api, block_pages=2, wait=0)
    assert sorted((r.skip, r.http_status) for r in log.collect()) == [(0, 200), (3, 200), (3, 429), (6, 200), (9, 200)]
    records = read_api_pages(log).orderBy("seq").collect()
    assert [(r.seq, r.record_id) for r in records] == [(i, i + 1) for i in range(7)]


def test_failed_and_cut_off_pages_are_asked_for_again(store, api):
    log = fetch_endpoint(store, "flaky", 3, api, block_pages=1, wait=0)
    assert Counter(r.skip for r in log.collect()) == {0: 3, 3: 2, 6: 1, 9: 1}
    assert [r.record_id for r in read_api_pages(log).orderBy("seq").collect()] == list(range(1, 8))


def test_a_page_that_never_answers_is_reported_and_the_others_are_fetched(store, api):
    log = fetch_endpoint(store, "broken", 3, api, block_pages=4, wait=0, most_requests=5)
    ledger = page_ledger(log.select("endpoint", "skip").distinct(), log)
    found = {r.skip: (r.requests, r.throttled, r.fetch_id is None, r.records) for r in ledger.collect()}
    assert found == {0: (1, 0, False, 3), 3: (5, 1, True, None), 6: (1, 0, False, 1), 9: (1, 0, False, 0)}


def test_a_stopped_fetch_asks_only_for_what_is_missing(store, api):
    fetch_endpoint(store, "flaky", 3, api, block_pages=4, wait=0, most_requests=1)
    log = fetch_endpoint(store, "flaky", 3, api, block_pages=4, wait=0)
    assert Counter(r.skip for r in log.collect()) == {0: 3, 3: 2, 6: 1, 9: 1}

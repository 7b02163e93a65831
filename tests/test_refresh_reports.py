"""The change feed rebuilds the new tables; the health report adds up; clean-up keeps what is held."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from conftest import data_dir
from peerlens import jobs, schemas
from peerlens.plans import load_reports, refresh_reports
from peerlens.tables import read_api_log


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def run(request, spark):
    folder = f"{data_dir()}/{request.param}"
    return folder, *jobs._refresh_run(spark, folder)


def as_text(value) -> str | None:
    if value is None:
        return None
    return str(value).lower() if isinstance(value, bool) else str(value)


def test_change_feed_turns_the_old_tables_into_the_new_ones(run):
    _, loaded, _, stored = run
    feed = refresh_reports.change_feed(stored.as_dict(), loaded.tables).collect()
    assert len({r[:3] for r in feed}) == len(feed) and all(r.old_value != r.new_value for r in feed)
    for name, old in stored.as_dict().items():
        fields = [f for f in schemas.RAW_SCHEMAS[name].fieldNames()[1:] if f not in ("created_at", "updated_at")]
        is_link = name == "facility_network_map"

        def state(table) -> dict[str, dict]:
            rows = table.collect()
            return {f"{r.facility_id}:{r.network_id}" if is_link else str(r[0]): {f: as_text(r[f]) for f in fields} for r in rows}

        before, after = state(old), state(loaded.tables[name])
        stored_keys = set(before)
        for change in (r for r in feed if r.table_name == name):
            assert (change.change == "inserted") == (change.record_key not in stored_keys)
            row = before.setdefault(change.record_key, dict.fromkeys(fields))
            assert row[change.column_name] == change.old_value
            row[change.column_name] = change.new_value
        assert before == after, name


def test_health_report(spark, run):
    folder, loaded, _, _ = run
    log = read_api_log(spark, folder)
    refused = load_reports.quarantine_bad_records(loaded.rejects)
    got = refresh_reports.refresh_health(log, refused).toPandas().set_index(["endpoint", "hour"]).sort_index()

    pages = pd.read_parquet(f"{folder}/api_pages.parquet").drop_duplicates("fetch_id")

    def outcome(row) -> str:
        if row.http_status != 200:
            return "throttled" if row.http_status == 429 else "failed"
        try:
            body = json.loads(row.body or "")
        except ValueError:
            return "broken"
        return "good" if isinstance(body, dict) and isinstance(body.get("data", []), list) else "broken"

    pages["outcome"] = [outcome(r) for r in pages.itertuples()]
    pages["hour"] = pages["fetched_at"].dt.floor("h")
    want = pages.groupby(["endpoint", "hour"])["outcome"].value_counts().unstack(fill_value=0)
    for column in ("throttled", "failed", "broken", "good"):
        expected = want[column].to_dict() if column in want else dict.fromkeys(want.index, 0)
        assert got[column].to_dict() == expected, column
    assert got["requests"].to_dict() == want.sum(axis=1).to_dict()

    hour_of = pages.set_index("fetch_id")["hour"]
    records = jobs.read_api_pages(spark, folder).select("endpoint", "seq", "fetch_id").toPandas()
    bad = set(map(tuple, refused.select("endpoint", "seq").collect()))
    records["refused"] = [(e, s) in bad for e, s in zip(records["endpoint"], records["seq"])]
    delivered = records.groupby([records["endpoint"], records["fetch_id"].map(hour_of).rename("hour")])["refused"].agg(["size", "sum"])
    assert got["records"].to_dict() == delivered["size"].reindex(got.index, fill_value=0).to_dict()
    assert got["refused"].to_dict() == delivered["sum"].reindex(got.index, fill_value=0).to_dict()

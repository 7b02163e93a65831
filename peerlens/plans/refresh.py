"""A full refresh: load the seven tables parents first, then rebuild and test.

Each step publishes its table into a run folder and the next steps read the
published table, so lineage stays one step long, a lost executor only recomputes
the running step, and a stopped run resumes where it stopped: steps whose tables
are already committed in the run folder are not run again.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sinks.tables import TableStore
from ..sources.api_pages import api_records
from ..tables import RawTables
from . import loads

# Load order: every table after the tables it points to.
LOAD_ORDER = (
    "organizations",
    "internet_exchanges",
    "asset_facilities",
    "networks",
    "ix_lans",
    "facility_network_map",
    "network_ixlan_connections",
)

ENDPOINT_OF = {
    "organizations": "org",
    "internet_exchanges": "ix",
    "asset_facilities": "fac",
    "networks": "net",
    "ix_lans": "ixlan",
    "facility_network_map": "netfac",
    "network_ixlan_connections": "netixlan",
}


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal built from text, so no time zone takes part."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def default_load_ts(api_pages: DataFrame) -> dt.datetime:
    """The time a refresh is stamped with when none is given: its last fetch."""
    return api_pages.agg(F.max("fetched_at")).first()[0]


def run_load(
    name: str, records: DataFrame, stored: RawTables, new: dict[str, DataFrame], load_ts: Column
) -> loads.LoadResult:
    """Run the load of one table; ``new`` holds the new versions of the tables already loaded."""
    if name == "organizations":
        return loads.load_organizations(records, stored.organizations, load_ts)
    if name == "internet_exchanges":
        return loads.load_exchanges(records, stored.internet_exchanges, load_ts)
    if name == "asset_facilities":
        return loads.load_facilities(records, stored.asset_facilities, load_ts)
    if name == "networks":
        return loads.load_networks(records, stored.networks, new["organizations"], load_ts)
    if name == "ix_lans":
        return loads.load_lans(records, stored.ix_lans, new["internet_exchanges"], load_ts)
    if name == "facility_network_map":
        return loads.load_facility_links(
            records, stored.facility_network_map, new["asset_facilities"], new["networks"], load_ts
        )
    if name == "network_ixlan_connections":
        return loads.load_connections(
            records, stored.network_ixlan_connections, new["networks"], new["ix_lans"], load_ts
        )
    raise KeyError(name)


# Loads that depend only on earlier waves; the loads of one wave run as concurrent Spark jobs.
LOAD_WAVES = (
    ("organizations", "internet_exchanges", "asset_facilities"),
    ("networks", "ix_lans"),
    ("facility_network_map", "network_ixlan_connections"),
)

PARENTS = {
    "organizations": (),
    "internet_exchanges": (),
    "asset_facilities": (),
    "networks": ("organizations",),
    "ix_lans": ("internet_exchanges",),
    "facility_network_map": ("asset_facilities", "networks"),
    "network_ixlan_connections": ("networks", "ix_lans"),
}


def needed_for(targets: list[str]) -> list[str]:
    """The targets and every table they depend on, in load order."""
    want: set[str] = set()

    def add(name: str) -> None:
        if name not in want:
            want.add(name)
            for p in PARENTS[name]:
                add(p)

    for t in targets:
        add(t)
    return [n for n in LOAD_ORDER if n in want]


@dataclass
class LoadedTables:
    """New tables, winners and rejects of the loads that ran, read back from the run folder, and their records."""

    tables: dict[str, DataFrame]
    winners: dict[str, DataFrame]
    rejects: dict[str, DataFrame]
    records: DataFrame


def records_for(store: TableStore, api_pages: DataFrame, tables: list[str]) -> DataFrame:
    """API records of the endpoints that feed ``tables``, parsed once and stored by endpoint.

    Pages of other endpoints are not parsed, and each load reads its endpoint only.
    """
    endpoints = [ENDPOINT_OF[name] for name in LOAD_ORDER if name in tables]
    name = "api_records" if len(endpoints) == len(LOAD_ORDER) else "_".join(["api_records", *endpoints])
    wanted = api_pages.where(F.col("endpoint").isin(endpoints))
    return store.ensure(name, lambda: api_records(wanted), partition_by=["endpoint"])


def load_tables(
    store: TableStore,
    api_pages: DataFrame,
    stored: RawTables,
    load_ts: dt.datetime,
    targets: list[str] | None = None,
    keep_reports: bool = True,
) -> LoadedTables:
    """Run the loads for ``targets`` (all seven by default), parents first.

    Each new table is published in ``store`` together with its applied winners and
    its rejected records (the quarantine); parents loaded only to check the
    targets against keep their reports too when ``keep_reports`` is set. A step
    already committed there is reused, not loaded again.
    """
    ts = ntz_literal(load_ts)
    wanted = targets or list(LOAD_ORDER)
    needed = needed_for(wanted)
    records = records_for(store, api_pages, needed)
    out = LoadedTables({}, {}, {}, records)
    for wave in LOAD_WAVES:
        due = [name for name in wave if name in needed]
        reported = [name for name in due if keep_reports or name in wanted]
        results = {name: run_load(name, records, stored, out.tables, ts) for name in due}
        reports = [
            (f"{name}__{part}", getattr(results[name], part))
            for name in reported
            for part in ("winners", "rejects")
            if not store.has(f"{name}__{part}")
        ]
        write_concurrently(store, reports)
        for name in reported:
            out.winners[name], out.rejects[name] = store.read(f"{name}__winners"), store.read(f"{name}__rejects")
        tables = [(name, results[name].merge(out.winners.get(name, results[name].winners))) for name in due if not store.has(name)]
        write_concurrently(store, tables)
        for name in due:
            out.tables[name] = store.read(name)
    return out


def write_concurrently(store: TableStore, writes: list[tuple[str, DataFrame]]) -> None:
    """Publish independent tables as concurrent Spark jobs, so small writes overlap."""
    if not writes:
        return
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(store.write, name, df) for name, df in writes]:
            future.result()

"""Runnable jobs: each takes a Spark session and a folder of registry tables.

A folder holds one Parquet file per table (``organizations.parquet``, ...,
``api_pages.parquet``). Every job reads what it needs with explicit schemas and
returns a lazy DataFrame; jobs that publish tables write them under the shared
work folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import schemas
from .operators import approx, capacity, expansion, graph, market_counts, marts, membership, pairs, profiles, quality, reports, route_servers, staging
from .plans import load_reports, models, refresh, refresh_reports
from .sinks.tables import TableStore
from .sources import api_pages
from .streaming import page_stream
from .tables import RawTables, new_run_folder, read_api_log, read_raw_tables, read_table, work_root


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return read_raw_tables(spark, folder)


def _replaced(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    """``table`` written as the new version of the model ``name`` in the work folder, and read back."""
    return TableStore(spark, f"{work_root(spark)}/models").write(name, table)


# --- marts -----------------------------------------------------------------------


def network_mart(t: RawTables) -> DataFrame:
    return marts.mart_network_peering_summary(t.networks, t.organizations, t.network_ixlan_connections)


def ix_mart(t: RawTables) -> DataFrame:
    return marts.mart_ix_traffic_summary(t.internet_exchanges, t.network_ixlan_connections)


def ix_mart_linked(t: RawTables) -> DataFrame:
    return marts.mart_ix_traffic_linked(t.internet_exchanges, t.ix_lans, t.network_ixlan_connections)


def geo_mart(t: RawTables) -> DataFrame:
    return marts.mart_geographic_analytics(
        t.networks, t.organizations, t.network_ixlan_connections, t.internet_exchanges, t.asset_facilities
    )


def geo_mart_linked(t: RawTables) -> DataFrame:
    return market_counts.market_mart(market_counts.market_keys(t))


def facility_mart(t: RawTables) -> DataFrame:
    return marts.mart_facility_analytics(t.asset_facilities, t.facility_network_map, t.networks, t.network_ixlan_connections)


def mart_network_peering_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _replaced(spark, "mart_network_peering_summary", network_mart(_raw(spark, folder)))


def mart_ix_traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _replaced(spark, "mart_ix_traffic_summary", ix_mart(_raw(spark, folder)))


def mart_ix_traffic_linked(spark: SparkSession, folder: str) -> DataFrame:
    return _replaced(spark, "mart_ix_traffic_linked", ix_mart_linked(_raw(spark, folder)))


def mart_geographic_analytics(spark: SparkSession, folder: str) -> DataFrame:
    return _replaced(spark, "mart_geographic_analytics", geo_mart(_raw(spark, folder)))


def mart_geographic_linked(spark: SparkSession, folder: str) -> DataFrame:
    return _replaced(spark, "mart_geographic_linked", geo_mart_linked(_raw(spark, folder)))


def mart_facility_analytics(spark: SparkSession, folder: str) -> DataFrame:
    return _replaced(spark, "mart_facility_analytics", facility_mart(_raw(spark, folder)))


def view_peering_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _raw(spark, folder)
    return marts.view_peering_summary(t.networks, t.organizations, t.network_ixlan_connections)


def view_ix_traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _raw(spark, folder)
    return marts.view_ix_traffic_summary(t.internet_exchanges, t.ix_lans, t.network_ixlan_connections)


# --- staging ---------------------------------------------------------------------


def stg_organizations(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_organizations(read_table(spark, folder, "organizations"))


def stg_networks(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_networks(read_table(spark, folder, "networks"))


def stg_internet_exchanges(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_internet_exchanges(read_table(spark, folder, "internet_exchanges"))


def stg_facilities(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_facilities(read_table(spark, folder, "asset_facilities"))


def stg_network_ixlan_connections(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_network_ixlan_connections(read_table(spark, folder, "network_ixlan_connections"))


# --- reports over the marts -------------------------------------------------------


def dashboard_networks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dashboard_networks(network_mart(_raw(spark, folder)))


def dashboard_exchanges(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dashboard_exchanges(ix_mart(_raw(spark, folder)))


def dashboard_geography(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dashboard_geography(geo_mart(_raw(spark, folder)))


def dashboard_facilities(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dashboard_facilities(facility_mart(_raw(spark, folder)))


def brief_networks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brief_networks(network_mart(_raw(spark, folder)))


def brief_exchanges(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brief_exchanges(ix_mart(_raw(spark, folder)))


def brief_geography(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brief_geography(geo_mart(_raw(spark, folder)))


def top_networks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_networks(network_mart(_raw(spark, folder)), k=10)


def top_exchanges(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_exchanges(ix_mart(_raw(spark, folder)), k=10)


def top_markets(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_markets(geo_mart(_raw(spark, folder)), k=15)


def top_facilities(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_facilities(facility_mart(_raw(spark, folder)), k=10)


def kpi_peering_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_peering_tiers(network_mart(_raw(spark, folder)))


def kpi_exchange_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_exchange_sizes(ix_mart(_raw(spark, folder)))


def kpi_regions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_regions(geo_mart(_raw(spark, folder)))


def kpi_facility_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_facility_sizes(facility_mart(_raw(spark, folder)))


def network_bandwidth_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.network_bandwidth_distribution(network_mart(_raw(spark, folder)))


def market_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.market_size_distribution(geo_mart(_raw(spark, folder)))


def facility_operator_concentration(spark: SparkSession, folder: str) -> DataFrame:
    facilities = stg_facilities(spark, folder)
    operators = read_table(spark, folder, "facility_operators")
    return reports.facility_operator_concentration(facilities, read_table(spark, folder, "facility_network_map"), operators)


def exchange_region_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.exchange_region_distribution(ix_mart_linked(_raw(spark, folder)))


def country_network_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_network_share(network_mart(_raw(spark, folder)))


def utilization_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = _raw(spark, folder)
    return reports.utilization_rates(network_mart(t), ix_mart(t), facility_mart(t))


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _raw(spark, folder)
    return reports.executive_summary(t.organizations, t.networks, t.internet_exchanges, t.asset_facilities, network_mart(t))


def census_raw(spark: SparkSession, folder: str) -> DataFrame:
    t = _raw(spark, folder)
    return reports.census_raw(t.organizations, t.networks, t.internet_exchanges)


def census_marts(spark: SparkSession, folder: str) -> DataFrame:
    t = _raw(spark, folder)
    return reports.census_marts(network_mart(t), ix_mart(t), geo_mart(t), facility_mart(t))


def preview_marts(spark: SparkSession, folder: str) -> DataFrame:
    t = _raw(spark, folder)
    net = network_mart(t)
    return reports.preview_marts(
        {
            "mart_network_peering_summary": (net, ["network_id"]),
            "mart_ix_traffic_summary": (ix_mart(t), ["ix_id"]),
            "mart_geographic_analytics": (geo_mart(t), ["country", "region"]),
            "mart_facility_analytics": (facility_mart(t), ["facility_id"]),
        },
        net,
    )


# --- membership, graph and approximate jobs -------------------------------------------


def membership_of(t: RawTables) -> DataFrame:
    return membership.asn_exchange_membership(t.networks, t.network_ixlan_connections, t.ix_lans, t.internet_exchanges)


def asn_exchange_membership(spark: SparkSession, folder: str) -> DataFrame:
    return membership_of(_raw(spark, folder))


def network_footprint(spark: SparkSession, folder: str) -> DataFrame:
    t = _raw(spark, folder)
    return membership.network_footprint(
        t.networks, t.network_ixlan_connections, t.ix_lans, t.internet_exchanges, t.facility_network_map, t.asset_facilities
    )


def organization_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    t = _raw(spark, folder)
    return membership.organization_portfolio(
        t.organizations, t.networks, t.network_ixlan_connections, t.ix_lans, t.internet_exchanges
    )


def speed_tier_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = _raw(spark, folder)
    return membership.speed_tier_mix(t.networks, t.network_ixlan_connections)


def exchange_outage_impact(spark: SparkSession, folder: str) -> DataFrame:
    t = _raw(spark, folder)
    return membership.exchange_outage_impact(t.networks, t.network_ixlan_connections, t.ix_lans, t.internet_exchanges)


def capacity_growth_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = _raw(spark, folder)
    return capacity.capacity_growth_forecast(t.network_ixlan_connections, t.ix_lans, t.internet_exchanges)


def facilities_behind_top_exchanges(spark: SparkSession, folder: str) -> DataFrame:
    t = _raw(spark, folder)
    return membership.facilities_behind_top_exchanges(
        ix_mart_linked(t), membership_of(t), t.facility_network_map, t.asset_facilities, k=10
    )


def network_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Network documents, also written as one line of JSON each."""
    documents = profiles.network_profiles(_raw(spark, folder))
    store = TableStore(spark, new_run_folder(spark, "profiles"))
    documents = store.write("network_profiles", documents)
    documents.write.option("ignoreNullFields", "false").json(store.path("network_profiles_json"))
    return documents


def city_hubs(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.city_hubs(_raw(spark, folder))


def shared_exchange_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.shared_exchange_pairs(membership_of(_raw(spark, folder)))


def facility_expansion_candidates(spark: SparkSession, folder: str) -> DataFrame:
    t = _raw(spark, folder)
    links = membership.network_facility_links(t.facility_network_map, t.asset_facilities)
    return expansion.facility_expansion_candidates(links.join(t.networks, "network_id", "left_semi"))


def route_server_reach(spark: SparkSession, folder: str) -> DataFrame:
    t = _raw(spark, folder)
    return route_servers.route_server_reach(t.networks, t.network_ixlan_connections, t.ix_lans)


def peering_partner_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.peering_partner_candidates(membership_of(_raw(spark, folder)), k=5)


def peering_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    t = _raw(spark, folder)
    return graph.peering_graph_components(t.networks, t.network_ixlan_connections, t.ix_lans)


def network_hop_distance(spark: SparkSession, folder: str) -> DataFrame:
    t = _raw(spark, folder)
    return graph.network_hop_distance(t.networks, t.network_ixlan_connections, t.ix_lans)


def approx_exchange_members(spark: SparkSession, folder: str) -> DataFrame:
    t = _raw(spark, folder)
    return approx.approx_exchange_members(t.ix_lans, t.internet_exchanges, t.network_ixlan_connections)


def approx_geographic_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _raw(spark, folder)
    return approx.approx_geographic_counts(
        t.networks, t.organizations, t.network_ixlan_connections, t.ix_lans, t.internet_exchanges,
        t.facility_network_map, t.asset_facilities,
    )


def approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = _raw(spark, folder)
    return approx.approx_speed_quantiles(t.ix_lans, t.internet_exchanges, t.network_ixlan_connections)


# --- data quality ----------------------------------------------------------------------


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique_keys(_raw(spark, folder).as_dict())


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_raw(spark, folder).as_dict())


def run_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    return _replaced(spark, "data_tests", quality.run_data_tests(_raw(spark, folder).as_dict()))


def orphan_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_report(_raw(spark, folder).as_dict())


def blank_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.blank_value_profile(_raw(spark, folder).as_dict())


def invalid_port_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_port_addresses(read_table(spark, folder, "network_ixlan_connections"))


def port_address_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.port_address_conflicts(read_table(spark, folder, "network_ixlan_connections"))


# --- loads and refresh ----------------------------------------------------------------


def _refresh_run(spark: SparkSession, folder: str, targets: list[str] | None = None, keep_reports: bool = True):
    """Run the loads for ``targets`` into a fresh run folder; return (loaded, store, stored tables)."""
    stored = _raw(spark, folder)
    pages = read_api_log(spark, folder)
    store = TableStore(spark, new_run_folder(spark, "refresh"))
    loaded = refresh.load_tables(store, pages, stored, refresh.default_load_ts(pages), targets, keep_reports)
    return loaded, store, stored


def _load_only(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return _refresh_run(spark, folder, [table], keep_reports=False)[0].tables[table]


def read_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the fetch log; pages without any usable fetch are published as a report."""
    log = read_api_log(spark, folder)
    store = TableStore(spark, new_run_folder(spark, "fetch-log"))
    store.write("pages_without_usable_fetch", api_pages.pages_without_usable_fetch(log))
    return api_pages.read_api_pages(log)


def load_organizations(spark: SparkSession, folder: str) -> DataFrame:
    return _load_only(spark, folder, "organizations")


def load_networks(spark: SparkSession, folder: str) -> DataFrame:
    return _load_only(spark, folder, "networks")


def load_exchanges(spark: SparkSession, folder: str) -> DataFrame:
    return _load_only(spark, folder, "internet_exchanges")


def load_lans(spark: SparkSession, folder: str) -> DataFrame:
    return _load_only(spark, folder, "ix_lans")


def load_facilities(spark: SparkSession, folder: str) -> DataFrame:
    return _load_only(spark, folder, "asset_facilities")


def load_facility_links(spark: SparkSession, folder: str) -> DataFrame:
    return _load_only(spark, folder, "facility_network_map")


def load_connections(spark: SparkSession, folder: str) -> DataFrame:
    return _load_only(spark, folder, "network_ixlan_connections")


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    loaded, store, _ = _refresh_run(spark, folder)
    table = store.write("quarantine", load_reports.quarantine_bad_records(loaded.rejects))
    return table.select("endpoint", "seq", "record_id", "reason")


def upsert_change_report(spark: SparkSession, folder: str) -> DataFrame:
    loaded, _, stored = _refresh_run(spark, folder)
    return load_reports.upsert_change_report(stored.as_dict(), loaded.tables, loaded.winners, loaded.rejects)


def stale_update_report(spark: SparkSession, folder: str) -> DataFrame:
    loaded, _, stored = _refresh_run(
        spark, folder, ["organizations", "networks", "internet_exchanges", "ix_lans", "network_ixlan_connections"]
    )
    return load_reports.stale_update_report(stored.as_dict(), loaded.winners, loaded.records)


def connection_change_history(spark: SparkSession, folder: str) -> DataFrame:
    loaded, store, stored = _refresh_run(spark, folder, ["networks", "ix_lans"])
    records = refresh.records_for(store, read_api_log(spark, folder), ["network_ixlan_connections"])
    return load_reports.connection_change_history(
        stored.network_ixlan_connections, records, loaded.tables["networks"], loaded.tables["ix_lans"]
    )


def refresh_network_changes(spark: SparkSession, folder: str) -> DataFrame:
    loaded, _, stored = _refresh_run(spark, folder, ["organizations", "networks", "network_ixlan_connections"], keep_reports=False)
    return load_reports.refresh_network_changes(network_mart(stored), network_mart(stored.with_tables(**loaded.tables)))


def close_down_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Ports the refresh leaves live although reported down; the corrected table is written beside the loaded ones."""
    loaded, store, _ = _refresh_run(spark, folder, ["network_ixlan_connections"], keep_reports=False)
    connections = loaded.tables["network_ixlan_connections"]
    closed = store.write("closed_ports", load_reports.ports_reported_down(connections, loaded.records))
    store.write("network_ixlan_connections_corrected", load_reports.with_ports_closed(connections, closed))
    return closed


def refresh_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    loaded, _, stored = _refresh_run(spark, folder, keep_reports=False)
    return refresh_reports.change_feed(stored.as_dict(), loaded.tables)


def refresh_health(spark: SparkSession, folder: str) -> DataFrame:
    loaded, _, _ = _refresh_run(spark, folder)
    return refresh_reports.refresh_health(read_api_log(spark, folder), load_reports.quarantine_bad_records(loaded.rejects))


def refresh_all(
    spark: SparkSession, folder: str, namespace: str = "analytics", run_folder: str | None = None
) -> DataFrame:
    """Run a full refresh. Given the ``run_folder`` of a stopped one, it goes on where that stopped."""
    stored = _raw(spark, folder)
    pages = read_api_log(spark, folder)
    run = run_folder or new_run_folder(spark, "refresh")
    store = TableStore(spark, f"{run}/tables")
    _, counts = models.refresh_all(store, pages, stored, refresh.default_load_ts(pages))
    models.ensure_namespace(spark, namespace, f"{run}/catalog")
    models.publish_refresh(spark, namespace, store)
    return counts


def _namespace_with_raw(spark: SparkSession, folder: str, namespace: str) -> TableStore:
    run = new_run_folder(spark, "models")
    models.ensure_namespace(spark, namespace, f"{run}/catalog")
    models.register_raw_tables(spark, namespace, {name: f"{folder.rstrip('/')}/{name}.parquet" for name in schemas.RAW_SCHEMAS})
    return TableStore(spark, f"{run}/marts")


def rebuild_models(spark: SparkSession, folder: str, namespace: str = "analytics") -> DataFrame:
    store = _namespace_with_raw(spark, folder, namespace)
    return models.rebuild_models(spark, namespace, store)


def census_catalog(spark: SparkSession, folder: str, namespace: str = "analytics") -> DataFrame:
    store = _namespace_with_raw(spark, folder, namespace)
    models.rebuild_models(spark, namespace, store)
    return models.census_catalog(spark, namespace)


def incremental_network_mart(spark: SparkSession, folder: str) -> DataFrame:
    loaded, store, stored = _refresh_run(spark, folder, ["organizations", "networks", "network_ixlan_connections"])
    previous = store.ensure("mart_network_peering_summary", lambda: network_mart(stored))
    updated = models.incremental_network_mart(previous, stored, loaded)
    return store.write("mart_network_peering_summary", updated)


def incremental_market_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The corrected market mart after a refresh and after closing the ports reported down."""
    loaded, store, stored = _refresh_run(spark, folder)
    connections = loaded.tables["network_ixlan_connections"]
    closed = store.write("closed_ports", load_reports.ports_reported_down(connections, loaded.records))
    new = RawTables(**loaded.tables).with_tables(network_ixlan_connections=load_reports.with_ports_closed(connections, closed))
    return models.incremental_market_mart(store, stored, new, models.moved_networks(stored, new, loaded, closed))


# --- streaming ----------------------------------------------------------------------------
# Each stream goes on where it stopped when it is given the ``run_folder`` of its last run.


def _stream_inputs(spark: SparkSession, folder: str, run: str):
    """Stored tables, the load time and the parent tables the connection stream checks against."""
    stored = _raw(spark, folder)
    pages = read_api_log(spark, folder)
    load_ts = refresh.default_load_ts(pages)
    store = TableStore(spark, f"{run}/parents")
    parents = refresh.load_tables(store, pages, stored, load_ts, ["networks", "ix_lans"], keep_reports=False)
    return stored, load_ts, parents


def stream_connection_load(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    run = run_folder or new_run_folder(spark, "stream-connections")
    stored, load_ts, parents = _stream_inputs(spark, folder, run)
    state = page_stream.BatchState(spark, f"{run}/state")
    cfg = page_stream.ConnectionStreamConfig(
        stored.network_ixlan_connections, parents.tables["networks"], parents.tables["ix_lans"], load_ts
    )
    page_stream.run_stream(
        page_stream.api_page_stream(spark, folder), page_stream.connection_batch_function(state, cfg), f"{run}/checkpoint"
    )
    return page_stream.final_table(state, "connections", stored.network_ixlan_connections)


def stream_ix_traffic(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    run = run_folder or new_run_folder(spark, "stream-ix-traffic")
    stored, load_ts, parents = _stream_inputs(spark, folder, run)
    state = page_stream.BatchState(spark, f"{run}/state")
    cfg = page_stream.ConnectionStreamConfig(
        stored.network_ixlan_connections, parents.tables["networks"], parents.tables["ix_lans"], load_ts,
        internet_exchanges=stored.internet_exchanges, mart_lans=stored.ix_lans,
    )
    page_stream.run_stream(
        page_stream.api_page_stream(spark, folder),
        page_stream.connection_batch_function(state, cfg, with_mart=True),
        f"{run}/checkpoint",
    )
    return page_stream.final_table(
        state, "mart", marts.mart_ix_traffic_linked(stored.internet_exchanges, stored.ix_lans, stored.network_ixlan_connections)
    )


def stream_reject_counts(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    stored = _raw(spark, folder)
    pages = read_api_log(spark, folder)
    run = run_folder or new_run_folder(spark, "stream-rejects")
    state = page_stream.BatchState(spark, f"{run}/state")
    page_stream.run_stream(
        page_stream.api_page_stream(spark, folder),
        page_stream.reject_counts_batch_function(state, stored, refresh.default_load_ts(pages)),
        f"{run}/checkpoint",
    )
    empty = spark.createDataFrame([], "endpoint string, reason string, records bigint")
    return page_stream.final_table(state, "reject_counts", empty)

"""The analytics marts and the two raw-table summary views.

Each mart is defined by a join of parents to their connections followed by a
grouping. Written literally, that join repeats every connection once per facility
tenant or market member; here connections are first rolled up per network (or per
exchange) and only the rollups are joined, which gives the same numbers
with far less data moved. Semantics that the literal form has are kept on purpose:

* the live filter runs after the outer join, so a parent without connections stays
  (counts 0, sums NULL) while one whose connections are all down disappears;
* the stored exchange mart matches exchange ids to *network* ids and the stored
  market mart matches network ids to exchange and facility ids; the ``*_linked``
  marts are the corrected versions that follow the LAN and facility-map links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import tiers
from . import rollups
from .staging import (
    stg_facilities,
    stg_internet_exchanges,
    stg_networks,
    stg_organizations,
)


def _zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint")


def _mean(total: str, count: str) -> Column:
    return F.when(F.col(count) > 0, F.col(total).cast("double") / F.col(count))


def _owners(organizations: DataFrame) -> DataFrame:
    return stg_organizations(organizations).select(
        F.col("org_id").alias("owner_id"),
        F.col("clean_name").alias("org_name"),
        F.col("clean_country").alias("org_country"),
        F.col("clean_region").alias("org_region"),
    )


def _kept_by_rollup() -> Column:
    """Keep a parent that has no connection at all, or at least one live one."""
    return F.col("all_connections").isNull() | (F.col("live_connections") > 0)


# ---------------------------------------------------------------------------
# Network mart
# ---------------------------------------------------------------------------

NETWORK_MART_COLUMNS = [
    "network_id", "asn", "network_name", "network_country", "asn_type", "org_name", "org_country",
    "org_region", "total_ixs_connected", "total_peering_connections", "total_bandwidth_mbps",
    "avg_connection_speed_mbps", "route_server_connections", "dual_stack_connections",
    "ipv4_only_connections", "ipv6_only_connections", "last_connection_added",
    "first_connection_added", "peering_tier", "bandwidth_tier", "ix_presence_tier",
]


def mart_network_peering_summary(networks: DataFrame, organizations: DataFrame, connections: DataFrame) -> DataFrame:
    """Per network: owner, exchange reach, live connections, bandwidth, IP mix and three tiers.

    A network with connections of which none is live is left out; one without any
    connection stays with zero counts and NULL bandwidth. Owner columns are NULL
    when the owner does not exist.
    """
    nets = stg_networks(networks)
    owners = _owners(organizations)
    roll = rollups.network_rollup(connections)
    joined = (
        nets.join(owners, nets.org_id == owners.owner_id, "left")
        .join(roll, nets.network_id == roll.net_id, "left")
        .filter(_kept_by_rollup())
    )
    return joined.select(
        "network_id",
        "asn",
        F.col("clean_name").alias("network_name"),
        F.col("clean_country").alias("network_country"),
        "asn_type",
        "org_name",
        "org_country",
        "org_region",
        _zero("live_lans").alias("total_ixs_connected"),
        _zero("live_connections").alias("total_peering_connections"),
        F.col("live_bandwidth").cast("bigint").alias("total_bandwidth_mbps"),
        _mean("live_bandwidth", "live_connections").alias("avg_connection_speed_mbps"),
        _zero("rs_connections").alias("route_server_connections"),
        _zero("dual_stack").alias("dual_stack_connections"),
        _zero("ipv4_only").alias("ipv4_only_connections"),
        _zero("ipv6_only").alias("ipv6_only_connections"),
        F.col("last_added").alias("last_connection_added"),
        F.col("first_added").alias("first_connection_added"),
        tiers.peering_tier(_zero("live_connections")).alias("peering_tier"),
        tiers.network_bandwidth_tier(F.col("live_bandwidth")).alias("bandwidth_tier"),
        tiers.ix_presence_tier(_zero("live_lans")).alias("ix_presence_tier"),
    )


# ---------------------------------------------------------------------------
# Exchange marts
# ---------------------------------------------------------------------------

IX_MART_COLUMNS = [
    "ix_id", "ix_name", "ix_country", "ix_region", "city", "website", "connected_networks",
    "total_connections", "total_bandwidth_mbps", "avg_connection_speed_mbps",
    "route_server_connections", "dual_stack_connections", "ipv4_only_connections",
    "ipv6_only_connections", "connections_100g_plus", "connections_10g_plus", "connections_1g_plus",
    "last_connection_added", "first_connection_added", "ix_size_tier", "bandwidth_tier",
    "network_diversity_tier", "avg_connections_per_network",
]


def _ix_mart_columns(networks_col: str) -> list[Column]:
    return [
        "ix_id",
        F.col("clean_name").alias("ix_name"),
        F.col("clean_country").alias("ix_country"),
        F.col("clean_region").alias("ix_region"),
        "city",
        "website",
        _zero(networks_col).alias("connected_networks"),
        _zero("live_connections").alias("total_connections"),
        F.col("live_bandwidth").cast("bigint").alias("total_bandwidth_mbps"),
        _mean("live_bandwidth", "live_connections").alias("avg_connection_speed_mbps"),
        _zero("rs_connections").alias("route_server_connections"),
        _zero("dual_stack").alias("dual_stack_connections"),
        _zero("ipv4_only").alias("ipv4_only_connections"),
        _zero("ipv6_only").alias("ipv6_only_connections"),
        _zero("c100g").alias("connections_100g_plus"),
        _zero("c10g").alias("connections_10g_plus"),
        _zero("c1g").alias("connections_1g_plus"),
        F.col("last_added").alias("last_connection_added"),
        F.col("first_added").alias("first_connection_added"),
        tiers.ix_size_tier(_zero("live_connections")).alias("ix_size_tier"),
        tiers.aggregate_bandwidth_tier(F.col("live_bandwidth")).alias("bandwidth_tier"),
        tiers.network_diversity_tier(_zero(networks_col)).alias("network_diversity_tier"),
        tiers.safe_ratio(_zero("live_connections"), _zero(networks_col)).alias("avg_connections_per_network"),
    ]


def mart_ix_traffic_summary(internet_exchanges: DataFrame, connections: DataFrame) -> DataFrame:
    """Per exchange, reproducing the stored mart that matches exchange ids to network ids.

    An exchange's connections are those whose ``net_id`` equals its ``ix_id``; so at
    most one network is ever counted. Kept as written for parity; see
    :func:`mart_ix_traffic_linked` for the version that follows the LANs.
    """
    ixs = stg_internet_exchanges(internet_exchanges)
    roll = rollups.network_rollup(connections).withColumn(
        "members", F.when(F.col("live_connections") > 0, F.lit(1)).otherwise(F.lit(0))
    )
    joined = ixs.join(roll, ixs.ix_id == roll.net_id, "left").filter(_kept_by_rollup())
    return joined.select(*_ix_mart_columns("members"))


def per_exchange(ix_lans: DataFrame, connections: DataFrame, live: Column, measures: list[Column]) -> DataFrame:
    """Roll connections up to exchanges, through their LANs.

    Returns ``lan_ix_id``, ``members`` (networks with a connection for which ``live`` is
    true; unknown networks count as one), the ``measures`` over the connections, and
    ``empty_lans``: LANs without any connection. An exchange whose LANs carry only down
    connections has neither.

    Connections take their exchange from the few LANs where they are read. Measures are
    summed there, and of the connections themselves only the distinct pairs of exchange and
    network are shuffled, once.
    """
    lans = ix_lans.where("ix_id is not null").select("ixlan_id", F.col("ix_id").alias("lan_ix_id"))
    unnamed = F.count_if(F.col("ixlan_id").isNull())
    numbers = lans.groupBy("lan_ix_id").agg((F.count_distinct("ixlan_id") + unnamed).alias("lans"))
    unknown = F.max(F.when(live & F.col("net_id").isNull(), 1).otherwise(0))
    used = (
        connections.join(lans, "ixlan_id")
        .groupBy("lan_ix_id")
        .agg(
            (F.count_distinct(F.when(live, F.col("net_id"))) + unknown).alias("members"),
            F.count_distinct("ixlan_id").alias("used_lans"),
            *measures,
        )
    )
    empty = F.col("lans") - F.coalesce("used_lans", F.lit(0))
    return numbers.join(used, "lan_ix_id", "left").withColumn("empty_lans", empty).drop("lans", "used_lans")


def _kept_by_lans(live: str) -> Column:
    """Keep an exchange without LANs, with an empty LAN, or with a live connection."""
    return F.col("lan_ix_id").isNull() | (F.col("empty_lans") > 0) | (F.coalesce(F.col(live), F.lit(0)) > 0)


def mart_ix_traffic_linked(internet_exchanges: DataFrame, ix_lans: DataFrame, connections: DataFrame) -> DataFrame:
    """Corrected exchange mart: connections reach an exchange through its LANs.

    Same columns, tiers and ratio as :func:`mart_ix_traffic_summary`. A connection is
    live only when ``operational`` is true; connections on unknown LANs, or on LANs of
    unknown exchanges, count nowhere.
    """
    ixs = stg_internet_exchanges(internet_exchanges)
    live = F.col("operational") == F.lit(True)
    measured = per_exchange(ix_lans, connections, live, rollups.live_measures(live))
    joined = ixs.join(measured, ixs.ix_id == measured.lan_ix_id, "left").where(_kept_by_lans("live_connections"))
    return joined.select(*_ix_mart_columns("members"))


# ---------------------------------------------------------------------------
# Market marts
# ---------------------------------------------------------------------------

GEO_MART_COLUMNS = [
    "country", "region", "total_networks", "total_organizations", "total_ixs", "total_facilities",
    "total_peering_connections", "total_bandwidth_mbps", "avg_connection_speed_mbps",
    "route_server_connections", "dual_stack_connections", "market_size_tier", "bandwidth_tier",
    "avg_networks_per_ix", "avg_connections_per_network",
]


def kept_network_markets(networks: DataFrame, organizations: DataFrame, connections: DataFrame, **more: Column) -> DataFrame:
    """Networks kept by the market marts, with their market and connection rollup (and ``more`` aggregates by name).

    Market = the network's cleaned country and its owner's cleaned region
    (``Unknown`` without owner). Networks whose connections are all down are dropped.
    """
    nets = stg_networks(networks).select("network_id", "org_id", "clean_country")
    owners = _owners(organizations).select("owner_id", "org_region")
    roll = rollups.network_rollup(connections, **more)
    return (
        nets.join(owners, nets.org_id == owners.owner_id, "left")
        .join(roll, nets.network_id == roll.net_id, "left")
        .filter(_kept_by_rollup())
        .select(
            "network_id",
            "owner_id",
            F.col("clean_country").alias("country"),
            F.coalesce(F.col("org_region"), F.lit("Unknown")).alias("region"),
            "live_connections",
            "live_bandwidth",
            "rs_connections",
            "dual_stack",
            *more,
        )
    )


def _market_totals(kept: DataFrame, extra: list[Column]) -> DataFrame:
    return kept.groupBy("country", "region").agg(
        F.count(F.lit(1)).alias("total_networks"),
        F.count_distinct("owner_id").alias("total_organizations"),
        F.sum("live_connections").alias("live_connections"),
        F.sum("live_bandwidth").alias("live_bandwidth"),
        F.sum("rs_connections").alias("rs_connections"),
        F.sum("dual_stack").alias("dual_stack"),
        *extra,
    )


def market_columns() -> list[Column]:
    return [
        "country",
        "region",
        F.col("total_networks").cast("bigint").alias("total_networks"),
        F.col("total_organizations").cast("bigint").alias("total_organizations"),
        _zero("total_ixs").alias("total_ixs"),
        _zero("total_facilities").alias("total_facilities"),
        _zero("live_connections").alias("total_peering_connections"),
        F.col("live_bandwidth").cast("bigint").alias("total_bandwidth_mbps"),
        _mean("live_bandwidth", "live_connections").alias("avg_connection_speed_mbps"),
        _zero("rs_connections").alias("route_server_connections"),
        _zero("dual_stack").alias("dual_stack_connections"),
        tiers.market_size_tier(F.col("total_networks")).alias("market_size_tier"),
        tiers.aggregate_bandwidth_tier(F.col("live_bandwidth")).alias("bandwidth_tier"),
        tiers.safe_ratio(F.col("total_networks"), _zero("total_ixs")).alias("avg_networks_per_ix"),
        tiers.safe_ratio(_zero("live_connections"), F.col("total_networks")).alias("avg_connections_per_network"),
    ]


def mart_geographic_analytics(
    networks: DataFrame,
    organizations: DataFrame,
    connections: DataFrame,
    internet_exchanges: DataFrame,
    asset_facilities: DataFrame,
) -> DataFrame:
    """Per market, reproducing the stored mart's id-coincidence joins.

    Its exchange count is the number of networks with a live connection whose
    ``network_id`` is also an ``ix_id``, and its facility count the number of kept
    networks whose ``network_id`` is also a ``facility_id``. Both joins hit primary
    keys, so no measure is multiplied.
    """
    kept = kept_network_markets(networks, organizations, connections)
    ix_ids = internet_exchanges.select(F.col("ix_id").alias("coincident_ix")).filter(F.col("coincident_ix").isNotNull()).distinct()
    fac_ids = asset_facilities.select(F.col("facility_id").alias("coincident_fac")).filter(F.col("coincident_fac").isNotNull()).distinct()
    flagged = (
        kept.join(ix_ids, kept.network_id == ix_ids.coincident_ix, "left")
        .join(fac_ids, kept.network_id == fac_ids.coincident_fac, "left")
    )
    totals = _market_totals(
        flagged,
        [
            F.count_if(F.col("coincident_ix").isNotNull() & (F.col("live_connections") > 0)).alias("total_ixs"),
            F.count_if(F.col("coincident_fac").isNotNull()).alias("total_facilities"),
        ],
    )
    return totals.select(*market_columns())


# ---------------------------------------------------------------------------
# Facility mart
# ---------------------------------------------------------------------------

FACILITY_MART_COLUMNS = [
    "facility_id", "facility_name", "facility_country", "city", "website", "networks_present",
    "organizations_present", "peering_connections", "total_bandwidth_mbps",
    "avg_connection_speed_mbps", "route_server_connections", "dual_stack_connections",
    "last_connection_added", "first_connection_added", "facility_size_tier", "bandwidth_tier",
    "avg_networks_per_org", "avg_connections_per_network",
]


def mart_facility_analytics(
    asset_facilities: DataFrame,
    facility_network_map: DataFrame,
    networks: DataFrame,
    connections: DataFrame,
) -> DataFrame:
    """Per facility: tenants, their owners and all their live connections anywhere.

    A facility is credited with every live connection of each tenant, wherever the
    port is, so facility bandwidth cannot be added across facilities. Distinct
    counts count a tenant once; sums and means count a pair stored twice twice.
    """
    facs = stg_facilities(asset_facilities)
    pairs = (
        facility_network_map.groupBy(F.col("facility_id").alias("pair_facility_id"), F.col("network_id").alias("tenant_id"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    tenants = networks.select(F.col("network_id").alias("tenant_network_id"), F.col("org_id").alias("tenant_org_id"))
    roll = rollups.network_rollup(connections)
    kept_pairs = (
        pairs.join(tenants, pairs.tenant_id == tenants.tenant_network_id, "left")
        .join(roll, F.col("tenant_network_id") == roll.net_id, "left")
        .filter(_kept_by_rollup())
    )
    copies = F.col("copies")
    per_facility = kept_pairs.groupBy("pair_facility_id").agg(
        F.count(F.lit(1)).alias("networks_present"),
        F.count_distinct("tenant_org_id").alias("organizations_present"),
        F.sum("live_connections").alias("peering_connections"),
        F.sum(F.col("live_connections") * copies).alias("row_connections"),
        F.sum(F.col("live_bandwidth") * copies).alias("live_bandwidth"),
        F.sum(F.col("rs_connections") * copies).alias("rs_connections"),
        F.sum(F.col("dual_stack") * copies).alias("dual_stack"),
        F.max("last_added").alias("last_added"),
        F.min("first_added").alias("first_added"),
    )
    pair_counts = pairs.groupBy(F.col("pair_facility_id").alias("any_facility_id")).agg(F.count(F.lit(1)).alias("pairs"))
    joined = (
        facs.join(per_facility, facs.facility_id == per_facility.pair_facility_id, "left")
        .join(pair_counts, facs.facility_id == pair_counts.any_facility_id, "left")
        .filter(F.col("pairs").isNull() | F.col("networks_present").isNotNull())
    )
    networks_present = _zero("networks_present")
    return joined.select(
        "facility_id",
        F.col("clean_name").alias("facility_name"),
        F.col("clean_country").alias("facility_country"),
        "city",
        "website",
        networks_present.alias("networks_present"),
        _zero("organizations_present").alias("organizations_present"),
        _zero("peering_connections").alias("peering_connections"),
        F.col("live_bandwidth").cast("bigint").alias("total_bandwidth_mbps"),
        _mean("live_bandwidth", "row_connections").alias("avg_connection_speed_mbps"),
        _zero("rs_connections").alias("route_server_connections"),
        _zero("dual_stack").alias("dual_stack_connections"),
        F.col("last_added").alias("last_connection_added"),
        F.col("first_added").alias("first_connection_added"),
        tiers.facility_size_tier(networks_present).alias("facility_size_tier"),
        tiers.aggregate_bandwidth_tier(F.col("live_bandwidth")).alias("bandwidth_tier"),
        tiers.safe_ratio(networks_present, _zero("organizations_present")).alias("avg_networks_per_org"),
        tiers.safe_ratio(_zero("peering_connections"), networks_present).alias("avg_connections_per_network"),
    )


# ---------------------------------------------------------------------------
# Raw-table summary views
# ---------------------------------------------------------------------------


def view_peering_summary(networks: DataFrame, organizations: DataFrame, connections: DataFrame) -> DataFrame:
    """Per ASN, raw network name and raw owner name, over operational connections only.

    Counts distinct LANs and connections and sums the raw speed (negative speeds
    included). Networks without an operational connection do not appear. Networks
    sharing ASN and names are one row.
    """
    live = connections.filter(F.col("operational") == F.lit(True))
    per_lan = live.groupBy("net_id", "ixlan_id").agg(
        F.count(F.lit(1)).alias("connections"), F.sum("speed").alias("speed_sum")
    )
    owners = organizations.select(F.col("org_id").alias("owner_id"), F.col("name").alias("org_name"))
    nets = networks.select("network_id", "asn", F.col("name").alias("network_name"), "org_id")
    keyed = (
        per_lan.join(nets, per_lan.net_id == nets.network_id, "inner")
        .join(owners, nets.org_id == owners.owner_id, "left")
        .groupBy("asn", "network_name", "org_name", "ixlan_id")
        .agg(F.sum("connections").alias("connections"), F.sum("speed_sum").alias("speed_sum"))
    )
    return keyed.groupBy("asn", "network_name", "org_name").agg(
        F.count(F.lit(1)).alias("ix_count"),
        F.sum("connections").cast("bigint").alias("peering_connections"),
        F.sum("speed_sum").cast("bigint").alias("total_bandwidth_mbps"),
    )


def view_ix_traffic_summary(internet_exchanges: DataFrame, ix_lans: DataFrame, connections: DataFrame) -> DataFrame:
    """Per exchange through its LANs, counting unknown operational state as live.

    Sums and averages the raw speed; the mean skips NULL speeds. An exchange with no
    LAN, or a LAN without connections, stays with zero counts; one whose connections
    are all marked down disappears.
    """
    live = F.coalesce(F.col("operational"), F.lit(True))
    speed = F.when(live, F.col("speed"))
    sums = [F.count_if(live).alias("connections"), F.sum(speed).alias("speed_sum"), F.count(speed).alias("speed_count")]
    measured = per_exchange(ix_lans, connections, live, sums)
    ixs = internet_exchanges.select("ix_id", F.col("name").alias("ix_name"), "city", "country")
    joined = ixs.join(measured, ixs.ix_id == measured.lan_ix_id, "left").where(_kept_by_lans("connections"))
    return joined.select(
        "ix_id",
        "ix_name",
        "city",
        "country",
        _zero("members").alias("connected_networks"),
        _zero("connections").alias("total_connections"),
        F.col("speed_sum").cast("bigint").alias("total_bandwidth_mbps"),
        _mean("speed_sum", "speed_count").alias("avg_connection_speed_mbps"),
    )

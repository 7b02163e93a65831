"""Which networks are members of which exchanges, and reports built on that.

A membership is a live connection of an existing network on an existing LAN of an
existing exchange. Connections are reduced per (LAN, network) before they meet the
LAN table, so the hot LAN is combined map-side and the join carries one row per
pair instead of one per port.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import cleaning as C
from .staging import stg_internet_exchanges, stg_networks, stg_organizations


def live_lan_pairs(connections: DataFrame) -> DataFrame:
    """(``ixlan_id``, ``net_id``) with the number and summed clean speed of live ports."""
    return (
        connections.filter(F.col("operational") == F.lit(True))
        .groupBy("ixlan_id", "net_id")
        .agg(F.count(F.lit(1)).alias("ports"), F.sum(C.clean_speed("speed")).alias("bandwidth"))
    )


def existing_lan_exchanges(ix_lans: DataFrame, internet_exchanges: DataFrame) -> DataFrame:
    """(``ixlan_id``, ``ix_id``) of LANs whose exchange exists."""
    ixs = internet_exchanges.select("ix_id").filter(F.col("ix_id").isNotNull()).distinct()
    return ix_lans.select("ixlan_id", "ix_id").filter(F.col("ix_id").isNotNull()).join(ixs, "ix_id", "left_semi")


def exchange_pairs_of_networks(connections: DataFrame, ix_lans: DataFrame, internet_exchanges: DataFrame) -> DataFrame:
    """(``net_id``, ``ix_id``, ``ports``, ``bandwidth``) over live ports on LANs of existing exchanges."""
    return (
        live_lan_pairs(connections)
        .join(existing_lan_exchanges(ix_lans, internet_exchanges), "ixlan_id", "inner")
        .groupBy("net_id", "ix_id")
        .agg(F.sum("ports").alias("ports"), F.sum("bandwidth").alias("bandwidth"))
    )


def asn_exchange_membership(
    networks: DataFrame, connections: DataFrame, ix_lans: DataFrame, internet_exchanges: DataFrame
) -> DataFrame:
    """One row per (network, exchange) with at least one live connection, and their number."""
    pairs = exchange_pairs_of_networks(connections, ix_lans, internet_exchanges)
    nets = networks.select("network_id", "asn")
    return pairs.join(nets, pairs.net_id == nets.network_id, "inner").select(
        "network_id", "asn", "ix_id", F.col("ports").cast("bigint").alias("live_connections")
    )


def network_facility_links(facility_network_map: DataFrame, asset_facilities: DataFrame) -> DataFrame:
    """Distinct (``network_id``, ``facility_id``) of map rows whose facility exists."""
    facs = asset_facilities.select("facility_id").filter(F.col("facility_id").isNotNull()).distinct()
    return (
        facility_network_map.select("network_id", "facility_id")
        .join(facs, "facility_id", "left_semi")
        .distinct()
    )


def network_footprint(
    networks: DataFrame,
    connections: DataFrame,
    ix_lans: DataFrame,
    internet_exchanges: DataFrame,
    facility_network_map: DataFrame,
    asset_facilities: DataFrame,
) -> DataFrame:
    """Per network: exchanges it is a member of, their distinct countries, and its facilities."""
    members = asn_exchange_membership(networks, connections, ix_lans, internet_exchanges).select("network_id", "ix_id")
    countries = stg_internet_exchanges(internet_exchanges).select("ix_id", "clean_country")
    per_network_ix = (
        members.join(countries, "ix_id", "inner")
        .groupBy(F.col("network_id").alias("ix_network_id"))
        .agg(
            F.count(F.lit(1)).alias("exchanges"),
            F.count_distinct("clean_country").alias("exchange_countries"),
        )
    )
    per_network_fac = (
        network_facility_links(facility_network_map, asset_facilities)
        .groupBy(F.col("network_id").alias("fac_network_id"))
        .agg(F.count(F.lit(1)).alias("facilities"))
    )
    nets = networks.select("network_id", "asn")
    return (
        nets.join(per_network_ix, nets.network_id == per_network_ix.ix_network_id, "left")
        .join(per_network_fac, nets.network_id == per_network_fac.fac_network_id, "left")
        .select(
            "network_id",
            "asn",
            F.coalesce("exchanges", F.lit(0)).cast("bigint").alias("exchanges"),
            F.coalesce("exchange_countries", F.lit(0)).cast("bigint").alias("exchange_countries"),
            F.coalesce("facilities", F.lit(0)).cast("bigint").alias("facilities"),
        )
    )


def organization_portfolio(
    organizations: DataFrame,
    networks: DataFrame,
    connections: DataFrame,
    ix_lans: DataFrame,
    internet_exchanges: DataFrame,
) -> DataFrame:
    """Per organization: its networks, their live connections and bandwidth, and exchanges reached."""
    owned = networks.select("network_id", F.col("org_id").alias("owner_id")).filter(F.col("owner_id").isNotNull())
    live = connections.filter(F.col("operational") == F.lit(True))
    per_net = live.groupBy("net_id").agg(
        F.count(F.lit(1)).alias("ports"), F.sum(C.clean_speed("speed")).alias("bandwidth")
    )
    per_org = (
        owned.join(per_net, owned.network_id == per_net.net_id, "left")
        .groupBy(F.col("owner_id").alias("p_org_id"))
        .agg(
            F.count(F.lit(1)).alias("networks"),
            F.sum("ports").alias("live_connections"),
            F.sum("bandwidth").alias("total_bandwidth_mbps"),
        )
    )
    net_ix = exchange_pairs_of_networks(connections, ix_lans, internet_exchanges).select("net_id", "ix_id")
    org_ix = (
        net_ix.join(owned, net_ix.net_id == owned.network_id, "inner")
        .select("owner_id", "ix_id")
        .distinct()
        .groupBy(F.col("owner_id").alias("x_org_id"))
        .agg(F.count(F.lit(1)).alias("exchanges"))
    )
    orgs = stg_organizations(organizations).select("org_id", F.col("clean_name").alias("org_name"))
    return (
        orgs.join(per_org, orgs.org_id == per_org.p_org_id, "left")
        .join(org_ix, orgs.org_id == org_ix.x_org_id, "left")
        .select(
            "org_id",
            "org_name",
            F.coalesce("networks", F.lit(0)).cast("bigint").alias("networks"),
            F.coalesce("live_connections", F.lit(0)).cast("bigint").alias("live_connections"),
            F.coalesce("total_bandwidth_mbps", F.lit(0)).cast("bigint").alias("total_bandwidth_mbps"),
            F.coalesce("exchanges", F.lit(0)).cast("bigint").alias("exchanges"),
        )
    )


def speed_tier_mix(networks: DataFrame, connections: DataFrame) -> DataFrame:
    """Live ports and bandwidth per network country and port speed tier."""
    per_net_tier = (
        connections.filter(F.col("operational") == F.lit(True))
        .groupBy("net_id", C.speed_tier("speed").alias("speed_tier"))
        .agg(F.count(F.lit(1)).alias("ports"), F.sum(C.clean_speed("speed")).alias("bandwidth"))
    )
    nets = stg_networks(networks).select("network_id", F.col("clean_country").alias("country"))
    return (
        per_net_tier.join(nets, per_net_tier.net_id == nets.network_id, "inner")
        .groupBy("country", "speed_tier")
        .agg(
            F.sum("ports").cast("bigint").alias("connections"),
            F.sum("bandwidth").cast("bigint").alias("total_bandwidth_mbps"),
        )
    )


def facilities_behind_top_exchanges(
    ix_mart_linked: DataFrame,
    membership: DataFrame,
    facility_network_map: DataFrame,
    asset_facilities: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Facilities hosting members of the ``k`` busiest exchanges, with shared member counts.

    The busiest exchanges come from the LAN-based exchange mart, ties to the smaller
    id; only their ids (at most ``k`` rows) are broadcast.
    """
    top = (
        ix_mart_linked.orderBy(F.col("total_connections").desc_nulls_first(), F.col("ix_id").asc())
        .limit(k)
        .select(F.col("ix_id").alias("top_ix_id"))
    )
    members = membership.select("network_id", "ix_id").join(
        F.broadcast(top), F.col("ix_id") == F.col("top_ix_id"), "inner"
    ).select("network_id", "ix_id")
    links = network_facility_links(facility_network_map, asset_facilities)
    return (
        members.join(links, "network_id", "inner")
        .groupBy("ix_id", "facility_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("shared_networks"))
    )


def exchange_outage_impact(
    networks: DataFrame, connections: DataFrame, ix_lans: DataFrame, internet_exchanges: DataFrame
) -> DataFrame:
    """What an outage of each exchange takes down.

    Per exchange with a member: its members, their live connections and bandwidth
    there, the members that have most of their bandwidth there (their main
    exchange, the smallest id among equals) and those without any other exchange.
    """
    pairs = exchange_pairs_of_networks(connections, ix_lans, internet_exchanges)
    members = pairs.join(networks.select(F.col("network_id").alias("net_id")), "net_id", "left_semi")
    of_network = Window.partitionBy("net_id")
    by_bandwidth = of_network.orderBy(F.col("bandwidth").desc(), F.col("ix_id").asc())
    return (
        members.withColumn("place", F.row_number().over(by_bandwidth))
        .withColumn("exchanges", F.count(F.lit(1)).over(of_network))
        .groupBy("ix_id")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.sum("ports").alias("lost_connections"),
            F.sum("bandwidth").cast("bigint").alias("lost_bandwidth_mbps"),
            F.count_if(F.col("place") == 1).alias("main_networks"),
            F.count_if(F.col("exchanges") == 1).alias("stranded_networks"),
        )
    )

"""Networks as nested documents, and the cities in which they interconnect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..tables import RawTables
from .staging import stg_facilities, stg_internet_exchanges, stg_networks, stg_organizations


def network_profiles(t: RawTables) -> DataFrame:
    """One document per network: its owner, live ports by id, and facilities by id.

    Ports count if their LAN and exchange exist. The smaller tables are joined to ports
    and links before these are gathered by network, so nothing is looked up later.
    """
    exchanges = stg_internet_exchanges(t.internet_exchanges).select("ix_id", F.col("clean_name").alias("ix_name"))
    port = ["netixlan_id", "ixlan_id", "ix_id", "ix_name", "speed", "ipaddr4", "ipaddr6", "is_rs_peer"]
    ports = (
        t.network_ixlan_connections.where("operational")
        .join(t.ix_lans.select("ixlan_id", "ix_id"), "ixlan_id")
        .join(exchanges, "ix_id")
        .groupBy(F.col("net_id").alias("network_id"))
        .agg(F.array_sort(F.collect_list(F.struct(*port))).alias("ports"))
    )
    places = stg_facilities(t.asset_facilities).select(
        "facility_id", F.col("clean_name").alias("name"), "city", F.col("clean_country").alias("country")
    )
    facilities = (
        t.facility_network_map.select("network_id", "facility_id")
        .distinct()
        .join(places, "facility_id")
        .groupBy("network_id")
        .agg(F.array_sort(F.collect_list(F.struct("facility_id", "name", "city", "country"))).alias("facilities"))
    )
    owners = stg_organizations(t.organizations).select(
        "org_id", F.struct("org_id", F.col("clean_name").alias("name"), F.col("clean_country").alias("country")).alias("owner")
    )
    networks = stg_networks(t.networks).select("network_id", "asn", F.col("clean_name").alias("network_name"), "org_id")
    joined = networks.join(owners, "org_id", "left").join(ports, "network_id", "left").join(facilities, "network_id", "left")
    none = {name: F.array().cast(frame.schema[name].dataType) for name, frame in (("ports", ports), ("facilities", facilities))}
    return joined.select("network_id", "asn", "network_name", "owner", *[F.coalesce(c, none[c]).alias(c) for c in none])


def city_hubs(t: RawTables) -> DataFrame:
    """Per city of an exchange or facility: how many there are, the networks at either, and live bandwidth.

    A network at both counts once in ``networks``. Ports are summed per exchange and
    network first.
    """
    city = F.when(F.coalesce("city", F.lit("")) == "", "Unknown").otherwise(F.col("city"))
    place = ["country", "city"]
    exchanges = stg_internet_exchanges(t.internet_exchanges).select("ix_id", F.col("clean_country").alias("country"), city.alias("city"))
    facilities = stg_facilities(t.asset_facilities).select("facility_id", F.col("clean_country").alias("country"), city.alias("city"))
    networks = t.networks.select("network_id")
    members = (
        t.network_ixlan_connections.where("operational")
        .groupBy(F.col("net_id").alias("network_id"), "ixlan_id")
        .agg(F.sum(F.greatest(C.clean_speed("speed"), F.lit(0))).alias("bandwidth"))
        .join(t.ix_lans.select("ixlan_id", "ix_id"), "ixlan_id")
        .join(exchanges, "ix_id")
        .join(networks, "network_id", "left_semi")
        .groupBy(*place, "network_id")
        .agg(F.sum("bandwidth").alias("bandwidth"), F.lit(1).alias("at_exchange"))
    )
    tenants = (
        t.facility_network_map.join(facilities, "facility_id").join(networks, "network_id", "left_semi")
        .select(*place, "network_id", F.lit(1).alias("at_facility")).distinct()
    )
    present = members.join(tenants, [*place, "network_id"], "full").groupBy(*place).agg(
        F.count("at_exchange").alias("exchange_networks"),
        F.count("at_facility").alias("facility_networks"),
        F.count("*").alias("networks"),
        F.sum("bandwidth").alias("total_bandwidth_mbps"),
    )
    sites = exchanges.select(*place, F.lit(1).alias("ix"), F.lit(0).alias("fac")).unionAll(
        facilities.select(*place, F.lit(0).alias("ix"), F.lit(1).alias("fac"))
    )
    counted = sites.groupBy(*place).agg(F.sum("ix").alias("exchanges"), F.sum("fac").alias("facilities"))
    found = ["exchange_networks", "facility_networks", "networks", "total_bandwidth_mbps"]
    return counted.join(present, place, "left").select(
        *place, "exchanges", "facilities", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in found]
    )

"""The corrected market mart, by counted keys from which members can be taken back.

It counts exchanges through the LANs of live connections and facilities through the
facility map.

A distinct count cannot be lowered without knowing what else holds its keys. So for
each market (country, region) and each network, owner, exchange and facility in it,
it is kept how often networks bring it there (an exchange once per network and LAN),
with the networks' own measures.
Adding and subtracting the rows of single networks keeps these counts right, and a
key whose count falls to zero is gone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..tables import RawTables
from . import marts

KEYS = ["country", "region", "kind", "id"]
SUMS = ["networks", "live_connections", "live_bandwidth", "rs_connections", "dual_stack"]


def market_keys(t: RawTables, networks: DataFrame | None = None) -> DataFrame:
    """The counted keys that the networks of ``t``, or only the given ones (``network_id``), bring to their markets.

    Connections are read once: a network's row carries its live LANs, of which there
    are never more than LANs.
    """
    nets, connections, links = t.networks, t.network_ixlan_connections, t.facility_network_map
    if networks is not None:
        ids = networks.select("network_id").distinct()
        nets = nets.join(ids, "network_id", "left_semi")
        connections = connections.join(ids, connections["net_id"] == ids["network_id"], "left_semi")
        links = links.join(ids, "network_id", "left_semi")
    live_lan = F.when(F.col("operational"), F.col("ixlan_id"))
    kept = marts.kept_network_markets(nets, t.organizations, connections, lans=F.collect_set(live_lan))
    places = links.join(t.asset_facilities, "facility_id", "left_semi").groupBy("network_id").agg(F.collect_set("facility_id").alias("facilities"))

    def named(kind: str, ids: Column) -> Column:
        return F.transform(F.coalesce(ids, F.array().cast("array<long>")), lambda i: F.struct(F.lit(kind).alias("kind"), i.alias("id")))

    members = F.concat(
        named("network", F.array("network_id")), named("owner", F.array("owner_id")), named("lan", F.col("lans")), named("facility", F.col("facilities"))
    )
    rows = kept.join(places, "network_id", "left").select("country", "region", *SUMS[1:], F.inline(members)).where("id is not null")
    exchanges = t.ix_lans.join(t.internet_exchanges, "ix_id", "left_semi").select(
        F.lit("lan").alias("kind"), F.col("ixlan_id").alias("id"), "ix_id"
    )
    rows = rows.join(exchanges, ["kind", "id"], "left").where("kind <> 'lan' or ix_id is not null")
    rows = rows.withColumns({"id": F.coalesce("ix_id", "id"), "kind": F.when(F.col("kind") == "lan", "exchange").otherwise(F.col("kind"))})
    own = [F.when(F.col("kind") == "network", F.col(name)) for name in SUMS[1:]]
    measures = [F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name) for name, value in zip(SUMS[1:], own)]
    return rows.groupBy(*KEYS).agg(F.count("*").alias("networks"), *measures)


def changed_keys(keys: DataFrame, lost: DataFrame, gained: DataFrame) -> DataFrame:
    """``keys`` without what ``lost`` holds and with what ``gained`` holds."""
    taken = lost.select(*KEYS, *[(-F.col(name)).alias(name) for name in SUMS])
    summed = keys.unionByName(taken).unionByName(gained).groupBy(*KEYS).agg(*[F.sum(name).alias(name) for name in SUMS])
    return summed.where("networks > 0")


def market_mart(keys: DataFrame) -> DataFrame:
    """The corrected market mart from its counted keys."""
    number = lambda kind: F.count_if(F.col("kind") == kind)
    live = F.sum("live_connections")
    totals = keys.groupBy("country", "region").agg(
        number("network").alias("total_networks"),
        number("owner").alias("total_organizations"),
        number("exchange").alias("total_ixs"),
        number("facility").alias("total_facilities"),
        live.alias("live_connections"),
        F.when(live > 0, F.sum("live_bandwidth")).alias("live_bandwidth"),
        F.sum("rs_connections").alias("rs_connections"),
        F.sum("dual_stack").alias("dual_stack"),
    )
    return totals.select(*marts.market_columns())

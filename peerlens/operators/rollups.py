"""Per-key rollups of connections that the marts share.

Connections are by far the largest table, with one LAN holding about a tenth of all
rows and one network a few percent. Reducing them to one row per network first
keeps every later join small: each rollup is a hash aggregate with a map-side partial step, so hot keys are combined before the
shuffle instead of being sent whole to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import cleaning as C


def _live() -> Column:
    return F.col("operational") == F.lit(True)


def live_measures(live: Column) -> list[Column]:
    """Measures over the live connections of a group (``live`` marks them).

    Counts are 0 and sums NULL when the group has no live connection, as SQL
    aggregates over an outer join give.
    """
    speed = C.clean_speed("speed")
    ipv = C.ip_version_type("ipaddr4", "ipaddr6")
    tier = C.speed_tier("speed")
    return [
        F.count_if(live).alias("live_connections"),
        F.sum(F.when(live, speed)).alias("live_bandwidth"),
        F.count_if(live & (F.col("is_rs_peer") == F.lit(True))).alias("rs_connections"),
        F.count_if(live & (ipv == "Dual Stack")).alias("dual_stack"),
        F.count_if(live & (ipv == "IPv4 Only")).alias("ipv4_only"),
        F.count_if(live & (ipv == "IPv6 Only")).alias("ipv6_only"),
        F.count_if(live & (tier == "100G+")).alias("c100g"),
        F.count_if(live & (tier == "10G+")).alias("c10g"),
        F.count_if(live & (tier == "1G+")).alias("c1g"),
        F.max(F.when(live, F.col("created_at"))).alias("last_added"),
        F.min(F.when(live, F.col("created_at"))).alias("first_added"),
    ]


def network_rollup(connections: DataFrame, **more: Column) -> DataFrame:
    """One row per ``net_id``: all connections, live measures, live LAN count and ``more`` aggregates by name.

    ``all_connections`` counts every connection whatever its state, which tells a
    network with no connection (no row here) from one whose connections are all down.
    """
    live = _live()
    return connections.groupBy("net_id").agg(
        F.count(F.lit(1)).alias("all_connections"),
        F.count_distinct(F.when(live, F.col("ixlan_id"))).alias("live_lans"),
        *live_measures(live),
        *[value.alias(name) for name, value in more.items()],
    )

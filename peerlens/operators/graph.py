"""Connected components and hop distances of the shared-LAN peering graph.

Two networks are adjacent when both have a live port on the same existing LAN.
Materialising that network-to-network graph would square the member list of every
LAN, and one LAN carries about a tenth of all ports. Both jobs therefore walk the
bipartite graph of networks and LANs instead: one network-to-network hop is a hop
to a LAN and back. Each iteration is two joins and two grouped minimums over the
edge list; the loop runs on the driver, and the working state is checkpointed so that
lineage stays short and a lost executor only recomputes the current step.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import work_root


def peering_edges(networks: DataFrame, connections: DataFrame, ix_lans: DataFrame) -> DataFrame:
    """Distinct (``net_id``, ``ixlan_id``) of live ports of existing networks on existing LANs."""
    nets = networks.select(F.col("network_id").alias("net_id")).filter(F.col("net_id").isNotNull()).distinct()
    lans = ix_lans.select("ixlan_id").filter(F.col("ixlan_id").isNotNull()).distinct()
    return (
        connections.filter(F.col("operational") == F.lit(True))
        .select("net_id", "ixlan_id")
        .distinct()
        .join(nets, "net_id", "left_semi")
        .join(lans, "ixlan_id", "left_semi")
    )


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a loop state in the shared checkpoint folder and drop its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every network of the bipartite edge list with the smallest network id of its component.

    Min-label propagation: a LAN takes the smallest label of its networks, a network
    the smallest label of its LANs, and then the label of the network that its label
    names. The second step doubles the reach of a label, so long chains of LANs need
    few rounds. Labels only decrease; the loop ends when none changes.
    """
    edges = _cut(edges)
    labels = _cut(edges.select("net_id").distinct().withColumn("label", F.col("net_id")))
    while True:
        lan_labels = edges.join(labels, "net_id").groupBy("ixlan_id").agg(F.min("label").alias("lan_label"))
        proposed = edges.join(lan_labels, "ixlan_id").groupBy("net_id").agg(F.min("lan_label").alias("proposed"))
        lowered = _cut(
            labels.join(proposed, "net_id", "left").select("net_id", F.col("label").alias("before"), F.least("label", "proposed").alias("label"))
        )
        named = lowered.select(F.col("net_id").alias("label"), F.col("label").alias("label_of_label"))
        updated = _cut(
            lowered.join(named, "label", "left")
            .select("net_id", "before", F.least("label", "label_of_label").alias("label"))
            .withColumn("changed", F.col("label") < F.col("before"))
        )
        changed = updated.filter("changed").limit(1).count()
        labels = updated.select("net_id", "label")
        if changed == 0:
            return labels


def peering_graph_components(networks: DataFrame, connections: DataFrame, ix_lans: DataFrame) -> DataFrame:
    """Per graph node: the smallest network id of its component and the component's size."""
    labels = connected_components(peering_edges(networks, connections, ix_lans))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("net_id").alias("network_id"),
        F.col("label").alias("component_id"),
        F.col("component_size").cast("bigint").alias("component_size"),
    )


def busiest_network(networks: DataFrame, connections: DataFrame, ix_lans: DataFrame) -> DataFrame:
    """One-row frame with the graph node that has the most live ports on existing LANs.

    Ties go to the smaller network id.
    """
    nets = networks.select(F.col("network_id").alias("net_id")).filter(F.col("net_id").isNotNull()).distinct()
    lans = ix_lans.select("ixlan_id").filter(F.col("ixlan_id").isNotNull()).distinct()
    ports = (
        connections.filter(F.col("operational") == F.lit(True))
        .join(lans, "ixlan_id", "left_semi")
        .groupBy("net_id")
        .agg(F.count(F.lit(1)).alias("ports"))
        .join(nets, "net_id", "left_semi")
    )
    return ports.orderBy(F.col("ports").desc(), F.col("net_id").asc()).limit(1).select("net_id")


def hop_distances(edges: DataFrame, source: DataFrame) -> DataFrame:
    """Breadth-first search from the networks in ``source`` (column ``net_id``).

    Each round moves the frontier to its LANs not yet seen and from there to
    networks not yet reached; the distance of a network is the round that first
    reaches it. A round writes only what it adds.
    """
    edges = _cut(edges)
    reached = [_cut(source.select("net_id", F.lit(0).alias("hops")))]
    seen_lans: list[DataFrame] = []
    for hop in count(1):
        lans = edges.join(reached[-1], "net_id", "left_semi").select("ixlan_id").distinct()
        if seen_lans:
            lans = lans.join(reduce(DataFrame.unionByName, seen_lans), "ixlan_id", "left_anti")
        seen_lans.append(_cut(lans))
        found = edges.join(seen_lans[-1], "ixlan_id", "left_semi").select("net_id").distinct()
        found = found.join(reduce(DataFrame.unionByName, reached), "net_id", "left_anti")
        reached.append(_cut(found.withColumn("hops", F.lit(hop))))
        if reached[-1].isEmpty():
            return reduce(DataFrame.unionByName, reached)


def network_hop_distance(
    networks: DataFrame, connections: DataFrame, ix_lans: DataFrame, source_network_id: int | None = None
) -> DataFrame:
    """Shortest shared-LAN hop count from a source network (default: the busiest) to every reachable network."""
    edges = peering_edges(networks, connections, ix_lans)
    if source_network_id is None:
        source = busiest_network(networks, connections, ix_lans)
    else:
        source = edges.select("net_id").filter(F.col("net_id") == F.lit(source_network_id)).distinct()
    return hop_distances(edges, source).select(
        F.col("net_id").alias("network_id"), F.col("hops").cast("int").alias("hops")
    )

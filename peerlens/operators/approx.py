"""Cheaper approximate versions of exchange and market measures.

Distinct counts use mergeable HyperLogLog sketches: connections are sketched per
LAN (or per network) where they sit, and only the small sketches travel to the
exchange or market, so the large connection table is never joined row by row.
Quantiles come from a speed histogram per exchange, which has one row per
distinct port speed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import cleaning as C
from .marts import kept_network_markets
from .membership import existing_lan_exchanges

# Sketch size for distinct counts: 2^16 registers, about 0.4% relative standard error.
HLL_LG_K = 16


def _estimate(sketch: str) -> F.Column:
    return F.coalesce(F.hll_sketch_estimate(F.col(sketch)), F.lit(0)).cast("double")


def approx_exchange_members(ix_lans: DataFrame, internet_exchanges: DataFrame, connections: DataFrame) -> DataFrame:
    """Per exchange with live ports on its LANs: exact port count, approximate distinct networks."""
    per_lan = (
        connections.filter(F.col("operational") == F.lit(True))
        .groupBy("ixlan_id")
        .agg(F.count(F.lit(1)).alias("ports"), F.hll_sketch_agg("net_id", HLL_LG_K).alias("sk"))
    )
    return (
        per_lan.join(existing_lan_exchanges(ix_lans, internet_exchanges), "ixlan_id", "inner")
        .groupBy("ix_id")
        .agg(F.sum("ports").cast("bigint").alias("live_connections"), F.hll_union_agg("sk", True).alias("sk"))
        .select("ix_id", "live_connections", _estimate("sk").alias("approx_networks"))
    )


def approx_geographic_counts(
    networks: DataFrame,
    organizations: DataFrame,
    connections: DataFrame,
    ix_lans: DataFrame,
    internet_exchanges: DataFrame,
    facility_network_map: DataFrame,
    asset_facilities: DataFrame,
) -> DataFrame:
    """Per market of the corrected market mart: sketched distinct networks, owners, exchanges, facilities, ports.

    Exchange and facility ids are sketched per network, then the sketches of a
    market's networks are merged, so no (market, id) pair list is ever built.
    """
    kept = kept_network_markets(networks, organizations, connections)
    lans = existing_lan_exchanges(ix_lans, internet_exchanges)
    live_pairs = connections.filter(F.col("operational") == F.lit(True)).select("net_id", "ixlan_id").distinct()
    ix_sketch = (
        live_pairs.join(lans, "ixlan_id", "inner")
        .groupBy("net_id")
        .agg(F.hll_sketch_agg("ix_id", HLL_LG_K).alias("ix_sk"))
    )
    facs = asset_facilities.select("facility_id").filter(F.col("facility_id").isNotNull()).distinct()
    fac_sketch = (
        facility_network_map.select(F.col("network_id").alias("tenant_id"), "facility_id")
        .join(facs, "facility_id", "left_semi")
        .groupBy("tenant_id")
        .agg(F.hll_sketch_agg("facility_id", HLL_LG_K).alias("fac_sk"))
    )
    per_market = (
        kept.join(ix_sketch, kept.network_id == ix_sketch.net_id, "left")
        .join(fac_sketch, kept.network_id == fac_sketch.tenant_id, "left")
        .groupBy("country", "region")
        .agg(
            F.hll_sketch_agg("network_id", HLL_LG_K).alias("net_sk"),
            F.hll_sketch_agg("owner_id", HLL_LG_K).alias("org_sk"),
            F.hll_union_agg("ix_sk", True).alias("ix_sk"),
            F.hll_union_agg("fac_sk", True).alias("fac_sk"),
            F.sum(F.coalesce("live_connections", F.lit(0))).alias("ports"),
        )
    )
    return per_market.select(
        "country",
        "region",
        _estimate("net_sk").alias("approx_networks"),
        _estimate("org_sk").alias("approx_organizations"),
        _estimate("ix_sk").alias("approx_ixs"),
        _estimate("fac_sk").alias("approx_facilities"),
        F.col("ports").cast("double").alias("approx_connections"),
    )


def approx_speed_quantiles(ix_lans: DataFrame, internet_exchanges: DataFrame, connections: DataFrame) -> DataFrame:
    """Per exchange with live ports on its LANs: port count and the 50th and 95th percentile speed.

    Ports are reduced to a histogram of clean speeds per LAN, then per exchange;
    the percentile is read off the cumulative histogram (rank ceil(p * n)), so the
    values are in fact exact and always occur in the exchange's speed list.
    """
    speed = C.clean_speed("speed")
    per_lan = (
        connections.filter(F.col("operational") == F.lit(True))
        .groupBy("ixlan_id", speed.alias("clean_speed"))
        .agg(F.count(F.lit(1)).alias("ports"))
    )
    hist = (
        per_lan.join(existing_lan_exchanges(ix_lans, internet_exchanges), "ixlan_id", "inner")
        .groupBy("ix_id", "clean_speed")
        .agg(F.sum("ports").alias("ports"))
    )
    w = Window.partitionBy("ix_id").orderBy("clean_speed")
    cumulative = hist.withColumn("cum", F.sum("ports").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "n", F.sum("ports").over(Window.partitionBy("ix_id"))
    )
    # ceil(p * n) in integer arithmetic, free of floating-point rounding.
    p50_rank = F.expr("(n + 1) div 2")
    p95_rank = F.expr("(95 * n + 99) div 100")
    return cumulative.groupBy("ix_id").agg(
        F.first("n").cast("bigint").alias("live_connections"),
        F.min(F.when(F.col("cum") >= p50_rank, F.col("clean_speed"))).cast("int").alias("p50_speed"),
        F.min(F.when(F.col("cum") >= p95_rank, F.col("clean_speed"))).cast("int").alias("p95_speed"),
    )


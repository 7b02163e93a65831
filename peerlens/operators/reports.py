"""Dashboard, top-k, KPI and distribution reports over the marts.

Every report is a function of mart DataFrames. Orderings end in the mart's key so
that results repeat exactly; sorting happens before the key is projected away.
Top-k is a sort plus a limit, which Spark plans as a per-partition top-k followed
by one small merge (``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Put the columns of a one-row global aggregate beside every row of ``df``.

    ``one_row`` is an ungrouped aggregate, so it has exactly one row; each of its
    columns becomes a scalar subquery, which Spark evaluates once and inlines as
    a constant, with no join at all.
    """
    return df.withColumns({c: one_row.select(c).scalar() for c in one_row.columns})


def _desc(name: str) -> Column:
    return F.col(name).desc_nulls_first()


def _asc(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def network_order() -> list[Column]:
    return [_desc("total_peering_connections"), _asc("network_id")]


def exchange_order() -> list[Column]:
    return [_desc("total_connections"), _asc("ix_id")]


def market_order() -> list[Column]:
    return [_desc("total_networks"), _asc("country"), _asc("region")]


def facility_order() -> list[Column]:
    return [_desc("networks_present"), _asc("facility_id")]


def filter_active(mart: DataFrame, measure: str) -> DataFrame:
    """Mart rows whose measure is above 0."""
    return mart.filter(F.col(measure) > 0)


def ordered_report(mart: DataFrame, order: list[Column], columns: list[str], k: int | None = None) -> DataFrame:
    """Sort a mart, optionally keep the first ``k`` rows, then project the report columns."""
    ordered = mart.orderBy(*order)
    if k is not None:
        ordered = ordered.limit(k)
    return ordered.select(*columns)


DASHBOARD_NETWORK_COLUMNS = [
    "network_name", "org_name", "network_country", "total_peering_connections", "total_ixs_connected",
    "total_bandwidth_mbps", "peering_tier", "bandwidth_tier", "ix_presence_tier",
    "route_server_connections", "dual_stack_connections",
]
DASHBOARD_EXCHANGE_COLUMNS = [
    "ix_name", "ix_country", "ix_region", "city", "connected_networks", "total_connections",
    "total_bandwidth_mbps", "avg_connection_speed_mbps", "ix_size_tier", "bandwidth_tier",
    "network_diversity_tier", "avg_connections_per_network", "route_server_connections",
    "dual_stack_connections",
]
DASHBOARD_GEOGRAPHY_COLUMNS = [
    "country", "region", "total_networks", "total_organizations", "total_ixs", "total_facilities",
    "total_peering_connections", "total_bandwidth_mbps", "market_size_tier", "bandwidth_tier",
    "avg_networks_per_ix", "avg_connections_per_network",
]
DASHBOARD_FACILITY_COLUMNS = [
    "facility_name", "facility_country", "city", "networks_present", "organizations_present",
    "peering_connections", "total_bandwidth_mbps", "facility_size_tier", "bandwidth_tier",
    "avg_networks_per_org", "avg_connections_per_network",
]


def dashboard_networks(network_mart: DataFrame) -> DataFrame:
    """Networks with live connections, most connections first."""
    return ordered_report(filter_active(network_mart, "total_peering_connections"), network_order(), DASHBOARD_NETWORK_COLUMNS)


def dashboard_exchanges(ix_mart: DataFrame) -> DataFrame:
    """Every exchange, most connections first."""
    return ordered_report(ix_mart, exchange_order(), DASHBOARD_EXCHANGE_COLUMNS)


def dashboard_geography(geo_mart: DataFrame) -> DataFrame:
    """Every market, most networks first."""
    return ordered_report(geo_mart, market_order(), DASHBOARD_GEOGRAPHY_COLUMNS)


def dashboard_facilities(facility_mart: DataFrame) -> DataFrame:
    """Occupied facilities, most tenant networks first."""
    return ordered_report(filter_active(facility_mart, "networks_present"), facility_order(), DASHBOARD_FACILITY_COLUMNS)


def brief_networks(network_mart: DataFrame) -> DataFrame:
    return ordered_report(
        filter_active(network_mart, "total_peering_connections"),
        network_order(),
        ["network_name", "org_name", "total_peering_connections", "peering_tier", "total_bandwidth_mbps", "bandwidth_tier"],
    )


def brief_exchanges(ix_mart: DataFrame) -> DataFrame:
    return ordered_report(
        ix_mart,
        exchange_order(),
        ["ix_name", "ix_country", "connected_networks", "total_connections", "ix_size_tier", "total_bandwidth_mbps"],
    )


def brief_geography(geo_mart: DataFrame) -> DataFrame:
    return ordered_report(
        geo_mart, market_order(), ["country", "region", "total_networks", "total_organizations", "market_size_tier"]
    )


def top_networks(network_mart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` networks with the most live connections; ties go to the smaller id."""
    return ordered_report(
        network_mart,
        network_order(),
        ["network_name", "org_name", "network_country", "total_ixs_connected", "total_peering_connections",
         "total_bandwidth_mbps", "peering_tier", "bandwidth_tier"],
        k,
    )


def top_exchanges(ix_mart: DataFrame, k: int = 10) -> DataFrame:
    return ordered_report(
        ix_mart,
        exchange_order(),
        ["ix_name", "ix_country", "ix_region", "connected_networks", "total_connections", "total_bandwidth_mbps",
         "ix_size_tier", "bandwidth_tier"],
        k,
    )


def top_markets(geo_mart: DataFrame, k: int = 15) -> DataFrame:
    return ordered_report(
        geo_mart,
        market_order(),
        ["country", "region", "total_networks", "total_organizations", "total_ixs", "total_facilities",
         "market_size_tier", "bandwidth_tier"],
        k,
    )


def top_facilities(facility_mart: DataFrame, k: int = 10) -> DataFrame:
    return ordered_report(
        facility_mart,
        facility_order(),
        ["facility_name", "facility_country", "city", "networks_present", "organizations_present",
         "total_bandwidth_mbps", "facility_size_tier", "bandwidth_tier"],
        k,
    )


def _tier_rollup(mart: DataFrame, tier: str, count_name: str, sums: list[tuple[str, str]]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(count_name)] + [F.sum(src).cast("bigint").alias(dst) for src, dst in sums]
    return mart.groupBy(tier).agg(*aggs).orderBy(_desc(count_name), _asc(tier))


def kpi_peering_tiers(network_mart: DataFrame) -> DataFrame:
    return _tier_rollup(
        network_mart, "peering_tier", "network_count",
        [("total_peering_connections", "total_connections"), ("total_bandwidth_mbps", "total_bandwidth")],
    )


def kpi_exchange_sizes(ix_mart: DataFrame) -> DataFrame:
    return _tier_rollup(
        ix_mart, "ix_size_tier", "ix_count",
        [("total_connections", "total_connections"), ("total_bandwidth_mbps", "total_bandwidth")],
    )


def kpi_regions(geo_mart: DataFrame) -> DataFrame:
    """Per owner region; sums of per-market distinct counts, so an owner in two markets counts twice."""
    rolled = geo_mart.groupBy("region").agg(
        F.count(F.lit(1)).alias("country_count"),
        F.sum("total_networks").cast("bigint").alias("total_networks"),
        F.sum("total_organizations").cast("bigint").alias("total_organizations"),
        F.sum("total_ixs").cast("bigint").alias("total_ixs"),
    )
    return rolled.orderBy(_desc("total_networks"), _asc("region"))


def kpi_facility_sizes(facility_mart: DataFrame) -> DataFrame:
    return _tier_rollup(
        facility_mart, "facility_size_tier", "facility_count",
        [("networks_present", "total_networks"), ("organizations_present", "total_organizations")],
    )


def _share(part: Column, whole: Column) -> Column:
    return F.when(F.coalesce(whole, F.lit(0)) != 0, part.cast("double") / whole).otherwise(F.lit(0.0))


def network_bandwidth_distribution(network_mart: DataFrame) -> DataFrame:
    """Networks and their summed bandwidth per network bandwidth tier."""
    per_tier = network_mart.groupBy("bandwidth_tier").agg(
        F.count(F.lit(1)).alias("network_count"),
        F.sum("total_bandwidth_mbps").cast("bigint").alias("total_bandwidth_mbps"),
    )
    total = network_mart.agg(F.count(F.lit(1)).alias("all_networks"))
    return attach_row(per_tier, total).select(
        "bandwidth_tier", "network_count", "total_bandwidth_mbps",
        _share(F.col("network_count"), F.col("all_networks")).alias("share_of_networks"),
    )


def market_size_distribution(geo_mart: DataFrame) -> DataFrame:
    """Markets, networks, connections and bandwidth per market size tier."""
    per_tier = geo_mart.groupBy("market_size_tier").agg(
        F.count(F.lit(1)).alias("market_count"),
        *[
            F.sum(c).cast("bigint").alias(c)
            for c in ("total_networks", "total_peering_connections", "total_bandwidth_mbps")
        ],
    )
    total = per_tier.agg(F.sum("total_networks").alias("all_networks"))
    return attach_row(per_tier, total).select(
        *per_tier.columns, _share(F.col("total_networks"), F.col("all_networks")).alias("share_of_networks")
    )


def facility_operator_concentration(facilities: DataFrame, facility_map: DataFrame, operators: DataFrame) -> DataFrame:
    """Each operator's share of a country's tenancies, and how concentrated that market is.

    ``facilities`` are staged (``clean_country``); ``operators`` groups them by any
    ``operator`` the caller chooses. A tenancy is a network in a facility; the
    concentration is the sum of squared shares (1: one operator holds everything).
    """
    tenancies = facility_map.select("facility_id", "network_id").distinct().groupBy("facility_id").agg(F.count("*").alias("n"))
    operator = F.coalesce(F.nullif("operator", F.lit("")), F.lit("Unknown"))
    per_operator = (
        facilities.select("facility_id", F.col("clean_country").alias("country"))
        .join(operators.select("facility_id", "operator"), "facility_id", "left")
        .join(tenancies, "facility_id", "left")
        .groupBy("country", operator.alias("operator"))
        .agg(F.count("*").alias("facilities"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tenancies"))
    )
    country = Window.partitionBy("country")
    shared = per_operator.withColumn("tenancy_share", _share(F.col("tenancies"), F.sum("tenancies").over(country)))
    return shared.withColumn("concentration", F.sum(F.col("tenancy_share") * F.col("tenancy_share")).over(country))


def exchange_region_distribution(ix_mart: DataFrame) -> DataFrame:
    """Exchanges, connections, bandwidth and summed members per exchange region."""
    return ix_mart.groupBy("ix_region").agg(
        F.count(F.lit(1)).alias("ix_count"),
        F.sum("total_connections").cast("bigint").alias("total_connections"),
        F.sum("total_bandwidth_mbps").cast("bigint").alias("total_bandwidth_mbps"),
        F.sum("connected_networks").cast("bigint").alias("connected_networks"),
    )


def country_network_share(network_mart: DataFrame) -> DataFrame:
    """Each network country's share of all networks and of all live bandwidth."""
    per_country = network_mart.groupBy("network_country").agg(
        F.count(F.lit(1)).alias("network_count"),
        F.coalesce(F.sum("total_bandwidth_mbps"), F.lit(0)).cast("bigint").alias("total_bandwidth_mbps"),
    )
    totals = per_country.agg(
        F.sum("network_count").alias("all_networks"), F.sum("total_bandwidth_mbps").alias("all_bandwidth")
    )
    return attach_row(per_country, totals).select(
        "network_country", "network_count", "total_bandwidth_mbps",
        _share(F.col("network_count"), F.col("all_networks")).alias("network_share"),
        _share(F.col("total_bandwidth_mbps"), F.col("all_bandwidth")).alias("bandwidth_share"),
    )


def utilization_rates(network_mart: DataFrame, ix_mart: DataFrame, facility_mart: DataFrame) -> DataFrame:
    """Share of idle networks, exchanges and facilities (no connections, or no tenants)."""

    def one(mart: DataFrame, component: str, measure: str) -> DataFrame:
        return mart.agg(
            F.lit(component).alias("component"),
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col(measure) == 0).alias("idle"),
        )

    parts = one(network_mart, "networks", "total_peering_connections").unionByName(
        one(ix_mart, "exchanges", "total_connections")
    ).unionByName(one(facility_mart, "facilities", "networks_present"))
    return parts.select(
        "component",
        F.col("total").cast("bigint").alias("total"),
        (F.col("total") - F.col("idle")).cast("bigint").alias("active"),
        F.col("idle").cast("bigint").alias("idle"),
        _share(F.col("idle"), F.col("total")).alias("idle_share"),
    )


def _row_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def executive_summary(
    organizations: DataFrame,
    networks: DataFrame,
    internet_exchanges: DataFrame,
    asset_facilities: DataFrame,
    network_mart: DataFrame,
) -> DataFrame:
    """One row of entity counts and the total live bandwidth of the network mart."""
    bandwidth = network_mart.agg(F.sum("total_bandwidth_mbps").cast("bigint").alias("total_bandwidth_mbps"))
    out = _row_count(organizations, "organizations")
    for part in (
        _row_count(networks, "networks"),
        _row_count(internet_exchanges, "exchanges"),
        _row_count(asset_facilities, "facilities"),
        bandwidth,
    ):
        out = attach_row(out, part)
    return out


def census_raw(organizations: DataFrame, networks: DataFrame, internet_exchanges: DataFrame) -> DataFrame:
    """One-row count of organizations, networks and exchanges, as a smoke check."""
    out = attach_row(
        attach_row(_row_count(organizations, "organizations_count"), _row_count(networks, "networks_count")),
        _row_count(internet_exchanges, "ix_count"),
    )
    return (
        out.select(F.lit("Raw Data Check").alias("test_type"), "organizations_count", "networks_count", "ix_count")
    )


def census_marts(network_mart: DataFrame, ix_mart: DataFrame, geo_mart: DataFrame, facility_mart: DataFrame) -> DataFrame:
    """One-row count of the rows of the four marts, as a smoke check of the model build."""
    out = _row_count(network_mart, "network_summary_count")
    for part in (
        _row_count(ix_mart, "ix_summary_count"),
        _row_count(geo_mart, "geo_analytics_count"),
        _row_count(facility_mart, "facility_analytics_count"),
    ):
        out = attach_row(out, part)
    return (
        out.select(
            F.lit("Analytics Data Check").alias("test_type"),
            "network_summary_count", "ix_summary_count", "geo_analytics_count", "facility_analytics_count",
        )
    )


def preview_marts(marts: dict[str, tuple[DataFrame, list[str]]], network_mart: DataFrame, n: int = 3) -> DataFrame:
    """A few rows of each mart behind a constant label, plus five rows of three network columns.

    ``marts`` maps a label to (mart, key columns); rows are the first ``n`` by key, so
    the preview repeats from run to run. Each row is shown as JSON text so that marts
    of different shapes fit one result.
    """
    parts = []
    for label, (mart, keys) in marts.items():
        sample = mart.orderBy(*[_asc(k) for k in keys]).limit(n)
        parts.append(sample.select(F.lit(label).alias("table_name"), F.to_json(F.struct("*")).alias("sample_row")))
    network_columns = (
        network_mart.orderBy(_asc("network_id"))
        .limit(5)
        .select(
            F.lit("network_columns").alias("table_name"),
            F.to_json(F.struct("network_name", "total_peering_connections", "peering_tier")).alias("sample_row"),
        )
    )
    out = network_columns
    for part in parts:
        out = out.unionByName(part)
    return out

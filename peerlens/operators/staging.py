"""Staging models: each keeps every raw row and column and appends cleaned columns.

The appended columns are SQL expression text, so the same definition is applied
to a DataFrame here and published as a catalog view by the model rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..functions import cleaning as C

# Appended columns of each staging model, in order: (name, SQL expression).
STAGING_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "stg_organizations": [
        ("clean_name", C.fill_blank_sql("name", "Unknown")),
        ("clean_country", C.fill_blank_sql("country", "Unknown")),
        ("clean_region", C.fill_blank_sql("region_continent", "Unknown")),
    ],
    "stg_networks": [
        ("clean_name", C.network_display_name_sql("name", "asn")),
        ("clean_country", C.fill_blank_sql("country", "Unknown")),
        ("asn_type", C.asn_type_sql("asn")),
    ],
    "stg_internet_exchanges": [
        ("clean_name", C.fill_blank_sql("name", "Unknown IX")),
        ("clean_country", C.fill_blank_sql("country", "Unknown")),
        ("clean_region", C.fill_blank_sql("region_continent", "Unknown")),
    ],
    "stg_facilities": [
        ("clean_name", C.fill_blank_sql("name", "Unknown Facility")),
        ("clean_country", C.fill_blank_sql("country", "Unknown")),
    ],
    "stg_network_ixlan_connections": [
        ("clean_speed", C.clean_speed_sql("speed")),
        ("is_operational", C.is_operational_sql("operational")),
        ("ip_version_type", C.ip_version_type_sql("ipaddr4", "ipaddr6")),
        ("speed_tier", C.speed_tier_sql("speed")),
    ],
}

# Raw table under each staging model.
STAGING_SOURCES: dict[str, str] = {
    "stg_organizations": "organizations",
    "stg_networks": "networks",
    "stg_internet_exchanges": "internet_exchanges",
    "stg_facilities": "asset_facilities",
    "stg_network_ixlan_connections": "network_ixlan_connections",
}


def _stage(df: DataFrame, model: str) -> DataFrame:
    return df.selectExpr("*", *[f"{expr} AS {name}" for name, expr in STAGING_COLUMNS[model]])


def staging_view_sql(model: str, source: str) -> str:
    """``SELECT`` text of a staging model over the named source table."""
    appended = ", ".join(f"{expr} AS {name}" for name, expr in STAGING_COLUMNS[model])
    return f"SELECT *, {appended} FROM {source}"


def stg_organizations(organizations: DataFrame) -> DataFrame:
    return _stage(organizations, "stg_organizations")


def stg_networks(networks: DataFrame) -> DataFrame:
    return _stage(networks, "stg_networks")


def stg_internet_exchanges(internet_exchanges: DataFrame) -> DataFrame:
    return _stage(internet_exchanges, "stg_internet_exchanges")


def stg_facilities(asset_facilities: DataFrame) -> DataFrame:
    return _stage(asset_facilities, "stg_facilities")


def stg_network_ixlan_connections(connections: DataFrame) -> DataFrame:
    return _stage(connections, "stg_network_ixlan_connections")


STAGING_MODELS = {
    "stg_organizations": stg_organizations,
    "stg_networks": stg_networks,
    "stg_internet_exchanges": stg_internet_exchanges,
    "stg_facilities": stg_facilities,
    "stg_network_ixlan_connections": stg_network_ixlan_connections,
}

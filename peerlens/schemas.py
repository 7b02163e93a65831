"""Schemas, keys and links of the seven raw registry tables and the fetch log.

Ids and ASNs are 64-bit: ASNs run to 4294967295, which does not fit a signed
32-bit column. Addresses are kept as text and validated on load.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AUDIT = (("created_at", _TS), ("updated_at", _TS))

ORGANIZATIONS = _struct(
    ("org_id", T.LongType()),
    ("name", T.StringType()),
    ("website", T.StringType()),
    ("city", T.StringType()),
    ("country", T.StringType()),
    ("region_continent", T.StringType()),
    ("address1", T.StringType()),
    ("address2", T.StringType()),
    ("zipcode", T.StringType()),
    ("state", T.StringType()),
    ("phone", T.StringType()),
    ("email", T.StringType()),
    *AUDIT,
)

NETWORKS = _struct(
    ("network_id", T.LongType()),
    ("name", T.StringType()),
    ("asn", T.LongType()),
    ("country", T.StringType()),
    ("website", T.StringType()),
    ("org_id", T.LongType()),
    *AUDIT,
)

INTERNET_EXCHANGES = _struct(
    ("ix_id", T.LongType()),
    ("name", T.StringType()),
    ("city", T.StringType()),
    ("country", T.StringType()),
    ("region_continent", T.StringType()),
    ("website", T.StringType()),
    ("tech_email", T.StringType()),
    ("policy_email", T.StringType()),
    *AUDIT,
)

IX_LANS = _struct(
    ("ixlan_id", T.LongType()),
    ("ix_id", T.LongType()),
    ("name", T.StringType()),
    ("descr", T.StringType()),
    ("mtu", T.IntegerType()),
    ("vlan", T.IntegerType()),
    ("dot1q_support", T.BooleanType()),
    ("rs_asn", T.LongType()),
    ("arp_sponge", T.BooleanType()),
    *AUDIT,
)

NETWORK_IXLAN_CONNECTIONS = _struct(
    ("netixlan_id", T.LongType()),
    ("net_id", T.LongType()),
    ("ixlan_id", T.LongType()),
    ("ipaddr4", T.StringType()),
    ("ipaddr6", T.StringType()),
    ("speed", T.IntegerType()),
    ("asn", T.LongType()),
    ("is_rs_peer", T.BooleanType()),
    ("notes", T.StringType()),
    ("operational", T.BooleanType()),
    *AUDIT,
)

ASSET_FACILITIES = _struct(
    ("facility_id", T.LongType()),
    ("name", T.StringType()),
    ("city", T.StringType()),
    ("country", T.StringType()),
    ("website", T.StringType()),
    *AUDIT,
)

FACILITY_NETWORK_MAP = _struct(
    ("id", T.LongType()),
    ("facility_id", T.LongType()),
    ("network_id", T.LongType()),
    ("created_at", _TS),
)

API_PAGES = _struct(
    ("fetch_id", T.LongType()),
    ("endpoint", T.StringType()),
    ("skip", T.LongType()),
    ("page_limit", T.IntegerType()),
    ("fetched_at", _TS),
    ("http_status", T.IntegerType()),
    ("body", T.StringType()),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "organizations": ORGANIZATIONS,
    "networks": NETWORKS,
    "internet_exchanges": INTERNET_EXCHANGES,
    "ix_lans": IX_LANS,
    "asset_facilities": ASSET_FACILITIES,
    "facility_network_map": FACILITY_NETWORK_MAP,
    "network_ixlan_connections": NETWORK_IXLAN_CONNECTIONS,
}

ALL_SCHEMAS: dict[str, T.StructType] = {**RAW_SCHEMAS, "api_pages": API_PAGES}

# Primary key of each raw table: always its first column.
PRIMARY_KEYS: dict[str, str] = {name: schema.fieldNames()[0] for name, schema in RAW_SCHEMAS.items()}

# Foreign keys between the raw tables: (child table, child column, parent table, parent key).
LINKS: tuple[tuple[str, str, str, str], ...] = (
    ("networks", "org_id", "organizations", "org_id"),
    ("ix_lans", "ix_id", "internet_exchanges", "ix_id"),
    ("network_ixlan_connections", "net_id", "networks", "network_id"),
    ("network_ixlan_connections", "ixlan_id", "ix_lans", "ixlan_id"),
    ("facility_network_map", "facility_id", "asset_facilities", "facility_id"),
    ("facility_network_map", "network_id", "networks", "network_id"),
)

# API endpoint of each raw table, in the order a refresh loads them (parents first).
ENDPOINTS: dict[str, str] = {
    "organizations": "org",
    "internet_exchanges": "ix",
    "asset_facilities": "fac",
    "networks": "net",
    "ix_lans": "ixlan",
    "facility_network_map": "netfac",
    "network_ixlan_connections": "netixlan",
}

# The fourteen countries whose exchanges and facilities are loaded.
TARGET_COUNTRIES = ("US", "DE", "GB", "FR", "NL", "IT", "ES", "CH", "AT", "BE", "SE", "NO", "DK", "FI")

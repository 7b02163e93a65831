"""Expressions that clean raw values for the staging models.

Each cleaning rule is written once as Spark SQL expression text, so that the same
rule can be applied to a DataFrame (``F.expr``) and published inside a catalog
view. All of them are built-in expressions and stay in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quote(label: str) -> str:
    return "'" + label.replace("'", "''") + "'"


def fill_blank_sql(column: str, label: str) -> str:
    """NULL or ``''`` becomes the label; whitespace and case are kept."""
    return f"coalesce(nullif({column}, ''), {_quote(label)})"


def network_display_name_sql(name: str = "name", asn: str = "asn") -> str:
    """A blank network name is shown as ``AS`` followed by the ASN in decimal."""
    return f"coalesce(nullif({name}, ''), concat('AS', cast({asn} AS string)))"


def asn_type_sql(asn: str = "asn") -> str:
    """Class of an ASN: reserved, 16-bit, 32-bit, or invalid (0, negative, too large)."""
    return (
        f"CASE WHEN {asn} BETWEEN 1 AND 1023 THEN 'Reserved' "
        f"WHEN {asn} BETWEEN 1024 AND 65535 THEN '16-bit' "
        f"WHEN {asn} BETWEEN 65536 AND 4294967295 THEN '32-bit' "
        "ELSE 'Invalid' END"
    )


def clean_speed_sql(speed: str = "speed") -> str:
    """Port speed in Mbps; NULL, zero and negative speeds become 0."""
    return f"CAST(CASE WHEN {speed} > 0 THEN {speed} ELSE 0 END AS int)"


def is_operational_sql(flag: str = "operational") -> str:
    """Operational flag with NULL read as down."""
    return f"coalesce({flag}, false)"


def ip_version_type_sql(ipaddr4: str = "ipaddr4", ipaddr6: str = "ipaddr6") -> str:
    """Which address families a port has; ``''`` counts as present, only NULL as absent."""
    return (
        f"CASE WHEN {ipaddr4} IS NOT NULL AND {ipaddr6} IS NOT NULL THEN 'Dual Stack' "
        f"WHEN {ipaddr4} IS NOT NULL THEN 'IPv4 Only' "
        f"WHEN {ipaddr6} IS NOT NULL THEN 'IPv6 Only' "
        "ELSE 'No IP' END"
    )


def speed_tier_sql(speed: str = "speed") -> str:
    """Port speed tier on the raw speed; 0, negative and NULL are ``Unknown``."""
    return (
        f"CASE WHEN {speed} >= 100000 THEN '100G+' "
        f"WHEN {speed} >= 10000 THEN '10G+' "
        f"WHEN {speed} >= 1000 THEN '1G+' "
        f"WHEN {speed} >= 100 THEN '100M+' "
        f"WHEN {speed} > 0 THEN 'Sub-100M' "
        "ELSE 'Unknown' END"
    )


def fill_blank(column: str, label: str) -> Column:
    return F.expr(fill_blank_sql(column, label))


def network_display_name(name: str = "name", asn: str = "asn") -> Column:
    return F.expr(network_display_name_sql(name, asn))


def asn_type(asn: str = "asn") -> Column:
    return F.expr(asn_type_sql(asn))


def clean_speed(speed: str = "speed") -> Column:
    return F.expr(clean_speed_sql(speed))


def is_operational(flag: str = "operational") -> Column:
    return F.expr(is_operational_sql(flag))


def ip_version_type(ipaddr4: str = "ipaddr4", ipaddr6: str = "ipaddr6") -> Column:
    return F.expr(ip_version_type_sql(ipaddr4, ipaddr6))


def speed_tier(speed: str = "speed") -> Column:
    return F.expr(speed_tier_sql(speed))

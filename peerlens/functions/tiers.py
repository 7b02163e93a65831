"""Threshold ladders that label measures, and the guarded ratio of the marts.

A ladder is a list of (lower bound, label) pairs tried from the top; the first bound
the value reaches wins and anything else, NULL included, gets the last label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ladder(value: Column, steps: Sequence[tuple[float, str]], otherwise: str, strict_last: bool = False) -> Column:
    """Label ``value`` by the first ``(bound, label)`` step with ``value >= bound``.

    With ``strict_last`` the last step tests ``value > bound`` instead, as the
    ladders whose lowest band is "above 0" do.
    """
    expr = None
    for i, (bound, label) in enumerate(steps):
        test = (value > bound) if (strict_last and i == len(steps) - 1) else (value >= bound)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr.otherwise(otherwise)


# Peering tier of a network, on its number of live connections.
PEERING_TIERS = [(100, "Heavy Peer"), (20, "Active Peer"), (5, "Moderate Peer"), (0, "Light Peer")]
# Bandwidth tier of a network, on its summed live speed in Mbps.
NETWORK_BANDWIDTH_TIERS = [(100000, "100G+"), (10000, "10G+"), (1000, "1G+"), (100, "100M+")]
# Exchange presence tier of a network, on its number of LANs.
IX_PRESENCE_TIERS = [(20, "Global"), (10, "Regional"), (5, "Multi-IX"), (0, "Single-IX")]
# Size tier of an exchange, on its number of connections.
IX_SIZE_TIERS = [(1000, "Mega IX"), (500, "Major IX"), (100, "Large IX"), (50, "Medium IX"), (10, "Small IX")]
# Bandwidth tier of an exchange, market or facility, on summed speed in Mbps.
AGGREGATE_BANDWIDTH_TIERS = [(1000000, "1T+"), (100000, "100G+"), (10000, "10G+"), (1000, "1G+")]
# Diversity tier of an exchange, on its number of member networks.
NETWORK_DIVERSITY_TIERS = [(500, "Global"), (100, "Regional"), (50, "Multi-Country"), (10, "Country-Level")]
# Size tier of a market, on its number of networks.
MARKET_SIZE_TIERS = [(1000, "Major Market"), (500, "Large Market"), (100, "Medium Market"), (50, "Small Market")]
# Size tier of a facility, on its number of tenant networks.
FACILITY_SIZE_TIERS = [
    (100, "Mega Facility"),
    (50, "Major Facility"),
    (20, "Large Facility"),
    (10, "Medium Facility"),
    (5, "Small Facility"),
]


def peering_tier(connections: Column) -> Column:
    return ladder(connections, PEERING_TIERS, "No Peering", strict_last=True)


def network_bandwidth_tier(mbps: Column) -> Column:
    return ladder(mbps, NETWORK_BANDWIDTH_TIERS, "Sub-100M")


def ix_presence_tier(lans: Column) -> Column:
    return ladder(lans, IX_PRESENCE_TIERS, "No IX", strict_last=True)


def ix_size_tier(connections: Column) -> Column:
    return ladder(connections, IX_SIZE_TIERS, "Micro IX")


def aggregate_bandwidth_tier(mbps: Column) -> Column:
    return ladder(mbps, AGGREGATE_BANDWIDTH_TIERS, "Sub-1G")


def network_diversity_tier(networks: Column) -> Column:
    return ladder(networks, NETWORK_DIVERSITY_TIERS, "Local")


def market_size_tier(networks: Column) -> Column:
    return ladder(networks, MARKET_SIZE_TIERS, "Micro Market")


def facility_size_tier(networks: Column) -> Column:
    return ladder(networks, FACILITY_SIZE_TIERS, "Micro Facility")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half up to 2 places, 0 when the divisor is 0.

    The division runs on decimals so that rounding is exact (41 / 40 gives 1.03).
    """
    quotient = F.round(numerator.cast("decimal(20,0)") / denominator.cast("decimal(20,0)"), 2)
    return F.when(denominator > 0, quotient).otherwise(F.lit(0)).cast("double")

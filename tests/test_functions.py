"""Column functions on edge values: ladders, ratios, ASN classes, blanks and addresses."""

from __future__ import annotations

import ipaddress

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from peerlens.functions import cleaning as C
from peerlens.functions import tiers as T
from peerlens.functions.addresses import IPV4_PATTERN, IPV6_PATTERN, full_ipv6
from peerlens.operators.quality import port_address_conflicts


def _eval(spark, values, expr, kind="bigint"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_peering_tier_bounds(spark):
    got = _eval(spark, [100, 99, 20, 19, 5, 4, 1, 0, -1, None], T.peering_tier)
    assert got == ["Heavy Peer", "Active Peer", "Active Peer", "Moderate Peer", "Moderate Peer", "Light Peer",
                   "Light Peer", "No Peering", "No Peering", "No Peering"]


def test_bandwidth_tiers_null_gets_lowest_label(spark):
    assert _eval(spark, [100000, 99999, 100, 99, None], T.network_bandwidth_tier) == [
        "100G+", "10G+", "100M+", "Sub-100M", "Sub-100M"]
    assert _eval(spark, [1000000, 999999, 1000, 999, None], T.aggregate_bandwidth_tier) == [
        "1T+", "100G+", "1G+", "Sub-1G", "Sub-1G"]


def test_other_ladders(spark):
    assert _eval(spark, [20, 10, 5, 1, 0], T.ix_presence_tier) == ["Global", "Regional", "Multi-IX", "Single-IX", "No IX"]
    assert _eval(spark, [1000, 500, 100, 50, 10, 9], T.ix_size_tier) == [
        "Mega IX", "Major IX", "Large IX", "Medium IX", "Small IX", "Micro IX"]
    assert _eval(spark, [500, 100, 50, 10, 9], T.network_diversity_tier) == [
        "Global", "Regional", "Multi-Country", "Country-Level", "Local"]
    assert _eval(spark, [1000, 500, 100, 50, 49], T.market_size_tier) == [
        "Major Market", "Large Market", "Medium Market", "Small Market", "Micro Market"]
    assert _eval(spark, [100, 50, 20, 10, 5, 4, 0], T.facility_size_tier) == [
        "Mega Facility", "Major Facility", "Large Facility", "Medium Facility", "Small Facility",
        "Micro Facility", "Micro Facility"]


def test_speed_tier_and_clean_speed(spark):
    df = spark.createDataFrame([(v,) for v in [100000, 10000, 1000, 999, 100, 1, 0, -5, None]], "speed int")
    rows = df.select(C.speed_tier("speed"), C.clean_speed("speed")).collect()
    assert [r[0] for r in rows] == ["100G+", "10G+", "1G+", "100M+", "100M+", "Sub-100M", "Unknown", "Unknown", "Unknown"]
    assert [r[1] for r in rows] == [100000, 10000, 1000, 999, 100, 1, 0, 0, 0]


def test_asn_type_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0, 1, 1023, 1024, 65535, 65536, 2147483648, 4294967295, 4294967296, -3]], "asn bigint")
    got = [r[0] for r in df.select(C.asn_type("asn")).collect()]
    assert got == ["Invalid", "Reserved", "Reserved", "16-bit", "16-bit", "32-bit", "32-bit", "32-bit", "Invalid", "Invalid"]


def test_blank_fill_and_display_name(spark):
    df = spark.createDataFrame([(None, 70000), ("", -5), (" ", 1), ("x", 2)], "name string, asn bigint")
    got = df.select(C.fill_blank("name", "Unknown"), C.network_display_name("name", "asn")).collect()
    assert [tuple(r) for r in got] == [("Unknown", "AS70000"), ("Unknown", "AS-5"), (" ", " "), ("x", "x")]


def test_safe_ratio_rounds_half_up(spark):
    df = spark.createDataFrame([(41, 40), (23, 40), (201, 200), (5, 0), (0, 0)], "a bigint, b bigint")
    got = [r[0] for r in df.select(T.safe_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [1.03, 0.58, 1.01, 0.0, 0.0]


def _python_valid(text: str, family: int) -> bool:
    if not text.isascii() or any(c.isspace() for c in text) or "/" in text or "%" in text:
        return False
    try:
        (ipaddress.IPv4Address if family == 4 else ipaddress.IPv6Address)(text)
    except ValueError:
        return False
    return True


# Made-up address texts for the test, valid and deliberately malformed.
ADDRESS_CASES = [
    "192.0.2.1", "0.0.0.0", "255.255.255.255", "256.0.0.1", "01.2.3.4", "1.2.3", "1.2.3.4.5", "1.2.3.4 ",
    "1.2.3.4/24", "::", "::1", "1::", "2001:db8::1", "2001:DB8:0:0:0:0:0:1", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8:9",
    "1::2::3", "12345::", "::ffff:192.0.2.1", "1:2:3:4:5:6:192.0.2.1", "1:2:3:4:5:6:7:192.0.2.1", "::192.0.2.01",
    "fe80::1%eth0", "2001:db8::/32", "", "g::1", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", ":1:2:3:4:5:6:7", "1.2.3.4\n",
]


def test_address_patterns_match_reference_parser(spark):
    df = spark.createDataFrame([(c,) for c in ADDRESS_CASES], "a string")
    rows = df.select("a", F.col("a").rlike(IPV4_PATTERN), F.col("a").rlike(IPV6_PATTERN)).collect()
    for text, v4, v6 in rows:
        assert v4 == _python_valid(text, 4), text
        assert v6 == _python_valid(text, 6), text


@settings(max_examples=25, deadline=None)
@given(st.ip_addresses(v=6))
def test_every_ipv6_text_form_is_valid(spark, address):
    forms = [str(address), address.exploded, address.compressed.upper()]
    df = spark.createDataFrame([(f,) for f in forms], "a string")
    assert all(r[0] for r in df.select(F.col("a").rlike(IPV6_PATTERN)).collect())


def test_address_conflicts_compare_addresses_not_text(spark):
    # Addresses made up for the test; each row is (port, network, LAN, IPv4, IPv6, live).
    forms = ["2001:DB8::1", "2001:db8:0:0:0:0:0:1", "2001:0db8::0001", "::ffff:192.0.2.1", "0:0:0:0:0:ffff:c000:201", "::", "1::", "::1.2.3.4"]
    rows = [(i, i, 1, None, f, True) for i, f in enumerate(forms)]
    rows += [(20, 5, 1, "192.0.2.9", "", True), (21, 5, 1, "192.0.2.9", "x", True), (22, 6, 2, "192.0.2.9", None, True)]
    rows += [(23, 7, 2, "192.0.2.9", None, False), (24, 7, 1, "192.0.2.09", None, True)]
    ports = spark.createDataFrame(rows, "netixlan_id long, net_id long, ixlan_id long, ipaddr4 string, ipaddr6 string, operational boolean")
    full = ports.where("netixlan_id < 20").select("netixlan_id", full_ipv6(F.col("ipaddr6"))).collect()
    assert [r[1] for r in sorted(full)] == [ipaddress.IPv6Address(f).packed.hex(":", 2) for f in forms]
    found = {tuple(r) for r in port_address_conflicts(ports).collect()}
    assert found == {
        (1, "2001:0db8:0000:0000:0000:0000:0000:0001", 3, 3),
        (1, "0000:0000:0000:0000:0000:ffff:c000:0201", 2, 2),
        (1, "192.0.2.9", 2, 1),
    }
